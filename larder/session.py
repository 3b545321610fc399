"""Spark session settings the warehouse relies on, and the shared folder it writes to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: exact decimals (ANSI), UTC for the few zoned conversions,
# adaptive execution so shuffle partition counts and skewed joins are re-planned at run time.
WAREHOUSE_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "larder", **conf: str) -> SparkSession:
    """Create or reuse a session with the warehouse settings applied.

    ``master`` is left to the launcher when None (spark-submit, a cluster manager).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**WAREHOUSE_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in WAREHOUSE_CONF.items():
        spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables and warehouse runs without an explicit root are written below it,
    so they survive the loss of any executor. Raises if the session names none.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
