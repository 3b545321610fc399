"""Documents changed after a cursor, read from a live document store.

Reads use a Spark connector for the store (the ``mongodb`` data source when it is on the
classpath) with the declared nested schema, so nothing is inferred, and push the cursor
predicate ``(update_ts, _id) > (ts, id)`` to the store. Without the connector the read
fails with a clear message; Parquet exports of the same collections are read by
:mod:`larder.sources.tables` instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from larder.config import START_TS
from larder.plans.staging import after_pair
from larder.schemas import SOURCES

COLLECTIONS = {"user_docs": "users", "restaurant_docs": "restaurants", "order_docs": "orders"}


def read_changed_documents(
    spark: SparkSession,
    connection_uri: str,
    database: str,
    name: str,
    after_ts: dt.datetime = START_TS,
    after_id: str | None = None,
    connector: str = "mongodb",
) -> DataFrame:
    """Versions of collection ``name`` (``user_docs``, ``restaurant_docs`` or ``order_docs``)
    after the tie-safe cursor, with the declared nested schema."""
    try:
        docs = (
            spark.read.format(connector)
            .schema(SOURCES[name])
            .option("connection.uri", connection_uri)
            .option("database", database)
            .option("collection", COLLECTIONS[name])
            .load()
        )
    except Exception as error:
        raise RuntimeError(
            f"the '{connector}' Spark connector is not available; read exported collections instead"
        ) from error
    return docs.where(after_pair("update_ts", "_id", after_ts, after_id))
