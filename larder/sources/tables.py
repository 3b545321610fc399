"""Source tables exported as Parquet, one file or folder per table, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.schemas import SOURCES


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Deal the rows out round-robin if they are stored as at most half as many splits as the cluster has cores.

    Spark cuts larger inputs into about one split per core, often one or two fewer. Shuffling every
    row would gain nothing there.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def read_source(spark: SparkSession, folder: str, name: str, spread: bool = True) -> DataFrame:
    """Read source table ``name`` from ``folder/name.parquet`` with its declared schema.

    No schema is inferred; filters on cursor columns still reach the Parquet scan. An
    export stored as few splits (one small file, say) is spread over the cores first, so
    parsing and serialising its rows runs in parallel.
    """
    df = spark.read.schema(SOURCES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread_over_cores(df) if spread else df


class SourceFolder:
    """All raw inputs of the warehouse exported to one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCES:
            return read_source(self.spark, self.folder, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.folder, name)
