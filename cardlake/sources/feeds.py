"""Reading the raw payment feeds.

A feed folder holds one Parquet dataset per feed (``<folder>/<feed>.parquet``,
a file or a folder of files).  Feeds are read with their declared schema,
so identifiers stay text and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.schemas import RAW


def feed_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw feed with its declared schema."""
    return spark.read.schema(RAW[name]).parquet(feed_path(source_dir, name))


class Feeds:
    """Lazy access to every raw feed of one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW:
            return read_feed(self.spark, self.source_dir, name)
        raise AttributeError(name)

    def read(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.source_dir, name)
