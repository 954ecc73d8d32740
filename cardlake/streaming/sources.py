"""Streaming reads of the raw feeds.

A feed arrives as Parquet files in a landing folder.  A feed stored as a
folder is streamed from that folder; a feed stored as a single file is
streamed from its parent folder with a file-name filter, so new files named
like it are picked up as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.schemas import RAW
from cardlake.sources.feeds import feed_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_feed(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed ``name`` as a streaming DataFrame with its declared schema."""
    reader = spark.readStream.schema(RAW[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = feed_path(source_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(source_dir)
