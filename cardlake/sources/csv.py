"""CSV sources: delivered files queried in place or loaded into tables.

Delivered feeds are comma- or semicolon-separated text with one header row
and optional double quotes (a quote inside a quoted field is doubled).  The
readers below cover the three ways such files are used:

* ``read_csv_inferred``: query a file in place, letting Spark infer types
  (convenient, but inference turns codes like PIN ``0042`` into 42);
* ``read_csv_typed``: query with a declared schema (identifiers stay text);
* ``read_csv_columns``: read by column position into named staging
  columns and derive the table's columns from them, as a bulk load does.

All three are lazy scans that Spark splits across tasks; nothing is read on
the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.schemas import RAW
from cardlake.sources.records import csv_records

# Dialect of delivered CSV files: header row, double-quote quoting with
# doubled quotes inside quoted fields.
# Surrounding spaces are data and are kept on both write and read.
DELIVERY_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "multiLine": "true",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": ""}
# What the reader yields for a quoted empty field ("") so it stays apart from
# an unquoted empty field (NULL); mapped back to '' right after the scan.
_EMPTY = "\u0001"

# Separator of each delivered feed: the transaction file uses semicolons.
FEED_SEPARATORS = {"transactions": ";"}


def separator(feed: str) -> str:
    return FEED_SEPARATORS.get(feed, ",")


def read_csv_inferred(spark: SparkSession, paths: str | list[str], sep: str = ",") -> DataFrame:
    """Query CSV in place with inferred column types."""
    return spark.read.options(**DELIVERY_OPTIONS).option("sep", sep).option("inferSchema", "true").csv(paths)


def read_csv_text(spark: SparkSession, paths: str | list[str], sep: str = ",") -> DataFrame:
    """Query CSV in place with the header's column names and all values as text."""
    header = spark.read.options(**DELIVERY_OPTIONS).option("sep", sep).csv(paths).columns
    return read_csv_typed(spark, paths, T.StructType([T.StructField(c, T.StringType()) for c in header]), sep)


def read_csv_typed(spark: SparkSession, paths: str | list[str], schema: T.StructType, sep: str = ",",
                   header: bool = True) -> DataFrame:
    """Query CSV in place with a declared schema; the header row is skipped.

    An unquoted empty field reads as NULL and a quoted one ("") as ''.  Several
    tasks read one large file, also if fields hold line breaks.
    """
    options = {k: v for k, v in DELIVERY_OPTIONS.items() if k not in ("header", "multiLine")} | {"sep": sep, "emptyValue": _EMPTY}
    fields = csv_records(spark, paths, header).select(F.from_csv("record", schema.toDDL(), options).alias("fields"))
    text = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    columns = {name: F.col("fields").getField(name) for name in schema.names}
    return fields.select(*[F.when(c == _EMPTY, F.lit("")).otherwise(c).alias(name) if name in text else c.alias(name)
                           for name, c in columns.items()])


def read_csv_columns(spark: SparkSession, paths: str | list[str], columns: list[str], sep: str = ",",
                     derive: dict[str, Callable[[], Column]] | None = None, header: bool = True) -> DataFrame:
    """Read fields by position into ``columns`` (all text), then derive columns.

    ``derive`` maps an output column to an expression over the staged
    fields (for example a parsed date or a constant region tag); staged
    fields whose name starts with ``@`` are dropped after deriving.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    staged = read_csv_typed(spark, paths, schema, sep, header)
    for name, expr in (derive or {}).items():
        staged = staged.withColumn(name, expr())
    return staged.drop(*[c for c in columns if c.startswith("@")])


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write headed CSV in the delivery dialect into a new folder (one file per task)."""
    df.write.mode("errorifexists").options(**DELIVERY_OPTIONS).option("sep", sep).csv(path)


def typed_from_text(staged: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast staged text columns to ``schema``; a value that does not convert becomes NULL."""
    return staged.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) if f.dataType != T.StringType()
                           else F.col(f.name) for f in schema.fields])


class CsvFeeds:
    """The raw feeds delivered as CSV files ``<folder>/<feed>.csv``.

    Each feed is read as text by position and converted to its declared
    schema, so it can stand in for the Parquet feeds in every job.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        schema = RAW[name]
        staged = read_csv_columns(self.spark, f"{self.folder}/{name}.csv", schema.fieldNames(), separator(name))
        return typed_from_text(staged, schema)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW:
            return self.read(name)
        raise AttributeError(name)
