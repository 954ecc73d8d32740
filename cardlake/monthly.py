"""Fact tables stored by month, of which single months can be rewritten.

The state of a table names the folder of each month.  A rewrite puts the changed
months into new folders and then changes the state in one step: unchanged months
aren't touched, and readers see all of a rewrite or nothing.  Replaced folders stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardlake.state import StateLog

MONTH = "sale_month"


class MonthlyTable:
    """Rows with a date column ``sale_month``; rows without a month are a month of their own."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self.location = spark, location.rstrip("/")
        self._log = StateLog(spark, f"{self.location}/_state")

    def state(self) -> dict:
        """``folders`` of the months and the ``schema``."""
        return self._log.latest()[1]

    def read(self, state: dict | None = None) -> DataFrame:
        """The current rows, or those of a state that isn't current (yet, or any more)."""
        state = state or self.state()
        schema = T.StructType.fromJson(state["schema"])
        if not state["folders"]:
            return self._spark.createDataFrame([], schema)
        paths = [f"{self.location}/{folder}" for folder in state["folders"].values()]
        return self._spark.read.schema(schema).option("basePath", self.location).parquet(*paths).select(*schema.fieldNames())

    def write(self, rows: DataFrame, instead_of: list | None = None) -> dict:
        """Store ``rows`` and return the state that has them, for ``publish``.

        They replace the months ``instead_of`` (dates or None), else the whole table.
        A busy month is split over several tasks.
        """
        written = f"written=w{uuid.uuid4().hex}"
        order = [MONTH, "timestamp", "transaction_id"]
        (rows.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").partitionBy(MONTH)
         .parquet(f"{self.location}/{written}"))
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.location}/{written}")
        files = path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration())
        months = [s.getPath().getName() for s in files.listStatus(path) if s.isDirectory()]
        replaced = {f"{MONTH}={month or '__HIVE_DEFAULT_PARTITION__'}" for month in instead_of or []}
        kept = {} if instead_of is None else {m: f for m, f in self.state()["folders"].items() if m not in replaced}
        return {"schema": rows.schema.jsonValue(), "folders": kept | {month: f"{written}/{month}" for month in months}}

    def publish(self, state: dict, after: dict) -> None:
        """Make ``state`` current; an error if the table is no longer as it was ``after``."""
        number, current = self._log.latest()
        if current != after or not self._log.follow(number, state):
            raise RuntimeError(f"{self.location} was changed by another job")
