"""Tables built anew from every full delivery, at one lasting root.

Each delivery has a folder for its build, which also holds the record of finished
stages: a build that stopped goes on where it was, and the next delivery starts
from nothing.  Readers see the tables of the current delivery.  It changes in one
step, after everything has been built, so a failed build leaves the last complete
tables as they are.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cardlake.sources.feeds import feed_path
from cardlake.state import StateLog
from cardlake.storage import TableStore


class Deliveries:
    def __init__(self, spark: SparkSession, root: str):
        self._spark, self.root = spark, root.rstrip("/")
        self._current = StateLog(spark, f"{self.root}/_current")
        #: Files for others, at paths that stay the same.
        self.exports = TableStore(spark, f"{self.root}/exports")

    def build(self, delivery: str) -> TableStore:
        """Tables and finished stages of a delivery's build."""
        return TableStore(self._spark, f"{self.root}/builds/{delivery}")

    @property
    def current(self) -> str | None:
        return self._current.latest()[1].get("delivery")

    def switch(self, delivery: str) -> None:
        self._current.change(lambda state: None if state.get("delivery") == delivery else {"delivery": delivery})

    def read(self, name: str) -> DataFrame:
        """A table of the current delivery."""
        if self.current is None:
            raise FileNotFoundError(f"no delivery has been built completely under {self.root}")
        return self.build(self.current).read(name)


def delivery_of(spark: SparkSession, source_dir: str, feeds: tuple[str, ...]) -> str:
    """A name for what a feed folder holds now; it changes when files are replaced, added or removed."""
    jvm, conf, parts = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration(), []
    for name in feeds:
        path = jvm.org.apache.hadoop.fs.Path(feed_path(source_dir, name))
        files = path.getFileSystem(conf)
        summary = files.getContentSummary(path)
        parts.append((name, files.getFileStatus(path).getModificationTime(), summary.getFileCount(), summary.getLength()))
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]
