"""Versioned Parquet tables under one root folder.

Each table is a folder; every full replacement writes a new version
sub-folder and becomes visible only once Spark has committed it (the
``_SUCCESS`` marker).  A failed or interrupted write therefore leaves the
previous version readable, and re-running a replacement is idempotent.
Appends go into the current version through Spark's commit protocol.

Paths go through the Hadoop FileSystem API, so the root can be any store
Spark reads (HDFS, object stores, local disk).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardlake.state import StateLog

VERSION_PREFIX = "version-"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers -------------------------------------------
    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def write_marker(self, path: str, text: str) -> None:
        """Create (or replace) a small text file, e.g. a stage completion record."""
        fs, p = self._path(path)
        out = fs.create(p, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def marker_exists(self, path: str) -> bool:
        return self._exists(path)

    # -- tables ---------------------------------------------------------
    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        base = self.location(name)
        return [v for v in self._children(base)
                if v.startswith(VERSION_PREFIX) and self._exists(f"{base}/{v}/_SUCCESS")]

    def current(self, name: str) -> str | None:
        versions = self.versions(name)
        if not versions:
            return None
        path = f"{self.location(name)}/{versions[-1]}"
        shared = StateLog(self.spark, f"{path}/_shared").latest()[1]
        return f"{self.root}/{shared['path']}" if shared else path

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def _new_version(self, name: str) -> str:
        """Path of the next version folder: a number above every existing one.

        The number orders versions even when several are written within
        the same second; the random suffix keeps concurrent writers apart.
        """
        numbers = [int(v[len(VERSION_PREFIX):].split("-")[0]) for v in self._children(self.location(name))
                   if v.startswith(VERSION_PREFIX) and v[len(VERSION_PREFIX):].split("-")[0].isdigit()]
        number = max(numbers, default=0) + 1
        stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime())
        return f"{self.location(name)}/{VERSION_PREFIX}{number:08d}-{stamp}-{uuid.uuid4().hex[:12]}"

    def replace_csv(self, df: DataFrame, name: str, options: dict[str, str]) -> str:
        """Replace the folder ``location(name)`` by ``df`` as CSV text; returns its path, which stays the same.

        The files are written elsewhere first and the complete folder is renamed,
        so a failed write leaves the old files.  The old folder is kept under
        ``_replaced``.  Row order inside and across the files follows ``df``'s order.
        """
        path, mark = self.location(name), uuid.uuid4().hex[:12]
        staged = f"{self.root}/_staged/{name}-{mark}"
        df.write.mode("errorifexists").options(**options).csv(staged)
        old = f"{self.root}/_replaced/{name}-{time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{mark}"
        replaced = self._exists(path)
        if replaced:
            self._rename(path, old)
        try:
            self._rename(staged, path)
        except OSError:
            if replaced:
                self._rename(old, path)
            raise
        return path

    def _rename(self, source: str, target: str) -> None:
        fs, from_ = self._path(source)
        _, to = self._path(target)
        fs.mkdirs(to.getParent())
        if not fs.rename(from_, to):
            raise OSError(f"can't rename {source} to {target}")

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None, as_dealt: bool = False) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return it read back.

        ``partition_by`` writes one folder per value.  Rows are first
        range-partitioned on the partition columns followed by
        ``sort_within``, so each task writes a contiguous slice (few files
        per folder) and a busy day or a dominant company is split across
        tasks instead of landing in one.  ``sort_within`` orders the rows
        inside each file, which gives tight min/max statistics per row group.
        With ``as_dealt`` the rows already lie in such slices, sorted, and are
        written as they come.
        """
        path = self._new_version(name)
        out = df
        if partition_by and not as_dealt:
            keys = [*partition_by, *(sort_within or [])]
            out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
        elif sort_within:
            out = out.sortWithinPartitions(*sort_within)
        writer = out.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def share(self, name: str, table: str, partition: str) -> DataFrame:
        """Make one partition of the current version of ``table`` the new version of ``name``, without a copy.

        ``partition`` is the partition's folder, such as ``day=2024-12-31``.  Rows appended to
        either table later are in both.
        """
        source = f"{self.current(table)}/{partition}"
        version = self._new_version(name)
        StateLog(self.spark, f"{version}/_shared").follow(0, {"path": source.removeprefix(f"{self.root}/")})
        self.write_marker(f"{version}/_SUCCESS", "")
        return self.spark.read.parquet(source)

    def declare(self, name: str, schema: T.StructType) -> DataFrame:
        """Create ``name``, or create it anew, as an empty table with these columns."""
        return self.replace(self.spark.createDataFrame([], schema), name)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Add rows to the current version (creates the table if absent)."""
        path = self.current(name)
        if path is None:
            return self.replace(df, name)
        df.write.mode("append").parquet(path)
        return self.spark.read.parquet(path)

    def publish(self, name: str, database: str, table: str | None = None) -> str:
        """Expose the current version of ``name`` as catalog table ``database.table``.

        The catalog entry is an external table pointing at the version
        folder; publishing again after a replacement moves it to the new
        version.  If the columns have changed, the entry is declared anew; the
        files of an external table stay.  A table that the catalog itself
        manages is never replaced.  Day partitions of a partitioned table are
        registered from its folders.
        """
        path = self.current(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        qualified = f"{database}.{table or name}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        partitions = [c for c in self._children(path) if "=" in c]
        fields = [(f.name, f.dataType.simpleString()) for f in self.spark.read.parquet(path).schema.fields]
        columns = ", ".join(f"`{column}` {kind}" for column, kind in fields)
        if self.spark.catalog.tableExists(qualified):
            if self.spark.catalog.getTable(qualified).tableType != "EXTERNAL":
                raise ValueError(f"{qualified} is a table of its own, not a published one")
            if [(c.name, c.dataType) for c in self.spark.catalog.listColumns(qualified)] != fields:
                self.spark.sql(f"DROP TABLE {qualified}")
        partition_clause = ""
        if partitions:
            partition_clause = f" PARTITIONED BY ({partitions[0].split('=')[0]})"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({columns}) USING parquet"
                       f"{partition_clause} LOCATION '{path}'")
        self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        if partitions:
            self.spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(qualified)
        return qualified
