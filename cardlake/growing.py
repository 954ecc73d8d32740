"""Tables that writers append to while another job merges their small files.

The state of a table names the folders that hold its rows.  An append or a merge
writes a folder of its own and then changes the state in one step, so a reader sees
each row exactly once at any time, and a merge doesn't lose what arrived meanwhile.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardlake.state import StateLog

#: Size of the files that a merge writes, about.  Files of at least half of it stay as they are.
FILE_BYTES = 256 << 20


class GrowingTable:
    def __init__(self, spark: SparkSession, location: str):
        self._spark, self.location = spark, location.rstrip("/")
        self._state = StateLog(spark, f"{self.location}/_state")
        self._made: set[str] = set()

    def _folder(self, name: str):
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.location}/{name}")
        return path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()), path

    def _write(self, rows: DataFrame, files: int | None = None) -> tuple[str, dict]:
        """Name and size of a new folder with ``rows``."""
        name = f"rows-{uuid.uuid4().hex}"
        self._made.add(name)
        (rows if files is None else rows.coalesce(files)).write.mode("errorifexists").parquet(f"{self.location}/{name}")
        system, path = self._folder(name)
        parts = [s.getLen() for s in system.listStatus(path) if s.getPath().getName().startswith("part-")]
        return name, {"files": len(parts), "bytes": sum(parts)}

    def _discard(self, name: str) -> None:
        system, path = self._folder(name)
        system.delete(path, True)

    @property
    def exists(self) -> bool:
        return self._state.latest()[0] > 0

    @property
    def files(self) -> int:
        """How many files hold the current rows."""
        return sum(p["files"] for p in self._state.latest()[1].get("parts", {}).values())

    def read(self) -> DataFrame:
        number, state = self._state.latest()
        if not number:
            raise FileNotFoundError(f"nothing has been written to {self.location}")
        schema = T.StructType.fromJson(state["schema"])
        return self._spark.read.schema(schema).parquet(*(f"{self.location}/{name}" for name in state["parts"]))

    def append(self, rows: DataFrame, writer: str | None = None, batch: int = 0) -> None:
        """Add rows.  A batch that ``writer`` has added already, as after a restart, is left out."""

        def written(state: dict) -> bool:
            return writer is not None and state.get("written", {}).get(writer, -1) >= batch

        if written(self._state.latest()[1]):
            return
        name, size = self._write(rows)

        def add(state: dict) -> dict | None:
            if written(state):
                return None
            own = {} if writer is None else {writer: batch}
            return state | {"schema": rows.schema.jsonValue(), "parts": state.get("parts", {}) | {name: size},
                            "written": state.get("written", {}) | own}

        if name not in self._state.change(add)["parts"]:
            self._discard(name)

    def compact(self, merge: Callable[[DataFrame], DataFrame] | None = None) -> bool:
        """Put the rows of small files into fewer, larger ones; True if that changed the table.

        With ``merge``, all rows up to now are replaced by what it makes of them.
        Rows that arrive meanwhile stay as they are.
        """
        _, state = self._state.latest()
        parts = {n: p for n, p in state.get("parts", {}).items() if merge or 2 * p["bytes"] < FILE_BYTES * p["files"]}
        files = -(-sum(p["bytes"] for p in parts.values()) // FILE_BYTES)
        if len(parts) <= 1 if merge else sum(p["files"] for p in parts.values()) <= max(1, files):
            return False
        schema = T.StructType.fromJson(state["schema"])
        rows = self._spark.read.schema(schema).parquet(*(f"{self.location}/{name}" for name in parts))
        name, size = self._write(merge(rows) if merge else rows, max(1, files))

        def swap(state: dict) -> dict | None:
            if not parts.keys() <= state["parts"].keys():
                return None  # another merge was first
            kept = {n: p for n, p in state["parts"].items() if n not in parts}
            old = state.get("superseded", []) + [[n, time.time()] for n in parts]
            return state | {"parts": {name: size} | kept, "superseded": old}

        if name in self._state.change(swap)["parts"]:
            return True
        self._discard(name)
        return False

    def remove_superseded(self, retention_seconds: float) -> list[str]:
        """Remove the files that merges replaced longer ago than ``retention_seconds``, which readers may still need.

        Only those that this object has written are removed.  The paths of others, of
        earlier runs, are returned for whoever looks after the storage.
        """
        due = [n for n, at in self._state.latest()[1].get("superseded", []) if at <= time.time() - retention_seconds]
        own = [n for n in due if n in self._made]
        if own:
            self._state.change(lambda state: state | {"superseded": [s for s in state["superseded"] if s[0] not in own]})
        for name in own:
            self._discard(name)
        return [f"{self.location}/{n}" for n in due if n not in self._made]
