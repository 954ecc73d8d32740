"""Small states that are replaced in one step: which delivery is current, which files make up a table.

A state is a JSON object in a numbered file, and the highest number counts.  The
file appears under its number by one rename, so readers see a state as a whole or
not at all, and of two writers that start from the same state only one succeeds.
Older states stay; they are a few bytes each.
"""

from __future__ import annotations

import json
import threading
import uuid

from pyspark.sql import SparkSession

# Some local file systems check for an existing name and rename in two steps.
_ONE_WRITER = threading.Lock()


class StateLog:
    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._folder = folder.rstrip("/")
        self._fs = self._path("").getFileSystem(self._conf)

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}" if name else self._folder)

    def latest(self) -> tuple[int, dict]:
        """Number and content of the newest state; (0, {}) if there is none."""
        if not self._fs.exists(self._path("")):
            return 0, {}
        names = [s.getPath().getName() for s in self._fs.listStatus(self._path(""))]
        number = max((int(n) for n in names if n.isdigit()), default=0)
        if not number:
            return 0, {}
        stream = self._fs.open(self._path(f"{number:012d}"))
        try:
            return number, json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
        finally:
            stream.close()

    def follow(self, number: int, state: dict) -> bool:
        """Write ``state`` as the one after ``number``; False if another writer was first."""
        draft = self._path(f"_draft-{uuid.uuid4().hex}")
        out = self._fs.create(draft, False)
        out.write(bytearray(json.dumps(state).encode("utf-8")))
        out.close()
        files = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), self._conf)
        refuse_existing = self._jvm.java.lang.reflect.Array.newInstance(
            self._jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename"), 0)
        target = self._path(f"{number + 1:012d}")
        with _ONE_WRITER:
            if self._fs.exists(target):
                self._fs.delete(draft, False)
                return False
            files.rename(self._fs.makeQualified(draft), self._fs.makeQualified(target), refuse_existing)
        return True

    def change(self, step) -> dict:
        """Replace the state by ``step(state)``, again from the start if another writer was first; None leaves it."""
        while True:
            number, state = self.latest()
            new = step(state)
            if new is None:
                return state
            if self.follow(number, new):
                return new
