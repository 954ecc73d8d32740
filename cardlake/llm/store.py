"""Files that tasks write and read themselves, in storage that the whole cluster shares."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from cardlake.session import shared_folder


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI such as file:///x, hdfs://host/x or s3://bucket/x."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder of this run's own below the session's shared checkpoint folder."""
    folder = f"{shared_folder(spark).rstrip('/')}/{purpose}/{uuid.uuid4().hex}"
    system, path = resolve(folder)
    system.create_dir(path, recursive=True)
    return folder


class NewFile:
    """A file under a name that no other attempt of the task uses, so a retry never meets half a file."""

    def __init__(self, folder: str, suffix: str):
        self.name = f"{uuid.uuid4().hex}{suffix}"
        system, path = resolve(f"{folder.rstrip('/')}/{self.name}")
        self._out = system.open_output_stream(path, compression=None)
        self.size = 0

    def write(self, data: bytes) -> int:
        """Append and return where the data begin."""
        at, self.size = self.size, self.size + len(data)
        self._out.write(data)
        return at

    def close(self) -> None:
        self._out.close()


def read_range(uri: str, offset: int, size: int) -> bytes:
    system, path = resolve(uri)
    with system.open_input_file(path) as file:
        return file.read_at(size, offset)


def read_end(uri: str, size: int) -> tuple[bytes, int]:
    """The last ``size`` bytes at most, and the file's length."""
    system, path = resolve(uri)
    with system.open_input_file(path) as file:
        length = file.size()
        return file.read_at(min(size, length), max(0, length - size)), length
