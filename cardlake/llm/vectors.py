"""Searching all rows of a vector table for a set of query vectors, block by block.

The queries are stored once in the shared folder.  Every task holds one block of
the table at a time and reads the queries in pieces, so neither a task nor the
driver ever holds all queries or more than a block, and the table isn't shuffled.
Each block answers with its few best rows for a query, which Spark then merges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.store import resolve
from cardlake.session import materialize

#: Bytes of a block's vectors, as doubles.
BLOCK_BYTES = 32 << 20
#: Queries that a task reads at a time.
QUERY_ROWS = 64


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and each of its components is a finite number."""
    plain = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(plain, F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors as the rows of a matrix; a shorter vector ends in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one, filled with zeros."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) if x.shape[1] < width else x for x in (a, b))


def _blocks(batches: Iterator[pa.RecordBatch], vector: str, most: int) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            width = max(1, batch.column(vector).flatten().nbytes // batch.num_rows)
            part = batch.slice(at, max(1, (most - size) // width))
            held.append(part)
            size, at = size + part.num_rows * width, at + part.num_rows
            if size + width > most:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def search_blocks(rows: DataFrame, queries: DataFrame, answer: Callable[[pa.Table], Callable[[pa.Table], pa.RecordBatch]],
                  schema: str, vector: str = "embedding") -> DataFrame:
    """What ``answer(block)(piece)`` returns for every block of ``rows`` and every piece of ``queries``."""
    files = materialize(queries, "vector-queries").inputFiles()

    def run(batches):
        for block in _blocks(batches, vector, BLOCK_BYTES):
            ask = answer(block)
            for file in files:
                system, path = resolve(file)
                with system.open_input_file(path) as source:
                    for piece in pq.ParquetFile(source).iter_batches(QUERY_ROWS):
                        if piece.num_rows:
                            yield ask(pa.Table.from_batches([piece]))

    return rows.mapInArrow(run, schema)
