"""Records of CSV files, found by many tasks per file although fields may hold line breaks.

A line break ends a record unless it is inside quotes, that is, after an odd number
of quotes.  A first pass counts the quotes of every block of a file; carried
forward, the counts tell which blocks begin inside a field.  Each block's task then
puts its lines together on its own.  Only records that cross the edge of a block are
joined from their pieces.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_COLUMNS = "record string, file string, block long, begins boolean, ends boolean, header boolean"


def _lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    text = spark.read.option("lineSep", "\n").text(paths)
    return text.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))


def _begin_inside(lines: DataFrame) -> dict[str, dict[int, bool]]:
    """For each block of each file whether it begins inside quotes; one entry a block, as in Spark's own list of splits."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    out: dict[str, dict[int, bool]] = defaultdict(dict)
    inside: dict[str, bool] = defaultdict(bool)
    for row in lines.groupBy("file", "block").agg((F.sum(quotes) % 2 == 1).alias("odd")).orderBy("file", "block").toLocalIterator():
        out[row.file][row.block] = inside[row.file]
        inside[row.file] ^= row.odd
    return dict(out)


def _records(lines: DataFrame, inside: dict[str, dict[int, bool]]) -> DataFrame:
    """Records and, where a block begins or ends inside quotes, pieces of records."""

    def pieces(values: pa.Array, odd: np.ndarray, held: list[str]) -> tuple[list[str], list[str]]:
        """Records that end in these lines, and the lines of one that doesn't; ``odd`` tells where quotes stay open."""
        if not held and not odd.any():
            return values.to_pylist(), []
        out = []
        for line, still in zip(values.to_pylist(), odd.tolist(), strict=True):
            held.append(line)
            if not still:
                out.append("\n".join(held))
                held = []
        return out, held

    def batch_of(records: list[str], file: str, block: int, begun: bool, ends: bool, first: bool) -> pa.RecordBatch:
        n = len(records)
        begins, header = np.ones(n, bool), np.zeros(n, bool)
        begins[:1], header[:1] = not begun, first
        return pa.RecordBatch.from_arrays(
            [pa.array(records, pa.string()), pa.array([file] * n, pa.string()), pa.array([block] * n, pa.int64()),
             pa.array(begins), pa.array(np.full(n, ends)), pa.array(header)], names=["record", "file", "block", "begins", "ends", "header"])

    def run(batches):
        at, held, quoted, begun, first = None, [], False, False, False
        for batch in batches:
            files, blocks = batch.column("file").to_pylist(), batch.column("block").to_numpy()
            edges = np.flatnonzero(np.diff(blocks) != 0) + 1 if len(set(files)) == 1 else [
                i for i in range(1, len(files)) if (files[i], blocks[i]) != (files[i - 1], blocks[i - 1])]
            for start, end in zip([0, *edges], [*edges, len(files)], strict=True):
                if start == end:
                    continue
                if at != (files[start], int(blocks[start])):
                    if held:
                        yield batch_of(["\n".join(held)], *at, begun, False, first)
                    at = (files[start], int(blocks[start]))
                    quoted = begun = inside[at[0]][at[1]]
                    held, first = [], at[1] == 0
                values = batch.column("value").slice(start, end - start)
                odd = (np.cumsum(pc.count_substring(values, '"').to_numpy(zero_copy_only=False)) + quoted) % 2 == 1
                records, held = pieces(values, odd, held)
                quoted = bool(odd[-1])
                if records:
                    yield batch_of(records, *at, begun, True, first)
                    begun = first = False
        if held:
            yield batch_of(["\n".join(held)], *at, begun, False, first)

    return lines.mapInArrow(run, _COLUMNS)


def csv_records(spark: SparkSession, paths: str | list[str], header: bool = True) -> DataFrame:
    """(record) for every record of the files, as written there; with ``header``, without each file's first one.

    Quotes inside fields are doubled.  Empty lines between records are left out.
    """
    lines = _lines(spark, paths)
    inside = _begin_inside(lines)
    out = _records(lines, inside).where("begins AND ends")
    crossed = [file for file, blocks in inside.items() if any(blocks.values())]
    if crossed:
        along = Window.partitionBy("file").orderBy("block", "begins")
        parts = _records(_lines(spark, paths).where(F.col("file").isin(crossed)), inside).where("NOT (begins AND ends)")
        whole = (parts.withColumn("number", F.sum(F.col("begins").cast("int")).over(along)).groupBy("file", "number")
                 .agg(F.sort_array(F.collect_list(F.struct("block", "record"))).alias("parts"), F.max("header").alias("header")))
        out = out.select("record", "header").unionByName(whole.select(F.array_join("parts.record", "\n").alias("record"), "header"))
    if header:
        out = out.where(~F.col("header"))
    # A record ends outside quotes, so a last carriage return belongs to the line break.
    return out.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record <> ''")
