"""Packing documents into training sequences of one length with little padding.

A document gives full windows and one shorter rest.  Rests are combined by
minimum bin slack: a subset-sum table over the lengths at hand, kept as bits of
an integer, finds the rests that fill a window best.  Only when no set of rests
fills a window exactly is a rest cut to close the gap.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cardlake.llm.tokens import END_ID, encoder

SEQUENCE_TOKENS = 2048
#: Rests that a task combines at a time.
POOL = 8192

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")
Piece = tuple[int, int, bytes, int]  # document, ids before it, ids, ids in the document


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``room`` from below."""
    reached, mask, steps = 1, (1 << room + 1) - 1, []
    for length in sorted(counts, reverse=True):
        left, times = counts[length], 1
        while left and length * times <= room and not reached >> room & 1:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= reached << length * times & mask
            left, times = left - times, 2 * times
        if reached >> room & 1:
            break
    total, taken = reached.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + times
            total -= length * times
    return taken


def fill(rests: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Sequences of ``capacity`` ids from pieces shorter than it; only the last may be shorter."""
    pool: dict[int, list[Piece]] = {}
    for piece in rests:
        pool.setdefault(len(piece[2]) // 4, []).append(piece)

    def take(length: int) -> Piece:
        piece = pool[length].pop()
        if not pool[length]:
            del pool[length]
        return piece

    while pool:
        sequence = [take(max(pool))]
        room = capacity - len(sequence[0][2]) // 4
        for length, times in fullest({k: len(v) for k, v in pool.items() if k <= room}, room).items():
            sequence += [take(length) for _ in range(times)]
            room -= length * times
        if room and pool:  # every piece left is longer than the room: cut one
            doc, start, ids, total = take(max(pool))
            sequence.append((doc, start, ids[: 4 * room], total))
            pool.setdefault(len(ids) // 4 - room, []).append((doc, start + room, ids[4 * room:], total))
        yield sequence


def pack(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document (``doc_id``, ``text``) with its place in a sequence.

    ``tokenizer`` is a tokenizer's JSON definition.  Every document ends with id
    END_ID, so an empty or NULL text is one id long.  Sequences hold ``capacity``
    ids, but for the last of each POOL of rests, which a reader pads.  Rows that
    share a doc_id are packed as documents of their own.
    """

    def run(batches):
        ids_of, end = encoder(tokenizer), np.array([END_ID], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 33
        rests: list[Piece] = []

        def rows(sequences):
            nonlocal number
            columns: list[list] = [[] for _ in range(8)]
            for sequence in sequences:
                offset = 0
                for doc, start, ids, total in sequence:
                    length = len(ids) // 4
                    for column, value in zip(columns, (doc, start, length, zlib.crc32(ids), total, number, offset, ids),
                                             strict=True):
                        column.append(value)
                    offset += length
                number += 1
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:7]), pa.array(columns[7], pa.binary())],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, windows = batch.slice(at, 512), []
                texts = part.column("text").cast(pa.large_binary()).to_pylist()
                for doc, ids in zip(part.column("doc_id").to_pylist(), ids_of.encode(texts), strict=True):
                    ids += end
                    total = len(ids) // 4
                    whole = total - total % capacity
                    windows += [[(doc, i, ids[4 * i: 4 * (i + capacity)], total)] for i in range(0, whole, capacity)]
                    if whole < total:
                        rests.append((doc, whole, ids[4 * whole:], total))
                yield rows(windows)
                if len(rests) >= POOL:
                    yield rows(fill(rests, capacity))
                    rests.clear()
        if rests:
            yield rows(fill(rests, capacity))

    return documents.select("doc_id", "text").mapInArrow(run, SCHEMA)
