"""Hashing of words, lines and word windows, a whole Arrow batch at a time.

A span's hash is a polynomial over its bytes.  Prefix sums give the hash of any
span of a batch without a loop over words, and equal spans have equal hashes in
every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def byte_values(separators: bytes = SPACES, fold_case: bool = False) -> np.ndarray:
    """The value of each byte in a hash; 0 for separators.  ``fold_case`` reads A-Z as a-z."""
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    values = mix(codes + np.uint64(1))
    values[list(separators)] = 0
    return values


EXACT_WORDS = byte_values()
FOLDED_WORDS = byte_values(fold_case=True)
LINES = byte_values(b"\n")
# Letters and digits only: all other ASCII characters separate words.
PLAIN_WORDS = byte_values(bytes(c for c in range(128) if not chr(c).isalnum()), fold_case=True)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _UNBASE)):
            table = np.full(max(n, SLICE_BYTES), base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Spans:
    """Words (or lines) of a batch of texts, in order.

    ``first[i]`` is the index of text i's first span; ``starts`` and ``ends``
    are byte positions in the batch.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def texts(self) -> np.ndarray:
        """The text that each span lies in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First span and hash of every run of ``size`` spans inside one text."""
        count = len(self.hashes) - size + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        text = self.texts()
        at = np.flatnonzero(text[size - 1:] == text[:count])
        return at, self.chunk_hashes(at, at + size)

    def chunk_hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the spans from each ``first`` up to its ``last``."""
        return _span_hashes(self.hashes, first, last)


def spans(data: np.ndarray, bounds: np.ndarray, values: np.ndarray) -> Spans:
    """Maximal runs of bytes whose value isn't 0; ``bounds`` are the texts' limits in ``data``."""
    inside = (values != 0)[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Spans(_span_hashes(values[data], starts, ends), starts, ends, np.searchsorted(starts, bounds))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and limits of a text column; NULL reads as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return content[bounds[0]: bounds[-1]], bounds - bounds[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches cut so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, bounds = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at), data[bounds[at]: bounds[end]], bounds[at: end + 1] - bounds[at]
            at = end


def sums_by_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many positions of each text are set."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]
