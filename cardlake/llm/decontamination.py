"""Finding benchmark items in documents, allowing for edits.

An item with an error budget of k words is split into k + 1 pieces.  A passage
within the budget must contain one piece unchanged, so only places with such a
piece are compared, with Myers' bit-parallel edit distance over words.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.words import PLAIN_WORDS, spans, text_bytes, text_slices

#: Share of an item's words that may differ.
ERROR_SHARE = 0.2
#: Items with fewer words are found word for word only, and may be in a text by chance.
SHORTEST_ITEM = 8
#: Items that one pass over the documents looks for.
BLOCK_ITEMS = 20_000
_FILTER_BITS = 22


def edit_distance(pattern: list, text: list) -> int:
    """Fewest word edits that turn ``pattern`` into some part of ``text``."""
    where: dict = defaultdict(int)
    for i, word in enumerate(pattern):
        where[word] |= 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << len(pattern) >> 1
    up, down, score = full, 0, len(pattern)
    best = score
    for word in text:
        same = where.get(word, 0)
        vertical = same | down
        same = ((same & up) + up ^ up) | same
        rise, fall = down | full & ~(same | up), up & same
        score += bool(rise & last) - bool(fall & last)
        best = min(best, score)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | full & ~(vertical | rise), rise & vertical
    return best


class _Pieces:
    """The pieces of a block of items, by length."""

    def __init__(self, items: list[tuple[int, str]]):
        data, bounds = text_bytes(pa.array([t and t.lower() for _, t in items], pa.string()))
        found = spans(data, bounds, PLAIN_WORDS)
        self.items = {}
        by_length: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for n, (item, _) in enumerate(items):
            words = found.hashes[found.first[n]: found.first[n + 1]]
            if not len(words):
                continue
            budget = int(len(words) * ERROR_SHARE) if len(words) >= SHORTEST_ITEM else 0
            self.items[n] = (item, words.tolist(), budget)
            cuts = np.linspace(0, len(words), budget + 2).astype(int)
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                by_length[end - start].append((n, start, found.first[n] + start))
        self.lengths = []
        for length, pieces in by_length.items():
            at, hashes = found.windows(length)
            own = hashes[np.searchsorted(at, [p[2] for p in pieces])]
            order = np.argsort(own, kind="stable")
            likely = np.zeros(1 << _FILTER_BITS, bool)
            likely[own & np.uint64((1 << _FILTER_BITS) - 1)] = True
            self.lengths.append((length, own[order], [pieces[i][:2] for i in order], likely))

    def leaks(self, data: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], int]:
        """Distance for each (text, item) within the item's budget."""
        words, places = spans(data, bounds, PLAIN_WORDS), set()
        texts = words.texts()
        for length, hashes, pieces, likely in self.lengths:
            at, here = words.windows(length)
            maybe = np.flatnonzero(likely[here & np.uint64((1 << _FILTER_BITS) - 1)])
            low, high = np.searchsorted(hashes, here[maybe]), np.searchsorted(hashes, here[maybe], "right")
            for i in np.flatnonzero(high > low):
                word = int(at[maybe[i]])
                places.update((int(texts[word]), n, word - start) for n, start in pieces[low[i]: high[i]])
        out: dict[tuple[int, int], int] = {}
        for text, n, start in places:
            _, pattern, budget = self.items[n]
            if out.get((text, n)) == 0:
                continue
            begin = max(start - budget, int(words.first[text]))
            end = min(start + len(pattern) + budget, int(words.first[text + 1]))
            away = edit_distance(pattern, words.hashes[begin:end].tolist())
            if away <= budget:
                out[text, n] = min(away, out.get((text, n), away))
        return out


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, distance, item_words) for each item that a document holds within its budget.

    Words are runs of letters and digits, compared without case.  Items are held
    in memory BLOCK_ITEMS at a time and each block is looked for in all documents,
    so a benchmark of any size is whole.  ``item_words`` lets callers decide whether
    a short item counts as a leak.  NULL and empty texts hold nothing;
    repeated rows of either table give repeated results.
    """
    blocks = -(-benchmark.count() // BLOCK_ITEMS) or 1
    schema = "doc_id long, item_id long, distance long, item_words long"
    found = None
    for block in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = [(r.item_id, r.text) for r in own.select(F.col("item_id").cast("long"), "text").collect()]

        def run(batches, items=items):
            pieces = _Pieces(items)
            for batch, data, bounds in text_slices(batches):
                ids = batch.column("doc_id").to_pylist()
                hits = [(ids[text], pieces.items[n][0], away, len(pieces.items[n][1]))
                        for (text, n), away in sorted(pieces.leaks(data, bounds).items())]
                yield pa.RecordBatch.from_arrays([pa.array([h[i] for h in hits], pa.int64()) for i in range(4)],
                                                 names=["doc_id", "item_id", "distance", "item_words"])

        part = documents.select(F.col("doc_id").cast("long"), F.lower("text").alias("text")).mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    return found
