"""Passages that repeat across documents, found by the hashes of their word windows.

A passage is repeated if one of its windows of least_words words is in an earlier
document too.  So that not every window of every text has to be compared, each
one is first sampled by the least hash of the short runs of words in it: equal
windows have equal samples wherever they stand, and windows side by side mostly
share theirs and form a stretch.  Where all stretches with a sample are equal,
they are compared as a whole; where they differ, window by window.  The first
copy of a passage stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.words import EXACT_WORDS, Spans, mix, spans, text_bytes, text_slices
from cardlake.session import materialize

#: Words that a passage has at least.
PASSAGE_WORDS = 50
#: Words in the runs that sample a window.
SAMPLE_WORDS = 20


def least_of_each(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` values side by side."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _stretches(words: Spans, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of windows and sample of every stretch of windows of ``size`` words."""
    at, _ = words.windows(size)
    if not len(at):
        return at, at, np.zeros(0, np.int64)
    short = min(SAMPLE_WORDS, size)
    first = np.arange(len(words.hashes) - short + 1)
    sample = least_of_each(words.chunk_hashes(first, first + short), size - short + 1)[at].view(np.int64)
    text = words.texts()[at]
    begins = np.flatnonzero(np.append(True, (sample[1:] != sample[:-1]) | (text[1:] != text[:-1])))
    return at[begins], np.diff(np.append(begins, len(at))), sample[begins]


def _occurrence(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """How many equal hashes of its text each hash has before it."""
    key = mix(hashes + mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    begins = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
    out = np.empty(len(key), np.int64)
    out[order] = np.arange(len(key)) - np.repeat(begins, np.diff(np.append(begins, len(key))))
    return out


def samples(documents: DataFrame, size: int) -> DataFrame:
    """(sample, digest, doc_id) of every stretch of windows of ``size`` words."""

    def run(batches):
        for batch, data, bounds in text_slices(batches):
            words = spans(data, bounds, EXACT_WORDS)
            first, count, sample = _stretches(words, size)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[words.texts()[first]]
            digest = words.chunk_hashes(first, first + count + size - 1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (sample, digest, ids)], names=["sample", "digest", "doc_id"])

    return documents.mapInArrow(run, "sample long, digest long, doc_id long")


_PARTS = {"digest": "long", "occurrence": "int", "doc_id": "long", "word": "int", "count": "int", "start": "int", "end": "int"}


def parts(documents: DataFrame, size: int) -> DataFrame:
    """What is compared of ``documents`` (doc_id, text, equal, unequal): stretches with a sample in ``equal``, and each
    window of those with one in ``unequal``.

    ``occurrence`` counts the equal parts before it in its text; ``word`` is its first
    word's number, ``count`` its number of windows, ``start`` and ``end`` are its bytes.
    """

    def run(batches):
        for batch, data, bounds in text_slices(batches):
            words = spans(data, bounds, EXACT_WORDS)
            first, count, sample = _stretches(words, size)
            equal, unequal = (np.isin(sample, batch.column(c).flatten().to_numpy(zero_copy_only=False)) for c in ("equal", "unequal"))
            inside = np.arange(count[unequal].sum()) - np.repeat(np.cumsum(count[unequal]) - count[unequal], count[unequal])
            first = np.concatenate([first[equal], np.repeat(first[unequal], count[unequal]) + inside])
            count = np.concatenate([count[equal], np.ones(len(inside), np.int64)])
            text, last = words.texts()[first], first + count + size - 1
            digest = words.chunk_hashes(first, last)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            columns = [digest.view(np.int64), _occurrence(text, digest), ids[text], first - words.first[text], count,
                       words.starts[first] - bounds[text], words.ends[last - 1] - bounds[text]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c.astype(np.int64 if t == "long" else np.int32)) for c, t in zip(columns, _PARTS.values(), strict=True)],
                names=list(_PARTS))

    return documents.mapInArrow(run, ", ".join(map(" ".join, _PARTS.items())))


def fewest(runs: list[dict]) -> list[dict]:
    """The fewest of ``runs`` that hold all their words; both their first words and their last ones must ascend."""
    out, i = runs[:1], 1
    while i < len(runs):
        while i + 1 < len(runs) and runs[i + 1]["word"] <= out[-1]["last"]:
            i += 1
        out.append(runs[i])
        i += 1
    return out


def repeated_passages(documents: DataFrame, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """(doc_id, start, size, n_words, first_doc_id) for the passages that a document with a smaller id has too.

    Each passage has ``least_words`` words or more, all of them side by side in
    ``first_doc_id`` too.  Every word of a document that lies in such a passage is
    in one of its rows.  Rows of a document overlap where its text follows first one
    earlier document and then another, or repeats itself more often than they do.

    ``start`` and ``size`` are bytes of the UTF-8 text.  White space between words
    doesn't count.  doc_id is expected to be unique; NULL and empty texts have no
    passage.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sampled = materialize(samples(texts, least_words), "repeat-samples")
    shared = (sampled.groupBy("sample")
              .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), (F.min("digest") == F.max("digest")).alias("alike"))
              .where("low < high").select("sample", "alike"))
    wanted = (sampled.select("sample", "doc_id").join(shared, "sample").groupBy("doc_id")
              .agg(*(F.collect_set(F.when(alike, F.col("sample"))).alias(name)
                     for name, alike in (("equal", F.col("alike")), ("unequal", ~F.col("alike"))))))
    found = materialize(parts(texts.join(wanted, "doc_id"), least_words), "repeat-parts")

    # An equal part's n-th occurrence is looked for as the n-th one of an earlier
    # document, so that text which repeats itself is followed from its start on.
    first = (found.groupBy("digest", "occurrence")
             .agg(F.min("doc_id").alias("kept"), F.min_by("word", "doc_id").alias("place"), F.max("doc_id").alias("high"))
             .where("kept < high").drop("high"))
    same = Window.partitionBy("doc_id", "digest").orderBy("occurrence")
    earlier = F.col("kept") < F.col("doc_id")
    copies = (found.join(first, ["digest", "occurrence"], "left").repartition("doc_id")
              .withColumns({"place": F.when(earlier, F.col("place")), "kept": F.when(earlier, F.col("kept"))})
              .withColumns({"place": F.coalesce("place", F.first("place").over(same)),
                            "kept": F.coalesce("kept", F.first("kept").over(same))})
              .where("kept is not null"))
    along = Window.partitionBy("doc_id").orderBy("word")
    follows = ((F.lag(F.col("word") + F.col("count")).over(along) == F.col("word"))
               & (F.lag(F.col("place") + F.col("count")).over(along) == F.col("place"))
               & (F.lag("kept").over(along) == F.col("kept")))
    runs = (copies.withColumn("begins", (~F.coalesce(follows, F.lit(False))).cast("long"))
            .withColumn("run", F.sum("begins").over(along)).groupBy("doc_id", "run")
            .agg(F.min("word").alias("word"), (F.max(F.col("word") + F.col("count")) + (least_words - 1)).alias("last"), F.min("start").alias("start"),
                 F.max("end").alias("end"), F.min("kept").alias("kept")))
    each = runs.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("word", "last", "start", "end", "kept"))).alias("runs"))

    def run(batches):
        for batch in batches:
            rows = [(doc, r["start"], r["end"] - r["start"], r["last"] - r["word"], r["kept"])
                    for doc, own in zip(batch.column("doc_id").to_pylist(), batch.column("runs").to_pylist(), strict=True)
                    for r in fewest(own)]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                             names=["doc_id", "start", "size", "n_words", "first_doc_id"])

    return each.mapInArrow(run, "doc_id long, start int, size int, n_words long, first_doc_id long")


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """``documents`` without the bytes of ``passages``, which may overlap; texts without a passage stay as they are."""
    cuts = "_".join(["cuts", *documents.columns])  # longer than any column's name
    own = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias(cuts))
    joined = documents.join(own, "doc_id", "left").select(*(documents[c] for c in documents.columns), cuts)

    def run(batches):
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            texts = batch.column("text").to_pylist()
            for i, cut in enumerate(batch.column(cuts).to_pylist()):
                if cut:
                    raw, kept, at = data[bounds[i]: bounds[i + 1]].tobytes(), [], 0
                    for part in cut:
                        kept.append(raw[at: part["start"]])
                        at = max(at, part["start"] + part["size"])
                    texts[i] = b"".join([*kept, raw[at:]]).decode()
            place = batch.schema.get_field_index("text")
            batch = batch.set_column(place, "text", pa.array(texts, batch.schema.field(place).type))
            yield batch.select([c for c in batch.schema.names if c != cuts])

    return joined.mapInArrow(run, documents.schema)
