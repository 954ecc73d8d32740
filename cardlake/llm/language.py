"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent character n-grams in order.  A
document gets the language whose profile puts the document's own most frequent
n-grams nearest to where the document has them (the out-of-place distance).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.words import text_slices

UNDETERMINED = "und"
PROFILE_SIZE = 400
LONGEST = 3


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space."""
    table = np.full(0x110000, 32, np.uint64)
    for code in range(0x110000):
        if (letter := chr(code)).isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def _ngrams(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Per text, its n-grams of 1 to LONGEST letters, with one space around words."""
    codes = _letters()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
    for start, end in zip(starts[:-1], starts[1:], strict=True):
        text = np.concatenate([[np.uint64(32)], codes[start:end], [np.uint64(32)]])
        text = text[np.concatenate([[True], (text[1:] != 32) | (text[:-1] != 32)])]
        grams, runs = [text[text != 32]], text
        for size in range(2, LONGEST + 1):
            runs = (runs[:-1] << np.uint64(21)) | text[size - 1:]
            grams.append(runs)
        yield np.concatenate(grams) if len(text) > 1 else text[:0]


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each ``lang`` over all rows (columns ``text``, ``lang``).

    Rows without a language are left out.  Equally frequent n-grams are ordered
    by their code points.  The result holds ``size`` numbers per language.
    """

    def count(batches):
        for batch, data, bounds in text_slices(batches):
            by_lang: dict[str, list[np.ndarray]] = {}
            for lang, grams in zip(batch.column("lang").to_pylist(), _ngrams(data, bounds), strict=True):
                by_lang.setdefault(lang, []).append(grams)
            for lang, grams in by_lang.items():
                found, counts = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(counts)],
                    names=["lang", "gram", "n"])

    counts = (labelled.where("lang IS NOT NULL").select("text", "lang")
              .mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r.lang, r.rank)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def identify(documents: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to rows with a ``text``.

    ``score`` is 1 for a text that ranks its n-grams as the profile does and 0
    for one that shares none.  A text that is NULL or has no letter is ``und``
    with score 0.  Equal distances go to the language that sorts first; with no
    profile at all every text is ``und``.  Columns of those names are replaced.
    """
    size = max(map(len, profiles.values()), default=0)
    langs = sorted(profiles)
    grams = np.array(sorted({g for p in profiles.values() for g in p}), np.uint64)
    ranks = np.full((len(grams) + 1, len(langs)), size, np.int32)
    for column, lang in enumerate(langs):
        ranks[np.searchsorted(grams, np.array(profiles[lang], np.uint64)), column] = np.arange(len(profiles[lang]))

    def predict(text: np.ndarray) -> tuple[str, float]:
        if not len(text) or not langs:
            return UNDETERMINED, 0.0
        found, counts = np.unique(text, return_counts=True)
        top = found[np.argsort(-counts, kind="stable")[:size]]
        at = np.searchsorted(grams, top)
        at[grams[np.minimum(at, len(grams) - 1)] != top] = len(grams)
        there = ranks[at]
        away = np.where(there == size, size, np.abs(there - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(np.argmin(away))
        return langs[best], 1 - float(away[best]) / (size * len(top))

    def run(batches):
        for batch, data, bounds in text_slices(batches):
            found = [predict(text) for text in _ngrams(data, bounds)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])

    rest = documents.drop("lang_pred", "score")
    schema = rest.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return rest.mapInArrow(run, schema)
