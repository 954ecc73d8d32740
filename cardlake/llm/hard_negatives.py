"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are exact integer inner products of vectors scaled to whole numbers, so
that ties and windows are the same on every machine.  They are computed as float32
products modulo small primes (``residues``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.residues import product
from cardlake.llm.vectors import is_finite, matrix, same_width, search_blocks

#: What components are multiplied by before they are rounded down.
SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: Least and greatest score of a negative, in hundredths of the positive's.
WINDOW = (50, 95)


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    scaled = np.floor(SCALE * vectors)
    if np.abs(scaled).max(initial=0) >= 1 << 62:
        raise OverflowError("vector components don't fit in 64 bits")
    return scaled.astype(np.int64)


def highest(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest allowed scores of each row, highest first; ties go to the first column."""
    least, every = np.iinfo(np.int64).min, np.arange(len(scores))
    held, rows, columns = np.where(allowed, scores, least), [], []
    for _ in range(count if scores.size else 0):
        best = held.argmax(axis=1)
        there = held[every, best] > least
        rows.append(every[there])
        columns.append(best[there])
        held[every, best] = least
    return (np.concatenate(rows), np.concatenate(columns)) if rows else (np.zeros(0, np.int64),) * 2


def _window(positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest whole score that a negative may have beside each positive score."""
    hundreds, rest = np.divmod(positive, 100)
    return WINDOW[0] * hundreds - (-WINDOW[0] * rest) // 100, WINDOW[1] * hundreds + WINDOW[1] * rest // 100


def _scorer(block: pa.Table):
    """Ids and labels of a block's rows in ascending order of id, and a function for their scores beside anchors."""
    block = block.sort_by("vec_id")
    ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
    rows = whole_numbers(matrix(block["embedding"].combine_chunks()))

    def scores(anchors: pa.Table) -> np.ndarray:
        return product(*same_width(whole_numbers(matrix(anchors["embedding"].combine_chunks())), rows))

    return ids, labels, scores


def _positives_of(block: pa.Table):
    ids, labels, scores = _scorer(block)

    def ask(anchors: pa.Table) -> pa.RecordBatch:
        own, label, found = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), scores(anchors)
        row, column = highest(found, (label[:, None] == labels) & (own[:, None] != ids), POSITIVES)
        return pa.RecordBatch.from_arrays([pa.array(own[row]), pa.array(ids[column]), pa.array(found[row, column])],
                                          names=["anchor_id", "positive_id", "positive_score"])

    return ask


def _negatives_of(block: pa.Table):
    ids, labels, scores = _scorer(block)

    def ask(anchors: pa.Table) -> pa.RecordBatch:
        own, label, found = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), scores(anchors)
        positives = anchors["positives"].combine_chunks()
        first, pairs = positives.offsets.to_numpy() - positives.offsets[0].as_py(), positives.flatten()
        positive, score = (pairs.field(name).to_numpy() for name in ("positive_id", "positive_score"))
        out = []
        for place in range(int(np.diff(first).max(initial=0))):
            having = np.flatnonzero(np.diff(first) > place)
            at, own_scores = first[having] + place, found[having]
            low, high = _window(score[at])
            allowed = (label[having, None] != labels) & (own_scores >= low[:, None]) & (own_scores <= high[:, None])
            row, column = highest(own_scores, allowed, NEGATIVES)
            out.append((own[having][row], positive[at][row], ids[column], score[at][row], own_scores[row, column]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 5
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                          names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    return ask


def hard_negatives(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each of ``anchors``.

    Both tables have the columns vec_id, embedding and label; others are ignored.
    An anchor's positives are the 5 rows of its label that score highest with it.
    Beside each of them stand the 3 highest rows of other labels whose score is 50
    to 95 hundredths of the positive's, or as many as there are.  Ties go to the
    smaller vec_id.  A row whose label or vector is NULL or that holds a component
    which is NULL or not finite takes no part.  vec_id is expected to be unique: of
    anchors that share one, the least row is used, and an anchor's own id is never
    its positive.  An empty table gives no rows.  A shorter vector counts as if it
    ended in zeros.  Vectors so long that a score may not fit in 64 bits raise OverflowError.
    """

    def taking_part(table: DataFrame) -> DataFrame:
        rows = table.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
        return rows.where(F.col("label").isNotNull() & is_finite(F.col("embedding")))

    def first(rows: DataFrame, keys: list[str], score: str, tie: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), tie)
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    rows = taking_part(vectors)
    wanted = taking_part(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    found = search_blocks(rows, wanted, _positives_of, "anchor_id long, positive_id long, positive_score long")
    positives = (first(found, ["anchor_id"], "positive_score", "positive_id", POSITIVES).groupBy("anchor_id")
                 .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    wanted = wanted.join(positives, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = search_blocks(rows, wanted, _negatives_of,
                          "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return (first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
