"""Approximate nearest neighbours by counting collisions of single projections.

Every vector is projected onto a number of random directions, and the values of
each direction are kept in a sorted array.  A query opens a window around its own
value in every array and counts in how many of them each vector lies.  Vectors in
enough windows are compared by their true distance.  The windows widen with the
radius searched until the neighbours wanted lie within it.

A vector within the radius lies in a window with the probability that a normal
variable stays within HALF_WIDTH deviations (0.68), independently for each
direction.  So 96 directions and 58 collisions find it with a probability of 0.96,
whatever the data are like.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.vectors import is_finite, matrix, same_width, search_blocks

DIRECTIONS = 96
COLLISIONS = 58
HALF_WIDTH = 1.0
#: How much the radius grows from one widening of the windows to the next.
GROWTH = 1.15
#: Radius of the first windows, as a share of the greatest that the search can need.
START = 0.7
#: Rows of a block, about, whose distances tell where the radius starts.
SAMPLE_ROWS = 1024


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self._directions = np.random.default_rng(1).standard_normal((DIRECTIONS, rows.shape[1]))
        projected = self._directions @ rows.T
        self._order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, self._order, axis=1)
        # Rounding may move equal vectors' projections apart by this much.
        self._slack = 1e-9 * np.abs(projected).max(initial=0.0)

    def nearest(self, own: np.ndarray, queries: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and distances of about the ``count`` nearest rows, nearest first.

        Rows with the query's own id take no part.
        """
        centers = self._directions @ queries.T
        low = np.stack([np.searchsorted(s, c) for s, c in zip(self._sorted, centers, strict=True)])
        high, searches = low, [_Search(self, i, q, count) for i, q in zip(own, queries, strict=True)]
        while any(not s.done for s in searches):
            reach = HALF_WIDTH * np.array([s.radius for s in searches]) + self._slack
            lower = np.stack([np.searchsorted(s, c - reach) for s, c in zip(self._sorted, centers, strict=True)])
            upper = np.stack([np.searchsorted(s, c + reach, "right") for s, c in zip(self._sorted, centers, strict=True)])
            for i, search in enumerate(searches):
                if not search.done:
                    sides = zip(self._order, lower[:, i], low[:, i], high[:, i], upper[:, i], strict=True)
                    search.widen(np.concatenate([part for o, a, b, c, d in sides for part in (o[a:b], o[c:d])]))
            low, high = lower, upper
        return [s.best() for s in searches]


class _Search:
    """One query's search of a block: collisions counted and distances found so far."""

    def __init__(self, index: CollisionIndex, own: int, query: np.ndarray, count: int):
        self._index, self._query, self._count = index, query, count
        self._hits, self._distance = np.zeros(len(index.ids), np.int64), np.full(len(index.ids), np.inf)
        self._waiting = index.ids != own
        self._others = self._waiting.copy()
        self.done = not self._waiting.any()
        # The last neighbour wanted is no farther than it is among a sample of the rows.
        sample = np.flatnonzero(self._waiting)[:: max(1, len(index.ids) // SAMPLE_ROWS)]
        place = min(count, len(sample)) - 1
        self.radius = 0.0 if self.done else float(np.partition(_distances(index.rows[sample], query), place)[place]) * START

    def widen(self, collided: np.ndarray) -> None:
        """Count the rows that the wider windows add, compare those with enough collisions and set the next radius."""
        self._hits += np.bincount(collided, minlength=len(self._hits))
        found = np.flatnonzero(self._waiting & (self._hits >= COLLISIONS))
        self._distance[found] = _distances(self._index.rows[found], self._query)
        self._waiting[found] = False
        self.done = np.count_nonzero(self._distance <= self.radius) >= self._count or not self._waiting.any()
        self.radius = self.radius * GROWTH or np.inf

    def best(self) -> tuple[np.ndarray, np.ndarray]:
        found = np.flatnonzero(self._others & ~self._waiting)
        found = found[np.lexsort((self._index.ids[found], self._distance[found]))[: self._count]]
        return self._index.ids[found], self._distance[found]


def _distances(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(rows - query).sum(axis=1))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): about the ``count`` nearest of ``vectors`` for each of ``queries``.

    Both have the columns vec_id and embedding; others are ignored.  ``score`` is
    the Euclidean distance; ties go to the smaller vec_id.  All of ``vectors`` are
    searched but those with the query's own vec_id.  Vectors that are NULL, zero or
    hold a component that is NULL or not finite take no part.  vec_id is expected to be
    unique: of queries that share one, the least vector is searched for.  An empty
    table gives no rows.  Vectors of different lengths are compared as if the
    shorter one ended in zeros.
    """

    def taking_part(table: DataFrame) -> DataFrame:
        rows = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        return rows.where(is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))

    def answer(block: pa.Table):
        ids, rows = block["vec_id"].to_numpy(), matrix(block["embedding"].combine_chunks())
        indexes: dict[int, CollisionIndex] = {}

        def ask(piece: pa.Table) -> pa.RecordBatch:
            own = piece["vec_id"].to_numpy()
            wide, wanted = same_width(rows, matrix(piece["embedding"].combine_chunks()))
            if wide.shape[1] not in indexes:
                indexes[wide.shape[1]] = CollisionIndex(ids, wide)
            found = indexes[wide.shape[1]].nearest(own, wanted, count)
            near, score = (np.concatenate(x) for x in zip(*found, strict=True))
            return pa.RecordBatch.from_arrays([pa.array(np.repeat(own, [len(f[0]) for f in found])), pa.array(near), pa.array(score)],
                                              names=["query_id", "vec_id", "score"])

        return ask

    wanted = taking_part(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    found = search_blocks(taking_part(vectors), wanted, answer, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
