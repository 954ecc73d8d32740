"""Vector searches against brute force, on random vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlake.llm import hard_negatives, vectors
from cardlake.llm.nearest import CollisionIndex, nearest_neighbours
from cardlake.llm.residues import product

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score string"


def clouds(count: int, columns: int, seed: int = 1) -> np.ndarray:
    """Points around a few centers, so that near and far ones differ little in distance."""
    random = np.random.default_rng(seed)
    centers = random.standard_normal((5, columns))
    return (centers[random.integers(0, 5, count)] + random.standard_normal((count, columns))).astype(np.float32)


def odd_rows(count: int = 300) -> list[tuple]:
    """Vectors with labels; NULL, empty, zero, infinite and repeated ones among them, and columns named like results."""
    rows = [(i, v.tolist(), i % 3, "a", "b") for i, v in enumerate(clouds(count, 16))]
    rows += [(1000, None, 1, None, None), (1001, [], 1, None, None), (1002, [0.0] * 16, 1, None, None),
             (1003, [1.0, None], 1, None, None), (1004, [float("inf")] * 16, 1, None, None), (1005, [float("nan")] * 16, 1, None, None)]
    return rows + [(2000 + i, rows[0][1], 0, None, None) for i in range(15)] + [(3000, rows[1][1], None, None, None)]


def test_index_finds_nearly_all_neighbours():
    rows = clouds(5000, 32)
    found, right = CollisionIndex(np.arange(5000), rows.astype(float)).nearest(np.arange(40), rows[:40].astype(float), 10), 0
    for own, (near, distance) in enumerate(found):
        exact = np.sqrt(np.square(rows.astype(float) - rows[own]).sum(axis=1))
        exact[own] = np.inf
        assert np.array_equal(distance, exact[near]) and np.array_equal(distance, np.sort(distance))
        right += len(set(near) & set(np.argsort(exact)[:10]))
    assert right >= 0.95 * 400


def test_neighbours_of_odd_rows(spark):
    rows = odd_rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0"), 10).collect()
    taking = {r[0]: np.array(r[1], np.float32).astype(float) for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])}
    right = 0
    for own in [i for i in taking if i % 50 == 0]:
        mine = sorted((r for r in found if r.query_id == own), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        exact = {i: float(np.sqrt(np.square(v - taking[own]).sum())) for i, v in taking.items() if i != own}
        assert [(r.score, r.vec_id) for r in mine] == sorted((exact[r.vec_id], r.vec_id) for r in mine)
        right += len({r.vec_id for r in mine} & set(sorted(exact, key=lambda i: (exact[i], i))[:10]))
    assert {r.query_id for r in found} == {i for i in taking if i % 50 == 0}
    assert right >= 0.9 * len(found)
    # Fifteen copies of one vector: the ten with the smallest ids.
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0] == list(range(2000, 2010))


def test_fewer_rows_than_neighbours_and_empty_tables(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)], 0, None, None) for i in range(4)], SCHEMA)
    found = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in nearest_neighbours(table, table.where("vec_id = 0")).collect())
    assert found == [(0, 1, 1, 1.0), (0, 2, 2, 2.0), (0, 3, 3, 3.0)]
    assert nearest_neighbours(table.limit(0), table).isEmpty() and nearest_neighbours(table, table.limit(0)).isEmpty()
    assert hard_negatives.hard_negatives(table.limit(0), table).isEmpty()


@pytest.mark.parametrize("columns, largest", [(1, 5), (64, 256), (5000, 1000), (3, 1 << 30), (64, 1 << 27)])
def test_residue_products_are_exact(columns, largest):
    random = np.random.default_rng(columns)
    a, b = (random.integers(-largest, largest + 1, (n, columns)) for n in (7, 9))
    assert product(a, b).tolist() == (a.astype(object) @ b.T.astype(object)).tolist()


def test_products_beyond_64_bits_are_refused():
    with pytest.raises(OverflowError):
        product(np.full((1, 4), 1 << 40), np.full((1, 4), 1 << 40))


def brute_negatives(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    whole = {i: (label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v, label, *_ in rows
             if v is not None and label is not None and None not in v and np.isfinite(v).all()}
    out = []
    for a in sorted(anchors & whole.keys()):
        label, own = whole[a]
        ranked = sorted((-sum(x * y for x, y in zip(own, v, strict=False)), i) for i, (_, v) in whole.items() if i != a)
        for p, i in [(s, i) for s, i in ranked if whole[i][0] == label][:5]:
            fit = [(s, j) for s, j in ranked if whole[j][0] != label and 50 * -p <= 100 * -s <= 95 * -p]
            out += [(a, i, rank, j, -p, -s) for rank, (s, j) in enumerate(fit[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [vectors.BLOCK_BYTES, 1000])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(vectors, "BLOCK_BYTES", block_bytes)
    rows = odd_rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.hard_negatives(table, table.where(F.col("vec_id") % 20 == 0)).collect()
    assert sorted(map(tuple, found)) == brute_negatives(rows, {r[0] for r in rows if r[0] % 20 == 0})
