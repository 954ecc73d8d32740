"""Tables that grow while their files are merged."""

from __future__ import annotations

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest

from cardlake.growing import GrowingTable
from cardlake.jobs import streams as jobs
from cardlake.plans import gold as gold_sql
from cardlake.plans import maintenance as maintenance_sql
from cardlake.streaming import jobs as S

from conftest import assert_same_bag, duck_rows, rows_of


def values(table: GrowingTable) -> list[int]:
    return sorted(r.v for r in table.read().collect())


@pytest.fixture
def table(spark):
    return GrowingTable(spark, tempfile.mkdtemp(prefix="growing-") + "/t")


def numbers(spark, *values: int):
    return spark.createDataFrame([(v,) for v in values], "v int")


def test_merged_files_are_fewer_and_hold_the_same_rows(spark, table):
    assert not table.exists
    for v in range(5):
        table.append(numbers(spark, v, v), "stream", v)
    before = table.files
    old = table.read()
    assert table.compact() and table.files < before and values(table) == sorted(2 * list(range(5)))
    assert not table.compact()
    # A reader that started earlier still finds its files until they are removed.
    assert old.count() == 10 and table.remove_superseded(3600) == [] and old.count() == 10
    folders = len(os.listdir(table.location))
    assert table.remove_superseded(0) == [] and len(os.listdir(table.location)) < folders and len(values(table)) == 10


def test_a_batch_that_is_run_again_is_added_once(spark, table):
    for batch in (0, 1, 1, 0):
        table.append(numbers(spark, batch), "stream", batch)
    table.append(numbers(spark, 7))
    table.append(numbers(spark, 7))
    assert values(table) == [0, 1, 7, 7]


def test_rows_that_arrive_during_a_merge_are_kept(spark, table):
    for v in range(3):
        table.append(numbers(spark, v))

    def merge(rows):
        table.append(numbers(spark, 10))
        return rows

    assert table.compact(merge) and values(table) == [0, 1, 2, 10]


def test_of_two_merges_at_once_one_counts(spark, table):
    for v in range(3):
        table.append(numbers(spark, v))

    def merge(rows):
        assert table.compact()
        return rows

    assert not table.compact(merge) and values(table) == [0, 1, 2]


def test_a_merge_that_fails_leaves_the_table(spark, table):
    table.append(numbers(spark, 1))
    table.append(numbers(spark, 2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.compact(lambda rows: rows.selectExpr("CAST(v / (v - v) AS int) AS v"))
    assert values(table) == [1, 2] and table.compact() and values(table) == [1, 2]


def test_files_of_earlier_runs_are_listed_not_removed(spark, table):
    table.append(numbers(spark, 1))
    table.append(numbers(spark, 2))
    later = GrowingTable(spark, table.location)
    assert later.compact()
    listed = later.remove_superseded(0)
    assert len(listed) == 2 and all(os.path.isdir(path) for path in listed)


def test_writers_side_by_side_lose_nothing(spark, table):
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda v: table.append(numbers(spark, v)), range(12)))
    assert values(table) == list(range(12))


def test_stream_jobs_go_on_at_the_same_root(spark, sf001, duck_sf001):
    root = tempfile.mkdtemp(prefix="streams-")
    wanted = {jobs.daily_sales_stream: gold_sql.DAILY_SALES_SQL, jobs.card_updates_stream_merge: maintenance_sql.CARD_UPDATES_MERGE_SQL,
              jobs.transactions_stream_ingest: S.RAW_TRANSACTIONS_SQL}
    for job, sql in wanted.items():
        for _ in range(2):
            assert_same_bag(rows_of(job(spark, sf001, root)), duck_rows(duck_sf001, sql))
