"""Deliveries built one after the other at one root, their lasting names and paths, and stored views."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardlake.deliveries import Deliveries, delivery_of
from cardlake.jobs import gold as gold_jobs
from cardlake.jobs import reports as report_jobs
from cardlake.jobs import tables as jobs
from cardlake.plans import medallion as MD
from cardlake.plans import reports as R
from cardlake.schemas import FEEDS
from cardlake.sources.csv import read_csv_typed
from cardlake.sources.feeds import Feeds
from cardlake.state import StateLog
from cardlake.storage import TableStore

from conftest import assert_same_bag, rows_of


class Delivery:
    """Feeds whose transactions are those of one half of the ids."""

    def __init__(self, feeds: Feeds, half: int):
        self._feeds, self._half = feeds, half

    def read(self, name: str):
        table = self._feeds.read(name)
        return table.where(F.crc32("id") % 2 == self._half) if name == "transactions" else table


def test_of_two_writers_from_one_state_one_succeeds(spark):
    log = StateLog(spark, tempfile.mkdtemp(prefix="state-") + "/log")
    assert log.latest() == (0, {})
    assert log.follow(0, {"a": 1}) and not log.follow(0, {"a": 2})
    assert log.change(lambda s: {**s, "b": 2}) == {"a": 1, "b": 2} and log.change(lambda s: None) == {"a": 1, "b": 2}
    assert log.latest() == (2, {"a": 1, "b": 2})


def test_next_delivery_replaces_everything(spark, sf001):
    feeds = Feeds(spark, sf001)
    deliveries = Deliveries(spark, tempfile.mkdtemp(prefix="deliveries-"))
    MD.build_delivery(spark, Delivery(feeds, 0), deliveries, "monday")
    export = deliveries.exports.location("marketing_kpis_export")
    first_files, first_view = set(os.listdir(export)), rows_of(spark.table("gold.marketing_view"))
    first_sales = rows_of(deliveries.read("daily_sales"))

    # A build that fails leaves the last complete tables, names and export as they are.
    with pytest.raises(MD.StageFailed):
        MD.build_delivery(spark, Delivery(feeds, 1), deliveries, "tuesday", fail_before="transactions_flat_taxed")
    assert deliveries.current == "monday" and rows_of(spark.table("gold.daily_sales")) == first_sales == rows_of(deliveries.read("daily_sales"))
    assert set(os.listdir(export)) == first_files

    # Run again, it goes on where it stopped.
    built = deliveries.build("tuesday")
    versions = built.versions("daily_sales")
    report = rows_of(MD.build_delivery(spark, Delivery(feeds, 1), deliveries, "tuesday"))
    assert built.versions("daily_sales") == versions and deliveries.current == "tuesday"

    alone = TableStore(spark, tempfile.mkdtemp(prefix="alone-"))
    assert_same_bag(report, rows_of(MD.medallion_build(spark, Delivery(feeds, 1), alone, publish=False)))
    for name in ("marketing_kpis", "transactions_recent", "fact_transactions_optimized", "daily_sales", "transactions_flat_taxed"):
        assert_same_bag(rows_of(deliveries.read(name)), rows_of(alone.read(name)))
        database, table = MD.LAYERS[name]
        assert_same_bag(rows_of(spark.table(f"{database}.{table}")), rows_of(alone.read(name)))
    assert not first_files & {f for f in os.listdir(export) if f.startswith("part-")}
    kpis = alone.read("marketing_kpis")
    assert_same_bag(rows_of(read_csv_typed(spark, export, kpis.schema)), rows_of(kpis))

    # The stored view was made after the first build and shows the second's rows.
    want = R.marketing_view(alone.read("clean_facts"), alone.read("companies_clean"))
    assert rows_of(spark.table("gold.marketing_view")) == rows_of(want) != first_view

    # Building it once more changes nothing.
    before = sorted(os.listdir(export))
    assert_same_bag(rows_of(MD.build_delivery(spark, Delivery(feeds, 1), deliveries, "tuesday")), report)
    assert sorted(os.listdir(export)) == before


def _copy_feeds(spark, source: str, target: str, rows: int) -> None:
    for name in FEEDS:
        spark.read.parquet(f"{source}/{name}.parquet").limit(rows).coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")


def test_build_job_skips_a_finished_delivery_and_builds_the_next(spark, sf001):
    folder, root = tempfile.mkdtemp(prefix="feeds-"), tempfile.mkdtemp(prefix="root-")
    _copy_feeds(spark, sf001, folder, 100)
    first = {r.table_name: r.rows for r in jobs.medallion_build(spark, folder, root).collect()}
    deliveries = Deliveries(spark, f"{root}/medallion")
    current = deliveries.current
    assert current == delivery_of(spark, folder, FEEDS)
    versions = deliveries.build(current).versions("transactions_clean")
    assert {r.table_name: r.rows for r in jobs.medallion_build(spark, folder, root).collect()} == first
    assert deliveries.build(current).versions("transactions_clean") == versions
    _copy_feeds(spark, sf001, folder, 50)
    second = {r.table_name: r.rows for r in jobs.medallion_build(spark, folder, root).collect()}
    assert (first["transactions_clean"], second["transactions_clean"]) == (100, 150) and deliveries.current != current


def test_table_jobs_replace_their_tables_at_one_root(spark, sf001):
    root = tempfile.mkdtemp(prefix="root-")
    store = TableStore(spark, f"{root}/gold")
    first = rows_of(gold_jobs.flat_sales_refresh(spark, sf001, root))
    assert_same_bag(rows_of(gold_jobs.flat_sales_refresh(spark, sf001, root)), first)
    assert_same_bag(rows_of(store.read("transactions_flat_taxed")), first)
    assert len(store.versions("transactions_flat_taxed")) == 2

    jobs.marketing_kpis_export(spark, sf001, root)
    folder = f"{root}/export/marketing_kpis_export"
    old = {f for f in os.listdir(folder) if f.startswith("part-")}
    jobs.marketing_kpis_export(spark, sf001, root)
    new = {f for f in os.listdir(folder) if f.startswith("part-")}
    assert old and new and not old & new


def test_stored_view_shows_rows_that_arrive_later(spark, sf001):
    folder = tempfile.mkdtemp(prefix="feeds-")
    _copy_feeds(spark, sf001, folder, 200)
    report_jobs.marketing_view(spark, folder)
    few = rows_of(spark.table("marketing_view"))
    spark.read.parquet(f"{sf001}/transactions.parquet").write.mode("append").parquet(f"{folder}/transactions.parquet")
    i = report_jobs.Inputs(spark, folder)
    assert few != rows_of(spark.table("marketing_view")) == rows_of(R.marketing_view(i.facts, i.companies))
