"""Streaming jobs end equal to their batch counterparts, across restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardlake.jobs import gold as G
from cardlake.jobs import streams as jobs
from cardlake.plans import gold as gold_sql
from cardlake.plans import maintenance as maintenance_sql
from cardlake.functions.money import money_sum, rounded
from cardlake.schemas import RAW
from cardlake.storage import TableStore
from cardlake.streaming import jobs as S
from cardlake.streaming.sources import stream_feed

from conftest import assert_same_bag, data_dir, duck_rows, duck_views, rows_of


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_equals_raw_rows(spark, folder):
    got = rows_of(jobs.transactions_stream_ingest(spark, data_dir(folder)))
    assert_same_bag(got, duck_rows(duck_views(data_dir(folder)), "SELECT * FROM transactions"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_sales_stream_equals_batch(spark, folder):
    got = rows_of(jobs.daily_sales_stream(spark, data_dir(folder)))
    assert_same_bag(got, duck_rows(duck_views(data_dir(folder)), gold_sql.DAILY_SALES_SQL))


@pytest.mark.parametrize("folder", FOLDERS)
def test_card_status_stream_equals_batch(spark, folder):
    got = rows_of(jobs.card_status_stream(spark, data_dir(folder)))
    assert_same_bag(got, duck_rows(duck_views(data_dir(folder)), gold_sql.CARD_STATUS_SQL))


@pytest.mark.parametrize("folder", FOLDERS)
def test_card_updates_stream_equals_batch_merge(spark, folder):
    got = rows_of(jobs.card_updates_stream_merge(spark, data_dir(folder)))
    assert_same_bag(got, duck_rows(duck_views(data_dir(folder)), maintenance_sql.CARD_UPDATES_MERGE_SQL))


def _split_feed(spark, source: str, name: str, parts: int) -> list[str]:
    """Copies of a feed cut into ``parts`` files (test input in arrival order)."""
    df = spark.read.schema(RAW[name]).parquet(f"{source}/{name}.parquet")
    staging = tempfile.mkdtemp(prefix=f"{name}-parts-") + "/parts"
    df.repartition(parts).write.parquet(staging)
    return sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))


def _batch_company_totals(spark, sf001):
    facts = G.Inputs(spark, sf001).facts
    approved = F.when(F.col("declined") == 0, F.col("amount"))
    return (facts.groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("transactions"), money_sum(approved).alias("a"))
            .select("business_id", "transactions",
                    rounded(F.coalesce(F.col("a"), F.lit(0).cast("decimal(30,2)")), 2).alias("approved_total")))


def test_company_totals_survive_restart(spark, sf001):
    files = _split_feed(spark, sf001, "transactions", 4)
    landing = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(os.path.join(landing, "transactions.parquet"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="totals-"))
    checkpoint = tempfile.mkdtemp(prefix="ck-") + "/totals"
    # Two runs of the same query: the second starts from the saved progress
    # after more files have landed.
    for arrived in (files[:2], files[2:]):
        for f in arrived:
            os.link(f, os.path.join(landing, "transactions.parquet", os.path.basename(f)))
        S.company_totals_stream(stream_feed(spark, landing, "transactions", 1), store, checkpoint)
    assert_same_bag(rows_of(S.read_company_totals(store)), rows_of(_batch_company_totals(spark, sf001)))


def test_company_totals_job_equals_batch(spark, sf001):
    assert_same_bag(rows_of(jobs.company_totals_stream(spark, sf001)), rows_of(_batch_company_totals(spark, sf001)))


def test_card_updates_arriving_newest_first_never_regress(spark, sf001, duck_sf001):
    from cardlake.jobs.reports import Inputs

    # the updates land in four files, newest first, over two runs of the query
    updates = spark.read.schema(RAW["card_updates"]).parquet(f"{sf001}/card_updates.parquet")
    staging = tempfile.mkdtemp(prefix="updates-parts-") + "/parts"
    updates.repartitionByRange(4, F.col("updated_at").desc()).write.parquet(staging)
    files = sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))
    landing = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(os.path.join(landing, "card_updates.parquet"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="cards-"))
    checkpoint = tempfile.mkdtemp(prefix="ck-") + "/updates"
    cards = Inputs(spark, sf001).cards
    for arrived in (files[:2], files[2:]):
        for f in arrived:
            os.link(f, os.path.join(landing, "card_updates.parquet", os.path.basename(f)))
        S.card_updates_stream_merge(stream_feed(spark, landing, "card_updates", 1), cards, store, checkpoint)
    got = rows_of(S.read_merged_cards(store))
    assert_same_bag(got, duck_rows(duck_sf001, maintenance_sql.CARD_UPDATES_MERGE_SQL))


@pytest.mark.parametrize("kind", ["daily_sales", "card_status"])
def test_stateful_streams_survive_restart(spark, sf001, duck_sf001, kind):
    files = _split_feed(spark, sf001, "transactions", 5)
    landing = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(os.path.join(landing, "transactions.parquet"))
    store = TableStore(spark, tempfile.mkdtemp(prefix=f"{kind}-"))
    checkpoint = tempfile.mkdtemp(prefix="ck-") + f"/{kind}"
    run = {"daily_sales": S.daily_sales_stream, "card_status": S.card_status_stream}[kind]
    # three runs of one query, each after more files have landed
    for arrived in (files[:1], files[1:3], files[3:]):
        for f in arrived:
            os.link(f, os.path.join(landing, "transactions.parquet", os.path.basename(f)))
        run(stream_feed(spark, landing, "transactions", 1), store, checkpoint)
    if kind == "daily_sales":
        got, sql = rows_of(S.read_daily_sales(store)), gold_sql.DAILY_SALES_SQL
    else:
        got, sql = rows_of(S.read_card_status(store)), gold_sql.CARD_STATUS_SQL
    assert_same_bag(got, duck_rows(duck_sf001, sql))


def test_ingest_resumes_without_loss_or_repeats(spark, sf001, duck_sf001):
    files = _split_feed(spark, sf001, "transactions", 4)
    landing = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(os.path.join(landing, "transactions.parquet"))
    out = tempfile.mkdtemp(prefix="bronze-")
    # the same query started three times; the last start finds nothing new
    for arrived in (files[:3], files[3:], []):
        for f in arrived:
            os.link(f, os.path.join(landing, "transactions.parquet", os.path.basename(f)))
        S.ingest_transactions(stream_feed(spark, landing, "transactions", 1), f"{out}/bronze", f"{out}/checkpoint")
    got = rows_of(spark.read.parquet(f"{out}/bronze"))
    assert_same_bag(got, duck_rows(duck_sf001, "SELECT * FROM transactions"))
