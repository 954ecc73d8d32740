"""Streaming jobs run to completion over one feed folder.

Each job streams the feed with an available-now trigger (all files present
are processed in micro-batches, then the query stops) and returns the
resulting table.  Tables and progress have a lasting place below ``root`` (see
``session.lasting_folder``), so a job that runs again goes on where it was and
picks up only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.jobs.reports import Inputs
from cardlake.session import lasting_folder
from cardlake.storage import TableStore
from cardlake.streaming import early_facts as E
from cardlake.streaming import jobs as S
from cardlake.streaming.sources import stream_feed


def _folders(spark: SparkSession, purpose: str, source_dir: str, root: str | None) -> tuple[TableStore, str]:
    root = lasting_folder(spark, purpose, source_dir, root)
    return TableStore(spark, f"{root}/tables"), f"{root}/checkpoint"


def transactions_stream_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    Inputs(spark, source_dir)
    root = lasting_folder(spark, "stream_ingest", source_dir, root)
    S.ingest_transactions(stream_feed(spark, source_dir, "transactions"), f"{root}/bronze_transactions",
                          f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/bronze_transactions")


def daily_sales_stream(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    Inputs(spark, source_dir)
    store, checkpoint = _folders(spark, "daily_sales_stream", source_dir, root)
    S.daily_sales_stream(stream_feed(spark, source_dir, "transactions"), store, checkpoint)
    return S.read_daily_sales(store)


def company_totals_stream(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    Inputs(spark, source_dir)
    store, checkpoint = _folders(spark, "company_totals_stream", source_dir, root)
    S.company_totals_stream(stream_feed(spark, source_dir, "transactions"), store, checkpoint)
    return S.read_company_totals(store)


def card_status_stream(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    Inputs(spark, source_dir)
    store, checkpoint = _folders(spark, "card_status_stream", source_dir, root)
    S.card_status_stream(stream_feed(spark, source_dir, "transactions"), store, checkpoint)
    return S.read_card_status(store)


def card_updates_stream_merge(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    store, checkpoint = _folders(spark, "card_updates_stream", source_dir, root)
    S.card_updates_stream_merge(stream_feed(spark, source_dir, "card_updates"), i.cards, store, checkpoint)
    return S.read_merged_cards(store)


def early_facts_stream(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    Inputs(spark, source_dir)
    store, checkpoint = _folders(spark, "early_facts_stream", source_dir, root)
    feeds = {name: stream_feed(spark, source_dir, name) for name in ("transactions", *E.PARENTS)}
    E.early_facts_stream(feeds, store, checkpoint)
    return E.read_admitted(store)
