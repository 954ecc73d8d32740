"""Silver, gold and trend jobs over one feed folder.

Jobs that store a table replace it at a lasting place below ``root`` (see
``session.lasting_folder``) and return the table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.jobs.reports import Inputs
from cardlake.plans import gold, trends
from cardlake.session import lasting_folder
from cardlake.storage import TableStore


def _store(spark: SparkSession, purpose: str, source_dir: str, root: str | None) -> TableStore:
    return TableStore(spark, lasting_folder(spark, purpose, source_dir, root))


# --- silver ------------------------------------------------------------------------

def products_clean(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    return _store(spark, "silver", source_dir, root).replace(i.products, "products_clean")


def transactions_clean(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    return _store(spark, "silver", source_dir, root).replace(i.clean, "transactions_clean")


def users_combined(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    return _store(spark, "silver", source_dir, root).replace(i.users, "users_combined")


def companies_clean(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    return _store(spark, "silver", source_dir, root).replace(i.companies, "companies_clean")


def credit_cards_clean(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    return _store(spark, "silver", source_dir, root).replace(i.cards, "credit_cards_clean")


# --- gold ----------------------------------------------------------------------------

def transactions_recent(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    return _store(spark, "gold", source_dir, root).replace(gold.transactions_recent(i.clean), "transactions_recent")


def build_fact_table(store: TableStore, recent: DataFrame) -> DataFrame:
    """Day-partitioned fact table, rows ordered by business_id inside each day."""
    return store.replace(gold.with_partition_date(recent), "fact_transactions_optimized",
                         **gold.FACT_LAYOUT)


def fact_transactions_optimized(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    store = _store(spark, "gold", source_dir, root)
    recent = store.replace(gold.transactions_recent(i.clean), "transactions_recent")
    return build_fact_table(store, recent).drop("txn_date")


def trailing_window(fact: DataFrame, as_of: dt.datetime = gold.AS_OF, days: int = 30) -> DataFrame:
    """Rows dated on or after as_of's date minus ``days``; filters the partition column."""
    start = (as_of - dt.timedelta(days=days)).date()
    return fact.where(F.col("txn_date") >= F.lit(start)).drop("txn_date")


def trailing_window_transactions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    store = _store(spark, "gold", source_dir, root)
    recent = store.replace(gold.transactions_recent(i.clean), "transactions_recent")
    build_fact_table(store, recent)
    return trailing_window(store.read("fact_transactions_optimized"))


def daily_sales(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    stored = _store(spark, "gold", source_dir, root).replace(gold.daily_totals(i.facts), "daily_sales")
    return gold.daily_sales_read(stored)


def transactions_flat(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    return _store(spark, "gold", source_dir, root).replace(gold.transactions_flat(i.facts, i.products), "transactions_flat")


def transactions_flat_taxed(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    taxed = gold.transactions_flat_taxed(gold.transactions_flat(i.facts, i.products), spark)
    return _store(spark, "gold", source_dir, root).replace(taxed, "transactions_flat_taxed")


def product_sales_ranking(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    stored = _store(spark, "gold", source_dir, root).replace(gold.product_sales_ranking(i.facts, i.products),
                                           "product_sales_ranking")
    return stored.orderBy(F.col("total_sold").desc(), F.col("product_id").asc())


def product_sales_count(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return gold.product_sales_count(i.facts, i.products)


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return gold.top_products(gold.transactions_flat(i.facts, i.products))


def product_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return gold.product_revenue(gold.transactions_flat_taxed(gold.transactions_flat(i.facts, i.products), spark))


def transaction_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat rows of the smallest transaction id (a scalar subquery, not a collect)."""
    i = Inputs(spark, source_dir)
    smallest = i.raw.transactions.agg(F.min("id")).scalar()
    return gold.transaction_lookup(gold.transactions_flat(i.facts, i.products), smallest)


def card_status(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    return _store(spark, "gold", source_dir, root).replace(gold.card_status(i.facts), "card_status")


def active_card_count(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return gold.active_card_count(gold.card_status(i.facts))


# --- trends ---------------------------------------------------------------------------

def day_over_day_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.day_over_day_sales(gold.daily_totals(Inputs(spark, source_dir).facts))


def year_to_date_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.year_to_date_sales(gold.daily_totals(Inputs(spark, source_dir).facts))


def third_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return trends.third_purchase(i.facts, i.users)


def purchase_moving_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.purchase_moving_avg(Inputs(spark, source_dir).facts)



def rebuild_flat_sales(spark: SparkSession, store: TableStore, facts: DataFrame, products: DataFrame) -> DataFrame:
    """Idempotent full rebuild of the taxed flat sales table.

    The new contents are written as a new version; readers keep the previous
    version until the write commits, and a second run gives the same rows.
    """
    taxed = gold.transactions_flat_taxed(gold.transactions_flat(facts, products), spark)
    return store.replace(taxed, "transactions_flat_taxed")


def flat_sales_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Scheduled rebuild of the taxed flat table."""
    i = Inputs(spark, source_dir)
    return rebuild_flat_sales(spark, _store(spark, "gold", source_dir, root), i.facts, i.products)


def card_decline_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.card_decline_streaks(Inputs(spark, source_dir).facts)
