"""Quality, star-schema and maintenance jobs over one feed folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.deliveries import Deliveries, delivery_of
from cardlake.jobs.reports import Inputs
from cardlake.plans import arrival, customers, gold, identity, medallion, risk, star
from cardlake.plans import maintenance as M
from cardlake.plans import quality as Q
from cardlake.plans.reports import marketing_kpis
from cardlake.schemas import FEEDS
from cardlake.session import lasting_folder
from cardlake.sources.feeds import feed_path
from cardlake.storage import TableStore


def _store(spark: SparkSession, purpose: str, source_dir: str, root: str | None) -> TableStore:
    return TableStore(spark, lasting_folder(spark, purpose, source_dir, root))


# --- quality ----------------------------------------------------------------------------

def check_column_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_column_rules(Inputs(spark, source_dir).raw)


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_primary_key(Inputs(spark, source_dir).raw)


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_foreign_key(Inputs(spark, source_dir).raw)


def transactions_quarantine(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Writes the accepted and quarantine tables; returns the quarantine read back."""
    accepted, quarantined = Q.transactions_quarantine(Inputs(spark, source_dir).raw)
    store = _store(spark, "quarantine", source_dir, root)
    store.replace(accepted, "transactions_accepted")
    return store.replace(quarantined, "transactions_quarantine")


def duplicate_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.duplicate_transactions(Inputs(spark, source_dir).raw.transactions)


def users_in_both_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = Inputs(spark, source_dir).raw
    return Q.users_in_both_feeds(raw.american_users, raw.european_users)


def card_expiry_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.card_expiry_dates(Inputs(spark, source_dir).raw.credit_cards)


def user_birth_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = Inputs(spark, source_dir).raw
    return Q.user_birth_dates(raw.american_users, raw.european_users)


def table_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.table_columns(spark, {name: feed_path(source_dir, name) for name in FEEDS})


# --- star schema ------------------------------------------------------------------------

def load_star_schema(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    raw = Inputs(spark, source_dir).raw
    schema = star.load_star_schema(raw, store=_store(spark, "star", source_dir, root))
    return star.load_report(schema)


def placeholder_companies(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Writes the companies table with placeholders appended; returns the placeholders."""
    i = Inputs(spark, source_dir)
    store = _store(spark, "placeholder_companies", source_dir, root)
    store.replace(i.companies, "companies")
    holders = M.placeholder_companies(i.raw.transactions, i.companies)
    store.append(holders, "companies")
    return holders


# --- maintenance ------------------------------------------------------------------------

def card_updates_merge(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    store = _store(spark, "card_updates_merge", source_dir, root)
    cards = store.replace(i.cards, "credit_cards_clean")
    merged, rejected = M.card_updates_merge(cards, i.raw.card_updates)
    store.replace(rejected, "card_updates_rejected")
    return store.replace(merged, "credit_cards_clean")


def card_iban_update(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    store = _store(spark, "card_iban_update", source_dir, root)
    cards = store.replace(i.cards, "credit_cards_clean")
    return store.replace(M.card_iban_update(cards), "credit_cards_clean")


def drop_card_number(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    store = _store(spark, "drop_card_number", source_dir, root)
    cards = store.replace(i.cards, "credit_cards_clean")
    return store.replace(M.drop_card_number(cards), "credit_cards_clean")


def transactions_delete(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Deletes from the stored facts and refreshes the stored daily totals."""
    i = Inputs(spark, source_dir)
    store = _store(spark, "transactions_delete", source_dir, root)
    facts = store.replace(M.with_month(i.facts), "facts", **M.MONTH_LAYOUT)
    daily = store.replace(gold.daily_totals(facts), "daily_sales")
    cond = M.delete_condition()
    remaining = store.replace(M.delete_where(facts, cond), "facts", **M.MONTH_LAYOUT)
    store.replace(M.refresh_daily_totals(daily, facts.where(F.coalesce(cond, F.lit(False))), remaining),
                  "daily_sales")
    return remaining.drop("sale_month")


def daily_sales_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    store = _store(spark, "daily_sales_refresh", source_dir, root)
    facts = store.replace(M.with_month(i.facts), "facts", **M.MONTH_LAYOUT)
    daily = store.replace(gold.daily_totals(facts), "daily_sales")
    cond = M.daily_refresh_condition()
    remaining = store.replace(M.delete_where(facts, cond), "facts", **M.MONTH_LAYOUT)
    deleted = facts.where(F.coalesce(cond, F.lit(False)))
    refreshed = store.replace(M.refresh_daily_totals(daily, deleted, remaining), "daily_sales")
    return gold.daily_sales_read(refreshed)


# --- bronze, export, layout audit, medallion ---------------------------------------------

def bronze_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return medallion.bronze_ingest(Inputs(spark, source_dir).raw, _store(spark, "bronze", source_dir, root))


def marketing_kpis_export(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    return medallion.export_csv(marketing_kpis(i.facts, i.companies), _store(spark, "export", source_dir, root), "marketing_kpis_export")


def scan_footprint_audit(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    store = _store(spark, "scan_footprint_audit", source_dir, root)
    recent = store.replace(gold.transactions_recent(i.clean), "transactions_recent")
    fact = store.replace(gold.with_partition_date(recent), "fact_transactions_optimized",
                         **gold.FACT_LAYOUT)
    return medallion.scan_footprint_audit(recent, fact)


def medallion_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Builds what ``source_dir`` holds now; a build of the same files goes on where it stopped.

    With a ``root``, the tables also get their names in the catalog's bronze,
    silver and gold databases.
    """
    deliveries = Deliveries(spark, lasting_folder(spark, "medallion", source_dir, root))
    feeds = Inputs(spark, source_dir).raw
    return medallion.build_delivery(spark, feeds, deliveries, delivery_of(spark, source_dir, FEEDS), publish=root is not None)


# --- identities and risk ----------------------------------------------------------------

def user_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.user_identity_groups(Inputs(spark, source_dir).users)


def customer_master(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Writes one master record per person and returns the table."""
    i = Inputs(spark, source_dir)
    return _store(spark, "gold", source_dir, root).replace(customers.customer_master(i.users, i.facts), "customer_master")


def decline_risk_model(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Trains on attempts before 2023, saves the model, writes and returns the scores."""
    store = _store(spark, "risk", source_dir, root)
    model, rows, _ = risk.train(Inputs(spark, source_dir).facts)
    model.write().save(f"{store.root}/models/{uuid.uuid4().hex}")
    return store.replace(risk.score(model, rows).select("transaction_id", "score"), "decline_scores")


def feed_parse_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.feed_parse_profile(Inputs(spark, source_dir).raw)


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrival.late_arrival_profile(Inputs(spark, source_dir).raw.transactions)
