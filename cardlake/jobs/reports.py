"""Report jobs: each reads the raw feeds of ``source_dir`` and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.plans import reports as R
from cardlake.plans import silver, statements, views
from cardlake.session import configure
from cardlake.sources.feeds import Feeds


class Inputs:
    """Silver inputs derived from one feed folder (lazy DataFrames).

    Every property re-derives its table from the raw feeds, which is what a
    one-off job over a delivery needs.  ``BuiltInputs`` serves the same
    properties from the tables a medallion build stored, so scheduled
    reports read the deduplicated facts once stored instead of re-running
    the deduplication.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        configure(spark)
        self.spark = spark
        self.raw = Feeds(spark, source_dir)

    @property
    def clean(self) -> DataFrame:
        return silver.transactions_clean(self.raw.transactions)

    @property
    def facts(self) -> DataFrame:
        return silver.clean_facts(self.raw.transactions)

    @property
    def companies(self) -> DataFrame:
        return silver.companies_clean(self.raw.companies)

    @property
    def users(self) -> DataFrame:
        return silver.users_combined(self.raw.american_users, self.raw.european_users)

    @property
    def cards(self) -> DataFrame:
        return silver.credit_cards_clean(self.raw.credit_cards)

    @property
    def products(self) -> DataFrame:
        return silver.products_clean(self.raw.products)


class BuiltInputs:
    """The silver tables of a medallion build (see plans.medallion)."""

    def __init__(self, store):
        self.store = store

    @property
    def clean(self) -> DataFrame:
        return self.store.read("transactions_clean").drop("redelivered")

    @property
    def facts(self) -> DataFrame:
        return self.store.read("clean_facts")

    @property
    def companies(self) -> DataFrame:
        return self.store.read("companies_clean")

    @property
    def users(self) -> DataFrame:
        return self.store.read("users_combined")

    @property
    def cards(self) -> DataFrame:
        return self.store.read("credit_cards_clean")

    @property
    def products(self) -> DataFrame:
        return self.store.read("products_clean")


def selling_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return R.selling_countries(i.facts, i.companies)


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return R.sales_by_country(i.facts, i.companies)


def selling_country_count(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return R.selling_country_count(i.facts, i.companies)


def sales_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return R.sales_by_country_year(i.facts, i.companies)


def top_company_by_avg_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return R.top_company_by_avg_sale(i.facts, i.companies)


def companies_above_avg_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return R.companies_above_avg_mean(i.facts, i.companies)


def companies_above_avg_any(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return R.companies_above_avg_any(i.facts, i.companies)


def companies_without_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return R.companies_without_transactions(i.raw.transactions, i.companies)


def company_volume_class(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return R.company_volume_class(i.facts, i.companies)


def marketing_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the view ``marketing_view`` over the feed folder in the catalog and returns it."""
    return views.marketing_view_of_feeds(configure(spark), "marketing_view", source_dir)


def marketing_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registers the temporary view ``marketing_kpis`` and returns it."""
    i = Inputs(spark, source_dir)
    R.marketing_kpis(i.facts, i.companies).createOrReplaceTempView("marketing_kpis")
    return spark.table("marketing_kpis")


def company_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return R.company_daily_sales(i.facts, i.companies)


def decline_rate_by_company(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return R.decline_rate_by_company(i.facts, i.companies)


def country_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return R.country_transactions(i.facts, i.companies)


def approved_sales_in_band(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return R.approved_sales_in_band(i.facts, i.companies)


def company_activity_in_band(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return R.company_activity_in_band(i.facts, i.companies)


def country_day_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return R.country_day_transactions(i.facts, i.companies)


def top_revenue_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_revenue_days(Inputs(spark, source_dir).facts)


def top_revenue_days_in_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_revenue_days_in_year(Inputs(spark, source_dir).facts)


def frequent_users(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return R.frequent_users(i.facts, i.users)


def avg_amount_by_iban(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return R.avg_amount_by_iban(i.facts, i.cards, i.companies)


def vip_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return R.vip_customers(i.facts, i.users)


def transactions_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.transactions_preview(Inputs(spark, source_dir).clean)


def approx_cardholders_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return R.approx_cardholders_by_country(i.facts, i.companies)


def amount_quantiles_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return R.amount_quantiles_by_country(i.facts, i.companies)


def company_monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return R.company_monthly_growth(i.facts, i.companies)


def iban_monthly_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly approved payments per IBAN, each under the IBAN that its card had then."""
    i = Inputs(spark, source_dir)
    return statements.iban_monthly_statement(i.facts, i.cards, i.raw.card_updates)
