"""Fraud, customer and dashboard jobs, and the withdrawal of a feed file, over one feed folder.

Jobs that store tables keep them below ``root`` (see ``session.lasting_folder``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.jobs.reports import Inputs
from cardlake.monthly import MonthlyTable
from cardlake.plans import fraud, gold, monitor, segments, withdrawal
from cardlake.plans.maintenance import with_month
from cardlake.session import lasting_folder
from cardlake.sources.feeds import feed_path
from cardlake.storage import TableStore


def card_travel_alerts(spark: SparkSession, source_dir: str, max_speed: float = fraud.MAX_SPEED_KMH) -> DataFrame:
    return fraud.card_travel_alerts(Inputs(spark, source_dir).clean, max_speed)


def common_purchase_points(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return fraud.common_purchase_points(i.facts, i.companies)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.customer_segments(Inputs(spark, source_dir).facts)


def sales_monitor(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Writes the dashboard table and returns it."""
    i = Inputs(spark, source_dir)
    store = TableStore(spark, lasting_folder(spark, "gold", source_dir, root))
    return store.replace(monitor.sales_monitor(i.clean, i.companies, i.products), "sales_monitor")


def feed_file_withdrawal(spark: SparkSession, source_dir: str, root: str | None = None,
                         file_name: str = "transactions-2020-03.csv") -> DataFrame:
    """Stores the facts, daily sales and card statuses, then takes ``file_name`` back from all three."""
    i = Inputs(spark, source_dir)
    folder = lasting_folder(spark, "feed_file_withdrawal", source_dir, root)
    facts, store = MonthlyTable(spark, f"{folder}/facts"), TableStore(spark, folder)
    facts.publish(facts.write(with_month(i.facts)), facts.state())
    store.replace(gold.daily_totals(facts.read()), "daily_sales")
    store.replace(gold.card_status(facts.read()), "card_status")
    return withdrawal.withdraw_file(facts, store, spark.read.parquet(feed_path(source_dir, "transaction_deliveries")), file_name)
