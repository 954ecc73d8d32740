"""Jobs about returning customers, baskets and repeated deliveries over one feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.jobs.reports import Inputs
from cardlake.plans import gold
from cardlake.plans import habits as H
from cardlake.sources.feeds import feed_path


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.cohort_retention(Inputs(spark, source_dir).clean)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return H.products_bought_together(gold.transactions_flat(i.clean, i.products))


def redelivery_delay_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    Inputs(spark, source_dir)
    return H.redelivery_delay_profile(spark.read.parquet(feed_path(source_dir, "transaction_deliveries")))
