"""Views stored in the catalog, so that every session sees them by name.

A stored view is SQL text over named tables or over feed files.  It is worked out
whenever it is read, so it follows its inputs: rows that arrive in the feed folder,
and published tables that a later build has replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.functions.parse import EVENT_TIME, PLAIN_DECIMAL
from cardlake.sources.feeds import feed_path


def _number(column: str) -> str:
    return f"CASE WHEN trim({column}) RLIKE r'{PLAIN_DECIMAL}' THEN try_cast(trim({column}) AS DOUBLE) END"


def clean_facts(transactions: str) -> str:
    """Clean facts of a raw transaction feed, as in ``silver.clean_facts``."""
    return f"""SELECT DISTINCT id AS transaction_id, card_id, business_id,
       CASE WHEN trim(timestamp) RLIKE r'{EVENT_TIME}' THEN try_cast(trim(timestamp) AS TIMESTAMP_NTZ) END AS timestamp,
       coalesce({_number("amount")}, 0D) AS amount, declined, product_ids, user_id,
       {_number("lat")} AS lat, {_number("longitude")} AS longitude
FROM {transactions}"""


#: Each company's contact data and mean approved sale; whole numbers keep the rounding exact.
MARKETING = """WITH sales AS (
  SELECT business_id, sum(CAST(CAST(amount AS DECIMAL(38,6)) * 1000000 AS DECIMAL(38,0))) AS micros, count(*) * 1000000 AS parts
  FROM {facts} WHERE declined = 0 GROUP BY business_id)
SELECT company_id, company_name, phone, country,
       sign(micros) * ((200 * abs(micros) + parts) div (2 * parts)) / 100D AS avg_purchase
FROM sales JOIN {companies} ON business_id = company_id
ORDER BY avg_purchase DESC, company_id"""


def store_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Create or replace the stored view ``name`` and return it."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return spark.table(name)


def marketing_view(spark: SparkSession, name: str, facts: str, companies: str) -> DataFrame:
    """The view over two named tables or subqueries."""
    return store_view(spark, name, MARKETING.format(facts=facts, companies=companies))


def marketing_view_of_feeds(spark: SparkSession, name: str, source_dir: str) -> DataFrame:
    """The view over the files that the feed folder holds whenever the view is read."""
    transactions, companies = (f"parquet.`{feed_path(source_dir, feed)}`" for feed in ("transactions", "companies"))
    return marketing_view(spark, name, f"({clean_facts(transactions)})", companies)
