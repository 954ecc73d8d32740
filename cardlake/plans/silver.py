"""Silver layer: typed, renamed copies of the raw feeds.

All silver plans are projections (plus one union): narrow operations that
need no shuffle and keep every raw row.  The "clean facts" that reports use
are the distinct rows of transactions_clean, so a re-delivered raw row
counts once while a correction (same id, flipped flag) stays a second fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.parse import digits_only, event_time, plain_decimal
from cardlake.schemas import CLEAN_CARD_COLUMNS, USER_COLUMNS


def transactions_clean(raw: DataFrame) -> DataFrame:
    """Rename the id and type timestamp, amount and coordinates; drop nothing.

    A bad or missing amount becomes 0; a bad timestamp or coordinate NULL.
    """
    return raw.select(
        F.col("id").alias("transaction_id"),
        "card_id",
        "business_id",
        event_time("timestamp").alias("timestamp"),
        F.coalesce(plain_decimal("amount"), F.lit(0.0)).alias("amount"),
        "declined",
        "product_ids",
        "user_id",
        plain_decimal("lat").alias("lat"),
        plain_decimal("longitude").alias("longitude"),
    )


def clean_facts(raw: DataFrame) -> DataFrame:
    """Distinct rows of transactions_clean: identical re-deliveries count once."""
    return transactions_clean(raw).distinct()


def products_clean(raw: DataFrame) -> DataFrame:
    """Rename keys, reduce warehouse codes to integers, read prices as plain numbers."""
    return raw.select(
        F.col("id").alias("product_id"),
        F.col("product_name").alias("name"),
        digits_only("warehouse_id").alias("warehouse_id"),
        plain_decimal("price").alias("price"),
        "colour",
        "weight",
    )


def users_combined(american: DataFrame, european: DataFrame) -> DataFrame:
    """Both regional feeds stacked, tagged with their origin, not deduplicated."""
    def tag(df: DataFrame, origin: str) -> DataFrame:
        return df.withColumnRenamed("id", "user_id").withColumn("origin", F.lit(origin))

    return tag(american, "American").unionByName(tag(european, "European")).select(*USER_COLUMNS)


def companies_clean(raw: DataFrame) -> DataFrame:
    """The company feed as delivered; its key is already company_id."""
    return raw.select("company_id", "company_name", "phone", "email", "country", "website")


def credit_cards_clean(raw: DataFrame) -> DataFrame:
    """The card feed with id renamed to card_id; expiry stays text."""
    return raw.withColumnRenamed("id", "card_id").select(*CLEAN_CARD_COLUMNS)


# --- Reference SQL (DuckDB, over the raw feeds registered as views) -------

_PLAIN = r"'[+-]?[0-9]+(\.[0-9]+)?'"


def _decimal_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), {_PLAIN}) THEN TRY_CAST(trim({col}) AS DOUBLE) END"


TRANSACTIONS_CLEAN_SQL = f"""
SELECT id AS transaction_id, card_id, business_id,
       CASE WHEN regexp_full_match(trim("timestamp"),
                 '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN TRY_CAST(replace(trim("timestamp"), 'T', ' ') AS TIMESTAMP) END AS "timestamp",
       COALESCE({_decimal_sql('amount')}, 0.0) AS amount,
       declined, product_ids, user_id,
       {_decimal_sql('lat')} AS lat,
       {_decimal_sql('longitude')} AS longitude
FROM transactions
"""

# Common table expressions the report SQL starts from.
CLEAN_FACTS_CTE = f"""
transactions_clean AS ({TRANSACTIONS_CLEAN_SQL}),
facts AS (SELECT DISTINCT * FROM transactions_clean)
"""

PRODUCTS_CLEAN_SQL = f"""
SELECT id AS product_id, product_name AS name,
       TRY_CAST(NULLIF(regexp_replace(warehouse_id, '[^0-9]', '', 'g'), '') AS BIGINT) AS warehouse_id,
       {_decimal_sql('price')} AS price, colour, weight
FROM products
"""

USERS_COMBINED_SQL = """
SELECT id AS user_id, name, surname, phone, email, birth_date, country, city, postal_code, address,
       'American' AS origin FROM american_users
UNION ALL
SELECT id AS user_id, name, surname, phone, email, birth_date, country, city, postal_code, address,
       'European' AS origin FROM european_users
"""

COMPANIES_CLEAN_SQL = "SELECT company_id, company_name, phone, email, country, website FROM companies"

CREDIT_CARDS_CLEAN_SQL = """
SELECT id AS card_id, user_id, iban, pan, pin, cvv, track1, track2, expiring_date FROM credit_cards
"""
