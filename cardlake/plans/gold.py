"""Gold layer: re-dated facts, daily totals, flat product sales, card status.

Scale notes.  Product tokens are exploded in place (narrow) and joined to
the product catalog, a fixed-size dimension that Catalyst broadcasts from its
file size.  Counts per product are aggregated before the join.  Card status
keeps the newest three facts per card with a ranking filter that Spark runs
as a per-partition group limit before the shuffle, so a card with millions
of attempts moves only three rows per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions.money import money_sum, rounded
from cardlake.functions.tax import tax_inclusive
from cardlake.functions.tokens import product_tokens
from cardlake.plans.silver import CLEAN_FACTS_CTE, PRODUCTS_CLEAN_SQL

# Reference instant of the re-dated facts and the window they spread over.
AS_OF = dt.datetime(2025, 1, 15, 12, 0, 0)
SPREAD_DAYS = 50


def recent_time(as_of: dt.datetime = AS_OF, days: int = SPREAD_DAYS) -> Column:
    """The time that ``transactions_recent`` gives a transaction."""
    offset = F.pmod(F.conv(F.substring("transaction_id", -2, 2), 16, 10).cast("int"), F.lit(days + 1))
    return F.timestamp_add("DAY", -offset, F.lit(as_of).cast("timestamp_ntz"))


def transactions_recent(clean: DataFrame, as_of: dt.datetime = AS_OF, days: int = SPREAD_DAYS) -> DataFrame:
    """Move every transaction to a day 0..days before ``as_of``.

    The offset is the value of the id's last two hex digits modulo days + 1,
    so the result is repeatable and spread evenly; time of day becomes that
    of ``as_of``.  The timestamp column moves to the end.
    """
    rest = [c for c in clean.columns if c != "timestamp"]
    return clean.select(*rest, recent_time(as_of, days).alias("timestamp"))


def with_partition_date(recent: DataFrame) -> DataFrame:
    return recent.withColumn("txn_date", F.to_date("timestamp"))


# Layout of the gold fact table: one folder per day, rows ordered by company
# inside each day.  The transaction id completes the range key so that a
# dominant company on a busy day is still split across writer tasks.
FACT_LAYOUT = {"partition_by": ["txn_date"], "sort_within": ["business_id", "transaction_id"]}
FACT_ORDER = [*FACT_LAYOUT["partition_by"], *FACT_LAYOUT["sort_within"]]


def mark_redelivered(clean: DataFrame) -> DataFrame:
    """Adds ``redelivered``: 0 for one row of each group of equal rows, 1 for its other copies.

    Rows are dealt out and sorted like those of the gold fact table, so equal
    rows lie side by side and the fact table needs no shuffle of its own.
    """
    dealt = clean.withColumn("txn_date", F.to_date(recent_time())).repartitionByRange(*FACT_ORDER)
    copies = Window.partitionBy(*FACT_ORDER, *[c for c in clean.columns if c not in FACT_ORDER]).orderBy("transaction_id")
    return (dealt.withColumn("redelivered", (F.row_number().over(copies) > 1).cast("int"))
            .sortWithinPartitions("redelivered", *FACT_ORDER).drop("txn_date"))


def daily_totals(facts: DataFrame) -> DataFrame:
    """Exact (decimal) total of all amounts per calendar day; NULL times left out."""
    return (facts.where(F.col("timestamp").isNotNull())
            .groupBy(F.to_date("timestamp").alias("sale_date"))
            .agg(money_sum("amount").alias("total_sold")))


def daily_sales_read(daily: DataFrame) -> DataFrame:
    """The stored daily table as read: rounded to cents, newest first."""
    return daily.select("sale_date", rounded(F.col("total_sold"), 2).alias("total_sold")) \
        .orderBy(F.col("sale_date").desc())


def transactions_flat(facts: DataFrame, products: DataFrame) -> DataFrame:
    """One row per product token that names a product; ticket total repeated."""
    tokens = product_tokens(facts, out="product_sku")
    catalog = products.select(F.col("product_id").alias("product_sku"),
                              F.col("name").alias("product_name"), F.col("price").alias("product_price"))
    return tokens.join(catalog, "product_sku").select(
        "transaction_id", F.to_date("timestamp").alias("dates"), F.col("amount").alias("total_ticket"),
        "product_sku", "product_name", "product_price")


def transactions_flat_taxed(flat: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Adds the tax-inclusive price (21 %), rounded to cents, via calculate_tax."""
    return flat.withColumn("product_price_tax_inc", tax_inclusive("product_price", spark))


def product_sales_count(facts: DataFrame, products: DataFrame, max_items: int | None = 8) -> DataFrame:
    counts = (product_tokens(facts.select("product_ids"), max_items=max_items)
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("times_sold")))
    return (counts.join(products.select("product_id", F.col("name").alias("product_name")), "product_id")
            .select("product_id", "product_name", "times_sold")
            .orderBy(F.col("times_sold").desc(), F.col("product_id").asc()))


def product_sales_ranking(facts: DataFrame, products: DataFrame) -> DataFrame:
    counts = (product_tokens(facts.select("product_ids"))
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("n")))
    return (products.join(counts, "product_id", "left")
            .select("product_id", "name", "price", "colour",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_sold"))
            .orderBy(F.col("total_sold").desc(), F.col("product_id").asc()))


def top_products(flat: DataFrame, k: int = 5) -> DataFrame:
    return (flat.groupBy("product_name").agg(F.count(F.lit(1)).alias("units"))
            .orderBy(F.col("units").desc(), F.col("product_name").asc_nulls_first()).limit(k))


def product_revenue(flat_taxed: DataFrame) -> DataFrame:
    return (flat_taxed.groupBy("product_sku", "product_name")
            .agg(F.count(F.lit(1)).alias("units"),
                 F.sum(F.col("product_price").cast("decimal(20,4)")).alias("revenue"),
                 F.sum(F.col("product_price_tax_inc").cast("decimal(20,2)")).alias("revenue_tax_inc"))
            .select("product_sku", "product_name", "units", rounded(F.col("revenue"), 2).alias("revenue"),
                    rounded(F.col("revenue_tax_inc"), 2).alias("revenue_tax_inc")))


def transaction_lookup(flat: DataFrame, transaction_id) -> DataFrame:
    """Flat rows of one transaction id (a literal or a scalar Column)."""
    return flat.where(F.col("transaction_id") == transaction_id)


def card_status(facts: DataFrame, n: int = 3) -> DataFrame:
    """INACTIVA when the card's newest n facts exist and are all declined."""
    newest = Window.partitionBy("card_id").orderBy(
        F.col("timestamp").desc_nulls_last(), F.col("transaction_id").desc(), F.col("declined").desc_nulls_last())
    ranked = (facts.where(F.col("card_id").isNotNull())
              .select("card_id", "timestamp", "transaction_id", "declined")
              .withColumn("rn", F.row_number().over(newest))
              .where(F.col("rn") <= n))
    per_card = ranked.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("declined") == 1, 1)).alias("declined"))
    return per_card.select("card_id", F.when((F.col("n") == n) & (F.col("declined") == n), "INACTIVA")
                           .otherwise("ACTIVA").alias("status"))


def active_card_count(status: DataFrame) -> DataFrame:
    return status.agg(F.count(F.when(F.col("status") == "ACTIVA", 1)).alias("active_cards"))


# --- Reference SQL (DuckDB) -------------------------------------------------------

_W = f"WITH {CLEAN_FACTS_CTE}"

TRANSACTIONS_RECENT_SQL = f"""{_W}
SELECT * EXCLUDE ("timestamp"),
       TIMESTAMP '2025-01-15 12:00:00'
         - to_days(CAST(CAST(('0x' || right(transaction_id, 2)) AS INTEGER) % 51 AS INTEGER)) AS "timestamp"
FROM transactions_clean"""

DAILY_SALES_SQL = f"""{_W}
SELECT CAST("timestamp" AS DATE) AS sale_date, CAST(ROUND(SUM(CAST(amount AS DECIMAL(20,2))), 2) AS DOUBLE)
       AS total_sold
FROM facts WHERE "timestamp" IS NOT NULL GROUP BY 1 ORDER BY 1 DESC"""

_FLAT_BODY = f"""
tok AS (SELECT f.*, trim(t.tok) AS tok FROM facts f, unnest(string_split(f.product_ids, ',')) AS t(tok)),
p AS ({PRODUCTS_CLEAN_SQL}),
flat AS (SELECT tok.transaction_id, CAST(tok."timestamp" AS DATE) AS dates, tok.amount AS total_ticket,
                p.product_id AS product_sku, p.name AS product_name, p.price AS product_price
         FROM tok JOIN p ON p.product_id =
              CASE WHEN regexp_full_match(tok.tok, '[+-]?[0-9]+') THEN TRY_CAST(tok.tok AS BIGINT) END)"""

TRANSACTIONS_FLAT_SQL = f"""{_W}, {_FLAT_BODY}
SELECT * FROM flat"""

TRANSACTIONS_FLAT_TAXED_SQL = f"""{_W}, {_FLAT_BODY}
SELECT *, CAST(ROUND(CAST(product_price AS DECIMAL(20,4)) * CAST(1.21 AS DECIMAL(6,4)), 2) AS DOUBLE)
          AS product_price_tax_inc
FROM flat"""

TOP_PRODUCTS_SQL = f"""{_W}, {_FLAT_BODY}
SELECT product_name, CAST(COUNT(*) AS BIGINT) AS units FROM flat GROUP BY product_name
ORDER BY units DESC, product_name NULLS FIRST LIMIT 5"""

PRODUCT_REVENUE_SQL = f"""{_W}, {_FLAT_BODY},
taxed AS (SELECT *, CAST(ROUND(CAST(product_price AS DECIMAL(20,4)) * CAST(1.21 AS DECIMAL(6,4)), 2) AS DOUBLE)
          AS product_price_tax_inc FROM flat)
SELECT product_sku, product_name, CAST(COUNT(*) AS BIGINT) AS units,
       CAST(ROUND(SUM(CAST(product_price AS DECIMAL(20,4))), 2) AS DOUBLE) AS revenue,
       CAST(ROUND(SUM(CAST(product_price_tax_inc AS DECIMAL(20,2))), 2) AS DOUBLE) AS revenue_tax_inc
FROM taxed GROUP BY 1, 2"""

TRANSACTION_LOOKUP_SQL = f"""{_W}, {_FLAT_BODY}
SELECT * FROM flat WHERE transaction_id = (SELECT MIN(id) FROM transactions)"""

PRODUCT_SALES_COUNT_SQL = f"""{_W},
p AS ({PRODUCTS_CLEAN_SQL}),
tok AS (SELECT trim(t.tok) AS tok FROM facts f,
        unnest((string_split(f.product_ids, ','))[1:8]) AS t(tok))
SELECT p.product_id, p.name AS product_name, CAST(COUNT(*) AS BIGINT) AS times_sold
FROM tok JOIN p ON p.product_id = CASE WHEN regexp_full_match(tok, '[+-]?[0-9]+') THEN TRY_CAST(tok AS BIGINT) END
GROUP BY 1, 2 ORDER BY times_sold DESC, product_id"""

PRODUCT_SALES_RANKING_SQL = f"""{_W},
p AS ({PRODUCTS_CLEAN_SQL}),
tok AS (SELECT CASE WHEN regexp_full_match(trim(t.tok), '[+-]?[0-9]+') THEN TRY_CAST(trim(t.tok) AS BIGINT) END
               AS product_id
        FROM facts f, unnest(string_split(f.product_ids, ',')) AS t(tok)),
n AS (SELECT product_id, COUNT(*) AS n FROM tok WHERE product_id IS NOT NULL GROUP BY 1)
SELECT p.product_id, p.name, p.price, p.colour, CAST(COALESCE(n.n, 0) AS BIGINT) AS total_sold
FROM p LEFT JOIN n USING (product_id) ORDER BY total_sold DESC, product_id"""

CARD_STATUS_SQL = f"""{_W},
r AS (SELECT card_id, declined, row_number() OVER (PARTITION BY card_id
        ORDER BY "timestamp" DESC NULLS LAST, transaction_id DESC, declined DESC NULLS LAST) AS rn
      FROM facts WHERE card_id IS NOT NULL)
SELECT card_id, CASE WHEN COUNT(*) = 3 AND COUNT(*) FILTER (WHERE declined = 1) = 3 THEN 'INACTIVA'
                     ELSE 'ACTIVA' END AS status
FROM r WHERE rn <= 3 GROUP BY card_id"""

ACTIVE_CARD_COUNT_SQL = f"""WITH s AS ({CARD_STATUS_SQL})
SELECT CAST(COUNT(*) AS BIGINT) AS active_cards FROM s WHERE status = 'ACTIVA'"""

TRAILING_WINDOW_TRANSACTIONS_SQL = f"""WITH r AS ({TRANSACTIONS_RECENT_SQL})
SELECT * FROM r WHERE CAST("timestamp" AS DATE) >= DATE '2024-12-16'"""


def card_decline_streaks(facts: DataFrame, at_least: int = 3) -> DataFrame:
    """Cards whose newest attempts form a run of at least ``at_least`` declines.

    The run is every attempt after the card's last attempt that was not
    declined (approved, or with an unknown flag), in the order used for card
    status: timestamp (NULL oldest), then transaction id, then flag.  Done
    with two aggregates and one join, no window: the last break per card is
    a map-side combined max, and the run is counted after joining that one
    row per card back, so a card with millions of attempts is split by the
    adaptive skew handling instead of sorted on one task.
    """
    cards = facts.where(F.col("card_id").isNotNull())
    order = F.struct(F.col("timestamp").isNotNull().alias("has_ts"), "timestamp", "transaction_id",
                     F.coalesce(F.col("declined"), F.lit(-1)).alias("flag"))
    keyed = cards.select("card_id", "timestamp", "declined", order.alias("k"))
    breaks = (keyed.where(~F.coalesce(F.col("declined") == 1, F.lit(False)))
              .groupBy("card_id").agg(F.max("k").alias("last_break")))
    after = keyed.join(breaks, "card_id", "left").where(F.col("last_break").isNull() | (F.col("k") > F.col("last_break")))
    runs = after.groupBy("card_id").agg(F.count(F.lit(1)).alias("streak"),
                                        F.min("k").alias("first"), F.max("k").alias("last"))
    return (runs.where(F.col("streak") >= at_least)
            .select("card_id", "streak", F.col("first.timestamp").alias("streak_start"),
                    F.col("last.timestamp").alias("last_attempt")))


CARD_DECLINE_STREAKS_SQL = f"""{_W},
k AS (SELECT card_id, "timestamp", declined,
             row_number() OVER (PARTITION BY card_id ORDER BY "timestamp" DESC NULLS LAST, transaction_id DESC,
                                COALESCE(declined, -1) DESC) AS rn
      FROM facts WHERE card_id IS NOT NULL),
b AS (SELECT card_id, MIN(rn) FILTER (WHERE declined IS DISTINCT FROM 1) AS first_break FROM k GROUP BY card_id),
r AS (SELECT k.* FROM k JOIN b USING (card_id) WHERE b.first_break IS NULL OR k.rn < b.first_break)
SELECT card_id, CAST(COUNT(*) AS BIGINT) AS streak, arg_max("timestamp", rn) AS streak_start,
       arg_min("timestamp", rn) AS last_attempt
FROM r GROUP BY card_id HAVING COUNT(*) >= 3"""
