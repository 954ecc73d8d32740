"""Table maintenance: merges, key updates, deletes, column drops, refreshes.

Parquet tables are immutable files, so every change is written as a new
table version (copy-on-write, see storage.TableStore) computed by a
DataFrame plan; readers see the old version until the new one commits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.plans.gold import daily_totals
from cardlake.plans.silver import CLEAN_FACTS_CTE
from cardlake.schemas import CLEAN_CARD_COLUMNS
from cardlake.session import materialize


def latest_updates(updates: DataFrame) -> DataFrame:
    """Winning update per card: greatest updated_at, then greatest update_id."""
    return (updates.groupBy("card_id")
            .agg(F.max(F.struct("updated_at", "update_id", "iban")).alias("w"))
            .select("card_id", F.col("w.updated_at").alias("updated_at"),
                    F.col("w.update_id").alias("update_id"), F.col("w.iban").alias("new_iban")))


def card_updates_merge(cards: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged cards, rejected updates).  Re-applying the same updates is a no-op."""
    winners = latest_updates(updates)
    merged = (cards.join(winners.select("card_id", "new_iban", F.lit(True).alias("_hit")), "card_id", "left")
              .withColumn("iban", F.when(F.col("_hit"), F.col("new_iban")).otherwise(F.col("iban")))
              .select(*CLEAN_CARD_COLUMNS))
    rejected = updates.join(cards.select("card_id"), "card_id", "left_anti")
    return merged, rejected


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Assign new values on rows where the condition is true (NULL counts as false)."""
    hit = F.coalesce(condition, F.lit(False))
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments
                       else F.col(c) for c in df.columns])


def card_iban_update(cards: DataFrame, card_id: str = "CcU-1000",
                     iban: str = "TR000000000000000000000001") -> DataFrame:
    return update_where(cards, F.col("card_id") == F.lit(card_id), {"iban": F.lit(iban)})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows kept unless the condition is true; false or unknown keeps the row."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def delete_condition(business_id: str = "b-1000", above: float = 400) -> Column:
    return (F.col("business_id") == F.lit(business_id)) & (F.col("amount") > F.lit(above))


def drop_card_number(cards: DataFrame) -> DataFrame:
    return cards.drop("pan")


def placeholder_companies(raw_transactions: DataFrame, companies: DataFrame) -> DataFrame:
    """Empty company rows for every business_id that names no company."""
    unknown = (raw_transactions.where(F.col("business_id").isNotNull())
               .select(F.col("business_id").alias("company_id")).distinct()
               .join(companies.select("company_id"), "company_id", "left_anti"))
    nulls = [F.lit(None).cast("string").alias(c) for c in ("company_name", "phone", "email", "country", "website")]
    return unknown.select("company_id", *nulls)


# Layout of stored facts that totals are kept of: one folder per month.
MONTH_LAYOUT = {"partition_by": ["sale_month"], "sort_within": ["timestamp", "transaction_id"]}


def with_month(facts: DataFrame) -> DataFrame:
    return facts.withColumn("sale_month", F.trunc(F.to_date("timestamp"), "month"))


def refresh_daily_totals(daily: DataFrame, deleted: DataFrame, remaining: DataFrame) -> DataFrame:
    """Daily totals after a delete, recomputing only the days that lost facts.

    Days untouched by the delete keep their stored totals; affected days are
    summed again from the remaining facts of those days only, and a day with
    no fact left disappears.  Of facts stored by month (``MONTH_LAYOUT``), only the
    months of affected days are read.
    """
    changed = (deleted.where(F.col("timestamp").isNotNull())
               .select(F.to_date("timestamp").alias("sale_date")).distinct())
    if "sale_month" in remaining.columns:
        changed = materialize(changed, "changed-days")
        months = sorted(r.month for r in changed.select(F.trunc("sale_date", "month").alias("month")).distinct().collect())
        remaining = remaining.where(F.col("sale_month").isin(months))
    kept = daily.join(changed, "sale_date", "left_anti")
    touched = remaining.where(F.col("timestamp").isNotNull()) \
        .join(changed, F.to_date(remaining["timestamp"]) == changed["sale_date"], "left_semi")
    return kept.unionByName(daily_totals(touched))


def daily_refresh_condition(business_id: str = "b-1000", year: int = 2020) -> Column:
    return (F.col("business_id") == F.lit(business_id)) & (F.year("timestamp") == F.lit(year))


# --- Reference SQL (DuckDB) ------------------------------------------------------------

CARD_UPDATES_MERGE_SQL = """
WITH w AS (SELECT card_id, arg_max_null(iban, (updated_at, update_id)) AS new_iban FROM card_updates
           GROUP BY card_id)
SELECT c.id AS card_id, c.user_id, CASE WHEN w.card_id IS NOT NULL THEN w.new_iban ELSE c.iban END AS iban,
       c.pan, c.pin, c.cvv, c.track1, c.track2, c.expiring_date
FROM credit_cards c LEFT JOIN w ON w.card_id = c.id"""

CARD_IBAN_UPDATE_SQL = """
SELECT id AS card_id, user_id, CASE WHEN id = 'CcU-1000' THEN 'TR000000000000000000000001' ELSE iban END AS iban,
       pan, pin, cvv, track1, track2, expiring_date FROM credit_cards"""

DROP_CARD_NUMBER_SQL = """
SELECT id AS card_id, user_id, iban, pin, cvv, track1, track2, expiring_date FROM credit_cards"""

PLACEHOLDER_COMPANIES_SQL = """
SELECT DISTINCT business_id AS company_id, CAST(NULL AS VARCHAR) AS company_name, CAST(NULL AS VARCHAR) AS phone,
       CAST(NULL AS VARCHAR) AS email, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS website
FROM transactions WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT company_id FROM companies)"""

TRANSACTIONS_DELETE_SQL = f"""WITH {CLEAN_FACTS_CTE}
SELECT * FROM facts WHERE NOT COALESCE(business_id = 'b-1000' AND amount > 400, false)"""

DAILY_SALES_REFRESH_SQL = f"""WITH {CLEAN_FACTS_CTE}
SELECT CAST("timestamp" AS DATE) AS sale_date, CAST(ROUND(SUM(CAST(amount AS DECIMAL(20,2))), 2) AS DOUBLE)
       AS total_sold
FROM facts WHERE "timestamp" IS NOT NULL
  AND NOT COALESCE(business_id = 'b-1000' AND year("timestamp") = 2020, false)
GROUP BY 1"""
