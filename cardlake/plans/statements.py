"""Payments per bank account over time: each one belongs to the IBAN that its card had then.

A card's updates and payments meet day by day.  Within a day, a payment takes the
newest update before it.  Payments before the first update of their day share one
IBAN, so they are added up and take the last update of an earlier day.  Payments of
one card in one second are added up first.  So neither a card with very many payments
nor one with very many updates fills a task: a window holds a day's seconds or a
card's days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.money import money_sum
from cardlake.plans.silver import CLEAN_FACTS_CTE


def payments_with_iban(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """(card_id, month, changed, iban, payments, amount): sums of ``facts`` by the IBAN that updates gave the card.

    ``changed`` is false where no update came before the payments; ``iban`` is NULL
    then, as it is after an update to NULL.
    """
    newest = (updates.where("card_id IS NOT NULL").groupBy("card_id", F.col("updated_at").alias("time"))
              .agg(F.max_by(F.struct("iban"), "update_id").alias("update")))
    paid = facts.groupBy("card_id", F.col("timestamp").alias("time")).agg(F.count(F.lit(1)).alias("payments"), money_sum("amount").alias("amount"))
    # At one time, the update comes first.
    events = newest.unionByName(paid, allowMissingColumns=True).withColumn("day", F.to_date("time"))
    so_far = Window.partitionBy("card_id", "day").orderBy("time", F.col("payments").isNotNull())
    sums = [F.sum("payments").alias("payments"), F.sum("amount").alias("amount")]
    days = (events.withColumn("current", F.last("update", ignorenulls=True).over(so_far))
            .groupBy("card_id", "day", "current").agg(*sums, F.max(F.when(F.col("update").isNotNull(), F.col("time"))).alias("time")))
    earlier = Window.partitionBy("card_id").orderBy("day", F.col("time").asc_nulls_first())
    found = days.withColumn("current", F.coalesce("current", F.last("current", ignorenulls=True).over(earlier))).where("payments IS NOT NULL")
    return (found.groupBy("card_id", F.trunc("day", "month").alias("month"), "current").agg(*sums)
            .select("card_id", "month", F.col("current").isNotNull().alias("changed"), "current.iban", "payments", "amount"))


def iban_monthly_statement(facts: DataFrame, cards: DataFrame, updates: DataFrame) -> DataFrame:
    """(iban, month, payments, total_amount) of the approved payments of known cards; NULL is one account."""
    approved = facts.where("declined = 0 AND timestamp IS NOT NULL AND card_id IS NOT NULL")
    first = cards.groupBy("card_id").agg(F.min("iban").alias("first_iban"))
    booked = payments_with_iban(approved, updates).join(first, "card_id")
    return (booked.groupBy(F.when(F.col("changed"), F.col("iban")).otherwise(F.col("first_iban")).alias("iban"), "month")
            .agg(F.sum("payments").alias("payments"), F.sum("amount").cast("double").alias("total_amount")))


# --- Reference SQL (DuckDB) ------------------------------------------------------------

IBAN_MONTHLY_STATEMENT_SQL = f"""WITH {CLEAN_FACTS_CTE},
paid AS (SELECT row_number() OVER () AS n, * FROM facts WHERE declined = 0 AND "timestamp" IS NOT NULL),
booked AS (SELECT p.n, any_value(p."timestamp") AS t, any_value(p.amount) AS amount,
             CASE WHEN COUNT(u.update_id) > 0 THEN arg_max_null(u.iban, (u.updated_at, u.update_id)) ELSE any_value(c.iban) END AS iban
           FROM paid p JOIN credit_cards c ON c.id = p.card_id
           LEFT JOIN card_updates u ON u.card_id = p.card_id AND u.updated_at <= p."timestamp" GROUP BY p.n)
SELECT iban, CAST(date_trunc('month', t) AS DATE) AS month, COUNT(*) AS payments, CAST(SUM(CAST(amount AS DECIMAL(20,2))) AS DOUBLE) AS total_amount
FROM booked GROUP BY 1, 2"""
