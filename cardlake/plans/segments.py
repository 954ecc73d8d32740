"""Customers scored by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.money import money_sum
from cardlake.operators.ranks import rank_cuts, rank_score
from cardlake.plans.silver import CLEAN_FACTS_CTE
from cardlake.session import materialize

SCORES = 5


def customer_segments(facts: DataFrame) -> DataFrame:
    """Last purchase, purchases and spend of each customer, each with a score from 1 to 5 (best).

    A score rates a customer against all others by the share of them that have a
    smaller value, so customers with equal values get equal scores.
    """
    bought = facts.where("declined = 0 AND user_id IS NOT NULL AND timestamp IS NOT NULL")
    customers = materialize(bought.groupBy("user_id").agg(
        F.to_date(F.max("timestamp")).alias("last_purchase"), F.count(F.lit(1)).alias("purchases"),
        F.round(money_sum("amount"), 2).alias("total_spent")), "customers")
    measures = {"recency_score": F.unix_date("last_purchase"), "frequency_score": F.col("purchases"), "monetary_score": F.col("total_spent")}
    cuts = rank_cuts(customers, measures, SCORES)
    return customers.select("user_id", "last_purchase", "purchases", F.col("total_spent").cast("double").alias("total_spent"),
                            *(rank_score(value, cuts[name]).alias(name) for name, value in measures.items()))


# --- Reference SQL (DuckDB) ------------------------------------------------------------

CUSTOMER_SEGMENTS_SQL = f"""WITH {CLEAN_FACTS_CTE},
c AS (SELECT user_id, CAST(MAX("timestamp") AS DATE) AS last_purchase, COUNT(*) AS purchases, SUM(CAST(amount AS DECIMAL(20,2))) AS total
      FROM facts WHERE declined = 0 AND user_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY user_id)
SELECT user_id, last_purchase, purchases, CAST(total AS DOUBLE) AS total_spent,
       1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // COUNT(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // COUNT(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total) - 1) // COUNT(*) OVER () AS monetary_score
FROM c"""
