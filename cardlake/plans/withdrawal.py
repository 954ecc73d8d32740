"""Taking back a faulty feed file after it was loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.money import money_sum
from cardlake.monthly import MONTH, MonthlyTable
from cardlake.plans.gold import card_status
from cardlake.plans.maintenance import refresh_daily_totals
from cardlake.plans.silver import CLEAN_FACTS_CTE
from cardlake.session import materialize
from cardlake.storage import TableStore


def ids_of_file(deliveries: DataFrame, file_name: str) -> DataFrame:
    """(transaction_id, elsewhere) of what a file delivered; ``elsewhere`` is true if another file did too."""
    here = F.col("file_name") == file_name
    return (deliveries.groupBy("transaction_id").agg(F.bool_or(here).alias("here"), F.bool_or(~here).alias("elsewhere"))
            .where("here").select("transaction_id", "elsewhere"))


def refresh_card_status(status: DataFrame, deleted: DataFrame, remaining: DataFrame) -> DataFrame:
    """Card statuses after a delete: only cards that lost facts are judged again, and those with none left go."""
    changed = materialize(deleted.where("card_id IS NOT NULL").select("card_id").distinct(), "changed-cards")
    return status.join(changed, "card_id", "left_anti").unionByName(card_status(remaining.join(changed, "card_id", "left_semi")))


def withdraw_file(facts: MonthlyTable, store: TableStore, deliveries: DataFrame, file_name: str) -> DataFrame:
    """Remove the facts that only ``file_name`` delivered, and return facts and totals per month before and after.

    ``store`` holds ``daily_sales`` and ``card_status`` of these facts, which are brought
    up to date, and gets ``delivered_again``: the file's ids that stay because another
    file has them.  The facts change last, so a withdrawal that failed can run again.
    """
    ids = materialize(ids_of_file(deliveries, file_name), "ids-of-file")
    store.replace(ids.where("elsewhere").select("transaction_id"), "delivered_again")
    withdrawn = ids.where("NOT elsewhere").select("transaction_id")
    state = facts.state()
    before = facts.read(state)
    removed = materialize(before.join(withdrawn, "transaction_id", "left_semi"), "withdrawn-facts")
    months = [row[0] for row in removed.select(MONTH).distinct().collect()]
    if months:
        touched = F.coalesce(F.col(MONTH).isin([m for m in months if m]), F.lit(None in months))
        after = facts.write(before.where(touched).join(withdrawn, "transaction_id", "left_anti").select(*before.columns), instead_of=months)
        remaining = facts.read(after)
        store.replace(refresh_daily_totals(store.read("daily_sales"), removed, remaining), "daily_sales")
        store.replace(refresh_card_status(store.read("card_status"), removed, remaining), "card_status")
        facts.publish(after, state)
    return _compared(before, removed)


def _compared(before: DataFrame, removed: DataFrame) -> DataFrame:
    """(month, facts_before, facts_after, total_before, total_after)."""
    def sums(rows: DataFrame, sign: int) -> DataFrame:
        return rows.groupBy(F.col(MONTH).alias("month")).agg(F.count(F.lit(1)).alias("facts"), money_sum("amount").alias("total")).withColumn("sign", F.lit(sign))

    had = F.col("sign") == 1
    return (sums(before, 1).unionByName(sums(removed, -1)).groupBy("month")
            .agg(F.sum(F.when(had, F.col("facts"))).alias("facts_before"), F.sum(F.col("facts") * F.col("sign")).alias("facts_after"),
                 F.sum(F.when(had, F.col("total"))).cast("double").alias("total_before"),
                 F.sum(F.when(had, F.col("total")).otherwise(-F.col("total"))).cast("double").alias("total_after")))


# --- Reference SQL (DuckDB) ------------------------------------------------------------

FEED_FILE_WITHDRAWAL_SQL = f"""WITH {CLEAN_FACTS_CTE},
gone AS (SELECT transaction_id FROM transaction_deliveries GROUP BY 1 HAVING bool_and(file_name = 'transactions-2020-03.csv')),
f AS (SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month, CAST(amount AS DECIMAL(20,2)) AS amount,
             transaction_id NOT IN (SELECT transaction_id FROM gone) AS stays FROM facts)
SELECT month, COUNT(*) AS facts_before, COUNT(*) FILTER (stays) AS facts_after, CAST(SUM(amount) AS DOUBLE) AS total_before,
       CAST(COALESCE(SUM(amount) FILTER (stays), 0) AS DOUBLE) AS total_after
FROM f GROUP BY month"""
