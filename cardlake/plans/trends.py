"""Trend and purchase-history reports built on window functions.

Scale notes.  The daily reports run over the daily totals table, one row per
calendar day (a few thousand rows whatever the fact volume), so their
ordered windows are cheap.  Per-user windows over the facts are written so
that a single heavy user cannot pin a third of the data on one task:

* the first n purchases per user use a ranking filter, which Spark executes
  as a group limit inside each map task before the shuffle;
* the moving average windows over (user, day) and stitches day boundaries
  through a per-(user, day) summary, so the only per-user window runs over
  one row per active day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.money import as_micros, as_money, half_up_ratio, mean_of_micros, micros_sum, rounded
from cardlake.plans.silver import CLEAN_FACTS_CTE
from cardlake.session import materialize


def day_over_day_sales(daily: DataFrame) -> DataFrame:
    """Each day beside the previous recorded day and the percent change."""
    w = Window.orderBy("sale_date")
    prev = F.lag("total_sold").over(w)
    d = daily.select("sale_date", "total_sold", prev.alias("prev"))
    pct = half_up_ratio((as_micros("total_sold") - as_micros("prev")) * 100, as_micros("prev"), 2)
    return d.select("sale_date", rounded(F.col("total_sold"), 2).alias("sales_today"),
                    rounded(F.col("prev"), 2).alias("sales_previous"),
                    pct.alias("pct_change"))


def year_to_date_sales(daily: DataFrame) -> DataFrame:
    """Each day's total and the running total since 1 January of its year."""
    w = (Window.partitionBy(F.year("sale_date")).orderBy("sale_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("sale_date", rounded(F.col("total_sold"), 2).alias("sales_today"),
                        rounded(F.sum("total_sold").over(w), 2).alias("sales_ytd"))


# Purchase order within a user: time, then transaction id, then amount.  Two
# versions of one id at one time are otherwise tied; ordering them by amount
# makes every result repeatable (versions that share the amount are
# interchangeable for every figure computed here).
PURCHASE_ORDER = ("timestamp", "transaction_id", "amount")


def first_purchases(facts: DataFrame, n: int = 3) -> DataFrame:
    """The first n purchases per user, in purchase order."""
    w = Window.partitionBy("user_id").orderBy(*PURCHASE_ORDER)
    return (facts.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
            .select("user_id", "transaction_id", "timestamp", "amount")
            .withColumn("rn", F.row_number().over(w))
            .where(F.col("rn") <= n))


def third_purchase(facts: DataFrame, users: DataFrame, n: int = 3) -> DataFrame:
    """Date and amount of the n-th purchase and mean of the first n, per user row."""
    firsts = first_purchases(facts, n)
    per_user = (firsts.groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("k"),
                     F.max(F.when(F.col("rn") == n, F.to_date("timestamp"))).alias("purchase_date"),
                     F.max(F.when(F.col("rn") == n, F.col("amount"))).alias("amount"),
                     micros_sum("amount").alias("micros"))
                .where(F.col("k") == n))
    return (per_user.join(users, "user_id")
            .select("user_id", "origin",
                    F.concat(F.col("name"), F.lit(" "), F.col("surname")).alias("full_name"),
                    "email", "purchase_date", "amount",
                    mean_of_micros("micros", "k").alias("avg_first_three")))


def purchase_moving_avg(facts: DataFrame) -> DataFrame:
    """Mean of each purchase and the user's two preceding ones, unrounded."""
    rows = (facts.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
            .select("user_id", "transaction_id", "timestamp", "amount")
            .withColumn("day", F.to_date("timestamp")))
    in_day = Window.partitionBy("user_id", "day").orderBy(*PURCHASE_ORDER)
    whole_day = in_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.select("*", F.row_number().over(in_day).alias("rn"),
                       F.count(F.lit(1)).over(whole_day).alias("cnt"),
                       F.lag("amount", 1).over(in_day).alias("lag1"),
                       F.lag("amount", 2).over(in_day).alias("lag2"))
    # Both the day summary and the final rows read these windowed rows; a
    # written table in the shared folder computes the shuffle and window once.
    rows = materialize(rows, "purchase_moving_avg")
    # Last two amounts of every (user, day), then the two amounts just before each day.
    tails = (rows.where(F.col("rn") >= F.col("cnt") - 1)
             .groupBy("user_id", "day")
             .agg(F.max(F.when(F.col("rn") == F.col("cnt"), F.col("amount"))).alias("last1"),
                  F.max(F.when(F.col("rn") == F.col("cnt") - 1, F.col("amount"))).alias("last2"),
                  F.max("cnt").alias("cnt")))
    by_day = Window.partitionBy("user_id").orderBy("day")
    carry = tails.select(
        "user_id", "day",
        F.lag("last1", 1).over(by_day).alias("p1"),
        F.when(F.lag("cnt", 1).over(by_day) >= 2, F.lag("last2", 1).over(by_day))
        .otherwise(F.lag("last1", 2).over(by_day)).alias("p2"))
    joined = rows.join(carry, ["user_id", "day"])
    prev1 = F.when(F.col("rn") == 1, F.col("p1")).otherwise(F.col("lag1"))
    prev2 = (F.when(F.col("rn") == 1, F.col("p2")).when(F.col("rn") == 2, F.col("p1"))
             .otherwise(F.col("lag2")))
    values = [as_money(F.col("amount")), as_money(prev1), as_money(prev2)]
    total = sum((F.coalesce(v, as_money(F.lit(0))) for v in values), as_money(F.lit(0)))
    count = sum((F.when(v.isNotNull(), 1).otherwise(0) for v in values), F.lit(0))
    # exact decimal sum, then one double division: the same value any engine
    # computing sum-as-double / count produces
    return joined.select("user_id", "transaction_id", "timestamp", "amount",
                         (total.cast("double") / count).alias("moving_avg"))


# --- Reference SQL (DuckDB) ----------------------------------------------------------

_W = f"WITH {CLEAN_FACTS_CTE}"
_DAILY = """daily AS (SELECT CAST("timestamp" AS DATE) AS sale_date, SUM(CAST(amount AS DECIMAL(20,2))) AS total
                      FROM facts WHERE "timestamp" IS NOT NULL GROUP BY 1)"""

DAY_OVER_DAY_SALES_SQL = f"""{_W}, {_DAILY},
l AS (SELECT sale_date, total, lag(total) OVER (ORDER BY sale_date) AS prev FROM daily),
c AS (SELECT *, CAST(total * 100 AS HUGEINT) AS t, CAST(prev * 100 AS HUGEINT) AS p FROM l)
SELECT sale_date, CAST(ROUND(total, 2) AS DOUBLE) AS sales_today, CAST(ROUND(prev, 2) AS DOUBLE) AS sales_previous,
       CASE WHEN p IS NULL OR p = 0 THEN NULL
            ELSE (CASE WHEN ((t - p) < 0) <> (p < 0) THEN -1 ELSE 1 END)
                 * ((2 * abs((t - p) * 10000) + abs(p)) // (2 * abs(p))) / 100.0 END AS pct_change
FROM c"""

YEAR_TO_DATE_SALES_SQL = f"""{_W}, {_DAILY}
SELECT sale_date, CAST(ROUND(total, 2) AS DOUBLE) AS sales_today,
       CAST(ROUND(SUM(total) OVER (PARTITION BY year(sale_date) ORDER BY sale_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS sales_ytd
FROM daily"""

THIRD_PURCHASE_SQL = f"""{_W},
u AS (SELECT id AS user_id, name, surname, email, 'American' AS origin FROM american_users UNION ALL
      SELECT id, name, surname, email, 'European' FROM european_users),
r AS (SELECT user_id, "timestamp", amount,
             row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", transaction_id, amount) AS rn
      FROM facts WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
t AS (SELECT user_id, MAX(CASE WHEN rn = 3 THEN CAST("timestamp" AS DATE) END) AS purchase_date,
             MAX(CASE WHEN rn = 3 THEN amount END) AS amount,
             SUM(CAST(CAST(amount AS DECIMAL(20,2)) * 100 AS HUGEINT)) AS c, COUNT(*) AS k
      FROM r WHERE rn <= 3 GROUP BY user_id HAVING COUNT(*) = 3)
SELECT t.user_id, u.origin, u.name || ' ' || u.surname AS full_name, u.email, t.purchase_date, t.amount,
       (CASE WHEN c < 0 THEN -1 ELSE 1 END) * ((2 * abs(c) + 3) // 6) / 100.0 AS avg_first_three
FROM t JOIN u USING (user_id)"""

PURCHASE_MOVING_AVG_SQL = f"""{_W},
w AS (SELECT user_id, transaction_id, "timestamp", amount,
             SUM(CAST(amount AS DECIMAL(20,2))) OVER (PARTITION BY user_id ORDER BY "timestamp", transaction_id,
                 amount ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s,
             COUNT(amount) OVER (PARTITION BY user_id ORDER BY "timestamp", transaction_id, amount
                 ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n
      FROM facts WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT user_id, transaction_id, "timestamp", amount, CAST(s AS DOUBLE) / n AS moving_avg FROM w"""
