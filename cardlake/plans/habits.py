"""What customers come back for: retention by first month, products of one basket, and repeats of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.plans.gold import TRANSACTIONS_FLAT_SQL
from cardlake.plans.silver import CLEAN_FACTS_CTE
from cardlake.session import materialize


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who buy in each later month.

    Works on cleaned transactions: a customer counts once a month however
    often a row was delivered, so full rows needn't be made distinct first.
    """
    months = (clean.where("user_id is not null and timestamp is not null")
              .select("user_id", F.trunc("timestamp", "month").alias("month")).distinct())
    by_cohort = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    active = (by_cohort.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_users"))
              .withColumn("months_since", F.months_between("month", "cohort_month").cast("int")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_users", size)
            .select("cohort_month", "months_since", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def products_bought_together(flat: DataFrame) -> DataFrame:
    """Pairs of products that share a transaction, and how much more often than chance (``lift``).

    A basket's products are a set, so it is never longer than the catalog.
    """
    baskets = materialize(flat.groupBy("transaction_id").agg(F.sort_array(F.collect_set("product_sku")).alias("products")),
                          "baskets")
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    pairs = (baskets.select(F.explode("products").alias("product_a"), "products")
             .select("product_a", F.explode(F.filter("products", lambda p: p > F.col("product_a"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_both")))
    total = baskets.agg(F.count(F.lit(1)).cast("double")).scalar()
    chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (pairs.join(single.toDF("product_a", "baskets_a"), "product_a").join(single.toDF("product_b", "baskets_b"), "product_b")
            .select("product_a", "product_b", "baskets_a", "baskets_b", "baskets_both",
                    (F.col("baskets_both") * total / chance).alias("lift")))


def redelivery_delay_profile(deliveries: DataFrame) -> DataFrame:
    """How long after a transaction's first delivery its repeats arrive, per feed file and kind.

    A repeat equal to an earlier delivery is a ``redelivery``, any other a
    ``correction``.  The delays bound how long streams must remember an id.
    """
    order = ["delivered_at", "delivery_id"]
    of_id = Window.partitionBy("transaction_id").orderBy(*order)
    same = Window.partitionBy("transaction_id", "row_checksum").orderBy(*order)
    micros = F.unix_micros(F.col("delivered_at").cast("timestamp"))
    repeats = (deliveries.select("file_name", "transaction_id", "row_checksum", *order, F.row_number().over(of_id).alias("nth"),
                                 ((micros - F.first(micros).over(of_id)) / 3.6e9).alias("hours"))
               .withColumn("kind", F.when(F.row_number().over(same) > 1, "redelivery").otherwise("correction"))
               .where("nth > 1").select("file_name", "kind", "hours"))
    group = Window.partitionBy("file_name", "kind")
    ranked = repeats.select("*", F.row_number().over(group.orderBy("hours")).alias("at"), F.count(F.lit(1)).over(group).alias("n"))

    def at(percent: int):
        return F.max(F.when(F.col("at") == F.ceil(F.col("n") * percent / 100), F.col("hours")))

    return ranked.groupBy("file_name", "kind").agg(
        F.count(F.lit(1)).alias("repeats"), at(50).alias("median_hours"), at(99).alias("p99_hours"),
        F.max("hours").alias("max_hours"))


# --- Reference SQL (DuckDB) ------------------------------------------------------------

COHORT_RETENTION_SQL = f"""WITH {CLEAN_FACTS_CTE},
m AS (SELECT DISTINCT user_id, date_trunc('month', "timestamp") AS month FROM facts
      WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
c AS (SELECT user_id, MIN(month) AS cohort FROM m GROUP BY user_id),
s AS (SELECT cohort, COUNT(*) AS cohort_users FROM c GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       cohort_users, COUNT(*) AS active_users, COUNT(*) / cohort_users AS retention
FROM m JOIN c USING (user_id) JOIN s USING (cohort) GROUP BY cohort, month, cohort_users"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH b AS (SELECT DISTINCT transaction_id, product_sku AS p FROM ({TRANSACTIONS_FLAT_SQL})),
n AS (SELECT p, COUNT(*) AS n FROM b GROUP BY p),
pairs AS (SELECT x.p AS product_a, y.p AS product_b, COUNT(*) AS baskets_both
          FROM b x JOIN b y ON x.transaction_id = y.transaction_id AND x.p < y.p GROUP BY x.p, y.p)
SELECT product_a, product_b, a.n AS baskets_a, c.n AS baskets_b, baskets_both,
       baskets_both * (SELECT COUNT(DISTINCT transaction_id) FROM b)::DOUBLE / (a.n::DOUBLE * c.n) AS lift
FROM pairs JOIN n a ON a.p = product_a JOIN n c ON c.p = product_b"""

REDELIVERY_DELAY_PROFILE_SQL = """
WITH d AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY delivered_at, delivery_id) AS nth,
                  row_number() OVER (PARTITION BY transaction_id, row_checksum ORDER BY delivered_at, delivery_id) AS again,
                  (epoch_us(delivered_at) - MIN(epoch_us(delivered_at)) OVER (PARTITION BY transaction_id)) / 3.6e9 AS hours
           FROM transaction_deliveries)
SELECT file_name, CASE WHEN again > 1 THEN 'redelivery' ELSE 'correction' END AS kind, COUNT(*) AS repeats,
       quantile_disc(hours, 0.5) AS median_hours, quantile_disc(hours, 0.99) AS p99_hours, MAX(hours) AS max_hours
FROM d WHERE nth > 1 GROUP BY ALL"""
