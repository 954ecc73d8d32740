"""The table behind the sales dashboard: sales by month, country and warehouse, with every subtotal."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.money import money_sum
from cardlake.functions.tax import tax_inclusive
from cardlake.functions.tokens import product_tokens
from cardlake.plans.silver import CLEAN_FACTS_CTE, PRODUCTS_CLEAN_SQL

#: Names of the dimensions in ``grouped_by``, and their columns.
DIMENSIONS = {"month": "month", "country": "country", "warehouse": "warehouse_id"}


def sales_monitor(clean: DataFrame, companies: DataFrame, products: DataFrame) -> DataFrame:
    """Tickets, units and gross revenue for each of the eight subsets of the dimensions.

    ``grouped_by`` names the subset ('all' for the grand total); dimensions outside
    it are NULL.  A transaction counts as one ticket of every group that it is in.

    Cleaned transactions are dealt by id once.  Repeated rows are dropped there,
    and each transaction's lines are put side by side: the first line in a group
    counts as its ticket there, so counting different tickets costs neither a
    shuffle nor a table of tickets and groups.
    """
    facts = clean.repartition("transaction_id").distinct()
    sold = product_tokens(facts.select("transaction_id", "business_id", "product_ids", F.trunc("timestamp", "month").alias("month")))
    lines = (sold.join(products.select("product_id", "warehouse_id", tax_inclusive("price").alias("price")), "product_id")
             .join(companies.select(F.col("company_id").alias("business_id"), "country"), "business_id", "left"))
    nothing = {column: F.lit(None).cast(lines.schema[column].dataType) for column in DIMENSIONS.values()}
    subsets = [names for size in range(len(DIMENSIONS) + 1) for names in combinations(DIMENSIONS, size)]
    by_ticket = (lines.groupBy("transaction_id", *DIMENSIONS.values()).agg(F.count(F.lit(1)).alias("units"), money_sum("price").alias("revenue"))
                 .groupBy("transaction_id").agg(F.collect_list(F.struct(*DIMENSIONS.values(), "units", "revenue")).alias("parts")))

    def first_in_group(names: tuple[str, ...]) -> Column:
        def group_of(part: Column) -> Column:
            return F.struct(F.lit(0).alias("all"), *(part[DIMENSIONS[name]].alias(name) for name in names))

        return F.array_position(F.transform("parts", group_of), group_of(F.col("part"))) == F.col("at") + 1

    groups = F.inline(F.array(*(
        F.struct(F.lit(",".join(names) or "all").alias("grouped_by"),
                 *((F.col("part")[column] if name in names else nothing[column]).alias(column) for name, column in DIMENSIONS.items()),
                 first_in_group(names).cast("long").alias("tickets"), F.col("part.units").alias("units"), F.col("part.revenue").alias("revenue"))
        for names in subsets)))
    return (by_ticket.select("parts", F.posexplode("parts").alias("at", "part")).select(groups)
            .groupBy("grouped_by", *DIMENSIONS.values())
            .agg(F.sum("tickets").alias("tickets"), F.sum("units").alias("units"), F.sum("revenue").cast("double").alias("revenue")))


# --- Reference SQL (DuckDB) ------------------------------------------------------------

SALES_MONITOR_SQL = f"""WITH {CLEAN_FACTS_CTE}, p AS ({PRODUCTS_CLEAN_SQL}),
tok AS (SELECT f.*, trim(t.tok) AS tok FROM facts f, unnest(string_split(f.product_ids, ',')) AS t(tok)),
lines AS (SELECT transaction_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month, country, warehouse_id,
                 ROUND(CAST(price AS DECIMAL(20,4)) * CAST(1.21 AS DECIMAL(6,4)), 2) AS price
          FROM tok JOIN p ON p.product_id = CASE WHEN regexp_full_match(tok, '[+-]?[0-9]+') THEN TRY_CAST(tok AS BIGINT) END
          LEFT JOIN companies c ON c.company_id = tok.business_id)
SELECT CASE GROUPING(month, country, warehouse_id) WHEN 0 THEN 'month,country,warehouse' WHEN 1 THEN 'month,country'
         WHEN 2 THEN 'month,warehouse' WHEN 3 THEN 'month' WHEN 4 THEN 'country,warehouse' WHEN 5 THEN 'country'
         WHEN 6 THEN 'warehouse' ELSE 'all' END AS grouped_by,
       month, country, warehouse_id, COUNT(DISTINCT transaction_id) AS tickets, COUNT(*) AS units, CAST(SUM(price) AS DOUBLE) AS revenue
FROM lines GROUP BY CUBE (month, country, warehouse_id) HAVING COUNT(*) > 0"""
