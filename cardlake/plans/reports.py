"""Sales, company and customer reports over the clean facts.

Inputs are DataFrames: ``facts`` (clean facts, see silver.clean_facts),
``companies`` (companies_clean), ``users`` (users_combined), ``cards``
(credit_cards_clean).  "Approved" means declined = 0; NULL is not approved.

Scale notes.  Aggregating reports reduce the facts per business_id (or per
user) first and join the small per-key result to the dimension, so the
dominant merchant is collapsed by map-side partial aggregation before any
shuffle and the join moves one row per key.  Global averages are scalar
subqueries (``DataFrame.scalar()``), evaluated once, never a cross join.
Row-level reports join the facts to companies directly and leave the join
strategy to Catalyst: broadcast only when the file-size estimate is under
the session threshold, otherwise a sort-merge join whose hot partitions
adaptive execution splits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.money import as_micros, half_up_ratio, mean_of_micros, micros_sum, money_mean, money_sum, rounded
from cardlake.plans.silver import CLEAN_FACTS_CTE

# Dates used by the two band reports.
BAND_DATES = [dt.date(2015, 4, 29), dt.date(2018, 7, 20), dt.date(2024, 3, 13)]


def approved(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("declined") == 0)


def sale_date(ts: str = "timestamp"):
    return F.to_date(F.col(ts))


def _company_totals(facts: DataFrame, *extra_keys) -> DataFrame:
    """Per business_id (and extra keys): sum in millionths and count."""
    return (facts.groupBy("business_id", *extra_keys)
            .agg(micros_sum("amount").alias("micros"), F.count("amount").alias("n")))


def _with_company(per_company: DataFrame, companies: DataFrame) -> DataFrame:
    return per_company.join(companies.withColumnRenamed("company_id", "business_id"), "business_id")


# --- approximate summaries ------------------------------------------------------

def approx_cardholders_by_country(facts: DataFrame, companies: DataFrame, lg_k: int = 15) -> DataFrame:
    """Distinct cardholders per company country from mergeable HLL sketches.

    Sketches are built per business_id (map-side, so the dominant merchant
    never gathers its users on one task), merged per country and estimated.
    Small sets are counted exactly by the sketch's list mode; the relative
    error of large ones is about 1.04 / sqrt(2 ** lg_k).
    """
    per_company = (facts.where(F.col("user_id").isNotNull())
                   .groupBy("business_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch")))
    return (_with_company(per_company, companies)
            .groupBy("country").agg(F.hll_union_agg("sketch").alias("sketch"))
            .select("country", F.hll_sketch_estimate("sketch").cast("bigint").alias("cardholders")))


def amount_quantiles_by_country(facts: DataFrame, companies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of amounts per company country.

    percentile_approx keeps a bounded summary per group (Greenwald-Khanna),
    merged map-side; the rank error is at most n / accuracy.
    """
    joined = facts.select("business_id", "amount").join(
        companies.select(F.col("company_id").alias("business_id"), "country"), "business_id")
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (joined.groupBy("country").agg(F.count(F.lit(1)).alias("facts"), q.alias("q"))
            .select("country", "facts", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90")))


# --- countries ---------------------------------------------------------------

def selling_countries(facts: DataFrame, companies: DataFrame) -> DataFrame:
    sellers = approved(facts).select(F.col("business_id").alias("company_id")).distinct()
    return companies.join(sellers, "company_id", "left_semi").select("country").distinct()


def sales_by_country(facts: DataFrame, companies: DataFrame) -> DataFrame:
    per_company = approved(facts).groupBy("business_id").agg(money_sum("amount").alias("total"))
    by_country = (_with_company(per_company, companies)
                  .groupBy("country").agg(F.sum("total").alias("total")))
    return (by_country.select("country", rounded(F.col("total"), 0).alias("total_sales"))
            .orderBy(F.col("total_sales").desc(), F.col("country").asc_nulls_last()))


def selling_country_count(facts: DataFrame, companies: DataFrame) -> DataFrame:
    return selling_countries(facts, companies).agg(F.count("country").alias("countries"))


def sales_by_country_year(facts: DataFrame, companies: DataFrame) -> DataFrame:
    dated = approved(facts).where(F.col("timestamp").isNotNull()).withColumn("year", F.year("timestamp"))
    per_company = dated.groupBy("business_id", "year").agg(
        F.count(F.lit(1)).alias("n"), money_sum("amount").alias("total"))
    return (_with_company(per_company, companies)
            .groupBy("country", "year")
            .agg(F.sum("n").alias("transactions"), F.sum("total").alias("total"))
            .select("country", F.col("year").cast("int").alias("year"), "transactions",
                    rounded(F.col("total"), 2).alias("total_sales")))


# --- companies ---------------------------------------------------------------

def top_company_by_avg_sale(facts: DataFrame, companies: DataFrame, k: int = 1) -> DataFrame:
    per_company = _company_totals(approved(facts))
    return (_with_company(per_company, companies)
            .select(F.col("business_id").alias("company_id"), "company_name",
                    mean_of_micros("micros", "n").alias("avg_sale"))
            .orderBy(F.col("avg_sale").desc(), F.col("company_id").asc())
            .limit(k))


def _global_mean(facts: DataFrame):
    """Scalar subquery: (micros, n) over all approved facts."""
    g = approved(facts).agg(F.struct(micros_sum("amount").alias("micros"),
                                     F.count("amount").alias("n")).alias("g"))
    return g.scalar()


def companies_above_avg_mean(facts: DataFrame, companies: DataFrame) -> DataFrame:
    g = _global_mean(facts)
    per_company = _company_totals(approved(facts))
    # micros/n > G/N  <=>  micros*N > G*n  (exact, counts are positive)
    above = per_company.where(F.col("micros") * g["n"] > g["micros"] * F.col("n"))
    return companies.join(above.select(F.col("business_id").alias("company_id")), "company_id", "left_semi") \
        .select("company_id", "company_name")


def companies_above_avg_any(facts: DataFrame, companies: DataFrame) -> DataFrame:
    g = _global_mean(facts)
    micros = as_micros("amount")
    big = approved(facts).where(micros * g["n"] > g["micros"]) \
        .select(F.col("business_id").alias("company_id")).distinct()
    return companies.join(big, "company_id", "left_semi").select("company_id", "company_name")


def companies_without_transactions(raw_transactions: DataFrame, companies: DataFrame) -> DataFrame:
    used = raw_transactions.select(F.col("business_id").alias("company_id")).distinct()
    return companies.join(used, "company_id", "left_anti").select("company_id", "company_name")


def company_volume_class(facts: DataFrame, companies: DataFrame, threshold: int = 400) -> DataFrame:
    counts = facts.groupBy(F.col("business_id").alias("company_id")).agg(F.count(F.lit(1)).alias("n"))
    joined = companies.join(counts, "company_id", "left")
    tx = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return (joined.select("company_id", "company_name", tx.alias("transactions"),
                          F.when(tx > threshold, F.lit(f"Más de {threshold}"))
                          .otherwise(F.lit(f"{threshold} o menos")).alias("category"))
            .orderBy(F.col("transactions").desc(), F.col("company_id").asc()))


def marketing_view(facts: DataFrame, companies: DataFrame) -> DataFrame:
    per_company = _company_totals(approved(facts))
    return (_with_company(per_company, companies)
            .select(F.col("business_id").alias("company_id"), "company_name", "phone", "country",
                    mean_of_micros("micros", "n").alias("avg_purchase"))
            .orderBy(F.col("avg_purchase").desc(), F.col("company_id").asc()))


def marketing_kpis(facts: DataFrame, companies: DataFrame, threshold: int = 260) -> DataFrame:
    per_company = _company_totals(facts)
    grouped = (_with_company(per_company, companies)
               .groupBy("company_name", "phone", "country")
               .agg(F.sum("micros").alias("micros"), F.sum("n").alias("n")))
    avg = mean_of_micros("micros", "n")
    return (grouped.select("company_name", "phone", "country", avg.alias("avg_purchase_amount"))
            .withColumn("client_tier", F.when(F.col("avg_purchase_amount") > threshold, "Premium")
                        .otherwise("Standard"))
            .orderBy("client_tier", F.col("avg_purchase_amount").desc(), F.col("company_name").asc()))


def company_daily_sales(facts: DataFrame, companies: DataFrame) -> DataFrame:
    dated = facts.where(F.col("timestamp").isNotNull()).withColumn("sale_date", sale_date())
    per_day = dated.groupBy("business_id", "sale_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("declined") == 1, 1)).alias("declined_count"),
        money_sum(F.when(F.col("declined") == 0, F.col("amount"))).alias("approved"))
    return (_with_company(per_day, companies)
            .select(F.col("business_id").alias("company_id"), "sale_date", "company_name", "transactions",
                    "declined_count",
                    rounded(F.coalesce(F.col("approved"), F.lit(0).cast("decimal(30,2)")), 2)
                    .alias("approved_total")))


def decline_rate_by_company(facts: DataFrame, companies: DataFrame) -> DataFrame:
    per_company = (facts.where(F.col("declined").isNotNull())
                   .groupBy("business_id")
                   .agg(F.count(F.lit(1)).alias("attempts"),
                        F.count(F.when(F.col("declined") == 1, 1)).alias("declined_count")))
    return (_with_company(per_company, companies)
            .select(F.col("business_id").alias("company_id"), "company_name", "attempts", "declined_count",
                    (F.col("declined_count") / F.col("attempts")).alias("decline_rate"))
            .orderBy(F.col("decline_rate").desc(), F.col("company_id").asc()))


# --- row-level reports ---------------------------------------------------------

def country_transactions(facts: DataFrame, companies: DataFrame, country: str = "Germany") -> DataFrame:
    local = companies.where(F.col("country") == country).select(F.col("company_id").alias("business_id"))
    return facts.join(local, "business_id", "left_semi").select(*facts.columns)


def _band(facts: DataFrame, companies: DataFrame, low, high, dates) -> DataFrame:
    rows = (facts.where(F.col("amount").between(low, high))
            .withColumn("sale_date", sale_date())
            .where(F.col("sale_date").isin(list(dates))))
    return rows.join(companies.withColumnRenamed("company_id", "business_id"), "business_id")


def approved_sales_in_band(facts: DataFrame, companies: DataFrame, low: float = 350, high: float = 400,
                           dates=tuple(BAND_DATES)) -> DataFrame:
    rows = _band(approved(facts), companies, low, high, dates)
    return (rows.orderBy(F.col("amount").desc(), F.col("transaction_id").asc())
            .select("company_name", "phone", "country", "sale_date", "amount"))


def company_activity_in_band(facts: DataFrame, companies: DataFrame, low: float = 100, high: float = 200,
                             dates=tuple(BAND_DATES)) -> DataFrame:
    return _band(facts, companies, low, high, dates).select("company_name", "country", "sale_date")


def country_day_transactions(facts: DataFrame, companies: DataFrame, country: str | None = "Germany",
                             day: dt.date | None = dt.date(2022, 3, 12)) -> DataFrame:
    rows = facts.withColumn("sale_date", sale_date())
    if day is not None:
        # A range on the timestamp rather than to_date(ts) = day keeps the filter pushable.
        start = dt.datetime.combine(day, dt.time())
        rows = rows.where((F.col("timestamp") >= F.lit(start).cast("timestamp_ntz"))
                          & (F.col("timestamp") < F.lit(start + dt.timedelta(days=1)).cast("timestamp_ntz")))
    dims = companies
    if country is not None:
        dims = dims.where(F.col("country") == country)
    return (rows.join(dims.withColumnRenamed("company_id", "business_id"), "business_id")
            .select("company_name", "country", rounded(F.col("amount"), 2).alias("amount"), "sale_date"))


# --- days ------------------------------------------------------------------------

def top_revenue_days(facts: DataFrame, k: int = 5) -> DataFrame:
    days = (approved(facts).where(F.col("timestamp").isNotNull())
            .groupBy(sale_date().alias("sale_date")).agg(money_sum("amount").alias("revenue")))
    return (days.orderBy(F.col("revenue").desc(), F.col("sale_date").asc()).limit(k)
            .select("sale_date", F.col("revenue").cast("double").alias("revenue")))


def top_revenue_days_in_year(facts: DataFrame, year: int = 2021, k: int = 5) -> DataFrame:
    start, end = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    rows = facts.where((F.col("timestamp") >= F.lit(start).cast("timestamp_ntz"))
                       & (F.col("timestamp") < F.lit(end).cast("timestamp_ntz")))
    days = rows.groupBy(sale_date().alias("sale_date")).agg(money_sum("amount").alias("total"))
    return (days.select("sale_date", rounded(F.col("total"), 2).alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("sale_date").asc()).limit(k))


# --- customers ---------------------------------------------------------------------

def frequent_users(facts: DataFrame, users: DataFrame, more_than: int = 80) -> DataFrame:
    counts = (facts.where(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("transactions"))
              .where(F.col("transactions") > more_than))
    return users.join(counts, "user_id").select(*users.columns, "transactions")


def avg_amount_by_iban(facts: DataFrame, cards: DataFrame, companies: DataFrame,
                       company_name: str = "Orvane Trading Ltd") -> DataFrame:
    named = companies.where(F.col("company_name") == company_name) \
        .select(F.col("company_id").alias("business_id"), "company_name")
    per_card = (facts.join(named.select("business_id"), "business_id", "left_semi")
                .groupBy("business_id", "card_id")
                .agg(micros_sum("amount").alias("micros"), F.count("amount").alias("n")))
    with_iban = (per_card.join(cards.select("card_id", "iban"), "card_id")
                 .join(named, "business_id"))
    return (with_iban.groupBy("company_name", "iban")
            .agg(F.sum("micros").alias("micros"), F.sum("n").alias("n"))
            .select("company_name", "iban", mean_of_micros("micros", "n")
                    .alias("avg_amount")))


def vip_customers(facts: DataFrame, users: DataFrame, more_than: float = 500) -> DataFrame:
    per_user = (facts.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("purchases"), money_mean("amount").alias("avg_ticket"),
                     F.max("amount").alias("max_purchase"), money_sum("amount").alias("total"))
                .where(F.col("total") > more_than))
    return (per_user.join(users, "user_id")
            .select("user_id", "origin",
                    F.concat(F.col("name"), F.lit(" "), F.col("surname")).alias("full_name"),
                    "email", "purchases", "avg_ticket", "max_purchase",
                    rounded(F.col("total"), 2).alias("total_spent"))
            .orderBy(F.col("total_spent").desc(), F.col("user_id").asc(), F.col("origin").asc()))


def transactions_preview(clean: DataFrame, n: int = 10) -> DataFrame:
    """Any n rows: a limit is the feature here, so Spark can stop early."""
    return clean.limit(n)


# --- Reference SQL (DuckDB, raw feeds registered as views) --------------------------

def mean2_sql(col: str = "amount") -> str:
    """Mean of a money column rounded half away from zero, with exact integer steps."""
    c = f"SUM(CAST(CAST({col} AS DECIMAL(20,2)) * 100 AS HUGEINT))"
    n = f"COUNT({col})"
    return f"((CASE WHEN {c} < 0 THEN -1 ELSE 1 END) * ((2 * abs({c}) + {n}) // (2 * {n})) / 100.0)"


def sum2_sql(col: str = "amount", places: int = 2) -> str:
    return f"CAST(ROUND(SUM(CAST({col} AS DECIMAL(20,2))), {places}) AS DOUBLE)"


_W = f"WITH {CLEAN_FACTS_CTE}"
_DATES = "(DATE '2015-04-29', DATE '2018-07-20', DATE '2024-03-13')"

SELLING_COUNTRIES_SQL = f"""{_W}
SELECT DISTINCT country FROM companies c
WHERE EXISTS (SELECT 1 FROM facts f WHERE f.declined = 0 AND f.business_id = c.company_id)"""

SALES_BY_COUNTRY_SQL = f"""{_W}
SELECT c.country, {sum2_sql('f.amount', 0)} AS total_sales
FROM facts f JOIN companies c ON f.business_id = c.company_id
WHERE f.declined = 0 GROUP BY c.country ORDER BY total_sales DESC, country ASC NULLS LAST"""

SELLING_COUNTRY_COUNT_SQL = f"""{_W}
SELECT CAST(COUNT(DISTINCT c.country) AS BIGINT) AS countries
FROM facts f JOIN companies c ON f.business_id = c.company_id WHERE f.declined = 0"""

SALES_BY_COUNTRY_YEAR_SQL = f"""{_W}
SELECT c.country, CAST(year(f."timestamp") AS INTEGER) AS year, CAST(COUNT(*) AS BIGINT) AS transactions,
       {sum2_sql('f.amount')} AS total_sales
FROM facts f JOIN companies c ON f.business_id = c.company_id
WHERE f.declined = 0 AND f."timestamp" IS NOT NULL GROUP BY 1, 2"""

TOP_COMPANY_BY_AVG_SALE_SQL = f"""{_W}
SELECT c.company_id, c.company_name, {mean2_sql('f.amount')} AS avg_sale
FROM facts f JOIN companies c ON f.business_id = c.company_id WHERE f.declined = 0
GROUP BY c.company_id, c.company_name ORDER BY avg_sale DESC, company_id LIMIT 1"""

COMPANIES_ABOVE_AVG_MEAN_SQL = f"""{_W},
g AS (SELECT SUM(CAST(CAST(amount AS DECIMAL(20,2)) * 100 AS HUGEINT)) AS cents, COUNT(*) AS n
      FROM facts WHERE declined = 0),
per AS (SELECT business_id, SUM(CAST(CAST(amount AS DECIMAL(20,2)) * 100 AS HUGEINT)) AS cents,
               COUNT(*) AS n FROM facts WHERE declined = 0 GROUP BY business_id)
SELECT c.company_id, c.company_name FROM companies c JOIN per ON per.business_id = c.company_id, g
WHERE per.cents * g.n > g.cents * per.n"""

COMPANIES_ABOVE_AVG_ANY_SQL = f"""{_W},
g AS (SELECT SUM(CAST(CAST(amount AS DECIMAL(20,2)) * 100 AS HUGEINT)) AS cents, COUNT(*) AS n
      FROM facts WHERE declined = 0)
SELECT c.company_id, c.company_name FROM companies c
WHERE EXISTS (SELECT 1 FROM facts f, g WHERE f.declined = 0 AND f.business_id = c.company_id
              AND CAST(CAST(f.amount AS DECIMAL(20,2)) * 100 AS HUGEINT) * g.n > g.cents)"""

COMPANIES_WITHOUT_TRANSACTIONS_SQL = """
SELECT company_id, company_name FROM companies c
WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.business_id = c.company_id)"""

COMPANY_VOLUME_CLASS_SQL = f"""{_W},
n AS (SELECT business_id, COUNT(*) AS n FROM facts GROUP BY business_id)
SELECT c.company_id, c.company_name, CAST(COALESCE(n.n, 0) AS BIGINT) AS transactions,
       CASE WHEN COALESCE(n.n, 0) > 400 THEN 'Más de 400' ELSE '400 o menos' END AS category
FROM companies c LEFT JOIN n ON n.business_id = c.company_id
ORDER BY transactions DESC, company_id"""

MARKETING_VIEW_SQL = f"""{_W}
SELECT c.company_id, c.company_name, c.phone, c.country, {mean2_sql('f.amount')} AS avg_purchase
FROM facts f JOIN companies c ON f.business_id = c.company_id WHERE f.declined = 0
GROUP BY c.company_id, c.company_name, c.phone, c.country ORDER BY avg_purchase DESC, company_id"""

MARKETING_KPIS_SQL = f"""{_W},
k AS (SELECT c.company_name, c.phone, c.country, {mean2_sql('f.amount')} AS avg_purchase_amount
      FROM facts f JOIN companies c ON f.business_id = c.company_id
      GROUP BY c.company_name, c.phone, c.country)
SELECT *, CASE WHEN avg_purchase_amount > 260 THEN 'Premium' ELSE 'Standard' END AS client_tier FROM k
ORDER BY client_tier, avg_purchase_amount DESC, company_name"""

COMPANY_DAILY_SALES_SQL = f"""{_W}
SELECT c.company_id, CAST(f."timestamp" AS DATE) AS sale_date, c.company_name,
       CAST(COUNT(*) AS BIGINT) AS transactions,
       CAST(COUNT(*) FILTER (WHERE f.declined = 1) AS BIGINT) AS declined_count,
       CAST(ROUND(COALESCE(SUM(CAST(f.amount AS DECIMAL(20,2))) FILTER (WHERE f.declined = 0), 0), 2)
            AS DOUBLE) AS approved_total
FROM facts f JOIN companies c ON f.business_id = c.company_id
WHERE f."timestamp" IS NOT NULL GROUP BY 1, 2, 3"""

DECLINE_RATE_BY_COMPANY_SQL = f"""{_W}
SELECT c.company_id, c.company_name, CAST(COUNT(*) AS BIGINT) AS attempts,
       CAST(COUNT(*) FILTER (WHERE f.declined = 1) AS BIGINT) AS declined_count,
       COUNT(*) FILTER (WHERE f.declined = 1) / COUNT(*) AS decline_rate
FROM facts f JOIN companies c ON f.business_id = c.company_id
WHERE f.declined IS NOT NULL GROUP BY 1, 2 ORDER BY decline_rate DESC, company_id"""

COUNTRY_TRANSACTIONS_SQL = f"""{_W}
SELECT f.* FROM facts f WHERE f.business_id IN (SELECT company_id FROM companies WHERE country = 'Germany')"""

APPROVED_SALES_IN_BAND_SQL = f"""{_W}
SELECT c.company_name, c.phone, c.country, CAST(f."timestamp" AS DATE) AS sale_date, f.amount
FROM facts f JOIN companies c ON f.business_id = c.company_id
WHERE f.declined = 0 AND f.amount BETWEEN 350 AND 400 AND CAST(f."timestamp" AS DATE) IN {_DATES}
ORDER BY f.amount DESC, f.transaction_id"""

COMPANY_ACTIVITY_IN_BAND_SQL = f"""{_W}
SELECT c.company_name, c.country, CAST(f."timestamp" AS DATE) AS sale_date
FROM facts f JOIN companies c ON f.business_id = c.company_id
WHERE f.amount BETWEEN 100 AND 200 AND CAST(f."timestamp" AS DATE) IN {_DATES}"""

COUNTRY_DAY_TRANSACTIONS_SQL = f"""{_W}
SELECT c.company_name, c.country, CAST(ROUND(CAST(f.amount AS DECIMAL(20,2)), 2) AS DOUBLE) AS amount,
       CAST(f."timestamp" AS DATE) AS sale_date
FROM facts f JOIN companies c ON f.business_id = c.company_id
WHERE c.country = 'Germany' AND CAST(f."timestamp" AS DATE) = DATE '2022-03-12'"""

TOP_REVENUE_DAYS_SQL = f"""{_W}
SELECT CAST("timestamp" AS DATE) AS sale_date, CAST(SUM(CAST(amount AS DECIMAL(20,2))) AS DOUBLE) AS revenue
FROM facts WHERE declined = 0 AND "timestamp" IS NOT NULL GROUP BY 1 ORDER BY revenue DESC, sale_date LIMIT 5"""

TOP_REVENUE_DAYS_IN_YEAR_SQL = f"""{_W}
SELECT CAST("timestamp" AS DATE) AS sale_date, {sum2_sql()} AS revenue
FROM facts WHERE year("timestamp") = 2021 GROUP BY 1 ORDER BY revenue DESC, sale_date LIMIT 5"""

FREQUENT_USERS_SQL = f"""{_W},
u AS ({'''SELECT id AS user_id, name, surname, phone, email, birth_date, country, city, postal_code, address,
       'American' AS origin FROM american_users UNION ALL
       SELECT id, name, surname, phone, email, birth_date, country, city, postal_code, address,
       'European' FROM european_users'''}),
n AS (SELECT user_id, COUNT(*) AS transactions FROM facts WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.*, CAST(n.transactions AS BIGINT) AS transactions FROM u JOIN n USING (user_id)
WHERE n.transactions > 80"""

AVG_AMOUNT_BY_IBAN_SQL = f"""{_W}
SELECT c.company_name, k.iban, {mean2_sql('f.amount')} AS avg_amount
FROM facts f JOIN credit_cards k ON f.card_id = k.id JOIN companies c ON f.business_id = c.company_id
WHERE c.company_name = 'Orvane Trading Ltd' GROUP BY c.company_name, k.iban"""

VIP_CUSTOMERS_SQL = f"""{_W},
u AS ({'''SELECT id AS user_id, name, surname, email, 'American' AS origin FROM american_users UNION ALL
       SELECT id, name, surname, email, 'European' FROM european_users'''}),
p AS (SELECT user_id, CAST(COUNT(*) AS BIGINT) AS purchases, {mean2_sql()} AS avg_ticket,
             MAX(amount) AS max_purchase, SUM(CAST(amount AS DECIMAL(20,2))) AS total
      FROM facts WHERE user_id IS NOT NULL GROUP BY user_id HAVING SUM(CAST(amount AS DECIMAL(20,2))) > 500)
SELECT p.user_id, u.origin, u.name || ' ' || u.surname AS full_name, u.email, p.purchases, p.avg_ticket,
       p.max_purchase, CAST(ROUND(p.total, 2) AS DOUBLE) AS total_spent
FROM p JOIN u USING (user_id) ORDER BY total_spent DESC, user_id"""


# --- merchant growth ------------------------------------------------------------------

def company_monthly_growth(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Approved sales per company and calendar month, with the change against
    the company's previous month that has sales.

    Facts are reduced per (business_id, month) first; the per-company window
    then runs over at most one row per month, whatever the merchant's size.
    """
    dated = approved(facts).where(F.col("timestamp").isNotNull()) \
        .withColumn("month", F.trunc(F.to_date("timestamp"), "month"))
    per_month = dated.groupBy("business_id", "month").agg(
        F.count(F.lit(1)).alias("transactions"), money_sum("amount").alias("total"))
    w = Window.partitionBy("business_id").orderBy("month")
    with_prev = per_month.withColumn("prev", F.lag("total").over(w))
    return (_with_company(with_prev, companies)
            .select(F.col("business_id").alias("company_id"), "company_name", "month", "transactions",
                    rounded(F.col("total"), 2).alias("sales"),
                    rounded(F.col("prev"), 2).alias("previous_sales"),
                    half_up_ratio((as_micros("total") - as_micros("prev")) * 100, as_micros("prev"), 2).alias("pct_change")))


COMPANY_MONTHLY_GROWTH_SQL = f"""{_W},
m AS (SELECT business_id, date_trunc('month', CAST("timestamp" AS DATE)) AS month, COUNT(*) AS transactions,
             SUM(CAST(amount AS DECIMAL(20,2))) AS total
      FROM facts WHERE declined = 0 AND "timestamp" IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(total) OVER (PARTITION BY business_id ORDER BY month) AS prev FROM m),
c AS (SELECT *, CAST(total * 100 AS HUGEINT) AS t, CAST(prev * 100 AS HUGEINT) AS p FROM l)
SELECT c.business_id AS company_id, co.company_name, CAST(c.month AS DATE) AS month,
       CAST(c.transactions AS BIGINT) AS transactions, CAST(ROUND(c.total, 2) AS DOUBLE) AS sales,
       CAST(ROUND(c.prev, 2) AS DOUBLE) AS previous_sales,
       CASE WHEN p IS NULL OR p = 0 THEN NULL
            ELSE (CASE WHEN ((t - p) < 0) <> (p < 0) THEN -1 ELSE 1 END)
                 * ((2 * abs((t - p) * 10000) + abs(p)) // (2 * abs(p))) / 100.0 END AS pct_change
FROM c JOIN companies co ON co.company_id = c.business_id"""
