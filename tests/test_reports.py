"""Reports agree with their reference SQL on the sf0.01 feeds."""

from __future__ import annotations

import pytest

from cardlake.jobs import reports as jobs
from cardlake.plans import reports as R
from cardlake.plans.silver import CLEAN_FACTS_CTE

from conftest import assert_same_bag, duck_rows, rows_of

CASES = [
    (jobs.selling_countries, R.SELLING_COUNTRIES_SQL),
    (jobs.sales_by_country, R.SALES_BY_COUNTRY_SQL),
    (jobs.selling_country_count, R.SELLING_COUNTRY_COUNT_SQL),
    (jobs.sales_by_country_year, R.SALES_BY_COUNTRY_YEAR_SQL),
    (jobs.top_company_by_avg_sale, R.TOP_COMPANY_BY_AVG_SALE_SQL),
    (jobs.companies_above_avg_mean, R.COMPANIES_ABOVE_AVG_MEAN_SQL),
    (jobs.companies_above_avg_any, R.COMPANIES_ABOVE_AVG_ANY_SQL),
    (jobs.companies_without_transactions, R.COMPANIES_WITHOUT_TRANSACTIONS_SQL),
    (jobs.company_volume_class, R.COMPANY_VOLUME_CLASS_SQL),
    (jobs.marketing_view, R.MARKETING_VIEW_SQL),
    (jobs.marketing_kpis, R.MARKETING_KPIS_SQL),
    (jobs.company_daily_sales, R.COMPANY_DAILY_SALES_SQL),
    (jobs.decline_rate_by_company, R.DECLINE_RATE_BY_COMPANY_SQL),
    (jobs.country_transactions, R.COUNTRY_TRANSACTIONS_SQL),
    (jobs.approved_sales_in_band, R.APPROVED_SALES_IN_BAND_SQL),
    (jobs.company_activity_in_band, R.COMPANY_ACTIVITY_IN_BAND_SQL),
    (jobs.country_day_transactions, R.COUNTRY_DAY_TRANSACTIONS_SQL),
    (jobs.top_revenue_days, R.TOP_REVENUE_DAYS_SQL),
    (jobs.top_revenue_days_in_year, R.TOP_REVENUE_DAYS_IN_YEAR_SQL),
    (jobs.frequent_users, R.FREQUENT_USERS_SQL),
    (jobs.avg_amount_by_iban, R.AVG_AMOUNT_BY_IBAN_SQL),
    (jobs.vip_customers, R.VIP_CUSTOMERS_SQL),
    (jobs.company_monthly_growth, R.COMPANY_MONTHLY_GROWTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, job, sql):
    got = rows_of(job(spark, sf001))
    want = duck_rows(duck_sf001, sql)
    assert want, "reference result is empty; the case tests nothing"
    assert_same_bag(got, want)


def test_sales_by_country_order(spark, sf001):
    rows = jobs.sales_by_country(spark, sf001).collect()
    totals = [r.total_sales for r in rows]
    assert totals == sorted(totals, reverse=True)


def test_approx_cardholders_within_bounds(spark, sf001, duck_sf001):
    got = dict(rows_of(jobs.approx_cardholders_by_country(spark, sf001)))
    exact = dict(duck_rows(duck_sf001, f"""WITH {CLEAN_FACTS_CTE}
        SELECT c.country, COUNT(DISTINCT f.user_id) FROM facts f JOIN companies c ON f.business_id = c.company_id
        WHERE f.user_id IS NOT NULL GROUP BY 1"""))
    assert got.keys() == exact.keys()
    for country, n in exact.items():
        if n < 100:
            assert got[country] == n
        else:
            assert abs(got[country] - n) <= 0.05 * n


def test_amount_quantiles_within_rank_bounds(spark, sf001, duck_sf001):
    import math

    got = {r[0]: r for r in rows_of(jobs.amount_quantiles_by_country(spark, sf001))}
    amounts = {}
    for country, amount in duck_rows(duck_sf001, f"""WITH {CLEAN_FACTS_CTE}
            SELECT c.country, f.amount FROM facts f JOIN companies c ON f.business_id = c.company_id"""):
        amounts.setdefault(country, []).append(amount)
    assert got.keys() == amounts.keys()
    for country, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[country][1] == n
        slack = max(1, math.floor(0.01 * n))
        for value, p in ((got[country][2], 0.5), (got[country][3], 0.9)):
            target = math.ceil(p * n)
            window = values[max(0, target - 1 - slack): target + slack]
            assert value in window


def test_hand_built_company_edges(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    cols = "transaction_id string, card_id string, business_id string, timestamp timestamp_ntz, amount double, " \
           "declined int, product_ids string, user_id bigint, lat double, longitude double"
    # made-up facts: b1 only declined, b2 approved; b3 has no facts at all
    facts = spark.createDataFrame(
        [("x1", None, "b1", t, 300.0, 1, None, 7, None, None),
         ("x2", None, "b2", t, 500.0, 0, None, 7, None, None)], cols)
    companies = spark.createDataFrame(
        [("b1", "Only Declined", None, None, "germany", None), ("b2", "Seller", None, None, "Germany", None),
         ("b3", "Idle", None, None, "Spain", None)],
        "company_id string, company_name string, phone string, email string, country string, website string")
    assert [r.country for r in R.selling_countries(facts, companies).collect()] == ["Germany"]
    assert {r.company_id for r in R.companies_without_transactions(facts.withColumnRenamed(
        "transaction_id", "id"), companies).collect()} == {"b3"}
    assert [r.transaction_id for r in R.country_transactions(facts, companies, "Germany").collect()] == ["x2"]
    users = spark.createDataFrame([(7, "A", "B", "e@x.example", "American")],
                                  "user_id bigint, name string, surname string, email string, origin string")
    # spend of exactly 800 is above 500; with threshold 800 the user is not a VIP
    assert R.vip_customers(facts, users, more_than=800).count() == 0
    assert R.vip_customers(facts, users).count() == 1


def test_volume_class_boundary(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    rows = [(f"t{i}", "b1", t, 1.0, 0) for i in range(4)]
    facts = spark.createDataFrame(rows, "transaction_id string, business_id string, timestamp timestamp_ntz, "
                                        "amount double, declined int")
    companies = spark.createDataFrame([("b1", "Four"), ("b2", "None")], "company_id string, company_name string")
    got = {r.company_id: (r.transactions, r.category) for r in R.company_volume_class(facts, companies, 4).collect()}
    assert got == {"b1": (4, "4 o menos"), "b2": (0, "4 o menos")}
