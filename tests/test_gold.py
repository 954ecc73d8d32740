"""Silver, gold and trend jobs agree with their reference SQL on the sf0.01 feeds."""

from __future__ import annotations

import math

import pytest

from cardlake.jobs import gold as jobs
from cardlake.plans import gold as G
from cardlake.plans import silver as S
from cardlake.plans import trends as T

from conftest import assert_same_bag, duck_rows, rows_of

CASES = [
    (jobs.products_clean, S.PRODUCTS_CLEAN_SQL),
    (jobs.transactions_clean, S.TRANSACTIONS_CLEAN_SQL),
    (jobs.users_combined, S.USERS_COMBINED_SQL),
    (jobs.companies_clean, S.COMPANIES_CLEAN_SQL),
    (jobs.credit_cards_clean, S.CREDIT_CARDS_CLEAN_SQL),
    (jobs.transactions_recent, G.TRANSACTIONS_RECENT_SQL),
    (jobs.fact_transactions_optimized, G.TRANSACTIONS_RECENT_SQL),
    (jobs.daily_sales, G.DAILY_SALES_SQL),
    (jobs.transactions_flat, G.TRANSACTIONS_FLAT_SQL),
    (jobs.transactions_flat_taxed, G.TRANSACTIONS_FLAT_TAXED_SQL),
    (jobs.top_products, G.TOP_PRODUCTS_SQL),
    (jobs.product_revenue, G.PRODUCT_REVENUE_SQL),
    (jobs.transaction_lookup, G.TRANSACTION_LOOKUP_SQL),
    (jobs.product_sales_count, G.PRODUCT_SALES_COUNT_SQL),
    (jobs.product_sales_ranking, G.PRODUCT_SALES_RANKING_SQL),
    (jobs.card_status, G.CARD_STATUS_SQL),
    (jobs.active_card_count, G.ACTIVE_CARD_COUNT_SQL),
    (jobs.card_decline_streaks, G.CARD_DECLINE_STREAKS_SQL),
    (jobs.day_over_day_sales, T.DAY_OVER_DAY_SALES_SQL),
    (jobs.year_to_date_sales, T.YEAR_TO_DATE_SALES_SQL),
    (jobs.third_purchase, T.THIRD_PURCHASE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, job, sql):
    got = rows_of(job(spark, sf001))
    want = duck_rows(duck_sf001, sql)
    assert want, "reference result is empty; the case tests nothing"
    assert_same_bag(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_moving_average_matches_plain_window(spark, folder):
    from conftest import data_dir, duck_views

    got = {(r[0], r[1], r[2]): r[4] for r in rows_of(jobs.purchase_moving_avg(spark, data_dir(folder)))}
    want = {(r[0], r[1], r[2]): r[4] for r in duck_rows(duck_views(data_dir(folder)), T.PURCHASE_MOVING_AVG_SQL)}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_flat_sales_refresh_is_idempotent(spark, sf001, duck_sf001):
    import tempfile

    from cardlake.jobs.reports import Inputs
    from cardlake.storage import TableStore

    i = Inputs(spark, sf001)
    store = TableStore(spark, tempfile.mkdtemp(prefix="flat-"))
    first = rows_of(jobs.rebuild_flat_sales(spark, store, i.facts, i.products))
    second = rows_of(jobs.rebuild_flat_sales(spark, store, i.facts, i.products))
    assert_same_bag(first, second)
    assert_same_bag(second, duck_rows(duck_sf001, G.TRANSACTIONS_FLAT_TAXED_SQL))
    assert len(store.versions("transactions_flat_taxed")) == 2
    assert store.read("transactions_flat_taxed").count() == len(second)


def test_decline_streaks_on_hand_built_cards(spark):
    import datetime as dt

    # made-up attempts: C1 ends with three declines after an approval, C2 has a NULL flag
    # inside its last three, C3 has only declines (one without a time, counted as oldest)
    t = dt.datetime(2024, 1, 1)
    rows = [("C1", t, "a", 0), ("C1", t + dt.timedelta(hours=1), "b", 1), ("C1", t + dt.timedelta(hours=2), "c", 1),
            ("C1", t + dt.timedelta(hours=3), "d", 1),
            ("C2", t, "e", 1), ("C2", t + dt.timedelta(hours=1), "f", None), ("C2", t + dt.timedelta(hours=2), "g", 1),
            ("C3", None, "h", 1), ("C3", t, "i", 1), ("C3", t + dt.timedelta(hours=1), "j", 1)]
    facts = spark.createDataFrame(rows, "card_id string, timestamp timestamp_ntz, transaction_id string, declined int")
    got = {r.card_id: (r.streak, r.streak_start, r.last_attempt) for r in G.card_decline_streaks(facts).collect()}
    assert got == {"C1": (3, t + dt.timedelta(hours=1), t + dt.timedelta(hours=3)),
                   "C3": (3, None, t + dt.timedelta(hours=1))}


def test_day_over_day_and_year_to_date_edges(spark):
    import datetime as dt
    from decimal import Decimal

    # made-up daily totals: a gap after 30 Dec, a zero day, and a year boundary
    d = dt.date
    daily = spark.createDataFrame(
        [(d(2020, 12, 28), Decimal("100.00")), (d(2020, 12, 30), Decimal("150.00")), (d(2020, 12, 31), Decimal("0.00")),
         (d(2021, 1, 1), Decimal("50.00")), (d(2021, 1, 2), Decimal("25.005"))],
        "sale_date date, total_sold decimal(30,3)")
    dod = {r.sale_date: (r.sales_previous, r.pct_change) for r in T.day_over_day_sales(daily).collect()}
    assert dod[d(2020, 12, 28)] == (None, None)
    assert dod[d(2020, 12, 30)] == (100.0, 50.0)
    assert dod[d(2020, 12, 31)] == (150.0, -100.0)
    assert dod[d(2021, 1, 1)] == (0.0, None)
    ytd = {r.sale_date: r.sales_ytd for r in T.year_to_date_sales(daily).collect()}
    assert ytd[d(2020, 12, 31)] == 250.0 and ytd[d(2021, 1, 1)] == 50.0
    assert ytd[d(2021, 1, 2)] == 75.01


def test_card_status_flag_patterns(spark):
    import datetime as dt

    # made-up attempts, listed oldest first per card
    t = dt.datetime(2024, 1, 1)
    h = dt.timedelta(hours=1)
    rows = [("A", t, "a1", 0), ("A", t + h, "a2", 1), ("A", t + 2 * h, "a3", 1), ("A", t + 3 * h, "a4", 1),
            ("B", t, "b1", 1), ("B", t + h, "b2", 1),
            ("C", t, "c1", 1), ("C", t + h, "c2", None), ("C", t + 2 * h, "c3", 1)]
    facts = spark.createDataFrame(rows, "card_id string, timestamp timestamp_ntz, transaction_id string, declined int")
    got = dict((r.card_id, r.status) for r in G.card_status(facts).collect())
    assert got == {"A": "INACTIVA", "B": "ACTIVA", "C": "ACTIVA"}


def test_third_purchase_short_history_and_both_feeds(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    # made-up purchases: user 1 has two, user 2 has four; user 2 is in both feeds
    facts = spark.createDataFrame(
        [(1, "p1", t, 10.0), (1, "p2", t, 20.0),
         (2, "q1", t, 1.00), (2, "q2", t + dt.timedelta(days=1), 1.01), (2, "q3", t + dt.timedelta(days=2), 1.01),
         (2, "q4", t + dt.timedelta(days=3), 99.0)],
        "user_id bigint, transaction_id string, timestamp timestamp_ntz, amount double")
    users = spark.createDataFrame(
        [(1, "Ana", "Ruiz", "a@x.example", "American"), (2, "Bo", "Li", "b@x.example", "American"),
         (2, "Bo", "Li", "b@y.example", "European")],
        "user_id bigint, name string, surname string, email string, origin string")
    got = sorted((r.user_id, r.origin, r.purchase_date, r.amount, r.avg_first_three)
                 for r in T.third_purchase(facts, users).collect())
    assert got == [(2, "American", dt.date(2024, 1, 3), 1.01, 1.01), (2, "European", dt.date(2024, 1, 3), 1.01, 1.01)]
