"""Quality, star-schema and maintenance jobs on the sf0.01 feeds."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from cardlake.jobs import tables as jobs
from cardlake.jobs.reports import Inputs
from cardlake.plans import gold
from cardlake.plans import maintenance as M
from cardlake.plans import quality as Q
from cardlake.plans import star
from cardlake.schemas import COLUMN_RULES
from cardlake.storage import TableStore

from conftest import assert_same_bag, duck_rows, rows_of

CASES = [
    (jobs.duplicate_transactions, Q.DUPLICATE_TRANSACTIONS_SQL),
    (jobs.users_in_both_feeds, Q.USERS_IN_BOTH_FEEDS_SQL),
    (jobs.check_primary_key, Q.CHECK_PRIMARY_KEY_SQL),
    (jobs.check_foreign_key, Q.CHECK_FOREIGN_KEY_SQL),
    (jobs.card_expiry_dates, Q.CARD_EXPIRY_DATES_SQL),
    (jobs.user_birth_dates, Q.USER_BIRTH_DATES_SQL),
    (jobs.card_updates_merge, M.CARD_UPDATES_MERGE_SQL),
    (jobs.card_iban_update, M.CARD_IBAN_UPDATE_SQL),
    (jobs.drop_card_number, M.DROP_CARD_NUMBER_SQL),
    (jobs.placeholder_companies, M.PLACEHOLDER_COMPANIES_SQL),
    (jobs.transactions_delete, M.TRANSACTIONS_DELETE_SQL),
    (jobs.daily_sales_refresh, M.DAILY_SALES_REFRESH_SQL),
    (jobs.check_column_rules, Q.CHECK_COLUMN_RULES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, job, sql):
    got = rows_of(job(spark, sf001))
    want = duck_rows(duck_sf001, sql)
    assert want, "reference result is empty; the case tests nothing"
    assert_same_bag(got, want)


def test_column_rules_match_brute_force(spark, sf001, duck_sf001):
    got = rows_of(jobs.check_column_rules(spark, sf001))
    want = []
    for table, rules in COLUMN_RULES.items():
        df = duck_sf001.sql(f"SELECT * FROM {table}").df()
        for column, required, max_len in rules:
            if required and df[column].isna().sum():
                want.append((table, column, "not_null", int(df[column].isna().sum())))
            if max_len is not None and df[column].dtype == object:
                n = int(df[column].dropna().map(len).gt(max_len).sum())
                if n:
                    want.append((table, column, "max_length", n))
    assert want
    assert_same_bag(got, want)


def test_quarantine_reconciles_with_input(spark, sf001, duck_sf001):
    q = jobs.transactions_quarantine(spark, sf001)
    reasons = dict(q.groupBy("reason").count().collect())
    raw = duck_sf001.sql("SELECT COUNT(*) FROM transactions").fetchall()[0][0]
    accepted_path = spark.conf.get("spark.sql.warehouse.dir")
    assert accepted_path
    assert set(reasons) <= {"bad_timestamp", "bad_amount", "bad_declined", "unknown_card", "unknown_company",
                            "unknown_user", "duplicate"}
    dup_surplus = duck_sf001.sql("""
        SELECT COALESCE(SUM(c - 1), 0) FROM (SELECT COUNT(*) c FROM transactions GROUP BY ALL)""").fetchall()[0][0]
    assert reasons.get("duplicate", 0) <= dup_surplus
    assert q.count() < raw


def test_star_schema_counts_reconcile(spark, sf001, duck_sf001):
    rows = {r.table_name: r for r in jobs.load_star_schema(spark, sf001).collect()}
    assert set(rows) == {"companies", "users", "credit_cards", "products", "transactions"}
    for r in rows.values():
        assert r.rows_loaded + r.rows_rejected == r.rows_read
    n_tx = duck_sf001.sql("SELECT COUNT(*) FROM transactions").fetchall()[0][0]
    n_users = duck_sf001.sql(
        "SELECT (SELECT COUNT(*) FROM american_users) + (SELECT COUNT(*) FROM european_users)").fetchall()[0][0]
    assert rows["transactions"].rows_read == n_tx
    assert rows["users"].rows_read == n_users
    assert rows["transactions"].rows_rejected > 0


def _brute_force_quarantine(con):
    """Row-by-row reasons computed in plain Python from the DuckDB feeds."""
    import re
    from collections import Counter

    cards = {r[0] for r in con.sql("SELECT id FROM credit_cards").fetchall()}
    companies = {r[0] for r in con.sql("SELECT company_id FROM companies").fetchall()}
    users = {r[0] for r in con.sql("SELECT id FROM american_users UNION SELECT id FROM european_users").fetchall()}
    ts_re = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}")
    amount_re = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
    out, good = [], Counter()
    for row in con.sql("SELECT * FROM transactions").fetchall():
        _, card, biz, ts, amount, declined, _, user, _, _ = row
        t = ts.strip(" ") if ts is not None else None
        if t is None or not ts_re.fullmatch(t):
            reason = "bad_timestamp"
        elif amount is None or not amount_re.fullmatch(amount.strip(" ")):
            reason = "bad_amount"
        elif declined not in (0, 1):
            reason = "bad_declined"
        elif card is not None and card not in cards:
            reason = "unknown_card"
        elif biz is not None and biz not in companies:
            reason = "unknown_company"
        elif user is not None and user not in users:
            reason = "unknown_user"
        else:
            good[row] += 1
            continue
        out.append((*row, reason))
    out += [(*row, "duplicate") for row, n in good.items() for _ in range(n - 1)]
    return out, len(good)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_brute_force(spark, folder):
    from cardlake.plans.quality import transactions_quarantine
    from cardlake.sources.feeds import Feeds
    from conftest import data_dir, duck_views

    con = duck_views(data_dir(folder))
    want, n_accepted = _brute_force_quarantine(con)
    accepted, quarantined = transactions_quarantine(Feeds(spark, data_dir(folder)))
    assert_same_bag(rows_of(quarantined), [tuple(v for v in r) for r in want])
    assert accepted.count() == n_accepted
    total = con.sql("SELECT COUNT(*) FROM transactions").fetchall()[0][0]
    assert n_accepted + len(want) == total


def _brute_force_parse_profile(con):
    """Parse failures counted in plain Python from the DuckDB feeds."""
    import datetime as dt
    import re

    plain = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
    integer = re.compile(r"[+-]?[0-9]+")
    event = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})")
    expiry = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})")
    months = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    birth = re.compile(r"(" + "|".join(months) + r") ([0-9]{1,2}), ([0-9]{4})")

    def date_ok(y, m, d):
        try:
            dt.date(y, m, d)
            return True
        except ValueError:
            return False

    def ts_ok(v):
        m = event.fullmatch(v.strip(" "))
        if not m:
            return False
        y, mo, d, h, mi, s = map(int, m.groups())
        return date_ok(y, mo, d) and h < 24 and mi < 60 and s < 60

    def expiry_ok(v):
        m = expiry.fullmatch(v)
        if not m:
            return False
        mo, d, yy = map(int, m.groups())
        return date_ok(2000 + yy if yy < 70 else 1900 + yy, mo, d)

    def birth_ok(v):
        m = birth.fullmatch(v)
        return bool(m) and date_ok(int(m.group(3)), months.index(m.group(1)) + 1, int(m.group(2)))

    checks = {
        ("transactions", "timestamp"): ts_ok,
        ("transactions", "amount"): lambda v: bool(plain.fullmatch(v.strip(" "))),
        ("transactions", "lat"): lambda v: bool(plain.fullmatch(v.strip(" "))),
        ("transactions", "longitude"): lambda v: bool(plain.fullmatch(v.strip(" "))),
        ("transactions", "product_ids"): lambda v: all(integer.fullmatch(t.strip(" ")) for t in v.split(",")),
        ("products", "price"): lambda v: bool(plain.fullmatch(v.strip(" "))),
        ("products", "warehouse_id"): lambda v: any(ch.isdigit() for ch in v),
        ("credit_cards", "expiring_date"): expiry_ok,
        ("american_users", "birth_date"): birth_ok,
        ("european_users", "birth_date"): birth_ok,
    }
    out = []
    for (table, column), ok in checks.items():
        values = [r[0] for r in con.sql(f'SELECT "{column}" FROM {table} WHERE "{column}" IS NOT NULL').fetchall()]
        bad = sum(1 for v in values if not ok(v))
        out.append((table, column, len(values), bad, round(bad / len(values), 6) if values else None))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_profile_matches_brute_force(spark, folder):
    from conftest import data_dir, duck_views

    con = duck_views(data_dir(folder))
    got = rows_of(jobs.feed_parse_profile(spark, data_dir(folder)))
    assert_same_bag(got, _brute_force_parse_profile(con))


def _brute_force_star_counts(con):
    """Rows read and loaded per star table, computed in plain Python."""
    from collections import Counter

    def rows(sql):
        return con.sql(sql).fetchall()

    def check(raw, key, parents=()):
        distinct = Counter(raw)
        versions = Counter(r[key] for r in distinct)
        return [r for r in distinct if r[key] is not None and versions[r[key]] == 1
                and all(r[i] is None or r[i] in allowed for i, allowed in parents)]

    out = {}
    companies = rows("SELECT * FROM companies")
    loaded_companies = check(companies, 0)
    out["companies"] = (len(companies), len(loaded_companies))
    american = rows("SELECT * FROM american_users")
    european = rows("SELECT * FROM european_users")
    american_ids = {r[0] for r in american}
    loaded_users = check(american, 0) + check([r for r in european if r[0] not in american_ids], 0)
    out["users"] = (len(american) + len(european), len(loaded_users))
    user_ids = {r[0] for r in loaded_users}
    cards = rows("SELECT * FROM credit_cards")
    loaded_cards = check(cards, 0, [(1, user_ids)])
    out["credit_cards"] = (len(cards), len(loaded_cards))
    products = rows("SELECT * FROM products")
    out["products"] = (len(products), len(check(products, 0)))
    tx = rows("SELECT * FROM transactions")
    loaded_tx = check(tx, 0, [(1, {r[0] for r in loaded_cards}), (2, {r[0] for r in loaded_companies}),
                              (7, user_ids)])
    out["transactions"] = (len(tx), len(loaded_tx))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_star_schema_matches_brute_force(spark, folder):
    from conftest import data_dir, duck_views

    want = _brute_force_star_counts(duck_views(data_dir(folder)))
    got = {r.table_name: (r.rows_read, r.rows_loaded) for r in jobs.load_star_schema(spark, data_dir(folder)).collect()}
    assert got == want


def test_daily_sales_read_newest_first(spark, sf001):
    from cardlake.jobs import gold as G

    dates = [r.sale_date for r in G.daily_sales(spark, sf001).collect()]
    assert dates == sorted(dates, reverse=True)


def test_newest_update_wins_even_with_null_iban(spark):
    import datetime as dt

    # made-up cards and updates: a tie on time broken by update id, a NULL newest iban, an unknown card
    cards = spark.createDataFrame(
        [("C1", 1, "OLD1", "p", "1", "2", "t1", "t2", "01/01/30"), ("C2", 2, "OLD2", "p", "1", "2", "t1", "t2", None)],
        "card_id string, user_id bigint, iban string, pan string, pin string, cvv string, track1 string, "
        "track2 string, expiring_date string")
    t = dt.datetime(2024, 1, 1, 12, 0, 0)
    updates = spark.createDataFrame(
        [(1, "C1", "A", t), (2, "C1", "B", t), (3, "C2", "X", t), (4, "C2", None, t + dt.timedelta(seconds=1)),
         (5, "C9", "Z", t)],
        "update_id bigint, card_id string, iban string, updated_at timestamp_ntz")
    merged, rejected = M.card_updates_merge(cards, updates)
    assert dict((r.card_id, r.iban) for r in merged.collect()) == {"C1": "B", "C2": None}
    assert [r.update_id for r in rejected.collect()] == [5]
    again, _ = M.card_updates_merge(merged, updates)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_batch_insert_is_all_or_nothing(spark):
    import tempfile

    from cardlake.plans import star
    from cardlake.storage import TableStore

    # made-up fact table, parents and two batches: one clean, one with a repeated id
    cols = "id string, card_id string, business_id string, amount double"
    store = TableStore(spark, tempfile.mkdtemp(prefix="insert-"))
    store.replace(spark.createDataFrame([("T1", "C1", "B1", 10.0)], cols), "facts")
    parents = {"card_id": spark.createDataFrame([("C1",), ("C2",)], "id string"),
               "business_id": spark.createDataFrame([("B1",)], "company_id string")}
    good = spark.createDataFrame([("T2", "C2", "B1", 5.0), ("T3", None, None, 1.0)], cols)
    bad = spark.createDataFrame([("T4", "C1", "B1", 5.0), ("T4", "C1", "B1", 6.0), ("T5", "C9", "B1", 1.0)], cols)
    first = star.insert_batch(store, "facts", good, parents).collect()[0]
    assert (first.status, first.rows_after, first.violating_rows) == ("inserted", 3, 0)
    second = star.insert_batch(store, "facts", bad, parents).collect()[0]
    assert (second.status, second.rows_after, second.violating_rows) == ("rejected", 3, 3)
    again = star.insert_batch(store, "facts", good, parents).collect()[0]
    assert (again.status, again.rows_after, again.violating_rows) == ("rejected", 3, 2)


def test_placeholders_leave_no_fact_orphaned_on_company(spark, sf001):
    from cardlake.jobs.reports import Inputs
    from cardlake.operators.joins import orphan_keys

    i = Inputs(spark, sf001)
    holders = M.placeholder_companies(i.raw.transactions, i.companies)
    assert holders.count() > 0
    completed = i.companies.unionByName(holders)
    assert orphan_keys(i.raw.transactions, "business_id", completed, "company_id").isEmpty()


def test_delete_keeps_unknown_conditions_and_refresh_drops_emptied_days(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from cardlake.plans import gold

    t = dt.datetime(2020, 5, 1, 10)
    # made-up facts: one day only from the deleted company, one NULL company, one other company
    facts = spark.createDataFrame(
        [("t1", "b-1000", t, 500.0), ("t2", None, t + dt.timedelta(days=1), 500.0),
         ("t3", "b-2", t + dt.timedelta(days=1), 10.0)],
        "transaction_id string, business_id string, timestamp timestamp_ntz, amount double")
    cond = M.delete_condition()
    remaining = M.delete_where(facts, cond)
    assert sorted(r.transaction_id for r in remaining.collect()) == ["t2", "t3"]
    daily = gold.daily_totals(facts)
    refreshed = M.refresh_daily_totals(daily, facts.where(F.coalesce(cond, F.lit(False))), remaining)
    got = {r.sale_date: float(r.total_sold) for r in refreshed.collect()}
    assert got == {dt.date(2020, 5, 2): 510.0}
    assert sorted(got.items()) == sorted((r.sale_date, float(r.total_sold)) for r in gold.daily_totals(remaining).collect())


def test_refresh_reads_only_the_months_that_lost_facts(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="months-"))
    facts = store.replace(M.with_month(Inputs(spark, sf001).facts), "facts", **M.MONTH_LAYOUT)
    gone = F.to_date("timestamp").isin(dt.date(2020, 3, 5), dt.date(2021, 7, 1))
    remaining, daily = M.delete_where(facts, gone), gold.daily_totals(facts)
    refreshed = M.refresh_daily_totals(daily, facts.where(gone), remaining)
    assert_same_bag(rows_of(refreshed), rows_of(gold.daily_totals(remaining)))
    plan = refreshed._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*sale_month#\d+ IN \(2020-03-01,2021-07-01\)", plan), plan


def test_star_load_reads_its_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(300).selectExpr("least(id, 297) AS id", "id % 10 AS user_id", "greatest(id, 298) AS amount")
    result = star.load_table(rows.mapInArrow(counted, rows.schema), "id", {"user_id": spark.range(1, 10)})
    assert {(r.reason, r.id) for r in result.rejected.collect()} == {("unknown_user_id", i) for i in range(0, 297, 10)} | {("duplicate_key", 297)}
    assert result.loaded.count() == 267 and read.value == 300
