"""Identity groups against a brute-force union-find; decline model quality."""

from __future__ import annotations

import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardlake.functions.parse import month_name_date
from cardlake.jobs import tables as jobs
from cardlake.jobs.reports import Inputs
from cardlake.plans import identity, risk

from conftest import assert_same_bag, data_dir, duck_rows, duck_views, rows_of


def _union_find_groups(records):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for uid, origin, email in records:
        node = (uid, origin)
        find(node)
        keys = [("id", uid)] + ([("email", email.strip(" ").lower())] if email is not None else [])
        for k in keys:
            if k in by_key:
                union(node, by_key[k])
            else:
                by_key[k] = node
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    out = {}
    for group in members.values():
        gid = min(uid for uid, _ in group)
        for node in group:
            out[node] = gid
    return out


def _first_filled(records, column):
    return next((r[column] for r in records if r[column] is not None), None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_master_equals_brute_force(spark, folder):
    i = Inputs(spark, data_dir(folder))
    users = i.users.withColumn("birth_date", month_name_date("birth_date")).collect()
    groups = _union_find_groups([(u.user_id, u.origin, u.email) for u in users])
    person = {u.user_id: groups[u.user_id, u.origin] for u in users}
    purchases, spent, records = Counter(), Counter(), defaultdict(list)
    for fact in i.facts.where("user_id IS NOT NULL").select("user_id", "amount").collect():
        if fact.user_id in person:
            purchases[person[fact.user_id]] += 1
            spent[person[fact.user_id]] += round(fact.amount * 100)
    for user in users:
        records[person[user.user_id]].append(user)
    want = []
    for customer, own in records.items():
        own.sort(key=lambda u: (u.user_id, u.origin))
        place = next((u for u in own if u.address is not None), None)
        want.append((customer, len(own), own[0].name, own[0].surname, *(_first_filled(own, c) for c in ("phone", "email", "birth_date")),
                     *(None if place is None else place[c] for c in ("country", "city", "postal_code", "address")),
                     purchases[customer], round(spent[customer] / 100, 6)))
    got = jobs.customer_master(spark, data_dir(folder), tempfile.mkdtemp(prefix="master-"))
    assert_same_bag(rows_of(got), want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_groups_match_union_find(spark, folder):
    records = duck_rows(duck_views(data_dir(folder)), """SELECT id, 'American', email FROM american_users UNION ALL
                                                          SELECT id, 'European', email FROM european_users""")
    want = _union_find_groups(records)
    got = {(r.user_id, r.origin): r.group_id for r in jobs.user_identity_groups(spark, data_dir(folder)).collect()}
    assert got == want


def test_identity_chain_links_transitively(spark):
    # made-up records: 1 and 2 share an email, 2 and 3 share an id across feeds, 4 stands alone
    users = spark.createDataFrame(
        [(5, "American", " A@x.example"), (7, "European", "a@x.example "), (7, "American", "b@x.example"),
         (9, "European", "B@X.EXAMPLE"), (11, "American", None), (12, "European", None)],
        "user_id bigint, origin string, email string")
    got = {(r.user_id, r.origin): r.group_id for r in identity.user_identity_groups(users).collect()}
    assert got == {(5, "American"): 5, (7, "European"): 5, (7, "American"): 5, (9, "European"): 5,
                   (11, "American"): 11, (12, "European"): 12}


def test_decline_model_ranks_later_attempts(spark, sf001):
    facts = Inputs(spark, sf001).facts
    model, rows, _ = risk.train(facts)
    scored = risk.score(model, rows)
    assert risk.holdout_auc(scored) >= 0.62
    n_later = facts.where(F.col("timestamp") >= F.lit("2023-01-01").cast("timestamp_ntz")).count()
    assert scored.count() == n_later
    bounds = scored.agg(F.min("score"), F.max("score")).collect()[0]
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_features_are_computed_once_for_training_and_scoring(spark, sf001):
    _, rows, _ = risk.train(Inputs(spark, sf001).facts)
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()


def test_a_chain_of_300_records_is_one_group(spark):
    """Ids link the feeds, and each European record shares its email with the next American one."""
    rows = [(i, "american", f"m{i}@x.example") for i in range(1, 151)]
    rows += [(i, "european", f" M{i + 1}@x.example") for i in range(1, 151)]
    users = spark.createDataFrame(rows, "user_id long, origin string, email string")
    got = identity.user_identity_groups(users).collect()
    assert len(got) == 300
    assert {r.group_id for r in got} == {1}
