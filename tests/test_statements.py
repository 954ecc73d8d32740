"""Payments by the IBAN that a card had at the time."""

from __future__ import annotations

import datetime as dt

import pytest

from cardlake.jobs import reports as jobs
from cardlake.plans.statements import IBAN_MONTHLY_STATEMENT_SQL, iban_monthly_statement

from conftest import assert_same_bag, data_dir, duck_rows, duck_views, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_statement_equals_reference_sql(spark, folder):
    got = rows_of(jobs.iban_monthly_statement(spark, data_dir(folder)))
    assert_same_bag(got, duck_rows(duck_views(data_dir(folder)), IBAN_MONTHLY_STATEMENT_SQL))


def test_updates_in_any_order_and_to_nothing(spark):
    def at(day: int, hour: int) -> dt.datetime:
        return dt.datetime(2024, 1, day, hour)

    facts = spark.createDataFrame(
        [("c", at(1, 1), 1.0), ("c", at(2, 8), 2.0), ("c", at(2, 9), 4.0), ("c", at(2, 10), 8.0), ("c", at(3, 1), 16.0), ("c", at(3, 12), 32.0),
         ("d", at(3, 12), 64.0), ("unknown", at(3, 12), 128.0)], "card_id string, timestamp timestamp_ntz, amount double").selectExpr("*", "0 AS declined")
    cards = spark.createDataFrame([("c", "first"), ("d", None)], "card_id string, iban string")
    updates = spark.createDataFrame(
        [(3, "c", None, at(2, 10)), (1, "c", "wrong", at(2, 9)), (2, "c", "second", at(2, 9)), (4, "c", "third", at(3, 12)), (5, "c", "later", at(9, 1))],
        "update_id long, card_id string, iban string, updated_at timestamp_ntz")
    found = {r.iban: (r.payments, r.total_amount) for r in iban_monthly_statement(facts, cards, updates).collect()}
    assert found == {"first": (2, 3.0), "second": (1, 4.0), None: (3, 88.0), "third": (1, 32.0)}
