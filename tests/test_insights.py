"""Fraud, customer and dashboard jobs, and the withdrawal of a feed file."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from cardlake.jobs import insights as jobs
from cardlake.jobs.reports import Inputs
from cardlake.monthly import MonthlyTable
from cardlake.operators.ranks import rank_cuts, rank_score
from cardlake.plans import fraud, gold, monitor, segments, withdrawal
from cardlake.storage import TableStore
from pyspark.sql import functions as F

from conftest import assert_same_bag, data_dir, duck_rows, duck_views, rows_of

CASES = {
    "card_travel_alerts": fraud.CARD_TRAVEL_ALERTS_SQL,
    "common_purchase_points": fraud.COMMON_PURCHASE_POINTS_SQL,
    "customer_segments": segments.CUSTOMER_SEGMENTS_SQL,
    "sales_monitor": monitor.SALES_MONITOR_SQL,
    "feed_file_withdrawal": withdrawal.FEED_FILE_WITHDRAWAL_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_equals_reference_sql(spark, folder, name):
    con = duck_views(data_dir(folder))
    con.execute(f"CREATE VIEW transaction_deliveries AS SELECT * FROM read_parquet('{data_dir(folder)}/transaction_deliveries.parquet')")
    want = duck_rows(con, CASES[name])
    assert want
    assert_same_bag(rows_of(getattr(jobs, name)(spark, data_dir(folder))), want)


def test_travel_alerts_cross_midnight_and_repeats(spark):
    def row(card, id_, day, hour, lat, longitude):
        return card, id_, dt.datetime(2024, 1, day, hour), lat, longitude

    rows = [row("a", "1", 1, 23, 40.0, 0.0), row("a", "2", 2, 0, -40.0, 0.0), row("a", "2", 2, 0, -40.0, 0.0),  # a repeated row
            row("a", "3", 9, 0, 40.0, 0.0), row("a", "4", 9, 0, 40.0, 0.0), row("a", "5", 9, 0, 41.0, 0.0),
            row("a", "6", 9, 1, 99.0, 0.0), row("b", "7", 2, 0, 10.0, 180.0), row("b", "8", 2, 0, 10.0, -180.0), row(None, "9", 2, 0, 0.0, 0.0)]
    clean = spark.createDataFrame(rows, "card_id string, transaction_id string, timestamp timestamp_ntz, lat double, longitude double")
    found = sorted((r.previous_id, r.transaction_id, round(r.distance_km)) for r in fraud.card_travel_alerts(clean).collect())
    assert found == [("1", "2", 8896), ("4", "5", 111)]
    assert fraud.card_travel_alerts(clean.limit(0)).count() == 0


@pytest.mark.parametrize("values", [[], [7], [1, 1, 1, 1, 2], list(range(10)), [3, 3, 1, 9, 9, 9, 2, 5, 5, 8, 0, 0, 4]])
def test_scores_equal_their_definition(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    cuts = rank_cuts(rows, {"v": F.col("v")}, 5)["v"]
    got = sorted((r.v, r.s) for r in rows.select("v", rank_score(F.col("v"), cuts).alias("s")).collect())
    assert got == sorted((v, 1 + 5 * sum(w < v for w in values) // len(values)) for v in values)


def test_withdrawal_updates_what_is_built_on_the_facts(spark, tmp_path):
    root, folder = str(tmp_path), data_dir("sf0.01")
    report = rows_of(jobs.feed_file_withdrawal(spark, folder, root))
    assert any(before > after for _, before, after, _, _ in report)
    facts, store = MonthlyTable(spark, f"{root}/feed_file_withdrawal/facts"), TableStore(spark, f"{root}/feed_file_withdrawal")
    assert_same_bag(rows_of(store.read("daily_sales")), rows_of(gold.daily_totals(facts.read())))
    assert_same_bag(rows_of(store.read("card_status")), rows_of(gold.card_status(facts.read())))

    # Only months that lost facts have a new folder.
    changed = {str(month) for month, before, after, _, _ in report if before > after}
    folders = facts.state()["folders"]
    first = folders["sale_month=2015-06-01"].split("/")[0]
    assert {m.split("=")[1] for m, f in folders.items() if not f.startswith(first)} == changed - {"None"} | (
        {"__HIVE_DEFAULT_PARTITION__"} if "None" in changed else set())

    state = facts.state()
    deliveries = spark.read.parquet(f"{folder}/transaction_deliveries.parquet")
    again = rows_of(withdrawal.withdraw_file(facts, store, deliveries, "transactions-2020-03.csv"))
    assert all(before == after for _, before, after, _, _ in again) and facts.state() == state
    assert store.read("delivered_again").count() > 0


def test_a_month_can_lose_all_its_rows_and_writers_dont_overwrite_each_other(spark, tmp_path):
    def rows(*months):
        return spark.createDataFrame([(str(m), dt.datetime(2024, m, 1) if m else None, dt.date(2024, m, 1) if m else None) for m in months],
                                     "transaction_id string, timestamp timestamp_ntz, sale_month date")

    table = MonthlyTable(spark, str(tmp_path / "facts"))
    table.publish(table.write(rows(1, 2, 0)), table.state())
    old = table.state()
    table.publish(table.write(rows(), instead_of=[dt.date(2024, 1, 1), None]), old)
    assert [r.transaction_id for r in table.read().collect()] == ["2"]
    assert table.read(old).count() == 3
    with pytest.raises(RuntimeError):
        table.publish(old, old)
    table.publish(table.write(rows()), table.state())
    assert table.read().count() == 0


def test_dashboard_groups_no_table_of_tickets_and_groups(spark, sf001):
    i = Inputs(spark, sf001)
    plan = monitor.sales_monitor(i.clean, i.companies, i.products)._jdf.queryExecution().optimizedPlan().toString()
    keys = re.findall(r"Aggregate \[([^\]]*)\]", plan)
    assert any("grouped_by" in key for key in keys)
    assert not any("grouped_by" in key and "transaction_id" in key for key in keys)
