"""Lateness in arrival order against a sequential scan of the feed."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from cardlake.plans.arrival import arrival_lateness, late_arrival_profile
from cardlake.sources.feeds import Feeds

from conftest import data_dir, duck_views

EVENT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}")


def _sequential(folder):
    con = duck_views(data_dir(folder))
    newest, out, seen = None, {}, set()
    for row in con.sql("SELECT * FROM read_parquet("
                       f"'{data_dir(folder)}/transactions.parquet', file_row_number = true) "
                       "ORDER BY file_row_number").fetchall():
        position, text, raw = row[-1], row[3], row[:-1]
        if raw in seen:
            continue
        seen.add(raw)
        t = text.strip(" ") if text is not None else None
        ts = dt.datetime.fromisoformat(t.replace("T", " ")) if t and EVENT.fullmatch(t) else None
        if ts is not None:
            late = (newest - ts).total_seconds() / 3600 if newest is not None and ts < newest else 0.0
            out[position] = late
            newest = ts if newest is None or ts > newest else newest
    return out


@pytest.mark.parametrize("folder,chunk", [("sf0.01", 1000), ("sf0.01", 1_000_000), ("odd", 777)])
def test_lateness_matches_sequential_scan(spark, folder, chunk):
    want = _sequential(folder)
    raw = Feeds(spark, data_dir(folder)).transactions
    got = {r.position: r.late_hours for r in arrival_lateness(raw, chunk).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_profile_counts_late_rows(spark, sf001):
    want = _sequential("sf0.01")
    rows = late_arrival_profile(Feeds(spark, sf001).transactions, 1000).collect()
    assert sum(r.transactions for r in rows) == len(want)
    assert sum(r.late for r in rows) == sum(1 for v in want.values() if v > 0)
    # late rows are at most 45 days older than their neighbours; corrections may be older
    late = sorted(v for v in want.values() if v > 0)
    assert max(r.max_late_hours or 0 for r in rows) == pytest.approx(late[-1])
