"""Every SQL-checked job also agrees on the odd feeds (nulls, repeats, junk)."""

from __future__ import annotations

import pytest

import test_gold
import test_reports
import test_tables
from conftest import assert_same_bag, data_dir, duck_rows, duck_views, rows_of

CASES = test_reports.CASES + test_gold.CASES + test_tables.CASES
ODD = data_dir("odd")


@pytest.fixture(scope="module")
def duck_odd():
    return duck_views(ODD)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__module__.split(".")[-1] + "." + c[0].__name__
                                                  for c in CASES])
def test_odd_feeds_match_reference_sql(spark, duck_odd, job, sql):
    assert_same_bag(rows_of(job(spark, ODD)), duck_rows(duck_odd, sql))
