"""Retention, baskets and repeated deliveries equal their reference SQL."""

from __future__ import annotations

import pytest

from cardlake.jobs import habits as jobs
from cardlake.plans import habits as sql

from conftest import assert_same_bag, data_dir, duck_rows, duck_views, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["cohort_retention", "products_bought_together", "redelivery_delay_profile"])
def test_equals_reference_sql(spark, folder, name):
    con = duck_views(data_dir(folder))
    con.execute("CREATE VIEW transaction_deliveries AS SELECT * FROM "
                f"read_parquet('{data_dir(folder)}/transaction_deliveries.parquet')")
    want = duck_rows(con, getattr(sql, f"{name.upper()}_SQL"))
    assert want
    assert_same_bag(rows_of(getattr(jobs, name)(spark, data_dir(folder))), want)
