"""Physical plans: no Python in report plans, no Cartesian products, limits and pruning where expected."""

from __future__ import annotations

import pytest

from cardlake.jobs.reports import Inputs
from cardlake.plans import gold, quality, reports, trends


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return _plan(df)


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return Inputs(spark, sf001)


PLANS = {
    "sales_by_country": lambda i: reports.sales_by_country(i.facts, i.companies),
    "marketing_kpis": lambda i: reports.marketing_kpis(i.facts, i.companies),
    "companies_above_avg_mean": lambda i: reports.companies_above_avg_mean(i.facts, i.companies),
    "companies_above_avg_any": lambda i: reports.companies_above_avg_any(i.facts, i.companies),
    "vip_customers": lambda i: reports.vip_customers(i.facts, i.users),
    "country_transactions": lambda i: reports.country_transactions(i.facts, i.companies),
    "transactions_flat_taxed": lambda i: gold.transactions_flat_taxed(gold.transactions_flat(i.facts, i.products)),
    "card_status": lambda i: gold.card_status(i.facts),
    "third_purchase": lambda i: trends.third_purchase(i.facts, i.users),
    "check_foreign_key": lambda i: quality.check_foreign_key(i.raw),
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_python_and_no_cartesian_product(inputs, name):
    plan = _final_plan(PLANS[name](inputs))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, f"{name} plans {operator}"


@pytest.mark.parametrize("name", ["card_status", "third_purchase"])
def test_first_rows_per_key_are_limited_before_the_shuffle(inputs, name):
    plan = _plan(PLANS[name](inputs))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_country_filter_reaches_the_company_scan(inputs):
    plan = _plan(reports.country_transactions(inputs.facts, inputs.companies))
    assert "EqualTo(country,Germany)" in plan


def test_reports_read_only_needed_company_columns(inputs):
    plan = _plan(reports.sales_by_country(inputs.facts, inputs.companies))
    company_scan = [line for line in plan.splitlines() if "companies.parquet" in line]
    assert company_scan and all("phone" not in line and "website" not in line for line in company_scan)


def test_aggregation_runs_before_the_company_join(inputs):
    plan = _plan(reports.marketing_kpis(inputs.facts, inputs.companies))
    join_at = min(plan.find("BroadcastHashJoin"), plan.find("SortMergeJoin")) if "SortMergeJoin" in plan \
        else plan.find("BroadcastHashJoin")
    assert join_at > 0
    assert "partial_sum" in plan[join_at:]
