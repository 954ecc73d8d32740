"""Bronze copies, CSV export, layout audit and the resumable build."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardlake.jobs import tables as jobs
from cardlake.plans import medallion as MD
from cardlake.plans import reports as R
from cardlake.sources.feeds import Feeds
from cardlake.storage import TableStore

from conftest import assert_same_bag, duck_rows, rows_of


def test_bronze_copies_equal_sources(spark, sf001, duck_sf001):
    got = {r.table_name: (r.rows_read, r.rows_written) for r in jobs.bronze_ingest(spark, sf001).collect()}
    for name, (read, written) in got.items():
        n = duck_sf001.sql(f"SELECT COUNT(*) FROM {name}").fetchall()[0][0]
        assert read == written == n
    assert len(got) == 7


def test_bronze_report_matches_reference_sql(spark, sf001, duck_sf001):
    assert_same_bag(rows_of(jobs.bronze_ingest(spark, sf001)), duck_rows(duck_sf001, MD.BRONZE_INGEST_SQL))


def test_bronze_copy_detects_a_changed_row(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    swapped = spark.createDataFrame([("a", None), ("a", None)], "x string, y string")
    a = MD.bag_fingerprint(df).collect()[0]
    b = MD.bag_fingerprint(swapped).collect()[0]
    assert a.rows == b.rows and a.fingerprint != b.fingerprint


def test_export_round_trip_keeps_rows(spark, sf001, duck_sf001):
    got = rows_of(jobs.marketing_kpis_export(spark, sf001))
    assert_same_bag(got, duck_rows(duck_sf001, R.MARKETING_KPIS_SQL))


def test_export_quotes_awkward_text(spark):
    # made-up company names with separators, quotes and a line break
    rows = [('Comma, Ltd', 'He said "hi"', None, 1.5, 'Standard'), ('Two\nlines', '', 'Spain', 2.0, 'Premium')]
    df = spark.createDataFrame(rows, "company_name string, phone string, country string, "
                                     "avg_purchase_amount double, client_tier string")
    store = TableStore(spark, tempfile.mkdtemp(prefix="export-"))
    back = MD.export_csv(df, store, "kpis")
    assert sorted(back.collect()) == sorted(df.collect())


def test_scan_audit_prunes_partitions(spark, sf001):
    rows = {r.layout: r for r in jobs.scan_footprint_audit(spark, sf001).collect()}
    u, p = rows["unpartitioned"], rows["partitioned"]
    assert u.rows_returned == p.rows_returned
    assert p.rows_scanned < u.rows_scanned
    assert 30 < u.saving_pct < 50


def test_trailing_window_reads_31_partitions(spark, sf001):
    from cardlake.jobs import gold as G
    df = G.trailing_window_transactions(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "txn_date" in plan
    dates = {r[0] for r in df.selectExpr("to_date(timestamp)").distinct().collect()}
    assert len(dates) == 31


def test_medallion_resumes_after_failure(spark, sf001):
    feeds = Feeds(spark, sf001)
    root = tempfile.mkdtemp(prefix="medallion-")
    store = TableStore(spark, root)
    with pytest.raises(MD.StageFailed):
        MD.medallion_build(spark, feeds, store, fail_before="transactions_recent")
    done = sorted(f for f in os.listdir(os.path.join(root, "_stages")) if f.endswith(".done"))
    assert len(done) == MD.STAGES.index("transactions_recent")
    first_versions = store.versions("marketing_kpis")
    resumed = {r.table_name: r.rows for r in MD.medallion_build(spark, feeds, store).collect()}
    assert store.versions("marketing_kpis") == first_versions
    fresh_store = TableStore(spark, tempfile.mkdtemp(prefix="medallion-"))
    fresh = {r.table_name: r.rows for r in MD.medallion_build(spark, feeds, fresh_store).collect()}
    assert resumed == fresh
    assert set(fresh) == set(MD.STAGES)


def test_fact_files_are_ordered_by_company_within_each_day(spark, sf001):
    import glob

    import pyarrow.parquet as pq

    from cardlake.jobs import gold as G
    from cardlake.plans import gold as gold_plans

    store = TableStore(spark, tempfile.mkdtemp(prefix="fact-"))
    recent = store.replace(gold_plans.transactions_recent(G.Inputs(spark, sf001).clean), "transactions_recent")
    G.build_fact_table(store, recent)
    day_folders = sorted(glob.glob(f"{store.current('fact_transactions_optimized')}/txn_date=*"))
    assert len(day_folders) == 51
    for folder in day_folders:
        ids = []
        for f in sorted(glob.glob(f"{folder}/*.parquet")):
            ids.extend(pq.read_table(f, columns=["business_id"]).column(0).to_pylist())
        non_null = [b for b in ids if b is not None]
        assert non_null == sorted(non_null)
        assert ids[: len(ids) - len(non_null)] == [None] * (len(ids) - len(non_null))


def test_latest_version_wins_within_one_second(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="versions-"))
    for value in range(5):
        store.replace(spark.range(1).selectExpr(f"{value} AS v"), "t")
    assert store.read("t").collect()[0].v == 4
    assert len(store.versions("t")) == 5


def test_reports_over_built_tables_equal_reports_over_feeds(spark, sf001):
    from cardlake.jobs.reports import BuiltInputs, Inputs

    store = TableStore(spark, tempfile.mkdtemp(prefix="built-"))
    MD.medallion_build(spark, Feeds(spark, sf001), store)
    built, raw = BuiltInputs(store), Inputs(spark, sf001)
    for plan in (lambda i: R.sales_by_country(i.facts, i.companies), lambda i: R.vip_customers(i.facts, i.users)):
        assert sorted(plan(built).collect()) == sorted(plan(raw).collect())


def test_build_tables_are_queryable_by_name(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="catalog-"))
    MD.medallion_build(spark, Feeds(spark, sf001), store)
    assert spark.table("gold.daily_sales").count() == store.read("daily_sales").count()
    assert spark.table("bronze.transactions").count() == Feeds(spark, sf001).transactions.count()
    pruned = spark.sql("SELECT * FROM gold.fact_transactions_optimized WHERE txn_date >= DATE '2024-12-16'")
    assert "PartitionFilters" in _plan_text(pruned)
    assert pruned.select("txn_date").distinct().count() == 31


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bronze_rerun_replaces_copies_with_equal_ones(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="bronze-"))
    feeds = Feeds(spark, sf001)
    first = sorted(MD.bronze_ingest(feeds, store).collect())
    second = sorted(MD.bronze_ingest(feeds, store).collect())
    assert first == second
    assert len(store.versions("bronze_transactions")) == 2
    assert store.read("bronze_transactions").count() == feeds.transactions.count()


def test_publish_moves_the_catalog_table_to_the_newest_version(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="publish-"))
    store.replace(spark.range(3).selectExpr("id AS v"), "numbers")
    name = store.publish("numbers", "scratch_publish")
    assert spark.table(name).count() == 3
    store.replace(spark.range(5).selectExpr("id AS v"), "numbers")
    store.publish("numbers", "scratch_publish")
    assert spark.table(name).count() == 5
    assert len(store.versions("numbers")) == 2


def test_publish_shows_the_newest_columns_and_keeps_older_files(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="publish-"))
    store.replace(spark.range(3).selectExpr("id AS v", "id AS dropped"), "columns")
    name = store.publish("columns", "scratch_publish")
    old = store.current("columns")
    store.replace(spark.range(5).selectExpr("id AS v", "'x' AS added"), "columns")
    store.publish("columns", "scratch_publish")
    assert spark.table(name).columns == ["v", "added"]
    assert spark.table(name).where("added = 'x'").count() == 5
    assert spark.read.parquet(old).count() == 3


def test_publish_leaves_a_managed_table_alone(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="publish-"))
    spark.sql("CREATE DATABASE IF NOT EXISTS scratch_publish")
    spark.range(2).write.saveAsTable("scratch_publish.managed")
    store.replace(spark.range(5), "managed")
    with pytest.raises(ValueError):
        store.publish("managed", "scratch_publish")
    assert spark.table("scratch_publish.managed").count() == 2


def test_clean_transactions_are_stored_once(spark, sf001):
    import glob

    import pyarrow.parquet as pq

    from cardlake.plans import silver

    class Redelivered(Feeds):
        """Made-up deliveries: some transactions come two or three times, and some of those lack most values."""

        def read(self, name):
            table = super().read(name)
            if name != "transactions":
                return table
            few = table.limit(300)
            bare = few.select("id", *[F.lit(None).cast(table.schema[c].dataType).alias(c) for c in table.columns[1:]])
            return table.unionByName(few).unionByName(few.limit(40)).unionByName(bare).unionByName(bare)

    feeds, store = Redelivered(spark, sf001), TableStore(spark, tempfile.mkdtemp(prefix="once-"))
    MD.medallion_build(spark, feeds, store, publish=False)
    clean = silver.transactions_clean(store.read("bronze_transactions"))
    assert_same_bag(rows_of(store.read("transactions_clean").drop("redelivered")), rows_of(clean))
    assert_same_bag(rows_of(store.read("clean_facts")), rows_of(clean.distinct()))
    assert_same_bag(rows_of(store.read("fact_transactions_optimized").drop("txn_date")), rows_of(store.read("transactions_recent")))

    assert not glob.glob(f"{store.location('clean_facts')}/**/*.parquet", recursive=True)
    files = glob.glob(f"{store.current('fact_transactions_optimized')}/**/*.parquet", recursive=True)
    assert len(files) <= 51 * 3
    for file in files:
        order = [(b is not None, b or "", t) for b, t in zip(*pq.read_table(file, columns=["business_id", "transaction_id"]).to_pydict().values(), strict=True)]
        assert order == sorted(order)
