"""Bronze, export, layout audit and the resumable medallion build.

``medallion_build`` runs the stages in dependency order; each stage writes
its tables through the TableStore (new version, visible only once
committed) and then records a completion marker.  A re-run skips every
stage whose marker exists, so after a failure it resumes at the first
unfinished stage and produces the same tables as an uninterrupted run.
``build_delivery`` runs it for one delivery after the other at a lasting root.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.deliveries import Deliveries
from cardlake.functions.money import half_up_ratio
from cardlake.plans import gold, reports, silver, views
from cardlake.schemas import FEEDS
from cardlake.sources.csv import DELIVERY_OPTIONS, read_csv_typed
from cardlake.storage import TableStore

# CSV dialect of exports: the delivery dialect (header row, double-quote
# quoting with doubled quotes, NULL as an empty unquoted field) with commas.
CSV_OPTIONS = dict(DELIVERY_OPTIONS, sep=",")


def bag_fingerprint(df: DataFrame) -> DataFrame:
    """One row (rows, fingerprint): an order-free checksum of the bag of rows.

    Each row hashes its values and null flags; the sum over rows (as a
    decimal, so it cannot overflow) is independent of order and partitioning.
    """
    cols = [F.col(c) for c in df.columns]
    h = F.xxhash64(*cols, *[c.isNull() for c in cols]).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(h), F.lit(0)).alias("fingerprint"))


def bronze_ingest(feeds, store: TableStore) -> DataFrame:
    """Native copy of every raw feed with its declared schema, unchanged.

    Returns (table_name, rows_read, rows_written).  The copy is checked
    against the source by row count and bag fingerprint; a mismatch fails.
    """
    out = []
    for name in FEEDS:
        source = feeds.read(name)
        copy = store.replace(source, f"bronze_{name}")
        a = bag_fingerprint(source).select(F.col("rows").alias("rows_read"), F.col("fingerprint").alias("fa"))
        b = bag_fingerprint(copy).select(F.col("rows").alias("rows_written"), F.col("fingerprint").alias("fb"))
        checked = _side_by_side(a, b)
        out.append(checked.select(
            F.lit(name).alias("table_name"), "rows_read",
            F.when((F.col("fa") == F.col("fb")) & (F.col("rows_read") == F.col("rows_written")),
                   F.col("rows_written"))
            .otherwise(F.raise_error(F.lit(f"bronze copy of {name} differs from its source")).cast("bigint"))
            .alias("rows_written")))
    result = out[0]
    for frame in out[1:]:
        result = result.unionByName(frame)
    return result


def _side_by_side(a: DataFrame, b: DataFrame) -> DataFrame:
    """Two one-row aggregates as one row, via scalar subqueries (no join)."""
    return a.select(*a.columns, *[b.select(c).scalar().alias(c) for c in b.columns])


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export back: unquoted empty fields are NULL, quoted ones ''."""
    return read_csv_typed(spark, path, schema, sep=",")


def export_csv(df: DataFrame, store: TableStore, name: str) -> DataFrame:
    """Replace the folder of ``name`` by ``df`` as headed CSV and read it back."""
    path = store.replace_csv(df, name, CSV_OPTIONS)
    return read_csv_export(df.sparkSession, path, df.schema)


def scan_footprint_audit(recent: DataFrame, fact: DataFrame, as_of: dt.datetime = gold.AS_OF,
                         days: int = 30) -> DataFrame:
    """Rows scanned and returned by the last-``days`` query on both layouts.

    The unpartitioned table must be read whole; the day-partitioned one only
    in the partitions kept by the filter on its partition column.
    """
    start = (as_of - dt.timedelta(days=days)).date()
    window = F.to_date("timestamp") >= F.lit(start)
    u_scan = recent.agg(F.count(F.lit(1))).scalar()
    u_ret = recent.where(window).agg(F.count(F.lit(1))).scalar()
    kept = fact.where(F.col("txn_date") >= F.lit(start))
    p_scan = kept.agg(F.count(F.lit(1))).scalar()
    p_ret = kept.where(window).agg(F.count(F.lit(1))).scalar()
    saving = half_up_ratio((u_scan - p_scan) * 100, u_scan, 2)
    spark = recent.sparkSession
    rows = [("unpartitioned", u_scan, u_ret), ("partitioned", p_scan, p_ret)]
    frames = [spark.range(1).select(F.lit(layout).alias("layout"), scan.cast("bigint").alias("rows_scanned"),
                                    ret.cast("bigint").alias("rows_returned"), saving.alias("saving_pct"))
              for layout, scan, ret in rows]
    return frames[0].unionByName(frames[1])


# --- the resumable build ---------------------------------------------------------------

STAGES = [
    "bronze_ingest",
    "products_clean", "transactions_clean", "users_combined", "companies_clean", "credit_cards_clean",
    "marketing_kpis", "product_sales_ranking",
    "transactions_recent", "fact_transactions_optimized", "daily_sales", "transactions_flat_taxed",
    "marketing_kpis_export",
]


class StageFailed(RuntimeError):
    pass


def _stage_steps(spark: SparkSession, feeds, store: TableStore) -> dict[str, Callable[[], None]]:
    def bronze(name: str) -> DataFrame:
        return store.read(f"bronze_{name}")

    def facts() -> DataFrame:
        return store.read("clean_facts")

    def clean_transactions() -> None:
        # Clean facts are the partition without repeated rows, so they are neither stored
        # twice nor deduplicated again by each gold stage.
        marked = gold.mark_redelivered(silver.transactions_clean(bronze("transactions")))
        store.replace(marked, "transactions_clean", partition_by=["redelivered"], as_dealt=True)
        store.share("clean_facts", "transactions_clean", "redelivered=0")

    steps = {
        "bronze_ingest": lambda: store.replace(bronze_ingest(feeds, store), "bronze_ingest"),
        "products_clean": lambda: store.replace(silver.products_clean(bronze("products")), "products_clean"),
        "transactions_clean": clean_transactions,
        "users_combined": lambda: store.replace(
            silver.users_combined(bronze("american_users"), bronze("european_users")), "users_combined"),
        "companies_clean": lambda: store.replace(silver.companies_clean(bronze("companies")), "companies_clean"),
        "credit_cards_clean": lambda: store.replace(silver.credit_cards_clean(bronze("credit_cards")),
                                                    "credit_cards_clean"),
        "marketing_kpis": lambda: store.replace(
            reports.marketing_kpis(facts(), store.read("companies_clean")), "marketing_kpis"),
        "product_sales_ranking": lambda: store.replace(
            gold.product_sales_ranking(facts(), store.read("products_clean")), "product_sales_ranking"),
        "transactions_recent": lambda: store.replace(
            gold.transactions_recent(store.read("transactions_clean").drop("redelivered")), "transactions_recent"),
        "fact_transactions_optimized": lambda: store.replace(
            # Stored rows keep the slices that mark_redelivered dealt them out to.
            gold.with_partition_date(store.read("transactions_recent")).sortWithinPartitions(*gold.FACT_ORDER),
            "fact_transactions_optimized", partition_by=gold.FACT_LAYOUT["partition_by"], as_dealt=True),
        "daily_sales": lambda: store.replace(gold.daily_totals(facts()), "daily_sales"),
        "transactions_flat_taxed": lambda: store.replace(
            gold.transactions_flat_taxed(gold.transactions_flat(facts(), store.read("products_clean")), spark),
            "transactions_flat_taxed"),
        "marketing_kpis_export": lambda: export_kpis(store, store),
    }
    return steps


def export_kpis(built, store: TableStore) -> str:
    """Export the KPI rows that ``built`` holds; returns the folder's path."""
    ordered = built.read("marketing_kpis").orderBy("client_tier", F.col("avg_purchase_amount").desc(), F.col("company_name"))
    return store.replace_csv(ordered, "marketing_kpis_export", CSV_OPTIONS)


def _marker(store: TableStore, stage: str) -> str:
    return f"{store.root}/_stages/{stage}.done"


def stored_rows(spark: SparkSession, store: TableStore, stage: str) -> DataFrame:
    if stage == "marketing_kpis_export":
        path = store.location("marketing_kpis_export")
        table = spark.read.options(**CSV_OPTIONS).csv(path)
    else:
        table = store.read(stage)
    return table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("table_name"), "rows")


# Catalog database of every stored table of the build.
LAYERS = {
    **{f"bronze_{name}": ("bronze", name) for name in FEEDS},
    "products_clean": ("silver", "products_clean"), "transactions_clean": ("silver", "transactions_clean"),
    "clean_facts": ("silver", "clean_facts"), "users_combined": ("silver", "users_combined"),
    "companies_clean": ("silver", "companies_clean"), "credit_cards_clean": ("silver", "credit_cards_clean"),
    "marketing_kpis": ("gold", "marketing_kpis"), "product_sales_ranking": ("gold", "product_sales_ranking"),
    "transactions_recent": ("silver", "transactions_recent"),
    "fact_transactions_optimized": ("gold", "fact_transactions_optimized"),
    "daily_sales": ("gold", "daily_sales"), "transactions_flat_taxed": ("gold", "transactions_flat_taxed"),
}


def publish_build(store: TableStore) -> list[str]:
    """Register every stored table of a build in the bronze, silver and gold databases.

    The stored view ``gold.marketing_view`` reads the tables by name, so it needs no change later.
    """
    tables = [store.publish(name, database, table) for name, (database, table) in LAYERS.items() if store.exists(name)]
    if not store.spark.catalog.tableExists("gold.marketing_view"):
        views.marketing_view(store.spark, "gold.marketing_view", "silver.clean_facts", "silver.companies_clean")
    return tables


def medallion_build(spark: SparkSession, feeds, store: TableStore, fail_before: str | None = None,
                    publish: bool = True) -> DataFrame:
    """Run every unfinished stage in order and report stored row counts.

    With ``publish``, finished tables are registered as catalog tables
    (``bronze.*``, ``silver.*``, ``gold.*``) pointing at their current versions.
    ``fail_before`` stops the run with StageFailed just before that stage
    (used to rehearse recovery).
    """
    steps = _stage_steps(spark, feeds, store)
    for stage in STAGES:
        if store.marker_exists(_marker(store, stage)):
            continue
        if stage == fail_before:
            raise StageFailed(f"stopped before {stage}")
        steps[stage]()
        store.write_marker(_marker(store, stage), dt.datetime.now(dt.timezone.utc).isoformat())
    if publish:
        publish_build(store)
    frames = [stored_rows(spark, store, s) for s in STAGES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_delivery(spark: SparkSession, feeds, deliveries: Deliveries, delivery: str, fail_before: str | None = None,
                   publish: bool = True) -> DataFrame:
    """Build everything from the feeds of ``delivery`` and make it current; returns the stored row counts.

    Names and paths stay the same from one delivery to the next: the catalog tables
    (with ``publish``), the export below ``deliveries.exports`` and what
    ``deliveries.read`` returns.  They change after all stages are finished, each
    in one step.  Building the current delivery again changes nothing.
    """
    store = deliveries.build(delivery)
    report = medallion_build(spark, feeds, store, fail_before, publish=False)
    if deliveries.current != delivery:
        if publish:
            publish_build(store)
        export_kpis(store, deliveries.exports)
        deliveries.switch(delivery)
    return report


# --- Reference SQL (DuckDB) ------------------------------------------------------------

BRONZE_INGEST_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written FROM {name}"
    for name in FEEDS)
