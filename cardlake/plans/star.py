"""Typed star schema with enforced keys: parents first, then facts.

Spark tables carry no key constraints, so keys are enforced by the load
itself.  Each target is loaded in one distributed pass:

1. identical raw rows are collapsed (an aggregate that also counts copies);
2. key versions are counted per key, and the (usually few) keys with several
   differing versions are joined back; those and NULL keys are rejected;
3. non-null foreign keys are checked against the keys already loaded into
   the parent tables: distinct child keys meet the parent keys, and only
   the (usually tiny) set of orphan keys is joined back to the rows.

Rejected rows are kept with a reason and their number of copies, so
loaded + rejected always equals the rows read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.parse import event_time, expiry_date, month_name_date, plain_decimal
from cardlake.operators.joins import flag_orphans
from cardlake.session import materialize

# Reject reasons, in the order they are checked.
NULL_KEY, DUPLICATE_KEY, DUPLICATE_ROW = "null_key", "duplicate_key", "duplicate_row"


@dataclass
class LoadResult:
    loaded: DataFrame    # one row per accepted key, typed
    rejected: DataFrame  # distinct rejected rows with reason and copies

    def counts(self, table_name: str) -> DataFrame:
        loaded = self.loaded.agg(F.count(F.lit(1)).alias("n")).scalar()
        rejected = self.rejected.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("n")).scalar()
        return (self.loaded.sparkSession.range(1)
                .select(F.lit(table_name).alias("table_name"), (loaded + rejected).cast("bigint").alias("rows_read"),
                        loaded.cast("bigint").alias("rows_loaded"), rejected.cast("bigint").alias("rows_rejected")))


def typed_transactions(raw: DataFrame) -> DataFrame:
    return raw.select(
        "id", "card_id", "business_id", event_time("timestamp").alias("timestamp"),
        plain_decimal("amount").alias("amount"), "declined", "product_ids", "user_id",
        plain_decimal("lat").alias("lat"), plain_decimal("longitude").alias("longitude"))


def typed_users(rows: DataFrame) -> DataFrame:
    """Birth dates are read as month name, day and year only: a two-digit year could be of either century."""
    return rows.withColumn("birth_date", month_name_date("birth_date"))


def typed_cards(raw: DataFrame) -> DataFrame:
    return raw.withColumn("expiring_date", expiry_date("expiring_date"))


def check_table(rows: DataFrame, key: str, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Distinct rows with their number of copies and a reject reason (NULL = loads).

    ``parents`` maps a foreign-key column to a one-column DataFrame of
    loaded parent keys.  The distinct rows are stored, so that ``rows`` are
    read once and each check reads its own column only.
    """
    cols = rows.columns
    distinct = materialize(rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")), "distinct_rows")
    repeated = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("_versions")).where("_versions > 1")
    checked = distinct.join(materialize(repeated, "repeated_keys"), key, "left")
    reason = F.when(F.col(key).isNull(), F.lit(NULL_KEY)).when(F.col("_versions") > 1, F.lit(DUPLICATE_KEY))
    for fk, parent in (parents or {}).items():
        flag = f"_orphan_{fk}"
        checked = flag_orphans(checked, fk, parent, parent.columns[0], flag)
        reason = reason.when(F.col(flag), F.lit(f"unknown_{fk}"))
    return checked.withColumn("reason", reason).select(*cols, "copies", "reason")


def split_checked(checked: DataFrame) -> LoadResult:
    """Loaded rows (one per key) and rejected rows (with reason and copies)."""
    cols = [c for c in checked.columns if c not in ("copies", "reason")]
    loaded = checked.where(F.col("reason").isNull()).select(*cols)
    rejected = checked.where(F.col("reason").isNotNull())
    surplus = (checked.where(F.col("reason").isNull() & (F.col("copies") > 1))
               .select(*cols, (F.col("copies") - 1).alias("copies"), F.lit(DUPLICATE_ROW).alias("reason")))
    return LoadResult(loaded, rejected.unionByName(surplus))


def load_table(rows: DataFrame, key: str, parents: dict[str, DataFrame] | None = None) -> LoadResult:
    """Collapse copies, reject NULL or repeated keys and orphans."""
    return split_checked(check_table(rows, key, parents))


def check_users(american: DataFrame, european: DataFrame) -> DataFrame:
    """Both feeds tagged America / Europe; an id in both keeps its American row."""
    a = american.withColumn("region", F.lit("America"))
    e = european.withColumn("region", F.lit("Europe"))
    american_ids = american.select("id").distinct()
    shadowed = (e.join(american_ids, "id", "left_semi")
                .groupBy(*e.columns).agg(F.count(F.lit(1)).alias("copies"))
                .withColumn("reason", F.lit(DUPLICATE_KEY)))
    return (check_table(a, "id")
            .unionByName(check_table(e.join(american_ids, "id", "left_anti"), "id"))
            .unionByName(shadowed))


def load_users(american: DataFrame, european: DataFrame) -> LoadResult:
    return split_checked(check_users(american, european))


@dataclass
class StarSchema:
    companies: LoadResult
    users: LoadResult
    credit_cards: LoadResult
    products: LoadResult
    transactions: LoadResult

    def tables(self) -> dict[str, LoadResult]:
        return {"companies": self.companies, "users": self.users, "credit_cards": self.credit_cards,
                "products": self.products, "transactions": self.transactions}


def load_star_schema(feeds, transactions: DataFrame | None = None, store=None) -> StarSchema:
    """Load parents before facts.

    Keys and copies are checked on the raw rows (so two deliveries that
    differ only in how a value is written are two versions, not copies);
    values are typed once a row is accepted.  With ``store``, each target's
    checked rows are written once (table ``star_<name>_checked``) and the
    loaded table ``star_<name>`` and the rejects ``star_<name>_rejected``
    are cut from it, so children are checked against the stored parents
    and no check runs twice.
    """
    def persist(name: str, checked: DataFrame, typed=lambda df: df) -> LoadResult:
        if store is not None:
            checked = store.replace(checked, f"star_{name}_checked")
        result = split_checked(checked)
        result = LoadResult(typed(result.loaded), result.rejected)
        if store is None:
            return result
        return LoadResult(store.replace(result.loaded, f"star_{name}"),
                          store.replace(result.rejected, f"star_{name}_rejected"))

    companies = persist("companies", check_table(feeds.companies, "company_id"))
    users = persist("users", check_users(feeds.american_users, feeds.european_users), typed_users)
    cards = persist("credit_cards", check_table(feeds.credit_cards, "id", {"user_id": users.loaded.select("id")}),
                    typed_cards)
    products = persist("products", check_table(feeds.products, "id"))
    raw_tx = feeds.transactions if transactions is None else transactions
    facts = persist("transactions", check_table(raw_tx, "id", {
        "card_id": cards.loaded.select("id"),
        "business_id": companies.loaded.select("company_id"),
        "user_id": users.loaded.select("id"),
    }), typed_transactions)
    return StarSchema(companies, users, cards, products, facts)


def load_report(star: StarSchema) -> DataFrame:
    frames = [res.counts(name) for name, res in star.tables().items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def batch_violations(batch: DataFrame, target: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Batch rows breaking a key rule: NULL id, id in the target, id repeated
    in the batch, or a non-null foreign key with no loaded parent."""
    repeated = batch.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("id")
    existing = batch.select("id").distinct().join(target.select("id"), "id", "left_semi")
    clashes = materialize(repeated.unionByName(existing).distinct().withColumn("_clash", F.lit(True)), "batch_clashes")
    flagged = batch.join(clashes, "id", "left")
    bad = F.col("id").isNull() | F.col("_clash").isNotNull()
    for fk, parent in parents.items():
        flag = f"_orphan_{fk}"
        flagged = flag_orphans(flagged, fk, parent, parent.columns[0], flag)
        bad = bad | F.col(flag)
    return flagged.where(bad)


def loaded_parents(schema: StarSchema) -> dict[str, DataFrame]:
    """Parent keys a transaction's foreign keys must name."""
    return {"card_id": schema.credit_cards.loaded.select("id"),
            "business_id": schema.companies.loaded.select("company_id"),
            "user_id": schema.users.loaded.select("id")}


def insert_batch(store, table: str, batch: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """All-or-nothing insert of ``batch`` into the stored ``table``.

    The batch is appended only when no row breaks a key rule (see
    ``batch_violations``); otherwise the table is left as it was.  Returns
    one row: status ('inserted' or 'rejected'), rows_after (the table's row
    count after the statement) and violating_rows.
    """
    target = store.read(table)
    violating = batch_violations(batch, target.select("id"), parents).count()
    if violating == 0:
        store.append(batch.select(*target.columns), table)
    rows_after = store.read(table).count()
    return batch.sparkSession.createDataFrame(
        [("inserted" if violating == 0 else "rejected", rows_after, violating)],
        "status string, rows_after bigint, violating_rows bigint")
