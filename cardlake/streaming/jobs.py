"""Structured Streaming jobs over the transaction and card-update feeds.

Every job keeps its progress and operator state in a checkpoint folder, so
it can be stopped at any point and restarted without losing or repeating
input.  Aggregates run in update mode; ``foreachBatch`` appends each
micro-batch's changed rows to a changelog table, and readers take the
newest row per key, so the result is an upsert by key and replaying a
micro-batch after a failure changes nothing.

Deduplication of identical raw rows keeps one state entry per distinct row
(RocksDB-backed where configured, partitioned across shuffle partitions),
because a re-delivery may arrive any time after the original.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from cardlake.functions.money import money_sum, rounded
from cardlake.growing import GrowingTable
from cardlake.plans.silver import transactions_clean
from cardlake.schemas import RAW
from cardlake.storage import TableStore

RAW_COLUMNS = RAW["transactions"].fieldNames()

# Reference SQL (DuckDB) of the ingested bronze table: the raw rows, unchanged.
RAW_TRANSACTIONS_SQL = "SELECT * FROM transactions"


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def changelog(store: TableStore, name: str) -> GrowingTable:
    return GrowingTable(store.spark, store.location(name))


def _changelog_sink(store: TableStore, name: str):
    """foreachBatch sink: append the batch's rows, tagged with the epoch, to a changelog.

    Writing a micro-batch costs only the batch, however large the table.
    Readers take the row of the latest epoch per key (``latest``); an epoch that
    is replayed after a failure is written once.  ``compact`` leaves one row per key.
    """
    log = changelog(store, name)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        log.append(batch.withColumn("_epoch", F.lit(epoch_id).cast("bigint")), "stream", epoch_id)
    return apply


def _newest(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != "_epoch"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values, "_epoch"), "_epoch").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], F.col("_v._epoch").alias("_epoch"))


def latest(store: TableStore, name: str, keys: list[str]) -> DataFrame:
    """Current row per key of a changelog table (NULL is a key of its own)."""
    return _newest(changelog(store, name).read(), keys)


def compact(store: TableStore, name: str, keys: list[str]) -> bool:
    """Reduce a changelog to one row per key; micro-batches that arrive meanwhile are kept."""
    return changelog(store, name).compact(lambda log: _newest(log, keys).select(*log.columns))


# --- ingest ---------------------------------------------------------------------------------

def ingest_transactions(stream: DataFrame, bronze_path: str, checkpoint: str, available_now: bool = True):
    """Append the raw rows to a bronze Parquet table, exactly once.

    The file sink commits each micro-batch in its own log, and the source
    offsets are checkpointed, so a restart resumes without loss or repeats.
    """
    writer = stream.writeStream.format("parquet").option("path", bronze_path).outputMode("append")
    return _run(writer, checkpoint, available_now)


def ingest_in_batches(stream: DataFrame, table: GrowingTable, checkpoint: str, available_now: bool = True):
    """Append the raw rows to a table whose files can be merged while rows arrive.

    Each micro-batch is added once, also if it is run again after a failure.
    With ``available_now`` this returns when all rows that are there have arrived.
    """
    writer = stream.writeStream.foreachBatch(lambda batch, epoch: table.append(batch, "stream", epoch))
    return _run(writer, checkpoint, available_now)


# --- aggregates -----------------------------------------------------------------------------

def clean_distinct(stream: DataFrame) -> DataFrame:
    """Identical raw rows once, then cleaned as in the silver table."""
    return transactions_clean(stream.dropDuplicates(RAW_COLUMNS))


def daily_sales_stream(stream: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True):
    """Per-day exact totals; late rows update their own day.

    No watermark drops data: the state is one row per calendar day.
    """
    daily = (clean_distinct(stream).where(F.col("timestamp").isNotNull())
             .groupBy(F.to_date("timestamp").alias("sale_date"))
             .agg(money_sum("amount").alias("total_sold")))
    writer = daily.writeStream.outputMode("update").foreachBatch(_changelog_sink(store, "daily_sales"))
    return _run(writer, checkpoint, available_now)


def read_daily_sales(store: TableStore) -> DataFrame:
    return latest(store, "daily_sales", ["sale_date"]).select(
        "sale_date", rounded(F.col("total_sold"), 2).alias("total_sold"))


def company_totals_stream(stream: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True):
    """Running count and approved total per business_id (NULL is its own row)."""
    totals = (clean_distinct(stream).groupBy("business_id")
              .agg(F.count(F.lit(1)).alias("transactions"),
                   money_sum(F.when(F.col("declined") == 0, F.col("amount"))).alias("approved")))
    writer = totals.writeStream.outputMode("update").foreachBatch(
        _changelog_sink(store, "company_totals"))
    return _run(writer, checkpoint, available_now)


def read_company_totals(store: TableStore) -> DataFrame:
    t = latest(store, "company_totals", ["business_id"])
    return t.select("business_id", "transactions",
                    rounded(F.coalesce(F.col("approved"), F.lit(0).cast("decimal(30,2)")), 2).alias("approved_total"))


# State per card: its newest facts so far, at most three.
STATUS_STATE = ("rows array<struct<ts:bigint,has_ts:boolean,transaction_id:string,"
                "declined:int,has_declined:boolean>>")


def _newest_three(key, frames, state):
    """Keep each card's three newest facts in state and emit its status."""
    rows = [tuple(r) for r in state.get[0]] if state.exists else []
    for pdf in frames:
        ts = pdf["timestamp"]
        for t, tid, dec in zip(ts, pdf["transaction_id"], pdf["declined"]):
            has_ts = not pd.isna(t)
            has_dec = not pd.isna(dec)
            rows.append((int(pd.Timestamp(t).value // 1000) if has_ts else 0, has_ts, tid,
                         int(dec) if has_dec else 0, has_dec))
    rows.sort(key=lambda r: (r[1], r[0], r[2], r[4], r[3]), reverse=True)
    top = rows[:3]
    state.update((top,))
    inactive = len(top) == 3 and all(r[4] and r[3] == 1 for r in top)
    yield pd.DataFrame({"card_id": [key[0]], "status": ["INACTIVA" if inactive else "ACTIVA"]})


def read_card_status(store: TableStore) -> DataFrame:
    return latest(store, "card_status", ["card_id"]).select("card_id", "status")


def card_status_stream(stream: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True):
    """Current status per card; bounded state of three facts per card."""
    facts = (clean_distinct(stream).where(F.col("card_id").isNotNull())
             .select("card_id", "timestamp", "transaction_id", "declined"))
    status = facts.groupBy("card_id").applyInPandasWithState(
        _newest_three, outputStructType="card_id string, status string",
        stateStructType=STATUS_STATE,
        outputMode="update", timeoutConf=GroupStateTimeout.NoTimeout)
    writer = status.writeStream.outputMode("update").foreachBatch(_changelog_sink(store, "card_status"))
    return _run(writer, checkpoint, available_now)


def card_updates_stream_merge(updates: DataFrame, cards: DataFrame, store: TableStore, checkpoint: str,
                              available_now: bool = True):
    """Apply IBAN updates as they arrive; an older update never overwrites a newer one.

    The winning update per card (greatest updated_at, then update_id) is
    streaming aggregate state, so it only moves forward whatever the
    arrival order.  Each micro-batch appends the changed winners to a changelog.
    ``cards`` replaces the stored card table.  Winners meet the cards when they are
    read, so an update that came before its card applies once the card is there.
    """
    store.replace(cards, "credit_cards_clean")
    winners = (updates.groupBy("card_id")
               .agg(F.max(F.struct("updated_at", "update_id", "iban")).alias("w"))
               .select("card_id", "w.updated_at", "w.update_id", F.col("w.iban").alias("new_iban")))
    writer = winners.writeStream.outputMode("update").foreachBatch(_changelog_sink(store, "card_updates"))
    return _run(writer, checkpoint, available_now)


def read_merged_cards(store: TableStore) -> DataFrame:
    """The card table with the latest update of each card."""
    base = store.read("credit_cards_clean")
    if not changelog(store, "card_updates").exists:
        return base
    changes = latest(store, "card_updates", ["card_id"]).select("card_id", "new_iban", F.lit(True).alias("_hit"))
    return (base.join(changes, "card_id", "left")
            .withColumn("iban", F.when(F.col("_hit"), F.col("new_iban")).otherwise(F.col("iban")))
            .select(*base.columns))


def read_rejected_updates(store: TableStore) -> DataFrame:
    """The latest updates of cards that the card table doesn't have."""
    return latest(store, "card_updates", ["card_id"]).join(store.read("credit_cards_clean"), "card_id", "left_anti").drop("_epoch")
