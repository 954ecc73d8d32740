"""Payments that may arrive before their card, company or customer.

One stream brings payments and the feeds that they refer to.  A payment enters the
fact table once all of its parents have arrived, in whatever order, and is held with
the keys that it lacks until then.  Each micro-batch looks up its own payments among
all parents, and the held payments among its own new parents only.

Every table takes the rows of a micro-batch once, and the held payments change last,
so a micro-batch that runs again after a failure gives what it would have given.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.plans.silver import CLEAN_FACTS_CTE, transactions_clean
from cardlake.schemas import CLEAN_TRANSACTION_COLUMNS
from cardlake.session import materialize
from cardlake.storage import TableStore
from cardlake.streaming.jobs import _newest, _run, changelog, latest

#: Feeds with the parents of payments: the key there, and the payment's column that names it.
PARENTS = {"credit_cards": ("id", "card_id"), "companies": ("company_id", "business_id"),
           "american_users": ("id", "user_id"), "european_users": ("id", "user_id")}
#: The held payments' columns for missing keys, by the payment's own column.
LACKS = {"card_id": "lacks_card", "business_id": "lacks_company", "user_id": "lacks_user"}
IS_HELD = f"coalesce({', '.join(LACKS.values())}) IS NOT NULL"


def _events(streams: dict[str, DataFrame]) -> DataFrame:
    """(parent, key, fact): one row per parent or payment that arrives."""
    fact = transactions_clean(streams["transactions"]).select(F.struct(*CLEAN_TRANSACTION_COLUMNS).alias("fact"))
    parents = [streams[feed].select(F.lit(column).alias("parent"), F.col(key).cast("string").alias("key")) for feed, (key, column) in PARENTS.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parents, fact)


def _unknown(batch: DataFrame, parents: DataFrame) -> DataFrame:
    """(parent, key) of the keys that payments in ``batch`` name and that are not among ``parents``.

    They are stored, so that Spark knows how few they are and doesn't shuffle the payments to look them up.
    """
    named = F.array(*(F.struct(F.lit(column).alias("parent"), F.col(f"fact.{column}").cast("string").alias("key")) for column in LACKS))
    keys = batch.where("fact IS NOT NULL").select(F.explode(named).alias("named")).select("named.*").where("key IS NOT NULL").distinct()
    return materialize(keys.join(parents, ["parent", "key"], "left_anti"), "unknown-parents")


def _lacking(facts: DataFrame, unknown: DataFrame) -> DataFrame:
    """``facts`` with the keys that they lack."""
    for column, lacks in LACKS.items():
        own = unknown.where(F.col("parent") == column).select(F.col("key").alias(lacks))
        facts = facts.join(own, F.col(column).cast("string") == F.col(lacks), "left")
    return facts


def _without(waiting: DataFrame, parents: DataFrame) -> DataFrame:
    """``waiting`` payments, no longer lacking any of ``parents``; ``found`` is true where one was lacking."""
    waiting = waiting.withColumn("found", F.lit(False))
    for column, lacks in LACKS.items():
        known = parents.where(F.col("parent") == column).select(F.col("key").alias(lacks), F.lit(True).alias("known")).distinct()
        waiting = (waiting.join(known, lacks, "left").withColumn(lacks, F.when(F.col("known").isNull(), F.col(lacks)))
                   .withColumn("found", F.col("found") | F.col("known").isNotNull()).drop("known"))
    return waiting.select(*CLEAN_TRANSACTION_COLUMNS, *LACKS.values(), "found")


def early_facts_stream(streams: dict[str, DataFrame], store: TableStore, checkpoint: str, available_now: bool = True):
    """Admit payments of ``streams`` (by feed name) to ``store`` as soon as their parents are known.

    A NULL key needs no parent.  See ``read_admitted`` and ``read_held``.
    """
    parents, admitted, held = (changelog(store, name) for name in ("parents", "admitted_facts", "held_facts"))

    def apply(batch: DataFrame, epoch: int) -> None:
        arrived = batch.where("parent IS NOT NULL AND key IS NOT NULL").select("parent", "key").distinct()
        parents.append(arrived, "stream", epoch)
        facts = batch.where("fact IS NOT NULL").select("fact.*").distinct()
        judged = _lacking(facts, _unknown(batch, parents.read())).withColumn("was_held", F.lit(False))
        if held.exists:
            judged = judged.unionByName(_without(read_held(store), arrived).where("found").drop("found").withColumn("was_held", F.lit(True)))
        judged = materialize(judged, "early-facts")
        admitted.append(judged.where(f"NOT ({IS_HELD})").select(*CLEAN_TRANSACTION_COLUMNS), "stream", epoch)
        held.append(judged.where(f"{IS_HELD} OR was_held").drop("was_held").withColumn("_epoch", F.lit(epoch).cast("bigint")), "stream", epoch)

    return _run(_events(streams).writeStream.foreachBatch(apply), checkpoint, available_now)


def read_admitted(store: TableStore) -> DataFrame:
    """The fact table: payments whose parents are all known.  One that was delivered repeatedly counts once."""
    return changelog(store, "admitted_facts").read().distinct()


def read_held(store: TableStore) -> DataFrame:
    """Payments that still wait, with the keys of the parents that they lack."""
    return latest(store, "held_facts", CLEAN_TRANSACTION_COLUMNS).where(IS_HELD).drop("_epoch")


def compact_held(store: TableStore) -> bool:
    """Forget payments that are no longer held; micro-batches that arrive meanwhile are kept."""
    return changelog(store, "held_facts").compact(
        lambda log: _newest(log, CLEAN_TRANSACTION_COLUMNS).where(IS_HELD).select(*log.columns))


# --- Reference SQL (DuckDB) ------------------------------------------------------------

EARLY_FACTS_SQL = f"""WITH {CLEAN_FACTS_CTE}
SELECT * FROM facts
WHERE (card_id IS NULL OR card_id IN (SELECT id FROM credit_cards))
  AND (business_id IS NULL OR business_id IN (SELECT company_id FROM companies))
  AND (user_id IS NULL OR user_id IN (SELECT id FROM american_users UNION ALL SELECT id FROM european_users))"""
