"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch holds what changed: documents added, removed or counted anew.  It is
summed per group before it is stored, and totals are the sums of all batches.
A batch has an id; committing one again changes nothing.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.tokens import encoder
from cardlake.storage import TableStore

GROUP = ["source", "lang", "tokenizer_version"]


def count_tokens(documents: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer_version, n_tokens); a NULL text has no token."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = encoder(tokenizer).encode(part.column("text").cast(pa.large_binary()).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.select(["doc_id", "source", "lang"]).columns, pa.array([len(i) // 4 for i in ids], pa.int64())],
                    names=["doc_id", "source", "lang", "n_tokens"])

    rows = documents.select(F.col("doc_id").cast("long"), "text", "source", "lang")
    return (rows.mapInArrow(run, "doc_id long, source string, lang string, n_tokens long")
            .withColumn("tokenizer_version", F.lit(version)))


def changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Signed rows that lead from one state of the counted documents to the next.

    Both hold (doc_id, *GROUP, n_tokens).  A document that is new counts +1, one
    that is gone -1, and a revised one both: its old row is taken back and its new
    one added.  Unchanged documents give no row.
    """
    columns = ["doc_id", *GROUP, "n_tokens"]
    added = after.select(*columns, F.lit(1).alias("sign"))
    if before is None:
        return added
    signed = added.unionByName(before.select(*columns, F.lit(-1).alias("sign")))
    return signed.groupBy(*columns).agg(F.sum("sign").alias("sign")).where("sign <> 0")


class TokenTotals:
    """Totals in a folder of their own, one stored table for each batch."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._store = spark, TableStore(spark, root)

    def commit(self, batch_id: str, signed: DataFrame) -> bool:
        """Store a batch of changes; False if ``batch_id`` is already there.

        The batch is visible only when it is complete, so after a failure it is
        committed again under the same id.
        """
        if not batch_id.replace("-", "").replace("_", "").isalnum():
            raise ValueError(f"a batch id has letters, digits, - and _ only: {batch_id!r}")
        path = self._store.location(f"batch-{batch_id}")
        if self._store.marker_exists(f"{path}/_SUCCESS"):
            return False
        totals = signed.groupBy(*GROUP).agg(F.sum("sign").cast("long").alias("n_documents"),
                                            F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens"))
        totals.coalesce(1).write.mode("overwrite").parquet(path)
        return True

    def totals(self) -> DataFrame:
        """(*GROUP, n_documents, n_tokens) over all batches; groups without a document are left out."""
        names = [n for n in self._store._children(self._store.root)
                 if n.startswith("batch-") and self._store.marker_exists(f"{self._store.location(n)}/_SUCCESS")]
        if not names:
            return self._spark.createDataFrame([], ", ".join(f"{g} string" for g in GROUP) + ", n_documents long, n_tokens long")
        stored = self._spark.read.parquet(*map(self._store.location, names))
        return (stored.groupBy(*GROUP).agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
                .where("n_documents <> 0"))
