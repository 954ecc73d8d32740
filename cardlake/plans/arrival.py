"""How late transactions arrive: the input for sizing streaming state.

A transaction is late when its event time is older than the newest event
time delivered before it.  Arrival order is the order of the delivered
files and of the rows inside each file (Parquet's row index).  Exact
re-deliveries of an earlier row are left out: deduplication drops them
before any aggregate sees them, so they never need state.  Corrections (same
id, other values) do count, as they update old days.

The running "newest so far" is computed in two levels so no task holds more
than one chunk of rows: each chunk of ``chunk_rows`` consecutive rows gets
its newest time (a map-side combined max), a window over the small chunk
table carries the newest time of all earlier chunks, and a window inside
each chunk adds the rows before the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.parse import event_time

CHUNK_ROWS = 1_000_000


def arrival_lateness(raw_transactions: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per row with a valid time: file, position, event time, newest earlier time, lateness."""
    located = raw_transactions.select("*", F.col("_metadata.file_path").alias("file"),
                                      F.col("_metadata.row_index").alias("position"))
    # First delivery of every distinct row (an aggregate, so a row delivered
    # very many times is combined map-side rather than gathered on one task).
    firsts = (located.groupBy(*raw_transactions.columns)
              .agg(F.min(F.struct("file", "position")).alias("first"))
              .select(F.col("first.file").alias("file"), F.col("first.position").alias("position")))
    rows = (located.join(firsts, ["file", "position"], "left_semi")
            .select(event_time("timestamp").alias("event_time"), "file", "position")
            .withColumn("chunk", F.floor(F.col("position") / chunk_rows)))
    chunks = rows.groupBy("file", "chunk").agg(F.max("event_time").alias("chunk_newest"))
    earlier_chunks = Window.orderBy("file", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select("file", "chunk", F.max("chunk_newest").over(earlier_chunks).alias("carried"))
    in_chunk = (Window.partitionBy("file", "chunk").orderBy("position")
                .rowsBetween(Window.unboundedPreceding, -1))
    seen = rows.withColumn("newest_in_chunk", F.max("event_time").over(in_chunk))
    joined = seen.join(carried, ["file", "chunk"])
    newest = F.greatest(F.col("carried"), F.col("newest_in_chunk"))
    lateness = (F.unix_micros(newest.cast("timestamp")) - F.unix_micros(F.col("event_time").cast("timestamp"))) / 3.6e9
    return (joined.where(F.col("event_time").isNotNull())
            .select("file", "position", "event_time", newest.alias("newest_before"),
                    F.when(F.col("event_time") < newest, lateness).otherwise(F.lit(0.0)).alias("late_hours")))


def late_arrival_profile(raw_transactions: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Per event day: transactions, how many arrived late, their share, and
    the median, 90th percentile and maximum lateness in hours of late ones."""
    per_row = arrival_lateness(raw_transactions, chunk_rows)
    late_hours = F.when(F.col("late_hours") > 0, F.col("late_hours"))
    q = F.percentile_approx(late_hours, [0.5, 0.9], 10000)
    return (per_row.groupBy(F.to_date("event_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("transactions"), F.count(late_hours).alias("late"),
                 q.alias("q"), F.max(late_hours).alias("max_late_hours"))
            .select("event_date", "transactions", "late", (F.col("late") / F.col("transactions")).alias("late_share"),
                    F.col("q")[0].alias("median_late_hours"), F.col("q")[1].alias("p90_late_hours"),
                    "max_late_hours"))
