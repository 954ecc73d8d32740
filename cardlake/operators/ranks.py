"""Scores by rank over tables of any size, without sorting them in one task."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.session import materialize

VALUE = "decimal(38,2)"


def rank_cuts(rows: DataFrame, measures: dict[str, Column], parts: int) -> dict[str, list[Decimal]]:
    """For each measure, the values that divide its sorted rows into ``parts`` equal parts.

    The k-th of them is the value at place ``ceil(k * rows / parts)``.  Values are
    whole numbers or have two decimals.  Equal values are counted first.  The
    different ones are sorted over many partitions, each of which counts on from
    the total of those before it.
    """
    each = F.inline(F.array(*(F.struct(F.lit(name).alias("measure"), value.cast(VALUE).alias("value")) for name, value in measures.items())))
    counted = rows.select(each).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    ordered = materialize(counted.repartitionByRange("measure", "value").withColumn("slice", F.spark_partition_id()), "ranks")
    measure = Window.partitionBy("measure")
    slices = (ordered.groupBy("measure", "slice").agg(F.sum("n").alias("held"))
              .select("measure", "slice", (F.sum("held").over(measure.orderBy("slice")) - F.col("held")).alias("before"),
                      F.sum("held").over(measure).alias("total")))
    so_far = F.sum("n").over(Window.partitionBy("measure", "slice").orderBy("value"))
    last = F.col("before") + F.col("so_far")
    place = F.ceil(F.col("k") * F.col("total") / parts)
    found = (ordered.withColumn("so_far", so_far).join(slices, ["measure", "slice"])
             .withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(parts - 1))))
             .where((place > last - F.col("n")) & (place <= last)))
    cuts: dict[str, list[Decimal]] = {name: [] for name in measures}
    for row in found.select("measure", "value").collect():  # parts - 1 rows per measure
        cuts[row.measure].append(row.value)
    return cuts


def rank_score(value: Column, cuts: list[Decimal]) -> Column:
    """1 + the number of ``cuts`` below the value: equal values score alike, and the largest the most."""
    return sum(((value.cast(VALUE) > F.lit(cut).cast(VALUE)).cast("int") for cut in cuts), F.lit(1))
