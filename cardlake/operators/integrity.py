"""Key and column-rule checks as distributed aggregates.

Every check aggregates before it joins: per-key counts are reduced map-side,
so a key carried by a third of all rows costs one partial count per task,
and only the small per-key result meets the parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_rule_violations(df: DataFrame, table_name: str, rules) -> DataFrame:
    """Rows (table_name, column_name, rule, violations) with violations > 0.

    ``rules`` lists (column, required, max_length).  NULL never breaks a
    length rule.  One scan computes every count.
    """
    checks = []
    for column, required, max_length in rules:
        if required:
            checks.append((column, "not_null", F.count(F.when(F.col(column).isNull(), 1))))
        if max_length is not None and isinstance(df.schema[column].dataType, T.StringType):
            checks.append((column, "max_length", F.count(F.when(F.length(column) > max_length, 1))))
    counts = df.agg(*[c.alias(f"c{i}") for i, (_, _, c) in enumerate(checks)])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"),
                 F.lit(rule).alias("rule"), F.col(f"c{i}").alias("violations"))
        for i, (col, rule, _) in enumerate(checks)])).alias("v")).select("v.*")
    return stacked.where(F.col("violations") > 0)


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are NULL or occur in two or more rows."""
    return (df.groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
            .select(F.lit(table_name).alias("table_name"), "key_value", "occurrences"))


def orphan_keys(child: DataFrame, key: str, parent_keys: DataFrame, relation: str) -> DataFrame:
    """Non-null child key values with no parent; rows = child rows carrying each.

    ``parent_keys`` has one column, the parent key.
    """
    per_key = (child.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k"))
               .agg(F.count(F.lit(1)).alias("rows")))
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias("_k")).distinct()
    return (per_key.join(parents, "_k", "left_anti")
            .select(F.lit(relation).alias("relation"), F.col("_k").cast("string").alias("key_value"), "rows"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
