"""Joins against key sets whose size is only known at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.session import materialize


def orphan_keys(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-null ``child.key`` values with no ``parent.parent_key``.

    Only distinct keys are shuffled: the child is reduced to its key set by
    a map-side combined aggregate before meeting the parent keys.
    """
    child_keys = child.where(F.col(key).isNotNull()).select(key).distinct()
    parents = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return child_keys.join(parents, key, "left_anti")


def flag_orphans(df: DataFrame, key: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """``df`` plus a boolean ``flag``: true where the non-null key has no parent.

    The orphan key set is computed once and written to the shared folder, so
    Spark knows its size: a small one is broadcast and moves no wide rows.
    """
    orphans = materialize(orphan_keys(df, key, parent, parent_key).withColumn(flag, F.lit(True)), "orphan_keys")
    joined = df.join(orphans, key, "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
