"""Product id lists: one comma-separated text field per transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.parse import integer_token


def product_tokens(df: DataFrame, column: str = "product_ids", max_items: int | None = None,
                   out: str = "product_id") -> DataFrame:
    """One row per product id token, repeats kept; junk tokens dropped.

    ``max_items`` reads only the first n tokens of each list.  NULL or empty
    lists give no row.  The explode is a narrow operation: no shuffle.
    """
    parts = F.split(F.col(column), ",")
    if max_items is not None:
        parts = F.slice(parts, 1, max_items)
    exploded = df.withColumn("_token", F.explode(parts))
    return exploded.withColumn(out, integer_token("_token")).where(F.col(out).isNotNull()).drop("_token")
