"""Column types inferred from text, and what reading codes as numbers would lose.

Types form an order in which each holds all values of the ones before it, from whole
numbers to text.  A column gets the first type that fits all of its values, so one
aggregate over the table decides for all columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.parse import EVENT_TIME

_WHOLE = r"^-?[0-9]+\z"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_LEADING_ZERO = r"^-?0[0-9]"


def _fits(text: Column) -> dict[str, Column]:
    """Whether a value can be read as each type but text."""
    return {"bigint": text.rlike(_WHOLE) & text.try_cast("bigint").isNotNull(), "double": text.rlike(_DECIMAL),
            "timestamp": text.rlike(EVENT_TIME) & text.try_cast("timestamp_ntz").isNotNull()}


def inferred_types(table: DataFrame, name: str) -> DataFrame:
    """(table_name, column_name, position, inferred_type, filled, zeros_lost) for each column of a table of text.

    NULL and empty text are no values; spaces count.  A column without values is
    text.  ``zeros_lost`` counts the values of number columns whose leading zeros a
    number wouldn't keep.
    """
    results = []
    for position, column in enumerate(table.columns, 1):
        text = F.when(F.col(f"`{column}`") != "", F.col(f"`{column}`"))
        kind = F.lit("string")
        for type_name, fits in reversed(_fits(text).items()):
            kind = F.when(F.min(F.when(text.isNotNull(), fits)), type_name).otherwise(kind)
        zeros = F.when(kind.isin("bigint", "double"), F.count_if(text.rlike(_LEADING_ZERO))).otherwise(0)
        results.append(F.struct(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(position).alias("position"),
                                kind.alias("inferred_type"), F.count(text).alias("filled"), zeros.cast("bigint").alias("zeros_lost")))
    return table.agg(F.array(*results).alias("columns")).select(F.inline("columns"))
