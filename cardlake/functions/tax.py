"""The gross-price (tax-inclusive) rule.

The rule is kept in one place: a Column helper for DataFrame code and a
session SQL function ``calculate_tax`` for SQL users and dashboards.  Both
multiply on decimals, so a price like 12.30 gives exactly 14.883 before
rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Spanish general VAT rate used for the gross price.
VAT_RATE = "0.21"
PRICE = "decimal(20,4)"


def gross_price(price, rate: str = VAT_RATE) -> Column:
    """price * (1 + rate) on decimals, unrounded."""
    p = F.col(price) if isinstance(price, str) else price
    return p.cast(PRICE) * F.lit(1 + float(rate)).cast("decimal(6,4)")


def register_calculate_tax(spark: SparkSession, rate: str = VAT_RATE) -> str:
    """Define the SQL function ``calculate_tax(amount)`` for this session."""
    factor = f"{1 + float(rate):.4f}"
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION calculate_tax(amount DECIMAL(20,4)) "
        f"RETURNS DECIMAL(27,8) RETURN amount * CAST({factor} AS DECIMAL(6,4))"
    )
    return "calculate_tax"


def tax_inclusive(price, spark: SparkSession | None = None, places: int = 2) -> Column:
    """Gross price rounded half away from zero; uses the SQL function when registered."""
    p = F.col(price) if isinstance(price, str) else price
    if spark is not None:
        register_calculate_tax(spark)
        gross = F.call_function("calculate_tax", p.cast(PRICE))
    else:
        gross = gross_price(p)
    return F.round(gross, places).cast("double")
