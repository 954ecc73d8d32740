"""Exact money arithmetic.

Amounts are carried as doubles in the silver tables, but every sum, mean
and tax is computed on decimals and rounded half away from zero only at the
end, so results do not depend on summation order, partitioning or binary
fractions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts of up to 32 digits before the point, exact to six places.
MONEY = "decimal(38,6)"
MICROS = 1_000_000
WHOLE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(amount) -> Column:
    """A double amount as an exact decimal."""
    return _col(amount).cast(MONEY)


def money_sum(amount) -> Column:
    """Aggregate: exact decimal sum of the amounts (NULL when none)."""
    return F.sum(as_money(amount))


def as_micros(amount) -> Column:
    """The amount as a whole number of millionths."""
    return (as_money(amount) * MICROS).cast(WHOLE)


def micros_sum(amount) -> Column:
    """Aggregate: exact sum of the amounts in millionths."""
    return F.sum(as_micros(amount))


def rounded(value, places: int = 2) -> Column:
    """Round half away from zero and return a double."""
    return F.round(_col(value), places).cast("double")


def half_up_ratio(numerator, denominator, places: int = 0) -> Column:
    """numerator / denominator rounded half away from zero to ``places``.

    Both inputs are whole numbers.  The quotient uses exact integer steps
    (no floating point and no intermediate rounding), so the result is right
    however large the group.  NULL when the denominator is 0 or NULL.
    """
    n = _col(numerator).cast(WHOLE) * F.lit(10 ** places).cast(WHOLE)
    d = _col(denominator).cast(WHOLE)
    a = F.abs(n) * 2 + F.abs(d)
    b = F.abs(d) * 2
    q = (a - F.pmod(a, b)) / b
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, (signed / F.lit(10 ** places)).cast("double"))


def mean_of_micros(micros, count, places: int = 2) -> Column:
    """Mean amount of a sum in millionths, rounded half away from zero."""
    return half_up_ratio(micros, _col(count) * MICROS, places)


def money_mean(amount, places: int = 2) -> Column:
    """Aggregate: mean amount rounded half away from zero, exactly."""
    return mean_of_micros(micros_sum(amount), F.count(_col(amount)), places)
