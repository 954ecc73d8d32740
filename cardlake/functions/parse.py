"""Parsing raw text into typed values, as column expressions.

Every parser returns NULL instead of failing, so one bad value never stops
a job and the caller decides what a NULL means (0, rejection, quarantine).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Event time text: date, a space or 'T', time of day to the second.
EVENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Whole number token, as found in product id lists.
INTEGER_TOKEN = r"^[+-]?[0-9]+\z"
# Card expiry: month/day/two-digit year, each field one or two digits.
EXPIRY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"
# Birth date: English three-letter month, day, comma, space, four-digit year.
MONTH_NAME_DATE = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{1,2}), ([0-9]{4})\z"
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(text, type_: str = "double") -> Column:
    """Trimmed text read as a plain decimal number, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(type_))


def event_time(text) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (space or 'T') as timestamp_ntz, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(EVENT_TIME), t.try_cast("timestamp_ntz"))


def integer_token(text) -> Column:
    """Trimmed token read as a whole number, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_TOKEN), t.try_cast("bigint"))


def digits_only(text) -> Column:
    """All non-digit characters removed, read as an integer; NULL without digits."""
    d = F.regexp_replace(_col(text), "[^0-9]", "")
    return F.when(F.length(d) > 0, d.try_cast("bigint"))


def _checked_date(year: Column, month: Column, day: Column) -> Column:
    """make_date that yields NULL for impossible dates."""
    return F.try_to_date(
        F.format_string("%04d-%02d-%02d", year.cast("int"), month.cast("int"), day.cast("int")),
        "yyyy-MM-dd",
    )


def expiry_date(text, pivot: int = 70) -> Column:
    """``M/d/yy`` with two-digit years below ``pivot`` in 20xx and the rest in 19xx."""
    t = _col(text)
    m = F.regexp_extract(t, EXPIRY, 1)
    d = F.regexp_extract(t, EXPIRY, 2)
    yy = F.regexp_extract(t, EXPIRY, 3).cast("int")
    year = F.when(yy < pivot, yy + 2000).otherwise(yy + 1900)
    return F.when(t.rlike(EXPIRY), _checked_date(year, m, d))


def month_name_date(text) -> Column:
    """``Mon d, yyyy`` (English abbreviation) as a date, else NULL."""
    t = _col(text)
    mon = F.regexp_extract(t, MONTH_NAME_DATE, 1)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), mon)
    day = F.regexp_extract(t, MONTH_NAME_DATE, 2)
    year = F.regexp_extract(t, MONTH_NAME_DATE, 3)
    return F.when(t.rlike(MONTH_NAME_DATE), _checked_date(year, month, day))
