"""Column expressions that turn loosely written text into numbers and times.

Everything here is a plain ``pyspark.sql.functions`` expression, so it runs
inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent. Spark's own cast
# is more lenient (it takes "1.5d", "0x1p3" and "Infinity"), so text is checked
# against this pattern before it is cast.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(text: Column | str) -> Column:
    """Trimmed text read as a double, or null when it is not a decimal number.

    Overflowing exponents read as infinity; use :func:`parse_finite` to
    reject them.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_finite(x: Column | str) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    x = _col(x)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def parse_finite(text: Column | str) -> Column:
    """Trimmed text read as a finite double, else null."""
    x = parse_number(text)
    return F.when(is_finite(x), x)


def parse_epoch(text: Column | str) -> Column:
    """Epoch seconds from text: the number truncated toward zero, as a long.

    Null when the text is not a number or the value does not fit a long.
    """
    x = parse_number(text)
    return F.when(is_finite(x), x.try_cast("long"))


def utc_hour(epoch: Column | str) -> Column:
    """UTC hour of day (0 to 23) of epoch seconds, whatever the session time zone."""
    return (F.pmod(_col(epoch), F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("int")


def utc_day_number(epoch: Column | str) -> Column:
    """Whole days since 1970-01-01 UTC, rounded toward minus infinity."""
    e = _col(epoch)
    return ((e - F.pmod(e, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("int")


def utc_date(epoch: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(utc_day_number(epoch))


def iso_weekday(epoch: Column | str) -> Column:
    """ISO day of week of the UTC date, 1 = Monday to 7 = Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(utc_day_number(epoch) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def record_order(rec_id: Column | str) -> Column:
    """A history record id read as a 64-bit integer, for ordering records."""
    return F.trim(_col(rec_id)).try_cast("long")


def to_float32(x: Column | str) -> Column:
    """Round a double to the nearest 32-bit float and widen it back exactly."""
    return _col(x).cast("float").cast("double")


def double_text(x: Column | str) -> Column:
    """Shortest decimal text that reads back as exactly the same double."""
    return _col(x).cast("string")
