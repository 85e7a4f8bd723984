"""Scalar column helpers, all Spark built-ins so they stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written exactly as YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# An ISO-8601 date-time with seconds, an optional fraction and a zone that is
# either Z or a +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(numerator: str | Column, denominator: str | Column, digits: int = 2) -> Column:
    """100 * numerator / denominator rounded half up; NULL when the denominator is 0.

    The product 100 * n is exact for counts, so the division is the only
    rounding step and Spark's decimal-based `round` resolves ties upward.
    """
    return F.round(F.try_divide(F.lit(100.0) * _col(numerator), _col(denominator)), digits)


def finite_or_null(c: str | Column) -> Column:
    """The value, or NULL when it is NaN or +/- infinity."""
    c = _col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def usable_number(c: str | Column) -> Column:
    """The value, or NULL when it is NaN: aggregates then skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_nan_or_null(c: str | Column) -> Column:
    c = _col(c)
    return c.isNull() | F.isnan(c)


def strict_date(c: str | Column) -> Column:
    """A date when the text is exactly YYYY-MM-DD naming a real day, else NULL.

    Nothing is trimmed; empty and other formats give NULL, and so does
    year 0000, which names no day of the common era.
    """
    c = _col(c)
    readable = c.rlike(ISO_DATE_PATTERN) & ~c.startswith("0000")
    return F.when(readable, F.try_to_date(c, "yyyy-MM-dd"))


def strict_instant(c: str | Column) -> Column:
    """A UTC instant from ISO-8601 text with Z or an offset, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(c))


def present(c: str | Column) -> Column:
    """1 when the value is present, else 0."""
    return _col(c).isNotNull().cast("int")
