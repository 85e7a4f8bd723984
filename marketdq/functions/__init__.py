"""Column expressions shared by the operators: rounding, strict parsing, NaN handling."""

from marketdq.functions.columns import (
    finite_or_null,
    is_nan_or_null,
    pct,
    present,
    strict_date,
    strict_instant,
    usable_number,
)

__all__ = [
    "finite_or_null",
    "is_nan_or_null",
    "pct",
    "present",
    "strict_date",
    "strict_instant",
    "usable_number",
]
