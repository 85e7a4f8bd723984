"""Conform landed bars to the bar schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketdq.functions import finite_or_null, strict_date

PRICE_COLUMNS = ("open_price", "close_price", "high_price", "low_price")

# Column order of an enforced bar with its lineage.
BAR_COLUMNS = (
    "record_id", "ticker", "open_price", "close_price", "high_price", "low_price",
    "volume", "trade_date", "source_system", "ingestion_timestamp", "batch_id",
)


def enforce_bar_schema(df: DataFrame, date_col: str = "trade_date",
                       price_cols: tuple[str, ...] = PRICE_COLUMNS,
                       issues_col: str | None = "enforce_issues") -> DataFrame:
    """Turn non-finite prices and unreadable dates into NULL.

    `date_col` becomes a date only when its text is exactly YYYY-MM-DD naming
    a real day. When `issues_col` is set, it lists, in column order, the
    fields that enforcement changed from a value into NULL.
    """
    fixed = {c: finite_or_null(F.col(c)) for c in price_cols}
    fixed[date_col] = strict_date(F.col(date_col))
    out = df
    if issues_col:
        changed = [
            F.when(F.col(c).isNotNull() & fixed[c].isNull(), F.lit(c))
            for c in (*price_cols, date_col)
        ]
        out = out.withColumn(issues_col, F.array_compact(F.array(*changed)))
    return out.withColumns(fixed)
