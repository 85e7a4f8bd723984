"""The business rules of a daily bar, as named three-valued boolean columns.

A rule set is an ordered mapping from rule name to a boolean Column. A
comparison with NULL gives NULL, so a rule can pass, fail or be unknown.
Users extend the set with their own columns; Catalyst optimizes them all
together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KNOWN_TICKER_RULE = "is_valid_ticker"


def bar_rules() -> dict[str, Column]:
    """The five row rules of a daily bar, in report order."""
    return {
        "rule_price_positive": (F.col("close_price") > 0) & (F.col("open_price") > 0),
        "rule_volume_positive": F.col("volume") > 0,
        "rule_high_gte_low": F.col("high_price") >= F.col("low_price"),
        "rule_no_null_ticker": F.col("ticker").isNotNull(),
        "rule_no_null_date": F.col("trade_date").isNotNull(),
    }


# Report labels of the five row rules.
RULE_LABELS = {
    "rule_price_positive": "Price Not Positive",
    "rule_volume_positive": "Volume Not Positive",
    "rule_high_gte_low": "High < Low Price",
    "rule_no_null_ticker": "Null Ticker",
    "rule_no_null_date": "Null Trade Date",
}

# Names of all six rules behind the record verdict, in verdict order.
ALL_RULES = (KNOWN_TICKER_RULE, *RULE_LABELS)
