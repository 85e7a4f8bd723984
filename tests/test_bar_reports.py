"""Bar reports against DuckDB statements that state what they return."""

import pytest

from helpers import  root
from marketdq.plans import bars


def test_completeness_equals_a_count_of_rows(spark):
    rows = bars.validated(spark, root("sf0.001")).collect()
    report = bars.completeness_report(spark, root("sf0.001")).first().asDict()
    for name in ("ticker", "close_price", "open_price", "volume", "trade_date"):
        assert report[f"null_{name}"] == sum(r[name] is None for r in rows), name
    assert report["total_records"] == len(rows)
