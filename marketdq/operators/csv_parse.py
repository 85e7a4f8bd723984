"""Parse vendor CSV lines into bars under the fixed bar schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketdq.functions import strict_date

BAR_CSV_FIELDS = ("ticker", "open_price", "close_price", "high_price", "low_price",
                  "volume", "trade_date", "source_system")
# Stands for a comma between fields while a line is split. No line holds a line break.
_MARK = "\n"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER = r"^[+-]?[0-9]+$"


def split_fields(line: Column | str) -> Column:
    """Fields between commas outside double quotes: those in every second piece between quotes."""
    pieces = F.transform(F.split(line, '"'), lambda piece, i: F.when(i % 2 == 0, F.translate(piece, ",", _MARK)).otherwise(piece))
    return F.split(F.array_join(pieces, '"'), _MARK)


def parse_bar_csv_lines(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no",
                        line_col: str = "line") -> DataFrame:
    """One bar per data line of each CSV file, with the malformed text kept.

    Line 1 is the header and lines empty after dropping a trailing carriage
    return yield nothing. Fields split at commas outside double quotes and
    lose enclosing quotes; nothing is trimmed. Missing or empty fields are
    NULL, and so is a non-empty field that is not of its column's form
    (decimal prices, an integer volume, a YYYY-MM-DD day). `corrupt_record`
    holds the line when it has other than eight fields or a field failed.
    """
    text = F.regexp_replace(F.col(line_col), "\r$", "")
    df = (lines.withColumn("_line", text)
          .where((F.col(line_no_col) != 1) & (F.col("_line") != ""))
          .withColumn("_parts", split_fields(F.col("_line"))))
    raw = {}
    for i, name in enumerate(BAR_CSV_FIELDS):
        f = F.get(F.col("_parts"), i)
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        unq = F.when(quoted, F.substring(f, F.lit(2), F.length(f) - 2)).otherwise(f)
        raw[name] = F.when(unq != "", unq)
    df = df.withColumns({f"_r_{k}": v for k, v in raw.items()})

    def r(name: str) -> Column:
        return F.col(f"_r_{name}")

    typed = {"ticker": r("ticker"), "source_system": r("source_system")}
    for p in ("open_price", "close_price", "high_price", "low_price"):
        typed[p] = F.when(r(p).rlike(_DECIMAL), r(p).try_cast("double"))
    typed["volume"] = F.when(r("volume").rlike(_INTEGER), r("volume").try_cast("bigint"))
    typed["trade_date"] = strict_date(r("trade_date"))
    failed = reduce(lambda a, b: a | b, [
        r(c).isNotNull() & typed[c].isNull()
        for c in ("open_price", "close_price", "high_price", "low_price", "volume", "trade_date")])
    bad = (F.size("_parts") != len(BAR_CSV_FIELDS)) | failed
    return (df.withColumns(typed)
            .withColumn("corrupt_record", F.when(bad, F.col("_line")))
            .select(F.col(file_col).alias("file_name"), F.col(line_no_col).alias("line_no"),
                    *BAR_CSV_FIELDS, "corrupt_record"))
