"""Decode hub messages holding one JSON tick each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketdq.functions.columns import ISO_INSTANT_PATTERN, strict_instant

# The tick as sent: event_time is read as text and validated separately.
TICK_JSON_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("corrupt_record", T.StringType()),
])

TICK_COLUMNS = ("symbol", "event_time", "price", "volume", "source_system")

# Kinds of decode failure.
MISSING_BODY = "missing_body"
EMPTY_BODY = "empty_body"
MALFORMED = "malformed"
BAD_FIELD = "bad_field"

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "corrupt_record",
    # Only real JSON numbers are numbers: NaN and Infinity tokens are not.
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


def decode_ticks(messages: DataFrame, body_col: str = "body") -> DataFrame:
    """Add the decoded tick fields, `corrupt_record` and `decode_failure`.

    The body is UTF-8 text. A NULL or empty body gives NULL fields and no
    corrupt record. Text that is not one complete JSON object gives NULL
    fields and keeps the text. Otherwise fields are taken by exact key; a
    price or volume that is not a JSON number, or an event_time that is
    not ISO-8601 text with Z or an offset, becomes NULL and keeps the text,
    while the other fields keep their values.
    """
    text = F.col(body_col).cast("string")
    parsed = F.from_json(text, TICK_JSON_SCHEMA, _JSON_OPTIONS)
    # Filters on decoded fields do not move below a generator. Behind a projection they would, and
    # then the parser would run once for each field they use.
    df = messages.withColumn("_text", text).select("*", F.explode(F.array(parsed)).alias("_d"))
    raw_time = F.col("_d.event_time")
    time_ok = raw_time.isNull() | raw_time.rlike(ISO_INSTANT_PATTERN)
    event_time = F.when(time_ok, strict_instant(raw_time))
    time_bad = raw_time.isNotNull() & event_time.isNull()
    parse_failed = F.col("_d.corrupt_record").isNotNull()
    # The parser stops after the first value, so what follows is checked here. An object whose first
    # closing brace ends the text needs no second look; only others pay for the one that tells a
    # broken document from an object with a badly typed field.
    last = F.length(F.rtrim("_text", F.lit(" \t\r\n")))
    suspect = parse_failed | time_bad | (F.instr("_text", "}") != last)
    not_object = F.when(suspect, ~_is_one_object(F.col("_text")))
    failure = (F.when(F.col(body_col).isNull(), F.lit(MISSING_BODY))
               .when(F.length(F.col(body_col)) == 0, F.lit(EMPTY_BODY))
               .when(not_object, F.lit(MALFORMED))
               .when(parse_failed | time_bad, F.lit(BAD_FIELD)))
    malformed = F.col("decode_failure") == MALFORMED

    def keep(c: Column) -> Column:
        return F.when(~malformed | F.col("decode_failure").isNull(), c)

    return (df.withColumn("decode_failure", failure)
            .withColumns({
                "symbol": keep(F.col("_d.symbol")),
                "event_time": keep(event_time),
                "price": keep(F.col("_d.price")),
                "volume": keep(F.col("_d.volume")),
                "source_system": keep(F.col("_d.source_system")),
                "corrupt_record": F.when(F.col("decode_failure").isin(MALFORMED, BAD_FIELD),
                                         F.col("_text")),
            })
            .drop("_d", "_text"))


def _is_one_object(text: Column) -> Column:
    """The text is a complete JSON object with nothing after it.

    As the first element of an array that ends with a mark, it leaves the mark second only if it is
    exactly one value.
    """
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(',"#end#"]')), "array<string>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    one = (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == "#end#")
    return F.coalesce(one, F.lit(False)) & F.startswith(F.ltrim(text, F.lit(" \t\r\n")), F.lit("{"))
