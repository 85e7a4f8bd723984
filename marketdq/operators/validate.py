"""Rule columns, the record verdict and the valid / quarantine split."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketdq.functions.rules import KNOWN_TICKER_RULE, bar_rules
from marketdq.operators.enforce import BAR_COLUMNS, enforce_bar_schema
from marketdq.operators.lookup import flag_known

VERDICT = "is_valid_record"
QUARANTINE_REASON = "Business rule violation"


def apply_rules(df: DataFrame, rules: dict[str, Column] | None = None,
                verdict_col: str = VERDICT) -> DataFrame:
    """Add one boolean column per rule and their three-valued AND.

    The verdict is FALSE when any rule is FALSE, else NULL when any is NULL,
    else TRUE. `rules` defaults to the bar rules plus the known-ticker flag
    when the frame already carries it.
    """
    if rules is None:
        rules = dict(bar_rules())
    names = list(rules)
    out = df.withColumns(rules)
    if KNOWN_TICKER_RULE in df.columns and KNOWN_TICKER_RULE not in names:
        names.insert(0, KNOWN_TICKER_RULE)
    verdict = reduce(lambda a, b: a & b, [F.col(n) for n in names])
    return out.withColumn(verdict_col, verdict)


def validate_bars(bars: DataFrame, reference: DataFrame, key: str = "ticker") -> DataFrame:
    """Enforce the bar schema, flag known tickers and add the rules and verdict.

    One row per input row; nothing is dropped. This is the validated layer
    the quality reports read.
    """
    enforced = enforce_bar_schema(bars, issues_col=None)
    flagged = flag_known(enforced, reference, key=key, out_col=KNOWN_TICKER_RULE)
    ordered = flagged.select(*BAR_COLUMNS, KNOWN_TICKER_RULE)
    return apply_rules(ordered)


def failed_rules(rule_names: tuple[str, ...] | list[str]) -> Column:
    """The names of the rules that are FALSE, in the given order."""
    return F.array_compact(F.array(*[
        F.when(~F.col(n), F.lit(n)) for n in rule_names
    ]))


def valid_records(validated: DataFrame, verdict_col: str = VERDICT) -> DataFrame:
    """Rows whose verdict is TRUE."""
    return validated.where(F.col(verdict_col).eqNullSafe(True))


def quarantine_records(validated: DataFrame, rule_names: tuple[str, ...] | list[str],
                       quarantined_at: Column | None = None,
                       include_unknown: bool = True,
                       verdict_col: str = VERDICT) -> DataFrame:
    """Rows whose verdict is not TRUE, with failed rules, reason and time.

    With `include_unknown`, a NULL verdict is quarantined too, so valid and
    quarantined rows always add up to the input.
    """
    verdict = F.col(verdict_col)
    cond = ~verdict.eqNullSafe(True) if include_unknown else verdict.eqNullSafe(False)
    return (validated.where(cond)
            .withColumns({
                "failed_rules": failed_rules(rule_names),
                "quarantine_reason": F.lit(QUARANTINE_REASON),
                "quarantine_timestamp": quarantined_at if quarantined_at is not None
                else F.current_timestamp(),
            }))
