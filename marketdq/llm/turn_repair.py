"""Repair of conversations whose turns were lost, emptied, cut off, repeated or given a wrong role.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn.
The cheapest edits that lead there follow from each row's role and fault alone, so conversations are
reduced to short symbol sequences first, and the sequences are solved by a shared grammar.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
BLANKS = " \t\n\x0b\f\r"
# What each edit costs. A turn that stays although it is cut off costs CUT_OFF more.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5

# Where a conversation stands: nothing yet, after the system turn, after a user, after an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# A row's symbol: the role's initial, as a capital if the turn is cut off; x for a turn that has to go.
GONE = "x"
_PRIME = (1 << 127) - 1


class Rope:
    """An immutable string of edits that shares the strings it was joined from."""

    __slots__ = ("size", "code", "text", "parts")

    def __init__(self, text: str | None, parts: tuple[Rope, Rope] | None = None):
        self.text, self.parts = text, parts
        if parts is None:
            self.size, self.code = len(text), reduce(lambda h, c: (h * 257 + ord(c)) % _PRIME, text, 0)
        else:
            a, b = parts
            self.size, self.code = a.size + b.size, (a.code * pow(257, b.size, _PRIME) + b.code) % _PRIME

    def __add__(self, other: Rope) -> Rope:
        if not other.size or not self.size:
            return self if self.size else other
        if self.size + other.size <= 64:
            return Rope(self.text + other.text)
        return Rope(None, (self, other))

    def pieces(self) -> Iterator[str]:
        stack = [self]
        while stack:
            rope = stack.pop()
            if rope.parts:
                stack += rope.parts[::-1]
            else:
                yield rope.text

    def __lt__(self, other: Rope) -> bool:
        """Compare as strings; parts with equal content are skipped whole."""
        left, right = [self], [other]
        while left and right:
            a, b = left.pop(), right.pop()
            if a is b or (a.size, a.code) == (b.size, b.code):
                continue
            if a.parts and (a.size >= b.size or not b.parts):
                left += a.parts[::-1]
                right.append(b)
            elif b.parts:
                right += b.parts[::-1]
                left.append(a)
            else:
                n = min(a.size, b.size)
                if a.text[:n] != b.text[:n]:
                    return a.text < b.text
                left += [Rope(a.text[n:])] if a.size > n else []
                right += [Rope(b.text[n:])] if b.size > n else []
        return bool(right)


# A transfer matrix: for each pair of places, the least cost of the edits that lead from one to the
# other over a run of rows, and the least string of such edits. Missing pairs cannot be reached.
Transfer = dict[tuple[int, int], tuple[int, Rope]]


def better(a: tuple[int, Rope], b: tuple[int, Rope] | None) -> bool:
    return b is None or a[0] < b[0] or a[0] == b[0] and a[1] < b[1]


def after(a: Transfer, b: Transfer) -> Transfer:
    """The transfer over two runs of rows, one after the other.

    Strings of equal cost over the same rows never begin with one another, as each row adds one
    letter and further inserts cost more. So the least of the whole consists of the least parts.
    """
    out: Transfer = {}
    for (start, middle), (cost, edits) in a.items():
        for end in range(4):
            rest = b.get((middle, end))
            if rest is not None:
                known = out.get((start, end))
                if known is None or cost + rest[0] <= known[0]:
                    found = (cost + rest[0], edits + rest[1])
                    if better(found, known):
                        out[start, end] = found
    return out


def row_edits(symbol: str, place: int) -> Iterator[tuple[str, int, int]]:
    """Edit, cost and place afterwards of what can be done with one row."""
    yield "D", DELETE, place
    if symbol == GONE:
        return
    more = CUT_OFF if symbol.isupper() else 0
    into = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(symbol.lower())
    if into == NEXT[place] or (into, place) == (SYSTEM, NOTHING):
        yield "K", KEEP + more, into
    yield "R", REROLE + more, NEXT[place]


def inserts() -> Transfer:
    """Up to two inserted turns lead from any place to any later one."""
    out: Transfer = {(place, place): (0, Rope("")) for place in range(4)}
    for place in range(4):
        at = place
        for n in (1, 2):
            at = NEXT[at]
            out.setdefault((place, at), (n * INSERT, Rope("I" * n)))
    return out


INSERTS = inserts()


def row_transfer(symbol: str) -> Transfer:
    """What one row can lead to, with inserts before it."""
    step: Transfer = {}
    for place in range(4):
        for edit, cost, end in row_edits(symbol, place):
            found = (cost, Rope(edit))
            if better(found, step.get((place, end))):
                step[place, end] = found
    return after(INSERTS, step)


class Grammar:
    """Rules for pairs of symbols, each with its transfer matrix, shared by all sequences seen.

    Symbols and rules are numbered in order of their creation, so each rule's parts come before it and its matrix
    follows from theirs.
    """

    def __init__(self):
        self.numbers: dict[str | tuple[int, int], int] = {}
        self.transfers: list[Transfer] = []

    def number(self, key: str | tuple[int, int]) -> int:
        if key not in self.numbers:
            self.transfers.append(row_transfer(key) if isinstance(key, str) else after(*(self.transfers[k] for k in key)))
            self.numbers[key] = len(self.transfers) - 1
        return self.numbers[key]

    def compress(self, sequences: list[str]) -> list[int | None]:
        """One rule for each sequence; None for an empty one.

        As in Re-Pair, the most frequent pair of neighbours in all sequences becomes a rule and is
        replaced everywhere, again and again. Once no pair is frequent, neighbours are joined two
        by two, so that long sequences need few levels.
        """
        symbols = np.array([self.number(c) for s in sequences for c in s], np.int64)
        owner = np.repeat(np.arange(len(sequences)), [len(s) for s in sequences])
        while len(symbols) > 1:
            inside = owner[1:] == owner[:-1]
            pairs = (symbols[:-1] << 32 | symbols[1:])[inside]
            if not len(pairs):
                break
            kinds, counts = np.unique(pairs, return_counts=True)
            pair = kinds[counts.argmax()]
            if counts.max() < max(3, len(symbols) // 512):
                break
            at = np.flatnonzero(inside & ((symbols[:-1] << 32 | symbols[1:]) == pair))
            symbols, owner = self._replace(symbols, owner, self._apart(at))
        while len(symbols) > len(np.unique(owner)):
            place = np.arange(len(symbols)) - np.searchsorted(owner, owner)
            at = np.flatnonzero((place[:-1] % 2 == 0) & (owner[1:] == owner[:-1]))
            symbols, owner = self._replace(symbols, owner, at)
        found: list[int | None] = [None] * len(sequences)
        for i, symbol in zip(owner.tolist(), symbols.tolist()):
            found[i] = symbol
        return found

    @staticmethod
    def _apart(at: np.ndarray) -> np.ndarray:
        """Every other one of the positions that follow each other directly, as pairs must not overlap."""
        first = np.ones(len(at), bool)
        first[1:] = np.diff(at) > 1
        run = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
        return at[(np.arange(len(at)) - run) % 2 == 0]

    def _replace(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kinds, which = np.unique(symbols[at] << 32 | symbols[at + 1], return_inverse=True)
        rules = np.array([self.number((k >> 32, k & 0xFFFFFFFF)) for k in kinds.tolist()])
        symbols = symbols.copy()
        symbols[at] = rules[which]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        return symbols[keep], owner[keep]

    def solve(self, rule: int | None) -> tuple[int, str]:
        """Least cost and least edits of a sequence, with the inserts that may end it."""
        if rule is None:
            return 0, ""
        whole = after(self.transfers[rule], INSERTS)
        cost, edits = reduce(lambda a, b: b if better(b, a) else a, [whole[NOTHING, end] for end in (NOTHING, ASSISTANT) if (NOTHING, end) in whole])
        return cost, "".join(edits.pieces())


def steps(symbols: str, edits: str) -> list[tuple[int, str | None]]:
    """The repaired turns: the row each comes from, -1 if inserted, and its new role, None if kept."""
    out, row, place = [], 0, NOTHING
    for edit in edits:
        if edit in "RI":
            place = NEXT[place]
            out.append((row if edit == "R" else -1, ROLES[place]))
        elif edit == "K":
            place = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[symbols[row].lower()]
            out.append((row, None))
        row += edit != "I"
    return out


STEP = T.StructType([T.StructField("row", T.IntegerType()), T.StructField("role", T.StringType())])
PLAN = T.StructType([T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()),
                     T.StructField("steps", T.ArrayType(STEP))])


@F.pandas_udf(PLAN)
def cheapest_edits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Cheapest edits of many symbol sequences; each distinct sequence is solved once."""
    grammar = Grammar()
    for batch in batches:
        if len(grammar.transfers) > 200_000:  # bounds the memory of a long task
            grammar = Grammar()
        distinct = list(dict.fromkeys(batch))
        solved = {s: grammar.solve(rule) for s, rule in zip(distinct, grammar.compress(distinct))}
        yield pd.DataFrame({"cost": [solved[s][0] for s in batch], "audit": [solved[s][1] for s in batch],
                            "steps": [[{"row": r, "role": role} for r, role in steps(s, solved[s][1])] for s in batch]})


def turn_faults(turns: DataFrame) -> DataFrame:
    """Add fault to each row: blank, duplicate, truncated or NULL, the first that applies.

    A turn is blank without a visible character, a duplicate if an earlier row of the conversation has the same role
    and text, and truncated if its last visible character is none of `.!?`.
    """
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    text = F.rtrim("text", F.lit(BLANKS))
    return turns.withColumn("fault", F.when(text == "", F.lit("blank"))
                            .when(F.row_number().over(earlier) > 1, F.lit("duplicate"))
                            .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), F.lit("truncated")))


def repair_turns(turns: DataFrame) -> DataFrame:
    """Find what is wrong with each conversation and repair it at least cost.

    `turns` has conv_id, turn, role and text; other columns are ignored. NULL roles and texts count
    as one space. Rows are taken in order of turn, NULL first, then role and text. Allowed edits: Keep a turn, Rerole it to user or assistant,
    Delete it, which blank and duplicate turns require, and Insert an empty user or assistant turn.
    Among the cheapest repairs the one whose edits' initials sort first is taken.

    Returns one row per conversation: conv_id; gaps, the missing turn numbers; blank, duplicate and truncated, the rows whose
    first fault that is; illegal, the neighbours whose roles do not follow each other; cost; audit, the edits' initials; and repaired,
    the turns left as an array of role and text. A conversation becomes one row, so its texts have to fit one.
    """
    blank_if_null = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = turn_faults(turns.select("conv_id", "turn", blank_if_null("role"), blank_if_null("text")))
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise(F.lit("o"))
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), F.lit(GONE))
              .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    # Among equal rows of one turn, the one that is no duplicate comes first.
    again = F.col("fault").eqNullSafe("duplicate").alias("again")
    whole = rows.groupBy("conv_id").agg(
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", again, symbol.alias("symbol")))).alias("rows"))
    numbers = F.array_distinct(F.filter(F.transform("rows", lambda r: r["turn"]), lambda t: t.isNotNull()))
    first = lambda i: F.left(F.get("rows", i)["role"], F.lit(1))
    follows = lambda i: F.concat(first(i - 1), first(i)).isin("su", "ua", "au")
    wrong = F.when(F.size("rows") > 1, F.size(F.filter(F.sequence(F.lit(1), F.size("rows") - 1), lambda i: ~follows(i)))).otherwise(0)
    planned = (whole.withColumns({"numbers": numbers, "illegal": wrong.cast("long"),
                                  "symbols": F.array_join(F.transform("rows", lambda r: r["symbol"]), "")})
               .withColumn("plan", cheapest_edits("symbols")))
    gaps = F.coalesce(F.array_max("numbers") - F.array_min("numbers") + 1 - F.size("numbers"), F.lit(0)).cast("long")
    turn = lambda s: F.struct(F.coalesce(s["role"], F.get("rows", s["row"])["role"]).alias("role"),
                              F.when(s["row"] < 0, F.lit("")).otherwise(F.get("rows", s["row"])["text"]).alias("text"))
    return planned.select("conv_id", gaps.alias("gaps"), "blank", "duplicate", "truncated", "illegal", "plan.cost",
                          "plan.audit", F.transform("plan.steps", turn).alias("repaired"))


def repair_digests(repaired: DataFrame) -> DataFrame:
    """The result of `repair_turns` with repaired_sha256, over `role:text` lines, in place of the turns."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repaired.select("conv_id", *COUNTS, "audit", F.sha2(lines.cast("binary"), 256).alias("repaired_sha256"))
