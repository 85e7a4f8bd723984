"""Repairs against all possible edits of short conversations, a plain search on long ones, and worked examples."""

import hashlib
import itertools
import random
import re

from marketdq.llm import turn_repair

SYMBOLS = "suaoSUAOx"


def all_edits(n, most_inserts=2):
    """Every way to edit n rows: letters, and the role each edit gives."""
    for inserts in range(most_inserts + 1):
        for gaps in itertools.combinations_with_replacement(range(n + 1), inserts):
            for roles in itertools.product("ua", repeat=inserts):
                for rows in itertools.product(("K", "Ru", "Ra", "D"), repeat=n):
                    out = []
                    for i in range(n + 1):
                        out += ["I" + r for g, r in zip(gaps, roles) if g == i]
                        out += rows[i:i + 1]
                    yield out


def judged(symbols, edits):
    """Cost and roles of the edits, None if one is not allowed."""
    cost, roles, row = 0, "", 0
    for e in edits:
        if e[0] == "I":
            cost, roles = cost + 5, roles + e[1]
            continue
        s, row = symbols[row], row + 1
        if e == "D":
            cost += 2
            continue
        if s == "x":
            return None
        cost += (e[0] == "R") + 5 * s.isupper()
        roles += e[1] if e[0] == "R" else s.lower()
    return cost, roles


def test_short_sequences_against_all_edits():
    sound = re.compile("(s?(ua)+)?")
    options = {n: list(all_edits(n)) for n in range(4)}
    sequences = ["".join(s) for n in range(3) for s in itertools.product(SYMBOLS, repeat=n)]
    sequences += ["".join(random.Random(1).choices(SYMBOLS, k=3)) for _ in range(150)]
    grammar = turn_repair.Grammar()
    for s, rule in zip(sequences, grammar.compress(sequences)):
        results = ((judged(s, e), "".join(x[0] for x in e)) for e in options[len(s)])
        want = min((r[0], audit) for r, audit in results if r and sound.fullmatch(r[1]))
        assert grammar.solve(rule) == want, s


def plain_search(symbols):
    """Row by row with whole strings."""
    state = {0: (0, "")}
    grown = lambda state: {e: min((c + d[0], a + "".join(d[1].pieces())) for s, (c, a) in state.items()
                                  if (d := turn_repair.INSERTS.get((s, e)))) for e in range(4)
                           if any((s, e) in turn_repair.INSERTS for s in state)}
    for symbol in symbols:
        new = {}
        for place, (cost, audit) in grown(state).items():
            for edit, more, end in turn_repair.row_edits(symbol, place):
                new[end] = min(new.get(end, (1e9, "")), (cost + more, audit + edit))
        state = new
    return min(v for k, v in grown(state).items() if k in (0, 3))


def test_long_sequences_share_rules():
    rng = random.Random(2)
    sequences = ["".join(rng.choices(SYMBOLS, k=rng.randint(1, 400))) for _ in range(40)] + ["ua" * 20_000, "aaaU" * 700, "x" * 3000, ""]
    grammar = turn_repair.Grammar()
    rules = grammar.compress(sequences)
    for s, rule in zip(sequences, rules):
        if len(s) < 5000:
            assert grammar.solve(rule) == plain_search(s)
    assert grammar.solve(rules[40]) == (0, "K" * 40_000)
    before = len(grammar.transfers)
    assert grammar.compress(sequences) == rules and len(grammar.transfers) == before


# Made-up turns with deliberate faults for the test.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "user", "Two!\n "), (2, 4, "assistant", "Three"), (2, 5, "assistant", "Four."),
    (3, None, None, None), (3, None, "tool", "Done."), (4, 0, "assistant", "  \n"), (5, 7, "user", "Hi."), (5, 7, "assistant", "Ho."),
]


def test_worked_examples(spark):
    table = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, cost string")
    found = {r.conv_id: r for r in turn_repair.repair_turns(table).collect()}
    plain = {c: (*(r[k] for k in turn_repair.COUNTS), r.audit, [tuple(t) for t in r.repaired]) for c, r in found.items()}
    assert plain[1] == (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be kind."), ("user", "Why?"), ("assistant", "Because.")])
    # The copy and the cut-off turn go, and one of two user turns: the first, as D sorts before K.
    assert plain[2] == (2, 0, 1, 1, 3, 6, "DDKDK", [("user", "Two!\n "), ("assistant", "Four.")])
    assert plain[3] == (0, 1, 0, 0, 1, 4, "DD", [])
    assert plain[4] == (0, 1, 0, 0, 0, 2, "D", [])
    # At the same turn, rows stand in order of role.
    assert plain[5] == (0, 0, 0, 0, 0, 2, "RR", [("user", "Ho."), ("assistant", "Hi.")])
    digests = {r.conv_id: r for r in turn_repair.repair_digests(turn_repair.repair_turns(table)).collect()}
    text = "system:Be kind.\nuser:Why?\nassistant:Because."
    assert digests[1].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert digests[4].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert turn_repair.repair_turns(table.where("false")).count() == 0
