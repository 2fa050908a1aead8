"""Repairs equal the cheapest of all edit scripts, found one turn at a time. All turns are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from shoplake.llm.conversations import cheapest_edits, comes_first, edited, re_pair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, repaired int"


def _plain(symbols: str) -> tuple[int, str]:
    """The cheapest script by trying all edits turn by turn, keeping the best for each order of roles so far."""
    best = {"": (0, "")}

    def spread(known):
        grown = dict(known)
        for _ in range(3):
            for roles, (cost, script) in list(grown.items()):
                for role in "ua":
                    new = roles + role
                    grown[new] = min(grown.get(new, (10**6, "")), (cost + 2, script + "I"))
        return grown

    for symbol in symbols:
        after: dict[str, tuple[int, str]] = {}
        for roles, (cost, script) in spread(best).items():
            options = [(roles, 3, "D")]
            if symbol != "-":
                cut = symbol.isupper()
                options += [(roles + role, 2 + cut, "R") for role in "ua"] + [(roles + symbol.lower(), cut, "K")]
            for new, more, letter in options:
                if re.fullmatch("(s?(ua)*u?)?", new):
                    after[new] = min(after.get(new, (10**6, "")), (cost + more, script + letter))
        best = after
    return min(value for roles, value in spread(best).items() if re.fullmatch("(s?(ua)+)?", roles))


def test_edits_are_the_cheapest_and_first_of_all():
    rng = random.Random(4)
    strings = ["".join(rng.choices("suaxSUAX-", (2, 6, 6, 1, 1, 3, 3, 1, 4), k=rng.randrange(7))) for _ in range(250)]
    found = cheapest_edits(strings)
    for s in strings:
        assert found[s] == _plain(s), s


def test_long_conversations_share_their_stretches():
    one = "suaUA-ua" * 500
    whole = cheapest_edits([one, "ua" * 3000, one + "u"])
    alone = {s: cheapest_edits([s])[s] for s in whole}
    assert whole == alone
    assert whole["ua" * 3000] == (0, "K" * 6000)


def test_pairs_are_replaced_without_loss():
    rng = np.random.default_rng(1)
    strings = [rng.integers(0, 3, n) for n in (0, 1, 50, 400, 7)] + [np.zeros(33, int)]
    short, rules = re_pair(strings, 3)
    assert rules and sum(map(len, short)) < sum(map(len, strings))

    def spelled(symbol):
        return [symbol] if symbol < 3 else [x for part in rules[symbol - 3] for x in spelled(part)]

    assert [[x for s in part.tolist() for x in spelled(s)] for part in short] == [s.tolist() for s in strings]


def test_scripts_compare_like_strings():
    rng = random.Random(9)

    def rope(text):
        if len(text) < 2 or rng.random() < 0.3:
            return text
        cut = rng.randrange(len(text) + 1)
        return rope(text[:cut]), rope(text[cut:])

    for _ in range(2000):
        a, b = ("".join(rng.choices("DK", k=rng.randrange(6))) for _ in range(2))
        assert comes_first(rope(a), rope(b)) == (a < b)


def test_whole_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "assistant", "Cut off"), (2, None, "system", "Be kind. "),
        (3, 5, None, None), (3, 9, "user", ""),
        (4, 1, "assistant", "Yes."), (4, 2, "tool", "42."), (4, 4, "assistant", "x" * 50_000 + "."),
        (None, 1, "user", "Who?"),
    ]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)).collect()}
    assert len(got) == 5

    def brief(i):
        r = got[i]
        return r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [t.role for t in r.repaired]

    assert brief(1) == (0, 0, 0, 0, 0, 0, "KK", ["user", "assistant"])
    assert brief(2) == (2, 0, 1, 1, 1, 4, "KKDK", ["system", "user", "assistant"])
    assert brief(3) == (3, 2, 0, 0, 1, 6, "DD", [])
    assert brief(4)[:5] == (1, 0, 0, 0, 2)
    assert (got[4].cost, got[4].audit) == _plain("axa")
    assert brief(None) == (0, 0, 0, 0, 0, 2, "KI", ["user", "assistant"])
    assert got[None].repaired[1].text == ""
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_edited_turns():
    turns = [("user", "a."), ("user", "b."), ("assistant", "c.")]
    assert edited(turns, "KRIIDI") == [("user", "a."), ("assistant", "b."), ("user", ""), ("assistant", ""), ("user", "")]
