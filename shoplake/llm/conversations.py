"""Cheapest repair of conversations whose turns are missing, repeated, cut off or out of turn.

What matters of a turn is its role and its fault, so a conversation is a short string
of symbols, and most strings are made of the same few stretches. Re-Pair finds these:
the most frequent pair of neighbours becomes a new symbol, again and again. Each symbol
has one matrix with the cheapest edits between any two states of the wanted order of
roles; a new symbol's matrix is the min-plus product of those of its two parts. So a
stretch is worked out once, however many conversations hold it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An edit script as a string or as a pair of scripts, so that longer ones share their parts.
Rope = str | tuple
#: Cost and script of the cheapest edits from one state to another; None where there are none.
Matrix = list[list[tuple[int, Rope] | None]]

SPACES = " \t\n\v\f\r"
#: States: nothing yet, after the system, after the user, after the assistant.
MOVES = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: Turns to insert between two states; a finished conversation is in state 0 or 3.
INSERTS = {(0, 0): 0, (1, 1): 0, (2, 2): 0, (3, 3): 0, (0, 2): 1, (1, 2): 1, (3, 2): 1, (2, 3): 1, (0, 3): 2, (1, 3): 2}
FINISHED = (0, 3)
INSERT, DELETE, REROLE, TRUNCATED = 2, 3, 2, 1
LEGAL = {"su", "ua", "au"}
#: Symbols of a turn: its role's initial, or another one, in upper case if the turn is cut off; or a turn that has to go.
SYMBOLS = "suaxSUAX-"


def comes_first(a: Rope, b: Rope) -> bool:
    """Whether script ``a`` is before ``b`` by its letters. Parts that both share aren't read."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, tuple) or isinstance(y, tuple):
            left += reversed(x) if isinstance(x, tuple) else [x]
            right += reversed(y) if isinstance(y, tuple) else [y]
            continue
        n = min(len(x), len(y))
        if x[:n] != y[:n]:
            return x < y
        left += [x[n:]] if len(x) > n else []
        right += [y[n:]] if len(y) > n else []
    return any(part for rest in right for part in letters(rest))


def cheaper(a: tuple[int, Rope] | None, b: tuple[int, Rope] | None) -> tuple[int, Rope] | None:
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return a if a[0] < b[0] else b
    return b if comes_first(b[1], a[1]) else a


def turn_matrix(symbol: str) -> Matrix:
    """The cheapest ways to insert turns before one turn and then to keep, rerole or delete it.

    As every script ends with the edit of the turn itself, none begins with another one,
    and the first of two scripts stays first whatever follows.
    """
    out: Matrix = [[None] * 4 for _ in range(4)]
    cut = TRUNCATED * symbol.isupper()
    for (start, at), inserts in INSERTS.items():
        edits = [(at, DELETE, "D")]
        if symbol != "-":
            edits += [(MOVES[role][at], REROLE + cut, "R") for role in "ua" if at in MOVES[role]]
            if at in MOVES.get(symbol.lower(), {}):
                edits.append((MOVES[symbol.lower()][at], cut, "K"))
        for end, cost, letter in edits:
            out[start][end] = cheaper(out[start][end], (INSERT * inserts + cost, "I" * inserts + letter))
    return out


def then(first: list[tuple[int, Rope] | None], second: Matrix) -> list[tuple[int, Rope] | None]:
    """The cheapest scripts to each state, given those to the states in between."""
    out: list[tuple[int, Rope] | None] = [None] * 4
    for known, row in zip(first, second, strict=True):
        if known:
            for end, step in enumerate(row):
                if step:
                    out[end] = cheaper(out[end], (known[0] + step[0], (known[1], step[1]) if known[1] else step[1]))
    return out


def re_pair(strings: Iterable[np.ndarray], symbols: int, least: int = 4) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """The strings with frequent pairs of neighbours replaced by new symbols, and the pair behind each new one.

    Pairs are replaced, the most frequent first, until none occurs ``least`` times.
    """
    strings = list(strings)
    flat = np.concatenate([np.append(s, -1) for s in strings]) if strings else np.zeros(0, int)
    rules: list[tuple[int, int]] = []
    while len(flat) > 1:
        size = symbols + len(rules)
        pairs = np.where((flat[:-1] >= 0) & (flat[1:] >= 0), flat[:-1] * size + flat[1:], -1)
        found = np.bincount(pairs[pairs >= 0], minlength=1)
        best = int(found.argmax())
        if found[best] < least:
            break
        at = np.flatnonzero(pairs == best)
        # Of overlapping places, as in a run of one symbol, every other one is replaced.
        begins = np.concatenate(([True], np.diff(at) > 1))
        place = np.arange(len(at))
        at = at[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
        rules.append(divmod(best, size))
        flat[at] = size
        flat = np.delete(flat, at + 1)
    ends = np.flatnonzero(flat < 0)
    return [part[:-1] for part in np.split(flat, ends + 1)[:-1]], rules


def cheapest_edits(strings: list[str]) -> dict[str, tuple[int, str]]:
    """For each string of turn symbols, the cost and letters of its cheapest repair, the first by letters among equals."""
    different = sorted(set(strings))
    codes = [np.array([SYMBOLS.index(c) for c in s], int) for s in different]
    compressed, rules = re_pair(codes, len(SYMBOLS))
    matrices = [turn_matrix(c) for c in SYMBOLS]
    for first, second in rules:
        matrices.append([then(row, matrices[second]) for row in matrices[first]])
    found = {}
    for string, symbols in zip(different, compressed, strict=True):
        states: list[tuple[int, Rope] | None] = [(0, ""), None, None, None]
        for symbol in symbols.tolist():
            states = then(states, matrices[symbol])
        best = None
        for state, known in enumerate(states):
            for end in FINISHED:
                if known and (state, end) in INSERTS:
                    inserts = INSERTS[state, end]
                    best = cheaper(best, (known[0] + INSERT * inserts, (known[1], "I" * inserts)))
        found[string] = (best[0], "".join(letters(best[1])))
    return found


def letters(rope: Rope) -> Iterator[str]:
    """The strings that make up a script, in order."""
    stack = [rope]
    while stack:
        part = stack.pop()
        if isinstance(part, tuple):
            stack += reversed(part)
        else:
            yield part


def faults_of(turns: list[tuple[str, str]]) -> str:
    """A letter for the first fault of each turn: blank, duplicate, truncated; or a space."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(SPACES)
        found.append("b" if not text else "d" if turn in seen else " " if text[-1] in ".!?" else "t")
        seen.add(turn)
    return "".join(found)


def symbols_of(turns: list[tuple[str, str]], faults: str) -> str:
    initials = (role[:1] if role[:1] in MOVES else "x" for role, _ in turns)
    return "".join("-" if f in "bd" else i.upper() if f == "t" else i for i, f in zip(initials, faults, strict=True))


def edited(turns: list[tuple[str, str]], script: str) -> list[tuple[str, str]]:
    """The turns that an edit script leaves."""
    out, rest, state = [], iter(turns), 0
    for edit in script:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if state == 2 else "user"
        state = MOVES[role[0]][state]
        out.append((role, text))
    return out


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation with its faults, the cheapest edits that mend it, and what they leave.

    A turn's first fault counts: blank, duplicate (role and text came before) or truncated
    (it doesn't end in ``.``, ``!`` or ``?``). Blank and duplicate turns have to be deleted.
    Afterwards an optional system turn is followed by pairs of user and assistant turns,
    or nothing is left. Deleting costs 3, a new role or an inserted empty turn 2, and each
    truncated turn that stays 1. Of equally cheap repairs, the first by letters is taken.

    Takes ``conv_id``, ``turn`` (whole numbers), ``role`` and ``text``; further columns are left
    out. Returns one row for each ``conv_id``, null included: ``gaps`` (missing turn
    numbers), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles may not
    follow each other), ``cost``, ``audit`` (K, R, D or I for each edit) and ``repaired``
    (role and text of each turn left). A null role or text counts as one space. Turns go by
    number, nulls first, then by role and text. A conversation is repaired in one task.
    """
    said = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(F.col("turn").cast("long").alias("turn"), *said))).alias("turns"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired array<struct<role: string, text: string>>"

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("turns")
            flat = lists.flatten()
            numbers, roles, texts = (flat.field(name).to_pylist() for name in ("turn", "role", "text"))
            ends = np.cumsum([0, *lists.value_lengths().to_pylist()]).tolist()
            spans = list(zip(ends, ends[1:], strict=False))
            said = [list(zip(roles[a:b], texts[a:b], strict=True)) for a, b in spans]
            faults = [faults_of(t) for t in said]
            symbols = [symbols_of(t, f) for t, f in zip(said, faults, strict=True)]
            edits = cheapest_edits(symbols)
            rows = []
            for (a, b), t, f, s in zip(spans, said, faults, symbols, strict=True):
                known = {n for n in numbers[a:b] if n is not None}
                initials = [role[:1] for role, _ in t]
                cost, audit = edits[s]
                rows.append(
                    (
                        max(known) - min(known) + 1 - len(known) if known else 0,
                        *(f.count(fault) for fault in "bdt"),
                        sum(x + y not in LEGAL for x, y in zip(initials, initials[1:], strict=False)),
                        cost,
                        audit,
                        [{"role": role, "text": text} for role, text in edited(t, audit)],
                    )
                )
            columns = [*map(list, zip(*rows, strict=True))] if rows else [[]] * 8
            types = [*[pa.int64()] * 6, pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
            arrays = [batch.column("conv_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, names=["conv_id", *counts, "audit", "repaired"])

    return whole.mapInArrow(repair, schema)
