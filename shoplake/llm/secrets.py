"""Secret scan: credential patterns, and automata that learn the formats of what they find.

Three patterns find keyed assignments, access keys and long hexadecimal strings.
Their finds are labelled examples: for each kind, a prefix tree of the examples is
built and its statistically compatible states are merged (the ALERGIA algorithm),
which gives a probabilistic automaton of the format. Every other string in the
texts that could be a credential is then scored by how much likelier the best of
these automata makes it than the automata of ordinary words and numbers do.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.texts import checkpointed, id_and

#: Kinds in the order that settles ties, each with its pattern; the last group is the secret itself.
PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]+)"),
}
LEAST = {"assign": 6, "access": 20, "hex": 24}
LEARNED = "learned"
#: What ordinary strings look like: words, and runs without letters such as numbers and dates.
ORDINARY = ("word", "number")
LETTER = re.compile(r"[A-Za-z]")


def base_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Finds of the three patterns as (kind, start, end, secret), by start and then kind."""
    found = []
    for kind, pattern in PATTERNS.items():
        if kind == "hex":  # runs are maximal, so short ones need not be visited
            pattern = _LONG_HEX
        for m in pattern.finditer(text):
            if len(m[m.lastindex]) >= LEAST[kind]:
                found.append((kind, m.start(), m.end(), m[m.lastindex]))
    order = list(PATTERNS)
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


_LONG_HEX = re.compile(r"([0-9a-f]{24,})")


def _symbol(c: str) -> tuple[str, int]:
    """A character's class and the number of characters in it."""
    if c.isdigit():
        return "0", 10
    if c in "abcdef":
        return "a", 6
    if c in "ABCDEF":
        return "A", 6
    if "g" <= c <= "z":
        return "g", 20
    if "G" <= c <= "Z":
        return "G", 20
    return c, 1


_SYMBOLS = {chr(c): _symbol(chr(c)) for c in range(33, 127)}
_OTHER = ("*", 1000)


class Automaton:
    """A probabilistic automaton inferred from example strings.

    ``alpha`` is the chance, in Hoeffding's bound, of keeping two states apart
    that really agree. States are merged in breadth-first order of their prefixes.
    """

    def __init__(self, examples: list[str], alpha: float = 0.01):
        self.arcs: list[dict[str, int]] = [{}]
        self.passed: list[dict[str, int]] = [{}]
        self.ended = [0]
        self.seen = [0]
        self._bound = math.sqrt(0.5 * math.log(2 / alpha))
        for example in sorted(examples):
            self._add(example)
        self._merge_states()

    def _add(self, example: str) -> None:
        state = 0
        for c in example:
            symbol = _SYMBOLS.get(c, _OTHER)[0]
            self.seen[state] += 1
            self.passed[state][symbol] = self.passed[state].get(symbol, 0) + 1
            if symbol not in self.arcs[state]:
                self.arcs[state][symbol] = len(self.arcs)
                self.arcs.append({})
                self.passed.append({})
                self.ended.append(0)
                self.seen.append(0)
            state = self.arcs[state][symbol]
        self.seen[state] += 1
        self.ended[state] += 1

    def _merge_states(self) -> None:
        settled = [0]
        waiting = [(0, s) for s in sorted(self.arcs[0])]
        while waiting:
            parent, symbol = waiting.pop(0)
            state = self.arcs[parent][symbol]
            if state in settled:
                continue
            for other in settled:
                if self._compatible(other, state):
                    self.arcs[parent][symbol] = other
                    self._fold(other, state)
                    break
            else:
                settled.append(state)
            waiting = [(s, c) for s in settled for c in sorted(self.arcs[s]) if self.arcs[s][c] not in settled]

    def _differ(self, f1: int, n1: int, f2: int, n2: int) -> bool:
        return abs(f1 / n1 - f2 / n2) > self._bound * (1 / math.sqrt(n1) + 1 / math.sqrt(n2))

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.seen[a], self.seen[b]
            if not n or not m:
                continue
            if self._differ(self.ended[a], n, self.ended[b], m):
                return False
            for symbol in self.passed[a].keys() | self.passed[b].keys():
                if self._differ(self.passed[a].get(symbol, 0), n, self.passed[b].get(symbol, 0), m):
                    return False
                if symbol in self.arcs[a] and symbol in self.arcs[b]:
                    todo.append((self.arcs[a][symbol], self.arcs[b][symbol]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Adds a tree state's counts, and those of all below it, to a settled state."""
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            self.seen[into] += self.seen[state]
            self.ended[into] += self.ended[state]
            for symbol, n in self.passed[state].items():
                self.passed[into][symbol] = self.passed[into].get(symbol, 0) + n
                if symbol in self.arcs[into]:
                    todo.append((self.arcs[into][symbol], self.arcs[state][symbol]))
                else:
                    self.arcs[into][symbol] = self.arcs[state][symbol]

    def log_likelihood(self, text: str) -> float:
        """Natural logarithm of the chance that the format produces this very string."""
        state, total = 0, 0.0
        for c in text:
            symbol, size = _SYMBOLS.get(c, _OTHER)
            n = self.passed[state].get(symbol, 0) if state is not None else 0
            seen = self.seen[state] if state is not None else 0
            total += math.log((n + 0.01) / (seen + 0.5) / size)
            state = self.arcs[state].get(symbol) if state is not None else None
        ended, seen = (self.ended[state], self.seen[state]) if state is not None else (0, 0)
        return total + math.log((ended + 0.01) / (seen + 0.5))


def candidates(text: str, found: list[tuple[str, int, int, str]], least: int) -> list[tuple[int, int, str]]:
    """Runs of ``least`` or more credential characters outside the finds, as (start, end, run)."""
    starts, reach = [s for _, s, _, _ in found], [0, *accumulate((e for _, _, e, _ in found), max)]
    runs = re.finditer(r"[A-Za-z0-9+/_.=-]{%d,}" % least, text)
    return [(m.start(), m.end(), m[0]) for m in runs if reach[bisect_left(starts, m.end())] <= m.start()]


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Secrets that the patterns find, and an ordinary word and number of each text.

    These two are the first ones behind a place that the text's own checksum picks. The
    checksum stays with them: they count once for each text, so common ones weigh more.
    """
    for batch in batches:
        rows = []
        for text in batch["text"]:
            found = base_spans(text)
            rows += [(kind, value, 0) for kind, _, _, value in found]
            runs = candidates(text, found, 1)
            checksum, ordinary = zlib.crc32(text.encode("utf-8", "replace")), {}
            at = checksum % (len(runs) or 1)
            for _, _, run in runs[at:] + runs[:at]:
                ordinary.setdefault("word" if LETTER.search(run) else "number", run)
                if len(ordinary) == len(ORDINARY):
                    break
            rows += [(kind, run, checksum) for kind, run in ordinary.items()]
        yield pd.DataFrame(rows, columns=["kind", "value", "checksum"])


def _scorer(automata: dict[str, Automaton], margin: float) -> Callable[[str], bool]:
    """Tells whether a string is likelier as a secret than as an ordinary string. Common strings are scored once."""
    formats = [a for kind, a in automata.items() if kind not in ORDINARY]
    usual = [a for kind, a in automata.items() if kind in ORDINARY]

    @lru_cache(maxsize=200_000)
    def is_secret(value: str) -> bool:
        return max(a.log_likelihood(value) for a in formats) - max(a.log_likelihood(value) for a in usual) >= margin

    return is_secret


def find_secrets(
    docs: DataFrame,
    examples_per_kind: int = 2000,
    margin: float = 6.0,
    least_examples: int = 20,
    longest_example: int = 200,
) -> DataFrame:
    """Credentials in every whole text.

    Takes ``doc_id`` and ``text``; further columns are left out. Returns ``doc_id``
    and ``spans``, an array of (kind, start, end) in code points with the end
    exclusive, ordered by start and then kind; one row for each given row. A null
    text counts as empty and gives an empty array.

    The automata learn from at most ``examples_per_kind`` distinct finds of each
    pattern, and as many ordinary words and numbers of different texts, those with the smallest hashes among
    the ones of up to ``longest_example`` characters. Then every run of credential characters that
    is as long as the shortest learned secret, or longer, is scored. It counts as a credential if some
    format makes it likelier than ordinary strings are by ``margin``, in natural
    logarithms. Fewer than ``least_examples`` say too little about a format to learn it;
    without any format, or without as many ordinary words to compare with, only the
    patterns count.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    examples = texts.select("text").mapInPandas(_examples, "kind string, value string, checksum long")
    distinct = checkpointed(examples.where(F.length("value") <= longest_example).distinct())
    automata, shortest = {}, longest_example
    for kind in [*PATTERNS, *ORDINARY]:
        chosen = distinct.where(F.col("kind") == kind).orderBy(F.xxhash64("value", "checksum"), "value", "checksum").limit(examples_per_kind)
        values = [r["value"] for r in chosen.collect()]
        if len(values) >= least_examples:
            automata[kind] = Automaton(values)
            if kind in PATTERNS:
                shortest = min(shortest, *map(len, values))
    if "word" not in automata or not automata.keys() & PATTERNS.keys():
        automata = {}
    shared = docs.sparkSession.sparkContext.broadcast(automata)
    order = [*PATTERNS, LEARNED]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        is_secret = _scorer(shared.value, margin) if shared.value else None
        for batch in batches:
            spans = []
            for text in batch["text"]:
                found = base_spans(text)
                here = [(kind, start, end) for kind, start, end, _ in found]
                if is_secret:
                    here += [(LEARNED, start, end) for start, end, run in candidates(text, found, shortest) if is_secret(run)]
                spans.append(sorted(here, key=lambda s: (s[1], order.index(s[0]))))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    return texts.mapInPandas(scan, id_and(docs, "spans array<struct<kind:string,start:int,end:int>>"))
