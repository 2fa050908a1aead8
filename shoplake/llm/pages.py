"""Main text of web pages, by a conditional random field over their blocks.

A page is a sequence of text blocks, each with the elements around it and the look
of its text. A linear-chain conditional random field, trained on labelled pages,
tells which blocks belong to the article; Viterbi decoding finds the likeliest
labels for the page as a whole. Labelled pages are composed from common layouts
with made-up words, unless the caller brings others.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template textarea title svg iframe select".split())
#: Elements that don't end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another one of their kind begins.
CLOSED_BY_NEXT = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}

#: Elements nested deeper than this count as neighbours, as in browsers.
DEEPEST = 512

MARKUP = re.compile(r"<(?:(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9-]*)|(?P<comment>!--)|[!?/])")
#: What follows a tag's name, up to its end. Quotes only count right behind an equals sign.
ATTRIBUTES = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Block(NamedTuple):
    text: str
    around: tuple[str, ...]  # features of the elements that hold it, each once, outermost first
    holder: str  # the innermost of these elements
    linked: int  # characters inside links


@lru_cache(maxsize=50_000)
def _element(tag: str, rest: str) -> tuple[str, ...]:
    """An element's tag and the words of its class, id and role."""
    words = {w for m in NAMES.finditer(rest) for w in re.findall(r"[a-z]+", (m[1] or m[2] or m[3] or "").lower())}
    return (f"<{tag}>", *sorted(words))


def markup_of(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start, end, tag, "/" for an end tag, and attributes of all markup, read once from front to back.

    Comments and elements that are never text have no tag. Where a tag doesn't end, the
    rest of the page holds no markup.
    """
    at = 0
    while m := MARKUP.search(page, at):
        if m["tag"]:
            rest = ATTRIBUTES.match(page, m.end())
            if not rest:
                return
            tag, at = m["tag"].lower(), rest.end()
            if tag in HIDDEN:
                if not m["end"] and not (tag == "svg" and page[at - 2] == "/"):  # a self-closed svg holds nothing
                    closing = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(page, at)
                    at = closing.start() if closing else len(page)
                yield m.start(), at, "", "", ""
            else:
                yield m.start(), at, tag, m["end"], page[m.end() : at - 1]
            continue
        close = "-->" if m["comment"] else ">"
        end = page.find(close, m.end() - 2 if m["comment"] else m.end())
        if end < 0 and not m["comment"]:
            return
        at = len(page) if end < 0 else end + len(close)
        yield m.start(), at, "", "", ""


def blocks_of(page: str) -> list[Block]:
    """The page's stretches of text between the ends of block elements, with white space made single."""
    found: list[Block] = []
    tags: list[str] = []  # of the elements around, outermost first, with all features up to each
    around: list[tuple[str, ...]] = [()]
    parts: list[str] = []
    links, linked, at = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, around[-1], f"<{tags[-1]}>" if tags else "", linked))
        parts.clear()
        linked = 0

    for start, end, tag, closes, rest in markup_of(page):
        if start > at:
            parts.append(page[at:start])
            linked += links and start - at
        at = end
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = not closes
            elif tag == "br":
                parts.append(" ")
            continue
        end_block()
        links = 0
        if closes:
            if tag in tags:
                depth = len(tags) - 1 - tags[::-1].index(tag)
                del tags[depth:], around[depth + 1 :]
        elif tag not in EMPTY:
            if tags and (tags[-1] in CLOSED_BY_NEXT.get(tag, "").split() or len(tags) == DEEPEST):
                tags.pop()
                around.pop()
            new = [f for f in _element(tag, rest) if f not in around[-1]]
            tags.append(tag)
            around.append((*around[-1], *new) if new else around[-1])
    parts.append(page[at:])
    end_block()
    return found


def features(blocks: Sequence[Block]) -> list[tuple[str, ...]]:
    """What the field sees of each block."""
    seen = []
    for i, b in enumerate(blocks):
        words = b.text.count(" ") + 1
        seen.append(
            (
                *b.around,
                f"in {b.holder}",
                f"words {min(7, int(math.log2(words)))}",
                f"links {min(3, 4 * b.linked // (len(b.text) + 1))}",
                f"ends {b.text[-1] if b.text[-1] in '.!?:|' else ''}",
                "copyright" if "©" in b.text else "no copyright",
                "first" if i == 0 else "last" if i == len(blocks) - 1 else "between",
            )
        )
    return seen


class PageField:
    """A linear-chain conditional random field with two labels: 1 for the article, 0 for the rest."""

    def __init__(self):
        self.weights: dict[str, float] = {}  # for label 1; label 0 scores nothing
        self.moves = np.zeros((2, 2))

    def _scores(self, seen: list[tuple[str, ...]]) -> list[float]:
        weight = self.weights.get
        return [sum(weight(f, 0.0) for f in block) for block in seen]

    def decode(self, seen: list[tuple[str, ...]]) -> list[int]:
        """The likeliest labels of all blocks together."""
        (m00, m01), (m10, m11) = self.moves.tolist()
        no, yes, back = 0.0, 0.0, []
        for i, score in enumerate(self._scores(seen)):
            if i:
                back.append((int(yes + m10 > no + m00), int(yes + m11 > no + m01)))
                no, yes = max(no + m00, yes + m10), max(no + m01, yes + m11)
            yes += score
        labels = [int(yes > no)] if seen else []
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]

    def fit(self, pages: Sequence[tuple[list[tuple[str, ...]], list[int]]], epochs: int = 6, rate: float = 0.3, decay: float = 1e-4):
        """Raises the likelihood of the labels page by page, by AdaGrad."""
        rng, squares, move_squares = random.Random(1), {}, np.full((2, 2), 1.0)
        pages = [p for p in pages if p[1]]
        for _ in range(epochs):
            for seen, labels in rng.sample(pages, len(pages)):
                chance, pairs = self._marginals(self._scores(seen))
                for block, p, label in zip(seen, chance, labels, strict=True):
                    for f in block:
                        move = p - label + decay * self.weights.get(f, 0.0)
                        squares[f] = squares.get(f, 1.0) + move * move
                        self.weights[f] = self.weights.get(f, 0.0) - rate * move / math.sqrt(squares[f])
                for a, b in zip(labels, labels[1:], strict=False):
                    pairs[a, b] -= 1
                move_squares += pairs**2
                self.moves -= rate * pairs / np.sqrt(move_squares)
        return self

    def _marginals(self, scores: list[float]) -> tuple[list[float], np.ndarray]:
        """Each block's chance of label 1, and the expected moves between labels, by forward-backward sums."""
        n, step = len(scores), np.exp(self.moves)
        own = np.stack((np.ones(n), np.exp(np.clip(scores, -30, 30))), 1)
        ahead, behind = np.empty((n, 2)), np.ones((n, 2))
        ahead[0] = own[0] / own[0].sum()
        for i in range(1, n):
            ahead[i] = (ahead[i - 1] @ step) * own[i]
            ahead[i] /= ahead[i].sum()
        pairs = np.zeros((2, 2))
        for i in range(n - 2, -1, -1):
            reach = own[i + 1] * behind[i + 1]
            both = ahead[i][:, None] * step * reach
            pairs += both / both.sum()
            behind[i] = step @ reach
            behind[i] /= behind[i].sum()
        both = ahead * behind
        return (both[:, 1] / both.sum(1)).tolist(), pairs


def labelled_page(rng: random.Random) -> list[tuple[str, int]]:
    """A made-up page in one of the common layouts, as pieces of markup; 1 marks those of the article."""

    def words(least: int, most: int, end: str = ".") -> str:
        n = rng.randint(least, most)
        text = " ".join("".join(rng.choice("aeinorstlhdu") for _ in range(rng.randint(2, 9))) for _ in range(n))
        return text.capitalize() + end

    def prose() -> str:
        if rng.random() < 0.05:
            return words(40, 300, "")
        return " ".join(words(2, 14, rng.choice("....!?|")) for _ in range(rng.choice((1, 1, 2, 4, 9))))

    def opened(*ways: str) -> tuple[str, str]:
        way = rng.choice(ways)
        tags = re.findall(r"<(\w+)", way)
        return way, "".join(f"</{t}>" for t in reversed(tags))

    def wrapped(inner: list[tuple[str, int]], *ways: str) -> list[tuple[str, int]]:
        start, end = opened(*ways)
        return [(start, 0), *inner, (end, 0)]

    def links(n: int) -> list[tuple[str, int]]:
        items = [(f'<li><a href="/x">{words(1, 3, "")}</a></li>', 0) for _ in range(n)]
        return [("<ul>", 0), *items, ("</ul>", 0)]

    def sentences(n: int) -> list[tuple[str, int]]:
        return [(f"<p>{prose()}</p>", 0) for _ in range(n)]

    advert = lambda: wrapped(
        rng.choice(([(words(4, 14), 0)], sentences(1))),
        '<div class="ad">', '<div class="advert banner">', '<aside class="sponsored">', '<div id="ads">', '<div class="promo">',
    )
    notice = lambda: wrapped(sentences(1), '<div class="cookie notice">', '<div id="consent">', '<div role="alert" class="banner">')
    sidebar = lambda: wrapped(
        [(f"<h3>{words(1, 3, '')}</h3>", 0), *links(3), *sentences(rng.randint(0, 2))],
        "<aside>", '<div class="sidebar">', '<div id="related">', '<section class="widget">',
    )
    form = lambda: wrapped(
        [(f"<label>{words(1, 4, ':')}</label><input name='a'><button>{words(1, 2, '')}</button>", 0), *sentences(rng.randint(0, 1))],
        "<form>", '<div class="newsletter"><form>', '<form class="search">',
    )
    comments = lambda: wrapped(
        [(f"<h3>{words(1, 3, '')}</h3>", 0), *sentences(rng.randint(1, 6))],
        '<section id="comments">', '<div class="comments">', '<div class="comment-list"><div class="comment">', '<ol class="responses comments">',
    )
    top = lambda: wrapped([(f"<h1>{words(1, 3, '')}</h1>", 0), *sentences(rng.randint(0, 1))], "<header>", '<div class="header">', '<div id="masthead">')
    menu = lambda: wrapped(links(rng.randint(2, 7)), "<nav>", '<div class="menu">', '<div id="navigation">', '<nav class="menu">')
    foot = lambda: wrapped(
        rng.choice(([(f"&copy; {words(3, 9)}", 0)], [*links(2), *sentences(1)])), "<footer>", '<div class="footer">', '<div id="footer">', "<footer>"
    )

    article = [(f"<h1>{words(1, 12, rng.choice(['', '.', '|']))}</h1>", 1)] * (rng.random() < 0.8)
    for _ in range(rng.choice((1, 2, 4, 8, 14))):
        kind = rng.random()
        if kind < 0.75:
            article.append((f"<p>{prose()}</p>", 1))
        elif kind < 0.8:
            article.append((f"<h2>{words(1, 6, '')}</h2>", 1))
        elif kind < 0.85:
            article += [("<ul>", 0), *((f"<li>{words(2, 12)}</li>", 1) for _ in range(3)), ("</ul>", 0)]
        elif kind < 0.9:
            article.append((f"<blockquote>{prose()}</blockquote>", 1))
        elif kind < 0.93:
            article.append((f"<table><tr><td>{words(1, 4, '')}</td></tr></table>", 1))
        elif kind < 0.95:
            article.append((f"<p>{words(3, 9, '')} <a href='/y'>{words(1, 5, '')}</a> {prose()}</p>", 1))
        else:
            article += rng.choice((advert, sidebar, form))()
    body = wrapped(
        article,
        "<article>", "<article>", "<main>", "<main><article>", '<div class="content">', '<div id="content"><div class="post">',
        '<div class="article-body">', '<section class="entry">', '<div class="story text">', '<article class="post">',
    )
    share = rng.choice((0.0, 0.5, 0.5, 0.8))
    before = [part for part in (top, menu, notice, advert, sidebar, form) if rng.random() < share]
    after = [part for part in (comments, sidebar, advert, form, foot, notice) if rng.random() < share]
    return [*(p for part in before for p in part()), *body, *(p for part in after for p in part())]


#: A private character that no page has, set at the start of labelled text.
MARK = "\ue000"


def labelled_blocks(pieces: Sequence[tuple[str, int]]) -> tuple[list[tuple[str, ...]], list[int]]:
    """Features and labels of a page given in pieces; the labels travel as marks within the text."""
    marked = "".join(re.sub(r">(?=[^<>]*\w)", ">" + MARK, p, count=1) if label else p for p, label in pieces)
    blocks = blocks_of(marked)
    labels = [int(MARK in b.text) for b in blocks]
    return features([b._replace(text=b.text.replace(MARK, "") or " ") for b in blocks]), labels


def train(pages: int = 1500, seed: int = 1) -> PageField:
    rng = random.Random(seed)
    return PageField().fit([labelled_blocks(labelled_page(rng)) for _ in range(pages)])


def main_text(page: str, field: PageField) -> str:
    blocks = blocks_of(page)
    return "\n".join(b.text for b, label in zip(blocks, field.decode(features(blocks)), strict=True) if label)


def extract_text(pages: DataFrame, field: PageField | None = None) -> DataFrame:
    """The article of every whole page, without what surrounds it.

    Takes ``page_id``, ``url`` and ``html``; further columns are left out. Returns
    ``page_id``, ``url`` and ``text``: the article's blocks in page order, joined by line
    feeds, with character references decoded and white space made single; one row
    for each given row. A null page counts as empty, and a page without an article
    gives an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(field or train())

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page, shared.value) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    schema = pages.select("page_id", "url").schema.add("text", "string")
    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).mapInPandas(extract, schema)
