import itertools
import random
import time

import numpy as np
import pytest

from shoplake.llm.pages import PageField, blocks_of, extract_text, labelled_blocks, labelled_page, train

SCHEMA = "page_id long, url string, html string, text string"


@pytest.fixture(scope="module")
def field():
    return train()


def test_labels_of_pages_it_never_saw(field):
    rng, right, total = random.Random(99), 0, 0
    for _ in range(300):
        seen, labels = labelled_blocks(labelled_page(rng))
        right += sum(a == b for a, b in zip(field.decode(seen), labels, strict=True))
        total += len(labels)
    assert right / total > 0.99


def test_article_without_its_surroundings(spark, field):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- <p>no</p> -->
    <div class="ad">Buy these shoes now.</div><div class="cookie notice"><p>We use cookies on this site.</p></div>
    <article><h1>A  &amp; B</h1><p><b>First&nbsp;line,<br>same\n block. <p>Second <i>one</i> &#233;&lt;p&gt;.</p>
    <aside class="related"><p>Read this too.</p></aside><p>Last one.</p></article>
    <div id="comments"><h3>Comments</h3><p>I liked this article very much, thank you.</p></div>
    <form><label>Mail</label><input name="m"></form><footer>&copy; 2026 Someone</footer></body></html>"""
    odd = [page, None, "", "   ", "<p", "<nav><a href='/'>Home</a></nav>", "<article><p>" + "long words " * 50000]
    df = spark.createDataFrame([(i, None, h, "other") for i, h in enumerate(odd)], SCHEMA)
    text = {r["page_id"]: r["text"] for r in extract_text(df, field).collect()}
    assert text[0] == "A & B\nFirst line, same block.\nSecond one é<p>.\nLast one."
    assert text[1] == text[2] == text[3] == text[5] == ""
    assert text[6] == ("long words " * 50000).strip()
    assert len(text) == len(odd)
    assert extract_text(df.limit(0), field).count() == 0


@pytest.mark.parametrize(
    "between",
    [
        "<svg-icon></svg-icon>",
        "<select-box><option-list></option-list></select-box>",
        "<template-part/>",
        "<svg/>",
        """<SVG class="a" aria-label='x > y' />""",
        '<svg data-path="a/>b"><text>no</text></svg>',
        "<svg\n><path d='M0'/><text>no</text></svg >",
        "<select><option>no</option></select>",
    ],
)
def test_text_behind_icons_and_custom_elements(between):
    page = f"<p>One.</p>{between}<p>Two.</p><svg><text>no</text></svg><p>Three.</p>"
    assert [b.text for b in blocks_of(page)] == ["One.", "Two.", "Three."]


def test_all_class_words_of_an_element_count():
    utilities = " ".join(f"{a}{b}" for a in "abcde" for b in "lmnopq")
    (block,) = blocks_of(f'<div class="{utilities} sponsored widget">Buy this.</div>')
    assert {"sponsored", "widget", "al", "eq"} <= set(block.around)


def test_quotes_only_count_behind_an_equals_sign():
    page = """<p title=it's>One.</p><p "x>Two.</p><p title = 'a > b'>Three.</p><p title="open>Four.</p>"""
    assert [b.text for b in blocks_of(page)] == ["One.", "Two.", "Three.", "Four."]


@pytest.mark.parametrize("piece", ["a <b ", '<a b=">" ', "<script ", "a<svg x='", "<div>a", "<div></x>", "<p title=it's>", "<!-- "])
def test_a_large_page_of_broken_markup_takes_seconds(piece):
    start = time.process_time()
    blocks = blocks_of(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 60  # a second or two on a free machine; hours if time grew with the square
    if piece == "a <b ":
        assert [b.text for b in blocks] == [(piece * 200_000).strip()]


def test_decoding_finds_the_likeliest_of_all_labellings():
    rng = random.Random(3)
    field = PageField()
    field.weights = {f"f{i}": rng.gauss(0, 2) for i in range(12)}
    field.moves = np.array([[rng.gauss(0, 2) for _ in "01"] for _ in "01"])
    for n in range(9):
        seen = [tuple(rng.sample(sorted(field.weights), 3)) for _ in range(n)]

        def score(labels, seen=seen):
            own = sum(field.weights[f] for block, label in zip(seen, labels, strict=True) if label for f in block)
            return own + sum(field.moves[a, b] for a, b in zip(labels, labels[1:], strict=False))

        assert score(field.decode(seen)) == pytest.approx(max(map(score, itertools.product((0, 1), repeat=n))))
