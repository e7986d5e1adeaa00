"""Main text of made-up pages, and the cut against all labellings."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from html import unescape

from uptimekit.llm import main_text, queries
from uptimekit.sources.tables import load_table

PAGE = """<!DOCTYPE html><html><head><title>Site title</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies.</div><div id="layout"><article><header><h1>Head&shy;line &amp; more</h1></header>
<p>A first   paragraph<br>with a <b>bold</b> w<i>or</i>d and a > sign.<p>Of.</p><!-- <p>gone</p> --><blockquote>Quoted &lt;b&gt; text.</blockquote>
<ul><li>Point one</li><li>Point two</li></ul><form><label>Mail</label><input name="x"><button>Send</button></form>
<p>Last one.</p></article><aside class="sidebar"><p>Read this long recommended text, which goes on and on.</p></aside>
<section id="comments"><p>First! A reader wrote this long comment about the article.</p></section></div>
<footer>&copy; someone. All rights reserved.</footer></body></html>"""


def test_parts_of_a_page():
    assert main_text.main_text(PAGE).split("\n\n") == [
        "Head­line & more",
        "A first paragraph with a bold word and a > sign.",
        "Of.",
        "Quoted <b> text.",
        "Point one",
        "Point two",
        "Last one.",
    ]


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content has-sidebar'><article>{}</article></div>",
        "<div class='layout sidebar-right'><article>{}</article><div class=related><article><p>Teaser.</p></article></div></div>",
        "<article class='post comments-open'>{}</article><div id=comments><p>Nice text, thank you for it.</p></div>",
        "<form id=page><div>{}</div><div class=footer><p>Imprint.</p></div></form>",
        "<form id=page><div class=sidebar-left><main>{}</main></div></form>",
        "<article>{}<form><p>Leave your address here.</p></form></article>",
        "<div class=sidebar-right><article>{}<form><p>Leave your address here.</p></form></article></div>",
    ],
)
def test_layout_around_an_article_does_not_hide_it(page):
    parts = [f"Sentence number {i} says something about the subject at hand, with some detail." for i in range(4)]
    assert main_text.main_text(page.format("".join(f"<p>{x}</p>" for x in parts))).split("\n\n") == parts


def test_links_inside_an_article_stay():
    link = lambda x: f"<a href=/{len(x)}>{x}</a>"
    sources, cells = [f"Source {i}" for i in range(12)], ["Name", "Place", "Ann", "Oslo"]
    page = (
        f"<nav><ul>{''.join(f'<li>{link(x)}</li>' for x in ('Home', 'News', 'About'))}</ul></nav><article><p>A first paragraph.</p>"
        f"<ul>{''.join(f'<li>{link(x)}</li>' for x in sources)}</ul><p>{link('See the whole report')}</p>"
        f"<table><tr>{''.join(f'<td>{link(x)}</td>' for x in cells)}</tr></table><p>The last paragraph.</p>"
        f"<div class=related><ul><li>{link('Another article')}</li></ul></div><nav>{link('Next page')}</nav></article>"
    )
    want = ["A first paragraph.", *sources, "See the whole report", *cells, "The last paragraph."]
    assert main_text.main_text(page).split("\n\n") == want


def test_page_without_semantic_elements():
    body = "".join(f"<p>Sentence number {i} says something about the subject at hand, with some detail.</p>" for i in range(5))
    page = f'<div class="menu"><a href=1>One</a> <a href=2>Two</a></div><div id=text>{body}<p>Yes.</p></div><div class="footer">Imprint</div>'
    assert main_text.main_text(page).count("\n\n") == 5
    assert main_text.main_text(page).endswith("Yes.")


@pytest.mark.parametrize("page", [None, "", "   ", "<", "<p", "<script>x", "<!-- x", "</div></p>", "<nav>only menu</nav>"])
def test_pages_without_text(page):
    assert "menu" not in main_text.main_text(page)


def test_deep_and_long_pages():
    assert main_text.main_text("<div>" * 5000 + "<article><p>" + "word " * 200_000 + "</p>").count("word") == 200_000


def test_cut_is_minimal():
    draw = random.Random(5)
    for _ in range(60):
        n = draw.randint(1, 8)
        scores = [draw.randint(-5, 5) + 0.25 for _ in range(n)]
        edges = {(a, b): draw.randint(1, 6) for a, b in itertools.combinations(range(n), 2) if draw.random() < 0.5}

        def cost(sides):
            cut = sum(w for (a, b), w in edges.items() if sides[a] != sides[b])
            return cut + sum(abs(s) for s, side in zip(scores, sides) if (s > 0) != side)

        least = min(map(cost, itertools.product([False, True], repeat=n)))
        assert cost(main_text.minimum_cut(scores, edges)) == pytest.approx(least)


def test_empty_table(spark):
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_query_over_stored_pages(spark, odd):
    """The stored pages hold their article in one element, so its paragraphs are known."""
    pages = {r["page_id"]: r["html"] for r in load_table(spark, odd, "pages").collect()}
    for r in queries.page_main_text(spark, odd).collect():
        article = re.search(r"<article>(.*?)(?:</article>|$)", pages[r["page_id"]] or "", re.DOTALL)
        parts = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        want = [" ".join(unescape(re.sub(r"</?(?:b|br)>", lambda m: " " * (m[0] == "<br>"), x)).split()) for x in parts]
        assert r["text"] == "\n\n".join(x for x in want if x)
        assert r["n_chars"] == len(r["text"])
