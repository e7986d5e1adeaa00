"""Main text of web pages by a minimum cut between content and boilerplate.

A page is split into blocks of text. A linear classifier scores each block by
the elements around it, its links and its words; the score is the capacity of
its edge to the content or the boilerplate terminal. Blocks that follow each
other, and more so those under the same parent, are tied by smoothness edges.
The minimum cut is then the labelling with the least total cost, so a one-word
paragraph inside an article stays with its neighbours.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|select)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attrs>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?=\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section "
    "table ul".split()
)
TEXT_ELEMENTS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre figcaption".split())
CONTENT_PARENTS = frozenset("article main".split())
BOILERPLATE_PARENTS = frozenset("head nav footer aside menu button dialog".split())
PARAGRAPHS = frozenset("p blockquote pre".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar aside menu nav "
    "navbar navigation breadcrumb breadcrumbs footer header masthead cookie cookies consent gdpr notice notification "
    "alert popup modal overlay dialog comment comments reply replies respond discussion disqus share sharing social "
    "related recommended newsletter subscribe subscription signup login search form toolbar pagination pager widget "
    "complementary contentinfo".split()
)
# Names such as "has-sidebar" or "comments-open" tell what an element has, not what it is.
STATE_NAMES = frozenset("has no with without open closed enabled disabled".split())
CONTENT_NAMES = frozenset("article content main post entry story body articlebody".split())

# Classifier weights: positive speaks for content.
IN_CONTENT, IN_BOILERPLATE, NAMED_CONTENT = 4.0, -12.0, 1.5
PARAGRAPH, HEADING, LIST_ITEM = 1.0, 0.5, -0.5
LINKS, WORDS, SENTENCE, BIAS = -4.0, 1.5, 0.5, -1.0
LINKS_IN_CONTENT = -1.0  # sources and tables of an article may be all links
ADJACENT, SAME_PARENT = 0.5, 1.5


@dataclass
class Element:
    name: str
    number: int
    holder: int = 0  # the element whose children this one's text stands among
    content: bool = False
    boilerplate: bool = False
    named: bool = False
    certain: bool = False  # boilerplate by element or hidden, not by name
    doubted: int = 0  # the form, or the article below a boilerplate name, that may hold the page's text


@dataclass
class Block:
    parent: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _element(name: str, attrs: str, parent: Element, number: int) -> Element:
    words, own_names = set(), set()
    if attrs:
        for found in ATTRIBUTE.findall(attrs):
            for token in "".join(found).lower().split():
                parts = re.split(r"[^a-z0-9]+", token)
                words.update(parts)
                if STATE_NAMES.isdisjoint(parts):
                    own_names.update(parts)
    content = parent.content or name in CONTENT_PARENTS
    # The heading part of an article belongs to it; that of a page does not.
    own_header = content or bool(words & CONTENT_NAMES)
    suspicious = own_names & BOILERPLATE_NAMES - ({"header"} if own_header else set())
    certain = (
        parent.certain
        or name in BOILERPLATE_PARENTS
        or (name == "header" and not own_header)
        or bool(attrs and HIDDEN.search(attrs))
    )
    by_name = name not in ("html", "body", "main", "form") and bool(suspicious)
    by_name = by_name or (name == "form" and parent.doubted > 0)
    reopened = parent.boilerplate and name in CONTENT_PARENTS and not certain and not by_name
    return Element(
        name,
        number,
        parent.number if name in TEXT_ELEMENTS else number,
        content,
        certain or by_name or (parent.boilerplate and not reopened),
        parent.named or bool(words & CONTENT_NAMES),
        certain,
        number if reopened or (name == "form" and not parent.doubted) else parent.doubted,
    )


def _settle_doubts(blocks: list[Block]) -> None:
    """Mark doubted elements as boilerplate unless they hold at least half of the page's paragraphs."""
    held: dict[int, int] = {}
    for b in blocks:
        if b.parent.name in PARAGRAPHS and not b.parent.boilerplate:
            held[b.parent.doubted] = held.get(b.parent.doubted, 0) + len(b.text)
    total = sum(held.values())
    for b in blocks:
        if b.parent.doubted and not 0 < total <= 2 * held.get(b.parent.doubted, 0):
            b.parent.boilerplate = True


def page_blocks(page: str) -> list[Block]:
    """Text blocks in page order; block-level elements separate them, inline ones do not."""
    root = Element("", 0)
    stack, blocks, block, links, at = [root], [], Block(root), 0, 0

    def add(text: str) -> None:
        text = unescape(text)
        block.parts.append(text)
        if links:
            block.linked += len(text)

    for n, tag in enumerate(TAG.finditer(page), 1):
        if tag.start() > at:
            add(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            links = 0 if tag["close"] else 1
        if not name or name in INLINE:
            if name == "br":
                block.parts.append(" ")
            continue
        if block.parts:
            blocks.append(block)
        if tag["close"]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].name == name:
                    del stack[i:]
                    break
        elif name not in VOID:
            if name in ENDS_PARAGRAPH and stack[-1].name == "p":
                stack.pop()
            elif name in ("li", "dt", "dd", "tr", "td", "th", "option") and stack[-1].name == name:
                stack.pop()
            elif name == "body":
                stack = [e for e in stack[:2] if e.name in ("", "html")]
            stack.append(_element(name, tag["attrs"], stack[-1], n))
        block = Block(stack[-1])
    if at < len(page):
        add(page[at:])
    if block.parts:
        blocks.append(block)
    for b in blocks:
        b.text = " ".join("".join(b.parts).split())
    blocks = [b for b in blocks if b.text]
    _settle_doubts(blocks)
    return blocks


def score(block: Block) -> float:
    """How much speaks for content (positive) or boilerplate (negative)."""
    e, n = block.parent, len(block.text)
    total = BIAS + WORDS * min(n / 120, 1.0) + (LINKS_IN_CONTENT if e.content else LINKS) * min(block.linked / n, 1.0)
    total += SENTENCE * (block.text[-1] in ".!?…。\"”»")
    total += IN_BOILERPLATE if e.boilerplate else IN_CONTENT * e.content + NAMED_CONTENT * e.named
    if e.name in ("p", "blockquote", "pre"):
        total += PARAGRAPH
    elif e.name in ("h1", "h2", "h3", "h4", "h5", "h6"):
        total += HEADING
    elif e.name in ("li", "td", "th"):
        total += LIST_ITEM
    return total


def smoothness(parents: list[int]) -> dict[tuple[int, int], float]:
    """Edges between blocks that follow each other on the page or below one parent."""
    edges = {(i, i + 1): ADJACENT for i in range(len(parents) - 1)}
    last: dict[int, int] = {}
    for i, parent in enumerate(parents):
        if parent in last:
            edge = (last[parent], i)
            edges[edge] = edges.get(edge, 0.0) + SAME_PARENT
        last[parent] = i
    return edges


def minimum_cut(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes lie on the content side of the minimum cut.

    Nodes whose own score outweighs all their edges to undecided nodes are
    settled first, which leaves the cut unchanged; maximum flow, by shortest
    augmenting paths, decides the rest.
    """
    near: list[dict[int, float]] = [{} for _ in scores]
    for (a, b), w in edges.items():
        near[a][b] = near[a].get(b, 0.0) + w
        near[b][a] = near[b].get(a, 0.0) + w
    net, side = list(scores), [None] * len(scores)
    open_weight = [sum(x.values()) for x in near]
    queue = deque(range(len(scores)))
    while queue:
        i = queue.popleft()
        if side[i] is None and abs(net[i]) > open_weight[i]:
            side[i] = net[i] > 0
            for j, w in near[i].items():
                if side[j] is None:
                    net[j] += w if side[i] else -w
                    open_weight[j] -= w
                    queue.append(j)
    rest = [i for i, s in enumerate(side) if s is None]
    if not rest:
        return side
    source, sink = -1, -2
    room: dict[int, dict[int, float]] = {source: {}, sink: {}}
    for i in rest:
        room[i] = {j: w for j, w in near[i].items() if side[j] is None}
        room[source][i], room[i][source] = max(net[i], 0.0), 0.0
        room[i][sink], room[sink][i] = max(-net[i], 0.0), 0.0
    while True:
        before, queue = {source: source}, deque([source])
        while queue and sink not in before:
            i = queue.popleft()
            for j, w in room[i].items():
                if w > 1e-9 and j not in before:
                    before[j] = i
                    queue.append(j)
        if sink not in before:
            break
        path, j = [], sink
        while j != source:
            path.append((before[j], j))
            j = before[j]
        flow = min(room[i][j] for i, j in path)
        for i, j in path:
            room[i][j] -= flow
            room[j][i] += flow
    for i in rest:
        side[i] = i in before
    return side


def main_text(page: str | None) -> str:
    """Text of the content blocks, joined by blank lines; empty for a page without any."""
    blocks = page_blocks(page or "")
    content = minimum_cut([score(b) for b in blocks], smoothness([b.parent.holder for b in blocks]))
    return "\n\n".join(b.text for b, keep in zip(blocks, content) if keep)


def extract_main_text(pages: DataFrame, html_col: str = "html", out_col: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each page added (or replaced) as ``out_col``.

    The whole page is read. A null or empty page, or one without content, gives
    the empty string. Repeated rows give equal texts, an empty table no rows.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return pages.withColumn(out_col, extract(F.coalesce(F.col(html_col), F.lit(""))))
