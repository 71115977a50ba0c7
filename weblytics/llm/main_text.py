"""The main text of web pages: boosted trees over the nodes of the page.

The trees give every block and run of text a probability of holding main text. Decoding picks the most probable labelling of the whole tree in which
nothing is kept inside a dropped element, so an article cannot survive in a
menu, and a notice inside an article can go alone.

Pages do not come with answers. The model learns from articles shown in many
layouts: an article and pieces of other texts are put into the elements that
sites use for content, menus, headers, footers, side bars, notices, adverts,
forms and reader comments. Where no page marks its article up as such, the
longer texts of the pages take its place.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html import escape
from itertools import cycle, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblytics.llm.boosting import BoostedTrees, fit_boosted_trees
from weblytics.llm.dom import Node, features, joined_text, parse_page, spoken_nodes

_ARTICLE = re.compile(r"<article[^>]*>(.*?)(?:</article>|\Z)", re.DOTALL | re.IGNORECASE)
CONTENT = ["<article {}>", "<main {}>", '<div class="content" {}>', '<div id="main-content" {}>',
           '<div class="post entry-content" {}>', '<section class="story" {}>', '<div role="main" {}>', "<div {}>",
           '<div class="article-body text" {}>']
SHORT = ["<header {}>", '<div id="header" {}>', "<footer {}>", '<div class="footer" {}>', '<div class="ad" {}>',
         '<div class="advert sponsored" {}>', '<div class="cookie-notice" {}>', '<div class="banner notice" {}>',
         '<p class="copyright" {}>', '<div class="promo" {}>', '<div class="share social" {}>', "<aside {}>"]
LONG = ["<aside {}>", '<div class="sidebar" {}>', '<section class="comments" {}>', '<div id="comments" {}>',
        '<article class="comment reply" {}>',
        '<div class="related widget" {}>', '<ol class="comment-list" {}>', '<div class="newsletter" {}>']
FORM = ["<form {}>", '<form class="search" {}>', '<form id="newsletter" {}>', '<form class="comment-form" {}>']
MENU = ["<nav {}>", '<div class="menu" {}>', '<div id="navigation" {}>', '<div class="breadcrumb nav" {}>']


def _closed(opening: str, part: str, inner: str) -> str:
    tag = re.match(r"<(\w+)", opening)[1]
    return opening.format(f'data-part="{part}"') + inner + f"</{tag}>"


def _layouts(articles: list[str], draw: random.Random) -> Iterator[str]:
    """Made-up pages around real articles, with marks for what is main text and what is not."""
    words = [w for a in articles[:200] for w in re.sub(r"<[^>]*>", " ", a).split()[:300]] or ["text"]

    def prose(low: int, high: int) -> str:
        start = draw.randrange(len(words))
        return escape(" ".join(words[start:start + draw.randint(low, high)]))

    def other() -> str:
        kind = draw.random()
        if kind < 0.3:
            items = "".join(f'<li><a href="#">{prose(1, 3)}</a></li>' for _ in range(draw.randint(2, 9)))
            return _closed(draw.choice(MENU), "other", f"<ul>{items}</ul>")
        if kind < 0.6:
            return _closed(draw.choice(SHORT), "other", prose(2, 25))
        if kind < 0.7:
            return _closed(draw.choice(FORM), "other", draw.choice(["{}", "<p>{}</p>", "<div>{}</div><p>{}</p>"]).format(
                prose(1, 30), prose(1, 30)))
        items = "".join(draw.choice(["<p>{}</p>", '<div class="comment"><p>{}</p></div>', "<li>{}</li>"]).format(
            prose(5, 80)) for _ in range(draw.randint(1, 6)))
        return _closed(draw.choice(LONG), "other", items)

    def own() -> str:
        """What articles hold besides long paragraphs."""
        return draw.choice(["<h2>{}</h2>", "<h3>{}</h3>", "<p>{}</p>", '<p>{} <a href="#">{}</a> {}</p>',
                            "<blockquote><p>{}</p></blockquote>", "<ul><li>{}</li><li>{}</li></ul>"]).format(
            prose(1, 8), prose(1, 20), prose(1, 20))

    for article in articles:
        inner = article
        if draw.random() < 0.4:
            inner = re.sub(r"(<h1[^>]*>).*?</h1>", lambda m: f"{m[1]}{prose(1, 5)}</h1>", inner, count=1, flags=re.DOTALL)
        for _ in range(draw.randint(0, 3)):
            place = draw.choice([m.end() for m in re.finditer("</p>|</h1>", inner)] or [len(inner)])
            inner = inner[:place] + own() + inner[place:]
        if draw.random() < 0.3:  # something foreign between two paragraphs
            place = draw.choice([m.end() for m in re.finditer("</p>|</h1>", inner)] or [len(inner)])
            inner = inner[:place] + other() + inner[place:]
        page = "".join([*(other() for _ in range(draw.randint(0, 4))), _closed(draw.choice(CONTENT), "main", inner),
                        *(other() for _ in range(draw.randint(0, 4)))])
        if draw.random() < 0.4:
            page = f'<div class="{draw.choice(["page", "wrapper", "container", ""])}">{page}</div>'
        if draw.random() < 0.15:  # some servers put every page into one form
            page = f'<form action="#">{page}</form>'
        yield f"<html><body>{page}</body></html>"


def _answers(nodes: list[Node]) -> list[bool]:
    """Whether each node holds main text, by the nearest mark above its text."""
    main: dict[int, bool] = {}
    holds: set[int] = set()
    for node in nodes:
        mark = node.marked
        main[id(node)] = mark == "main" if mark else main.get(id(node.parent), False)
        if node.tag == "#text" and main[id(node)]:
            while node is not None and id(node) not in holds:
                holds.add(id(node))
                node = node.parent
    return [id(n) in holds for n in nodes]


def _long_texts(html: str) -> str:
    """The longer half of a page's text as paragraphs: what stands in for an article that is not marked up."""
    runs = [n for n in spoken_nodes(parse_page(html)) if n.tag == "#text"]
    least = sum(n.chars ** 2 for n in runs) / max(1, sum(n.chars for n in runs)) / 2
    return "".join(f"<p>{escape(n.text)}</p>" for n in runs if n.chars >= least)


def fit_page_model(pages: DataFrame, html_col: str = "html", *, max_pages: int = 600, max_chars: int = 50_000,
                   seed: int = 3) -> BoostedTrees | None:
    """Learn from the first ``max_chars`` characters of the first ``max_pages`` pages with an article element.

    If there are none, the first pages of any kind serve. Returns None if these hold no text.
    """
    start = F.substring(html_col, 1, max_chars)
    articles = [m[1] for r in pages.select(start).filter(start.rlike("(?i)<article")).head(max_pages)
                if (m := _ARTICLE.search(r[0])) and m[1].strip()]
    if not articles:
        articles = [t for r in pages.select(start).filter(F.length(html_col) > 0).head(max_pages) if (t := _long_texts(r[0]))]
    rows, answers = [], []
    for page in _layouts(list(islice(cycle(articles), max_pages)), random.Random(seed)):
        nodes = spoken_nodes(parse_page(page))
        rows += features(nodes)
        answers += _answers(nodes)
    if not rows or all(answers):
        return None
    return fit_boosted_trees(np.array(rows, np.float64), np.array(answers, np.float64), trees=60, depth=5)


def _decode(nodes: list[Node], margins: np.ndarray) -> set[int]:
    """The nodes kept by the most probable labelling without anything kept in a dropped element.

    A margin is how much more the log probability grows by keeping than by
    dropping a node; a subtree is kept if the best choice inside it gains.
    """
    gain = {id(n): float(m) for n, m in zip(nodes, margins, strict=True)}
    for node in reversed(nodes):
        if gain[id(node)] > 0 and id(node.parent) in gain:
            gain[id(node.parent)] += gain[id(node)]
    kept: set[int] = set()
    for node in nodes:
        if gain[id(node)] > 0 and (id(node.parent) in kept or id(node.parent) not in gain):
            kept.add(id(node))
    return kept


def main_texts(html: list[str | None], model: BoostedTrees | None) -> list[str]:
    """The main text of each page; empty for null html and pages without any. Without a model all prose is kept."""
    nodes = [spoken_nodes(parse_page(h)) for h in html]
    if model is None:
        return [joined_text(own, set(map(id, own))) for own in nodes]
    rows = [f for own in nodes for f in features(own)]
    margins = model.margin(np.array(rows, np.float64)) if rows else np.zeros(0)
    cuts = np.cumsum([len(own) for own in nodes])[:-1]
    return [joined_text(own, _decode(own, m)) for own, m in zip(nodes, np.split(margins, cuts), strict=True)]


def extract_main_text(pages: DataFrame, model: BoostedTrees | None, html_col: str = "html",
                      text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in ``text_col``; one row per input row."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        pages_at_once = 64  # bounds the trees held in memory
        return pd.Series([t for at in range(0, len(html), pages_at_once)
                          for t in main_texts(html.iloc[at:at + pages_at_once].tolist(), shared.value)])

    return pages.withColumn(text_col, extracted(F.col(html_col)))
