"""A small tree of a page's blocks and the text in them, with features for each.

Inline elements are no nodes: their text belongs to the block around them, so
that a link or a bold word can never be judged apart from its sentence.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from html.parser import HTMLParser

# Their text is never part of a page's prose.
SILENT = frozenset("""head title script style noscript template svg math iframe object canvas audio video select option
 datalist textarea button label legend""".split())
INLINE = frozenset("""a abbr acronym area b base bdi bdo big cite code col data del dfn em embed font i img input ins kbd
 link mark meta nobr output param q s samp small source span strike strong sub sup time track tt u var wbr""".split())
HEAD = frozenset("base link meta noscript script style template title".split())
# An opening tag of the key closes the open elements of these tags, up to the nearest barrier.
CLOSES = {tag: ("p",) for tag in """address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header
 hr main nav ol p pre section table ul""".split()}
CLOSES |= {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"),
           "td": ("td", "th", "p"), "th": ("td", "th", "p"), "option": ("option",)}
BARRIERS = frozenset("ul ol dl table div article section aside nav main header footer body html blockquote form".split())

TAG_GROUPS = ["#text", "p", "h1 h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "div section", "article main", "nav menu",
              "header", "footer", "aside", "form fieldset", "table tr td th tbody thead", "blockquote pre figure figcaption"]
TOKEN_GROUPS = ["article content post entry story main text body prose", "nav navigation navbar menu breadcrumb toc",
                "header masthead topbar", "footer copyright legal", "sidebar aside widget related recommended share social",
                "notice cookie cookies consent banner alert popup modal newsletter subscribe",
                "ad ads advert advertisement sponsor sponsored promo promotion", "comment comments reply replies discussion"]
_TAG = {tag: k for k, group in enumerate(TAG_GROUPS) for tag in group.split()}
_TOKEN = {token: k for k, group in enumerate(TOKEN_GROUPS) for token in group.split()}
_TOKEN_SPLIT = re.compile(r"[^a-z]+|(?<=[a-z])(?=[A-Z])")
_SENTENCE_END = re.compile(r"[.!?…。！？](?:\s|$)")


class Node:
    """A block element, or an unbroken run of text in its parent (tag ``#text``)."""

    __slots__ = ("tag", "parent", "children", "tokens", "parts", "text", "chars", "links", "nodes", "ends", "marked", "place")

    def __init__(self, tag: str, parent: "Node | None", attrs=()):
        self.tag, self.parent, self.children = tag, parent, []
        self.parts, self.text = [], ""
        self.chars = self.links = self.nodes = self.ends = self.place = self.tokens = 0
        self.marked = None
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                for token in _TOKEN_SPLIT.split(value):
                    if (group := _TOKEN.get(token.lower())) is not None:
                        self.tokens |= 1 << group
            elif name == "data-part":  # set in training pages only; no feature
                self.marked = value
        if parent is not None:
            parent.children.append(self)


class _Builder(HTMLParser):
    """Builds the tree in time proportional to the page: every element is opened and closed once."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", None)
        self.open = [self.root]
        self.depths = defaultdict(list)  # where elements of a tag are open
        self.barriers = [0]
        self.silent = 0
        self.in_link = False

    def _close(self, depth: int) -> None:
        while len(self.open) > depth:
            tag = self.open.pop().tag
            self.depths[tag].pop()
            self.silent -= tag in SILENT
            if tag in BARRIERS:
                self.barriers.pop()

    def handle_starttag(self, tag, attrs):
        if self.depths["head"] and tag not in HEAD:
            self._close(self.depths["head"][-1])
        if tag == "a":
            self.in_link = True
        elif tag == "br":
            self.handle_data(" ")
        if tag in INLINE or tag == "br":
            return
        for other in CLOSES.get(tag, ()):
            if self.depths[other] and self.depths[other][-1] > self.barriers[-1]:
                self._close(self.depths[other][-1])
        hidden = self.silent or tag in SILENT  # stays out of the tree and does not break the text around it
        node = Node(tag, None if hidden else self.open[-1], attrs)
        if tag == "hr":
            return
        self.depths[tag].append(len(self.open))
        if tag in BARRIERS:
            self.barriers.append(len(self.open))
        self.silent += tag in SILENT
        self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        depths = self.depths.get(tag)
        # A stray end tag does not close what surrounds it.
        if depths and (tag in BARRIERS or tag in SILENT or depths[-1] > self.barriers[-1]):
            self._close(depths[-1])

    def handle_data(self, data):
        if self.silent:
            return
        block = self.open[-1]
        run = block.children[-1] if block.children and block.children[-1].tag == "#text" else Node("#text", block)
        run.parts.append(data)
        if self.in_link:
            run.links += len(data.strip())


def parse_page(html: str | None) -> Node:
    """The tree of a page; an empty root for null or empty html."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def spoken_nodes(root: Node) -> list[Node]:
    """Blocks and runs that hold text, parents first, with their totals and their places among such siblings."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack.extend(reversed(node.children))
    for node in reversed(order):
        if node.tag == "#text":
            node.text = " ".join("".join(node.parts).split())
            node.chars = len(node.text)
            node.ends = len(_SENTENCE_END.findall(node.text))
        node.nodes += 1
        node.children = [c for c in node.children if c.chars]
        for place, child in enumerate(node.children):
            child.place = place
        if node.parent is not None and node.chars:
            above = node.parent
            above.chars += node.chars
            above.links += node.links
            above.nodes += node.nodes
            above.ends += node.ends
    return [n for n in order if n.chars and n.parent is not None]


def features(nodes: list[Node]) -> list[list[float]]:
    """Numbers for each of ``nodes``: place in the tree, attribute tokens, density of its subtree and its siblings."""
    # Depth, tokens and tag groups of a node and its ancestors, and the share of the page's text in the form around it.
    above: dict[int, tuple[int, int, int, float]] = {}
    rows = []
    for node in nodes:
        depth, tokens, tags, form = above.get(id(node.parent), (0, 0, 0, -1.0))
        group = _TAG.get(node.tag, -1)
        if node.tag == "form" and form < 0:
            form = node.chars / nodes[0].parent.chars
        above[id(node)] = depth + 1, tokens | node.tokens, tags | (1 << group if group >= 0 else 0), form
        parent, siblings = node.parent, node.parent.children
        before = siblings[node.place - 1] if node.place else None
        after = siblings[node.place + 1] if node.place + 1 < len(siblings) else None
        rows.append([
            depth, group, math.log1p(node.chars), node.links / node.chars, node.chars / node.nodes,
            node.ends * 100 / node.chars, node.nodes, len(siblings), node.place / len(siblings),
            node.chars / parent.chars, parent.links / parent.chars, parent.chars / parent.nodes,
            before.chars if before else -1, after.chars if after else -1, _TAG.get(parent.tag, -1), form,
            *(float(node.tokens >> k & 1) for k in range(len(TOKEN_GROUPS))),
            *(float(tokens >> k & 1) for k in range(len(TOKEN_GROUPS))),
            *(float(tags >> k & 1) for k in range(6, 11))])
    return rows


def joined_text(nodes: list[Node], kept: set[int]) -> str:
    """The kept runs of text in page order, joined by one space."""
    return " ".join(n.text for n in nodes if n.tag == "#text" and id(n) in kept)
