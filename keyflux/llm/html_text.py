"""Extracts the main text of web pages by scoring the tree of a page.

Paragraphs earn points for their length and their commas, and pass them to their parent
and half of them to its parent. A container's points are discounted by its link density,
the share of its text that lies in links. The best container is kept, with all around it
that is not mostly links, however short. If the page marks its article, that is kept whole,
and beside it only what has points of its own. Parts that are never content (navigation, forms,
adverts, comments and the like) are left out before scoring.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3"
    " h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that never hold the article.
OUTSIDE = frozenset(
    "aside audio button canvas datalist dialog embed footer form head header iframe input map menu nav noscript object"
    " script select style svg template textarea title video".split()
)
ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
# What may stand in a head; anything else begins the body.
HEAD_PARTS = frozenset("base basefont bgsound head link meta noscript script style template title".split())
# Whole names, in the class or id of such parts. Names like "no-sidebar" say how the content is laid out.
OUTSIDE_NAMES = re.compile(
    r"(?:^|\s)(?:(?:bottom|cookie|main|page|post|site|social|top)[_-]+)?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|modal"
    r"|nav|navbar|navigation|newsletter|notices?|pagination|pager|popup|promo\w*|related|replies|respond|share|sharing"
    r"|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[_-]+(?:area|banner|bar|block|box|buttons?|form|items?|links?|list|menu|notice|section|widget|wrap|wrapper))?(?=\s|$)",
    re.I,
)
# Opening one of these ends an open paragraph; list items and table cells end the one before.
ENDS_PARAGRAPH = BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "html", "body"}
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("ul ol dl table".split())
PARAGRAPHS = frozenset("p pre blockquote td li dd".split())


class Node:
    """An element; `parts` holds its texts and child elements in page order."""

    __slots__ = ("tag", "parent", "depth", "parts", "outside", "named", "score", "chars", "link_chars", "commas")

    def __init__(self, tag: str, parent: Node | None, outside: bool = False, named: bool = False):
        self.tag, self.parent, self.outside, self.named = tag, parent, outside, named
        self.depth = parent.depth + 1 if parent else 0
        self.parts: list[str | Node] = []
        self.score = 0.0
        self.chars = self.link_chars = self.commas = 0


class Tree(HTMLParser):
    """Builds the tree of a page, closing elements that the page leaves open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.open: dict[str, list[Node]] = defaultdict(list)  # open elements by name, so that ends are found at any depth

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.at.tag == "head" and tag not in HEAD_PARTS:
            self._close(("head",), frozenset())
        if tag in ("html", "body"):
            return
        if tag in ENDS_PARAGRAPH:
            self._close(("p",), BLOCKS - {"p"})
        if tag in SIBLINGS:
            self._close(SIBLINGS[tag], LISTS)
        named = dict(attrs)
        names = f"{named.get('class') or ''} {named.get('id') or ''}"
        hidden = "hidden" in named or named.get("aria-hidden") == "true" or (named.get("role") or "") in ROLES
        node = Node(tag, self.at, tag in OUTSIDE or hidden, bool(names.strip() and OUTSIDE_NAMES.search(names)))
        self.at.parts.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag].append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._close((tag,), frozenset())
        else:  # an inline element does not close the block around it
            self._close((tag,), BLOCKS)

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and data.strip():
            self._close(("head",), frozenset())
        self.at.parts.append(data)

    def _close(self, tags: tuple[str, ...], barriers: frozenset[str]) -> None:
        """Leave the nearest open element of `tags`, unless one of `barriers` is in between."""
        nearest = max((self.open[tag][-1] for tag in tags if self.open[tag]), key=lambda node: node.depth, default=None)
        if nearest is None or any(self.open[tag] and self.open[tag][-1].depth > nearest.depth for tag in barriers):
            return
        while self.at is not nearest.parent:
            self.open[self.at.tag].pop()
            self.at = self.at.parent


def walk(root: Node) -> Iterator[Node | str]:
    """Texts and elements below `root` that can be content, in page order; each element comes again at its end."""
    stack: list[tuple[Node, Iterator]] = [(root, iter(root.parts))]
    while stack:
        node, parts = stack[-1]
        for part in parts:
            if isinstance(part, str):
                yield part
            elif not part.outside:
                yield part
                stack.append((part, iter(part.parts)))
                break
        else:
            stack.pop()
            yield node


def leave_out_named(root: Node) -> None:
    """Leave out the parts whose names say that they are no content.

    One that holds most of the page's prose stays, unless the page marks its article elsewhere.
    """
    opened, found, links, prose, article = {}, [], 0, 0, None
    for place, part in enumerate(walk(root)):
        if isinstance(part, str):
            prose += 0 if links else len(part.strip())
        elif part.tag == "a":
            links += -1 if part in opened else 1
            opened[part] = place, prose
        elif part.named and part in opened:
            found.append((part, opened[part][0], place, prose - opened[part][1]))
        elif part.named:
            opened[part] = place, prose
        elif part.tag == "article" and article is None:
            article = place
    for part, start, end, chars in found:
        part.outside = 2 * chars <= prose or article is not None and not start < article < end


def blocks(root: Node) -> list[str]:
    """The text of each block, with white space as single blanks."""
    found, current = [], []
    for part in walk(root):
        if isinstance(part, str):
            current.append(part)
        elif part.tag == "br":
            current.append(" ")
        elif part.tag in BLOCKS:
            found.append(current)
            current = []
    found.append(current)
    return [text for parts in found if (text := " ".join("".join(parts).split()))]


def points(chars: int, commas: int) -> float:
    return 1 + commas + min(chars / 100, 3) if chars >= 25 else 0.0


def best_container(root: Node) -> Node | None:
    """Give every container its points and return the best one, or none if no text earns any."""
    opened, links, best, most = set(), 0, None, 0.0
    for part in chain([root], walk(root)):
        if isinstance(part, str):
            continue
        if part not in opened:
            opened.add(part)
            links += part.tag == "a"
            own = "".join(x for x in part.parts if isinstance(x, str)).strip()
            part.chars, part.link_chars, part.commas = len(own), len(own) if links else 0, own.count(",")
            if part.tag not in PARAGRAPHS and part.tag in BLOCKS:  # text that stands in a container itself
                part.score += points(part.chars, part.commas)
            continue
        links -= part.tag == "a"
        for child in part.parts:
            if isinstance(child, Node) and not child.outside:
                part.chars += child.chars
                part.link_chars += child.link_chars
                part.commas += child.commas
        if part.tag in PARAGRAPHS and part.parent:
            earned = points(part.chars, part.commas)
            part.parent.score += earned
            if part.parent.parent:
                part.parent.parent.score += earned / 2
        if (value := part.score * (1 - link_density(part))) > most:
            best, most = part, value
    return best


def link_density(node: Node) -> float:
    return node.link_chars / max(1, node.chars)


def leave_out_links(around: Node, kept: Node, enough: float) -> None:
    """Drop what is mostly links from the parts of `around`, but never `kept`, headings, or what has `enough` points.

    Texts and inline elements between two blocks are judged together, so that no sentence loses its links.
    """
    runs: list[list[str | Node]] = [[]]
    for part in around.parts:
        if isinstance(part, Node) and (part is kept or part.tag in BLOCKS):
            runs += [[part], []]
        else:
            runs[-1].append(part)

    def stays(run: list[str | Node]) -> bool:
        nodes = [part for part in run if isinstance(part, Node)]
        chars = sum(node.chars for node in nodes) + sum(len(part.strip()) for part in run if isinstance(part, str))
        if 2 * sum(node.link_chars for node in nodes) <= chars:
            return True
        return any(n is kept or n.tag in HEADINGS or n.score * (1 - link_density(n)) > enough for n in nodes)

    around.parts = [part for run in runs if stays(run) for part in run]


def leave_out_weak(around: Node, kept: Node, enough: float) -> None:
    """Of the parts of `around` keep only `kept`, a title, and what has `enough` points."""
    nodes = [part for part in around.parts if isinstance(part, Node)]
    around.parts = [n for n in nodes if n is kept or n.tag == "h1" or n.score * (1 - link_density(n)) > enough]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one a line; empty if there is none."""
    tree = Tree()
    tree.feed(html or "")
    tree.close()
    leave_out_named(tree.root)
    best = best_container(tree.root)
    if best is None:  # a page of a few words
        return "\n".join(blocks(tree.root))
    around = best
    while around is not None and around.tag != "article":
        around = around.parent
    kept = around or best  # a marked article is kept whole
    enough = max(10, 0.2 * kept.score)
    if around and kept.parent:  # beside a marked article, short parts are notices and the like
        leave_out_weak(kept.parent, kept, enough)
        return "\n".join(blocks(kept.parent))
    while kept.parent is not None:
        leave_out_links(kept.parent, kept, enough)
        kept = kept.parent
    return "\n".join(blocks(kept))


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Columns `page_id`, `url` and `text`, the main text of each page. Null pages have an empty text. Repeated rows stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    rows = pages.select(pages[key].cast("long").alias("page_id"), pages[url].alias("url"), pages[html].alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string")
