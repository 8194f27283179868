"""Main text of web pages by composite text density.

Every node of a page gets its characters per tag, lowered for text inside
links.  The densities of a node's children are added up, and the node with the
largest sum is where the article is.  The lowest density on the way from the
body to that node is the threshold: parts beside the node that are at least
as dense, such as a heading block, belong to the article too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
_DROPPED = frozenset(
    "head script style noscript template nav footer aside button select textarea input iframe object svg canvas dialog menu label fieldset".split()
)
_BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: What an opening tag closes first, up to the nearest of the listed containers.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
_CONTAINERS = frozenset("div article section main body td th li blockquote figure table button".split())
#: Parts of class, id or role names that mark menus, notices, adverts, side columns and comments.
_COMMENTS = r"comments?|commentlist|disqus|respon[ds]e?s?|replies|reply"
_NOISE = (
    rf"(?:ad|ads|adv|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|newsletter|subscri\w+|signup|sidebar|side|widget|nav\w*|menu\w*|"
    rf"breadcrumbs?|footer|masthead|topbar|toolbar|{_COMMENTS}|share|sharing|social|related|recommend\w*|popup|modal|login|search|"
    r"complementary|contentinfo|dialog|navigation|hidden|sr[_-]only)"
)
#: Parts that say nothing about what an element holds; any other part, as in content-sidebar-wrap, makes the name a layout's.
_PLAIN = r"(?:site|page|main|top|bottom|left|right|primary|secondary|box|wrap|wrapper|container|inner|outer|area|block|section|list|items?|links?|bar|unit|slot|form|posts?|buttons?|icons?|title|text|body|\d+)"
_NOISE_NAME = re.compile(rf"(?:{_PLAIN}[_-]+)*{_NOISE}(?:[_-]+(?:{_NOISE}|{_PLAIN}))*")
_COMMENTS_NAME = re.compile(rf"(?:{_PLAIN}[_-]+)*(?:{_COMMENTS})(?:[_-]+(?:{_NOISE}|{_PLAIN}))*")


@lru_cache(10_000)
def _named(marks: str) -> str:
    """What the names of an element say: "comments", "noise" or nothing."""
    names = marks.split()
    if any(map(_COMMENTS_NAME.fullmatch, names)):
        return "comments"
    return "noise" if any(map(_NOISE_NAME.fullmatch, names)) else ""


#: What stands in the head of a page.
_HEAD = frozenset({"html", "head", "base", "link", "meta", "title", "script", "style", "noscript", "template"})


class _Node:
    __slots__ = ("tag", "parent", "children", "skip", "noise", "held", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: _Node | None, skip: bool, noise: str = ""):
        self.tag, self.parent, self.skip, self.noise = tag, parent, skip, noise
        self.children: list[_Node | str] = []
        self.held = self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class _Tree(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Node("html", None, False)
        self.nodes = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _HEAD:
            self._leave_head()
        if tag in ("html", "body"):
            return
        if tag in _BLOCKS:
            self._close({"p"}, _CONTAINERS)
        if tag in _CLOSES:
            self._close(*_CLOSES[tag])
        names = dict(attrs)
        marks = " ".join(str(names.get(k) or "") for k in ("class", "id", "role")).lower()
        hidden = "hidden" in names or "display:none" in (names.get("style") or "").replace(" ", "")
        inside = self.at
        header = tag == "header" and not self._within({"article", "main"})
        skip = inside.skip or tag in _DROPPED or tag == "title" or hidden or header
        node = _Node(tag, inside, skip, _named(marks) or ("noise" if tag == "form" else ""))
        inside.children.append(node)
        self.nodes.append(node)
        if tag not in _VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        before = self.at
        self.handle_starttag(tag, attrs)
        # Only drawings and formulas have elements that end at once; in HTML the slash says nothing.
        if self.at is not before and self._within({"svg", "math"}):
            self.at = self.at.parent

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, frozenset() if tag in _BLOCKS else _CONTAINERS)

    def _leave_head(self) -> None:
        """A head ends without an end tag when something comes that it cannot hold."""
        if self.at.tag == "head":
            self.at = self.at.parent

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._leave_head()
        if not self.at.skip:
            self.at.children.append(data)

    def _within(self, tags: set[str]) -> bool:
        node = self.at
        while node and node.tag not in tags:
            node = node.parent
        return node is not None

    def _close(self, tags: set[str], stop: Iterable[str]) -> None:
        """Leave the nearest open element of ``tags``, unless one of ``stop`` is nearer."""
        node = self.at
        while node.parent and node.tag not in tags:
            if node.tag in stop:
                return
            node = node.parent
        if node.parent:
            self.at = node.parent


def _leave_out_noise(nodes: list[_Node]) -> None:
    """Skip forms and elements with the names of noise, unless the article is inside.

    It is inside if they hold the longest main or article element or, on a page
    without one, most of the text.  Comments may well be longer than the
    article, so their length says nothing.
    """
    noisy = [n for n in nodes if n.noise and not n.skip and n.tag not in ("article", "main")]
    if not noisy:
        return
    for node in reversed(nodes):
        if not node.skip:
            node.held = sum(len(c.strip()) if isinstance(c, str) else c.held for c in node.children)
            if node.noise == "comments" and node.tag not in ("article", "main"):
                node.held = 0
    marked = [n for n in nodes if n.tag == "main" and n.held] or [n for n in nodes if n.tag == "article" and n.held and not n.noise]
    around = [(n.held, _noise_around(n)) for n in marked]
    around = [(held, way) for held, way in around if all(n.noise != "comments" for n in way)] or around
    # With the longest article outside, those inside noise are teasers.
    opened = {id(n) for _, way in around for n in way} if around and max(around, key=lambda a: a[0])[1] else set()
    for node in noisy:
        node.skip = id(node) not in opened and (bool(marked) or 2 * node.held <= nodes[0].held)
    for node in nodes[1:]:
        node.skip = node.skip or node.parent.skip


def _noise_around(node: _Node) -> list[_Node]:
    found = []
    while node := node.parent:
        if node.noise and node.tag not in ("article", "main"):
            found.append(node)
    return found


def _measure(nodes: list[_Node]) -> None:
    """Densities and their sums, children before parents."""
    for node in reversed(nodes):
        if node.skip:
            continue
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child.strip())
            elif not child.skip:
                node.chars += child.chars
                node.tags += child.tags + 1
                node.link_chars += child.chars if child.tag == "a" else child.link_chars
                node.link_tags += child.link_tags + (child.tag == "a")
    body = nodes[0]
    linked_share = max(1, body.link_chars) / max(1, body.chars)
    for node in reversed(nodes):
        if node.skip or not node.chars:
            continue
        tags, links, link_tags = max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
        base = math.log(node.chars / max(1, node.chars - links) * links + linked_share * node.chars + math.e)
        node.density = node.chars / tags * math.log(max(1.0, node.chars / links * tags / link_tags) + 1) / math.log(base + 1)
        node.total = sum(c.density for c in node.children if not isinstance(c, str))


def _blocks(roots: list[_Node]) -> list[str]:
    """Text of the block elements in page order, white space collapsed."""
    found, open_text = [], []

    def flush() -> None:
        if text := " ".join("".join(open_text).split()):
            found.append(text)
        open_text.clear()

    todo: list[_Node | str | None] = list(reversed(roots))
    while todo:
        item = todo.pop()
        if item is None:
            flush()
        elif isinstance(item, str):
            open_text.append(item)
        elif item.tag == "br":
            open_text.append(" ")
        elif not item.skip:
            if item.tag in _BLOCKS:
                flush()
                todo.append(None)
            todo.extend(reversed(item.children))
    flush()
    return found


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by an empty line; empty if there is none."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    _leave_out_noise(tree.nodes)
    _measure(tree.nodes)
    best = max((n for n in tree.nodes if not n.skip), key=lambda n: n.total)
    if not best.total:
        return "\n\n".join(_blocks([tree.root]))
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    # Beside the way up to the body, dense parts and headings belong to the article.
    keep = best
    for above in path[1:]:
        others = [c for c in above.children if not isinstance(c, str) and c is not keep and not c.skip and c.chars]
        if any(c.density >= threshold or c.tag in ("h1", "h2", "header") for c in others) or above.tag in ("article", "main"):
            keep = above
        elif others:
            break
    return "\n\n".join(_blocks([keep]))


def _extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text and n_chars (code points).  A null or blank page has an empty text."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return pages.mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")
