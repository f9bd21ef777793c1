"""The main text of web pages, by text density.

Every element of a page is rated by its characters for each tag, less where
the text is links. The element whose children have the highest ratings in sum
lies in the article, which reaches as far as other text stands beside it. Further
elements belong to it if they are at least as dense as the thinnest element
between the article and the body. So does the page's main heading, however short.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that end an open paragraph, item or cell of the same kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("article aside body div footer header main nav ol section table td th ul".split())
#: Never part of an article.
DROPPED = frozenset("head script style noscript template nav footer aside form button select textarea iframe svg "
                    "canvas object dialog menu".split())
#: The same, by a word of the class, id or role.
NAMES = (r"ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|comment-?list|complementary|"
         r"consent|contentinfo|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|"
         r"popup|promo|promoted|related|replies|respond|share|sharing|sidebar|sidenav|signup|social|sponsored|sponsor|"
         r"subscribe|toolbar|widget")
DROPPED_NAMES = re.compile(rf"(?:^|\s|(?<!\bno)(?<!\bhas)(?<!\bwith)[_-])(?:{NAMES})s?(?:$|[\s_\d-])", re.IGNORECASE)
#: Inside an article other words may stand beside these only if they say where or how the part is shown.
SHOWN_AS = "area|bar|block|bottom|box|button|container|form|icon|inline|inner|item|left|link|list|main|outer|page|panel|post|right|row|section|site|slot|top|unit|wrap|wrapper"
DROPPED_INSIDE = re.compile(rf"(?:^|\s)(?:(?:{SHOWN_AS})s?[_-]+)*(?:{NAMES})s?(?:[_-]+(?:{NAMES}|{SHOWN_AS}|\d+)s?)*(?:$|\s)", re.IGNORECASE)
#: Elements that hold a whole article, if a page has them.
ARTICLES = ("article", "main")
SPACE = re.compile(r"\s+")


class _Node:
    __slots__ = ("tag", "parent", "children", "dropped", "chars", "tags", "link_chars", "link_tags", "density", "total", "marked")

    def __init__(self, tag: str, parent: _Node | None, dropped: bool) -> None:
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.children: list[_Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0
        self.marked = False


class _Page(HTMLParser):
    """The elements of a page, and its text in pieces of (element, text, number of the block)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.node = _Node("html", None, False)
        self.nodes = [self.root]
        self.pieces: list[tuple[_Node, str, int]] = []
        self.block = 0

    def _close(self, tags: set[str]) -> None:
        """End the nearest open element of the given kinds, unless another container lies between."""
        node = self.node
        while node.parent is not None:
            if node.tag in tags:
                self.node = node.parent
                return
            if node.tag in SCOPES:
                return
            node = node.parent

    def _in_article(self) -> bool:
        node = self.node
        while node is not None and node.tag not in ARTICLES:
            node = node.parent
        return node is not None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.block += 1
            self._close({"p"})
        if tag in SIBLINGS:
            self._close(SIBLINGS[tag])
        if tag == "br":
            self.pieces.append((self.node, " ", self.block))
        if tag in VOID or tag in ("html", "body") and any(n.tag == tag for n in self.nodes[1:3]):
            return
        names = [value for key, value in attrs if value and key in ("class", "id", "role")]
        named = any(map(DROPPED_NAMES.search, names)) and (not self._in_article() or any(map(DROPPED_INSIDE.search, names)))
        hidden = any(key == "hidden" or key == "aria-hidden" and value == "true" for key, value in attrs)
        dropped = (self.node.dropped or tag in DROPPED or hidden or tag == "header" and not self._in_article()
                   or named and tag not in ("html", "body", "article", "main", "h1"))
        node = _Node(tag, self.node, dropped)
        self.node.children.append(node)
        self.nodes.append(node)
        self.node = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        node = self.node
        while node.parent is not None and node.tag != tag:
            node = node.parent
        if node.parent is not None:
            self.node = node.parent

    def handle_data(self, data: str) -> None:
        if not self.node.dropped:
            self.pieces.append((self.node, data, self.block))


def _rate(page: _Page) -> None:
    """Set each element's density, and the sum over its children."""
    for node, text, _ in page.pieces:
        size = len(text) - text.count(" ")
        node.chars += size
        if node.tag == "a":
            node.link_chars += size
    for node in reversed(page.nodes):
        above = node.parent
        if above is None or node.dropped:
            continue
        is_link = node.tag == "a"
        above.chars += node.chars
        above.tags += node.tags + 1
        above.link_chars += node.chars if is_link else node.link_chars
        above.link_tags += node.link_tags + is_link
    whole = page.root
    for node in reversed(page.nodes):
        if node.chars and not node.dropped:
            tags, links = max(1, node.tags), max(1, node.link_chars)
            base = math.log(node.chars / max(1, node.chars - node.link_chars) * node.link_chars
                            + whole.link_chars / max(1, whole.chars) * node.chars + math.e)
            scale = math.log(node.chars / links * tags / max(1, node.link_tags) + 1) / math.log(base + 1)
            node.density = node.chars / tags * scale
            if node.parent is not None:
                node.parent.total += node.density


def _densest(node: _Node) -> _Node:
    """The element with the highest sum of child densities at or below ``node``."""
    best, todo = node, [node]
    while todo:
        current = todo.pop()
        if current.total > best.total:
            best = current
        todo += [c for c in current.children if c.chars and not c.dropped]
    return best


def _whole(part: _Node) -> _Node:
    """The element with the whole article of which ``part`` is the densest piece.

    That is the nearest ``article`` or ``main``, or else the highest element in
    which other text, not just links, stands beside the part. The body counts
    only if the article's own sections or paragraphs lie in it.
    """
    whole = node = part
    while node.parent is not None and node.tag not in ARTICLES:
        beside = [c for c in node.parent.children if c is not node and not c.dropped and 3 * c.link_chars < c.chars]
        if node.parent.tag in ("html", "body"):
            return node.parent if node.tag in ("section", "p") and any(c.tag == node.tag for c in beside) else whole
        whole = node.parent if beside else whole
        node = node.parent
    return node if node.tag in ARTICLES else whole


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one on each line."""
    page = _Page()
    page.feed(html or "")
    page.close()
    if not any(text.strip() for _, text, _ in page.pieces):
        return ""
    _rate(page)
    article = _densest(page.root)
    threshold, above = article.density or math.inf, article.parent
    while above is not None and above.parent is not None:
        threshold, above = min(threshold, above.density), above.parent
    whole = _whole(article)
    for node in [whole] if whole is article or whole.tag in ARTICLES else [c for c in whole.children if 2 * c.link_chars <= c.chars]:
        node.marked = True
    todo = [page.root]
    while todo:
        node = todo.pop()
        if node.marked:
            continue
        if node.tag == "h1" or node.density >= threshold and not any(c.chars for c in node.children):
            node.marked = True
        todo += [c for c in node.children if c.chars and not c.dropped]
    for node in page.nodes:  # parents come first
        node.marked = node.marked or node.parent is not None and node.parent.marked
    blocks: dict[int, list[str]] = {}
    for node, text, block in page.pieces:
        if node.marked:
            blocks.setdefault(block, []).append(text)
    lines = (SPACE.sub(" ", "".join(parts)).strip() for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(html: Column) -> Column:
    """The main text of a page's whole HTML.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out, character references are decoded,
    and each block is one line. A null or empty page, or one without an
    article, gives an empty text. Broken markup is read as browsers do, as far
    as open elements are concerned.
    """
    @F.udf("string", useArrow=True)
    def extract(value: str | None) -> str:
        return main_text(value)

    return extract(html)
