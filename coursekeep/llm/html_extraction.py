"""Main text extraction from web pages by scoring DOM nodes. Requires no shuffle.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
decreasing weight. A container's score is discounted by its link density. The highest-scoring
container is kept, along with any siblings that score well or are plain text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursekeep.llm.batches import apply_text_udf

# Tags grouped by their role in a page, following the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd pre blockquote figcaption caption".split()
)
GROUPING_TAGS = frozenset("ul ol dl thead tbody tfoot tr figure hgroup".split())
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
CONTAINER_TAGS = frozenset(
    "html body main article section div center table td th address details summary fieldset".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | GROUPING_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_TEXT_TAGS = frozenset("""
    title script style noscript template iframe object audio video svg canvas
    button select datalist textarea
    """.split())
# Section and table headings. These are not page headers, even with a "header" hint.
SUBHEAD_TAGS = frozenset("h2 h3 h4 h5 h6 thead tr th".split())
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes a <p>.
IMPLICITLY_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
IMPLICITLY_CLOSED_BY |= {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Hint words in an element's class, id or role that indicate its purpose.
CONTENT_WORDS = frozenset("article content entry main post story".split())
COMMENT_WORDS = frozenset(
    "comment comments discussion disqus replies reply respond".split()
)
BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related share sidebar signup social sponsor
    sponsored subscribe widget
    """.split())

# Fraction of a paragraph's score added to its container and to each successive ancestor.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
MIN_PARAGRAPH_CHARS = 25
CONTENT_BONUS = 10
SIBLING_SCORE_RATIO = 0.2
MENU_LINK_DENSITY = 0.75

_HINT_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Return page_id, url, text (the ``main_text`` of the full html) and n_chars for each row.

    Null html and boilerplate-only pages produce empty text. Pages may be long, deeply nested or
    truncated. Ties go to the first container. Duplicate rows and rows with a null id or url are
    preserved. Other columns are ignored, and empty input produces empty output.
    """
    texts = pages.select(
        "page_id", "url", apply_text_udf(main_text, pa.string(), "html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def main_text(html: str) -> str:
    """Extract the text without markup or boilerplate: one line per block, whitespace collapsed."""
    page = _Page(html)
    _exclude_boilerplate(page.nodes)
    blocks = [block for block in page.blocks if not block.node.dropped]
    _compute_node_stats(page.nodes, blocks)
    for block in blocks:
        _propagate_score(block)
    candidates = [node for node in page.nodes if node.score > 0]
    if not candidates:
        return ""
    best = max(candidates, key=lambda node: node.score)
    root = _find_content_root(best)
    for node in page.nodes:
        is_sibling = node.parent is root.parent and _is_content_sibling(
            node, root, best.score
        )
        is_content_child = (
            node.parent is not None and node.parent.kept and not node.is_menu
        )
        node.kept = node is root or is_sibling or is_content_child
    return "\n".join(block.text for block in blocks if block.node.kept)


@dataclass(eq=False)
class _Node:
    """A block element or an element with a boilerplate hint, with text stats for its subtree."""

    tag: str
    parent: _Node | None
    hints: frozenset[str] = frozenset()
    article: _Node | None = None
    holds_article: bool = False
    holds_headline: bool = False
    dropped: bool = False
    kept: bool = False
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return min(self.link_chars / max(self.chars, 1), 1.0)

    @property
    def is_menu(self) -> bool:
        is_text = self.tag in PARAGRAPH_TAGS or self.tag in ("td", "th", "tr")
        return not is_text and self.link_density > MENU_LINK_DENSITY

    @property
    def score(self) -> float:
        if not self.points or self.is_menu:
            return 0.0
        has_content_hint = self.tag in CONTENT_WORDS or not self.hints.isdisjoint(
            CONTENT_WORDS
        )
        return (self.points + CONTENT_BONUS * has_content_hint) * (
            1 - self.link_density
        )


@dataclass
class _Block:
    node: _Node
    text: str
    link_chars: int


class _Page(HTMLParser):
    """Parser that collects nodes and text blocks in document order. Tolerates missing end tags."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.nodes = [_Node("page", None)]
        self.blocks: list[_Block] = []
        # Stack of open elements: (tag, node that owns its text, whether its text is skipped).
        self._open = [("", self.nodes[0], False)]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self.feed(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
        # Flush the remaining input as text, unless the page is truncated inside a tag or comment.
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        self._end_block()
        _compute_node_stats(self.nodes, self.blocks)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
            return
        self._close_implied(tag)
        _, node, skip = self._open[-1]
        hints, hidden = _read_attributes(
            attrs, not HEADING_TAGS.isdisjoint((tag, node.tag))
        )
        is_boilerplate = not hints.isdisjoint(BOILERPLATE_WORDS)
        skip = (
            skip
            or hidden
            or tag in NON_TEXT_TAGS
            or (is_boilerplate and tag in ("span", "a"))
        )
        if not skip and (tag in BLOCK_TAGS or is_boilerplate):
            self._end_block()
            node = _Node(tag, node, hints, node.article)
            node.article = node if tag == "article" else node.article
            self.nodes.append(node)
        self._open.append((tag, node, skip))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            if self._open[-1][1] is not self._open[-2][1]:
                self._end_block()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._texts.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The standard parser may raise on it."""
        return self.parse_bogus_comment(start, report)

    def _close_implied(self, tag: str) -> None:
        if tag == "a" and self._open[-1][0] == "a":
            self.handle_endtag("a")
        elif tag in BLOCK_TAGS and not self._open[-1][2]:
            while (
                open_tag := self._open[-1][1].tag
            ) == "p" or open_tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.handle_endtag(open_tag)

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(_Block(self._open[-1][1], text, self._link_chars))
            self._texts, self._link_chars = [], 0


def _read_attributes(
    attrs: list[tuple[str, str | None]], in_heading: bool
) -> tuple[frozenset[str], bool]:
    """Return the hint words and hidden flag. Heading ids just repeat the text, so are ignored."""
    words, hidden = [], False
    for name, value in attrs:
        if value and (name in ("class", "role") or (name == "id" and not in_heading)):
            words += _HINT_WORD.findall(value)
        elif name == "hidden" or (
            name == "style" and value and _HIDDEN_STYLE.search(value)
        ):
            hidden = True
    return frozenset(map(str.lower, words)), hidden


def _compute_node_stats(nodes: list[_Node], blocks: list[_Block]) -> None:
    for node in nodes:
        node.chars = node.link_chars = 0
    for block in blocks:
        block.node.chars += len(block.text)
        block.node.link_chars += block.link_chars
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.holds_article |= node.holds_article or node.tag == "article"
        node.parent.holds_headline |= node.holds_headline or node.tag in ("main", "h1")


def _exclude_boilerplate(nodes: list[_Node]) -> None:
    """Mark menus, ads, comments and other boilerplate as dropped, except main content wrappers."""
    for node in nodes[1:]:
        markers = node.hints & BOILERPLATE_WORDS | BOILERPLATE_TAGS & {node.tag}
        is_headline = markers == {"header"} and (
            node.article is not None or node.tag in SUBHEAD_TAGS
        )
        has_content_hint = not node.hints.isdisjoint(CONTENT_WORDS)
        may_be_content = has_content_hint and not nodes[0].holds_article
        contains_content = node.holds_article or node.holds_headline or may_be_content
        is_wrapper = contains_content and node.chars > nodes[0].chars / 2
        is_post = node.tag == "article" and has_content_hint
        is_boilerplate = bool(markers) and not (is_headline or is_wrapper or is_post)
        is_comment = not (node.hints.isdisjoint(COMMENT_WORDS) or node.holds_headline)
        is_removable = node.tag not in ("html", "body", "main")
        node.dropped = node.parent.dropped or (
            is_removable and (is_boilerplate or is_comment)
        )


def _propagate_score(block: _Block) -> None:
    length, node = len(block.text), block.node
    commas = sum(
        map(
            block.text.count,
            ",\N{FULLWIDTH COMMA}\N{IDEOGRAPHIC COMMA}\N{ARABIC COMMA}",
        )
    )
    score = min(length / MIN_PARAGRAPH_CHARS, 1) ** 2 + commas + min(length / 100, 3)
    for weight in ANCESTOR_SCORE_WEIGHTS:
        while node.tag in PARAGRAPH_TAGS or node.tag in GROUPING_TAGS:
            node = node.parent
        node.points += score * weight
        if (node := node.parent) is None:
            return


def _find_content_root(node: _Node) -> _Node:
    """Return the node's enclosing article, or else its outermost wrapper that adds no text."""
    if node.article is not None:
        return node.article
    while node.parent is not None and node.parent.chars == node.chars:
        node = node.parent
    return node


def _is_content_sibling(node: _Node, root: _Node, best_score: float) -> bool:
    """Check whether a sibling continues the content. An article element is assumed complete."""
    if root.tag == "article" and node.tag != "article":
        return False
    if node.tag in PARAGRAPH_TAGS or node.tag in GROUPING_TAGS or node.tag == "table":
        return node.link_density < 0.25
    matches_root = bool(node.hints) and (node.tag, node.hints) == (root.tag, root.hints)
    return node.score >= SIBLING_SCORE_RATIO * best_score or (
        matches_root and node.score > 0
    )
