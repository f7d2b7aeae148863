"""Parse an HTML page into an outline of block-level elements and their text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from xxhash import xxh64_intdigest

# HTML tags, grouped by their effect on text flow.
REGION_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
LIST_TAGS = frozenset("dl menu ol table ul".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    REGION_TAGS
    | LIST_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote caption dd details dialog dt fieldset figcaption figure hgroup legend li p"
        " pre summary tbody tfoot th thead tr".split()
    )
)
BREAK_TAGS = frozenset({"br", "hr"})
EMPTY_TAGS = frozenset(
    "area base col embed head html img input link meta source track wbr".split()
)
CONTROL_TAGS = frozenset("audio button canvas object select svg template video".split())

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ADVERT_WORDS = frozenset("ad ads advert advertisement adverts sponsored".split())
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share
    sidebar social sponsor subscribe""".split()
)
COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())
ARTICLE_WORDS = frozenset("article entry intro lead lede post standfirst story".split())

# Generic layout and position words, ignored when checking a label for boilerplate.
LAYOUT_WORDS = ARTICLE_WORDS | frozenset(
    """area articles bar block body bottom box button buttons container content inline inner item
    left link links list main page panel posts reader right section site slot stories text thread
    top unit user widget wrap wrapper""".split()
)

# Modifier classes such as "has-sidebar" and "comments-open" describe an element's state, not its role.
MODIFIER_CLASS_PATTERN = re.compile(
    "(has|with|no|tag|category)[-_]|.*[-_](open|closed|enabled|disabled)$"
)

# Element categories. HINT is for labels such as "related-work", where only some words indicate
# boilerplate. A FRAME is boilerplate unless it contains the article.
CONTENT, PART_OF_ARTICLE, HINT, FRAME, NEVER_CONTENT = range(5)

MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*+>?
           | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|hidden|style", re.IGNORECASE)
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Element(NamedTuple):
    """A block-level element. The page root has index 0, and parents precede their children."""

    token: int
    """Hash of the host and element path, identifying the element's role across the host's pages."""
    tag: str
    parent: int
    region: int
    """Index of the nearest ancestor, or the element itself, that can contain an article."""
    depth: int
    mark: int


class Block(NamedTuple):
    """Text between two block boundaries."""

    token: int
    """Hash of the text and its element's token."""
    element: int
    text: str
    plain_chars: int
    """Character count, excluding link text."""


class _OpenElement(NamedTuple):
    tag: str
    element: int
    in_link: bool
    muted: bool


class Outline:
    """A page's elements and blocks in document order. Malformed markup is parsed as in a browser."""

    def __init__(self, host: str, page: str) -> None:
        self.elements = [Element(_hash_path_step(0, host), "", 0, 0, 0, CONTENT)]
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", 0, False, False)]
        self._open: Counter[str] = Counter()
        self._nameless: Counter[int] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

        position = 0
        for match in MARKUP_PATTERN.finditer(page):
            if match.start() > position:
                self._text(page[position : match.start()])
            position = match.end()
            _, closing_slash, tag, attributes = match.groups()
            if tag and (tag := tag.lower()) not in EMPTY_TAGS:
                if tag in BREAK_TAGS:
                    self._end_block()
                elif closing_slash:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
        self._text(page[position:])
        self._end_block()

    def sums_below(self, values: Iterable[tuple[int, float]]) -> list[float]:
        """Sum the ``(element index, value)`` pairs over each element's subtree, including itself."""
        sums = [0] * len(self.elements)
        for index, value in values:
            sums[index] += value
        for index in range(len(sums) - 1, 0, -1):
            sums[self.elements[index].parent] += sums[index]
        return sums

    def inherited(self, flags: Iterable[bool]) -> list[bool]:
        """Return, for each element, whether the flag is set on it or any of its ancestors."""
        propagated = list(flags)
        for index, element in enumerate(self.elements):
            propagated[index] = propagated[index] or propagated[element.parent]
        return propagated

    def ancestors(self, index: int) -> set[int]:
        """Return the indices of an element and all its ancestors."""
        indices = {index}
        while index:
            indices.add(index := self.elements[index].parent)
        return indices

    def _text(self, raw: str) -> None:
        current = self._stack[-1]
        if not current.muted:
            self._pieces.append(text := _unescape(raw))
            self._link_chars += current.in_link and len(text)

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._stack[-1].element
            block_hash = _hash_path_step(self.elements[element].token, f" {text}")
            self.blocks.append(
                Block(block_hash, element, text, max(0, len(text) - self._link_chars))
            )
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        in_article = bool(self._open.get("article") or self._open.get("main"))
        name, category = _classify_element(tag, attributes, in_article)
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close("p")
            for end_tag in IMPLIED_END_TAGS.get(tag, ()):
                if self.elements[self._stack[-1].element].tag == end_tag:
                    self._close(end_tag)
            _, parent_index, in_link, skip_text = self._stack[-1]
            self._stack.append(
                _OpenElement(tag, len(self.elements), in_link, skip_text)
            )
            self.elements.append(self._element(tag, name, category, parent_index))
        elif attributes.endswith("/") and tag != "a":
            return
        else:
            _, element, in_link, skip_text = self._stack[-1]
            is_link = tag == "a" and "href" in attributes.lower()
            is_excluded = tag in CONTROL_TAGS or category == NEVER_CONTENT
            self._stack.append(
                _OpenElement(tag, element, in_link or is_link, skip_text or is_excluded)
            )
        self._open[tag] += 1

    def _element(
        self, tag: str, name: str, category: int, parent_index: int
    ) -> Element:
        if not name and tag in ("div", "td"):
            # An unnamed region can only be identified by its position among its siblings.
            self._nameless[parent_index] += 1
            name = str(self._nameless[parent_index])
        parent = self.elements[parent_index]
        region = len(self.elements) if tag in REGION_TAGS else parent.region
        path_hash = _hash_path_step(parent.token, f"{tag}.{name}")
        return Element(path_hash, tag, parent_index, region, parent.depth + 1, category)

    def _close(self, tag: str) -> None:
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            if self._stack[-1].tag in BLOCK_TAGS:
                self._end_block()
            self._open[self._stack.pop().tag] -= 1


def _hash_path_step(parent_hash: int, step: str) -> int:
    return xxh64_intdigest(step.encode(), parent_hash) >> 1


def _unescape(raw: str) -> str:
    # Very long numeric references can exceed Python's int parsing limit and are invalid anyway.
    return html.unescape(re.sub("&#[0-9]{99,};?", "�", raw)) if "&" in raw else raw


def _classify_element(tag: str, attributes: str, in_article: bool) -> tuple[str, int]:
    """Return the element's name (first class, id or role, minus multi-digit numbers) and category."""
    name, categories = "", [CONTENT]
    if tag != "body" and RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in ATTRIBUTE_PATTERN.findall(attributes)
        }
        labels = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
        name = re.sub("[0-9]{2,}", "", labels[0]) if labels else ""
        if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
            " ", ""
        ):
            return name, NEVER_CONTENT
        categories += [
            _classify_label(tag, label, in_article)
            for label in labels
            if not MODIFIER_CLASS_PATTERN.match(label)
        ]
    # An article's header contains its headline, so it is not boilerplate.
    is_article_header = tag == "header" and (
        in_article or PART_OF_ARTICLE in categories
    )
    return name, max(
        *categories,
        FRAME if tag in BOILERPLATE_TAGS and not is_article_header else CONTENT,
    )


def _classify_label(tag: str, label: str, in_article: bool) -> int:
    """Classify a class, id or role. Heading and inline labels name a topic, so only ads are flagged."""
    words = {word.lower() for word in NAME_WORD_PATTERN.findall(label)}
    keywords = (
        words
        - LAYOUT_WORDS
        - ({"header"} if in_article or words & ARTICLE_WORDS else set())
    )
    if tag in HEADING_TAGS or tag not in BLOCK_TAGS:
        return NEVER_CONTENT if keywords and keywords <= ADVERT_WORDS else CONTENT
    if not keywords & (BOILERPLATE_WORDS | COMMENT_WORDS):
        return PART_OF_ARTICLE if words & ARTICLE_WORDS and not keywords else CONTENT
    if keywords - BOILERPLATE_WORDS - COMMENT_WORDS:
        return HINT
    return NEVER_CONTENT if keywords & COMMENT_WORDS else FRAME
