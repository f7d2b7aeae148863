"""Extract a page's article blocks using the slot roles in its host's template.

The *main region* is where the host places its prose. Everything inside it is kept except fixed
text, slots that rotate through a small set of texts, and boilerplate. If it contains the headline
or a run of paragraphs, it is treated as the whole article and adjacent slots as page layout.
Otherwise the article extends into the adjacent prose slots.

A page without a template is handled the same way, using only its own text and markup. A single
page is not enough to identify layout slots, so adjacent prose is always kept in that case.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from cartferry.llm.markup import (
    FRAME,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    HINT,
    LIST_TAGS,
    NEVER_CONTENT,
    PART_OF_ARTICLE,
    Block,
    Outline,
)

# Template token roles. A record is a repeating unit, such as a comment. A labelled slot starts
# with the same word on every page, and a rotating slot draws its content from a small set of
# texts.
PROSE = "prose"
MENU = "menu"
RECORD = "record"
LABELLED = "labelled"
ROTATING = "rotating"
FIXED_TEXT = "fixed text"

# The main region is the innermost one that exceeds this fraction of the page's prose score.
# Characters are weighted up inside an <article>, down inside a record or an element with a
# boilerplate-like name, and close to zero in fixed text.
MAIN_CONTENT_RATIO = 0.6
ARTICLE_WEIGHT = 8.0
RECORD_WEIGHT = 0.15
NAMED_WEIGHT = 0.3
FIXED_WEIGHT = 0.05

# Link density above which a list or region is classified as a menu.
MENU_RATIO = 0.7

# Fixed text in these elements is kept because it labels the surrounding article content.
LABEL_TAGS = HEADING_TAGS | frozenset("caption dt li td th".split())

# Template entries keyed by token.
Template = dict[int, dict]


def main_text(page: Outline, template: Template) -> str:
    """Return the text of the page's article blocks, joined by newlines."""
    return "\n".join(block.text for block in _PageLayout(page, template).article())


class _PageLayout:
    """Layout analysis of one page against its host's template.

    List attributes are indexed by element; positions are indices into ``page.blocks``.
    """

    def __init__(self, page: Outline, template: Template) -> None:
        self.page, self.template = page, template
        self.entries = [template.get(element.token, {}) for element in page.elements]
        self.plain = page.sums_below(
            (block.element, block.plain_chars) for block in page.blocks
        )
        self.whole = page.sums_below(
            (block.element, len(block.text)) for block in page.blocks
        )
        self.runs = page.sums_below(
            enumerate(entry.get("repeats", 0) for entry in self.entries)
        )
        self.furniture = self._furniture(
            i for i, entry in enumerate(self.entries) if entry
        )
        self.main, self.is_copy = self._main_region()
        self.around = page.ancestors(self.main)
        self.furniture = self._furniture(self.around)
        self.in_main = page.inherited(
            index == self.main for index in range(len(page.elements))
        )

    def article(self) -> list[Block]:
        blocks, excluded = self.page.blocks, self._apart()
        eligible = [
            not excluded[block.element] and self._is_free(block) for block in blocks
        ]
        main_pos = [
            pos
            for pos, b in enumerate(blocks)
            if eligible[pos] and self.in_main[b.element]
        ]
        if not main_pos:
            return []
        first, last = main_pos[0], main_pos[-1]
        headline = self._headline(pos for pos in range(last + 1) if eligible[pos])
        if headline is not None and self._tag(blocks[headline]) == self._tag(
            blocks[first]
        ):
            headline = first
        in_scope = self._reach(headline)
        if headline is None:
            first = self._last_in_reach(range(first, -1, -1), eligible, in_scope)
        else:
            first = min(first, headline)
        last = self._last_in_reach(range(last, len(blocks)), eligible, in_scope)
        return [
            block
            for pos, block in enumerate(blocks[first : last + 1], first)
            if eligible[pos] or self._is_label(block) and not excluded[block.element]
        ]

    def _furniture(self, trusted_indices: Iterable[int]) -> list[bool]:
        """Flag boilerplate elements from the markup. The template can override a name match."""
        page, trusted = self.page, set(trusted_indices)
        content_tags = page.sums_below(
            enumerate(
                element.tag in ("article", "main", "h1") for element in page.elements
            )
        )

        def is_boilerplate(index: int, tag: str, mark: int) -> bool:
            if mark != FRAME or index in trusted and tag not in BOILERPLATE_TAGS:
                return mark == NEVER_CONTENT
            may_wrap = tag not in ("aside", "footer", "header", "nav")
            return not (
                may_wrap
                and content_tags[index]
                and 2 * self.plain[index] > self.plain[0]
            )

        return page.inherited(
            is_boilerplate(i, e.tag, e.mark) for i, e in enumerate(page.elements)
        )

    def _main_region(self) -> tuple[int, bool]:
        """Return the main region's index and whether nearly all of its text is fixed.

        A slot's score combines its text on this page with its average across the host's pages, so
        an article is found even when it is shorter than an adjacent ad.
        """
        page, elements = self.page, self.page.elements
        occurrences = Counter(element.token for element in elements)
        weights, variable, fixed = [1.0] * len(elements), [], []
        for index, (element, entry) in enumerate(
            zip(elements, self.entries, strict=True)
        ):
            weights[index] = 0.0 if self.furniture[index] else weights[element.parent]
            if entry.get("role") == RECORD:
                weights[index] *= RECORD_WEIGHT
            elif element.tag == "article":
                weights[index] = min(1.0, weights[index]) * ARTICLE_WEIGHT
            elif element.mark in (HINT, FRAME):
                weights[index] *= NAMED_WEIGHT
            avg_chars = entry.get("slot_chars", 0) / occurrences[element.token]
            variable.append((index, weights[index] * avg_chars))
        for block in page.blocks:
            element_score = block.element, weights[block.element] * block.plain_chars
            (fixed if block.token in self.template else variable).append(element_score)
        variable, fixed = page.sums_below(variable), page.sums_below(fixed)
        scores = [v + FIXED_WEIGHT * f for v, f in zip(variable, fixed, strict=True)]

        regions = [
            i
            for i, e in enumerate(elements)
            if e.region == i and occurrences[e.token] == 1
        ]
        main = 0
        for index in regions:
            if (
                scores[index] > MAIN_CONTENT_RATIO * scores[0]
                and elements[main].tag != "article"
            ):
                main = index
        # On boilerplate-heavy pages the article may score low; find it by headline and paragraphs.
        subregions = [
            i for i in regions[1:] if elements[elements[i].parent].region == main
        ]
        if subregions and self.template and elements[main].tag != "article":
            best_region = max(subregions, key=scores.__getitem__)
            headline = self._headline(
                pos
                for pos, block in enumerate(page.blocks)
                if block.token not in self.template
                and not self.furniture[block.element]
            )
            has_headline = headline is not None and best_region in self._ancestors_of(
                headline
            )
            direct_score = scores[main] - sum(scores[index] for index in subregions)
            if (
                has_headline
                and self.runs[best_region]
                and scores[best_region] > direct_score
            ):
                main = best_region
        return main, variable[main] < FIXED_WEIGHT * fixed[main]

    def _apart(self) -> list[bool]:
        """Flag the elements to exclude, regardless of where the article starts and ends."""
        page = self.page
        text_elements = (
            b.element for b in page.blocks if b.plain_chars and self.in_main[b.element]
        )
        first_text = next(text_elements, 0)
        is_article = page.elements[self.main].tag == "article"

        def is_excluded(index: int, tag: str, mark: int, role: str | None) -> bool:
            if index in self.around:
                return False
            is_container = tag in LIST_TAGS or page.elements[index].region == index
            is_menu = (
                is_container
                and self.plain[index] < (1 - MENU_RATIO) * self.whole[index]
            )
            is_layout = (
                mark == HINT or role not in (None, PROSE) and mark != PART_OF_ARTICLE
            )
            if not self.in_main[index]:
                return is_menu or is_layout
            # Keep the article's own links and tables, which follow its opening text.
            if tag in ("td", "table"):
                return False
            precedes_article = not is_article and (index < first_text or not self.main)
            return is_menu and precedes_article or role == ROTATING and not self.is_copy

        return page.inherited(
            self.furniture[i]
            or is_excluded(i, e.tag, e.mark, self.entries[i].get("role"))
            for i, e in enumerate(page.elements)
        )

    def _is_free(self, block: Block) -> bool:
        """Check whether a block is eligible as article content.

        Rejects fixed text, except within a main region that is nearly all fixed, and link-heavy
        blocks outside the main region, except an h1.
        """
        if self.in_main[block.element]:
            return self.is_copy or block.token not in self.template
        is_link = block.plain_chars < (1 - MENU_RATIO) * len(block.text)
        return block.token not in self.template and (
            not is_link or self._tag(block) == "h1"
        )

    def _is_label(self, block: Block) -> bool:
        return self.in_main[block.element] and self._tag(block) in LABEL_TAGS

    def _headline(self, positions: Iterable[int]) -> int | None:
        """Return the first of ``positions`` with an h1, falling back to an h2, then to None."""
        tags = ((self._tag(self.page.blocks[pos]), pos) for pos in positions)
        return min(
            (pair for pair in tags if pair[0] in ("h1", "h2")), default=(None, None)
        )[1]

    def _reach(self, headline: int | None) -> list[bool]:
        """Flag the elements that the article may extend into from the main region."""
        page = self.page
        containers = [
            i for i in self.around if page.elements[i].tag in ("article", "main")
        ]
        boundary = max(containers, default=0)
        in_bounds = page.inherited(
            index == boundary for index in range(len(page.elements))
        )
        if not self.entries[self.main] or headline is None and not self.runs[self.main]:
            return in_bounds
        ancestor = (
            self.main
            if headline is None
            else max(self.around & self._ancestors_of(headline))
        )
        # Use the lowest common ancestor of the headline and the main region as the article root,
        # unless it spans the whole page.
        article_root = ancestor if self.whole[ancestor] < self.whole[0] else self.main
        in_article = page.inherited(
            index == article_root
            or element.mark == PART_OF_ARTICLE
            and index not in self.around
            for index, element in enumerate(page.elements)
        )
        return [all(flags) for flags in zip(in_bounds, in_article, strict=True)]

    def _last_in_reach(
        self, positions: range, eligible: list[bool], in_scope: list[bool]
    ) -> int:
        """Return the last position in a run of eligible, in-scope blocks, skipping boilerplate."""
        last = positions[0]
        for pos in positions[1:]:
            element = self.page.blocks[pos].element
            if eligible[pos] and in_scope[element]:
                last = pos
            elif not self.furniture[element] and not self.in_main[element]:
                break
        return last

    def _ancestors_of(self, pos: int) -> set[int]:
        return self.page.ancestors(self.page.blocks[pos].element)

    def _tag(self, block: Block) -> str:
        return self.page.elements[block.element].tag
