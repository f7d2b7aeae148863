"""Extract the main text of web pages by inferring each host's template.

Based on Arasu and Garcia-Molina, "Extracting structured data from web pages" (2003).
A *token* is an element or a text block, identified by its path in the page. Its *occurrence
vector* holds its count on each page of the host.

1. Frequent tokens with the same vector form an *equivalence class*, produced by one template part.
2. A class is *valid* if its tokens are consistently ordered and it is nested in a valid class.
3. The nested valid classes form the template. Their text is fixed; all other text fills *slots*.
4. Each slot is assigned a role based on its content across the host's pages: prose, a menu,
   records, labelled text, or rotating text. ``articles`` uses these roles to extract the main text.

Each vector is stored as a hash aggregated page by page, so no task has to collect all pages of a
host. Only the host's frequent tokens are collected, and they number at most
``1 / min_page_fraction`` times the tokens of an average page.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cartferry.llm.arrays import Batches, split_batches, append_columns
from cartferry.llm.articles import (
    FIXED_TEXT,
    LABELLED,
    MENU,
    MENU_RATIO,
    PROSE,
    RECORD,
    ROTATING,
    Template,
    main_text,
)
from cartferry.llm.markup import LIST_TAGS, Outline
from cartferry.llm.reputation import url_host
from cartferry.llm.steps import materialize_and_cleanup, settle
from cartferry.operators.skew import salted_join

MIN_PAGES = 3
MIN_PAGE_FRACTION = 0.05

# Minimum fraction of a class's pages on which its tokens must appear in the same order.
MIN_ORDERED_FRACTION = 0.9

# With fewer pages than this, a slot's first word or content could match by chance.
MIN_EVIDENCE_PAGES = 5

# Width of the linear counting sketch, stored in one long, that estimates a slot's distinct texts.
SKETCH_BITS = 63

TAG_KINDS = dict.fromkeys(LIST_TAGS, "list") | {"p": "paragraph"}

OCCURRENCES_SCHEMA = """array<struct<
    token: bigint, parent: bigint, depth: int, kind: string, count: int, first: int, last: int,
    chars: bigint, plain_below: bigint, chars_below: bigint, opening: bigint, wording: bigint,
    page_wording: bigint>>"""
TEMPLATE_SCHEMA = """array<struct<
    token: bigint, class_id: bigint, outer_class_id: bigint, role: string, slot_chars: double,
    repeats: boolean>>"""
SLICE_BYTES = 1 << 21


def infer_templates(
    pages: DataFrame,
    min_pages: int = MIN_PAGES,
    min_page_fraction: float = MIN_PAGE_FRACTION,
) -> DataFrame:
    """Infer ``(host, template)`` from ``(url, html)`` for each host with at least ``min_pages``.

    A token is frequent if it occurs on at least ``min_pages`` pages and ``min_page_fraction`` of
    the host's pages. The template lists the tokens of the valid classes, each with its class,
    enclosing class, role, mean slot content length, and whether it is a paragraph that ``repeats``.
    URLs without a host are skipped.
    """

    def build() -> DataFrame:
        pages_with_host = (
            _select_with_host(pages).where("host != ''").select("host", "html")
        )
        compute_occurrences = partial(
            _compute_occurrences, _arrow_type(OCCURRENCES_SCHEMA)
        )
        # Materialize so that the generated page ids are stable.
        outlines = settle(
            pages_with_host.mapInArrow(
                compute_occurrences, f"host string, tokens {OCCURRENCES_SCHEMA}"
            ).withColumn("page", F.monotonically_increasing_id())
        )
        occurrences = outlines.select("host", "page", F.inline("tokens"))
        vectors = occurrences.groupBy("host", "token", "parent", "depth", "kind").agg(
            F.bit_xor(F.xxhash64("page", "count")).alias("class_id"),
            F.count("*").alias("pages"),
            *(
                F.sum(name).alias(name)
                for name in ("count", "chars", "plain_below", "chars_below")
            ),
            *(F.bit_or(name).alias(name) for name in ("wording", "page_wording")),
            (F.min("opening") == F.max("opening")).alias("has_label"),
        )
        host_counts = settle(
            outlines.groupBy("host").agg(F.count("*").alias("host_pages"))
        )
        recurring = vectors.where(F.col("pages") >= min_pages)
        recurring = salted_join(recurring, host_counts, "host", keys_like=outlines)
        frequent = settle(
            recurring.where(F.col("pages") >= min_page_fraction * F.col("host_pages"))
        )
        members = frequent.join(
            _find_ordered_classes(occurrences, frequent), "class_id", "left_semi"
        )
        template_type = _arrow_type(TEMPLATE_SCHEMA)

        def build_templates(tokens_by_host: pa.Array) -> pa.Array:
            return pa.array(
                [build_nested_template(tokens.as_py()) for tokens in tokens_by_host],
                template_type,
            )

        members_agg = F.collect_list(F.struct(*members.drop("host").columns)).alias(
            "members"
        )
        template = F.arrow_udf(build_templates, TEMPLATE_SCHEMA)("members").alias(
            "template"
        )
        return members.groupBy("host").agg(members_agg).select("host", template)

    return materialize_and_cleanup(build)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``(page_id, url, text, has_template)`` for each input row.

    ``templates`` are inferred from ``pages`` if not provided. Character references are decoded,
    whitespace within a block is collapsed to one space, and blocks are joined with newlines.
    Content explicitly marked up as a menu, header, footer, sidebar, notice, advert, form or comment
    is also removed. For a page without a template, only this markup and its own text are used. If
    regions tie on weight, neither is the main region. If headings tie, the headline is the one that
    starts the main region, falling back to the first.

    Pages are never truncated. Null or empty HTML yields empty text. Ids and URLs may be null.
    Duplicate rows are preserved, and an article is kept even if it appears on every page of its
    host. Other columns are ignored, and empty input yields an empty result.
    """
    templates = infer_templates(pages) if templates is None else templates
    id_columns = F.col("page_id").cast("bigint"), F.col("url").cast("string")
    return salted_join(
        _select_with_host(pages, *id_columns), templates, "host", "left"
    ).mapInArrow(
        _extract_text_batches,
        "page_id bigint, url string, text string, has_template boolean",
    )


def build_nested_template(members: list[dict]) -> list[dict]:
    """Build one host's template from the tokens of its ordered classes, outermost first."""
    elements = [member for member in members if member["kind"] != "text"]
    class_sizes = Counter(element["class_id"] for element in elements)
    template: Template = {}
    outer_classes: dict[int, int | None] = {}

    def add_entry(member: dict, role: str, slot_chars: float) -> None:
        template[member["token"]] = {
            "token": member["token"],
            "class_id": member["class_id"],
            "outer_class_id": outer_classes[member["class_id"]],
            "role": role,
            "slot_chars": slot_chars,
            "repeats": member["kind"] == "paragraph"
            and member["count"] > member["pages"],
        }

    for element in sorted(elements, key=lambda e: (e["depth"], e["token"])):
        parent = template.get(element["parent"])
        if parent or element["depth"] == 0:
            outer_classes.setdefault(element["class_id"], parent and parent["class_id"])
            role = _classify_element_role(element, class_sizes[element["class_id"]])
            add_entry(element, role, element["chars"] / element["pages"])

    # A text-only class is a passage shared by some articles, not part of the template.
    page_counts = {element["token"]: element["pages"] for element in elements}
    for text in (member for member in members if member["kind"] == "text"):
        if text["class_id"] in outer_classes and 2 * text["pages"] > text["host_pages"]:
            add_entry(text, FIXED_TEXT, 0.0)
            if region := template.get(text["parent"]):
                region["slot_chars"] -= text["chars"] / page_counts[text["parent"]]
    return list(template.values())


def _classify_element_role(element: dict, class_size: int) -> str:
    """Classify an element's role from its content across all pages of the host."""
    if (
        element["kind"] == "region"
        and element["count"] > element["pages"]
        and class_size > 1
    ):
        return RECORD
    if element["kind"] not in ("region", "list") or not element["chars_below"]:
        return PROSE
    has_enough_pages = element["pages"] >= MIN_EVIDENCE_PAGES
    if has_enough_pages and 2 * _estimate_cardinality(
        element["wording"]
    ) < _estimate_cardinality(element["page_wording"]):
        return ROTATING
    if element["plain_below"] < (1 - MENU_RATIO) * element["chars_below"]:
        return MENU
    return LABELLED if has_enough_pages and element["has_label"] else PROSE


def _estimate_cardinality(sketch: int) -> float:
    """Estimate the distinct count by linear counting; return infinity for a saturated sketch."""
    unset_fraction = 1 - sketch.bit_count() / SKETCH_BITS
    return -SKETCH_BITS * math.log(unset_fraction) if unset_fraction else math.inf


def _select_with_host(pages: DataFrame, *columns: Column) -> DataFrame:
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    return pages.select(
        *columns, url_host(F.col("url")).alias("host"), html.alias("html")
    )


def _arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def _parse_outlines(batch: pa.RecordBatch) -> Iterator[tuple[str, Outline]]:
    for host, html in zip(batch["host"].to_pylist(), batch["html"], strict=True):
        yield host, Outline(host, html.as_py().decode("utf-8-sig", errors="replace"))


def _compute_occurrences(kind: pa.DataType, batches: Batches) -> Batches:
    for batch in split_batches(batches, "html", SLICE_BYTES):
        tokens = pa.array(
            [_count_tokens(page) for _, page in _parse_outlines(batch)], kind
        )
        yield append_columns(batch.select(["host"]), tokens=tokens)


def _count_tokens(page: Outline) -> list[tuple]:
    """Return one ``OCCURRENCES_SCHEMA`` entry for each distinct token of the page."""
    elements = page.elements
    positions = {}
    metadata = {}
    char_counts = Counter()
    for index, element in enumerate(elements):
        kind = (
            "region"
            if element.region == index
            else TAG_KINDS.get(element.tag, "element")
        )
        metadata[element.token] = elements[element.parent].token, element.depth, kind
        positions.setdefault(element.token, []).append(index)
    for block in page.blocks:
        region = elements[elements[block.element].region]
        metadata[block.token] = region.token, region.depth + 1, "text"
        positions.setdefault(block.token, []).append(block.element)
        char_counts[block.token] += block.plain_chars
        char_counts[region.token] += block.plain_chars
    content_stats = _token_content_stats(page)
    null_stats = (None,) * 5
    return [
        (
            token,
            *metadata[token],
            len(indices),
            indices[0],
            indices[-1],
            char_counts[token],
        )
        + content_stats.get(token, null_stats)
        for token, indices in positions.items()
    ]


def _token_content_stats(page: Outline) -> dict[int, tuple]:
    """Compute the last five ``OCCURRENCES_SCHEMA`` fields from each token's first element."""
    blocks, first_word_hashes = page.blocks, {}
    plain_chars = page.sums_below(
        (block.element, block.plain_chars) for block in blocks
    )
    total_chars = page.sums_below((block.element, len(block.text)) for block in blocks)
    digests = page.sums_below((block.element, block.token) for block in blocks)
    for block in blocks:
        index, word_hash = block.element, zlib.crc32(
            block.text.partition(" ")[0].encode()
        )
        while index not in first_word_hashes:
            first_word_hashes[index], index = word_hash, page.elements[index].parent
    # Fingerprint a page by its longest block, so that duplicates of an article count once.
    page_digest = max(
        ((len(block.text), block.token) for block in blocks), default=(0, 0)
    )[1]
    return {
        page.elements[index].token: (
            *(plain_chars[index], total_chars[index], word_hash),
            *(1 << digest % SKETCH_BITS for digest in (digests[index], page_digest)),
        )
        for index, word_hash in reversed(first_word_hashes.items())
    }


def _find_ordered_classes(occurrences: DataFrame, frequent: DataFrame) -> DataFrame:
    """Find each ``class_id`` whose tokens' first and last occurrences are consistently ordered."""

    def order_hash(position_col: str) -> Column:
        return F.xxhash64(
            F.sort_array(F.collect_list(F.struct(position_col, "token")))["token"]
        )

    with_class = salted_join(occurrences, frequent.select("token", "class_id"), "token")
    by_page = with_class.groupBy("page", "class_id").agg(
        F.when(order_hash("first") == order_hash("last"), order_hash("first")).alias(
            "order"
        )
    )
    max_order_count = F.max(F.when(F.col("order").isNotNull(), F.col("count")))
    return (
        by_page.groupBy("class_id", "order")
        .count()
        .groupBy("class_id")
        .agg(
            (max_order_count >= MIN_ORDERED_FRACTION * F.sum("count")).alias(
                "is_ordered"
            )
        )
        .where("is_ordered")
    )


def _extract_text_batches(batches: Batches) -> Batches:
    for batch in split_batches(batches, "html", SLICE_BYTES):
        templates, texts = {}, []
        for (host, page), tokens in zip(
            _parse_outlines(batch), batch["template"], strict=True
        ):
            if host not in templates:
                templates[host] = {
                    entry["token"]: entry for entry in tokens.as_py() or ()
                }
            texts.append(main_text(page, templates[host]))
        yield append_columns(
            batch.select(["page_id", "url"]),
            text=pa.array(texts, pa.string()),
            has_template=batch["template"].is_valid(),
        )
