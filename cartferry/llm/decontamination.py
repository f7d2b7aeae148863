"""Find benchmark items in a corpus, even where their numbers, names and units were changed.

Each text has three token views (see ``readings``), two of which replace numbers, names and units
with typed placeholders. Their windows are hash-joined to those of the benchmark. Matches between a
document and an item at the same offset form an *alignment*, which counts only if it fills the slots
consistently: "Tom gives Ann 3 miles ... Tom" matches "Raj gives Mia 8 km ... Raj" regardless of
letter case, but not "Raj gives Mia 8 km ... Lee".

A bit filter of bounded size discards nearly all corpus windows before they become rows. The
benchmark itself may be of any size: a fuller filter only passes more false positives to the join.
Items that share boilerplate, such as a preamble, form an equivalence *class*. The boilerplate is
matched once per class, and its members are then counted instead of joined to the document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.llm import readings
from cartferry.llm.arrays import (
    Batches,
    to_list_array,
    concat_ranges,
    split_batches,
    append_columns,
)
from cartferry.llm.readings import (
    AS_WRITTEN,
    CASELESS,
    LITERAL,
    NAME,
    Canonicaliser,
    Mask,
    TokenView,
)
from cartferry.llm.rows import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    doc_id,
    key_columns,
    pack_rows,
    text_bytes,
)
from cartferry.llm.steps import materialize_and_cleanup, settle
from cartferry.llm.tokens import SCAN_BYTES
from cartferry.llm.totals import with_running_total
from cartferry.operators.keyed import union_all
from cartferry.operators.skew import salted_join

# The bit filter has this many bits per benchmark window, capped at 32 MiB in total.
FILTER_BITS_PER_WINDOW = 2048
MAX_FILTER_BITS = 1 << 28

# Approximate number of masks applied in one pass over the corpus.
MASKS_PER_PASS = 4096

WINDOW_SCHEMA = (
    "reading tinyint, hash bigint, at bigint, length bigint,"
    " values array<bigint>, kinds array<tinyint>"
)
WINDOW_KEY = ["reading", "hash"]
ITEM_READING_KEY = ["item_hash", "reading"]
PAIR_KEY = ["doc_id", *KEY_COLUMNS, "item_id", "item_hash"]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and word lists for leak detection. Lengths are in tokens."""

    window: int = 8
    shortest_item: int = 5
    """An item shorter than the window is matched whole; if shorter than this, only verbatim."""
    min_coverage: float = 0.7
    """Minimum fraction of an item that consistent alignments must cover together."""
    min_tokens: int = 13
    """A consistent alignment covering this many tokens is a leak regardless of ``min_coverage``."""
    min_consistency: float = 0.9
    """Minimum fraction of an alignment's slots that must not conflict with the others."""
    stock_uses: int = 16
    """Windows that occur more often in the benchmark are boilerplate. Does not affect results."""
    number_words: str = readings.NUMBER_WORDS
    units: str = readings.UNITS
    sentence_openers: str = readings.SENTENCE_OPENERS

    def reader(self) -> Canonicaliser:
        """Return a canonicaliser configured with these word lists."""
        return Canonicaliser(self.number_words, self.units, self.sentence_openers)


DEFAULT_MATCH_CONFIG = MatchConfig()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Return ``(doc_id, item_id, coverage, changed_slots)`` for each item found in each document.

    ``benchmark`` has ``item_id`` and ``text``. ``coverage`` is the fraction of the item's tokens
    that were found, and ``changed_slots`` is 0 for a verbatim copy. Neither documents nor items are
    truncated, and items of only a few words are matched verbatim. Null texts and those without a
    word or number match nothing. Items are deduplicated by text, keeping the smallest id, and
    duplicate rows count once. Ids may be null. Other columns are ignored, and the result is empty
    if either input is empty.
    """
    return _detect_leaks(docs, benchmark, matching, every_item=True).drop(
        *KEY_COLUMNS, "unlisted"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Summarise ``find_leaks`` per input row: ``contaminated``, ``n_items`` and the best match.

    The best match is the item with the highest coverage, with ties broken by the smallest id.
    """
    match = F.struct("item_id", "coverage", "changed_slots")
    best_match = F.min_by(match, F.struct(-F.col("coverage"), match))
    leaks = _detect_leaks(docs, benchmark, matching)
    n_items = F.count("*") + F.coalesce(F.max("unlisted"), F.lit(0))
    summary = leaks.groupBy(*KEY_COLUMNS).agg(
        n_items.alias("n_items"), best_match.alias("best")
    )
    return salted_join(
        docs.select(doc_id(), *key_columns()), settle(summary), KEY_COLUMNS, "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Return the rows in which ``find_leaks`` finds nothing, preserving all input columns."""
    leaks = _detect_leaks(docs, benchmark, matching)
    return (
        pack_rows(docs)
        .join(leaks.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti")
        .select("row.*")
    )


def _detect_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig,
    every_item: bool = False,
) -> DataFrame:
    """Return the leaks in each document.

    Unless ``every_item`` is set, leaks other than the best may only be counted in ``unlisted``.
    """

    def build() -> DataFrame:
        item_windows = settle(_item_windows(benchmark, matching))
        doc_windows = settle(_document_windows(docs, item_windows, matching))
        window_counts = item_windows.groupBy(*WINDOW_KEY).count()
        hot_keys = settle(
            window_counts.filter(F.col("count") > matching.stock_uses).select(
                *WINDOW_KEY
            )
        )
        if hot_keys.isEmpty():
            leaks = _evaluate_matches(
                salted_join(doc_windows, item_windows, WINDOW_KEY), matching
            )
            return leaks.withColumn("unlisted", F.lit(0))
        return _leaks_by_class(
            doc_windows, item_windows, hot_keys, matching, every_item
        )

    return materialize_and_cleanup(build)


def _item_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    canonicalise = matching.reader()

    def extract_windows(batches: Batches) -> Batches:
        for batch in split_batches(batches, "bytes", SCAN_BYTES):
            keys = batch.select(["item_id", "item_hash"])
            for reading in canonicalise(batch["bytes"].to_pylist(), are_items=True):
                min_length = 1 if reading.way == AS_WRITTEN else matching.shortest_item
                for *spans, hashes in readings.item_windows(
                    reading, min_length, matching.window
                ):
                    is_masked = reading.way == CASELESS
                    anchor = readings.anchors(reading, *spans) if is_masked else hashes
                    rows = _window_rows(keys, reading, *spans, hashes)
                    yield append_columns(rows, anchor=anchor.view(np.int64))

    min_id = F.min(F.col("item_id").cast("bigint")).alias("item_id")
    items = benchmark.groupBy(text_bytes()).agg(min_id)
    return items.withColumn("item_hash", F.xxhash64("bytes")).mapInArrow(
        extract_windows,
        f"item_id bigint, item_hash bigint, {WINDOW_SCHEMA}, anchor bigint",
    )


def _document_windows(
    docs: DataFrame, item_windows: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the corpus windows that pass the bit filter built from ``item_windows``."""
    canonicalise = matching.reader()
    width = F.size("kinds")
    is_masked = F.col("reading") == CASELESS
    name_positions = F.transform("kinds", lambda kind, i: F.when(kind == NAME, i))
    mask = F.when(is_masked, F.struct(width, F.array_compact(name_positions)))
    window_count, widths, mask_count = item_windows.agg(
        F.count("*"), F.collect_set(F.when(~is_masked, width)), F.count_distinct(mask)
    ).first()
    num_bits = min(MAX_FILTER_BITS, FILTER_BITS_PER_WINDOW << window_count.bit_length())
    shift = 65 - num_bits.bit_length()
    bit_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bit_filter(item_windows, shift)
    )

    def probe_filter(hashes: np.ndarray) -> np.ndarray:
        bits = (hashes >> np.uint64(shift)).view(np.int64)
        return np.flatnonzero(bit_filter.value[bits >> 6] >> (bits & 63) & 1 == 1)

    def extract_windows(
        widths: list[int], masks: list[Mask], batches: Batches
    ) -> Batches:
        for batch in split_batches(batches, "bytes", SCAN_BYTES):
            keys = batch.select(["doc_id", *KEY_COLUMNS])
            for reading in canonicalise(batch["bytes"].to_pylist(), are_items=False):
                if reading.way == CASELESS:
                    candidates = readings.masked_windows(reading, masks, probe_filter)
                else:
                    candidates = readings.plain_windows(
                        reading, widths, matching.window, probe_filter
                    )
                yield from (
                    _window_rows(keys, reading, *group)
                    for group in candidates
                    if len(group[0])
                )

    def scan_corpus(pass_index: int) -> DataFrame:
        pass_windows = item_windows.filter(
            is_masked & (F.pmod(F.xxhash64(mask), F.lit(num_passes)) == pass_index)
        )
        masks = [
            Mask(*fields)
            for (fields,) in pass_windows.select(mask).distinct().collect()
        ]
        return docs.select(doc_id(), *key_columns(), text_bytes()).mapInArrow(
            partial(extract_windows, [] if pass_index else widths, masks),
            f"doc_id bigint, {KEY_SCHEMA}, {WINDOW_SCHEMA}",
        )

    num_passes = mask_count // MASKS_PER_PASS + 1
    doc_windows = union_all(map(scan_corpus, range(num_passes))).drop("length", "kinds")
    return doc_windows.withColumnsRenamed({"at": "seen_at", "values": "seen_values"})


def _build_bit_filter(windows: DataFrame, shift: int) -> np.ndarray:
    """Build an int64-backed bitset indexed by the high bits of each window's hash and anchor."""
    hashes = windows.select(F.explode(F.array("hash", "anchor")).alias("hash"))
    bits = hashes.select(F.shiftrightunsigned("hash", shift).alias("bit"))
    mask = F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("mask")
    word_masks = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(mask).toArrow()
    words = np.zeros(1 << (58 - shift), np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
    return words


def _window_rows(
    keys: pa.RecordBatch,
    reading: TokenView,
    starts: np.ndarray,
    widths: np.ndarray | int,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per window: its source text's keys, then the ``WINDOW_SCHEMA`` columns."""
    rows = reading.row[starts]
    widths = np.full(len(starts), widths)
    text_starts, text_ends = (
        np.searchsorted(reading.row, rows, side) for side in ("left", "right")
    )
    token_indices = concat_ranges(starts, widths)
    return append_columns(
        keys.take(rows),
        reading=np.full(len(starts), reading.way, np.int8),
        hash=hashes.view(np.int64),
        at=starts - text_starts,
        length=text_ends - text_starts,
        values=to_list_array(reading.value[token_indices].view(np.int64), widths),
        kinds=to_list_array(reading.kind[token_indices], widths),
    )


def _leaks_by_class(
    doc_windows: DataFrame,
    item_windows: DataFrame,
    hot_keys: DataFrame,
    matching: MatchConfig,
    every_item: bool,
) -> DataFrame:
    """Find leaks without joining every document to every item that shares one of the ``hot_keys``.

    An item is evaluated individually only against documents that contain one of its non-boilerplate
    windows. The remaining members of its class either all leak or none does. Unless ``every_item``
    is set, only enough are evaluated to find the best: one more than were evaluated individually.
    """
    boilerplate = settle(salted_join(item_windows, hot_keys, WINDOW_KEY, "left_semi"))
    rare_windows = settle(salted_join(item_windows, hot_keys, WINDOW_KEY, "left_anti"))
    direct_matches = settle(salted_join(doc_windows, rare_windows, WINDOW_KEY))
    members = settle(_group_equivalent_items(boilerplate, matching))
    item_classes = settle(members.select("item_hash", "class", "members").distinct())

    def count_by_class(pairs: DataFrame, alias: str) -> DataFrame:
        with_class = salted_join(pairs, item_classes, "item_hash")
        return with_class.groupBy(*KEY_COLUMNS, "class", "members").agg(
            F.count("*").alias(alias)
        )

    representatives = settle(
        boilerplate.join(members.filter("rank = 1"), ITEM_READING_KEY, "left_semi")
    )
    class_leaks = settle(
        _leaking(salted_join(doc_windows, representatives, WINDOW_KEY), matching)
    )
    direct_pairs = direct_matches.select(*KEY_COLUMNS, "item_hash").distinct()
    join_keys = [*KEY_COLUMNS, "class", "members"]
    hits = settle(
        count_by_class(class_leaks, "readings").join(
            count_by_class(direct_pairs, "own"), join_keys, "left"
        )
    )
    max_rank = "members" if every_item else "coalesce(own, 0) + 1"
    top_members = hits.selectExpr(
        *KEY_COLUMNS, "class", f"explode(sequence(1, {max_rank})) AS rank"
    )
    top_members = salted_join(top_members, members, ["class", "rank"]).select(
        *direct_pairs.columns
    )
    pairs = settle(direct_pairs.union(top_members).distinct())

    boilerplate_matches = salted_join(pairs, boilerplate, "item_hash").join(
        doc_windows, [*KEY_COLUMNS, *WINDOW_KEY]
    )
    unlisted = (
        hits.join(count_by_class(pairs, "listed"), join_keys)
        .groupBy(*KEY_COLUMNS)
        .agg(F.sum(F.col("members") - F.col("listed")).alias("unlisted"))
    )
    return _evaluate_matches(
        union_all([direct_matches, boilerplate_matches]), matching
    ).join(unlisted, KEY_COLUMNS, "left")


def _group_equivalent_items(stock: DataFrame, matching: MatchConfig) -> DataFrame:
    """Assign a ``class`` and its size (``members``) to items whose boilerplate alone can leak.

    Items share a class if, in every token view, their boilerplate windows (``stock``) have the same
    hashes, spacing and pattern of repeated slot values, and their lengths are equal where length
    could affect the result. All members align identically with any document. Within each qualifying
    view, ``rank`` 1 is the member with the highest coverage.
    """
    slots = F.filter("values", lambda _, i: F.get("kinds", i) != LITERAL).alias("slots")
    positions = F.sequence("at", F.col("at") + F.size("values") - 1).alias("places")
    items = stock.groupBy("item_id", *ITEM_READING_KEY, "length").agg(
        F.sort_array(F.collect_list(F.struct("at", "hash", slots, positions))).alias(
            "windows"
        ),
        F.min("at").alias("first"),
    )
    covered_tokens = F.size(F.array_distinct(F.flatten("windows.places")))
    meets_coverage = covered_tokens / F.col("length") >= matching.min_coverage
    fingerprint = F.xxhash64(
        "reading",
        "windows.hash",
        F.transform("windows.at", lambda start: start - F.col("first")),
        F.transform("slots", lambda value: F.array_position("slots", value)),
        F.when(meets_coverage, F.col("length")),
    )
    fingerprints = settle(
        items.filter(meets_coverage | (covered_tokens >= matching.min_tokens))
        .withColumn("slots", F.flatten("windows.slots"))
        .select("item_id", *ITEM_READING_KEY, "length", fingerprint.alias("wording"))
    )
    classes = fingerprints.groupBy("item_hash").agg(F.bit_xor("wording").alias("class"))
    sizes = classes.groupBy("class").agg(F.count("*").alias("members"))
    ranking_columns = {"line": F.concat_ws("/", "class", "reading"), "one": F.lit(1)}
    members = fingerprints.join(
        salted_join(classes, sizes, "class"), "item_hash"
    ).withColumns(ranking_columns)
    return with_running_total(
        members, "rank", "one", ["length", "item_id", "item_hash"], "line"
    )


def _evaluate_matches(matches: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return one row per leaked document-item pair, using the view with the highest coverage."""
    sort_key = F.struct("coverage", -F.col("reading"))
    return (
        _leaking(matches, matching)
        .groupBy(*PAIR_KEY)
        .agg(
            *(
                F.max_by(name, sort_key).alias(name)
                for name in ("coverage", "changed_slots")
            )
        )
        .drop("item_hash")
    )


def _leaking(matches: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the token views of each document-item pair whose matches meet the leak thresholds.

    All aggregations share one shuffle, and no group holds more than the tokens of one item.
    """
    group_keys = [*PAIR_KEY, "reading", "length"]
    tokens = matches.repartition(*PAIR_KEY).select(
        *group_keys,
        "at",
        (F.col("seen_at") - F.col("at")).alias("offset"),
        F.posexplode(F.arrays_zip("kinds", "values", "seen_values")).alias(
            "step", "token"
        ),
    )
    position = F.col("at") + F.col("step")
    kind, item_value, doc_value = (
        F.col(f"token.{field}") for field in ("kinds", "values", "seen_values")
    )

    def count_distinct_if(condition: Column, *values: Column) -> Column:
        return F.size(F.collect_set(F.when(condition, F.xxhash64(*values))))

    # Each value must map to a single replacement, and two names must not map to the same one.
    is_slot, is_name = kind != LITERAL, kind == NAME
    one_to_many = count_distinct_if(is_slot, item_value, doc_value) - count_distinct_if(
        is_slot, item_value
    )
    many_to_one = count_distinct_if(is_name, item_value, doc_value) - count_distinct_if(
        is_name, doc_value
    )
    alignments = tokens.groupBy(*group_keys, "offset").agg(
        F.collect_set(position).alias("places"),
        count_distinct_if(is_slot, position).alias("slots"),
        count_distinct_if(item_value != doc_value, position).alias("changed"),
        (one_to_many + many_to_one).alias("conflicts"),
    )
    consistent = alignments.filter(
        F.col("slots") - F.col("conflicts") >= matching.min_consistency * F.col("slots")
    )
    coverage_stats = (
        consistent.select(
            *group_keys,
            "changed",
            F.size("places").alias("size"),
            F.explode("places").alias("place"),
        )
        .groupBy(*group_keys)
        .agg(
            (F.size(F.collect_set("place")) / F.col("length")).alias("coverage"),
            F.max("size").alias("longest"),
            F.max_by("changed", F.struct("size", -F.col("changed"))).alias(
                "changed_slots"
            ),
        )
    )
    return coverage_stats.filter(
        (F.col("coverage") >= matching.min_coverage)
        | (F.col("longest") >= matching.min_tokens)
    )
