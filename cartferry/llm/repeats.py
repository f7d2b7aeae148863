"""Exact substring deduplication using a depth-limited radix sort of all suffixes.

A suffix's *window* is its first ``window`` bytes. Sorting only to that depth groups suffixes by
window, and the groups of two or more are exactly the duplicates (Lee et al., "Deduplicating
training data makes language models better", 2022, find them with a full suffix array). As in any
most-significant-digit sort, a suffix needs no further sorting once its group has size one.

1. The leading digit is the window's *anchor*, a minimizer. Adjacent suffixes usually share it and
   form a *run* of about seventy. Initially only the runs' anchors are shuffled, packed in arrays.
2. Anchors that occur more than once are marked in a bitmap of bounded size. A second scan of the
   texts keeps the marked runs with their bytes, and identical runs are aggregated into one row
   with a count. A false positive only costs time, as the next step identifies it as unique.
3. Each anchor's bucket is sorted within a task, eight bytes per pass, to the depth of the window.
4. A bucket too large for a task is repartitioned by a wider anchor, and finally by the full window.

Hashes are used only for partitioning; equality is decided by comparing bytes. Only *unique*
suffixes are mapped back to their documents and all others count as duplicates, so a passage with a
billion copies is reduced to one row before any shuffle and is never joined back to those copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.llm.arrays import (
    Batches,
    group_by_size,
    flatten_bytes,
    to_list_array,
    concat_ranges,
    hash_uint64,
    split_batches,
    append_columns,
)
from cartferry.llm.rows import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    key_columns,
    pack_rows,
    text_bytes,
)
from cartferry.llm.steps import materialize_and_cleanup, frugal, settle
from cartferry.llm.suffixes import split_suffix_runs, find_duplicate_suffixes
from cartferry.operators.skew import salted_join, bloom_filter_join, repartition_by_keys
from cartferry.sources.sizes import input_bytes

WINDOW_BYTES = 200
BUCKET_RUNS = 1024

# Anchor widths for successive passes, as fractions of the window.
ANCHOR_RATIOS = (0.32, 0.9, 1.0)

RANGE_SCHEMA = f"{KEY_SCHEMA}, start bigint, suffixes bigint"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
SENTINEL_OFFSET = 1 << 40
SLICE_BYTES = 1 << 19

# Anchors are hash-partitioned into lanes of LANE_BITS bits each. The bitmap is at most 32 MB.
LANE_BITS = 1 << 16
MOST_LANES = 1 << 12
INPUT_BYTES_PER_LANE = 1 << 20

# Number of anchors that a task packs at a time.
ANCHORS_PER_BATCH = 1 << 19


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_runs: int = BUCKET_RUNS
) -> DataFrame:
    """Remove all bytes covered by a window that occurs more than once in the corpus.

    Every occurrence is removed, including overlapping ones and those within a single document.
    Windows never cross document boundaries and are compared on the original input. ``bucket_runs``
    limits how much a task sorts at once and does not affect the result. Returns one row per input
    row:

    - ``row``: a struct of the document's original columns, regardless of their names;
    - ``spans``: the maximal removed byte ranges ``[start, end)``, in order;
    - ``kept``: the remaining bytes, concatenated;
    - ``text``: ``kept`` as a string, without partial characters left at span boundaries.

    A null text has empty ``kept`` and stays null. Texts shorter than the window are unchanged, and
    long texts are never truncated. Duplicate rows count as repeats, so both lose their text. Ids
    may be null or duplicated. Empty input produces an empty result.
    """
    if window < 2:
        raise ValueError("a window has at least two bytes")
    texts = docs.select(*key_columns(), text_bytes())
    repeated_spans = materialize_and_cleanup(
        lambda: _repeated_spans(texts, window, bucket_runs)
    )

    original = F.col("row.text").cast("string")
    udf_args = F.when(F.col("spans").isNotNull(), original.cast("binary")), F.col(
        "spans"
    )
    kept_bytes = F.arrow_udf(_kept_bytes, "binary")(*udf_args)
    return bloom_filter_join(
        pack_rows(docs), repeated_spans, KEY_COLUMNS, "left"
    ).select(
        "row",
        F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans"),
        F.coalesce(kept_bytes, original.cast("binary"), F.lit(b"")).alias("kept"),
        F.coalesce(F.arrow_udf(_kept_text, "string")(*udf_args), original).alias(
            "text"
        ),
    )


def strip_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Apply ``remove_repeats`` to each document's text, preserving the input columns.

    Documents reduced to whitespace or nothing are dropped. Unmodified documents are kept, even if
    their text is null or empty. ``n_chars``, if present, is recomputed for modified texts.
    """
    is_unchanged = F.size("spans") == 0
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", F.length("text").cast("bigint"))
    row = F.when(is_unchanged, F.col("row")).when(
        F.col("text").rlike(r"\S"), updated_row
    )
    # A filter on the new text would be pushed below the projection and evaluate the UDF twice.
    return remove_repeats(docs, window).select(F.inline(F.array_compact(F.array(row))))


def _repeated_spans(texts: DataFrame, window: int, bucket_runs: int) -> DataFrame:
    """Return ``spans`` keyed by ``KEY_COLUMNS`` for the documents that contain repeats."""
    widths = sorted({max(1, round(ratio * window)) for ratio in ANCHOR_RATIOS})
    candidates = settle(_candidate_segments(texts, window, widths[0]))
    unique = reduce(
        DataFrame.unionByName, _unique_ranges(candidates, window, widths, bucket_runs)
    )

    start = F.col("start")
    end = F.col("start") + F.col("suffixes")
    bounds = candidates.select(
        *KEY_COLUMNS, start.alias("opens"), end.alias("closes")
    ).unionByName(
        unique.select(*KEY_COLUMNS, end.alias("opens"), start.alias("closes"))
    )
    duplicates = _pair_boundaries(F.collect_list("opens"), F.collect_list("closes"))
    by_doc = (
        bounds.groupBy(*KEY_COLUMNS)
        .agg(duplicates.alias("tied"))
        .filter(F.size("tied") > 0)
    )
    byte_ranges = by_doc.select(
        *KEY_COLUMNS,
        F.col("tied.start").alias("starts"),
        F.transform("tied.end", lambda pos: pos + window - 1).alias("ends"),
    )
    starts = F.filter(
        "starts", lambda pos, i: pos > F.coalesce(F.get("ends", i - 1), F.lit(-1))
    )
    ends = F.filter(
        "ends", lambda pos, i: pos < F.coalesce(F.get("starts", i + 1), pos + 1)
    )
    return byte_ranges.select(
        *KEY_COLUMNS, _pair_boundaries(starts, ends).alias("spans")
    )


def _pair_boundaries(starts: Column, ends: Column) -> Column:
    """Zip the sorted start and end offsets into ranges, dropping empty ones."""
    pairs = F.arrays_zip(F.sort_array(starts), F.sort_array(ends)).cast(SPANS_TYPE)
    return F.filter(pairs, lambda pair: pair["start"] < pair["end"])


def _candidate_segments(texts: DataFrame, window: int, width: int) -> DataFrame:
    """Run the first pass: find suffix ranges, with their bytes, whose anchors may be duplicated."""
    lanes = min(MOST_LANES, 1 + input_bytes(texts) // INPUT_BYTES_PER_LANE)
    packets = texts.select("bytes").mapInArrow(
        partial(_anchor_packets, window, width, lanes),
        "lane bigint, anchors array<bigint>",
    )
    by_lane = packets.groupBy("lane")
    with frugal(texts.sparkSession):
        lane_bitmaps = by_lane.applyInArrow(
            _mark_shared, "lane bigint, bits binary"
        ).collect()
    bitmap = np.zeros((lanes, LANE_BITS // 8), np.uint8)
    for lane, bits in lane_bitmaps:
        bitmap[lane] = np.frombuffer(bits, np.uint8)
    extract = partial(
        _extract_segments,
        window,
        width,
        texts.sparkSession.sparkContext.broadcast(bitmap),
    )
    segments = texts.mapInArrow(extract, f"{RANGE_SCHEMA}, bytes binary")
    return segments.withColumn("copies", F.lit(1).cast("bigint"))


def _unique_ranges(
    segments: DataFrame, window: int, widths: list[int], bucket_runs: int
) -> Iterator[DataFrame]:
    """Yield the ranges of unique suffixes found by each subsequent pass."""
    for width in widths:
        schema = (
            f"{KEY_SCHEMA}, copies bigint, start bigint, anchor bigint, bytes binary"
        )
        runs = settle(
            segments.select(*KEY_COLUMNS, "copies", "start", "bytes")
            .mapInArrow(partial(_filled_runs, window, width), schema)
            .groupBy("anchor", "bytes")
            .agg(
                F.sum("copies").alias("copies"), *_any_value_aggs(*KEY_COLUMNS, "start")
            )
        )
        if width == window:
            yield runs.filter("copies = 1").select(
                *KEY_COLUMNS, "start", F.lit(1).alias("suffixes")
            )
            return
        bucket_sizes = runs.groupBy("anchor").count()
        hot_anchors = settle(
            bucket_sizes.filter(F.col("count") > bucket_runs).select("anchor")
        )
        yield (
            repartition_by_keys(
                salted_join(runs, hot_anchors, "anchor", "left_anti"), "anchor"
            )
            .sortWithinPartitions("anchor")
            .mapInArrow(partial(_sort_buckets, window), RANGE_SCHEMA)
        )
        if hot_anchors.isEmpty():
            return
        segments = salted_join(runs, hot_anchors, "anchor", "left_semi")


def _any_value_aggs(*columns: str) -> list[Column]:
    """Build aggregates for columns that are read only when the group has a single row."""
    return [F.max(column).alias(column) for column in columns]


def _anchor_bit_positions(
    anchors: np.ndarray, lanes: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's lane and bit offset. The offset does not depend on the lane count."""
    hashes = (hash_uint64(anchors.view(np.uint64)) >> np.uint64(16)).astype(np.int64)
    return hashes // LANE_BITS % lanes, hashes % LANE_BITS


def _anchor_packets(window: int, width: int, lanes: int, batches: Batches) -> Batches:
    anchor_arrays = (
        runs.anchor
        for batch in batches
        for runs in split_suffix_runs(*flatten_bytes(batch["bytes"]), window, width)
    )
    for group in group_by_size(anchor_arrays, ANCHORS_PER_BATCH):
        distinct, counts = np.unique(np.concatenate(group), return_counts=True)
        # Two occurrences are enough to detect a duplicate, and the cap avoids skewed lanes.
        anchors = np.repeat(distinct, np.minimum(counts, 2))
        lane, _ = _anchor_bit_positions(anchors, lanes)
        lane_ids, lengths = np.unique(lane, return_counts=True)
        yield pa.record_batch(
            {
                "lane": lane_ids,
                "anchors": to_list_array(anchors[np.argsort(lane)], lengths),
            }
        )


def _mark_shared(packets: pa.Table) -> pa.Table:
    anchors = np.sort(packets["anchors"].combine_chunks().flatten().to_numpy())
    _, duplicate_bits = _anchor_bit_positions(anchors[1:][anchors[1:] == anchors[:-1]])
    bits = np.packbits(
        np.bincount(duplicate_bits, minlength=LANE_BITS) > 0, bitorder="little"
    )
    return pa.table({"lane": packets["lane"][:1], "bits": [bits.tobytes()]})


def _extract_segments(
    window: int, width: int, shared: Broadcast, batches: Batches
) -> Batches:
    bitmap = shared.value
    for batch in batches:
        data, offsets = flatten_bytes(batch["bytes"])
        if not (chunks := list(split_suffix_runs(data, offsets, window, width))):
            continue
        rows, starts, suffixes, anchors = map(np.concatenate, zip(*chunks, strict=True))
        lane, bit = _anchor_bit_positions(anchors, len(bitmap))
        hits = np.flatnonzero((bitmap[lane, bit // 8] >> (bit % 8)) & 1)
        if not len(hits):
            continue
        rows = rows[hits]
        starts = starts[hits]
        suffixes = suffixes[hits]
        bounds = np.flatnonzero(starts != np.append(-1, (starts + suffixes)[:-1]))
        rows = rows[bounds]
        starts = starts[bounds]
        suffixes = np.add.reduceat(suffixes, bounds)
        yield append_columns(
            batch.select(KEY_COLUMNS).take(rows),
            start=starts - offsets[rows],
            suffixes=suffixes,
            bytes=_substrings(data, starts, suffixes + window - 1),
        )


def _filled_runs(window: int, width: int, batches: Batches) -> Batches:
    for batch in batches:
        data, offsets = flatten_bytes(batch["bytes"])
        shifts = batch["start"].to_numpy() - offsets[:-1]
        for runs in split_suffix_runs(data, offsets, window, width):
            yield append_columns(
                batch.select([*KEY_COLUMNS, "copies"]).take(runs.row),
                start=runs.start + shifts[runs.row],
                anchor=runs.anchor,
                bytes=_substrings(data, runs.start, runs.suffixes + window - 1),
            )


def _substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    view, ends = memoryview(data), starts + lengths
    slices = map(slice, starts.tolist(), ends.tolist())
    return pa.array([view[byte_slice].tobytes() for byte_slice in slices], pa.binary())


def _sort_buckets(window: int, batches: Batches) -> Batches:
    for batch in _align_batches_to_buckets(
        split_batches(batches, "bytes", SLICE_BYTES)
    ):
        anchors = batch["anchor"].to_numpy()
        is_singleton = batch["copies"].to_numpy() == 1
        # Skip buckets in which every run is duplicated, as they cannot contain a unique suffix.
        mask = np.isin(anchors, anchors[is_singleton])
        batch = batch.filter(mask)
        anchors = anchors[mask]
        is_singleton = is_singleton[mask]
        if not len(batch):
            continue
        data, offsets = flatten_bytes(batch["bytes"])
        counts = np.diff(offsets) - window + 1
        suffixes = concat_ranges(offsets[:-1], counts)
        is_unique = np.zeros(len(data), bool)
        is_unique[suffixes] = np.repeat(is_singleton, counts)
        is_unique[
            find_duplicate_suffixes(data, suffixes, np.repeat(anchors, counts), window)
        ] = False

        starts, ends = (
            np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        yield append_columns(
            batch.select(KEY_COLUMNS).take(rows),
            start=batch["start"].to_numpy()[rows] + starts - offsets[rows],
            suffixes=ends - starts,
        )


def _align_batches_to_buckets(batches: Batches) -> Batches:
    """Rechunk batches sorted by anchor so that no bucket is split across batches."""
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        anchors = batch["anchor"].to_numpy()
        last_bucket_start = int(np.searchsorted(anchors, anchors[-1]))
        yield batch[:last_bucket_start]
        remainder = [batch[last_bucket_start:]]
    yield from remainder


def _kept_pieces(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes] | None]:
    for text, removed in zip(texts, spans, strict=True):
        if (data := text.as_py()) is None:
            yield None
            continue
        bounds = [
            0,
            *(offset for span in removed.as_py() for offset in span.values()),
            len(data),
        ]
        yield [
            data[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]


def _kept_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_bytes = (
        chunks and b"".join(chunks) for chunks in _kept_pieces(texts, spans)
    )
    return pa.array(cleaned_bytes, pa.binary(), size=len(texts))


def _kept_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts = (
        chunks and "".join(chunk.decode(errors="ignore") for chunk in chunks).encode()
        for chunks in _kept_pieces(texts, spans)
    )
    return pa.array(cleaned_texts, pa.string(), size=len(texts))
