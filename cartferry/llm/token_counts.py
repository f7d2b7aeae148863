"""Compute exact token counts, distributing very large documents across tasks.

A long text is divided at *split points* into overlapping chunks, which are repartitioned across the
cluster and encoded with offsets. Tokenization is unreliable near the ends of a chunk, but two
adjacent chunks align at any stable boundary (see ``encoders``) that they share. Their counts are
merged there: the left chunk contributes the tokens before the boundary and the right one the rest.

If two chunks share no stable boundary, only their overlap is widened and both are encoded again.
A split point that still fails at the maximum overlap lies inside a single long word, so it is
dropped and its two chunks become one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartferry.llm.arrays import Batches, append_columns
from cartferry.llm.encoders import Vocabulary
from cartferry.llm.rows import KEY_COLUMNS, KEY_SCHEMA, doc_id, key_columns, text_bytes
from cartferry.llm.steps import materialize_and_cleanup, settle
from cartferry.operators.skew import salted_join, repartition_by_keys

OVERLAP_GROWTH_FACTOR = 4

# A chunk starts ``reach`` characters before its split point at ``cut`` and ends ``next_reach``
# characters after the next one. The start and end of a text are split points with no overlap.
CHUNK_COLUMNS = [*KEY_COLUMNS, "cut", "reach", "next_cut", "next_reach"]
CHUNK_SCHEMA = ", ".join(f"{name} bigint" for name in CHUNK_COLUMNS)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size and overlap for long texts, in characters. Neither affects token counts."""

    size: int = 1 << 15
    reach: int = 128
    """Initial overlap on each side of a split point. It grows to at most half of ``size``."""

    def __post_init__(self) -> None:
        if not 0 < 2 * self.reach <= self.size:
            raise ValueError("the reach must be positive and at most half the size")


DEFAULT_CHUNKING = ChunkingConfig()


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, n_chunks, widest_reach)`` for each input row.

    ``n_tokens`` matches the tokenizer library's count for the full ``text``, regardless of length,
    without added special tokens. Null text is treated as empty, and invalid UTF-8 is decoded as
    replacement characters. Ids may be null. Duplicate rows are preserved, but long duplicates are
    encoded only once. If chunks share several boundaries, the first is used; all give the same
    count. Other columns are ignored, and empty input yields an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    texts = docs.select(doc_id(), *key_columns(), text_bytes())
    counts_schema = (
        f"doc_id bigint, {KEY_SCHEMA}, n_bytes bigint, n_chars bigint, whole bigint"
    )

    def build() -> DataFrame:
        doc_counts = settle(
            texts.mapInArrow(
                partial(_count_short_texts, shared, chunking.size), counts_schema
            )
        )
        long_docs = (
            doc_counts.filter("whole IS NULL")
            .select(*KEY_COLUMNS, "n_chars")
            .distinct()
        )
        long_texts = texts.filter(F.length("bytes") > chunking.size)
        merged_counts = settle(
            _merge_chunk_counts(
                long_texts,
                _initial_chunk_boundaries(long_docs, chunking),
                shared,
                chunking.size,
            )
        )
        return salted_join(doc_counts, merged_counts, KEY_COLUMNS, "left").selectExpr(
            "doc_id",
            "n_bytes",
            "coalesce(whole, n_tokens) AS n_tokens",
            "coalesce(n_chunks, 1) AS n_chunks",
            "coalesce(widest_reach, 0) AS widest_reach",
        )

    return materialize_and_cleanup(build)


def _initial_chunk_boundaries(
    long_docs: DataFrame, chunking: ChunkingConfig
) -> DataFrame:
    """Return evenly spaced split points, between half and one full chunk size apart."""
    return (
        long_docs.withColumn("chunks", F.ceil(F.col("n_chars") / chunking.size))
        .withColumn("seam", F.explode(F.sequence(F.lit(0), "chunks")))
        .selectExpr(
            *KEY_COLUMNS,
            "seam * n_chars div chunks AS cut",
            f"bigint(if(seam IN (0, chunks), 0, {chunking.reach:d})) AS reach",
        )
    )


def _merge_chunk_counts(
    texts: DataFrame, split_points: DataFrame, shared: Broadcast, chunk_size: int
) -> DataFrame:
    """Encode chunks, widening overlaps until all align, then sum the token counts per text."""
    doc_window = Window.partitionBy(*KEY_COLUMNS).orderBy("cut")
    lead_columns = {
        f"next_{name}": F.lead(name).over(doc_window) for name in ("cut", "reach")
    }
    common_boundary = F.array_min(
        F.array_intersect(F.map_keys("head"), F.map_keys("before"))
    )
    # The overlap is counted twice, so discount each chunk's tokens beyond the common boundary.
    surplus = F.when(F.col("cut") == 0, 0).otherwise(
        F.try_element_at("head", common_boundary)
        + F.try_element_at("before", common_boundary)
    )
    encoded = None
    while True:
        chunks = settle(
            split_points.withColumns(lead_columns).filter("next_cut IS NOT NULL")
        )
        new_chunks = (
            chunks
            if encoded is None
            else settle(chunks.join(encoded, CHUNK_COLUMNS, "left_anti"))
        )
        counts = _tokenize_chunks(texts, new_chunks, shared)
        if encoded is not None:
            counts = counts.unionByName(
                encoded.join(chunks, CHUNK_COLUMNS, "left_semi").drop("surplus")
            )
        counts = counts.withColumn("before", F.lag("tail").over(doc_window))
        encoded = settle(counts.withColumn("surplus", surplus).drop("before"))
        if encoded.filter("surplus IS NULL").isEmpty():
            return encoded.groupBy(*KEY_COLUMNS).agg(
                F.sum(F.col("tokens") - F.col("surplus")).alias("n_tokens"),
                F.count("*").alias("n_chunks"),
                F.max("reach").alias("widest_reach"),
            )
        overlap_expr = (
            f"if(surplus IS NULL, {OVERLAP_GROWTH_FACTOR} * reach, reach) AS reach"
        )
        valid_splits = encoded.selectExpr(*KEY_COLUMNS, "cut", overlap_expr).filter(
            2 * F.col("reach") <= chunk_size
        )
        split_points = valid_splits.union(
            encoded.filter("next_reach = 0").select(
                *KEY_COLUMNS, "next_cut", "next_reach"
            )
        )


def _tokenize_chunks(
    texts: DataFrame, chunks: DataFrame, shared: Broadcast
) -> DataFrame:
    """Return each chunk's token count (``tokens``) and the stable boundaries in its overlaps.

    ``head`` maps each boundary in the leading overlap to the number of tokens before it, and
    ``tail`` maps each boundary in the trailing overlap to the number of tokens after it.
    """
    chunks_agg = F.collect_list(F.array(*CHUNK_COLUMNS)).alias("chunks")
    chunks_by_doc = settle(chunks.groupBy(*KEY_COLUMNS).agg(chunks_agg))
    texts_with_chunks = salted_join(texts, chunks_by_doc, KEY_COLUMNS).select(
        "bytes", "chunks"
    )
    chunk_texts = texts_with_chunks.mapInArrow(
        _split_chunks, f"{CHUNK_SCHEMA}, text string"
    )
    repartitioned = repartition_by_keys(chunk_texts, *CHUNK_COLUMNS).distinct()
    return repartitioned.mapInArrow(
        partial(_encode_chunks, shared),
        f"{CHUNK_SCHEMA}, tokens bigint, head map<bigint, bigint>, tail map<bigint, bigint>",
    )


def _decode_text(text: pa.BinaryScalar) -> str:
    return text.as_py().decode(errors="replace")


def _count_short_texts(shared: Broadcast, most_chars: int, batches: Batches) -> Batches:
    """Add byte and character lengths, plus the token count (``whole``) of single-chunk texts."""
    encoder = Vocabulary(*shared.value).encoder()
    for batch in batches:
        lengths, counts = [], []
        for text in map(_decode_text, batch["bytes"]):
            lengths.append(len(text))
            counts.append(encoder.count(text) if len(text) <= most_chars else None)
        yield append_columns(
            batch.drop_columns("bytes"),
            n_bytes=pc.binary_length(batch["bytes"]).cast(pa.int64()),
            n_chars=pa.array(lengths, pa.int64()),
            whole=pa.array(counts, pa.int64()),
        )


def _split_chunks(batches: Batches) -> Batches:
    for batch in batches:
        for text, chunks in zip(
            map(_decode_text, batch["bytes"]), batch["chunks"], strict=True
        ):
            for chunk in chunks.as_py():
                *_, split, overlap, next_split, next_overlap = chunk
                chunk_text = text[max(split - overlap, 0) : next_split + next_overlap]
                yield pa.record_batch(
                    [[value] for value in (*chunk, chunk_text)],
                    [*CHUNK_COLUMNS, "text"],
                )


def _encode_chunks(shared: Broadcast, batches: Batches) -> Batches:
    encoder = None
    boundary_map_type = pa.map_(pa.int64(), pa.int64())
    for batch in batches:
        encoder = encoder or Vocabulary(*shared.value).encoder()
        token_counts, heads, tails = [], [], []
        for row in zip(*batch.drop_columns(KEY_COLUMNS).columns, strict=True):
            split, overlap, next_split, next_overlap, text = (
                value.as_py() for value in row
            )
            start, encoded = max(split - overlap, 0), encoder.encode(text)
            # Clamp both overlaps at the midpoint so that the merge boundaries stay in order.
            midpoint = (split + next_split) // 2
            head = encoded.boundaries(0, min(split + overlap, midpoint) - start)
            tail = encoded.boundaries(
                max(next_split - next_overlap, midpoint) - start, len(text)
            )
            token_counts.append(count := len(encoded.offsets))
            heads.append(
                {start + offset: n_before for offset, n_before in head.items()}
            )
            tails.append(
                {start + offset: count - n_before for offset, n_before in tail.items()}
            )
        yield append_columns(
            batch.select(CHUNK_COLUMNS),
            tokens=pa.array(token_counts, pa.int64()),
            head=pa.array(heads, boundary_map_type),
            tail=pa.array(tails, boundary_map_type),
        )
