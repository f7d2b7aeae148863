"""Mix sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of shuffled documents, repeated over epochs until it reaches its target.
A copy's virtual finish time is its queue's cumulative word count, including that copy, divided by
the source's weight. All copies are sorted by finish time and truncated at the word budget, so every
prefix of the mix also follows the weights as long as no queue is exhausted.

Both sorts are range-partitioned and exclude the text, so no task has to hold an entire source.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.llm.rows import (
    KEY_COLUMNS,
    WORD_PATTERN,
    doc_id,
    key_columns,
    pack_deduplicated_rows,
    text,
)
from cartferry.llm.steps import settle
from cartferry.llm.totals import with_running_total
from cartferry.operators.skew import salted_join

# Metadata columns for each document copy in the mix.
COPY_COLUMNS = ("epoch", "finish_time", "position")


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings for a mix."""

    share: float = 1.0
    """Word budget, as a multiple of the corpus word count."""
    max_epochs: int = 1
    """Maximum number of times a document may be sampled."""
    seed: int = 0


DEFAULT_MIX_CONFIG = MixConfig()


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Return ``(doc_id, size, source_size, target, taken, source, copies)`` for each input row.

    ``weights`` has ``source`` and ``weight`` columns. Sizes are in words. ``target`` is the source's
    exact allocation, and ``taken`` is the number of words sampled from the document. Documents are
    never truncated, so each source ends up within one document of its target. ``copies`` lists the
    ``epoch``, ``finish_time`` and ``position`` (word offset in the mix) of each copy.

    Null is treated as a regular source. Sources without a positive, finite weight are not sampled,
    and the largest weight is used if a source has several. Null and blank texts have size 0 and are
    not sampled. Duplicate rows count as separate documents, and ids may be null. Ties in finish time
    are broken by source. Other columns are ignored, empty input returns no rows, and the result is
    deterministic.
    """
    doc_stats, budget = _with_source_stats(docs, weights, config)
    copies_by_doc = (
        _schedule_copies(doc_stats, budget, config)
        .groupBy("serial")
        .agg(F.sort_array(F.collect_list(F.struct(*COPY_COLUMNS))).alias("copies"))
    )
    copies = F.coalesce("copies", F.array())
    return doc_stats.join(copies_by_doc, "serial", "left").select(
        *("doc_id", "size", "source_size", "target"),
        (F.col("size") * F.size(copies)).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Build the mix described by ``plan_mix``: one row per copy, to be read in ``position`` order.

    Rows keep the document's columns and add ``epoch``, ``finish_time`` and ``position``,
    overwriting any existing columns with those names.
    """
    copies = _schedule_copies(
        *_with_source_stats(docs, weights, config), config
    ).select(*KEY_COLUMNS, *COPY_COLUMNS)
    row = F.col("row")
    for name in COPY_COLUMNS:
        row = row.withField(name, F.col(name))
    mixed = salted_join(
        copies, pack_deduplicated_rows(docs, _source_key()), KEY_COLUMNS
    )
    return mixed.select(row.alias("row")).select("row.*")


def cycled_weights(docs: DataFrame, cycle: list[float]) -> DataFrame:
    """Assign weights from ``cycle`` to sources round-robin, in code point order with null last."""
    sources = settle(
        docs.select(_source_column(), _source_key(), F.lit(1).alias("one")).distinct()
    )
    cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return with_running_total(sources, "rank", "one", ["queue"]).select(
        "source", F.get(F.lit(cycle), cycle_index).alias("weight")
    )


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _source_key() -> Column:
    """Return a non-null join key for the source that sorts the null source last."""
    return F.coalesce(F.concat(F.lit("0"), _source_column()), F.lit("1")).alias("queue")


def _with_source_stats(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return document sizes joined to their source's size, weight and target, plus the budget."""
    if config.share < 0 or config.max_epochs < 1:
        raise ValueError("a mix needs a share of 0 or more and at least one epoch")
    size = F.regexp_count(text(), F.lit(WORD_PATTERN)).cast("bigint").alias("size")
    # The row id is stable once materialized. It only serves to distinguish duplicate rows.
    row_id = F.monotonically_increasing_id().alias("serial")
    doc_sizes = settle(
        docs.select(
            doc_id(),
            *key_columns(_source_key()),
            _source_column(),
            _source_key(),
            size,
            row_id,
        )
    )
    source_stats = settle(_aggregate_sources(doc_sizes, weights))
    budget = config.share * (source_stats.agg(F.sum("source_size")).first()[0] or 0)
    return (
        salted_join(
            doc_sizes, _with_targets(source_stats, budget, config.max_epochs), "queue"
        ),
        budget,
    )


def _aggregate_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return ``(queue, source_size, weight)`` per source; a missing size or weight defaults to 0."""
    weight = F.col("weight").cast("double").alias("weight")
    source_weights = weights.select(_source_key(), weight, F.lit(0).alias("size"))
    return (
        doc_sizes.select("queue", "size", F.lit(0.0).alias("weight"))
        .unionByName(source_weights.filter((weight > 0) & (weight < math.inf)))
        .groupBy("queue")
        .agg(F.sum("size").alias("source_size"), F.max("weight").alias("weight"))
    )


def _with_targets(source_stats: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing exhausted sources' shortfall (water-filling)."""
    weight = F.col("weight")
    capacity = (F.col("source_size") * max_epochs).cast("double")
    words_per_weight = 0.0
    while True:
        is_exhausted = capacity <= weight * words_per_weight
        totals = F.sum(F.when(is_exhausted, capacity)), F.sum(
            F.when(~is_exhausted, weight)
        )
        exhausted_words, active_weight = source_stats.agg(*totals).first()
        next_words_per_weight = (
            (budget - (exhausted_words or 0)) / active_weight if active_weight else 0.0
        )
        if next_words_per_weight <= words_per_weight or math.isclose(
            next_words_per_weight, words_per_weight, rel_tol=1e-13
        ):
            return source_stats.withColumn(
                "target", F.least(capacity, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _schedule_copies(
    doc_stats: DataFrame, budget: float, config: MixConfig
) -> DataFrame:
    """Return the copies that fit the budget, each with its epoch, finish time and position."""
    size = F.col("size")
    shuffle_key = F.xxhash64(F.lit(config.seed), *KEY_COLUMNS).alias("lot")
    eligible_docs = doc_stats.filter((size > 0) & (F.col("weight") > 0)).select(
        *KEY_COLUMNS,
        "queue",
        shuffle_key,
        "serial",
        "size",
        "source_size",
        "weight",
        "target",
    )
    cumulative_words = F.col("epoch") * F.col("source_size") + F.col("sent")
    finish_time = (cumulative_words / F.col("weight")).alias("finish_time")
    copies = (
        with_running_total(eligible_docs, "sent", "size", ["lot", "serial"], "queue")
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
        )
        .filter(cumulative_words - size < F.col("target"))
        .select(*KEY_COLUMNS, "serial", "queue", "size", "epoch", finish_time)
    )
    mixed = with_running_total(copies, "end", "size", ["finish_time", "queue"])
    return mixed.filter(F.col("end") <= budget).withColumn(
        "position", F.col("end") - size
    )
