"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT

Each stage takes a Spark session, the previous stage's output and the directory of corpus tables.
Stages process texts of any length without truncation and return no rows for empty input. All but
the last preserve the input columns, including extra columns with any name.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from cartferry import build_session
from cartferry.llm import decontamination, mixing, quality, repeats, simhash
from cartferry.llm.queries import MIX_CONFIG, SOURCE_WEIGHTS, quality_model, read_table
from cartferry.llm.steps import materialize_and_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    Null and empty texts get the mean label as their score, and duplicate rows are kept or dropped
    together. The threshold is inclusive.
    """
    return quality.drop_low_quality(docs, quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Duplicate rows are reduced to one, and all null and blank texts count as one cluster. Null ids
    sort last.
    """
    return simhash.drop_near_duplicates(docs)


def strip_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte passage that occurs more than once, and drop documents left blank.

    Null, empty and short texts are unchanged. Duplicate rows count as repeats of each other, so
    their text is removed from every copy.
    """
    return repeats.strip_repeats(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document copy in the mix, with its epoch, finish time and position.

    Texts without words are excluded, duplicate rows count as separate documents, and the null
    source is assigned its weight last. Ties in finish time are broken by source order. Input
    columns named ``epoch``, ``finish_time`` or ``position`` are overwritten.
    """
    return mixing.mix_sources(
        docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", strip_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("mix_sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage's output is materialized as Parquet and cleaned up once the next one is written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage_fn) = stages
        return materialize_and_cleanup(
            lambda: stage_fn(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)


def main() -> None:
    """Write the training mix of a corpus."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.corpus).orderBy("position").write.parquet(args.output)


if __name__ == "__main__":
    main()
