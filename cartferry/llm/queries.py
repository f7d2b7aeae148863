"""Queries that run each operator with its production settings on a directory of corpus tables.

The directory contains the ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``
tables, each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.llm import (
    collocations,
    decontamination,
    lexical,
    mixing,
    neighbours,
    perplexity,
    quality,
    repeats,
    reputation,
    simhash,
    templates,
    token_counts,
)
from cartferry.llm.encoders import Vocabulary
from cartferry.llm.reputation import ALLOW, BLOCK, Rule
from cartferry.operators.skew import salted_join
from cartferry.sources.tables import get_table_path

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
MIX_CONFIG = mixing.MixConfig(share=1.5, max_epochs=2)

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(get_table_path(corpus_dir, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` equals ``fold``.

    The result is false for a null id.
    """
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def quality_model(spark: SparkSession, corpus_dir: str) -> quality.QualityModel:
    """Train a classifier on the corpus's quality labels, holding out one of five folds."""
    train_labels = read_table(spark, corpus_dir, "labels").filter(~in_fold(0, 5))
    return quality.fit_quality(
        read_table(spark, corpus_dir, "documents"),
        train_labels.select("doc_id", F.col("quality").alias("label")),
    )


def nearest_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 100 = 0")
    )


def class_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document with a class-based language model trained on six of seven folds."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(2, 7)
    model = perplexity.fit_class_model(docs.filter(~held_out))
    return perplexity.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's deduplication statistics and a SHA-256 of its remaining bytes."""
    deduplicated = repeats.remove_repeats(read_table(spark, corpus_dir, "documents"))
    n_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("bigint")
    return deduplicated.select(
        "row.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's reputation.

    Pages are joined to labels on the document id at the end of the path, as in ``/en/123.html``.
    A page is bad if that document is labelled toxic or low quality.
    """
    pages = read_table(spark, corpus_dir, "pages")
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    labels = read_table(spark, corpus_dir, "labels")
    doc_labels = labels.groupBy("doc_id").agg(F.max(is_bad).alias("bad"))
    doc_id = F.regexp_extract(
        reputation.url_path(F.col("url")), r"/([0-9]++)(/|\.\w++)?\z", 1
    )
    page_docs = pages.select("url", doc_id.try_cast("bigint").alias("doc_id"))
    hosts = reputation.host_reputation(
        salted_join(page_docs, doc_labels, "doc_id", "left")
    )
    return reputation.filter_urls(pages, hosts, URL_RULES)


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    return decontamination.flag_contaminated(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1 and flag whether it meets the threshold."""
    docs = read_table(spark, corpus_dir, "documents")
    return quality.score_quality(docs, quality_model(spark, corpus_dir)).select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, corpus_dir, "documents")
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Plan how many words to take from each document for a mix 1.5 times the corpus size."""
    docs = read_table(spark, corpus_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG
    )
    return plan.withColumn("copies", F.size("copies"))


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = templates.extract_main_text(read_table(spark, corpus_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "has_template")


def phrase_collocations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among phrases seen at least 100 times."""
    return collocations.top_collocations(read_table(spark, corpus_dir, "documents"))


def lexical_matches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the 20 best-matching documents for each benchmark item."""
    return lexical.search(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )


def document_tokens(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the context length."""
    docs = read_table(spark, corpus_dir, "documents")
    counts = token_counts.count_tokens(docs, Vocabulary.read(TOKENIZER, tokenizer_dir))
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")
