"""Test query output schemas and row coverage on the smallest sample corpus."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from cartferry.llm import queries
from cartferry.llm.simhash import fingerprint
from cartferry.sources.tables import run_concurrently, parse_schema
from cartferry.specs import load_spec_sql
from tests.llm.support import load_reference_token_counter, split_words
from tests.support import get_sample_shop_dir

EXPECTED_SCHEMAS = {
    queries.nearest_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.class_model_scores: """
        doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
        base_score double, score double""",
    queries.repeated_passages: """
        doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string""",
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.benchmark_leaks: "doc_id bigint, contaminated boolean",
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken long",
    queries.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.phrase_collocations: """
        lang string, rank long, phrase string, a long, l long, r long, n long, score long""",
    queries.lexical_matches: "item_id bigint, rank int, doc_id bigint, score bigint",
    queries.document_tokens: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
}


def read_column_by_id(table_name: str, column: str) -> dict:
    arrow_table = pq.read_table(
        f"{get_sample_shop_dir('sf0.001')}/{table_name}.parquet"
    )
    return dict(
        zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist(), strict=True)
    )


@pytest.fixture(scope="module")
def results(spark):
    """Run the queries concurrently in separate sessions and return their dtypes and rows."""

    def run_query(query):
        result_df = query(spark.newSession(), get_sample_shop_dir("sf0.001"))
        return result_df.dtypes, result_df.collect()

    return dict(
        zip(
            EXPECTED_SCHEMAS,
            run_concurrently(spark, run_query, EXPECTED_SCHEMAS, at_once=4),
            strict=True,
        )
    )


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_leading_columns_match_expected_schema(results, query):
    expected_dtypes = [
        (field.name, field.dataType.simpleString())
        for field in parse_schema(EXPECTED_SCHEMAS[query])
    ]
    assert results[query][0][: len(expected_dtypes)] == expected_dtypes


@pytest.mark.parametrize(
    "query", [queries.phrase_collocations, queries.lexical_matches]
)
def test_query_matches_reference_sql(spark, query):
    corpus_dir = get_sample_shop_dir("sf0.01")
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(load_spec_sql(query.__name__)).fetchall()
    assert (
        sorted(map(tuple, query(spark, corpus_dir).collect())) == sorted(expected) != []
    )


def test_token_counts_match_reference_tokenizer(results):
    count_tokens = load_reference_token_counter(queries.TOKENIZER)
    texts = read_column_by_id("documents", "text")
    assert {row.doc_id: row[1:4] for row in results[queries.document_tokens][1]} == {
        n: (len(text.encode()), count_tokens(text), count_tokens(text) > 512)
        for n, text in texts.items()
    }


def test_every_hundredth_vector_gets_ten_neighbours(results):
    query_ids = [
        vec_id
        for vec_id in sorted(read_column_by_id("embeddings", "vec_id"))
        if vec_id % 100 == 0
    ]
    actual = sorted(row[:2] for row in results[queries.nearest_neighbours][1])
    assert actual == [(vec_id, rank) for vec_id in query_ids for rank in range(1, 11)]


def test_class_model_outperforms_unigrams_on_held_out_documents(results):
    texts = read_column_by_id("documents", "text")
    rows = results[queries.class_model_scores][1]
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == {
        n for n in texts if zlib.crc32(b"%d" % n) % 7 == 2
    }
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_digests_and_fingerprints_match_source_texts(results):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_column_by_id("documents", "text").items()
    }
    fingerprints = {
        row.doc_id: row.fingerprint for row in results[queries.simhash_groups][1]
    }
    assert fingerprints == {
        n: f"{fingerprint(text) % 2**64:016x}" for n, text in texts.items()
    }
    dedup_rows = results[queries.repeated_passages][1]
    assert {row.doc_id: row.n_bytes for row in dedup_rows} == {
        n: len(text) for n, text in texts.items()
    }
    for row in dedup_rows:
        is_unchanged = row.kept_sha256 == hashlib.sha256(texts[row.doc_id]).hexdigest()
        assert is_unchanged == (row.n_removed == 0) == (row.n_spans == 0)


def test_flags_documents_containing_benchmark_items(results):
    items = read_column_by_id("benchmark", "text").values()
    texts = read_column_by_id("documents", "text")
    flags = {
        row.doc_id: row.contaminated for row in results[queries.benchmark_leaks][1]
    }
    assert flags == {
        n: any(item in text for item in items) for n, text in texts.items()
    }


def test_source_word_counts_are_within_one_document_of_target(results):
    texts = read_column_by_id("documents", "text")
    rows_by_source = defaultdict(list)
    for row in results[queries.source_mix][1]:
        assert row.size == len(split_words(texts.pop(row.doc_id)))
        rows_by_source[row.source].append(row)
    assert not texts
    for rows in rows_by_source.values():
        assert abs(sum(row.taken for row in rows) - rows[0].target) < max(
            row.size for row in rows
        )


def test_each_page_has_extracted_article_text_and_url_verdict(results):
    pages = read_column_by_id("pages", "html")
    assert sorted(row.page_id for row in results[queries.url_verdicts][1]) == sorted(
        pages
    )
    for row in results[queries.page_texts][1]:
        article = re.search("(?s)<article>(.*)</article>", pages.pop(row.page_id))[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert row.text == "\n".join(filter(None, blocks))
    assert not pages
