"""Test that each pipeline stage removes only the records it targets."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cartferry.llm.steps import settle
from tests.llm.support import DOCUMENTS_SCHEMA, make_junk_text, make_prose
from tests.support import make_arrow_table, collect_sorted_rows

ITEM = make_prose(900, 25)
PASSAGE = make_prose(901, 60)
LONG = make_prose(902, 20_000)

CLEAN_DOCS = [(n, make_prose(n, 80), f"source{n % 2}") for n in range(120)]
JUNK_DOCS = [(n, make_junk_text(n), "source0") for n in range(200, 260)]
EDGE_CASE_DOCS = [
    (300, None, None),
    (None, make_prose(301, 40), None),
    (302, LONG, "source1"),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[1],
    (400, CLEAN_DOCS[2][1], "source0"),
    (401, f"{LONG} End.", None),
    (402, "", None),
]
SHARED_PASSAGE_DOCS = [
    (n, f"{make_prose(n, 90)}\n{PASSAGE}", "source0") for n in (500, 501)
]
CONTAMINATED_DOCS = [
    (600, f"{make_prose(600, 50)} {ITEM} {make_prose(601, 9)}", "source1")
]


def write_corpus(output_dir, labelled_docs: list[tuple]) -> str:
    tables = {
        "documents": (
            DOCUMENTS_SCHEMA,
            [{"doc_id": n, "text": text} for n, text, _ in labelled_docs],
        ),
        "labels": (
            "doc_id bigint, quality int",
            [{"doc_id": n, "quality": int(n < 200)} for n, *_ in labelled_docs],
        ),
        "benchmark": ("item_id bigint, text string", [{"item_id": 1, "text": ITEM}]),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, docs, tmp_path):
    corpus_dir = write_corpus(tmp_path, CLEAN_DOCS + JUNK_DOCS)
    filtered_df = input_df = docs(
        CLEAN_DOCS
        + JUNK_DOCS
        + EDGE_CASE_DOCS
        + DUPLICATE_DOCS
        + SHARED_PASSAGE_DOCS
        + CONTAMINATED_DOCS
    )
    expected_by_stage = [
        CLEAN_DOCS
        + EDGE_CASE_DOCS
        + DUPLICATE_DOCS
        + SHARED_PASSAGE_DOCS
        + CONTAMINATED_DOCS,
        *[CLEAN_DOCS + EDGE_CASE_DOCS + SHARED_PASSAGE_DOCS + CONTAMINATED_DOCS] * 2,
        CLEAN_DOCS + EDGE_CASE_DOCS + SHARED_PASSAGE_DOCS,
    ]
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (name, stage), rows in zip(filter_stages, expected_by_stage, strict=True):
        filtered_df = settle(stage(spark, filtered_df, corpus_dir))
        assert filtered_df.dtypes == input_df.dtypes, name
        assert collect_sorted_rows(filtered_df, "doc_id", "row") == collect_sorted_rows(
            docs(rows), "doc_id", "row"
        ), name

    texts = dict(collect_sorted_rows(filtered_df, "doc_id", "text"))
    assert all(texts[n] == text for n, text, _ in CLEAN_DOCS + EDGE_CASE_DOCS)
    assert all(
        len(texts[n]) == pytest.approx(len(make_prose(n, 90)), abs=9)
        for n, *_ in SHARED_PASSAGE_DOCS
    )

    mixed_rows = collect_sorted_rows(
        mix_stage(spark, filtered_df, corpus_dir), "doc_id", "text"
    )
    assert set(mixed_rows) <= set(texts.items())
    word_count = sum(len(text.split()) for _, text in mixed_rows)
    assert (
        0
        < word_count
        <= 1.5 * sum(len((text or "").split()) for text in texts.values())
    )


def test_each_stage_returns_no_rows_for_empty_input(spark, docs, tmp_path):
    corpus_dir = write_corpus(tmp_path, CLEAN_DOCS[:5] + JUNK_DOCS[:5])
    empty_df = docs([])

    def run_stage(stage) -> tuple:
        result_df = stage(spark, empty_df, corpus_dir)
        return result_df.collect(), result_df.columns[: len(empty_df.columns)]

    stages = [stage for _, stage in corpus_pipeline.STAGES]
    assert list(map(run_stage, stages)) == [([], empty_df.columns)] * len(stages)


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
