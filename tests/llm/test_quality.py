"""Test the quality classifier on held-out texts and against a reference weighted k-NN vote."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from cartferry.llm import quality
from cartferry.llm.queries import quality_scores, read_table
from tests.llm.support import make_junk_text, make_prose
from tests.support import collect_sorted_rows, get_sample_shop_dir

LABELS_SCHEMA = "doc_id bigint, label int"
TRAINING_DOCS = [
    (n, make_prose(n, 80) if n % 4 else make_junk_text(n)) for n in range(240)
]


@pytest.fixture
def model(docs, table):
    labels = [(n, int(n % 4 > 0)) for n, _ in TRAINING_DOCS]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (9999, 0), labels[5]]
    train_df = docs([*TRAINING_DOCS, TRAINING_DOCS[1], (None, None)])
    return quality.fit_quality(
        train_df, table(LABELS_SCHEMA, labels + edge_case_labels)
    )


def test_classifies_unseen_texts_by_weighted_knn_vote(docs, model):
    rows = [
        (n, make_prose(n, 60) if n % 2 else make_junk_text(n))
        for n in range(1000, 1020)
    ]
    rows.append((1021, make_prose(1021, 20_000)))
    scores = dict(collect_sorted_rows(quality.score_quality(docs(rows), model)))
    assert [scores[n] >= quality.THRESHOLD for n, _ in rows] == [
        n % 2 == 1 for n, _ in rows
    ]

    assert len(model.labels) == len(TRAINING_DOCS)
    for doc_id, text in rows:
        (counts,) = quality.term_counts(pa.array([text.encode()]))
        similarities = model.examples @ quality.latent_vectors(counts, model)[0]
        nearest = np.argsort(-similarities)[: quality.NUM_NEIGHBOURS]
        expected_score = np.average(
            model.labels[nearest], weights=similarities[nearest] ** quality.SHARPNESS
        )
        assert scores[doc_id] == pytest.approx(expected_score, abs=1e-3)


def test_scores_and_filters_edge_case_rows_by_text_only(docs, model):
    clean_text = make_prose(500, 50)
    input_df = docs(
        [
            (1, None),
            (2, ""),
            (3, "?!"),
            (None, clean_text),
            *[(4, clean_text)] * 2,
            (5, make_junk_text(501)),
        ]
    )
    scores = collect_sorted_rows(quality.score_quality(input_df, model))
    assert [score for _, score in scores[1:4]] == pytest.approx([0.75] * 3)
    assert scores[0][1] == pytest.approx(scores[4][1]) == pytest.approx(scores[5][1])
    filtered_df = quality.drop_low_quality(input_df, model)
    assert filtered_df.dtypes == input_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (n, "mine") for n in (None, 1, 2, 3, 4, 4)
    ]


def test_vote_includes_examples_tied_with_kth_neighbour(docs, table):
    same_terms_df = docs([(1, "red blue "), (2, "blue red ")])
    model = quality.fit_quality(same_terms_df, table(LABELS_SCHEMA, [(1, 1), (2, 0)]))
    scores_df = quality.score_quality(same_terms_df, model, neighbours=1)
    assert [row.score for row in scores_df.collect()] == pytest.approx([0.5, 0.5])


def test_max_examples_limits_training_set_size(docs, table):
    labels_df = table(LABELS_SCHEMA, [(n, 1) for n, _ in TRAINING_DOCS])
    assert (
        len(quality.fit_quality(docs(TRAINING_DOCS), labels_df, max_examples=10).labels)
        == 10
    )


def test_empty_training_set_yields_neutral_scores(docs, table):
    model = quality.fit_quality(docs([]), table(LABELS_SCHEMA, []))
    assert collect_sorted_rows(
        quality.score_quality(docs([(1, "some text")]), model)
    ) == [(1, 0.5)]
    assert quality.score_quality(docs([]), model).collect() == []


def test_per_class_recall_reaches_90_percent_on_held_out_sample(spark):
    corpus_dir = get_sample_shop_dir("sf0.01")
    held_out_df = quality_scores(spark, corpus_dir).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, corpus_dir, "labels"), "doc_id")
    pairs = collect_sorted_rows(labelled_df, "quality", "predicted")
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for true_label, predicted in pairs
                    if true_label == label
                ]
            )
            >= 0.9
        )
