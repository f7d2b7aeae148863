"""Test the class-based language model and exchange clustering against reference calculations."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from cartferry.llm import exchange, perplexity, tallies
from cartferry.llm.perplexity import (
    ENDINGS,
    classify_endings,
    fit_class_model,
    score_texts,
    word_classes,
)
from tests.llm.support import make_prose, split_words
from tests.support import collect_sorted_rows

PARTS_OF_SPEECH = (
    ("the", "a", "one"),
    ("cat", "dog", "owl", "fox"),
    ("runs", "eats", "naps", "hid"),
)


def make_sentences(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for words in PARTS_OF_SPEECH * 12)


def test_exchange_learns_parts_of_speech_and_outperforms_unigrams_on_unseen_text(docs):
    model = fit_class_model(
        docs([(n, make_sentences(n)) for n in range(400)]), classes=10, sweeps=4
    )
    class_by_word = dict(collect_sorted_rows(word_classes(model), "word", "class"))
    pos_classes = [{class_by_word[word] for word in words} for words in PARTS_OF_SPEECH]
    assert sum(map(len, pos_classes)) == len(set.union(*pos_classes))

    reversed_text = " ".join(reversed(make_sentences(999).split()))
    held_out_df = docs([(1, make_sentences(999)), (2, reversed_text)])
    forward_row, reversed_row = sorted(score_texts(held_out_df, model).collect())
    assert (
        reversed_row.score
        < reversed_row.unigram_score
        == pytest.approx(forward_row.unigram_score)
    )
    assert forward_row.score > forward_row.unigram_score + 10
    assert forward_row.perplexity == pytest.approx(10 ** (-forward_row.score / 37))


@pytest.mark.parametrize("head_words", [perplexity.HEAD_WORDS, 4])
def test_rare_words_with_same_suffix_are_clustered_by_context(docs, head_words):
    templates = ("the {}ation runs", "we {}ation it")
    train_df = docs([(n, templates[n % 2].format(n)) for n in range(10_000)])
    model = fit_class_model(train_df, classes=10, sweeps=4, head_words=head_words)
    class_by_word = dict(collect_sorted_rows(word_classes(model), "word", "class"))
    noun_classes, verb_classes = (
        {class_by_word[f"{n}ation"] for n in range(parity, 10_000, 2)}
        for parity in (0, 1)
    )
    assert len(class_by_word) == 10_004
    assert not noun_classes & verb_classes


@pytest.mark.parametrize("fan_out", [tallies.FAN_OUT, 3])
def test_multi_block_sweeps_match_reference_assignments(docs, monkeypatch, fan_out):
    monkeypatch.setattr(perplexity, "BLOCK_TOKENS", 200)
    monkeypatch.setattr(tallies, "FAN_OUT", fan_out)
    rng = random.Random(1)
    words = [f"w{n}" for n in range(60)]
    texts = [rng.choices(words, range(1, 61), k=50) for _ in range(20)]
    train_df = docs([(n, " ".join(text)) for n, text in enumerate(texts)])
    model = fit_class_model(train_df, classes=5, sweeps=3, head_words=10)
    class_by_word = dict(collect_sorted_rows(word_classes(model), "word", "class"))
    tokens = [None, *class_by_word]
    symbols = np.append(
        0, perplexity.Lexicon(*model.head.value).symbols(pa.array(list(class_by_word)))
    )
    bigrams = np.zeros((len(tokens), len(tokens)))
    for a, b in (pair for text in texts for pair in pairwise([None, *text, None])):
        bigrams[tokens.index(a), tokens.index(b)] += 1

    def compute_log_likelihood(classes):
        return exchange.log_likelihood(
            np.eye(5)[classes].T @ bigrams @ np.eye(5)[classes]
        )

    def find_best_class(classes, symbol):
        return max(
            range(1, 5),
            key=lambda target: compute_log_likelihood(
                np.where(symbols == symbol, target, classes)
            ),
        )

    assignments = [np.where(symbols < 0, 4, np.minimum(symbols, 4))]
    for sweep in range(3):
        updated, update_mask = assignments[-1].copy(), (symbols != 0) & (
            symbols % 2 == sweep % 2
        )
        updated[update_mask] = [
            find_best_class(assignments[-1], symbol) for symbol in symbols[update_mask]
        ]
        assignments.append(updated)
    assert (
        list(class_by_word.values())
        == max(assignments, key=compute_log_likelihood)[1:].tolist()
    )
    assert list(class_by_word.values()) != assignments[0][1:].tolist()


def test_edge_case_scores_match_reference_for_head_and_tail_words(docs):
    train_rows = [
        (1, make_prose(1, 30_000)),
        *[(2, " The\tTHE É é x\n")] * 2,
        (3, None),
        (None, "a b"),
    ]
    rows = [*train_rows, (4, ""), (5, f"unseen {make_prose(5, 50)} {'w' * 99}")]
    model = fit_class_model(docs(train_rows), classes=4, sweeps=1, head_words=100)
    class_by_word = dict(collect_sorted_rows(word_classes(model), "word", "class"))
    counts_by_suffix = [Counter() for _ in range(ENDINGS)]
    for suffix, class_id in zip(
        classify_endings(pa.array(list(class_by_word))),
        class_by_word.values(),
        strict=True,
    ):
        counts_by_suffix[suffix][class_id] += 1
    counts_by_suffix = [
        counts or Counter(class_by_word.values()) for counts in counts_by_suffix
    ]
    probs_by_suffix = [
        {class_id: n / counts.total() for class_id, n in counts.items()}
        for counts in counts_by_suffix
    ]

    def tag_tokens(text):
        return [
            (None, 0),
            *((word, class_by_word.get(word)) for word in split_words(text)),
            (None, 0),
        ]

    def get_class_probs(word, class_id):
        return (
            probs_by_suffix[classify_endings(pa.array([word]))[0]]
            if class_id is None
            else {class_id: 1}
        ).items()

    token_counts = Counter(
        token for _, text in train_rows for token in tag_tokens(text)[1:]
    )
    class_bigrams = Counter(
        (a[1], b[1]) for _, text in train_rows for a, b in pairwise(tag_tokens(text))
    )
    class_masses = sum(map(Counter, probs_by_suffix), Counter())
    for (_, class_id), count in token_counts.items():
        class_masses[class_id] += count + 1

    def get_transition_prob(src, dst):
        out_counts = [
            count
            for (prev_class, _), count in class_bigrams.items()
            if prev_class == src
        ]
        prior = class_masses[dst] / class_masses.total()
        return (class_bigrams[src, dst] + len(out_counts) * prior) / (
            sum(out_counts) + len(out_counts)
        )

    def get_bigram_prob(a, b):
        return sum(
            src_prob
            * dst_prob
            * get_transition_prob(src, dst)
            * (token_counts[b] + 1)
            / class_masses[dst]
            for src, src_prob in get_class_probs(*a)
            for dst, dst_prob in get_class_probs(*b)
        )

    assert sum(get_transition_prob(0, dst) for dst in class_masses) == pytest.approx(1)
    assert (model.tokens, model.distinct_tokens) == (
        token_counts.total(),
        len(token_counts),
    )
    scored = score_texts(docs(rows), model).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        start, *tokens = tag_tokens(dict(rows)[row.doc_id])
        unigram_scores = (
            math.log10((token_counts[t] + 1) / (model.tokens + len(token_counts) + 1))
            for t in tokens
        )
        bigram_scores = (
            math.log10(get_bigram_prob(a, b)) for a, b in pairwise([start, *tokens])
        )
        expected = (
            len(tokens),
            sum(token in token_counts for token in tokens),
            sum(unigram_scores),
            sum(bigram_scores),
        )
        assert row[1:5] == pytest.approx(expected)


def test_breaks_frequency_ties_by_byte_order_and_includes_long_word_in_head(docs):
    long_word = "w" * 5000
    model = fit_class_model(
        docs([(1, f"b a é {long_word} {long_word} z")]), classes=6, sweeps=0
    )
    class_by_word = dict(collect_sorted_rows(word_classes(model), "word", "class"))
    assert class_by_word == {long_word: 1, "a": 2, "b": 3, "z": 4, "é": 5}
    assert model.head.value[0].nbytes < 200


def test_all_tokens_are_unknown_with_empty_training_set(docs):
    model = fit_class_model(docs([]), sweeps=1)
    (row,) = score_texts(docs([(1, "two words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (3, 0, 0)
    assert row.perplexity == pytest.approx(ENDINGS + 1)
    assert score_texts(docs([]), model).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_best_class_has_maximum_likelihood(seed):
    rng = np.random.default_rng(seed)
    sequence = np.array([0, *rng.integers(0, 9, 60), 0])
    class_by_symbol = np.array([0, *rng.integers(1, 4, 8)])
    src, dst = sequence[:-1], sequence[1:]

    def count_transitions(symbol, target_class):
        classes = np.where(np.arange(9) == symbol, target_class, class_by_symbol)
        return (
            np.bincount(classes[src] * 4 + classes[dst], minlength=16).reshape(4, 4)
            * 1.0
        )

    for symbol in range(1, 9):
        out_counts = np.bincount(
            class_by_symbol[dst[(src == symbol) & (dst != symbol)]], minlength=4
        )
        in_counts = np.bincount(
            class_by_symbol[src[(dst == symbol) & (src != symbol)]], minlength=4
        )
        self_loops = ((src == symbol) & (dst == symbol)).sum()
        current = class_by_symbol[symbol]
        chosen = exchange.best_class(
            count_transitions(symbol, current),
            current,
            out_counts,
            in_counts,
            self_loops,
        )
        likelihoods = {
            target: exchange.log_likelihood(count_transitions(symbol, target))
            for target in (1, 2, 3)
        }
        assert likelihoods[chosen] == pytest.approx(max(likelihoods.values()))
