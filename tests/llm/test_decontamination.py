"""Tests that benchmark items are detected, verbatim or with new values, without false positives."""

from __future__ import annotations

import random

from cartferry.llm import decontamination
from cartferry.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.support import make_prose
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"

# A synthetic benchmark question.
QUESTION_TEMPLATE = (
    "{} walks {} {} to the old mill and meets {} there. Later {} rides another {} {} along the"
    " river with {}. How far has {} travelled in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", "Tom", 12, "miles", "Ann", "Tom"
)


def wrap_in_prose(seed: int, passage: str, words: int = 30) -> str:
    return f"{make_prose(seed, words)} {passage} {make_prose(-seed, 20)}"


def test_substituted_values_match_only_if_slots_are_filled_consistently(docs, table):
    passages = {
        1: ORIGINAL_QUESTION,
        2: ORIGINAL_QUESTION.upper().replace(" ", " \n ").replace(".", "!!"),
        3: QUESTION_TEMPLATE.format(
            "Raj", "8.5", "km", "Mia", "Raj", "1,200", "kilometres", "Mia", "Raj"
        ),
        4: QUESTION_TEMPLATE.format(
            "Jo Lou", "one", "foot", "Li", "Jo Lou", 9, "feet", "Li", "Jo Lou"
        ),
        5: QUESTION_TEMPLATE.format("Raj", 8, "km", "Mia", "Lee", 2, "km", "Bo", "Kim"),
        6: QUESTION_TEMPLATE.format(
            "Raj", 8, "km", "Raj", "Raj", 2, "km", "Raj", "Raj"
        ),
        7: QUESTION_TEMPLATE.format(
            "Raj", 8, "km", "Mia", "Raj", 2, "hours", "Mia", "Raj"
        ),
        8: "Tom walks 3 miles to the old mill and goes home.",
        9: " ".join(ORIGINAL_QUESTION.split()[5:19]),
    }
    docs_df = docs(
        [
            (doc_id, wrap_in_prose(doc_id, passage))
            for doc_id, passage in passages.items()
        ]
    )
    assert collect_sorted_rows(
        find_leaks(docs_df, table(ITEMS_SCHEMA, [(1, ORIGINAL_QUESTION)]))
    ) == [
        (1, 1, 1.0, 0),
        (2, 1, 1.0, 0),
        (3, 1, 1.0, 9),
        (4, 1, 1.0, 9),
        (9, 1, 14 / 30, 0),
    ]


def test_boilerplate_handling_finds_same_leaks_as_plain_join(docs, table, as_if_large):
    # A synthetic preamble, plus a closing line at one of two offsets that is too short for a leak.
    preamble = "the following are questions with several answers of which only one can be right"
    closing = "give your answer as a single capital letter"
    boilerplate_items = {
        n: f"{preamble} {make_prose(n, 20 + n % 2).lower()} {closing}"
        for n in range(40)
    }
    template_items = {
        100
        + n: QUESTION_TEMPLATE.format(
            "Tom", n, "km", "Ann", "Tom", 50 + n, "km", "Ann", "Tom"
        )
        for n in range(40)
    }
    five_name_item = QUESTION_TEMPLATE.format(
        "Al", 1, "km", "Bo", "Cy", 2, "km", "Di", "Ed"
    )
    benchmark_df = table(
        ITEMS_SCHEMA,
        [*boilerplate_items.items(), *template_items.items(), (200, five_name_item)],
    )
    passages = {
        1: preamble,
        2: closing,
        3: boilerplate_items[7],
        4: " ".join(boilerplate_items[9].split()[-13:]),
        5: QUESTION_TEMPLATE.format(
            "Raj", 900, "feet", "Mia", "Raj", 901, "feet", "Mia", "Raj"
        ),
        6: QUESTION_TEMPLATE.format(
            "Raj", 900, "feet", "Mia", "Lee", 901, "feet", "Jo", "Kim"
        ),
    }
    docs_df = docs(
        [
            (doc_id, wrap_in_prose(500 + doc_id, passage))
            for doc_id, passage in passages.items()
        ]
    )

    leaks = collect_sorted_rows(find_leaks(docs_df, benchmark_df))
    assert [leak[:2] for leak in leaks] == [
        *((doc_id, item_id) for doc_id in (1, 3) for item_id in boilerplate_items),
        (4, 9),
        *((5, item_id) for item_id in template_items),
        (6, 200),
    ]
    plain_join_leaks = collect_sorted_rows(
        find_leaks(docs_df, benchmark_df, MatchConfig(stock_uses=1000))
    )
    assert leaks == plain_join_leaks
    # Five distinct names must not map to two, regardless of how the windows are joined.
    assert (5, 200) not in [leak[:2] for leak in plain_join_leaks]
    assert {leak[0] for leak in leaks} == {leak[0] for leak in plain_join_leaks}
    item_counts = collect_sorted_rows(
        flag_contaminated(docs_df, benchmark_df), "doc_id", "n_items"
    )
    assert item_counts == [(1, 40), (2, 0), (3, 40), (4, 1), (5, 40), (6, 1)]
    assert collect_sorted_rows(drop_contaminated(docs_df, benchmark_df), "doc_id") == [
        (2,)
    ]


def test_value_heavy_items_match_with_substituted_values(docs, table):
    # Synthetic benchmark questions, and a synthetic price list that must not match any of them.
    prices = "{} kg at {} dollars, {} {} kg at {} dollars, {} {} kg at {} dollars."
    question = "{} buys " + prices + " Who pays most?"
    short_question = "{} {} km, {} {} km, {} {} km: how far?"
    items = [
        (1, question.format("Tom", 3, 5, "Ann", 2, 7, "Raj", 4, 6)),
        (2, short_question.format("Tom", 1, "Ann", 2, "Raj", 3)),
    ]
    variant = question.format("Mia", 8, 9, "Lee", 1, 12, "Bo", 10, 11)
    passages = {
        1: variant,
        2: variant.replace("most", "least"),
        3: short_question.format("Mia", 7, "Lee", 8, "Bo", 9),
        4: question.format("Mia", 8, 9, "Mia", 1, 12, "Mia", 10, 11),
        5: "Mia sold " + prices.format(8, 9, "Lee", 1, 12, "Bo", 10, 11),
    }
    docs_df = docs(
        [
            (doc_id, wrap_in_prose(doc_id, passage))
            for doc_id, passage in passages.items()
        ]
    )
    leaks = collect_sorted_rows(find_leaks(docs_df, table(ITEMS_SCHEMA, items)))
    assert leaks == [(1, 1, 1.0, 9), (2, 1, 21 / 22, 9), (3, 2, 1.0, 6)]


def test_detects_leaks_regardless_of_name_case_or_item_length(docs, table, monkeypatch):
    monkeypatch.setattr(decontamination, "MASKS_PER_PASS", 8)
    # Synthetic benchmark questions.
    items = [
        ORIGINAL_QUESTION,
        "What is 12 * 7?",
        "Who wrote Hamlet?",
        make_prose(99, 5000),
    ]
    variant = QUESTION_TEMPLATE.format(
        "Raj", 8, "km", "Mia", "Raj", 2, "km", "Mia", "Raj"
    )
    passages = [
        *(
            variant.lower(),
            variant.upper(),
            variant.title(),
            variant.replace("Raj", "RAJ"),
        ),
        "what is 12*7 and who wrote HAMLET",
        items[3],
        QUESTION_TEMPLATE.format("raj", 8, "km", "mia", "lee", 2, "km", "bo", "kim"),
        "What is 13 * 7? Who wrote Faust?",
    ]
    docs_df = docs(
        [
            (doc_id, wrap_in_prose(doc_id + 1, passage))
            for doc_id, passage in enumerate(passages)
        ]
    )
    assert collect_sorted_rows(
        find_leaks(docs_df, table(ITEMS_SCHEMA, enumerate(items)))
    ) == [
        *((doc_id, 0, 1.0, 9) for doc_id in range(4)),
        (4, 1, 1.0, 0),
        (4, 2, 1.0, 0),
        (5, 3, 1.0, 0),
    ]


def test_shared_preamble_scales_linearly_and_is_counted_exactly(
    docs, table, monkeypatch
):
    pair_counts = []
    original_leaking = decontamination._leaking

    def leaking_spy(matches_df, config):
        pair_counts.append(matches_df.select("doc_id", "item_id").distinct().count())
        return original_leaking(matches_df, config)

    monkeypatch.setattr(decontamination, "_leaking", leaking_spy)
    preamble = make_prose(0, 15).lower()
    items = [
        (n, f"{preamble} {make_prose(n, 12 + n % 7).lower()}") for n in range(1, 301)
    ]
    docs_df = docs(
        [(n, f"{preamble} and so on") for n in range(99)] + [(99, items[6][1])]
    )
    flags = collect_sorted_rows(flag_contaminated(docs_df, table(ITEMS_SCHEMA, items)))
    assert flags == [
        (n, True, 300, 7, 1.0 if n == 99 else 15 / 27, 0) for n in range(100)
    ]
    assert sum(pair_counts) < 100 + 300


def reference_leaks(texts: list[list[str]], items: list[list[str]]) -> list[tuple]:
    """Find leaks by brute force, aligning each item with each text at every offset.

    Assumes that every word is a literal, a number or a single-word name.
    """

    def words_match(item_word: str, doc_word: str, mode: str) -> bool:
        if mode == "written" or item_word.islower():
            return item_word.lower() == doc_word.lower()
        if item_word.isdigit():
            return doc_word.isdigit()
        return doc_word.istitle() or mode == "caseless"

    def find_matched_positions(
        item: list[str], text: list[str], offset: int, mode: str
    ) -> set[int]:
        positions = set()
        for start in range(max(0, -offset), min(len(item), len(text) - offset) - 7):
            if all(
                words_match(item[n], text[n + offset], mode)
                for n in range(start, start + 8)
            ):
                positions.update(range(start, start + 8))
        slots = [
            (item[n], text[n + offset].lower())
            for n in positions
            if not item[n].islower()
        ]
        name_pairs = {pair for pair in slots if pair[0].istitle()}
        num_one_to_many = len(set(slots)) - len(dict(slots))
        num_many_to_one = len(name_pairs) - len(
            {doc_word for _, doc_word in name_pairs}
        )
        return (
            positions
            if len(slots) - num_one_to_many - num_many_to_one >= 0.9 * len(slots)
            else set()
        )

    leaks = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            coverages = []
            for mode in ("written", "template", "caseless"):
                alignments = [
                    find_matched_positions(item, text, n, mode)
                    for n in range(-len(item), len(text))
                ]
                coverage = len(set().union(*alignments)) / len(item)
                coverages += [coverage] * (
                    coverage >= 0.7 or max(map(len, alignments)) >= 13
                )
            leaks += [(doc_id, item_id, max(coverages))] if coverages else []
    return leaks


def test_leaks_match_reference_on_random_variants(docs, table):
    rng = random.Random(0)
    names = ["Tom", "Ann", "Raj", "Mia"]

    def sample_value() -> str:
        return rng.choice([*names, "3", "4"])

    def mutate_word(word: str) -> str:
        if word.islower():
            return word if rng.random() < 0.97 else "other"
        return (
            word
            if rng.random() < 0.6
            else rng.choice([sample_value(), sample_value().lower()])
        )

    def make_phrase(seed: int, words: int) -> list[str]:
        literals = make_prose(seed, words).lower().replace(".", "").split()
        return [
            sample_value() if n % 4 == 1 else word for n, word in enumerate(literals)
        ]

    shared_prefix = make_phrase(100, 16)
    items = [
        shared_prefix * (n % 2) + make_phrase(n, 4 * rng.randint(3, 5))
        for n in range(10)
    ]
    texts = [
        [*map(mutate_word, rng.choice(items))][: rng.randint(12, 40)] for _ in range(80)
    ]
    docs_df = docs(enumerate(map(" ".join, texts)))
    benchmark_df = table(ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    expected = reference_leaks(texts, items)
    assert 20 < len({doc_id for doc_id, *_ in expected}) < 70
    assert (
        collect_sorted_rows(
            find_leaks(docs_df, benchmark_df), "doc_id", "item_id", "coverage"
        )
        == expected
    )

    flags_df = flag_contaminated(docs_df, benchmark_df, MatchConfig(stock_uses=2))
    for doc_id, n_items, item_id in collect_sorted_rows(
        flags_df, "doc_id", "n_items", "item_id"
    ):
        doc_leaks = [
            (-coverage, leak_item_id)
            for leak_doc_id, leak_item_id, coverage in expected
            if leak_doc_id == doc_id
        ]
        assert (n_items, item_id) == (
            len(doc_leaks),
            min(doc_leaks, default=(0, None))[1],
        )


def test_every_edge_case_row_gets_a_flag(docs, table):
    short_item = "which planet has nine moons"
    numeric_item = " ".join(map(str, range(20)))
    items = [
        (7, ORIGINAL_QUESTION),
        (3, ORIGINAL_QUESTION),
        (4, short_item),
        (5, "too short"),
        (6, numeric_item),
    ]
    benchmark_df = table(
        ITEMS_SCHEMA, [*items, (None, make_prose(77, 20)), (8, None), (9, "")]
    )
    rows = [
        (1, wrap_in_prose(1, ORIGINAL_QUESTION, words=100_000)),
        *[(2, f"{short_item}? {ORIGINAL_QUESTION}")] * 2,
        (2, make_prose(2, 50)),
        (None, short_item),
        (3, make_prose(77, 20)),
        (4, "too long " + " ".join(map(str, range(50, 90)))),
        (5, "which planet has"),
        (6, "nine moons"),
        (7, None),
        (8, ""),
    ]
    flags_df = flag_contaminated(docs(rows).coalesce(1), benchmark_df)
    assert collect_sorted_rows(
        flags_df, "doc_id", "contaminated", "n_items", "item_id"
    ) == [
        (None, True, 1, 4),
        (1, True, 1, 3),
        (2, False, 0, None),
        *[(2, True, 2, 3)] * 2,
        (3, True, 1, None),
        *((doc_id, False, 0, None) for doc_id in range(4, 9)),
    ]


def test_clean_rows_are_unchanged(docs, table, as_if_large):
    docs_df = docs(
        [
            (1, ORIGINAL_QUESTION),
            (1, "clean"),
            (None, ORIGINAL_QUESTION),
            (None, None),
            *[(2, "")] * 2,
        ]
    )
    clean_df = drop_contaminated(docs_df, table(ITEMS_SCHEMA, [(1, ORIGINAL_QUESTION)]))
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "clean"),
        (2, ""),
        (2, ""),
    ]


def test_empty_corpus_or_benchmark_has_no_leaks(docs, table):
    assert (
        drop_contaminated(
            docs([(1, ORIGINAL_QUESTION)]), table(ITEMS_SCHEMA, [])
        ).count()
        == 1
    )
    assert (
        find_leaks(docs([]), table(ITEMS_SCHEMA, [(1, ORIGINAL_QUESTION)])).collect()
        == []
    )
