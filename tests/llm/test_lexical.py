"""Test ranked lexical search against a brute-force BM25 reference."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from cartferry.llm import lexical
from cartferry.llm.lexical import search
from tests.llm.support import ASCII_LOWER, make_prose
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def extract_terms(text: str | None) -> list[str]:
    lowered = (text or "").translate(ASCII_LOWER)
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def reference_search(rows: list[tuple], items: list[tuple], k: int) -> Counter:
    bags = [
        (doc_id, bag) for doc_id, text in rows if (bag := Counter(extract_terms(text)))
    ]
    total_terms = sum(bag.total() for _, bag in bags)
    doc_freq = Counter(t for _, bag in bags for t in bag)

    def score_term(term: str, bag: Counter) -> int:
        idf = math.floor(
            1000 * math.log((2 * len(bags) + 2) / (2 * doc_freq[term] + 1))
        )
        length_norm = 75 + 25 * bag.total() * len(bags) // total_terms
        return idf * (10**9 * bag[term] // (1000 * bag[term] + 12 * length_norm))

    hits = Counter()
    for item_id, text in set(items):
        query_terms = Counter(extract_terms(text)).items()
        scored = [
            (sum(n * score_term(t, bag) for t, n in query_terms if t in bag), doc_id)
            for doc_id, bag in bags
        ]
        scored.sort(key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0))
        top_k = enumerate(scored[:k], 1)
        hits.update(
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in top_k
            if score > 0
        )
    return hits


@pytest.mark.parametrize("block_bytes", [lexical.BLOCK_BYTES, 1500])
def test_ranking_matches_reference_on_edge_cases(docs, table, as_if_large, block_bytes):
    rng = random.Random(0)
    fragments = ["Red ", "red,", "É-", "é_", "x1\n", "a b ", "zz ", "q "]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 6)))) for n in range(300)
    ]
    rows += [
        (None, "rare red"),
        *[(400, "rare red")] * 2,
        (401, None),
        (402, make_prose(1, 40_000)),
    ]
    rng.shuffle(rows)
    items = [
        (1, "red RED x1"),
        *[(2, "rare")] * 2,
        (2, "É"),
        (None, "a b é"),
        (3, None),
    ]
    items += [(4, "..."), (5, "unheard"), (6, make_prose(2, 5000))]
    result_df = search(
        docs(rows), table(ITEMS_SCHEMA, items), k=7, block_bytes=block_bytes
    )
    assert Counter(collect_sorted_rows(result_df)) == reference_search(rows, items, 7)


def test_documents_differing_only_in_non_query_terms_are_scored_once(
    docs, table, monkeypatch
):
    class_sizes = []
    original_bag_classes = lexical.bag_classes

    def spy_bag_classes(bags):
        class_sizes.extend(collect_sorted_rows(original_bag_classes(bags), "members"))
        return original_bag_classes(bags)

    monkeypatch.setattr(lexical, "bag_classes", spy_bag_classes)
    rows = [(n, f"{('fox', 'dog', 'owl')[n % 3]} filler{n}") for n in range(900)]
    result_df = search(docs(rows), table(ITEMS_SCHEMA, [(1, "fox dog")]), k=5)
    assert class_sizes == [(300,), (300,)]
    assert collect_sorted_rows(result_df, "rank", "doc_id") == [
        (1, 0),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 6),
    ]


def test_empty_documents_or_queries_return_no_rows(docs, table):
    assert search(docs([]), table(ITEMS_SCHEMA, [(1, "red")])).collect() == []
    assert search(docs([(1, "red")]), table(ITEMS_SCHEMA, [])).collect() == []
    assert search(docs([(1, "red")]), table(ITEMS_SCHEMA, [(1, None)])).collect() == []
