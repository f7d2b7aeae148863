"""Test source mixing against hand-computed targets and a weighted fair queueing reference."""

from __future__ import annotations

import random
from collections import Counter, deque
from functools import reduce

import pytest
from xxhash import xxh64_intdigest

from cartferry.llm.mixing import MixConfig, cycled_weights, mix_sources, plan_mix
from tests.llm.support import make_prose
from tests.support import collect_sorted_rows

WEIGHTS_SCHEMA = "source string, weight double"


def test_schedules_sources_by_finish_time_until_budget_is_exhausted(docs):
    counts = {"B": 4, "a": 60, "é": 12, None: 44}
    sources = [source for source, count in counts.items() for _ in range(count)]
    input_df = docs(
        [(n, make_prose(n, 5 + n % 2 * 10), source) for n, source in enumerate(sources)]
    )
    weights_df = cycled_weights(input_df, [3.0, 1.0, 2.0])
    weight_by_source = dict(collect_sorted_rows(weights_df))
    assert weight_by_source == {"B": 3, "a": 1, "é": 2, None: 3}

    config = MixConfig(share=1.5, max_epochs=2)
    plan = plan_mix(input_df, weights_df, config).collect()
    # Of the 1,800-word budget, B is capped at 80, é at 240 and the null source at 880; "a" gets the rest.
    targets = {"B": 80, "a": 600, "é": 240, None: 880}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)

    words_by_source = Counter()
    position = 0
    last_finish_time = 0.0
    for copy, row in sorted(
        ((c, r) for r in plan for c in r.copies), key=lambda x: x[0].position
    ):
        assert (copy.position, copy.epoch) == (
            position,
            words_by_source[row.source] // row.source_size,
        )
        words_by_source[row.source] += row.size
        assert (
            last_finish_time
            <= copy.finish_time
            == words_by_source[row.source] / weight_by_source[row.source]
        )
        position = position + row.size
        last_finish_time = copy.finish_time
    assert 1800 - 15 < position <= 1800
    assert words_by_source == pytest.approx(targets, abs=15)
    assert all(row.taken == row.size * len(row.copies) <= 2 * row.size for row in plan)
    assert sorted(
        plan_mix(input_df.repartition(7), weights_df, config).collect()
    ) == sorted(plan)


def reference_schedule(rows: list[tuple], weights: dict, config: MixConfig) -> Counter:
    """Return the word count sampled per document, scheduling by earliest finish time."""

    def chain_hash(*parts: bytes) -> int:
        return reduce(lambda seed, part: xxh64_intdigest(part, seed), parts, 42)

    def get_shuffle_key(row: tuple) -> int:
        id_bytes = row[0].to_bytes(8, "little")
        content_hash = chain_hash(
            id_bytes, row[1].encode(), f"0{row[2]}".encode()
        ).to_bytes(8, "little")
        return (
            chain_hash(config.seed.to_bytes(4, "little"), id_bytes, content_hash)
            ^ 1 << 63
        )

    shuffled = [
        (n, len(text.split()), source)
        for n, text, source in sorted(rows, key=get_shuffle_key)
    ]
    queues = {
        s: deque([r for r in shuffled if r[2] == s] * config.max_epochs)
        for s in weights
    }
    capacity = {
        source: sum(size for _, size, _ in queue) for source, queue in queues.items()
    }
    budget = config.share * sum(size for _, size, _ in shuffled)
    low = 0.0
    high = 1e9
    for _ in range(100):
        mid = (low + high) / 2
        targets = {
            source: min(capacity[source], mid * weights[source]) for source in weights
        }
        low, high = (mid, high) if sum(targets.values()) < budget else (low, mid)

    words_by_source = Counter()
    words_by_doc = Counter()
    while pending := [
        source
        for source in sorted(weights)
        if words_by_source[source] < targets[source]
    ]:
        next_source = min(
            pending, key=lambda s: (words_by_source[s] + queues[s][0][1]) / weights[s]
        )
        doc_id, size, _ = queues[next_source].popleft()
        if words_by_source.total() + size > budget:
            break
        words_by_source[next_source] += size
        words_by_doc[doc_id] += size
    return words_by_doc


def test_plan_matches_reference_scheduler(docs, table):
    rng = random.Random(0)
    weights = {"a": 3.0, "b": 1.1, "c": 2.3, "d": 0.7}
    sources = rng.choices(list(weights), [1, 5, 4, 3], k=300)
    rows = [
        (n, make_prose(n, rng.randint(1, 60)), source)
        for n, source in enumerate(sources)
    ]
    config = MixConfig(share=1.2, max_epochs=2, seed=5)
    plan_df = plan_mix(docs(rows), table(WEIGHTS_SCHEMA, weights.items()), config)
    assert Counter(
        dict(collect_sorted_rows(plan_df, "doc_id", "taken"))
    ) == reference_schedule(rows, weights, config)


def test_handles_edge_case_rows_and_weights(docs, table):
    rows = [
        *[(1, "one\ttwo words", "a")] * 2,
        (None, make_prose(1, 50_000), "a"),
        (2, None, "a"),
        (3, " ", "blank"),
        *((4, "no weight", source) for source in ("unlisted", "zero", "nan")),
    ]
    weights = [
        ("a", 1.0),
        ("a", None),
        ("blank", 5.0),
        ("zero", 0.0),
        ("nan", float("nan")),
    ]
    plan_df = plan_mix(docs(rows), table(WEIGHTS_SCHEMA, weights), MixConfig(share=9))
    assert collect_sorted_rows(
        plan_df, "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (None, 50_000, 50_004, 50_004, 50_000),
        *[(1, 2, 50_004, 50_004, 2)] * 2,
        (2, 0, 50_004, 50_004, 0),
        (3, 0, 0, 0, 0),
        *[(4, 2, 2, 0, 0)] * 3,
    ]


def test_mix_repeats_full_rows_and_breaks_ties_by_source(docs, table):
    input_df = docs([(1, "x y", None), (1, "x y", "a"), (1, "x y", "a")])
    mixed_df = mix_sources(
        input_df,
        table(WEIGHTS_SCHEMA, [("a", 1.0), (None, 1.0)]),
        MixConfig(1.7, max_epochs=2),
    )
    assert mixed_df.columns == [*input_df.columns, "epoch", "finish_time"]
    assert collect_sorted_rows(mixed_df, "position", "source", "epoch", "size") == [
        (0, "a", 0, "mine"),
        (2, None, 0, "mine"),
        (4, "a", 0, "mine"),
        (6, None, 1, "mine"),
        (8, "a", 1, "mine"),
    ]


def test_empty_input_returns_no_rows(docs, table):
    assert plan_mix(docs([]), table(WEIGHTS_SCHEMA, [("a", 1.0)])).collect() == []
