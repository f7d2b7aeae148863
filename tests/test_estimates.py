"""Tests that validate approximate aggregates against exact values and models against holdout data."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartferry.models import predictions
from cartferry.models.classifier import SCORE_SCHEMA, classify
from cartferry.plans import profiling
from cartferry.sources.tables import Journal
from tests.support import collect_sorted_rows, get_sample_shop_dir


@pytest.fixture(params=["sample", "messy"])
def source_dir(request, messy_shop):
    return messy_shop if request.param == "messy" else get_sample_shop_dir("sf0.1")


def read(source_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{source_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def test_approx_distinct_customers_is_within_five_percent(spark, source_dir):
    emails_by_period = defaultdict(list)
    for email, created_at in read(
        source_dir, "shop_orders", "customer_email", "created_at"
    ):
        if email is not None:
            for period in (
                ("all", f"{created_at:%Y}", f"{created_at:%Y-%m}")
                if created_at
                else ("all", "unknown")
            ):
                emails_by_period[period].append(email.strip(" ").lower())
    result = profiling.approx_distinct_customers(spark, source_dir).collect()
    assert sorted(row.period for row in result) == sorted(emails_by_period)
    for period, order_count, estimate in result:
        assert order_count == len(emails_by_period[period])
        assert estimate == pytest.approx(
            len(set(emails_by_period[period])), rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, source_dir):
    line_counts = Counter(
        order_id for (order_id,) in read(source_dir, "order_items", "order_id")
    )
    values_by_group = defaultdict(list)
    orders = read(source_dir, "shop_orders", "entity_id", "grand_total", "created_at")
    for order_id, total, created_at in orders:
        year = f"{created_at:%Y}" if created_at else "unknown"
        values_by_group[year, "line_count"].append(line_counts[order_id])
        if total is not None:
            values_by_group[year, "grand_total"].append(total)
    result = profiling.approx_order_quantiles(spark, source_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(values_by_group)
    for row in result:
        group = values_by_group[row[:2]]
        assert (row.value_count, row.max_value) == (len(group), max(group))
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in group
            assert mean(value < estimate for value in group) <= quantile + 0.002
            assert mean(value <= estimate for value in group) >= quantile - 0.002


def assert_frequent_phones(spark, source_dir: str) -> None:
    raw_phones = read(source_dir, "order_addresses", "telephone")
    exact_counts = Counter(
        filter(None, (re.sub("[^0-9]", "", phone or "") for (phone,) in raw_phones))
    )
    total = exact_counts.total()
    estimates = {
        row.digits: row
        for row in profiling.frequent_phones(spark, source_dir).collect()
    }
    assert {
        digits for digits, count in exact_counts.items() if count >= 0.003 * total
    } <= set(estimates)
    for digits, row in estimates.items():
        assert exact_counts[digits] >= 0.002 * total
        assert abs(row.row_estimate - exact_counts[digits]) <= 0.001 * total
        assert row.total_rows == total


def test_frequent_phones(spark, source_dir):
    assert_frequent_phones(spark, source_dir)


@pytest.mark.parametrize("rare", [0, 60_000])
def test_frequent_phones_when_input_is_empty_or_exceeds_sketch_capacity(
    spark, shop_with, rare
):
    phones = [str(n) for n in range(rare)] + [f"0-{n}" for n in range(1, 21)] * (
        rare // 300
    )
    random.Random(0).shuffle(phones)
    assert_frequent_phones(
        spark, shop_with(order_addresses=[{"telephone": p} for p in phones])
    )


def is_sampled(key: str) -> bool:
    return hashlib.sha256(key.encode()).digest()[0] < 51


def held_out(rows: list, key_col: str, label_col: str) -> list:
    for row in rows:
        expected_split = "test" if is_sampled(row[key_col]) else "train"
        assert row.split == ("unlabelled" if row[label_col] is None else expected_split)
    return [row for row in rows if row.split == "test"]


def test_segment_model_beats_majority_class_baseline(spark):
    rows = predictions.predict_customer_segment(
        spark, get_sample_shop_dir("sf0.01")
    ).collect()
    label_counts = Counter(row.known_segment for row in rows if row.split == "train")
    test_rows = held_out(rows, "email", "known_segment")
    baseline_accuracy = mean(
        row.known_segment == label_counts.most_common(1)[0][0] for row in test_rows
    )
    assert (
        mean(row.known_segment == row.predicted_segment for row in test_rows)
        >= baseline_accuracy + 0.15
    )
    assert {row.predicted_segment for row in rows} <= set(label_counts)


def test_carrier_model_meets_accuracy_threshold_and_persists_score(spark, workspace):
    rows = predictions.predict_carrier(
        spark, get_sample_shop_dir("sf0.01"), workspace
    ).collect()
    is_correct = [
        row.known_carrier == row.predicted_carrier
        for row in rows
        if row.split == "test"
    ]
    assert mean(is_correct) >= 0.9
    assert collect_sorted_rows(
        Journal(spark, f"{workspace}/model_scores", SCORE_SCHEMA).read()
    ) == [
        ("known_carrier", "accuracy", pytest.approx(mean(is_correct)), len(is_correct))
    ]


def test_phone_rejection_model_meets_auc_threshold(spark):
    rows = predictions.predict_phone_rejection(
        spark, get_sample_shop_dir("sf0.1")
    ).collect()
    assert all(0 <= row.risk <= 1 for row in rows)
    test_rows = held_out(rows, "email", "refused")
    accepted_risks, rejected_risks = (
        [row.risk for row in test_rows if row.refused == label] for label in (0, 1)
    )
    assert (
        mean(
            (pos > neg) + (pos == neg) / 2
            for pos in rejected_risks
            for neg in accepted_risks
        )
        >= 0.7
    )


def test_holdout_rows_are_excluded_from_training(spark, shop_with):
    tracking_numbers = [str(n) for n in range(60)]
    tracks = [
        {"track_number": n, "carrier_code": "ups" if is_sampled(n) else "usps"}
        for n in tracking_numbers
    ]
    tracks += [{"track_number": " "}, {"track_number": "7", "title": "Parcel"}]
    shop_dir = shop_with(
        order_activity=[{"activity_id": 1, "kind": "shipment", "tracks": tracks}]
    )
    rows = collect_sorted_rows(predictions.predict_carrier(spark, shop_dir))
    assert {row[2:] for row in rows[:-1]} == {
        ("train", "USPS", "USPS"),
        ("test", "UPS", "USPS"),
    }
    assert rows[-1] == (1, 62, "unlabelled", None, "USPS")


def test_empty_training_set_yields_null_label_and_zero_risk(spark, shop_with):
    shop_dir = shop_with(
        shop_orders=[{"entity_id": 1, "customer_email": "", "billing_address_id": 1}],
        order_addresses=[{"entity_id": 1, "address_type": "billing"}],
    )
    customer = ("", "unlabelled", None)
    assert collect_sorted_rows(
        predictions.predict_customer_segment(spark, shop_dir)
    ) == [(*customer, None)]
    assert collect_sorted_rows(
        predictions.predict_phone_rejection(spark, shop_dir)
    ) == [(*customer, 0)]


def test_frequent_phones_supports_small_min_share_and_rejects_too_small(
    spark, shop_with
):
    shop_dir = shop_with(
        order_addresses=[{"telephone": str(number)} for number in range(15_000)]
    )
    assert (
        profiling.frequent_phones(spark, shop_dir, min_share=0.00005).count() == 15_000
    )
    with pytest.raises(ValueError, match="min_share"):
        profiling.frequent_phones(spark, shop_dir, min_share=1e-9)


def test_classify_learns_rarest_label_and_rejects_too_many_labels(spark):
    train_df = spark.range(2012).selectExpr("id div 20 AS segment", "'train' AS split")
    features = {"is_last": F.col("segment") == 100}
    predictions_df = classify(
        train_df, "segment", features, depth=5, min_leaf=8
    ).filter("segment = 100")
    assert collect_sorted_rows(predictions_df, "predicted") == [(100,)] * 12
    high_cardinality_df = spark.range(10_001).selectExpr(
        "id AS segment", "'train' AS split"
    )
    with pytest.raises(ValueError, match="too many"):
        classify(high_cardinality_df, "segment", features, depth=5, min_leaf=8)


def test_tree_depth_depends_on_data_not_label_count(spark):
    train_df = spark.range(1600).selectExpr(
        "id", "id div 200 % 2 AS segment", "'train' AS split"
    )
    predictions_df = classify(
        train_df, "segment", {"stripe": F.expr("id div 200")}, depth=2, min_leaf=8
    )
    assert predictions_df.filter("predicted != segment").count() == 0
