"""Tests for the audit, finance and size reports against hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

import pytest
from cartferry.plans import audits, customers, finance, profiling, replies
from tests.support import collect_sorted_rows
from tests.tiny_shop import make_tiny_tables


def test_every_saved_address_is_either_staged_or_reported(spark, shop_with):
    tables = make_tiny_tables()
    tables["customer_accounts"] += [
        {"entity_id": 8},
        {"entity_id": 9, "email": "i@mail.example"},
    ]
    tables["shop_lookups"] += [
        {"lookup_id": 2, "kind": "country", "code": "US"},
        {"lookup_id": 3, "kind": "region", "code": "NL", "default_name": "Norland"},
    ]
    valid_address = dict.fromkeys((24, 25, 26, 30, 31), "x") | {27: "US", 28: "Norland"}
    saved_addresses = [
        (7, valid_address),
        (7, {25: "a street alone"}),
        (99, valid_address),
        (7, valid_address | {27: "XX"}),
        (7, valid_address | {28: "Nowhere"}),
        (8, valid_address),
        (9, valid_address),
    ]
    rows = [
        *(
            (1, account_id, None, name_attr_id, "Name")
            for account_id in (7, 8, 9)
            for name_attr_id in (5, 7)
        ),
        *(
            (2, i, account_id, *pair)
            for i, (account_id, attrs) in enumerate(saved_addresses)
            for pair in attrs.items()
        ),
    ]
    columns = ("entity_type_id", "entity_id", "parent_id", "attribute_id", "text_value")
    tables["attribute_values"] = [
        dict(
            zip(columns, row, strict=True),
            value_id=i,
            store_id=0,
            value_table="varchar",
        )
        for i, row in enumerate(rows)
    ]
    extract_dir = shop_with(**tables)
    assert (
        customers.customer_addresses(spark, extract_dir)
        .filter("origin = 'book'")
        .count()
        == 1
    )
    assert collect_sorted_rows(
        audits.dropped_saved_addresses(spark, extract_dir), "address_id", "reason"
    ) == [
        (1, "missing_attribute"),
        (2, "no_named_account"),
        (3, "unknown_country"),
        (4, "unknown_region"),
        (5, "no_email"),
        (6, "no_customer"),
    ]


def test_heaviest_orders_ranks_by_bytes_not_row_count(spark, shop_with):
    comment = {"kind": "history", "entity_name": "order", "comment_text": "é" * 3000}
    extract_dir = shop_with(
        shop_orders=[{"entity_id": i, "increment_id": f"N{i}"} for i in (1, 2, 3)],
        order_items=[{"item_id": i, "order_id": 1, "sku": "A"} for i in range(10)],
        order_activity=[comment | {"activity_id": 1, "order_id": 2}],
    )
    assert list(
        map(tuple, profiling.heaviest_orders(spark, extract_dir, top=2).collect())
    ) == [
        (2, "N2", 1, 1400 + 2 + 6000),
        (1, "N1", 10, 1400 + 10 * 131),
    ]


def test_payment_from_undelivered_gift_card_is_reported(spark, shop_with):
    assert collect_sorted_rows(
        finance.unlinked_card_payments(spark, shop_with(**make_tiny_tables()))
    ) == [(1, "N1", 1, Decimal(10))]


def test_reconciliation_rounds_only_final_differences(spark, shop_with):
    # Items total 1.5 * 20 = 30 against a subtotal of 40; 28.11 + 10 (gift card) overpays 38.1063 by 0.0037.
    assert collect_sorted_rows(
        finance.reconcile_order_totals(spark, shop_with(**make_tiny_tables()))
    ) == [(1, 10, 0, 0, 0)]


def test_liability_by_state_with_unexplained_balances(spark, shop_with):
    history = [
        {"action_code": code, "amount": amount}
        for code, amount in ((1, 50), (5, 20), (6, 5))
    ]
    vouchers = [
        {"balance": "35", "history": history},
        {"balance": "40.005", "history": history},
        {"balance": None},
        {"balance": "7", "status": 3, "expired_at": "2020-01-01 00:00:00"},
    ]
    assert collect_sorted_rows(
        finance.gift_card_liability(spark, shop_with(gift_vouchers=vouchers))
    ) == [
        ("", "disabled", 1, 7, 7, 1, 7),
        ("", "empty", 1, 0, Decimal("0.01"), 0, 0),
        ("", "open", 2, Decimal("75.01"), Decimal("75.01"), 1, Decimal("5.01")),
    ]


def test_size_limits_use_characters_for_short_fields_and_bytes_for_long_text(
    spark, shop_with
):
    comment = {"kind": "history", "entity_name": "order", "comment_text": "x" * 32_767}
    extract_dir = shop_with(
        order_addresses=[
            {"entity_id": 1, "city": "é" * 255, "street": "a\n" + "b" * 256}
        ],
        shop_orders=[
            {"entity_id": 1, "increment_id": "N1", "gift_message": "é" * 32_768}
        ],
        order_activity=[
            comment | {"activity_id": activity_id, "order_id": 1}
            for activity_id in (1, 2)
        ],
    )
    assert collect_sorted_rows(
        audits.oversized_values(spark, extract_dir), "field", "actual_size", "max_size"
    ) == [
        ("address2", 256, 255),
        ("comments", 65_536, 65_535),
        ("gift_message", 65_536, 65_535),
    ]


def test_store_overrides_use_only_latest_value_per_store(spark, shop_with):
    values = [
        (1, 0, "a"),
        (1, 1, "b"),
        (1, 1, "a"),
        (2, 0, "a"),
        (2, 1, "A"),
        (3, 1, None),
    ]
    rows = [
        {"value_id": i, "entity_type_id": 4, "attribute_id": 71}
        | {"entity_id": product_id, "store_id": store_id, "text_value": text}
        for i, (product_id, store_id, text) in enumerate(values)
    ]
    overrides_df = audits.store_overrides(spark, shop_with(attribute_values=rows))
    assert collect_sorted_rows(overrides_df) == [(1, 71, 3, 1, 1, 1)]


def test_json_parsing_accepts_duplicate_keys_and_rejects_trailing_text(
    spark, shop_with
):
    # Synthetic replies; the last two are deliberately malformed.
    bodies = [
        '{"order":{"id":1,"tags":"a","tags":"b"}}',
        '{"order":{"id":2}},0] <html>',
        '{"order":{"id":3}},0',
    ]
    base_reply = {"entity": "order", "step": 0, "attempt": 1}
    extract_dir = shop_with(
        api_replies=[
            base_reply | {"reply_id": i, "record_key": f"N{i}", "response_body": body}
            for i, body in enumerate(bodies, start=1)
        ]
    )
    assert collect_sorted_rows(
        replies.record_target_ids(spark, extract_dir), "target_id"
    ) == [(1,)]
    assert collect_sorted_rows(
        replies.error_log(spark, extract_dir), "sent_key", "failure"
    ) == [
        ("N2", "unreadable"),
        ("N3", "unreadable"),
    ]
