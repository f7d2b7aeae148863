"""Tests for incremental merges across successive runs."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from cartferry import Shop
from cartferry.delivery.courier import DeliveryRunner
from cartferry.plans.incremental import merge_customers, merge_orders, upsert_groups
from tests.support import collect_sorted_rows

GROUP_LOOKUPS = [
    {"lookup_id": 1, "kind": "customer_group", "code": "Retail"},
    {"lookup_id": 2, "kind": "customer_group", "code": "Non-Profit"},
]


def order(order_id: int, email: str = "a", **columns) -> dict:
    return {
        "entity_id": order_id,
        "increment_id": f"N{order_id}",
        "customer_email": email,
    } | columns


@pytest.fixture
def delivered(spark, frame, workspace):
    """Return a helper that records a delivery with target ID 70 in the workspace ledger."""

    def record_delivery(entity: str, key: str) -> None:
        reply = {"reply_id": 1, "entity": entity, "record_key": key, "step": 0}
        body = {"response_body": json.dumps({entity: {"id": 70}})}
        DeliveryRunner(spark, workspace).ledger.record(
            frame("api_replies", [reply | body])
        )

    return record_delivery


def test_merge_customers_preserves_flags_opt_outs_and_ids_and_updates_addresses(
    spark, shop_with, workspace, delivered
):
    addresses = [
        {"entity_id": address_id, "address_type": "billing"} for address_id in (1, 2)
    ]
    initial_orders = [order(5, customer_group_id=2, billing_address_id=1)]
    backdated_order = order(1, customer_group_id=1, billing_address_id=2)
    first_extract = shop_with(
        shop_orders=initial_orders,
        order_addresses=addresses,
        shop_lookups=GROUP_LOOKUPS,
        email_lists=[{"email": email, "list_name": "unsubscribe"} for email in "AB"],
    )
    second_extract = shop_with(
        shop_orders=[
            *initial_orders,
            backdated_order,
            order(6, "b", customer_group_id=1),
        ],
        order_addresses=addresses,
        shop_lookups=GROUP_LOOKUPS,
    )
    merge_customers(Shop(spark, first_extract), workspace, run=1)
    delivered("customer", "a")
    for run in (2, 3):
        assert collect_sorted_rows(
            merge_customers(Shop(spark, second_extract), workspace, run)
        ) == [
            ("a", 1, 1, 0, 2, 70),
            ("b", 2, 0, 1, None, None),
        ]


def test_merge_orders_preserves_total_and_id_and_updates_status(
    spark, shop_with, workspace, delivered
):
    first_extract = shop_with(shop_orders=[order(1, grand_total="9.995"), order(2)])
    second_extract = shop_with(
        shop_orders=[order(1, grand_total="99"), order(3)],
        order_activity=[{"activity_id": 1, "order_id": 1, "kind": "shipment"}],
    )
    merge_orders(Shop(spark, first_extract), workspace)
    delivered("order", "N1")
    merged_rows = collect_sorted_rows(
        merge_orders(Shop(spark, second_extract), workspace)
    )
    assert merged_rows == [
        ("N1", 1, Decimal("10.00"), None, True, 70, "updated"),
        ("N2", 2, None, None, False, None, "unchanged"),
        ("N3", 3, None, None, False, None, "inserted"),
    ]
    rerun_rows = collect_sorted_rows(
        merge_orders(Shop(spark, second_extract), workspace)
    )
    assert rerun_rows == [(*row[:-1], "unchanged") for row in merged_rows]


def test_group_labels_are_appended_once_per_batch(spark, shop_with, workspace):
    def make_batch(*orders: dict) -> Shop:
        base_tables = {
            "customer_accounts": [{"entity_id": 1, "group_id": 1}],
            "shop_lookups": GROUP_LOOKUPS,
        }
        return Shop(spark, shop_with(shop_orders=list(orders), **base_tables))

    upsert_groups(make_batch(order(1, customer_id=1)), workspace, batch=1)
    second_batch = make_batch(order(2, customer_id=1), order(3), order(4, "b"))
    for _ in range(2):
        assert collect_sorted_rows(
            upsert_groups(second_batch, workspace, batch=2), "email", "value", "batches"
        ) == [
            ("a", "Retail, Direct: Consumer Online, Retail", 2),
            ("b", "Direct: Consumer Online", 1),
        ]
