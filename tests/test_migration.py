"""End-to-end migration tests: ordering, entity references, reruns and failures."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from cartferry import Migration, Mode, Shop
from cartferry.plans.audits import migration_progress
from cartferry.plans.customers import prime_customers
from cartferry.plans.replies import summarize_reject_reasons
from cartferry.sources.extracts import SchemaMismatchError
from tests.support import make_arrow_table, collect_sorted_rows
from tests.tiny_shop import ANN, BOB, CY, make_tiny_tables


def make_gift_card(voucher_id: int, code: str | None, **columns) -> dict:
    unspent_defaults = {"balance": "5", "history": [{"action_code": 1, "amount": "5"}]}
    return (
        {"giftvoucher_id": voucher_id, "gift_code": code} | unspent_defaults | columns
    )


def test_duplicate_order_numbers_keep_only_first_order(spark, shop_with, frame):
    tables = make_tiny_tables()
    tables["shop_orders"].append(tables["shop_orders"][1] | {"entity_id": 4})
    migration = Migration(Shop(spark, shop_with(**tables)))
    migration.run(["customer", "order"], Mode.STAGE)
    assert collect_sorted_rows(migration.staged("order")["held_back"]) == [
        (4, "N2", "repeated_name")
    ]
    assert collect_sorted_rows(
        migration.documents("order"), "record_key", "order_id"
    ) == [("N1", 1), ("N2", 2)]

    pending = migration.pending(
        "order", frame("record_key string", [{"record_key": "N1"}])
    )
    for table_name in (
        "orders",
        "addresses",
        "line_items",
        "fulfillments",
        "shipping_lines",
    ):
        assert set(collect_sorted_rows(pending[table_name], "order_id")) == {
            (2,)
        }, table_name
    assert pending["transactions"].isEmpty()


def test_orders_from_newer_extract_do_not_use_stale_addresses(
    spark, shop_with, workspace
):
    tables = make_tiny_tables()
    initial_migration = Migration(Shop(spark, shop_with(**tables)), workspace)
    for _ in range(2):
        initial_migration.refresh("customer")
    assert initial_migration.snapshots["customer"].versions.obsolete() == []

    tables["order_addresses"].append({"entity_id": 9, "city": "Newtown"})
    new_order_fields = {
        "entity_id": 77,
        "increment_id": "N77",
        "shipping_address_id": 9,
    }
    tables["shop_orders"].append(tables["shop_orders"][0] | new_order_fields)
    staged = Migration(Shop(spark, shop_with(**tables)), workspace).stage("order")
    assert collect_sorted_rows(
        staged["addresses"].filter("order_id = 77"), "slot", "city"
    ) == [
        ("billing", "o'vel"),
        ("shipping", "Newtown"),
    ]


@pytest.mark.parametrize("list_name", ["", "list_name int,"])
def test_missing_or_mistyped_opt_out_column_raises_schema_mismatch(
    spark, shop_with, list_name
):
    extract_dir = shop_with(**make_tiny_tables())
    assert Shop(spark, extract_dir).email_lists.count() == 1
    schema = f"email string, {list_name} subscriber_status int, rfm_segment string"
    pq.write_table(
        make_arrow_table(schema, [{"email": ANN}]), f"{extract_dir}/email_lists.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="email_lists.list_name"):
        prime_customers(spark, extract_dir)
    with pytest.raises(SchemaMismatchError):
        Migration(Shop(spark, extract_dir)).run(["customer"], Mode.STAGE)


def test_opt_out_persists_when_email_list_is_emptied(spark, shop_with, workspace):
    for tables in (make_tiny_tables(), make_tiny_tables() | {"email_lists": []}):
        staged = Migration(Shop(spark, shop_with(**tables)), workspace).stage(
            "customer"
        )
    consent = collect_sorted_rows(staged["customers"], "email", "accepts_marketing")
    assert consent == [(ANN, 0), (BOB, 1), (CY, 1)]
