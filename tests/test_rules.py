"""Tests for error-prone business rules against hand-calculated results."""

from __future__ import annotations

from cartferry.plans import customers, gift_cards, products
from tests.support import collect_sorted_rows

LOOKUPS = [
    {"lookup_id": 1, "kind": "customer_group", "code": "Retail"},
    {"lookup_id": 2, "kind": "customer_group", "code": "internal: inventory"},
]


def order(order_id: int, email: str | None = None, **columns) -> dict:
    return {
        "entity_id": order_id,
        "increment_id": f"N{order_id}",
        "customer_email": email,
    } | columns


def assign_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [{id_column: row_id} | row for row_id, row in enumerate(rows, start=1)]


def test_default_address_uses_highest_billing_id_not_latest_order(spark, shop_with):
    extract_dir = shop_with(
        shop_orders=[
            order(1, "a", billing_address_id=9, created_at="2021-01-01"),
            order(2, "a", billing_address_id=4, created_at="2024-01-01"),
            order(3, "a", billing_address_id=12),
        ],
        order_addresses=[
            {"entity_id": address_id, "address_type": address_type}
            for address_id, address_type in {
                4: "billing",
                9: "Billing",
                12: "shipping",
            }.items()
        ],
    )
    assert collect_sorted_rows(
        customers.default_addresses(spark, extract_dir), "address_id"
    ) == [(9,)]


def test_shared_phone_is_assigned_to_min_email_and_extensions_are_distinct(
    spark, shop_with
):
    contacts = [("c", ""), ("a", ""), ("a", ""), ("b", ""), ("d", " x1")]
    extract_dir = shop_with(
        shop_orders=[
            order(i, email, customer_group_id=1, shipping_address_id=i)
            for i, (email, _) in enumerate(contacts, start=1)
        ],
        order_addresses=assign_ids(
            "entity_id", [{"telephone": f"2905550143{ext}"} for _, ext in contacts]
        ),
        shop_lookups=LOOKUPS,
    )
    assert collect_sorted_rows(customers.resolve_shared_phones(spark, extract_dir)) == [
        ("290-555-0143", "a", 1, 2, True, None),
        ("290-555-0143", "b", 2, 1, False, "290-555-0143"),
        ("290-555-0143", "c", 3, 1, False, "290-555-0143"),
        ("290-555-0143;ext=1", "d", 1, 1, True, None),
    ]


def test_pivot_distinguishes_missing_attribute_from_null_value(spark, shop_with):
    def make_row(attribute_id: int, text: str | None, store_id: int = 0) -> dict:
        product = {"entity_type_id": 4, "entity_id": 1}
        return product | {
            "attribute_id": attribute_id,
            "store_id": store_id,
            "text_value": text,
        }

    rows = [
        make_row(71, "Old"),
        make_row(71, None),
        make_row(97, "box"),
        make_row(97, "kiste", 1),
        make_row(72, "x", 1),
    ]
    extract_dir = shop_with(attribute_values=assign_ids("value_id", rows))
    pivoted_df = products.pivot_product_attributes(spark, extract_dir)
    assert collect_sorted_rows(pivoted_df, "title", "handle", "missing_required") == [
        (None, "box", "72,96,102")
    ]


def test_short_card_codes_are_padded_to_eight_characters(spark, shop_with):
    codes = {
        "": "-0000000",
        "ABC": "ABC-0000",
        "ABCDEFG": "ABCDEFG-",
        "ABCDEFGHI": "ABCDEFGHI",
    }
    vouchers = [{"gift_code": code, "history": [{"action_code": 1}]} for code in codes]
    extract_dir = shop_with(gift_vouchers=assign_ids("giftvoucher_id", vouchers))
    cards_df = gift_cards.gift_card_documents(spark, extract_dir)
    assert dict(collect_sorted_rows(cards_df, "original_code", "code")) == codes
