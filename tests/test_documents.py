"""Tests that compare complete JSON documents field by field with hand-written expected values."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from cartferry import Migration, Mode, Settings
from cartferry.plans.push import export_requests
from tests.support import write_shop
from tests.tiny_shop import ANN, BOB, CY, make_tiny_tables

ANN_ADDRESS = {
    "first_name": "Anna",
    "last_name": "Lee",
    "company": "",
    "address1": "1ST AVE",
    "address2": "",
    "city": "o'vel",
    "province": "Norland",
    "country_code": "US",
    "zip": "09901",
    "phone": "290-555-0143",
}
SETTINGS = Settings(
    vendor="Tiny", image_base_url="https://img.test", location_id=3, order_tag="old"
)


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    replies = [
        {
            "reply_id": new_id,
            "entity": entity,
            "record_key": key,
            "step": 0,
            "attempt": 1,
        }
        | {"response_body": json.dumps({entity: {"id": new_id}})}
        for entity, key, new_id in [("customer", ANN, 70), ("gift_card", "ABC", 80)]
    ]
    return write_shop(
        tmp_path_factory.mktemp("tiny"), **make_tiny_tables(), api_replies=replies
    )


@pytest.fixture(scope="module")
def documents(spark, source_dir):
    migration = Migration.continuing(spark, source_dir, settings=SETTINGS)
    migration.run(mode=Mode.STAGE)
    return {
        key: json.loads(body).pop(entity)
        for entity in migration.snapshots
        for key, body in migration.documents(entity)
        .select("record_key", "body")
        .collect()
    }


def test_customer_document(documents):
    address = ANN_ADDRESS | {"address1": "1St Ave", "city": "O'Vel"}
    metafield = {"namespace": "legacy", "value_type": "string"}
    assert documents[ANN] == {
        "email": ANN,
        "first_name": "Anna",
        "last_name": "Lee",
        "phone": "290-555-0143",
        "accepts_marketing": 0,
        "tax_exempt": 0,
        "tags": "",
        "note": "",
        "verified_email": True,
        "send_email_welcome": False,
        "send_email_invite": False,
        "addresses": [address | {"default": 1}, address | {"default": 0}],
        "metafields": [
            metafield
            | {"key": "Created Date", "value": "2024-01-01"}
            | {"description": "Day of the first order in the old shop"},
            metafield
            | {"key": "Legacy Customer Group", "value": "Retail"}
            | {"description": "Customer groups in the old shop"},
        ],
    }


def test_phone_assigned_to_another_customer_moves_to_note(documents):
    assert documents[BOB]["note"] == "290-555-0143"
    assert [address["phone"] for address in documents[BOB]["addresses"]] == [
        "555-0177",
        "",
        "555-0177",
    ]


def test_customer_without_address_has_null_names_and_no_phone_key(documents):
    assert "phone" not in documents[CY]
    assert (documents[CY]["first_name"], documents[CY]["addresses"]) == (None, [])
    assert "N3" not in documents


def test_product_document(documents):
    def make_metafield(namespace, key, value):
        return {
            "namespace": namespace,
            "key": key,
            "value": value,
            "value_type": "string",
        }

    assert documents["box"] == {
        "handle": "box",
        "title": "Box",
        "body_html": "<p>A box</p>",
        "metafields_global_title_tag": "",
        "metafields_global_description_tag": "",
        "vendor": "Tiny",
        "product_type": "Gift Box",
        "published": 1,
        "published_at": "2021-03-14T02:30:00",
        "published_scope": "web",
        "tax_exempt": 0,
        "tags": None,
        "variants": [
            {
                "handle": "box",
                "sku": "BOX",
                "price": "20.00",
                "weight": None,
                "weight_unit": "lb",
                "taxable": 1,
                "requires_shipping": 1,
                "fulfillment_service": "manual",
                "inventory_management": "platform",
            }
        ],
        "images": [
            {"handle": "box", "position": None, "src": "https://img.test/b.jpg"},
            {"handle": "box", "position": 2, "src": "https://img.test/a.jpg"},
        ],
        "metafields": [
            make_metafield("google-shopping-feed", "title", "Feed title"),
            make_metafield("details", "quote", "So 'good'"),
            make_metafield("details", "ingredients", "Cocoa"),
        ],
    }


def test_gift_card_document(documents):
    assert documents["ABC"] == {
        "code": "ABC-0000",
        "initial_value": "0.01",
        "balance": "0.00",
        "currency": None,
        "expires_on": "2026-01-01",
        "user_id": 70,
        "disabled_at": "2025-01-15T00:00:00",
        "note": "Initial Balance: 10.00\n"
        " Original Code was ABC. Had to add padding to make 8 chars.",
    }


def test_order_document(documents):
    address = ANN_ADDRESS | {"is_billing": 1, "is_shipping": 1}
    sale = {"kind": "sale", "status": "success", "authorization": ""}
    assert documents["N1"] == {
        "name": "#N1",
        "email": ANN,
        "phone": "290-555-0143",
        "subtotal_price": "40.00",
        "total_line_items_price": "40.00",
        "total_discounts": "5.00",
        "total_price": "38.11",
        "total_tax": "3.11",
        "total_weight": 680,
        "customer_locale": "en-US",
        "currency": "USD",
        "source_name": "api",
        "processed_at": "2023-12-31T22:00:00",
        "cancel_reason": "",
        "cancelled_at": "",
        "financial_status": None,
        "fulfillment_status": "fulfilled",
        "tags": "old",
        "note": 'For "you"\n🎁',
        "note_attributes": [{"name": "Target Ship Date", "value": "2024-01-02"}],
        "buyer_accepts_marketing": False,
        "suppress_notifications": True,
        "send_receipt": False,
        "send_fulfillment_receipt": False,
        "billing_address": address,
        "shipping_address": address,
        "line_items": [
            {
                "sku": "BOX",
                "title": " Box ",
                "quantity": 2,
                "price": "20.00",
                "grams": 340,
                "total_discount": None,
                "requires_shipping": 1,
                "properties": [{"name": "Customization", "value": "red"}],
            }
        ],
        "transactions": [
            sale | {"gateway": "gift_card", "amount": "10.00", "gift_card_id": 80},
            sale | {"gateway": "paypal", "amount": "28.11", "gift_card_id": ""},
        ],
        "tax_lines": [{"title": "NY State Tax", "rate": "0.0888", "price": "3.11"}],
        "discount_codes": [{"code": None, "type": "fixed_amount", "amount": "5.00"}],
        "shipping_lines": [
            {
                "code": "flatrate",
                "price": "0.00",
                "source": "HOUSE",
                "title": "Free Shipping",
            }
        ],
        "fulfillments": [
            {
                "status": "success",
                "tracking_company": "FedEx",
                "tracking_number": "7",
                "tracking_url": "",
                "location_id": 3,
            }
        ],
        "metafields": [],
        "refunds": [],
    }


def test_minimal_cancelled_order_with_multiple_tracking_numbers(documents):
    order = documents["N2"]
    assert "note_attributes" not in order
    assert (order["cancelled_at"], order["tags"]) == (
        "2024-02-01T07:00:00",
        "old,cancelled",
    )
    assert order["transactions"] == order["tax_lines"] == order["discount_codes"] == []
    assert (
        order["shipping_address"]["phone"],
        order["shipping_address"]["is_billing"],
    ) == ("", 0)
    assert order["fulfillments"] == [
        {
            "status": "success",
            "tracking_company": "House Courier",
            "tracking_numbers": ["A", "B"],
            "tracking_url": "https://track.shop.example",
            "location_id": 3,
        }
    ]


def test_export_writes_undelivered_documents_in_send_order(
    spark, source_dir, documents, workspace
):
    result_rows = export_requests(spark, source_dir, workspace, SETTINGS).collect()
    files = sorted(Path(workspace).glob("export/*/*/*.json"))
    records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert [
        (record["entity"], record["send_rank"], record["record_key"])
        for record in records
    ] == [
        ("customer", 1, BOB),
        ("customer", 2, CY),
        ("order", 1, "N1"),
        ("order", 2, "N2"),
        ("product", 1, "box"),
    ]
    for record in records:
        assert json.loads(record["body"]) == {
            record["entity"]: documents[record["record_key"]]
        }
    assert sorted(result_rows) == sorted(tuple(record.values()) for record in records)
