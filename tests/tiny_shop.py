"""Synthetic shop data with one complete record per entity type and a few edge cases."""

from __future__ import annotations

ANN = "ann@mail.example"
BOB = "bob@mail.example"
CY = "cy@mail.example"


def make_tiny_tables() -> dict[str, list[dict]]:
    """Return sample rows for each source extract, keyed by table name.

    Ann has an account, a gift card and a complete order. Bob's cancelled order has Ann's phone
    number for shipping and a billing phone number the target rejects. Cy's order has no address.
    """
    text_attributes = {
        97: "box",
        71: " Box ",
        72: "<p>A box</p>",
        193: 'So "good"',
        188: "Feed title",
    }
    int_attributes = {96: 1, 102: 4, 122: 2}
    attributes = [
        *(
            {"attribute_id": key, "text_value": text}
            for key, text in text_attributes.items()
        ),
        {"attribute_id": 189, "text_value": "Cocoa", "value_table": "text"},
        *(
            {"attribute_id": key, "int_value": code}
            for key, code in int_attributes.items()
        ),
        {"attribute_id": 75, "decimal_value": "19.995"},
    ]
    return {
        "shop_orders": [
            {
                "entity_id": 1,
                "increment_id": "N1",
                "customer_id": 7,
                "customer_email": " Ann@Mail.Example",
                "customer_group_id": 1,
                "billing_address_id": 1,
                "status": "complete",
                "subtotal": "40",
                "discount_amount": "-5",
                "tax_amount": "3.1063",
                "shipping_amount": "0",
                "grand_total": "38.1063",
                "weight": "1.5",
                "shipping_method": "flatrate",
                "shipping_description": "Free local delivery",
                "created_at": "2024-01-01 03:00:00",
                "gift_message": 'For "you"\n🎁',
                "schedules": [{"target_ship_date": "2024-01-02"}],
                "taxes": [
                    {
                        "title": "US-NY-*-Rate 1",
                        "tax_percent": "8.875",
                        "amount": "3.1063",
                    }
                ],
            },
            {
                "entity_id": 2,
                "increment_id": "N2",
                "customer_email": BOB,
                "customer_group_id": 1,
                "billing_address_id": 2,
                "shipping_address_id": 3,
                "status": "CANCELED",
                "updated_at": "2024-02-01 12:00:00",
            },
            {
                "entity_id": 3,
                "increment_id": "N3",
                "customer_email": CY,
                "customer_group_id": 1,
            },
        ],
        "order_addresses": [
            {
                "entity_id": 1,
                "address_type": "billing",
                "firstname": "ANNA",
                "lastname": " LEE",
                "street": "1ST AVE\n1st ave",
                "city": "o'vel",
                "region_name": "Norland",
                "country_id": "US",
                "postcode": "09901",
                "telephone": "(290) 555-0143",
            },
            {"entity_id": 2, "address_type": "billing", "telephone": "555-0177"},
            {"entity_id": 3, "address_type": "shipping", "telephone": "2905550143"},
        ],
        "order_items": [
            {
                "item_id": 1,
                "order_id": 1,
                "product_id": 5,
                "sku": "OLD",
                "qty_ordered": "1.5",
                "price": "20",
                "weight": "0.75",
                "personalizations": [
                    {"order_increment_id": "N9", "cart_params": "of another order"},
                    {
                        "order_increment_id": "N1",
                        "cart_params": "red",
                        "design_params": "",
                    },
                ],
            },
            {"item_id": 2, "order_id": 2, "sku": "GONE", "item_name": "Gone"},
        ],
        "order_payments": [
            {"parent_id": 1, "pay_method": "PayPal_std", "amount_paid": "28.11"}
        ],
        "order_activity": [
            {
                "activity_id": 1,
                "order_id": 1,
                "kind": "shipment",
                "tracks": [{"track_number": "7"}],
            },
            {
                "activity_id": 2,
                "order_id": 2,
                "kind": "shipment",
                "updated_at": "2024-01-05 00:00:00",
                "tracks": [
                    {"track_number": "B", "carrier_code": "ups"},
                    {"track_number": "A"},
                    {},
                ],
            },
            {
                "activity_id": 3,
                "order_id": 2,
                "kind": "invoice",
                "invoice_state": 2,
                "updated_at": "2024-01-04 00:00:00",
            },
        ],
        "customer_accounts": [{"entity_id": 7, "email": ANN, "group_id": 1}],
        "attribute_values": [
            {"value_id": i, "entity_type_id": 4, "entity_id": 5, "store_id": 0}
            | {"value_table": "varchar"}
            | attribute
            for i, attribute in enumerate(attributes)
        ],
        "catalog_products": [
            {
                "entity_id": 5,
                "attribute_set_id": 9,
                "sku": "BOX",
                "created_at": "2021-03-14 02:30:00",
                "gallery": [
                    {
                        "file_path": "/a.jpg",
                        "store_id": 0,
                        "image_position": 2,
                        "disabled": 0,
                    },
                    {"file_path": "/b.jpg", "store_id": 0, "disabled": 0},
                ],
            }
        ],
        "gift_vouchers": [
            {
                "giftvoucher_id": 1,
                "gift_code": "ABC",
                "balance": "0",
                "status": 3,
                "expired_at": "2026-01-01 10:00:00",
                "customer_email": ANN.upper(),
                "history": [
                    {"action_code": 1, "amount": "10"},
                    {"action_code": 5, "amount": "10", "order_increment_id": "N1"},
                ],
            }
        ],
        "email_lists": [{"email": ANN, "list_name": "unsubscribe"}],
        "shop_lookups": [{"lookup_id": 1, "kind": "customer_group", "code": "Retail"}],
    }
