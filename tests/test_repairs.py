"""Tests for parsing replies and repairing rejected documents. Malformed replies are synthetic."""

from __future__ import annotations

import json

import pytest

from cartferry import Shop
from cartferry.operators import repairs
from cartferry.operators.replies import with_outcome


def test_outcome_depends_only_on_response_body(frame):
    no_outcome = (None, False, True)
    unreadable = (None, False, False)
    cases = {
        ' {"order": {"shop": {"id": 1}, "id": -9007199254740993}}\n': (
            -9007199254740993,
            False,
            True,
        ),
        '{"errors": "x"}': (None, True, True),
        '{"errors": [null]}': (None, True, True),
        **dict.fromkeys(
            ['{"errors": ""}', '{"errors": {}}', '{"errors": 404}'], no_outcome
        ),
        **dict.fromkeys(
            ['{"order": {"id": "5"}}', '{"order": {"id": 5.0}}'], no_outcome
        ),
        **dict.fromkeys(
            ['{"customer": {"id": 5}}', '{"order": [{"id": 5}]}'], no_outcome
        ),
        **dict.fromkeys(
            ['{"order": {"id": 5', '{"order": {"id": 5}}}', "{}{}"], unreadable
        ),
        **dict.fromkeys(
            ["{},{}", "{}]", "{'errors': 'x'}", "[]", "", None], unreadable
        ),
    }
    rows = [
        {"entity": "order", "http_status": 201, "response_body": body} for body in cases
    ]
    outcomes_df = with_outcome(frame("api_replies", rows))
    actual = outcomes_df.select(
        "response_body", "target_id", "refused", "readable"
    ).collect()
    assert {row[0]: row[1:] for row in actual} == cases


@pytest.fixture
def refusal(frame):
    def make_rejected_replies(entity: str, document: dict, errors: dict):
        reply = {"reply_id": 1, "entity": entity, "step": 0, "attempt": 1}
        bodies = {
            "request_body": json.dumps({entity: document}),
            "response_body": json.dumps({"errors": errors}),
        }
        return frame("api_replies", [reply | bodies] * 2)

    return make_rejected_replies


def test_customer_phones_move_to_note_without_consecutive_duplicates(refusal):
    addresses = [{"phone": phone, "zip": None} for phone in ("A", "B", "", "B", "A")]
    payload = {
        "phone": "A",
        "note": "old",
        "addresses": addresses,
        "extra": {"kept": [1, "é"]},
    }
    (row,) = repairs.repair_customer_phones(
        refusal("customer", payload, {"phone": ["is invalid"]})
    ).collect()
    assert row.rescued_phones == "A, B, A"
    assert json.loads(row.retry_body)["customer"] == payload | {
        "phone": "",
        "note": "old, A, B, A",
        "addresses": [{"phone": "", "zip": None}] * 5,
    }


def test_shared_billing_and_shipping_address_adds_one_note(refusal):
    address = {"phone": "B", "is_billing": 1, "is_shipping": 1}
    payload = {"phone": "A", "billing_address": address, "shipping_address": address}
    (row,) = repairs.repair_order_phones(
        refusal("order", payload, {"order": ["Phone is invalid"]})
    ).collect()
    assert json.loads(row.retry_body)["order"] == {
        "phone": "",
        "billing_address": address | {"phone": ""},
        "shipping_address": address | {"phone": ""},
        "note_attributes": [
            {"name": "Original Phone #", "value": "A"},
            {"name": "Billing Phone #", "value": "B"},
        ],
    }


def clear_phone(record: dict | None) -> dict | None:
    return record | {"phone": ""} if record and record.get("phone") else record


def test_customer_retries_change_only_phones_and_note(spark, messy_shop):
    rows = repairs.repair_customer_phones(Shop(spark, messy_shop).replies).collect()
    assert rows
    for row in rows:
        expected = clear_phone(json.loads(row.request_body)["customer"]) | {
            "note": row.note
        }
        if expected.get("addresses"):
            expected["addresses"] = [
                None if address is None else address | {"phone": ""}
                for address in expected["addresses"]
            ]
        assert json.loads(row.retry_body) == {"customer": expected}


def test_order_retries_change_only_phones_and_note_attributes(spark, messy_shop):
    rows = repairs.repair_order_phones(Shop(spark, messy_shop).replies).collect()
    assert {row.repaired for row in rows} == {True, False}
    for row in rows:
        expected = json.loads(row.request_body)["order"]
        if row.repaired:
            address_keys = expected.keys() & {"billing_address", "shipping_address"}
            expected = clear_phone(expected) | {
                key: clear_phone(expected[key]) for key in address_keys
            }
        added_notes = [
            {
                "name": f"{phone_type.title()} Phone #",
                "value": row[f"{phone_type}_phone"],
            }
            for phone_type in ("original", "billing", "shipping")
            if row[f"{phone_type}_phone"]
        ]
        if added_notes:
            expected["note_attributes"] = (
                expected.get("note_attributes") or []
            ) + added_notes
        assert json.loads(row.retry_body) == {"order": expected}
