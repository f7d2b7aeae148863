"""Tests for adopting, verifying and updating records that already exist in the target."""

from __future__ import annotations

import json

import pytest
from cartferry.delivery.changes import changed_members, changed_records
from cartferry.plans.reconciliation import adopt_existing_records, verify_against_target
from cartferry.plans.updates import detect_changes_since_delivery, push_updates
from tests.support import collect_sorted_rows
from tests.tiny_shop import ANN, BOB, CY, make_tiny_tables

DELIVERED_RECORDS = [
    *(("customer", email) for email in (ANN, BOB, CY)),
    ("gift_card", "ABC"),
    ("order", "N1"),
    ("product", "box"),
]


def make_reply(reply_id: int, entity: str, key: str, body: dict) -> dict:
    metadata = {
        "reply_id": reply_id,
        "entity": entity,
        "record_key": key,
        "step": 0,
        "attempt": 1,
    }
    return metadata | {"response_body": json.dumps(body)}


def creations() -> list[dict]:
    """Build API replies that assign the delivered records sequential target IDs from 100."""
    return [
        make_reply(i, entity, key, {entity: {"id": 100 + i}})
        for i, (entity, key) in enumerate(DELIVERED_RECORDS)
    ]


def exported(target_id: int, entity: str, key: str | None, **columns) -> dict:
    return {"target_id": target_id, "entity": entity, "natural_key": key} | columns


@pytest.mark.parametrize(
    ("sent", "current", "changed"),
    [
        ('{"b": "\\u00e9", "a": 1.0}', '{"a": 1, "b": "é", "new": 2}', []),
        (
            '{"b":1, "a":"1", "Z":null, "c":null}',
            '{"a":1, "b":true, "Z":{}}',
            ["Z", "a", "b"],
        ),
        (
            '{"l": [{"x": 1}, {"y": 2}]}',
            '{"l": [{"y": 2, "z": 3}, {"x": 1, "y": null}]}',
            [],
        ),
        ('{"l": [{"x": 1}, {"y": 2}]}', '{"l": [{"y": 2}, {"x": 1, "y": 5}]}', ["l"]),
        ('{"l": [1, 1, 2], "m": []}', '{"l": [1, 2, 2], "m": [{}]}', ["l", "m"]),
        ("{}", '{"a": 1}', None),
        ("[1]", '{"a": 1}', None),
        ('{"a": NaN}', '{"a": 1}', None),
        ('{"a": 1', '{"a": 1}', None),
    ],
)
def test_compares_only_logged_fields(sent, current, changed):
    bodies = (f'{{"order": {document}}}' for document in (sent, current))
    assert changed_members("order", *bodies, whole=False) == changed


def test_detects_added_field_when_sent_body_is_complete():
    assert changed_members(
        "x", '{"x": {"a": 1}}', '{"x": {"a": 1, "b": 2}}', whole=True
    ) == ["b"]


def test_identical_bodies_skip_python_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        "cartferry.delivery.changes.changed_members",
        lambda _, sent, current, whole: [str(current)],
    )
    rows = [
        ("x", "same", "same", True),
        ("x", None, "new", False),
        ("x", "old", "other", True),
    ]
    records_df = spark.createDataFrame(
        rows, "entity string, sent string, body string, whole boolean"
    )
    actual = collect_sorted_rows(changed_records(records_df), "body", "changed_fields")
    assert actual == [("new", "None"), ("other", "other")]


def test_reconciles_target_export_with_ledger_and_documents(spark, shop_with):
    records = [
        exported(100, "customer", f"{ANN.upper()} ", amount="5"),
        exported(101, "customer", None),
        exported(102, "order", None),
        exported(103, "gift_card", "abc-0000", amount="0.01", voided=0),
        exported(104, "order", "#N1", amount="38.10", line_count=2, voided=0),
        exported(105, "product", "box"),
    ]
    folder = shop_with(
        **make_tiny_tables(), api_replies=creations(), target_records=records
    )
    assert collect_sorted_rows(verify_against_target(spark, folder)) == [
        ("customer", BOB, 101, "key", BOB, None),
        ("customer", CY, 102, "missing", None, None),
        ("gift_card", "ABC", 103, "voided", "1", "0"),
        ("order", "", 102, "unrecorded", None, None),
        ("order", "N1", 104, "amount", "38.11", "38.10"),
        ("order", "N1", 104, "lines", "1", "2"),
        ("product", "box", 105, "amount", "20.00", None),
    ]
