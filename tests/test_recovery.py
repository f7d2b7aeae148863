"""Tests for resuming and repairing deliveries, and for merging customers before delivery."""

from __future__ import annotations

import json

import pytest

from cartferry import Migration, Shop
from cartferry.delivery.transport import Reply
from cartferry.plans.identity import REPLACED_SCHEMA, merge_duplicate_customers
from cartferry.sources.tables import Journal
from tests.support import collect_sorted_rows
from tests.test_updates import creations, exported, make_reply
from tests.tiny_shop import ANN, BOB, CY, make_tiny_tables


def make_rejecting_responder(*endpoints: str):
    def respond(request):
        return Reply(
            200, '{"errors":["No"]}' if request.endpoint in endpoints else "{}"
        )

    return respond


def make_creation_replies(entity: str, *key_id_pairs: tuple[str, int]) -> list[dict]:
    return [
        make_reply(1000 * len(entity) + i, entity, key, {entity: {"id": target_id}})
        for i, (key, target_id) in enumerate(key_id_pairs)
    ]


def test_reviewed_customer_merge_applies_to_later_staging_runs(
    spark, shop_with, workspace
):
    def make_mapping(*pairs):
        return spark.createDataFrame(list(pairs), "email string, final_email string")

    extract_dir = shop_with(**make_tiny_tables(), api_replies=creations())
    with pytest.raises(ValueError, match=BOB):
        merge_duplicate_customers(
            spark, extract_dir, workspace, mapping=make_mapping((ANN, BOB), (BOB, CY))
        )
    reviewed_df = make_mapping((f" {ANN.upper()}", BOB), (BOB, BOB))
    assert collect_sorted_rows(
        merge_duplicate_customers(spark, extract_dir, workspace, mapping=reviewed_df)
    ) == [
        (BOB, 2, 0, "555-0177", 4, 2, 1, 1),
        (CY, 1, 1, None, 0, 0, 0, 0),
    ]
    replaced_customers = Journal(
        spark, f"{workspace}/replaced_customers", REPLACED_SCHEMA
    )
    assert collect_sorted_rows(replaced_customers.read()) == [(ANN, BOB, 100)]
    next_migration = Migration(Shop(spark, shop_with(**make_tiny_tables())), workspace)
    assert collect_sorted_rows(
        next_migration.refresh("gift_card")["gift_cards"], "user_id"
    ) == [(101,)]
