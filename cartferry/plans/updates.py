"""Keep the target in sync while the source shop is live: detect and update changed records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.delivery.changes import changed_records
from cartferry.delivery.dry_run import DryRun
from cartferry.delivery.transport import Transport
from cartferry.operators.keyed import union_all
from cartferry.operators.replies import (
    CREATE_STEP,
    RECORD_KEY_COLUMNS,
    ledger_entries,
    with_outcome,
)
from cartferry.operators.skew import salted_join
from cartferry.plans.entities import ENTITIES, GIFT_CARD, ORDER
from cartferry.plans.migration import Migration
from cartferry.settings import DEFAULT_SETTINGS, Settings
from cartferry.sources.layouts import COMPRESSION_OPTIONS
from cartferry.sources.scratch import materialize, short_lived
from cartferry.sources.tables import Snapshot, Tables, run_concurrently

UPDATE_SCHEMA = """
    entity string, record_key string, target_id bigint, reason string, changed_fields string,
    method string, endpoint string, body string"""


def detect_changes_since_delivery(
    spark: SparkSession,
    source_dir: str,
    workspace: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write and return an update request for each record that has changed since delivery.

    ``changed_fields`` lists the fields that differ. If the sent body was not retained, the
    ``reason`` is 'unknown' and the record is updated to be safe. Nothing is sent yet.
    """
    migration = Migration.continuing(spark, source_dir, workspace, settings)
    return union_all(prepare_updates(migration).values())


def push_updates(
    spark: SparkSession,
    source_dir: str,
    workspace: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    transport: Transport | None = None,
) -> DataFrame:
    """Update the changed records in the target by id, and report on each.

    Rejected updates are repaired and retried like create requests, and inactive gift cards are
    disabled again. An accepted version becomes the baseline for the next run. Without a transport
    this is a dry run.
    """
    migration = Migration.continuing(spark, source_dir, workspace, settings)
    courier = migration.courier
    transport = transport or DryRun()
    migration.check_workspace(transport)
    replies = []
    for entity, updates in prepare_updates(migration).items():
        requests = updates.selectExpr(
            "*", "1 AS attempt", f"{CREATE_STEP} AS step", "record_key AS send_order"
        )
        replies.append(
            courier.update(entity, requests, transport, ENTITIES[entity].repair)
        )
        if entity == GIFT_CARD.name:
            build_disable_requests = partial(
                GIFT_CARD.follow_ups, migration.staged(entity)[GIFT_CARD.root]
            )
            replies.append(
                courier.follow_up_updates(entity, build_disable_requests, transport)
            )

    is_update = F.col("step") == CREATE_STEP
    id_from_endpoint = F.regexp_extract("endpoint", r"^/\w+/(-?\d+)", 1).cast("bigint")
    return (
        with_outcome(union_all(replies))
        .groupBy(*RECORD_KEY_COLUMNS)
        .agg(
            F.max(id_from_endpoint).alias("target_id"),
            F.max(F.when(is_update, F.col("attempt"))).alias("attempts"),
            F.count_if(F.col("refused") | ~F.col("readable"))
            .cast("int")
            .alias("errors_logged"),
            F.bool_or(is_update & F.col("target_id").isNotNull()).alias("updated"),
            F.bool_or(~is_update).alias("disabled"),
        )
        .filter(F.col("attempts").isNotNull())
    )


@short_lived()
def prepare_updates(migration: Migration) -> Tables:
    """Replace the workspace's update requests, and return them by entity."""
    spark = migration.shop.spark
    migration.refresh_all()
    orders = ORDER.sendable(migration.staged(ORDER.name))[ORDER.root]
    order_ids = orders.selectExpr(
        f"'{ORDER.name}' AS entity", "name AS record_key", "order_id"
    )
    # Add order_id so that sent versions can be co-partitioned with the new order documents.
    entries = migration.courier.ledger.read().join(
        order_ids.hint("merge"), RECORD_KEY_COLUMNS, "left"
    )
    sent_versions = materialize(
        get_last_sent_versions(migration, entries), "entity", **COMPRESSION_OPTIONS
    )

    def build_requests(entity: str) -> DataFrame:
        spec = ENTITIES[entity]
        delivered = sent_versions.filter(F.col("entity") == entity)
        tables = spec.only(spec.sendable(migration.staged(entity)), delivered)
        join_key = spec.bucket_by or "record_key"
        return (
            migration.documents(entity, tables)
            .select(join_key, "body")
            .join(delivered.hint("merge"), join_key)
            .transform(changed_records)
            .selectExpr(
                "*",
                "if(changed_fields IS NULL, 'unknown', 'changed') AS reason",
                "'put' AS method",
                f"format_string('/{entity}s/%d.json', target_id) AS endpoint",
            )
        )

    schemas = dict.fromkeys(ENTITIES, UPDATE_SCHEMA)
    snapshot = Snapshot(spark, f"{migration.workspace}/updates", schemas)
    return snapshot.replace(
        dict(
            zip(
                ENTITIES, run_concurrently(spark, build_requests, ENTITIES), strict=True
            )
        )
    )


def get_last_sent_versions(migration: Migration, entries: DataFrame) -> DataFrame:
    """Add each record's last accepted body (``sent``) and a ``whole`` flag to ledger ``entries``.

    Bodies sent from this workspace are complete (``whole``) and taken before any repair, so a
    repaired phone does not count as a change. Earlier deliveries use the ``sent_requests`` extract.
    """
    courier = migration.courier
    workspace_replies = courier.replies.read().unionByName(
        courier.update_replies.read()
    )
    accepted = ledger_entries(workspace_replies).selectExpr(
        *RECORD_KEY_COLUMNS, "reply_id AS accepted_id"
    )
    first_attempts = workspace_replies.filter(
        (F.col("step") == CREATE_STEP) & (F.col("attempt") == 1)
    )
    versions = first_attempts.join(accepted, RECORD_KEY_COLUMNS).filter(
        "reply_id <= accepted_id"
    )
    latest = versions.groupBy(*RECORD_KEY_COLUMNS).agg(
        F.max_by("request_body", "reply_id").alias("own_body")
    )
    sent_requests = migration.shop.sent_requests
    ledger = courier.ledger.journal.read()
    return (
        salted_join(entries, sent_requests, "reply_id", "left", keys_like=ledger)
        .join(latest, RECORD_KEY_COLUMNS, "left")
        .selectExpr(
            *entries.drop("reply_id", "attempt", "recorded_at").columns,
            "coalesce(own_body, request_body) AS sent",
            "own_body IS NOT NULL AS whole",
        )
    )
