"""Delivery jobs: stage one entity, send its undelivered records, and report on each record.

Without a transport each job is a dry run, which shows what the target would reject.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.delivery.dry_run import DryRun
from cartferry.delivery.transport import Transport
from cartferry.functions.text import concat_ordered
from cartferry.operators.keyed import union_all
from cartferry.operators.replies import CREATE_STEP
from cartferry.plans.entities import ENTITIES
from cartferry.plans.migration import Migration
from cartferry.settings import DEFAULT_SETTINGS, Settings
from cartferry.sources.scratch import short_lived
from cartferry.sources.sizes import input_bytes
from cartferry.sources.tables import run_concurrently
from cartferry.sources.versions import VersionStore

EXPORT_SCHEMA = """
    entity string, record_key string, send_rank bigint, method string, endpoint string,
    body string"""

LINES_PER_FILE = 20_000

# Compress exports above this staged size. Requests are about 10x the size of their staging tables.
MOST_PLAIN_STAGED_BYTES = 32 << 20


def push_customers(
    spark: SparkSession,
    source_dir: str,
    workspace: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    transport: Transport | None = None,
) -> DataFrame:
    """Send undelivered customers, retrying once without phone numbers if those are rejected."""
    migration = Migration.continuing(spark, source_dir, workspace, settings)
    sent = _push_entity(
        migration, "customer", transport, "phone string, addresses array<struct<>>"
    )
    return sent.selectExpr(
        "record_key AS email",
        "attempts",
        "errors_logged",
        "document.phone AS sent_phone",
        "bigint(size(document.addresses)) AS address_count",
        "target_id",
    )


def push_products(
    spark: SparkSession,
    source_dir: str,
    workspace: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    transport: Transport | None = None,
) -> DataFrame:
    """Send undelivered products with their variants, images and metafields."""
    migration = Migration.continuing(spark, source_dir, workspace, settings)
    child_types = ("variant", "image", "metafield")
    members = ", ".join(
        ["title string", *(f"{name}s array<struct<>>" for name in child_types)]
    )
    return _push_entity(migration, "product", transport, members).selectExpr(
        "record_key AS handle",
        "document.title",
        *(f"bigint(size(document.{name}s)) AS {name}_count" for name in child_types),
        "delivered",
        "errors_logged",
        "target_id",
    )


def push_gift_cards(
    spark: SparkSession,
    source_dir: str,
    workspace: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    transport: Transport | None = None,
) -> DataFrame:
    """Reissue undelivered gift cards at their balance, then disable the inactive ones."""
    migration = Migration.continuing(spark, source_dir, workspace, settings)
    return _push_entity(
        migration, "gift_card", transport, "code string, initial_value string"
    ).selectExpr(
        "record_key AS original_code",
        "document.code AS sent_code",
        "CAST(document.initial_value AS decimal(10,2)) AS initial_value",
        "delivered",
        "follow_ups = 'disable' AS disabled",
        "target_id",
    )


def push_orders(
    spark: SparkSession,
    source_dir: str,
    workspace: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    transport: Transport | None = None,
) -> DataFrame:
    """Send undelivered orders, retry rejected ones once, then send close and cancel requests."""
    migration = Migration.continuing(spark, source_dir, workspace, settings)
    migration.refresh("customer")
    return _push_entity(migration, "order", transport, "name string").selectExpr(
        "record_key AS name",
        "attempts",
        "errors_logged",
        "delivered",
        "follow_ups",
        "target_id",
    )


def export_requests(
    spark: SparkSession,
    source_dir: str,
    workspace: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    compression: str | None = None,
) -> DataFrame:
    """Write the requests for all undelivered records as JSON Lines, for another tool to send.

    Each entity gets a directory whose files, sorted by name, contain its requests in send order.
    ``compression`` is one of Spark's codecs, or 'none'. By default only large exports use gzip.
    """
    migration = Migration.continuing(spark, source_dir, workspace, settings)
    migration.refresh_all()
    if compression is None:
        staged = (df for entity in ENTITIES for df in migration.staged(entity).values())
        compression = (
            "gzip"
            if sum(map(input_bytes, staged)) > MOST_PLAIN_STAGED_BYTES
            else "none"
        )
    export_store = VersionStore(spark, f"{migration.workspace}/export")
    export_dir = export_store.start()

    @short_lived()
    def export_entity(entity: str) -> DataFrame:
        spec = ENTITIES[entity]
        pending = migration.pending(entity, migration.courier.ledger.ids(entity))
        ranked = spec.with_send_ranks(migration.documents(entity, pending), pending)
        requests = spec.requests(ranked, "send_rank")
        export_rows = requests.select(
            "entity", "record_key", "send_rank", "method", "endpoint", "body"
        )
        # Partition by rank. A global sort would compute every row twice because it samples first.
        num_files = max(1, math.ceil(pending[spec.root].count() / LINES_PER_FILE))
        partitioned = export_rows.repartitionById(
            num_files, F.expr(f"int((send_rank - 1) div {LINES_PER_FILE})")
        )
        sorted_rows = partitioned.sortWithinPartitions("send_rank")
        sorted_rows.write.json(f"{export_dir}/{entity}", compression=compression)
        return spark.read.json(f"{export_dir}/{entity}", EXPORT_SCHEMA, mode="FAILFAST")

    exported = run_concurrently(spark, export_entity, ENTITIES)
    export_store.commit(export_dir)
    return union_all(exported)


def _push_entity(
    migration: Migration, entity: str, transport: Transport | None, members: str
) -> DataFrame:
    """Stage the entity if needed, deliver it, and return one row per record sent in this run.

    The ``document`` column holds the last document sent, parsed with the DDL schema ``members``.
    """
    migration.refresh(entity)
    replies = migration.deliver(entity, transport or DryRun())
    logged_errors = migration.courier.error_log.read().select("reply_id", "failure")
    is_create = F.col("step") == CREATE_STEP
    document = F.from_json("request_body", f"`{entity}` struct<{members}>")[entity]
    action = F.when(~is_create, F.regexp_extract("endpoint", r"/(\w+)\.json$", 1))
    return (
        replies.withColumn("document", F.when(is_create, document))
        .join(logged_errors, "reply_id", "left")
        .groupBy("record_key")
        .agg(
            F.max("attempt").alias("attempts"),
            F.count("failure").cast("int").alias("errors_logged"),
            F.max_by("document", F.when(is_create, F.col("attempt"))).alias("document"),
            concat_ordered(action, "reply_id", ",").alias("follow_ups"),
        )
        .join(migration.courier.ledger.ids(entity), "record_key", "left")
        .withColumn("delivered", F.col("target_id").isNotNull())
    )
