"""Jobs that process the target's replies: id tracking, retries and error reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.operators import (
    follow_ups,
    fulfillments,
    gift_cards,
    orders,
    repairs,
    replies,
)
from cartferry.operators.keyed import with_exists
from cartferry.operators.skew import salted_join
from cartferry.plans.migration import Migration, load_reply_history
from cartferry.settings import DEFAULT_SETTINGS, Settings
from cartferry.sources.extracts import Shop
from cartferry.sources.scratch import materialize_for_reuse


def record_target_ids(
    spark: SparkSession, source_dir: str, workspace: str | None = None
) -> DataFrame:
    """Upsert the target ids from the replies into the ledger, and return the ledger."""
    return Migration.continuing(spark, source_dir, workspace).courier.ledger.read()


def error_log(
    spark: SparkSession, source_dir: str, workspace: str | None = None
) -> DataFrame:
    """Append rejections and unparseable replies to the error log, and return the log."""
    shop = Shop(spark, source_dir)
    log = Migration(shop, workspace).courier.error_log
    log.record(shop.replies)
    return log.read()


def repair_customer_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a retry for each customer rejected for a phone, with all phones moved into the note."""
    return repairs.repair_customer_phones(Shop(spark, source_dir).replies).selectExpr(
        "reply_id", "record_key AS email", "rescued_phones", "note", "retry_body"
    )


def repair_order_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a retry for each rejected order, moving phones into notes if they were the cause."""
    return repairs.repair_order_phones(Shop(spark, source_dir).replies).selectExpr(
        "reply_id",
        "record_key AS name",
        "repaired",
        "original_phone",
        "billing_phone",
        "shipping_phone",
        "note_attribute_count",
        "retry_body",
    )


def get_follow_up_actions(
    spark: SparkSession,
    source_dir: str,
    workspace: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """List disable, close and cancel requests for delivered records, flagging any already sent."""
    shop = Shop(spark, source_dir)
    inactive_cards = shop.vouchers.filter(gift_cards.is_inactive()).select(
        F.col("gift_code").alias("code"),
        gift_cards.cutover_timestamp(settings).alias("disabled_at"),
    )
    headers = fulfillments.with_progress(
        orders.order_headers(shop.orders, settings), shop.activity
    )
    history = load_reply_history(shop, workspace)
    card_actions = follow_ups.card_follow_ups(
        inactive_cards, replies.created_ids(history, "gift_card")
    )
    order_actions = follow_ups.order_follow_ups(
        headers, replies.created_ids(history, "order")
    )
    return with_exists(
        card_actions.unionByName(order_actions), "already_sent", history, "endpoint"
    )


def summarize_reject_reasons(
    spark: SparkSession, source_dir: str, workspace: str | None = None
) -> DataFrame:
    """Aggregate rejections by entity, field and message, counting records that later succeeded."""
    history = load_reply_history(Shop(spark, source_dir), workspace)
    group_keys = ["entity", "field", "message"]
    per_record = (
        replies.with_error_messages(replies.rejected_creations(history))
        .groupBy(*group_keys, "record_key")
        .agg(
            F.count_distinct("reply_id").alias("replies"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    created = (
        replies.successful_creations(history)
        .select(*replies.RECORD_KEY_COLUMNS)
        .distinct()
    )
    recovered = created.withColumn("recovered", F.lit(True))
    return (
        salted_join(
            per_record, recovered, replies.RECORD_KEY_COLUMNS, "left", keys_like=history
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("replies").alias("replies"),
            F.count("*").alias("records"),
            F.count("recovered").alias("recovered_records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def find_duplicate_creations(
    spark: SparkSession, source_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return the ids of duplicate records created by reruns, for removal from the target."""
    history = load_reply_history(Shop(spark, source_dir), workspace)
    creations = materialize_for_reuse(
        replies.successful_creations(history)
        .groupBy(*replies.RECORD_KEY_COLUMNS, "target_id")
        .agg(
            F.min("received_at").alias("created_at"),
            F.max("reply_id").alias("reply_id"),
        )
    )
    duplicate_keys = (
        creations.groupBy(*replies.RECORD_KEY_COLUMNS)
        .agg(
            F.max_by("target_id", "reply_id").alias("kept_id"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return (
        salted_join(creations, duplicate_keys, replies.RECORD_KEY_COLUMNS)
        .filter("target_id != kept_id")
        .selectExpr(
            *replies.RECORD_KEY_COLUMNS,
            "target_id AS surplus_id",
            "kept_id",
            "created_at",
            "copies",
        )
    )
