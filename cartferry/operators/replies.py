"""Classify the target's replies by response body, since the HTTP status is unreliable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.functions import json
from cartferry.functions.lookups import translate
from cartferry.operators.keyed import latest_per_key

CREATE_STEP = 0
THROTTLED, FIRST_SERVER_ERROR = 429, 500
RECORD_KEY_COLUMNS = ["entity", "record_key"]

# Like server errors, authentication failures and rate limiting say nothing about the record.
UNPROCESSED_STATUSES = (401, THROTTLED)

# The document field that holds each entity's natural key.
NATURAL_KEY_FIELDS = {
    "customer": "email",
    "product": "handle",
    "gift_card": "code",
    "order": "name",
}


def with_outcome(replies: DataFrame) -> DataFrame:
    """Parse each response body once and add the outcome columns.

    ``target_id`` is the integer id directly under the entity key, ``errors`` is the body's JSON
    errors value, ``refused`` is true if that value is non-empty, and ``readable`` is true if the
    body is a JSON object.
    """
    body = F.col("_body")
    return (
        json.with_json_object(replies, "_body", "response_body")
        .withColumns(
            {
                "target_id": json.as_integer(
                    json.as_object(body[F.col("entity")])["id"]
                ),
                "errors": body["errors"],
                "refused": json.has_content(body["errors"]),
                "readable": body.isNotNull(),
            }
        )
        .drop("_body")
    )


def definitive_replies(replies: DataFrame) -> DataFrame:
    """Return replies where the target accepted or rejected the request, with outcome columns.

    Errors with a rate limit, server error or authentication status do not count as rejections of
    the record. This is the only use of the HTTP status, and it only makes delivery more conservative.
    """
    status = F.coalesce("http_status", F.lit(0))
    is_rejected = (
        F.col("refused")
        & ~status.isin(*UNPROCESSED_STATUSES)
        & (status < FIRST_SERVER_ERROR)
    )
    action_succeeded = (
        (F.col("step") != CREATE_STEP) & F.col("readable") & ~F.col("refused")
    )
    return with_outcome(replies).filter(
        F.col("target_id").isNotNull() | is_rejected | action_succeeded
    )


def successful_replies(replies: DataFrame) -> DataFrame:
    """Return replies that are error-free JSON objects, a follow-up action's only success signal."""
    return with_outcome(replies).filter("readable AND NOT refused")


def failed_records(replies: DataFrame) -> DataFrame:
    """Return records a run failed to create while the target was up, with their first reply id."""
    created_or_outage = F.col("target_id").isNotNull() | F.col("outage").eqNullSafe(
        True
    )
    return (
        creation_replies(replies)
        .groupBy(*RECORD_KEY_COLUMNS)
        .agg(
            F.min("reply_id").alias("reply_id"),
            F.bool_or(created_or_outage).alias("excused"),
        )
        .filter("NOT excused")
    )


def creation_replies(replies: DataFrame) -> DataFrame:
    """Return replies to create requests, with outcome columns."""
    return with_outcome(replies.filter(F.col("step") == CREATE_STEP))


def successful_creations(replies: DataFrame) -> DataFrame:
    """Return replies where the target assigned an id to a new record."""
    return creation_replies(replies).filter(F.col("target_id").isNotNull())


def rejected_creations(replies: DataFrame) -> DataFrame:
    """Return replies that reject a create request, parsing only bodies that could contain errors."""
    body = F.col("response_body")
    candidates = replies.filter(body.contains("errors") | body.contains("\\u"))
    return creation_replies(candidates).filter("refused")


def ledger_entries(replies: DataFrame) -> DataFrame:
    """Return a ledger entry per created record, with the target id from its latest creation."""
    entries = successful_creations(replies).selectExpr(
        "entity",
        "record_key",
        "target_id",
        "reply_id",
        "attempt",
        "received_at AS recorded_at",
    )
    return latest_per_key(entries, RECORD_KEY_COLUMNS, "reply_id")


def target_ids(entries: DataFrame, entity: str) -> DataFrame:
    """Return the latest ``(record_key, target_id)`` pairs of an entity from creations or the ledger."""
    return (
        entries.filter(F.col("entity") == entity)
        .groupBy("record_key")
        .agg(F.max_by("target_id", "reply_id").alias("target_id"))
    )


def created_ids(replies: DataFrame, entity: str) -> DataFrame:
    """Return the latest ``(record_key, target_id)`` pairs of an entity from raw replies."""
    return target_ids(successful_creations(replies), entity)


def failures(replies: DataFrame) -> DataFrame:
    """Build an error log entry per rejected or unparseable reply, with the key and payload as sent."""
    failed = with_outcome(replies).filter("refused OR NOT readable")
    document = json.as_object(F.col("_request")[F.col("entity")])
    sent_key = json.as_text(document[translate(F.col("entity"), NATURAL_KEY_FIELDS)])
    # Extract arrays and objects from the raw body to preserve the target's field order.
    errors = F.when(
        json.as_text(F.col("errors")).isNotNull(), F.to_json("errors")
    ).otherwise(F.get_json_object("response_body", "$.errors"))
    entries = json.with_json_object(failed, "_request", "request_body").select(
        "reply_id",
        "entity",
        F.coalesce(sent_key, "record_key").alias("sent_key"),
        F.when(F.col("refused"), "rejected").otherwise("unreadable").alias("failure"),
        F.when(F.col("refused"), errors)
        .otherwise(F.col("response_body"))
        .alias("message"),
        F.col("request_body").alias("payload"),
        F.col("received_at").alias("logged_at"),
    )
    return entries.dropDuplicates(["reply_id"])


def with_error_messages(rejected: DataFrame) -> DataFrame:
    """Explode errors into one row per ``field`` and ``message``; unkeyed errors get the field ''."""

    def to_string_array(value: Column) -> Column:
        return F.coalesce(json.as_strings(value), F.array(json.as_text(value)))

    errors = F.col("errors")
    errors_by_field = F.coalesce(
        json.as_object(errors), F.create_map(F.lit(""), errors)
    )
    return (
        rejected.select("*", F.explode(errors_by_field).alias("field", "_messages"))
        .withColumn("message", F.explode(to_string_array(F.col("_messages"))))
        .filter(F.col("message") != "")
        .drop("_messages")
    )
