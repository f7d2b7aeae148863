"""Post-creation requests, needed because the target creates gift cards enabled and orders open."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.operators.orders import CANCEL_REASON


def card_follow_ups(cards: DataFrame, ids: DataFrame) -> DataFrame:
    """Build a disable request for each card with a ``disabled_at`` whose ``code`` is in ``ids``."""
    conditions = {"disable": F.col("disabled_at").isNotNull()}
    return _build_follow_up_requests(
        cards.withColumnRenamed("code", "record_key"), ids, "gift_card", conditions
    )


def order_follow_ups(orders: DataFrame, ids: DataFrame) -> DataFrame:
    """Build close, then cancel, requests for closed/cancelled orders with a ``name`` in ``ids``."""
    conditions = {
        "close": F.col("closed_at").isNotNull(),
        "cancel": F.col("cancelled_at").isNotNull(),
    }
    return _build_follow_up_requests(
        orders.withColumnRenamed("name", "record_key"), ids, "order", conditions
    )


def _build_follow_up_requests(
    records: DataFrame, ids: DataFrame, entity: str, conditions: Mapping[str, Column]
) -> DataFrame:
    actions = [
        F.when(F.bool_or(condition), action) for action, condition in conditions.items()
    ]
    exploded_actions = (
        records.groupBy("record_key")
        .agg(F.array_compact(F.array(*actions)).alias("actions"))
        .join(ids, "record_key")
        .select(
            "record_key", "target_id", F.posexplode("actions").alias("place", "action")
        )
    )
    return exploded_actions.select(
        F.lit(entity).alias("entity"),
        "record_key",
        "action",
        (F.col("place") + 1).alias("step"),
        F.format_string(f"/{entity}s/%d/%s.json", "target_id", "action").alias(
            "endpoint"
        ),
        F.when(F.col("action") == "cancel", CANCEL_REASON).alias("reason"),
    )
