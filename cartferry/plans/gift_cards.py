"""Gift card jobs. Owner ids are resolved from the API replies to earlier deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartferry.plans.migration import Migration
from cartferry.settings import DEFAULT_SETTINGS, Settings


def prime_gift_cards(
    spark: SparkSession,
    source_dir: str,
    workspace: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stage the gift cards as of ``settings.run_date`` and return the staged records."""
    migration = Migration.continuing(spark, source_dir, workspace, settings)
    return migration.stage("gift_card")["gift_cards"]


def gift_card_documents(
    spark: SparkSession,
    source_dir: str,
    workspace: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stage the gift cards and build documents that reissue each for its remaining balance."""
    migration = Migration.continuing(spark, source_dir, workspace, settings)
    migration.stage("gift_card")
    return migration.documents("gift_card").drop("record_key")
