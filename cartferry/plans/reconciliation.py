"""Reconcile the ledger with the target's export of its records. These jobs send no requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.delivery.books import ADOPTED_REPLY_ID
from cartferry.functions import json
from cartferry.functions.numbers import to_flag
from cartferry.functions.text import null_to_empty, empty_to_null
from cartferry.operators import (
    addresses,
    customers,
    gift_cards,
    order_lines,
    orders,
    products,
)
from cartferry.operators.keyed import union_all
from cartferry.operators.replies import (
    NATURAL_KEY_FIELDS,
    RECORD_KEY_COLUMNS,
    rejected_creations,
)
from cartferry.operators.skew import salted_join
from cartferry.plans.migration import Migration, load_reply_history
from cartferry.settings import DEFAULT_SETTINGS, Settings
from cartferry.sources.extracts import Shop
from cartferry.sources.scratch import materialize, materialize_for_reuse
from cartferry.sources.tables import parse_schema

# The error message the target returns when a record with the same key already exists.
DUPLICATE_KEY_ERROR = "has already been taken"

EXPECTED_SCHEMA = """
    entity string, record_key string, natural_key string, amount decimal(10,2), line_count bigint,
    voided int"""


def adopt_existing_records(
    spark: SparkSession,
    source_dir: str,
    workspace: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Adopt the ids of undelivered records that already exist in the target, and report on each.

    A record is listed if the export has its key, or if it was rejected for a duplicate key
    (``taken``). Its ``outcome`` is 'not_found', 'ambiguous', 'claimed' (the match belongs to
    another record) or 'adopted'. Adopted ids are written to the ledger, so their records can be
    referenced and are no longer sent.
    """
    migration = Migration.continuing(spark, source_dir, workspace, settings)
    migration.courier.recover()
    shop = migration.shop
    ledger = migration.courier.ledger
    join_keys = ["entity", "match_key"]

    def with_match_key(records: DataFrame) -> DataFrame:
        return records.withColumn(
            "match_key", empty_to_null(_normalize_key(F.col("natural_key")))
        )

    entries = ledger.read()
    pending = materialize(
        with_match_key(expected_records(shop, settings))
        .select(*join_keys, "record_key")
        .join(
            entries.filter(F.col("reply_id") != ADOPTED_REPLY_ID),
            RECORD_KEY_COLUMNS,
            "left_anti",
        )
    )
    exported = (
        with_match_key(shop.target_records)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("match_count"), F.min("target_id").alias("target_id"))
    )
    claimed_ids = entries.groupBy("entity", "target_id").agg(F.lit(True).alias("held"))
    matches = (
        pending.groupBy(*join_keys)
        .agg(F.count("*").alias("suitors"))
        .join(exported, join_keys)
        .join(claimed_ids, ["entity", "target_id"], "left")
    )
    skip_reason = (
        F.when(F.isnull("match_count"), "not_found")
        .when(F.col("match_count") > 1, "ambiguous")
        .when(F.col("held") | (F.col("suitors") > 1), "claimed")
    )
    classified = materialize(
        salted_join(pending, matches, join_keys, "left")
        .join(
            _get_key_conflicts(load_reply_history(shop, workspace)),
            RECORD_KEY_COLUMNS,
            "left",
        )
        .filter("taken OR match_count IS NOT NULL")
        .withColumn("obstacle", skip_reason)
    )
    ledger.adopt(classified.filter("obstacle IS NULL"))

    adopted = ledger.read().select(*RECORD_KEY_COLUMNS, "target_id")
    return (
        classified.drop("target_id")
        .join(adopted, RECORD_KEY_COLUMNS, "left")
        .selectExpr(
            *RECORD_KEY_COLUMNS,
            "taken IS NOT NULL AS taken",
            "coalesce(match_count, 0) AS match_count",
            "if(target_id IS NULL, obstacle, 'adopted') AS outcome",
            "target_id",
        )
    )


def verify_against_target(
    spark: SparkSession,
    source_dir: str,
    workspace: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report where the target's export differs from the ledger and the current documents.

    A ``finding`` is 'missing' from the export, 'unrecorded' in the ledger, or a mismatched 'key',
    'amount', number of 'lines' or 'voided' flag, with the ``expected`` and ``found`` values.
    """
    migration = Migration.continuing(spark, source_dir, workspace, settings)
    migration.courier.recover()
    values = F.struct("natural_key", "amount", "line_count", "voided")
    exported = migration.shop.target_records.select(
        "entity", "target_id", values.alias("theirs")
    )
    expected = expected_records(migration.shop, settings).select(
        *RECORD_KEY_COLUMNS, values.alias("ours")
    )
    joined = (
        migration.courier.ledger.read()
        .join(expected, RECORD_KEY_COLUMNS, "left")
        .join(exported, ["entity", "target_id"], "full")
    )

    def build_finding(name: str, condition: Column, field: str | None = None) -> Column:
        value_columns = [
            (F.col(side)[field] if field else F.lit(None)).cast("string").alias(column)
            for side, column in (("ours", "expected"), ("theirs", "found"))
        ]
        return F.when(condition, F.struct(F.lit(name).alias("finding"), *value_columns))

    def compare_field(name: str, field: str, *entities: str) -> Column:
        expected_value, found_value = (
            _normalize_key(F.col(side)[field]) for side in ("ours", "theirs")
        )
        is_comparable = (
            F.isnotnull("ours")
            & F.isnotnull("theirs")
            & F.col("entity").isin(*entities)
        )
        return build_finding(
            name, is_comparable & ~expected_value.eqNullSafe(found_value), field
        )

    findings = F.array(
        build_finding("missing", F.isnull("theirs")),
        build_finding("unrecorded", F.isnull("record_key")),
        compare_field("key", "natural_key", *NATURAL_KEY_FIELDS),
        compare_field("amount", "amount", "order", "gift_card", "product"),
        compare_field("lines", "line_count", "order"),
        compare_field("voided", "voided", "order", "gift_card"),
    )
    record_key = F.coalesce("record_key", null_to_empty("theirs.natural_key")).alias(
        "record_key"
    )
    return joined.select(
        "entity", record_key, "target_id", F.inline(F.array_compact(findings))
    )


def expected_records(shop: Shop, settings: Settings) -> DataFrame:
    """Build the expected export row for each record that has a document, without staging."""
    buyers = materialize_for_reuse(
        customers.buyers(shop.orders, shop.lookups, settings)
    )
    buyers_with_address = buyers.join(
        addresses.default_address_ids(shop.orders, shop.addresses), "email"
    )
    migrating_orders = salted_join(
        customers.orders_with_email(shop.orders), buyers_with_address, "email"
    )
    headers = (
        orders.order_headers(migrating_orders, settings)
        .join(
            orders.find_duplicate_order_numbers(migrating_orders),
            "order_id",
            "left_anti",
        )
        .join(order_lines.line_counts(shop.items, shop.orders), "order_id", "left")
    )
    candidates = gift_cards.card_candidates(shop.vouchers, settings)
    valid_cards = materialize_for_reuse(candidates.filter("problem IS NULL"))
    cards = valid_cards.join(
        gift_cards.find_padding_collisions(valid_cards), "source_id", "left_anti"
    )
    variants = products.product_variants(shop.catalog, shop.attributes, settings)
    catalog = (
        products.product_candidates(shop.catalog, shop.attributes, settings)
        .filter("problem IS NULL")
        .join(
            variants.selectExpr("product_id AS source_id", "price"), "source_id", "left"
        )
    )

    def to_expected_schema(
        entity: str, df: DataFrame, key: str, **overrides: Column
    ) -> DataFrame:
        defaults = {
            "entity": F.lit(entity),
            "record_key": F.col(key),
            "natural_key": F.col(key),
        }
        columns = (value.alias(name) for name, value in (defaults | overrides).items())
        return df.select(*columns).to(parse_schema(EXPECTED_SCHEMA))

    return union_all(
        [
            to_expected_schema("customer", buyers, "email"),
            to_expected_schema("product", catalog, "handle", amount=F.col("price")),
            to_expected_schema(
                "gift_card",
                cards,
                "code",
                natural_key=gift_cards.padded_code(F.col("code")),
                amount=gift_cards.reissue_value(F.col("balance")),
                voided=to_flag(F.isnotnull("disabled_at")),
            ),
            to_expected_schema(
                "order",
                headers,
                "name",
                natural_key=F.concat(F.lit("#"), "name"),
                amount=F.col("total_price"),
                line_count=F.coalesce("line_count", F.lit(0)),
                voided=to_flag(F.isnotnull("cancelled_at")),
            ),
        ]
    )


def _normalize_key(value: Column) -> Column:
    """Trim and lowercase a key for comparison, because staff re-enter keys by hand."""
    return F.lower(F.trim(value.cast("string")))


def _get_key_conflicts(replies: DataFrame) -> DataFrame:
    """Return the records that were ever rejected because their key already exists in the target."""
    errors = json.as_object(F.col("errors"))
    key_errors = F.array(
        *(json.as_strings(errors[field]) for field in NATURAL_KEY_FIELDS.values())
    )
    is_duplicate_key = F.exists(
        key_errors, lambda messages: F.array_contains(messages, DUPLICATE_KEY_ERROR)
    )
    return (
        rejected_creations(replies)
        .filter(is_duplicate_key)
        .select(*RECORD_KEY_COLUMNS, F.lit(True).alias("taken"))
        .distinct()
    )
