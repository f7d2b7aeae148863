"""Pre-cutover audits of migration progress and of data that staging would drop, truncate or relabel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.functions.contacts import normalize_email, street_line
from cartferry.functions.numbers import money_total, or_zero
from cartferry.functions.text import fold
from cartferry.operators import (
    addresses,
    customers,
    gift_cards,
    orders,
    products,
    replies,
)
from cartferry.operators.attributes import PRODUCT, read_attributes
from cartferry.operators.keyed import latest_per_key, union_all
from cartferry.operators.skew import salted_join
from cartferry.plans.migration import load_reply_history
from cartferry.settings import DEFAULT_SETTINGS, Settings
from cartferry.sources.extracts import Shop
from cartferry.sources.scratch import materialize_for_reuse

# Column limits of a relational staging schema, in characters (bytes for long text columns).
ADDRESS_WIDTHS = {
    "firstname": 255,
    "lastname": 255,
    "company": 255,
    "address1": 255,
    "address2": 255,
    "city": 255,
    "region_name": 50,
    "country_id": 2,
    "postcode": 255,
    "telephone": 255,
}
ORDER_WIDTHS = {"increment_id": 25, "coupon_code": 255, "shipping_method": 100}
LONG_TEXT_BYTES = 65_535


def duplicate_natural_keys(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find products, vouchers and accounts with a duplicate handle, code or email."""
    shop = Shop(spark, source_dir)
    handles = read_attributes(shop.attributes, PRODUCT, ["handle"], settings)

    def select_keys(df: DataFrame, kind: str, id_column: str, key: Column) -> DataFrame:
        return df.filter(key.isNotNull()).select(
            F.lit(kind).alias("key_kind"),
            F.col(id_column).alias("source_id"),
            key.alias("natural_key"),
        )

    key_tables = [
        select_keys(
            shop.catalog.join(handles, "entity_id"),
            "handle",
            "entity_id",
            fold("handle"),
        ),
        select_keys(shop.vouchers, "gift_code", "giftvoucher_id", fold("gift_code")),
        select_keys(shop.accounts, "email", "entity_id", normalize_email("email")),
    ]
    records = materialize_for_reuse(union_all(key_tables))
    duplicate_keys = (
        records.groupBy("key_kind", "natural_key")
        .agg(F.count("*").alias("holders"), F.min("source_id").alias("first_source_id"))
        .filter("holders > 1")
    )
    return salted_join(records, duplicate_keys, ["key_kind", "natural_key"]).select(
        *records.columns, "holders", "first_source_id"
    )


def left_behind_records(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List every order, account, product and voucher excluded from staging, with the reason."""
    shop = Shop(spark, source_dir)
    buyers = _buyers_with_default_address_flag(shop, settings)
    no_buyer_reason = F.when(F.col("email").isNull(), "no_email").when(
        F.col("has_default").isNull(), "no_customer"
    )

    all_orders = shop.orders.withColumn("email", normalize_email("customer_email"))
    order_reason = no_buyer_reason.when(~F.col("has_default"), "no_default_address")

    all_accounts = shop.accounts.withColumn("email", normalize_email("email"))
    buyer_accounts = buyers.join(customers.earliest_accounts(shop.accounts), "email")
    account_reason = no_buyer_reason.when(
        F.col("entity_id") != F.col("source_id"), "second_account"
    )

    def select_reasons(
        df: DataFrame, entity: str, id_column: str, reason: Column
    ) -> DataFrame:
        return df.select(
            F.lit(entity).alias("entity"),
            F.col(id_column).alias("source_id"),
            reason.alias("reason"),
        )

    def derive_reasons(
        source: DataFrame,
        id_column: str,
        candidates: DataFrame,
        entity: str,
        unmatched_reason: str,
    ) -> DataFrame:
        validation_results = candidates.select("source_id", "problem").distinct()
        joined = source.join(
            validation_results, F.col(id_column) == F.col("source_id"), "left"
        )
        reason = F.when(F.col("source_id").isNull(), unmatched_reason).otherwise(
            F.col("problem")
        )
        return select_reasons(joined, entity, id_column, reason)

    catalog = products.product_candidates(shop.catalog, shop.attributes, settings)
    cards = gift_cards.card_candidates(shop.vouchers, settings)
    order_rows = salted_join(all_orders, buyers, "email", "left")
    account_rows = salted_join(all_accounts, buyer_accounts, "email", "left")
    return union_all(
        [
            select_reasons(order_rows, "order", "entity_id", order_reason),
            select_reasons(account_rows, "account", "entity_id", account_reason),
            derive_reasons(
                shop.catalog, "entity_id", catalog, "product", "missing_attribute"
            ),
            derive_reasons(
                shop.vouchers, "giftvoucher_id", cards, "gift_card", "never_created"
            ),
        ]
    ).filter("reason IS NOT NULL")


def dropped_saved_addresses(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the saved account addresses that will not be migrated, with the reason."""
    shop = Shop(spark, source_dir)
    saved_addresses = addresses.saved_address_candidates(
        shop.attributes, shop.accounts, shop.lookups, settings
    )
    buyers = customers.buyers(shop.orders, shop.lookups, settings)
    staged_accounts = customers.filter_customer_accounts(
        buyers, shop.accounts
    ).selectExpr("entity_id AS account_id", "true AS staged")
    reason = F.coalesce(
        "problem",
        F.when(F.isnull("email"), "no_email").when(F.isnull("staged"), "no_customer"),
    )
    account_ids = shop.attributes.selectExpr("parent_id AS account_id").dropna()
    return (
        salted_join(
            saved_addresses,
            staged_accounts,
            "account_id",
            "left",
            keys_like=account_ids,
        )
        .select(
            "address_id",
            "account_id",
            "country_code",
            "region_name",
            reason.alias("reason"),
        )
        .filter("reason IS NOT NULL")
        .distinct()
    )


def migration_progress(
    spark: SparkSession,
    source_dir: str,
    workspace: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the delivered, rejected, unanswered and unsent records per entity.

    A ``stray`` record was delivered but would no longer be staged.
    """
    shop = Shop(spark, source_dir)
    buyers = _buyers_with_default_address_flag(shop, settings)
    orders_with_email = customers.orders_with_email(shop.orders)
    catalog = products.product_candidates(shop.catalog, shop.attributes, settings)
    cards = gift_cards.card_candidates(shop.vouchers, settings)
    staged_keys = union_all(
        df.selectExpr(f"'{entity}' AS entity", f"{key} AS record_key", "true AS staged")
        for entity, key, df in [
            ("customer", "email", buyers),
            (
                "order",
                "increment_id",
                salted_join(orders_with_email, buyers.filter("has_default"), "email"),
            ),
            ("product", "handle", catalog.filter("problem IS NULL")),
            ("gift_card", "code", cards.filter("problem IS NULL")),
        ]
    )
    reply_summary = (
        replies.creation_replies(load_reply_history(shop, workspace))
        .groupBy(*replies.RECORD_KEY_COLUMNS)
        .agg(
            F.count_distinct("reply_id").alias("requests"),
            F.bool_or(F.col("target_id").isNotNull()).alias("delivered"),
            F.bool_or("refused").alias("refused"),
        )
    )
    state = (
        F.when(F.col("staged").isNull(), "stray")
        .when(F.col("delivered"), "delivered")
        .when(F.col("refused"), "rejected")
        .when(F.col("requests") > 0, "unanswered")
        .otherwise("unsent")
    )
    return (
        staged_keys.join(reply_summary, replies.RECORD_KEY_COLUMNS, "full")
        .filter("staged OR delivered")
        .groupBy("entity", state.alias("state"))
        .agg(
            F.count("*").alias("records"), or_zero(F.sum("requests")).alias("requests")
        )
    )


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orphaned references per foreign key; the staging joins drop these rows silently.

    Rows are pre-aggregated by value, so hot keys and nulls each contribute one row to the join.
    """
    shop = Shop(spark, source_dir)
    order_ids = shop.orders.select("entity_id")
    address_ids = shop.addresses.select("entity_id")
    references = {
        "order_items.order_id": order_ids,
        "order_payments.parent_id": order_ids,
        "order_activity.order_id": order_ids,
        "order_items.product_id": shop.catalog.select("entity_id"),
        "shop_orders.billing_address_id": address_ids,
        "shop_orders.shipping_address_id": address_ids,
        "shop_orders.customer_id": shop.accounts.select("entity_id"),
        "shop_orders.customer_group_id": customers.customer_groups(
            shop.lookups, "id"
        ).select("id"),
    }

    def count_orphans(
        name: str, foreign_keys: DataFrame, parent_keys: DataFrame
    ) -> DataFrame:
        known_keys = (
            parent_keys.toDF("value").distinct().withColumn("known", F.lit(True))
        )
        is_orphan = "value IS NOT NULL AND known IS NULL"
        return (
            foreign_keys.toDF("value")
            .groupBy("value")
            .count()
            .join(known_keys, "value", "left")
            .selectExpr(
                f"'{name}' AS ref_name",
                "coalesce(sum(count), 0) AS checked",
                "coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS null_refs",
                f"coalesce(sum(count) FILTER (WHERE {is_orphan}), 0) AS orphans",
                f"count_if({is_orphan}) AS missing_keys",
            )
        )

    def read_column(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        return shop.table(table).select(column)

    voucher_order_ids = shop.vouchers.select(F.explode("history.order_increment_id"))
    history = count_orphans(
        "gift_vouchers.history", voucher_order_ids, shop.orders.select("increment_id")
    )
    return union_all(
        [
            *(
                count_orphans(name, read_column(name), keys)
                for name, keys in references.items()
            ),
            history,
        ]
    )


def oversized_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find text values that exceed their column limit, before they are truncated or rejected."""
    shop = Shop(spark, source_dir)

    def find_oversized(
        df: DataFrame, table: str, limits: dict[str, tuple[str, int]]
    ) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', {size}, {limit}L" for name, (size, limit) in limits.items()
        )
        return df.selectExpr(
            f"'{table}' AS source_table",
            "entity_id AS source_id",
            f"stack({len(limits)}, {stack_args}) AS (field, actual_size, max_size)",
        ).filter("actual_size > max_size")

    def build_char_limits(widths: dict[str, int]) -> dict[str, tuple[str, int]]:
        return {
            name: (f"bigint(length({name}))", width) for name, width in widths.items()
        }

    split_addresses = shop.addresses.withColumns(
        {f"address{n}": street_line("street", n) for n in (1, 2)}
    )
    message_limit = {
        "gift_message": ("bigint(octet_length(gift_message))", LONG_TEXT_BYTES)
    }
    # Compute the size of the concatenated comments without building the string.
    separator_len = len(orders.COMMENT_SEPARATOR)
    comment_sizes = (
        orders.comment_rows(shop.activity)
        .groupBy(F.col("order_id").alias("entity_id"))
        .agg(
            (
                F.sum(F.octet_length("comment_text") + separator_len) - separator_len
            ).alias("bytes")
        )
        .join(shop.orders.select("entity_id"), "entity_id")
    )
    return union_all(
        [
            find_oversized(
                split_addresses, "order_addresses", build_char_limits(ADDRESS_WIDTHS)
            ),
            find_oversized(
                shop.orders,
                "shop_orders",
                build_char_limits(ORDER_WIDTHS) | message_limit,
            ),
            find_oversized(
                comment_sizes, "shop_orders", {"comments": ("bytes", LONG_TEXT_BYTES)}
            ),
        ]
    )


def catalog_drift(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count past order lines per product that will be relabelled with the current SKU and title."""
    shop = Shop(spark, source_dir)
    items = shop.items.filter(F.col("product_id").isNotNull())
    label_totals = items.groupBy("product_id", "sku", "item_name").agg(
        F.count("*").alias("lines"),
        F.sum(F.col("qty_ordered") * F.col("price")).alias("revenue"),
    )
    order_counts = items.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("order_count")
    )

    def count_rewrites(original_column: str, current_column: str) -> Column:
        differs = F.col(current_column).isNotNull() & ~F.col(
            original_column
        ).eqNullSafe(F.col(current_column))
        return F.sum(F.when(differs, F.col("lines")).otherwise(0))

    labels = products.current_labels(shop.catalog, shop.attributes, settings)
    return (
        salted_join(label_totals, labels, "product_id", "left", keys_like=items)
        .groupBy("product_id")
        .agg(
            (F.count("in_catalog") > 0).alias("in_catalog"),
            F.sum("lines").alias("line_count"),
            money_total(F.sum("revenue")).alias("revenue"),
            count_rewrites("sku", "current_sku").alias("sku_rewrites"),
            count_rewrites("item_name", "current_title").alias("title_rewrites"),
        )
        .join(order_counts, "product_id")
        .select(
            "product_id",
            "in_catalog",
            "line_count",
            "order_count",
            "revenue",
            "sku_rewrites",
            "title_rewrites",
        )
    )


def store_overrides(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the product values lost by migrating only one store, per other store and attribute."""
    attribute_keys = ["entity_id", "attribute_id"]
    value = F.struct("text_value", "int_value", "decimal_value").alias("value")
    rows = Shop(spark, source_dir).attributes.filter(F.col("entity_type_id") == PRODUCT)
    latest_values = latest_per_key(
        rows.select(*attribute_keys, "store_id", "value_id", value),
        [*attribute_keys, "store_id"],
        "value_id",
    )
    is_migrated_store = F.col("store_id") == settings.store_id
    defaults = latest_values.filter(is_migrated_store).selectExpr(
        *attribute_keys, "value AS fallback"
    )
    # After deduplication each join key has at most one row per store, so the join cannot be skewed.
    return (
        latest_values.filter(~is_migrated_store)
        .join(defaults, attribute_keys, "left")
        .groupBy("store_id", "attribute_id")
        .agg(
            F.count("*").alias("overrides"),
            F.count_if(F.col("fallback").isNull()).alias("without_default"),
            F.count_if(F.col("value") == F.col("fallback")).alias("same_as_default"),
            F.count_if(F.col("value") != F.col("fallback")).alias("differing"),
        )
    )


def _buyers_with_default_address_flag(shop: Shop, settings: Settings) -> DataFrame:
    """Return ``(email, has_default)`` per customer; their orders migrate only if the flag is true."""
    return materialize_for_reuse(
        customers.buyers(shop.orders, shop.lookups, settings)
        .join(
            addresses.default_address_ids(shop.orders, shop.addresses), "email", "left"
        )
        .selectExpr("email", "address_id IS NOT NULL AS has_default")
    )
