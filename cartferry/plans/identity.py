"""Identity resolution jobs: deduplicate customer emails and group customers by shared contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartferry.functions.contacts import normalize_email
from cartferry.operators import identity, merging
from cartferry.operators.components import star_edges
from cartferry.operators.keyed import with_child_counts
from cartferry.operators.skew import salted_join
from cartferry.plans.migration import Migration
from cartferry.settings import DEFAULT_SETTINGS, Settings
from cartferry.sources.extracts import Shop
from cartferry.sources.scratch import (
    materialize,
    resolve_output_path,
    materialize_for_reuse,
)
from cartferry.sources.tables import Journal

EMAIL_MAP_SCHEMA = """
    email string, final_email string, order_count bigint, group_size bigint,
    merged_order_count bigint"""
REPLACED_SCHEMA = "email string, final_email string, target_id bigint"


def mistyped_email_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return pairs of emails that share a billing phone and differ by one character."""
    shop = Shop(spark, source_dir)
    nodes = materialize_for_reuse(identity.buyer_nodes(shop.orders))
    patterns = _typo_patterns(shop, nodes)
    # This self-join yields only true matches, so there are no false positives to filter out.
    pairs = (
        patterns.withColumnRenamed("node", "a")
        .join(
            patterns.withColumnRenamed("node", "b"),
            [*identity.PATTERN_COLUMNS, "phone"],
        )
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.min("phone").alias("phone"))
    )
    customers = nodes.select("node", F.struct("email", "order_count"))
    return (
        pairs.join(customers.toDF("a", "one"), "a")
        .join(customers.toDF("b", "other"), "b")
        .selectExpr(
            "least(one, other).email AS email_a",
            "greatest(one, other).email AS email_b",
            "phone",
            "least(one, other).order_count AS orders_a",
            "greatest(one, other).order_count AS orders_b",
        )
    )


def remap_duplicate_emails(
    spark: SparkSession, source_dir: str, workspace: str | None = None
) -> DataFrame:
    """Map each email to the variant with the most orders, and persist the mapping.

    Variants are grouped transitively, as connected components of typo matches.
    """
    shop = Shop(spark, source_dir)
    nodes = materialize_for_reuse(identity.buyer_nodes(shop.orders))
    min_node = F.min("node").over(Window.partitionBy(*identity.PATTERN_COLUMNS))
    edges = _typo_patterns(shop, nodes).select(
        min_node.alias("a"), F.col("node").alias("b")
    )
    members = materialize(identity.with_component_group(nodes, edges, "inner"))
    groups = members.groupBy("group").agg(
        F.min(F.struct(-F.col("order_count"), "email"))["email"].alias("final_email"),
        F.count("*").alias("group_size"),
        F.sum("order_count").alias("merged_order_count"),
    )
    table = Journal(
        spark, resolve_output_path(spark, workspace, "email_map"), EMAIL_MAP_SCHEMA
    )
    return table.replace(salted_join(members, groups, "group"))


def merge_duplicate_customers(
    spark: SparkSession,
    source_dir: str,
    workspace: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    mapping: DataFrame | None = None,
) -> DataFrame:
    """Stage customers, cards and orders with email variants merged, and summarize each customer.

    ``mapping`` is a reviewed table of ``(email, final_email)`` and defaults to the output of
    ``remap_duplicate_emails``. It is persisted in the workspace, so it also applies to all later
    staging and delivery runs there. An opt-out on any variant applies to all of them. Nothing is
    sent and no id changes: replaced emails that already exist in the target are written to
    ``replaced_customers``.
    """
    migration = Migration.continuing(spark, source_dir, workspace, settings)
    if mapping is None:
        mapping = remap_duplicate_emails(spark, source_dir, migration.workspace)
    shop = migration.shop
    email_map = migration.merges.replace(merging.normalize_email_mapping(mapping))
    migration.refresh_all(("customer", "gift_card", "order"))
    delivered = migration.courier.ledger.ids("customer").withColumnRenamed(
        "record_key", "email"
    )
    review_table = Journal(
        spark, f"{migration.workspace}/replaced_customers", REPLACED_SCHEMA
    )
    review_table.replace(email_map.join(delivered, "email"))

    staged = migration.staged("customer")
    orders = migration.staged("order")["orders"]
    source_email = normalize_email("customer_email").alias("typed")
    order_emails = shop.orders.select(
        F.col("entity_id").alias("order_id"), source_email
    )
    owners = shop.vouchers.select(
        F.col("giftvoucher_id").alias("source_id"), source_email.alias("email")
    )
    cards = migration.staged("gift_card")["gift_cards"].join(owners, "source_id")
    child_dfs = {
        "address_count": staged["addresses"],
        "order_count": orders,
        "moved_orders": orders.join(order_emails, "order_id").filter("typed != email"),
        "card_count": merging.remap_emails(cards, "email", email_map),
    }
    replaced = email_map.selectExpr("final_email AS email")
    return (
        with_child_counts(staged["customers"], "email", replaced=replaced, **child_dfs)
        .join(staged["addresses"].filter("origin = 'default'"), "email", "left")
        .selectExpr(
            "email",
            "replaced + 1 AS spellings",
            "accepts_marketing",
            "phone",
            *child_dfs,
        )
    )


def shared_contact_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customers connected by billing phones or accounts, such as a household or office."""
    shop = Shop(spark, source_dir)
    nodes = materialize_for_reuse(identity.buyer_nodes(shop.orders))
    contacts = identity.contacts(shop.orders, shop.addresses)
    contact_nodes = identity.with_buyer(contacts, nodes, shop.orders).select(
        "contact", "node"
    )
    edges = star_edges(materialize(contact_nodes), "contact")
    members = materialize(identity.with_component_group(nodes, edges, "left"))
    groups = members.groupBy("group").agg(
        F.min("email").alias("group_email"),
        F.count("*").alias("group_size"),
        F.sum("order_count").alias("group_orders"),
    )
    return salted_join(members, groups, "group").select(
        "email", "group_email", "group_size", "group_orders"
    )


def _typo_patterns(shop: Shop, nodes: DataFrame) -> DataFrame:
    phones = identity.billing_phones(shop.orders, shop.addresses)
    phone_nodes = identity.with_buyer(phones, nodes, shop.orders).select(
        "phone", "email", "node"
    )
    return identity.with_typo_patterns(materialize(phone_nodes)).drop("email")
