"""Identify customers and derive their attributes. Customers are keyed by order email."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.functions.contacts import (
    normalize_email,
    recase_first_name,
    recase_last_name,
)
from cartferry.functions.numbers import to_flag
from cartferry.functions.text import contains_ignore_case
from cartferry.operators.keyed import with_exists
from cartferry.operators.skew import lookup_join, salted_join
from cartferry.settings import Settings

UNSUBSCRIBED = 3
GROUP_KEY = "Legacy Customer Group"
FIRST_ORDER_KEY = "Created Date"


def orders_with_email(orders: DataFrame) -> DataFrame:
    """Return the orders that have an email, adding its normalized form as ``email``."""
    with_email = orders.filter(F.col("customer_email").isNotNull())
    return with_email.withColumn("email", normalize_email("customer_email"))


def customer_groups(lookups: DataFrame, id_column: str) -> DataFrame:
    """Return each customer group's id, aliased as ``id_column``, and its ``code``."""
    groups = lookups.filter(F.col("kind") == "customer_group")
    return groups.select(F.col("lookup_id").alias(id_column), "code")


def with_qualification(
    orders: DataFrame, lookups: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``qualifies`` (whether the order qualifies its buyer as a customer) and ``tax_exempt``.

    Orders from the shop's internal inventory group or from deleted groups do not qualify.
    """
    groups = (
        customer_groups(lookups, "customer_group_id")
        .filter(F.lower("code") != settings.excluded_group.lower())
        .select(
            "customer_group_id",
            to_flag(contains_ignore_case("code", settings.tax_exempt_marker)).alias(
                "tax_exempt"
            ),
        )
    )
    return lookup_join(orders, groups, "customer_group_id", "left").withColumn(
        "qualifies", F.col("tax_exempt").isNotNull()
    )


def first_tax_exemption() -> Column:
    """Aggregate to the first qualifying order's ``tax_exempt``, or null if no order qualifies."""
    return F.min_by("tax_exempt", F.when(F.col("qualifies"), F.col("entity_id")))


def buyers(orders: DataFrame, lookups: DataFrame, settings: Settings) -> DataFrame:
    """Return ``(email, tax_exempt)`` for each buyer with a qualifying order, including guests."""
    qualifying = with_qualification(
        orders_with_email(orders), lookups, settings
    ).filter("qualifies")
    return qualifying.groupBy("email").agg(first_tax_exemption().alias("tax_exempt"))


def filter_customer_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the accounts whose normalized email matches a customer."""
    normalized = accounts.withColumn("email", normalize_email("email"))
    return salted_join(normalized, customers.select("email"), "email")


def earliest_accounts(accounts: DataFrame) -> DataFrame:
    """Return ``(email, source_id)`` for the oldest account registered under each email."""
    return accounts.groupBy(normalize_email("email").alias("email")).agg(
        F.min("entity_id").alias("source_id")
    )


def opt_outs(email_lists: DataFrame) -> DataFrame:
    """Return each ``email`` that opted out of marketing on either list. May contain duplicates."""
    is_opted_out = (F.col("list_name") == "unsubscribe") | (
        (F.col("list_name") == "newsletter")
        & (F.col("subscriber_status") == UNSUBSCRIBED)
    )
    return email_lists.filter(is_opted_out).select(
        normalize_email("email").alias("email")
    )


def stored_opt_outs(customers: DataFrame) -> DataFrame:
    """Return the ``email`` of each stored customer who does not accept marketing."""
    return customers.filter(F.col("accepts_marketing") == 0).select("email")


def with_consent(customers: DataFrame, refusing: DataFrame) -> DataFrame:
    """Set ``accepts_marketing`` to 0 for the opted-out emails in ``refusing``, otherwise 1."""
    return (
        with_exists(customers, "_refused", refusing, "email")
        .withColumn("accepts_marketing", to_flag(~F.col("_refused")))
        .drop("_refused")
    )


def segments(email_lists: DataFrame) -> DataFrame:
    """Return the marketing ``segment`` for each ``email``, taking the minimum if it has several."""
    return (
        email_lists.filter(F.col("list_name") == "segment")
        .groupBy(normalize_email("email").alias("email"))
        .agg(F.min("rfm_segment").alias("segment"))
    )


def with_segment_tags(customers: DataFrame, email_lists: DataFrame) -> DataFrame:
    """Add ``tags``: the segment (even if null) for customers on the segment list, otherwise ''."""
    segment_lookup = segments(email_lists).withColumn("_listed", F.lit(True))
    return (
        customers.join(segment_lookup, "email", "left")
        .withColumn("tags", F.when(F.col("_listed"), F.col("segment")).otherwise(""))
        .drop("segment", "_listed")
    )


def customer_names(default_addresses: DataFrame) -> DataFrame:
    """Derive customer names from default addresses. Lengths are in characters here, not bytes."""
    return default_addresses.select(
        "email",
        recase_first_name(F.col("first_name"), F.length).alias("first_name"),
        recase_last_name(F.col("last_name"), F.length).alias("last_name"),
    )


def order_history(
    orders: DataFrame, accounts: DataFrame, lookups: DataFrame, settings: Settings
) -> DataFrame:
    """Return ``(email, groups, first_order_at)``, listing the groups of the accounts used to order.

    The list is bounded by the small number of customer groups, regardless of orders per email.
    """
    non_guest_groups = customer_groups(lookups, "group_id").filter(
        F.lower("code") != settings.guest_group.lower()
    )
    account_groups = lookup_join(accounts, non_guest_groups, "group_id").select(
        F.col("entity_id").alias("customer_id"), "code"
    )
    per_account = (
        orders_with_email(orders)
        .groupBy("email", "customer_id")
        .agg(F.min("created_at").alias("at"))
    )
    label = F.coalesce("code", F.lit(settings.default_group_label))
    return (
        salted_join(
            per_account, account_groups, "customer_id", "left", keys_like=orders
        )
        .groupBy("email")
        .agg(
            F.array_join(F.sort_array(F.collect_set(label)), ", ").alias("groups"),
            F.min("at").alias("first_order_at"),
        )
    )


def customer_metafields(history: DataFrame, settings: Settings) -> DataFrame:
    """Build two metafields per ``order_history`` row: legacy groups and first order date."""

    def build_metafield(key: str, description: str, value: Column) -> Column:
        return F.struct(
            F.lit(key).alias("key"),
            F.lit(description).alias("description"),
            F.lit(settings.metafield_namespace).alias("namespace"),
            value.alias("value"),
            F.lit("string").alias("value_type"),
        )

    first_order_date = F.col("first_order_at").cast("date").cast("string")
    metafields = F.array(
        build_metafield(GROUP_KEY, "Customer groups in the old shop", F.col("groups")),
        build_metafield(
            FIRST_ORDER_KEY, "Day of the first order in the old shop", first_order_date
        ),
    )
    return history.select("email", F.inline(metafields))
