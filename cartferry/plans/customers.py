"""Customer jobs for staging, inspecting intermediate results and building documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.operators import addresses, customers, documents
from cartferry.operators.keyed import with_child_counts
from cartferry.operators.ranking import with_rank
from cartferry.operators.skew import salted_join
from cartferry.plans import staging
from cartferry.plans.entities import CUSTOMER
from cartferry.plans.migration import Migration
from cartferry.settings import DEFAULT_SETTINGS, Settings
from cartferry.sources.extracts import Shop


def prime_customers(
    spark: SparkSession,
    source_dir: str,
    workspace: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stage customers, addresses and metafields, and return the customers with address counts."""
    staged = Migration(Shop(spark, source_dir), workspace, settings).stage("customer")
    return with_child_counts(
        staged["customers"], "email", address_count=staged["addresses"]
    )


def customer_documents(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build each customer's JSON document as it would be sent to the target."""
    tables = staging.build_customer_tables(Shop(spark, source_dir), settings)
    CUSTOMER.refuse_oversized(tables, settings)
    return documents.customer_documents(tables).selectExpr(
        "email",
        "phone",
        "bigint(size(addresses)) AS address_count",
        "bigint(size(metafields)) AS metafield_count",
        "body",
    )


def default_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each buyer's latest billing address, which supplies their name and phone number."""
    shop = Shop(spark, source_dir)
    return addresses.default_addresses(shop.orders, shop.addresses)


def address_book_addresses(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild account holders' saved addresses from attribute rows."""
    shop = Shop(spark, source_dir)
    return addresses.address_book(
        shop.attributes, shop.accounts, shop.lookups, settings
    )


def customer_addresses(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all cleansed customer addresses, with each phone number assigned to only one email."""
    return staging.build_customer_addresses(Shop(spark, source_dir), settings).drop(
        "order_id"
    )


def resolve_shared_phones(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each phone number's customers by email; the first keeps it and the rest get a note."""
    all_addresses = staging.build_all_addresses(Shop(spark, source_dir), settings)
    ranked = with_rank(
        addresses.count_phone_usage(all_addresses),
        "phone_idx",
        "clean_phone",
        ["email"],
    )
    notes = addresses.phone_notes(ranked.filter("phone_idx > 1"))
    return salted_join(ranked, notes, "email", "left", keys_like=all_addresses).select(
        F.col("clean_phone").alias("phone"),
        "email",
        "phone_idx",
        "address_rows",
        (F.col("phone_idx") == 1).alias("keeps_phone"),
        "note",
    )


def customer_metafields(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build metafields for each buyer's legacy customer groups and first order date."""
    shop = Shop(spark, source_dir)
    history = customers.order_history(
        shop.orders, shop.accounts, shop.lookups, settings
    )
    return customers.customer_metafields(history, settings)
