"""Extract customer addresses and resolve ownership of shared phone numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.functions.contacts import normalize_email
from cartferry.functions.numbers import to_flag
from cartferry.functions.text import fold, null_to_empty
from cartferry.operators import cleansing
from cartferry.operators.attributes import (
    ACCOUNT,
    SAVED_ADDRESS,
    attribute_rows,
    pivot_attributes,
    read_attributes,
)
from cartferry.operators.customers import orders_with_email
from cartferry.operators.skew import lookup_join, salted_join, bloom_filter_join
from cartferry.settings import Settings

# Fields of the target's address schema.
ADDRESS_FIELDS = (
    "first_name",
    "last_name",
    "company",
    "address1",
    "address2",
    "city",
    "province",
    "country_code",
    "zip",
    "phone",
)

NAME_ATTRIBUTES = ("first_name", "last_name")
ADDRESS_ATTRIBUTES = (
    "company",
    "street",
    "city",
    "country_code",
    "region_name",
    "zip",
    "phone",
)


def normalize_order_addresses(addresses: DataFrame) -> DataFrame:
    """Map order addresses to target column names, replace nulls with '' and trim short fields."""
    return addresses.selectExpr(
        "entity_id AS address_id",
        "coalesce(trim(firstname), '') AS first_name",
        "coalesce(trim(lastname), '') AS last_name",
        "coalesce(company, '') AS company",
        "coalesce(street, '') AS street",
        "coalesce(trim(city), '') AS city",
        "coalesce(region_name, '') AS province",
        "coalesce(country_id, '') AS country_code",
        "coalesce(trim(postcode), '') AS zip",
        "coalesce(telephone, '') AS phone",
    )


def explode_address_refs() -> Column:
    """Unpivot an order's billing and shipping address ids into ``(origin, address_id)`` rows."""
    return F.expr(
        "stack(2, 'billing', billing_address_id, 'shipping', shipping_address_id)"
        " AS (origin, address_id)"
    )


def billing_address_ids(addresses: DataFrame) -> DataFrame:
    """Return the ``billing_address_id`` of every address whose type is billing."""
    billing = addresses.filter(F.lower("address_type") == "billing")
    return billing.select(F.col("entity_id").alias("billing_address_id"))


def default_address_ids(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return ``(email, address_id)`` with each buyer's highest billing address id.

    Ids indicate recency better than order dates, because editing an address assigns a new id.
    """
    refs = orders_with_email(orders).select("email", "billing_address_id")
    return (
        salted_join(
            refs, billing_address_ids(addresses), "billing_address_id", "left_semi"
        )
        .groupBy("email")
        .agg(F.max("billing_address_id").alias("address_id"))
    )


def default_addresses(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each buyer's default address, before cleansing."""
    return _with_address_fields(
        _default_address_refs(orders, addresses), orders, addresses
    ).drop("origin")


def saved_address_candidates(
    attributes: DataFrame, accounts: DataFrame, lookups: DataFrame, settings: Settings
) -> DataFrame:
    """Return every saved address with its owner, one row per region matching its region name.

    Rows with a ``problem`` (incomplete, orphaned, or unknown country or region) are not migrated.
    """
    rows = attribute_rows(attributes, SAVED_ADDRESS, ADDRESS_ATTRIBUTES, settings)
    saved = pivot_attributes(
        rows, ADDRESS_ATTRIBUTES, settings, ADDRESS_ATTRIBUTES, parent_from="street"
    )
    names = read_attributes(
        attributes, ACCOUNT, NAME_ATTRIBUTES, settings, NAME_ATTRIBUTES
    )
    owners = accounts.join(names, "entity_id").selectExpr(
        "entity_id AS parent_id", "email", *NAME_ATTRIBUTES, "true AS owned"
    )
    countries = lookups.filter(F.col("kind") == "country").select(
        fold("code").alias("country"), F.lit(True).alias("known_country")
    )
    regions = lookups.filter(F.col("kind") == "region").select(
        fold("default_name").alias("region"),
        F.col("lookup_id").alias("region_id"),
        F.col("code").alias("province"),
    )
    rejection_reason = (
        F.when(F.size("missing") > 0, "missing_attribute")
        .when(F.isnull("owned"), "no_named_account")
        .when(F.isnull("known_country"), "unknown_country")
        .when(F.isnull("region_id"), "unknown_region")
    )
    return (
        salted_join(saved, owners, "parent_id", "left", keys_like=rows)
        .withColumns({"country": fold("country_code"), "region": fold("region_name")})
        .transform(lookup_join, countries.distinct(), "country", "left")
        .transform(lookup_join, regions, "region", "left")
        .withColumnsRenamed({"entity_id": "address_id", "parent_id": "account_id"})
        .withColumn("problem", rejection_reason)
    )


def address_book(
    attributes: DataFrame, accounts: DataFrame, lookups: DataFrame, settings: Settings
) -> DataFrame:
    """Return accounts' saved addresses that are complete and have a known region and country."""
    candidates = saved_address_candidates(attributes, accounts, lookups, settings)
    return candidates.filter(F.col("problem").isNull()).select(
        "address_id",
        "region_id",
        "account_id",
        normalize_email("email").alias("email"),
        F.trim("first_name").alias("first_name"),
        F.trim("last_name").alias("last_name"),
        null_to_empty("company").alias("company"),
        null_to_empty("street").alias("street"),
        F.trim("city").alias("city"),
        "province",
        "country_code",
        F.trim("zip").alias("zip"),
        "phone",
    )


def combine_customer_addresses(
    customers: DataFrame,
    orders: DataFrame,
    addresses: DataFrame,
    saved_addresses: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Union the customers' default, billing, shipping and saved addresses and add ``clean_phone``.

    ``saved_addresses`` must already be filtered to these customers. Billing and shipping rows have
    an ``order_id``. Address fields are joined last, so the wide rows are shuffled only once.
    """
    emails = customers.select("email")
    customer_orders = salted_join(orders_with_email(orders), emails, "email")
    refs = customer_orders.select(
        "email", F.col("entity_id").alias("order_id"), explode_address_refs()
    )
    default_refs = _default_address_refs(orders, addresses).join(emails, "email")
    refs = refs.unionByName(default_refs, allowMissingColumns=True)
    order_addresses = _with_address_fields(refs, orders, addresses).withColumnRenamed(
        "address_id", "source_id"
    )
    saved = saved_addresses.drop("address_id", "region_id", "account_id").withColumn(
        "origin", F.lit("book")
    )
    combined = order_addresses.unionByName(saved, allowMissingColumns=True)
    return cleansing.with_clean_phone(combined, "phone", settings).drop(
        "phone", "phone_ext"
    )


def count_phone_usage(addresses: DataFrame) -> DataFrame:
    """Count address rows per phone and customer, as ``(clean_phone, email, address_rows)``."""
    with_phone = addresses.filter(F.col("clean_phone") != "")
    return with_phone.groupBy("clean_phone", "email").agg(
        F.count("*").alias("address_rows")
    )


def resolve_phone_owners(addresses: DataFrame) -> DataFrame:
    """Return ``(clean_phone, owner)`` for each phone shared by multiple customers.

    The target allows one customer per phone, so the smallest email becomes the owner. Using min
    instead of a window ranking allows map-side aggregation of heavily shared numbers.
    """
    return (
        addresses.filter(F.col("clean_phone") != "")
        .groupBy("clean_phone")
        .agg(F.min("email").alias("owner"), F.max("email").alias("_last"))
        .filter("owner != _last")
        .drop("_last")
    )


def find_reassigned_phones(addresses: DataFrame, owners: DataFrame) -> DataFrame:
    """Return ``(clean_phone, email)`` for each address whose phone is owned by another customer."""
    phones = addresses.select("clean_phone", "email")
    return (
        bloom_filter_join(phones, owners, "clean_phone")
        .filter("email != owner")
        .drop("owner")
    )


def phone_notes(reassigned_phones: DataFrame) -> DataFrame:
    """Return ``(email, note)``, preserving each customer's smallest reassigned phone for staff."""
    return reassigned_phones.groupBy("email").agg(F.min("clean_phone").alias("note"))


def cleanse_addresses(addresses: DataFrame, owners: DataFrame) -> DataFrame:
    """Cleanse names and streets, and blank out phones owned by another customer."""
    return (
        bloom_filter_join(addresses, owners, "clean_phone", "left")
        .transform(cleansing.with_recased_names)
        .transform(cleansing.with_address_lines)
        .select(
            "email",
            "origin",
            "source_id",
            to_flag(F.col("origin") == "default").alias("is_default"),
            *ADDRESS_FIELDS[:-1],
            "clean_phone",
            F.expr("if(email != owner, '', clean_phone) AS phone"),
            "order_id",
        )
    )


def _default_address_refs(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    return default_address_ids(orders, addresses).withColumn("origin", F.lit("default"))


def _with_address_fields(
    refs: DataFrame, orders: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Join address fields onto ``refs``. The province is trimmed only for default addresses."""
    normalized = normalize_order_addresses(addresses)
    joined = salted_join(
        refs, normalized, "address_id", keys_like=orders.select(explode_address_refs())
    )
    province = F.expr("if(origin = 'default', trim(province), province)")
    return joined.withColumn("province", province).select(
        *refs.columns, *normalized.columns[1:]
    )
