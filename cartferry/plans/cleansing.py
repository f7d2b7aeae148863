"""Preview each cleansing rule on a full source table before staging applies it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.functions.contacts import normalize_email
from cartferry.functions.text import title_case
from cartferry.operators import cleansing
from cartferry.operators.addresses import normalize_order_addresses
from cartferry.operators.keyed import union_all
from cartferry.settings import DEFAULT_SETTINGS, Settings
from cartferry.sources.extracts import Shop

# The (id column, email column) of each table that contains customer emails.
EMAIL_COLUMNS = {
    "shop_orders": ("entity_id", "customer_email"),
    "customer_accounts": ("entity_id", "email"),
    "gift_vouchers": ("giftvoucher_id", "customer_email"),
}


def normalize_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalize order, account and voucher emails, and flag the ones that changed."""
    shop = Shop(spark, source_dir)
    return union_all(
        shop.table(table).select(
            F.lit(table).alias("source_table"),
            F.col(id_column).alias("source_id"),
            normalize_email(email_column).alias("email"),
            (~normalize_email(email_column).eqNullSafe(F.col(email_column))).alias(
                "changed"
            ),
        )
        for table, (id_column, email_column) in EMAIL_COLUMNS.items()
    )


def recase_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalize the case of names in order addresses, skipping short and compound names."""
    addresses = normalize_order_addresses(Shop(spark, source_dir).addresses)
    return cleansing.with_recased_names(addresses).select(
        "address_id", "first_name", "last_name"
    )


def split_streets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each order address's street into two lines and strip quotes from its company name."""
    addresses = cleansing.with_address_lines(Shop(spark, source_dir).addresses)
    return addresses.selectExpr(
        "entity_id AS address_id", "address1", "address2", "company"
    )


def clean_phones(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Normalize order address phone numbers to the target's format and blank out placeholders."""
    addresses = cleansing.with_clean_phone(
        Shop(spark, source_dir).addresses, "telephone", settings
    )
    return addresses.selectExpr(
        "entity_id AS address_id", "clean_phone AS phone", "phone_ext"
    )


def title_case_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each order address's city and street to title case, as in customer documents."""
    return Shop(spark, source_dir).addresses.select(
        F.col("entity_id").alias("address_id"),
        title_case("city").alias("city"),
        title_case("street").alias("street"),
    )
