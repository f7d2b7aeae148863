"""Map email variants to a canonical email address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.functions.contacts import normalize_email
from cartferry.operators.skew import bloom_filter_join

MERGE_SCHEMA = "email string, final_email string"

# The customer email column in each extract.
EMAIL_COLUMNS = {
    "shop_orders": "customer_email",
    "customer_accounts": "email",
    "gift_vouchers": "customer_email",
    "email_lists": "email",
}


def normalize_email_mapping(mapping: DataFrame) -> DataFrame:
    """Normalize and deduplicate ``(email, final_email)`` pairs, dropping blank and no-op entries.

    Raises ``ValueError`` if an email maps to multiple final emails or is both remapped and final.
    """
    pairs = mapping.select(
        [normalize_email(c).alias(c) for c in ("email", "final_email")]
    )
    changes = pairs.filter(
        "email != final_email AND '' NOT IN (email, final_email)"
    ).distinct()
    all_emails = changes.select("email").union(changes.select("final_email").distinct())
    if conflict := all_emails.groupBy("email").count().filter("count > 1").first():
        raise ValueError(
            f"the mapping does not lead {conflict.email} to one final email"
        )
    return changes


def remap_emails(df: DataFrame, email_col: str, mapping: DataFrame) -> DataFrame:
    """Replace the emails in ``email_col`` using a mapping from ``normalize_email_mapping``."""
    lookup = mapping.selectExpr("email AS _email", "final_email AS _final")
    return (
        bloom_filter_join(
            df.withColumn("_email", normalize_email(email_col)),
            lookup,
            "_email",
            "left",
        )
        .withColumn(email_col, F.coalesce("_final", email_col))
        .select(*df.columns)
    )
