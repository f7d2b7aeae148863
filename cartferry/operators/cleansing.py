"""Address cleansing transformations. All are projections, so none triggers a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.functions import contacts, phones
from cartferry.settings import Settings


def with_recased_names(addresses: DataFrame) -> DataFrame:
    """Fix the case of ``first_name`` and ``last_name``."""
    return addresses.withColumns(
        {
            "first_name": contacts.recase_first_name(F.col("first_name")),
            "last_name": contacts.recase_last_name(F.col("last_name")),
        }
    )


def with_address_lines(addresses: DataFrame) -> DataFrame:
    """Add ``address1`` and ``address2`` from ``street``, and strip the quotes from ``company``."""
    return addresses.withColumns(
        {
            **contacts.address_lines("street"),
            "company": contacts.clean_company("company"),
        }
    )


def with_clean_phone(addresses: DataFrame, typed: str, settings: Settings) -> DataFrame:
    """Add ``clean_phone`` and ``phone_ext`` from the raw phone column named by ``typed``.

    Each step is a separate projection, so its result is computed once even if the next step
    references it multiple times.
    """
    number = F.col("clean_phone")
    extension = F.col("phone_ext")
    number_part, extension_part = phones.split_extension(number)
    is_placeholder = phones.is_placeholder(number, settings.phone_blocklist)
    return (
        addresses.withColumn("clean_phone", phones.normalize_extension_markers(typed))
        .withColumns({"clean_phone": number_part, "phone_ext": extension_part})
        .withColumn("clean_phone", F.coalesce(phones.national_digits(number), number))
        .withColumns(
            {
                "clean_phone": F.when(is_placeholder, "").otherwise(number),
                "phone_ext": F.when(is_placeholder, "").otherwise(extension),
            }
        )
        .withColumn("clean_phone", phones.format_phone(number, extension))
    )
