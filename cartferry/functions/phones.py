"""Column functions that normalize raw phone numbers to the target system's format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartferry.functions.text import digits

# Recognized extension prefixes, longest first.
EXTENSION_MARKERS = ("ext:", "ext.", "ext", "x")
SEPARATOR = ";"
NATIONAL_LENGTH = 10
ZIP_LENGTH = 5

# The format that the target system always accepts.
VALID_PHONE_PATTERN = "[0-9]{3}-[0-9]{3}-[0-9]{4}(;ext=[0-9]+)?"


def normalize_extension_markers(typed: Column | str) -> Column:
    """Lowercase the raw input and replace every extension marker with the separator."""
    normalized = F.lower(typed)
    for marker in EXTENSION_MARKERS:
        normalized = F.replace(normalized, F.lit(marker), F.lit(SEPARATOR))
    return normalized


def split_extension(phone: Column) -> tuple[Column, Column]:
    """Return the number before the first separator and the extension after the last, or ''."""
    has_extension = phone.contains(SEPARATOR)
    return (
        F.when(has_extension, F.trim(F.substring_index(phone, SEPARATOR, 1))).otherwise(
            phone
        ),
        F.when(
            has_extension, F.trim(F.substring_index(phone, SEPARATOR, -1))
        ).otherwise(""),
    )


def national_digits(number: Column | str) -> Column:
    """Return the number's digits if there are exactly ten, otherwise null."""
    return F.regexp_substr(digits(number), F.lit(f"^[0-9]{{{NATIONAL_LENGTH}}}$"))


def identifying_digits(typed: Column | str) -> Column:
    """Return a ten-digit key for matching customers by phone number.

    Returns null for any other digit count or a single repeated digit, such as 5555555555.
    """
    pattern = rf"^(?!(.)\1+$)[0-9]{{{NATIONAL_LENGTH}}}$"
    return F.regexp_substr(digits(typed), F.lit(pattern))


def is_placeholder(number: Column, blocklist: Sequence[str]) -> Column:
    """Check whether the number is blocklisted or has the length of a misplaced zip code."""
    return number.isin(*blocklist) | (F.octet_length(number) == ZIP_LENGTH)


def format_phone(number: Column, extension: Column) -> Column:
    """Format any ten-byte number as 3-3-4 and append the extension, if there is one."""
    formatted = F.concat_ws(
        "-",
        F.substring(number, 1, 3),
        F.substring(number, 4, 3),
        F.substring(number, 7, 4),
    )
    return F.concat(
        F.when(F.octet_length(number) == NATIONAL_LENGTH, formatted).otherwise(number),
        F.when(extension != "", F.concat(F.lit(";ext="), extension)).otherwise(""),
    )
