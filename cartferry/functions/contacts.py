"""Cleansing rules for emails, names, streets and companies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartferry.functions.text import fold, null_to_empty

# Last names with these prefixes contain a second capital letter, which recasing would lose.
COMPOUND_NAME_PREFIXES = ("Mc", "Mac", "O'", "O`")

Measure = Callable[[Column], Column]


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email for use as the customer's natural key."""
    return F.lower(F.trim(email))


def recase_first_name(name: Column, measure: Measure = F.octet_length) -> Column:
    """Capitalize a non-compound first name, skipping possible initials (``measure`` <= 3)."""
    return _capitalize_if(name, measure(name) > 3)


def recase_last_name(name: Column, measure: Measure = F.octet_length) -> Column:
    """Capitalize a non-compound last name, skipping very short and prefixed names."""
    has_prefix = name.rlike(f"(?i)^(?:{'|'.join(COMPOUND_NAME_PREFIXES)})")
    return _capitalize_if(name, (measure(name) > 2) & ~has_prefix)


def _capitalize_if(name: Column, condition: Column) -> Column:
    is_compound = name.contains(" ") | name.contains("-")
    capitalized = F.concat(
        F.upper(F.substring(name, 1, 1)), F.lower(F.substr(name, F.lit(2)))
    )
    return F.when(condition & ~is_compound, capitalized).otherwise(name)


def street_line(street: Column | str, line_number: int) -> Column:
    """Return the given line (1-based) of a multi-line street address, or '' if it is missing."""
    return F.split_part(null_to_empty(street), F.lit("\n"), F.lit(line_number))


def address_lines(street: Column | str) -> dict[str, Column]:
    """Split a street into ``address1`` and ``address2``, blanking a duplicate second line."""
    line1 = street_line(street, 1)
    line2 = street_line(street, 2)
    return {
        "address1": line1,
        "address2": F.when(fold(line2) == fold(line1), "").otherwise(line2),
    }


def clean_company(company: Column | str) -> Column:
    """Remove double quotes from a company name and replace null with ''."""
    return F.replace(null_to_empty(company), F.lit('"'))
