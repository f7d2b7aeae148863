"""Column functions for comparing, normalizing and formatting strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(text: Column | str) -> Column:
    """Lowercase the text and strip trailing spaces to match how the shop compares keys."""
    return F.lower(F.rtrim(text))


def contains_ignore_case(text: Column | str, phrase: str) -> Column:
    """Check whether the text contains the phrase, ignoring case."""
    return F.lower(text).contains(phrase.lower())


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]+", "")


def title_case(text: Column | str) -> Column:
    """Capitalize each run of cased letters, so that "1ST o'vel" becomes "1St O'Vel".

    ``initcap`` alone treats only spaces as word boundaries.
    """
    runs = F.regexp_extract_all(text, F.lit(r"\p{LC}+|\P{LC}+"), 0)
    capitalized = F.transform(
        runs, lambda run: F.when(run.rlike(r"^\p{LC}"), F.initcap(run)).otherwise(run)
    )
    return F.array_join(capitalized, "")


def concat_ordered(text: Column, order_by: str, separator: str) -> Column:
    """Concatenate a group's non-null strings, sorted by ``order_by``; return '' if none exist."""
    values = F.collect_list(
        F.when(text.isNotNull(), F.struct(order_by, text.alias("text")))
    )
    return F.array_join(F.sort_array(values)["text"], separator)


def format_iso_time(timestamp: Column) -> Column:
    """Format a timezone-naive timestamp as yyyy-MM-ddTHH:mm:ss.

    Avoids ``date_format``, which would apply the session time zone.
    """
    return F.translate(F.substring(timestamp.cast("string"), 1, 19), " ", "T")


def is_sampled(text: Column | str, threshold: int) -> Column:
    """Sample deterministically by hash at a rate of ``threshold / 256``.

    Returns true if the first byte of the text's SHA-256 is below the threshold.
    """
    return F.conv(F.substring(F.sha2(text, 256), 1, 2), 16, 10).cast("int") < threshold
