"""Convert money, weights and flags to the target's types. All rounding is half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAMS_PER_POUND = Decimal("453.592")


def to_money(amount: Column | str) -> Column:
    """Round to the target's ``decimal(10,2)``. Overflow fails the job instead of returning null."""
    return F.round(amount, 2).cast("decimal(10,2)")


def money_total(amount: Column | str) -> Column:
    """Round a total to ``decimal(20,2)``, treating null as zero."""
    return F.round(or_zero(amount), 2).cast("decimal(20,2)")


def or_zero(number: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(number, F.lit(0))


def pounds_to_grams(pounds: Column) -> Column:
    """Convert pounds to grams, rounded to the nearest integer."""
    return F.round(pounds * F.lit(GRAMS_PER_POUND)).cast("bigint")


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def sum_amounts(amounts: Column) -> Column:
    """Return the exact sum of an array of amounts. Null elements and null arrays count as zero."""
    sum_type = "decimal(28,4)"
    total = F.aggregate(
        amounts,
        F.lit(0).cast(sum_type),
        lambda acc, amount: (acc + or_zero(amount)).cast(sum_type),
    )
    return or_zero(total)
