"""Convert source vouchers to gift cards that satisfy the target's constraints."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.functions.contacts import normalize_email
from cartferry.functions.numbers import to_money
from cartferry.functions.text import fold
from cartferry.operators.keyed import with_key_problem
from cartferry.operators.skew import salted_join
from cartferry.settings import Settings

# Source codes for history actions and for the "disabled" and "deleted" statuses.
CREATED, SPENT, PAID_BACK = 1, 5, 6
INACTIVE_STATUSES = (3, 6)

# The target rejects shorter codes and smaller values.
MIN_CODE_LENGTH = 8
MIN_VALUE = Decimal("0.01")

# Note templates that tell staff how a reissued card differs from the original.
VALUE_NOTE = "Initial Balance: %s"
PADDING_NOTE = "\n Original Code was %s. Had to add padding to make 8 chars."


def history_amounts(action_code: int) -> Column:
    """Return an array of a voucher's history amounts for the given action."""
    return F.filter("history", lambda entry: entry.action_code == action_code)["amount"]


def is_inactive() -> Column:
    """Return whether a voucher is disabled or deleted."""
    return F.col("status").isin(*INACTIVE_STATUSES)


def cutover_timestamp(settings: Settings) -> Column:
    """Return midnight at the start of the run date."""
    return F.lit(settings.run_date.isoformat()).cast("timestamp_ntz")


def card_candidates(vouchers: DataFrame, settings: Settings) -> DataFrame:
    """Build one card per voucher and distinct creation amount, with its owner's ``email``.

    Rows with a missing or duplicate code are flagged in ``problem`` and cannot be staged.
    """
    exploded = vouchers.withColumn(
        "_amount", F.explode(F.array_distinct(history_amounts(CREATED)))
    )
    candidates = exploded.select(
        F.col("giftvoucher_id").alias("source_id"),
        F.col("gift_code").alias("code"),
        to_money("_amount").alias("initial_value"),
        to_money("balance").alias("balance"),
        "currency",
        F.col("expired_at").cast("date").alias("expires_on"),
        normalize_email("customer_email").alias("email"),
        F.when(is_inactive(), cutover_timestamp(settings)).alias("disabled_at"),
        F.col("giftvoucher_comments").alias("note"),
    )
    return with_key_problem(candidates, fold("code"), "source_id")


def with_owner_ids(cards: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Add ``user_id``, the owner's target ID, or null if the owner has not been delivered."""
    owners = customer_ids.selectExpr("record_key AS email", "target_id AS user_id")
    return salted_join(cards, owners, "email", "left")


def padded_code(code: Column) -> Column:
    """Right-pad codes shorter than ``MIN_CODE_LENGTH`` with a hyphen and zeros."""
    padded = F.rpad(F.concat(code, F.lit("-")), MIN_CODE_LENGTH, "0")
    return F.when(F.length(code) < MIN_CODE_LENGTH, padded).otherwise(code)


def find_padding_collisions(cards: DataFrame) -> DataFrame:
    """Return cards whose staged codes are distinct but collide after padding."""
    flagged = with_key_problem(cards, fold(padded_code(F.col("code"))), "source_id")
    return flagged.filter(F.col("problem").isNotNull()).drop("problem")


def reissue_value(balance: Column) -> Column:
    """Return a reissued card's initial value: its balance, or ``MIN_VALUE`` if that is zero."""
    return F.when(balance == 0, MIN_VALUE).otherwise(balance)


def reissue_cards(cards: DataFrame) -> DataFrame:
    """Reissue staged cards at their balance, since the target cannot import spending history.

    The staged code is preserved as ``original_code``, and the note records what changed.
    """
    code = F.col("code")
    original_value = F.coalesce(F.col("initial_value").cast("string"), F.lit("None"))
    padding_note = F.when(
        F.length(code) < MIN_CODE_LENGTH, F.format_string(PADDING_NOTE, code)
    )
    return cards.select(
        code.alias("original_code"),
        padded_code(code).alias("code"),
        reissue_value(F.col("balance")).alias("initial_value"),
        "balance",
        "currency",
        "expires_on",
        "user_id",
        "disabled_at",
        F.concat_ws(
            "", F.format_string(VALUE_NOTE, original_value), padding_note
        ).alias("note"),
    )
