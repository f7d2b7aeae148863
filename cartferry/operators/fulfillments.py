"""Invoice status, fulfillment status and shipment tracking for orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.functions.lookups import translate
from cartferry.functions.text import contains_ignore_case
from cartferry.operators.keyed import with_exists
from cartferry.operators.order_lines import FULFILLED, is_gift_card
from cartferry.operators.orders import order_numbers
from cartferry.operators.skew import salted_join
from cartferry.settings import Settings

# Source invoice states; any other state is treated as voided.
INVOICE_OPEN, INVOICE_PAID = 1, 2

# Maps source carrier codes to target carrier names.
CARRIERS = {"ups": "UPS", "usps": "USPS"}
FEDEX = "FedEx"

# A plain number of up to 15 digits, the usual format of a FedEx tracking number.
PLAIN_NUMBER_PATTERN = r"\A(0|[1-9][0-9]{0,14})\z"


def order_progress(activity: DataFrame) -> DataFrame:
    """Aggregate counts, ``invoice_status`` and ``closed_at`` per invoiced or shipped order.

    Status precedence is voided, pending, paid. An order closes once it is both paid and shipped.
    This is a single aggregation that is independent of row order, so it also supports streaming.
    """
    is_invoice = F.col("kind") == "invoice"
    is_shipment = F.col("kind") == "shipment"
    state = F.when(is_invoice, F.col("invoice_state"))
    status = (
        F.when(F.bool_or(~state.isin(INVOICE_OPEN, INVOICE_PAID)), "voided")
        .when(F.bool_or(state == INVOICE_OPEN), "pending")
        .when(F.bool_or(state == INVOICE_PAID), "paid")
    )
    paid_at = F.max(F.when(state == INVOICE_PAID, F.col("updated_at")))
    shipped_at = F.max(F.when(is_shipment, F.col("updated_at")))
    closed_at = F.when(paid_at >= shipped_at, paid_at).when(
        paid_at < shipped_at, shipped_at
    )
    return (
        activity.filter(is_invoice | is_shipment)
        .groupBy("order_id")
        .agg(
            F.count_if(is_invoice).alias("invoice_count"),
            F.count_if(is_shipment).alias("shipment_count"),
            status.alias("invoice_status"),
            closed_at.alias("closed_at"),
        )
    )


def with_progress(headers: DataFrame, activity: DataFrame) -> DataFrame:
    """Add the ``order_progress`` columns, which are null for orders with no invoice or shipment."""
    return headers.join(order_progress(activity), "order_id", "left")


def with_fulfillment_status(
    headers: DataFrame, items: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``fulfillment_status``. Any shipment or gift card item marks the order as fulfilled."""
    is_fulfilled = (F.col("shipment_count") > 0) | F.col("_sold_card")
    return (
        with_exists(
            headers, "_sold_card", items.filter(is_gift_card(settings)), "order_id"
        )
        .withColumn("fulfillment_status", F.when(is_fulfilled, FULFILLED))
        .drop("_sold_card")
    )


def parse_carrier(track: Column) -> Column:
    """Return the carrier from a tracking record's title or code, or null if unrecognized."""
    carrier_from_code = translate(F.lower(track.carrier_code), CARRIERS)
    return F.when(contains_ignore_case(track.title, FEDEX), FEDEX).otherwise(
        carrier_from_code
    )


def fulfillments(
    activity: DataFrame, orders: DataFrame, settings: Settings
) -> DataFrame:
    """Return distinct tracking records for the given orders, inferring unknown carriers."""
    tracks = (
        activity.filter(F.col("kind") == "shipment")
        .select("order_id", F.explode_outer("tracks").alias("track"))
        .select(
            "order_id",
            parse_carrier(F.col("track")).alias("carrier"),
            F.col("track.track_number").alias("tracking_number"),
        )
        .distinct()
    )
    is_plain_number = F.col("tracking_number").rlike(PLAIN_NUMBER_PATTERN)
    inferred_carrier = F.when(is_plain_number, FEDEX).otherwise(settings.house_carrier)
    return salted_join(
        tracks, order_numbers(orders), "order_id", keys_like=activity
    ).select(
        "order_id",
        F.lit("success").alias("status"),
        F.coalesce("carrier", inferred_carrier).alias("tracking_company"),
        "tracking_number",
        F.col("carrier").isNull().alias("inferred"),
    )


def collapse_fulfillments(tracks: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate ``fulfillments`` to one row per order, since the target accepts only one.

    A single tracking record populates ``tracking_number``. Multiple records populate the
    ``tracking_numbers`` array instead and use the carrier of the lowest tracking number.
    """
    number = F.col("tracking_number")
    per_order = tracks.groupBy("order_id").agg(
        F.min(F.struct(number.isNull(), number, "tracking_company", "status")).alias(
            "first"
        ),
        F.sort_array(F.collect_list(F.when(number != "", number))).alias("numbers"),
        F.count("*").alias("track_count"),
    )
    has_single_track = F.col("track_count") == 1
    is_house_carrier = F.col("first.tracking_company") == settings.house_carrier
    return per_order.select(
        "order_id",
        "first.status",
        "first.tracking_company",
        F.when(has_single_track, F.col("first.tracking_number")).alias(
            "tracking_number"
        ),
        F.when(~has_single_track, F.col("numbers")).alias("tracking_numbers"),
        "track_count",
        F.when(is_house_carrier, settings.house_tracking_url)
        .otherwise("")
        .alias("tracking_url"),
        F.lit(settings.location_id).cast("bigint").alias("location_id"),
    )
