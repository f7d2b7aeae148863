"""Order headers and the details derived from source order rows and their addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartferry.functions.contacts import normalize_email
from cartferry.functions.lookups import named_values, translate
from cartferry.functions.numbers import to_flag, pounds_to_grams, to_money
from cartferry.functions.text import concat_ordered, contains_ignore_case
from cartferry.operators.addresses import ADDRESS_FIELDS, explode_address_refs
from cartferry.operators.customers import orders_with_email
from cartferry.operators.skew import salted_join
from cartferry.settings import Settings

CANCELLED_STATUSES = ("canceled", "closed")
CANCEL_REASON = "customer"
COMMENT_SEPARATOR = "\r\n"


def migrating_orders(orders: DataFrame, customer_addresses: DataFrame) -> DataFrame:
    """Return orders of staged customers with a default address, adding ``email`` and ``phone``."""
    default_phones = customer_addresses.filter(F.col("is_default") == 1).select(
        "email", "phone"
    )
    return salted_join(orders_with_email(orders), default_phones, "email")


def order_numbers(orders: DataFrame) -> DataFrame:
    """Return ``(order_id, name)`` for each source order."""
    return orders.selectExpr("entity_id AS order_id", "increment_id AS name")


def find_duplicate_order_numbers(orders: DataFrame) -> DataFrame:
    """Return ``(order_id, name)`` for orders that reuse the number of an order with a lower ID."""
    numbers = order_numbers(orders)
    duplicates = (
        numbers.groupBy("name")
        .agg(F.min("order_id").alias("first"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    return (
        salted_join(numbers, duplicates, "name")
        .filter("order_id > first")
        .select(*numbers.columns)
    )


def to_shop_time(timestamp_col: str, settings: Settings) -> Column:
    """Convert a timestamp to the shop's local time using a fixed offset, without DST."""
    return F.col(timestamp_col) + F.make_dt_interval(
        hours=F.lit(settings.clock_offset_hours)
    )


def is_cancelled() -> Column:
    """Return whether a source order's status maps to cancelled in the target."""
    return F.lower("status").isin(*CANCELLED_STATUSES)


def order_headers(
    orders: DataFrame, settings: Settings, *extra_cols: Column | str
) -> DataFrame:
    """Build order headers in the target's units, appending any ``extra_cols``."""
    cancelled = is_cancelled()
    return orders.select(
        F.col("entity_id").alias("order_id"),
        F.col("increment_id").alias("name"),
        normalize_email("customer_email").alias("email"),
        to_money("subtotal").alias("subtotal_price"),
        to_money("subtotal").alias("total_line_items_price"),
        to_money(-F.col("discount_amount")).alias("total_discounts"),
        to_money("grand_total").alias("total_price"),
        to_money("tax_amount").alias("total_tax"),
        pounds_to_grams(F.col("weight")).alias("total_weight"),
        F.lit(settings.locale).alias("customer_locale"),
        F.lit(settings.currency).alias("currency"),
        F.lit("api").alias("source_name"),
        to_shop_time("created_at", settings).alias("processed_at"),
        F.when(cancelled, CANCEL_REASON).otherwise("").alias("cancel_reason"),
        F.when(cancelled, to_shop_time("updated_at", settings)).alias("cancelled_at"),
        F.col("gift_message").alias("note"),
        *extra_cols,
    )


def schedule_dates() -> list[Column]:
    """Return the ship and delivery dates of an order's earliest schedule, sorting nulls last."""
    date_fields = ("target_ship_date", "desired_delivery_date")

    def build_sort_key(schedule: Column) -> Column:
        ship_date, delivery_date = (schedule[name].alias(name) for name in date_fields)
        return F.struct(
            ship_date.isNull(), ship_date, delivery_date.isNull(), delivery_date
        )

    earliest = F.array_min(F.transform("schedules", build_sort_key))
    return [earliest[name].alias(name) for name in date_fields]


def comment_rows(activity: DataFrame) -> DataFrame:
    """Return history rows with order-level comments, excluding invoice and shipment comments."""
    return activity.filter(
        (F.col("kind") == "history")
        & (F.lower("entity_name") == "order")
        & F.col("comment_text").isNotNull()
    )


def with_comments(headers: DataFrame, activity: DataFrame) -> DataFrame:
    """Add ``comments``, concatenating each order's comments into one string for the target."""
    concatenated = concat_ordered(
        F.col("comment_text"), "activity_id", COMMENT_SEPARATOR
    )
    comments = (
        comment_rows(activity).groupBy("order_id").agg(concatenated.alias("comments"))
    )
    return headers.join(comments, "order_id", "left")


def note_attributes() -> Column:
    """Return comments and dates as name-value pairs, since the target has no fields for them."""
    return named_values(
        {
            "Legacy Comments": F.col("comments"),
            "Desired Delivery Date": F.col("desired_delivery_date").cast("string"),
            "Target Ship Date": F.col("target_ship_date").cast("string"),
        }
    )


def with_tags(headers: DataFrame, settings: Settings) -> DataFrame:
    """Add ``tags`` based on ``cancelled_at`` and ``refund_total`` so staff can filter orders."""
    tags = F.concat_ws(
        ",",
        F.lit(settings.order_tag),
        F.when(F.col("cancelled_at").isNotNull(), "cancelled"),
        F.when(F.col("refund_total").isNotNull(), "refund"),
    )
    return headers.withColumn("tags", tags)


def address_slots(orders: DataFrame, customer_addresses: DataFrame) -> DataFrame:
    """Return the cleaned billing and shipping addresses for each order in ``migrating_orders``.

    An order without a shipping address uses its billing address for both slots. Addresses already
    include ``order_id``, so matching them to orders takes a single shuffle.
    """
    # The buyer hash is only needed to distinguish orders with duplicate IDs.
    buyer_hash = F.xxhash64("email").alias("buyer")
    address_refs = orders.select(
        F.col("entity_id").alias("order_id"), buyer_hash, explode_address_refs()
    )
    address_refs = address_refs.withColumnRenamed("address_id", "source_id")
    cleaned_addresses = customer_addresses.filter(
        F.col("origin").isin("billing", "shipping")
    ).select(
        "order_id",
        buyer_hash,
        "origin",
        "source_id",
        F.struct(*ADDRESS_FIELDS).alias("address"),
    )
    ref_count = F.count_if(F.isnull("address")).cast("int")
    copies = F.array_compact(
        F.array_repeat(F.first("address", ignorenulls=True), ref_count)
    )
    order_addresses = (
        cleaned_addresses.unionByName(address_refs, allowMissingColumns=True)
        .repartition("order_id")
        .groupBy(*address_refs.columns)
        .agg(copies.alias("copies"))
        .select("order_id", "origin", "source_id", F.inline("copies"))
    )
    # Each window partition has at most two rows: billing and shipping.
    has_shipping = F.bool_or(F.col("origin") == "shipping").over(
        Window.partitionBy("order_id")
    )
    slots = F.when(has_shipping, F.array("origin")).otherwise(
        F.lit(["billing", "shipping"])
    )
    return order_addresses.withColumn("slots", slots).select(
        "order_id",
        F.explode("slots").alias("slot"),
        "source_id",
        to_flag(F.array_contains("slots", "billing")).alias("is_billing"),
        to_flag(F.array_contains("slots", "shipping")).alias("is_shipping"),
        *ADDRESS_FIELDS,
    )


def tax_lines(orders: DataFrame, settings: Settings) -> DataFrame:
    """Build one line per order tax, converting percentages to rates and known codes to titles."""
    titles = {code.lower(): title for code, title in settings.tax_titles.items()}
    return orders.select(
        F.col("entity_id").alias("order_id"), F.inline("taxes")
    ).select(
        "order_id",
        translate(F.lower("title"), titles, F.col("title")).alias("title"),
        (F.col("tax_percent") / 100).try_cast("decimal(6,4)").alias("rate"),
        to_money("amount").alias("price"),
    )


def discounts(orders: DataFrame) -> DataFrame:
    """Build one fixed-amount discount per discounted order. Source amounts are negative."""
    return orders.filter(F.col("discount_amount") != 0).select(
        F.col("entity_id").alias("order_id"),
        F.col("coupon_code").alias("code"),
        F.lit("fixed_amount").alias("type"),
        to_money(-F.col("discount_amount")).alias("amount"),
    )


def shipping_lines(orders: DataFrame, settings: Settings) -> DataFrame:
    """Build one shipping line per order, mapping free-text descriptions to standard titles."""
    description = F.col("shipping_description")
    is_local = contains_ignore_case(description, "local")
    is_pickup = contains_ignore_case(
        description, settings.home_city
    ) | contains_ignore_case(description, "in-store")
    source = (
        F.when(is_local, settings.house_shipping_source)
        .when(contains_ignore_case("shipping_method", "flatrate"), "FedEx")
        .otherwise("Other")
    )
    title = (
        F.when(contains_ignore_case(description, "free"), "Free Shipping")
        .when(
            is_local | contains_ignore_case(description, settings.home_zip_prefix),
            "Local Delivery",
        )
        .when(is_pickup, "In-Store Pickup")
        .when(F.trim(description) == "", "Standard Shipping")
        .otherwise(description)
    )
    return orders.select(
        F.col("entity_id").alias("order_id"),
        F.col("shipping_method").alias("code"),
        to_money("shipping_amount").alias("price"),
        source.alias("source"),
        title.alias("title"),
    )
