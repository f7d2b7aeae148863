"""Order line items, enriched with current catalog labels and personalizations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.functions.lookups import named_values
from cartferry.functions.numbers import to_flag, pounds_to_grams, to_money
from cartferry.functions.text import fold
from cartferry.operators.keyed import with_exists
from cartferry.operators.orders import order_numbers
from cartferry.operators.skew import salted_join
from cartferry.settings import Settings

FULFILLED = "fulfilled"


def is_gift_card(settings: Settings) -> Column:
    """Return whether a source line item is a gift card. A null SKU is treated as a gift card."""
    return F.col("sku").isNull() | (fold("sku") == settings.gift_card_sku.lower())


def properties() -> Column:
    """Convert a line item's ``cart_params`` and ``design_params`` to target name-value pairs."""
    return named_values(
        {
            "Customization": F.col("cart_params"),
            "Custom Design Image": F.col("design_params"),
        }
    )


def line_items(
    items: DataFrame,
    orders: DataFrame,
    labels: DataFrame,
    progress: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build line items for the given orders, repeating each per design saved for the same order.

    ``labels`` is the output of ``current_labels``. The target links line items to products by
    current SKU, so the values at the time of sale are only a fallback for deleted products.
    ``progress`` is the output of ``order_progress``.
    """
    shipped_orders = progress.filter(F.col("shipment_count") > 0)
    parent_orders = with_exists(
        order_numbers(orders), "shipped", shipped_orders, "order_id"
    )
    lines = salted_join(items, labels.drop("in_catalog"), "product_id", "left")
    lines = salted_join(lines, parent_orders, "order_id", keys_like=items)
    is_gift_card_item = is_gift_card(settings)
    return lines.withColumn("_design", F.explode_outer(_matching_designs())).select(
        "item_id",
        "order_id",
        F.coalesce("current_sku", "sku").alias("sku"),
        F.coalesce("current_title", "item_name").alias("title"),
        F.round("qty_ordered").cast("int").alias("quantity"),
        to_money("price").alias("price"),
        pounds_to_grams(F.col("weight")).alias("grams"),
        to_money("tax_amount").alias("total_tax"),
        to_money("discount_amount").alias("total_discount"),
        to_flag(is_gift_card_item).alias("gift_card"),
        to_flag(~is_gift_card_item).alias("requires_shipping"),
        to_flag(~is_gift_card_item).alias("taxable"),
        F.lit("manual").alias("fulfillment_service"),
        F.when(F.col("shipped"), FULFILLED).alias("fulfillment_status"),
        "_design.cart_params",
        "_design.design_params",
    )


def line_counts(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Count ``line_items`` rows per order as ``(order_id, line_count)``, omitting empty orders."""
    rows_per_item = F.greatest(F.size(_matching_designs()), F.lit(1))
    lines = salted_join(items, order_numbers(orders), "order_id")
    return lines.groupBy("order_id").agg(F.sum(rows_per_item).alias("line_count"))


def line_item_properties(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per property of each design that matches its line item's order."""
    designs = items.select(
        "item_id",
        "order_id",
        F.posexplode("personalizations").alias("_place", "_design"),
    ).selectExpr("item_id", "order_id", "_place + 1 AS design_no", "_design.*")
    matched = salted_join(designs, order_numbers(orders), "order_id").filter(
        "order_increment_id = name"
    )
    return matched.select(
        "item_id", "design_no", F.posexplode(properties())
    ).selectExpr("item_id", "design_no", "col.name", "pos + 1 AS position", "col.value")


def _matching_designs() -> Column:
    """Filter a line item's designs to those whose order number matches the ``name`` column."""
    return F.filter(
        "personalizations", lambda design: design.order_increment_id == F.col("name")
    )
