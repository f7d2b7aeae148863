"""Financial reconciliation reports for migration sign-off. All arithmetic is exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartferry.functions.contacts import normalize_email
from cartferry.functions.numbers import sum_amounts, money_total, or_zero
from cartferry.functions.text import null_to_empty
from cartferry.operators import addresses, customers, gift_cards, orders
from cartferry.operators.replies import created_ids
from cartferry.operators.skew import salted_join
from cartferry.plans.migration import load_reply_history
from cartferry.settings import DEFAULT_SETTINGS, Settings
from cartferry.sources.extracts import Shop

# Orders in these statuses should have been paid in full.
PAID_STATUSES = ("complete", "processing", "closed")


def reconcile_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose header amounts do not match their lines, taxes, total or payments."""
    shop = Shop(spark, source_dir)
    line_amounts = shop.items.selectExpr(
        "order_id AS entity_id", "qty_ordered * price AS sold"
    )
    payments = shop.payments.selectExpr("parent_id AS entity_id", "amount_paid AS paid")
    order_totals = (
        line_amounts.unionByName(payments, allowMissingColumns=True)
        .groupBy("entity_id")
        .agg(F.sum("sold").alias("sold"), F.sum("paid").alias("paid"))
    )
    redemptions = (
        shop.vouchers.select(F.inline("history"))
        .filter(F.col("action_code") == gift_cards.SPENT)
        .groupBy(F.col("order_increment_id").alias("increment_id"))
        .agg(F.sum("amount").alias("redeemed"))
    )

    def compute_gap(total_col: str, *components: Column | str) -> Column:
        return money_total(or_zero(total_col) - sum(map(or_zero, components)))

    unpaid = compute_gap("grand_total", "paid", "redeemed")
    gap_exprs = {
        "line_gap": compute_gap("subtotal", "sold"),
        "tax_gap": compute_gap("tax_amount", sum_amounts(F.col("taxes.amount"))),
        "total_gap": compute_gap(
            "grand_total",
            "subtotal",
            "discount_amount",
            "tax_amount",
            "shipping_amount",
        ),
        "paid_gap": money_total(F.when(F.lower("status").isin(*PAID_STATUSES), unpaid)),
    }
    return (
        shop.orders.join(redemptions, "increment_id", "left")
        .join(order_totals, "entity_id", "left")
        .withColumns(gap_exprs)
        .selectExpr("entity_id AS order_id", *gap_exprs)
        .filter(" OR ".join(f"{name} != 0" for name in gap_exprs))
    )


def unlinked_card_payments(
    spark: SparkSession, source_dir: str, workspace: str | None = None
) -> DataFrame:
    """Sum, per order, the gift card payments that would be lost as the card has no target id yet.

    An order is sent only once, so deliver these cards before the orders.
    """
    shop = Shop(spark, source_dir)
    card_ids = created_ids(load_reply_history(shop, workspace), "gift_card")
    delivered_codes = card_ids.selectExpr("record_key AS gift_code")
    return (
        salted_join(shop.vouchers, delivered_codes, "gift_code", "left_anti")
        .select("giftvoucher_id", F.inline("history"))
        .filter(F.col("amount") > 0)
        .groupBy(F.col("order_increment_id").alias("name"))
        .agg(
            F.count_distinct("giftvoucher_id").alias("cards"),
            money_total(F.sum(F.round("amount", 2))).alias("amount"),
        )
        .join(orders.order_numbers(shop.orders), "name")
        .select("order_id", "name", "cards", "amount")
    )


def monthly_control_totals(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Total the orders, customers and amounts per month and overall, by migration eligibility."""
    shop = Shop(spark, source_dir)
    refunds = (
        shop.payments.filter(F.col("amount_refunded") > 0)
        .groupBy(F.col("parent_id").alias("entity_id"))
        .agg(F.sum(F.round("amount_refunded", 2)).alias("refunds"))
    )
    billing_ids = addresses.billing_address_ids(shop.addresses).withColumn(
        "billed", F.lit(True)
    )
    month = F.date_format(
        orders.to_shop_time("created_at", settings).cast("date"), "yyyy-MM"
    )
    amount_exprs = {
        "total_price": F.col("grand_total"),
        "total_tax": F.col("tax_amount"),
        "total_discounts": -F.col("discount_amount"),
        "total_refunds": F.col("refunds"),
    }
    customer_months = (
        salted_join(shop.orders, billing_ids, "billing_address_id", "left")
        .transform(customers.with_qualification, shop.lookups, settings)
        .join(refunds, "entity_id", "left")
        .groupBy(
            normalize_email("customer_email").alias("email"),
            F.coalesce(month, F.lit("unknown")).alias("month"),
        )
        .agg(
            F.count("*").alias("orders"),
            F.bool_or("qualifies").alias("qualifies"),
            (F.count("billed") > 0).alias("billed"),
            *(
                F.sum(F.round(amount, 2)).alias(name)
                for name, amount in amount_exprs.items()
            ),
        )
    )
    # Skew is not a concern for this window: each customer has at most one row per month.
    email_window = Window.partitionBy("email")
    has_email = F.col("email").isNotNull()
    periods = customer_months.withColumns(
        {
            "migrated": has_email
            & F.max("qualifies").over(email_window)
            & F.max("billed").over(email_window),
            "first_month": F.min("month").over(email_window),
        }
    ).withColumn("order_month", F.explode(F.array("month", F.lit("all"))))
    is_distinct_customer = has_email & F.expr(
        "order_month = month OR month = first_month"
    )
    return periods.groupBy("order_month", "migrated").agg(
        F.sum("orders").alias("order_count"),
        F.count_if(is_distinct_customer).alias("customer_count"),
        *(money_total(F.sum(name)).alias(name) for name in amount_exprs),
    )


def gift_card_liability(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize gift card liability at cutover and balances that do not reconcile with history."""

    def get_amounts(action: int) -> Column:
        return F.transform(gift_cards.history_amounts(action), money_total)

    expected_balance = (
        or_zero(F.array_max(get_amounts(gift_cards.CREATED)))
        - sum_amounts(get_amounts(gift_cards.SPENT))
        + sum_amounts(get_amounts(gift_cards.PAID_BACK))
    )
    balance = F.col("balance")
    state = (
        F.when(gift_cards.is_inactive(), "disabled")
        .when(F.col("expired_at") < gift_cards.cutover_timestamp(settings), "expired")
        .when(balance <= 0, "empty")
        .otherwise("open")
    )
    return (
        Shop(spark, source_dir)
        .vouchers.withColumn("balance", money_total(balance))
        .withColumn("unexplained", balance - expected_balance)
        .groupBy(null_to_empty("currency").alias("currency"), state.alias("state"))
        .agg(
            F.count("*").alias("cards"),
            money_total(F.sum(balance)).alias("balance_total"),
            money_total(F.sum(gift_cards.reissue_value(balance))).alias(
                "reissue_total"
            ),
            F.count_if(F.col("unexplained") != 0).alias("unexplained_cards"),
            money_total(F.sum("unexplained")).alias("unexplained_total"),
        )
    )
