"""Payment, gift card and refund transactions for orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.functions.numbers import to_money
from cartferry.functions.text import null_to_empty
from cartferry.operators.orders import order_numbers
from cartferry.operators.skew import salted_join

# Maps source payment method prefixes to target gateway names.
GATEWAYS = {"auth": "authorize_net", "paypal": "paypal"}


def payment_transactions(payments: DataFrame) -> DataFrame:
    """Unpivot payments into sales (including zero amounts) and refunds (positive amounts only)."""
    method = F.lower("pay_method")
    gateway_cases = [
        F.when(method.startswith(prefix), name) for prefix, name in GATEWAYS.items()
    ]
    unpivoted_amounts = F.expr("""stack(2,
            'sale', CASE WHEN amount_paid >= 0 THEN amount_paid END,
            'refund', CASE WHEN amount_refunded > 0 THEN amount_refunded END
        ) AS (kind, amount)""")
    return (
        payments.select("*", unpivoted_amounts)
        .filter(F.col("amount").isNotNull())
        .select(
            F.col("parent_id").alias("order_id"),
            "kind",
            F.coalesce(*gateway_cases, F.lit("")).alias("gateway"),
            F.col("last_trans_id").alias("authorization"),
            to_money("amount").alias("amount"),
            F.lit(None).cast("bigint").alias("gift_card_id"),
        )
    )


def gift_card_transactions(
    vouchers: DataFrame, card_ids: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build a sale per positive history amount linked to an order, for delivered cards only."""
    delivered_cards = salted_join(
        vouchers.select("gift_code", "history"),
        card_ids.selectExpr("record_key AS gift_code", "target_id AS gift_card_id"),
        "gift_code",
    )
    entries = delivered_cards.select("gift_card_id", F.inline("history")).filter(
        F.col("amount") > 0
    )
    order_lookup = order_numbers(orders).withColumnRenamed("name", "order_increment_id")
    all_entries = vouchers.select(F.inline("history"))
    return salted_join(
        entries, order_lookup, "order_increment_id", keys_like=all_entries
    ).select(
        "order_id",
        F.lit("sale").alias("kind"),
        F.lit("gift_card").alias("gateway"),
        F.lit("").alias("authorization"),
        to_money("amount").alias("amount"),
        "gift_card_id",
    )


def unlinked_card_sales(vouchers: DataFrame, card_ids: DataFrame) -> DataFrame:
    """Return order number and code as ``(record_key, linked_key)`` for sales with no card ID."""
    delivered_codes = card_ids.selectExpr("record_key AS gift_code")
    return (
        salted_join(
            vouchers.select("gift_code", "history"),
            delivered_codes,
            "gift_code",
            "left_anti",
        )
        .select("gift_code", F.inline("history"))
        .filter(
            "amount > 0 AND order_increment_id IS NOT NULL AND gift_code IS NOT NULL"
        )
        .selectExpr("order_increment_id AS record_key", "gift_code AS linked_key")
    )


def all_transactions(
    payments: DataFrame, vouchers: DataFrame, card_ids: DataFrame, orders: DataFrame
) -> DataFrame:
    """Union payment and gift card transactions, including zero-amount sales."""
    return payment_transactions(payments).unionByName(
        gift_card_transactions(vouchers, card_ids, orders)
    )


def sendable_transactions(transactions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the given orders' transactions, except zero-amount sales, which the target rejects."""
    valid_transactions = transactions.filter("kind != 'sale' OR amount != 0")
    matched = salted_join(valid_transactions, order_numbers(orders), "order_id")
    return matched.selectExpr(
        "order_id",
        "kind",
        "gateway",
        "authorization",
        "amount",
        "'success' AS status",
        "gift_card_id",
    )


def with_payment_summary(headers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add ``refund_total`` and ``processing_method``.

    ``transactions`` should include zero-amount sales, since they affect the processing method.
    """
    has_offline_payment = F.bool_or(F.col("gateway") == "")
    summary = transactions.groupBy("order_id").agg(
        F.sum(F.when(F.col("kind") == "refund", F.col("amount"))).alias("refund_total"),
        F.when(has_offline_payment, "manual")
        .otherwise("checkout")
        .alias("processing_method"),
    )
    return headers.join(summary, "order_id", "left").withColumn(
        "processing_method", null_to_empty("processing_method")
    )


def with_card_sales(headers: DataFrame, sales: DataFrame) -> DataFrame:
    """Fill in empty ``processing_method`` values on summarized headers from new gift card sales."""
    joined = with_payment_summary(
        headers.withColumnRenamed("processing_method", "_before"), sales
    )
    method = F.expr("if(_before = '', processing_method, _before)")
    return joined.withColumn("processing_method", method).select(*headers.columns)


def with_financial_status(headers: DataFrame) -> DataFrame:
    """Add ``financial_status``. Refunds up to the order total override ``invoice_status``."""
    refund_total = F.col("refund_total")
    total_price = F.col("total_price")
    status = (
        F.when(refund_total == total_price, "refunded")
        .when(refund_total < total_price, "partially_refunded")
        .otherwise(F.col("invoice_status"))
    )
    return headers.withColumn("financial_status", status)
