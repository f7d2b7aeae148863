"""Live views of the source shop while it still takes orders, using the same rules as staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.operators import customers
from cartferry.operators.fulfillments import order_progress
from cartferry.settings import DEFAULT_SETTINGS, Settings
from cartferry.sources.extracts import Shop
from cartferry.sources.scratch import resolve_output_path
from cartferry.streaming.view import LiveView


class CustomersView(LiveView):
    """Customers derived from the order stream. Groups and mailing lists come from the extracts."""

    source = "shop_orders"
    reads = ("entity_id", "customer_email", "customer_group_id", "created_at")
    schema = """
        email string, tax_exempt int, accepts_marketing int, order_count bigint,
        first_order_at timestamp_ntz, last_order_at timestamp_ntz"""
    keys = ("email",)

    def __init__(
        self, shop: Shop, path: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(shop.spark, path)
        self.shop = shop
        self.settings = settings

    def changes(self, stream: DataFrame) -> DataFrame:
        """Aggregate all orders per email, emitting only customers with a qualifying order."""
        return (
            customers.orders_with_email(stream)
            .transform(customers.with_qualification, self.shop.lookups, self.settings)
            .groupBy("email")
            .agg(
                customers.first_tax_exemption().alias("tax_exempt"),
                F.count("*").alias("order_count"),
                F.min("created_at").alias("first_order_at"),
                F.max("created_at").alias("last_order_at"),
            )
            .filter(F.col("tax_exempt").isNotNull())
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Look up marketing consent for the changed customers only, then upsert them."""
        opt_outs_df = customers.opt_outs(self.shop.email_lists)
        super().store(customers.with_consent(batch, opt_outs_df), batch_id)


class OrderStatusView(LiveView):
    """Invoices, shipments and closing time per order, updated from the order activity stream."""

    source = "order_activity"
    reads = ("activity_id", "order_id", "kind", "updated_at", "invoice_state")
    schema = """
        order_id bigint, invoice_count bigint, shipment_count bigint, invoice_status string,
        closed_at timestamp_ntz"""
    keys = ("order_id",)

    def changes(self, stream: DataFrame) -> DataFrame:
        """Aggregate activity per order, keeping a few counters, flags and timestamps in state."""
        return order_progress(stream)


def stream_customers(
    spark: SparkSession,
    source_dir: str,
    workspace: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backfill the customers view from the extracted orders and return it."""
    shop = Shop(spark, source_dir)
    view = CustomersView(
        shop, resolve_output_path(spark, workspace, "live/customers"), settings
    )
    return view.backfill(shop.orders)


def stream_order_status(
    spark: SparkSession, source_dir: str, workspace: str | None = None
) -> DataFrame:
    """Backfill the order status view from the extracted invoices and shipments and return it."""
    view = OrderStatusView(
        spark, resolve_output_path(spark, workspace, "live/order_status")
    )
    return view.backfill(Shop(spark, source_dir).activity)
