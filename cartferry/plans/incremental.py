"""Incremental upserts into register tables while the source shop is still live.

Staging is a full refresh from the source. A register instead keeps each record's values from its
first insert and updates only the mutable columns. Each record carries its ``target_id`` from the
workspace's ledger, which no merge changes. Merges are idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.delivery.courier import DeliveryRunner
from cartferry.functions.numbers import to_money, or_zero
from cartferry.operators import addresses, customers, fulfillments
from cartferry.operators.keyed import upsert
from cartferry.plans.entities import CUSTOMER, ORDER, Entity
from cartferry.settings import DEFAULT_SETTINGS, Settings
from cartferry.sources.extracts import Shop
from cartferry.sources.tables import Journal

CUSTOMER_REGISTER_SCHEMA = """
    email string, inserted_in int, tax_exempt int, accepts_marketing int, address_id bigint,
    target_id bigint"""
ORDER_REGISTER_SCHEMA = """
    name string, order_id bigint, total_price decimal(10,2), invoice_status string,
    shipped boolean, target_id bigint"""
GROUP_REGISTER_SCHEMA = (
    "email string, key string, value string, batches int, last_batch int"
)


def merge_customers(
    shop: Shop, workspace: str, run: int, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the shop's customers into the customer register and return the register.

    New emails are tagged with the ``run`` number. The tax exemption is set only on insert, opt-outs
    are permanent, and the default address is updated from the source.
    """
    register = Journal(
        shop.spark, f"{workspace}/registers/customers", CUSTOMER_REGISTER_SCHEMA
    )
    existing = register.read()
    incoming = customers.buyers(shop.orders, shop.lookups, settings)
    opt_outs = customers.opt_outs(shop.email_lists).unionByName(
        customers.stored_opt_outs(existing)
    )
    upserted = upsert(
        existing.select("email", "inserted_in", "tax_exempt"),
        incoming.withColumn("inserted_in", F.lit(run)),
        ["email"],
    )
    default_addresses = addresses.default_address_ids(shop.orders, shop.addresses)
    return register.replace(
        customers.with_consent(upserted, opt_outs)
        .join(default_addresses, "email", "left")
        .transform(_with_target_id, CUSTOMER, workspace)
    )


def merge_orders(shop: Shop, workspace: str) -> DataFrame:
    """Upsert the shop's orders into the order register and return it with ``merge_result``.

    An order's id and total are set only on insert; its invoice and shipment status are updated
    from the source.
    """
    register = Journal(
        shop.spark, f"{workspace}/registers/orders", ORDER_REGISTER_SCHEMA
    )
    existing = register.read()
    incoming = shop.orders.groupBy(F.col("increment_id").alias("name")).agg(
        F.min("entity_id").alias("order_id"),
        F.min_by(to_money("grand_total"), "entity_id").alias("total_price"),
    )
    upserted = upsert(existing.select(*incoming.columns), incoming, ["name"])
    merged = register.replace(
        _with_target_id(upserted, ORDER, workspace)
        .transform(fulfillments.with_progress, shop.activity)
        .withColumn("shipped", or_zero("shipment_count") > 0)
    )
    statuses = F.struct("invoice_status", "shipped")
    merge_result = (
        F.when(F.col("_before").isNull(), "inserted")
        .when(F.col("_before") == statuses, "unchanged")
        .otherwise("updated")
    )
    return merged.join(
        existing.select("name", statuses.alias("_before")), "name", "left"
    ).select(*merged.columns, merge_result.alias("merge_result"))


def upsert_groups(
    shop: Shop, workspace: str, batch: int, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append an order batch's customer groups to each customer's metafield; return all metafields.

    Batch numbers must increase so that an already applied batch is detected and skipped.
    """
    register = Journal(
        shop.spark, f"{workspace}/registers/groups", GROUP_REGISTER_SCHEMA
    )
    existing = register.read()
    history = customers.order_history(
        shop.orders, shop.accounts, shop.lookups, settings
    )
    processed_emails = existing.filter(F.col("last_batch") >= batch).select("email")
    incoming = history.join(processed_emails, "email", "left_anti").select(
        "email",
        F.lit(customers.GROUP_KEY).alias("key"),
        F.col("groups").alias("value"),
        F.lit(1).alias("batches"),
        F.lit(batch).alias("last_batch"),
    )

    def append(old: Column, new: Column) -> Column:
        return F.concat_ws(", ", old, new)

    on_match = {
        "value": append,
        "batches": lambda old, new: old + new,
        "last_batch": F.greatest,
    }
    return register.replace(upsert(existing, incoming, ["email"], on_match)).drop(
        "last_batch"
    )


def _with_target_id(records: DataFrame, entity: Entity, workspace: str) -> DataFrame:
    target_ids = DeliveryRunner(records.sparkSession, workspace).ledger.ids(entity.name)
    return records.join(
        target_ids.withColumnRenamed("record_key", entity.key), entity.key, "left"
    )
