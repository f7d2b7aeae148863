"""Build the target's nested JSON documents from staged tables.

Each function returns its root table with the child arrays, ``record_key`` and ``body`` added.
The target accepts only whole documents, so this is the one place where a record's child rows
must be collected into arrays; they are reduced as far as possible first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cartferry.functions.json import render_payload, to_json_text
from cartferry.functions.text import fold, format_iso_time, null_to_empty, title_case
from cartferry.operators.addresses import ADDRESS_FIELDS
from cartferry.operators.fulfillments import collapse_fulfillments
from cartferry.operators.gift_cards import reissue_cards
from cartferry.operators.keyed import with_child, with_children
from cartferry.operators.order_lines import properties
from cartferry.operators.orders import note_attributes
from cartferry.operators.skew import salted_join, repartition_by_keys
from cartferry.settings import Settings
from cartferry.sources.sizes import has_small_input

StagedTables = Mapping[str, DataFrame]

METAFIELD_FIELDS = ("key", "namespace", "value", "value_type")
LINE_FIELDS = (
    "sku",
    "title",
    "quantity",
    "price",
    "grams",
    "total_discount",
    "requires_shipping",
    "properties",
)
ORDER_FIELDS = (
    "email",
    "phone",
    "subtotal_price",
    "total_line_items_price",
    "total_discounts",
    "total_price",
    "total_tax",
    "total_weight",
    "customer_locale",
    "currency",
    "source_name",
    "processed_at",
    "cancel_reason",
    "financial_status",
    "fulfillment_status",
    "tags",
    "note",
    "buyer_accepts_marketing",
    "line_items",
    "tax_lines",
    "discount_codes",
    "shipping_lines",
)


def customer_documents(staged: StagedTables) -> DataFrame:
    """Build customer documents with distinct addresses and metafields. Disables welcome emails."""
    addresses = _distinct_addresses(staged["addresses"])
    df = with_children(
        staged["customers"], "addresses", addresses, "email", [-F.col("default")]
    )
    df = with_children(df, "metafields", staged["metafields"], "email")
    first_address = F.get("addresses", 0)
    df = df.withColumn(
        "phone", F.when(first_address["default"] == 1, first_address["phone"])
    )
    document = F.struct(
        "email",
        "first_name",
        "last_name",
        "accepts_marketing",
        "tax_exempt",
        "tags",
        null_to_empty("note").alias("note"),
        F.lit(True).alias("verified_email"),
        F.lit(False).alias("send_email_welcome"),
        F.lit(False).alias("send_email_invite"),
        "addresses",
        "metafields",
    )
    body = render_payload(
        "customer", document, phone=F.to_json(F.col("phone").cast("variant"))
    )
    return _with_body(df, "email", body)


def product_documents(staged: StagedTables) -> DataFrame:
    """Build product documents with their variant, images (sorted by position) and metafields."""
    varchar_first = [F.col("value_table") != "varchar", "attribute_id"]
    df = staged["products"]
    for name in ("variants", "images"):
        children = _decimals_as_text(staged[name])
        df = with_children(df, name, children, "handle", fields=children.columns)
    df = with_children(
        df,
        "metafields",
        staged["metafields"],
        "handle",
        varchar_first,
        METAFIELD_FIELDS,
    )
    document = F.struct(*(name for name in df.columns if name != "source_id"))
    return _with_body(df, "handle", render_payload("product", document))


def gift_card_documents(staged: StagedTables) -> DataFrame:
    """Build documents for gift cards reissued at their balance with a valid-length code."""
    cards = reissue_cards(staged["gift_cards"])
    document = F.struct(*_serializable_columns(cards.drop("original_code")))
    return _with_body(cards, "original_code", render_payload("gift_card", document))


def order_documents(
    staged: StagedTables, customers: DataFrame, settings: Settings
) -> DataFrame:
    """Build historical order documents with addresses and child rows. Disables buyer emails."""
    consent = customers.selectExpr(
        "email", "accepts_marketing = 1 AS buyer_accepts_marketing"
    )
    buyers = salted_join(staged["orders"].select("order_id", "email"), consent, "email")
    headers = repartition_by_keys(_decimals_as_text(staged["orders"]), "order_id").join(
        buyers.drop("email"), "order_id", "left"
    )
    document = F.struct(
        F.concat(F.lit("#"), "name").alias("name"),
        *ORDER_FIELDS,
        null_to_empty(format_iso_time(F.col("cancelled_at"))).alias("cancelled_at"),
        F.transform("transactions", _format_transaction).alias("transactions"),
        F.array().alias("metafields"),
        F.array().alias("refunds"),
        F.lit(True).alias("suppress_notifications"),
        F.lit(False).alias("send_receipt"),
        F.lit(False).alias("send_fulfillment_receipt"),
    )
    body = render_payload(
        "order",
        document,
        billing_address=F.coalesce(to_json_text("billing"), F.lit("{}")),
        shipping_address=F.coalesce(to_json_text("shipping"), F.lit("{}")),
        fulfillments=_fulfillments_json(F.col("fulfillment")),
        note_attributes=F.when(
            F.size("note_attributes") > 0, to_json_text("note_attributes")
        ),
    )
    return _with_body(_with_order_children(headers, staged, settings), "name", body)


def _with_order_children(
    df: DataFrame, staged: StagedTables, settings: Settings
) -> DataFrame:
    """Join all child tables on ``order_id``. Tables with one row per order need no aggregation."""
    if not has_small_input(df):
        # Force sort-merge joins: large low-cardinality tables compress enough to be auto-broadcast.
        staged = {name: table.hint("merge") for name, table in staged.items()}
    lines = _decimals_as_text(staged["line_items"]).withColumn(
        "properties", properties()
    )
    df = with_children(df, "line_items", lines, "order_id", ["item_id"], LINE_FIELDS)
    for name in ("transactions", "tax_lines"):
        df = with_children(df, name, _decimals_as_text(staged[name]), "order_id")
    address = F.struct("is_billing", "is_shipping", *ADDRESS_FIELDS)
    address_aggs = [
        F.max(F.when(F.col("slot") == slot, address)).alias(slot)
        for slot in ("billing", "shipping")
    ]
    df = df.join(
        staged["addresses"].groupBy("order_id").agg(*address_aggs), "order_id", "left"
    )
    one_to_one_tables = {
        "discount_code": _decimals_as_text(staged["discounts"]),
        "shipping_line": _decimals_as_text(staged["shipping_lines"]),
        "fulfillment": collapse_fulfillments(staged["fulfillments"], settings).drop(
            "track_count"
        ),
    }
    for name, table in one_to_one_tables.items():
        df = with_child(df, name, table, "order_id")
    array_cols = {
        f"{name}s": F.expr(f"if({name} IS NULL, array(), array({name}))")
        for name in ("discount_code", "shipping_line", "fulfillment")
    }
    return df.withColumns(array_cols | {"note_attributes": note_attributes()})


def _with_body(df: DataFrame, key: str, body: Column) -> DataFrame:
    return df.withColumns({"record_key": F.col(key), "body": body})


def _distinct_addresses(addresses: DataFrame) -> DataFrame:
    """Deduplicate each customer's addresses and title-case the address lines and city.

    A customer has two address rows per order but few distinct ones. Grouping by the full address
    avoids skew from high-volume customers and leaves only a few rows to nest.
    """
    dedup_key = F.to_json(F.array(*map(fold, ADDRESS_FIELDS)))
    # Group by a hash to avoid shuffling the normalized address alongside the original.
    deduplicated = addresses.groupBy(
        F.unhex(F.md5(dedup_key)), "email", "is_default"
    ).agg(F.min(F.struct(*ADDRESS_FIELDS)).alias("address"))
    return deduplicated.selectExpr(
        "email", "address.*", "is_default AS `default`"
    ).withColumns({name: title_case(name) for name in ("address1", "address2", "city")})


def _format_transaction(transaction: Column) -> Column:
    """Replace a null ``authorization`` or ``gift_card_id`` with '', as the target requires."""
    card_id = F.coalesce(
        transaction.gift_card_id.cast("variant"), F.lit("").cast("variant")
    )
    return transaction.withField(
        "authorization", null_to_empty(transaction.authorization)
    ).withField("gift_card_id", card_id)


def _fulfillments_json(fulfillment: Column) -> Column:
    """Serialize zero or one fulfillment as a JSON array. Only one tracking key may be present."""
    single_tracking_json = to_json_text(
        F.array(fulfillment.dropFields("tracking_numbers"))
    )
    multi_tracking_json = to_json_text(
        F.array(fulfillment.dropFields("tracking_number"))
    )
    return (
        F.when(fulfillment.isNull(), "[]")
        .when(fulfillment.tracking_numbers.isNull(), single_tracking_json)
        .otherwise(multi_tracking_json)
    )


def _serializable_columns(df: DataFrame) -> list[Column | str]:
    """Return all columns, casting decimals to strings at full scale to preserve precision."""
    return [
        (
            F.col(column.name).cast("string").alias(column.name)
            if isinstance(column.dataType, DecimalType)
            else column.name
        )
        for column in df.schema
    ]


def _decimals_as_text(df: DataFrame) -> DataFrame:
    return df.select(*_serializable_columns(df))
