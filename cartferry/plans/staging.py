"""Staging tables: each entity mapped to the target's schema, as flat tables that can be inspected.

``quarantine`` holds source records that could not be staged, and ``held_back`` holds staged records
that must not be sent. Neither blocks other records. ``missing_links`` lists references to upstream
entities that had no target id when the record was staged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.operators import (
    addresses,
    customers,
    fulfillments,
    gift_cards,
    order_lines,
    orders,
    payments,
    products,
    sizing,
)
from cartferry.operators.keyed import union_all
from cartferry.operators.skew import salted_join
from cartferry.settings import Settings
from cartferry.sources.extracts import Shop
from cartferry.sources.layouts import COMPRESSION_OPTIONS
from cartferry.sources.scratch import materialize, materialize_for_reuse
from cartferry.sources.sizes import has_small_input
from cartferry.sources.tables import Tables

MONEY_TYPE = "decimal(10,2)"
ADDRESS_SCHEMA = ", ".join(f"{name} string" for name in addresses.ADDRESS_FIELDS)
QUARANTINE_SCHEMA = "source_id bigint, record_key string, reason string"
MISSING_LINKS_SCHEMA = "record_key string, linked_key string"

CUSTOMER_SCHEMAS = {
    "customers": """
        email string, source_id bigint, first_name string, last_name string,
        accepts_marketing int, tax_exempt int, tags string, note string""",
    "addresses": f"""
        email string, origin string, source_id bigint, is_default int, {ADDRESS_SCHEMA},
        clean_phone string, order_id bigint""",
    "metafields": """
        email string, key string, description string, namespace string, value string,
        value_type string""",
}

PRODUCT_SCHEMAS = {
    "products": """
        source_id bigint, handle string, title string, body_html string,
        metafields_global_title_tag string, metafields_global_description_tag string,
        vendor string, product_type string, published int, published_at timestamp_ntz,
        published_scope string, tax_exempt int, tags string""",
    "variants": f"""
        handle string, sku string, price {MONEY_TYPE}, weight decimal(6,3), weight_unit string,
        taxable int, requires_shipping int, fulfillment_service string,
        inventory_management string""",
    "images": "handle string, position int, src string",
    "metafields": """
        handle string, attribute_id int, value_table string, key string, namespace string,
        value string, value_type string""",
    "quarantine": QUARANTINE_SCHEMA,
}

GIFT_CARD_SCHEMAS = {
    "gift_cards": f"""
        source_id bigint, code string, initial_value {MONEY_TYPE}, balance {MONEY_TYPE}, currency string,
        expires_on date, user_id bigint, disabled_at timestamp_ntz, note string""",
    "quarantine": QUARANTINE_SCHEMA,
    "held_back": QUARANTINE_SCHEMA,
    "missing_links": MISSING_LINKS_SCHEMA,
}

ORDER_SCHEMAS = {
    "orders": f"""
        order_id bigint, name string, email string, phone string, subtotal_price {MONEY_TYPE},
        total_line_items_price {MONEY_TYPE}, total_discounts {MONEY_TYPE}, total_price {MONEY_TYPE},
        total_tax {MONEY_TYPE}, total_weight bigint, customer_locale string, currency string,
        source_name string, processed_at timestamp_ntz, cancel_reason string,
        cancelled_at timestamp_ntz, closed_at timestamp_ntz, financial_status string,
        processing_method string, fulfillment_status string, tags string, note string,
        comments string, target_ship_date date, desired_delivery_date date""",
    "addresses": f"""
        order_id bigint, slot string, source_id bigint, is_billing int, is_shipping int,
        {ADDRESS_SCHEMA}""",
    "line_items": f"""
        order_id bigint, item_id bigint, sku string, title string, quantity int, price {MONEY_TYPE},
        grams bigint, total_tax {MONEY_TYPE}, total_discount {MONEY_TYPE}, gift_card int,
        requires_shipping int, taxable int, fulfillment_service string,
        fulfillment_status string, cart_params string, design_params string""",
    "transactions": f"""
        order_id bigint, kind string, gateway string, authorization string, amount {MONEY_TYPE},
        status string, gift_card_id bigint""",
    "tax_lines": f"order_id bigint, title string, rate decimal(6,4), price {MONEY_TYPE}",
    "discounts": f"order_id bigint, code string, type string, amount {MONEY_TYPE}",
    "fulfillments": """
        order_id bigint, status string, tracking_company string, tracking_number string,
        inferred boolean""",
    "shipping_lines": f"order_id bigint, code string, price {MONEY_TYPE}, source string, title string",
    "held_back": QUARANTINE_SCHEMA,
    "missing_links": MISSING_LINKS_SCHEMA,
}


def build_all_addresses(
    shop: Shop, settings: Settings, buyers: DataFrame | None = None
) -> DataFrame:
    """Combine all customer addresses. Materialized because most downstream steps read from it."""
    if buyers is None:
        buyers = _get_buyers(shop, settings)
    accounts = customers.filter_customer_accounts(buyers, shop.accounts)
    address_book = addresses.address_book(
        shop.attributes, accounts, shop.lookups, settings
    )
    return materialize(
        addresses.combine_customer_addresses(
            buyers, shop.orders, shop.addresses, address_book, settings
        ),
        **COMPRESSION_OPTIONS,
    )


def build_customer_addresses(shop: Shop, settings: Settings) -> DataFrame:
    """Build only the customer address table."""
    all_addresses = build_all_addresses(shop, settings)
    return addresses.cleanse_addresses(
        all_addresses,
        materialize_for_reuse(addresses.resolve_phone_owners(all_addresses)),
    )


def build_customer_tables(
    shop: Shop, settings: Settings, existing_customers: DataFrame | None = None
) -> Tables:
    """Build the customer tables, preserving marketing opt-outs from ``existing_customers``."""
    buyers = _get_buyers(shop, settings)
    all_addresses = build_all_addresses(shop, settings, buyers)
    phone_owners = materialize_for_reuse(addresses.resolve_phone_owners(all_addresses))
    opt_outs = customers.opt_outs(shop.email_lists)
    if existing_customers is not None:
        opt_outs = opt_outs.unionByName(customers.stored_opt_outs(existing_customers))
    profiles = (
        buyers.join(customers.earliest_accounts(shop.accounts), "email", "left")
        .join(
            customers.customer_names(all_addresses.filter("origin = 'default'")),
            "email",
            "left",
        )
        .join(
            addresses.phone_notes(
                addresses.find_reassigned_phones(all_addresses, phone_owners)
            ),
            "email",
            "left",
        )
        .transform(customers.with_consent, opt_outs)
        .transform(customers.with_segment_tags, shop.email_lists)
    )
    history = customers.order_history(
        shop.orders, shop.accounts, shop.lookups, settings
    )
    return {
        "customers": profiles,
        "addresses": addresses.cleanse_addresses(all_addresses, phone_owners),
        "metafields": customers.customer_metafields(
            history.join(buyers, "email"), settings
        ),
    }


def build_product_tables(shop: Shop, settings: Settings) -> Tables:
    """Build the product tables, with the child tables keyed by handle."""
    candidates = materialize(
        products.product_candidates(shop.catalog, shop.attributes, settings)
    )
    valid_products = candidates.filter("problem IS NULL").drop("problem")
    handles = valid_products.selectExpr("source_id AS product_id", "handle")
    variants = products.product_variants(shop.catalog, shop.attributes, settings)
    images = products.product_images(shop.catalog, settings)
    metafields = materialize_for_reuse(
        products.product_metafields(shop.catalog, shop.attributes, settings)
    )
    return {
        "products": valid_products,
        "variants": variants.join(handles, "product_id").drop("product_id"),
        "images": images.join(handles, "product_id").drop("product_id"),
        "metafields": salted_join(metafields, handles, "product_id").drop("product_id"),
        "quarantine": _get_quarantined_records(candidates, "handle"),
    }


def build_gift_card_tables(
    shop: Shop, settings: Settings, customer_ids: DataFrame
) -> Tables:
    """Build the gift card tables, linking each card to its owner's target id."""
    candidates = materialize(gift_cards.card_candidates(shop.vouchers, settings))
    valid_cards = candidates.filter("problem IS NULL").drop("problem")
    collisions = gift_cards.find_padding_collisions(valid_cards).withColumn(
        "problem", F.lit("padded_code_taken")
    )
    cards = gift_cards.with_owner_ids(valid_cards, customer_ids)
    unlinked_cards = cards.filter("user_id IS NULL AND email IS NOT NULL")
    return {
        "gift_cards": cards,
        "missing_links": unlinked_cards.selectExpr(
            "code AS record_key", "email AS linked_key"
        ),
        "quarantine": _get_quarantined_records(candidates, "code").distinct(),
        "held_back": _get_quarantined_records(collisions, "code"),
    }


def build_order_tables(
    shop: Shop, settings: Settings, customer_addresses: DataFrame, card_ids: DataFrame
) -> Tables:
    """Build the order tables for the orders of staged customers, keyed by ``order_id``."""
    source = orders.migrating_orders(shop.orders, customer_addresses)
    source = source.drop("customer_id", "customer_group_id")
    source = (
        materialize(source)
        if has_small_input(source)
        else materialize_for_reuse(source, "entity_id")
    )
    all_transactions = payments.all_transactions(
        shop.payments, shop.vouchers, card_ids, source
    )
    transactions = materialize_for_reuse(all_transactions, "order_id")
    labels = materialize_for_reuse(
        products.current_labels(shop.catalog, shop.attributes, settings)
    )
    progress = materialize_for_reuse(
        fulfillments.order_progress(shop.activity), "order_id"
    )
    headers = (
        orders.order_headers(source, settings, "phone", *orders.schedule_dates())
        .transform(orders.with_comments, shop.activity)
        .join(progress, "order_id", "left")
        .transform(fulfillments.with_fulfillment_status, shop.items, settings)
        .transform(payments.with_payment_summary, transactions)
        .transform(payments.with_financial_status)
        .transform(orders.with_tags, settings)
    )
    return {
        "orders": headers,
        "addresses": orders.address_slots(source, customer_addresses),
        "line_items": order_lines.line_items(
            shop.items, source, labels, progress, settings
        ),
        "transactions": payments.sendable_transactions(transactions, source),
        "tax_lines": orders.tax_lines(source, settings),
        "discounts": orders.discounts(source),
        "fulfillments": fulfillments.fulfillments(shop.activity, source, settings),
        "shipping_lines": orders.shipping_lines(source, settings),
        "held_back": materialize_for_reuse(_find_ambiguous_orders(source)),
        "missing_links": payments.unlinked_card_sales(shop.vouchers, card_ids),
    }


def relinked_orders(shop: Shop, staged: Tables, card_ids: DataFrame) -> Tables:
    """Update the staged order tables with newly available gift card ids.

    ``staged`` must have been built by ``build_order_tables`` from the same source data.
    """
    order_numbers = staged["orders"].selectExpr(
        "order_id AS entity_id", "name AS increment_id"
    )
    order_numbers = (
        order_numbers if has_small_input(order_numbers) else order_numbers.hint("merge")
    )
    card_sales = materialize(
        payments.gift_card_transactions(shop.vouchers, card_ids, order_numbers)
    )
    other_transactions = staged["transactions"].filter("gateway != 'gift_card'")
    return staged | {
        "orders": payments.with_card_sales(staged["orders"], card_sales),
        "transactions": other_transactions.unionByName(
            payments.sendable_transactions(card_sales, order_numbers)
        ),
        "missing_links": payments.unlinked_card_sales(shop.vouchers, card_ids),
    }


def compute_order_sizes(shop: Shop, settings: Settings) -> DataFrame:
    """Compute ``sizing.order_sizes`` for all source orders without concatenating their comments."""
    labels = products.current_labels(shop.catalog, shop.attributes, settings)
    progress = fulfillments.order_progress(shop.activity)
    line_items = order_lines.line_items(
        shop.items, shop.orders, labels, progress, settings
    )
    return sizing.order_sizes(
        {
            "orders": orders.order_headers(shop.orders, settings),
            "comments": orders.comment_rows(shop.activity),
            "line_items": line_items,
            "transactions": payments.payment_transactions(shop.payments),
            "tax_lines": orders.tax_lines(shop.orders, settings),
            "fulfillments": fulfillments.fulfillments(
                shop.activity, shop.orders, settings
            ),
        }
    )


def _get_buyers(shop: Shop, settings: Settings) -> DataFrame:
    return materialize_for_reuse(customers.buyers(shop.orders, shop.lookups, settings))


def _get_quarantined_records(candidates: DataFrame, key: str) -> DataFrame:
    return candidates.filter("problem IS NOT NULL").selectExpr(
        "source_id", f"{key} AS record_key", "problem AS reason"
    )


def _find_ambiguous_orders(source: DataFrame) -> DataFrame:
    """Find orders that reuse an earlier order's number or that share an id.

    Orders that share an id are all held back, because their child rows would be mixed up.
    """
    grouped_by_id = orders.order_numbers(source).groupBy("order_id")
    id_counts = grouped_by_id.agg(
        F.min("name").alias("name"), F.count("*").alias("holders")
    )
    duplicates_by_reason = {
        "repeated_name": orders.find_duplicate_order_numbers(source),
        "repeated_id": id_counts.filter("holders > 1"),
    }
    return union_all(
        df.selectExpr(
            "order_id AS source_id", "name AS record_key", f"'{reason}' AS reason"
        )
        for reason, df in duplicates_by_reason.items()
    )
