"""Repair rejected documents so that the target accepts them on retry.

Rejected phone numbers are moved to a free-text field, so the record can be delivered and staff can
still call the customer. Fields that a repair does not touch keep their original values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.functions import json
from cartferry.functions.lookups import named_values
from cartferry.functions.text import empty_to_null
from cartferry.operators.replies import rejected_creations

# Error messages the target returns when it rejects a phone number.
CUSTOMER_PHONE_ERRORS = ("is invalid", "has already been taken")
ORDER_PHONE_ERROR = "Phone is invalid"


def repair_customer_phones(replies: DataFrame) -> DataFrame:
    """Build retry payloads for customers whose first attempt was rejected with a phone error.

    Adds ``rescued_phones``, ``note`` and ``retry_body``. The target does not say which phone number
    it rejected, so all of them are moved to the note.
    """
    phone_errors = F.array(*map(F.lit, CUSTOMER_PHONE_ERRORS))
    rejected = _first_attempt_rejections(replies, "customer", "phone").filter(
        F.arrays_overlap("_complaints", phone_errors)
    )
    customer = F.col("_document")
    addresses = F.col("_addresses")
    phones = F.col("_phones")

    address_phones = F.transform(
        addresses, lambda address: _phone(json.as_object(address))
    )
    all_phones = F.concat(
        F.array(_phone(customer)), F.coalesce(address_phones, F.array())
    )
    deduped_phones = F.filter(
        phones, lambda phone, i: ~phone.eqNullSafe(F.get(phones, i - 1))
    )
    note = F.concat_ws(
        ", ",
        empty_to_null(json.as_text(customer["note"])),
        empty_to_null("rescued_phones"),
    )

    def clear_phone(address: Column) -> Column:
        return F.coalesce(
            json.with_members(json.as_object(address), phone=_empty_string_variant()),
            address,
        )

    repaired_customer = json.with_members(
        customer,
        note=F.col("note").cast("variant"),
        phone=_blank_if_phone_present(customer),
        addresses=F.to_variant_object(F.transform(addresses, clear_phone)),
    )
    return (
        _with_document(rejected, "customer")
        .withColumn("_addresses", json.as_list(customer["addresses"]))
        .withColumn("_phones", F.array_compact(all_phones))
        .withColumn("rescued_phones", F.array_join(deduped_phones, ", "))
        .withColumn("note", note)
        .select(
            *replies.columns,
            "rescued_phones",
            "note",
            F.to_json(
                json.with_members(F.col("_request"), customer=repaired_customer)
            ).alias("retry_body"),
        )
    )


def repair_order_phones(replies: DataFrame) -> DataFrame:
    """Build a ``retry_body`` for each first attempt rejected with a list of order errors.

    For phone errors, ``repaired`` is true and the order's phone numbers are moved to its note
    attributes. Other errors may be transient, so those orders are retried unchanged.
    """
    rejected = _first_attempt_rejections(replies, "order", "order").withColumn(
        "repaired", F.array_contains("_complaints", ORDER_PHONE_ERROR)
    )
    order = F.col("_document")
    billing = F.col("_billing")
    shipping = F.col("_shipping")
    is_repaired = F.col("repaired")

    has_separate_shipping = ~json.as_integer(shipping["is_billing"]).eqNullSafe(1)
    phone_columns = {
        "original_phone": F.when(is_repaired, _phone(order)),
        "billing_phone": F.when(is_repaired, _phone(billing)),
        "shipping_phone": F.when(is_repaired & has_separate_shipping, _phone(shipping)),
    }
    phone_attributes = named_values(
        {
            "Original Phone #": F.col("original_phone"),
            "Billing Phone #": F.col("billing_phone"),
            "Shipping Phone #": F.col("shipping_phone"),
        }
    )
    attributes = F.concat(
        F.coalesce(json.as_list(order["note_attributes"]), F.array()),
        F.transform("_added", lambda pair: F.to_variant_object(pair)),
    )
    repaired_order = json.with_members(
        order,
        phone=_blank_if_phone_present(order),
        billing_address=json.with_members(
            billing, phone=_blank_if_phone_present(billing)
        ),
        shipping_address=json.with_members(
            shipping, phone=_blank_if_phone_present(shipping)
        ),
        note_attributes=F.when(
            F.size("_added") > 0, F.to_variant_object("_attributes")
        ),
    )
    repaired_body = F.to_json(
        json.with_members(F.col("_request"), order=repaired_order)
    )
    return (
        _with_document(rejected, "order")
        .withColumn("_billing", json.as_object(order["billing_address"]))
        .withColumn("_shipping", json.as_object(order["shipping_address"]))
        .withColumns(phone_columns)
        .withColumn("_added", phone_attributes)
        .withColumn("_attributes", attributes)
        .select(
            *replies.columns,
            "repaired",
            *phone_columns,
            F.size("_attributes").alias("note_attribute_count"),
            F.when(is_repaired, repaired_body)
            .otherwise(F.col("request_body"))
            .alias("retry_body"),
        )
    )


def _first_attempt_rejections(replies: DataFrame, entity: str, field: str) -> DataFrame:
    """Return rejected first attempts with an error list under ``field``, added as ``_complaints``."""
    first_attempts = replies.filter(
        (F.col("entity") == entity) & (F.col("attempt") == 1)
    )
    error_messages = json.as_strings(json.as_object(F.col("errors"))[field])
    return (
        rejected_creations(first_attempts)
        .select(*replies.columns, error_messages.alias("_complaints"))
        .filter(F.col("_complaints").isNotNull())
        .dropDuplicates(["reply_id"])
    )


def _with_document(rejected: DataFrame, entity: str) -> DataFrame:
    """Add the parsed ``_request`` and its entity's ``_document``, dropping rows that have none."""
    return (
        json.with_json_object(rejected, "_request", "request_body")
        .withColumn("_document", json.as_object(F.col("_request")[entity]))
        .filter(F.col("_document").isNotNull())
    )


def _phone(json_object: Column) -> Column:
    return empty_to_null(json.as_text(json_object["phone"]))


def _empty_string_variant() -> Column:
    return F.lit("").cast("variant")


def _blank_if_phone_present(json_object: Column) -> Column:
    return F.when(_phone(json_object).isNotNull(), _empty_string_variant())
