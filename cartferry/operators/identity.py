"""Identity resolution: link buyer emails that may belong to the same person or household."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.functions.phones import identifying_digits
from cartferry.operators.components import connected_components
from cartferry.operators.customers import orders_with_email
from cartferry.operators.skew import salted_join, repartition_by_keys

PATTERN_COLUMNS = ("pattern_high", "pattern_low")


def buyer_nodes(orders: DataFrame) -> DataFrame:
    """Return ``(email, order_count, node)`` for each non-empty email.

    The node is the email's lowest order ID, a collision-free integer that needs no ID generation.
    """
    return (
        _orders_with_nonempty_email(orders)
        .groupBy("email")
        .agg(F.count("*").alias("order_count"), F.min("entity_id").alias("node"))
    )


def billing_phones(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return distinct ``(email, phone)`` pairs, with billing phones normalized to ten digits."""
    phones = addresses.select(
        F.col("entity_id").alias("billing_address_id"),
        identifying_digits("telephone").alias("phone"),
    ).filter(F.col("phone").isNotNull())
    address_refs = _orders_with_nonempty_email(orders).select(
        "email", "billing_address_id"
    )
    return (
        salted_join(address_refs, phones, "billing_address_id")
        .select("email", "phone")
        .distinct()
    )


def contacts(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return distinct ``(email, contact)`` pairs, where a contact is a billing phone or account."""
    phones = billing_phones(orders, addresses).selectExpr(
        "email", "'phone ' || phone AS contact"
    )
    registered = _orders_with_nonempty_email(orders).filter(
        F.col("customer_id").isNotNull()
    )
    accounts = registered.selectExpr(
        "email", "'account ' || customer_id AS contact"
    ).distinct()
    return phones.unionByName(accounts)


def with_buyer(df: DataFrame, nodes: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the ``buyer_nodes`` columns to a DataFrame derived from ``orders``."""
    return salted_join(df, nodes, "email", keys_like=orders_with_email(orders))


def with_typo_patterns(phones: DataFrame) -> DataFrame:
    """Explode each row into fuzzy-match keys for email typos, stored in ``PATTERN_COLUMNS``.

    Two rows share a pattern if they have the same ``phone`` and their ``email`` differs by one
    insertion, deletion or substitution. A pattern is the 128-bit hash of the phone and the email
    with one gap, either replacing a character or between two. This avoids pairwise comparison, so
    the cost is linear even if one phone has millions of emails, and the number of emails per
    pattern is bounded by the alphabet size.
    """
    shared_phones = phones.groupBy("phone").count().filter("count > 1").select("phone")
    gaps = repartition_by_keys(
        salted_join(phones, shared_phones, "phone"), "phone", "email"
    ).selectExpr("*", "explode(sequence(0, 2 * length(email))) AS _gap")
    # Even gap positions fall between characters; odd positions replace a character.
    prefix = F.expr("substr(email, 1, _gap div 2)")
    suffix = F.expr("substr(email, (_gap + 1) div 2 + 1)")
    hashes = {
        name: F.xxhash64(F.lit(name), "phone", prefix, suffix)
        for name in PATTERN_COLUMNS
    }
    return gaps.withColumns(hashes).drop("_gap")


def with_component_group(nodes: DataFrame, edges: DataFrame, how: str) -> DataFrame:
    """Add ``group``, the ID of each node's connected component.

    A ``left`` join keeps each isolated node as its own group; an ``inner`` join drops it.
    """
    joined = nodes.join(connected_components(edges), "node", how)
    return joined.withColumn("group", F.coalesce("component", "node")).drop("component")


def _orders_with_nonempty_email(orders: DataFrame) -> DataFrame:
    return orders_with_email(orders).filter(F.col("email") != "")
