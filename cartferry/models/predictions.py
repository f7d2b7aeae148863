"""Prediction jobs. Each fits on the train split only and appends its test score to model_scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.functions import json, phones
from cartferry.functions.numbers import to_flag
from cartferry.functions.text import digits
from cartferry.models.classifier import classify, report_accuracy, report_auc, split
from cartferry.operators import (
    addresses,
    cleansing,
    customers,
    fulfillments,
    orders,
    replies,
)
from cartferry.settings import DEFAULT_SETTINGS, Settings
from cartferry.sources.extracts import Shop


def predict_customer_segment(
    spark: SparkSession,
    source_dir: str,
    workspace: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict each buyer's segment from order history, training on buyers labelled by marketing."""
    shop = Shop(spark, source_dir)
    days_ago = F.date_diff(F.lit(settings.run_date), F.col("created_at").cast("date"))
    not_cancelled = ~orders.is_cancelled().eqNullSafe(True)
    aggregations = {
        "recency": F.min(days_ago),
        "tenure": F.max(days_ago),
        "orders": F.count("*"),
        "spent": F.sum("grand_total"),
        "kept_recency": F.min(F.when(not_cancelled, days_ago)),
        "kept_orders": F.count_if(not_cancelled),
        "kept_spent": F.sum(F.when(not_cancelled, F.col("grand_total"))),
    }
    buyers = (
        customers.orders_with_email(shop.orders)
        .groupBy("email")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .join(customers.segments(shop.email_lists), "email", "left")
        .withColumn("split", split("email", "segment"))
    )
    features = {name: F.col(name) for name in aggregations}
    result = classify(buyers, "segment", features, depth=5, min_leaf=8).selectExpr(
        "email", "split", "segment AS known_segment", "predicted AS predicted_segment"
    )
    report_accuracy(result, "known_segment", "predicted_segment", workspace)
    return result


def predict_carrier(
    spark: SparkSession,
    source_dir: str,
    workspace: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict the carrier of each tracking number, training on those with a known carrier."""
    track = F.col("track")
    in_house = F.lower(track.title).isin(
        [title.lower() for title in settings.house_track_titles]
    )
    carrier = F.coalesce(
        fulfillments.parse_carrier(track), F.when(in_house, settings.house_carrier)
    )
    tracks = (
        Shop(spark, source_dir)
        .activity.filter(F.col("kind") == "shipment")
        .select("activity_id", F.posexplode("tracks").alias("place", "track"))
        .filter(F.trim(track.track_number) != "")
        .select(
            "activity_id",
            (F.col("place") + 1).alias("track_no"),
            split("track.track_number", carrier).alias("split"),
            carrier.alias("known_carrier"),
            F.upper(F.trim(track.track_number)).alias("number"),
        )
    )
    features = {
        "length": F.length("number"),
        "digits": F.length(digits("number")),
        "letters": F.regexp_count("number", F.lit("[A-Z]")),
        "first": F.ascii("number"),
        "second": F.ascii(F.substring("number", 2, 1)),
        "last": F.ascii(F.substring("number", -1, 1)),
    }
    result = classify(
        tracks, "known_carrier", features, depth=7, min_leaf=2
    ).selectExpr(
        "activity_id",
        "track_no",
        "split",
        "known_carrier",
        "predicted AS predicted_carrier",
    )
    report_accuracy(result, "known_carrier", "predicted_carrier", workspace)
    return result


def predict_phone_rejection(
    spark: SparkSession,
    source_dir: str,
    workspace: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict the rejection risk of each buyer's default phone from first-attempt responses."""
    shop = Shop(spark, source_dir)
    phone_errors = json.as_list(json.as_object(F.col("errors"))["phone"])
    labels = (
        replies.creation_replies(
            shop.replies.filter("entity = 'customer' AND attempt = 1")
        )
        .groupBy(F.col("record_key").alias("email"))
        .agg(F.min_by(to_flag(F.size(phone_errors) > 0), "reply_id").alias("refused"))
    )
    buyers = (
        addresses.default_addresses(shop.orders, shop.addresses)
        .select("email", "phone")
        .transform(cleansing.with_clean_phone, "phone", settings)
        .join(labels, "email", "left")
        .withColumn("split", split("email", "refused"))
    )
    # Derive features from the cleaned phone, since that is the value sent to the target.
    number = F.substring_index("clean_phone", phones.SEPARATOR, 1)
    features = {
        "well_formed": F.col("clean_phone").rlike(f"^({phones.VALID_PHONE_PATTERN})?$"),
        "length": F.length("clean_phone"),
        "digits": F.length(digits(number)),
        "symbols": F.regexp_count(number, F.lit("[^0-9-]")),
        "extension_length": F.length("phone_ext"),
        "extension_symbols": F.regexp_count("phone_ext", F.lit("[^0-9]")),
    }
    result = classify(buyers, "refused", features, depth=4, min_leaf=8).selectExpr(
        "email", "split", "refused", "coalesce(chances[1], 0.0D) AS risk"
    )
    report_auc(result, "refused", "risk", workspace)
    return result
