"""Profiling and segmentation jobs for planning migration waves, request sizes and the blocklist."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.functions.numbers import money_total
from cartferry.functions.text import digits
from cartferry.operators import customers, orders, sizing
from cartferry.operators.keyed import with_child_counts
from cartferry.operators.ranking import with_running_total
from cartferry.plans import staging
from cartferry.settings import DEFAULT_SETTINGS, Settings
from cartferry.sources.extracts import Shop
from cartferry.sources.scratch import materialize

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# The frequent-items sketch tracks SKETCH_MARGIN times the maximum number of frequent values, which
# bounds the count error to about 1/8 of the threshold. Spark caps a sketch at a million values.
SKETCH_MARGIN, MOST_TRACKED = 25, 1_000_000
MERGE_TASKS = 256

MAX_RFM_SCORE = 5


def customer_rfm_scores(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score customers 1 to 5 by exact recency, frequency and monetary quintile; ties score alike."""
    valid_orders = customers.orders_with_email(Shop(spark, source_dir).orders).filter(
        F.col("created_at").isNotNull() & ~orders.is_cancelled().eqNullSafe(True)
    )
    last_order_date = F.max("created_at").cast("date")
    rfm_df = materialize(
        valid_orders.groupBy("email").agg(
            F.date_diff(F.lit(settings.run_date), last_order_date).alias(
                "recency_days"
            ),
            F.count("*").alias("frequency"),
            money_total(F.sum("grand_total")).alias("monetary"),
        )
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    return rfm_df.withColumns(_quintile_score_exprs(rfm_df, metrics)).withColumn(
        "tag", F.concat(F.lit("rfm-"), *metrics)
    )


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders and estimate distinct customers per month, per year and overall.

    Only one sketch per month is shuffled; yearly and overall estimates are unions of those.
    """
    # HLL sketches ignore empty strings, which count as a customer here, so hash the emails first.
    sketch = F.hll_sketch_agg(F.xxhash64("email"), HLL_BITS)
    monthly_sketches = (
        customers.orders_with_email(Shop(spark, source_dir).orders)
        .groupBy(
            F.date_format(F.col("created_at").cast("date"), "yyyy-MM").alias("month")
        )
        .agg(F.count("*").alias("orders"), sketch.alias("buyers"))
    )
    periods = F.expr(
        "if(month IS NULL, array('all', 'unknown'), array('all', left(month, 4), month))"
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("orders").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customer_estimate"),
        )
    )


def approx_order_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value and line count, by year."""
    shop = Shop(spark, source_dir)
    headers = shop.orders.withColumnRenamed("entity_id", "order_id")
    year = F.date_format(F.col("created_at").cast("date"), "yyyy")
    measures = ["grand_total", "line_count"]
    quantiles = F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        with_child_counts(headers, "order_id", line_count=shop.items)
        .select(
            F.coalesce(year, F.lit("unknown")).alias("order_year"),
            *(F.col(name).cast("decimal(16,4)") for name in measures),
        )
        .unpivot("order_year", measures, "measure", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("order_year", "measure")
        .agg(
            F.count("*").alias("value_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])),
            F.max("value").alias("max_value"),
        )
    )


def heaviest_orders(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    top: int = 100,
) -> DataFrame:
    """Return the orders with the largest documents, by estimated size in bytes.

    Each order is built in one task and sent as one request. This uses only sums to find the orders
    that would be too large for a single task or request, or for the target.
    """
    return sizing.get_largest_records(
        staging.compute_order_sizes(Shop(spark, source_dir), settings), top
    )


def heaviest_customers(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    top: int = 100,
) -> DataFrame:
    """Return the customers with the largest documents, by estimated address size in bytes."""
    addresses = staging.build_customer_addresses(Shop(spark, source_dir), settings)
    return sizing.get_largest_records(sizing.estimate_customer_sizes(addresses), top)


def frequent_phones(
    spark: SparkSession, source_dir: str, min_share: float = 0.0025
) -> DataFrame:
    """Find blocklist candidates: phone numbers on roughly ``min_share`` or more of the addresses.

    Uses fixed-size sketches in a single pass, so phone rows are never shuffled. The sketches are
    merged in two stages, as one task could not merge those of many thousands of input partitions.
    """
    if not SKETCH_MARGIN / MOST_TRACKED <= min_share <= 1:
        raise ValueError(f"min_share must be from {SKETCH_MARGIN / MOST_TRACKED} to 1")
    sketch_size = min(MOST_TRACKED, math.ceil(SKETCH_MARGIN / min_share))
    phones = Shop(spark, source_dir).addresses.select(
        digits("telephone").alias("digits"),
        (F.spark_partition_id() % MERGE_TASKS).alias("task"),
    )
    partial_sketches = (
        phones.filter(F.col("digits") != "")
        .groupBy("task")
        .agg(
            F.expr(f"approx_top_k_accumulate(digits, {sketch_size})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Combining zero sketches raises an error; group by a constant so empty tasks skip the combine.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_k_expr = f"approx_top_k_estimate(sketch, {int(2 / min_share)})"
    return merged.selectExpr(
        f"inline({top_k_expr}) AS (digits, row_estimate)", "total_rows"
    ).filter(F.col("row_estimate") >= F.col("total_rows") * min_share)


def _quintile_score_exprs(
    df: DataFrame, metrics: dict[str, Column]
) -> dict[str, Column]:
    """Build a score expression per metric: 1 + floor(5 * fraction of rows with a lower value).

    Only distinct values are ranked, and only each score's lower bound is collected to the driver
    (at most five per metric). Scores are then simple comparisons, with no join back to ``df``.
    """
    value_counts = (
        df.select(
            *(
                metric.cast("decimal(22,2)").alias(name)
                for name, metric in metrics.items()
            )
        )
        .unpivot([], list(metrics), "merit", "value")
        .groupBy("merit", "value")
        .count()
    )
    ranked = with_running_total(
        value_counts, "reached", F.col("count"), "merit", ["value"]
    )
    quintile = F.expr(f"{MAX_RFM_SCORE} * (reached - count) div {max(df.count(), 1)}")
    bounds = ranked.groupBy("merit", quintile.alias("fifths")).agg(
        F.min("value").alias("floor")
    )
    scores = dict.fromkeys(metrics, F.lit(1))
    for name, bucket, lower_bound in sorted(bounds.filter("fifths > 0").collect()):
        scores[name] = F.when(metrics[name] >= lower_bound, bucket + 1).otherwise(
            scores[name]
        )
    return scores
