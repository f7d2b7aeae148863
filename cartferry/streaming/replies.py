"""Live views of an in-progress delivery, built from the stream of target API replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartferry.operators.keyed import union_all
from cartferry.operators.replies import (
    CREATE_STEP,
    RECORD_KEY_COLUMNS,
    THROTTLED,
    creation_replies,
    with_outcome,
)
from cartferry.sources.extracts import Shop
from cartferry.sources.scratch import materialize, resolve_output_path, short_lived
from cartferry.sources.tables import Journal, run_concurrently, parse_schema
from cartferry.streaming.view import LiveView

OUTCOME_WINDOW = "10 minutes"
RETRY_MINUTES = 10
RUN_GAP_MINUTES = 30
SLOTS_PER_DAY = 24 * 60 // RETRY_MINUTES


class TargetIdsView(LiveView):
    """Current target id of each record, with counts of successful and failed create requests."""

    source = "api_replies"
    reads = ("reply_id", *RECORD_KEY_COLUMNS, "step", "response_body", "received_at")
    schema = """
        entity string, record_key string, target_id bigint, successes bigint, failures bigint,
        last_reply_at timestamp_ntz"""
    keys = RECORD_KEY_COLUMNS

    def changes(self, stream: DataFrame) -> DataFrame:
        """Aggregate the creation replies per record.

        The target id comes from the successful reply with the highest reply id, so an older
        success that arrives late cannot overwrite it.
        """
        is_success = F.col("target_id").isNotNull()
        return (
            _deduplicate_replies(
                creation_replies(stream),
                *RECORD_KEY_COLUMNS,
                "target_id",
                "received_at",
            )
            .groupBy(*RECORD_KEY_COLUMNS)
            .agg(
                F.max_by("target_id", F.when(is_success, F.col("reply_id"))).alias(
                    "target_id"
                ),
                F.count_if(is_success).alias("successes"),
                F.count_if(~is_success).alias("failures"),
                F.max("received_at").alias("last_reply_at"),
            )
        )


class ReplyOutcomesView(LiveView):
    """Accepted, rejected, unusable and throttled reply counts per entity and 10-minute window."""

    source = "api_replies"
    reads = ("reply_id", "entity", "http_status", "response_body", "received_at")
    schema = """
        entity string, window_start timestamp_ntz, replies bigint, accepted bigint,
        rejected bigint, unusable bigint, throttled bigint"""
    keys = ("entity", "window_start")

    def changes(self, stream: DataFrame) -> DataFrame:
        """Count outcomes per window. Every new reply updates its window, however late it is."""
        outcome = (
            F.when(F.col("target_id").isNotNull(), "accepted")
            .when(F.col("refused"), "rejected")
            .otherwise("unusable")
        )
        outcome_counts = (
            F.count_if(F.col("outcome") == name).alias(name)
            for name in ("accepted", "rejected", "unusable")
        )
        classified_df = with_outcome(stream).withColumn("outcome", outcome)
        return (
            _deduplicate_replies(
                classified_df, "entity", "received_at", "http_status", "outcome"
            )
            .groupBy("entity", F.window("received_at", OUTCOME_WINDOW))
            .agg(
                F.count("*").alias("replies"),
                *outcome_counts,
                F.count_if(F.col("http_status") == THROTTLED).alias("throttled"),
            )
            .withColumn("window_start", F.col("window.start"))
        )


class RetryPairsView(LiveView):
    """Rejected first attempts, each paired with its retry within 10 minutes, if any.

    Rejections and retries are stored partitioned by day, and each micro-batch recomputes the pairs
    for the 10-minute slots it affects. A stream-stream join would match every rejection of a
    record with every retry, and could only report a missing retry by dropping late rows.
    """

    source = "api_replies"
    reads = (
        "reply_id",
        *RECORD_KEY_COLUMNS,
        "attempt",
        "step",
        "response_body",
        "received_at",
    )
    schema = """
        reply_id bigint, entity string, record_key string, retry_reply_id bigint, wait_ms bigint,
        outcome string"""
    keys = ("reply_id",)

    _ATTEMPTS = """
        entity string, record_key string, slot bigint, reply_id bigint, attempt int,
        received_at timestamp_ntz, accepted boolean"""

    def attempts(self, day: int) -> Journal:
        """Return the journal of rejections and retries for the given day."""
        return Journal(self.spark, f"{self.path}/attempts/{day}", self._ATTEMPTS)

    def changes(self, stream: DataFrame) -> DataFrame:
        """Assign rejections and retries to time slots.

        A retry is also assigned to the previous slot, since it may match a rejection there.
        """
        replies_df = creation_replies(
            stream.filter(F.col("entity").isin("customer", "order"))
        )
        slot = _get_time_slot(RETRY_MINUTES)
        slots = F.when(F.col("attempt") == 1, F.array(slot)).otherwise(
            F.array(slot - 1, slot)
        )
        return (
            replies_df.filter("(attempt = 1 AND refused) OR attempt = 2")
            .withColumn("accepted", F.col("target_id").isNotNull())
            .withColumn("slot", F.explode(slots))
            .select(*parse_schema(self._ATTEMPTS).names)
        )

    @short_lived()
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Recompute and upsert the pairs for the slots affected by the batch.

        Only the day partitions of those slots are read, however late a reply arrives.
        """
        incoming_df = materialize(
            batch.distinct().selectExpr("*", f"slot div {SLOTS_PER_DAY} AS day")
        )

        def append_and_read_day(day: int) -> DataFrame:
            journal = self.attempts(day)
            journal.append(incoming_df.filter(F.col("day") == day))
            journal.compact(self.table.compact_after)
            return journal.read()

        if days := [day for (day,) in incoming_df.select("day").distinct().collect()]:
            stored_df = union_all(
                run_concurrently(self.spark, append_and_read_day, days)
            )
            affected_df = incoming_df.select(*RECORD_KEY_COLUMNS, "slot").distinct()
            self.table.upsert(
                _pair_retries(
                    stored_df.join(affected_df, affected_df.columns).distinct()
                ),
                batch_id,
            )


class PushRunsView(LiveView):
    """Delivery runs per entity: sessions of replies with gaps of at most 30 minutes.

    A session window would send all of an entity's replies to one task. Instead, the streaming
    state holds one aggregate per 30-minute slot, which is too short to contain a gap that ends a
    run. Runs are merged from these aggregates: 48 rows per entity and day, regardless of volume.
    """

    source = "api_replies"
    reads = ("reply_id", "entity", "attempt", "step", "received_at")
    _RUNS = """
        entity string, started_at timestamp_ntz, ended_at timestamp_ntz, requests bigint,
        retries bigint, follow_ups bigint"""
    schema = f"{_RUNS}, slot bigint"
    keys = ("entity", "slot")

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.runs = Journal(spark, f"{path}/runs", self._RUNS)

    def changes(self, stream: DataFrame) -> DataFrame:
        """Aggregate replies per entity and 30-minute slot."""
        step = F.col("step")
        return (
            _deduplicate_replies(stream, "entity", "received_at", "step", "attempt")
            .groupBy("entity", _get_time_slot(RUN_GAP_MINUTES).alias("slot"))
            .agg(
                F.min("received_at").alias("started_at"),
                F.max("received_at").alias("ended_at"),
                F.count("*").alias("requests"),
                F.count_if((step == CREATE_STEP) & (F.col("attempt") > 1)).alias(
                    "retries"
                ),
                F.count_if(step > CREATE_STEP).alias("follow_ups"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the slots and rewrite all runs, since a late reply may have merged two runs."""
        super().store(batch, batch_id)
        self.runs.replace(_merge_slots_into_runs(self.table.read()))

    def read(self) -> DataFrame:
        """Return the runs as of the last stored batch."""
        return self.runs.read()


def stream_target_ids(
    spark: SparkSession, source_dir: str, workspace: str | None = None
) -> DataFrame:
    """Backfill the view of target ids and failure counts from logged replies and return it."""
    view = TargetIdsView(
        spark, resolve_output_path(spark, workspace, "live/target_ids")
    )
    return view.backfill(Shop(spark, source_dir).replies)


def stream_reply_outcomes(
    spark: SparkSession, source_dir: str, workspace: str | None = None
) -> DataFrame:
    """Backfill the view of 10-minute outcome counts from logged replies and return it."""
    view = ReplyOutcomesView(
        spark, resolve_output_path(spark, workspace, "live/reply_outcomes")
    )
    return view.backfill(Shop(spark, source_dir).replies)


def stream_retry_pairs(
    spark: SparkSession, source_dir: str, workspace: str | None = None
) -> DataFrame:
    """Backfill the view of rejections and their retries from logged replies and return it."""
    view = RetryPairsView(
        spark, resolve_output_path(spark, workspace, "live/retry_pairs")
    )
    return view.backfill(Shop(spark, source_dir).replies)


def stream_push_runs(
    spark: SparkSession, source_dir: str, workspace: str | None = None
) -> DataFrame:
    """Backfill the view of delivery runs from logged replies and return it."""
    view = PushRunsView(spark, resolve_output_path(spark, workspace, "live/push_runs"))
    return view.backfill(Shop(spark, source_dir).replies)


def _deduplicate_replies(replies_df: DataFrame, *columns: str) -> DataFrame:
    """Select the columns and deduplicate by reply id across batches, keeping only ids in state."""
    return replies_df.select("reply_id", *columns).dropDuplicates(["reply_id"])


def _get_time_slot(minutes: int) -> Column:
    """Return the index of the ``minutes``-long time slot that contains ``received_at``."""
    elapsed_sql = (
        "timestampdiff(MINUTE, TIMESTAMP_NTZ '0001-01-01 00:00:00', received_at)"
    )
    return F.expr(f"{elapsed_sql} div {minutes}")


def _pair_retries(attempts_df: DataFrame) -> DataFrame:
    """Pair each rejection with the next retry by scanning each slot in reverse time order."""
    latest_first_window = (
        Window.partitionBy(*RECORD_KEY_COLUMNS, "slot")
        .orderBy(F.desc("received_at"), F.desc("attempt"), F.desc("reply_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    retry_struct = F.when(
        F.col("attempt") == 2, F.struct("reply_id", "received_at", "accepted")
    )
    within_retry_interval = F.expr(
        f"retry.received_at <= received_at + INTERVAL {RETRY_MINUTES} MINUTES"
    )
    return (
        attempts_df.withColumn(
            "retry", F.last(retry_struct, ignorenulls=True).over(latest_first_window)
        )
        .filter(F.col("attempt") == 1)
        .withColumn("retry", F.when(within_retry_interval, F.col("retry")))
        .selectExpr(
            "reply_id",
            *RECORD_KEY_COLUMNS,
            "retry.reply_id AS retry_reply_id",
            "timestampdiff(MILLISECOND, received_at, retry.received_at) AS wait_ms",
            """CASE WHEN retry IS NULL THEN 'no_retry' WHEN retry.accepted THEN 'recovered'
                ELSE 'failed_again' END AS outcome""",
        )
    )


def _merge_slots_into_runs(slots_df: DataFrame) -> DataFrame:
    entity_window = Window.partitionBy("entity").orderBy("slot")
    gap_cutoff = F.lag("ended_at").over(entity_window) + F.expr(
        f"INTERVAL {RUN_GAP_MINUTES} MINUTES"
    )
    return (
        slots_df.withColumn("after_gap", F.col("started_at") > gap_cutoff)
        .withColumn("run", F.count_if("after_gap").over(entity_window))
        .groupBy("entity", "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(
                F.sum(name).alias(name)
                for name in ("requests", "retries", "follow_ups")
            ),
        )
    )
