"""Tests for streaming views with restarts, duplicates and late-arriving data."""

from __future__ import annotations

import shutil
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cartferry import Shop
from cartferry.sources.extracts import SOURCE_SCHEMAS
from cartferry.sources.tables import Journal, get_table_path
from cartferry.streaming.replies import (
    PushRunsView,
    ReplyOutcomesView,
    RetryPairsView,
    TargetIdsView,
)
from cartferry.streaming.trading import CustomersView, OrderStatusView
from cartferry.streaming.view import HistoryChangedError, LiveView, UpsertTable
from tests.support import make_arrow_table, collect_sorted_rows

NOON = datetime(2025, 1, 6, 12)


def minutes_after_noon(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def make_reply(
    reply_id: int, minutes: float, new_id: int | None = None, **columns
) -> dict:
    body = '{"errors":"no"}' if new_id is None else f'{{"order":{{"id":{new_id}}}}}'
    base_reply = {
        "reply_id": reply_id,
        "entity": "order",
        "record_key": "N1",
        "step": 0,
        "attempt": 1,
    }
    return (
        base_reply
        | {"received_at": minutes_after_noon(minutes), "response_body": body}
        | columns
    )


def write_input_file(view: LiveView, *rows: dict) -> None:
    Path(view.inbox).mkdir(parents=True, exist_ok=True)
    table = make_arrow_table(SOURCE_SCHEMAS[view.source], list(rows))
    temp_path = Path(view.inbox, "_landing")
    pq.write_table(table, temp_path)
    temp_path.rename(temp_path.with_name(f"{uuid.uuid4()}.parquet"))


def process_batch(view: LiveView, *rows: dict) -> list[tuple]:
    """Write an input file, process all data since the checkpoint, and return the view's rows."""
    write_input_file(view, *rows)
    view.start().awaitTermination()
    return collect_sorted_rows(view.read())


def test_late_older_success_and_duplicate_reply_do_not_change_target_id(
    spark, workspace
):
    process_batch(
        TargetIdsView(spark, workspace), make_reply(5, 0, new_id=50), make_reply(6, 1)
    )
    rows = process_batch(
        TargetIdsView(spark, workspace),
        make_reply(2, -5000, new_id=20),
        make_reply(6, 1),
    )
    assert rows == [("order", "N1", 50, 2, 1, minutes_after_noon(1))]


def test_batch_written_before_crash_is_counted_exactly_once(spark, workspace):
    class CrashAfterWriteView(ReplyOutcomesView):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            raise OSError("lost after the write")

    process_batch(ReplyOutcomesView(spark, workspace), make_reply(1, 0, new_id=1))
    with pytest.raises(StreamingQueryException):
        process_batch(
            CrashAfterWriteView(spark, workspace), make_reply(2, 9.999, http_status=429)
        )
    assert process_batch(
        ReplyOutcomesView(spark, workspace), make_reply(3, 10, response_body=None)
    ) == [
        ("order", minutes_after_noon(0), 2, 1, 1, 0, 1),
        ("order", minutes_after_noon(10), 1, 0, 0, 1, 0),
    ]


def test_retries_match_rejections_regardless_of_arrival_order(spark, workspace):
    view = RetryPairsView(spark, workspace)
    assert process_batch(
        view, make_reply(9, 15, new_id=1, attempt=2), make_reply(1, 4.99)
    ) == [(1, "order", "N1", None, None, "no_retry")]
    assert process_batch(view, make_reply(2, 5), make_reply(3, 6))[1:] == [
        (2, "order", "N1", 9, 600_000, "recovered"),
        (3, "order", "N1", 9, 540_000, "recovered"),
    ]
    assert process_batch(
        view, make_reply(8, 5, attempt=2), make_reply(7, 5, attempt=2), make_reply(2, 5)
    ) == [
        (1, "order", "N1", 7, 600, "failed_again"),
        (2, "order", "N1", 7, 0, "failed_again"),
        (3, "order", "N1", 9, 540_000, "recovered"),
    ]


def test_late_reply_merges_adjacent_push_runs(spark, workspace):
    view = PushRunsView(spark, workspace)
    assert (
        len(
            process_batch(
                view, make_reply(1, 0), make_reply(2, 60, step=1), make_reply(3, 90.001)
            )
        )
        == 3
    )
    assert process_batch(view, make_reply(4, 30, attempt=2)) == [
        ("order", minutes_after_noon(0), minutes_after_noon(60), 3, 1, 1),
        ("order", minutes_after_noon(90.001), minutes_after_noon(90.001), 1, 0, 0),
    ]


def test_customer_appears_with_full_history_after_first_qualifying_order(
    spark, shop_with, workspace
):
    groups = [{"lookup_id": 1, "kind": "customer_group", "code": "A Non-Profit"}]
    view = CustomersView(Shop(spark, shop_with(shop_lookups=groups)), workspace)
    order = {
        "entity_id": 1,
        "customer_email": "A@mail.example",
        "created_at": minutes_after_noon(0),
    }
    assert process_batch(view, order) == []
    assert process_batch(
        view,
        order
        | {
            "entity_id": 2,
            "customer_group_id": 1,
            "created_at": minutes_after_noon(-9),
        },
    ) == [("a@mail.example", 1, 1, 2, minutes_after_noon(-9), minutes_after_noon(0))]


def test_backfill_is_idempotent_and_streaming_continues_from_it(
    spark, frame, workspace
):
    paid_invoice = {
        "activity_id": 1,
        "order_id": 7,
        "kind": "invoice",
        "invoice_state": 2,
    }
    history_df = frame(
        "order_activity", [paid_invoice | {"updated_at": minutes_after_noon(5)}]
    )
    view = OrderStatusView(spark, workspace)
    for _ in range(2):
        assert collect_sorted_rows(view.backfill(history_df, slices=2)) == [
            (7, 1, 0, "paid", None)
        ]
    shipment = {
        "activity_id": 2,
        "order_id": 7,
        "kind": "shipment",
        "updated_at": minutes_after_noon(0),
    }
    query = view.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_input_file(view, shipment)
        # The first call may return after a file listing that started before the new file existed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(view.read()) == [
        (7, 1, 1, "paid", minutes_after_noon(5))
    ]


def test_backfill_can_be_retried_after_failed_slice_write(spark, frame, workspace):
    rows = [
        {"activity_id": activity_id, "order_id": 7, "kind": "shipment"}
        for activity_id in range(20)
    ]
    history_df = frame("order_activity", rows)
    failing_expr = F.expr("if(activity_id = 13, raise_error('source lost'), kind)")
    view = OrderStatusView(spark, workspace)
    with pytest.raises(Exception, match="source lost"):
        view.backfill(
            history_df.repartition(4).withColumn("kind", failing_expr), slices=2
        )
    assert collect_sorted_rows(view.backfill(history_df, slices=2)) == [
        (7, 0, 20, None, None)
    ]


def test_compaction_keeps_only_latest_row_per_key(spark, workspace):
    table = UpsertTable(
        spark, workspace, "id bigint, value int", ["id"], compact_after=2
    )
    for batch_id in range(3):
        table.upsert(
            spark.range(batch_id, 3).selectExpr("id", f"{batch_id} AS value"), batch_id
        )
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 1), (2, 2)]
    assert table.journal.read().count() == 3


def test_backfill_appends_new_rows_and_rejects_changed_history(spark, frame, workspace):
    first_row, second_row = (
        {"activity_id": i, "order_id": i, "kind": "shipment"} for i in (1, 2)
    )
    view = OrderStatusView(spark, workspace)
    view.backfill(frame("order_activity", [first_row]), slices=1)
    updated_df = view.backfill(
        frame("order_activity", [first_row, second_row]), slices=1
    )
    assert collect_sorted_rows(updated_df, "order_id", "shipment_count") == [
        (1, 1),
        (2, 1),
    ]
    with pytest.raises(HistoryChangedError, match="row 2"):
        view.backfill(
            frame("order_activity", [first_row, second_row | {"kind": "invoice"}])
        )


def test_view_ignores_uncommitted_batches(spark, frame, workspace, tmp_path):
    journal = Journal(spark, workspace, SOURCE_SCHEMAS["api_replies"])
    journal.append(frame("api_replies", [make_reply(1, 0, new_id=10)]))
    uncommitted_df = frame("api_replies", [make_reply(2, 1, new_id=-1)])
    uncommitted_df.write.parquet(get_table_path(journal.versions.start(), "rows"))
    with pytest.raises(Exception, match="lost"):
        journal.append(
            uncommitted_df.union(
                uncommitted_df.withColumn(
                    "entity", F.raise_error("lost").cast("string")
                )
            )
        )
    view = TargetIdsView(spark, str(tmp_path / "view"))
    view.start(journal.stream()).awaitTermination()
    assert collect_sorted_rows(view.read(), "target_id", "successes") == [(10, 1)]


def test_resumed_view_processes_rows_exactly_once_after_compaction_and_expiry(
    spark, frame, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr("cartferry.sources.tables.FAN_IN", 3)
    journal = Journal(spark, workspace, SOURCE_SCHEMAS["api_replies"])
    view = TargetIdsView(spark, str(tmp_path / "view"))
    for i in range(4):
        journal.append(frame("api_replies", [make_reply(i, i, new_id=10 + i)]))
        journal.compact()
        if i == 0:
            view.start(journal.stream()).awaitTermination()
    assert len(expired_dirs := journal.versions.obsolete()) == 3
    for version_dir in expired_dirs:
        shutil.rmtree(version_dir)
    view.start(journal.stream()).awaitTermination()
    assert collect_sorted_rows(view.read(), "target_id", "successes") == [(13, 4)]


def test_late_reply_reads_only_its_daily_attempts_partition(
    spark, workspace, monkeypatch
):
    minutes_per_day = 24 * 60
    view = RetryPairsView(spark, workspace)
    view.table.compact_after = 1
    process_batch(view, *(make_reply(day, day * minutes_per_day) for day in range(4)))
    accessed_days, get_attempts = [], view.attempts
    monkeypatch.setattr(
        view, "attempts", lambda day: accessed_days.append(day) or get_attempts(day)
    )
    rows = process_batch(
        view,
        make_reply(8, 1, new_id=1, attempt=2),
        make_reply(9, 3 * minutes_per_day + 1, attempt=2),
    )
    assert [row[-1] for row in rows] == [
        "recovered",
        "no_retry",
        "no_retry",
        "failed_again",
    ]
    assert [len(get_attempts(day).versions.current()) for day in accessed_days] == [
        1,
        1,
    ]
