"""Tests for batched delivery: a failure at any point must not lose records or resend persisted ones."""

from __future__ import annotations

import shutil
from types import SimpleNamespace

import pytest

from cartferry import HttpTransport
from cartferry.delivery.books import ErrorLog, Ledger
from cartferry.delivery.courier import DeliveryRunner, TargetUnavailableError
from cartferry.delivery.sender import MAX_OUTAGES, send_requests
from cartferry.delivery.transport import Reply
from cartferry.plans.entities import CUSTOMER, PRODUCT
from tests.support import make_recording_transport, collect_sorted_rows

KEYS = list("abcdef")


@pytest.fixture
def requests(frame):
    documents_df = frame(
        "record_key string, body string", [{"record_key": key} for key in KEYS]
    )
    return lambda delivered_df: CUSTOMER.requests(
        documents_df.join(delivered_df, "record_key", "left_anti")
    )


@pytest.fixture
def restart(spark, workspace):
    """Return a factory that simulates a restart by creating a runner with only persisted state."""
    return lambda: DeliveryRunner(spark, workspace)


def test_delivery_aborts_after_repeated_auth_failures(spark, restart, tmp_path):
    documents_df = spark.range(50).selectExpr(
        "string(id) AS record_key", "'{}' AS body"
    )
    transport, get_sent_requests = make_recording_transport(
        tmp_path / "calls", lambda _: Reply(401, '{"errors":"Log in"}')
    )
    with pytest.raises(TargetUnavailableError):
        restart().create(
            "customer", lambda _: CUSTOMER.requests(documents_df), transport
        )
    assert len(get_sent_requests()) == MAX_OUTAGES


def test_delivery_aborts_on_outage_during_retries(restart, requests, tmp_path):
    def respond(request):
        return Reply(422 if request.attempt == 1 else 503, '{"errors":"no"}')

    def add_retry_body(replies_df):
        return replies_df.withColumn("retry_body", replies_df.request_body)

    with pytest.raises(TargetUnavailableError):
        restart().create(
            "customer",
            requests,
            make_recording_transport(tmp_path / "calls", respond)[0],
            add_retry_body,
        )


def test_http_delivery_rejects_speculative_execution():
    stub_df = SimpleNamespace(
        sparkSession=SimpleNamespace(conf={"spark.speculation": "true"})
    )
    with pytest.raises(RuntimeError, match="speculation"):
        send_requests(stub_df, HttpTransport("https://target.example"))


def make_reply(reply_id: int, key: str, body: str) -> dict:
    request_fields = {"entity": "order", "record_key": key, "step": 0, "attempt": 1}
    return request_fields | {"reply_id": reply_id, "response_body": body}


def test_ledger_keeps_latest_id_regardless_of_batch_order(spark, frame, workspace):
    ledger = Ledger(spark, workspace)
    first_batch = [
        make_reply(5, "A", '{"order":{"id":50}}'),
        make_reply(1, "B", '{"order":{"id":10}}'),
    ]
    second_batch = [
        make_reply(2, "A", '{"order":{"id":20}}'),
        make_reply(9, "A", '{"errors":"late"}'),
        make_reply(3, "B", '{"order":{"id":30}}'),
    ]
    for batch in (first_batch, second_batch, first_batch + second_batch):
        ledger.record(frame("api_replies", batch))
    assert collect_sorted_rows(ledger.ids("order")) == [("A", 50), ("B", 30)]
    assert ledger.journal.read().count() == 3


def test_error_log_deduplicates_replies(spark, frame, workspace):
    error_log = ErrorLog(spark, workspace)
    batch = [make_reply(1, "A", '{"errors":"no"}')] * 2
    for replies in (batch, [], [*batch, make_reply(2, "A", "<html>")]):
        error_log.record(frame("api_replies", replies))
    assert collect_sorted_rows(error_log.read(), "reply_id", "message") == [
        (1, '"no"'),
        (2, "<html>"),
    ]
