"""Call the target API from the executors."""

from __future__ import annotations

import itertools
import json
import time
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cartferry import delivery
from cartferry.delivery.transport import Reply, Request, Transport
from cartferry.operators.replies import (
    CREATE_STEP,
    FIRST_SERVER_ERROR,
    UNPROCESSED_STATUSES,
)
from cartferry.sources.extracts import SOURCE_SCHEMAS
from cartferry.sources.sizes import has_small_input, get_shuffle_partitions
from cartferry.sources.tables import parse_schema

# Serialize this package with each task so the executors do not need the library installed.
cloudpickle.register_pickle_by_value(delivery)

# ``outage`` is true when neither the request nor the health probe got a usable reply.
REPLY_SCHEMA = f"{SOURCE_SCHEMAS['api_replies']}, succeeded boolean, outage boolean"

# Circuit breaker: after this many consecutive outages, a task defers the rest of its wave to the
# next run.
MAX_OUTAGES = 10


def send_requests(
    requests: DataFrame, transport: Transport, *, one_step: bool = False
) -> DataFrame:
    """Send the requests and return the ``api_replies`` columns plus ``succeeded`` and ``outage``.

    Evaluating the result triggers the API calls, so write it exactly once and read it back. Each
    task sends in ``send_order``. A record's steps run in order within one partition, and a failed
    step skips the remaining ones. Set ``one_step`` only if every record has a single step; a
    transport with no concurrency or wave size limit can then be called without a shuffle.
    Reply ids increment from the current time in nanoseconds, more slowly than the clock advances,
    so they are unique and increasing per record without requiring a lookup.
    """
    speculation_enabled = (
        requests.sparkSession.conf.get("spark.speculation", "false").lower() == "true"
    )
    if speculation_enabled and transport.has_effects:
        raise RuntimeError(
            "turn spark.speculation off: a speculative task would send twice"
        )
    schema = parse_schema(REPLY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    max_tasks = transport.senders or get_shuffle_partitions(requests)
    base_reply_id = time.time_ns()

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reply_ids = itertools.count(
            base_reply_id + TaskContext.get().partitionId(), max_tasks
        )
        last_reply, outages = None, 0
        for batch in batches:
            replies = []
            for request in map(
                Request, *(column.to_pylist() for column in batch.columns)
            ):
                if outages < MAX_OUTAGES and not (
                    last_reply and _is_blocked_by_failure(last_reply, request)
                ):
                    replies.append(
                        last_reply := _execute_request(
                            transport, request, next(reply_ids)
                        )
                    )
                    outages = outages + 1 if last_reply["outage"] else 0
            yield pa.RecordBatch.from_pylist(replies, arrow_schema)

    requests = transport.prepare(requests)
    if transport.senders:
        partitioned = requests.repartition(transport.senders, "record_key")
    elif one_step and transport.wave_size is None and not has_small_input(requests):
        partitioned = requests.coalesce(max_tasks)
    else:
        partitioned = requests.repartition("record_key")
    return (
        partitioned.sortWithinPartitions("send_order", "record_key", "step")
        .select(*Request._fields)
        .mapInArrow(send_partition, schema)
    )


def _is_blocked_by_failure(last_reply: dict, request: Request) -> bool:
    is_later_step = (
        last_reply["record_key"] == request.record_key
        and last_reply["step"] < request.step
    )
    return is_later_step and not last_reply["succeeded"]


def _call_transport(transport: Transport, request: Request) -> Reply:
    try:
        return transport(request)
    except Exception as error:
        # Failing the task would make Spark retry it and resend its requests, so leave the record
        # pending instead. Omit the error message because it may contain credentials.
        return Reply(None, f"no reply: {type(error).__name__}")


def _classify_reply(request: Request, reply: Reply) -> bool | None:
    """Return True on success, False on rejection, else None, matching the state tables' rules."""
    try:
        body = json.loads(reply.body)
        errors = body.get("errors")
        if errors and isinstance(errors, str | list | dict):
            is_target_error = (
                reply.status in UNPROCESSED_STATUSES
                or (reply.status or 0) >= FIRST_SERVER_ERROR
            )
            return None if is_target_error else False
        return (
            request.step != CREATE_STEP
            or type(body[request.entity]["id"]) is int
            or None
        )
    except (TypeError, ValueError, AttributeError, KeyError, RecursionError):
        return None


def _execute_request(transport: Transport, request: Request, reply_id: int) -> dict:
    reply = _call_transport(transport, request)
    probe = transport.probe
    outcome = _classify_reply(request, reply)
    return {
        "reply_id": reply_id,
        "entity": request.entity,
        "record_key": request.record_key,
        "attempt": request.attempt,
        "step": request.step,
        "endpoint": request.endpoint,
        "http_status": reply.status,
        "request_body": request.body,
        "response_body": reply.body,
        "received_at": datetime.now(UTC).replace(tzinfo=None),
        "succeeded": bool(outcome),
        "outage": outcome is None
        and _classify_reply(probe, _call_transport(transport, probe)) is None,
    }
