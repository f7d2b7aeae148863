"""Resumable delivery in waves (batches), persisting each wave's replies before sending the next.

The persisted replies are the source of truth. The state tables are derived from them, many waves
per commit; a cursor tracks progress, and committed replies are compacted. A crashed run loses at
most the replies of the in-flight wave. Those requests are resent with the same
idempotency keys.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartferry.delivery.books import ErrorLog, FailureTracker, Ledger
from cartferry.delivery.sender import REPLY_SCHEMA, send_requests
from cartferry.delivery.transport import Transport
from cartferry.operators.ranking import with_rank
from cartferry.operators.replies import (
    successful_replies,
    created_ids,
    ledger_entries,
    rejected_creations,
)
from cartferry.settings import DEFAULT_SETTINGS
from cartferry.sources.files import Folder
from cartferry.sources.layouts import COMPRESSION_OPTIONS
from cartferry.sources.scratch import materialize, short_lived
from cartferry.sources.tables import Journal, run_concurrently

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

# Number of waves between state table commits during a long delivery.
WAVES_PER_COMMIT = 64

# Metrics observed while a wave's replies are written.
WAVE_COUNTS = (
    "count_if(succeeded) AS successes",
    "count_if(NOT succeeded) AS failures",
    "count_if(outage) AS outages",
)


class WrongTargetError(RuntimeError):
    """The state tables belong to a different shop than the transport's target."""


class TargetUnavailableError(RuntimeError):
    """Delivery was aborted because the target stopped responding; retry later."""


class DeliveryRunner:
    """Delivers requests and stores the replies and state tables under one path.

    If a request fails but the health probe gets a response, the failure counts against the record
    and delivery continues. If the probe also fails, ``TargetUnavailableError`` is raised after the
    current wave. Neither outcome depends on the other records in the wave.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_failures: int = DEFAULT_SETTINGS.max_failures,
    ) -> None:
        self.spark = spark
        self.replies = Journal(
            spark, f"{path}/replies", REPLY_SCHEMA, **COMPRESSION_OPTIONS
        )
        self.update_replies = Journal(
            spark, f"{path}/update_replies", REPLY_SCHEMA, **COMPRESSION_OPTIONS
        )
        self.removal_replies = Journal(spark, f"{path}/removal_replies", REPLY_SCHEMA)
        self.ledger = Ledger(spark, f"{path}/ledger")
        self.error_log = ErrorLog(spark, f"{path}/error_log")
        self.failures = FailureTracker(spark, f"{path}/failures", max_failures)
        self._targets = Folder(spark, f"{path}/target")
        self._begun = Folder(spark, f"{path}/begun")

    @short_lived()
    def create(
        self,
        entity: str,
        build_requests: Transform,
        transport: Transport,
        repair: Transform | None = None,
        max_waves: int | None = None,
        selective: bool = False,
    ) -> DataFrame:
        """Create the records that are not in the ledger, and return this run's replies.

        ``build_requests`` receives the ``record_key`` of delivered and quarantined records, and
        returns requests for all remaining records, or a subset if ``selective`` is set.
        ``repair`` selects the rejections to retry once and supplies their ``retry_body``.
        ``max_waves`` limits the run, e.g. to inspect the first wave in the target.
        """
        self.open_books(transport)
        if not selective and not self.has_begun(entity):
            self._begun.touch(entity)
        pending = build_requests(self.settled(entity))
        waves = itertools.islice(
            _split_into_waves(pending, transport.wave_size), max_waves
        )
        build_retries = _build_retry_transform(repair, "post")
        return self._send(
            self.replies, entity, waves, transport, build_retries, one_step=True
        )

    @short_lived()
    def update(
        self,
        entity: str,
        requests: DataFrame,
        transport: Transport,
        repair: Transform | None = None,
    ) -> DataFrame:
        """Update the entity's records by target id, and return this run's replies.

        Update replies are stored separately from create replies and never written to the ledger.
        """
        self.open_books(transport)
        waves = _split_into_waves(requests, transport.wave_size)
        build_retries = _build_retry_transform(repair, "put")
        return self._send(
            self.update_replies, entity, waves, transport, build_retries, one_step=True
        )

    @short_lived()
    def follow_up(
        self, entity: str, build_actions: Transform, transport: Transport
    ) -> DataFrame:
        """Send follow-ups for records created from this workspace, and return this run's replies.

        ``build_actions`` receives their ``(record_key, target_id)`` and returns the required
        actions. Actions that already succeeded are skipped, so an interrupted run can be resumed.
        """
        self.open_books(transport)
        replies = self.replies.read_part("entity", entity)
        removed = self.ledger.removed.read_part("entity", entity)
        ids = created_ids(replies, entity).join(
            removed, ["record_key", "target_id"], "left_anti"
        )
        pending = build_actions(ids).join(
            _successful_follow_ups(replies), "endpoint", "left_anti"
        )
        return self._act(self.replies, entity, pending, transport)

    @short_lived()
    def act(self, entity: str, actions: DataFrame, transport: Transport) -> DataFrame:
        """Send all given follow-ups, regardless of record origin, and return the replies."""
        self.open_books(transport)
        return self._act(self.replies, entity, actions, transport)

    @short_lived()
    def remove(
        self, entity: str, requests: DataFrame, transport: Transport
    ) -> DataFrame:
        """Send removal requests to the target. Their replies are never written to the ledger."""
        self.open_books(transport)
        waves = _split_into_waves(requests, transport.wave_size)
        return self._send(self.removal_replies, entity, waves, transport)

    @short_lived()
    def follow_up_updates(
        self, entity: str, build_actions: Transform, transport: Transport
    ) -> DataFrame:
        """Like ``follow_up``, for records not followed up since their last successful update."""
        self.open_books(transport)
        replies = self.update_replies.read_part("entity", entity)
        last_actions = (
            _successful_follow_ups(replies)
            .groupBy("record_key")
            .agg(F.max("reply_id").alias("acted"))
        )
        updated = ledger_entries(replies).join(last_actions, "record_key", "left")
        pending_ids = updated.filter("acted IS NULL OR acted < reply_id")
        pending = build_actions(pending_ids.select("record_key", "target_id"))
        return self._act(self.update_replies, entity, pending, transport)

    def settled(self, entity: str) -> DataFrame:
        """Return the ``record_key`` of delivered and quarantined records, which are not resent."""
        return (
            self.ledger.ids(entity)
            .select("record_key")
            .union(self.failures.given_up(entity))
        )

    def has_begun(self, entity: str) -> bool:
        """Return whether a non-selective delivery of the entity ever started in this workspace."""
        return bool(self._begun.find(entity))

    def recover(self) -> None:
        """Apply replies that a crashed run persisted but did not commit to the state tables."""
        for journal in (self.replies, self.update_replies, self.removal_replies):
            self._book(journal, fresh=False)

    def open_books(self, transport: Transport) -> None:
        """Validate that the state tables belong to this target, and bring them up to date."""
        targets = self._targets.find("*")
        if not targets:
            self._targets.touch(transport.target)
        elif targets != [transport.target]:
            raise WrongTargetError(
                f"these books are kept for {targets[0]}, not {transport.target}"
            )
        self.recover()

    def _book(self, journal: Journal, *, fresh: bool, failed: bool = True) -> None:
        if not (backlog := journal.versions.backlog()):
            return
        replies = journal.read_from(backlog.start)
        state_tables = [self.error_log]
        if journal is self.replies:
            state_tables += [self.ledger, self.failures] if failed else [self.ledger]
        run_concurrently(
            self.spark, lambda table: table.record(replies, fresh=fresh), state_tables
        )
        journal.versions.advance(backlog[-1])
        journal.compact()

    def _act(
        self, journal: Journal, entity: str, actions: DataFrame, transport: Transport
    ) -> DataFrame:
        requests = actions.selectExpr(
            "entity",
            "record_key",
            "1 AS attempt",
            "step",
            "'post' AS method",
            "endpoint",
            "CASE WHEN reason IS NOT NULL THEN to_json(struct(reason)) END AS body",
            "record_key AS send_order",
        )
        return self._send(
            journal, entity, _split_into_waves(requests, transport.wave_size), transport
        )

    def _send(
        self,
        journal: Journal,
        entity: str,
        waves: Iterable[DataFrame],
        transport: Transport,
        build_retries: Transform | None = None,
        *,
        one_step: bool = False,
    ) -> DataFrame:
        """Send each wave without listing or reading the output of earlier waves."""
        start_version = journal.versions.cursor() + 1
        unresolved = 0

        def send_and_store(requests: DataFrame) -> tuple[str, dict]:
            metrics = Observation()
            replies = send_requests(requests, transport, one_step=one_step)
            batch = journal.append(
                replies.observe(metrics, *map(F.expr, WAVE_COUNTS)), part=entity
            )
            if metrics.get["outages"]:
                raise TargetUnavailableError(
                    f"{transport.target} answered neither a request nor the probe"
                )
            return batch, metrics.get

        try:
            for wave_number, wave in enumerate(waves, start=1):
                batch, counts = send_and_store(wave)
                unresolved += counts["failures"]
                if build_retries and counts["failures"]:
                    if not rejected_creations(
                        replies := journal.read([batch])
                    ).isEmpty():
                        unresolved -= send_and_store(build_retries(replies))[1][
                            "successes"
                        ]
                log.info("wave %d is stored: %s", wave_number, counts)
                if wave_number % WAVES_PER_COMMIT == 0:
                    self._book(journal, fresh=True, failed=unresolved > 0)
                    unresolved = 0
        except Exception:
            self._book(journal, fresh=False)
            raise
        self._book(journal, fresh=True, failed=unresolved > 0)
        return journal.read_from(start_version)


def _split_into_waves(
    requests: DataFrame, wave_size: int | None
) -> Iterator[DataFrame]:
    """Yield the requests for ``wave_size`` records at a time, in send order.

    Only the keys are ranked. Request bodies are written once, partitioned by wave.
    """
    keys = requests.select("entity", "record_key", "send_order").distinct()
    if (
        wave_size is None
        or (record_count := (keys := materialize(keys)).count()) <= wave_size
    ):
        yield requests
        return
    ranked = with_rank(keys, "rank", "entity", ["send_order", "record_key"])
    assignments = ranked.selectExpr(
        "record_key", f"(rank - 1) div {wave_size:d} AS wave"
    )
    partitioned = materialize(
        requests.join(assignments, "record_key").repartition("wave"), "wave"
    )
    for wave_index in range(math.ceil(record_count / wave_size)):
        yield partitioned.filter(F.col("wave") == wave_index)


def _build_retry_transform(repair: Transform | None, method: str) -> Transform | None:
    """Return a transform from replies to retry requests, or None if ``repair`` is None."""

    def build_retries(replies: DataFrame) -> DataFrame:
        return repair(replies).selectExpr(
            "entity",
            "record_key",
            "attempt + 1 AS attempt",
            "step",
            f"'{method}' AS method",
            "endpoint",
            "retry_body AS body",
            "reply_id AS send_order",
        )

    return repair and build_retries


def _successful_follow_ups(replies: DataFrame) -> DataFrame:
    """Return the replies to follow-up requests that succeeded."""
    return successful_replies(replies.filter("step > 0"))
