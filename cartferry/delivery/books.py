"""State tables derived from API replies: target ids, errors and per-record failure counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.operators.keyed import latest_per_key
from cartferry.operators.replies import (
    RECORD_KEY_COLUMNS,
    failed_records,
    failures,
    ledger_entries,
    target_ids,
)
from cartferry.sources.tables import Journal

LEDGER_SCHEMA = """
    entity string, record_key string, target_id bigint, reply_id bigint, attempt int,
    recorded_at timestamp_ntz"""

ERROR_LOG_SCHEMA = """
    reply_id bigint, entity string, sent_key string, failure string, message string,
    payload string, logged_at timestamp_ntz"""

# Sentinel for ids adopted from the target, which have no reply. Sorts below any real reply id.
ADOPTED_REPLY_ID = -(2**63)


class Ledger:
    """Maps each delivered record's natural key to its id in the target.

    Stored separately from the staging tables, so restaging never loses delivery state.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.journal = Journal(spark, path, LEDGER_SCHEMA)
        self.removed = Journal(
            spark, f"{path}/removed", f"{LEDGER_SCHEMA}, reason string"
        )

    def read(self) -> DataFrame:
        """Return the latest ledger entry for each record."""
        return latest_per_key(self.journal.read(), RECORD_KEY_COLUMNS, "reply_id")

    def ids(self, entity: str) -> DataFrame:
        """Return the ``(record_key, target_id)`` mapping for an entity."""
        return target_ids(self.journal.read(), entity)

    def record(self, replies: DataFrame, *, fresh: bool = False) -> None:
        """Upsert target ids from the replies, skipping replies that are already recorded.

        Set ``fresh`` only if all replies are known to be new; it avoids reading the ledger.
        """
        entries = ledger_entries(replies)
        if not fresh:
            existing = self.journal.read().unionByName(
                self.removed.read().drop("reason")
            )
            latest = existing.groupBy(*RECORD_KEY_COLUMNS).agg(
                F.max("reply_id").alias("_stored")
            )
            entries = entries.join(latest, RECORD_KEY_COLUMNS, "left").filter(
                "_stored IS NULL OR reply_id > _stored"
            )
        self.journal.append(entries)
        self.journal.compact()

    def adopt(self, ids: DataFrame) -> None:
        """Insert ``(entity, record_key, target_id)`` rows for records not yet in the ledger."""
        new_ids = ids.join(
            self.journal.read().select(*RECORD_KEY_COLUMNS),
            RECORD_KEY_COLUMNS,
            "left_anti",
        )
        defaults = {"reply_id": F.lit(ADOPTED_REPLY_ID), "attempt": F.lit(0)}
        self.journal.append(
            new_ids.withColumns(defaults | {"recorded_at": F.localtimestamp()})
        )

    def remove(self, entries: DataFrame, reason: str) -> None:
        """Reset these records to pending. Tombstones stop older replies from restoring an id."""
        if not entries.isEmpty():
            batch = self.removed.append(entries.withColumn("reason", F.lit(reason)))
            removed_keys = self.removed.read([batch]).select(*RECORD_KEY_COLUMNS)
            self.journal.replace(
                self.journal.read().join(removed_keys, RECORD_KEY_COLUMNS, "left_anti")
            )


class ErrorLog:
    """Stores every rejection or unparseable reply along with its request payload."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.journal = Journal(spark, path, ERROR_LOG_SCHEMA)

    def read(self) -> DataFrame:
        """Return one entry per failed reply."""
        return self.journal.read()

    def record(self, replies: DataFrame, *, fresh: bool = False) -> None:
        """Append failed replies, skipping those already logged.

        Set ``fresh`` only if all replies are known to be new; it avoids reading the log.
        """
        entries = failures(replies)
        if not fresh:
            entries = entries.join(
                self.read().select("reply_id"), "reply_id", "left_anti"
            )
        self.journal.append(entries)
        self.journal.compact()


class FailureTracker:
    """Counts failed runs per record and quarantines records that reach ``max_failures``.

    Target outages and rejections resolved by a retry with a repaired payload are not counted.
    """

    def __init__(self, spark: SparkSession, path: str, max_failures: int) -> None:
        if max_failures < 1:
            raise ValueError("a record must be allowed to fail at least once")
        key_schema = "entity string, record_key string"
        self.limit = max_failures
        self.journal = Journal(spark, path, f"{key_schema}, reply_id bigint")
        self.set_aside = Journal(
            spark, f"{path}/set_aside", f"{key_schema}, failures int"
        )

    def counts(self) -> DataFrame:
        """Return ``(entity, record_key, failures)`` for each record with at least one failure."""
        failed_runs = self.journal.read().distinct()
        return failed_runs.groupBy(*RECORD_KEY_COLUMNS).agg(
            F.count("*").cast("int").alias("failures")
        )

    def given_up(self, entity: str) -> DataFrame:
        """Return the ``record_key`` of each quarantined record of the entity."""
        return self.set_aside.read_part("entity", entity).select("record_key")

    def record(self, replies: DataFrame, *, fresh: bool = False) -> None:
        """Record one run's failures. Counts are always deduplicated, so ``fresh`` is ignored."""
        self.journal.append(failed_records(replies))
        exhausted = self.counts().filter(F.col("failures") >= self.limit)
        to_quarantine = exhausted.join(
            self.set_aside.read(), RECORD_KEY_COLUMNS, "left_anti"
        )
        if not to_quarantine.isEmpty():
            self.set_aside.append(to_quarantine)
        for table in (self.journal, self.set_aside):
            table.compact()

    def release(self, keys: DataFrame) -> None:
        """Clear failures and quarantine for these ``(entity, record_key)`` so they are retried."""
        for table in (self.journal, self.set_aside):
            table.replace(
                table.read().join(
                    keys.select(*RECORD_KEY_COLUMNS), RECORD_KEY_COLUMNS, "left_anti"
                )
            )
