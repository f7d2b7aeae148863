"""Materialized views maintained by streaming queries."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartferry.functions.json import to_json_text
from cartferry.operators.keyed import latest_per_key
from cartferry.sources.extracts import SOURCE_SCHEMAS
from cartferry.sources.files import Folder
from cartferry.sources.scratch import materialize, short_lived
from cartferry.sources.tables import Journal, parse_schema


class HistoryChangedError(ValueError):
    """Raised when an extract conflicts with rows that a view has already ingested."""


class UpsertTable:
    """A keyed, merge-on-read table to which each micro-batch writes only its changed rows.

    Reads return each key's row from the latest batch, so replaying a batch after a crash is
    idempotent. Compaction drops the superseded rows every ``compact_after`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 100,
    ) -> None:
        self.journal = Journal(spark, path, f"{schema}, batch_id bigint")
        self.keys = keys
        self.compact_after = compact_after

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or overwrite the rows, which must be unique by key."""
        self.journal.append(df.withColumn("batch_id", F.lit(batch_id)))
        if len(self.journal.versions.current()) > self.compact_after:
            self.journal.replace(self._latest())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest().drop("batch_id")

    def _latest(self) -> DataFrame:
        return latest_per_key(self.journal.read(), self.keys, "batch_id")


class LiveView(ABC):
    """A materialized view updated incrementally from a stream of one extract's rows.

    ``source`` names the extract, and ``reads`` lists the required columns, id column first.

    The table, the streaming checkpoint and a default inbox for Parquet files are all stored under
    ``path``, so a view can be restarted without losing or duplicating rows. No view sets a
    watermark, because rows can arrive months late and must all be counted.
    """

    source: ClassVar[str]
    reads: ClassVar[Sequence[str]]
    schema: ClassVar[str]
    keys: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.inbox = f"{path}/inbox"
        self.table = UpsertTable(spark, f"{path}/table", self.schema, self.keys)

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Return the stream of rows to store, as emitted in update mode."""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch of ``changes``."""
        self.table.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        """Return the view as of the last stored batch."""
        return self.table.read()

    def start(
        self, stream: DataFrame | None = None, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query on ``stream``, which defaults to the files in the inbox.

        With a trigger interval such as ``every="1 minute"``, the query runs until it is stopped.
        Without one, it processes all available data and then terminates.
        """
        if stream is None:
            reader = self.spark.readStream.schema(SOURCE_SCHEMAS[self.source])
            stream = reader.parquet(self.inbox, recursiveFileLookup=True)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    @short_lived()
    def backfill(self, history_df: DataFrame, slices: int = 3) -> DataFrame:
        """Ingest historical rows via the inbox, so live files can follow, and return the view.

        Only rows missing from the inbox are ingested, so later extracts load incrementally. Rows
        are loaded in slices, with the query restarting from its checkpoint for each one, so an
        interrupted backfill reprocesses at most one slice. Ingested rows cannot be retracted, so
        a row whose values have since changed raises ``HistoryChangedError``.
        """
        inbox = Folder(self.spark, self.inbox)
        history_df = history_df.to(parse_schema(SOURCE_SCHEMAS[self.source])).select(
            *self.reads
        )
        if inbox.find("[^_.]*"):
            history_df = self._unseen(history_df)
            if history_df.isEmpty():
                self.start().awaitTermination()
                return self.read()
        slice_col = F.pmod(F.xxhash64(self.reads[0]), F.lit(slices))
        for slice_index in range(slices):
            slice_df = history_df.filter(slice_col == slice_index)
            inbox.publish(f"backfill-{uuid.uuid4().hex}", slice_df.write.parquet)
            self.start().awaitTermination()
        return self.read()

    def _unseen(self, history_df: DataFrame) -> DataFrame:
        """Return the rows whose id is not in the inbox, raising if any other row has changed."""
        id_column = self.reads[0]
        row_hash = F.xxhash64(to_json_text(F.struct(*self.reads)), *self.reads)
        reader = self.spark.read.schema(SOURCE_SCHEMAS[self.source])
        inbox_df = reader.parquet(self.inbox, recursiveFileLookup=True)
        seen_df = inbox_df.groupBy(id_column).agg(F.min(row_hash).alias("_seen"))
        diff_df = history_df.join(seen_df, id_column, "left").filter(
            ~row_hash.eqNullSafe(F.col("_seen"))
        )
        diff_df = materialize(diff_df)
        if changed_row := diff_df.filter(F.col("_seen").isNotNull()).first():
            raise HistoryChangedError(
                f"{self.source} row {changed_row[id_column]} has changed since the view in {self.path}"
                " took it in; build the view anew in another folder"
            )
        return diff_df.drop("_seen")
