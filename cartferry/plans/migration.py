"""Migration orchestration: stage and deliver each entity, then pass its target ids downstream."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Collection
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.delivery.courier import DeliveryRunner
from cartferry.delivery.dry_run import DryRun
from cartferry.delivery.transport import Transport
from cartferry.operators import documents, merging
from cartferry.operators.keyed import union_all
from cartferry.operators.replies import (
    RECORD_KEY_COLUMNS,
    definitive_replies,
    rejected_creations,
)
from cartferry.operators.skew import salted_join
from cartferry.plans import staging
from cartferry.plans.entities import ENTITIES
from cartferry.settings import DEFAULT_SETTINGS, Settings
from cartferry.sources.extracts import SchemaMismatchError, Shop
from cartferry.sources.scratch import materialize, create_scratch_dir, short_lived
from cartferry.sources.tables import (
    Journal,
    MissingTableError,
    Snapshot,
    Tables,
    run_concurrently,
    create_empty_table,
)

log = logging.getLogger(__name__)


class Mode(StrEnum):
    """The migration phases that a run executes."""

    STAGE = "stage"
    DELIVER = "deliver"
    BOTH = "both"


class Migration:
    """Orchestrates the migration of one shop to one target.

    All state is stored under ``workspace``: the staging tables, the replies, the ledger and the
    error log. A new ``Migration`` on the same workspace resumes where the last one stopped. Without
    a workspace a scratch directory is used, which is only suitable for staging and dry runs.
    """

    def __init__(
        self,
        shop: Shop,
        workspace: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.shop = shop
        self.settings = settings
        self._durable = workspace is not None
        self.workspace = workspace or create_scratch_dir(shop.spark, "workspace")
        self.courier = DeliveryRunner(shop.spark, self.workspace, settings.max_failures)
        self.merges = Journal(
            shop.spark, f"{self.workspace}/merges", merging.MERGE_SCHEMA
        )
        self.snapshots = {
            name: Snapshot(
                shop.spark,
                f"{self.workspace}/staging/{name}",
                entity.schemas,
                entity.bucket_by,
            )
            for name, entity in ENTITIES.items()
        }

    @classmethod
    def continuing(
        cls,
        spark: SparkSession,
        source_dir: str,
        workspace: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> Migration:
        """Create a migration that resumes from the earlier deliveries logged in ``api_replies``.

        Their ids are written to the ledger, so those records can be linked to but are never resent.
        """
        migration = cls(Shop(spark, source_dir), workspace, settings)
        migration.courier.ledger.record(migration.shop.replies)
        return migration

    def staged(self, entity: str) -> Tables:
        """Read the entity's staging tables. Raise after a failed staging run to avoid stale data."""
        snapshot = self.snapshots[entity]
        if snapshot.versions.last_write_failed():
            raise MissingTableError(
                f"the last staging of {entity} records failed; stage them again"
            )
        return snapshot.read()

    @short_lived()
    def stage(self, entity: str) -> Tables:
        """Rebuild the entity's staging tables from the source and return the persisted tables.

        Cards and orders are linked to the ids currently in the ledger, so stage and deliver the
        entities in dependency order. Orders take their addresses from the staged customers, which
        are restaged first if they were built from different extracts or settings.
        """
        log.info("staging %s records", entity)
        self.courier.recover()
        build = partial(self._build_tables, entity)
        return self.snapshots[entity].rebuild(build, self._stamp(entity))

    def refresh(self, entity: str) -> Tables:
        """Return the entity's staging tables, rebuilding them only if they are missing or stale."""
        self.courier.recover()
        if not self.snapshots[entity].is_built_from(self._stamp(entity)):
            return self.stage(entity)
        if upstream := ENTITIES[entity].links_to:
            if not self._lacking(entity, self.courier.ledger.ids(upstream)).isEmpty():
                return (
                    self._relink_orders() if entity == "order" else self.stage(entity)
                )
        return self.staged(entity)

    def refresh_all(self, entities: Collection[str] = tuple(ENTITIES)) -> None:
        """Refresh the entities' staging tables, running independent entities concurrently."""
        self.courier.recover()
        chains = (("customer", "order"), ("gift_card",), ("product",))
        chains = ([name for name in chain if name in entities] for chain in chains)
        run_concurrently(
            self.shop.spark,
            lambda chain: [self.refresh(name) for name in chain],
            chains,
        )

    def waiting(self, entity: str, among: DataFrame | None = None) -> DataFrame:
        """Return ``(record_key, linked_key)`` for records that would lose a link if sent now.

        A record is created only once, so a card is blocked on its owner and an order on its cards
        until it is staged with their ids, or they are rejected or excluded from delivery.
        Undelivered dependencies block only if their delivery was started from this workspace or,
        when ``among`` is given, if they are in that selection.
        """
        if not (upstream := ENTITIES[entity].links_to):
            return create_empty_table(self.shop.spark, staging.MISSING_LINKS_SCHEMA)
        blockers = self.courier.ledger.ids(upstream).select("record_key")
        if among is not None or self.courier.has_begun(upstream):
            replies = self.courier.replies.read_part("entity", upstream)
            rejected_keys = definitive_replies(rejected_creations(replies)).select(
                "record_key"
            )
            failed_keys = rejected_keys.union(self.courier.failures.given_up(upstream))
            upstream_keys = self.sendable_keys(upstream, among)
            blockers = blockers.union(
                upstream_keys.join(failed_keys, "record_key", "left_anti")
            )
        return self._lacking(entity, blockers)

    def sendable_keys(self, entity: str, among: DataFrame | None = None) -> DataFrame:
        """Return the ``record_key`` of each staged record that has a document, delivered or not."""
        spec = ENTITIES[entity]
        keys = spec.sendable(self.staged(entity))[spec.root].selectExpr(
            f"{spec.key} record_key"
        )
        return (
            keys
            if among is None
            else keys.join(
                _entity_record_keys(entity, among), "record_key", "left_semi"
            )
        )

    def is_finished(self, entity: str) -> bool:
        """Return whether all of the entity's staged documents are delivered or dead-lettered."""
        terminal_keys = self.courier.settled(entity)
        return (
            self.sendable_keys(entity)
            .join(terminal_keys, "record_key", "left_anti")
            .isEmpty()
        )

    def documents(self, entity: str, tables: Tables | None = None) -> DataFrame:
        """Build the documents for the entity's sendable records, or for those in ``tables``."""
        spec = ENTITIES[entity]
        tables = tables or spec.sendable(self.staged(entity))
        spec.refuse_oversized(tables, self.settings)
        match entity:
            case "customer":
                return documents.customer_documents(tables)
            case "gift_card":
                return documents.gift_card_documents(tables)
            case "order":
                customers = self.staged("customer")["customers"]
                return documents.order_documents(tables, customers, self.settings)
            case _:
                return documents.product_documents(tables)

    def pending(
        self, entity: str, delivered: DataFrame, among: DataFrame | None = None
    ) -> Tables:
        """Return the staging tables without held-back, ``delivered`` or blocked records."""
        spec = ENTITIES[entity]
        tables = spec.sendable(self.staged(entity))
        blocked = self.waiting(entity, among)
        skipped = union_all(keys.select("record_key") for keys in (delivered, blocked))
        if among is None:
            return spec.without(tables, skipped)
        return spec.only(
            tables,
            _entity_record_keys(entity, among).join(skipped, "record_key", "left_anti"),
        )

    def requests(
        self, entity: str, delivered: DataFrame, among: DataFrame | None = None
    ) -> DataFrame:
        """Build the create requests for the entity's ``pending`` records."""
        pending = self.pending(entity, delivered, among)
        return ENTITIES[entity].requests(self.documents(entity, pending))

    def deliver(
        self,
        entity: str,
        transport: Transport,
        max_waves: int | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Send the entity's pending records and follow-up requests; return this run's replies.

        ``among`` limits the delivery to the given ``(entity, record_key)`` pairs.
        """
        self.check_workspace(transport)
        log.info("delivering %s records to %s", entity, transport.target)
        spec = ENTITIES[entity]
        records = spec.sendable(self.staged(entity))[spec.root]
        build_requests = partial(self.requests, entity, among=among)
        replies = self.courier.create(
            entity,
            build_requests,
            transport,
            spec.repair,
            max_waves,
            selective=among is not None,
        )
        if spec.follow_ups:
            build_actions = partial(spec.follow_ups, records)
            replies = replies.unionByName(
                self.courier.follow_up(entity, build_actions, transport)
            )
        return replies

    def check_workspace(self, transport: Transport) -> None:
        """Raise if the transport has side effects but no durable workspace can record them."""
        if transport.has_effects and not self._durable:
            raise ValueError(
                "a real delivery needs a workspace in which to keep its ledger"
            )

    def run(
        self,
        entities: Collection[str] = tuple(ENTITIES),
        mode: Mode | str = Mode.BOTH,
        transport: Transport | None = None,
    ) -> None:
        """Stage and deliver the entities in dependency order, regardless of the order given.

        An entity that fails is not delivered, and its dependents are skipped. The others still
        run, and all failures are raised together at the end. Only a schema mismatch in the
        extracts aborts the run immediately.
        """
        mode = Mode(mode)
        if unknown := set(entities) - set(ENTITIES):
            raise ValueError(
                f"unknown entities {sorted(unknown)}; choose from {list(ENTITIES)}"
            )
        if mode != Mode.STAGE and transport is None:
            raise ValueError("delivering needs a transport")
        failures: dict[str, Exception] = {}
        for entity in (name for name in ENTITIES if name in entities):
            try:
                if failed_deps := [
                    name for name in ENTITIES[entity].needs if name in failures
                ]:
                    raise RuntimeError(
                        f"{entity} records were skipped as {failed_deps} failed"
                    )
                if mode != Mode.DELIVER:
                    self.stage(entity)
                if mode != Mode.STAGE:
                    self.deliver(entity, transport)
            except SchemaMismatchError:
                raise
            except Exception as error:
                log.exception("%s records were not migrated", entity)
                failures[entity] = error
        if failures:
            raise ExceptionGroup(
                f"not migrated: {', '.join(failures)}", list(failures.values())
            )

    def summary(self, entities: Collection[str] = tuple(ENTITIES)) -> DataFrame:
        """Return ``staged``, ``delivered``, ``follow_ups`` and ``linked`` counts per entity.

        ``linked`` counts the references resolved from upstream ids: delivered cards with an owner,
        and order transactions with a card.
        """
        ledger = self.courier.ledger
        follow_ups = (
            self.courier.replies.read().filter("step > 0").select("entity", "endpoint")
        )
        measure_dfs = [
            ledger.read().selectExpr("entity", "'delivered' AS measure"),
            follow_ups.distinct().selectExpr("entity", "'follow_ups' AS measure"),
        ]
        for entity in entities:
            tables = self.staged(entity)
            # An uncounted placeholder row keeps entities with no records in the result.
            dfs_by_measure = {
                "": self.shop.spark.range(1),
                "staged": tables[ENTITIES[entity].root],
            }
            if entity == "gift_card":
                delivered_codes = ledger.ids(entity).selectExpr("record_key AS code")
                cards_with_owner = tables["gift_cards"].filter("user_id IS NOT NULL")
                dfs_by_measure["linked"] = cards_with_owner.join(
                    delivered_codes, "code"
                )
            elif entity == "order":
                dfs_by_measure["linked"] = tables["transactions"].filter(
                    "gift_card_id IS NOT NULL"
                )
            measure_dfs += [
                df.selectExpr(f"'{entity}' AS entity", f"'{measure}' AS measure")
                for measure, df in dfs_by_measure.items()
            ]
        measures = ("staged", "delivered", "follow_ups", "linked")
        return (
            union_all(measure_dfs)
            .filter(F.col("entity").isin(*entities))
            .groupBy("entity")
            .agg(
                *(F.count_if(F.col("measure") == name).alias(name) for name in measures)
            )
        )

    def set_aside(self, entities: Collection[str] = tuple(ENTITIES)) -> DataFrame:
        """Return quarantined, held-back and dead-lettered records with reasons, for manual review."""
        failed = self.courier.failures.set_aside.read().filter(
            F.col("entity").isin(*entities)
        )
        undelivered = failed.join(
            self.courier.ledger.read(), RECORD_KEY_COLUMNS, "left_anti"
        )
        columns = (
            "entity",
            "bigint(NULL) AS source_id",
            "record_key",
            "'keeps_failing' AS reason",
        )
        tables = [undelivered.selectExpr(*columns)]
        for entity in entities:
            staged = self.staged(entity)
            table_names = staged.keys() & {"quarantine", "held_back"}
            tables += [
                staged[name].withColumn("entity", F.lit(entity)) for name in table_names
            ]
        return union_all(tables)

    def _stamp(self, entity: str) -> str:
        """Fingerprint the extracts, settings, email merges, schemas and removals of linked ids."""
        removals = (
            ENTITIES[entity].links_to
            and self.courier.ledger.removed.versions.segments()
        )
        inputs = (
            self.shop.stamp,
            self.settings,
            self.merges.versions.segments(),
            removals,
        )
        return hashlib.sha256(
            repr((inputs, ENTITIES[entity].schemas)).encode()
        ).hexdigest()[:32]

    @short_lived()
    def _relink_orders(self) -> Tables:
        """Backfill new gift card ids into the staged orders without a full recompute."""
        card_ids = self.courier.ledger.ids("gift_card")
        build = partial(
            staging.relinked_orders, self.shop, self.staged("order"), card_ids
        )
        return self.snapshots["order"].rebuild(build, self._stamp("order"))

    def _merged_shop(self, *table_names: str) -> Shop:
        """Return the shop with merged emails in the given tables remapped to their final email."""
        if not self.merges.versions.segments():
            return self.shop

        def remap_table(name: str) -> DataFrame:
            column = merging.EMAIL_COLUMNS[name]
            return materialize(
                merging.remap_emails(self.shop.table(name), column, self.merges.read())
            )

        remapped = run_concurrently(self.shop.spark, remap_table, table_names)
        return self.shop.with_tables(dict(zip(table_names, remapped, strict=True)))

    def _lacking(self, entity: str, upstream_keys: DataFrame) -> DataFrame:
        """Return the entity's missing links that refer to a ``record_key`` in ``upstream_keys``."""
        keys = upstream_keys.selectExpr("record_key AS linked_key")
        return salted_join(
            self.staged(entity)["missing_links"], keys, "linked_key", "left_semi"
        )

    def _build_tables(self, entity: str) -> Tables:
        settings = self.settings
        ledger = self.courier.ledger
        customers = self.snapshots["customer"]
        match entity:
            case "customer":
                shop = self._merged_shop(
                    "shop_orders", "customer_accounts", "email_lists"
                )
                if not customers.exists():
                    return staging.build_customer_tables(shop, settings)
                existing = merging.remap_emails(
                    customers.read()["customers"], "email", self.merges.read()
                )
                return staging.build_customer_tables(shop, settings, existing)
            case "gift_card":
                shop = self._merged_shop("gift_vouchers")
                return staging.build_gift_card_tables(
                    shop, settings, ledger.ids("customer")
                )
            case "order":
                shop = self._merged_shop("shop_orders", "customer_accounts")
                addresses = (
                    self.refresh("customer")["addresses"]
                    if customers.exists()
                    else staging.build_customer_addresses(shop, settings)
                )
                return staging.build_order_tables(
                    shop, settings, addresses, ledger.ids("gift_card")
                )
            case _:
                return staging.build_product_tables(self.shop, settings)


def _entity_record_keys(entity: str, records: DataFrame) -> DataFrame:
    return records.filter(F.col("entity") == entity).select("record_key")


def load_reply_history(shop: Shop, workspace: str | None) -> DataFrame:
    """Load the API replies to earlier deliveries, plus those in the workspace if one is given."""
    if workspace is None:
        return shop.replies
    workspace_replies = DeliveryRunner(shop.spark, workspace).replies.read()
    return shop.replies.union(workspace_replies.select(*shop.replies.columns))


def run_migration(
    spark: SparkSession,
    source_dir: str,
    workspace: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    transport: Transport | None = None,
    entities: Collection[str] = tuple(ENTITIES),
    mode: Mode | str = Mode.BOTH,
) -> DataFrame:
    """Stage and deliver the whole shop, and return a summary per entity.

    Without a transport this is a dry run in which every request is accepted.
    """
    migration = Migration(Shop(spark, source_dir), workspace, settings)
    migration.run(entities, mode, transport or DryRun(validate=False))
    return migration.summary(entities)
