"""Definitions of the four migrated entities: their staging tables, requests and follow-up actions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.operators import follow_ups, repairs, sizing
from cartferry.operators.ranking import with_rank
from cartferry.operators.replies import CREATE_STEP
from cartferry.operators.skew import bloom_filter_join
from cartferry.plans import staging
from cartferry.settings import Settings
from cartferry.sources.scratch import materialize_bucketed, materialize
from cartferry.sources.sizes import has_small_input
from cartferry.sources.tables import Tables


@dataclass(frozen=True)
class Entity:
    """Staging and delivery configuration for one record type.

    ``root`` is the staging table with one row per record and ``key`` is its natural key. Child
    tables reference their parent by ``child_key``, and ``held_back`` references it by ``source_id``.
    ``needs`` lists the upstream entities whose staging tables or target ids this one depends on, and
    ``links_to`` is the entity whose target ids its documents contain. ``send_order`` is a SQL
    expression over the root table and its ``record_key``. ``sizes`` estimates document sizes for
    entities with unbounded arrays.
    Tables bucketed by ``bucket_by`` are filtered, sized and nested without being shuffled.
    """

    name: str
    schemas: Mapping[str, str]
    root: str
    key: str
    child_key: str
    send_order: str
    source_id: str = "source_id"
    needs: tuple[str, ...] = ()
    links_to: str | None = None
    bucket_by: str | None = None
    sizes: Callable[[Tables], DataFrame] | None = None
    repair: Callable[[DataFrame], DataFrame] | None = None
    follow_ups: Callable[[DataFrame, DataFrame], DataFrame] | None = None

    def sendable(self, staged: Tables) -> Tables:
        """Return the staged tables with ``held_back`` records removed from the root table."""
        if "held_back" not in staged:
            return staged
        excluded_ids = staged["held_back"].selectExpr(f"source_id AS {self.source_id}")
        return staged | {
            self.root: staged[self.root].join(excluded_ids, self.source_id, "left_anti")
        }

    def only(self, staged: Tables, keys: DataFrame) -> Tables:
        """Filter the staged tables to records whose ``record_key`` is in ``keys``."""
        return self._narrowed(staged, keys, "left_semi")

    def without(self, staged: Tables, keys: DataFrame) -> Tables:
        """Filter the staged tables to records whose ``record_key`` is not in ``keys``."""
        return staged if keys.isEmpty() else self._narrowed(staged, keys, "left_anti")

    def refuse_oversized(self, staged: Tables, settings: Settings) -> None:
        """Raise ``DocumentTooLarge`` before nesting if a record is too large for a single task."""
        if self.sizes:
            sizing.refuse_oversized(self.sizes(staged), self.key, settings)

    def with_send_ranks(self, documents: DataFrame, staged: Tables) -> DataFrame:
        """Add ``send_rank``, each record's position in the send order, to the documents.

        Only the keys are ranked; the ranks are then shuffled to the documents' partitions.
        """
        root = staged[self.root]
        has_bucket_keys = (
            self.bucket_by and root.filter(F.isnull(self.bucket_by)).isEmpty()
        )
        join_key = self.bucket_by if has_bucket_keys else "record_key"
        sort_keys = root.withColumn("record_key", F.col(self.key)).selectExpr(
            f"{join_key} AS home",
            "record_key",
            f"'{self.name}' entity",
            f"{self.send_order} AS place",
        )
        ranked = with_rank(sort_keys, "send_rank", "entity", ["place", "record_key"])
        ranks = ranked.selectExpr(f"home AS {join_key}", "send_rank")
        return documents.join(ranks.hint("shuffle_hash"), join_key)

    def requests(self, documents: DataFrame, *extra_columns: str) -> DataFrame:
        """Build the create request for each document, appending any ``extra_columns``."""
        return documents.selectExpr(
            f"'{self.name}' AS entity",
            "record_key",
            "1 AS attempt",
            f"{CREATE_STEP} AS step",
            "'post' AS method",
            f"'/{self.name}s.json' AS endpoint",
            "body",
            f"{self.send_order} AS send_order",
            *extra_columns,
        )

    def _narrowed(self, staged: Tables, keys: DataFrame, how: str) -> Tables:
        """Filter the root and child tables by key, so only children of remaining records are nested."""
        natural_keys = keys.selectExpr(f"record_key AS {self.key}")
        parent_keys = (
            staged[self.root].join(natural_keys, self.key, how).select(self.child_key)
        )
        use_buckets = self.bucket_by and not has_small_input(parent_keys)
        parents = (
            materialize_bucketed(parent_keys, self.child_key)
            if use_buckets
            else materialize(parent_keys)
        )

        def filter_by_parent(df: DataFrame) -> DataFrame:
            if use_buckets:
                return df.join(
                    parents.hint("shuffle_hash"), self.child_key, "left_semi"
                )
            return bloom_filter_join(df, parents, self.child_key, "left_semi")

        return staged | {
            name: filter_by_parent(df).select(*df.columns)
            for name, df in staged.items()
            if self.child_key in df.columns
        }


CUSTOMER = Entity(
    "customer",
    staging.CUSTOMER_SCHEMAS,
    root="customers",
    key="email",
    child_key="email",
    send_order="record_key",
    sizes=lambda staged: sizing.estimate_customer_sizes(staged["addresses"]),
    repair=repairs.repair_customer_phones,
)
GIFT_CARD = Entity(
    "gift_card",
    staging.GIFT_CARD_SCHEMAS,
    root="gift_cards",
    key="code",
    child_key="code",
    send_order="record_key",
    needs=("customer",),
    links_to="customer",
    follow_ups=follow_ups.card_follow_ups,
)
ORDER = Entity(
    "order",
    staging.ORDER_SCHEMAS,
    root="orders",
    key="name",
    child_key="order_id",
    send_order="email",
    source_id="order_id",
    needs=("customer", "gift_card"),
    links_to="gift_card",
    bucket_by="order_id",
    sizes=sizing.order_sizes,
    repair=repairs.repair_order_phones,
    follow_ups=follow_ups.order_follow_ups,
)
PRODUCT = Entity(
    "product",
    staging.PRODUCT_SCHEMAS,
    root="products",
    key="handle",
    child_key="handle",
    send_order="~source_id",
)

# Listed in migration order: each entity comes after its dependencies.
ENTITIES = {entity.name: entity for entity in (CUSTOMER, GIFT_CARD, ORDER, PRODUCT)}
