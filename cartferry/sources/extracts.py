"""Read-only Parquet extracts of the legacy shop, used as input by every job."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cartferry.sources.files import Folder
from cartferry.sources.tables import create_empty_table, parse_schema, get_table_path

AMOUNT_TYPE = "decimal(12,4)"

SOURCE_SCHEMAS = {
    "shop_orders": f"""
        entity_id bigint, increment_id string, customer_id bigint, customer_email string,
        customer_group_id bigint, billing_address_id bigint, shipping_address_id bigint,
        status string, subtotal {AMOUNT_TYPE}, discount_amount {AMOUNT_TYPE}, tax_amount {AMOUNT_TYPE},
        shipping_amount {AMOUNT_TYPE}, grand_total {AMOUNT_TYPE}, weight {AMOUNT_TYPE}, coupon_code string,
        shipping_method string, shipping_description string, created_at timestamp_ntz,
        updated_at timestamp_ntz, gift_message string,
        schedules array<struct<target_ship_date date, desired_delivery_date date>>,
        taxes array<struct<title string, tax_percent {AMOUNT_TYPE}, amount {AMOUNT_TYPE}>>""",
    "order_addresses": """
        entity_id bigint, address_type string, firstname string, lastname string, company string,
        street string, city string, region_name string, country_id string, postcode string,
        telephone string""",
    "order_items": f"""
        item_id bigint, order_id bigint, product_id bigint, sku string, item_name string,
        qty_ordered {AMOUNT_TYPE}, price {AMOUNT_TYPE}, weight {AMOUNT_TYPE}, tax_amount {AMOUNT_TYPE},
        discount_amount {AMOUNT_TYPE},
        personalizations array<struct<
            order_increment_id string, cart_params string, design_params string>>""",
    "order_payments": f"""
        parent_id bigint, pay_method string, last_trans_id string, amount_paid {AMOUNT_TYPE},
        amount_refunded {AMOUNT_TYPE}""",
    "order_activity": """
        activity_id bigint, order_id bigint, kind string, updated_at timestamp_ntz,
        entity_name string, comment_text string, invoice_state int,
        tracks array<struct<title string, carrier_code string, track_number string>>""",
    "customer_accounts": "entity_id bigint, email string, group_id bigint",
    "attribute_values": f"""
        value_id bigint, entity_type_id int, entity_id bigint, parent_id bigint,
        value_table string, attribute_id int, store_id int, text_value string, int_value int,
        decimal_value {AMOUNT_TYPE}""",
    "catalog_products": """
        entity_id bigint, attribute_set_id int, sku string, created_at timestamp_ntz,
        gallery array<struct<file_path string, store_id int, image_position int, disabled int>>""",
    "gift_vouchers": f"""
        giftvoucher_id bigint, gift_code string, balance {AMOUNT_TYPE}, currency string, status int,
        expired_at timestamp_ntz, customer_email string, giftvoucher_comments string,
        history array<struct<action_code int, amount {AMOUNT_TYPE}, order_increment_id string>>""",
    "email_lists": "email string, list_name string, subscriber_status int, rfm_segment string",
    "shop_lookups": "lookup_id bigint, kind string, code string, default_name string",
    "api_replies": """
        reply_id bigint, entity string, record_key string, attempt int, step int, endpoint string,
        http_status int, request_body string, response_body string, received_at timestamp_ntz""",
}

# Target system data: the bodies of earlier create requests and an export of its records.
TARGET_SCHEMAS = {
    "sent_requests": "reply_id bigint, request_body string",
    "target_records": """
        target_id bigint, entity string, natural_key string, created_at timestamp_ntz,
        amount decimal(10,2), line_count int, voided int""",
}

SCHEMAS = SOURCE_SCHEMAS | TARGET_SCHEMAS

# The request and reply logs do not exist until a shop's first delivery.
OPTIONAL_EXTRACTS = ("api_replies", "sent_requests")

# (path, fingerprint) pairs of the extracts that have passed schema validation.
_validated_extracts: set[tuple] = set()


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an extract or has a different type."""


def _extract_property(table: str) -> property:
    return property(lambda shop: shop.table(table), doc=f"The ``{table}`` extract.")


class Shop:
    """A folder of extracts, with one ``<table>.parquet`` per table.

    Tables are validated and loaded lazily, so a job requires only the tables that it reads.
    ``overrides`` replaces entire tables, for example to provide a point-in-time view of the shop.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._opened = dict(overrides or {})
        self._overridden = uuid.uuid4().hex if overrides else ""

    orders = _extract_property("shop_orders")
    addresses = _extract_property("order_addresses")
    items = _extract_property("order_items")
    payments = _extract_property("order_payments")
    activity = _extract_property("order_activity")
    accounts = _extract_property("customer_accounts")
    attributes = _extract_property("attribute_values")
    catalog = _extract_property("catalog_products")
    vouchers = _extract_property("gift_vouchers")
    email_lists = _extract_property("email_lists")
    lookups = _extract_property("shop_lookups")
    replies = _extract_property("api_replies")
    sent_requests = _extract_property("sent_requests")
    target_records = _extract_property("target_records")

    @cached_property
    def stamp(self) -> str:
        """A fingerprint that two shops share only if they read the same source files."""
        fingerprints = [self._files.stamp(f"{name}.parquet") for name in SOURCE_SCHEMAS]
        return repr((self._files.path, fingerprints, self._overridden))

    @cached_property
    def _files(self) -> Folder:
        return Folder(self.spark, self.folder)

    def table(self, name: str) -> DataFrame:
        """Return an extract, raising ``SchemaMismatchError`` if it fails schema validation."""
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def with_tables(self, overrides: Mapping[str, DataFrame]) -> Shop:
        """Return a copy of this shop with the given tables overridden."""
        return Shop(self.spark, self.folder, self._opened | dict(overrides))

    def check_schemas(self, names: Iterable[str] = SOURCE_SCHEMAS) -> None:
        """Raise ``SchemaMismatchError`` listing any missing or mistyped columns in these tables.

        Without this check, Spark would read a missing column as nulls. Extra columns are allowed.
        """
        errors = [error for name in names for error in self._schema_problems(name)]
        if errors:
            raise SchemaMismatchError("; ".join(errors))

    def _read(self, name: str) -> DataFrame:
        if self._omits(name):
            return create_empty_table(self.spark, SCHEMAS[name])
        path = get_table_path(self.folder, name)
        if (
            cache_key := (path, self._files.stamp(f"{name}.parquet"))
        ) not in _validated_extracts:
            self.check_schemas([name])
            _validated_extracts.add(cache_key)
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def _omits(self, name: str) -> bool:
        return name in OPTIONAL_EXTRACTS and not self._files.find(f"{name}.parquet")

    def _schema_problems(self, name: str) -> Iterable[str]:
        if self._omits(name):
            return
        actual_types = dict(
            self.spark.read.parquet(get_table_path(self.folder, name)).dtypes
        )
        for column in parse_schema(SCHEMAS[name]):
            expected_type = column.dataType.simpleString()
            if column.name not in actual_types:
                yield f"{name}.{column.name} is missing"
            elif actual_types[column.name] != expected_type:
                yield f"{name}.{column.name} is {actual_types[column.name]}, not {expected_type}"
