"""Shop-specific migration settings."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple


class ProductMetafield(NamedTuple):
    """A mapping from a source product text attribute to a target metafield."""

    attribute_id: int
    namespace: str
    key: str


# Placeholder values that buyers enter to bypass a required phone field.
PLACEHOLDER_PHONES = (
    "8888888888",
    "888 888 888",
    "5555555555",
    "0000000000",
    "--",
    "tbd",
    "n/a",
    "na",
    "1111111",
    "111111111",
    "2222222",
)

# Source attribute ids for accounts, saved addresses and products.
ATTRIBUTE_IDS = {
    "first_name": 5,
    "last_name": 7,
    "company": 24,
    "street": 25,
    "city": 26,
    "country_code": 27,
    "region_name": 28,
    "zip": 30,
    "phone": 31,
    "title": 71,
    "body_html": 72,
    "price": 75,
    "weight": 80,
    "search_title": 82,
    "search_description": 84,
    "status": 96,
    "handle": 97,
    "visibility": 102,
    "tax_class": 122,
    "tags": 199,
}

# Additional product text attributes that are migrated as metafields.
PRODUCT_METAFIELDS = (
    ProductMetafield(188, "google-shopping-feed", "title"),
    ProductMetafield(189, "details", "ingredients"),
    ProductMetafield(190, "google-shopping-feed", "description"),
    ProductMetafield(193, "details", "quote"),
    ProductMetafield(201, "details", "short-description"),
)

# Source tax rate codes mapped to customer-facing titles.
TAX_TITLES = {
    "US-TX-*-Rate 1": "TX State Tax",
    "US-CA-*-Rate 1": "CA State Tax",
    "US-NY-*-Rate 1": "NY State Tax",
}


@dataclass(frozen=True)
class Settings:
    """One shop's labels, hosts and codes. The defaults describe an example shop."""

    # The cutover date. Configured rather than read from the clock so that reruns are deterministic.
    run_date: date = date(2025, 1, 15)
    store_id: int = 0
    attribute_ids: Mapping[str, int] = field(default_factory=ATTRIBUTE_IDS.copy)
    # Each document is built in a single task. The job fails fast if a size estimate exceeds this.
    max_document_bytes: int = 512 << 20
    # After failing in this many runs, a record is skipped and no longer blocks its dependents.
    max_failures: int = 3

    # Customers
    excluded_group: str = "Internal: Inventory"
    tax_exempt_marker: str = "non-profit"
    guest_group: str = "NOT LOGGED IN"
    default_group_label: str = "Direct: Consumer Online"
    metafield_namespace: str = "legacy"
    phone_blocklist: Sequence[str] = PLACEHOLDER_PHONES

    # Products
    vendor: str = "Example Shop"
    product_types: Mapping[int, str] = field(default_factory=lambda: {9: "Gift Box"})
    image_base_url: str = "https://img.shop.example/media/catalog/product"
    inventory_management: str = "platform"
    product_metafields: Sequence[ProductMetafield] = PRODUCT_METAFIELDS

    # Orders
    clock_offset_hours: int = -5
    locale: str = "en-US"
    currency: str = "USD"
    order_tag: str = "legacy"
    gift_card_sku: str = "gift-card"
    tax_titles: Mapping[str, str] = field(default_factory=TAX_TITLES.copy)
    home_city: str = "Veltmoor"
    home_zip_prefix: str = "099"
    house_shipping_source: str = "HOUSE"
    house_carrier: str = "House Courier"
    house_track_titles: Sequence[str] = ("Own van", "Bike")
    house_tracking_url: str = "https://track.shop.example"
    location_id: int = 1001

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from a JSON object, using the defaults for omitted fields."""
        converters = {
            "run_date": date.fromisoformat,
            "attribute_ids": lambda ids: ATTRIBUTE_IDS | ids,
            "phone_blocklist": tuple,
            "product_types": lambda types: {
                int(set_id): name for set_id, name in types.items()
            },
            "product_metafields": lambda entries: tuple(
                ProductMetafield(**entry) for entry in entries
            ),
        }
        overrides = json.loads(text)
        converted = {
            name: convert(overrides[name])
            for name, convert in converters.items()
            if name in overrides
        }
        return cls(**overrides | converted)


DEFAULT_SETTINGS = Settings()
