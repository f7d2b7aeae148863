"""Generate a small random shop dataset rich in the edge cases that the rules handle.

All data is synthetic, including the malformed API responses.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

EMAILS = [
    *(
        f"{name}@mail.example"
        for name in ("ann", "anne", "anna", "nan", "änn", "bo", "bob", "rob")
    ),
    *(f"buyer{i}@mail.example" for i in range(24)),
    " Ann@Mail.Example ",
    "BOB@MAIL.EXAMPLE",
    "o'vel@mail.example\t",
    "",
    "  ",
]
NAMES = [
    "TAVO",
    "tav",
    "TOË",
    " mira ",
    "JEAN-LUC",
    "DE LURO",
    "MACEL",
    "o'vel",
    "NG",
    "LEE",
    "",
]
STREETS = [
    "1ST AVE",
    "a\nA ",
    "a\nb\nc",
    "\nflat 2",
    "p.o. box 5a\r\nrear",
    "ул. ДОН",
    "x" * 256,
]
PHONES = [
    "(290) 555-0143",
    "290.555.0143",
    "2905550143 Ext. 12",
    "291-555-0100",
    "292 555 0177",
    "293 555 0178",
    "2945550179 extension 9",
    "2955550180 x1 x2",
    "+1 296 555 0181",
    "555-555-5555 x3",
    "555-123-45",
    "２９ 555",
    "12345",
    "N/A",
    "x12",
    "",
]
REGIONS = ["Norland", "norland ", "Twice", " Norland", "Nowhere"]
AMOUNTS = [
    "0",
    "0.004",
    "0.005",
    "-0.005",
    "-5",
    "10",
    "10.004",
    "19.995",
    "2.5",
    "40",
    "1000.5",
]
SKUS = ["gift-card", "GIFT-CARD ", " gift-card", "A1", " B2 ", ""]
TEXTS = ["", "  ", 'say "hi"', "say 'hi'", " padded ", "two\nlines   \\ 🎁"]
CODES = [
    "ABC",
    "abc ",
    "XYZ",
    "xyz-0000",
    "ABCDEFG",
    "",
    *(f"CARD-{n:04}" for n in range(40)),
]
HANDLES = ["box", "BOX ", "", *(f"item-{i}" for i in range(60))]
TRACK_NUMBERS = [
    "0",
    "0123",
    "123456789012",
    "1234567890123456",
    "1Z99",
    "12\n",
    " 12",
    "",
    " ",
]
TIMESTAMPS = [
    "2021-03-14 07:30:00",
    "2022-12-31 23:59:59.999999",
    "2023-01-01 00:00:00",
    "2023-02-01 04:59:59",
    "2023-12-15 00:00:00",
    "2024-06-30 12:00:00",
    "2025-01-15 00:00:00",
]
ERRORS = [
    {"phone": ["is invalid"]},
    {
        "phone": ["is too short", "has already been taken", "is too short"],
        "city": "is blank",
    },
    {"phone": "is invalid"},
    {"phone": []},
    {"order": ["Phone is invalid"]},
    {"order": ["Lines are missing", "Phone is invalid", 7, ""]},
    {"order": ["Totals do not add up"]},
    {"order": []},
    {"order": "could not be read", "nested": {"deeper": ["ignored"]}},
    ["Not allowed", None],
    "Slow down",
    *("", [], {}, None, 0, True),
]
MALFORMED_RESPONSES = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    '"text"',
    '{"order":{"id":5',
    '{"errors":"x"} x',
]
REPLY_GAPS = [0, 0, 1, 1.0005, 5, 20, 60, 599, 600, 1800, 1800.000001]


def make_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of each source extract, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    return {
        "shop_orders": [generator.order(i) for i in range(1, 121)],
        "order_addresses": [generator.address(i) for i in range(1, 101)],
        "order_items": [generator.item(i) for i in range(1, 251)],
        "order_payments": generator.with_repeats(
            [generator.payment() for _ in range(130)]
        ),
        "order_activity": [generator.activity(i) for i in range(1, 601)],
        "customer_accounts": [generator.account(i) for i in range(1, 31)],
        "attribute_values": generator.attributes(),
        "catalog_products": [generator.product(i) for i in range(1, 29)],
        "gift_vouchers": [generator.voucher(i) for i in range(1, 46)],
        "email_lists": generator.with_repeats([generator.listing() for _ in range(50)]),
        "shop_lookups": _make_lookups(),
        "api_replies": generator.with_repeats(generator.replies(400)),
        "target_records": [generator.exported(i) for i in range(1, 121)],
    }


def make_fuzzed_addresses(seed: int) -> list[dict]:
    """Generate order addresses by randomly concatenating tokens that the cleansing rules match."""
    rng = random.Random(seed)
    phone_tokens = [
        *"eExX:.;- \té٣",
        "ext",
        "EXT",
        "tbd",
        "5",
        "55",
        "290",
        "555",
        "0143",
        "5555555",
    ]
    text_tokens = [*"aZéЖカ1 -'`\"\n\r", "Mc", "MAC", "o'", "ST", "ave"]
    pools = {"telephone": phone_tokens} | dict.fromkeys(
        ("firstname", "lastname", "company", "street", "city"), text_tokens
    )
    return [
        {"entity_id": entity_id}
        | {
            name: "".join(rng.choices(pool, k=rng.randint(0, 7)))
            for name, pool in pools.items()
        }
        for entity_id in range(20_000)
    ]


def _make_lookups() -> list[dict]:
    groups = [
        "not logged in",
        "Retail",
        "School NON-PROFIT",
        "INTERNAL: inventory",
        None,
        "Été",
    ]
    entries = [
        *(("customer_group", code, None) for code in groups),
        *(
            ("region", *region)
            for region in [("NL", "Norland"), ("T", "Twice"), (None, "TWICE ")]
        ),
        *(("country", code, None) for code in ("US", "us ", None)),
    ]
    return [
        {"lookup_id": lookup_id, "kind": kind, "code": code, "default_name": name}
        for lookup_id, (kind, code, name) in enumerate(entries)
    ]


class _RandomDataGenerator(random.Random):
    def row(self, fixed_values: dict | None = None, **pools) -> dict:
        """Build a row from fixed values and one sample per pool, leaving about 10% of samples null."""
        sampled = {
            name: self.choice(pool)
            for name, pool in pools.items()
            if self.random() > 0.1
        }
        return (fixed_values or {}) | sampled

    def entries(self, **pools) -> list[dict] | None:
        count = self.choice([None, 0, 1, 1, 2, 3])
        if count is None:
            return None
        return self.with_repeats([self.row(**pools) for _ in range(count)])

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + [row for row in rows if self.random() < 0.15]

    def order(self, order_id: int) -> dict:
        dates = ["2024-01-01", "2024-01-02"]
        tax_titles = [
            "US-TX-*-Rate 1",
            "us-ny-*-rate 1",
            "US-CA-1-Rate 1",
            "US-CA-*-Rate 1 ",
        ]
        fixed_values = {
            "entity_id": order_id,
            "increment_id": f"N{order_id}",
            "schedules": self.entries(
                target_ship_date=dates, desired_delivery_date=dates
            ),
            "taxes": self.entries(
                title=tax_titles, tax_percent=["8.875", "9999.995"], amount=AMOUNTS
            ),
        }
        amount_columns = [
            "subtotal",
            "discount_amount",
            "tax_amount",
            "shipping_amount",
            "grand_total",
        ]
        return self.row(
            fixed_values,
            customer_id=range(1, 200),
            customer_email=EMAILS + EMAILS[:1] * 15,
            customer_group_id=range(8),
            billing_address_id=range(1, 110),
            shipping_address_id=range(1, 130),
            status=[
                "complete",
                "PROCESSING",
                "pending",
                "Canceled",
                "closed",
                "closed ",
            ],
            weight=AMOUNTS,
            coupon_code=["SAVE", "", "c" * 256],
            shipping_method=["FlatRate_ground", "courier"],
            shipping_description=[
                "FREE local",
                "Zone 099",
                "VELTMOOR",
                "In-Store",
                " ",
                "Air",
            ],
            created_at=TIMESTAMPS,
            updated_at=TIMESTAMPS,
            gift_message=[*TEXTS, "é" * 32768],
            **dict.fromkeys(amount_columns, AMOUNTS),
        )

    def address(self, address_id: int) -> dict:
        return self.row(
            {"entity_id": address_id},
            address_type=["billing", "BILLING", "shipping", "billing "],
            firstname=NAMES,
            lastname=NAMES,
            company=TEXTS,
            street=STREETS,
            city=NAMES,
            region_name=REGIONS,
            country_id=["US", "USA"],
            postcode=[" 09901 ", "09901"],
            telephone=PHONES,
        )

    def item(self, item_id: int) -> dict:
        order_id = self.randint(1, 130)
        personalizations = self.entries(
            order_increment_id=[f"N{order_id}", f"N{order_id}", f"n{order_id}", "N1"],
            cart_params=TEXTS,
            design_params=TEXTS,
        )
        amount_columns = [
            "qty_ordered",
            "price",
            "weight",
            "tax_amount",
            "discount_amount",
        ]
        return self.row(
            {
                "item_id": item_id,
                "order_id": order_id,
                "personalizations": personalizations,
            },
            product_id=range(1, 34),
            sku=SKUS,
            item_name=TEXTS,
            **dict.fromkeys(amount_columns, AMOUNTS),
        )

    def payment(self) -> dict:
        return self.row(
            {"parent_id": self.randint(1, 130)},
            pay_method=["AuthorizeNet", "paypal_express", " paypal", "free"],
            last_trans_id=["T1", ""],
            amount_paid=AMOUNTS,
            amount_refunded=AMOUNTS,
        )

    def activity(self, activity_id: int) -> dict:
        tracks = self.entries(
            title=["By FEDEX", "Own van", "BIKE", "Parcel"],
            carrier_code=["UPS", "usps", "custom", "ups "],
            track_number=TRACK_NUMBERS,
        )
        fixed_values = {
            "activity_id": activity_id,
            "order_id": self.randint(1, 130),
            "kind": self.choice(["history", "invoice", "shipment"] * 3 + ["memo"]),
            "tracks": tracks,
        }
        return self.row(
            fixed_values,
            updated_at=TIMESTAMPS,
            entity_name=["order", "ORDER", "invoice"],
            comment_text=[*TEXTS, "c" * 32767],
            invoice_state=[1, 2, 2, 2, 3, 9],
        )

    def account(self, account_id: int) -> dict:
        return self.row({"entity_id": account_id}, email=EMAILS, group_id=range(8))

    def attributes(self) -> list[dict]:
        address_pools = {
            24: TEXTS,
            25: STREETS,
            26: NAMES,
            27: ["US", "us", "XX"],
            28: REGIONS,
        }
        product_attribute_ids = [
            71,
            72,
            75,
            80,
            82,
            84,
            96,
            102,
            122,
            188,
            189,
            190,
            193,
            199,
            201,
            999,
        ]
        pools_by_entity_type = {
            1: {5: NAMES, 7: NAMES},
            2: address_pools | {30: TEXTS, 31: PHONES},
            4: dict.fromkeys(product_attribute_ids, TEXTS) | {97: HANDLES},
        }
        rows = [
            self.row(
                {
                    "entity_type_id": entity_type_id,
                    "entity_id": entity_id,
                    "attribute_id": attribute_id,
                    "value_table": self.choice(["varchar", "text", "int"]),
                    "store_id": store_id,
                },
                parent_id=range(1, 33),
                text_value=pool,
                int_value=[1, 2, 4],
                decimal_value=[*AMOUNTS, "999.9995"],
            )
            for entity_type_id, pools in pools_by_entity_type.items()
            for entity_id in range(1, 31)
            for attribute_id, pool in pools.items()
            for store_id, probability in [(0, 0.96), (0, 0.2), (1, 0.1), (1, 0.05)]
            if self.random() < probability
        ]
        rows += [row | {"store_id": 2} for row in rows if self.random() < 0.05]
        self.shuffle(rows)
        return [row | {"value_id": value_id} for value_id, row in enumerate(rows)]

    def product(self, product_id: int) -> dict:
        gallery = self.entries(
            file_path=["/a.jpg", "/B.jpg"],
            store_id=[0, 0, 1],
            image_position=[1, 2],
            disabled=[0, 0, 1],
        )
        fixed_values = {"entity_id": product_id, "gallery": gallery}
        return self.row(
            fixed_values, attribute_set_id=[4, 9], sku=SKUS, created_at=TIMESTAMPS
        )

    def voucher(self, voucher_id: int) -> dict:
        increment_ids = [f"N{order_id}" for order_id in range(1, 130)]
        history = self.entries(
            action_code=[1, 2, 5, 5, 6],
            amount=AMOUNTS,
            order_increment_id=increment_ids,
        )
        if history is not None:
            history.append(self.row({"action_code": 1}, amount=AMOUNTS))
        return self.row(
            {"giftvoucher_id": voucher_id, "history": history},
            gift_code=[CODES[voucher_id - 1]] * 9 + [self.choice(CODES)],
            balance=AMOUNTS,
            currency=["USD", "usd", ""],
            status=range(1, 7),
            expired_at=TIMESTAMPS,
            customer_email=EMAILS,
            giftvoucher_comments=TEXTS,
        )

    def listing(self) -> dict:
        fixed_values = {
            "list_name": self.choice(
                ["newsletter", "unsubscribe", "segment", "segment"]
            )
        }
        segments = ["new", "Old", ""]
        return self.row(
            fixed_values, email=EMAILS, subscriber_status=[1, 3], rfm_segment=segments
        )

    def exported(self, target_id: int) -> dict:
        keys_by_entity = {
            "customer": EMAILS,
            "order": [
                f"{prefix}{order_id}"
                for order_id in range(1, 40)
                for prefix in ("#N", " #n")
            ],
            "gift_card": [*CODES, "ABC-0000"],
            "product": HANDLES,
        }
        entity = self.choice(list(keys_by_entity))
        return self.row(
            {"target_id": target_id, "entity": entity},
            natural_key=keys_by_entity[entity],
            amount=["0.01", "10", "20"],
            line_count=range(4),
            voided=[0, 1],
        )

    def replies(self, count: int) -> list[dict]:
        keys_by_entity = {
            "customer": EMAILS[::2],
            "order": [f"N{order_id}" for order_id in range(1, 130, 5)],
            "gift_card": CODES[::2],
            "product": HANDLES[::2],
        }
        rows = []
        received_at = datetime(2025, 1, 6)
        entity = "order"
        key = "N1"
        for reply_id in range(count):
            received_at += timedelta(seconds=self.choice(REPLY_GAPS))
            if self.random() < 0.4:
                entity = self.choice(list(keys_by_entity))
                key = self.choice(keys_by_entity[entity])
            step = self.choice([0, 0, 0, 0, 1])
            action_path = (
                f"/{self.randint(1, 30)}/{self.choice(['close', 'cancel', 'disable'])}"
            )
            rows.append(
                {
                    "reply_id": reply_id,
                    "entity": entity,
                    "record_key": key,
                    "attempt": self.choice([1, 1, 2]),
                    "step": step,
                    "endpoint": f"/{entity}s{action_path * step}.json",
                    "http_status": self.choice([201, 422, 429, None]),
                    "request_body": self.request(entity),
                    "response_body": self.response(entity),
                    "received_at": received_at,
                }
            )
        return rows

    def request(self, entity: str) -> str | None:
        phones = [*PHONES[:2], "", None]

        def make_address() -> dict | None:
            address = self.row(city=NAMES, phone=phones, is_billing=[0, 1, None])
            return self.choice([address] * 4 + [{}, None])

        document = self.row(
            email=["sent@mail.example", None, 5],
            name=["#N1"],
            code=["ABC-0000"],
            handle=[""],
            note=["", "call first", None],
            phone=phones,
            addresses=[[make_address() for _ in range(self.randint(0, 5))]] * 5
            + [None],
            billing_address=[make_address()],
            shipping_address=[make_address()],
            note_attributes=[[], None, [{"name": "Legacy Comments", "value": "é\n"}]],
        )
        return self.choice(
            [json.dumps({entity: document})] * 9 + [None, '{"order": []}', "{"]
        )

    def response(self, entity: str) -> str | None:
        new_id = self.randint(1, 30)
        invalid_records = [
            *({"id": bad_id} for bad_id in (None, str(new_id), 1.5, 2**63)),
            {"shop": {"id": 1}},
        ]
        bodies = [
            *[json.dumps({entity: {"shop": {"id": 0}, "id": new_id}})] * 4,
            *[json.dumps({"errors": self.choice(ERRORS + ERRORS[:7] * 2)})] * 6,
            json.dumps({entity: {"id": new_id}, "errors": "but noted"}),
            json.dumps({entity: self.choice(invalid_records)}),
            self.choice(MALFORMED_RESPONSES),
        ]
        return self.choice(bodies)
