"""Generate a small synthetic e-commerce dataset dominated by edge cases.

Low-cardinality values produce many ties, duplicates and key collisions. Timestamps fall on or near
window, day and week boundaries. Any field may be null, and a third of the rows are skewed to one
user. Malformed payloads and files are intentional.
"""

import json
import random
from decimal import Decimal

from tests.support import (
    make_address,
    timestamp_at,
    make_envelope,
    event,
    make_line_item,
    message,
    order,
    payload,
    infer_topic,
    iso_timestamp_at,
)

USER_IDS = ["guest"] * 5 + [
    "",
    "u1",
    "U1",
    "u1 ",
    "é",
    "é",
    "～",
    "\U0001f9e9",
    "u2",
    "u3",
]
PRODUCT_IDS = ["", "p1", "P1", "p2", "p3", "\U0001f9e9"]
STATUSES = ["completed"] * 5 + ["failed"] * 3 + ["pending", "cancelled", "Completed"]
TRANSACTION_TYPES = ["purchase"] * 8 + ["refund", "refund", "chargeback", "Refund"]
EVENT_TYPES = ["add_to_cart"] * 3 + ["remove_from_cart", "page_view"] * 2
EVENT_TYPES += ["search", "search", "", "click"]
QUERIES = ["", " \t", "Red  Kite", "\tred\r\nkite ", '"É\\', "\x0b"]
INVALID_TIMESTAMPS = [
    "",
    "2026-02-30T10:00:00Z",
    "2026-01-05T24:00:00Z",
    "2026-01-05T09:00:60Z",
    "2026-01-05 09:00:00",
    "2026-01-05T09:00:00+00:00",
    "2026-01-05T09:00:00.1234567Z",
    "2026-01-05T09:00:00Z\n",
]


def generate_raw_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all five raw tables, keyed by table name."""
    generator = _RawDataGenerator(seed)
    return {
        "transaction_events": generator.repeated(
            [generator.order() for _ in range(400)]
        ),
        "user_events": generator.repeated([generator.event() for _ in range(700)]),
        "topic_messages": generator.messages(),
        "landing_envelopes": generator.repeated(generator.envelopes()),
        "landing_files": generator.files(),
    }


class _RawDataGenerator(random.Random):
    def holed(self, record: dict) -> dict:
        return {
            name: None if name != "landed_at" and self.random() < 0.03 else value
            for name, value in record.items()
        }

    def repeated(self, rows: list[dict]) -> list[dict]:
        duplicates = self.choices(rows, k=len(rows) // 5)
        late_duplicates = [
            row | {"landed_at": timestamp_at(days=40)} for row in duplicates[::2]
        ]
        return self.sample(
            rows + duplicates + late_duplicates,
            len(rows + duplicates + late_duplicates),
        )

    def moment(self) -> dict:
        return {
            "days": self.choice([0, 0, 0, 1, 1, 6, 7, 27, 28, 62]),
            "hours": self.choice([-9, -3, 0, 14]),
            "minutes": self.choice([0, 5, 10, 30, 50, 60]),
            "microseconds": self.choice([0, 0, 0, 1, -1, 250_000]),
        }

    def times(self) -> dict:
        timestamp = (
            self.choice(INVALID_TIMESTAMPS)
            if self.random() < 0.06
            else iso_timestamp_at(**self.moment())
        )
        return {"timestamp": timestamp, "landed_at": timestamp_at(**self.moment())}

    def place(self) -> dict:
        street_template = self.choice(["{} Elm Way", " {} ELM WAY ", "{} Élan Rd", " "])
        street = street_template.format(self.randrange(900))
        return self.holed(make_address(street, self.choice(["US", "us", ""])))

    def line(self) -> dict | None:
        quantity = self.choice([-1, 0, 1, 2])
        price = self.choice(["0.00", "0.10", "10.00"])
        name = self.choice(
            ["", "Kite", "kite", "Kite ", "～", "\U0001f9e9", *"ABCDEFG"]
        )
        line_item = self.holed(
            make_line_item(self.choice(PRODUCT_IDS), quantity, price, product_name=name)
        )
        return line_item if self.random() > 0.03 else None

    def order(self) -> dict:
        return self.holed(
            order(
                f"t{self.randrange(200)}",
                self.choice(USER_IDS),
                self.choice(["0.00", "0.10", "-0.10", "11.00", "-11.00", "1234.50"]),
                transaction_type=self.choice(TRANSACTION_TYPES),
                status=self.choice(STATUSES),
                currency=self.choice(["USD", "usd", "GBP", "AUD", ""]),
                payment_method=self.choice(["paypal", "credit_card", ""]),
                products=[self.line() for _ in range(self.randrange(5))],
                subtotal=Decimal(self.choice(["10.00", "0.10", "-0.10"])),
                billing_address=self.place(),
                shipping_address=self.place(),
                original_transaction_id=f"t{self.choice([7, 8, self.randrange(250)])}",
                **self.times(),
            )
        )

    def event(self) -> dict:
        return self.holed(
            event(
                f"e{self.randrange(40)}",
                self.choice(USER_IDS),
                self.choice(EVENT_TYPES),
                session_id=self.choice(["", "s1", "s2"]),
                page=self.choice(["", "home", "cart", "checkout"]),
                device=self.choice(["", "mobile", "desktop"]),
                browser=self.choice(["", "Safari", "safari", "Edge"]),
                search_query=self.choice(QUERIES),
                product_id=self.choice(PRODUCT_IDS),
                quantity=self.choice(
                    ["1", "01", "2", "5", "0", "999999999", "two", "-1", "1\n"]
                ),
                **self.times(),
            )
        )

    def records(self, count: int) -> list[dict]:
        return [self.choice([self.order, self.event])() for _ in range(count)]

    def odd_payloads(self) -> list[tuple[str, str | None]]:
        payloads = [None, "", " ", "null", "42", '"ping"', "[]", "{}"]
        payloads += ["timed out", "{'user_id': 'u1'}"]
        for valid in (payload(order()), payload(event())):
            truncated = valid[:-1]
            payloads += [
                truncated,
                valid + " x",
                valid + valid,
                valid + "]",
                f"{valid},{valid}",
            ]
            payloads += [
                f"[{valid}]",
                json.dumps(valid),
                json.dumps(json.loads(valid), indent=2),
            ]
            payloads += [
                truncated
                + ', "extra": {"a1": [[1, "2", null], {"b": [true]}], "c": -1.5e3}}'
            ]
        line_items = [make_line_item(quantity="two")]
        invalid_fields = {
            "total": "n/a",
            "tax": {},
            "products": line_items,
            "shipping_address": 1,
        }
        payloads += [
            payload(order() | {name: value}) for name, value in invalid_fields.items()
        ]
        payloads += [payload(event(quantity=3, app_version="4.1"))]
        topics = ["transaction_events", "user_events", "User_Events"]
        return [(topic, text) for topic in topics for text in payloads]

    def messages(self) -> list[dict]:
        values = [(None, record) for record in self.records(200)] + self.odd_payloads()
        values += [("user_events", b'{"city": "\xff"}')]
        offsets = self.sample(range(-70, 300), len(values))
        return [
            message(offset, value, topic, key=self.choice([None, b"", b"a", b"\xff"]))
            for offset, (topic, value) in zip(offsets, values, strict=True)
        ]

    def envelopes(self) -> list[dict]:
        batch_ids = ["b1", "b2", "007", "a b/c:d%2F+", ""]
        valid = [
            make_envelope(self.choice(batch_ids), record)
            for record in self.records(150)
        ]
        edge_cases = [
            {"batch_id": "b3", "topic": t, "data": d} for t, d in self.odd_payloads()
        ]
        single_topic = [
            make_envelope("orders only", order()),
            make_envelope("events only", event()),
        ]
        return (
            valid
            + edge_cases
            + single_topic
            + [{"batch_id": "nothing", "topic": "stock", "data": None}]
        )

    def files(self) -> list[dict]:
        def make_content() -> str:
            records = self.records(9)
            envelopes = [
                {"Topic": infer_topic(r), "Data": json.loads(payload(r))}
                for r in records
            ]
            malformed = [
                1,
                None,
                [],
                {},
                {"Topic": "user_events", "Data": payload(event())},
            ]
            return json.dumps(
                [*envelopes, *malformed, json.dumps(envelopes[0])], indent=2
            )

        content_by_path = {
            "c1/b1.json": make_content(),
            "c2/deep/b1.json": make_content(),
            "c1/b 2+%41.json": make_content(),
            "c2/b 2+%41.json": make_content()[:-2],
            "c3/b 2+%41.json": "",
            "c1/b3.json": "[]",
            "c2/b3.json": make_content() + "]",
            "b3.json": make_content() + make_content(),
            "b4.json": "{}",
            "b5.json": " ",
            "c9/b6.json.tmp": make_content(),
            "c9/b6.JSON": make_content(),
        }
        return [
            {
                "file_path": path,
                "modified_at": timestamp_at("b1" not in path),
                "content": text,
            }
            for path, text in content_by_path.items()
        ]
