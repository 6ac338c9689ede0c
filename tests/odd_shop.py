"""Generate a small shop dataset with a high rate of edge cases.

All names, addresses and malformed messages are synthetic. Values are drawn from small pools to
produce duplicate and conflicting keys, tied timestamps, and time gaps exactly at the thresholds.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from shoplake.schemas import ENTITIES, INVENTORY, SALES, USERS, Entity
from shoplake.sources.tables import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

USER_IDS = (
    ["guest"] * 16 + [f"u{n}" for n in range(26)] + [None, "", "U1", "u1 ", "é", "𐐨"]
)
PRODUCTS = ["Red Lipstick"] * 4 + [
    "red lipstick",
    " Red Lipstick",
    "Nail Polish",
    "BB Crème",
]
PRODUCTS += ["Mascara", "Brush", "Blush", "", None]
PRICES = [None, 0.0, 9.99, 10.5, -1.25]
NOTE = "foundation ratings rating"
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2024-02-30T10:00:00",
    "2024-03-01",
    "2024-03-01T24:00:00",
]
INVALID_TIMESTAMPS += [
    "2024-03-01T10:00:00Z",
    "2024-03-01T10:00:00.1234567",
    "2024-03-01T10:00:00\n",
]
SEARCH_KEYWORDS = [
    "lipstick",
    "LIPSTICKS",
    " lipstick ",
    "red lipstik",
    "nial polish",
    "bb",
    "crèmes bb",
]
SEARCH_KEYWORDS += ["blush", "mascara mascara", "립스틱", "!?", " ", "", None]
USER_AGENTS = [
    "Chrome/58.0 Safari/535.1",
    "chrome/60",
    "CHROME",
    "Firefox/99",
    "Safari",
    "Opera",
    None,
]
EVENTS = ["search"] * 3 + ["view_product", "add_to_cart", "checkout", "purchase"] * 2
EVENTS += ["login", "logout", "Search", None]
PLACES = [["Paris", "FR"], ["Paris", None, "Europe"], ["Ünterberg"], [None], []]
COORDINATES = ["0.01", "0.13", "-0.01", " 2.6e-1 ", "+.5"]
INVALID_LOCATIONS = [
    None,
    [],
    ["1"],
    ["NaN", "1"],
    ["1", "12,5"],
    ["1d", "1"],
    ["1e999", "1"],
]
INVALID_LOCATIONS += [["91", "0"], [None, "1", "Nowhere"], ["-90", "180."]]
PAGES = ["home"] * 3 + ["Home", "cart", "shop/lipstick", "shop/mascara", "", None]
# The second date includes New York's daylight saving time gap.
DAYS = [
    "2024-01-31",
    "2024-03-10",
    "2024-03-11",
    "2024-03-25",
    "2024-04-19",
    "2024-04-21",
]
CAMPAIGN_DAYS = ["2024-03-10", "2024-05-01", "2024-05-02"]

SEARCH_REQUESTS = [
    "Lipsticks, Paris",
    "safari logout",
    "nial polsih",
    "bb bb",
    "fuondatoin",
    "CRÈMES",
]
SEARCH_REQUESTS += [
    "searched",
    "ratings",
    "10.0.0.1",
    "립스틱",
    "zzzz",
    " ,; ",
    "",
    None,
]
LEMMA_FORMS = {
    "lipsticks": "lipstick",
    "searched": "search",
    "crèmes": "crème",
    "paris": "paris",
}
LEMMA_FORMS |= {"ratings": "rating", "rating": "rate", "keywords": "keyword"}


class EdgeCaseShopGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def moment(self, days: list[str] = DAYS) -> datetime:
        time_of_day = timedelta(
            minutes=self.pick([0, 1, 30, 60, 120, 150, 1410]),
            microseconds=self.pick([0, 0, 0, 1, 500_000]),
        )
        return datetime.fromisoformat(self.pick(days)) + time_of_day

    def time_text(self) -> str | None:
        if self.sometimes(0.1):
            return self.pick(INVALID_TIMESTAMPS)
        return self.moment().isoformat(self.pick("T ")).replace(".500000", ".5")

    def record(self, entity: Entity) -> dict:
        use_duplicate_key = self.sometimes(0.4)
        record_id = (
            self.pick(["a", "b", None])
            if use_duplicate_key
            else f"r{self.random.randrange(999)}"
        )
        timestamp = (
            self.pick(["2024-03-11T00:00:00", None])
            if use_duplicate_key
            else self.time_text()
        )
        user_id = self.pick(["guest", None] if use_duplicate_key else USER_IDS)
        product = self.pick(PRODUCTS)
        quantity = self.pick([None, -5, -1, 0, 1, 2, 3])
        values = {
            SALES: (
                record_id,
                user_id,
                self.pick(PRICES),
                product,
                quantity,
                timestamp,
            ),
            INVENTORY: (record_id, product, quantity, timestamp),
            USERS: (
                user_id,
                self.pick(["Ana", "ana", "Åsa", "  ", None]),
                self.pick([f"{user_id}@example.test", " U2@example.test", "", None]),
                self.pick([None, 17, 18, 29, 80, 81]),
                self.pick(["Female", "male", "", None]),
                timestamp,
            ),
        }
        return dict(zip(entity.columns, values[entity], strict=True))

    def log(self) -> dict:
        location = [self.pick(COORDINATES), self.pick(COORDINATES), *self.pick(PLACES)]
        pages = [self.pick(PAGES) for _ in range(self.random.randrange(5))]
        random_ip = f"10.0.0.{self.random.randrange(999)}"
        return {
            "search_keywords": self.pick(SEARCH_KEYWORDS),
            "session_duration": self.pick([None, 0.0, 1.5, 360.0, -1.0, 86_400.0]),
            "ip_address": self.pick(["192.0.2.1", "192.0.2.1", random_ip, "", None]),
            "event": self.pick(EVENTS),
            "user_agent": self.pick(USER_AGENTS),
            "location": (
                self.pick(INVALID_LOCATIONS) if self.sometimes(0.2) else location
            ),
            "session_actions": self.pick([None, 0, 50]),
            "page_views": self.pick([pages] * 8 + [None, ["island", "reef", "island"]]),
            "timestamp": self.time_text(),
            "user_id": self.pick(USER_IDS),
        }

    def mistyped(self, fields: dict) -> dict:
        if self.sometimes(0.3):
            invalid_values = ["3", "NaN", "[1]", 2.5, 2.0, 2**63, True, None, [], NOTE]
            fields[self.pick([*fields, "note", "Price"])] = self.pick(invalid_values)
        return {
            name: value for name, value in fields.items() if not self.sometimes(0.03)
        }

    def message(self, payload: dict) -> str | None:
        text = json.dumps(
            payload, ensure_ascii=self.sometimes(0.3), indent=self.pick([None, 1])
        )
        malformed = [
            None,
            "",
            "null",
            "42",
            "relay error",
            text[:-1],
            text[:25],
            f"[{text}]",
        ]
        malformed += [
            f"{text}}}",
            f"{text},{text}",
            f"{text} trailing",
            text.replace('"', "'"),
        ]
        return (
            self.pick(malformed)
            if self.sometimes(0.15)
            else self.pick([text, f" {text}\n"])
        )

    def envelope(self) -> dict:
        entity = self.pick(ENTITIES)
        tag = entity.tag
        data = self.mistyped(self.record(entity))
        if self.sometimes(0.1):
            tag = self.pick([None, "users", "SALES", " sales", 7, "inventory"])
        if self.sometimes(0.1):
            data = self.pick(
                [None, json.dumps(data), [data], {**self.record(USERS), **data}]
            )
        return {"table": tag, "data": data}

    def tables(self) -> dict[str, list[dict]]:
        tables = {
            "shop_messages": [
                {
                    "message_id": n,
                    "ingest_ts": self.moment(CAMPAIGN_DAYS),
                    "value": self.message(payload),
                }
                for n, payload in enumerate(self.envelope() for _ in range(400))
            ],
            "log_messages": [
                {"log_id": n - 9, "message": self.message(self.mistyped(self.log()))}
                for n in range(300)
            ],
            "site_logs": [
                {
                    "log_id": n,
                    "dataset": self.pick(["logstash-a/b", "Logstash-", ""]),
                    **self.log(),
                }
                for n in range(600)
            ],
            "search_requests": [
                {"query_id": n, "query_text": t} for n, t in enumerate(SEARCH_REQUESTS)
            ],
            "lemma_forms": [
                {"form": form, "lemma": lemma} for form, lemma in LEMMA_FORMS.items()
            ],
        }
        for zone in ("raw", "warehouse"):
            for entity, row_count in ((SALES, 500), (INVENTORY, 250), (USERS, 50)):
                records = [self.record(entity) for _ in range(row_count)]
                tables[f"{zone}_{entity.table}"] = [*records, {}, {}]
        for price in (float("nan"), float("inf")):
            non_finite_sale = {
                "sale_id": "x",
                "price": price,
                "product": "Gold",
                "quantity": 1,
            }
            tables["raw_sales"].append(non_finite_sale)
        tables["site_logs"][0]["session_duration"] = float("nan")
        return tables


def write_tables(directory: Path, tables: dict[str, list[dict]]) -> Path:
    for name, fields in TABLE_SCHEMAS.items():
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in fields.items()}
        )
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, directory / f"{name}.parquet")
    return directory


def write_edge_case_shop(directory: Path, seed: int = 0) -> Path:
    generator = EdgeCaseShopGenerator(seed)
    tables_with_ingest_ts = {
        name: [{"ingest_ts": generator.moment(), **row} for row in rows]
        for name, rows in generator.tables().items()
    }
    return write_tables(directory, tables_with_ingest_ts)
