"""Generate a small shop dataset of edge cases. All names and malformed documents are synthetic.

The data is skewed: one customer and one person own a third of the rows. Timestamps cluster on month
ends, window boundaries and a daylight-saving gap. It also includes orphaned foreign keys, referral
cycles and inbox requests that violate every validation rule.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from cohortloom import model

HOT_ID = 1
UNKNOWN_ID = 999_999

EDGE_TIMES = [
    datetime(2024, 2, 29, 12),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
    datetime(2025, 1, 31),
    datetime(2025, 1, 31, 18),
    datetime(2025, 2, 28),
    datetime(2025, 3, 2),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 1),
    datetime(2025, 12, 31, 23, 59, 59, 999999),
    datetime(2026, 1, 1),
    datetime(2026, 2, 14),
]
STATUSES = ["paid"] * 12 + ["PAID", "páid", "páid", "paid ", " paid", "", "cancelled"]
CAMPAIGNS = [
    "Zest",
    "zest",
    "ZEST ",
    " zest",
    "Été",
    "Été",
    "ete",
    "",
    "null",
    "[1]",
    "{a}",
    'say "hi" \\ there',
    "凧🪁",
    "～",
    "x" * 300,
    7,
    "7",
    True,
    None,
    ["a", 1],
    {"code": 31},
    1.5,
    0.0001,
    -12345678.9,
    "1.0E7",
    ["🪁", 0.0001],
    {"z": "é", "a": [None]},
]
EDGE_PAYLOADS = [
    '"campaign"',
    "17",
    "null",
    '[{"campaign":"listed"}]',
    '{"context":{"campaign":"nested"}}',
    '{"UTM_Campaign":"other case","note":null}',
    '{"\\u0063ampaign":"escaped key"}',
    '{"utm_c\\u0061mpaign":null}',
    ' {\n"campaign" : [ 1 , 2 ] } ',
    '{"note":"' + "long " * 5000 + '}","campaign":"after a long note"}',
    '{"":1,"a.b":1.5,"yes":false}',
    "{}",
]
MALFORMED_JSON = [
    "",
    " ",
    "{",
    '{"a":1,}',
    "[1,]",
    "{'a':1}",
    '{"a":NaN}',
    '{"a":1}{"a":2}',
    '{"a":1} x',
    "1 2",
    "1,2",
    "1]",
    "1}",
    '1,"b":2',
    '{"a":1}}',
    '{"a":1,"a":2}',
    '{"o":{"k":1,"\\u006b":2}}',
    '{"a":01}',
    '{"a":"tab\there"}',
    '{"a":1.}',
    '{"a":1.5.5}',
    "{1.5:2}",
]

# Invalid and boundary values for each data type, as JSON literals.
EDGE_VALUES = {
    "int": [
        "0",
        "-1",
        '"007"',
        "-0",
        "6",
        "2147483648",
        "1.0",
        "1e0",
        '" 1"',
        '"1\\n"',
        '"٣"',
    ],
    "bigint": [
        "9223372036854775808",
        '"-9223372036854775808"',
        "1" + "0" * 45,
        '"+1"',
        '""',
    ],
    "decimal": [
        '"1.00004"',
        '"1.00005"',
        '"-0.00004"',
        '"-0.005"',
        "0.0001",
        "100000000.0",
        '"9.99995"',
        "99999999.999949999999999999999999999999999999",
        '"99999999.99995"',
        "1e2",
        '".5"',
        '"5."',
        '"NaN"',
        '"' + "0" * 50 + '1"',
        '"' + "9" * 50 + '"',
    ],
    "date": [
        '"2025-02-29"',
        '"2024-02-29"',
        '"2025-1-1"',
        '"2025-01-01 00:00:00"',
        '"1500-03-01"',
    ],
    "timestamp_ntz": [
        '"2026-07-01"',
        '"2026-07-01T00:00:00"',
        '"2026-07-01 24:00:00"',
        '"2026-07-01 00:00"',
        '"2026-07-01 00:00:00.0"',
        '"2026-07-01 00:00:00.1234567"',
        '"2026-13-01"',
        "20260701",
    ],
    "string": [
        '""',
        '"null"',
        '"[1]"',
        "1.50",
        '"\\": 1.5,"',
        f'"{"🪁" * 50}"',
        f'"{"é" * 101}"',
    ],
}
COMMON_EDGE_VALUES = ["null", "true", "[1]", '{"a":1}']
RECEIVED_AT = datetime(2026, 7, 2, 3, 4, 5, 678901)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    generator = _ShopGenerator(Random(seed))
    tables = {
        "shop_customers": generator.customers(),
        "shop_products": generator.products(),
        "shop_orders": generator.orders(),
        "shop_order_items": generator.order_items(),
        "shop_payments": generator.payments(),
        "shop_events": generator.events(),
        "persons": generator.persons(),
        "person_skills": generator.skills(),
        "person_projects": generator.projects(),
        "inbox_events": generator.redelivered(generator.inbox_events()),
        "inbox_order_items": generator.redelivered(generator.inbox_order_items()),
        "inbox_records": generator.redelivered(generator.inbox_records()),
    }
    for rows in tables.values():
        generator.random.shuffle(rows)
    return tables


class _ShopGenerator:
    def __init__(self, rng: Random):
        self.random = rng
        self.pick = rng.choice
        self.customer_ids = [*range(1, 70), 123, -5, 2**40]
        self.product_ids = list(range(1, 13))
        self.order_ids = [2**33 + 7 * n for n in range(400)]
        self.person_ids = list(range(1, 9))

    def owner(self, ids: list[int]) -> int:
        return HOT_ID if self.random.random() < 1 / 3 else self.pick([*ids, UNKNOWN_ID])

    def moment(self) -> datetime:
        if self.random.random() < 0.4:
            return self.pick(EDGE_TIMES)
        month = self.pick([1, 2, 3, 4, 6, 7, 10, 12])
        month_start = datetime(self.pick([2024, 2025, 2025, 2026]), month, 1)
        return month_start + timedelta(
            days=self.random.randrange(28), hours=self.pick([0, 9, 18])
        )

    def payload(self) -> str:
        if self.random.random() < 0.15:
            return self.pick(EDGE_PAYLOADS)
        keys = self.random.sample(
            ["utm_campaign", "campaign", "type"], self.pick([1, 1, 2, 3])
        )
        campaigns = self.pick([CAMPAIGNS, CAMPAIGNS[:2]])
        json_fields = {key: self.pick(campaigns) for key in keys}
        return json.dumps(json_fields, ensure_ascii=self.pick([True, False]))

    def redelivered(self, requests: list[tuple]) -> list[tuple]:
        return requests + self.random.choices(requests, k=len(requests) // 10)

    def customers(self) -> list[tuple]:
        referrers = {n: n - 1 for n in range(21, 45)}
        referrers |= {50: 50, 51: 52, 52: 51, 20: None, HOT_ID: None}
        referrers |= {60: 57, 61: 60, 62: 61, 63: 55}
        cycle = [57, 54, 59, 53, 58, 55, 56]
        referrers |= dict(zip(cycle, cycle[1:] + cycle[:1]))
        return [
            (
                n,
                referrers.get(n, self.pick([None, self.owner(self.customer_ids)])),
                self.moment(),
            )
            for n in self.customer_ids
        ] + [(70, UNKNOWN_ID, self.moment()), (71, 70, self.moment())]

    def products(self) -> list[tuple]:
        return [
            (n, self.pick(["0", "0.0050", "-1.2345", "3.5", "250"]))
            for n in self.product_ids
        ]

    def orders(self) -> list[tuple]:
        return [
            (n, self.owner(self.customer_ids), self.pick(STATUSES), self.moment())
            for n in self.order_ids
        ]

    def order_items(self) -> list[tuple]:
        return [
            (
                order_id,
                product_id,
                self.pick([1, 1, 3, 999]),
                self.pick(["0", "0.0050", "0.0049", "9.9", "1234.5678"]),
                self.pick([None, "0", "0.0001", "0.3333", "1"]),
            )
            for order_id in [*self.order_ids, UNKNOWN_ID]
            for product_id in self.random.sample(
                [1, 2, 3, 4, UNKNOWN_ID], self.pick([0, 1, 1, 3])
            )
        ]

    def payments(self) -> list[tuple]:
        keys = {(self.pick(self.order_ids[:150]), self.moment()) for _ in range(200)}
        keys |= {(self.order_ids[0], self.moment()) for _ in range(100)}
        keys.add((UNKNOWN_ID, self.moment()))
        return [
            (order_id, self.pick(["0", "0.01", "9.90"]), ts)
            for order_id, ts in sorted(keys)
        ]

    def events(self) -> list[tuple]:
        event_ids = [*range(-3, 400), *range(2**45, 2**45 + 50_000, 100)]
        burst_ts = EDGE_TIMES[3]
        owner_ids = [self.owner(self.customer_ids) for _ in event_ids]
        return [
            (
                n,
                owner_id,
                burst_ts if owner_id == HOT_ID and n % 3 == 0 else self.moment(),
                self.payload(),
            )
            for n, owner_id in zip(event_ids, owner_ids)
        ]

    def persons(self) -> list[tuple]:
        return [
            (n, "Zoë Q", " Baker ", "Nowhere", "Own", n % 3, "")
            for n in self.person_ids
        ]

    def skills(self) -> list[tuple]:
        names = ["Java", "java ", " JAVA", "Übrix", "übrix", "SQL", "Go\t", " ", ""]
        dates = [None, date(2024, 1, 1), date(2025, 6, 1)]
        return [
            (
                3 * n,
                self.owner(self.person_ids),
                self.pick(names),
                self.random.randint(1, 5),
                self.pick([0, 2, 4]),
                self.pick(dates),
            )
            for n in range(400)
        ] + [(2000 + n, 2, "Tied", 5, 4, None) for n in range(60)]

    def projects(self) -> list[tuple]:
        stacks = [
            None,
            "",
            ",",
            "Java, java ,SQL",
            "javascript",
            "Go\t,ÜBRIX",
            "SQLite",
            "Jáva",
        ]
        rows = []
        for n in range(120):
            start = self.moment().date()
            end = self.pick(
                [None, start + timedelta(days=self.pick([-9, 0, 1, 45, 400]))]
            )
            domain = self.pick([None, "", "Retail", "retail ", "Saúde"])
            person_id = self.owner(self.person_ids)
            stack = self.pick(stacks)
            rows.append(
                (n, person_id, f"T{n % 7}", "Lead", domain, start, end, None, stack)
            )
        return rows

    def inbox_events(self) -> list[tuple]:
        payloads = [
            *MALFORMED_JSON,
            *[None] * 20,
            *(self.payload() for _ in range(360)),
        ]
        return [
            (
                5 * n - 20,
                self.pick([4, self.random.randrange(60)]),
                RECEIVED_AT + timedelta(seconds=n),
                self.pick([None, *(self.owner(self.customer_ids) for _ in range(15))]),
                self.pick([None, *(self.moment() for _ in range(9))]),
                self.random.random() < 0.2,
                payload,
            )
            for n, payload in enumerate(payloads)
        ]

    def inbox_order_items(self) -> list[tuple]:
        def make_item(order_id: int, product_id: int) -> list:
            discount = self.pick([None, "0.12345", "1.00004"])
            return [
                order_id,
                product_id,
                2,
                "7.00005",
                discount,
                self.random.random() < 0.2,
            ]

        faults = [
            (0, None),
            (0, UNKNOWN_ID),
            (1, None),
            (1, 77),
            (1, 1),
            (2, None),
            (2, 0),
            (2, 2**31),
            (3, None),
            (3, "-0.00004"),
            (3, "-0.00005"),
            (3, "99999999.99995"),
            (4, "1.00005"),
            (4, "9.99995"),
        ]
        order_ids = self.order_ids
        # Build a dependency chain: each batch shares an order item key with the previous batch.
        batches = [
            [make_item(order_ids[n], 12), make_item(order_ids[n + 1], 12)]
            for n in range(200, 225)
        ]
        batches += [
            [make_item(order_id, 11) for order_id in order_ids[300:350]]
            for _ in range(2)
        ]
        for _ in range(70):
            batch_size = self.pick([1, 1, 2, 3])
            batch = [
                make_item(self.pick(order_ids[:20]), self.pick([5, 6, 7]))
                for _ in range(batch_size)
            ]
            for column_index, value in self.random.sample(
                faults, self.pick([0, 0, 1, 2])
            ):
                self.pick(batch)[column_index] = value
            batches.insert(self.random.randrange(len(batches)), batch)
        items = [(10 * n, item) for n, batch in enumerate(batches) for item in batch]
        self.random.shuffle(items)
        return [
            (n, batch_id, RECEIVED_AT, *item)
            for n, (batch_id, item) in enumerate(items)
        ]

    def inbox_records(self) -> list[tuple]:
        tables = [*model.RECORD_TABLES, model.CUSTOMERS, model.ORDER_ITEMS]
        requests = [
            (table.name, self.body(table))
            for table in self.random.choices(tables, k=1200)
        ]
        requests += [
            ("persons", body) for body in [*MALFORMED_JSON, None, "[]", "null", "{}"]
        ]
        requests += [
            (name, '{"id":1}') for name in ("PERSONS", "shop_events", "shop_coupons")
        ]
        requests += [("shop_products", '{"id":500,"cost":1}')] * 40
        self.random.shuffle(requests)
        # Build a foreign key chain: each new customer references the previous one as referrer.
        for n in range(45):
            referrer_id = 7999 + n if n else HOT_ID
            body = json.dumps({"id": 8000 + n, "referrer_id": referrer_id})
            requests.insert(25 * n, ("shop_customers", body))
        return [(3 * n, RECEIVED_AT, *request) for n, request in enumerate(requests)]

    def body(self, table: model.Table) -> str:
        json_fields = {} if self.random.random() > 0.02 else {"surplus": "1"}
        for field in table.fields:
            omit_probability = 0.97 if field.default is model.Default.NEXT_ID else 0.04
            if self.random.random() < omit_probability + (0.3 if field.nullable else 0):
                continue
            edge_values = EDGE_VALUES[field.type.split("(")[0]] + COMMON_EDGE_VALUES
            use_valid = self.random.random() > 0.1
            json_fields[field.name] = (
                self.sound_value(table, field) if use_valid else self.pick(edge_values)
            )
        return (
            "{"
            + ", ".join(f'"{key}": {value}' for key, value in json_fields.items())
            + "}"
        )

    def sound_value(self, table: model.Table, field: model.Field) -> str:
        if field.type == "bigint":
            existing_ids = (
                self.order_ids
                if (field.parent or table.name) == "shop_orders"
                else [1, 2, 3]
            )
            value = self.pick([*existing_ids[:3] * 3, *range(5000, 5040)])
            return json.dumps(self.pick([value, str(value)]))
        valid_values = {
            "int": ["1", '"5"'],
            "decimal": ['"0.5"', "1", "0.25"],
            "date": ['"2025-06-30"'],
            "timestamp_ntz": [
                '"2026-07-01 00:00:00"',
                '"2025-03-09 02:30:00"',
                '"2025-01-31"',
            ],
            "string": ['"paid"', '"Ação"'],
        }
        return self.pick(valid_values[field.type.split("(")[0]])
