"""A small edge-case dataset covering ties, boundary values, nulls, duplicates and hot keys.

All data, including the malformed JSON and corrupt messages, is synthetic.
"""

import json
import random
from datetime import timedelta

from tests.support import (
    at,
    encode_avro_value,
    message,
    order,
    make_served_order,
    varint,
)

STORES = [
    "hub",
    "hub",
    "hub",
    "Hub",
    "hub ",
    "",
    "a/b=c%",
    "Café",
    "Café",
    "__HIVE_DEFAULT_PARTITION__",
    "x" * 300,
]
SYSTEMS = ["POS", "POS", "IOS", "ANDROID", " ios ", "pos", "ıos", "\tPOS", "", None]
DRINKS = [
    "Latte",
    "Latte",
    "Latte",
    "latte",
    "Mocha",
    "a|b",
    "抹茶",
    "Ａ",
    "🍓",
    'say "hi"\nplease\\',
    "",
    None,
]
CUSTOMERS = (
    ["customer_0"] * 8
    + ["", None, " ", "Customer_0"]
    + [f"customer_{i}" for i in range(1, 13)]
)
QUANTITIES = [1, 1, 1, 2, 3, 7, 150, 0, -1, -7, None]
PRICES = [
    100.0,
    100.0,
    100.0,
    100.0,
    120.5,
    400.0,
    400.01,
    25.0,
    24.99,
    0.0,
    1.005,
    33.3333,
    10000.0,
]

VALID_TIMES = [
    "2026-03-08T02:30:00",
    "2026-03-26T07:05:09.123456",
    "2026-03-26T07:05:09.1234569",
    " 2026-03-26 07:05 ",
    "2026-03-27",
    "2026-03-27T23:59:59.999999+05:30",
    "2026-03-30T00:00:00Z",
    "1969-12-31T23:59:59.5",
    "2000-01-01T00:00:00",
]
INVALID_TIMES = [
    "",
    "junk",
    "2026",
    "2026-3-26",
    "2026-02-30T00:00:00",
    "0000-01-01",
    "2026-03-26T24:00:00",
    "2026-03-26T07",
    "2026-03-26T07:05Z",
    "2026-03-26T07:05:60",
    "2026-03-26T07:05:09.",
    "2026-03-26T07:05:09\n",
    "2026-03-26T07:05:09 UTC",
    "\t2026-03-26",
    "now",
]

_TIME_JITTERS = [
    timedelta(microseconds=micros) for micros in (0, 0, 0, 0, 1, -1, 20_000_000)
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    served_orders = _generate_served_orders(rng)
    raw_orders = _generate_raw_orders(rng)
    return {
        "served_orders": served_orders,
        "raw_orders": raw_orders,
        "order_messages": _generate_messages(rng, raw_orders),
        "consumer_commits": _commits(rng),
        "order_submissions": _generate_submissions(),
        "raw_files": _generate_raw_files(rng, raw_orders),
    }


def _fields(rng: random.Random) -> dict:
    return {
        "order_id": rng.choice(["", *(f"o{i}" for i in range(60))]),
        "store_id": rng.choice(STORES),
        "system": rng.choice(SYSTEMS),
        "drink": rng.choice(DRINKS),
        "quantity": rng.choice(QUANTITIES),
        "price": rng.choice(PRICES),
        "customer_id": rng.choice(CUSTOMERS),
    }


def _generate_served_orders(rng: random.Random) -> list[dict]:
    """Generate order bursts at 15-minute intervals around a DST transition, so many gaps fall exactly on a threshold."""
    rows = []
    for _ in range(260):
        visit = _fields(rng)
        day_offset = rng.choice([rng.randrange(-35, 18), rng.randrange(-2, 3)])
        visit_start = at("2026-03-08") + timedelta(
            days=day_offset, hours=rng.choice([2, 2, 14, 23.5])
        )
        for _ in range(rng.choice([1, 1, 2, 3, 6])):
            fields = _fields(rng) | {
                "customer_id": visit["customer_id"],
                "store_id": visit["store_id"],
            }
            fields["order_id"] += rng.choice(["", "-old"])
            revenue = (
                None
                if fields["quantity"] is None
                else round(fields["quantity"] * fields["price"], 2)
            )
            order_ts = (
                visit_start
                + timedelta(minutes=15 * rng.randrange(5))
                + rng.choice(_TIME_JITTERS)
            )
            rows += [
                make_served_order(order_ts, revenue=revenue, **fields)
            ] * rng.choice([1, 1, 1, 2])
    null_revenue_order = make_served_order(
        store_id="unpaid",
        quantity=None,
        revenue=None,
        drink=None,
        customer_id="passer-by",
    )
    return [
        *rows,
        *[rows[0]] * 300,
        null_revenue_order,
        make_served_order("2026-03-28", store_id="new", customer_id=None),
    ]


def _generate_raw_orders(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(300):
        order_ts = at(
            rng.choice(["2026-03-26 23:00", "2026-03-28 12:00", "2026-03-29 23:00"])
        )
        order_ts += timedelta(minutes=10 * rng.randrange(10)) + rng.choice(
            _TIME_JITTERS
        )
        delay = timedelta(
            seconds=rng.choice([0, 0, 120, 3600, -3600, 86400, 3 * 86400])
        ) + rng.choice(_TIME_JITTERS)
        timestamp_str = rng.choice(
            [order_ts.isoformat()] * 80 + VALID_TIMES + INVALID_TIMES
        )
        invalid_fields = rng.choice(
            [{}] * 25 + [{"price": -0.01}, *({name: None} for name in order())]
        )
        rows += [
            _fields(rng)
            | {"timestamp": timestamp_str, "arrived_at": order_ts + delay}
            | invalid_fields
        ] * rng.choice([1, 1, 2])
    return [*rows, dict.fromkeys(order()) | {"arrived_at": at("2026-03-08 02:30")}]


def _generate_messages(rng: random.Random, raw_orders: list[dict]) -> list[dict]:
    valid_value = encode_avro_value(order())
    corrupt_values = [
        None,
        b"",
        b"\0",
        b"\0\0\0\0\1",
        b"\1" + valid_value[1:],
        json.dumps(order()).encode(),
        encode_avro_value(order(), schema_id=2),
        encode_avro_value(order(), schema_id=-7),
        valid_value[:-1],
        valid_value[:32],
        valid_value + b"\xff trailing",
        valid_value.replace(b"Latte", b"L\xfftte"),
        valid_value.replace(b"Latte", b"\xed\xa0\x80te"),
        valid_value[:5] + varint(-2) + valid_value[6:],
        valid_value[:5] + varint(2**40) + valid_value[6:],
        valid_value[:5] + b"\x80" * 12,
        encode_avro_value(order(quantity=2**31)),
    ]
    records = [(value, at("2026-03-08 02:30:30")) for value in corrupt_values]
    for row in raw_orders:
        if None not in row.values():
            landing_delay = timedelta(
                seconds=rng.choice([0, 59.5, 600, 900])
            ) + rng.choice(_TIME_JITTERS)
            id_override = rng.choice([{}] * 9 + [{"order_id": f"lost-{len(records)}"}])
            records += [
                (
                    encode_avro_value(row | id_override),
                    row["arrived_at"] - landing_delay,
                )
            ] * rng.choice([1, 1, 2, 3])
    keys = [b"o1", b"", None, b"\xff", "é".encode()]
    return [
        message(
            60_000 + 401 * i,
            value,
            arrived_at.isoformat(),
            topic_partition=rng.choice([0, 0, 0, 1, 5]),
            key=rng.choice(keys),
        )
        for i, (value, arrived_at) in enumerate(records)
    ]


def _commits(rng: random.Random) -> list[dict]:
    commits = [
        {
            "group_id": rng.choice(["sink", "Sink", "", "tail/1"]),
            "topic_partition": rng.choice([0, 1, 9]),
            "next_offset": rng.choice(
                [0, 65_536, 60_000 + 401 * 50, 131_071, 140_000, 10**12]
            ),
            "committed_at": at("2026-03-30") + timedelta(minutes=rng.randrange(3)),
        }
        for _ in range(30)
    ]
    return [
        *commits,
        commits[0],
        commits[0] | {"group_id": "elsewhere", "topic_partition": 9},
    ]


def generate_edge_case_json() -> list[str]:
    """Generate single-line payloads covering valid orders, schema violations and malformed JSON."""
    valid_json = json.dumps(order())
    field_overrides = [
        {"quantity": 2.0},
        {"quantity": 1.5},
        {"quantity": "-3"},
        {"quantity": " 3"},
        {"quantity": ""},
        {"quantity": True},
        {"quantity": 2**31 - 1, "price": 0.01},
        {"quantity": 2**31},
        {"quantity": None, "price": None},
        {"price": 250},
        {"price": "12.50"},
        {"price": "1e3"},
        {"price": "NaN"},
        {"price": {"amount": 3}},
        {"price": -0.0},
        {"price": 1e-7},
        {"customer_id": 17},
        {"customer_id": 1.5, "system": False},
        {"drink": ["Latte", {"z": 1, "a": None}]},
        {"drink": 'é "quoted"\n🍓 ', "order_id": ""},
        {"timestamp": 1775019489},
        {"timestamp": "junk", "price": -1},
        {
            "till": {"quantity": "n/a"},
            "Drink": "other",
            "": 1,
            "a.b": [],
            "note": "n" * 30_000,
        },
    ]
    return [
        valid_json,
        *(json.dumps(order(**overrides)) for overrides in field_overrides),
        json.dumps(dict(reversed(order(drink="é🍓 ").items())), ensure_ascii=False),
        valid_json.replace("store_id", "Store_ID"),
        f"  {valid_json}\t",
        "{}",
        valid_json[:-1],
        valid_json[:40],
        valid_json + " and more",
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        valid_json + "]}",
        valid_json.replace('"', "'"),
        json.dumps(valid_json),
        f"[{valid_json}]",
        "null",
        "503",
        "upstream timed out",
    ]


def _generate_submissions() -> list[dict]:
    payloads = [
        *generate_edge_case_json(),
        json.dumps(order()),
        json.dumps(order(), indent=2),
        "",
        None,
    ]
    payloads += [
        json.dumps(order(timestamp=timestamp_str))
        for timestamp_str in VALID_TIMES + INVALID_TIMES
    ]
    return [
        {"submission_id": 3 * i, "received_at": at("2026-04-01"), "payload": payload}
        for i, payload in enumerate(payloads)
    ]


def _generate_raw_files(rng: random.Random, raw_orders: list[dict]) -> list[dict]:
    orders = [{name: row[name] for name in order()} for row in raw_orders[:90]]
    lines = [json.dumps(fields) for fields in orders]
    contents = {
        "array.json": json.dumps(orders[:30]),
        "again.json": json.dumps(orders[:30]),
        "indented.json": "\n " + json.dumps(orders[30:40], indent=2),
        "strings.json": json.dumps(
            [*generate_edge_case_json(), json.dumps(order(), indent=2), ""]
        ),
        "mixed.json": json.dumps(
            [503, None, order(), [order()], order(quantity="two"), True]
        ),
        "lines.json": "\n".join(lines[40:70]) + "\n",
        "crlf.json": "\r\n \r\n".join(lines[70:]),
        "odd lines+.json": "\n".join(generate_edge_case_json()),
        "cut.json": json.dumps(orders[:5])[:-20],
        "trailing.json": json.dumps(orders[:2]) + "\n" + lines[0],
        "none.json": "[]",
        "blank.json": " \n",
        "empty.json": "",
        "upload.json.tmp": lines[0],
        "LOUD.JSON": lines[0],
        "notes.txt": "restarted by hand",
    }
    partition_dirs = [
        f"raw/orders/YEAR=2026/MONTH=03/DAY=26/HOUR={hour}/"
        for hour in ("00", "07", "23")
    ]
    files = {
        rng.choice(partition_dirs) + name: content for name, content in contents.items()
    }
    files |= {
        "raw/orders/": "",
        "top.json": lines[1],
        "raw/orders/YEAR=2026/part.json": lines[2],
        "raw/other/YEAR=2026/MONTH=03/DAY=26/HOUR=07/a.json": lines[3],
        "raw/orders/YEAR=2026/MONTH=03/DAY=27/HOUR=01/broken.json": "[{",
    }
    return [
        {
            "path": path,
            "modified_at": at("2026-03-26") + timedelta(hours=rng.randrange(48)),
            "content": content,
        }
        for path, content in files.items()
    ]
