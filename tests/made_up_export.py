"""Generate a small export of raw tables. All names, addresses, numbers and corrupt lines are synthetic test data.

Values are sampled from short lists of boundary values, so ties, duplicates and edge cases are common.
The data is skewed, with one hot key each for customers, orders and products.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.entities import ENTITIES, ID, TEXT, build_schema
from tillhouse.sources.line_archive import LINE_SCHEMA

SCHEMAS = {
    **{entity.bronze: entity.bronze_schema for entity in ENTITIES},
    **{entity.feed: entity.feed_schema for entity in ENTITIES},
    "campaign_lines": LINE_SCHEMA,
    "lookup_lines": build_schema(line_no=ID, line_text=TEXT),
}
ROW_COUNTS = {"customers": 90, "orders": 300, "order_items": 700, "products": 30}

TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)
NEW_YEAR = datetime(2026, 1, 1)
BRONZE_LOAD_TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2025, 10, 3) - TICK,
    datetime(2025, 10, 3),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 12, 31),
    NEW_YEAR + timedelta(hours=2),
]
FEED_LOAD_TIMES = [
    NEW_YEAR + days * DAY + offset
    for days in (0, 1, 9, 10, 11, 15, 20, 21, 30)
    for offset in (
        timedelta(0),
        TICK,
        timedelta(hours=1),
        timedelta(hours=2),
        timedelta(hours=18),
    )
]
DELAYS = [
    timedelta(0),
    timedelta(0),
    TICK,
    timedelta(hours=1),
    timedelta(hours=2),
    DAY,
    DAY + TICK,
    30 * DAY,
]
ORDER_AGES = (-700, -1, 0, 1, 7, 8, 30, 31, 59, 90, 91, 92, 93, 181, 400, 800)

HEADER = "id,customer_id,channel,amount,created_at"
CSV_IDS = ["7", "8", "007", '"9"', "", '""', "9" * 18] * 3 + [
    "9" * 19,
    "-1",
    " 7",
    "7.0",
    "٣",
    "#7",
]
CSV_TEXTS = [
    "ad",
    '"a, b"',
    '"say ""hi"""',
    '""""',
    "",
    " ",
    "é\t\r",
    '"' + 'x""' * 3000 + '"',
] * 2 + ['a"b', '"a" ']
CSV_CUSTOMERS = ["1", "1", "2", "3", "999", "", "x"]
CSV_AMOUNTS = ["0.5", "-12", '"3.25"', "99999999.99", ""] * 4 + [
    "1.",
    ".5",
    "1.234",
    "123456789",
    "+1",
    "1e2",
    "n/a",
]
CSV_TIMES = [
    *[
        "2025-12-24 23:59:59",
        "2025-12-25 00:00:00",
        '"2025-12-31 12:00:00"',
        "2025-03-09 02:30:00",
        "",
    ]
    * 5,
    *[
        "2025-02-29 00:00:00",
        "2025-12-01 24:00:00",
        "2025-12-01",
        "2025-12-01T10:00:00",
        "2025-12-01 10:00:00\r",
    ],
]


def decimals_with_null(*amounts: str) -> list[Decimal | None]:
    return [*map(Decimal, amounts), None]


VALUES = {
    "customer_id": [*range(-1, 30), *[1] * 15, None],
    "order_id": [*range(-2, 200), *[5] * 20, 2**62, None, None],
    "product_id": [*range(1, 16), *[1] * 7, None],
    "item_sequence": [*[1, 2, 3] * 6, *range(4, 30), None],
    "first_name": [" Ann ", "ann", "\tÉva ", "", "ｚ", "𝒜"] * 3 + [None],
    "last_name": ["Lee", " Lee", "Oz"] * 6 + [None],
    "email": [
        *(f"u{n}@shop.test" for n in range(40)),
        " U1@Shop.TEST ",
        "É@x.test",
        "a@b\n.c",
        "a.b@c",
        "",
        None,
    ],
    "phone": [
        *(f"+1 (555) 01{n:02d}" for n in range(99)),
        *["000-000", "n/a", "５５５", None] * 20,
    ],
    "country": ["US", "CA", "JP"] * 8 + ["us", "US ", "IN", None],
    "order_date": [*(date(2026, 1, 1) - age * DAY for age in ORDER_AGES), None],
    "order_amount": decimals_with_null(
        *["10.00", "0.01", "33.35", "200", "100000", "100000.01", "99999999.99"] * 2,
        "0",
        "-5",
    ),
    "tax_amount": decimals_with_null("0", "1.25", "1.25", "-3", "99999999.99"),
    "shipping_cost": decimals_with_null("0", "0", "4.99", "-0.01", "99999999.99"),
    "discount_amount": decimals_with_null(
        "0", "0.01", "10.00", "10.01", "-0.01", "5000", "99994999.99", "-99999999.99"
    ),
    "item_count": [0, 1, 2, 2, 3, -2, 2**31 - 1, None],
    "status": ["PENDING", "COMPLETED"] * 4
    + ["SHIPPED", "CANCELLED", "RETURNED", "cancelled", " COMPLETED", "", None],
    "quantity": [1, 1, 2, 0, -1, 2**31 - 1, None],
    "unit_price": decimals_with_null("5.00", "5.00", "0", "-1"),
    "line_total": decimals_with_null("5.00", "10.00", "0.01", "-5", "99999999.99"),
    "product_name": ["Bag", "bag", " Bag", 'Tea, "green"', "ｚ", "𝒜", "", None],
    "category": ["Food", "FOOD", "Home", None],
    "subcategory": ["Fresh", "Dry", None],
}


def write(output_dir: Path, seed: int) -> str:
    """Write a deterministic export for the given seed and return its path."""
    rng = random.Random(seed)
    tables = {
        "campaign_lines": _generate_campaign_lines(rng),
        "lookup_lines": _generate_lookup_lines(rng),
    }
    for entity in ENTITIES:
        history = _generate_versions(
            rng, entity, ROW_COUNTS[entity.name], BRONZE_LOAD_TIMES, DELAYS, []
        )
        tables[entity.bronze] = [
            {**row, "_operation": rng.choice(["INSERT", "UPDATE"])} for row in history
        ]
        tables[entity.feed] = _generate_versions(
            rng,
            entity,
            len(history) // 2,
            FEED_LOAD_TIMES,
            [*DELAYS, -40 * DAY],
            history,
        )
    return _write_tables(output_dir, tables)


def write_empty_export(output_dir: Path) -> str:
    return _write_tables(output_dir, {name: [] for name in SCHEMAS})


def _generate_versions(
    rng, entity, count, load_times, delays, existing_rows
) -> list[dict]:
    """Generate new versions, exact duplicates, redeliveries, and conflicting rows with the same key and timestamps."""
    rows = []
    for _ in range(count):
        loaded_at = rng.choice(load_times)
        row = {name: rng.choice(VALUES[name]) for name in entity.columns}
        row |= {"_loaded_at": loaded_at, "_updated_at": loaded_at - rng.choice(delays)}
        if rows and rng.random() < 0.4:
            base_row = rng.choice(rng.choice([rows, rows, existing_rows or rows]))
            attribute = rng.choice(entity.attributes)
            override = {attribute: row[attribute]}
            row = base_row | rng.choice(
                [
                    {},
                    override,
                    {"_loaded_at": loaded_at},
                    {"_loaded_at": loaded_at, **override},
                ]
            )
            row["_loaded_at"] = max(row["_loaded_at"], load_times[0])
        rows.append(row)
    return rows


def _generate_csv_lines(rng, count: int, field_values: list[list[str]]) -> list[str]:
    records = [",".join(map(rng.choice, field_values)) for _ in range(count)]
    lines = [
        *records,
        *records[:3],
        "",
        "  ",
        "\t",
        records[0] + ",",
        records[1].rpartition(",")[0],
        HEADER,
    ]
    rng.shuffle(lines)
    return lines


def _generate_campaign_lines(rng) -> list[dict]:
    def generate_contacts(count: int) -> list[str]:
        return _generate_csv_lines(
            rng, count, [CSV_IDS, CSV_CUSTOMERS, CSV_TEXTS, CSV_AMOUNTS, CSV_TIMES]
        )

    last_run = NEW_YEAR + timedelta(hours=2)
    files = {
        "spring.csv": (last_run - DAY, [HEADER, *generate_contacts(150)]),
        "_50%20off + été [2]:.csv": (
            last_run + DAY + TICK,
            ["", " ", HEADER, *generate_contacts(80)],
        ),
        "same_second.csv": (
            last_run + timedelta(milliseconds=999),
            [HEADER, *generate_contacts(40)],
        ),
        "swapped.csv": (
            last_run + timedelta(seconds=1),
            ["customer_id,id,channel,amount,created_at", *generate_contacts(5)],
        ),
        "header_only.csv": (last_run + DAY, [HEADER]),
        "blank.csv": (last_run + DAY, ["", "  "]),
        "plain.csv.gz": (last_run + DAY, [HEADER, "1,1,ad,1,"]),
        "春" * 120 + "/.csv": (last_run + 20 * DAY, [HEADER, "2,1,ad,1,"]),
        "marked.csv": (last_run + DAY, [f"\ufeff{HEADER}", "3,1,ad,1,"]),
        "unnamed.csv": (last_run - 40 * DAY, ["id,", "4,x"]),
    }
    rows = [
        {
            "file_name": name,
            "line_no": line_no,
            "modified_at": modified_at - (line_no - 1) * DAY,
            "line_text": text,
        }
        for name, (modified_at, lines) in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    rng.shuffle(rows)
    return rows


def _generate_lookup_lines(rng) -> list[dict]:
    lines = [
        " ",
        '"id","amount","created_at"',
        *_generate_csv_lines(rng, 80, [CSV_IDS, CSV_AMOUNTS, CSV_TIMES]),
    ]
    return [
        {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ][::-1]


def _write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
