"""A small shop dataset sampled from short lists of edge-case values, so collisions are frequent.

All names, addresses and malformed strings are synthetic test data.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from tillbook.sources.tables import CUSTOMER_FIELDS, ORDER_FIELDS

IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

MISSING_VALUES = [None, "", "NA", "null", "#N/A N/A"]
PADDED_MISSING_VALUES = [" ", " NA", f"None{IDEOGRAPHIC_SPACE}", "\t\n"]

CUSTOMER_IDS = [
    *(f"C{number}" for number in range(24)),
    "7",
    "007",
    "7 ",
    "c1",
    'C"9',
    "#5",
    "😀",
]
NAMES = [
    "Mara Quill",
    "mara quill",
    " Mara Quill\xa0",
    "\N{LATIN CAPITAL LETTER E WITH ACUTE}lan Roe",
    "E\N{COMBINING ACUTE ACCENT}lan Roe",
    "Elan Roe",
    'Zed "Z" Ash, Jr.',
    "Back\\slash\\",
    "Two\nLines",
    "Carriage\r\nReturn",
    "Lone\rReturn",
    "100% Wool",
    "Юна",
    "x" * 5000,
]
EMAILS = [
    *(f"person{number}@shop.example" for number in range(60)),
    *(f" PERSON{number}@Shop.Example " for number in range(10)),
    *["a@@b.c", "@.", "a.b@c", "a@b.c@d", "plain", "end@", " NAN"] * 2,
]
REGIONS = [
    "North",
    "north",
    " North",
    "Dunmarsh",
    "Île, Outer",
    "Unknown",
    'The "Flats"',
]
PRODUCTS = [
    *["Lamp", "Lamp", "Desk", 'Rule 12"', "Mug, 6 pack", "Crème Pot"] * 3,
    *[
        " Lamp\t",
        "lamp",
        "Lmap",
        "Dsk",
        "Creme Pot",
        "Padded",
        "Unlisted",
        "Z",
        "Long " * 800,
    ],
]
NUMBERS = [
    "10",
    "10.00",
    "1e1",
    " 20 ",
    "+.5",
    "7.",
    "0",
    "-3",
    "0.00005",
    "-0.00015",
    "1.0001",
]
NUMBERS += ["200", "200.0001", "0.5", "12.345", "1234567.005", "999999999999.9999"]
INVALID_NUMBERS = [
    "$5",
    "1,000",
    "12d",
    "inf",
    "1e16",
    "0x10",
    "\xa05",
    "1.2.3",
    "-",
    "٣",
]
STATUSES = [
    *["completed"] * 8,
    " DONE",
    "Complete\xa0",
    "canceled",
    "Cancelled",
    "refund",
]
STATUSES += ["REFUNDED", "refunded", "pending", "on hold", "On  Hold", "shipped"]
INVALID_DATES = [
    "31/02/2024",
    "2023-02-29",
    "1/2/24",
    "2024-01-05 10:00:00",
    "0000-01-01",
    "soon",
]

# Dates whose gaps fall exactly on and just past the churn threshold.
DATES = [
    date(2024, 5, 30) - timedelta(days_ago)
    for days_ago in (0, 1, 30, 90, 91, 121, 180, 181, 182, 425)
]
# Arrival timestamps that are exactly and just over 720 hours apart.
TIMESTAMPS = [
    datetime(2024, 2, 10) + timedelta(hours=hours, microseconds=micros)
    for hours, micros in ((0, -1), (0, 0), (5, 0), (720, 0), (720, 1), (3000, 0))
]

CATALOGUE = [
    ("P1", "Lamp", "Lighting", "12.50"),
    ("P1", "Lamp", "Lighting", "12.50"),
    ("P2", "Lamp", "Decor", "oops"),
    (None, "Desk", None, "0"),
    ("P4", 'Rule 12"', " Office", "2"),
    ("P5", "Mug, 6 pack", "Unknown", "NA"),
    ("P6", "Crème Pot", "Kitchen, Dining", "8"),
    ("P7", " Padded", "Office", "1"),
    ("P8", "Never Sold", "Retired", "5"),
    ("P9", "N/A", "Nameless", "3"),
    ("NULL", None, "NaN", None),
    ("P10", " ", "Blank", "1"),
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = random.Random(seed)

    def sample_value(values: list) -> str | None:
        return rng.choice(
            MISSING_VALUES + PADDED_MISSING_VALUES if rng.random() < 0.15 else values
        )

    def sample_date_string() -> str | None:
        day = rng.choice(DATES)
        formatted_dates = [
            f"{day}",
            f" {day}\n",
            f"{day.day}/{day.month}/{day.year}",
            f"{day:%m-%d-%Y}",
        ]
        return sample_value(
            [*formatted_dates * 3, f"{day:%Y/%m/%d}", rng.choice(INVALID_DATES)]
        )

    def make_order_row() -> tuple:
        product = sample_value([*PRODUCTS, "Unpriced"])
        return (
            sample_value([f"O{number}" for number in range(80)]),
            sample_value([*CUSTOMER_IDS, *["C1"] * 15, "GUEST", "C99"]),
            product,
            (
                None
                if product == "Unpriced"
                else sample_value(NUMBERS * 2 + INVALID_NUMBERS)
            ),
            sample_date_string(),
            sample_value(STATUSES),
        )

    def make_customer_row(*extra_ids: str) -> tuple:
        ids = [*CUSTOMER_IDS, *extra_ids]
        return (
            sample_value(ids),
            sample_value(NAMES),
            sample_value(EMAILS),
            sample_value(REGIONS),
            sample_date_string(),
        )

    def make_csv_content(dataset: str) -> str:
        field_names = ORDER_FIELDS if dataset == "orders" else CUSTOMER_FIELDS
        make_row = make_order_row if dataset == "orders" else make_customer_row
        header = rng.sample(field_names, len(field_names) - (rng.random() < 0.15))
        header += rng.choice([[], [], ["note"], [header[0]]])
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n", "\n\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for _ in range(rng.randrange(8)):
            values = dict(zip(field_names, make_row()))
            record = [values.pop(name, 'side "door",\nplease') for name in header]
            writer.writerow(
                rng.choice([record] * 6 + [record[:3], record + ["surplus"]])
            )
        content = rng.choice(["", BYTE_ORDER_MARK]) + buffer.getvalue()
        return rng.choice([content, content.rstrip("\r\n")])

    orders = [(*make_order_row(), rng.choice(TIMESTAMPS)) for _ in range(500)]
    order_updates = [
        (3 * number, *make_order_row(), rng.choice(TIMESTAMPS)) for number in range(120)
    ]
    order_updates.append(
        (1000, "NEW", "C1", "Lamp", "5", "2024-08-01", "done", TIMESTAMPS[-1])
    )
    files = [
        (f"branch/{number % 12}.csv", dataset, make_csv_content(dataset))
        for number, dataset in enumerate(["orders", "customers"] * 16 + ["stock"])
    ]
    files += [("empty.csv", "orders", text) for text in ("", "\n\r\n", BYTE_ORDER_MARK)]
    return {
        "raw_orders": orders + orders[:40] + orders[:1] * 20,
        "raw_customers": [(2 * number, *make_customer_row()) for number in range(80)],
        "raw_products": CATALOGUE,
        "customer_updates": [
            (n, *make_customer_row("C99", "C100", "C101")) for n in range(30)
        ],
        "order_updates": order_updates + order_updates[:15],
        "export_files": [
            (n, *file, TIMESTAMPS[0])
            for n, file in enumerate(files + files[:7], start=1)
        ],
    }


def make_tables_with_missing_values() -> dict[str, list[tuple]]:
    """Generate the edge-case tables with null amounts, null signup dates and an empty catalogue."""
    tables = make_edge_case_tables(seed=1)
    return {
        **tables,
        "raw_orders": [(*row[:3], None, *row[4:]) for row in tables["raw_orders"]],
        "raw_customers": [(*row[:5], None) for row in tables["raw_customers"]],
        "raw_products": [],
    }
