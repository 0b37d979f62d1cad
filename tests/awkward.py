"""Generate a snapshot in which nearly every row contains an edge case.

All people, products and corrupted lines are synthetic test data. Values are drawn from small
pools so that ties, duplicate rows, duplicate keys and near matches are common.
"""

import random
from datetime import date, datetime, timedelta

from starloom import schemas

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
# Space IDs far enough apart to span several partitions of the merged tables.
ID_STEP = 300_000

FIRST_NAMES = ["Ana", "ana", " Ana", "Anna ", "Änna", "Hanna"]
FIRST_NAMES += ["\tAna", "\xa0Bo", "😀na", "ｚ", "", "  "]
LAST_NAMES = [
    "Lind",
    "LIND",
    "Lund",
    "Linde",
    "Łindé",
    "Lindberg",
    'O"Lind',
    "Li",
    "",
    None,
]
BIRTHDATES = [date(1980, 5, 5)] * 3 + [
    date(1900, 1, 1),
    date(2025, 1, 1),
    date(2025, 1, 2),
    None,
]
BAD_DATES = [
    0,
    -1,
    None,
    202401,
    120240101,
    20230229,
    21000229,
    20241301,
    20240100,
    -2024010,
]
START_TIMESTAMPS = [
    datetime(2020, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 9, 0, 0, 5),
]

# Raw field values injected into columns of any type to exercise type conversion edge cases.
EDGE_CASE_FIELDS = [
    *("+7", "-0", "007", " 7", "7 ", "7.0", "1e3", "٣", "-", " ", "7 ", '"7"'),
    *(str(INT_MAX), str(INT_MAX + 1), str(INT_MIN), str(2**63), "0" * 60 + "1"),
    *("2024-02-29", "2023-02-29", "2024-2-9", "0000-01-01", "1000-01-01", "1582-10-10"),
    *(
        "2024-03-10 02:30:00",
        "2024-03-10 24:00:00",
        "2024-03-10T02:30:00",
        "2024-03-10 02:30",
    ),
    *("😀" * 50, "😀" * 51, "x" * 50 + " ", '"a,b"', "\\N", "null", "#"),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice

    def maybe_corrupt_key(key: str) -> str | None:
        return pick([key] * 8 + [key.lower(), f"{key}  ", f" {key}", None, ""])

    def maybe_replace(value, *edge_cases):
        return value if rng.random() < 0.8 else pick(edge_cases)

    def generate_date() -> date:
        return date(2023, 1, 1) + timedelta(
            pick([0, 1, 29, 30, 364, 365, rng.randrange(700)])
        )

    def generate_customer_id(num_ids: int) -> int | None:
        index = pick([1, rng.randrange(num_ids), rng.randrange(num_ids)])
        return maybe_replace(2**32 + index * ID_STEP, None, -1)

    def generate_customer(num_ids: int = 40) -> tuple:
        return (
            generate_customer_id(num_ids),
            maybe_corrupt_key(f"KU{rng.randrange(90)}"),
            maybe_replace(pick(FIRST_NAMES), None),
            pick(LAST_NAMES),
            pick(["S", "M", " s", "m ", "Single", "", None]),
            pick(["F", "M", "f ", "Male", "n/a", None, None]),
            pick([None, date(1500, 3, 1), *(date(2024, 1, n) for n in range(1, 5))]),
        )

    def generate_product() -> tuple:
        key = f"{pick(['AA-BB', 'CC-DD', 'EE-FF', 'ÖÖ-GG'])}-P{pick([1, rng.randrange(14)])}"
        return (
            maybe_replace(rng.randrange(50) * ID_STEP, None),
            maybe_replace(maybe_corrupt_key(key), "AA-BB", "AA", "AA-BB-", "AA_BB_P2"),
            pick(["Red Tent", "Blue Tent", "Red Stove", "", None]),
            maybe_replace(rng.randrange(1, 60), None, 0, -5, 70_000),
            pick(["M ", "R", " s", "T ", "X", None]),
            maybe_replace(
                pick(
                    [
                        *START_TIMESTAMPS,
                        datetime.combine(generate_date(), datetime.min.time()),
                    ]
                ),
                None,
                START_TIMESTAMPS[0],
            ),
            pick([None, *START_TIMESTAMPS, datetime(2024, 3, 9, 2, 30)]),
        )

    def generate_sale() -> tuple:
        order_date = generate_date()
        quantity = rng.randrange(1, 4)
        price = pick([9, 10, 10, 10, 3, 30, 31])
        dates = [
            order_date + timedelta(days)
            for days in (0, pick([-1, 0, 2, 9]), pick([-3, 2, 8]))
        ]
        date_ints = [
            maybe_replace(int(f"{day:%Y%m%d}"), *BAD_DATES, 20240229) for day in dates
        ]
        return (
            maybe_corrupt_key(f"SO{pick([1, rng.randrange(60), rng.randrange(60)])}"),
            maybe_corrupt_key(f"P{rng.randrange(16)}"),
            generate_customer_id(60),
            *date_ints[:2],
            maybe_replace(date_ints[2], 99991231, 10000101, 20000229),
            maybe_replace(quantity * price, None, 0, -7, 25, INT_MIN),
            maybe_replace(quantity, None, 0, -1, 50_000),
            maybe_replace(price, None, 0, -price, INT_MAX, INT_MIN),
        )

    def generate_demographic() -> tuple:
        key = pick(["", "NAS", "NAS", "nas", "NASNAS"]) + f"KU{rng.randrange(90)}"
        return (
            maybe_corrupt_key(key),
            pick(BIRTHDATES),
            pick(["F", " male", "FEMALE ", "m", "x", "", None]),
        )

    def generate_location() -> tuple:
        countries = [
            "DE",
            " de",
            "USA",
            "us ",
            "DE\xa0",
            "México",
            "méxico ",
            "n/a",
            " ",
            None,
        ]
        return maybe_corrupt_key(f"K-U-{rng.randrange(90)}"), pick(countries)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 6)
        rng.shuffle(rows)
        return rows

    def build_feed(rows: list[tuple]) -> list[tuple]:
        hour_offsets = [0, 0, 2.5, 6, 168, 168 + 1 / 3600, 336, 1000]
        timestamps = [
            datetime(2024, 3, 10) + timedelta(hours=pick(hour_offsets)) for _ in rows
        ]
        return add_duplicates(
            [
                (update_id, timestamps[update_id], *row)
                for update_id, row in enumerate(rows)
            ]
        )

    tables = {
        schemas.CUSTOMERS: add_duplicates([generate_customer() for _ in range(110)]),
        schemas.PRODUCTS: add_duplicates([generate_product() for _ in range(70)]),
        schemas.SALES: add_duplicates([generate_sale() for _ in range(700)]),
        schemas.DEMOGRAPHICS: add_duplicates(
            [generate_demographic() for _ in range(200)]
        ),
        schemas.LOCATIONS: add_duplicates([generate_location() for _ in range(110)]),
        schemas.CATEGORIES: [
            ("AA_BB", "Shelter", "Tents", "Yes"),
            ("aa_bb ", "shelter ", None, "No"),
            ("CC_DD", None, "Stoves", None),
            ("öö_gg", "Galley", "", "No"),
            ("XX_YY", "Unused", "n/a", "No"),
            (None, "Lost", "Lost", "No"),
        ],
    }
    resent_customers = rng.choices(tables[schemas.CUSTOMERS], k=20)

    def build_extract_line(row: tuple) -> str:
        fields = ["" if value is None else str(value) for value in row]
        if rng.random() < 0.5:
            fields[rng.randrange(len(fields))] = pick(EDGE_CASE_FIELDS)
        return ",".join(
            maybe_replace(
                fields, fields, fields[1:], [*fields, ""], [], ["   "], ["\t"]
            )
        )

    extract_lines = [("only header.csv", 1, schemas.LOCATIONS, "cid,cntry")]
    for table, rows in tables.items():
        lines = [build_extract_line(row) for row in rows]
        files = {
            f"{table} a+b%20=ü.csv": enumerate(["", *lines[0::3]], start=1),
            f"_{table}.csv": enumerate([lines[1], *lines[1::3]], start=1),
            f"{table}[headless].csv": enumerate(lines[2::3], start=2),
        }
        for file_name, numbered_lines in files.items():
            extract_lines += [
                (file_name, line_number, table, text)
                for line_number, text in numbered_lines
            ]
    rng.shuffle(extract_lines)

    return tables | {
        schemas.CUSTOMER_FEED: build_feed(
            [generate_customer(55) for _ in range(70)]
            + [(*row[:-1], generate_date()) for row in resent_customers]
        ),
        schemas.PRODUCT_FEED: build_feed([generate_product() for _ in range(30)]),
        schemas.SALES_FEED: build_feed(
            add_duplicates([generate_sale() for _ in range(90)])
        ),
        "extract_lines": extract_lines,
    }
