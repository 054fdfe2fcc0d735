"""A small synthetic shop dataset covering the edge cases that the schemas allow.

Keys are skewed: a third of the rows share one order, customer or product. The data includes null, non-finite,
half-cent and malformed values, tied timestamps, duplicate rows, and ids that differ only in case or whitespace.
"""

import json
import math
import random

from tests.building import (
    timestamp_at,
    make_correction,
    make_customer,
    make_order_line,
    make_product,
    make_sheet_xml,
    update,
    make_workbook,
)

# The last two sort one way by code point and the other way in UTF-16.
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    'a,"b"\\',
    "two\nlines",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
]
_CUSTOMER_IDS = [f"C{n}" for n in range(60)] + ["c1", "C1 ", *_EDGE_CASE_STRINGS]
_PRODUCT_IDS = [f"P{n}" for n in range(25)] + ["p1", *_EDGE_CASE_STRINGS]
_ORDER_IDS = [f"O{n}" for n in range(400)] + ["o1", " O1", *_EDGE_CASE_STRINGS]
_MALFORMED_DATES = [
    None,
    "",
    "31/2/2023",
    "3/13/2023",
    "5/3/23",
    " 5/3/2023",
    "5/3/2023\n",
    "2023-03-05",
    "1/1/1900",
]
_EDGE_CASE_DATES = ["29/2/2024", "05/03/2022", "31/12/9999", "10/10/1582", "1/1/0001"]
_EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    1.005,
    -1.005,
    0.004,
    -0.004,
    2.675,
    1e9 + 0.125,
]
_NAMES = [
    "Ann Lee",
    "ann  lee",
    "Anne Lee",
    "Ann Le",
    "Ann-Lee",
    "An12 na!",
    "Zoë O'Neil",
    "Bo\tRay",
    "123",
    "Bo Ray",
]
_PHONES = [
    "+1 212-555-0147",
    "(212) 555.0147 X89",
    "001.212.555.0147",
    "1-212-555-0147",
    "fax 2125550147",
    "555",
]


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)

    def sample_value(default, alternatives, probability=0.2):
        return rng.choice(alternatives) if rng.random() < probability else default

    def sample_skewed_id(ids):
        return sample_value(ids[0], ids, probability=2 / 3)

    def sample_date():
        valid_date = (
            f"{rng.randint(1, 28)}/{rng.randint(1, 12)}/{rng.randint(2021, 2024)}"
        )
        return sample_value(valid_date, _MALFORMED_DATES + _EDGE_CASE_DATES)

    def sample_timestamp():
        return timestamp_at(
            days=rng.choice([0, 0, 3, 7, 8, 400]),
            microseconds=rng.choice([0, 0, 0, 1, -1]),
        )

    def sample_order_values():
        return {
            "order_date": sample_date(),
            "ship_date": sample_date(),
            "ship_mode": sample_value("Ground", ["GROUND", "Air", None]),
            "customer_id": sample_skewed_id(_CUSTOMER_IDS),
            "product_id": sample_skewed_id(_PRODUCT_IDS),
            "quantity": sample_value(rng.randint(1, 5), [None, 0, -2, 10**12]),
            "price": sample_value(round(rng.uniform(1, 200), 2), _EDGE_CASE_AMOUNTS),
            "discount": sample_value(
                rng.choice([0.0, 0.1, 0.2]),
                [None, math.nan, math.inf, -0.1, 15.0, 0.145, 1.0],
            ),
            "profit": sample_value(round(rng.uniform(-20, 60), 4), _EDGE_CASE_AMOUNTS),
        }

    def sample_customer_values():
        return {
            "customer_name": sample_value(
                rng.choice(_NAMES), _EDGE_CASE_STRINGS + ["Lo" * 300, "Lo" * 300 + "n"]
            ),
            "email": sample_value(
                f"{rng.choice('uU')}{rng.randrange(40)}@example.com",
                [None, "", "a@b.test\n"],
            ),
            "phone": sample_value(
                f"555-010-{rng.randrange(70):04}", _PHONES + [None, ""]
            ),
            "country": sample_value(
                "Arvia", ["Belor", "ARVIA", "", None], probability=0.4
            ),
            "city": sample_value("Tol", ["Ure", None]),
            "segment": sample_value("Trade", ["Home", None]),
            "address": sample_value("1 Mill Row", _EDGE_CASE_STRINGS),
        }

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 5)
        return rng.sample(rows, len(rows))

    lines = [
        make_order_line(
            n - 5,
            sample_skewed_id(_ORDER_IDS),
            entered_at=sample_timestamp(),
            **sample_order_values(),
        )
        for n in range(1200)
    ]
    customers = [
        make_customer(
            sample_skewed_id(_CUSTOMER_IDS[:45] + _CUSTOMER_IDS[60:]),
            **sample_customer_values(),
        )
        for _ in range(160)
    ]
    products = [
        make_product(
            sample_skewed_id(_PRODUCT_IDS[:22] + _PRODUCT_IDS[25:]),
            sample_value(
                rng.choice(["Office", "Home & Yard", "NaN"]), _EDGE_CASE_STRINGS
            ),
            sample_value(
                rng.choice(["Pens", "Desks", "Lamps", "Seeds"]), _EDGE_CASE_STRINGS
            ),
            product_name=sample_value("blue pen", _EDGE_CASE_STRINGS),
            list_price=sample_value(4.99, _EDGE_CASE_AMOUNTS),
        )
        for _ in range(70)
    ]
    corrections = [
        make_correction(
            n,
            sample_skewed_id(_ORDER_IDS + ["new 1", "new 2"] * 9),
            changed_at=sample_timestamp(),
            is_cancelled=rng.choice([False, False, True, None]),
            **sample_order_values(),
        )
        for n in range(150)
    ]
    updates = [
        update(
            n,
            sample_skewed_id(_CUSTOMER_IDS),
            changed_at=sample_timestamp(),
            **sample_customer_values(),
        )
        for n in range(150)
    ]
    return {
        "raw_orders": add_duplicates(lines),
        "raw_customers": add_duplicates(customers),
        "raw_products": add_duplicates(products),
        "order_corrections": add_duplicates(corrections),
        "customer_updates": add_duplicates(updates),
        "order_files": _make_order_files(lines),
        "product_files": _make_product_files(products),
        "customer_workbooks": _make_customer_workbooks(customers),
    }


def _has_value(value):
    return math.isfinite(value) if isinstance(value, float) else value is not None


def _make_order_files(lines):
    def to_json(rows, format_key, **json_options):
        objects = [
            {
                format_key(k): v
                for k, v in row.items()
                if k != "entered_at" and _has_value(v)
            }
            for row in rows
        ]
        return json.dumps(objects, **json_options)

    standard_json = to_json(
        lines[:300], lambda key: key.replace("_", " ").title(), indent=2
    )
    return [
        ("usual.json", standard_json),
        ("_copy of usual.json", standard_json),
        (
            "../drift 100%+.json",
            to_json(lines[300:500], lambda key: f" ({key.replace('_', '-').upper()})"),
        ),
        ("one object.json", to_json(lines[500:501], str, ensure_ascii=False)[1:-1]),
        ("注文 file-" * 40 + ".json", to_json(lines[501:503], str)),
        ("cut off.json", standard_json[:5000]),
        ("trailing text.json", standard_json + " x"),
        ("no objects.json", "[]"),
        ("numbers.json", "[1, 2]"),
        ("empty.json", ""),
        ("null.json", None),
    ]


def _make_product_files(products):
    def format_csv_field(value):
        return (
            '"' + str(value).replace("\\", "\\\\").replace('"', '\\"') + '"'
            if _has_value(value)
            else ""
        )

    records = [",".join(map(format_csv_field, row.values())) for row in products]
    header = "Product ID,Category,Sub-Category,Product Name,List Price"
    return [
        (
            "usual.csv",
            "\n".join(
                [
                    header,
                    *records[:30],
                    "",
                    "P23,Office",
                    "P24,Office,Pens,nib,n/a,surplus",
                    "",
                ]
            ),
        ),
        (
            "windows.csv",
            "\r\n".join(
                ["\N{BYTE ORDER MARK}" + header.replace(" ", "-"), *records[30:]]
            ),
        ),
        ("header only.csv", header),
        ("empty.csv", ""),
        ("null.csv", None),
    ]


def _make_customer_workbooks(customers):
    def make_sheet(rows, columns, format_header):
        return make_sheet_xml(
            map(format_header, columns),
            *[[row[name] for name in columns] for row in rows],
        )

    columns = list(customers[0])
    standard_workbook = make_workbook(
        {
            "WorkSheet": make_sheet(
                customers[:90], columns, lambda name: name.replace("_", " ").title()
            )
        }
    )
    drifted_workbook = make_workbook(
        {
            "Notes": make_sheet_xml(["x"]),
            "WorkSheet": make_sheet(customers[90:], columns[-2::-1], str.upper),
        }
    )
    return [
        ("usual.xlsx", standard_workbook),
        ("drifted.xlsx", drifted_workbook),
        (
            "other sheet.xlsx",
            make_workbook({"Sheet1": make_sheet(customers[:3], columns, str)}),
        ),
        ("cut off.xlsx", standard_workbook[:500]),
        ("null.xlsx", None),
    ]
