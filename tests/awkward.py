"""A small synthetic dataset of edge cases: nulls, ties, duplicates and malformed text."""

import datetime
import random

from tests.support import rep_file, rep_xml, txn_file, txn_xml

REP_IDS = [-3, 1, 2, 3, 4, 5, 6, 7, 12, 887, 2**31, 2**53 + 1]
FIRST_NAMES = ["Ann", "Ann", "Bo ", "", None, "Zoë", "x" * 60]
LAST_NAMES = ["Oak", "Oak", "O'Neil", None]
TERRITORIES = [
    "EMEA",
    "EMEA",
    "emea",
    "EMEA ",
    "Andes",
    "Pacific Rim",
    "",
    None,
    "🌍" * 51,
]
PRODUCTS = [
    "Quorvanex",
    "Quorvanex",
    "quorvanex",
    " Balm ",
    "A<B & C",
    "",
    None,
    "é" * 51,
    "Salve",
]
CUSTOMERS = [
    *[
        "Ash Clinic",
        "Ash Clinic",
        "ASH  clinic ",
        "Ash Clinics",
        "Asp Clinics",
        "Ash Cliinc",
    ],
    *['Say "when", Ltd', "two\nlines", "back\\slash", "Café", "Café", "薬局", "薬😀"],
    *["～", "😀", "a", "", " ", None, None],
]
COUNTRIES = ["Peru", "Peru", "Peru", "peru", "Chad", "", None]
CURRENCIES = ["USD", "USD", "USD", "usd", "", None]
NUMBER_TEXTS = [
    *[
        "5",
        "5",
        "7",
        "120",
        "0",
        "-4",
        " 12 ",
        "\t3\n",
        "12.9",
        "-12.9",
        "1.25e3",
        ".5",
        "+8.",
    ],
    *["3000000000", "9" * 22, "1,200", "$5", "NaN", "5d", "٣", "", None],
]
DATE_TEXTS = [
    *[
        "1/1/2021",
        "03/31/2021",
        "4/1/2022",
        " 12/31/2022 ",
        "1/5/2023",
        "1/6/2023",
        "2/29/2020",
    ],
    *[
        "4/2/2023",
        "7/7/1890",
        "2/30/2023",
        "4/7/23",
        "2023-04-07",
        "1/5/2023 09:30",
        "",
        None,
    ],
]
REP_REFS = [*map(str, REP_IDS), "0012", " 1 ", "2.7", "r1", "40", "41", "99", "", None]
RIDS = [
    "r1",
    "r1",
    "rr2",
    "3",
    "r12",
    "r887 ",
    "r40",
    "r41",
    f"r{2**53 + 1}",
    "R4",
    "r",
    "",
    None,
]
ARRIVALS = [
    datetime.datetime(2023, 1, 5, 8),
    datetime.datetime(2023, 1, 5, 8),
    datetime.datetime(2023, 1, 5, 23, 59, 59, 999999),
    datetime.datetime(2023, 1, 6),
    datetime.datetime(2023, 4, 1),
]
# Bytewise order differs here from numeric, case-insensitive and UTF-16 order.
FILE_SUFFIXES = ["-10", "-9", "-a", "-B", " 100%+[x]", ":1", "-～", "-😀"]


def _stored(rng):
    choice = rng.choice
    reps = [
        (
            rep_id,
            choice(FIRST_NAMES),
            choice(LAST_NAMES),
            territory,
            choice([0.5, 1.25, None]),
        )
        for rep_id, territory in zip([*REP_IDS, 500, 501], TERRITORIES * 2)
    ]
    products = list(zip([8, 2, 3, 255, 256, 700, -300, 2**40, 9], PRODUCTS))
    customers = [
        (3 * n, name, choice(COUNTRIES)) for n, name in enumerate(CUSTOMERS, start=1)
    ]
    sale_dates = [
        datetime.date(year, month, day)
        for year in (2019, 2021, 2022)
        for month, day in [(1, 1), (1, 9), (3, 31), (4, 1), (12, 31)]
    ]
    sales = [
        (
            choice([*REP_IDS, 77, None]),
            choice([*(row[0] for row in customers[:-3]), 1000, None]),
            choice([*(row[0] for row in products[:-1]), 55, None]),
            choice([*sale_dates, None]),
            choice([1, 1, 2, 10, 0, -1, 2**31, None]),
            choice(CURRENCIES),
            choice([1, 1, 3, 9, 10, 0, -7, 10**8, None, None]),
        )
        for _ in range(500)
    ]
    sales += (
        sales[:20] + [(887, 9, 8, sale_dates[-1], 1, None, 3)] * 12 + [(None,) * 7] * 2
    )
    rng.shuffle(sales)
    txn_ids = [*range(-5, len(sales) - 6), 2**45]
    return {
        "stored_reps": reps,
        "stored_products": products,
        "stored_customers": customers,
        "stored_sales": [(txn_id, *sale) for txn_id, sale in zip(txn_ids, sales)],
    }


def _random_txn_fields(rng):
    field_values = [
        ["1", "2", None],
        REP_REFS,
        [*CUSTOMERS, *["New A", "New B", "new a"] * 3],
        COUNTRIES,
        DATE_TEXTS,
        [*PRODUCTS, "Tonic", "tonic"],
        NUMBER_TEXTS,
        NUMBER_TEXTS,
        CURRENCIES,
    ]
    return [rng.choice(values) for values in field_values]


def _random_rep_fields(rng):
    commissions = ["0.5", " 1.25", "1e-1", "0,5", "0.5%", "", None]
    return [
        rng.choice(x) for x in (RIDS, FIRST_NAMES, LAST_NAMES, TERRITORIES, commissions)
    ]


def _generate_records(rng):
    def make_nested_txn():
        ref, rep, customer, country, day, product, qty, amount, currency = (
            _random_txn_fields(rng)
        )
        total = None if rng.random() < 0.05 else (amount, currency)
        sale = None if rng.random() < 0.05 else (day, product, qty, total)
        return ref, rep, customer, country, sale

    def make_nested_rep():
        rid, first, last, territory, commission = _random_rep_fields(rng)
        return rid, None if rng.random() < 0.1 else (first, last), territory, commission

    def add_lineage(records_by_file):
        arrival_times = {name: rng.choice(ARRIVALS) for name in records_by_file}
        strides = {name: rng.choice([1, 1, 7]) for name in records_by_file}
        rows = [
            (name, 1 + index * strides[name], arrival_times[name], *record)
            for name, records in records_by_file.items()
            for index, record in enumerate(records)
        ]
        return rng.sample(rows, len(rows))

    txns = {
        f"SalesTxn{suffix}.xml": [make_nested_txn() for _ in range(40)]
        for suffix in FILE_SUFFIXES
    }
    for copy_name in ("again", "once-more", "yet-again"):
        txns[f"{copy_name}.xml"] = txns["SalesTxn-9.xml"]
    txns["reversed.xml"] = txns["SalesTxn-9.xml"][::-1]
    txns["strangers.xml"] = [("1", "99", "Nobody", "Chad", None)]
    txns["strangers-empty.xml"] = [
        ("1", "99", "Nobody", "Chad", ("", None, None, None))
    ]
    txns["strangers-null.xml"] = [
        ("1", "99", "Nobody", "Chad", (None, None, None, None))
    ]
    reps = {
        f"Reps{suffix}.xml": [make_nested_rep() for _ in range(9)]
        for suffix in FILE_SUFFIXES
    }
    return {"txn_records": add_lineage(txns), "rep_records": add_lineage(reps)}


def _generate_files(rng):
    def make_txn_file():
        return txn_file(*(txn_xml(*_random_txn_fields(rng)) for _ in range(25)))

    txn_files = {f"SalesTxn{suffix}.xml": make_txn_file() for suffix in FILE_SUFFIXES}
    txn_files |= {
        "_SalesTxn-hidden.xml": make_txn_file(),
        ".SalesTxn/dotted.xml.gz": make_txn_file(),
        "SalesTxn-9.xml.bak": txn_files["SalesTxn-9.xml"],
        "SalesTxn-none.xml": "<txns/>",
        "SalesTxn-empty.xml": "",
        "SalesTxn-cut.xml": make_txn_file().removesuffix("</txns>"),
        "SalesTxn-ampersand.xml": txn_file(txn_xml(), "<txn>a & b</txn>", txn_xml()),
        "salestxn-1.xml": make_txn_file(),
        "Reps-0.xml": rep_file(rep_xml("r99")),
        "notes.txt": "",
    }
    rep_files = {
        "Reps-10.xml": rep_file(
            *(rep_xml(*_random_rep_fields(rng)) for _ in range(40))
        ),
        "Reps-9.xml": rep_file(rep_xml("r99")),
        "Reps-broken.xml": "<salesteam>",
        "Reps-0.txt": "notes",
        "Archive-reps.xml": rep_file(rep_xml("r99")),
    }
    txn_files |= {
        f"SalesTxn{name}.xml": make_txn_file()
        for name in ("薬" * 80, " A", "%20A", "%2F", "%25")
    }
    later_files = {
        "SalesTxn-5 %.xml": txn_file(
            txn_xml(customer="Late", product="Late"), txn_xml(rep="99")
        ),
        "SalesTxn-cut.xml": make_txn_file(),
        "SalesTxn-ampersand.xml": "<txns><!--",
        "SalesTxn-none.xml": make_txn_file(),
        "SalesTxn-9.xml": make_txn_file(),
    }
    return {
        table: [(name, rng.choice(ARRIVALS), body) for name, body in files.items()]
        for table, files in {
            "txn_files": txn_files,
            "rep_files": rep_files,
            "later_txn_files": later_files,
        }.items()
    }


def generate_tables(seed=1):
    rng = random.Random(seed)
    return {**_stored(rng), **_generate_records(rng), **_generate_files(rng)}
