"""Row-by-row Python reference implementation of the XML load, used to verify Spark's results."""

import datetime
import re
from dataclasses import dataclass, field
from decimal import Decimal
from xml.etree import ElementTree

from tests.support import sql

WHITE_SPACE = " \t\r\n"


def number(text):
    text = (text or "").strip(WHITE_SPACE)
    return (
        text
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
        else None
    )


def double(text):
    return number(text) and float(number(text))


def whole(text):
    if number(text) is None or abs(float(text)) > 1e19:
        return None
    value = 0 if abs(float(text)) < 0.5 else int(Decimal(number(text)))
    return value if -(2**63) <= value < 2**63 else None


def date(text):
    match = re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4})", (text or "").strip(WHITE_SPACE), re.ASCII
    )
    try:
        return match and datetime.date(int(match[3]), int(match[1]), int(match[2]))
    except ValueError:
        return None


def _extract_txn_fields(txn):
    total = txn.find("sale/total")
    paths = [
        "customer",
        "country",
        "sale/date",
        "sale/product",
        "sale/qty",
        "sale/total",
    ]
    currency = None if total is None else total.get("currency")
    return [txn.get("txnID"), txn.get("repID"), *map(txn.findtext, paths), currency]


def _extract_rep_fields(rep):
    paths = ["name/first", "name/sur", "territory", "commission"]
    return [rep.get("rID"), *map(rep.findtext, paths)]


def _parse(files, row_tag, extract_fields):
    records, malformed_files = [], []
    for name, body in files:
        try:
            elements = ElementTree.fromstring(body.encode()).iter(row_tag)
        except ElementTree.ParseError:
            malformed_files.append(name)
            continue
        for pos, element in enumerate(elements, start=1):
            records.append(
                (name, pos, *(text or None for text in extract_fields(element)))
            )
    return records, malformed_files


def _find_matching_files(data_dir, table, pattern):
    files = sql(data_dir, f"SELECT file_name, body FROM {table}")
    return sorted(
        (f for f in files if re.search(pattern, f[0])), key=lambda f: f[0].encode()
    )


def raw_txns(data_dir):
    """Return the raw transactions in load order and the names of the malformed files."""
    return _parse(
        _find_matching_files(data_dir, "txn_files", r"SalesTxn.*\.xml"),
        "txn",
        _extract_txn_fields,
    )


def later_txns(data_dir):
    """Return the raw transactions added by a second, incremental load, in load order."""
    initial_names = {
        name for (name,) in sql(data_dir, "SELECT file_name FROM txn_files")
    }
    loaded_names = initial_names.difference(raw_txns(data_dir)[1])
    files = _find_matching_files(data_dir, "later_txn_files", r"SalesTxn.*\.xml")
    return _parse(
        [file for file in files if file[0] not in loaded_names],
        "txn",
        _extract_txn_fields,
    )[0]


def typed_txns(data_dir):
    def cast_record(
        name, pos, _, rep, customer, country, day, product, qty, amount, currency
    ):
        sale = date(day), product, whole(qty), currency, whole(amount)
        return name, pos, whole(rep), customer, country, *sale

    return [cast_record(*record) for record in raw_txns(data_dir)[0]]


def raw_reps(data_dir, max_files=None):
    """Parse the first ``max_files`` rep files (default all) into records and malformed file names."""
    return _parse(
        _find_matching_files(data_dir, "rep_files", r"Reps.*\.xml")[:max_files],
        "rep",
        _extract_rep_fields,
    )


@dataclass
class LoadResult:
    reps: dict = field(default_factory=dict)
    products: list = field(default_factory=list)
    customers: list = field(default_factory=list)
    sales: list = field(default_factory=list)
    places: list = field(default_factory=list)
    quarantine: list = field(default_factory=list)


def full_load(data_dir, incremental_txns=()):
    result = LoadResult()
    (reps, bad_rep_files), (txns, bad_txn_files) = raw_reps(data_dir, 1), raw_txns(
        data_dir
    )
    for feed, names in {"reps": bad_rep_files, "txns": bad_txn_files}.items():
        result.quarantine += [
            (feed, name, None, "malformed_file", None) for name in names
        ]

    for name, pos, rid, first, last, territory, commission in reps:
        rep_id = whole((rid or "").replace("r", ""))
        if rep_id is None or rep_id in result.reps:
            reason = "null_rep_id" if rep_id is None else "repeated_rep_id"
            result.quarantine.append(("reps", name, pos, reason, rid))
        else:
            result.reps[rep_id] = (rep_id, first, last, territory, double(commission))

    product_keys = {None: None}
    customer_keys = {None: None}
    first_files = {}
    seen_pairs = set()
    txns += incremental_txns
    for (
        name,
        pos,
        _,
        rep,
        customer,
        country,
        day,
        product,
        qty,
        amount,
        currency,
    ) in txns:
        if whole(rep) is not None and whole(rep) not in result.reps:
            result.quarantine.append(("txns", name, pos, "unknown_rep", rep))
            continue
        if product not in product_keys:
            product_keys[product] = len(result.products) + 1
            result.products.append((product_keys[product], product))
        is_first_file = (
            customer is not None and first_files.setdefault(customer, name) == name
        )
        if is_first_file and (customer, country) not in seen_pairs:
            seen_pairs.add((customer, country))
            result.customers.append((len(seen_pairs), customer, country))
            customer_keys.setdefault(customer, len(seen_pairs))
        keys = (
            len(result.sales) + 1,
            whole(rep),
            customer_keys[customer],
            product_keys[product],
        )
        result.sales.append((*keys, date(day), whole(qty), currency, whole(amount)))
        result.places.append((name, pos))
    return result
