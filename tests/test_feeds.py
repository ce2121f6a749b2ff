"""Feed ingest, strict loads and the file audit against a brute-force line parser.

The brute-force parser applies the delivery rules with Python's csv
module, one line at a time: strip one trailing carriage return, skip the
header (line 1) of transaction and log files, skip empty lines, split
with double-quote quoting, map fields by position, read empty fields as
NULL and unparseable values as NULL.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pytest

from ledgerline import jobs
from tests.conftest import assert_same_rows, data_folder, duck

NUMBER = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
INTEGER = re.compile(r"^[+-]?\d+$")
DATE = re.compile(r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$")
STAMP = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$")

LAYOUT = {
    "transactions": (",", True, ["s", "s", "d", "s", "date", "i"]),
    "logs": ("\t", True, ["s", "s", "ts", "s", "s"]),
    "orders": (",", False, ["s", "s", "date", "s", "d"]),
    "order_items": (",", False, ["s", "s", "s", "l", "d"]),
}


def parse_value(text, kind):
    if text is None:
        return None
    if kind == "s":
        return text
    if kind == "d":
        return float(text) if NUMBER.match(text) else None
    if kind in ("i", "l"):
        if not INTEGER.match(text):
            return None
        value = int(text)
        limit = 2**31 if kind == "i" else 2**63
        return value if -limit <= value < limit else None
    if kind == "date":
        m = DATE.match(text)
        try:
            return dt.date(int(m[1]), int(m[2]), int(m[3])) if m else None
        except ValueError:
            return None
    m = STAMP.match(text)
    return dt.datetime(*map(int, m.groups())) if m else None


def brute_force(folder, feed):
    """(file, line_no, fields as text, typed values) for every data line of a feed."""
    sep, header, kinds = LAYOUT[feed]
    lines = duck(folder).execute(
        "SELECT file_name, line_no, line FROM feed_lines WHERE feed = ? ORDER BY 1, 2",
        [feed]).fetchall()
    out = []
    for name, no, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        if (header and no == 1) or text == "":
            continue
        fields = next(csv.reader([text], delimiter=sep, quotechar='"', doublequote=True))
        raw = [f if f != "" else None for f in fields]
        padded = (raw + [None] * len(kinds))[:len(kinds)]
        out.append((name, no, raw, [parse_value(v, k) for v, k in zip(padded, kinds)]))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transactions_and_logs_ingest(spark, folder):
    for feed, job in (("transactions", jobs.ingest_transactions_feed),
                      ("logs", jobs.ingest_logs_feed)):
        want = [(f, n, *typed) for f, n, _, typed in brute_force(folder, feed)]
        assert_same_rows(job(spark, data_folder(folder)).collect(), want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_strict_loads_accept_exactly_the_storable_lines(spark, folder):
    for feed, job in (("orders", jobs.load_orders_feed),
                      ("order_items", jobs.load_order_items_feed)):
        want = []
        for _, _, raw, typed in brute_force(folder, feed):
            ok = len(raw) == 5 and all(v is not None for v in raw) and all(
                v is not None for v in typed)
            if feed == "order_items" and ok:
                ok = 0 <= typed[3] <= 4294967295
            if ok:
                want.append(tuple(typed))
        got = job(spark, data_folder(folder)).collect()
        assert_same_rows(got, want)
        key = (lambda r: (r[2], r[0])) if feed == "orders" else (lambda r: (r[1], r[0]))
        assert [key(r) for r in got] == sorted(key(r) for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_audit(spark, folder):
    expected = {}
    for feed, (sep, header, kinds) in LAYOUT.items():
        rows = duck(folder).execute(
            "SELECT file_name, line_no, line FROM feed_lines WHERE feed = ?", [feed]).fetchall()
        for name, no, line in rows:
            e = expected.setdefault(name, [name, feed, 0, 0, 0, 0])
            e[2] += 1
            text = line[:-1] if line.endswith("\r") else line
            if header and no == 1:
                e[3] += 1
                continue
            if text == "":
                e[4] += 1
                continue
            fields = next(csv.reader([text], delimiter=sep, quotechar='"', doublequote=True))
            raw = [f if f != "" else None for f in fields]
            bad = len(raw) != len(kinds) or any(
                v is not None and parse_value(v, k) is None for v, k in zip(raw, kinds))
            if feed == "order_items" and not bad and raw[3] is not None:
                bad = not 0 <= parse_value(raw[3], "l") <= 4294967295
            e[5] += bad
    want = [(*e, e[2] - e[3] - e[4] - e[5]) for e in expected.values()]
    assert_same_rows(jobs.feed_file_audit(spark, data_folder(folder)).collect(), want)


def test_sorted_stores_keep_rows_and_order(spark):
    root = data_folder("odd")
    got = jobs.store_orders_sorted(spark, root).collect()
    assert_same_rows(got, duck("odd").execute("SELECT * FROM shop_orders").fetchall())
    keys = [(r["order_date"], r["order_id"]) for r in got]
    assert keys == sorted(keys)
    items = jobs.store_items_sorted(spark, root).collect()
    assert len(items) == duck("odd").execute("SELECT count(*) FROM order_items").fetchone()[0]
    keys = [(r["order_id"], r["item_id"]) for r in items]
    assert keys == sorted(keys)
