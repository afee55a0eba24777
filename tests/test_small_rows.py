"""Built rows with odd values: NULL keys, copies, dirty text; results against brute force in Python."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.operators.cleaning import clean_international_lines, clean_marketplace_lines
from ledgerline.operators.sales import daily_sales, international_sales
from ledgerline.sources.report_tables import scan_international_report, scan_marketplace_report
from ledgerline.schemas import INTL_REPORT_SCHEMA, MARKET_REPORT_COLUMNS, MARKET_REPORT_SCHEMA
from tests.support import assert_same_rows

# Made-up report lines for the tests: customers, SKUs and dates from small pools so keys repeat.
CUSTOMERS = ["ALPHA", "ALPHA ", "Alpha", "CAFÉ", "CAFÉ", None, "NA", ""]
SKUS = ["K-1", "k-1", None, "S-2"]
DATES = ["01-05-23", "1-5-23", "02-30-23", "NA", None, "12-31-99"]
NUMBERS = ["1", "2.5", "1,000", "x", None, "3e1"]


def _intl_rows(draw_seed: int, n: int):
    rnd = random.Random(draw_seed)
    rows = []
    for i in range(n):
        line = (rnd.choice([1, 2]), i + 1, rnd.choice(DATES), "Jan-23", rnd.choice(CUSTOMERS),
                "K", rnd.choice(SKUS), "M", rnd.choice(NUMBERS), rnd.choice(NUMBERS), rnd.choice(NUMBERS),
                rnd.choice([None, None, None, "extra", ""]))
        rows.append(line)
    # Copies of a landed line are identical rows; arrival order is shuffled.
    rows += [rows[j] for j in range(0, len(rows), 4)]
    rnd.shuffle(rows)
    return rows


def _py_number(t):
    import re

    if t is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


def _py_date(t):
    import re

    if t is None or not re.fullmatch(r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}", t):
        return None
    m, d, y = (int(x) for x in t.split("-"))
    try:
        return dt.date(1900 + y if y >= 69 else 2000 + y, m, d)
    except ValueError:
        return None


TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
          "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def _tok(v):
    return None if v in TOKENS else v


def _py_international_sales(rows):
    best = {}
    for (b, ln, sd, _m, cust, _st, sku, _sz, pcs, rate, gross, overflow) in rows:
        if overflow is not None:
            continue
        p, r, g = (_py_number(_tok(x)) for x in (pcs, rate, gross))
        d = _py_date(_tok(sd))
        if p is None or r is None or g is None or d is None:
            continue
        key = (d, _tok(cust), _tok(sku))
        if key not in best or (b, ln) < best[key][0]:
            best[key] = ((b, ln), (p, g))
    return [k + v for k, (_, v) in best.items()]


@settings(max_examples=15, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 60))
def test_first_line_per_key_matches_brute_force(spark, seed, n):
    rows = _intl_rows(seed, n)
    df = spark.createDataFrame(rows, INTL_REPORT_SCHEMA)
    got = [tuple(r) for r in international_sales(clean_international_lines(scan_international_report(df))).collect()]
    assert_same_rows(got, _py_international_sales(rows), rel=0.0)


def test_daily_sales_matches_brute_force_on_dirty_rows(spark):
    rnd = random.Random(7)
    names = [n for n, _ in MARKET_REPORT_COLUMNS]
    rows = []
    for i in range(300):
        row = dict.fromkeys(names)
        row.update(batch_id=1, line_no=i, order_id=rnd.choice(["o1", "o2", None, "NA"]),
                   order_date=rnd.choice(DATES), status=rnd.choice(["Shipped", "shipped", "Shipped ",
                                                                    "Shipped - Delivered to Buyer", None, "Cancelled"]),
                   category=rnd.choice(["Set", "Set ", "SET", None, "null", "kurta"]),
                   qty=rnd.choice([1.0, 2.0, None, float("nan")]),
                   amount=rnd.choice([100.25, 0.0, None, float("nan"), 999.99]), b2b=rnd.choice([True, False, None]))
        rows.append(tuple(row[n] for n in names))
    df = spark.createDataFrame(rows, MARKET_REPORT_SCHEMA)
    got = [tuple(r) for r in daily_sales(clean_marketplace_lines(scan_marketplace_report(df))).collect()]
    expected = {}
    for r in rows:
        rec = dict(zip(names, r))
        status = _tok(rec["status"])
        if status not in ("Shipped", "Shipped - Delivered to Buyer"):
            continue
        d = _py_date(_tok(rec["order_date"]))
        if d is None:
            continue
        cat = _tok(rec["category"]) or "Unknown"
        qty = rec["qty"] if rec["qty"] is not None and rec["qty"] == rec["qty"] else 0.0
        amt = rec["amount"] if rec["amount"] is not None and rec["amount"] == rec["amount"] else 0.0
        acc = expected.setdefault((d, cat), [0.0, 0.0, 0])
        acc[0] += amt
        acc[1] += qty
        acc[2] += 1 if _tok(rec["order_id"]) is not None else 0
    assert_same_rows(got, [k + tuple(v) for k, v in expected.items()])


def test_expand_counts_cuts_large_counts_into_chunks(spark):
    from ledgerline.operators.cleaning import expand_counts

    df = spark.createDataFrame([("a", 25_003), ("b", 1), ("c", 10_000)], "k string, n long")
    out = expand_counts(df, "n", ["k"], chunk=1000)
    counts = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 25_003, "b": 1, "c": 10_000}
    assert out.columns == ["k"]
