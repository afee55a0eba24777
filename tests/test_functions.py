"""Column functions against plain-Python statements of the same rules, on odd and generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions import (
    CATEGORY_CODES,
    NULL_TOKENS,
    SIZE_CODES,
    code_of,
    grouped_integer,
    null_if_token,
    parse_mdy,
    parse_plain_number,
    rupees_grouped,
    rupees_two_decimals,
)


def py_mdy(text):
    if text is None or not re.fullmatch(r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}", text):
        return None
    m, d, y = (int(x) for x in text.split("-"))
    try:
        return dt.date(1900 + y if y >= 69 else 2000 + y, m, d)
    except ValueError:
        return None


def py_number(text):
    if text is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    return float(text)


def _apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


ODD_DATES = ["04-30-22", "4-3-23", "12-31-99", "02-30-23", "14-02-23", "05-11-87", "2023-04-03",
             "00-01-23", "1-1-00", "02-29-24", "02-29-23", " 4-3-23", "4-3-23 ", "4/3/23", "", None,
             "٤-٣-٢٣", "04-30-2022", "4--23", "12-31-68", "12-31-69"]


def test_dates_on_odd_text(spark):
    assert _apply(spark, ODD_DATES, parse_mdy) == [py_mdy(v) for v in ODD_DATES]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.from_regex(r"\A[0-9]{1,3}-[0-9]{1,3}-[0-9]{1,3}\Z") | st.text(max_size=8), max_size=30))
def test_dates_match_python(spark, values):
    assert _apply(spark, values, parse_mdy) == [py_mdy(v) for v in values]


def test_dates_are_read_without_a_timestamp_formatter(spark):
    # A filter on a date repeats its expression for each condition, which made the formatter the main cost of a scan.
    plan = spark.createDataFrame([("4-3-23",)], "t string").select(parse_mdy(F.col("t")))._jdf.queryExecution().analyzed().toString()
    assert "timestamp" not in plan.lower() and "to_date" not in plan.lower()


ODD_NUMBERS = ["12", "12.0", "1e3", "1,250", "x", "PCS", "-3.5", "+.5", "12.", ".", "1e", "NaN", "Infinity",
               "0x1p3", "1d", " 12", "12 ", "", None, "٣", "1E-2", "--1"]


def test_numbers_on_odd_text(spark):
    assert _apply(spark, ODD_NUMBERS, parse_plain_number) == [py_number(v) for v in ODD_NUMBERS]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.from_regex(r"\A[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?\Z") | st.text(max_size=6),
                max_size=30))
def test_numbers_match_python(spark, values):
    assert _apply(spark, values, parse_plain_number) == [py_number(v) for v in values]


def test_null_tokens_are_exact(spark):
    values = list(NULL_TOKENS) + ["na", " NA", "NA ", "Null", "none", "nan ", "kurta", None]
    got = _apply(spark, values, null_if_token)
    assert got == [None if v in NULL_TOKENS else v for v in values]


def test_codes_are_exact(spark):
    cats = list(CATEGORY_CODES) + ["KURTA", "Set ", "Unknown", None]
    assert _apply(spark, cats, lambda c: code_of(c, CATEGORY_CODES)) == [CATEGORY_CODES.get(c, 0) for c in cats]
    sizes = list(SIZE_CODES) + ["XS", "4XL", "m", None]
    assert _apply(spark, sizes, lambda c: code_of(c, SIZE_CODES)) == [SIZE_CODES.get(c, 0) for c in sizes]


MONEY = [0.0, 0.5, 1.5, 2.5, 1234.125, 2.675, 2049894687.5, 999999.995, 1e15 + 0.5, 0.005, 12.345]


def test_display_text_matches_python(spark):
    assert _apply(spark, MONEY, rupees_two_decimals, "double") == ["₹" + format(v, ".2f") for v in MONEY]
    assert _apply(spark, MONEY, rupees_grouped, "double") == ["₹" + format(v, ",.0f") for v in MONEY]
    qty = [0.0, 5.9, 983142.7, 1234567.0]
    assert _apply(spark, qty, grouped_integer, "double") == [format(int(v), ",") for v in qty]
    assert _apply(spark, [None], rupees_two_decimals, "double") == ["₹nan"]


def test_pair_order_sorts_like_the_pair(spark):
    from ledgerline.functions.ordering import pair_order

    pairs = [(0, 0), (0, 9223372036854775807), (1, 0), (1, 1), (9223372036854775807, 9223372036854775807),
             (1000001, 5), (1000001, 40000), (1000002, 1)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [(r[0], r[1]) for r in df.orderBy(pair_order(F.col("a"), F.col("b"))).collect()]
    assert got == sorted(pairs)
    bad = spark.createDataFrame([(-1, 2)], "a long, b long")
    import pytest

    with pytest.raises(Exception, match="non-negative"):
        bad.select(pair_order(F.col("a"), F.col("b"))).collect()


def test_a_trailing_line_break_is_neither_date_nor_number(spark):
    row = spark.createDataFrame([("01-05-23\n", "12\n")], "d string, n string").select(parse_mdy(F.col("d")), parse_plain_number(F.col("n"))).first()
    assert tuple(row) == (None, None)
