"""Display text for dashboard figures, in Indian rupees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUPEE = "₹"


def rupees_grouped(x: Column) -> Column:
    """'₹' and the value rounded to a whole number (halves to even) with ',' groups."""
    return F.concat(F.lit(RUPEE), F.format_number(x, 0))


def grouped_integer(x: Column) -> Column:
    """The value truncated toward zero, written with ',' every three digits."""
    truncated = F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x))
    return F.format_number(truncated, 0)


def rupees_two_decimals(x: Column, missing: str = "nan") -> Column:
    """'₹' and the value with exactly two decimals and no grouping; NULL shows ``missing``.

    ``format_number`` rounds the exact binary value half-to-even, like Python's
    ``'{:.2f}'``; ``format_string('%.2f')`` would round some halves up instead.
    """
    return F.concat(F.lit(RUPEE), F.coalesce(F.call_function("format_number", x, F.lit("0.00")), F.lit(missing)))
