"""Missing-value tokens of spreadsheet and pandas CSV exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that CSV exports write for a missing value (the default null
# tokens of the pandas CSV reader).  Matching is exact: case-sensitive and untrimmed.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def null_if_token(c: Column) -> Column:
    """NULL when the text is exactly one of NULL_TOKENS, else the text unchanged."""
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def null_if_nan(c: Column) -> Column:
    """NULL for a floating-point NaN, else the value unchanged."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
