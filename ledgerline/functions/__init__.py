"""Column expressions shared by the cleaning, feature and report steps.

All are built from ``pyspark.sql.functions`` so they stay JVM-side and inside
whole-stage code generation.
"""

from ledgerline.functions.codes import CATEGORY_CODES, SIZE_CODES, code_of
from ledgerline.functions.dates import parse_mdy
from ledgerline.functions.display import rupees_grouped, rupees_two_decimals, grouped_integer
from ledgerline.functions.nulls import NULL_TOKENS, null_if_nan, null_if_token
from ledgerline.functions.numbers import parse_plain_number

__all__ = [
    "CATEGORY_CODES", "SIZE_CODES", "code_of", "parse_mdy", "rupees_grouped",
    "rupees_two_decimals", "grouped_integer", "NULL_TOKENS", "null_if_nan",
    "null_if_token", "parse_plain_number",
]
