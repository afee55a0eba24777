"""Numbers held as text in the international report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent.  Thousands separators, words and padding fail.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_plain_number(text: Column) -> Column:
    """A double when the text is a plain decimal number, else NULL.

    The pattern guard matters: a bare cast would also accept '1d', 'NaN',
    'Infinity' or hexadecimal floats.
    """
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double"))
