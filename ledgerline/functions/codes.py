"""Fixed integer codes of product categories and sizes used as model features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category codes; exact match, any other category (including case variants) is 0.
CATEGORY_CODES = {"kurta": 1, "Set": 2, "Western Dress": 3, "Top": 4, "Blouse": 5}
# Size codes; exact match, any other size (XS, 4XL and up, Unknown) is 0.
SIZE_CODES = {"S": 1, "M": 2, "L": 3, "XL": 4, "XXL": 5, "3XL": 6, "Free": 7}


def code_of(c: Column, codes: dict[str, int], default: int = 0) -> Column:
    """The code of ``c`` in ``codes``; ``default`` for other values and NULL."""
    pairs = [F.lit(x) for kv in codes.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), F.lit(default)).cast("int")
