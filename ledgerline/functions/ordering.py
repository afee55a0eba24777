"""Order keys that let "first line per key" run as a hash aggregate.

Spark aggregates ``min(struct(a, b))`` with a sort-based aggregate, because a
struct cannot live in the hash aggregate's fixed-width buffer.  A pair of
non-negative longs packed into one ``decimal(38,0)`` compares the same way
(major first, then minor) and fits that buffer, so ``min_by(value, key)``
stays a hash aggregate with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^63: every non-negative long is below it, so major * 2^63 + minor keeps the pair order.
_MINOR_SPAN_SQL = "CAST(9223372036854775808 AS DECIMAL(38,0))"


def pair_order(major: Column, minor: Column) -> Column:
    """Order-preserving ``decimal(38,0)`` of (major, minor), both non-negative longs.

    NULL in either part gives NULL (ignored by ``min_by``); a negative part fails
    the query rather than mis-order silently.
    """
    packed = major.cast("decimal(38,0)") * F.expr(_MINOR_SPAN_SQL) + minor.cast("decimal(38,0)")
    return (F.when(major.isNull() | minor.isNull(), F.lit(None).cast("decimal(38,0)"))
            .when((major < 0) | (minor < 0), F.raise_error(F.lit("order key parts must be non-negative")))
            .otherwise(packed))


def report_order(batch_id: str = "batch_id", line_no: str = "line_no") -> Column:
    """Report order of a landed line: file id, then line number."""
    return pair_order(F.col(batch_id), F.col(line_no))
