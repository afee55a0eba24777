"""Cleaning of the scanned reports, and the lines it rejects.

Both cleaners are narrow transformations (no shuffle): a filter and one
projection each, so Spark pipelines them into the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_mdy
from ledgerline.functions.nulls import null_if_token
from ledgerline.functions.numbers import parse_plain_number
from ledgerline.functions.ordering import report_order

# Marketplace statuses of delivered or shipped orders; exact, case-sensitive.
SHIPPED_STATUSES = ("Shipped", "Shipped - Delivered to Buyer")
FILL_DIMENSION = "Unknown"
INTERNATIONAL_SOURCE = "International"

CLEAN_MARKETPLACE_COLUMNS = ("batch_id", "line_no", "order_id", "date", "status", "fulfilment",
                             "sku", "asin", "category", "size", "qty", "amount", "b2b",
                             "total_revenue", "quantity")
CLEAN_INTERNATIONAL_COLUMNS = ("batch_id", "line_no", "date", "months", "customer", "style",
                               "sku", "size", "pcs", "rate", "gross_amt", "total_revenue",
                               "quantity", "source")


def is_shipped(status):
    return status.isin(*SHIPPED_STATUSES)


def clean_marketplace_lines(scanned: DataFrame, statuses=SHIPPED_STATUSES, extra=()) -> DataFrame:
    """Shipped marketplace lines with a parsed date, filled dimensions and filled measures.

    Keeps rows whose status is exactly one of ``statuses`` (NULL is dropped).
    ``date`` is ``order_date`` read as M-D-YY, NULL when it does not parse (the
    row stays).  NULL category and size become 'Unknown'.  ``total_revenue``
    and ``quantity`` are amount and qty with NULL as 0; ``qty`` and ``amount``
    keep their raw values.  ``extra`` names scanned columns to carry along.
    """
    return (scanned.where(F.col("status").isin(*statuses))
            .select(
                "batch_id", "line_no", "order_id",
                parse_mdy(F.col("order_date")).alias("date"),
                "status", "fulfilment", "sku", "asin",
                F.coalesce("category", F.lit(FILL_DIMENSION)).alias("category"),
                F.coalesce("size", F.lit(FILL_DIMENSION)).alias("size"),
                "qty", "amount", "b2b",
                F.coalesce("amount", F.lit(0.0)).alias("total_revenue"),
                F.coalesce("qty", F.lit(0.0)).alias("quantity"), *extra,
            ))


def parse_international_numbers(scanned: DataFrame) -> DataFrame:
    """pcs, rate and gross_amt as doubles (NULL when not a plain number)."""
    return scanned.withColumns({c: parse_plain_number(F.col(c)) for c in ("pcs", "rate", "gross_amt")})


def clean_international_lines(scanned: DataFrame) -> DataFrame:
    """International lines with numbers and date parsed; lines failing either are dropped.

    Repeated header lines and lines shifted by a field fail the number or date
    test and go.  ``total_revenue`` = gross_amt, ``quantity`` = pcs, ``source``
    tags the channel.
    """
    parsed = parse_international_numbers(scanned).withColumn("date", parse_mdy(F.col("sale_date")))
    return (parsed.where(F.col("pcs").isNotNull() & F.col("rate").isNotNull()
                         & F.col("gross_amt").isNotNull() & F.col("date").isNotNull())
            .select("batch_id", "line_no", "date", "months", "customer", "style", "sku",
                    "size", "pcs", "rate", "gross_amt",
                    F.col("gross_amt").alias("total_revenue"),
                    F.col("pcs").alias("quantity"),
                    F.lit(INTERNATIONAL_SOURCE).alias("source")))


def quarantine_marketplace_lines(scanned: DataFrame, statuses=SHIPPED_STATUSES) -> DataFrame:
    """Scanned marketplace lines that cleaning drops, or keeps without a date, with the reason.

    'status_not_kept': status NULL or not one of the kept values (the line is
    dropped).  'bad_date': kept, but its order date does not parse, so it is in
    sales_detail and not in daily_sales.
    """
    kept = F.coalesce(F.col("status").isin(*statuses), F.lit(False))
    reason = (F.when(~kept, F.lit("status_not_kept"))
              .when(parse_mdy(F.col("order_date")).isNull(), F.lit("bad_date")))
    return (scanned.select("batch_id", "line_no", "order_id", "order_date", "status",
                           reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def quarantine_international_lines(raw: DataFrame) -> DataFrame:
    """Every landed international line that does not reach international_sales, with why.

    The first reason that applies: 'too_many_fields', 'bad_number', 'bad_date',
    then 'repeat_key' for a line of a (date, customer, sku) whose first line in
    report order (batch_id, line_no) is kept; of identical copies of the kept
    line, one is kept and the others are repeats.  Text is returned as landed.

    No step holds a whole key in one task: copies are first collapsed with a
    count, the kept line per key is a hash-aggregated ``min`` of the packed report order, and the join
    back to the lines is an equi-join that adaptive execution splits when one
    key is hot.  Copies are expanded again at the end.
    """
    fields = {c: null_if_token(F.col(c).cast("string")) for c in
              ("sale_date", "customer", "sku", "pcs", "rate", "gross_amt")}
    numbers = {c: parse_plain_number(fields[c]) for c in ("pcs", "rate", "gross_amt")}
    date = parse_mdy(fields["sale_date"])
    cols = ["batch_id", "line_no", "sale_date", "customer", "sku", "pcs", "rate", "gross_amt"]
    staged = raw.select(
        *cols,
        F.when(F.col("overflow").isNotNull(), F.lit("too_many_fields"))
         .when(numbers["pcs"].isNull() | numbers["rate"].isNull() | numbers["gross_amt"].isNull(),
               F.lit("bad_number"))
         .when(date.isNull(), F.lit("bad_date")).alias("reason"),
        date.alias("_date"), fields["customer"].alias("_customer"), fields["sku"].alias("_sku"),
    )
    rejected = staged.where(F.col("reason").isNotNull()).select(*cols, "reason")
    keys = ["_date", "_customer", "_sku"]
    lines = (staged.where(F.col("reason").isNull())
             .groupBy(*cols, *keys).agg(F.count(F.lit(1)).alias("_copies")))
    kept = (lines.groupBy(*keys).agg(F.min(report_order()).alias("_kept"))
            .select(*[F.col(k).alias(f"{k}_k") for k in keys], "_kept"))
    cond = [lines[k].eqNullSafe(kept[f"{k}_k"]) for k in keys]
    is_kept = report_order() == F.col("_kept")
    repeats = F.when(is_kept, F.col("_copies") - 1).otherwise(F.col("_copies"))
    counted = (lines.join(kept, cond, "inner").withColumn("_repeats", repeats)
               .where(F.col("_repeats") > 0).select(*cols, "_repeats"))
    expanded = expand_counts(counted, "_repeats", cols).select(*cols, F.lit("repeat_key").alias("reason"))
    return rejected.unionByName(expanded)


# Most copies one output task expands from a single counted row.
COPY_CHUNK = 10_000


def expand_counts(df: DataFrame, count_col: str, keys, chunk: int = COPY_CHUNK) -> DataFrame:
    """One output row per unit of ``count_col`` (rows with a count of n come back n times).

    A row is first cut into chunks of at most ``chunk`` copies, and the chunks
    are hashed over the cluster before they are expanded, so a line delivered
    a billion times is expanded by many tasks and never held as one array.
    """
    n = F.col(count_col).cast("long")
    chunks = (df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                            F.floor((n - 1) / chunk).cast("long"))))
              .withColumn("_n", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk)))
    spread = chunks.repartition(*[F.col(k) for k in keys], F.col("_chunk"))
    return (spread.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))))
            .drop("_chunk", "_n", "_copy", count_col))
