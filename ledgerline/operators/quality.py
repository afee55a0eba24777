"""Checks of delivered report files: stage counts, declared rows, late and repeated lines.

Every check aggregates the large line tables first (per file, or per file and
date) and only then joins the one-row-per-file ``report_batches`` table, so
the join sees a few rows per file however large the reports grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_mdy
from ledgerline.functions.nulls import null_if_token
from ledgerline.functions.numbers import parse_plain_number
from ledgerline.operators.cleaning import SHIPPED_STATUSES

MARKETPLACE = "marketplace"
INTERNATIONAL = "international"


def _stages_from_flags(channel: str, flagged: DataFrame, stages) -> DataFrame:
    """Count each boolean flag column over ``flagged`` in one aggregate; one row per stage."""
    counts = flagged.agg(*[F.count_if(F.col(s)).alias(s) for s in stages])
    rows = [F.struct(F.lit(channel).alias("channel"), F.lit(s).alias("stage"),
                     F.col(s).cast("long").alias("row_count")) for s in stages]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def marketplace_stage_counts(raw: DataFrame, daily_groups: DataFrame) -> DataFrame:
    """Rows read, shipped and dated, and daily_sales groups, in one aggregate.

    The raw lines and the daily_sales rows are tagged and unioned, so a single
    aggregation counts every stage (no join of one-row results).
    """
    status = null_if_token(F.col("status"))
    shipped = F.coalesce(status.isin(*SHIPPED_STATUSES), F.lit(False))
    dated = shipped & parse_mdy(null_if_token(F.col("order_date"))).isNotNull()
    lines = raw.select(F.lit(True).alias("read"), shipped.alias("shipped"), dated.alias("dated"),
                       F.lit(False).alias("daily_groups"))
    groups = daily_groups.select(F.lit(False).alias("read"), F.lit(False).alias("shipped"),
                                 F.lit(False).alias("dated"), F.lit(True).alias("daily_groups"))
    return _stages_from_flags(MARKETPLACE, lines.unionByName(groups),
                              ["read", "shipped", "dated", "daily_groups"])


def international_stage_counts(raw: DataFrame, unique_rows: DataFrame) -> DataFrame:
    """Rows read, parsed, numeric, dated and unique, and duplicates removed, in one aggregate."""
    parsed = F.col("overflow").isNull()
    nums = [parse_plain_number(null_if_token(F.col(c))).isNotNull() for c in ("pcs", "rate", "gross_amt")]
    numeric = parsed & nums[0] & nums[1] & nums[2]
    dated = numeric & parse_mdy(null_if_token(F.col("sale_date"))).isNotNull()
    lines = raw.select(F.lit(True).alias("read"), parsed.alias("parsed"), numeric.alias("numeric"),
                       dated.alias("dated"), F.lit(False).alias("unique"))
    unique = unique_rows.select(F.lit(False).alias("read"), F.lit(False).alias("parsed"),
                                F.lit(False).alias("numeric"), F.lit(False).alias("dated"),
                                F.lit(True).alias("unique"))
    stages = ["read", "parsed", "numeric", "dated", "unique"]
    counts = lines.unionByName(unique).agg(*[F.count_if(F.col(s)).alias(s) for s in stages])
    counts = counts.withColumn("duplicates_removed", F.col("dated") - F.col("unique"))
    rows = [F.struct(F.lit(INTERNATIONAL).alias("channel"), F.lit(s).alias("stage"),
                     F.col(s).cast("long").alias("row_count"))
            for s in stages + ["duplicates_removed"]]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _per_file_line_counts(lines: DataFrame, channel: str) -> DataFrame:
    """landed rows, distinct line numbers and largest line number per file of one channel."""
    per_line = lines.groupBy("batch_id", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    return (per_line.groupBy("batch_id")
            .agg(F.sum("_copies").cast("long").alias("landed_rows"),
                 F.count("line_no").alias("distinct_lines"),
                 F.max("line_no").alias("max_line_no"))
            .withColumn("channel", F.lit(channel)))


def validate_report_batches(batches: DataFrame, market: DataFrame, intl: DataFrame) -> DataFrame:
    """One row per delivered file: declared against landed rows, repeated and missing lines."""
    landed = _per_file_line_counts(market, MARKETPLACE).unionByName(
        _per_file_line_counts(intl, INTERNATIONAL))
    joined = batches.select("batch_id", "channel", "declared_rows").join(
        landed, ["batch_id", "channel"], "left")
    landed_rows = F.coalesce("landed_rows", F.lit(0)).cast("long")
    distinct = F.coalesce("distinct_lines", F.lit(0)).cast("long")
    return joined.select(
        "batch_id", "channel", "declared_rows",
        landed_rows.alias("landed_rows"), distinct.alias("distinct_lines"), "max_line_no",
        (landed_rows - distinct).alias("repeated_lines"),
        F.coalesce(F.col("max_line_no") - distinct, F.lit(0)).cast("long").alias("missing_lines"),
        F.when(F.col("declared_rows").isNull(), F.lit("no_declaration"))
         .when(F.col("declared_rows") == landed_rows, F.lit("ok"))
         .otherwise(F.lit("count_mismatch")).alias("verdict"))


def lines_per_file_and_day(scanned_market: DataFrame, scanned_intl: DataFrame) -> DataFrame:
    """Lines (``_n``) of each file, channel and order date of both reports."""
    return (scanned_market.select("batch_id", parse_mdy(F.col("order_date")).alias("date"),
                                  F.lit(MARKETPLACE).alias("channel"))
            .unionByName(scanned_intl.select("batch_id", parse_mdy(F.col("sale_date")).alias("date"),
                                             F.lit(INTERNATIONAL).alias("channel")))
            .groupBy("batch_id", "channel", "date").agg(F.count(F.lit(1)).alias("_n")))


def late_line_backfill_plan(batches: DataFrame, scanned_market: DataFrame, scanned_intl: DataFrame) -> DataFrame:
    """Per channel and month of late lines: the dates to rebuild and the files to reload.

    A line is late when its date lies before its file's period.  Files of a month are listed, not
    capped: the list is as long as the month has files with late lines.
    """
    late = (lines_per_file_and_day(scanned_market, scanned_intl)
            .join(batches.select("batch_id", "channel", "period_start"), ["batch_id", "channel"])
            .where(F.col("date") < F.col("period_start")))
    return (late.groupBy("channel", F.trunc("date", "month").alias("month"))
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.sort_array(F.collect_set("batch_id")).alias("batch_ids"), F.sum("_n").alias("late_lines")))


def late_lines_by_batch(batches: DataFrame, scanned_market: DataFrame,
                        scanned_intl: DataFrame) -> DataFrame:
    """Per delivered file: lines dated before, inside and after its period, undated ones, max lateness."""
    per_day = lines_per_file_and_day(scanned_market, scanned_intl)
    joined = batches.select("batch_id", "channel", "period_start", "period_end").join(
        per_day, ["batch_id", "channel"], "left")
    late = F.col("date") < F.col("period_start")
    early = F.col("date") > F.col("period_end")
    undated = F.col("date").isNull() & F.col("_n").isNotNull()
    on_time = F.col("date").isNotNull() & ~late & ~early

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("long")

    return (joined.groupBy("batch_id", "channel")
            .agg(total(on_time).alias("on_time_lines"), total(late).alias("late_lines"),
                 total(early).alias("early_lines"), total(undated).alias("undated_lines"),
                 F.max(F.when(late, F.datediff("period_start", "date"))).cast("int").alias("max_days_late")))


def repeated_report_lines(market: DataFrame, intl: DataFrame) -> DataFrame:
    """(channel, batch_id, line_no) delivered more than once in its file, with the copy count."""
    def repeats(df, channel):
        return (df.groupBy("batch_id", "line_no").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1)
                .select(F.lit(channel).alias("channel"), "batch_id", "line_no", "copies"))
    return repeats(market, MARKETPLACE).unionByName(repeats(intl, INTERNATIONAL))
