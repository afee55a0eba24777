"""Landed report tables: one Parquet data set per table in a source folder.

Report files arrive as CSV and are landed as they are, one row per CSV line
with the file id (``batch_id``) and line number (``line_no``) added.  The scans
below turn the exporters' null tokens into real NULLs and nothing else: case,
spaces and Unicode form are left for the cleaning steps to judge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.nulls import null_if_nan, null_if_token
from ledgerline.schemas import (
    INTL_REPORT_FIELDS,
    INTL_REQUIRED,
    MARKET_REPORT_COLUMNS,
    MARKET_REQUIRED,
)
from ledgerline.sources.landing import read_landed
from ledgerline.workspace import path_exists


class MissingInputError(FileNotFoundError):
    """A report table or one of its required columns is missing."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``source_dir``; fail naming the path when it is absent.

    ``source_dir`` may also be a landing folder (see ``sources.landing``).
    """
    path = table_path(source_dir, name)
    if path_exists(spark, path):
        return spark.read.parquet(path)
    landed = read_landed(spark, source_dir.rstrip("/"), name)
    if landed is None:
        raise MissingInputError(f"input table {name!r} not found at {path}")
    return landed


def require_columns(df: DataFrame, table: str, columns) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingInputError(f"input table {table!r} lacks column(s) {', '.join(missing)}")


def read_market_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "market_report")


def read_intl_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "intl_report")


def read_report_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "report_batches")


def scan_marketplace_report(raw: DataFrame) -> DataFrame:
    """The marketplace report with its declared columns, null tokens read as NULL.

    Text equal to a null token becomes NULL; NaN in ``qty`` or ``amount``
    becomes NULL.  Rows, repeats and every other value are kept.  Optional
    columns absent from the input come back as NULL.
    """
    require_columns(raw, "market_report", ("batch_id", "line_no") + MARKET_REQUIRED)
    out = []
    for name, dtype in MARKET_REPORT_COLUMNS:
        c = F.col(name) if name in raw.columns else F.lit(None).cast(dtype)
        if name in ("batch_id", "line_no"):
            out.append(c.cast(dtype).alias(name))
        elif dtype.typeName() == "string":
            out.append(null_if_token(c.cast("string")).alias(name))
        elif dtype.typeName() == "double":
            out.append(null_if_nan(c.cast("double")).alias(name))
        else:
            out.append(c.cast(dtype).alias(name))
    return raw.select(*out)


def scan_international_report(raw: DataFrame) -> DataFrame:
    """The international report as text, over-long lines skipped, null tokens read as NULL.

    A line whose ``overflow`` is not NULL had more fields than the header and
    is skipped, even when the extra text is empty.
    """
    require_columns(raw, "intl_report", ("batch_id", "line_no", "overflow") + INTL_REQUIRED)
    fields = [
        null_if_token((F.col(n) if n in raw.columns else F.lit(None)).cast("string")).alias(n)
        for n in INTL_REPORT_FIELDS
    ]
    return (raw.where(F.col("overflow").isNull())
               .select(F.col("batch_id").cast("long"), F.col("line_no").cast("long"), *fields))
