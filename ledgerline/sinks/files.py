"""CSV archives: managed CSV tables with one partition for each dated file name.

CSV dialect: header line, fields with commas, quotes or line breaks quoted, quotes doubled, NULL as an
empty field, an empty string as "", dates as YYYY-MM-DD.  The table knows the columns' types, so reading it
gives the archived rows.  A rerun on the same day overwrites that day's partition only.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sinks.tables import ReportTables, observed_rows

log = logging.getLogger(__name__)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "lineSep": "\n",
    "multiLine": "true",
    # A file whose fields may hold line breaks is read by one task, so a large archive is many files.
    "maxRecordsPerFile": "500000",
    # Spark trims text on write unless told not to; report text keeps its spaces.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FILE_NAME = "file_name"


def dated_name(prefix: str, run_date: _dt.date, sep: str = "-") -> str:
    return f"{prefix}{sep}{run_date.strftime('%Y%m%d')}.csv"


def write_archive(df: DataFrame, tables: ReportTables, archive: str, file_name: str) -> int:
    """Replace what table ``archive`` holds under ``file_name`` with the rows of ``df``; return the rows written."""
    table = tables.full_name(archive)
    if not tables.exists(archive):
        (df.limit(0).withColumn(FILE_NAME, F.lit(file_name)).write.format("csv").options(**CSV_OPTIONS)
         .partitionBy(FILE_NAME).saveAsTable(table))
    observed, rows = observed_rows(df)
    df.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({FILE_NAME} = '{file_name}') SELECT * FROM {{rows}}", rows=observed)
    return rows()


def read_archive(tables: ReportTables, archive: str, file_name: str) -> DataFrame:
    """The rows archived under ``file_name``; fails when there is no such archive."""
    partitions = tables.exists(archive) and tables.spark.sql(f"SHOW PARTITIONS {tables.full_name(archive)}").collect()
    if f"{FILE_NAME}={file_name}" not in {p[0] for p in partitions or []}:
        raise FileNotFoundError(f"{tables.full_name(archive)} has no archive {file_name}")
    return tables.read(archive).where(F.col(FILE_NAME) == file_name).drop(FILE_NAME)


def archive_csv(df: DataFrame, tables: ReportTables, archive: str, prefix: str, run_date: _dt.date,
                enabled: bool = True) -> tuple[bool, int]:
    """Archive ``df`` as ``{prefix}-YYYYMMDD.csv`` in table ``archive``; (success, rows written).

    A failed write is logged and reported as (False, 0) so the calling job goes on.
    """
    if not enabled:
        return False, 0
    try:
        return True, write_archive(df, tables, archive, dated_name(prefix, run_date))
    except Exception as exc:  # the archive is best-effort by design
        log.warning("archive %s failed: %s", prefix, exc)
        return False, 0
