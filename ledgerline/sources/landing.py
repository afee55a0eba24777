"""The landing folder: report lines taken from delivered files, each file exactly once.

A run writes one new version of the folder (see ``sinks.versions``) holding the lines of both
channels and a record of every file it handled.  The version counts as a whole or not at all, so a
run that was stopped leaves nothing behind that is read, and the next run takes its files again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import INTL_REPORT_SCHEMA, MARKET_REPORT_SCHEMA
from ledgerline.sinks.versions import committed_versions, write_version
from ledgerline.workspace import path_exists

PART = "part"
FILES = "handled_files"
LANDED_SCHEMAS = {
    "market_report": MARKET_REPORT_SCHEMA,
    "intl_report": INTL_REPORT_SCHEMA,
    FILES: "batch_id bigint, problem string",
}


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Table ``name`` of a landing folder, all committed runs together; None when nothing was landed there."""
    versions = committed_versions(spark, folder)
    if name not in LANDED_SCHEMAS or not versions:
        return None
    paths = [p for p in (f"{folder}/{v}/{PART}={name}" for v in versions) if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], LANDED_SCHEMAS[name])
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(*paths)


def land(parsed: dict[str, DataFrame], rejected: DataFrame, folder: str) -> None:
    """Add parsed files (per landed table) and the records of ``rejected`` ones to the folder in one commit."""
    parts = [rows.withColumn(PART, F.when(F.col("line_no").isNull(), FILES).otherwise(name))
             for name, rows in parsed.items()]
    parts.append(rejected.select("batch_id", "problem", F.lit(FILES).alias(PART)))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    write_version(folder, lambda path: rows.write.partitionBy(PART).parquet(path))
