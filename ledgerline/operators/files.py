"""Per-file state: tables partitioned by ``batch_id``, one partition per applied report file.

Each run writes the partitions of the files it applies as a new committed
version (see ``sinks.versions``); the current state of a file is its newest
committed partition.  The partition's presence is the record that the file
was applied, so data and bookkeeping commit together, atomically for all the
files of one run.  Every applied file also gets one marker row, so a file that
contributes no data is still recorded.  A rerun, or a reload of one file,
supersedes only that file's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sinks.versions import latest_partitions, read_latest_partitions, write_version

MARKER = "_file_marker"
PARTITION = "batch_id"


def applied_files(spark: SparkSession, path: str) -> set[int]:
    """Ids of the files with a committed partition under ``path`` (a listing, no data read)."""
    return {int(b) for b in latest_partitions(spark, path, PARTITION)}


def pending_files(batches: DataFrame, channel: str, done: set[int]) -> list[int]:
    """Files of ``channel`` not yet applied, in arrival order (received_at, then batch_id).

    Collects one row per delivered file: the file catalogue, not report lines.
    """
    rows = (batches.where(F.col("channel") == channel)
            .select("batch_id", "received_at").orderBy("received_at", "batch_id").collect())
    return [r["batch_id"] for r in rows if r["batch_id"] not in done]


def write_file_partitions(df: DataFrame, files: list[int], path: str) -> None:
    """Replace the partitions of ``files`` under ``path`` with ``df``'s rows plus one marker per file."""
    spark = df.sparkSession
    data_cols = [c for c in df.columns if c != PARTITION]
    body = df.select(*data_cols, F.lit(False).alias(MARKER), F.col(PARTITION).cast("long"))
    ids = spark.createDataFrame([(int(f),) for f in files],
                                T.StructType([T.StructField(PARTITION, T.LongType())]))
    markers = ids.select(*[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in data_cols],
                         F.lit(True).alias(MARKER), PARTITION)
    # Rebalancing gives a small file one task and splits a large one over several.
    rows = body.unionByName(markers).hint("rebalance", PARTITION)
    write_version(path, lambda p: rows.write.mode("errorifexists").partitionBy(PARTITION).parquet(p))


def read_file_partitions(spark: SparkSession, path: str, schema) -> DataFrame:
    """Data rows of the current partition of every applied file (markers left out)."""
    empty = (spark.createDataFrame([], schema).withColumn(MARKER, F.lit(False))
             .withColumn(PARTITION, F.lit(None).cast("long")))
    current = read_latest_partitions(spark, path, PARTITION, empty)
    return current.where(~F.col(MARKER)).drop(MARKER).withColumn(PARTITION, F.col(PARTITION).cast("long"))
