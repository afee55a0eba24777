"""Sharding by extendible hashing.

A directory maps prefixes of a document's hash to shards.  It starts with one shard; a shard over the
byte limit splits on its next hash bit, and only that shard, until all fit.  Shards therefore have
nearly even sizes without any ordering of the data, and growing data split few of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

MAX_SHARD_BYTES = 64 << 20
_step_bits = 4


@dataclass(frozen=True)
class ShardDirectory:
    """Buckets in hash order: first hash, prefix length and bytes of each; its number is the shard."""

    first: np.ndarray
    depth: np.ndarray
    size: np.ndarray

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, hashes.astype(np.int64).view(np.uint64), side="right") - 1


def document_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def build_directory(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> ShardDirectory:
    """The directory for ``docs``.  Only bytes per hash prefix reach the driver, a few per shard.

    Documents that are equal in id and text have one hash and stay together; a shard exceeds the
    limit only if it holds a single such document.
    """
    rows = docs.select(document_hash().alias("h"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    depth = min(60, max(1, int(np.ceil(np.log2(total / max_bytes + 1))) + _step_bits - 1))
    buckets: list[tuple[int, int, int]] = []
    todo: list[tuple[int, int]] | None = None  # (prefix, length) of cells that are still too large
    while todo is None or todo:
        part = rows
        if todo:
            length = todo[0][1]
            large = docs.sparkSession.createDataFrame([(p,) for p, _ in todo], "cell long")
            part = rows.withColumn("cell", F.shiftrightunsigned("h", 64 - length)).join(F.broadcast(large), "cell")
        cells = (part.groupBy(F.shiftrightunsigned("h", 64 - depth).alias("p"))
                 .agg(F.sum("size").alias("size"), (F.min("h") == F.max("h")).alias("single")).collect())
        tops = [(0, 0)] if todo is None else todo
        todo = []
        for top, length in tops:
            own = sorted((r.p, r.size, r.single) for r in cells if length == 0 or r.p >> (depth - length) == top)
            stack = [(top, length, own)]
            while stack:
                prefix, bits, held = stack.pop()
                size = sum(c[1] for c in held)
                if size <= max_bytes or (len(held) == 1 and held[0][2]):
                    buckets.append((prefix << (64 - bits), bits, size))
                elif bits == depth:
                    todo.append((prefix, bits))
                else:
                    middle = (2 * prefix + 1) << (depth - bits - 1)
                    stack += [(2 * prefix + 1, bits + 1, [c for c in held if c[0] >= middle]),
                              (2 * prefix, bits + 1, [c for c in held if c[0] < middle])]
        depth = min(64, depth + _step_bits)
    buckets.sort()
    return ShardDirectory(*(np.array([b[k] for b in buckets], kind) for k, kind in enumerate((np.uint64, np.int64, np.int64))))


def assign_shards(docs: DataFrame, directory: ShardDirectory) -> DataFrame:
    """``docs`` with the number of each row's shard in a new column ``shard``."""
    @F.pandas_udf("int")
    def shard(h: pd.Series) -> pd.Series:
        return pd.Series(directory.lookup(h.to_numpy()).astype(np.int32))

    return docs.withColumn("shard", shard(document_hash()))


def write_shards(docs: DataFrame, directory: ShardDirectory, path: str) -> None:
    """Write the documents to a new folder, one sub-folder per shard, each by one task."""
    assign_shards(docs, directory).repartition(len(directory.first), "shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The documents that ``write_shards`` wrote, with their ``shard``; ``schema`` is that of the documents."""
    columns = [c for c in schema if c.name != "shard"]
    return spark.read.schema(StructType([*columns, StructField("shard", IntegerType())])).parquet(path)
