"""Shared text helpers: word rules, stable hashes and Arrow batches.

Words are runs of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``, which is exactly
what ``bytes.split()`` cuts at; ``bytes.lower()`` lower-cases A-Z only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPACES = b" \t\n\x0b\x0c\r"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# The id under which a document without one is ordered: before all others.
NO_ID = -(2**63)
# Bytes of text that are taken apart at once.
SLICE_BYTES = 2 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def keyed(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc`` (the id, NO_ID for NULL), ``row`` (a hash of id and text), the text and ``columns``.

    ``doc`` and ``row`` together name a document; rows equal in both id and text share them.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
        F.xxhash64("doc_id", "text").alias("row"), "text", *columns)


def doc_id(column: str = "doc"):
    """The id column back from the ``doc`` of :func:`keyed`."""
    return F.when(F.col(column) != NO_ID, F.col(column)).alias("doc_id")


def map_batches(df: DataFrame, build: Callable[[pa.RecordBatch], Iterable[list]], schema: str) -> DataFrame:
    """Run ``build`` on each Arrow batch of ``df``; it yields lists of columns that fit ``schema``."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in build(batch):
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, f.type)
                     for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts with about ``most`` bytes of ``text`` each, so that a worker's memory does not follow from its size."""
    part = pc.cumulative_sum(pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())).to_numpy(zero_copy_only=False) // most
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for lo, hi in zip(starts, starts[1:], strict=False):
        yield batch.slice(lo, hi - lo)


def keep_rows(docs: DataFrame, keep: Callable[[list[bytes]], list[bool]]) -> DataFrame:
    """The rows of ``docs`` whose text ``keep`` accepts, with all their columns and without a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                yield some.filter(pa.array(keep(byte_texts(some["text"])), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def byte_texts(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8; NULL is empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, equal in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive words (none if there are fewer)."""
    n = max(0, len(hashes) - length + 1)
    out = np.full(n, length, np.uint64)
    for k in range(length):
        out = out * _MIX + hashes[k : k + n]
    out ^= out >> np.uint64(32)
    out *= _MIX
    return out ^ (out >> np.uint64(29))
