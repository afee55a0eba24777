"""Reproducible train/test assignment from a seeded hash of each row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_SEED = 42
TEST_FRACTION = 0.2
_BUCKETS = 1_000_000


def train_test_split(df: DataFrame, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION,
                     columns=None) -> DataFrame:
    """Add ``split`` = 'test' for about ``test_fraction`` of rows, else 'train'.

    The assignment is ``xxhash64(seed, row values)`` mapped to [0, 1): it depends
    only on the seed and the row, never on partitioning or order, so reruns on
    any cluster size give the same split (``randomSplit`` does not).
    """
    cols = [F.col(c) for c in (columns or df.columns)]
    u = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(_BUCKETS)) / F.lit(float(_BUCKETS))
    return df.withColumn("split", F.when(u < test_fraction, F.lit("test")).otherwise(F.lit("train")))
