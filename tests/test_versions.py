"""Versioned folders: a write cut short is never read, and the newest version of each partition counts."""

from __future__ import annotations

import os

from ledgerline.sinks import versions as V


def test_uncommitted_version_is_ignored(spark, scratch):
    folder = os.path.join(scratch, "t")
    committed = V.write_version(folder, lambda p: spark.range(3).write.parquet(p))
    # A newer version folder without a commit marker, as a failed write would leave.
    broken = os.path.join(folder, "version=v99991231T000000000000-deadbeef")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-00000.parquet"), "w") as fh:
        fh.write("not parquet")
    assert V.latest_version(spark, folder) == committed


def test_partition_versions_keep_the_newest_per_value(spark, scratch):
    folder = os.path.join(scratch, "p")
    df1 = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    df2 = spark.createDataFrame([(2, "B")], "k long, v string")
    V.write_version(folder, lambda p: df1.write.partitionBy("k").parquet(p))
    V.write_version(folder, lambda p: df2.write.partitionBy("k").parquet(p))
    empty = spark.createDataFrame([], "v string, k long")
    rows = sorted((int(r["k"]), r["v"]) for r in V.read_latest_partitions(spark, folder, "k", empty).collect())
    assert rows == [(1, "a"), (2, "B")]


def test_a_version_written_by_a_slow_clock_is_still_the_newest(spark, scratch):
    ahead = V.VERSION_PREFIX + "29990101T000000000000-00000000"
    spark.range(1).write.parquet(f"{scratch}/{ahead}")
    path = V.write_version(scratch, lambda p: spark.range(2).write.parquet(p))
    assert V.latest_version(spark, scratch) == path
