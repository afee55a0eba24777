"""Folders replaced by writing new versions beside the old ones.

A versioned folder holds one sub-folder per committed write, named
``version=v<UTC time>-<random>`` (a ``key=value`` name, so Spark's partition
discovery reads several versions' partition folders under one base path).  A write counts once Spark's job commit has written
its ``_SUCCESS`` marker, so a write cut short by a failure is never read, and
replacing data never deletes the previous version in place: the newest
committed version is the current content.  For partitioned data the current
content of each partition value is the newest committed version holding it,
so a write may replace just some partitions.

They hold what the jobs themselves remember from run to run; tables for users are in the catalog (``sinks.tables``).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.workspace import list_subdirs, path_exists

VERSION_KEY = "version"
VERSION_PREFIX = f"{VERSION_KEY}=v"
_STAMP = "%Y%m%dT%H%M%S%f"


def new_version_name(newest: str | None = None) -> str:
    """A name that sorts after ``newest``, also where this host's clock is behind the one that named it."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime(_STAMP)
    last = (newest or "").removeprefix(VERSION_PREFIX).split("-")[0]
    if last >= stamp:
        stamp = (_dt.datetime.strptime(last, _STAMP) + _dt.timedelta(microseconds=1)).strftime(_STAMP)
    return f"{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of the committed versions in ``folder``, oldest first."""
    return [d for d in list_subdirs(spark, folder)
            if d.startswith(VERSION_PREFIX) and path_exists(spark, f"{folder}/{d}/_SUCCESS")]


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest committed version of ``folder``, or None."""
    versions = committed_versions(spark, folder)
    return f"{folder}/{versions[-1]}" if versions else None


def write_version(folder: str, write_fn) -> str:
    """Run ``write_fn(path)`` for a new version path of ``folder``; return that path."""
    folder = folder.rstrip("/")
    names = [d for d in list_subdirs(SparkSession.active(), folder) if d.startswith(VERSION_PREFIX)]
    path = f"{folder}/{new_version_name(max(names, default=None))}"
    write_fn(path)
    return path


def latest_partitions(spark: SparkSession, folder: str, column: str) -> dict[str, str]:
    """For each value of partition ``column``, the folder of its newest committed version.

    Lists folders only (one entry per version and partition value), no data.
    """
    current: dict[str, str] = {}
    prefix = f"{column}="
    for version in committed_versions(spark, folder):
        for d in list_subdirs(spark, f"{folder}/{version}"):
            if d.startswith(prefix):
                current[d[len(prefix):]] = f"{folder}/{version}/{d}"
    return current


def read_latest_partitions(spark: SparkSession, folder: str, column: str, empty: DataFrame) -> DataFrame:
    """The current partitions of ``folder`` as one DataFrame with ``column``; ``empty`` when none.

    The partition folders are read together with ``folder`` as base path, so
    Spark lists them in parallel and recovers ``column`` from their names.
    """
    paths = list(latest_partitions(spark, folder, column).values())
    if not paths:
        return empty
    return spark.read.option("basePath", folder).parquet(*paths).drop(VERSION_KEY)
