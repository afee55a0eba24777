"""Where jobs keep their outputs and checkpoints.

Jobs write tables, archives and models below one shared folder.  On a cluster
that folder is the one the cluster names in ``spark.checkpoint.dir`` (it must be
visible to every executor, e.g. HDFS or object storage).  Only a local-mode
session without that setting gets a fresh temporary folder, so tests and
laptop runs work out of the box.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Has Spark remove the shuffle files of a query as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LOCAL_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        if not sc.master.startswith("local"):
            if found := sc.getCheckpointDir():  # set by the program instead of the settings
                return found.rstrip("/")
            raise RuntimeError(
                "spark.checkpoint.dir is not set: a cluster job needs a shared folder "
                "that every executor can read"
            )
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="ledgerline-")
    return _LOCAL_FALLBACK[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared folder if unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S")
    return f"{shared_dir(spark)}/ledgerline/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back: its lineage ends there.

    Nothing reads the shuffle files of the write again, so they go at once and do not pile up over a job's steps.
    """
    spark = df.sparkSession
    path, before = new_job_dir(spark, name), spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop-compatible) file system."""
    jpath, fs = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """A short digest of a path's location, total size and latest modification time."""
    import hashlib

    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        raise FileNotFoundError(f"{path} does not exist")
    summary = fs.getContentSummary(jpath)
    status = fs.getFileStatus(jpath)
    text = f"{fs.makeQualified(jpath).toString()}|{summary.getLength()}|{status.getModificationTime()}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]
