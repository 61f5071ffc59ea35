"""Where jobs put the folders they write.

Jobs that write (CSV exports, topic stand-ins, stores, streaming checkpoints)
place their output under the session's ``spark.checkpoint.dir``, the shared
folder a cluster names for lineage cuts and checkpoints.  A session without
that setting gets a fresh local folder once when it runs in local mode (a
laptop, a unit test); on a cluster the setting is required, because executors
on other machines cannot see a local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders of the tables written by this process.
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one when unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage for cluster runs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="scrapelake-"))
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one stored table in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def stream_glob(path: str) -> str:
    """A path the file stream source can list: a stored single-file table is read through a glob."""
    if path.endswith(".parquet") and not os.path.isdir(path):
        return path[: -len(".parquet")] + "*.parquet"
    return path


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of jobs run within it go when their job ends, instead of at some later garbage collection."""
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY, "false")
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, before)


def materialize(spark: SparkSession, df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet under the shared root and return a reader of it.

    This cuts the lineage (a lost executor never recomputes the upstream
    plan), computes the plan exactly once, and lets later steps prune columns
    and push filters into the written files.
    """
    path = new_folder(spark, purpose)
    with brief_shuffles(spark):
        df.write.option("compression", compression).parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    _paths[written] = path
    return written


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` has returned in this run, once nothing reads them any more."""
    for table in tables:
        spark, path = table.sparkSession, _paths.pop(table)
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
