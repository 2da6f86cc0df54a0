"""Session helpers: where jobs keep files they write.

Jobs that write (exports, tables, streaming checkpoints) need a folder every executor can
reach.  On a cluster that is the shared folder named by ``spark.checkpoint.dir``; the
helpers below read it from the session and only fall back to a fresh local folder when the
session runs in local mode and names none.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"

#: Folders that :func:`materialize` has written in this process and that still exist.
_intermediates: list[str] = []


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir() or current
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for its outputs")
    local = tempfile.mkdtemp(prefix="spillway-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_fs(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def table_path(tables_dir: str, name: str) -> str:
    """Path of one named Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet") if is_local_fs(tables_dir) else f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table_parquet(spark: SparkSession, tables_dir: str, name: str):
    """Read one named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def materialize(df, name: str):
    """Write ``df`` as Parquet below the shared folder and read it back.

    This cuts the lineage like ``checkpoint()`` and, unlike it, gives the optimizer size
    statistics of the written files instead of the estimate of the plan that produced
    them, which keeps iterative joins from compounding their size estimates.
    Returns ``(dataframe, path)``.  Results may still read the path when a job returns; call
    :func:`remove_intermediates` once they have been written or collected.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    _intermediates.append(path)
    return spark.read.parquet(path), path


def remove_created(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself (for example a superseded iteration)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
    if path in _intermediates:
        _intermediates.remove(path)


def remove_intermediates(spark: SparkSession) -> None:
    """Delete every intermediate table that jobs of this process have written and not removed.

    Results computed from them can't be read afterwards, so write or collect those first.
    """
    for path in list(_intermediates):
        remove_created(spark, path)
