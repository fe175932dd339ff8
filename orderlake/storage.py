"""Where jobs keep the tables they write between steps.

On a cluster the shared folder named by ``spark.checkpoint.dir`` is used, so that
written tables and stream checkpoints survive the loss of any executor. A local
temporary folder is taken only when the session names none, as in unit tests.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a local one if unset in local mode."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(f"{_CHECKPOINT_KEY} must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="orderlake-")
        spark.conf.set(_CHECKPOINT_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh scratch folder and read it back, which ends its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """The file-system path of a local or ``file:`` URI; other URIs are returned as given."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def numbered(spark: SparkSession, root: str) -> list[int]:
    """The numbers of the ``run=<n>`` folders in ``root`` that were written to their end."""
    names = folders(spark, root) if path_exists(spark, root) else []
    return sorted(int(n.partition("=")[2]) for n in names if n.startswith("run=") and path_exists(spark, f"{root}/{n}/_SUCCESS"))


def add_run(df: DataFrame, root: str) -> DataFrame:
    """Add rows to a table as its next ``run=<n>`` folder, and return the rows of this run alone."""
    spark, root = df.sparkSession, root.rstrip("/")
    path = f"{root}/run={max(numbered(spark, root), default=0) + 1}"
    df.write.mode("overwrite").parquet(path)  # replaces what a stopped run left there
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path, as Spark reports file paths."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hadoop_path).toString())


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_dir(path: str) -> None:
    if is_local(path):
        os.makedirs(local_path(path), exist_ok=True)
