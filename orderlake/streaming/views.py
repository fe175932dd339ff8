"""Readers of the tables the streaming jobs keep as ``batch_id=<n>`` folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.cleaning import EXPORT_ARRIVAL, latest_per_order
from orderlake.schema import GOLD_COLUMNS
from orderlake.storage import path_exists

BATCH_COLUMN = "batch_id"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}"


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    """The batch ids written under ``root``, ascending; a listing of folder names only."""
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{BATCH_COLUMN}="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_batch_log(spark: SparkSession, root: str) -> DataFrame:
    """Every row of every batch folder, with its batch_id column."""
    return spark.read.parquet(root)


def read_gold_log(spark: SparkSession, root: str, arrival: Sequence[str]) -> DataFrame:
    """Current gold content of a reconcile change log: per order the row of the
    greatest (batch_id, arrival...), with the gold columns."""
    log = spark.read.parquet(root)
    rank = [BATCH_COLUMN, *arrival]
    carry = [c for c in GOLD_COLUMNS if c != "order_id"]
    return latest_per_order(log, rank, carry).select(*GOLD_COLUMNS)


def read_latest_revenue(spark: SparkSession, root: str, arrival: Sequence[str] = EXPORT_ARRIVAL) -> DataFrame:
    """Revenue per order date from a revenue change log, each order with its latest values.

    NaN if one of the day's totals is NaN, null if all are null."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], "order_date_clean date, revenue double")
    latest = latest_per_order(spark.read.parquet(root), [BATCH_COLUMN, *arrival], ["order_date_clean", "total"])
    return latest.groupBy("order_date_clean").agg(F.sum("total").alias("revenue"))
