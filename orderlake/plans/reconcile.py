"""The batch cold path over loose export files: discover, scan, union, clean,
deduplicate and publish gold, with records read and kept observed during the write.

The survivor of each order is a complete copy from the file with the latest
YYYY/MM/DD date in its path; ties go to the greatest path and then the greatest
cells, so the choice is deterministic. ``max_by`` over that rank is combined
map-side, so a heavily re-sent order never gathers its copies in one task.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import cleaning
from orderlake.plans import gold
from orderlake.schema import GOLD_COLUMNS, ORDER_FIELDS
from orderlake.sources import files
from orderlake.storage import scratch_path

_log = logging.getLogger(__name__)
_PATH_DATE = r"(^|/)([0-9]{4}/[0-9]{2}/[0-9]{2})/"


def path_date(path: str = "path"):
    """The first YYYY/MM/DD folder triple of a path, as a date."""
    return F.try_to_date(F.regexp_extract(F.col(path), _PATH_DATE, 2), "yyyy/MM/dd")


def clean_scanned(scanned: DataFrame) -> DataFrame:
    """Typed scanned rows (with path) -> gold rows, one per order_id."""
    cleaned = cleaning.clean_orders(scanned.withColumn("_path_date", path_date()))
    arrival = ["_path_date", "path", *[c for c in GOLD_COLUMNS if c != "order_id"]]
    carry = [c for c in GOLD_COLUMNS if c != "order_id"]
    return cleaning.latest_per_order(cleaned, arrival, carry).select(*GOLD_COLUMNS)


@dataclass
class ReconcileRun:
    gold_location: str
    records_read: int
    records_kept: int


def reconcile_to_gold(
    spark: SparkSession, export_root: str, gold_root: str | None = None, mode: str = "overwrite"
) -> ReconcileRun:
    """Read every export file under ``export_root``, clean and publish to gold; a format
    without files adds nothing and empty input writes nothing.

    Emptiness is decided on the complete rows before the deduplication, which stops
    at the first such row; the counts are observed during the one write."""
    target = gold_root or scratch_path(spark, "gold")
    scanned = files.scan_all(spark, export_root)
    if cleaning.drop_incomplete(scanned).isEmpty():
        return ReconcileRun(target, scanned.count(), 0)
    read_obs = Observation("records_read")
    kept_obs = Observation("records_kept")
    observed = scanned.observe(read_obs, F.count(F.lit(1)).alias("n"))
    reconciled = clean_scanned(observed).observe(kept_obs, F.count(F.lit(1)).alias("n"))
    location = gold.write_gold(spark, reconciled, target, mode, check_empty=False)
    return ReconcileRun(location, int(read_obs.get["n"]), int(kept_obs.get["n"]))


def reconcile_orders(spark: SparkSession, export_root: str, gold_root: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Publish the export files as gold and return the rows written by this run."""
    run = reconcile_to_gold(spark, export_root, gold_root, mode)
    _log.info("reconciled %s: %d records read, %d kept", export_root, run.records_read, run.records_kept)
    if not files.path_exists(spark, run.gold_location):
        return gold.empty_gold(spark)
    return gold.read_gold(spark, run.gold_location)


def reconciled_rows(spark: SparkSession, export_root: str) -> DataFrame:
    """The gold rows of the export files, without writing them."""
    return clean_scanned(files.scan_all(spark, export_root))


def scan_empty_format(spark: SparkSession, export_root: str, ext: str = "json") -> DataFrame:
    """The rows of one format as the eight order columns, empty when it has no files."""
    return files.scan_format(spark, export_root, ext).select(*ORDER_FIELDS)
