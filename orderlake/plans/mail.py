"""Jobs over the mailbox table: ingest, raw and silver layers, attachment decoding,
outcome counters, and the hot and cold paths fed from mail.

Each message is parsed in the task that read it, and keys, counters and decoded rows
move on. Message bytes are shuffled only where a batch overlaps what has landed before,
or where arrivals name the messages to open. Jobs that decode rows first
land accepted attachments in the silver table and decode from there, so the raw
messages are walked once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import cold_price, cold_quantity, parse_order_date, raw_key
from orderlake.operators import cleaning, live, reports
from orderlake.operators.cleaning import MAIL_ARRIVAL
from orderlake.plans import gold, live_log
from orderlake.plans.intake import append_silver, land_attachments
from orderlake.sources import events, mail, mime
from orderlake.sources.tables import read_table
from orderlake.storage import add_run, numbered, path_exists, scratch_path

_log = logging.getLogger(__name__)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mailbox_messages")


def _fetched(spark: SparkSession, data_dir: str) -> DataFrame:
    return _messages(spark, data_dir).where(F.col("content").isNotNull())


def ingest_incremental(spark: SparkSession, data_dir: str, last_uid: int = 0) -> DataFrame:
    """Messages above the checkpoint, failed fetches kept for replay."""
    return mail.ingest_incremental(_messages(spark, data_dir), last_uid)


def ingest_counts(spark: SparkSession, data_dir: str, last_uid: int = 0) -> DataFrame:
    """Landed and failed fetches above the checkpoint."""
    return mail.ingest_counts(_messages(spark, data_dir), last_uid)


def high_water_mark(spark: SparkSession, data_dir: str, last_uid: int = 0) -> DataFrame:
    """The new checkpoint after a poll."""
    return mail.high_water_mark(_messages(spark, data_dir), last_uid)


def land_raw(spark: SparkSession, data_dir: str, raw_root: str | None = None) -> DataFrame:
    """Every fetched message, bytes unchanged, in the raw table by poll date."""
    root = raw_root or scratch_path(spark, "raw")
    return mail.land_raw(spark, _messages(spark, data_dir), root)


def poll_mailbox(
    spark: SparkSession,
    data_dir: str,
    raw_root: str | None = None,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """One scheduled poll: land every message above the saved checkpoint, then save
    the new checkpoint. Returns one row per message considered, with its raw_key and
    whether it landed, and logs how many did and how many fetches failed."""
    root = raw_root or scratch_path(spark, "raw")
    ckpt = checkpoint_path or scratch_path(spark, "uid_checkpoint")
    last_uid = mail.read_checkpoint(spark, ckpt)
    considered = mail.ingest_incremental(_messages(spark, data_dir), last_uid)
    mail.land_raw(spark, considered.where("fetched"), root)
    new_mark = mail.high_water_mark(considered.withColumnRenamed("fetched", "_f"), last_uid).first()[0]
    mail.save_checkpoint(spark, ckpt, int(new_mark))
    counts = considered.agg(F.count_if("fetched").alias("landed"), F.count_if(~F.col("fetched")).alias("failed")).first()
    _log.info("polled above uid %d: %d landed, %d failed", last_uid, counts.landed, counts.failed)
    return considered.select(
        "uid", "ingest_date", raw_key("ingest_date", "uid").alias("raw_key"), F.col("fetched").alias("landed")
    )


def decode_arrival_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every arrival notification, key URL-decoded."""
    return events.decode_arrival_events(read_table(spark, data_dir, "arrival_events"))


def unmatched_arrival_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notification records whose key names no landed message."""
    records = decode_arrival_events(spark, data_dir)
    landed = _fetched(spark, data_dir).select(raw_key("ingest_date", "uid").alias("key"))
    return records.join(landed, "key", "left_anti").select("event_id", "record_index", "key")


def ingest_freshness(spark: SparkSession, data_dir: str, target: float = 300) -> DataFrame:
    """Per landing day, how soon messages were announced for parsing after they arrived, and
    how many never were. Only keys and times are read; the first of repeated events counts."""
    sent = read_table(spark, data_dir, "arrival_events").select("event_id", "sent_at")
    first = decode_arrival_events(spark, data_dir).join(sent, "event_id").groupBy("key").agg(F.min("sent_at").alias("sent_at"))
    landed = _fetched(spark, data_dir).select("ingest_date", "received_at", raw_key("ingest_date", "uid").alias("key"))
    delay = (F.unix_micros("sent_at") - F.unix_micros("received_at")) / 1e6
    return (
        landed.join(first, "key", "left").withColumn("delay", delay).groupBy("ingest_date")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("sent_at").isNull()).cast("long").alias("unannounced"),
            F.count_if(F.col("delay") < F.lit(float(target))).cast("long").alias("within_target"),
            F.max("delay").alias("slowest_seconds"),
        )
    )


def explode_mime_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every MIME node of every fetched message, depth first."""
    return mime.explode_mime_parts(_fetched(spark, data_dir))


def classify_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attachment part with its extension and skip reason."""
    return mime.classify_attachments(_fetched(spark, data_dir))


def extract_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted attachments with their original bytes."""
    return mime.extract_attachments(_fetched(spark, data_dir))


def write_silver(spark: SparkSession, messages: DataFrame, silver_root: str) -> DataFrame:
    """Land the accepted attachments of ``messages`` in the silver table, partitioned by
    ext and ingest_date and identified by (uid, part_index); returns the stored rows.

    Silver is append-only, and a message whose attachments it holds is not landed
    again. The sender's filename is a column, never a path."""
    if path_exists(spark, silver_root):
        messages = mail.not_landed(messages, read_silver(spark, silver_root))
    append_silver(mime.extract_attachments(messages), silver_root)
    return read_silver(spark, silver_root)


def read_silver(spark: SparkSession, silver_root: str) -> DataFrame:
    """The silver table: (uid, part_index, filename, silver_key, payload, ext, ingest_date)."""
    return spark.read.parquet(silver_root)


def land_silver(spark: SparkSession, data_dir: str, silver_root: str | None = None) -> DataFrame:
    """Accepted attachments stored by format and day, unparseable ones included."""
    root = silver_root or scratch_path(spark, "silver")
    stored = write_silver(spark, _fetched(spark, data_dir), root)
    return stored.select(
        "uid", "part_index", "ingest_date", "ext", "filename", "silver_key",
        F.length("payload").cast("long").alias("payload_length"),
    )


def silver_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver keys held by two or more attachments, which a filename store would overwrite."""
    accepted = (
        mime.named_attachments(_fetched(spark, data_dir))
        .where(F.col("skip_reason").isNull())
        .select("uid", "part_index", "ingest_date", "filename", "ext")
    )
    keys = mime.with_silver_key(accepted)
    return (
        keys.groupBy("silver_key")
        .agg(F.count(F.lit(1)).alias("n_attachments"), F.array_sort(F.collect_set("uid")).alias("uids"))
        .where(F.col("n_attachments") >= 2)
    )


def attachment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded rows of every accepted attachment, with marker rows for failed and empty files."""
    return mime.attachment_rows(_fetched(spark, data_dir))


def parse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attachments parsed, skipped and failed over the whole mailbox; unreadable
    messages count as failed."""
    messages = _messages(spark, data_dir)
    outcomes = mime.attachment_outcomes(messages.where(F.col("content").isNotNull())).select(
        (F.col("skip_reason").isNull() & F.col("error").isNull()).cast("long").alias("_parsed"),
        F.col("skip_reason").isNotNull().cast("long").alias("_skipped"),
        F.col("error").isNotNull().cast("long").alias("_failed"),
    )
    unreadable = messages.where(F.col("content").isNull()).select(
        F.lit(0).cast("long").alias("_parsed"), F.lit(0).cast("long").alias("_skipped"), F.lit(1).cast("long").alias("_failed")
    )
    return outcomes.unionByName(unreadable).agg(
        *[F.coalesce(F.sum(f"_{c}"), F.lit(0)).cast("long").alias(c) for c in ("parsed", "skipped", "failed")]
    )


def attachment_format_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted attachments per format and ingest day: how many arrived, how many
    failed to decode, the failure rate and the rows decoded, to spot a day on which
    one sender's exports broke. Only counters leave the decoding tasks, and the
    aggregate is combined map-side, so a hot day is no heavier than any other."""
    accepted = mime.attachment_outcomes(_fetched(spark, data_dir)).where(F.col("skip_reason").isNull())
    return (
        accepted.groupBy("ext", "ingest_date")
        .agg(
            F.count(F.lit(1)).alias("attachments"),
            F.count_if(F.col("error").isNotNull()).cast("long").alias("failed"),
            F.coalesce(F.sum(F.when(F.col("error").isNull(), F.col("n_rows"))), F.lit(0)).cast("long").alias("rows"),
        )
        .withColumn("failure_rate", F.col("failed") / F.col("attachments"))
    )


def sender_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender and month of landing: messages, attachments accepted and undecodable, decoded
    rows, how many of these lack a required field, a readable date or an amount, and how many
    reached gold, to tell a sender whose exports need mending.

    Each message is decoded once. The latest copy of an order is found by an aggregate that
    carries only its sender and month, so a busy sender is never gathered in one task."""
    path = scratch_path(spark, "intake")
    mime.message_intake(_fetched(spark, data_dir)).withColumn("month", F.trunc("ingest_date", "month")).write.parquet(path)
    intake = spark.read.parquet(path)
    is_row = F.col("row_index").isNotNull()
    price = cold_price("unit_price")
    faults = {
        "messages": ~is_row,
        "rows": is_row,
        "incomplete": is_row & (F.col("order_id").isNull() | F.col("product").isNull()),
        "undated": is_row & parse_order_date("order_date").isNull(),
        "unpriced": is_row & (cold_quantity("quantity").isNull() | price.isNull() | F.isnan(price)),
    }
    counts = intake.groupBy("sender", "month").agg(
        *[F.count_if(condition).alias(name) for name, condition in faults.items()],
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("accepted", "undecodable")],
    )
    orders = cleaning.latest_per_order(cleaning.drop_incomplete(intake.where(is_row)), MAIL_ARRIVAL, ["sender", "month"])
    kept = orders.groupBy("sender", "month").agg(F.count(F.lit(1)).alias("in_gold"))
    names = ("messages", "accepted", "undecodable", "rows", "incomplete", "undated", "unpriced", "in_gold")
    return (
        counts.unionByName(kept, allowMissingColumns=True)
        .groupBy("sender", "month")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in names])
    )


def failed_attachments(spark: SparkSession, data_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Accepted attachments that land in silver but do not decode, quarantined."""
    failed = (
        mime.attachment_outcomes(_fetched(spark, data_dir))
        .where(F.col("error").isNotNull())
        .select("uid", "part_index", "filename", "ext", "payload_length", "error")
    )
    return add_run(failed, quarantine_root or scratch_path(spark, "failed_attachments"))


def _valid_mail_rows(decoded: DataFrame) -> DataFrame:
    return live.valid_live_rows(decoded, csv_blank_is_missing=False)


def mail_live_orders(spark: SparkSession, data_dir: str, log_root: str | None = None) -> DataFrame:
    """The live view built from every decoded attachment row of the mailbox."""
    decoded = mime.attachment_rows(_fetched(spark, data_dir)).where(F.col("row_index").isNotNull())
    latest = live.live_orders(_valid_mail_rows(decoded), MAIL_ARRIVAL)
    root = log_root or scratch_path(spark, "live_view")
    live_log.write_batch(spark, root, live_log.next_batch(spark, root), latest)
    return live_log.read_view(spark, root)


def mail_alerts(spark: SparkSession, data_dir: str, alerts_root: str | None = None) -> DataFrame:
    """One alert per decoded valid row of the mailbox above the threshold."""
    decoded = mime.attachment_rows(_fetched(spark, data_dir)).where(F.col("row_index").isNotNull())
    alerts = live.alert_messages(_valid_mail_rows(decoded)).select(
        "uid", "part_index", "row_index", "order_id", "total", "message"
    )
    return add_run(alerts, alerts_root or scratch_path(spark, "alerts"))


def mail_to_gold(
    spark: SparkSession,
    data_dir: str,
    silver_root: str | None = None,
    database: str = "orders",
    table: str = "gold",
    gold_root: str | None = None,
) -> DataFrame:
    """Rebuild gold from the whole mailbox: land silver, decode, clean, keep the latest
    copy of each order, write gold by date and publish it."""
    silver = write_silver(spark, _fetched(spark, data_dir), silver_root or scratch_path(spark, "silver"))
    gold_root = gold_root or scratch_path(spark, "gold")
    location, _ = _silver_to_gold(spark, silver, gold_root)
    if location is None:
        return gold.empty_gold(spark)
    gold.publish_gold_table(spark, location, database, table)
    return gold.read_gold(spark, location)


def _silver_to_gold(spark: SparkSession, silver: DataFrame, gold_root: str) -> tuple[str | None, dict[str, int]]:
    """Decode silver once, publish its orders as gold, and count files and rows on the way.

    The folder is None, and nothing is written to gold, if no row is complete."""
    seen, kept = Observation("decoded"), Observation("kept")
    first = F.col("error").isNull() & (F.coalesce("row_index", F.lit(0)) == 0)
    count = lambda c: F.count_if(c).cast("long")
    path = scratch_path(spark, "decoded")
    complete = F.col("row_index").isNotNull() & F.col("order_id").isNotNull() & F.col("product").isNotNull()
    mime.decode_attachments(silver).observe(
        seen, count(first).alias("parsed"), count(F.col("error").isNotNull()).alias("failed"),
        count(F.col("row_index").isNotNull()).alias("read"), count(complete).alias("complete"),
    ).write.parquet(path)
    counts = {**seen.get, "kept": 0}
    if not counts.pop("complete"):
        return None, counts
    rows = spark.read.parquet(path).where(F.col("row_index").isNotNull())
    reconciled = cleaning.reconcile_text_rows(rows, MAIL_ARRIVAL).observe(kept, F.count(F.lit(1)).alias("kept"))
    location = gold.write_gold(spark, reconciled, gold_root, "overwrite", check_empty=False)
    return location, {**counts, **kept.get}


def mail_to_revenue(
    spark: SparkSession,
    data_dir: str,
    raw_root: str | None = None,
    silver_root: str | None = None,
    database: str = "orders",
    table: str = "gold",
    gold_root: str | None = None,
) -> DataFrame:
    """Mail to report: land raw, land silver, decode, clean, publish gold, then revenue
    per day over the published table. Logs how many attachments were parsed, skipped and
    failed, and how many rows were read and kept."""
    raw = mail.land_raw(spark, _messages(spark, data_dir), raw_root or scratch_path(spark, "raw"))
    silver = write_silver(spark, raw, silver_root or scratch_path(spark, "silver"))
    location, counts = _silver_to_gold(spark, silver, gold_root or scratch_path(spark, "gold"))
    counts["skipped"] = mime.named_attachments(raw).where(F.col("skip_reason").isNotNull()).count()
    _log.info("mail to revenue: %s", ", ".join(f"{n} {name}" for name, n in sorted(counts.items())))
    if location is None:
        return reports.revenue_timeline(reports.revenue_by_day(gold.empty_gold(spark)))
    published = gold.publish_gold_table(spark, location, database, table)
    return reports.revenue_timeline(reports.revenue_by_day(published))


def parse_arrivals(
    spark: SparkSession,
    data_dir: str,
    silver_root: str | None = None,
    live_root: str | None = None,
    alerts_root: str | None = None,
    parsed_root: str | None = None,
) -> DataFrame:
    """The event-driven parse: per arrival event, open each referenced raw message,
    land its accepted attachments in silver, feed the live view and alerts, and count
    attachments parsed, skipped and failed. A key naming no landed message counts as
    failed; a redelivered event is counted again in full.

    Each message is opened once and each attachment decoded once, however often they are
    referenced; only counters travel back to the events. Which messages have reached silver,
    live view and alerts is kept in ``parsed_root``, by default beside the live view, whatever
    else writes to silver. They are counted again, but neither land nor alert again. This
    record is written last, so a run that stops halfway is made up for by the next one."""
    notifications = read_table(spark, data_dir, "arrival_events")
    records = events.decode_arrival_events(notifications)
    fetched = _fetched(spark, data_dir)
    keyed = fetched.select("uid", raw_key("ingest_date", "uid").alias("key"))
    referenced = records.select("key").distinct().join(keyed, "key").select("uid").distinct()
    messages = fetched.join(referenced, "uid", "left_semi")

    parts_path, decoded_path = scratch_path(spark, "parts"), scratch_path(spark, "decoded")
    mime.attachment_parts(messages).write.parquet(parts_path)
    parts = spark.read.parquet(parts_path)
    accepted = parts.where(F.col("skip_reason").isNull())
    mime.decode_attachments(accepted).write.parquet(decoded_path)
    decoded = spark.read.parquet(decoded_path)

    live_root = (live_root or scratch_path(spark, "live_view")).rstrip("/")
    parsed_root = parsed_root or f"{live_root}-parsed"
    new, new_rows = messages.select("uid"), decoded.where(F.col("row_index").isNotNull())
    if numbered(spark, parsed_root):
        parsed = spark.read.parquet(parsed_root)
        new, new_rows = mail.not_landed(new, parsed), mail.not_landed(new_rows, parsed)
    land_attachments(spark, accepted, silver_root or scratch_path(spark, "silver"))
    valid = _valid_mail_rows(new_rows)
    live_log.write_batch(spark, live_root, live_log.next_batch(spark, live_root), live.live_orders(valid, MAIL_ARRIVAL))
    alerts = live.alert_messages(valid).select("uid", "part_index", "row_index", "order_id", "total", "message")
    run = max(numbered(spark, parsed_root), default=0) + 1  # a repeated run replaces the alerts of the stopped one
    alerts.write.mode("overwrite").parquet(f"{alerts_root or scratch_path(spark, 'alerts')}/run={run}")
    new.write.mode("overwrite").parquet(f"{parsed_root}/run={run}")

    # the first row of a decoded attachment, or the marker row of an empty or failed one, counts it
    first = decoded.where(F.coalesce("row_index", F.lit(0)) == 0).select("uid", F.lit(False).alias("skipped"), F.col("error").isNotNull().alias("failed"))
    skipped = parts.where(F.col("skip_reason").isNotNull()).select("uid", F.lit(True), F.lit(False))
    per_message = first.union(skipped).groupBy("uid").agg(
        F.count_if(~F.col("skipped") & ~F.col("failed")).alias("m_parsed"),
        F.count_if("skipped").alias("m_skipped"),
        F.count_if("failed").alias("m_failed"),
    )
    per_key = keyed.join(per_message, "uid", "left")
    counted = records.join(per_key, "key", "left").select(
        "event_id",
        F.coalesce("m_parsed", F.lit(0)).alias("parsed"),
        F.coalesce("m_skipped", F.lit(0)).alias("skipped"),
        F.when(F.col("uid").isNull(), F.lit(1)).otherwise(F.coalesce("m_failed", F.lit(0))).alias("failed"),
    )
    totals = counted.groupBy("event_id").agg(
        F.sum("parsed").cast("long").alias("parsed"),
        F.sum("skipped").cast("long").alias("skipped"),
        F.sum("failed").cast("long").alias("failed"),
    )
    return (
        notifications.select("event_id")
        .join(totals, "event_id", "left")
        .select(
            "event_id",
            F.coalesce("parsed", F.lit(0)).cast("long").alias("parsed"),
            F.coalesce("skipped", F.lit(0)).cast("long").alias("skipped"),
            F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
        )
    )


# Reference SQL (DuckDB, tables as views under their names) for the mailbox jobs at
# checkpoint 0; the tests compare each job with its statement.
_RAW_KEY_SQL = "'raw/' || strftime(ingest_date, '%Y/%m/%d') || '/' || CAST(uid AS VARCHAR) || '.eml'"

INGEST_INCREMENTAL_SQL = """
SELECT uid, ingest_date, content, content IS NOT NULL AS fetched FROM mailbox_messages WHERE uid > 0
"""

INGEST_COUNTS_SQL = """
SELECT COUNT_IF(content IS NOT NULL)::BIGINT AS processed, COUNT_IF(content IS NULL)::BIGINT AS failed
FROM mailbox_messages WHERE uid > 0
"""

HIGH_WATER_MARK_SQL = """
SELECT COALESCE(MAX(uid) FILTER (WHERE content IS NOT NULL), 0)::BIGINT AS last_uid_new
FROM mailbox_messages WHERE uid > 0
"""

LAND_RAW_SQL = f"""
SELECT uid, ingest_date, {_RAW_KEY_SQL} AS raw_key, content FROM mailbox_messages WHERE content IS NOT NULL
"""

POLL_MAILBOX_SQL = f"""
SELECT uid, ingest_date, {_RAW_KEY_SQL} AS raw_key, content IS NOT NULL AS landed FROM mailbox_messages WHERE uid > 0
"""

DECODE_ARRIVAL_EVENTS_SQL = """
WITH records AS (
    SELECT event_id, body,
           unnest(range(COALESCE(json_array_length(json_extract(body, '$.Records')), 0)::BIGINT)) AS i
    FROM arrival_events
)
SELECT event_id, i::INTEGER AS record_index,
       json_extract_string(body, '$.Records[' || i || '].s3.bucket.name') AS bucket,
       url_decode(replace(json_extract_string(body, '$.Records[' || i || '].s3.object.key'), '+', ' ')) AS key
FROM records
"""

UNMATCHED_ARRIVAL_KEYS_SQL = f"""
SELECT event_id, record_index, key FROM ({DECODE_ARRIVAL_EVENTS_SQL}) r
WHERE NOT EXISTS (
    SELECT 1 FROM mailbox_messages m WHERE m.content IS NOT NULL AND {_RAW_KEY_SQL.replace('ingest_date', 'm.ingest_date').replace('uid', 'm.uid')} = r.key
)
"""
