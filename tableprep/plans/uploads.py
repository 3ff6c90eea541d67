"""Queries over the landing bucket's change notifications (``upload_events``),
alone or against the landing lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.time import elapsed, hour_of
from tableprep.operators import events as E
from tableprep.sources.tables import read_table


def upload_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_events")


def deduped(spark: SparkSession, folder: str) -> DataFrame:
    return E.dedupe_events(upload_events(spark, folder))


DEDUPED_SQL = "SELECT DISTINCT * FROM upload_events"


def upload_events_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per notification id."""
    return deduped(spark, folder)


UPLOAD_EVENTS_DEDUP_SQL = DEDUPED_SQL


def late_upload_events(spark: SparkSession, folder: str) -> DataFrame:
    """Notifications published more than an hour after their change."""
    return E.late_events(upload_events(spark, folder))


LATE_UPLOAD_EVENTS_SQL = f"""
SELECT event_id, object_name, event_type, event_time, publish_time,
       CAST(trunc(date_diff('microsecond', event_time, publish_time) / 1000000) AS BIGINT) AS delay_seconds
FROM ({DEDUPED_SQL}) WHERE date_diff('microsecond', event_time, publish_time) > 3600000000
"""


def notification_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return E.delay_quantiles(upload_events(spark, folder))


def object_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The latest state of every object, from its deduplicated notifications."""
    return E.current_state(deduped(spark, folder))


OBJECT_CURRENT_STATE_SQL = f"""
SELECT bucket, object_name,
       arg_max(event_type, (event_time, generation, event_id)) AS last_event_type,
       arg_max(generation, (event_time, generation, event_id)) AS generation,
       arg_max_null(size_bytes, (event_time, generation, event_id)) AS size_bytes,
       max(event_time) AS event_time,
       arg_max(event_type, (event_time, generation, event_id)) <> 'OBJECT_DELETE' AS "exists",
       count(*) AS events
FROM ({DEDUPED_SQL}) GROUP BY bucket, object_name
"""


def object_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every uploaded generation with the interval in which it was current."""
    return E.version_history(deduped(spark, folder))


OBJECT_STATE_HISTORY_SQL = f"""
SELECT bucket, object_name, generation, size_bytes, event_time AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM (SELECT *, lead(event_time) OVER (PARTITION BY bucket, object_name ORDER BY event_time, generation, event_id) AS valid_to
      FROM ({DEDUPED_SQL}) WHERE event_type IN ('OBJECT_FINALIZE', 'OBJECT_DELETE'))
WHERE event_type = 'OBJECT_FINALIZE'
"""


def object_size_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every uploaded generation with its size and the change from the
    object's previous generation, to spot truncated or doubled rewrites."""
    return E.size_changes(deduped(spark, folder))


OBJECT_SIZE_CHANGES_SQL = f"""
WITH f AS (SELECT bucket, object_name, generation, event_time, size_bytes
           FROM ({DEDUPED_SQL}) WHERE event_type = 'OBJECT_FINALIZE'),
first AS (SELECT bucket, object_name, generation, min(event_time) AS event_time FROM f GROUP BY ALL),
v AS (SELECT first.bucket, first.object_name, first.generation, first.event_time, max(f.size_bytes) AS size_bytes
      FROM first JOIN f ON f.bucket = first.bucket AND f.object_name = first.object_name
                       AND f.generation = first.generation AND f.event_time = first.event_time
      GROUP BY ALL)
SELECT bucket, object_name, generation, event_time, size_bytes,
       lag(generation) OVER w AS previous_generation, lag(size_bytes) OVER w AS previous_size_bytes,
       size_bytes - lag(size_bytes) OVER w AS size_change
FROM v WINDOW w AS (PARTITION BY bucket, object_name ORDER BY generation)
"""


def stale_landing_objects(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Landing objects nobody replaced or removed: they still exist, and their
    last finalize is more than ``days`` days before the newest notification."""
    return E.stale_objects(deduped(spark, folder), days)


STALE_LANDING_OBJECTS_SQL = f"""
WITH d AS ({DEDUPED_SQL}),
s AS (SELECT bucket, object_name,
             arg_max(event_type, (event_time, generation, event_id)) AS last_event_type,
             arg_max(generation, (event_time, generation, event_id)) AS generation,
             arg_max_null(size_bytes, (event_time, generation, event_id)) AS size_bytes,
             max(event_time) FILTER (WHERE event_type = 'OBJECT_FINALIZE') AS last_finalize
      FROM d GROUP BY bucket, object_name),
m AS (SELECT max(event_time) AS newest FROM d)
SELECT bucket, object_name, generation, size_bytes, last_finalize,
       CAST(trunc(date_diff('microsecond', last_finalize, newest) / 86400000000) AS BIGINT) AS idle_days
FROM s, m
WHERE last_event_type <> 'OBJECT_DELETE' AND last_finalize < newest - INTERVAL 30 DAY
"""


def rewritten_files(spark: SparkSession, folder: str) -> DataFrame:
    """Objects uploaded with two or more generations."""
    return E.rewritten_objects(deduped(spark, folder))


REWRITTEN_FILES_SQL = f"""
SELECT bucket, object_name, count(DISTINCT generation) AS versions, min(generation) AS first_generation,
       max(generation) AS last_generation, arg_max_null(size_bytes, generation) AS last_size
FROM ({DEDUPED_SQL}) WHERE event_type = 'OBJECT_FINALIZE'
GROUP BY bucket, object_name HAVING count(DISTINCT generation) >= 2
"""


def uploads_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads and bytes per hour of event time, with one hour of lateness allowed."""
    return E.hourly_uploads(deduped(spark, folder))


UPLOADS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS uploads, sum(size_bytes) AS bytes
FROM ({DEDUPED_SQL})
WHERE event_type = 'OBJECT_FINALIZE' AND publish_time < date_trunc('hour', event_time) + INTERVAL 2 HOUR
GROUP BY 1, 2
"""


def notification_redelivery_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of publish time: notifications received, distinct messages,
    redelivered copies and their share of what was received.

    Copies of a message are identical rows, so they share a publish hour.
    Counting per (hour, event_id) first collapses a much-redelivered message
    on the map side before any shuffle; the hourly totals come from that.
    """
    hour = hour_of("publish_time").alias("hour")
    per_message = (
        upload_events(spark, folder)
        .groupBy(hour, "event_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        per_message.groupBy("hour")
        .agg(F.sum("copies").alias("received"), F.count(F.lit(1)).alias("messages"))
        .withColumn("redelivered", F.col("received") - F.col("messages"))
        .withColumn("redelivered_share", F.col("redelivered") / F.col("received"))
    )


NOTIFICATION_REDELIVERY_RATE_SQL = """
SELECT date_trunc('hour', publish_time) AS hour, count(*) AS received, count(DISTINCT event_id) AS messages,
       count(*) - count(DISTINCT event_id) AS redelivered,
       (count(*) - count(DISTINCT event_id)) / count(*) AS redelivered_share
FROM upload_events GROUP BY 1
"""


def file_to_notification_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: its modification time, the first finalize notification
    of the same object, and the delay between them in milliseconds.

    Files no notification announced keep null notification columns. Both
    sides are reduced to one row per file or object before the join, so a
    file with many lines or an object with many events adds no skew.
    """
    first = (
        upload_events(spark, folder)
        .where(F.col("event_type") == E.FINALIZE)
        .groupBy(F.col("object_name").alias("file_path"))
        .agg(
            F.min("event_time").alias("first_event_time"),
            F.min("publish_time").alias("first_publish_time"),
        )
    )
    return (
        _files(spark, folder)
        .join(first, "file_path", "left")
        .select(
            "file_path",
            "file_modified",
            "first_event_time",
            "first_publish_time",
            elapsed("file_modified", "first_publish_time", "milliseconds").alias("lag_ms"),
        )
    )


FILE_TO_NOTIFICATION_LAG_SQL = """
SELECT f.file_path, f.file_modified, e.first_event_time, e.first_publish_time,
       CAST(trunc(date_diff('microsecond', f.file_modified, e.first_publish_time) / 1000) AS BIGINT) AS lag_ms
FROM (SELECT file_path, max(file_modified) AS file_modified FROM csv_lines GROUP BY file_path) f
LEFT JOIN (SELECT object_name, min(event_time) AS first_event_time, min(publish_time) AS first_publish_time
           FROM upload_events WHERE event_type = 'OBJECT_FINALIZE' GROUP BY object_name) e
  ON e.object_name = f.file_path
"""


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landing file: its line count and modification time."""
    return read_table(spark, folder, "csv_lines").groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.max("file_modified").alias("file_modified")
    )


def unnotified_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files that no finalize notification announced."""
    announced = (
        upload_events(spark, folder)
        .where(F.col("event_type") == E.FINALIZE)
        .select(F.col("object_name").alias("file_path"))
        .distinct()
    )
    return _files(spark, folder).join(announced, "file_path", "left_anti").select("file_path", "lines", "file_modified")


UNNOTIFIED_FILES_SQL = """
SELECT file_path, count(*) AS lines, max(file_modified) AS file_modified FROM csv_lines l
WHERE NOT EXISTS (SELECT 1 FROM upload_events e WHERE e.event_type = 'OBJECT_FINALIZE' AND e.object_name = l.file_path)
GROUP BY file_path
"""


def files_deleted_after_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files deleted after their first upload, with their line counts."""
    ev = deduped(spark, folder).where(F.col("event_type").isin(E.FINALIZE, E.DELETE))
    per_object = ev.groupBy(F.col("object_name").alias("file_path")).agg(
        F.min(F.when(F.col("event_type") == E.FINALIZE, F.col("event_time"))).alias("uploaded_at"),
        F.max(F.when(F.col("event_type") == E.DELETE, F.col("event_time"))).alias("deleted_at"),
    ).where(F.col("deleted_at") > F.col("uploaded_at"))
    return per_object.join(_files(spark, folder), "file_path").select("file_path", "uploaded_at", "deleted_at", "lines")


FILES_DELETED_AFTER_UPLOAD_SQL = f"""
SELECT o.file_path, o.uploaded_at, o.deleted_at, f.lines
FROM (SELECT object_name AS file_path,
             min(event_time) FILTER (WHERE event_type = 'OBJECT_FINALIZE') AS uploaded_at,
             max(event_time) FILTER (WHERE event_type = 'OBJECT_DELETE') AS deleted_at
      FROM ({DEDUPED_SQL}) GROUP BY object_name) o
JOIN (SELECT file_path, count(*) AS lines FROM csv_lines GROUP BY file_path) f ON f.file_path = o.file_path
WHERE o.deleted_at > o.uploaded_at
"""


TABLES = ["csv_lines", "contacts", "region_codes", "load_columns", "upload_events"]


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every input table, in one job."""
    parts = [
        read_table(spark, folder, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in TABLES
)
