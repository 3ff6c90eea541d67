"""Object-store change notifications.

Notifications are delivered at least once, so every operator starts from
``dedupe_events`` (one row per message id). The batch operators here and the
streaming jobs in ``tableprep.streaming`` compute the same results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableprep.functions.time import elapsed, hour_of

FINALIZE = "OBJECT_FINALIZE"
DELETE = "OBJECT_DELETE"
OBJECT_KEY = ["bucket", "object_name"]


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event_id; redelivered copies are identical rows.

    Because copies are identical, a distinct over whole rows keeps exactly one
    row per message. Every column is then a grouping key, so the plan stays a
    hash aggregate that combines copies on the map side. Deduplicating on the
    id alone would carry the other columns in ``first()`` buffers, which
    forces a sort-based aggregate (about 1.5 times slower at 20 million rows).
    """
    return events.dropDuplicates()


def delay_micros(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "_delay_us", elapsed("event_time", "publish_time")
    )


def late_events(events: DataFrame, allowed_seconds: int = 3600) -> DataFrame:
    """Events published more than ``allowed_seconds`` after their change."""
    d = delay_micros(dedupe_events(events))
    return d.where(F.col("_delay_us") > allowed_seconds * 1_000_000).select(
        "event_id",
        "object_name",
        "event_type",
        "event_time",
        "publish_time",
        elapsed("event_time", "publish_time", "seconds").alias("delay_seconds"),
    )


def delay_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per event type: exact count and approximate p50, p95, p99 of the delay in ms.

    ``percentile_approx`` keeps a mergeable sketch per group (rank error about
    1/accuracy) and returns values that occur in the data.
    """
    d = dedupe_events(events).withColumn(
        "delay_ms", elapsed("event_time", "publish_time", "milliseconds")
    )
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy)
    return d.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"), q.alias("_q")
    ).select(
        "event_type",
        "events",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )


def latest_state_struct() -> F.Column:
    """Ordering struct: latest event_time, then larger generation, then larger event_id."""
    return F.struct("event_time", "generation", "event_id", "event_type", "size_bytes")


def current_state(deduped: DataFrame) -> DataFrame:
    """One row per object: its latest event, whether it exists, and its event count."""
    return (
        deduped.groupBy(*OBJECT_KEY)
        .agg(F.max(latest_state_struct()).alias("_last"), F.count(F.lit(1)).alias("events"))
        .select(*state_columns())
    )


def state_columns():
    return [
        "bucket",
        "object_name",
        F.col("_last.event_type").alias("last_event_type"),
        F.col("_last.generation").alias("generation"),
        F.col("_last.size_bytes").alias("size_bytes"),
        F.col("_last.event_time").alias("event_time"),
        (F.col("_last.event_type") != DELETE).alias("exists"),
        F.col("events").cast("bigint").alias("events"),
    ]


def version_history(deduped: DataFrame) -> DataFrame:
    """One row per uploaded generation with the interval in which it was current.

    A version ends at the next finalize or delete of the same object, in
    (event_time, generation, event_id) order.

    The next event is found per (object, hour of event_time), not per object,
    so one object that carries a large share of all events is spread over
    many window partitions instead of one task. The last event of an hour
    takes the earliest event time of the object's next non-empty hour; that
    fix-up runs over one row per (object, hour), which stays small however
    many events an object has.
    """
    order = ["event_time", "generation", "event_id"]
    marks = (
        deduped.where(F.col("event_type").isin(FINALIZE, DELETE))
        .withColumn("_hour", hour_of("event_time"))
    )
    hours = marks.groupBy(*OBJECT_KEY, "_hour").agg(F.min("event_time").alias("_first"))
    in_hour = Window.partitionBy(*OBJECT_KEY, "_hour").orderBy(*order)
    marks = marks.withColumn("_next", F.lead("event_time").over(in_hour))
    by_hour = Window.partitionBy(*OBJECT_KEY).orderBy("_hour")
    hours = hours.select(
        *OBJECT_KEY, "_hour", F.lead("_first").over(by_hour).alias("_next_hour_first")
    )
    marks = marks.join(hours, [*OBJECT_KEY, "_hour"]).withColumn(
        "valid_to", F.coalesce("_next", "_next_hour_first")
    )
    finals = marks.where(F.col("event_type") == FINALIZE)
    return (
        finals.groupBy(*OBJECT_KEY, "generation")
        .agg(F.min(F.struct("event_time", "size_bytes", "valid_to")).alias("_f"))
        .select(
            *OBJECT_KEY,
            "generation",
            F.col("_f.size_bytes").alias("size_bytes"),
            F.col("_f.event_time").alias("valid_from"),
            F.col("_f.valid_to").alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def rewritten_objects(deduped: DataFrame) -> DataFrame:
    """Objects finalized with two or more distinct generations."""
    finals = deduped.where(F.col("event_type") == FINALIZE)
    return (
        finals.groupBy(*OBJECT_KEY)
        .agg(
            F.count_distinct("generation").alias("versions"),
            F.min("generation").alias("first_generation"),
            F.max("generation").alias("last_generation"),
            F.max(F.struct("generation", "size_bytes")).alias("_l"),
        )
        .where(F.col("versions") >= 2)
        .select(*OBJECT_KEY, "versions", "first_generation", "last_generation",
                F.col("_l.size_bytes").alias("last_size"))
    )


def hourly_uploads(deduped: DataFrame, allowed_lateness_seconds: int = 3600) -> DataFrame:
    """Uploads and bytes per tumbling hour of event time.

    An event counts only if it was published before its window's end plus the
    allowed lateness; later notifications are dropped, as a streaming job with
    that allowance would drop them.
    """
    finals = deduped.where(F.col("event_type") == FINALIZE)
    start = hour_of("event_time")
    w = finals.select(
        start.alias("window_start"), "size_bytes", "publish_time"
    ).withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
    on_time = F.col("publish_time") < F.col("window_end") + F.expr(
        f"make_dt_interval(0, 0, 0, {allowed_lateness_seconds})"
    )
    return (
        w.where(on_time)
        .groupBy("window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("uploads"), F.sum("size_bytes").alias("bytes"))
    )


# Generations are commonly microsecond timestamps, so an hour of them per
# bucket. Any width gives the same result; it only sets how far the versions
# of one object are spread over window partitions.
GENERATION_BUCKET = 3_600_000_000


def previous_in_order(
    df: DataFrame, keys: list[str], order: str, values: list[str], bucket_width: int
) -> DataFrame:
    """Add ``previous_<order>`` and ``previous_<value>``: the row before, by
    ``order`` within ``keys`` (``order`` unique per key, never null).

    The window runs per (key, order bucket) of ``bucket_width``, so a key with
    a large share of all rows is spread over many tasks. The first row of a
    bucket takes the last row of the key's previous non-empty bucket, from one
    row per (key, bucket).
    """
    b = F.floor(F.col(order) / F.lit(bucket_width)).alias("_b")
    df = df.withColumn("_b", b)
    last = F.struct(F.col(order), *[F.col(v) for v in values])
    in_bucket = Window.partitionBy(*keys, "_b").orderBy(order)
    df = df.withColumn("_prev", F.lag(last).over(in_bucket))
    by_bucket = Window.partitionBy(*keys).orderBy("_b")
    buckets = (
        df.groupBy(*keys, "_b")
        .agg(F.max(last).alias("_last"))
        .select(*keys, "_b", F.lag("_last").over(by_bucket).alias("_before"))
    )
    prev = F.coalesce("_prev", "_before")
    return (
        df.join(buckets, [*keys, "_b"])
        .withColumn(f"previous_{order}", prev[order])
        .select(
            *[c for c in df.columns if c not in ("_b", "_prev")],
            f"previous_{order}",
            *[prev[v].alias(f"previous_{v}") for v in values],
        )
    )


def size_changes(deduped: DataFrame, bucket_width: int = GENERATION_BUCKET) -> DataFrame:
    """One row per uploaded generation: its size and the change from the
    previous generation of the same object.

    A generation's size and time come from its earliest finalize notification
    (the larger size if several share that time; null only when all are).
    """
    finals = deduped.where(F.col("event_type") == FINALIZE)
    since_epoch = elapsed("event_time", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    versions = finals.groupBy(*OBJECT_KEY, "generation").agg(
        F.max(F.struct(since_epoch.alias("t"), "size_bytes", "event_time")).alias("_f")
    ).select(*OBJECT_KEY, "generation", "_f.event_time", "_f.size_bytes")
    return previous_in_order(versions, OBJECT_KEY, "generation", ["size_bytes"], bucket_width).withColumn(
        "size_change", F.col("size_bytes") - F.col("previous_size_bytes")
    )


def stale_objects(deduped: DataFrame, days: int = 30) -> DataFrame:
    """Objects that still exist and were last finalized more than ``days``
    days before the newest event time of the notifications.

    ``idle_days`` counts whole days from the last finalize to that newest
    time. The newest time is a scalar subquery: Spark computes it once and
    uses it as a constant in the filter, with no join. Objects never
    finalized are left out.
    """
    newest = deduped.agg(F.max("event_time")).scalar()
    state = deduped.groupBy(*OBJECT_KEY).agg(
        F.max(latest_state_struct()).alias("_last"),
        F.max(F.when(F.col("event_type") == FINALIZE, F.col("event_time"))).alias("last_finalize"),
    )
    cutoff = newest - F.expr(f"make_dt_interval({int(days)})")
    return state.where(
        (F.col("_last.event_type") != DELETE) & (F.col("last_finalize") < cutoff)
    ).select(
        *OBJECT_KEY,
        F.col("_last.generation").alias("generation"),
        F.col("_last.size_bytes").alias("size_bytes"),
        "last_finalize",
        elapsed("last_finalize", newest, "days").alias("idle_days"),
    )
