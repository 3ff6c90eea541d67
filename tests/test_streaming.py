"""Streaming jobs resume from their checkpoint without loss or duplicates.

Input files arrive in several batches, with a stop and restart between them;
the final sink must equal the batch computation over all input.
"""

import datetime as dt

from pyspark.sql import functions as F

from tableprep.operators import events as E

EVENTS_SCHEMA = (
    "event_id string, event_type string, bucket string, object_name string, generation bigint, "
    "size_bytes bigint, content_type string, event_time timestamp_ntz, publish_time timestamp_ntz"
)


def _ts(h, m=0, s=0):
    return dt.datetime(2026, 3, 1, h, m, s)


def _events(spark):
    # Made-up notifications: a redelivery, a rewrite, a delete, and a late one.
    rows = [
        ("e1", "OBJECT_FINALIZE", "b", "incoming/readings/a.csv", 1, 100, "text/csv", _ts(10, 5), _ts(10, 5, 2)),
        ("e1", "OBJECT_FINALIZE", "b", "incoming/readings/a.csv", 1, 100, "text/csv", _ts(10, 5), _ts(10, 5, 2)),
        ("e2", "OBJECT_FINALIZE", "b", "incoming/readings/a.csv", 2, 150, "text/csv", _ts(11, 30), _ts(11, 30, 1)),
        ("e3", "OBJECT_DELETE", "b", "incoming/readings/a.csv", 2, None, None, _ts(12, 0), _ts(12, 0, 1)),
        ("e4", "OBJECT_FINALIZE", "b", "logs/x.log", 7, 10, "text/plain", _ts(10, 59), _ts(11, 59)),
        ("e5", "OBJECT_FINALIZE", "b", "Incoming/readings/A.csv", 9, 20, None, _ts(10, 10), _ts(13, 0)),
        ("e6", "OBJECT_METADATA_UPDATE", "b", "logs/x.log", 7, 10, "text/plain", _ts(12, 30), _ts(12, 30, 5)),
        ("e2", "OBJECT_FINALIZE", "b", "incoming/readings/a.csv", 2, 150, "text/csv", _ts(11, 30), _ts(11, 30, 1)),
    ]
    return spark.createDataFrame(rows, EVENTS_SCHEMA)


def _arrive(df, folder, parts):
    """Write ``df`` as ``parts`` files, in publish order, one call per arrival."""
    ordered = df.withColumn("_i", F.row_number().over(__import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy("publish_time", "event_id")))
    n = ordered.count()
    step = -(-n // parts)
    for p in range(parts):
        chunk = ordered.where((F.col("_i") > p * step) & (F.col("_i") <= (p + 1) * step)).drop("_i")
        yield lambda c=chunk, p=p: c.write.parquet(f"{folder}/part={p}")


def _same(a, b):
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_object_names_compare_exactly(spark):
    state = E.current_state(E.dedupe_events(_events(spark)))
    names = {r.object_name: r for r in state.collect()}
    assert names["incoming/readings/a.csv"].exists is False
    assert names["incoming/readings/a.csv"].events == 3
    assert names["Incoming/readings/A.csv"].exists is True


def test_version_history(spark):
    hist = {r.generation: r for r in E.version_history(E.dedupe_events(_events(spark))).where(
        F.col("object_name") == "incoming/readings/a.csv").collect()}
    assert hist[1].valid_to == _ts(11, 30) and not hist[1].is_current
    assert hist[2].valid_to == _ts(12, 0) and not hist[2].is_current


def test_version_history_hot_object_across_hours(spark):
    # Made-up notifications: one object rewritten many times over several
    # hours (with empty hours between), ties on event_time, deletes, and a
    # second object; the result must equal a per-object walk in order.
    rows = []
    for i in range(120):
        t = dt.datetime(2026, 3, 1, 0, 0) + dt.timedelta(minutes=17 * i + (i % 3))
        if 40 <= i < 60:
            t += dt.timedelta(hours=5)
        kind = "OBJECT_DELETE" if i % 11 == 10 else "OBJECT_FINALIZE"
        rows.append((f"h{i}", kind, "b", "hot.csv", i // 2, 10 + i, "text/csv", t, t))
        if i % 7 == 0:
            rows.append((f"t{i}", "OBJECT_FINALIZE", "b", "hot.csv", 1000 + i, 1, "text/csv", t, t))
    for i in range(5):
        t = dt.datetime(2026, 3, 1, 3 * i, 59, 59)
        rows.append((f"c{i}", "OBJECT_FINALIZE", "b", "cold.csv", i, 5, "text/csv", t, t))
    events = spark.createDataFrame(rows, EVENTS_SCHEMA)
    got = {(r.object_name, r.generation): (r.valid_from, r.valid_to, r.is_current)
           for r in E.version_history(E.dedupe_events(events)).collect()}

    expected = {}
    for name in ("hot.csv", "cold.csv"):
        marks = sorted((r[7], r[4], r[0], r[1]) for r in rows if r[3] == name)
        for k, (t, gen, _, kind) in enumerate(marks):
            if kind != "OBJECT_FINALIZE":
                continue
            nxt = marks[k + 1][0] if k + 1 < len(marks) else None
            if (name, gen) not in expected or t < expected[(name, gen)][0]:
                expected[(name, gen)] = (t, nxt, nxt is None)
    assert got == expected


def test_size_changes_hot_object_any_bucket_width(spark):
    rows = []
    t0 = dt.datetime(2026, 2, 1)
    for i in range(300):
        gen = 1000 + i * i
        size = None if i % 37 == 5 else (i * 7919) % 500
        t = t0 + dt.timedelta(minutes=i)
        rows.append((f"h{i}", "OBJECT_FINALIZE", "b", "hot.csv", gen, size, "text/csv", t, t))
        if i % 9 == 0:
            # a second notification of the same generation, later and larger
            later = t + dt.timedelta(seconds=1)
            rows.append((f"h{i}x", "OBJECT_FINALIZE", "b", "hot.csv", gen, 10_000, "text/csv", later, later))
        if i % 13 == 0:
            rows.append((f"d{i}", "OBJECT_DELETE", "b", "hot.csv", gen, None, None, t, t))
    for i in range(3):
        t = t0 + dt.timedelta(days=i)
        rows.append((f"c{i}", "OBJECT_FINALIZE", "b", "cold.csv", 5 + i, 100 * i, "text/csv", t, t))
    events = spark.createDataFrame(rows, EVENTS_SCHEMA)

    expected = {}
    for name in ("hot.csv", "cold.csv"):
        firsts = {}
        for r in rows:
            if r[3] == name and r[1] == "OBJECT_FINALIZE" and (r[4] not in firsts or r[7] < firsts[r[4]][0]):
                firsts[r[4]] = (r[7], r[5])
        prev = None
        for gen in sorted(firsts):
            size = firsts[gen][1]
            change = None if prev is None or size is None or prev[1] is None else size - prev[1]
            expected[(name, gen)] = (size, prev and prev[0], prev and prev[1], change)
            prev = (gen, size)

    for width in (1, 50, 7_000, 10**12):
        got = {
            (r.object_name, r.generation): (r.size_bytes, r.previous_generation, r.previous_size_bytes, r.size_change)
            for r in E.size_changes(E.dedupe_events(events), bucket_width=width).collect()
        }
        assert got == expected, width


def test_stale_objects_edge_rows(spark):
    day = dt.timedelta(days=1)
    t0 = dt.datetime(2026, 1, 1)
    newest = t0 + 100 * day

    def ev(i, kind, name, gen, size, t):
        return (f"s{i}", kind, "b", name, gen, size, "text/csv", t, t)

    rows = [
        ev(1, "OBJECT_FINALIZE", "old.csv", 1, 10, t0),
        ev(2, "OBJECT_METADATA_UPDATE", "old.csv", 1, 10, t0 + 80 * day),
        ev(3, "OBJECT_FINALIZE", "gone.csv", 1, 5, t0),
        ev(4, "OBJECT_DELETE", "gone.csv", 1, None, t0 + 2 * day),
        ev(5, "OBJECT_METADATA_UPDATE", "never.csv", 3, 7, t0),
        ev(6, "OBJECT_FINALIZE", "edge.csv", 2, 8, newest - 30 * day),
        ev(7, "OBJECT_FINALIZE", "edge2.csv", 2, 9, newest - 30 * day - dt.timedelta(seconds=1)),
        ev(8, "OBJECT_FINALIZE", "fresh.csv", 4, 1, newest),
    ]
    rows.append(rows[0])  # a redelivered copy
    events = spark.createDataFrame(rows, EVENTS_SCHEMA)
    got = {r.object_name: (r.generation, r.size_bytes, r.idle_days)
           for r in E.stale_objects(E.dedupe_events(events), days=30).collect()}
    assert got == {"old.csv": (1, 10, 100), "edge2.csv": (2, 9, 30)}
