"""Loads and merges that run again, in parts, with other input or in another time zone."""

import pytest
from pyspark.sql import functions as F

from tableprep.plans import jobs, reports
from tableprep.plans import uploads as U
from tableprep.sources.keyed import KeyedTable
from tableprep.workspace import new_table_name
from tests.helpers import duck, rows_of


def _lines(spark, *values):
    rows = [("incoming/a.csv", i, v) for i, v in enumerate(("id,name,value", *values), start=1)]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, value string")
    return df.withColumn("file_modified", F.expr("TIMESTAMP_NTZ'2026-03-02 10:00:00'")).select("file_path", "line_no", "value", "file_modified")


def test_rerun_of_a_day_without_accepted_lines_empties_that_day(spark, scratch):
    target = f"{scratch}/daily"
    other = _lines(spark, "9,z,9").withColumn("file_modified", F.expr("TIMESTAMP_NTZ'2026-03-03 10:00:00'"))
    jobs.daily_load(other, target, "2026-03-03")
    jobs.daily_load(_lines(spark, "1,a,1"), target, "2026-03-02")
    assert spark.read.parquet(target).count() == 2
    jobs.daily_load(_lines(spark, "too short"), target, "2026-03-02")
    assert [(r.id, str(r.load_date)) for r in spark.read.parquet(target).collect()] == [("9", "2026-03-03")]


def test_keyed_table_is_the_same_after_one_batch_two_batches_and_repeats(spark, scratch):
    schema = "id int, name string, at int"
    old = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "b", 5), (3, None, None)], schema)
    new = spark.createDataFrame([(1, "c", 2), (2, "b", 5), (2, "old", 4), (3, "d", 0)], schema)
    parts, whole = (KeyedTable(f"{scratch}/{n}", "id", ["at"]) for n in ("parts", "whole"))
    whole.merge(old.unionByName(new), "all")
    parts.merge(old, "old")
    parts.merge(new, "new")
    expected = [(1, "c", 2, 2), (2, "b", 5, 2), (3, "d", 0, 2)]
    assert rows_of(parts.current(spark)) == rows_of(whole.current(spark)) == expected
    parts.merge(old, "old")
    assert rows_of(parts.current(spark)) == expected


def test_violating_batch_leaves_the_table_as_it_was(spark, scratch):
    table = f"{new_table_name('required')}.t"
    good = spark.createDataFrame([(1, "x")], "id int, phone string")
    bad = spark.createDataFrame([(2, "y"), (3, None)], "id int, phone string")
    assert jobs.append_or_report(good, table, ["id", "phone"], database_location=scratch).count() == 0
    assert rows_of(jobs.append_or_report(bad, table, ["id", "phone"])) == [(3, "phone")]
    assert rows_of(spark.table(table)) == [(1, "x")]


def test_hours_do_not_depend_on_the_session_time_zone(spark, data_root):
    queries = [U.uploads_per_hour, U.notification_redelivery_rate, U.late_upload_events, U.object_state_history]
    events = f"{data_root}/sf0.1"
    expected = [rows_of(q(spark, events)) for q in queries]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [rows_of(q(spark, events)) for q in queries] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_measures_report_matches_sql(spark, sf001):
    key = lambda r: (r[0] is None, r[0] or "", str(r[1]))
    got = sorted((tuple(r) for r in reports.measures_report(spark, sf001).collect()), key=key)
    expected = sorted(duck(sf001).sql(reports.MEASURES_REPORT_SQL).fetchall(), key=key)
    assert [(*r[:4], r[4] is None) for r in got] == [(*r[:4], r[4] is None) for r in expected]
    assert [r[4] or 0 for r in got] == pytest.approx([r[4] or 0 for r in expected], rel=1e-9, nan_ok=True)
