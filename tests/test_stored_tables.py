"""Tables that batches and runs keep up to date, and files that read back unchanged."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from tableprep.operators import events as E
from tableprep.plans import jobs
from tableprep.sources.sinks import append_run
from tableprep.workspace import new_table_name

EVENTS = (
    "event_id string, event_type string, bucket string, object_name string, generation long, "
    "size_bytes long, content_type string, event_time timestamp_ntz, publish_time timestamp_ntz"
)


def _events(n=60):
    """Made-up notifications of five files, some of them delivered twice."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        kind = rng.choice([E.FINALIZE, E.FINALIZE, E.DELETE, "OBJECT_METADATA_UPDATE"])
        at = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=rng.randrange(600))
        rows.append((f"e{i}", kind, "b", f"f{rng.randrange(5)}", i, 10 * i, None, at, at))
    return rows + rows[::7]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _bases(path):
    from pathlib import Path

    return sorted(Path(path, "_base").iterdir(), key=lambda p: int(p.name.split("=")[1]))


def test_repeated_run_appends_once(spark, scratch):
    table = f"{new_table_name('runs')}.readings"
    one, two = (spark.createDataFrame(rows, "id string, n long") for rows in ([("a", 1), ("a", 1)], [("b", 2)]))
    for rows, run in ((one, "first"), (two, "second"), (one.select("n", "id"), "first")):
        append_run(rows, table, run, required=["id"], database_location=f"{scratch}/db")
    assert _rows(spark.table(table)) == [("a", 1, "first"), ("a", 1, "first"), ("b", 2, "second")]
    append_run(two.where("false"), table, "second")
    assert spark.table(table).count() == 2


def test_load_keeps_rejects_in_a_table(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as file:
        file.write("id,name,value\n1,x,y\nbad\n2,x,y,z\n")
    database = new_table_name("landing")
    loaded, rejects = f"{database}.readings", f"{database}.rejected_lines"
    for _ in range(2):
        jobs.load_csv_files(spark, f"{scratch}/a.csv", loaded, f"{scratch}/db", rejects)
    assert spark.table(loaded).count() == 4
    found = spark.table(rejects).select(F.regexp_extract("file_path", "[^/]*$", 0), "line_no", "value", "reason")
    assert _rows(found) == [("a.csv", 3, "bad", "too_few_fields")] * 2
