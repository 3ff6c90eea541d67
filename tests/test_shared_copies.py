"""Stand-ins for phone numbers, and replays of a load log."""

import re

from pyspark.sql import functions as F

from tableprep.operators.stand_ins import stand_in_numbers
from tableprep.plans.repairs import replay_batches
from tableprep.plans.sharing import contacts_test_copy
from tableprep.workspace import Scratch, new_run_dir, new_table_name


def _last_ten(phones):
    return {re.sub("[^0-9]", "", p or "")[-10:] for p in phones}


def _unchanged(row):
    return repr((row.id, row.region_key, row.year, row.created_at, row.tags))


def test_test_copies_keep_shared_numbers_and_reach_nobody(spark, data_root):
    for part in ("sf0.001", "odd"):
        folder = f"{data_root}/{part}"
        names = {1: "contacts", 2: "contacts_next"}
        real = {i: spark.read.parquet(f"{folder}/{name}.parquet").collect() for i, name in names.items()}
        copy = contacts_test_copy(spark, folder)
        assert copy.columns == ["delivery", "id", "name", "phone_number", "email", "region_key", "year", "created_at", "tags"]
        rows = copy.collect()
        for i in names:
            made = [r for r in rows if r.delivery == i]
            assert sorted(map(_unchanged, made)) == sorted(map(_unchanged, real[i]))
            assert len({r.phone_number for r in made}) == len({r.phone_number for r in real[i]})
        assert all((r.name, r.email) == (f"Person_{r.id}", f"person_{r.id}@example.com") for r in rows)
        phones = {r.phone_number for r in rows}
        before = {r.phone_number for i in names for r in real[i]}
        assert len(phones) == len(before) and {None, ""} & phones == {None, ""} & before
        made = phones - {None, ""}
        assert all(re.fullmatch("[1-9][0-9]{9}", p) and int(p) <= 9_999_999_998 for p in made)
        assert not made & _last_ten(before)


def test_stand_ins_draw_again_where_numbers_are_scarce(spark):
    # Made-up phones: 60 texts for 300 numbers, 20 of which real phones end in.
    phones = [f"+{i} (100) 000-00{i:02d}" for i in range(20)] + [f"x{i}" for i in range(40)]
    df = spark.createDataFrame([(p,) for p in [*phones, *phones, None, ""]], "phone_number string")
    found = stand_in_numbers(df, Scratch(spark), span=300).collect()
    assert sorted(r.phone_number for r in found) == sorted(phones)
    assert len({r.stand_in for r in found}) == 60
    assert not {r.stand_in for r in found} & _last_ten(phones)


def test_replay_adds_only_missing_batches(spark):
    lines = [(f, n, v) for f in ("a", "b") for n, v in enumerate(["id,name,value", f"1,{f},x", f"1,{f},x", "short"], 1)]
    lines = spark.createDataFrame(lines, "file_path string, line_no long, value string")
    log = [(1, "a", 10), (1, "a", 10), (2, "a", 10), (2, "b", 5), (3, "gone", 1)]
    schema = "batch_id long, object_name string, generation long"
    table = f"{new_table_name('replay')}.rows"

    def replay(rows):
        replay_batches(spark.createDataFrame(rows, schema), lines, table, new_run_dir(spark, "db"))
        spark.catalog.refreshTable(table)
        files = {r[0] for r in spark.table(table).select(F.input_file_name()).distinct().collect()}
        return sorted((r.batch_id, r.file_path, r.generation, r.name) for r in spark.table(table).collect()), files

    first, files = replay(log)
    assert first == [(1, "a", 10, "a")] * 2 + [(2, "a", 10, "a")] * 2 + [(2, "b", 5, "b")] * 2
    assert replay(log) == (first, files)
    more, more_files = replay([*log, (4, "b", 6)])
    assert more == first + [(4, "b", 6, "b")] * 2 and files < more_files
