"""Files, Parquet sinks and catalog tables, on small inputs the tests build."""

import gzip
import os

import pytest
from pyspark.sql import functions as F
from tableprep.plans import jobs
from tableprep.sources.sinks import append_table, check_disjoint, write_parquet
from tableprep.workspace import new_table_name


def _write(path, text, gz=False):
    data = text.encode("utf-8")
    if gz:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)


def test_load_csv_files_and_rerun_doubles(spark, scratch):
    os.makedirs(f"{scratch}/in")
    _write(f"{scratch}/in/sample.csv", "id,name,value\n1,Alice,100\n2,Bob,200\n3,Charlie,300\n4,Diana,400\n5,Eve,500\n")
    table = f"{new_table_name('t')}.loaded"
    rejects = jobs.load_csv_files(spark, f"{scratch}/in/*.csv", table, database_location=f"{scratch}/db")
    assert rejects.count() == 0
    assert sorted(tuple(r) for r in spark.table(table).collect())[0] == ("1", "Alice", "100")
    assert spark.table(table).count() == 5
    jobs.load_csv_files(spark, f"{scratch}/in/*.csv", table, database_location=f"{scratch}/db")
    assert spark.table(table).count() == 10


def test_required_violation_fails_and_keeps_table(spark, scratch):
    table = f"{new_table_name('t')}.req"
    good = spark.createDataFrame([("a", 1)], "code string, q bigint")
    append_table(good, table, required=("code",), database_location=f"{scratch}/db")
    bad = spark.createDataFrame([("b", 2), (None, 3)], "code string, q bigint")
    with pytest.raises(Exception):
        append_table(bad, table, required=("code",))
    assert [tuple(r) for r in spark.table(table).collect()] == [("a", 1)]


def test_overwrite_replaces_and_create_refuses(spark, scratch):
    path = f"{scratch}/out"
    write_parquet(spark.range(3), path, mode="errorifexists")
    with pytest.raises(Exception):
        write_parquet(spark.range(5), path, mode="errorifexists")
    assert spark.read.parquet(path).count() == 3
    write_parquet(spark.createDataFrame([("x",)], "s string"), path, mode="overwrite")
    assert spark.read.parquet(path).columns == ["s"]


@pytest.mark.parametrize("out", ["{d}/in", "{d}/in/sub", "{d}"])
def test_overlapping_paths_are_refused(spark, scratch, out):
    src = f"{scratch}/in"
    spark.range(4).write.parquet(src)
    with pytest.raises(ValueError):
        check_disjoint(spark, out.format(d=scratch), [src])
    with pytest.raises(ValueError):
        jobs.mask_dataset(spark, src, out.format(d=scratch))
    assert spark.read.parquet(src).count() == 4


def test_mask_job_shapes(spark, scratch):
    rows = [(1, "Ann", "9876543210", {"phone_number": "1234567890"}, [1, 2], {"k": "v"})]
    schema = "id bigint, name string, phone_number string, contact struct<phone_number:string>, a array<int>, m map<string,string>"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/x4")
    masked = jobs.mask_dataset(spark, f"{scratch}/x4", f"{scratch}/x4m")
    back = spark.read.parquet(f"{scratch}/x4m").first()
    assert back.phone_number == "9********0" and back.contact.phone_number == "1234567890"
    assert back.a == [1, 2] and back.m == {"k": "v"} and masked.columns == spark.read.parquet(f"{scratch}/x4").columns

    spark.createDataFrame([(1, "9876543210")], "id bigint, Phone_Number string").write.parquet(f"{scratch}/upper")
    jobs.mask_dataset(spark, f"{scratch}/upper", f"{scratch}/upper_m")
    assert spark.read.parquet(f"{scratch}/upper_m").first().Phone_Number == "9876543210"

    spark.createDataFrame([(1, 9876543210)], "id bigint, phone_number bigint").write.parquet(f"{scratch}/num")
    jobs.mask_dataset(spark, f"{scratch}/num", f"{scratch}/num_m")
    out = spark.read.parquet(f"{scratch}/num_m")
    assert out.schema["phone_number"].dataType.simpleString() == "string" and out.first().phone_number == "9********0"

    spark.createDataFrame([], "id bigint, phone_number string").write.parquet(f"{scratch}/empty")
    jobs.mask_dataset(spark, f"{scratch}/empty", f"{scratch}/empty_m")
    assert spark.read.parquet(f"{scratch}/empty_m").count() == 0


def test_generated_contacts_seeded(spark, scratch):
    df = jobs.generate_contacts(spark, f"{scratch}/gen", n=100, seed=42, partitions=3)
    rows = {r.id: r for r in spark.read.parquet(f"{scratch}/gen").collect()}
    assert len(rows) == 100 and rows[1].name == "Person_1" and rows[51].email == "person_51@example.com"
    assert (rows[1].phone_number, rows[2].phone_number, rows[51].phone_number) == ("3005243242", "8013746732", "6827949540")
    again = jobs.generate_contacts(spark, f"{scratch}/gen2", n=100, seed=42, partitions=7)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, df.collect()))


def test_generated_contacts_unseeded_then_masked(spark, scratch):
    masked = jobs.generate_then_mask(spark, f"{scratch}/raw", f"{scratch}/masked", n=100)
    raw = spark.read.parquet(f"{scratch}/raw")
    assert raw.where(~F.col("phone_number").rlike(r"^[1-9][0-9]{9}$")).count() == 0
    back = spark.read.parquet(f"{scratch}/masked")
    assert back.count() == 100 and back.where(~F.col("phone_number").rlike(r"^[1-9]\*{8}[0-9]$")).count() == 0
    assert masked.columns == raw.columns


def test_append_matches_columns_by_name(spark):
    table = new_table_name("by_name")
    append_table(spark.createDataFrame([("1", "a")], "id string, name string"), table)
    append_table(spark.createDataFrame([("b", "2")], "name string, id string"), table)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [("1", "a"), ("2", "b")]
