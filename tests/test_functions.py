"""Edge cases of the column functions, on rows the tests build."""

import pytest
from pyspark.sql import functions as F

from tableprep.functions.hooks import mask_phone_batch, mask_phone_row
from tableprep.functions.masking import length_bucket, mask_phone, mask_value, phone_shape
from tableprep.functions.text import WHITESPACE, WHITESPACE_CODE_POINTS, split_fields, strip_whitespace
from tableprep.operators import lines as L
from tableprep.operators.typed import Column, accepted, rejected, typed_load

MASK_CASES = [
    ("9876543210", "9********0"),
    (None, None),
    ("", None),
    ("0", "0"),
    ("123456789", "123456789"),
    ("12345678901", "1********1"),
    ("+1 (555) 010-9999", "+********9"),
    (" 9876543210 ", " ******** "),
    ("9876543210\n", "9********\n"),
    ("abcdefghij", "a********j"),
    ("9********0", "9********0"),
    ("😀😀😀😀😀", "😀😀😀😀😀"),
    ("😀12345678😁", "😀********😁"),
]


def test_whitespace_set_has_29_code_points():
    assert len(WHITESPACE_CODE_POINTS) == 29
    assert "".join(chr(c) for c in range(0x110000) if chr(c).strip() == "") == WHITESPACE


def test_mask_string_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(MASK_CASES)], "i int, p string")
    got = {r.i: r.m for r in df.select("i", mask_phone("p").alias("m")).collect()}
    assert [got[i] for i in range(len(MASK_CASES))] == [e for _, e in MASK_CASES]


def test_mask_integer_cases(spark):
    df = spark.createDataFrame([(9876543210,), (0,), (-123456789,), (None,), (42,)], "p bigint")
    out = df.select(mask_phone("p", df.schema["p"].dataType).alias("m"))
    assert out.schema["m"].dataType.simpleString() == "string"
    assert [r.m for r in out.collect()] == ["9********0", None, "-********9", None, "42"]


def test_mask_rejects_other_types(spark):
    df = spark.createDataFrame([(1.5,)], "p double")
    with pytest.raises(TypeError):
        mask_phone("p", df.schema["p"].dataType)


def test_python_mask_matches_rule():
    for value, expected in MASK_CASES:
        assert mask_value(value) == expected
    assert mask_value(0) is None and mask_value(9876543210) == "9********0"


def test_row_function_equals_native(spark):
    df = spark.createDataFrame([(v,) for v, _ in MASK_CASES], "p string")
    out = df.select(mask_phone("p").alias("a"), mask_phone_row("p").alias("b"))
    assert out.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_batch_mask_has_no_length_test(spark):
    df = spark.createDataFrame([("123456789",), ("0",), ("",), (None,), ("9876543210",)], "p string")
    got = [r.m for r in df.select(mask_phone_batch("p").alias("m")).collect()]
    assert got == ["1********9", "0********0", None, None, "9********0"]


def test_batch_mask_counts_code_points(spark):
    df = spark.createDataFrame([("é1234567890ü",), ("😀",), (" x ",)], "p string")
    got = [r.m for r in df.select(mask_phone_batch("p").alias("m")).collect()]
    assert got == ["é********ü", "😀********😀", " ******** "]


def test_batch_mask_all_empty_batch(spark):
    df = spark.createDataFrame([("",), ("",)], "p string")
    assert [r.m for r in df.select(mask_phone_batch("p").alias("m")).collect()] == [None, None]


def test_strip_each_whitespace_code_point(spark):
    rows = [(f"{ch}x y{ch}{ch}",) for ch in WHITESPACE]
    out = spark.createDataFrame(rows, "v string").select(strip_whitespace("v").alias("s")).collect()
    assert all(r.s == "x y" for r in out)


def _lines(spark, values):
    return spark.createDataFrame(
        [("f.csv", i + 2, v) for i, v in enumerate(values)], "file_path string, line_no bigint, value string"
    )


PARSE_CASES = [
    ("1, Ann ,10", ("1", "Ann", "10")),
    ("2,Bo", None),
    ("", None),
    ("3,Cy,30,x", ("3", "Cy", "30")),
    ('4,"Doe, J",40', ("4", '"Doe', 'J"')),
    (",,", ("", "", "")),
    ("5,\tDi\t,50\r", ("5", "Di", "50")),
    ("id,name,value", ("id", "name", "value")),
    ("6;Ed;60", None),
]


def test_parse_and_reject_cases(spark):
    lines = _lines(spark, [v for v, _ in PARSE_CASES])
    parsed = {r.line_no: (r.id, r.name, r.value) for r in L.parse_delimited(lines).collect()}
    rejects = {r.line_no: r.error for r in L.reject_malformed(lines).collect()}
    for i, (_, expected) in enumerate(PARSE_CASES):
        if expected is None:
            assert rejects[i + 2] == "too_few_fields" and i + 2 not in parsed
        else:
            assert parsed[i + 2] == expected and i + 2 not in rejects


def test_split_keeps_empty_and_trailing_fields(spark):
    df = spark.createDataFrame([("",), ("a,,",), (",",)], "v string")
    got = [r.f for r in df.select(split_fields("v").alias("f")).collect()]
    assert got == [[""], ["a", "", ""], ["", ""]]


def test_split_escapes_the_separator(spark):
    df = spark.createDataFrame([("a|b.c|d",)], "v string")
    assert df.select(split_fields("v", "|").alias("f")).first().f == ["a", "b.c", "d"]


def test_field_records_count_commas_plus_lines(spark):
    lines = _lines(spark, ["a,b", "", ",,,"])
    out = L.field_records(lines).collect()
    assert len(out) == 1 + 2 + 1 + 3
    assert all(r.field is not None for r in out)


MEASURES = [Column("code", "STRING", "REQUIRED"), Column("quantity", "INTEGER"), Column("price", "FLOAT")]

TYPED_CASES = [
    ("a,7,1.5", ("a", 7, 1.5)),
    ("b,-3,1e3", ("b", -3, 1000.0)),
    ("c,,", ("c", None, None)),
    ("d,x,2.0", "bad_integer"),
    ("e,1.5,2.0", "bad_integer"),
    ("f,9223372036854775808,2.0", "bad_integer"),
    ("g,1,1.5d", "bad_float"),
    ("h,+2,.5", ("h", 2, 0.5)),
    ("i,3,1.", ("i", 3, 1.0)),
    ("j,3,.", "bad_float"),
    ("k,3", "too_few_fields"),
    ("code,quantity,price", "bad_integer"),
    (" , 4 , 2E-1 ", ("", 4, 0.2)),
]


def test_typed_load_cases(spark):
    lines = _lines(spark, [v for v, _ in TYPED_CASES])
    classified = typed_load(lines, MEASURES)
    ok = sorted(tuple(r) for r in accepted(classified).collect())
    bad = {r.line_no: r.reason for r in rejected(classified).collect()}
    assert ok == sorted(e for _, e in TYPED_CASES if isinstance(e, tuple))
    for i, (_, e) in enumerate(TYPED_CASES):
        if isinstance(e, str):
            assert bad[i + 2] == e


def test_phone_shape_and_length_bucket(spark):
    rows = [
        (None, "empty", "none"),
        ("", "empty", "none"),
        ("123456789", "digits", "1-9"),
        ("9876543210", "digits", "10"),
        ("9876543210\n", "other", "11-15"),
        ("+1 (555) 010-9999", "punctuated", "16+"),
        ("(-)", "other", "1-9"),
        ("٩٨٧٦٥٤٣٢١٠", "other", "10"),
        ("555.010.9999", "punctuated", "11-15"),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "p string")
    got = df.select(phone_shape("p").alias("s"), length_bucket("p").alias("b")).collect()
    assert [(r.s, r.b) for r in got] == [(s, b) for _, s, b in rows]
