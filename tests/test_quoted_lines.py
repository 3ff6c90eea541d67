"""Lines read by their quotes, and schemas proposed from files, on small made-up lines."""

from tableprep.operators.quoted_lines import reread_lines
from tableprep.plans.repairs import propose_schema

SCHEMA = "file_path string, line_no long, value string"


def test_quotes_and_semicolons(spark):
    cases = {
        "1,a,b": ("1", "a", "b", "none"),
        ' 1 ,"a, ""x""",b,c': ("1", 'a, "x"', "b", "corrected"),
        '1;"a;b";c,d': ("1", "a;b", "c,d", "recovered"),
        '1,"a,b': ("1", '"a', "b", "none"),
        ",,": ("", "", "", "none"),
        '"a,b,c"': None,
        "": None,
        '"x",' * 5000 + "y": ("x", "x", "x", "corrected"),
    }
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(["id,name,value", *cases], 1)], SCHEMA)
    read = {r.line: None if r.reason else (r.id, r.name, r.value, r.change) for r in reread_lines(lines).collect()}
    assert read == cases


def test_schema_of_empty_and_missing_columns(spark):
    rows = [("incoming/a/1", 1, "n,x,e"), ("incoming/a/1", 2, "1,1.5, "), ("incoming/a/1", 3, "2,2,"), ("incoming/b/1", 1, "only")]
    found = propose_schema(spark.createDataFrame([*rows, ("other/c/1", 1, "a,b")], SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [
        ("a", 1, "n", "INTEGER", 2, 0, 0),
        ("a", 2, "x", "FLOAT", 2, 0, 0),
        ("a", 3, "e", "STRING", 2, 2, 0),
        ("b", 1, "only", "STRING", 0, 0, 0),
    ]
