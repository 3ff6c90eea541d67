import math

import duckdb

TABLES = ["csv_lines", "contacts", "region_codes", "load_columns", "upload_events", "load_commits", "contacts_next"]


def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def sql_rows(con, sql):
    res = con.sql(sql)
    return res.columns, sorted((norm(tuple(r)) for r in res.fetchall()), key=repr)


def assert_same(df, con, sql):
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
