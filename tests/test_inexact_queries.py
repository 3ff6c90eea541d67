"""Queries whose output is approximate, random or open, checked against
brute-force answers within the tolerance each query promises."""

import math

from pyspark.sql import functions as F

from tableprep.plans import contacts as C
from tableprep.plans import landing as L
from tableprep.plans import uploads as U
from tableprep.plans import user_functions as UF
from tests.helpers import duck, norm


def _mask_rows(con):
    return {norm(tuple(r)) for r in con.sql(C.MASK_CONTACTS_DATASET_SQL).fetchall()}


def test_sample_fraction_bounds_and_seed(spark, sf001):
    n = C.contacts(spark, sf001).count()
    s = C.sample_fraction(spark, sf001)
    k = s.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
    assert s.exceptAll(C.contacts(spark, sf001)).count() == 0
    a = C.sample_fraction(spark, sf001, seed=7).collect()
    b = C.sample_fraction(spark, sf001, seed=7).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


def test_preview_rows_are_masked_rows(spark, sf001):
    rows = C.preview_rows(spark, sf001).collect()
    assert len(rows) == 5
    masked = _mask_rows(duck(sf001))
    assert all(norm(tuple(r)) in masked for r in rows)


def test_table_limit(spark, sf001):
    rows = L.table_limit(spark, sf001).collect()
    loaded = {tuple(r) for r in duck(sf001).sql(L.LOADED_ROWS_SQL).fetchall()}
    assert len(rows) == 10 and all(tuple(r) in loaded for r in rows)


def test_repartition_dataset(spark, sf001):
    out = C.repartition_dataset(spark, sf001, partitions=6).collect()
    assert [r.partition_id for r in out] == list(range(6)) or sorted(r.partition_id for r in out) == list(range(6))
    assert sum(r.rows for r in out) == C.contacts(spark, sf001).count()
    assert max(r.rows for r in out) - min(r.rows for r in out) <= 1


def test_cache_reuse(spark, sf001):
    stored = spark.sparkContext._jsc.sc().getPersistentRDDs
    before = stored().size()
    r = C.cache_reuse(spark, sf001).first()
    n = C.contacts(spark, sf001).count()
    assert r.total_rows == n
    assert abs(r.sample_rows - 0.1 * n) <= 4 * math.sqrt(n * 0.09)
    assert stored().size() == before


def test_inspect_dataset_schema(spark, sf001):
    rows = C.inspect_dataset_schema(spark, sf001).collect()
    assert [r.column_name for r in rows] == C.CONTACT_COLUMNS
    assert rows[7].data_type == "array<string>" and rows[6].data_type == "timestamp_ntz"
    assert all(r.has_phone for r in rows)


def test_contacts_latest_by_id(spark, data_root):
    for folder in [f"{data_root}/sf0.01", f"{data_root}/odd"]:
        got = {r.id: r for r in C.contacts_latest_by_id(spark, folder).collect()}
        pdf = C.contacts(spark, folder).toPandas()
        pdf["_key"] = pdf.apply(lambda r: repr(tuple(norm(v) if not hasattr(v, "tolist") else tuple(v.tolist()) for v in r)), axis=1)
        assert set(got) == set(pdf["id"])
        for cid, grp in pdf.groupby("id"):
            distinct = grp.drop_duplicates("_key")
            assert got[cid].versions == len(distinct)
            times = distinct["created_at"].dropna()
            if len(times):
                latest = distinct[distinct["created_at"] == times.max()]
            else:
                latest = distinct
            if len(latest) == 1:
                assert got[cid].created_at == (None if latest["created_at"].isna().iloc[0] else latest["created_at"].iloc[0].to_pydatetime())
                assert got[cid].name == (latest["name"].iloc[0] if latest["name"].notna().iloc[0] else None)


def test_approx_distinct_phones_per_region(spark, sf001):
    got = {r.region_key: r for r in C.approx_distinct_phones_per_region(spark, sf001).collect()}
    exact = duck(sf001).sql(
        "SELECT region_key, count(*), count(DISTINCT phone_number) FROM contacts GROUP BY region_key"
    ).fetchall()
    assert len(got) == len(exact)
    for key, n, d in exact:
        assert got[key].contacts == n
        assert abs(got[key].approx_phones - d) <= 0.05 * d


def test_approx_distinct_ids_per_file(spark, sf001):
    got = {r.file_path: r for r in L.approx_distinct_ids_per_file(spark, sf001).collect()}
    exact = duck(sf001).sql(
        f"SELECT file_path, count(*), count(DISTINCT id) FROM ({L.READINGS_SQL}) GROUP BY file_path"
    ).fetchall()
    assert len(got) == len(exact)
    for path, n, d in exact:
        assert got[path].loaded == n
        assert abs(got[path].approx_ids - d) <= 0.05 * d and got[path].approx_ids <= n


def _check_quantiles(got, values, qs, names):
    values = sorted(values)
    n = len(values)
    for q, name in zip(qs, names):
        v = getattr(got, name)
        exact_rank = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks, f"{name}={v} does not occur"
        assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1


def test_line_length_quantiles(spark, sf001):
    got = {r.folder: r for r in L.line_length_quantiles(spark, sf001).collect()}
    from tableprep.plans.sql_text import FOLDER, no_cr

    rows = duck(sf001).sql(
        f"SELECT {FOLDER} AS folder, length({no_cr('value')}) FROM csv_lines WHERE line_no > 1"
    ).fetchall()
    by = {}
    for f, n in rows:
        by.setdefault(f, []).append(n)
    assert set(got) == set(by)
    for f, vals in by.items():
        assert got[f].lines == len(vals)
        _check_quantiles(got[f], vals, [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def test_notification_delay_quantiles(spark, sf001):
    got = {r.event_type: r for r in U.notification_delay_quantiles(spark, sf001).collect()}
    rows = duck(sf001).sql(
        f"SELECT event_type, (epoch_us(publish_time) - epoch_us(event_time)) // 1000 FROM ({U.DEDUPED_SQL})"
    ).fetchall()
    by = {}
    for t, d in rows:
        by.setdefault(t, []).append(d)
    assert set(got) == set(by)
    for t, vals in by.items():
        assert got[t].events == len(vals)
        _check_quantiles(got[t], vals, [0.5, 0.95, 0.99], ["p50", "p95", "p99"])


def test_apply_user_function_equals_native(spark, sf001):
    a = UF.apply_user_function(spark, sf001)
    b = UF.native_equivalent(spark, sf001)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_user_generator_skips_empty_fields(spark, sf001):
    out = UF.field_records(spark, sf001)
    assert out.where((F.col("field") == "") | F.col("field").isNull()).count() == 0
