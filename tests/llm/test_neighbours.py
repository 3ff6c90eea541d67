"""Nearest vectors against comparing all pairs."""

import numpy as np
from pyspark.sql import functions as F

from tableprep.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, rank string, score string"


def _vectors():
    """Made-up vectors: loose clusters, one vector that a third of the rows share, and odd ones."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(20, 24))
    rows = (centres[random.integers(0, 20, 3000)] + random.normal(size=(3000, 24))).astype(np.float32)
    rows[::3] = rows[0]
    odd = [None, [0.0] * 24, [1.0] * 23 + [None], [float("nan")] * 24, [float("inf")] * 24, [1.0] * 5, []]
    return [*rows.tolist(), *odd]


def test_recall_scores_and_ties(spark):
    vectors = _vectors()
    rows = [(i, v, "clash", "clash") for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = {}
    for r in nearest(df, F.col("vec_id") % 50 == 0, per_pass=30).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))

    all_of = np.array(vectors[:3000])
    unit = all_of / np.linalg.norm(all_of, axis=1)[:, None]
    assert sorted(got) == list(range(0, 3000, 50))
    found = 0
    for query, rows in got.items():
        cosine = np.round(unit @ unit[query], 12)
        cosine[query] = -2
        best = np.lexsort((np.arange(3000), -cosine))[:5]
        found += len(set(best.tolist()) & {r[1] for r in rows})
        assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
        assert all(abs(cosine[r[1]] - r[2]) < 1e-9 for r in rows)
        assert rows == sorted(rows, key=lambda r: (-r[2], r[1]))
    assert found >= 0.97 * 5 * len(got)


def test_fewer_vectors_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], "", ""), (50, [2.0, 0.0], "", ""), (7, [0.0, -1.0], "", "")], SCHEMA)
    got = nearest(df, F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(1, 50, 1.0), (2, 7, 0.0)]
    assert nearest(df.limit(0), F.col("vec_id") == 0).count() == 0
    assert nearest(df, F.col("vec_id") == 1).count() == 0
