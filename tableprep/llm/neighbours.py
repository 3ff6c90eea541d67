"""The nearest vectors by cosine, found by counting collisions on random lines.

Every block of vectors is projected on random lines, and its places are sorted
along each line. A query opens a window around its own place on every line; the
windows of all lines widen together, from one radius to the next, so no line is
ever sorted again. A vector that lies in the window on half of the lines is a
candidate, and its cosine is computed from the original vectors.

The difference of two places is normally distributed, with the distance of the
two vectors as its deviation. So it is known how wide the windows must be before
a vector as near as the last one kept has been missed by one query in a hundred
only, and there the search ends. There is no limit to the number of candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.sources.tables import read_table
from tableprep.workspace import new_run_dir

LINES = 64
HITS = LINES // 2
REACH = 0.93  # half a window over distance: the other vector is then in it on 65 % of the lines, and 99 % reach HITS
FIRST, WIDER = 0.25, 1.5


def _usable(vector: Column) -> Column:
    """A vector of finite numbers with a length above zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors as rows, scaled by powers of two so that squares stay in range, and their lengths."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
    values = np.ldexp(values, -np.frexp(np.abs(values).max(1, initial=0))[1][:, None])
    return values, np.sqrt((values * values).sum(1))


class Queries:
    """Query vectors with the nearest vectors found so far, nearest first and equal ones by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.norms = ids, vectors, norms
        self.places = (vectors / norms[:, None]) @ directions(vectors.shape[1])
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.zeros((len(ids), k), np.int64)

    def add(self, i: int, ids: np.ndarray, scores: np.ndarray) -> None:
        use = (scores >= self.scores[i, -1]) & (ids != self.ids[i])
        if use.any():
            scores, ids = np.append(self.scores[i], scores[use]), np.append(self.found[i], ids[use])
            order = np.lexsort((ids, -scores))[: self.scores.shape[1]]
            self.scores[i], self.found[i] = scores[order], ids[order]

    def distance(self, rows: np.ndarray) -> np.ndarray:
        """Distance of the last vector kept from each query, both at length one; infinite while there are too few."""
        return np.sqrt(np.maximum(0, 2 - 2 * self.scores[rows, -1]))


def directions(width: int) -> np.ndarray:
    """The same random lines in every task."""
    return np.random.default_rng(width).normal(size=(width, LINES))


def search(queries: Queries, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray, at_once: int = 512) -> None:
    """Look for nearer vectors in one block."""
    places = ((vectors / norms[:, None]) @ directions(vectors.shape[1])).T
    order = np.argsort(places, axis=1, kind="stable")
    places = np.take_along_axis(places, order, 1)
    for begin in range(0, len(queries.ids), at_once):
        active = np.arange(begin, min(begin + at_once, len(queries.ids)))
        hits = np.zeros((len(active), len(ids)), np.int16)
        own = queries.places[active]
        low = high = np.stack([np.searchsorted(p, own[:, j]) for j, p in enumerate(places)], 1)
        half = FIRST
        while len(active):
            left = np.stack([np.searchsorted(p, own[active - begin, j] - half) for j, p in enumerate(places)], 1)
            right = np.stack([np.searchsorted(p, own[active - begin, j] + half, "right") for j, p in enumerate(places)], 1)
            for n, i in enumerate(active):
                sides = zip(order, left[n], low[n], high[n], right[n], strict=True)
                new = np.concatenate([part for line, a, b, c, d in sides for part in (line[a:b], line[c:d])])
                before = hits[i - begin] >= HITS
                hits[i - begin] += np.bincount(new, minlength=len(ids)).astype(np.int16)
                near = np.flatnonzero((hits[i - begin] >= HITS) & ~before)
                if len(near):
                    dots = (vectors[near] * queries.vectors[i]).sum(1)
                    queries.add(i, ids[near], dots / (norms[near] * queries.norms[i]))
            everything = (left == 0).all(1) & (right == len(ids)).all(1)
            on = ~everything & (half < REACH * queries.distance(active))
            active, low, high = active[on], left[on], right[on]
            half *= WIDER


def nearest(
    vectors: DataFrame, chosen: Column, k: int = 5, id: str = "vec_id", vector: str = "embedding", per_pass: int = 8192
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the k nearest vectors of each chosen one, itself left out.

    Equally near vectors are ranked by id. Vectors that are null, zero or hold a
    null, NaN or infinite number take no part, nor do those of another length
    than most. Ids are whole numbers and should be unique.

    The queries are dealt by hash into passes of about `per_pass`. Each pass
    sends its queries to every task and reads all vectors once.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"), chosen.alias("chosen")).where(_usable(F.col("vector")))
    widths = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.count_if("chosen").alias("chosen"))
    common = widths.orderBy(F.desc("n"), "width").first()
    schema = "query_id long, vec_id long, score double"
    if common is None or not common.chosen:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, passes = common.width, -(-common.chosen // per_pass)
    rows, path = rows.where(F.size("vector") == width), new_run_dir(spark, "neighbours")
    for turn in range(passes):
        mine = rows.where(F.col("chosen") & (F.pmod(F.xxhash64("id"), F.lit(passes)) == turn)).select("id", "vector").toArrow().combine_chunks()
        if not len(mine):
            continue
        shared = spark.sparkContext.broadcast((mine.column(0).to_numpy(), *_matrix(mine.column(1).combine_chunks(), width)))

        def run(batches, shared=shared):
            queries = Queries(*shared.value, k)
            for batch in batches:
                if len(batch):
                    search(queries, batch.column(0).to_numpy(), *_matrix(batch.column(1), width))
            query, place = np.nonzero(queries.scores > -np.inf)
            columns = queries.ids[query], queries.found[query, place], queries.scores[query, place]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

        rows.select("id", "vector").mapInArrow(run, schema).write.parquet(f"{path}/pass={turn}")
        shared.unpersist()
    found = spark.read.schema(schema).parquet(path)
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one of the embeddings table."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
