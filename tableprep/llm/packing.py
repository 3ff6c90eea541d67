"""Pack documents into training sequences of a fixed length with little padding.

A document is cut into full sequences and one remainder. The remainders are a
cutting-stock problem: a linear program chooses patterns (which lengths share a
sequence) over the histogram of lengths, and a knapsack program finds the next
pattern worth adding. The rounded patterns are then dealt to the pieces, ranked
within their length.

Only the histogram reaches the driver: `capacity / step` counts, whatever the
corpus holds. The pieces themselves are ranked, matched and placed by Spark.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.llm.tokenize import encoded_texts, read_tokenizer, tokenizer_path
from tableprep.sources.tables import read_table
from tableprep.workspace import saved


def cut(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most `capacity` ids: doc_id, start, length, checksum of the ids, and the document's total.

    Every document ends with end_id, so one with a null or empty text is one piece of length 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = int(end_id).to_bytes(4, "little")

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, encoded in zip(batch.column(0).to_pylist(), encoded_texts(batch.column(1), shared.value), strict=True):
                encoded += end
                total = len(encoded) // 4
                for start in range(0, total, capacity):
                    part = encoded[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, start, len(part) // 4, zlib.crc32(part), total))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    rows = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def best_pattern(values: np.ndarray, room: int, most: np.ndarray) -> np.ndarray:
    """Unbounded-knapsack: how many of each size 1..len(values) to take for the highest value, none beyond `most`."""
    value, last = np.zeros(room + 1), np.zeros(room + 1, int)
    sizes = np.flatnonzero((values > 1e-12) & (most > 0)) + 1
    for space in range(1, room + 1):
        value[space] = value[space - 1]
        fitting = sizes[sizes <= space]
        if len(fitting):
            gains = value[space - fitting] + values[fitting - 1]
            if gains.max() > value[space] + 1e-12:
                value[space], last[space] = gains.max(), fitting[gains.argmax()]
    pattern, space = np.zeros(len(values), int), room
    while space > 0:
        if last[space] and pattern[last[space] - 1] < most[last[space] - 1]:
            pattern[last[space] - 1] += 1
            space -= last[space]
        else:
            space -= 1
    return pattern


def plan_patterns(demand: np.ndarray, rounds: int = 400) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that all pieces are placed.

    demand[i] pieces take i + 1 units each, and a sequence has len(demand)
    units. Columns are added to the linear program while one lowers its cost;
    what rounding down leaves over is filled pattern by pattern.
    """
    room = len(demand)
    used = np.flatnonzero(demand)
    plan: list[tuple[np.ndarray, int]] = []
    if len(used):
        sizes = used + 1
        basis = np.diag((room // sizes).astype(float))
        for _ in range(rounds):
            amounts = np.linalg.solve(basis, demand[used])
            prices = np.linalg.solve(basis.T, np.ones(len(used)))
            values = np.zeros(room)
            values[used] = prices
            column = best_pattern(values, room, np.full(room, room))[used].astype(float)
            if column @ prices <= 1 + 1e-7:
                break
            direction = np.linalg.solve(basis, column)
            falling = direction > 1e-9
            if not falling.any():
                break
            ratios = np.where(falling, amounts / np.where(falling, direction, 1), np.inf)
            basis[:, ratios.argmin()] = column
        amounts = np.linalg.solve(basis, demand[used])
        for column, amount in zip(basis.T.round().astype(int), np.floor(amounts + 1e-9).astype(int), strict=True):
            if amount > 0:
                pattern = np.zeros(room, int)
                pattern[used] = column
                plan.append((pattern, int(amount)))
    left = demand.astype(int) - sum((p * n for p, n in plan), np.zeros(room, int))
    while (left > 0).any():
        # Large pieces first: a little more value for each unit of size.
        pattern = best_pattern(np.where(left > 0, np.arange(1, room + 1) ** 1.02, 0), room, np.maximum(left, 0))
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, times))
        left -= pattern * times
    return plan


def place(pieces: DataFrame, capacity: int = 2048, step: int = 16, ranked: int = 50_000) -> DataFrame:
    """Add sequence_id and offset to each piece; a sequence holds at most `capacity` ids without gaps.

    The pieces must be stored, as they are read several times. Their columns
    doc_id, start and length decide the result, so a repeated task gives the
    same rows. The pieces of one size are numbered in parts of about `ranked`,
    so that no task gets all of a frequent size, such as full pieces.
    """
    spark = pieces.sparkSession
    keyed = pieces.withColumn("_size", F.ceil(F.col("length") / step).cast("long"))
    sizes = keyed.groupBy("_size").agg((1 + F.floor(F.count("*") / ranked)).alias("_parts"))  # at most capacity / step rows
    parts = F.broadcast(spark.createDataFrame(sizes.collect(), "_size long, _parts long"))
    keyed = keyed.join(parts, "_size").withColumn("_salt", F.pmod(F.xxhash64("doc_id", "start"), F.col("_parts"))).drop("_parts")
    counts = keyed.groupBy("_size", "_salt").agg(F.count("*").alias("n")).collect()  # one row for each part
    demand, tally = np.zeros(-(-capacity // step), np.int64), {(r._size, r._salt): r.n for r in counts}
    begins = []
    for size, salt in sorted(tally):
        begins.append((size, salt, int(demand[size - 1])))
        demand[size - 1] += tally[size, salt]

    ranges, sequence, seen = [], 0, np.zeros(len(demand), np.int64)
    for pattern, times in plan_patterns(demand):
        for i in np.flatnonzero(pattern):
            n = min(int(pattern[i]) * times, int(demand[i] - seen[i]))  # a pattern may offer more places than there are pieces
            if n > 0:
                ranges.append((int(i) + 1, int(seen[i]), int(seen[i]) + n, int(pattern[i]), sequence))
            seen[i] += n
        sequence += times
    # Both tables are small: a row for each part, and one for each size in each pattern.
    begins = F.broadcast(spark.createDataFrame(begins, "_size long, _salt long, _begin long"))
    ranges = F.broadcast(spark.createDataFrame(ranges, "_size long, _from long, _to long, _each long, _first long"))
    order = Window.partitionBy("_size", "_salt").orderBy("doc_id", "start")
    ranked = keyed.withColumn("_rank", F.row_number().over(order) - 1).join(begins, ["_size", "_salt"])
    rank = F.col("_begin") + F.col("_rank")
    placed = ranked.withColumn("_rank", rank).join(ranges, "_size").where("_rank >= _from and _rank < _to")
    placed = placed.withColumn("sequence_id", F.expr("_first + (_rank - _from) div _each"))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*pieces.columns, "sequence_id", F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Cut the documents and place all pieces."""
    return place(saved(cut(docs, tokenizer, end_id, capacity), "pieces"), capacity)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None, end_id: int = 1) -> DataFrame:
    """Every document of the documents table in sequences of at most 2048 ids."""
    return pack(read_table(spark, folder, "documents"), read_tokenizer(tokenizer_path("byte_bpe_50k.json", tokenizers)), end_id)
