"""Log-probability of whole documents under a recurrent language model learnt from the corpus.

Spark counts every word of the training documents. The most frequent ones get
their own outputs in the recurrent model; a rarer word's share of the remaining
probability follows from its count. Those counts are too many to send to every
task, so rare words are looked up by a join.

Words are compared without regard to the case of A to Z, and every text ends
with one end token. A null text is empty: its end token only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.arrays import Block, blocks
from tableprep.llm.frames import Shared, fold
from tableprep.llm.recurrent_model import Learner, Recurrent
from tableprep.sources.tables import read_table
from tableprep.workspace import saved

END = 0  # no word hashes to 0 in practice


def count_words(docs: DataFrame, text: str = "text", at_once: int = 4_000_000) -> DataFrame:
    """(word, n): hash and count of every word, with END once for each document."""

    def run(batches):
        waiting, size = [], 0

        def rows():
            word, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

        for batch in batches:
            for block in blocks(batch.column(0)):
                waiting += [block.word_hashes(lower=True), np.full(block.docs, END, np.uint64)]
                size += len(waiting[-2]) + block.docs
                if size > at_once:
                    yield rows()
                    waiting, size = [], 0
        if waiting:
            yield rows()

    return docs.select(text).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Frequent:
    """Sorted hashes of the most frequent words, with their rank and log10 of count + 0.5."""

    def __init__(self, words: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(words)
        self.words, self.rank = words[order], order
        self.weight = np.log10(counts + 0.5)[order]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in the arrays, whether the word is there at all)."""
        found = hashes.view(np.int64)
        place = np.minimum(np.searchsorted(self.words, found), max(0, len(self.words) - 1))
        return place, self.words[place] == found if len(self.words) else np.zeros(len(found), bool)

    def numbers(self, hashes: np.ndarray, others: int) -> np.ndarray:
        """Each word's rank, or `others` from that rank on."""
        place, known = self.find(hashes)
        return np.where(known, np.minimum(self.rank[place], others), others)


def _block_tokens(block: Block) -> np.ndarray:
    """Hashes of all words with an END after each text."""
    return np.insert(block.word_hashes(lower=True), block.first[1:], np.uint64(END))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an END after each text, and where each text starts."""
    parts, lengths = [], []
    for block in blocks(texts):
        parts.append(_block_tokens(block))
        lengths.append(block.n_words + 1)
    starts = np.concatenate([[0], *lengths]).cumsum()
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64), starts


def fit_weights(docs: DataFrame, model: Recurrent, frequent: Frequent, rounds: int = 4, steps: int = 500, at_once: int = 1 << 20) -> Recurrent:
    """The model after learning from every word of the texts.

    Each round takes its share of the documents. Every task goes on from the same
    weights with the texts of its partition, and their mean, weighted by words,
    starts the next round. A partition with little text is read again until it
    has taken its part of `steps`.
    """
    spark = docs.sparkSession
    for turn in range(rounds):
        shared = Shared(spark, (model, frequent))

        def run(batches, shared=shared, rate=0.01 * (1 - turn / rounds)):
            start, frequent = shared.value
            own = Recurrent(start.words, start.end, {k: v.copy() for k, v in start.weights.items()})
            learner, waiting, size, total = Learner(own.weights, rate), [], 0, 0
            for batch in batches:
                for texts in blocks(batch.column(0)):
                    if size > at_once:
                        own.train(np.concatenate(waiting), learner)
                        waiting, size = [], 0
                    waiting.append(frequent.numbers(_block_tokens(texts), own.words))
                    size, total = size + len(waiting[-1]), total + len(waiting[-1])
            if total:
                last = np.concatenate(waiting)
                own.train(last, learner)
                while learner.steps < steps // rounds:
                    own.train(last, learner)
                sums = np.concatenate([w.ravel() for w in own.weights.values()]).astype(float) * total
                part = TaskContext.get().partitionId() % 16
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([total]), pa.array([sums.tobytes()])], names=["part", "n", "sums"])

        def add(table: pa.Table) -> pa.Table:
            sums = sum(np.frombuffer(x.as_py(), float) for x in table.column("sums"))
            return pa.table({"part": table.column("part")[:1], "n": [sum(table.column("n").to_pylist())], "sums": [sums.tobytes()]})

        schema = "part long, n long, sums binary"
        mine = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn).select("text")
        found = mine.mapInArrow(run, schema).groupBy("part").applyInArrow(add, schema).orderBy("part").collect()
        if found:
            mean = sum(np.frombuffer(r.sums, float) for r in found) / sum(r.n for r in found)
            cuts = np.cumsum([w.size for w in model.weights.values()])[:-1]
            parts = zip(model.weights.items(), np.split(mean.astype(np.float32), cuts), strict=True)
            model = Recurrent(model.words, model.end, {k: x.reshape(w.shape) for (k, w), x in parts})
        shared.unpersist()
    return model


def score_documents(
    docs: DataFrame, training: Column, id: str = "doc_id", text: str = "text", outputs: int = 2048, looked_up: int = 65_536
) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score (by counts alone) and score, both as log10 probabilities.

    training says which documents the counts and the model learn from. Both
    learn from all of their text. Rows with equal ids are scored one by one.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"), training.alias("training"))
    counted = saved(count_words(rows.where("training")), "words")
    vocabulary, total = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    top = counted.orderBy(F.col("word") != END, F.desc("n"), "word").limit(looked_up).toArrow()
    words, counts = top.column("word").to_numpy(), top.column("n").to_numpy()
    frequent, outputs = Frequent(words, counts), min(outputs, len(words))
    others, kinds = total - int(counts[:outputs].sum()), vocabulary - outputs

    model = Recurrent.start(counts[:outputs] if outputs else np.ones(1), others, end=0)
    if outputs:
        model = fit_weights(rows.where("training"), model, frequent)
    shared = Shared(spark, (model, frequent))

    def score(batches):
        model, frequent = shared.value
        for batch in batches:
            hashes, starts = _tokens(batch.column(1))
            place, known = frequent.find(hashes)
            rank = frequent.rank[place] if len(frequent.words) else place
            ids = np.where(known, np.minimum(rank, model.words), model.words) if len(frequent.words) else np.zeros(len(hashes), int)
            weight = np.where(known, frequent.weight[place], 0) if len(frequent.words) else np.zeros(len(hashes))
            sums = [np.concatenate([[0], np.cumsum(x)])[starts] for x in (known, weight, weight * (ids == model.words), ids == model.words)]
            columns = [batch.column(0), pa.array(np.diff(starts)), *[pa.array(np.diff(x).astype(float)) for x in sums]]
            columns.append(pa.array(model.score(ids, starts) / np.log(10)))
            ends = np.concatenate([[0], np.cumsum(~known)])[starts]
            columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[~known].view(np.int64))))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "n_tokens", "known", "weight", "other_weight", "others", "neural", "rare"]
    fields = "doc_id long, n_tokens long, known double, weight double, other_weight double, others double, neural double, rare array<long>"
    scored = rows.select("doc_id", "text").mapInArrow(score, fields).withColumn("row", F.monotonically_increasing_id())
    # Stored rows keep their numbers, so rare words find back to their own row even where ids are equal.
    scored = saved(scored, "scored")
    looked = scored.select("row", F.explode("rare").alias("word")).join(counted, "word", "left")
    tail = looked.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("tail"), F.count("n").alias("tail_known"))
    tail_weight, tail_known = F.coalesce("tail", F.lit(0.0)), F.coalesce("tail_known", F.lit(0))
    everything, remaining = np.log10(total + 0.5 * (vocabulary + 1)), np.log10(others + 0.5 * (kinds + 1))
    return scored.join(tail, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known").cast("long") + tail_known).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("weight") + tail_weight - F.col("n_tokens") * float(everything)).alias("base_score"),
        (F.col("neural") + F.col("other_weight") + tail_weight - F.col("others") * float(remaining)).alias("score"),
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; one fifth of them is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = (fold("doc_id", 5) == 1).alias("held_out")
    scored = score_documents(docs, fold("doc_id", 5) != 1)
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")
