"""Align the tokens of two tokenizers over the same texts, and count which ids go together.

The tokens of both lie as intervals on the bytes of a text. Sorted by their
start, with a running maximum of their ends, they fall into groups: a new one
begins where a start reaches that maximum, which is where both tokenizers have a
border. Every token of one is linked with every token of the other in its group.

How many documents link two ids is counted over the whole corpus. The counts of
the most frequent pairs, a fixed number, go to every task. The others, which
grow with the corpus, are looked up by a join.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.tokenize import _byte_letters, encoded_texts, ids, read_tokenizer, tokenizer_path
from tableprep.sources.tables import read_table
from tableprep.workspace import saved

SMALL = 4096  # links of a group that are listed one by one; larger groups are counted by distinct ids
NEXT, OTHER, GROUP = b",|;"


@lru_cache(2)
def _pieces(model: bytes):
    """A sentencepiece tokenizer and the bytes of each of its ids."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return pieces, [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]


@lru_cache(2)
def _entries(description: str) -> list[bytes]:
    """The bytes of each id of a byte-level tokenizers file."""
    from tokenizers import Tokenizer

    letters = {letter: byte for byte, letter in _byte_letters().items()}
    words = {i: word for word, i in Tokenizer.from_str(description).get_vocab().items()}
    return [bytes(letters[c] for c in words[i]) if i in words else b"" for i in range(max(words) + 1)]


def coalesce(starts: np.ndarray, ends: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, group): intervals by start, and the number of the group of each in that order."""
    order = np.lexsort((side, starts))
    reach = np.maximum.accumulate(ends[order])
    new = np.ones(len(order), bool)
    new[1:] = starts[order][1:] >= reach[:-1]
    return order, np.cumsum(new) - 1


def _written(tokens: np.ndarray, marks: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids in decimal, each followed by its mark, and where each one ends."""
    digits = np.zeros((len(tokens), 11), np.uint8)
    left, size = tokens.copy(), np.ones(len(tokens), int)
    for place in range(9, -1, -1):
        digits[:, place] = 48 + left % 10
        left //= 10
        if not left.any():
            break
        size += left > 0
    digits[:, 10] = marks
    shown = np.arange(11) >= (10 - size)[:, None]
    return digits[shown].tobytes(), np.cumsum(size + 1)


def link(a: np.ndarray, b: np.ndarray, from_a: np.ndarray, from_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(pair, times): links of the groups whose tokens begin at from_a in a and from_b in b; both end with a length.

    A pair is the id of a above that of b. A group's pairs may repeat, except
    in large groups, where each distinct pair comes once with its number.
    """
    n_a, n_b = np.diff(from_a), np.diff(from_b)
    large = n_a * n_b > SMALL
    times = np.where(large, 0, n_a * n_b)
    group = np.repeat(np.arange(len(times)), times)
    at = np.arange(len(group)) - np.repeat(np.cumsum(times) - times, times)
    pairs = [a[from_a[group] + at // n_b[group]] << 32 | b[from_b[group] + at % n_b[group]]]
    counts = [np.ones(len(group), np.int64)]
    for g in np.flatnonzero(large):
        own_a, count_a = np.unique(a[from_a[g] : from_a[g + 1]], return_counts=True)
        own_b, count_b = np.unique(b[from_b[g] : from_b[g + 1]], return_counts=True)
        pairs.append((own_a[:, None] << 32 | own_b).ravel())
        counts.append((count_a[:, None] * count_b).ravel())
    return np.concatenate(pairs), np.concatenate(counts)


def align(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple[int, str, np.ndarray, np.ndarray]:
    """Number of groups, their digest, and the distinct pairs of one text with their number of links.

    The digest is the SHA-256 of the groups' ids: those of a, a bar, those of b,
    with commas inside and semicolons between groups.
    """
    sizes = size_a[a], size_b[b]
    ends = np.concatenate([np.cumsum(s) for s in sizes])
    side = np.repeat([0, 1], [len(a), len(b)])
    order, group = coalesce(ends - np.concatenate(sizes), ends, side)
    groups = int(group[-1]) + 1
    # In each group the tokens of a come first; both keep their own order.
    order, group = (x[np.lexsort((side[order], group))] for x in (order, group))
    marks = np.full(len(order), NEXT)
    marks[:-1][side[order][1:] != side[order][:-1]] = OTHER
    marks[:-1][group[1:] != group[:-1]] = GROUP
    text, _ = _written(np.concatenate([a, b])[order], marks)
    in_a, in_b = group[side[order] == 0], group[side[order] == 1]
    borders = np.arange(groups + 1)
    pairs, times = link(a, b, np.searchsorted(in_a, borders), np.searchsorted(in_b, borders))
    found, own = np.unique(pairs, return_inverse=True)
    return groups, sha256(text[:-1]).hexdigest(), found, np.bincount(own, times, len(found)).astype(np.int64)


def aligned(docs: DataFrame, entries: str, pieces: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups_sha256, and the distinct pairs of ids with their times.

    entries describes a byte-level tokenizers file (a), which reads a space and
    the text; pieces is a sentencepiece model (b), which adds that space itself.
    Strings of special tokens in a text are plain text. A text that is null or
    empty, or that one of them changes, has no tokens: zeros and an empty digest.
    """
    shared = docs.sparkSession.sparkContext.broadcast((entries, pieces))
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
    none = np.zeros(0, np.int64)

    def run(batches):
        entries, (processor, bytes_b) = shared.value[0], _pieces(shared.value[1])
        bytes_a = _entries(entries)
        size_a, size_b = (np.array([len(x) for x in table]) for table in (bytes_a, bytes_b))
        for batch in batches:
            rows = []
            texts = batch.column(1)
            for doc_id, text, encoded in zip(batch.column(0).to_pylist(), texts, encoded_texts(texts, entries, plain=True, spaced=True), strict=True):
                text = text.as_py()
                a, b = ids(encoded).astype(np.int64), processor.encode(text) if text else []
                whole = b" " + text.encode() if text else b""
                if not text or any(b"".join(map(t.__getitem__, x)) != whole for t, x in ((bytes_a, a.tolist()), (bytes_b, b))):
                    rows.append((doc_id, 0, 0, 0, 0, "", none, none))
                    continue
                groups, digest, pairs, times = align(a, np.array(b), size_a, size_b)
                rows.append((doc_id, len(a), len(b), groups, int(times.sum()), digest, pairs, times))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names) if rows else pa.RecordBatch.from_pylist([], pa.schema(list(zip(names, types, strict=True))))

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
    types = [pa.int64()] * 5 + [pa.string()] + [pa.list_(pa.int64())] * 2
    return docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)


def count_pairs(found: DataFrame, at_once: int = 4_000_000) -> DataFrame:
    """(pair, n): how many documents link the two ids. Each task adds up its own documents first."""

    def run(batches):
        waiting, size = [], 0

        def rows():
            pair, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], names=["pair", "n"])

        for batch in batches:
            waiting.append(batch.column(0).flatten().to_numpy())
            size += len(waiting[-1])
            if size > at_once:
                yield rows()
                waiting, size = [], 0
        if size:
            yield rows()

    return found.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def corpus_links(found: DataFrame, sent: int = 1 << 20) -> DataFrame:
    """Add n_best and count_sum to aligned documents, which must be stored.

    count_sum adds up the corpus-wide count of each link; n_best counts the
    links whose count is the highest that their id of a has with any other.
    """
    spark = found.sparkSession
    counts = saved(count_pairs(found), "pairs")
    top = counts.orderBy(F.desc("n"), "pair").limit(sent).select("pair", "n").toArrow().sort_by("pair")
    # One row for each id of the first tokenizer's vocabulary.
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("most")).toArrow()
    most = np.zeros(max(highest.column("a").to_pylist(), default=0) + 1, np.int64)
    most[highest.column("a").to_numpy()] = highest.column("most").to_numpy()
    shared = spark.sparkContext.broadcast((top.column("pair").to_numpy(), top.column("n").to_numpy(), most))

    def look_up(batch: pa.RecordBatch):
        """(document, pair, times, place among the frequent pairs, whether it is one) of all entries."""
        pair, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
        doc = np.repeat(np.arange(len(batch)), np.diff(batch.column("pairs").offsets.to_numpy()))
        known = shared.value[0]
        place = np.minimum(np.searchsorted(known, pair), max(0, len(known) - 1))
        return doc, pair, times, place, known[place] == pair if len(known) else np.zeros(len(pair), bool)

    def add_up(batches):
        for batch in batches:
            doc, pair, times, place, frequent = look_up(batch)
            doc, pair, times, n = doc[frequent], pair[frequent], times[frequent], shared.value[1][place[frequent]]
            best = np.where(n == shared.value[2][pair >> 32], times, 0)
            sums = [pa.array(np.bincount(doc, x, len(batch)).astype(np.int64)) for x in (best, times * n)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], *sums], names=[*kept, "n_best", "count_sum"])

    def others(batches):
        for batch in batches:
            doc, pair, times, _, frequent = look_up(batch)
            doc, pair, times = doc[~frequent], pair[~frequent], times[~frequent]
            columns = [batch.column(0).take(pa.array(doc)), pa.array(pair), pa.array(times), pa.array(shared.value[2][pair >> 32])]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "pair", "times", "most"])

    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    known = found.mapInArrow(add_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
    rare = found.select("doc_id", "pairs", "times").mapInArrow(others, "doc_id long, pair long, times long, most long").join(counts, "pair")
    rare = rare.groupBy("doc_id").agg(
        F.sum(F.when(F.col("n") == F.col("most"), F.col("times"))).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more")
    )
    best, total = (F.col(c) + F.coalesce(m, F.lit(0)) for c, m in (("n_best", "more_best"), ("count_sum", "more")))
    joined = known.join(rare, "doc_id", "left").withColumns({"n_best": best, "count_sum": total})
    return joined.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align a byte-level and a sentencepiece vocabulary over every document of the documents table."""
    with open(tokenizer_path("piece_bpe_32k.model", tokenizers), "rb") as file:
        pieces = file.read()
    entries = read_tokenizer(tokenizer_path("byte_bpe_50k.json", tokenizers))
    return corpus_links(saved(aligned(read_table(spark, folder, "documents"), entries, pieces), "aligned"))
