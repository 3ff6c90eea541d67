"""Remove passages that an earlier document already has.

A window is `size` consecutive words. Every word that lies in a window which
also starts in a document with a smaller id is removed; the first document keeps
its words.

Counting all windows would shuffle more than the texts themselves, so the work
goes in two steps. Each window is first named by its anchor, the smallest hash
among its short word runs; neighbouring windows mostly share one, and equal
windows always do. Only windows whose anchor occurs in several documents are
then compared. Documents with the same words as an earlier one need no comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.llm.arrays import Block, mix, window_hashes
from tableprep.llm.frames import per_document, per_entry
from tableprep.sources.tables import read_table
from tableprep.workspace import saved

RUN = 6


def anchored_windows(block: Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, first word, hash, anchor) of each window."""
    hashes = block.word_hashes()
    doc, at, window = block.windows(hashes, size)
    run = min(RUN, size)
    short = window_hashes(hashes, np.arange(max(0, len(hashes) - run + 1)), run)
    anchor = short[at]
    for shift in range(1, size - run + 1):
        anchor = np.minimum(anchor, short[at + shift])
    return doc, at, window.view(np.int64), anchor.view(np.int64)


def _judged_here(values: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(route, smaller, other): whether a document of the block with a smaller id, or with any other, has the value.

    Only the document with the smallest id goes the way of its value, where it
    meets those of other blocks. The rest are settled already and go ways of
    their own, so a value that very many documents have doesn't fill one task.
    """
    order = np.argsort(values, kind="stable")
    at = np.flatnonzero(np.diff(values[order], prepend=~values[order][:1]))
    least, most = (np.empty_like(ids) for _ in range(2))
    if len(at):
        sizes = np.diff(at, append=len(values))
        least[order] = np.repeat(np.minimum.reduceat(ids[order], at), sizes)
        most[order] = np.repeat(np.maximum.reduceat(ids[order], at), sizes)
    smaller = ids > least
    own = mix(values.view(np.uint64) + mix(ids.view(np.uint64))).view(np.int64)
    return np.where(smaller, own, values), smaller, least < most


def _anchors(block: Block, batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    doc, _, _, anchor = anchored_windows(block, size)
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (anchor[1:] != anchor[:-1])
    anchor, ids = anchor[new], batch.column(0).to_numpy()[doc[new]]
    route, _, other = _judged_here(anchor, ids)
    return [route, anchor, ids, other]


def _listed(batch: pa.RecordBatch, column: int) -> np.ndarray:
    """All values in a list column of the batch rows."""
    return np.unique(batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.int64))


def _whole(block: Block) -> list[np.ndarray]:
    """Number of words and a hash of all of them in order."""
    hashes, found = block.word_hashes(), np.zeros(block.docs, np.int64)
    for i in np.flatnonzero(block.n_words):
        found[i] = window_hashes(hashes[block.first[i] : block.first[i + 1]], np.zeros(1, int), int(block.n_words[i])).view(np.int64)[0]
    return [block.n_words, found]


def _kept_words(block: Block, removed: np.ndarray) -> pa.Array:
    """Each document's words that aren't removed, joined by one space."""
    starts, lengths = block.starts[~removed], (block.ends - block.starts)[~removed] + 1
    ends = np.cumsum(lengths)
    data = np.append(block.data, np.uint8(32))[np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())]
    data[ends - 1] = 32
    data = data.tobytes()
    last = np.concatenate([[0], ends])[np.searchsorted(starts, block.offsets)]
    return pa.array([data[a : max(a, b - 1)].decode() for a, b in zip(last[:-1].tolist(), last[1:].tolist(), strict=True)])


def _kept_text(block: Block, removed: np.ndarray) -> pa.Array:
    """Each text without its removed passages; every byte outside them stays."""
    at = np.flatnonzero(removed)
    inside = np.append(removed[1:], False)[at] & ~np.isin(at + 1, block.first)
    marks = np.zeros(len(block.data) + 1, np.int8)
    marks[block.starts[at]] = 1
    marks[np.where(inside, np.append(block.starts, 0)[at + 1], block.ends[at])] -= 1
    stays = np.cumsum(marks[:-1], dtype=np.int8) == 0
    offsets = np.concatenate([[0], np.cumsum(stays)])[block.offsets]
    return pa.LargeStringArray.from_buffers(block.docs, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(block.data[stays])).cast(pa.string())


def without_repeats(docs: DataFrame, size: int = 13, id: str = "doc_id", text: str = "text", joined: bool = True) -> DataFrame:
    """doc_id, n_words, n_removed and kept: the remaining words joined by one space, or else the text as it was around the cuts.

    Windows are judged on the texts as they came, not on what is left of them.
    A null or empty text, and one shorter than a window, loses nothing.
    Ids are whole numbers and should be unique.
    """
    rows = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    # Documents with the same words: all but the first are repeats from end to end.
    whole = saved(per_document(rows, lambda b, _: _whole(b), "n long, whole long"), "whole").where(F.col("n") >= size)
    first = whole.groupBy("n", "whole").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = saved(whole.join(first, ["n", "whole"]).where("doc_id > first").select("doc_id", F.lit(True).alias("copy")), "copies")

    by_route = Window.partitionBy("route")
    anchors = per_entry(rows, lambda b, batch: _anchors(b, batch, size), "route long, anchor long, doc_id long, other boolean")
    shared = anchors.withColumn("low", F.min("doc_id").over(by_route)).withColumn("high", F.max("doc_id").over(by_route))
    shared = shared.where("other or low < high").join(copies, "doc_id", "left_anti")
    shared = shared.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))

    def windows(block, batch):
        doc, _, window, anchor = anchored_windows(block, size)
        use = np.isin(anchor, _listed(batch, 1))
        window, ids = window[use], batch.column(0).to_numpy()[doc[use]]
        route, smaller, _ = _judged_here(window, ids)
        return [route, window, ids, smaller]

    found = per_entry(rows.join(shared, "doc_id"), windows, "route long, window long, doc_id long, smaller boolean", keep=["doc_id", "anchors"])
    earlier = found.withColumn("first", F.min("doc_id").over(by_route)).where("smaller or first < doc_id")
    repeats = saved(earlier.groupBy("doc_id").agg(F.collect_set("window").alias("windows")), "repeats")

    def remove(block, batch):
        doc, at, window, _ = anchored_windows(block, size)
        # A window may be new in one document of the block and repeated in another.
        own, lists = batch.column(1), np.zeros(len(doc), bool)
        begins = np.searchsorted(doc, np.arange(block.docs + 1))
        for i in np.flatnonzero(own.is_valid().to_numpy(zero_copy_only=False)):
            mine = slice(begins[i], begins[i + 1])
            lists[mine] = np.isin(window[mine], own[int(i)].values.to_numpy())
        copy = batch.column(2).fill_null(False).to_numpy(zero_copy_only=False)
        at = at[lists | copy[doc]]
        n = len(block.starts)
        removed = np.cumsum(np.bincount(at, minlength=n + 1) - np.bincount(at + size, minlength=n + 1))[:n] > 0
        total = np.concatenate([[0], np.cumsum(removed)])
        return [block.n_words, np.diff(total[block.first]), (_kept_words if joined else _kept_text)(block, removed)]

    marked = rows.join(repeats, "doc_id", "left").join(copies, "doc_id", "left")
    kept = per_document(marked, remove, "n_words long, n_removed long, kept string", keep=["doc_id", "windows", "copy"])
    return kept.drop("windows", "copy")


def kept_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 13-word windows of earlier ones."""
    kept = without_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
