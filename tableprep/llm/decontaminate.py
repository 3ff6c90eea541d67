"""Find benchmark passages in documents, also reworded ones.

Short word windows are compared by meaning first: a randomised singular value
decomposition of TF-IDF windows of all documents gives a small space, and each
benchmark window is searched there among all document windows by cosine. A hit
counts only if the words bear it out: the longest common subsequence of item and
document covers most of the item, or a good part of it and nearly all of the
answer, which is the item's last quarter. So an item is only searched in passages
that have enough of its words in any order; nothing else could pass.

The decomposition works on a random sketch of SKETCH_ROWS x BUCKETS numbers, the
sum over all windows, so its size doesn't depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.arrays import Block, blocks, mix
from tableprep.llm.frames import Shared, per_entry
from tableprep.sources.tables import read_table

BUCKETS = 8192
SKETCH_ROWS = 96
SIZE = 16
LEAST = 0.55  # share of an item's words that a document with its whole answer must have
ENTRIES_AT_ONCE = 1 << 20
KNOWN = np.uint64((1 << 20) - 1)


def sketch_windows(docs: DataFrame, text: str = "text") -> np.ndarray:
    """(SKETCH_ROWS + 1) x BUCKETS: signed sums of all windows' word counts, and below them all word counts."""

    def run(batches):
        total = np.zeros((SKETCH_ROWS + 1) * BUCKETS)
        for batch in batches:
            for block in blocks(batch.column(0)):
                hashes = block.word_hashes(lower=True)
                if not len(hashes):
                    continue
                bucket = (hashes % np.uint64(BUCKETS)).astype(np.int64)
                within = np.arange(len(hashes)) - np.repeat(block.first[:-1], block.n_words)
                begins = np.flatnonzero(within % SIZE == 0)
                window = mix(np.add.reduceat(hashes, begins))
                row = np.repeat((window >> np.uint64(8)) % np.uint64(SKETCH_ROWS), np.diff(begins, append=len(hashes))).astype(np.int64)
                sign = np.repeat(np.where(window & np.uint64(1), 1.0, -1.0), np.diff(begins, append=len(hashes)))
                total += np.bincount(row * BUCKETS + bucket, sign, len(total))
                total[-BUCKETS:] += np.bincount(bucket, minlength=BUCKETS)
        rows = total.reshape(-1, BUCKETS)
        salt = np.random.default_rng(int(total[-BUCKETS:].sum())).integers(0, 64)
        names = ["part", "salt", "sums"]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rows))), pa.array([salt] * len(rows)), pa.array([r.tobytes() for r in rows])], names=names)

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x, float) for x in table.column("sums").to_pylist()], 0)
        return pa.table({"part": table.column("part")[:1], "salt": table.column("salt")[:1], "sums": [total.tobytes()]})

    schema = "part long, salt long, sums binary"
    sums = docs.select(text).mapInArrow(run, schema).groupBy("part", "salt").applyInArrow(add, schema).groupBy("part").applyInArrow(add, schema)
    found = {r.part: np.frombuffer(r.sums, float) for r in sums.collect()}
    return np.stack([found[i] for i in range(SKETCH_ROWS + 1)]) if found else np.zeros((SKETCH_ROWS + 1, BUCKETS))


def latent_space(sketch: np.ndarray, rank: int = 64) -> np.ndarray:
    """BUCKETS x rank: what each word adds to a window's place. All directions weigh the same."""
    rarity = word_rarity(sketch)
    _, strength, basis = np.linalg.svd(sketch[:-1] * rarity, full_matrices=False)
    use = strength[:rank] > 1e-6 * max(strength[0], 1e-9)
    return ((basis[:rank][use] / strength[:rank][use, None]) * rarity).T.astype(np.float32)


def word_rarity(sketch: np.ndarray) -> np.ndarray:
    counts = sketch[-1]
    return np.log1p(counts.sum() / (counts + 1))


def window_words(hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Windows x SIZE word hashes, 0 after a short window's last."""
    at = begins[:, None] + np.arange(SIZE)
    inside = at < ends[:, None]
    return np.where(inside, hashes[np.where(inside, at, 0)], np.uint64(0))


def window_vectors(space: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A unit vector for each row of window_words."""
    vectors = (space[(words % np.uint64(BUCKETS)).astype(np.int64)] * (words != 0)[:, :, None]).sum(1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def window_ends(block: Block, stride: int, size: int = SIZE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, begin, end) of windows of `size` words every `stride` words; the last one ends with the text."""
    n = np.where(block.n_words > 0, 1 + -(-np.maximum(block.n_words - size, 0) // stride), 0)
    doc = np.repeat(np.arange(block.docs), n)
    at = (np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)) * stride
    last = np.maximum(block.n_words - size, 0)[doc]
    begin = block.first[doc] + np.minimum(at, last)
    return doc, begin, np.minimum(begin + size, block.first[doc + 1])


def common_words(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[int, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    full = row = (1 << len(item)) - 1
    for w in words:
        hit = row & places.get(w, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


@dataclass
class Items:
    """Benchmark items: their ids, words, and windows with the item and word each starts at."""

    ids: list[int]
    words: list[list[int]]
    item: np.ndarray
    begin: np.ndarray
    vectors: np.ndarray
    windows: np.ndarray  # hashes of each window's words, 0 after the last
    place: np.ndarray  # by the lowest 20 bits of a word's hash: its number among the items' words, or -1
    holders: np.ndarray  # items that have word i, once for each time: holders[first_holder[i]:first_holder[i + 1]]
    first_holder: np.ndarray

    def slack(self, item: int) -> int:
        """How many words before and after an item's place still count."""
        return 4 + len(self.words[item]) // 5


def prepare_items(ids: list[int], texts: pa.Array, space: np.ndarray, stride: int = 5) -> Items:
    words, item, begin, windows, short, owner = [], [], [], [], [], []
    for block in blocks(texts):
        hashes = block.word_hashes(lower=True)
        short.append((hashes & KNOWN).astype(np.int64))
        owner.append(np.repeat(np.arange(block.docs), block.n_words) + len(words))
        doc, begins, ends = window_ends(block, stride)
        item.append(doc + len(words))
        begin.append(begins - block.first[doc])
        windows.append(window_words(hashes, begins, ends))
        words += [hashes[a:b].tolist() for a, b in zip(block.first[:-1], block.first[1:], strict=True)]
    windows = np.concatenate(windows)
    found, number = np.unique(np.concatenate(short), return_inverse=True)
    place = np.full(1 << 20, -1, np.int32)
    place[found] = np.arange(len(found))
    holders = np.concatenate(owner)[np.argsort(number, kind="stable")]
    first_holder = np.concatenate([[0], np.cumsum(np.bincount(number))])
    return Items(ids, words, np.concatenate(item), np.concatenate(begin), window_vectors(space, windows), windows, place, holders, first_holder)


def passages_with_words(block: Block, place: np.ndarray, items: Items, least: float) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """(document, begin, end, which items): passages that have at least that share of each of these items' words.

    place: items.place of each word. Passages overlap so far that one of them holds
    any stretch as long as the longest item with its slack.
    """
    step = max(len(w) + 2 * items.slack(i) for i, w in enumerate(items.words))
    count = np.maximum(-(-block.n_words // step) - 1, 1)
    first = np.concatenate([[0], np.cumsum(count)])
    at = np.flatnonzero(place >= 0)
    doc = np.searchsorted(block.first, at, "right") - 1
    cell = (at - block.first[doc]) // step
    # Each word lies in the passage that begins with its cell, and in the one before.
    both = np.concatenate([first[doc] + np.minimum(cell, count[doc] - 1), first[doc] + np.maximum(cell - 1, 0)])
    words = len(items.first_holder) - 1
    entry = np.sort(both * words + np.tile(place[at], 2))
    passage, word = np.divmod(entry[np.diff(entry, prepend=-1) != 0], words)
    holders = np.diff(items.first_holder)[word]
    before = np.concatenate([[0], np.cumsum(holders)])[np.searchsorted(passage, np.arange(first[-1] + 1))]
    ends = np.searchsorted(passage, np.arange(first[-1] + 1))
    lengths = np.array([max(1, len(w)) for w in items.words])
    low = 0
    while low < first[-1]:
        high = max(low + 1, int(np.searchsorted(before, before[low] + ENTRIES_AT_ONCE, "right")) - 1)
        high = min(high, low + 1 + ENTRIES_AT_ONCE // len(lengths))
        some = slice(ends[low], ends[high])
        n = holders[some]
        item = items.holders[np.repeat(items.first_holder[word[some]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        present = np.bincount(np.repeat(passage[some] - low, n) * len(lengths) + item, minlength=(high - low) * len(lengths))
        enough = present.reshape(-1, len(lengths)) / lengths >= least
        for i in np.flatnonzero(enough.any(1)):
            d = int(np.searchsorted(first, low + i, "right")) - 1
            begin = int(block.first[d] + (low + i - first[d]) * step)
            yield d, begin, min(begin + 2 * step, int(block.first[d + 1])), enough[i]
        low = high


def leaks(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", cosine: float = 0.6, share: float = 0.6, items_at_once: int = 2000
) -> DataFrame:
    """doc_id, item_id, matched (share of the item's words found in order) and cosine, one row for each pair.

    Items are searched in blocks, so a benchmark of any size works. An item or
    document without words matches nothing.
    """
    # Word hashes fold only A to Z; a copy in capitals must also match in É or Ñ.
    rows = docs.select(F.col(id).cast("long").alias("doc_id"), F.lower(text).alias("text"))
    sketch = sketch_windows(rows)
    space, rarity = latent_space(sketch), word_rarity(sketch)
    spark, result = docs.sparkSession, None
    wanted = benchmark.where(F.trim("text") != "").select(F.col("item_id").cast("long"), F.lower("text").alias("text")).orderBy("item_id", "text")
    total = wanted.count()
    fields = "doc_id long, item_id long, matched double, cosine double"
    for after in range(0, total, items_at_once):
        part = wanted.offset(after).limit(items_at_once).toArrow()
        texts = part.column("text").combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        shared = Shared(spark, (space, rarity, prepare_items(part.column("item_id").to_pylist(), texts, space)))

        def search(block, batch, shared=shared):
            space, rarity, items = shared.value
            hashes = block.word_hashes(lower=True)
            # A window can only be near an item if words of items carry much of its weight.
            weight = rarity[(hashes % np.uint64(BUCKETS)).astype(np.int64)] ** 2
            place = items.place[hashes & KNOWN]
            every, known = (np.append(0, np.cumsum(w)) for w in (weight, weight * (place >= 0)))
            ids, best, shares = batch.column(0).to_numpy(), {}, {}
            lengths = (items.windows != 0).sum(1)
            for d, first, last, chosen in passages_with_words(block, place, items, min(share, LEAST)):
                stop = int(block.first[d + 1])
                mine = np.flatnonzero(chosen[items.item])
                # An item shorter than SIZE would drown in a window of SIZE words, so it also gets windows of its own length.
                for size in {*lengths[mine].tolist(), SIZE}:
                    use = mine if size == SIZE else mine[lengths[mine] == size]
                    vectors, windows = items.vectors[use], items.windows[use]
                    begins = np.arange(first, max(min(last, stop - size + 1), first + (first == block.first[d])))
                    ends = np.minimum(begins + size, stop)
                    near = known[ends] - known[begins] >= (share - 0.1) * (every[ends] - every[begins])
                    begins, ends = begins[near], ends[near]
                    for low in range(0, len(begins), 4096):
                        words = window_words(hashes, begins[low : low + 4096], ends[low : low + 4096])
                        near = window_vectors(space, words) @ vectors.T
                        hits = np.stack(np.nonzero(near >= cosine))
                        both = (words[hits[0]][:, :, None] == windows[hits[1]][:, None, :]).any(1) & (windows[hits[1]] != 0)
                        for i, j in hits[:, both.sum(1) >= 0.4 * (windows[hits[1]] != 0).sum(1)].T:
                            k, start = int(items.item[use[j]]), int(begins[low + i]) - int(items.begin[use[j]])
                            if (d, k, start) not in shares:
                                item, slack = items.words[k], items.slack(k)
                                found = hashes[max(block.first[d], start - slack) : min(stop, start + len(item) + slack)].tolist()
                                same = common_words(item, found) / len(item)
                                answer = item[-max(1, len(item) // 4) :]
                                # One word more than the share, as a few words of a short item meet by chance. An answer of one word does, too.
                                enough = same >= min(1, share + 1 / len(item))
                                enough = enough or (same >= LEAST and len(answer) > 1 and common_words(answer, found) >= 0.8 * len(answer))
                                shares[d, k, start] = same if enough else 0
                            if shares[d, k, start]:
                                best[d, k] = max(best.get((d, k), (0, 0)), (shares[d, k, start], float(near[i, j])))
            found = [(ids[d], items.ids[k], same, near) for (d, k), (same, near) in best.items()]
            return list(zip(*found, strict=True)) or [[]] * 4

        here = per_entry(rows, search, fields)
        result = here if result is None else result.unionByName(here)
    if result is None:
        return spark.createDataFrame([], fields)
    return result.groupBy("doc_id", "item_id").agg(F.max("matched").alias("matched"), F.max("cosine").alias("cosine"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark table."""
    return leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
