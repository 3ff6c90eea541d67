"""Link documents whose sets of word n-grams are nearly equal, and name the groups that the links form.

All n-grams have one global order, that of their hashes. It is cut into
fragments, and so is every document's set:

1. A linked set has few n-grams that no other set has. A slice of the global
   order shows how many each set has at least, which settles most documents: they
   are linked with nothing.
2. Two sets within the threshold differ in few n-grams. Cut into more fragments
   than that, at least one fragment is equal in both. Documents that share a
   fragment are candidates; common phrases alone don't make any, as the rest of
   their fragment differs.
3. For a candidate pair the overlap is counted in each fragment separately and
   summed. That count is exact.

Equal sets are one node from the start, whose text is that of the smallest id. Of
the nodes that share a fragment, each is first compared with a central one. Only
nodes that this leaves in different groups are compared with each other, after a
bit sketch has ruled out pairs that differ too much. So a large group of copies
costs about one comparison for each of them, and no link between groups is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.llm.arrays import BLOCK_DOCS, Block, mix, window_hashes
from tableprep.llm.frames import SMALL_BLOCK, per_document, per_entry
from tableprep.operators.components import components
from tableprep.sources.tables import read_table
from tableprep.workspace import Scratch

SKETCH_BITS = 1024
PARTS = 8
GROUP_BLOCK = 1024
PAIRS_AT_ONCE = 1 << 17
MOST_WORDS = 1 << 20
DOC_BITS = np.uint64(BLOCK_DOCS.bit_length() - 1)


def ngram_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of each distinct n-gram, in order of both. A text of fewer words is one n-gram.

    The document's number takes the place of the lowest bits of the hash, so
    that one sort of plain integers orders both.
    """
    hashes = block.word_hashes(lower=True)
    doc, _, found = block.windows(hashes, size)
    docs, parts = [doc], [found]
    for words in range(1, size):
        short = np.flatnonzero(block.n_words == words)
        docs.append(short)
        parts.append(mix(window_hashes(hashes, block.first[short], words) + np.uint64(words)))
    doc, found = np.concatenate(docs).astype(np.uint64), np.concatenate(parts)
    both = np.sort(doc << (np.uint64(64) - DOC_BITS) | found >> DOC_BITS)
    both = both[np.diff(both, prepend=~both[:1]) != 0]
    return (both >> (np.uint64(64) - DOC_BITS)).astype(np.int64), both << DOC_BITS


def describe_sets(block: Block, size: int, percent: int) -> list:
    """Size of each document's set, two hashes of the whole set, a sketch of it, and its n-grams in the first slice of the order.

    The sketch is a parity for each of many buckets. The slice is wide enough to
    hold more n-grams than a linked set can have for itself.
    """
    doc, found = ngram_sets(block, size)
    ends = np.searchsorted(doc, np.arange(block.docs + 1))
    whole = []
    for salt in (1, 2):
        total = np.zeros(len(found) + 1, np.uint64)
        np.cumsum(mix(found + np.uint64(salt)), out=total[1:])
        whole.append((total[ends[1:]] - total[ends[:-1]]).view(np.int64))
    cells = doc * SKETCH_BITS + (found >> DOC_BITS & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
    bits = np.bincount(cells, minlength=block.docs * SKETCH_BITS).astype(np.uint8) & 1
    sketch = np.packbits(bits.reshape(block.docs, SKETCH_BITS), axis=1)
    sliced = found < np.uint64(min(200, 3 * (100 - percent)) * ((1 << 64) // 200))
    begins = np.concatenate([[0], np.cumsum(sliced)])[ends]
    slices = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(found[sliced].view(np.int64)))
    return [np.diff(ends), *whole, pa.array([row.tobytes() for row in sketch], pa.binary()), slices]


def size_bands(percent: int, largest: int) -> np.ndarray:
    """First sizes of bands such that sets within the threshold lie in the same band or in neighbours."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(edges[-1] * 100 // percent + 1)
    return np.array([*edges, edges[-1] * 100 // percent + 1])


def fragment_keys(block: Block, size: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, key, size of its set) of the fragments of each set. Sets within the threshold, but not equal, share a key.

    A set is cut for its own band of sizes and for the next one, where larger
    partners are. d + 1 + e fragments leave at least 1 + e equal ones in sets
    that differ in d n-grams. Empty fragments say nothing, so they are left out
    of sets that have at most e of them.
    """
    doc, found = ngram_sets(block, size)
    sizes = np.bincount(doc, minlength=block.docs)
    edges = size_bands(percent, int(sizes.max(initial=1)))
    docs, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for ahead in (0, 1):
        band = np.searchsorted(edges, sizes, "right") - 1 + ahead
        edge = np.append(edges, edges[-1] * 100 // percent + 1)
        apart = (100 - percent) * 2 * (edge[band + 1] - 1) // (100 + percent)
        spare = 1 + apart // 12
        cuts = apart + 1 + spare
        use = (apart > 0)[doc]
        d, h = doc[use], found[use]
        if not len(d):
            continue
        cell = (d << 32) + (((h >> np.uint64(32)) * cuts[d].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        at = np.flatnonzero(np.diff(cell, prepend=-1))
        content, cell = np.add.reduceat(mix(h + np.uint64(3)), at), cell[at]
        full = np.bincount(cell >> 32, minlength=block.docs)
        sparse = np.flatnonzero((apart > 0) & (sizes > 0) & (cuts - full > spare))
        every = np.repeat(sparse << 32, cuts[sparse]) + np.arange(cuts[sparse].sum()) - np.repeat(np.cumsum(cuts[sparse]) - cuts[sparse], cuts[sparse])
        empty = every[~np.isin(every, cell)]
        cell, content = np.append(cell, empty), np.append(content, np.zeros(len(empty), np.uint64))
        d, part = cell >> 32, (cell & 0xFFFFFFFF).astype(np.uint64)
        docs.append(d)
        keys.append(mix(content + mix(part + (band[d].astype(np.uint64) << np.uint64(32)))).view(np.int64))
    doc = np.concatenate(docs)
    return doc, np.concatenate(keys), sizes[doc]


def _may_link(sets: DataFrame, percent: int) -> DataFrame:
    """Distinct sets (node, n) without those that have too many n-grams for themselves to be linked with another.

    A node is the smallest id of the documents with that set.
    """
    grams = sets.select("h1", F.explode("slice").alias("gram")).groupBy("gram").agg(F.min("h1").alias("h1"), F.max("h1").alias("last"))
    own = grams.where("h1 = last").groupBy("h1").agg(F.count("*").alias("own"))
    nodes = sets.where("n > 0").groupBy("h1", "h2", "n").agg(F.min("doc_id").alias("node")).join(own, "h1", "left")
    return nodes.where(100 * F.coalesce("own", F.lit(0)) <= (100 - percent) * F.col("n")).select("node", "n")


def _among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is one of the ids, and perhaps a few others. The rows stay where they are.

    This is a Bloom filter in 64-bit words: each id sets three bits of one word,
    and rows whose bits aren't all set are left out. Unlike the ids, the words
    have a largest number, so they can always be sent to every task. With very
    many ids, more of the other rows stay.
    """
    words = min(MOST_WORDS, 1 + ids.count() // 4)
    place = F.xxhash64("doc_id")
    word, mask = F.pmod(place, F.lit(words)), F.lit(0).cast("long")
    for shift in (46, 52, 58):
        bit = F.shiftrightunsigned(place, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    bits = ids.select(word.alias("word"), mask.alias("mask")).groupBy("word").agg(F.bit_or("mask").alias("bits"))
    known = rows.where(F.col("doc_id").isNotNull())
    return known.join(F.broadcast(bits), (word == F.col("word")) & (F.col("bits").bitwiseAND(mask) == mask), "left_semi")


def _linked(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b, n_a, n_b) whose overlap, counted part by part, reaches the threshold."""
    left = parts.select(F.col("node").alias("a"), "part", F.col("found").alias("found_a"))
    right = parts.select(F.col("node").alias("b"), "part", F.col("found").alias("found_b"))
    overlap = F.size(F.array_intersect("found_a", "found_b"))
    summed = pairs.join(left, "a").join(right, ["b", "part"]).groupBy("a", "b", "n_a", "n_b").agg(F.sum(overlap).alias("both"))
    return summed.where(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def _sketches(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(rows, SKETCH_BITS // 64)


def _plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Leave out pairs (a, b, n_a, n_b) whose sketches already differ in more places than linked sets can."""

    def run(batches):
        for batch in batches:
            n = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            a, b = (_sketches(batch.column(c), len(n)) for c in ("sketch_a", "sketch_b"))
            apart = np.bitwise_count(a ^ b).sum(1, dtype=np.int64)
            yield batch.filter(pa.array(apart * (100 + percent) <= (100 - percent) * n)).select(["a", "b", "n_a", "n_b"])

    for side in "ab":
        pairs = pairs.join(sketches.select(F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    return pairs.mapInArrow(run, "a long, b long, n_a long, n_b long")


def _possible_pairs(shared: DataFrame, percent: int, at_once: int = 1 << 16) -> DataFrame:
    """Pairs of different groups that share a key and that sizes and sketches don't rule out.

    shared has key, members (how many nodes have it), node, component, n and
    sketch. Small keys are dealt into lots of about `at_once` rows. Large keys
    are cut into blocks, and each task compares two blocks.
    """
    lots = 1 + shared.count() // at_once
    cut = shared.withColumn("blocks", F.ceil(F.col("members") / GROUP_BLOCK).cast("int"))
    cut = cut.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    cut = cut.withColumn("lot", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("key"), F.lit(lots))).otherwise(F.col("key")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = cut.withColumn("other", other).withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def compare(table: pa.Table) -> pa.Table:
        one_block = table.column("low")[0].as_py() == table.column("high")[0].as_py()
        order = np.lexsort((table.column("n").to_numpy(), table.column("key").to_numpy()))
        key, node, group, n, own = (table.column(c).to_numpy()[order] for c in ("key", "node", "component", "n", "own"))
        sketch = _sketches(table.column("sketch"), len(order))[order]
        # By key and size: the larger partners of a row follow it directly.
        place = np.cumsum(np.diff(key, prepend=key[0]) != 0) << 40
        partners = np.searchsorted(place + n, place + n * 100 // percent, "right") - np.arange(len(n)) - 1
        before = np.concatenate([[0], np.cumsum(partners)])
        found, first = [np.zeros((2, 0), int)], 0
        while first < len(n):
            last = max(first + 1, int(np.searchsorted(before, before[first] + PAIRS_AT_ONCE, "right")) - 1)
            i = np.repeat(np.arange(first, last), partners[first:last])
            j = i + 1 + np.arange(len(i)) + before[first] - before[i]
            use = (group[i] != group[j]) & (one_block | (own[i] != own[j]))
            i, j = i[use], j[use]
            apart = np.bitwise_count(sketch[i] ^ sketch[j]).sum(1, dtype=np.int64)
            use = apart * (100 + percent) <= (100 - percent) * (n[i] + n[j])
            found.append(np.stack([i[use], j[use]]))
            first = last
        i, j = np.concatenate(found, 1)
        i, j = np.where(node[i] < node[j], i, j), np.where(node[i] < node[j], j, i)
        return pa.table({"a": node[i], "b": node[j], "n_a": n[i], "n_b": n[j]})

    columns = dealt.select("lot", "low", "high", "key", "own", "node", "component", "n", "sketch")
    return columns.groupBy("lot", "low", "high").applyInArrow(compare, "a long, b long, n_a long, n_b long").distinct()


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id that links reach from the document.

    Words are compared without regard to the case of A to Z. Documents without
    words are linked with nothing. Ids are whole numbers and should be unique.
    """
    scratch = Scratch(docs.sparkSession)
    rows = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    fields = "n long, h1 long, h2 long, sketch binary, slice array<long>"
    sets = scratch.save(per_document(rows, lambda b, _: describe_sets(b, size, percent), fields), "sets")
    nodes = scratch.save(_may_link(sets, percent), "nodes")
    kept = nodes.select(F.col("node").alias("doc_id"))
    sketches = scratch.save(_among(sets.select("doc_id", "sketch"), kept).withColumnRenamed("doc_id", "node"), "sketches")
    described = scratch.save(sets.select("doc_id", "n", "h1", "h2"), "described")
    scratch.drop(sets)

    def keys(block, batch):
        doc, key, n = fragment_keys(block, size, percent)
        return [key, batch.column(0).to_numpy()[doc], n]

    texts = scratch.save(_among(rows, kept), "texts")
    fragments = scratch.save(per_entry(texts, keys, "key long, node long, n long", size=SMALL_BLOCK), "fragments")
    counted = fragments.withColumn("members", F.count("*").over(Window.partitionBy("key"))).where("members > 1")
    # A few other documents' texts came along. Their fragments are left out here, where rows are short and few.
    shared = scratch.save(counted.join(nodes.select("node"), "node"), "shared")
    scratch.drop(fragments)

    def parts(block, batch):
        doc, found = ngram_sets(block, size)
        cell = doc * PARTS + (found >> np.uint64(61)).astype(np.int64)
        at = np.flatnonzero(np.diff(cell, prepend=-1))
        lists = pa.ListArray.from_arrays(pa.array(np.append(at, len(found)), pa.int32()), pa.array(found.view(np.int64)))
        return [batch.column(0).to_numpy()[cell[at] // PARTS], cell[at] % PARTS, lists]

    def linked(pairs: DataFrame) -> DataFrame:
        # Few texts are in a plausible pair, and only theirs are cut up.
        pairs = scratch.save(pairs, "pairs")
        wanted = scratch.save(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
        cut = scratch.save(per_entry(_among(texts, wanted), parts, "node long, part long, found array<long>", size=SMALL_BLOCK), "parts")
        links = scratch.save(_linked(pairs, cut, percent), "links")
        scratch.drop(pairs, wanted, cut)
        return links

    # The node that shares most is the centre of each key's nodes: in a group of edited copies, the original.
    weighed = shared.join(shared.groupBy("node").agg(F.sum("members").alias("weight")), "node")
    centre = weighed.groupBy("key").agg(F.max(F.struct("weight", "node", "n")).alias("c"))
    star = shared.join(centre, "key").where("node <> c.node").select(
        F.col("c.node").alias("a"), F.col("node").alias("b"), F.col("c.n").alias("n_a"), F.col("n").alias("n_b")
    )
    alike = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    links = linked(_plausible(star.where(alike).distinct(), sketches, percent))
    groups = components(links, scratch)

    grouped = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    spread = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    apart = scratch.save(grouped.join(spread.select("key"), "key").join(sketches, "node"), "apart")
    more = linked(_possible_pairs(apart, percent))
    groups = components(links.unionByName(more), scratch)

    # Documents of one set, the node's own among them, have the same hashes.
    named = groups.join(described.withColumnRenamed("doc_id", "node"), "node").select("h1", "h2", "n", "component")
    same = described.where("n > 0").groupBy("h1", "h2", "n").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    same = same.join(named, ["h1", "h2", "n"], "left").where("copies > 1 or component is not null")
    same = same.select("h1", "h2", "n", F.coalesce("component", "node").alias("component_id"))
    result = described.join(same, ["h1", "h2", "n"], "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    return scratch.finish(result, "groups")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles overlap by at least 90 %."""
    return similar_groups(read_table(spark, folder, "documents"), size=3, percent=90)
