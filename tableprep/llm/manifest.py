"""A Merkle manifest of a document table, and the check of a later copy against it.

Each document is a leaf. The documents of one source, by id, form a tree in which
every three neighbours become their common digest, until one is left. The roots
of all sources, by name, form the top tree in the same way.

A tree of any size is stored as aligned blocks of six levels. Within a block the
nodes lie in van Emde Boas order: the upper half of the levels first, then each
lower subtree in one piece, split in half again and again. Where a node lies
follows from its depth and number alone, so parents and siblings are found
without pointers, and those on one path mostly lie close together. The roots of
the blocks are the leaves of the next layer of blocks.

A digest is the lowercase hex SHA-256 of its inputs, joined.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.workspace import saved

FAN, HEIGHT = 3, 6
BLOCK = FAN**HEIGHT
TOP = "top"
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def nodes_in(levels: int) -> int:
    return (FAN**levels - 1) // (FAN - 1)


def address(depth: int, number: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes of this depth and these numbers lie in a tree of so many levels."""
    if levels == 1:
        return np.zeros_like(number)
    upper = levels // 2
    if depth < upper:
        return address(depth, number, upper)
    within = FAN ** (depth - upper)
    lower = levels - upper
    return nodes_in(upper) + number // within * nodes_in(lower) + address(depth - upper, number % within, lower)


def height_of(total: int) -> int:
    """Levels above the leaves of a block, in a tree whose layer has `total` nodes."""
    height = 0
    while height < HEIGHT and FAN**height < total:
        height += 1
    return height


def build_block(leaves: list[str], height: int) -> bytes:
    """All digests of a block, 32 bytes each, in van Emde Boas order."""
    stored = np.zeros((nodes_in(height + 1), 32), np.uint8)
    for depth in range(height, -1, -1):
        raw = np.frombuffer(bytes.fromhex("".join(leaves)), np.uint8).reshape(-1, 32)
        stored[address(depth, np.arange(len(leaves)), height + 1)] = raw
        if depth:
            leaves = [digest(*leaves[i : i + FAN]) for i in range(0, len(leaves), FAN)]
    return stored.tobytes()


class StoredBlock:
    """Digests and sibling paths of a stored block with n leaves."""

    def __init__(self, nodes: bytes, n: int, height: int) -> None:
        stored = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
        self.levels: list[list[str]] = []
        for depth in range(height, -1, -1):
            text = stored[address(depth, np.arange(n), height + 1)].tobytes().hex()
            self.levels.append([text[i : i + 64] for i in range(0, len(text), 64)])
            n = -(-n // FAN)

    def path(self, leaf: int) -> tuple[list[str], list[str]]:
        """For each level below the block's root, the siblings to the left and those to the right, joined."""
        left, right = [], []
        for level in self.levels[:-1]:
            begin = leaf - leaf % FAN
            left.append("".join(level[begin:leaf]))
            right.append("".join(level[leaf + 1 : begin + FAN]))
            leaf //= FAN
        return left, right


def leaf_digest(columns: tuple[str, ...] = COLUMNS) -> Column:
    """Digest of a row: each value as its number of UTF-8 bytes, a colon and its text; a null is a hyphen."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add rank (from 0, within column tree) and total, without bringing a tree into one task.

    The rows are sorted across all tasks and stored with their position. The few
    counts for each tree and task then say how many rows come before.
    """
    by = ["tree", *order]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id())
    placed = saved(placed, "leaves").withColumn("task", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    counts = placed.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = saved(counts.select("tree", "task", "first", earlier.alias("earlier"), F.sum("n").over(tree).alias("total")), "counts")
    joined = placed.join(counts, ["tree", "task"]).withColumn("rank", F.col("at") - F.col("first") + F.col("earlier"))
    return joined.select(*rows.columns, "rank", "total")


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """Blocks over the nodes (tree, rank, total, digest), then over the roots of those blocks, until each tree has one."""
    schema = "tree string, block long, total long, n long, height long, nodes binary, root string"

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        total = table.column("total")[0].as_py()
        height = height_of(total)
        leaves = table.sort_by("rank").column("digest").to_pylist()
        stored = build_block(leaves, height)
        row = {"tree": key[0].as_py(), "block": key[1].as_py(), "total": total, "n": len(leaves), "height": height, "nodes": stored, "root": stored[:32].hex()}
        return pa.Table.from_pylist([row])

    layers = []
    while True:
        dealt = nodes.select("tree", F.expr(f"rank div {BLOCK}").alias("block"), "rank", "total", "digest")
        layers.append(saved(dealt.groupBy("tree", "block").applyInArrow(build, schema), "blocks"))
        if (layers[-1].agg(F.max("total")).first()[0] or 0) <= BLOCK:
            return layers
        nodes = layers[-1].select("tree", F.col("block").alias("rank"), F.ceil(F.col("total") / BLOCK).alias("total"), F.col("root").alias("digest"))


def _paths(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Give the blocks of the lowest layer the siblings above them: left and right, level by level.

    above has them for the root of each tree (tree, subroot, top, left, right).
    """
    above = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(layers[1:]):
        above = _below(blocks.join(above, ["tree", "block"])).withColumnRenamed("rank", "block")
    return layers[0].join(above, ["tree", "block"])


def _below(blocks: DataFrame) -> DataFrame:
    """Siblings from each leaf of the blocks up to the top root."""
    names = ["tree", "rank", "subroot", "top", "left", "right"]

    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                (row,) = batch.slice(i, 1).to_pylist()
                block, rows = StoredBlock(row["nodes"], row["n"], row["height"]), []
                for leaf in range(row["n"]):
                    left, right = block.path(leaf)
                    rows.append((row["tree"], row["block"] * BLOCK + leaf, row["subroot"], row["top"], left + row["left"], right + row["right"]))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    text = pa.list_(pa.string())
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), text, text]
    return blocks.mapInArrow(run, "tree string, rank long, subroot string, top string, left array<string>, right array<string>")


@dataclass
class Manifest:
    """leaves: id, copy, tree, rank and digest of each document; blocks: the stored trees with the siblings above them."""

    leaves: DataFrame
    blocks: DataFrame
    id: str
    columns: tuple[str, ...]


def _copies(rows: DataFrame) -> DataFrame:
    """Tell rows with the same id apart by the order of their digests."""
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("id").orderBy("digest")))


def build_manifest(docs: DataFrame, columns: tuple[str, ...] = COLUMNS, id: str = "doc_id", source: str = "source") -> Manifest:
    """Digest all documents, and build a tree for each source and one over the sources.

    A null source is one of its own and comes first. A source with one document
    has its leaf as root. Rows with equal ids all take part, in the order of
    their digests. An empty table has an empty manifest.
    """
    # '' stands for null and sorts before every name, which gets a mark in front.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    leaves = docs.select(F.col(id).cast("long").alias("id"), tree.alias("tree"), leaf_digest(columns).alias("digest"))
    leaves = _numbered(leaves, ["id", "digest"])
    layers = _layers(leaves)
    roots = layers[-1].select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    roots = _numbered(roots, ["name"])
    upper = _layers(roots)
    none = F.array().cast("array<string>")
    start = upper[-1].select("tree", F.lit("").alias("subroot"), F.col("root").alias("top"), none.alias("left"), none.alias("right"))
    found = _below(_paths(upper, start)).drop("tree", "subroot").join(roots.select("rank", "name", F.col("digest").alias("subroot")), "rank")
    above = found.select(F.col("name").alias("tree"), "subroot", "top", "left", "right")
    return Manifest(leaves, saved(_paths(layers, above), "manifest"), id, columns)


def check_copy(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Compare a copy of the documents with the manifest, one row for each document of the manifest that the copy has.

    leaf, subroot and root are those of the manifest, and proof_sha256 is the
    digest of the siblings on the way from leaf to root. folded_root is what the
    copy's row and these siblings give; verified says whether it is the root.
    Rows with equal ids are matched in the order of their digests.
    """
    now = _copies(docs.select(F.col(manifest.id).cast("long").alias("id"), leaf_digest(manifest.columns).alias("digest")))
    known = _copies(manifest.leaves.select("id", "tree", "rank", "digest"))
    received = known.join(now.withColumnRenamed("digest", "now"), ["id", "copy"])
    received = received.select("tree", F.expr(f"rank div {BLOCK}").alias("block"), F.expr(f"rank % {BLOCK}").alias("leaf"), "id", "digest", "now")
    names = [manifest.id, "leaf", "subroot", "root", "proof_sha256", "folded_root"]

    def fold(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        found = []
        for stored in blocks.to_pylist():
            block = StoredBlock(stored["nodes"], stored["n"], stored["height"])
            for leaf, id, before, now in zip(*(rows.column(c).to_pylist() for c in ("leaf", "id", "digest", "now")), strict=True):
                left, right = block.path(leaf)
                left, right = left + stored["left"], right + stored["right"]
                proof = digest(*[part for pair in zip(left, right, strict=True) for part in pair])
                for a, b in zip(left, right, strict=True):
                    # A node without siblings still rises by a digest of its own, unless it is the only one of its tree.
                    now = digest(a, now, b)
                found.append((id, before, stored["subroot"], stored["top"], proof, now))
        columns = zip(*found, strict=True) if found else [[]] * 6
        types = [pa.int64()] + [pa.string()] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    schema = f"`{manifest.id}` long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    grouped = received.groupBy("tree", "block").cogroup(manifest.blocks.drop("root").groupBy("tree", "block"))
    return grouped.applyInArrow(fold, schema).withColumn("verified", F.col("folded_root") == F.col("root"))
