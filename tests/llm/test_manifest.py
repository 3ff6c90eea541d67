"""The Merkle manifest against trees built in one piece."""

from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from tableprep.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, rank string, tree long"


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def _tree(nodes):
    """Root, and for each leaf the (left, right) siblings on its way there."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, mine in enumerate(members):
            begin = i - i % 3
            for leaf in mine:
                paths[leaf].append(("".join(nodes[begin:i]), "".join(nodes[i + 1 : begin + 3])))
        members = [sum(members[i : i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [_digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def _rows():
    """Made-up documents: one source larger than a block, one lone document, a null source and a null text."""
    rows = [(i, "large", "x", i, f"text {i}\nmore", "clash", i) for i in range(2 * manifest.BLOCK + 1)]
    rows += [(-1 - i, None, None, None, None if i else "é\n", "clash", i) for i in range(5)]
    return [*rows, (99_999, "", "x", 0, "", None, None), (99_998, "lone", "x", 3, "a\nb", None, None)]


def test_every_address_is_used_once():
    for levels in range(1, 8):
        found = [manifest.address(d, np.arange(3**d), levels) for d in range(levels)]
        assert sorted(np.concatenate(found)) == list(range(manifest.nodes_in(levels)))


def test_copy_is_checked_as_by_whole_trees(spark):
    rows, sources = _rows(), {}
    for row in sorted(rows):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([_leaf(r) for r in sources[s]]) for s in names]
    root, upper = _tree([t[0] for t in trees])
    expected = {}
    for name, (subroot, paths), above in zip(names, trees, upper, strict=True):
        for row, path in zip(sources[name], paths, strict=True):
            folded = _leaf((*row[:4], row[4] and row[4].replace("\n", "")))
            for left, right in path + above:
                folded = _digest(left, folded, right)
            proof = _digest(*[part for pair in path + above for part in pair])
            expected[row[0]] = (_leaf(row), subroot, root, proof, folded, folded == root)

    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    damaged = docs.withColumn("text", F.replace("text", F.lit("\n"), F.lit("")))
    got = manifest.check_copy(manifest.build_manifest(docs), damaged).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected
    assert len(got) == len(rows) and {r.verified for r in got} == {True, False}


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a", None, 1, "x", None, None)] * 3 + [(1, "a", None, 1, "y", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    built = manifest.build_manifest(docs)
    assert [r.verified for r in manifest.check_copy(built, docs).collect()] == [True] * 4
    assert manifest.check_copy(built, docs.limit(0)).count() == 0
    assert manifest.check_copy(manifest.build_manifest(docs.limit(0)), docs).count() == 0
