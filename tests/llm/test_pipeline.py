"""The corpus pipeline, stage by stage, on made-up documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(random, n):
    """Made-up sentences of an invented language."""
    words = [f"{a}{b}{c}" for a in ("ka", "to", "mi", "re", "su") for b in ("lun", "dar", "sif", "vok") for c in ("", "a", "en", "is")]
    picked = random.choice(words, n)
    return "\n".join(" ".join(picked[i : i + 12]) + "." for i in range(0, n, 12))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    random = np.random.default_rng(11)
    texts = {i: _prose(random, 120) for i in range(60)}
    item = _prose(random, 25).replace("\n", " ")
    texts[60] = texts[0] + " more"  # a near copy
    texts[61] = "def f():\n    return 1\n\n" + texts[1][:400] + "\n" + _prose(random, 150)  # shares a passage with 1
    texts[62] = texts[2][:50] + "\n" + item + "\n" + _prose(random, 100)  # holds a benchmark item
    texts[63], texts[64], texts[65] = None, "", "||| ### " * 40
    rows = [(i, t, "n", "s", None if t is None else len(t)) for i, t in texts.items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def _run(stage, spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    kept = dict(pipeline.STAGES)[stage](spark, docs, corpus[0])
    assert kept.columns == docs.columns
    return {r.doc_id: r for r in kept.collect()}


def test_low_quality_goes(spark, corpus):
    kept = _run("quality rules", spark, corpus)
    assert not {63, 64, 65} & kept.keys() and len(kept) >= 58


def test_one_of_near_copies_stays(spark, corpus):
    assert _run("n-gram Jaccard join", spark, corpus).keys() == corpus[1].keys() - {60}


def test_repeated_passages_are_cut_out_of_the_text(spark, corpus):
    kept = _run("substring dedup", spark, corpus)
    assert kept[1].text == corpus[1][1]
    assert kept[61].text.startswith("def f():\n    return 1\n\n") and len(kept[61].text) < len(corpus[1][61]) - 300
    assert kept[61].n_chars == len(kept[61].text)


def test_leaked_benchmark_items_go(spark, corpus):
    assert _run("benchmark decontamination", spark, corpus).keys() == corpus[1].keys() - {62}


def test_run_packs_what_is_left(spark, corpus):
    packed = pipeline.run(spark, corpus[0])
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert {1, 2, 61} <= ids and not {60, 62, 63, 64, 65} & ids
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
