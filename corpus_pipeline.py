"""From raw documents to packed training sequences, in five steps over whole tables.

Each stage takes (spark, docs, folder) and all documents that the stage before
it kept. The stages that choose or shorten documents return the same columns as
they got; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm import decontaminate, jaccard_join, packing, quality_rules, repeated_passages
from tableprep.llm.frames import free_name
from tableprep.llm.tokenize import read_tokenizer, tokenizer_path
from tableprep.sources.tables import read_table
from tableprep.workspace import saved


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id isn't listed; rows without an id stay.

    The list is stored first. Spark then knows its size, and needn't move the texts for a short one.
    """
    return docs.join(saved(ids.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the count rules or their language's perplexity band."""
    measured = saved(quality_rules.measure(docs, quality_rules.fit_models(docs)), "quality")
    return _without(docs, quality_rules.judge(measured).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 80 % of their 5-word shingles, directly or in a chain, keep the one with the smallest id."""
    return _without(docs, jaccard_join.similar_groups(docs, size=5, percent=80).where("component_id <> doc_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document has; drop documents of which nothing is left.

    White space and line ends around the cuts stay as they were.
    """
    kept = free_name(docs, "kept")
    cut = repeated_passages.without_repeats(docs, joined=False).where("n_removed > 0")
    cut = saved(cut.select("doc_id", F.col("kept").alias(kept)), "cut")
    joined = docs.join(cut, "doc_id", "left").where(F.col(kept).isNull() | F.col(kept).rlike("[^\\x20\\x09-\\x0D]"))
    new = {"text": F.coalesce(kept, "text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(F.length(kept), "n_chars").cast(docs.schema["n_chars"].dataType)
    return joined.withColumns(new).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, decontaminate.leaks(docs, read_table(spark, folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2048 ids."""
    return packing.pack(docs, read_tokenizer(tokenizer_path("byte_bpe_50k.json")), end_id=1)


STAGES = [
    ("quality rules", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
