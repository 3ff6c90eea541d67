"""Data layout: sampling, previews, repartitioning and caching."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli).

    With a seed the same input, partitioning and seed give the same rows.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows; print them with ``.show(n, truncate=False)``."""
    return df.limit(n)


def default_partitions(df: DataFrame, per_core: int = 2) -> int:
    return max(1, per_core * df.sparkSession.sparkContext.defaultParallelism)


def rebalance(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows evenly (round robin) over exactly ``partitions`` partitions."""
    return df.repartition(partitions or default_partitions(df))


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Persist ``df`` for the block and release it afterwards, even on error."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
