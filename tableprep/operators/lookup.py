"""Joins of a large table to a small lookup table.

No join strategy is forced: Spark broadcasts a lookup whose size in bytes is
below its threshold, and otherwise shuffles both sides and splits skewed keys.
Contacts concentrate on a few keys (one region may hold a third of all rows),
which either way stays spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join ``df`` to ``lookup`` on shared column(s) ``on``.

    Null keys never match and a key listed twice in the lookup yields two
    rows. The key columns come first, then ``df``'s columns, then the lookup's.
    """
    return df.join(lookup, on, how)


def unmatched_keys(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` per key value with no equal key in ``lookup`` (null included).

    ``df`` is aggregated per key first (partial aggregation on the map side),
    so only one row per key reaches the anti-join.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    keys = lookup.select(key).distinct()
    return counts.join(keys, key, "left_anti")


def duplicate_keys(lookup: DataFrame, key: str, value: str) -> DataFrame:
    """Keys listed on two or more rows, with their row count and the distinct
    non-null values of ``value`` sorted by code point."""
    return (
        lookup.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set(value)).alias("names"))
        .where(F.col("rows") >= 2)
    )
