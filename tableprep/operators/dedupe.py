"""Repeats, versions and latest-record selection.

Everything here aggregates in two steps so that a hot key never lands whole
in one task: exact copies collapse first (partial aggregation on the map side,
then a shuffle on all columns, which spreads a hot key's distinct rows), and
the per-key step again combines on the map side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cols(df: DataFrame, names=None):
    return [F.col(f"`{c}`") for c in (names or df.columns)]


def count_copies(df: DataFrame, alias: str = "copies") -> DataFrame:
    """One row per distinct row (nulls equal to nulls) with its multiplicity."""
    return df.groupBy(*_cols(df)).agg(F.count(F.lit(1)).alias(alias))


def key_versions(df: DataFrame, key: str) -> DataFrame:
    """Per key: ``rows`` (all rows) and ``versions`` (distinct rows)."""
    copies = count_copies(df, "_copies")
    return copies.groupBy(key).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions")
    )


def latest_by_key(
    df: DataFrame,
    key: str | list[str],
    order: list[str],
    versions: str | None = "versions",
    distinct_first: bool = True,
) -> DataFrame:
    """One row per key: the row with the largest ``order`` columns.

    Nulls in the ordering count as older than any value. With
    ``distinct_first``, exact copies are one row and ``versions`` counts the
    distinct rows of the key; otherwise it counts all rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    if distinct_first:
        df = df.dropDuplicates()
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                          F.struct(*_cols(df, rest)).alias("_row")))
    aggs = [best.alias("_best")]
    if versions:
        aggs.append(F.count(F.lit(1)).alias(versions))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_best._row.`{c}`").alias(c) for c in rest]
    if versions:
        cols.append(F.col(versions))
    return out.select(*cols).select(*[c for c in df.columns], *([versions] if versions else []))
