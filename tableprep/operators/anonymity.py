"""Release rows only in groups of at least k people, with less detail where people are few."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.workspace import Scratch


def _join(left: DataFrame, right: DataFrame, names: list[str], how: str = "inner") -> DataFrame:
    """Join on columns of the same names, null being equal to null."""
    other = {name: f"_of_{name}" for name in names}
    condition = F.lit(True)
    for name in names:
        condition &= F.col(name).eqNullSafe(F.col(other[name]))
    return left.join(right.withColumnsRenamed(other), condition, how).drop(*other.values())


def release_in_groups(df: DataFrame, keys: list[str], place: str, person: str, k: int = 5, detail: int = 5) -> tuple[DataFrame, int]:
    """(released rows with ``area`` and ``detail``, number of withheld rows).

    A row's area is the start of its ``place`` text, at most ``detail``
    characters. Rows that share keys and area are released if they stem from k
    or more people. The others try again with one character less, down to none.
    ``df`` must not have columns named area or detail.

    Rows with the same keys and finest area share their fate, so only one row
    for each of these cells and person is compared. After the first round
    the cells that are left have fewer than k people each.
    """
    scratch = Scratch(df.sparkSession)
    rows = df.withColumn("_cell", F.substring(F.coalesce(place, F.lit("")), 1, detail))
    cell = [*keys, "_cell"]
    left = scratch.save(rows.groupBy(*cell, F.col(person).alias("_person")).agg(F.count("*").alias("_rows")), "people")
    fates = []
    for n in range(detail, -1, -1):
        left = left.withColumn("_area", F.substring("_cell", 1, n))
        group = [*keys, "_area"]
        crowded = left.groupBy(*group).agg(F.count_distinct("_person").alias("_people")).where(F.col("_people") >= k)
        judged = _join(left, crowded, group, "left").withColumn("_out", F.isnotnull("_people")).drop("_people")
        judged = scratch.save(judged, f"detail-{n}")
        fates.append(judged.where("_out").select(*cell, F.col("_area").alias("area"), F.lit(n).alias("detail")).distinct())
        left = judged.where("not _out").drop("_out", "_area")
    withheld = left.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]
    fate = fates[0]
    for other in fates[1:]:
        fate = fate.unionByName(other)
    fate = scratch.finish(fate, "areas")
    return _join(rows, fate, cell).select(*df.columns, "area", "detail"), withheld
