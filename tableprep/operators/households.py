"""Groups of contacts that shared phone numbers connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.operators.components import components


def households(contacts: DataFrame, id: str = "id", phone: str = "phone_number", digits: int = 10) -> DataFrame:
    """id, household_id (the smallest id of the household) and members, one row for each distinct id.

    Two ids belong together when the last ``digits`` ASCII digits of a phone of
    theirs are equal, or when a chain of such ids connects them. Phones with
    fewer digits connect nobody.

    Every number hangs its ids on the smallest one, so a number that very many
    ids share gives one link for each of them.
    """
    number = F.regexp_replace(phone, "[^0-9]", "")
    phones = contacts.select(F.col(id).alias("id"), F.when(F.length(number) >= digits, F.right(number, F.lit(digits))).alias("phone"))
    least = phones.where("phone is not null").groupBy("phone").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    edges = phones.join(least, "phone").where("id > first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    groups = components(edges)
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    grouped = groups.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("household_id"), "members")
    return phones.select("id").distinct().join(grouped, "id", "left").select(
        "id", F.coalesce("household_id", "id").alias("household_id"), F.coalesce("members", F.lit(1)).alias("members")
    )
