"""Replace phone numbers by generated ones that tell nothing but which were equal."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.generate import PHONE_LOW, PHONE_SPAN
from tableprep.workspace import Scratch


def last_ten_digits(phone: Column) -> Column:
    """The last ten ASCII digits as a number; null if there are fewer."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.right(digits, F.lit(10)).cast("bigint"))


def stand_in_numbers(phones: DataFrame, scratch: Scratch, column: str = "phone_number", span: int = PHONE_SPAN) -> DataFrame:
    """``column`` and ``stand_in``: for each distinct text a ten-digit number of its own that no given phone ends in.

    Null and '' get none. Numbers are drawn by a hash with a secret that is new
    for each call, so nobody can find a phone by trying all of them. Where two
    texts draw the same number the smaller one keeps it, and the rest draw again.
    ``span`` numbers from 1000000000 on are used; they must outnumber the phones.

    The result tells real phones, so drop it from ``scratch`` once it is used.
    """
    secret = secrets.token_hex(16)
    texts = phones.select(F.col(column).alias("_text")).where("_text <> ''").distinct()
    waiting = scratch.save(texts, "phones")
    taken = scratch.save(waiting.select(last_ten_digits(F.col("_text")).alias("_number")).where("_number IS NOT NULL").distinct(), "real")
    given, turn = [], 0
    while not waiting.isEmpty():
        digest = F.sha2(F.concat(F.lit(f"{secret}:{turn}:"), "_text"), 256)
        number = F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint"), F.lit(span)) + PHONE_LOW
        drawn = waiting.select("_text", number.alias("_number"))
        everyone = drawn.unionByName(taken.select(F.lit(None).cast("string").alias("_text"), "_number"))
        settled = everyone.groupBy("_number").agg(F.min("_text").alias("_text"), F.bool_or(F.isnull("_text")).alias("_taken"))
        given.append(scratch.save(settled.where("not _taken").select("_text", "_number"), f"given-{turn}"))
        waiting = scratch.save(waiting.join(given[-1], "_text", "left_anti"), f"waiting-{turn}")
        taken = taken.unionByName(given[-1].select("_number"))
        turn += 1
    found = waiting.select("_text", F.lit(None).cast("bigint").alias("_number"))
    for part in given:
        found = found.unionByName(part)
    return scratch.finish(found.select(F.col("_text").alias(column), F.col("_number").cast("string").alias("stand_in")), "stand-ins")


def with_stand_ins(df: DataFrame, numbers: DataFrame, column: str = "phone_number") -> DataFrame:
    """The rows with every phone replaced; null and '' stay, and such rows aren't moved."""
    has_phone = F.coalesce(F.col(column) != "", F.lit(False))
    replaced = df.where(has_phone).join(numbers, column).withColumn(column, F.col("stand_in")).select(*df.columns)
    return replaced.unionByName(df.where(~has_phone))
