"""Column builders for synthetic contact data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PHONE_LOW = 1_000_000_000
PHONE_SPAN = 8_999_999_999


def concat_template(prefix: str, c: Column | str, suffix: str = "") -> Column:
    """prefix + text of the value + suffix, such as 'Person_7' or 'person_7@example.com'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit(prefix), c.cast("string"), F.lit(suffix))


def random_phone(key: Column | str | None = None, seed: int | None = None) -> Column:
    """A ten-digit number from PHONE_LOW to PHONE_LOW + PHONE_SPAN - 1, as text.

    Unseeded it draws from ``rand()``, which changes on every run. Seeded, it
    hashes '<seed>:<key>' with MD5, so the value depends only on the seed and
    the key, never on partitioning.
    """
    if seed is None:
        return (F.floor(F.rand() * PHONE_SPAN) + PHONE_LOW).cast("bigint").cast("string")
    if key is None:
        raise ValueError("a seeded phone needs a key column")
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    h = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    return (F.pmod(h, F.lit(PHONE_SPAN)) + PHONE_LOW).cast("string")
