r"""Validation of numeric text before a typed load.

Spark's casts accept forms a strict loader should reject (leading white space,
'1.5d'), so numbers are matched against a pattern first and cast afterwards.
Patterns end in ``\z``: Java's ``$`` also matches before a final line end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# An optional sign, digits with at most one point and at least one digit, and an
# optional exponent: e or E, an optional sign and digits.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_int64_text(c: Column) -> Column:
    """True when the text is a whole number within the signed 64-bit range."""
    return c.rlike(INT_PATTERN) & c.try_cast("bigint").isNotNull()


def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_PATTERN)
