"""The phone mask as a native Column expression.

Rule, first match wins:

* null, the empty string, or the number 0 gives null;
* a value shorter than ten characters (code points) is returned unchanged;
* anything else becomes its first character, eight ``*`` and its last
  character, so long values shrink to ten characters.

Nothing is trimmed or validated, and masking twice equals masking once. The
result is always a string. Spark's built-in ``mask`` replaces every digit and
``overlay`` keeps the length, so neither gives this rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

MASK_STARS = "********"
MASKED_LENGTH = 10
_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def _as_text(c: Column, dtype: DataType | None) -> tuple[Column, Column]:
    """The value as text, and the condition under which the mask gives null."""
    if dtype is None or isinstance(dtype, StringType):
        return c, c.isNull() | (c == "")
    if isinstance(dtype, _INTEGRAL):
        return c.cast("string"), c.isNull() | (c == 0)
    raise TypeError(f"the phone mask takes a string or integer column, not {dtype.simpleString()}")


def mask_phone(c: Column | str, dtype: DataType | None = None) -> Column:
    """Hide the middle of a phone number; see the module docstring for the rule.

    ``dtype`` is the column's type when it is not a string (an integer column is
    masked through its decimal text, and 0 counts as empty).
    """
    c = F.col(c) if isinstance(c, str) else c
    text, empty = _as_text(c, dtype)
    return (
        F.when(empty, F.lit(None).cast("string"))
        .when(F.length(text) < MASKED_LENGTH, text)
        .otherwise(F.concat(F.substring(text, 1, 1), F.lit(MASK_STARS), F.substring(text, -1, 1)))
    )


def mask_outcome(c: Column | str) -> Column:
    """How the mask treats a string value: 'nulled', 'kept_short' or 'masked'."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c.isNull() | (c == ""), F.lit("nulled"))
        .when(F.length(c) < MASKED_LENGTH, F.lit("kept_short"))
        .otherwise(F.lit("masked"))
    )


def is_masked_value(c: Column | str) -> Column:
    """True for a ten-character value with eight stars in positions 2 to 9."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.length(c) == MASKED_LENGTH) & (F.substring(c, 2, 8) == F.lit(MASK_STARS))


def mask_value(value):
    """The same rule on one Python value, for row-at-a-time user functions."""
    if value is None or value == "" or (isinstance(value, int) and not isinstance(value, bool) and value == 0):
        return None
    text = str(value)
    if len(text) < MASKED_LENGTH:
        return text
    return text[0] + MASK_STARS + text[-1]


# Characters a written phone number may carry besides digits.
PHONE_PUNCTUATION = " +-()."


def phone_shape(c: Column | str) -> Column:
    """How a phone value is written: 'empty' (null or ''), 'digits' (ASCII
    digits only), 'punctuated' (digits with any of space + - ( ) .) or 'other'."""
    c = F.col(c) if isinstance(c, str) else c
    punct = "".join("\\" + ch for ch in PHONE_PUNCTUATION)
    return (
        F.when(c.isNull() | (c == ""), F.lit("empty"))
        .when(c.rlike(r"^[0-9]+\z"), F.lit("digits"))
        .when(c.rlike(rf"^[0-9{punct}]+\z") & c.rlike("[0-9]"), F.lit("punctuated"))
        .otherwise(F.lit("other"))
    )


def length_bucket(c: Column | str) -> Column:
    """Length in code points, bucketed around the mask's ten-character limit:
    'none', '1-9', '10', '11-15' or '16+'."""
    c = F.col(c) if isinstance(c, str) else c
    n = F.length(c)
    return (
        F.when(c.isNull() | (n == 0), F.lit("none"))
        .when(n < MASKED_LENGTH, F.lit("1-9"))
        .when(n == MASKED_LENGTH, F.lit("10"))
        .when(n <= 15, F.lit("11-15"))
        .otherwise(F.lit("16+"))
    )
