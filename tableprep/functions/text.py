"""Text functions for delimited lines.

All are native Column expressions, so they stay inside whole-stage code
generation. Spark's ``trim`` removes only spaces, and ``split`` takes a regular
expression, so both are wrapped here with the exact semantics the loader needs.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points that Python's str.strip() treats as white space, which the
# loader strips from both ends of every field: U+0009..U+000D, U+001C..U+0020,
# U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CODE_POINTS = (
    list(range(0x09, 0x0E))
    + list(range(0x1C, 0x21))
    + [0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str, chars: str = WHITESPACE) -> Column:
    """Remove every character of ``chars`` from both ends; inner text is kept."""
    return F.btrim(_col(c), F.lit(chars))


def split_fields(c: Column | str, sep: str = ",") -> Column:
    """Split on every occurrence of ``sep`` (a literal, not a pattern).

    Quotes mean nothing, empty and trailing empty fields are kept, and an empty
    string gives one empty field.
    """
    return F.split(_col(c), re.escape(sep), -1)


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one carriage return at the end, left by CRLF line ends."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def folder_of(path: Column | str, root: str = "incoming") -> Column:
    """The path segment after ``<root>/``: the folder that names a load target.

    Null when the path has no such segment.
    """
    seg = F.regexp_extract(_col(path), rf"(?:^|/){re.escape(root)}/([^/]+)/", 1)
    return F.when(seg != "", seg)
