"""Column functions: text splitting and stripping, the phone mask, generators."""

from tableprep.functions.text import (
    WHITESPACE,
    drop_trailing_cr,
    folder_of,
    split_fields,
    strip_whitespace,
)
from tableprep.functions.masking import (
    MASK_STARS,
    mask_outcome,
    mask_phone,
)
from tableprep.functions.numbers import is_decimal_text, is_int64_text
from tableprep.functions.generate import concat_template, random_phone

__all__ = [
    "WHITESPACE",
    "drop_trailing_cr",
    "folder_of",
    "split_fields",
    "strip_whitespace",
    "MASK_STARS",
    "mask_outcome",
    "mask_phone",
    "is_decimal_text",
    "is_int64_text",
    "concat_template",
    "random_phone",
]
