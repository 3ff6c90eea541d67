"""Read delimited lines by their quotes, where the plain load splits at every comma.

A separator splits unless it stands inside a pair of double quotes. Lines that
commas cut into too few fields are cut at semicolons instead. In a line with an
odd number of quotes, one has no partner, so quotes mean nothing there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.text import split_fields, strip_whitespace
from tableprep.operators.lines import DEFAULT_COLUMNS, TOO_FEW_FIELDS, skip_first_lines


def split_quoted(value: Column, paired: Column, sep: str = ",") -> Column:
    """All fields of a line, quotes included; ``paired`` tells whether its quotes come in pairs."""
    # Possessive repeats never go back, so long fields take linear time and no stack.
    field = f'{sep}((?:[^"{sep}]++|"[^"]*+")*+)'
    return F.when(paired, F.regexp_extract_all(F.concat(F.lit(sep), value), F.lit(field), F.lit(1))).otherwise(split_fields(value, sep))


def unquoted(field: Column) -> Column:
    """The text inside a quoted field, with doubled quotes as one; any other field as it is."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def reread_lines(lines: DataFrame, columns: tuple[str, ...] = DEFAULT_COLUMNS) -> DataFrame:
    """Every line but the first of its file: ``file_path, line_no, line``, the named columns, ``change`` and ``reason``.

    ``change`` compares with the plain load: 'recovered' if that rejects the
    line, 'corrected' if it loads other values, else 'none'. ``reason`` is null
    unless the line still has too few fields.
    """
    n, line = len(columns), F.col("value")
    paired = F.length(F.replace(line, F.lit('"'), F.lit(""))) % 2 == F.length(line) % 2
    split = skip_first_lines(lines).select(
        "file_path", "line_no", line.alias("line"), paired.alias("_paired"), split_fields(line).alias("_plain"), split_quoted(line, paired).alias("_commas")
    )
    fields = F.when(F.size("_commas") >= n, F.col("_commas")).otherwise(split_quoted(F.col("line"), F.col("_paired"), ";"))
    split = split.withColumn("_fields", fields)
    stripped = [strip_whitespace(F.get("_fields", i)) for i in range(n)]
    split = split.select("*", *[F.when(F.col("_paired"), unquoted(f)).otherwise(f).alias(f"_{i}") for i, f in enumerate(stripped)])
    same = F.lit(True)
    for i in range(n):
        same &= F.col(f"_{i}") == strip_whitespace(F.get("_plain", i))
    return split.select(
        "file_path",
        "line_no",
        "line",
        *[F.col(f"_{i}").alias(name) for i, name in enumerate(columns)],
        F.when(F.size("_plain") < n, "recovered").when(same, "none").otherwise("corrected").alias("change"),
        F.when(F.size("_fields") < n, TOO_FEW_FIELDS).alias("reason"),
    )
