"""Operators on the lines table (``file_path, line_no, value, ...``).

The loader's rules:

* the first line of every file (line_no 1) is skipped by position, whatever it
  holds, so a headerless file loses a data row and a repeated header loads;
* every other line is split on every comma, quotes meaning nothing;
* a line with fewer than three fields (a blank line gives one) is rejected
  with reason ``too_few_fields``;
* fields 1 to 3 become the target's columns, stripped at both ends of the 29
  white-space code points; later fields are dropped and '' stays ''.

All of it is per-row, so a load is one stage: scan, filter, project, write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions.text import split_fields, strip_whitespace

TOO_FEW_FIELDS = "too_few_fields"
DEFAULT_COLUMNS = ("id", "name", "value")


def skip_first_lines(lines: DataFrame, skip: int = 1) -> DataFrame:
    """Drop the first ``skip`` lines of every file, by position only."""
    return lines.where(F.col("line_no") > skip)


def split_trim(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Every field of every line, each stripped, with the field count."""
    fields = split_fields("value", sep)
    return lines.select(
        "file_path",
        "line_no",
        F.transform(fields, lambda x: strip_whitespace(x)).alias("fields"),
        F.size(fields).alias("n_fields"),
    )


def parse_delimited(
    lines: DataFrame,
    columns: tuple[str, ...] | list[str] = DEFAULT_COLUMNS,
    sep: str = ",",
    keep: tuple[str, ...] | list[str] = ("file_path", "line_no"),
) -> DataFrame:
    """Lines with at least ``len(columns)`` fields, as named, stripped strings.

    ``keep`` lists input columns carried in front of the parsed ones.
    """
    fields = split_fields("value", sep)
    n = len(columns)
    return lines.where(F.size(fields) >= n).select(
        *keep,
        *[strip_whitespace(F.get(fields, i)).alias(name) for i, name in enumerate(columns)],
    )


def reject_malformed(
    lines: DataFrame,
    n_fields: int = 3,
    sep: str = ",",
    reason_column: str = "error",
) -> DataFrame:
    """The complement of ``parse_delimited``: lines with too few fields."""
    return lines.where(F.size(split_fields("value", sep)) < n_fields).select(
        "file_path", "line_no", "value", F.lit(TOO_FEW_FIELDS).alias(reason_column)
    )


def field_records(lines: DataFrame, sep: str = ",") -> DataFrame:
    """One row per field of every line, 1-based position, unstripped."""
    return lines.select(
        "file_path",
        "line_no",
        F.posexplode(split_fields("value", sep)).alias("pos", "field"),
    ).select("file_path", "line_no", (F.col("pos") + 1).cast("int").alias("position"), "field")


def accepted_rows(
    lines: DataFrame,
    columns: tuple[str, ...] | list[str] = DEFAULT_COLUMNS,
    keep: tuple[str, ...] | list[str] = (),
    sep: str = ",",
) -> DataFrame:
    """The rows a load appends: first lines skipped, short lines set aside."""
    return parse_delimited(skip_first_lines(lines), columns, sep, keep)


def rejected_lines(lines: DataFrame, n_fields: int = 3, sep: str = ",") -> DataFrame:
    """The lines a load sets aside, with ``reason``."""
    return reject_malformed(skip_first_lines(lines), n_fields, sep, reason_column="reason")


def line_status(lines: DataFrame, n_fields: int = 3, sep: str = ",") -> DataFrame:
    """Add ``status``: 'skipped', 'loaded' or 'rejected' for every line."""
    return lines.withColumn(
        "status",
        F.when(F.col("line_no") == 1, F.lit("skipped"))
        .when(F.size(split_fields("value", sep)) >= n_fields, F.lit("loaded"))
        .otherwise(F.lit("rejected")),
    )
