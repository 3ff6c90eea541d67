"""Typed loads: a declared schema turns parsed text fields into typed columns.

A schema is a list of ``(column_name, column_type, mode)`` in field order, with
types ``STRING``, ``INTEGER`` (64-bit) and ``FLOAT`` (double) and modes
``REQUIRED`` or ``NULLABLE``. It can be read from a table of declared columns
(``table_name, position, column_name, column_type, mode``).

An empty numeric field is null. Other text must match the type exactly
(ASCII digits, an optional sign, a point and an exponent for FLOAT) or the
whole line is rejected, with the reason of the first field that fails.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tableprep.functions.numbers import is_decimal_text, is_int64_text
from tableprep.functions.text import split_fields, strip_whitespace
from tableprep.operators.lines import TOO_FEW_FIELDS, skip_first_lines

SPARK_TYPES = {"STRING": StringType(), "INTEGER": LongType(), "FLOAT": DoubleType()}
BAD_REASON = {"INTEGER": "bad_integer", "FLOAT": "bad_float"}


@dataclass(frozen=True)
class Column:
    name: str
    type: str = "STRING"
    mode: str = "NULLABLE"

    @property
    def required(self) -> bool:
        return self.mode.upper() == "REQUIRED"


def declared_schema(declared: DataFrame, table: str) -> list[Column]:
    """Read one table's declared columns, ordered by position.

    The declaration is a handful of rows of metadata, read to the driver to
    build the plan; the data itself never is.
    """
    rows = (
        declared.where(F.col("table_name") == table)
        .select("position", "column_name", "column_type", "mode")
        .distinct()
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise ValueError(f"no declared columns for table {table}")
    return [Column(r.column_name, r.column_type.upper(), r.mode.upper()) for r in rows]


def _typed(field, col: Column):
    """(value, ok) for one stripped text field."""
    if col.type == "STRING":
        return field, F.lit(True)
    if col.type == "INTEGER":
        return F.when(field != "", field.try_cast("bigint")), (field == "") | is_int64_text(field)
    if col.type == "FLOAT":
        return F.when(field != "", field.try_cast("double")), (field == "") | is_decimal_text(field)
    raise ValueError(f"unknown column type {col.type}")


def typed_load(
    lines: DataFrame,
    columns: list[Column],
    sep: str = ",",
    keep: tuple[str, ...] = ("file_path", "line_no", "value"),
) -> DataFrame:
    """Classify every non-first line: ``reason`` is null for accepted lines.

    Returns ``keep`` columns, the typed target columns as the struct ``typed``
    (a target may have a column named like one of the line's) and ``reason``;
    use ``accepted`` and ``rejected`` to take either side.
    """
    fields = split_fields("value", sep)
    parsed = skip_first_lines(lines).select(
        *keep,
        F.size(fields).alias("_n"),
        *[strip_whitespace(F.get(fields, i)).alias(f"_f{i}") for i in range(len(columns))],
    )
    reason = F.when(F.col("_n") < len(columns), F.lit(TOO_FEW_FIELDS))
    values = []
    for i, col in enumerate(columns):
        value, ok = _typed(F.col(f"_f{i}"), col)
        if col.type in BAD_REASON:
            reason = reason.when(~ok, F.lit(BAD_REASON[col.type]))
        values.append(value.alias(col.name))
    return parsed.select(*keep, F.struct(*values).alias("typed"), reason.alias("reason"))


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select("typed.*")


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "value", "reason"
    )


def required_violations(df: DataFrame, required: list[str], key: str = "id") -> DataFrame:
    """One row per (row, required column) whose value is null: ``key, column_name``.

    An empty string is a value, not null. Repeated rows repeat.
    """
    checks = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return df.select(key, F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("column_name"))


def column_errors(lines: DataFrame, columns: list[Column], sep: str = ",") -> DataFrame:
    """Per declared column: how many non-first lines would fail it, and how.

    For each column, in field order: ``lines`` checked, ``missing`` (the line
    has too few fields to reach the column), ``bad_value`` (the field is there
    but its text does not match the type) and ``required_null`` (a REQUIRED
    numeric column whose field is empty, so its value would be null). Unlike
    the load's single first reason, every column is judged on every line.

    One pass with a global aggregate: each task keeps a few counters, so the
    shuffle carries one row per task, whatever the input size.
    """
    fields = split_fields("value", sep)
    parsed = skip_first_lines(lines).select(
        F.size(fields).alias("_n"),
        *[strip_whitespace(F.get(fields, i)).alias(f"_f{i}") for i in range(len(columns))],
    )
    aggs = [F.count(F.lit(1)).alias("_lines")]
    for i, col in enumerate(columns):
        field = F.col(f"_f{i}")
        present = F.col("_n") > i
        _, ok = _typed(field, col)
        empty_required = F.lit(col.required and col.type != "STRING") & (field == "")
        aggs += [
            F.count_if(~present).alias(f"_m{i}"),
            F.count_if(present & ~ok).alias(f"_b{i}"),
            F.count_if(present & empty_required).alias(f"_r{i}"),
        ]
    per_column = [
        F.struct(
            F.lit(i + 1).alias("field_no"),
            F.lit(col.name).alias("column_name"),
            F.lit(col.type).alias("column_type"),
            F.lit(col.mode).alias("mode"),
            F.col("_lines").alias("lines"),
            F.col(f"_m{i}").alias("missing"),
            F.col(f"_b{i}").alias("bad_value"),
            F.col(f"_r{i}").alias("required_null"),
        )
        for i, col in enumerate(columns)
    ]
    return parsed.agg(*aggs).select(F.inline(F.array(*per_column)))
