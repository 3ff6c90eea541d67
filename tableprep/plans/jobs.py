"""End-to-end jobs: load landing lines into tables, mask and generate datasets.

Each job is one Spark application step that reads, transforms and writes;
none shuffles except where noted, so scan, transform and write form a single
stage with one output file per input split.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.generate import concat_template, random_phone
from tableprep.operators import lines as L
from tableprep.operators.layout import preview
from tableprep.operators.masking import PHONE_COLUMN, mask_if_present
from tableprep.operators.typed import Column, accepted, declared_schema, rejected, required_violations, typed_load
from tableprep.sources.files import read_lines
from tableprep.sources.sinks import append_table, write_parquet

log = logging.getLogger(__name__)

# ---------------------------------------------------------------- loads

def _append_both(
    source: DataFrame,
    split: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    table: str,
    rejects_table: str | None,
    required: tuple[str, ...] | list[str],
    database_location: str | None,
) -> DataFrame:
    """Append the accepted part of ``source`` to ``table`` and, if named, the rejected part to its own table.

    Both come from one scan: the rows are kept, on disk if need be, until both are written.
    """
    if rejects_table is None:
        good, bad = split(source)
        append_table(good, table, required, database_location)
        return bad
    source = source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = split(source)
        append_table(good, table, required, database_location)
        append_table(bad, rejects_table, database_location=database_location)
    finally:
        source.unpersist()
    return source.sparkSession.table(rejects_table)


def load_lines_to_table(
    lines: DataFrame,
    table: str,
    columns: tuple[str, ...] = ("id", "name", "value"),
    required: tuple[str, ...] = ("id",),
    database_location: str | None = None,
    rejects_table: str | None = None,
) -> DataFrame:
    """Append the accepted rows of ``lines`` to ``table`` and return the rejects.

    The database and tables are created when absent; appending again adds the
    rows again. The rejects are appended to ``rejects_table``, with file and
    reason. Without one they are returned lazily.
    """

    def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        return L.accepted_rows(rows, columns), L.rejected_lines(rows, len(columns))

    return _append_both(lines.select("file_path", "line_no", "value"), split, table, rejects_table, required, database_location)


def load_csv_files(
    spark: SparkSession, paths: str | list[str], table: str, database_location: str | None = None, rejects_table: str | None = None
) -> DataFrame:
    """Load text files matching ``paths`` into ``table``; returns the rejects."""
    return load_lines_to_table(read_lines(spark, paths), table, database_location=database_location, rejects_table=rejects_table)


def load_typed_lines(
    lines: DataFrame, columns: list[Column], table: str, database_location: str | None = None, rejects_table: str | None = None
) -> DataFrame:
    """Append the lines that fit the declared columns to ``table`` and return the rejects.

    A null in a REQUIRED column fails the write as a whole. The rejects are
    appended to ``rejects_table``; without one they are returned lazily.
    """
    required = [c.name for c in columns if c.required]
    return _append_both(typed_load(lines, columns), lambda rows: (accepted(rows), rejected(rows)), table, rejects_table, required, database_location)


def load_folders(
    spark: SparkSession,
    globs: dict[str, str],
    declared: DataFrame,
    database: str,
    database_location: str | None = None,
) -> DataFrame:
    """Load text files into one typed table each: ``globs`` names the files of every table.

    The columns come from ``declared``. The rejected lines of all tables are
    appended to the table ``rejected_lines`` of the same database, which is returned.
    """
    rejects = f"{database}.rejected_lines"
    for name, glob in globs.items():
        load_typed_lines(read_lines(spark, glob), declared_schema(declared, name), f"{database}.{name}", database_location, rejects)
    return spark.table(rejects)


def append_or_report(
    df: DataFrame, table: str, required: list[str], key: str = "id", database_location: str | None = None
) -> DataFrame:
    """Append ``df`` to ``table`` unless a required column holds a null; return every violation.

    With any violation nothing is written, and the table keeps its earlier rows.
    """
    violations = required_violations(df, required, key)
    if violations.isEmpty():
        append_table(df, table, required, database_location)
    return violations


def _replace_partition(rows: DataFrame, target: str, column: str, value: str) -> None:
    """Write rows as one partition of the Parquet table at target, in place of what it held, even if there are none."""
    if not re.fullmatch(r"[\w.+-]+", value, re.ASCII):
        raise ValueError(f"{value!r} can't name a partition folder")
    rows.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{column}={value}")


def load_run(lines: DataFrame, target: str, run_key: str, keep: tuple[str, ...] = ()) -> None:
    """Load ``lines`` into the Parquet table at ``target`` as run ``run_key``.

    The table is partitioned by ``run``, and a run replaces only its own
    partition. A run that failed partway, or whose lines have changed since,
    can therefore simply be rerun; other runs' rows are untouched.
    """
    _replace_partition(L.accepted_rows(lines, keep=keep), target, "run", run_key)


def incremental_load(
    lines: DataFrame, target: str, mark_path: str, initial_mark: str | None = None
) -> str:
    """Load the files modified after the stored high-water mark; advance it.

    The mark is read from ``mark_path`` (``initial_mark`` when none is stored
    yet). New rows are loaded as the run named after the old mark, so a
    restart before the mark moves replaces that run instead of doubling it;
    the mark is advanced only after the load has committed. Returns the new mark.
    """
    spark = lines.sparkSession
    mark = read_mark(spark, mark_path, initial_mark)
    new = lines.where(F.col("file_modified") > F.lit(mark).cast("timestamp_ntz"))
    load_run(new, target, run_key=mark.replace(":", "-").replace(" ", "T"), keep=("file_path",))
    newest = new.agg(F.max("file_modified").alias("m")).first()["m"]
    new_mark = str(newest) if newest is not None else mark
    spark.createDataFrame([(new_mark,)], "mark string").write.mode("append").parquet(mark_path)
    return new_mark


def read_mark(spark: SparkSession, mark_path: str, default: str | None) -> str:
    """The stored mark, or the default where none was ever stored. An unreadable mark is an error."""
    try:
        stored = spark.read.schema("mark string").parquet(mark_path).agg(F.max("mark").alias("m")).first()["m"]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = None
    if stored is None:
        if default is None:
            raise ValueError(f"no high-water mark stored at {mark_path} and no initial mark given")
        return default
    return stored


def daily_load(lines: DataFrame, target: str, day: str) -> None:
    """Load the files modified on ``day`` into ``target``, partitioned by load_date.

    Rerunning a day replaces that day's partition only.
    """
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    todays = lines.where((F.col("file_modified") >= start) & (F.col("file_modified") < start + F.expr("INTERVAL 1 DAY")))
    _replace_partition(L.accepted_rows(todays, keep=("file_path",)), target, "load_date", day)


# ---------------------------------------------------------------- mask

def _log_preview(df: DataFrame, rows: int) -> None:
    if rows:
        for row in preview(df, rows).collect():
            log.info("preview: %s", row)


def mask_dataset(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    column: str = PHONE_COLUMN,
    on_missing: str = "warn",
    preview_rows: int = 5,
) -> DataFrame:
    """Write a copy of the dataset at ``input_path`` with ``column`` masked.

    Refuses an output path that overlaps the input before writing anything,
    overwrites whatever else is at the output path, and logs a preview of
    ``preview_rows`` rows. Returns the masked DataFrame (not re-read).
    """
    df = spark.read.parquet(input_path)
    masked = mask_if_present(df, column, on_missing)
    _log_preview(masked, preview_rows)
    write_parquet(masked, output_path, mode="overwrite", inputs=[input_path])
    return masked


# ---------------------------------------------------------------- generate

def contacts_from_ids(ids: DataFrame, seed: int | None = None, id_column: str = "id") -> DataFrame:
    """Synthetic contacts for each id: name, phone and email from templates."""
    return ids.select(
        F.col(id_column).cast("bigint").alias("id"),
        concat_template("Person_", id_column).alias("name"),
        random_phone(id_column, seed).alias("phone_number"),
        concat_template("person_", id_column, "@example.com").alias("email"),
    )


def generate_contacts(
    spark: SparkSession,
    output_path: str,
    n: int = 100,
    seed: int | None = None,
    partitions: int | None = None,
    preview_rows: int = 5,
) -> DataFrame:
    """Write ``n`` synthetic contacts (ids 1 to n) as Parquet, overwriting, and log a preview of some."""
    ids = spark.range(1, n + 1, numPartitions=partitions)
    df = contacts_from_ids(ids, seed)
    _log_preview(df, preview_rows)
    write_parquet(df, output_path, mode="overwrite")
    return df


def generate_then_mask(
    spark: SparkSession, raw_path: str, masked_path: str, n: int = 100, seed: int | None = None
) -> DataFrame:
    """Generate contacts, then mask them; both datasets are kept."""
    generate_contacts(spark, raw_path, n, seed)
    return mask_dataset(spark, raw_path, masked_path)
