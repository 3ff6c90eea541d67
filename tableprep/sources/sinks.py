"""Sinks: Parquet datasets and named catalog tables.

Writes go through Spark's commit protocol, so a failed job leaves no
committed output. Two guards are added on top:

* ``check_disjoint`` refuses an output path equal to, inside, or containing an
  input path. Overwriting the dataset being read deletes it before it is read.
* required columns are checked inside the write job with ``raise_error``, so a
  violating batch fails the write instead of appending nulls (Parquet tables
  accept a NOT NULL declaration but do not enforce it).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _qualify(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def committed_folders(spark: SparkSession, path: str, column: str) -> list[int]:
    """The numbers n of the folders ``<column>=<n>`` under ``path`` that a finished job wrote, in order."""
    jvm = spark.sparkContext._jvm
    parent = jvm.org.apache.hadoop.fs.Path(path)
    fs = parent.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(parent):
        return []
    names = [f.getPath().getName() for f in fs.listStatus(parent) if fs.exists(jvm.org.apache.hadoop.fs.Path(f.getPath(), "_SUCCESS"))]
    return sorted(int(n.removeprefix(f"{column}=")) for n in names if n.startswith(f"{column}="))


def check_disjoint(spark: SparkSession, output: str, inputs: list[str]) -> None:
    """Raise ValueError when ``output`` overlaps any of ``inputs``."""
    out = _qualify(spark, output)
    for path in inputs:
        src = _qualify(spark, path)
        if out == src or out.startswith(src + "/") or src.startswith(out + "/"):
            raise ValueError(f"output path {output} overlaps input path {path}")


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    inputs: list[str] | None = None,
) -> None:
    """Write ``df`` as Parquet.

    ``mode`` is 'overwrite' (replace whatever is at the path), 'errorifexists'
    (fail, changing nothing, if the path exists) or 'append'. ``inputs`` are the
    paths ``df`` was read from; an overlapping output is refused before any
    write.
    """
    if inputs:
        check_disjoint(df.sparkSession, path, inputs)
    if partition_by:
        # Rows of one partition come together first, split where there are many, so that tasks don't each write a small file for every partition.
        writer = df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by)
    else:
        writer = df.write.mode(mode)
    writer.parquet(path)


def ddl_of(schema: StructType, required: list[str] | tuple[str, ...] = ()) -> str:
    """Column list for CREATE TABLE, with NOT NULL on the required columns."""
    cols = []
    for f in schema.fields:
        not_null = " NOT NULL" if f.name in required else ""
        cols.append(f"`{f.name}` {f.dataType.simpleString()}{not_null}")
    return ", ".join(cols)


def create_table_if_absent(
    spark: SparkSession,
    table: str,
    schema: StructType,
    required: list[str] | tuple[str, ...] = (),
    database_location: str | None = None,
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Create the table's database and the table itself when they do not exist.

    ``options`` are stored with the table and hold for every later write to it.
    """
    if "." in table:
        db = table.rsplit(".", 1)[0]
        loc = f" LOCATION '{database_location}'" if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{loc}")
    stored = f" OPTIONS ({', '.join(f"'{k}' '{v}'" for k, v in options.items())})" if options else ""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl_of(schema, required)}) USING parquet{stored}{parts}")


def guard_required(df: DataFrame, required: list[str] | tuple[str, ...]) -> DataFrame:
    """Fail the job that evaluates a row with null in a required column."""
    if not required:
        return df
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in required:
            c = F.when(
                c.isNull(), F.raise_error(F.lit(f"required column {f.name} is null"))
            ).otherwise(c).cast(f.dataType).alias(f.name)
        out.append(c)
    return df.select(out)


def append_table(
    df: DataFrame,
    table: str,
    required: list[str] | tuple[str, ...] = (),
    database_location: str | None = None,
) -> None:
    """Append rows to a named table, creating database and table if absent.

    Columns are matched by name, in whatever order they come; a missing one is
    an error.

    The required check runs inside the write: if any row violates it the job
    fails and the table keeps exactly its earlier rows.
    """
    spark = df.sparkSession
    create_table_if_absent(spark, table, df.schema, required, database_location)
    columns = [f"`{c}`" for c in spark.table(table).columns]
    guard_required(df, required).select(*columns).write.insertInto(table)


def append_run(
    df: DataFrame,
    table: str,
    run: str,
    required: list[str] | tuple[str, ...] = (),
    database_location: str | None = None,
) -> None:
    """Append the rows of one run to a named table exactly once, however often the run is repeated.

    The table has a partition for each run. The rows and the run's name are
    committed together, and a repeated run replaces its own partition only.
    """
    if not re.fullmatch(r"[\w.+:-]+", run, re.ASCII):
        raise ValueError(f"{run!r} can't name a run")
    spark = df.sparkSession
    schema = StructType([*df.schema.fields, StructField("run", StringType())])
    create_table_if_absent(spark, table, schema, required, database_location, ["run"])
    columns = ", ".join(f"`{c}`" for c in spark.table(table).columns if c != "run")
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (run = '{run}') SELECT {columns} FROM {{rows}}", rows=guard_required(df, required))


QUOTED_CSV = {
    "header": True, "lineSep": "\n", "escape": '"', "charToEscapeQuoteEscaping": "\0",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_quoted_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write CSV files that keep every text, each with a header line.

    Fields with a comma, quote or line end are quoted, and quotes inside are
    doubled. A null is an empty field, and an empty text a pair of quotes.
    Readers can't split such files, so their length is limited.
    """
    df.write.options(**QUOTED_CSV, nullValue="", emptyValue='""', maxRecordsPerFile=rows_per_file).csv(path)
