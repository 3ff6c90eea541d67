"""Mend what the plain load got wrong or lost, and prepare the next load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.functions.numbers import is_decimal_text, is_int64_text
from tableprep.functions.text import split_fields, strip_whitespace
from tableprep.operators import lines as L
from tableprep.operators.quoted_lines import reread_lines
from tableprep.plans.landing import DECIMAL_SQL, INTEGER_SQL, csv_lines
from tableprep.plans.sql_text import WS, strip
from tableprep.sources.sinks import append_run, create_table_if_absent
from tableprep.sources.tables import read_table
from tableprep.workspace import new_run_dir, new_table_name, saved


# ---------------------------------------------------------------- misread lines

def repair_load(lines: DataFrame, table: str, run: str, rejects_table: str) -> None:
    """Read the lines of a finished load again, by their quotes, and put the result in place of that run's rows.

    Lines that still have too few fields go to ``rejects_table``. Repeating a repair changes nothing.
    """
    read = saved(reread_lines(lines), "reread")
    append_run(read.where("reason IS NOT NULL").select("file_path", "line_no", F.col("line").alias("value"), "reason"), rejects_table, run)
    append_run(read.where("reason IS NULL").drop("line", "reason"), table, run)


def repair_misread_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landing files loaded plainly and then repaired: quoted commas don't shift fields, and semicolon lines aren't lost."""
    database = new_table_name("landing")
    table, run = f"{database}.readings", "landing-files"
    lines = csv_lines(spark, folder)
    plain = L.accepted_rows(lines, keep=("file_path", "line_no")).withColumn("change", F.lit(None).cast("string"))
    append_run(plain, table, run, database_location=new_run_dir(spark, "db"))
    repair_load(lines, table, run, f"{database}.rejected_lines")
    return spark.table(table).select("file_path", "line_no", "id", "name", "value", "change")


def _quoted_sql(sep: str) -> str:
    return f"""CASE WHEN paired THEN regexp_extract_all('{sep}' || v, '{sep}((?:[^"{sep}]|"[^"]*")*)', 1) ELSE string_split(v, '{sep}') END"""


def _field_sql(i: int) -> str:
    f = strip(f"f[{i}]")
    return f"""CASE WHEN paired AND length({f}) >= 2 AND {f}[1] = '"' AND {f}[-1] = '"'
     THEN replace(substr({f}, 2, length({f}) - 2), '""', '"') ELSE {f} END"""


REPAIR_MISREAD_LINES_SQL = f"""
WITH l AS (SELECT file_path, line_no, value AS v, len(string_split(value, '"')) % 2 = 1 AS paired, string_split(value, ',') AS p
           FROM csv_lines WHERE line_no <> 1),
s AS (SELECT *, {_quoted_sql(',')} AS c, {_quoted_sql(';')} AS d FROM l),
r AS (SELECT *, CASE WHEN len(c) >= 3 THEN c ELSE d END AS f FROM s),
t AS (SELECT *, {_field_sql(1)} AS id, {_field_sql(2)} AS name, {_field_sql(3)} AS value FROM r WHERE len(f) >= 3)
SELECT file_path, line_no, id, name, value,
       CASE WHEN len(p) < 3 THEN 'recovered'
            WHEN id = {strip('p[1]')} AND name = {strip('p[2]')} AND value = {strip('p[3]')} THEN 'none' ELSE 'corrected' END AS change
FROM t
"""


# ---------------------------------------------------------------- lost tables

def replay_batches(log: DataFrame, lines: DataFrame, table: str, database_location: str | None = None) -> None:
    """Append every logged batch that ``table`` lacks, each exactly once.

    ``log`` names the file versions of each batch. A batch is a partition of the
    table, which appears with all its rows at once, so a replay that was
    stopped goes on with the batches that are missing.
    """
    spark = log.sparkSession
    rows = L.accepted_rows(lines, keep=("file_path",))
    versions = log.select("batch_id", F.col("object_name").alias("file_path"), "generation").distinct()
    columns = ["file_path", "generation", "id", "name", "value", "batch_id"]
    replayed = rows.join(versions, "file_path").select(*columns)
    create_table_if_absent(spark, table, replayed.schema, ["id"], database_location, ["batch_id"], {"partitionOverwriteMode": "dynamic"})
    there = saved(spark.table(table).select("batch_id").distinct(), "batches")
    missing = replayed.join(there, "batch_id", "left_anti").select(*columns)
    missing.hint("rebalance", "batch_id").write.insertInto(table, overwrite=True)


def replay_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """The table of the triggered load, rebuilt from its log and the landing files."""
    table = f"{new_table_name('landing')}.readings"
    replay_batches(read_table(spark, folder, "load_commits"), csv_lines(spark, folder), table, new_run_dir(spark, "db"))
    return spark.table(table).select("batch_id", "file_path", "generation", "id", "name", "value")


REPLAY_LOAD_LOG_SQL = f"""
SELECT batch_id, file_path, generation, {strip('f[1]')} AS id, {strip('f[2]')} AS name, {strip('f[3]')} AS value
FROM (SELECT DISTINCT batch_id, object_name AS file_path, generation FROM load_commits)
JOIN (SELECT file_path, string_split(value, ',') AS f FROM csv_lines WHERE line_no <> 1) USING (file_path)
WHERE len(f) >= 3
"""


# ---------------------------------------------------------------- new targets

def propose_schema(lines: DataFrame, share: float = 0.8) -> DataFrame:
    """Column names and types for each folder under incoming/, from the headers and texts of its files.

    The commonest first line names the columns. A column is numeric if at least
    ``share`` of its texts are; ``misfits`` counts those that a load with
    that type would reject.
    """
    folder = r"^incoming/([^/]*)/"
    split = lines.where(F.col("file_path").rlike(folder)).select(
        F.regexp_extract("file_path", folder, 1).alias("folder"), "line_no", F.transform(split_fields("value"), lambda x: strip_whitespace(x)).alias("_fields")
    )
    first = split.where("line_no = 1").groupBy("folder", F.array_join("_fields", ",").alias("_header")).agg(F.count("*").alias("_files"))
    header = first.groupBy("folder").agg(F.min(F.struct(-F.col("_files"), "_header")).getField("_header").alias("_header"))
    names = saved(header.select("folder", split_fields("_header").alias("_names")), "headers")

    rows = split.where("line_no > 1").join(names, "folder").where("size(_fields) >= size(_names)")
    texts = rows.select("folder", F.posexplode(F.slice("_fields", F.lit(1), F.size("_names"))).alias("_at", "_text"))
    text = F.col("_text")
    counts = texts.groupBy("folder", "_at").agg(
        F.count("*").alias("lines"),
        F.count_if(text == "").alias("empty"),
        F.count_if(is_int64_text(text)).alias("_integers"),
        F.count_if(is_decimal_text(text)).alias("_decimals"),
    )
    given = F.col("lines") - F.col("empty")
    kind = F.when(F.col("_integers") / given >= share, "INTEGER").when(F.col("_decimals") / given >= share, "FLOAT")
    found = counts.select(
        "*", F.when(given > 0, kind).alias("column_type"), given.alias("_given")
    )
    misfits = F.when(F.col("column_type") == "INTEGER", F.col("_given") - F.col("_integers")).when(F.col("column_type") == "FLOAT", F.col("_given") - F.col("_decimals"))
    zero = F.lit(0).cast("bigint")
    return (
        names.select("folder", F.posexplode("_names").alias("_at", "column_name"))
        .join(found, ["folder", "_at"], "left")
        .select(
            "folder",
            (F.col("_at") + 1).alias("position"),
            "column_name",
            F.coalesce("column_type", F.lit("STRING")).alias("column_type"),
            *[F.coalesce(c, zero).alias(c) for c in ("lines", "empty")],
            F.coalesce(misfits, zero).alias("misfits"),
        )
    )


def propose_load_schema(spark: SparkSession, folder: str) -> DataFrame:
    """A first schema for every landing folder, to be checked and then declared for the typed load."""
    return propose_schema(csv_lines(spark, folder))


PROPOSE_LOAD_SCHEMA_SQL = f"""
WITH l AS (SELECT regexp_extract(file_path, '^incoming/([^/]*)/', 1) AS folder, line_no,
                  list_transform(string_split(value, ','), lambda x: trim(x, {WS})) AS f
           FROM csv_lines WHERE regexp_matches(file_path, '^incoming/[^/]*/')),
h AS (SELECT folder, arg_min(f, (-n, j)) AS names
      FROM (SELECT folder, f, array_to_string(f, ',') AS j, count(*) AS n FROM l WHERE line_no = 1 GROUP BY ALL) GROUP BY folder),
c AS (SELECT folder, names[i] AS column_name, i AS position FROM h, LATERAL (SELECT unnest(range(1, len(names) + 1)) AS i)),
t AS (SELECT c.*, f[position] AS x FROM c JOIN h USING (folder) LEFT JOIN l ON l.folder = c.folder AND line_no > 1 AND len(f) >= len(h.names)),
n AS (SELECT folder, position, column_name, count(x) AS lines, count(*) FILTER (WHERE x = '') AS empty,
             count(*) FILTER (WHERE regexp_full_match(x, {INTEGER_SQL}) AND TRY_CAST(x AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) AS ints,
             count(*) FILTER (WHERE regexp_full_match(x, {DECIMAL_SQL})) AS decimals
      FROM t GROUP BY ALL),
k AS (SELECT *, CASE WHEN lines = empty THEN 'STRING' WHEN 10 * ints >= 8 * (lines - empty) THEN 'INTEGER'
                     WHEN 10 * decimals >= 8 * (lines - empty) THEN 'FLOAT' ELSE 'STRING' END AS column_type FROM n)
SELECT folder, CAST(position AS INTEGER) AS position, column_name, column_type, lines, empty,
       CASE column_type WHEN 'INTEGER' THEN lines - empty - ints WHEN 'FLOAT' THEN lines - empty - decimals ELSE 0 END AS misfits
FROM k
"""
