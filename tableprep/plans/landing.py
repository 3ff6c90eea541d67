"""Queries over the landing files, given as the lines table ``csv_lines``
(``file_path, line_no, value, file_modified``).

The folder after ``incoming/`` names the load target; the load rules are those
of ``tableprep.operators.lines``. Counting queries aggregate per file first,
then per day or folder, so the bulk file (a tenth of all lines) is combined
on the map side and never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.text import drop_trailing_cr, folder_of, split_fields
from tableprep.operators import lines as L
from tableprep.plans.sql_text import FOLDER, WS, no_cr, strip
from tableprep.sources.tables import read_table


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_lines")


# ---------------------------------------------------------------- line reads

def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Number of lines in all landing files, blank lines included."""
    return csv_lines(spark, folder).agg(F.count(F.lit(1)).alias("row_count"))


COUNT_ROWS_SQL = "SELECT count(*) AS row_count FROM csv_lines"


def skip_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Every line but the first of its file, chosen by position only."""
    return L.skip_first_lines(csv_lines(spark, folder)).select("file_path", "line_no", "value")


SKIP_FILE_HEADERS_SQL = "SELECT file_path, line_no, value FROM csv_lines WHERE line_no <> 1"


def parse_delimited_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with three or more fields as id, name, value (first lines too)."""
    return L.parse_delimited(csv_lines(spark, folder))


PARSE_DELIMITED_LINES_SQL = f"""
SELECT file_path, line_no, {strip('f[1]')} AS id, {strip('f[2]')} AS name, {strip('f[3]')} AS value
FROM (SELECT file_path, line_no, string_split(value, ',') AS f FROM csv_lines)
WHERE len(f) >= 3
"""


def reject_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with fewer than three fields, with the error."""
    return L.reject_malformed(csv_lines(spark, folder))


REJECT_MALFORMED_LINES_SQL = """
SELECT file_path, line_no, value, 'too_few_fields' AS error
FROM csv_lines WHERE len(string_split(value, ',')) < 3
"""


def split_trim_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every line's full list of stripped fields and its length."""
    return L.split_trim(csv_lines(spark, folder))


SPLIT_TRIM_FIELDS_SQL = f"""
SELECT file_path, line_no, list_transform(string_split(value, ','), lambda x: trim(x, {WS})) AS fields,
       CAST(len(string_split(value, ',')) AS INTEGER) AS n_fields
FROM csv_lines
"""


def flat_map_fields(spark: SparkSession, folder: str) -> DataFrame:
    """A user generator run over each line, yielding one record per field."""
    from tableprep.functions.hooks import flat_map

    def fields(row):
        for i, field in enumerate(row["value"].split(","), start=1):
            yield {"file_path": row["file_path"], "line_no": row["line_no"], "position": i, "field": field}

    schema = "file_path string, line_no bigint, position int, field string"
    return flat_map(csv_lines(spark, folder).select("file_path", "line_no", "value"), fields, schema)


FLAT_MAP_FIELDS_SQL = """
SELECT file_path, line_no, CAST(p AS INTEGER) AS position, f[p] AS field
FROM (SELECT file_path, line_no, string_split(value, ',') AS f FROM csv_lines),
     LATERAL (SELECT unnest(range(1, len(f) + 1)) AS p)
"""


# ---------------------------------------------------------------- the load

LOADED_ROWS_SQL = f"""
SELECT {strip('f[1]')} AS id, {strip('f[2]')} AS name, {strip('f[3]')} AS value
FROM (SELECT string_split(value, ',') AS f FROM csv_lines WHERE line_no <> 1)
WHERE len(f) >= 3
"""


LOADED_FILES_SQL = f"""
SELECT file_path, {strip('f[1]')} AS id, {strip('f[2]')} AS name, {strip('f[3]')} AS value
FROM (SELECT file_path, string_split(value, ',') AS f FROM csv_lines WHERE line_no <> 1)
WHERE len(f) >= 3
"""


def load_csv_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landing lines into a new string table and read it back by name."""
    from tableprep.plans.jobs import load_lines_to_table
    from tableprep.workspace import new_run_dir, new_table_name

    table = f"{new_table_name('landing')}.readings"
    load_lines_to_table(csv_lines(spark, folder), table, database_location=new_run_dir(spark, "db"))
    return spark.table(table)


LOAD_CSV_TO_TABLE_SQL = LOADED_ROWS_SQL


def load_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The non-first lines the load sets aside, exactly as stored."""
    return L.rejected_lines(csv_lines(spark, folder))


LOAD_CSV_REJECTS_SQL = """
SELECT file_path, line_no, value, 'too_few_fields' AS reason
FROM csv_lines WHERE line_no <> 1 AND len(string_split(value, ',')) < 3
"""


def append_table_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Append the loaded rows to a new table in a new database, two times."""
    from tableprep.plans.jobs import load_lines_to_table
    from tableprep.workspace import new_run_dir, new_table_name

    table = f"{new_table_name('landing')}.readings"
    location = new_run_dir(spark, "db")
    lines = csv_lines(spark, folder)
    for _ in range(2):
        load_lines_to_table(lines, table, database_location=location)
    return spark.table(table)


APPEND_TABLE_TWICE_SQL = f"SELECT * FROM ({LOADED_ROWS_SQL}) UNION ALL SELECT * FROM ({LOADED_ROWS_SQL})"


def table_limit(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the loaded table, queried by name through SQL."""
    from tableprep.plans.jobs import load_lines_to_table
    from tableprep.workspace import new_run_dir, new_table_name

    table = f"{new_table_name('landing')}.readings"
    load_lines_to_table(csv_lines(spark, folder), table, database_location=new_run_dir(spark, "db"))
    return spark.sql(f"SELECT * FROM {table} LIMIT {int(n)}")


def dedupe_loaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct loaded rows with the number of copies of each."""
    from tableprep.operators.dedupe import count_copies

    return count_copies(L.accepted_rows(csv_lines(spark, folder)))


DEDUPE_LOADED_ROWS_SQL = f"SELECT id, name, value, count(*) AS copies FROM ({LOADED_ROWS_SQL}) GROUP BY ALL"


# ---------------------------------------------------------------- monitoring

def _per_file(lines: DataFrame) -> DataFrame:
    """One row per file: line counts by load status."""
    status = L.line_status(lines)
    return status.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.when(F.col("status") == "skipped", 1).otherwise(0)).cast("bigint").alias("skipped"),
        F.count(F.when(F.col("status") == "loaded", 1)).alias("loaded"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"),
        F.max("file_modified").alias("file_modified"),
    )


def load_reconciliation_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines = skipped + loaded + rejected."""
    return _per_file(csv_lines(spark, folder)).select(
        "file_path", "lines", "skipped", "loaded", "rejected", "file_modified"
    )


_STATUS_SQL = """
SELECT *, CASE WHEN line_no = 1 THEN 'skipped'
               WHEN len(string_split(value, ',')) >= 3 THEN 'loaded'
               ELSE 'rejected' END AS status
FROM csv_lines
"""

LOAD_RECONCILIATION_PER_FILE_SQL = f"""
SELECT file_path, count(*) AS lines,
       CAST(max(CASE WHEN status = 'skipped' THEN 1 ELSE 0 END) AS BIGINT) AS skipped,
       count(*) FILTER (WHERE status = 'loaded') AS loaded,
       count(*) FILTER (WHERE status = 'rejected') AS rejected,
       max(file_modified) AS file_modified
FROM ({_STATUS_SQL}) GROUP BY file_path
"""


def daily_landing_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per modification day and target folder: files, lines, accepted, rejected."""
    per_file = _per_file(csv_lines(spark, folder))
    return (
        per_file.select(
            F.to_date("file_modified").alias("day"),
            folder_of("file_path").alias("folder"),
            "lines",
            "loaded",
            "rejected",
        )
        .groupBy("day", "folder")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("lines").alias("lines"),
            F.sum("loaded").alias("accepted"),
            F.sum("rejected").alias("rejected"),
        )
    )


DAILY_LANDING_VOLUME_SQL = f"""
SELECT CAST(file_modified AS DATE) AS day, {FOLDER} AS folder,
       count(DISTINCT file_path) AS files, count(*) AS lines,
       count(*) FILTER (WHERE status = 'loaded') AS accepted,
       count(*) FILTER (WHERE status = 'rejected') AS rejected
FROM ({_STATUS_SQL}) GROUP BY ALL
"""


def field_count_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per target folder and number of comma-separated fields: files and lines.

    Data lines only (each file's first line is skipped by position). A folder
    whose lines suddenly carry another field count points to a changed
    delimiter or layout before the loader starts rejecting. Lines are counted
    per (folder, fields, file) first, with map-side combining, so a large file
    adds one row per task to the shuffle; the second step counts files.
    """
    lines = L.skip_first_lines(csv_lines(spark, folder))
    per_file = lines.groupBy(
        folder_of("file_path").alias("folder"),
        F.size(split_fields("value")).alias("fields"),
        "file_path",
    ).agg(F.count(F.lit(1)).alias("lines"))
    return per_file.groupBy("folder", "fields").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines")
    )


FIELD_COUNT_PROFILE_SQL = f"""
SELECT {FOLDER} AS folder, CAST(len(string_split(value, ',')) AS INTEGER) AS fields,
       count(DISTINCT file_path) AS files, count(*) AS lines
FROM csv_lines WHERE line_no <> 1 GROUP BY ALL
"""


def expected_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Per declared table: its header line, the column names by position."""
    cols = read_table(spark, folder, "load_columns").select("table_name", "position", "column_name").distinct()
    return cols.groupBy("table_name").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("position", "column_name"))),
                lambda s: s["column_name"],
            ),
            ",",
        ).alias("expected")
    )


_HEADERS_SQL = """
SELECT table_name, string_agg(column_name, ',' ORDER BY position) AS expected
FROM (SELECT DISTINCT table_name, position, column_name FROM load_columns) GROUP BY table_name
"""


def _with_expected(spark: SparkSession, folder: str, lines: DataFrame) -> DataFrame:
    # One row per declared table: a few rows, so broadcasting it is safe.
    headers = expected_headers(spark, folder)
    return lines.withColumn("_folder", folder_of("file_path")).join(
        headers, F.col("_folder") == headers["table_name"], "left"
    )


def files_without_header(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose first line is not their target's header (or have no target)."""
    first = csv_lines(spark, folder).where(F.col("line_no") == 1)
    return (
        _with_expected(spark, folder, first)
        .where(F.col("expected").isNull() | (drop_trailing_cr("value") != F.col("expected")))
        .select("file_path", F.col("value").alias("first_line"), "expected")
    )


FILES_WITHOUT_HEADER_SQL = f"""
SELECT l.file_path, l.value AS first_line, h.expected
FROM csv_lines l LEFT JOIN ({_HEADERS_SQL}) h ON h.table_name = {FOLDER.replace('file_path', 'l.file_path')}
WHERE l.line_no = 1 AND (h.expected IS NULL OR {no_cr('l.value')} <> h.expected)
"""


def repeated_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Header lines after the first line, which load as data."""
    later = csv_lines(spark, folder).where(F.col("line_no") > 1)
    return (
        _with_expected(spark, folder, later)
        .where(drop_trailing_cr("value") == F.col("expected"))
        .select("file_path", "line_no", "value")
    )


REPEATED_HEADER_ROWS_SQL = f"""
SELECT l.file_path, l.line_no, l.value
FROM csv_lines l JOIN ({_HEADERS_SQL}) h ON h.table_name = {FOLDER.replace('file_path', 'l.file_path')}
WHERE l.line_no > 1 AND {no_cr('l.value')} = h.expected
"""


def duplicate_lines_across_files(spark: SparkSession, folder: str) -> DataFrame:
    """Identical data lines found in two or more files.

    Lines collapse per (text, file) first, so a line repeated many times in one
    file is one row before the per-text shuffle.
    """
    lines = csv_lines(spark, folder).where((F.col("line_no") > 1) & (F.col("value") != ""))
    per_file = lines.groupBy(drop_trailing_cr("value").alias("line"), "file_path").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_file.groupBy("line")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("occurrences"))
        .where(F.col("files") >= 2)
    )


DUPLICATE_LINES_ACROSS_FILES_SQL = f"""
SELECT {no_cr('value')} AS line, count(DISTINCT file_path) AS files, count(*) AS occurrences
FROM csv_lines WHERE line_no > 1 AND value <> ''
GROUP BY 1 HAVING count(DISTINCT file_path) >= 2
"""


def line_length_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per folder: line count and approximate p50, p90, p99 of line length."""
    lines = csv_lines(spark, folder).where(F.col("line_no") > 1)
    q = F.percentile_approx(F.length(drop_trailing_cr("value")), [0.5, 0.9, 0.99], accuracy)
    return (
        lines.groupBy(folder_of("file_path").alias("folder"))
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select("folder", "lines", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def approx_distinct_ids_per_file(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per readings file: accepted lines and an estimate of distinct ids."""
    lines = csv_lines(spark, folder).where(F.col("file_path").startswith("incoming/readings/"))
    rows = L.accepted_rows(lines, keep=("file_path",))
    return (
        rows.groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("loaded"), F.approx_count_distinct("id", rsd).alias("_ids"))
        .select("file_path", "loaded", F.least("_ids", "loaded").alias("approx_ids"))
    )


def merge_readings_by_id(spark: SparkSession, folder: str, mark: str = "2026-04-01 00:00:00") -> DataFrame:
    """Readings merged into a table keyed by id, where the line of the newest file wins.

    The files modified up to ``mark`` build the table, and the newer ones are merged into it.
    """
    from tableprep.sources.keyed import KeyedTable
    from tableprep.workspace import new_run_dir

    lines = csv_lines(spark, folder).where(F.col("file_path").startswith("incoming/readings/"))
    rows = L.accepted_rows(lines, keep=("file_path", "line_no", "file_modified")).where(F.col("id") != "")
    table = KeyedTable(new_run_dir(spark, "readings"), "id", ["file_modified", "file_path", "line_no"])
    newer = F.col("file_modified") > F.lit(mark).cast("timestamp_ntz")
    table.merge(rows.where(~newer), "first")
    table.merge(rows.where(newer), "newer")
    return table.current(spark).select("id", "name", "value", F.col("file_modified").alias("updated_at"), "versions")


READINGS_SQL = f"""
SELECT file_path, line_no, file_modified, {strip('f[1]')} AS id, {strip('f[2]')} AS name, {strip('f[3]')} AS value
FROM (SELECT *, string_split(value, ',') AS f FROM csv_lines
      WHERE line_no <> 1 AND starts_with(file_path, 'incoming/readings/'))
WHERE len(f) >= 3
"""

MERGE_READINGS_BY_ID_SQL = f"""
SELECT id, arg_max(name, (file_modified, file_path, line_no)) AS name,
       arg_max(value, (file_modified, file_path, line_no)) AS value,
       max(file_modified) AS updated_at, count(*) AS versions
FROM ({READINGS_SQL}) WHERE id <> '' GROUP BY id
"""


# ---------------------------------------------------------------- typed load

def load_typed_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Measures lines appended to a new typed table with the declared columns, and read back by name."""
    from tableprep.operators.typed import declared_schema
    from tableprep.plans.jobs import load_typed_lines
    from tableprep.workspace import new_run_dir, new_table_name

    columns = declared_schema(read_table(spark, folder, "load_columns"), "measures")
    lines = csv_lines(spark, folder).where(F.col("file_path").startswith("incoming/measures/"))
    database = new_table_name("landing")
    table = f"{database}.measures"
    load_typed_lines(lines, columns, table, new_run_dir(spark, "db"), rejects_table=f"{database}.rejected_lines")
    return spark.table(table)


def load_typed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Measures lines the typed load rejects, with the first reason."""
    from tableprep.operators.typed import declared_schema, rejected, typed_load

    columns = declared_schema(read_table(spark, folder, "load_columns"), "measures")
    lines = csv_lines(spark, folder).where(F.col("file_path").startswith("incoming/measures/"))
    return rejected(typed_load(lines, columns))


INTEGER_SQL = r"'^[+-]?[0-9]+$'"
DECIMAL_SQL = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
MEASURES_SQL = f"""
SELECT file_path, line_no, value, file_modified, n, c, q, p,
       CASE WHEN n < 3 THEN 'too_few_fields'
            WHEN q <> '' AND NOT (regexp_full_match(q, {INTEGER_SQL}) AND TRY_CAST(q AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) THEN 'bad_integer'
            WHEN p <> '' AND NOT regexp_full_match(p, {DECIMAL_SQL}) THEN 'bad_float' END AS reason
FROM (SELECT file_path, line_no, value, file_modified, len(f) AS n, {strip('f[1]')} AS c, {strip('f[2]')} AS q, {strip('f[3]')} AS p
      FROM (SELECT *, string_split(value, ',') AS f FROM csv_lines
            WHERE line_no <> 1 AND starts_with(file_path, 'incoming/measures/')))
"""

LOAD_TYPED_MEASURES_SQL = f"""
SELECT c AS code, CAST(nullif(q, '') AS BIGINT) AS quantity, CAST(nullif(p, '') AS DOUBLE) AS price
FROM ({MEASURES_SQL}) WHERE reason IS NULL
"""

LOAD_TYPED_REJECTS_SQL = f"SELECT file_path, line_no, value, reason FROM ({MEASURES_SQL}) WHERE reason IS NOT NULL"


def rejects_per_reason_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per modification day, target folder, load and reason: rejected lines and files.

    Both loads are counted. The string load (every landing file; reason
    too_few_fields) and the typed load of the measures target (first failing
    reason per line) are one union, so a measures line with too few fields
    shows up under both loads. Lines are counted per file first, with
    map-side combining, and the second step counts files.
    """
    from tableprep.operators.typed import declared_schema, typed_load

    lines = csv_lines(spark, folder)
    day = F.to_date("file_modified").alias("day")
    where = folder_of("file_path").alias("folder")
    string = L.skip_first_lines(lines).where(F.size(split_fields("value")) < 3).select(
        day, where, F.lit("string").alias("load"), F.lit(L.TOO_FEW_FIELDS).alias("reason"), "file_path"
    )
    columns = declared_schema(read_table(spark, folder, "load_columns"), "measures")
    measures = lines.where(F.col("file_path").startswith("incoming/measures/"))
    typed = (
        typed_load(measures, columns, keep=("file_path", "file_modified"))
        .where(F.col("reason").isNotNull())
        .select(day, where, F.lit("typed").alias("load"), "reason", "file_path")
    )
    per_file = string.unionByName(typed).groupBy("day", "folder", "load", "reason", "file_path").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return per_file.groupBy("day", "folder", "load", "reason").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines")
    )


REJECTS_PER_REASON_PER_DAY_SQL = f"""
WITH s AS (SELECT file_modified, file_path, 'string' AS load, 'too_few_fields' AS reason FROM csv_lines
           WHERE line_no <> 1 AND len(string_split(value, ',')) < 3),
t AS (SELECT file_modified, file_path, 'typed' AS load, reason FROM ({MEASURES_SQL}) WHERE reason IS NOT NULL),
u AS (SELECT * FROM s UNION ALL SELECT * FROM t)
SELECT CAST(file_modified AS DATE) AS day, {FOLDER} AS folder, load, reason,
       count(DISTINCT file_path) AS files, count(*) AS lines
FROM u GROUP BY ALL
"""


def typed_load_errors_per_column(spark: SparkSession, folder: str) -> DataFrame:
    """Per declared column of the measures target: lines that would fail it.

    Counts missing fields, values that do not match the column's type and
    empty values in REQUIRED numeric columns, column by column, so a schema
    change can be judged before anything is loaded.
    """
    from tableprep.operators.typed import column_errors, declared_schema

    columns = declared_schema(read_table(spark, folder, "load_columns"), "measures")
    lines = csv_lines(spark, folder).where(F.col("file_path").startswith("incoming/measures/"))
    return column_errors(lines, columns)


TYPED_LOAD_ERRORS_PER_COLUMN_SQL = f"""
WITH m AS ({MEASURES_SQL})
SELECT 1 AS field_no, 'code' AS column_name, 'STRING' AS column_type, 'REQUIRED' AS mode, count(*) AS lines,
       count(*) FILTER (WHERE n < 1) AS missing, 0::BIGINT AS bad_value, 0::BIGINT AS required_null FROM m
UNION ALL
SELECT 2, 'quantity', 'INTEGER', 'NULLABLE', count(*), count(*) FILTER (WHERE n < 2),
       count(*) FILTER (WHERE n >= 2 AND q <> '' AND NOT (regexp_full_match(q, {INTEGER_SQL})
                        AND TRY_CAST(q AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807)), 0 FROM m
UNION ALL
SELECT 3, 'price', 'FLOAT', 'NULLABLE', count(*), count(*) FILTER (WHERE n < 3),
       count(*) FILTER (WHERE n >= 3 AND p <> '' AND NOT regexp_full_match(p, {DECIMAL_SQL})), 0 FROM m
"""


# ---------------------------------------------------------------- scheduled loads

DEFAULT_MARK = "2026-04-01 00:00:00"
DEFAULT_DAY = "2026-03-02"


def incremental_load_new_files(spark: SparkSession, folder: str, mark: str = DEFAULT_MARK) -> DataFrame:
    """Load the files modified after a stored high-water mark, then advance it."""
    from tableprep.plans.jobs import incremental_load
    from tableprep.workspace import new_run_dir

    base = new_run_dir(spark, "incremental")
    incremental_load(csv_lines(spark, folder), f"{base}/rows", f"{base}/mark", initial_mark=mark)
    schema = "file_path string, id string, name string, value string"
    return spark.read.schema(schema).parquet(f"{base}/rows").select("file_path", "id", "name", "value")


INCREMENTAL_LOAD_NEW_FILES_SQL = f"""
SELECT file_path, {strip('f[1]')} AS id, {strip('f[2]')} AS name, {strip('f[3]')} AS value
FROM (SELECT *, string_split(value, ',') AS f FROM csv_lines
      WHERE line_no <> 1 AND file_modified > TIMESTAMP '{DEFAULT_MARK}')
WHERE len(f) >= 3
"""


def scheduled_daily_load(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Load the files modified on one calendar day into a table partitioned by load date."""
    from tableprep.plans.jobs import daily_load
    from tableprep.workspace import new_run_dir

    target = new_run_dir(spark, "daily")
    daily_load(csv_lines(spark, folder), target, day)
    schema = "file_path string, id string, name string, value string, load_date date"
    return (
        spark.read.schema(schema).parquet(target)
        .where(F.col("load_date") == F.lit(day).cast("date"))
        .select("file_path", "id", "name", "value", "load_date")
    )


SCHEDULED_DAILY_LOAD_SQL = f"""
SELECT file_path, {strip('f[1]')} AS id, {strip('f[2]')} AS name, {strip('f[3]')} AS value, DATE '{DEFAULT_DAY}' AS load_date
FROM (SELECT *, string_split(value, ',') AS f FROM csv_lines
      WHERE line_no <> 1 AND file_modified >= TIMESTAMP '{DEFAULT_DAY}'
        AND file_modified < TIMESTAMP '{DEFAULT_DAY}' + INTERVAL 1 DAY)
WHERE len(f) >= 3
"""


LOAD_CSV_STREAM_SQL = f"""
SELECT file_path, {strip('f[1]')} AS id, {strip('f[2]')} AS name, {strip('f[3]')} AS value
FROM (SELECT *, string_split(value, ',') AS f FROM csv_lines WHERE line_no <> 1)
WHERE len(f) >= 3
"""

UPLOAD_TRIGGERED_LOAD_SQL = f"""
SELECT t.file_path, t.generation, r.id, r.name, r.value
FROM (SELECT DISTINCT object_name AS file_path, generation FROM upload_events WHERE event_type = 'OBJECT_FINALIZE') t
JOIN ({LOAD_CSV_STREAM_SQL}) r ON r.file_path = t.file_path
"""
