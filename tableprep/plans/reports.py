"""Reports over the loaded tables and the landing bucket, for those who run and pay for the loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprep.functions.time import elapsed
from tableprep.operators import events as E
from tableprep.operators.typed import declared_schema, typed_load
from tableprep.plans.contacts import MASK_THEN_JOIN_REGIONS_SQL, shareable_extract
from tableprep.plans.landing import MEASURES_SQL, csv_lines
from tableprep.plans.uploads import DEDUPED_SQL, deduped, upload_events
from tableprep.sources.tables import read_table
from tableprep.workspace import saved


def measures_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, quantities and amounts per product code and month, with totals per month and overall.

    Totals carry a null code, the grand total a null month too. An amount needs
    both quantity and price.
    """
    columns = declared_schema(read_table(spark, folder, "load_columns"), "measures")
    lines = csv_lines(spark, folder).where(F.col("file_path").startswith("incoming/measures/"))
    rows = typed_load(lines, columns, keep=("file_modified",)).where("reason IS NULL")
    month = F.trunc(F.to_date("file_modified"), "month").alias("month")
    return (
        rows.select(month, "typed.*")
        .rollup("month", "code")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("quantity").cast("decimal(28,0)")).alias("quantity"),
            F.sum(F.col("quantity") * F.col("price")).alias("amount"),
        )
        .select("code", "month", "lines", "quantity", "amount")
    )


MEASURES_REPORT_SQL = f"""
WITH m AS (SELECT c AS code, CAST(date_trunc('month', file_modified) AS DATE) AS month,
                  CAST(nullif(q, '') AS BIGINT) AS quantity, CAST(nullif(p, '') AS DOUBLE) AS price
           FROM ({MEASURES_SQL}) WHERE reason IS NULL)
SELECT code, month, count(*) AS lines, CAST(sum(quantity) AS DECIMAL(38,0)) AS quantity, sum(quantity * price) AS amount
FROM m GROUP BY ROLLUP (month, code) HAVING count(*) > 0
"""


def storage_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Live objects and their bytes per top-level folder at the end of each day.

    An object's state changes at most once a day, so each day's totals are
    running sums of the changes. They are kept per folder and day, however many
    objects a folder has.
    """
    marks = deduped(spark, folder).where(F.col("event_type").isin(E.FINALIZE, E.DELETE))
    last = F.max(F.struct("event_time", "generation", "event_id", "event_type", "size_bytes"))
    daily = marks.groupBy(*E.OBJECT_KEY, F.to_date("event_time").alias("day")).agg(last.alias("_last"))
    live = F.col("_last.event_type") == E.FINALIZE
    states = daily.select(
        *E.OBJECT_KEY,
        "day",
        live.cast("bigint").alias("objects"),
        F.when(live, F.coalesce("_last.size_bytes", F.lit(0))).otherwise(0).cast("bigint").alias("bytes"),
    )
    by_object = Window.partitionBy(*E.OBJECT_KEY).orderBy("day")
    top = F.when(F.contains("object_name", F.lit("/")), F.substring_index("object_name", "/", 1)).otherwise("")
    changes = states.select(
        top.alias("folder"),
        "day",
        *[(F.col(c) - F.coalesce(F.lag(c).over(by_object), F.lit(0))).alias(c) for c in ("objects", "bytes")],
    )
    by_folder = Window.partitionBy("folder").orderBy("day")
    end = marks.agg(F.to_date(F.max("event_time"))).scalar()
    totals = (
        changes.groupBy("folder", "day")
        .agg(F.sum("objects").alias("objects"), F.sum("bytes").alias("bytes"))
        .select(
            "folder",
            F.sequence("day", F.coalesce(F.date_sub(F.lead("day").over(by_folder), 1), end)).alias("days"),
            F.sum("objects").over(by_folder).alias("objects"),
            F.sum("bytes").over(by_folder).alias("bytes"),
        )
    )
    return totals.where("objects > 0").select(F.explode("days").alias("day"), "folder", "objects", "bytes")


STORAGE_PER_DAY_SQL = f"""
WITH e AS (SELECT *, CAST(event_time AS DATE) AS d FROM ({DEDUPED_SQL})
           WHERE event_type IN ('OBJECT_FINALIZE', 'OBJECT_DELETE')),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM e),
s AS (SELECT day, bucket, object_name, arg_max(event_type, (event_time, generation, event_id)) AS kind,
             arg_max_null(size_bytes, (event_time, generation, event_id)) AS size
      FROM days JOIN e ON d <= day GROUP BY ALL)
SELECT day, CASE WHEN contains(object_name, '/') THEN split_part(object_name, '/', 1) ELSE '' END AS folder,
       count(*) AS objects, CAST(sum(coalesce(size, 0)) AS BIGINT) AS bytes
FROM s WHERE kind = 'OBJECT_FINALIZE' GROUP BY ALL
"""


def load_latency_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: its first upload notification, the commit that loaded that version, and the time between.

    Files never announced, and versions never loaded, keep nulls. Reruns of a load don't count.
    """
    announced = (
        upload_events(spark, folder)
        .where(F.col("event_type") == E.FINALIZE)
        .groupBy(F.col("object_name").alias("file_path"))
        .agg(F.min(F.struct("publish_time", "generation")).alias("_first"))
        .select("file_path", "_first.generation", F.col("_first.publish_time").alias("notified_at"))
    )
    loaded = (
        read_table(spark, folder, "load_commits")
        .groupBy(F.col("object_name").alias("file_path"), "generation")
        .agg(F.min("committed_at").alias("loaded_at"))
    )
    files = csv_lines(spark, folder).select("file_path").distinct()
    return (
        files.join(announced, "file_path", "left")
        .join(loaded, ["file_path", "generation"], "left")
        .select(
            "file_path",
            "generation",
            "notified_at",
            "loaded_at",
            elapsed("notified_at", "loaded_at", "milliseconds").alias("latency_ms"),
        )
    )


LOAD_LATENCY_PER_FILE_SQL = """
WITH a AS (SELECT object_name, arg_min(generation, (publish_time, generation)) AS generation, min(publish_time) AS notified_at
           FROM upload_events WHERE event_type = 'OBJECT_FINALIZE' GROUP BY object_name),
c AS (SELECT object_name, generation, min(committed_at) AS loaded_at FROM load_commits GROUP BY ALL)
SELECT f.file_path, a.generation, notified_at, loaded_at,
       CAST(trunc(date_diff('microsecond', notified_at, loaded_at) / 1000) AS BIGINT) AS latency_ms
FROM (SELECT DISTINCT file_path FROM csv_lines) f
LEFT JOIN a ON a.object_name = f.file_path
LEFT JOIN c ON c.object_name = f.file_path AND c.generation = a.generation
"""


def peak_load_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the most file versions and bytes that waited for loading at one moment, and what was left at midnight.

    A version waits from its first upload notification to its first commit.
    Changes are added up per moment, and running sums start at the total before
    their minute, so that a busy day is spread over many tasks. Only the
    totals per minute meet in one.
    """
    version = ["object_name", "generation"]
    files = csv_lines(spark, folder).select(F.col("file_path").alias("object_name")).distinct()
    uploads = (
        upload_events(spark, folder)
        .where(F.col("event_type") == E.FINALIZE)
        .groupBy(*version)
        .agg(F.min("publish_time").alias("_from"), F.coalesce(F.max("size_bytes"), F.lit(0)).alias("_size"))
        .join(files, "object_name", "left_semi")
    )
    commits = read_table(spark, folder, "load_commits").groupBy(*version).agg(F.min("committed_at").alias("_to"))
    waits = saved(uploads.join(commits, version, "left").select("_from", "_to", "_size"), "waits")

    def change(at: str, sign: int) -> Column:
        return F.struct(F.col(at).alias("at"), F.lit(sign).alias("files"), (sign * F.col("_size")).alias("bytes"))

    waiting = waits.where("_to IS NULL OR _to > _from")
    changes = waiting.select(F.inline(F.array(change("_from", 1), change("_to", -1)))).where("at IS NOT NULL")
    ends = waits.agg(F.to_date(F.min("_from")).alias("a"), F.to_date(F.greatest(F.max("_from"), F.max("_to"))).alias("b"))
    days = F.transform(F.sequence("a", "b"), lambda day: day.cast("timestamp_ntz"))
    midnights = ends.where("a IS NOT NULL").select(F.explode(days).alias("at"), F.lit(0).alias("files"), F.lit(0).alias("bytes"))
    moments = changes.unionByName(midnights).groupBy("at").agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))
    moments = saved(moments.withColumn("minute", F.date_trunc("minute", "at").cast("timestamp_ntz")), "moments")

    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("minute").agg(F.sum("files").alias("_files"), F.sum("bytes").alias("_bytes"))
    base = minutes.select("minute", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_files", "_bytes")])
    so_far = Window.partitionBy("minute").orderBy("at")
    levels = moments.join(base, "minute").select("at", *[(F.col(f"_{c}") + F.sum(c).over(so_far)).alias(c) for c in ("files", "bytes")])
    return (
        levels.groupBy(F.to_date("at").alias("day"))
        .agg(
            F.max("files").alias("peak_files"),
            F.min(F.struct(-F.col("files"), "at")).getField("at").alias("peak_at"),
            F.max("bytes").alias("peak_bytes"),
            F.max_by("files", "at").alias("left_over"),
        )
    )


PEAK_LOAD_BACKLOG_SQL = """
WITH c AS (SELECT object_name, generation, min(committed_at) AS b FROM load_commits GROUP BY ALL),
v AS (SELECT u.*, c.b FROM (SELECT object_name, generation, min(publish_time) AS a, coalesce(max(size_bytes), 0) AS size FROM upload_events
                            WHERE event_type = 'OBJECT_FINALIZE' AND object_name IN (SELECT file_path FROM csv_lines) GROUP BY ALL) u
      LEFT JOIN c USING (object_name, generation)),
days AS (SELECT unnest(generate_series(date_trunc('day', min(a)), greatest(max(a), max(b)), INTERVAL 1 DAY)) AS t FROM v),
m AS (SELECT t FROM days UNION SELECT a FROM v UNION SELECT b FROM v WHERE b > a),
w AS (SELECT m.t, count(v.a) AS files, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes
      FROM m LEFT JOIN v ON v.a <= m.t AND (v.b IS NULL OR v.b > m.t) GROUP BY m.t)
SELECT CAST(t AS DATE) AS day, max(files) AS peak_files, arg_min(t, (-files, t)) AS peak_at, max(bytes) AS peak_bytes, arg_max(files, t) AS left_over
FROM w GROUP BY ALL
"""


def _texts(kind: T.DataType, value: Column, path: str) -> list[tuple[str, Column]]:
    """Every text column in a value, as (path, list of its texts)."""
    if isinstance(kind, T.StringType):
        return [(path, F.array(value))]
    if isinstance(kind, T.StructType):
        return [found for f in kind for found in _texts(f.dataType, value.getField(f.name), f"{path}.{f.name}")]
    if isinstance(kind, T.MapType):
        keys = _texts(T.ArrayType(kind.keyType), F.map_keys(value), f"{path}.key")
        return keys + _texts(T.ArrayType(kind.valueType), F.map_values(value), f"{path}.value")
    if isinstance(kind, T.ArrayType):
        names = [name for name, _ in _texts(kind.elementType, F.lit(None), path)]
        return [(name, _from_elements(kind, value, path, i)) for i, name in enumerate(names)]
    return []


def _from_elements(kind: T.ArrayType, value: Column, path: str, i: int) -> Column:
    """The texts that the i-th text column of a list's elements holds, over the whole list."""
    return F.flatten(F.transform(value, lambda x: _texts(kind.elementType, x, path)[i][1]))


def find_phone_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every text column of the contacts, at any depth, with its texts and those that hold ten or more digits.

    Shows before a dataset is shared where phone numbers hide that the mask,
    which covers the column phone_number alone, would leave readable.
    """
    df = read_table(spark, folder, "contacts")
    found = [x for f in df.schema for x in _texts(f.dataType, F.col(f"`{f.name}`"), f.name)]
    ten_digits = r"(?:[0-9][^0-9]*+){10}"
    counts = df.agg(
        *[F.sum(F.array_size(F.filter(v, lambda x: x.isNotNull()))).alias(f"texts{i}") for i, (_, v) in enumerate(found)],
        *[F.sum(F.array_size(F.filter(v, lambda x: x.rlike(ten_digits)))).alias(f"phones{i}") for i, (_, v) in enumerate(found)],
    )
    rows = [
        F.struct(
            F.lit(name).alias("column_path"),
            F.coalesce(f"texts{i}", F.lit(0)).cast("bigint").alias("texts"),
            F.coalesce(f"phones{i}", F.lit(0)).cast("bigint").alias("phones"),
            F.lit(name == "phone_number").alias("is_masked"),
        )
        for i, (name, _) in enumerate(found)
    ]
    return counts.select(F.inline(F.array(*rows)))


FIND_PHONE_COLUMNS_SQL = """
WITH t AS (
  SELECT unnest([{'p': 'name', 'v': name}, {'p': 'phone_number', 'v': phone_number}, {'p': 'email', 'v': email},
                 {'p': 'address.street', 'v': address.street}, {'p': 'address.city', 'v': address.city},
                 {'p': 'address.postcode', 'v': address.postcode}]) AS x FROM contacts
  UNION ALL SELECT {'p': 'tags', 'v': unnest(tags)} FROM contacts
)
SELECT p.column_path, count(x.v) AS texts,
       count(*) FILTER (WHERE length(regexp_replace(x.v, '[^0-9]', '', 'g')) >= 10) AS phones,
       p.column_path = 'phone_number' AS is_masked
FROM (SELECT unnest(['name', 'phone_number', 'email', 'tags', 'address.street', 'address.city', 'address.postcode']) AS column_path) p
LEFT JOIN t ON x.p = p.column_path GROUP BY ALL
"""


def masked_extract_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What a consumer of the masked extract must delete and insert to get from one delivery to the next.

    Contacts are told apart by region and id. Those that are new or differ come
    with all their new rows, copies included; removed ones as one row without
    values. A phone that differs only under its mask is no change.
    """
    regions = read_table(spark, folder, "region_codes")
    old, new = (shareable_extract(read_table(spark, folder, name), regions) for name in ("contacts", "contacts_next"))
    sides = old.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
    copies = sides.groupBy(*old.columns).agg(F.sum(1 - F.col("_new")).alias("_old"), F.sum("_new").alias("_new"))
    pair = ["region_key", "id"]
    changes = (
        copies.groupBy(*pair)
        .agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"), F.bool_or(F.col("_old") != F.col("_new")).alias("_differs"))
        .where("_differs")
        .select(*pair, F.when(F.col("_old") == 0, "added").when(F.col("_new") == 0, "removed").otherwise("changed").alias("change"))
    )
    return changes.join(new, pair, "left").select("change", *pair, *[c for c in old.columns if c not in pair])


MASKED_EXTRACT_CHANGES_SQL = f"""
WITH o AS ({MASK_THEN_JOIN_REGIONS_SQL}),
n AS ({MASK_THEN_JOIN_REGIONS_SQL.replace("contacts", "contacts_next")}),
d AS (SELECT region_key, id FROM (SELECT * FROM o EXCEPT ALL SELECT * FROM n)
      UNION SELECT region_key, id FROM (SELECT * FROM n EXCEPT ALL SELECT * FROM o)),
c AS (SELECT region_key, id, CASE WHEN (region_key, id) NOT IN (SELECT (region_key, id) FROM o) THEN 'added'
                                  WHEN (region_key, id) NOT IN (SELECT (region_key, id) FROM n) THEN 'removed'
                                  ELSE 'changed' END AS change FROM d)
SELECT c.change, c.region_key, c.id, n.name, n.phone_number, n.email, n.region_name, n.country_code
FROM c LEFT JOIN n ON n.region_key = c.region_key AND n.id = c.id
"""
