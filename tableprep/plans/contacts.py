"""Queries over the contact dataset (``contacts``) and its region lookup
(``region_codes``).

Contacts concentrate on a few region keys (one may hold a third of the rows),
so per-region work aggregates contacts per key first, with map-side partial
aggregation, and joins the tiny result to the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.masking import is_masked_value, length_bucket, mask_outcome, phone_shape
from tableprep.operators import dedupe, layout, lookup
from tableprep.operators.households import households
from tableprep.operators.masking import mask_column, verify_masked
from tableprep.sources.files import read_quoted_csv, schema_report
from tableprep.sources.sinks import write_parquet, write_quoted_csv
from tableprep.sources.tables import read_table, table_path
from tableprep.workspace import new_run_dir

CONTACT_COLUMNS = ["id", "name", "phone_number", "email", "region_key", "year", "created_at", "tags", "address"]


def contacts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contacts")


def region_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "region_codes")


# DuckDB form of the mask, for the reference SQL below.
MASK_SQL = """CASE WHEN phone_number IS NULL OR phone_number = '' THEN NULL
     WHEN length(phone_number) < 10 THEN phone_number
     ELSE left(phone_number, 1) || '********' || right(phone_number, 1) END"""


# ---------------------------------------------------------------- masking

def mask_contacts_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write a masked copy of the contact dataset and read it back."""
    from tableprep.plans.jobs import mask_dataset

    out = new_run_dir(spark, "masked")
    mask_dataset(spark, table_path(folder, "contacts"), out)
    return spark.read.parquet(out)


MASK_CONTACTS_DATASET_SQL = f"""
SELECT id, name, {MASK_SQL} AS phone_number, email, region_key, year, created_at, tags, address FROM contacts
"""


SYNTHETIC_SEED = 7


def synthetic_contacts_then_mask(spark: SparkSession, folder: str, seed: int = SYNTHETIC_SEED) -> DataFrame:
    """A synthetic stand-in as large as the contact dataset, generated and then masked.

    As many contacts as the dataset holds get ids 1 to n, template names and
    emails, and seeded ten-digit phones; the raw copy is written, the mask job
    runs over it, and the masked copy is read back. Only the row count of the
    real dataset reaches the driver.
    """
    from tableprep.plans.jobs import generate_then_mask

    n = contacts(spark, folder).count()
    raw, masked = new_run_dir(spark, "synthetic"), new_run_dir(spark, "synthetic-masked")
    generate_then_mask(spark, raw, masked, n=n, seed=seed)
    return spark.read.parquet(masked)


SYNTHETIC_CONTACTS_THEN_MASK_SQL = f"""
WITH ids AS (SELECT i AS id FROM range(1, (SELECT count(*) FROM contacts) + 1) t(i)),
gen AS (
  SELECT id, 'Person_' || id AS name,
         CAST(('0x' || substr(md5('{SYNTHETIC_SEED}:' || id), 1, 15))::BIGINT % 8999999999 + 1000000000 AS VARCHAR)
           AS phone_number,
         'person_' || id || '@example.com' AS email
  FROM ids
)
SELECT id, name, {MASK_SQL} AS phone_number, email FROM gen
"""


def mask_if_present_copy(spark: SparkSession, folder: str) -> DataFrame:
    """The mask job on a dataset with no phone_number column: a warned copy."""
    from tableprep.plans.jobs import mask_dataset

    out = new_run_dir(spark, "copied")
    mask_dataset(spark, table_path(folder, "region_codes"), out)
    return spark.read.parquet(out)


MASK_IF_PRESENT_COPY_SQL = "SELECT * FROM region_codes"


def udf_scalar_mask(spark: SparkSession, folder: str) -> DataFrame:
    """The mask as a row-at-a-time Python function; equals the native mask."""
    from tableprep.functions.hooks import mask_phone_row

    return contacts(spark, folder).select("id", mask_phone_row("phone_number").alias("phone_number"))


UDF_SCALAR_MASK_SQL = f"SELECT id, {MASK_SQL} AS phone_number FROM contacts"


def udf_vectorized_mask(spark: SparkSession, folder: str) -> DataFrame:
    """The batch-wise mask with no length test, as a pandas function."""
    from tableprep.functions.hooks import mask_phone_batch

    return contacts(spark, folder).select("id", mask_phone_batch("phone_number").alias("phone_number"))


UDF_VECTORIZED_MASK_SQL = """
SELECT id, CASE WHEN phone_number IS NULL OR phone_number = '' THEN NULL
                ELSE left(phone_number, 1) || '********' || right(phone_number, 1) END AS phone_number
FROM contacts
"""


def mask_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many phones the mask nulls, keeps short, or masks."""
    return contacts(spark, folder).groupBy(mask_outcome("phone_number").alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows")
    )


MASK_OUTCOME_COUNTS_SQL = """
SELECT CASE WHEN phone_number IS NULL OR phone_number = '' THEN 'nulled'
            WHEN length(phone_number) < 10 THEN 'kept_short' ELSE 'masked' END AS outcome,
       count(*) AS rows
FROM contacts GROUP BY 1
"""


def verify_masked_output(spark: SparkSession, folder: str) -> DataFrame:
    """Run the mask job, then check its output against the source."""
    from tableprep.plans.jobs import mask_dataset

    out = new_run_dir(spark, "masked")
    mask_dataset(spark, table_path(folder, "contacts"), out, preview_rows=0)
    return verify_masked(contacts(spark, folder), spark.read.parquet(out))


VERIFY_MASKED_OUTPUT_SQL = """
SELECT count(*) AS input_rows, count(*) AS output_rows,
       count(*) FILTER (WHERE length(phone_number) >= 10) AS masked_ok,
       count(*) FILTER (WHERE length(phone_number) BETWEEN 1 AND 9) AS short_kept,
       count(*) FILTER (WHERE phone_number IS NULL OR phone_number = '') AS nulls,
       0::BIGINT AS violations
FROM contacts
"""


def mask_and_partition_by_year(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Write the masked contacts partitioned by year; read one year back.

    The read names the partition folder through a filter on the partition
    column, so only that folder is listed and scanned.
    """
    df = contacts(spark, folder)
    out = new_run_dir(spark, "by_year")
    write_parquet(mask_column(df), out, partition_by=["year"], inputs=[table_path(folder, "contacts")])
    back = spark.read.schema(df.schema).parquet(out).where(F.col("year") == year)
    return back.select(*df.columns)


MASK_AND_PARTITION_BY_YEAR_SQL = f"SELECT * FROM ({MASK_CONTACTS_DATASET_SQL}) WHERE year = 2024"


def phone_shape_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per region key: contacts by how their phone is written, its length
    bucket and what the mask does with it.

    Shows, before masking, which values the mask will null, leave readable
    (shorter than ten code points) or cut down, and which are not plain
    digits. One grouped aggregate: a region holding a third of all contacts
    is reduced on the map side to a few rows per task before the shuffle.
    """
    phone = F.col("phone_number")
    return contacts(spark, folder).groupBy(
        "region_key",
        phone_shape(phone).alias("shape"),
        length_bucket(phone).alias("length_bucket"),
        mask_outcome(phone).alias("outcome"),
    ).agg(F.count(F.lit(1)).alias("contacts"))


PHONE_SHAPE_PROFILE_SQL = r"""
SELECT region_key,
       CASE WHEN phone_number IS NULL OR phone_number = '' THEN 'empty'
            WHEN regexp_full_match(phone_number, '[0-9]+') THEN 'digits'
            WHEN regexp_full_match(phone_number, '[0-9 +\-().]+') AND regexp_matches(phone_number, '[0-9]')
              THEN 'punctuated'
            ELSE 'other' END AS shape,
       CASE WHEN phone_number IS NULL OR length(phone_number) = 0 THEN 'none'
            WHEN length(phone_number) < 10 THEN '1-9'
            WHEN length(phone_number) = 10 THEN '10'
            WHEN length(phone_number) <= 15 THEN '11-15' ELSE '16+' END AS length_bucket,
       CASE WHEN phone_number IS NULL OR phone_number = '' THEN 'nulled'
            WHEN length(phone_number) < 10 THEN 'kept_short' ELSE 'masked' END AS outcome,
       count(*) AS contacts
FROM contacts GROUP BY ALL
"""


def rows_per_region_after_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the shareable extract partitioned by year, then count it back.

    The extract is the masked contacts joined to their region name; it is
    written as Parquet partitioned by ``year`` and read back from the written
    files, which is the check a consumer runs after each delivery. Per region
    name and year: rows, phones masked, phones kept short and null phones.
    """
    regions = region_codes(spark, folder).select("region_key", "region_name", "country_code")
    extract = lookup.lookup_join(mask_column(contacts(spark, folder)), regions, "region_key").select(
        "id", "name", "phone_number", "email", "region_key", "region_name", "country_code", "year"
    )
    out = new_run_dir(spark, "extract")
    write_parquet(extract, out, partition_by=["year"], inputs=[table_path(folder, "contacts")])
    back = spark.read.parquet(out)
    phone = F.col("phone_number")
    return back.groupBy("region_name", F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_masked_value(phone)).alias("masked_phones"),
        F.count_if(phone.isNotNull() & ~is_masked_value(phone)).alias("short_phones"),
        F.count_if(phone.isNull()).alias("null_phones"),
    )


ROWS_PER_REGION_AFTER_MASK_SQL = f"""
WITH x AS (
  SELECT r.region_name, c.year, {MASK_SQL.replace('phone_number', 'c.phone_number')} AS phone
  FROM contacts c JOIN region_codes r ON c.region_key = r.region_key
)
SELECT region_name, CAST(year AS INTEGER) AS year, count(*) AS rows,
       count(*) FILTER (WHERE length(phone) = 10 AND substr(phone, 2, 8) = '********') AS masked_phones,
       count(*) FILTER (WHERE phone IS NOT NULL AND NOT (length(phone) = 10 AND substr(phone, 2, 8) = '********'))
         AS short_phones,
       count(*) FILTER (WHERE phone IS NULL) AS null_phones
FROM x GROUP BY 1, 2
"""


def mask_then_join_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Masked contacts with their region name and country code."""
    return shareable_extract(contacts(spark, folder), region_codes(spark, folder))


def shareable_extract(people: DataFrame, regions: DataFrame) -> DataFrame:
    """Contacts as they may leave the house: masked, with region name and country code."""
    regions = regions.select("region_key", "region_name", "country_code")
    joined = lookup.lookup_join(mask_column(people), regions, "region_key")
    return joined.select("id", "name", "phone_number", "email", "region_key", "region_name", "country_code")


MASK_THEN_JOIN_REGIONS_SQL = f"""
SELECT c.id, c.name, {MASK_SQL.replace('phone_number', 'c.phone_number')} AS phone_number, c.email, c.region_key, r.region_name, r.country_code
FROM contacts c JOIN region_codes r ON c.region_key = r.region_key
"""


def replace_dataset(spark: SparkSession, input_path: str, target: str) -> DataFrame:
    """Overwrite whatever is at ``target`` with the dataset at ``input_path``.

    A target equal to, inside, or containing the input is refused before
    anything is written, so the input stays intact. Returns the target read back.
    """
    write_parquet(spark.read.parquet(input_path), target, mode="overwrite", inputs=[input_path])
    return spark.read.parquet(target)


def mask_numeric_phone(df: DataFrame) -> DataFrame:
    """Mask an integer phone column: the result is the mask of its decimal text."""
    return mask_column(df, "phone_number").select("id", "phone_number")


# ---------------------------------------------------------------- reads and layout

def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Only id and phone_number; the scan reads just those two columns."""
    return contacts(spark, folder).select("id", "phone_number")


SELECT_COLUMNS_SQL = "SELECT id, phone_number FROM contacts"


def filter_year(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Contacts of one stored year; the filter is pushed to the Parquet scan."""
    return contacts(spark, folder).where(F.col("year") == year)


FILTER_YEAR_SQL = "SELECT * FROM contacts WHERE year = 2024"


def contacts_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return contacts(spark, folder).groupBy("year").agg(F.count(F.lit(1)).alias("rows"))


CONTACTS_PER_YEAR_SQL = "SELECT year, count(*) AS rows FROM contacts GROUP BY year"


def sample_fraction(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Each contact kept independently with probability ``fraction``."""
    return layout.sample_rows(contacts(spark, folder), fraction, seed)


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the masked contacts."""
    return layout.preview(mask_column(contacts(spark, folder)), n)


def repartition_dataset(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Rewrite the contacts over exactly ``partitions`` files; rows per partition.

    The report is read from the written files (one per partition), so the
    shuffle runs once.
    """
    df = contacts(spark, folder)
    p = partitions or layout.default_partitions(df)
    out = new_run_dir(spark, "rebalanced")
    write_parquet(layout.rebalance(df, p), out, inputs=[table_path(folder, "contacts")])
    files = spark.read.parquet(out).select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("int").alias("partition_id")
    )
    counts = files.groupBy("partition_id").agg(F.count(F.lit(1)).alias("rows"))
    ids = spark.range(p).select(F.col("id").cast("int").alias("partition_id"))
    return ids.join(counts, "partition_id", "left").select(
        "partition_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def cache_reuse(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """A total count and a sample count served from one cached read."""
    with layout.cached(contacts(spark, folder).select("id")) as df:
        total = df.count()
        sampled = layout.sample_rows(df, fraction).count()
    return spark.createDataFrame([(total, sampled)], "total_rows bigint, sample_rows bigint")


def inspect_dataset_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The stored top-level columns of the contact dataset."""
    return schema_report(spark, contacts(spark, folder))


def write_parquet_create(spark: SparkSession, folder: str) -> DataFrame:
    """Write the contacts to a new path in create mode and read them back."""
    out = new_run_dir(spark, "created")
    write_parquet(contacts(spark, folder), out, mode="errorifexists", inputs=[table_path(folder, "contacts")])
    return spark.read.parquet(out)


WRITE_PARQUET_CREATE_SQL = "SELECT * FROM contacts"


def enforce_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Append the contacts to a table that requires id and phone_number; return the violations that stop it."""
    from tableprep.plans.jobs import append_or_report
    from tableprep.workspace import new_table_name

    table = f"{new_table_name('contacts')}.contacts"
    required = ["id", "phone_number"]
    return append_or_report(contacts(spark, folder), table, required, database_location=new_run_dir(spark, "db"))


ENFORCE_REQUIRED_COLUMNS_SQL = """
SELECT id, 'id' AS column_name FROM contacts WHERE id IS NULL
UNION ALL
SELECT id, 'phone_number' AS column_name FROM contacts WHERE phone_number IS NULL
"""


# ---------------------------------------------------------------- lookup join

def broadcast_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts with their region attributes (inner join, lookup broadcast)."""
    return lookup.lookup_join(contacts(spark, folder), region_codes(spark, folder), "region_key")


BROADCAST_LOOKUP_JOIN_SQL = """
SELECT c.region_key, c.id, c.name, c.phone_number, c.email, c.year, c.created_at, c.tags, c.address,
       r.region_name, r.country_code, r.dial_prefix, r.active
FROM contacts c JOIN region_codes r ON c.region_key = r.region_key
"""


def contacts_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per region of the lookup join: contacts and contacts with a maskable phone."""
    per_key = contacts(spark, folder).groupBy("region_key").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count(F.when(F.length("phone_number") >= 10, 1)).alias("masked_phones"),
    )
    regions = region_codes(spark, folder).select("region_key", "region_name")
    # A lookup row listed twice repeats its key's counts, as the row-level
    # join would; grouping again merges equal (key, name) pairs.
    joined = lookup.lookup_join(per_key, regions, "region_key")
    return joined.groupBy("region_key", "region_name").agg(
        F.sum("contacts").alias("contacts"), F.sum("masked_phones").alias("masked_phones")
    )


CONTACTS_PER_REGION_SQL = """
SELECT c.region_key, r.region_name, count(*) AS contacts,
       count(*) FILTER (WHERE length(c.phone_number) >= 10) AS masked_phones
FROM contacts c JOIN region_codes r ON c.region_key = r.region_key
GROUP BY c.region_key, r.region_name
"""


def unmatched_region_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts the inner lookup join drops, per region key."""
    return lookup.unmatched_keys(contacts(spark, folder), region_codes(spark, folder), "region_key").select(
        "region_key", F.col("rows").alias("contacts")
    )


UNMATCHED_REGION_KEYS_SQL = """
SELECT region_key, count(*) AS contacts FROM contacts c
WHERE NOT EXISTS (SELECT 1 FROM region_codes r WHERE r.region_key = c.region_key)
GROUP BY region_key
"""


def duplicate_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup keys listed more than once, with their distinct names."""
    return lookup.duplicate_keys(region_codes(spark, folder), "region_key", "region_name")


DUPLICATE_LOOKUP_KEYS_SQL = """
SELECT region_key, count(*) AS rows,
       coalesce(list_sort(list_distinct(list(region_name) FILTER (WHERE region_name IS NOT NULL))), []) AS names
FROM region_codes GROUP BY region_key HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- repeats

def duplicate_contact_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on two or more rows, with their number of distinct versions."""
    return dedupe.key_versions(contacts(spark, folder), "id").where(F.col("rows") >= 2)


DUPLICATE_CONTACT_IDS_SQL = """
SELECT id, sum(n) AS rows, count(*) AS versions
FROM (SELECT id, name, phone_number, email, region_key, year, created_at, tags, address, count(*) AS n
      FROM contacts GROUP BY ALL)
GROUP BY id HAVING sum(n) >= 2
"""


def contacts_latest_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """The export merged into a table keyed by id: one current record each, the most recently created."""
    from tableprep.sources.keyed import KeyedTable

    table = KeyedTable(new_run_dir(spark, "contacts"), "id", ["created_at"])
    table.merge(contacts(spark, folder), "export")
    return table.current(spark)


def shared_phone_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw phone numbers held by two or more distinct ids.

    Rows collapse per (phone, id) first, so the id count needs no distinct
    aggregate and a hot phone is combined on the map side.
    """
    df = contacts(spark, folder).where(F.col("phone_number").isNotNull() & (F.col("phone_number") != ""))
    per_id = df.groupBy("phone_number", "id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_id.groupBy("phone_number")
        .agg(F.count(F.lit(1)).alias("ids"), F.sum("n").alias("rows"))
        .where(F.col("ids") >= 2)
    )


SHARED_PHONE_NUMBERS_SQL = """
SELECT phone_number, count(DISTINCT id) AS ids, count(*) AS rows
FROM contacts WHERE phone_number IS NOT NULL AND phone_number <> ''
GROUP BY phone_number HAVING count(DISTINCT id) >= 2
"""


def approx_distinct_phones_per_region(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per region key: contacts and an estimate of distinct raw phones."""
    return contacts(spark, folder).groupBy("region_key").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.approx_count_distinct("phone_number", rsd).alias("approx_phones"),
    )


def contact_households(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts grouped by the phone numbers they share, so that each household is called once."""
    return households(contacts(spark, folder))


# ---------------------------------------------------------------- delivery

def deliver_extract_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The shareable extract written as quoted CSV files, and read back from them."""
    extract, path = mask_then_join_regions(spark, folder), new_run_dir(spark, "extract-csv")
    write_quoted_csv(extract, path)
    return read_quoted_csv(spark, path, extract.schema)


DELIVER_EXTRACT_CSV_SQL = MASK_THEN_JOIN_REGIONS_SQL
