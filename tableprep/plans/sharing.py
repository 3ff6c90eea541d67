"""Copies of the contacts for people who must not see who they are."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.generate import concat_template
from tableprep.operators.anonymity import release_in_groups
from tableprep.operators.layout import preview
from tableprep.operators.stand_ins import stand_in_numbers, with_stand_ins
from tableprep.sources.sinks import write_parquet
from tableprep.sources.tables import read_table, table_path
from tableprep.workspace import Scratch, new_run_dir

log = logging.getLogger(__name__)


def anonymous_contact_extract(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Regions, years, areas and tags of contacts, in groups of at least k people; no names, phones or addresses.

    The area is the start of the postcode, as long as the group allows.
    """
    rows = read_table(spark, folder, "contacts").select("id", "region_key", "year", F.col("address.postcode").alias("postcode"), "tags")
    released, withheld = release_in_groups(rows, ["region_key", "year"], "postcode", "id", k)
    log.warning("%d contact rows withheld: fewer than %d people even per region and year", withheld, k)
    return released.select("region_key", "year", "area", "detail", "tags")


def _anonymous_sql(k: int = 5, detail: int = 5) -> str:
    """One round after the other, over whole rows."""
    rounds = [f"l{detail} AS (SELECT region_key, year, coalesce(address.postcode, '') AS p, id, tags FROM contacts)"]
    for n in range(detail, -1, -1):
        people = f"count(DISTINCT id) OVER (PARTITION BY region_key, year, left(p, {n}))"
        rounds.append(f"g{n} AS (SELECT *, {people} AS people FROM l{n})")
        if n:
            rounds.append(f"l{n - 1} AS (SELECT * EXCLUDE people FROM g{n} WHERE people < {k})")
    released = [f"SELECT region_key, year, left(p, {n}) AS area, {n} AS detail, tags FROM g{n} WHERE people >= {k}" for n in range(detail, -1, -1)]
    return f"WITH {', '.join(rounds)} {' UNION ALL '.join(released)}"


ANONYMOUS_CONTACT_EXTRACT_SQL = _anonymous_sql()


def write_test_copies(spark: SparkSession, copies: dict[str, str], preview_rows: int = 5) -> None:
    """Write contact datasets with generated names, emails and phones; ``copies`` names the output path of each input path.

    A phone gets the same number in all copies, and none that a real contact
    has. Addresses are left out. An older copy at an output path is replaced.
    """
    real = {path: spark.read.parquet(path) for path in copies}
    phones = None
    for df in real.values():
        phones = df.select("phone_number") if phones is None else phones.unionByName(df.select("phone_number"))
    scratch = Scratch(spark)
    numbers = stand_in_numbers(phones, scratch)
    for path, df in real.items():
        columns = [c for c in df.columns if c != "address"]
        made = df.withColumns({"name": concat_template("Person_", "id"), "email": concat_template("person_", "id", "@example.com")})
        made = with_stand_ins(made.select(*columns), numbers)
        for row in preview(made, preview_rows).collect():
            log.info("preview: %s", row)
        write_parquet(made, copies[path], inputs=list(copies))
    scratch.drop(numbers)


def contacts_test_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Both contact deliveries as developers get them: equal phones stay equal, and no number reaches a real contact."""
    out = new_run_dir(spark, "test-copies")
    names = ["contacts", "contacts_next"]
    write_test_copies(spark, {table_path(folder, name): table_path(out, name) for name in names})
    first, second = (read_table(spark, out, name).select(F.lit(i).alias("delivery"), "*") for i, name in enumerate(names, 1))
    return first.unionByName(second)
