"""The function hooks applied to the contact table and the line stream.

Shows each kind of user function a data team plugs in: a row function
(normalizing e-mail addresses), a batch function (tidying names over pandas
Series), and a generator (one record per field of every landing line).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.hooks import batch_function, flat_map, row_function
from tableprep.functions.text import WHITESPACE
from tableprep.sources.tables import read_table


def normalize_email(value):
    """Lower-case and strip an address; None stays None."""
    return None if value is None else value.strip(WHITESPACE).lower()


def tidy_names(names: pd.Series) -> pd.Series:
    """Strip names and collapse runs of inner white space to one space."""
    return names.str.strip(WHITESPACE).str.split().str.join(" ")


def apply_user_function(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts with a user row function on email and a user batch function on name."""
    df = read_table(spark, folder, "contacts")
    email = row_function(normalize_email, "string")
    names = batch_function(tidy_names, "string")
    return df.select("id", names("name").alias("name"), email("email").alias("email"))


def field_records(spark: SparkSession, folder: str) -> DataFrame:
    """A user generator over the landing lines: one record per stripped, non-empty field."""

    def fields(row):
        for i, field in enumerate(row["value"].split(","), start=1):
            text = field.strip(WHITESPACE)
            if text:
                yield {"file_path": row["file_path"], "line_no": row["line_no"], "position": i, "field": text}

    lines = read_table(spark, folder, "csv_lines").select("file_path", "line_no", "value")
    return flat_map(lines, fields, "file_path string, line_no bigint, position int, field string")


def native_equivalent(spark: SparkSession, folder: str) -> DataFrame:
    """The same result as ``apply_user_function`` with built-in expressions only."""
    from tableprep.functions.text import strip_whitespace

    df = read_table(spark, folder, "contacts")
    tidy = F.array_join(F.filter(F.split(strip_whitespace("name"), f"[{WHITESPACE}]+"), lambda x: x != ""), " ")
    return df.select("id", tidy.alias("name"), F.lower(strip_whitespace("email")).alias("email"))
