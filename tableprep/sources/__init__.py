"""Sources and sinks: Parquet datasets, text files as numbered lines, CSV
lookups, and named tables in the session catalog."""

from tableprep.sources.tables import read_table
from tableprep.sources.sinks import (
    append_table,
    check_disjoint,
    create_table_if_absent,
    write_parquet,
)

__all__ = [
    "read_table",
    "append_table",
    "check_disjoint",
    "create_table_if_absent",
    "write_parquet",
]
