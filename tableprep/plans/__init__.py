"""Queries over the input tables, each a function of (spark, folder).

``folder`` holds one Parquet dataset per table (``csv_lines.parquet``,
``contacts.parquet`` ...). Queries that write take a new folder under the
session's shared work folder and return what they read back.
"""
