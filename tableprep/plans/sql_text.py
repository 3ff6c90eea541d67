"""Fragments shared by the reference SQL of the queries (DuckDB dialect)."""

from tableprep.functions.text import WHITESPACE_CODE_POINTS

# The 29 white-space code points as a DuckDB string expression.
WS = "(" + " || ".join(f"chr({c})" for c in WHITESPACE_CODE_POINTS) + ")"


def strip(expr: str) -> str:
    return f"trim({expr}, {WS})"


def no_cr(expr: str) -> str:
    return f"(CASE WHEN suffix({expr}, chr(13)) THEN {expr}[1:length({expr}) - 1] ELSE {expr} END)"


FOLDER = "nullif(regexp_extract(file_path, '(?:^|/)incoming/([^/]+)/', 1), '')"
