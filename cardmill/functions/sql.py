"""Shared SQL fragments for the reference queries kept beside the operators.

The reference queries restate a job's result in plain SQL (DuckDB dialect)
over the corpus tables registered as views under their own names.  They
share these fragments: the white space set that ``strip`` removes, the CSV
header without its byte-order mark, and the parseable-config test.
"""

from __future__ import annotations

from cardmill.functions.text import WHITESPACE

# The white space characters removed by strip, as a SQL string expression.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"

HEADER = (
    "list_transform(csv_columns, lambda n, i: CASE WHEN i = 1 AND starts_with(n, chr(65279)) "
    "THEN substr(n, 2) ELSE n END)"
)

CONFIG_OK = "(coalesce(json_valid(config_json), false) AND json_type(config_json) = 'OBJECT')"

DEFAULT_FIELDS = (
    "['fo_word', 'fo_sentence', 'na_word', 'na_sentence', 'na_note', "
    "'fo_sentence_audio', 'fo_word_audio']"
)

# CSV column names of the configured fields (the default seven without a list).
FIELD_COLUMNS = (
    f"CASE WHEN json_extract(config_json, '$.fields') IS NULL THEN {DEFAULT_FIELDS} "
    "ELSE json_extract_string(config_json, '$.fields[*].csv') END"
)

NOTES = "SELECT DISTINCT ON (dataset, row_idx) dataset, row_idx, cells FROM note_rows"


def cell(name: str, header: str = "header", cells: str = "cells") -> str:
    """SQL for the value of column ``name`` (an SQL expression) of a record."""
    pos = f"list_position(list_reverse({header}), {name})"
    return f"coalesce(CASE WHEN {pos} > 0 THEN {cells}[len({header}) - {pos} + 1] END, '')"


def strip(expr: str) -> str:
    return f"trim({expr}, {WS})"
