"""Each job with reference SQL gives the same rows as that SQL run in DuckDB."""

import datetime
import os

import duckdb
import pytest

from cardmill import queries
from cardmill.oracle_sql import ORACLE_SQL

TABLES = [
    "deck_sources", "note_rows", "media_files", "archive_collections", "archive_notes",
    "archive_cards", "voices", "translation_mappings", "translation_answers",
    "conjugation_answers", "review_decisions",
]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, float):
        return round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    root = os.path.join(data_dir, os.environ.get("ORACLE_SF", "sf0.01"))
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con, root


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, duck, name):
    con, root = duck
    df = getattr(queries, name)(spark, root)
    expected = con.execute(ORACLE_SQL[name]).fetchall()
    got = df.collect()
    assert _rows(got) == _rows(expected)
