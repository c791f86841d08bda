"""Readers for the corpus tables stored as Parquet, one file or folder per table.

Each table is read with a fixed schema so that keys such as ``dataset`` are
always strings (``007`` stays ``007``) and only the columns a job selects are
read from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "deck_sources": "dataset string, config_json string, csv_columns array<string>",
    "note_rows": "dataset string, row_idx bigint, cells array<string>",
    "media_files": "dataset string, filename string, size_bytes bigint, modified_at timestamp",
    "archive_collections": (
        "archive string, exported_at timestamp, db_member string, decks_json string, "
        "models_json string, media_json string, member_names array<string>"
    ),
    "archive_notes": (
        "archive string, id bigint, guid string, mid bigint, mod bigint, tags string, flds string"
    ),
    "archive_cards": "archive string, id bigint, nid bigint, ord int",
    "voices": "short_name string, gender string, locale string",
    "translation_mappings": (
        "dataset string, mapping_idx int, spec string, source_lang string, "
        "target_lang string, strip_grammar boolean"
    ),
    "translation_answers": (
        "source_lang string, target_lang string, text string, translated string, "
        "error string, answered_at timestamp"
    ),
    "stored_translations": (
        "source_lang string, target_lang string, text string, translated string, "
        "error string, ok boolean, answered_at timestamp"
    ),
    "archive_inbox": "archive string, media_json string",
    "conjugation_answers": (
        "infinitive string, response_json string, error string, fetched_at timestamp"
    ),
    "review_decisions": (
        "dataset string, mapping_idx int, row_idx bigint, choice string, decided_at timestamp"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one corpus table from ``root``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Corpus:
    """The corpus tables of one storage folder, read lazily and once."""

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]
