"""Text cleaning applied to the cell table.

Each job maps the distinct cells (optionally of some fields only) through one
of the column expressions in ``cardmill.functions.text``; the work is a
narrow projection after the cell explosion, with no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions import text as T
from cardmill.operators.notes import cells

# Word and sentence fields of the supported layouts (default, id/word, front/back).
SPEAKABLE_FIELDS = ["fo_word", "fo_sentence", "word", "front"]
BASE_WORD_FIELDS = ["fo_word", "word"]
SENTENCE_FIELDS = ["fo_sentence", "na_sentence"]


def strip_markup(decks: DataFrame, note_rows: DataFrame) -> DataFrame:
    return cells(decks, note_rows).select(
        "dataset", "row_idx", "field", T.strip_markup("value").alias("clean")
    )


def strip_sound_refs(decks: DataFrame, note_rows: DataFrame) -> DataFrame:
    return cells(decks, note_rows).select(
        "dataset", "row_idx", "field", T.strip_sound_refs("value").alias("clean")
    )


def speakable_text(decks: DataFrame, note_rows: DataFrame) -> DataFrame:
    return cells(decks, note_rows, SPEAKABLE_FIELDS).select(
        "dataset", "row_idx", "field", T.speakable_text("value").alias("speakable")
    )


def sound_ref_name(decks: DataFrame, note_rows: DataFrame) -> DataFrame:
    """Audio cells (fields ending in ``audio``) unwrapped to a file name and re-wrapped."""
    c = cells(decks, note_rows).filter(F.col("field").endswith("audio"))
    c = c.filter(T.strip("value") != "")
    name = T.sound_ref_name("value")
    return c.select(
        "dataset", "row_idx", "field", name.alias("name"), T.wrap_sound_ref(name).alias("wrapped")
    )


def base_word(decks: DataFrame, note_rows: DataFrame) -> DataFrame:
    return cells(decks, note_rows, BASE_WORD_FIELDS).select(
        "dataset", "row_idx", "field", T.base_word("value").alias("base")
    )


def sentence_split(decks: DataFrame, note_rows: DataFrame) -> DataFrame:
    c = cells(decks, note_rows, SENTENCE_FIELDS)
    return c.select(
        "dataset", "row_idx", "field", F.posexplode(T.sentence_split("value")).alias("pos", "sentence")
    ).select("dataset", "row_idx", "field", F.col("pos").cast("int").alias("pos"), "sentence")
