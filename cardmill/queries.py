"""Ready-made jobs over a corpus folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the corpus tables as Parquet (``deck_sources``,
``note_rows``, ``media_files``, ...).  Each function wires the operators of
``cardmill.operators`` for one result; the pipelines in ``cardmill.plans``
compose the same operators and write their outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmill.operators import cleaning, decks as D, media as M, notes as N
from cardmill.operators import archives as A, speech as S, translation as TR
from cardmill.streaming import speech as speech_stream
from cardmill.sources.tables import Corpus


def _decks(c: Corpus) -> DataFrame:
    return D.parse_decks(c["deck_sources"])


# --- configs and notes -----------------------------------------------------------

def load_deck_configs(spark: SparkSession, root: str) -> DataFrame:
    return D.load_deck_configs(Corpus(spark, root)["deck_sources"])


def ingest_notes(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return N.ingest_notes(_decks(c), c["note_rows"])


def required_keys(spark: SparkSession, root: str) -> DataFrame:
    return D.required_keys(_decks(Corpus(spark, root)))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return D.schema_drift(_decks(Corpus(spark, root)))


def key_check(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return N.key_check(_decks(c), c["note_rows"])


def note_records(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return N.note_records(_decks(c), c["note_rows"])


def tag_counts(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return N.tag_counts(_decks(c), c["note_rows"])


def audio_coverage(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return N.audio_coverage(_decks(c), c["note_rows"])


# --- text cleaning -----------------------------------------------------------------

def strip_markup(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return cleaning.strip_markup(_decks(c), c["note_rows"])


def strip_sound_refs(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return cleaning.strip_sound_refs(_decks(c), c["note_rows"])


def speakable_text(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return cleaning.speakable_text(_decks(c), c["note_rows"])


def sound_ref_name(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return cleaning.sound_ref_name(_decks(c), c["note_rows"])


def base_word(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return cleaning.base_word(_decks(c), c["note_rows"])


def sentence_split(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return cleaning.sentence_split(_decks(c), c["note_rows"])


# --- media -----------------------------------------------------------------------

def media_refs(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return M.media_refs(_decks(c), c["note_rows"])


def media_manifest(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    d = _decks(c)
    return M.media_manifest(M.media_refs(d, c["note_rows"]), c["media_files"])


def orphan_media(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    d = _decks(c)
    return M.orphan_media(d, M.media_refs(d, c["note_rows"]), c["media_files"])


def orphan_preview(spark: SparkSession, root: str) -> DataFrame:
    return M.orphan_preview(orphan_media(spark, root))


def media_inventory(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return M.media_inventory(_decks(c), c["media_files"])


def prune_media(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    d = _decks(c)
    return M.prune_media(d, M.media_refs(d, c["note_rows"]), c["media_files"])


# --- validation ----------------------------------------------------------------------


# --- speech ----------------------------------------------------------------------------

def voice_rotation(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return S.voice_rotation(_decks(c), c["note_rows"])


def audio_name(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return S.audio_name(_decks(c), c["note_rows"])


def plan_speech(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return S.plan_speech(_decks(c), c["note_rows"])


def note_limit(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    c = Corpus(spark, root)
    return N.note_limit(_decks(c), c["note_rows"], n)


def dialogue_split(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return S.dialogue_split(S.plan_rows(_decks(c), c["note_rows"])).drop("filename")


def resume_speech(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return S.resume_speech(S.plan_rows(_decks(c), c["note_rows"]), c["media_files"])


def first_request(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return S.first_request(S.plan_rows(_decks(c), c["note_rows"]), c["media_files"])


def tts_counts(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    d = _decks(c)
    return S.tts_counts(S.plan_rows(d, c["note_rows"]), c["media_files"])


def voice_match(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return S.voice_match(_decks(c), c["voices"])


# --- translation -------------------------------------------------------------------------

def _texts(c: Corpus, all_ok_only: bool = True) -> DataFrame:
    return TR.translation_text(_decks(c), c["note_rows"], c["translation_mappings"], all_ok_only)


def _stored_answers(c: Corpus) -> DataFrame:
    return TR.store_translation_answers(c["translation_answers"])


def ensure_columns(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return TR.ensure_columns(_decks(c), c["translation_mappings"])


def translation_text(spark: SparkSession, root: str) -> DataFrame:
    return _texts(Corpus(spark, root), all_ok_only=False).select(
        "dataset", "mapping_idx", "row_idx", "clean"
    )


def translation_units(spark: SparkSession, root: str) -> DataFrame:
    return TR.translation_units(_texts(Corpus(spark, root), all_ok_only=False))


def store_translation_answers(spark: SparkSession, root: str) -> DataFrame:
    return _stored_answers(Corpus(spark, root))


def translation_flags(spark: SparkSession, root: str) -> DataFrame:
    return TR.translation_flags(_stored_answers(Corpus(spark, root)))


def translation_reassemble(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    units = TR.translation_units(_texts(c, all_ok_only=False))
    return TR.translation_reassemble(units, _stored_answers(c))


def _reassembled(c: Corpus, texts: DataFrame) -> DataFrame:
    return TR.translation_reassemble(TR.translation_units(texts), _stored_answers(c))


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    texts = _texts(c)
    return TR.review_queue(texts, _reassembled(c, texts))


def translation_counts(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    texts = _texts(c)
    return TR.translation_counts(texts, _reassembled(c, texts), c["translation_mappings"])


def translate_decks(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return TR.translate_decks(_decks(c), c["note_rows"], c["translation_mappings"], _stored_answers(c))


def review_translations(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    texts = _texts(c)
    queue = TR.review_queue(texts, _reassembled(c, texts))
    return TR.review_translations(queue, c["review_decisions"])


def translation_request_plan(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return TR.translation_request_plan(TR.translation_units(_texts(c)), _stored_answers(c))


def approx_request_volume(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return TR.approx_request_volume(TR.translation_units(_texts(c, all_ok_only=False)))


# --- verbs ---------------------------------------------------------------------------


# --- archives ---------------------------------------------------------------------------

def primary_deck(spark: SparkSession, root: str) -> DataFrame:
    return A.primary_deck(Corpus(spark, root)["archive_collections"])


def primary_notetype(spark: SparkSession, root: str) -> DataFrame:
    return A.primary_notetype(Corpus(spark, root)["archive_collections"])


def note_field_split(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return A.note_field_split(c["archive_collections"], c["archive_notes"])


def note_meta(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return A.note_meta(c["archive_collections"], c["archive_notes"])


def card_meta(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return A.card_meta(c["archive_collections"], c["archive_cards"])


def archive_media_extract(spark: SparkSession, root: str) -> DataFrame:
    return A.archive_media_extract(Corpus(spark, root)["archive_collections"])


def deck_config_derive(spark: SparkSession, root: str) -> DataFrame:
    return A.deck_config_derive(Corpus(spark, root)["archive_collections"])


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return A.ingest_summary(c["archive_collections"], c["archive_notes"], c["archive_cards"])


def ingest_archives(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return A.ingest_archives(c["archive_collections"], c["archive_notes"])


def merge_archive_exports(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return A.merge_archive_exports(c["archive_collections"], c["archive_notes"])


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return A.normalize_names(c["archive_collections"], _decks(c))


# --- export and bundles ---------------------------------------------------------------------


def streaming_speech_pending(spark: SparkSession, root: str) -> DataFrame:
    return speech_stream.streaming_speech_pending(spark, root)


def merge_stored_translations(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return TR.merge_stored_translations(c["stored_translations"], c["translation_answers"])


def speech_errors(spark: SparkSession, root: str) -> DataFrame:
    return S.speech_errors(Corpus(spark, root)["deck_sources"])


def unsafe_media_names(spark: SparkSession, root: str) -> DataFrame:
    return A.unsafe_media_names(Corpus(spark, root)["archive_inbox"])


def id_collisions(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return A.id_collisions(D.parse_decks(c["deck_sources"]), A.deck_config_derive(c["archive_collections"]))


def translation_memory(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return TR.translation_memory(_decks(c), c["note_rows"], c["translation_mappings"])


def export_changes(spark: SparkSession, root: str) -> DataFrame:
    c = Corpus(spark, root)
    return A.export_changes(c["archive_collections"], c["archive_notes"])
