"""Jobs on a few invented rows with their results worked out by hand."""

import datetime
import json

from cardmill.functions import text as T
from cardmill.operators import archives, decks as D, speech, translation
from pyspark.sql import functions as F

NOTES = "dataset string, row_idx bigint, cells array<string>"
SOURCES = "dataset string, config_json string, csv_columns array<string>"
MAPPINGS = "dataset string, mapping_idx int, spec string, source_lang string, target_lang string, strip_grammar boolean"
ANSWERS = "source_lang string, target_lang string, text string, translated string, error string, answered_at timestamp"
DAY = [datetime.datetime(2025, 1, d) for d in range(1, 9)]


def translate(spark, specs, header, cells, answers):
    sources = spark.createDataFrame([("d", "{}", header)], SOURCES)
    rows = spark.createDataFrame([("d", 0, cells)], NOTES)
    maps = spark.createDataFrame([("d", i, s, "de", "en", False) for i, s in enumerate(specs)], MAPPINGS)
    log = spark.createDataFrame([("de", "en", k, v, None, DAY[0]) for k, v in answers.items()], ANSWERS)
    found = translation.translate_decks(D.parse_decks(sources), rows, maps, translation.store_translation_answers(log))
    return {r.mapping_idx: r.value for r in found.collect()}


def test_a_mapping_reads_what_earlier_ones_wrote(spark):
    answers = {"eins": "zwei", "zwei": "drei"}
    assert translate(spark, ["a:b", "b:c"], ["a", "b", "c"], ["eins", "alt", "alt"], answers) == {0: "zwei", 1: "drei"}


def test_a_mapping_ignores_what_later_ones_write(spark):
    answers = {"eins": "one", "zwei": "two", "drei": "three"}
    found = translate(spark, ["a:b", "c:b", "d:c"], ["a", "b", "c", "d"], ["eins", "", "zwei", "drei"], answers)
    assert found == {0: "one", 1: "two", 2: "three"}


def test_a_kept_value_keeps_its_line_ends(spark):
    assert translate(spark, ["a:b"], ["a", "b"], ["", "x\r\ny"], {"x": "y"}) == {0: "x\r\ny"}


def test_blank_verb_forms_do_not_stop_the_others(spark):
    rows = spark.createDataFrame([("", "bieten", "bietet"), ("bot an", "anbieten", ", hat angeboten"), ("machte", "machen", "macht")], "past string, inf string, conj string")
    found = rows.select(T.regular_verb(F.col("past")).alias("regular"), T.separable_past(F.col("past"), F.col("inf"), F.col("conj")).alias("past")).collect()
    assert [(r.regular, r.past) for r in found] == [(False, ""), (False, "bot an"), (True, "machte")]


def test_merged_answers_keep_successes_and_old_keys(spark):
    stored = spark.createDataFrame([("de", "en", "a", "old", None, DAY[3]), ("de", "en", "b", None, "busy", DAY[1]), ("de", "en", "c", "only", None, DAY[0])], ANSWERS)
    log = spark.createDataFrame([("de", "en", "a", None, "down", DAY[5]), ("de", "en", "b", "new", None, DAY[0]), ("de", "en", "a", "older", None, DAY[2])], ANSWERS)
    merged = translation.merge_stored_translations(stored, log)
    expected = {("a", "old", None, True, DAY[3]), ("b", "new", None, True, DAY[0]), ("c", "only", None, True, DAY[0])}
    rows = lambda df: {(r.text, r.translated, r.error, r.ok, r.answered_at) for r in df.collect()}
    assert rows(merged) == expected == rows(translation.merge_stored_translations(merged, log))


def test_speech_errors_name_the_first_fault(spark):
    good = {"field": "f", "source": "s", "prefix": "p"}
    configs = {
        "fine": {"tts": {"targets": [good]}}, "case": {"tts": {"engine": "GTTS"}}, "null": {"tts": {"engine": None, "targets": []}},
        "second": {"tts": {"targets": [good, {"field": "f", "prefix": "p"}, {}]}}, "silent": {"tts": {}}, "none": {"deck_name": "x"},
    }
    rows = [(k, json.dumps(c), []) for k, c in configs.items()] + [("cut", '{"tts": {"engine": "x"', []), ("no file", None, []),
        ("twice", '{"deck_id": 1, "deck_id": 2, "tts": {"engine": "x"}}', [])]
    found = {tuple(r) for r in speech.speech_errors(spark.createDataFrame(rows, SOURCES)).collect()}
    assert found == {("case", "unknown engine", None), ("twice", "unknown engine", None), ("null", "unknown engine", None), ("second", "target without source", 1)}


def test_unsafe_media_names(spark):
    names = {"0": "d:/a.mp3", "1": "../a.mp3", "2": "audio\\a.mp3", "3": "C:a.mp3", "4": "a%2Fb.mp3", "5": "/x", "6": "/x", "7": "ok.mp3"}
    rows = [("x", json.dumps(names)), ("cut", '{"0": "/a"'), ("none", None), ("empty", "{}")]
    found = {tuple(r) for r in archives.unsafe_media_names(spark.createDataFrame(rows, "archive string, media_json string")).collect()}
    assert found == {("x", "d:/a.mp3", "absolute", 1), ("x", "../a.mp3", "separator", 1), ("x", "audio\\a.mp3", "separator", 1), ("x", "/x", "absolute", 2)}


def test_id_collisions_keep_the_kinds_apart(spark):
    configs = [("a", '{"deck_id": 1, "notetype_id": 5}', []), ("b", '{"deck_id": "1", "notetype_id": 7}', []), ("c", '{"deck_id": 5}', [])]
    derived = spark.createDataFrame([("z.apkg", 9, 7)], "archive string, deck_id bigint, notetype_id bigint")
    found = {(r.kind, r.id, r.decks, *r.names) for r in archives.id_collisions(D.parse_decks(spark.createDataFrame(configs, SOURCES)), derived).collect()}
    assert found == {("deck", 1, 2, "a", "b"), ("notetype", 7, 2, "b", "z.apkg")}


def test_request_volume_is_exact_for_a_thousand_texts(spark):
    units = spark.range(3000).selectExpr("'de' source_lang", "'en' target_lang", "cast(id % 1000 as string) unit")
    assert [tuple(r) for r in translation.approx_request_volume(units).collect()] == [("de", "en", 3000, 1000.0)]
