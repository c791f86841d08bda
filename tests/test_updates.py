"""Results written back into the notes, on a few invented decks worked out by hand."""

import datetime
import json

from cardmill.operators import archives, decks as D, translation
from cardmill.plans import jobs
from cardmill.sources.tables import SCHEMAS, read_table

DAY = [datetime.datetime(2025, 1, d) for d in range(1, 9)]
SPOKEN = {"tts": {"targets": [{"field": "audio", "source": "b", "prefix": "p"}, {"field": "audio", "source": "a", "prefix": "q"}]}}


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def corpus(spark):
    return {
        "deck_sources": frame(spark, "deck_sources", [
            ("d", json.dumps(SPOKEN), ["﻿a", "x", "x"]), ("verbs", "{}", ["fo_word", "verbformen"]),
            ("refused", "{}", ["a"]), ("no file", "{}", None)]),
        "note_rows": frame(spark, "note_rows", [
            ("d", 0, ["eins", "1", "2\r\n"]), ("d", 0, ["eins", "1", "2\r\n"]), ("d", 1, [""]), ("verbs", 0, ["bieten", "bietet, hat geboten"]),
            ("verbs", 1, ["gehen", "geht, ist gegangen", "surplus"]), ("refused", 0, ["eins"]), ("no file", 0, ["eins"])]),
        "translation_mappings": frame(spark, "translation_mappings", [
            ("d", 0, "a:b", "de", "en", False), ("d", 1, "x:b", "de", "en", False), ("refused", 0, "a", "de", "en", False)]),
        "translation_answers": frame(spark, "translation_answers", [("de", "en", "eins", "one", None, DAY[0]), ("de", "en", "2", "two", None, DAY[0])]),
        "review_decisions": frame(spark, "review_decisions", [("d", 1, 0, "second", DAY[1]), ("d", 0, 1, "never queued", DAY[1])]),
        "conjugation_answers": frame(spark, "conjugation_answers", [("bieten", '{"success": true, "data": {"S3": ["bot"]}}', None, DAY[0])]),
        "media_files": frame(spark, "media_files", []),
    }


def test_other_jobs_read_the_snapshot(spark, scratch_dir):
    root, out = f"{scratch_dir}/corpus", f"{scratch_dir}/updated"
    for name, rows in corpus(spark).items():
        rows.write.parquet(f"{root}/{name}.parquet")
    jobs.update_notes_job(spark, root, out)
    assert {tuple(r) for r in spark.read.parquet(f"{out}/refusals").collect()} == {("refused", "translation", "malformed column mapping")}
    lines = spark.read.text(jobs.export_csv_job(spark, root, f"{scratch_dir}/csv", notes=out)).where("dataset = 'refused'")
    assert [r.value for r in lines.collect()] == ["a", "eins"]
    again = jobs.update_notes_job(spark, root, f"{scratch_dir}/again", notes=out)
    first, second = (sorted(map(tuple, read_table(spark, f, "note_rows").where("dataset = 'd'").collect())) for f in (out, f"{scratch_dir}/again"))
    assert first == second and again["note_rows"].startswith(scratch_dir)
    verdicts = jobs.validate_job(spark, root, f"{scratch_dir}/checked", notes=out)["verdicts"]
    assert spark.read.parquet(verdicts).count() == 4


def test_a_mapping_without_records_has_zero_counts(spark):
    c = corpus(spark)
    maps = frame(spark, "translation_mappings", [("d", 0, "a:b", "de", "en", False), ("empty", 3, "a:b", "de", "en", False)])
    texts = translation.translation_text(D.parse_decks(c["deck_sources"]), c["note_rows"], maps, True)
    joined = translation.translation_reassemble(translation.translation_units(texts), translation.store_translation_answers(c["translation_answers"]))
    assert {tuple(r) for r in translation.translation_counts(texts, joined, maps).collect()} == {("d", 0, 1, 0, 1), ("empty", 3, 0, 0, 0)}


def test_translation_memory_counts_notes_decks_and_options(spark):
    sources = frame(spark, "deck_sources", [(d, "{}", ["a", "b"]) for d in ("p", "q")])
    rows = frame(spark, "note_rows", [("p", 0, ["Haus", "<b>house</b> "]), ("p", 1, ["Haus", "house"]), ("p", 1, ["Haus", "house"]),
                                      ("q", 0, ["Haus", "house"]), ("q", 1, ["Haus", "home"]), ("q", 2, ["Hof", ""])])
    maps = frame(spark, "translation_mappings", [("p", 0, "a:b", "de", "en", False), ("p", 1, "a:b", "de", "en", False), ("q", 0, "a:b", "de", "en", False)])
    found = {tuple(r) for r in translation.translation_memory(D.parse_decks(sources), rows, maps).collect()}
    assert found == {("de", "en", "Haus", "house", 3, 2, 2), ("de", "en", "Haus", "home", 1, 1, 2)}


def test_export_changes_compare_each_export_with_the_one_before(spark):
    decks = json.dumps({"5": {"id": 5, "name": "Deck"}})
    models = json.dumps({"7": {"name": "M", "flds": [{"name": "f"}], "tmpls": []}})
    made = frame(spark, "archive_collections", [(a, DAY[i], "collection.anki2", decks, models, "{}", []) for i, a in enumerate(["c", "b", "a"])])
    held = {"c": {1: "one", 2: "two", 3: "three"}, "b": {1: "one", 2: "TWO"}, "a": {1: "one", 2: "TWO", 3: "three"}}
    notes = frame(spark, "archive_notes", [(a, i, f"g{i}", 7, 0 if a == "c" else 9, " t " if a == "c" else "t", v) for a, n in held.items() for i, v in n.items()])
    found = {tuple(r) for r in archives.export_changes(made, notes).collect()}
    assert found == {("b", "c", 2, "changed"), ("b", "c", 3, "removed"), ("a", "b", 3, "added")}
