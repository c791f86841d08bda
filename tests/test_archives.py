"""Archives unpacked into datasets and audited, on small invented archives."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from cardmill.operators import archives as A, decks as D
from cardmill.plans import jobs
from cardmill.sources.tables import SCHEMAS, Corpus


def archive(name, fields, media=None, decks=None, db="collection.anki2"):
    models = {"9": {"name": "N", "flds": [{"name": f} for f in fields], "tmpls": [{"name": "t", "qfmt": "{{A}}", "afmt": "b"}]}}
    decks = {"1": {"name": "Default"}, "7": {"name": "Words"}} if decks is None else decks
    media = media or {}
    return (name, datetime(2026, 1, 1), db, db and json.dumps(decks), db and json.dumps(models), db and json.dumps(media), ["collection.anki2", *media])


ARCHIVES = [
    archive("sound", ["Front Side", "Back"], {"0": "a.mp3"}),
    archive("repeats", ["A", "B"], {"0": "a.mp3", "1": "left.mp3", "2": "../up.mp3"}),
    archive("blank", ["A"]),
    archive("alike", ["Word one", "word ONE", "tags"]),
    archive("no fields", []),
    archive("no notes", ["A"]),
    archive("no deck", ["A"], decks={}),
    archive("broken", ["A"], db=None),
]
NOTES = [
    ("sound", 10**13, " x ", "one\x1f[sound:a.mp3]"), ("sound", 5, "", "two\x1f"),
    ("repeats", 1, "", "k\x1f[sound:a.mp3]"), ("repeats", 2, "", "k"), ("repeats", 3, "", "\x1fb"),
    ("blank", 1, "", " \t"),
    ("alike", 1, "t", "same\x1fother\x1fhidden"), ("alike", 2, "", "same\x1fthird"),
    ("no fields", 1, "", "x"), ("no deck", 1, "", "x"), ("broken", 1, "", "x"),
]


def tables(spark):
    notes = [(a, i, "g", 9, 0, tags, flds) for a, i, tags, flds in NOTES]
    return spark.createDataFrame(ARCHIVES, SCHEMAS["archive_collections"]), spark.createDataFrame(notes + notes[:2], SCHEMAS["archive_notes"])


EXPECTED = {
    ("sound", 2, 0, 0, "PASS"), ("repeats", 3, 2, 1, "FAIL"), ("blank", 1, 1, 0, "FAIL"), ("alike", 2, 0, 0, "PASS"),
    ("no fields", 1, 1, 0, "FAIL"), ("no notes", 0, 0, 0, "PASS"), ("no deck", None, 1, 0, "FAIL"), ("broken", None, 1, 0, "FAIL"),
}


def test_unpacked_archives_are_a_corpus(spark, scratch_dir):
    root, out = f"{scratch_dir}/corpus", f"{scratch_dir}/out"
    collections, notes = tables(spark)
    collections.write.parquet(f"{root}/archive_collections.parquet")
    notes.write.parquet(f"{root}/archive_notes.parquet")
    spark.createDataFrame([("sound", 1, 5, 0)], SCHEMAS["archive_cards"]).write.parquet(f"{root}/archive_cards.parquet")
    paths = jobs.archives_job(spark, root, out)
    assert [tuple(r) for r in spark.read.parquet(paths["rejected_media"]).collect()] == [("repeats", "../up.mp3", "separator", 1)]
    assert Corpus(spark, out)["media_files"].where(F.col("filename").contains("/")).count() == 0
    assert {tuple(r) for r in spark.read.parquet(paths["verdicts"]).collect()} == EXPECTED
    # the other jobs read what was written
    verdicts = jobs.validate_job(spark, out, f"{scratch_dir}/validated")["verdicts"]
    assert {(r.dataset, r.errors, r.verdict) for r in spark.read.parquet(verdicts).collect()} == {(e[0], e[2], e[4]) for e in EXPECTED}


def test_parts_of_archives(spark):
    collections, notes = tables(spark)
    split = {(r.archive, r.id): (r["values"], r.tags) for r in A.note_field_split(collections, notes).collect()}
    assert split[("sound", 5)] == (["two", ""], "") and split[("sound", 10**13)] == (["one", "[sound:a.mp3]"], "x")
    assert split[("alike", 1)] == (["same", "other", "hidden"], "t") and split[("no fields", 1)] == ([], "") and ("broken", 1) not in split
    derived = {r.archive: r for r in A.deck_config_derive(collections, "repo", "1").collect()}
    assert set(derived) == {a[0] for a in ARCHIVES} - {"no deck", "broken"}
    config = derived["sound"]
    assert (config.deck_name, config.deck_id, config.notetype_id, config.notetype_name, config.css, config.tools_repo) == ("Words", 7, 9, "N", "", "repo")
    assert [tuple(f) for f in config.fields] == [("Front Side", "front_side"), ("Back", "back")] and [tuple(t) for t in config.templates] == [("t", "{{A}}", "b")]
    names = {tuple(r) for r in A.normalize_names(collections, D.parse_decks(spark.createDataFrame(
        [("d", '{"deck_name": "My  Deck", "tts": {"language": "fr-CA-x"}}', None), ("e", "{}", None)], SCHEMAS["deck_sources"]))).collect()}
    assert {("column", "word ONE", "word_one"), ("bundle", "My  Deck", "My__Deck.apkg"), ("language", "fr-CA-x", "fr")} <= names


def test_archive_media_and_summary(spark):
    media = {"0": "a.mp3", "1": "b.mp3", "2": "a.mp3", "3": "gone.mp3", "4": "b.mp3"}
    row = list(archive("x", ["A", "B"], media))
    row[-1] = ["collection.anki2", "0", "1", "2"]
    collections = spark.createDataFrame([tuple(row), ARCHIVES[-1]], SCHEMAS["archive_collections"])
    assert {tuple(r) for r in A.archive_media_extract(collections).collect()} == {("x", "a.mp3", "2"), ("x", "b.mp3", "1")}
    notes = spark.createDataFrame([("x", i, "g", 1, 1, "", "f") for i in range(3)], SCHEMAS["archive_notes"])
    cards = spark.createDataFrame([("x", i, i // 2, i % 2) for i in range(5)], SCHEMAS["archive_cards"])
    assert {tuple(r) for r in A.ingest_summary(collections, notes, cards).collect()} == {
        ("x", 4, 5, 2, 2, 1, 3, 5, None), ("broken", 1, None, None, None, None, None, None, "no collection")}
