"""Every step of the deck jobs on one small invented corpus, with its results worked out by hand."""

import hashlib
import json
from datetime import datetime

import pytest

from cardmill.operators import decks as D, media as M, notes as N
from cardmill.operators import speech as S, translation as TR
from cardmill.sources.tables import SCHEMAS

KEYS = {"deck_name": "D", "deck_id": 1, "notetype_id": 2, "tools_repo": "r", "tools_version": "1"}
fields = lambda *names: [{"name": n.title(), "csv": n} for n in names]
DECKS = [
    ("words", {**KEYS, "fields": fields("word", "audio", "slow"), "tts": {"engine": "gtts", "voices": ["v0", "v1", "v2"], "targets": [
        {"field": "audio", "source": "word", "prefix": "w", "dialogue": {"enabled": True}}]}}, ["﻿word", "audio", "slow", "tags", "extra"]),
    ("no notes", {**KEYS, "fields": fields("word", "audio"), "tts": {"targets": [{"field": "audio", "source": "word"}]}}, ["word", "audio", "tags"]),
    ("bare", {}, ["word"]),
    ("late", {**KEYS, "fields": fields("word")}, ["word", "tags"]),
    ("no file", KEYS, None),
    ("cut", None, ["word"]),
]
NOTES = [
    ("words", 0, ["Haus", "[sound:a.mp3]", "", "t1", ""]),
    ("words", 1, ["Haus", " [sound:gone.mp3] ", "", " t1 "]),
    ("words", 2, ["-", "[sound:a.mp3]", "", "", ""]),
    ("words", 3, ["", "", "", "A B", ""]),
    ("words", 4, ["<b> </b>", "x", "", "", ""]),
    ("words", 5, ["Tür", "", "", "", ""]),
    ("words", 6, ["● Ja ■ Nein ● Gut ■ weg", "[sound:a.mp3][sound:b.mp3]", "", "", ""]),
    ("words", 7, ["Haus", "", "", "", ""]),
    ("bare", 0, ["x"]),
    ("late", 0, ["k", ""]), ("late", 10, ["[sound:z.mp3]", ""]),
    ("cut", 0, ["x"]),
]


def audio(key):
    digest = hashlib.sha1(key.encode()).hexdigest()
    return "gtts-w-" + "-".join(digest[i : i + 8] for i in range(0, 40, 8)) + ".mp3"


DOOR = audio("w:v2:Tür")
MEDIA = ["a.mp3", DOOR, *(f"left{i:02}.mp3" for i in range(12))]


@pytest.fixture(scope="module")
def decks(spark):
    rows = [(name, '{"deck_name": "x' if config is None else json.dumps(config), header) for name, config, header in DECKS]
    return D.parse_decks(spark.createDataFrame(rows, SCHEMAS["deck_sources"]))


@pytest.fixture(scope="module")
def notes(spark):
    return spark.createDataFrame(NOTES + NOTES[:3], SCHEMAS["note_rows"])  # some records come twice


@pytest.fixture(scope="module")
def media(spark):
    return spark.createDataFrame([("words", name, 1, datetime(2026, 1, 1)) for name in MEDIA], SCHEMAS["media_files"])


def rows(df, *columns):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in (df.select(*columns) if columns else df).collect()}


def test_orphans_are_previewed(decks, notes, media):
    orphans = M.orphan_media(decks, M.media_refs(decks, notes), media)
    shown = [DOOR, *(f"left{i:02}.mp3" for i in range(9))]
    assert rows(M.orphan_preview(orphans)) == {("words", rank, name, 3) for rank, name in enumerate(shown, 1)}


def test_speech_plan(decks, notes, media):
    assert {v for d, i, v in rows(S.voice_rotation(decks, notes)) if d != "words"} == {"default"}
    plan = S.plan_rows(decks, notes)
    files = {i: f for _, i, f in rows(plan, "dataset", "row_idx", "filename")}
    talk = NOTES[6][2][0]
    assert files == {0: audio("w:v0:Haus"), 1: audio("w:v1:Haus"), 2: audio("w:v2:-"), 3: None, 4: None, 5: DOOR, 6: audio(f"dialogue:w:{talk}"), 7: audio("w:v1:Haus")}
    assert rows(S.first_request(plan, media), "row_idx", "first") == {(0, True), (1, True), (2, True), (6, True), (7, False)}
    assert rows(S.tts_counts(plan, media)) == {("words", 0, 4, 5, 2, 2, 1)}
    assert rows(S.dialogue_split(plan), "row_idx", "turn", "text", "voice") == {(6, 0, "Ja", "v0"), (6, 1, "Nein ● Gut", "v1")}


@pytest.mark.parametrize("limit, scope", [(2, {0, 1}), (-3, {0, 1, 2, 3, 4}), (0, set(range(8))), (None, set(range(8))), (-9, set())])
def test_note_limit(decks, notes, limit, scope):
    found = N.note_limit(decks, notes, limit).where("dataset = 'words'").collect()
    assert len(found) == 8 and {r.row_idx for r in found if r.in_scope} == scope


def test_review_queue(spark):
    decks = D.parse_decks(spark.createDataFrame([("d", "{}", ["a", "b", "c"])], SCHEMAS["deck_sources"]))
    cells = ["Eins<br><hr><br>Zwei", "<i>Haus</i>", "gut [sound:g.mp3]", "Baum"]
    notes = spark.createDataFrame([("d", i, [c, "ja" if i == 0 else "", ""]) for i, c in enumerate(cells)], SCHEMAS["note_rows"])
    maps = spark.createDataFrame([("d", 0, "a:b", "de", "en", False), ("d", 1, "b:c", "de", "en", False)], SCHEMAS["translation_mappings"])
    answers = {"Eins": "One", "Haus": "Haus", "gut": "good", "Baum": None, "ja": "yes"}
    log = spark.createDataFrame([("de", "en", k, v, None if v else "busy", datetime(2026, 1, 1)) for k, v in answers.items()], SCHEMAS["translation_answers"])
    texts = TR.translation_text(decks, notes, maps, True)
    units = TR.translation_units(texts)
    assert rows(units, "mapping_idx", "row_idx", "pos", "unit") == {(0, 0, 0, "Eins"), (0, 0, 1, "Zwei"), (0, 1, 0, "Haus"), (0, 2, 0, "gut"), (0, 3, 0, "Baum"), (1, 0, 0, "ja")}
    queue = TR.review_queue(texts, TR.translation_reassemble(units, TR.store_translation_answers(log)))
    assert rows(queue, "mapping_idx", "row_idx", "seq", "source_text", "auto", "flag", "target_col") == {
        (0, 0, 1, "EinsZwei", "One\n", "translation error: no answer", "b"), (0, 1, 2, "Haus", "Haus", "identical to source", "b"),
        (0, 3, 3, "Baum", "", "translation error: busy", "b"), (1, 0, 4, "ja", "yes", "very short source", "c"),
    }
