"""Speech targets apply in order; a later target sees an earlier target's new value."""

import json

from cardmill.operators import decks as D, speech as S


def test_later_target_reads_earlier_output(spark):
    config = {
        "deck_name": "Chain", "deck_id": 1, "notetype_id": 2, "tools_repo": "r", "tools_version": "v",
        "tts": {"engine": "gtts", "voices": [], "targets": [
            {"field": "a_audio", "source": "word", "prefix": "w"},
            {"field": "b_audio", "source": "a_audio", "prefix": "x"},
            {"field": "a_audio", "source": "word", "prefix": "y", "strip_html": True},
        ]},
    }
    deck_sources = spark.createDataFrame(
        [("d1", json.dumps(config), ["word", "a_audio", "b_audio", "tags"])],
        "dataset string, config_json string, csv_columns array<string>",
    )
    note_rows = spark.createDataFrame(
        [("d1", 0, ["<b>Hund</b>, -e", "", " old ", ""]),
         ("d1", 0, ["<b>Hund</b>, -e", "", " old ", ""]),
         ("d1", 1, ["", "[sound:stale.mp3]", "", ""])],
        "dataset string, row_idx bigint, cells array<string>",
    )
    plan = {(r.row_idx, r.target_idx): r for r in
            S.plan_rows(D.parse_decks(deck_sources), note_rows).collect()}
    assert len(plan) == 6
    first = plan[(0, 0)]
    assert first.text == "Hund, -e"
    assert first.filename.startswith("gtts-w-") and first.new_value == f"[sound:{first.filename}]"
    # The second target reads the first target's new cell: a sound reference only, so no text;
    # its own cell was non-blank, so it is cleared.
    assert plan[(0, 1)].text == "" and plan[(0, 1)].new_value == ""
    # The third target overwrites the first one's column from the cleaned word.
    assert plan[(0, 2)].text == "Hund" and plan[(0, 2)].old_value == first.new_value
    # An empty source clears a set audio cell.
    assert plan[(1, 0)].filename is None and plan[(1, 0)].new_value == ""
