"""Note types from the config, its files or the defaults, on invented decks."""

import json

from cardmill.operators import decks as D

OWN = [{"name": "own", "front": "{{A}}{{FrontSide}}", "back": "{{FrontSide}}{{# a }}{{hint:text:A}}{{/a}}{{Tags}}{{}}"}]
CONFIGS = {
    "inline": {"templates": OWN, "css": "x{}", "template_files": {"css": "s.css", "templates": "t.json"}},
    "empty": {"templates": [], "css": "", "template_files": {"css": "s.css", "templates": "t.json"}},
    "files": {"notetype_id": 5, "notetype_name": "N", "template_files": {"css": "s.css", "templates": "t.json"}},
    "css file": {"templates": OWN, "template_files": {"css": "s.css"}},
    "no such file": {"template_files": {"css": "gone.css", "templates": "gone.json"}},
    "default": {"fields": None},
}


def test_the_last_of_repeated_keys_counts(spark):
    config = '{"deck_name": "A", "deck_id": 1, "deck_name": "B", "tts": {"language": "it"}, "deck_id": "2", "css": null}'
    sources = spark.createDataFrame([("d", config, None)], "dataset string, config_json string, csv_columns array<string>")
    row = D.load_deck_configs(sources).first()
    assert row.config_ok and (row.deck_name, row.deck_id, row.language) == ("B", 2, "it")
    assert row.present_keys == ["deck_name", "deck_id", "tts", "css"]
