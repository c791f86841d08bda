"""Deck configs: parse every dataset's config JSON into one typed table.

A dataset's config is a JSON object with five required keys and optional
blocks (fields, templates, css, speech).  Configs are hand-edited, so the
parser tolerates quoted ids, nulls, unknown keys and truncated files: a config
that is not a JSON object gives ``config_ok = false`` and null columns.

Parsing uses Spark's variant type (``try_parse_json``) so that the JSON type
of a value can be checked (an id may be a number or a quoted string) and
``json_object_keys`` to keep the top-level keys in document order.  The deck
table has one row per dataset; the note jobs join it to the notes by
``dataset`` and adaptive execution broadcasts it when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.functions import sql as S
from cardmill.functions.text import strip

# Field layout used when a config has no "fields" list: name equals CSV column.
DEFAULT_FIELD_NAMES = [
    "fo_word", "fo_sentence", "na_word", "na_sentence", "na_note",
    "fo_sentence_audio", "fo_word_audio",
]
# Config keys every deck needs.
REQUIRED_KEYS = ["deck_name", "deck_id", "notetype_id", "tools_repo", "tools_version"]
# Speech defaults: engine, language; the engines the planner knows.
DEFAULT_ENGINE = "edge-tts"
DEFAULT_LANGUAGE = "de"
KNOWN_ENGINES = ["edge-tts", "gtts"]
# Card templates and styling of decks that have none: each word asks for the other.
DEFAULT_TEMPLATES = [
    ("Foreign to native", "<p>{{fo_word}}</p>", "<p>{{na_word}}</p>"),
    ("Native to foreign", "<p>{{na_word}}</p>", "<p>{{fo_word}}</p>"),
]
DEFAULT_CSS = ".card { font-size: 22px; text-align: center; }"
# Dialogue markers when a target's dialogue block names none.
DEFAULT_FEMALE_MARKER = "●"
DEFAULT_MALE_MARKER = "■"
# Note type name used by deck bundles whose config has none.
DEFAULT_NOTETYPE_NAME = "Vocabulary"
BOM = "﻿"

FIELD_TYPE = "array<struct<name:string,csv:string>>"
TEMPLATE_TYPE = "array<struct<name:string,front:string,back:string>>"
TARGET_TYPE = (
    "array<struct<field:string,source:string,prefix:string,strip_html:boolean,"
    "dialogue:struct<enabled:boolean,female_marker:string,male_marker:string>>>"
)


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _json_string(v: Column, path: str) -> Column:
    """String value at ``path``, null for any other JSON type."""
    return F.when(_json_type(v, path) == "STRING", F.variant_get(v, path, "string"))


def _json_id(v: Column, path: str) -> Column:
    """A JSON integer, or a string of ASCII digits, as bigint; else null."""
    t = _json_type(v, path)
    text = F.variant_get(v, path, "string")
    return F.when(
        t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(v, path, "bigint")
    ).when((t == "STRING") & text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def _has_key(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant").isNotNull()


def _last_values(config: str) -> Column:
    """A JSON object in which top-level keys repeat, with the last value of each key."""
    entries = F.map_entries(F.from_json(config, "map<string,variant>"))
    keys = F.json_object_keys(config)
    last = F.filter(entries, lambda e, i: F.array_position(F.reverse(keys), e["key"]) == F.size(keys) - i)
    return F.to_variant_object(F.map_from_entries(last))


def parse_config(config: str) -> Column:
    """A config as a variant, null if it is no JSON. Of repeated keys the last one counts."""
    return F.coalesce(F.try_parse_json(config), F.when(F.json_object_keys(config).isNotNull(), _last_values(config)))


def header_names(csv_columns) -> Column:
    """CSV header with a leading byte-order mark removed from the first name."""
    c = F.col(csv_columns) if isinstance(csv_columns, str) else csv_columns
    return F.transform(
        c, lambda name, i: F.when(i == 0, F.regexp_replace(name, f"^{BOM}", "")).otherwise(name)
    )


def parse_decks(deck_sources: DataFrame) -> DataFrame:
    """The typed deck table: one row per ``deck_sources`` row.

    Besides the public columns it carries what later jobs need: the cleaned
    CSV header, templates, CSS, tool keys and the speech targets.
    """
    v = parse_config("config_json")
    keys = F.array_distinct(F.json_object_keys("config_json"))
    src = deck_sources.select(
        "dataset", "config_json", "csv_columns", v.alias("_v"), keys.alias("_keys")
    )
    ok = F.col("_keys").isNotNull() & F.col("_v").isNotNull()
    vv = F.col("_v")
    default_fields = F.array(
        *[F.struct(F.lit(n).alias("name"), F.lit(n).alias("csv")) for n in DEFAULT_FIELD_NAMES]
    )
    fields = F.when(_has_key(vv, "$.fields"), F.try_variant_get(vv, "$.fields", FIELD_TYPE)) \
        .otherwise(default_fields)
    templates = F.try_variant_get(vv, "$.templates", TEMPLATE_TYPE)
    has_templates = _has_key(vv, "$.templates")
    targets = F.try_variant_get(vv, "$.tts.targets", TARGET_TYPE)
    language_node = F.variant_get(vv, "$.tts.language", "variant")
    cols = {
        "config_ok": ok,
        "present_keys": F.col("_keys"),
        "deck_name": _json_string(vv, "$.deck_name"),
        "deck_id": _json_id(vv, "$.deck_id"),
        "notetype_id": _json_id(vv, "$.notetype_id"),
        "notetype_name": _json_string(vv, "$.notetype_name"),
        "fields": fields,
        "n_templates": F.when(
            has_templates & F.size(templates).isNotNull(), F.size(templates)
        ).otherwise(F.lit(len(DEFAULT_TEMPLATES))),
        "engine": F.coalesce(_json_string(vv, "$.tts.engine"), F.lit(DEFAULT_ENGINE)),
        "language": F.when(language_node.isNull(), F.lit(DEFAULT_LANGUAGE)).otherwise(
            _json_string(vv, "$.tts.language")
        ),
        "language_is_null": F.coalesce(F.is_variant_null(language_node), F.lit(False)),
        "language_given": _json_string(vv, "$.tts.language"),
        "voices": F.coalesce(
            F.try_variant_get(vv, "$.tts.voices", "array<string>"), F.array().cast("array<string>")
        ),
        "n_targets": F.coalesce(F.size(targets), F.lit(0)),
        "targets": F.coalesce(targets, F.array().cast(TARGET_TYPE)),
        "engine_given": _has_key(vv, "$.tts.engine"),
        "templates": templates,
        "css": _json_string(vv, "$.css"),
        "css_path": _json_string(vv, "$.template_files.css"),
        "templates_path": _json_string(vv, "$.template_files.templates"),
        "tools_repo": _json_string(vv, "$.tools_repo"),
        "tools_version": _json_string(vv, "$.tools_version"),
    }
    typed = src.select(
        "dataset",
        "csv_columns",
        F.col("config_json").isNotNull().alias("has_config"),
        *[F.when(ok, c).alias(name) if name != "config_ok" else c.alias(name)
          for name, c in cols.items()],
    )
    return typed.withColumns({
        "expected_columns": F.concat(
            F.transform("fields", lambda f: f["csv"]), F.array(F.lit("tags"))
        ),
        "header": header_names("csv_columns"),
        "has_csv": F.col("csv_columns").isNotNull(),
    })


def load_deck_configs(deck_sources: DataFrame) -> DataFrame:
    """Public view of the deck table."""
    return parse_decks(deck_sources).select(
        "dataset", "config_ok", "present_keys", "deck_name", "deck_id", "notetype_id",
        "notetype_name", "fields", "expected_columns",
        F.col("n_templates").cast("int").alias("n_templates"),
        "engine", "language", "voices", F.col("n_targets").cast("int").alias("n_targets"),
    )


def config_problems(decks: DataFrame) -> DataFrame:
    """Datasets whose config is missing or not a JSON object."""
    return decks.filter(~F.col("config_ok")).select(
        "dataset",
        F.when(F.col("has_config"), F.lit("unparseable")).otherwise(F.lit("missing"))
        .alias("problem"),
    )


def required_keys(decks: DataFrame) -> DataFrame:
    """Required keys absent from each parseable config; a JSON null counts as present."""
    required = F.array(*[F.lit(k) for k in REQUIRED_KEYS])
    return decks.filter("config_ok").select(
        "dataset",
        F.explode(F.array_except(required, F.col("present_keys"))).alias("missing_key"),
    )


def schema_drift(decks: DataFrame) -> DataFrame:
    """Missing and extra CSV columns against the configured fields plus ``tags``."""
    ready = decks.filter(F.col("config_ok") & F.col("has_csv"))
    missing = ready.select(
        "dataset", F.lit("missing").alias("kind"),
        F.explode(F.array_except("expected_columns", "header")).alias("column_name"),
    )
    extra = ready.select(
        "dataset", F.lit("extra").alias("kind"),
        F.explode(F.array_except("header", "expected_columns")).alias("column_name"),
    )
    return missing.unionByName(extra)


def speech_targets(decks: DataFrame) -> DataFrame:
    """One row per configured speech target of each parseable config."""
    return decks.filter("config_ok").select(
        "dataset", "engine", "voices", F.posexplode("targets").alias("target_idx", "target")
    ).select(
        "dataset", "engine", "voices", F.col("target_idx").cast("int").alias("target_idx"),
        "target",
        F.coalesce(F.col("target.prefix"), F.col("target.field")).alias("label"),
    )


def speech_ready(decks: DataFrame) -> Column:
    """A config the speech planner accepts: known engine, every target complete."""
    complete = F.forall(
        "targets",
        lambda t: t["field"].isNotNull() & t["source"].isNotNull() & t["prefix"].isNotNull(),
    )
    return F.col("config_ok") & F.col("engine").isin(KNOWN_ENGINES) & complete


REQUIRED_KEYS_SQL = f"""
SELECT dataset, k AS missing_key
FROM deck_sources, unnest({[*REQUIRED_KEYS]}) AS t(k)
WHERE {S.CONFIG_OK} AND NOT list_contains(json_keys(config_json), k)
"""

SCHEMA_DRIFT_SQL = f"""
WITH d AS (
  SELECT dataset, {S.HEADER} AS header, list_append({S.FIELD_COLUMNS}, 'tags') AS expected
  FROM deck_sources WHERE {S.CONFIG_OK} AND csv_columns IS NOT NULL
)
SELECT DISTINCT dataset, 'missing' AS kind, c AS column_name
FROM d, unnest(expected) AS t(c) WHERE NOT list_contains(header, c)
UNION ALL
SELECT DISTINCT dataset, 'extra', c FROM d, unnest(header) AS t(c) WHERE NOT list_contains(expected, c)
"""
