"""Speech planning: what each note's audio cell should say, in which voice and file.

For every configured speech target (a source text column and an audio
column), each note gets a text to speak, a voice chosen by its row position,
and a content-addressed audio file name.  Targets of one dataset apply in
order, and a later target that reads an earlier target's column sees the
value the earlier one wrote, so the targets of a record are folded with
``aggregate`` over the target list: a single narrow projection, with no
shuffle, whatever the number of targets.

The work list (files not yet in the store) is a left anti join on
``(dataset, filename)``.  Requests for the same file are grouped with
aggregates, never with a window over a dataset, so a dataset holding a large
share of the notes (and repeating its words) is reduced by partial
aggregation instead of landing on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.functions import sql as S
from cardmill.functions import text as T
from cardmill.functions.text import let
from cardmill.operators.decks import (
    DEFAULT_FEMALE_MARKER, DEFAULT_MALE_MARKER, KNOWN_ENGINES, parse_config, speech_ready,
    speech_targets,
)
from cardmill.operators.media import store
from cardmill.operators.notes import cell, note_limit, record_values, records

OVERRIDE_TYPE = "array<struct<k:string,v:string>>"
PLAN_ITEM = (
    "struct<target_idx:int,field:string,prefix:string,text:string,voice:string,"
    "filename:string,new_value:string,old_value:string,dialogue:boolean,"
    "female_marker:string,male_marker:string>"
)
ACC_TYPE = f"struct<overrides:{OVERRIDE_TYPE},out:array<{PLAN_ITEM}>>"


def rotated_voice(voices="voices", row_idx="row_idx") -> Column:
    """``voices[row_idx mod n]``, or ``default`` for a dataset without voices."""
    v = F.col(voices) if isinstance(voices, str) else voices
    r = F.col(row_idx) if isinstance(row_idx, str) else row_idx
    n = F.size(v)
    return F.coalesce(
        F.when(n > 0, F.get(v, F.try_mod(r, n.cast("bigint")).cast("int"))), F.lit("default")
    )


def voice_rotation(decks: DataFrame, note_rows: DataFrame) -> DataFrame:
    return record_values(decks, note_rows, F.col("config_ok"), voice=rotated_voice())


def audio_name(decks: DataFrame, note_rows: DataFrame) -> DataFrame:
    """Audio file name of each note's word under its dataset's engine (prefix ``word``)."""
    r = records(decks, note_rows, ["voices", "engine"], where=F.col("config_ok"))
    named = r.select(
        "dataset", "row_idx", "engine",
        T.clean_text(cell("fo_word")).alias("text"), rotated_voice().alias("voice"),
    ).filter(F.col("text") != "")
    return named.select(
        "dataset", "row_idx", "text", "voice",
        T.audio_file_name(F.col("engine"), F.lit("word"), F.col("voice"), F.col("text"))
        .alias("filename"),
    )


def _plan_target(acc: Column, item: Column, engine: Column, voice: Column) -> Column:
    t = item["t"]

    def lookup(name: Column) -> Column:
        override = F.try_element_at(F.filter(acc["overrides"], lambda o: o["k"] == name), F.lit(-1))
        return F.when(override.isNotNull(), override["v"]).otherwise(cell(name))

    female = F.coalesce(t["dialogue"]["female_marker"], F.lit(DEFAULT_FEMALE_MARKER))
    male = F.coalesce(t["dialogue"]["male_marker"], F.lit(DEFAULT_MALE_MARKER))

    def with_text(so: Column) -> Column:
        bare = T.strip_sound_refs(so["s"])
        text = F.when(F.coalesce(t["strip_html"], F.lit(False)), T.speakable_text(bare)) \
            .otherwise(T.clean_text(bare))
        return let(F.struct(text.alias("x"), so["o"].alias("o")), with_name)

    def with_name(tx: Column) -> Column:
        text = tx["x"]
        dialogue = (
            F.coalesce(t["dialogue"]["enabled"], F.lit(False)) & text.contains(female) & text.contains(male)
        )
        filename = F.when(
            text != "", T.audio_file_name(engine, t["prefix"], voice, text, dialogue=dialogue)
        )
        return let(F.struct(text.alias("x"), tx["o"].alias("o"), dialogue.alias("d"),
                            filename.alias("f")), planned)

    def planned(b: Column) -> Column:
        old = b["o"]
        new_value = F.when(b["x"] == "", F.when(T.strip(old) != "", F.lit("")).otherwise(old)) \
            .otherwise(T.wrap_sound_ref(b["f"]))
        return F.struct(
            item["idx"].alias("target_idx"), t["field"].alias("field"), t["prefix"].alias("prefix"),
            b["x"].alias("text"), voice.alias("voice"), b["f"].alias("filename"),
            new_value.alias("new_value"), old.alias("old_value"), b["d"].alias("dialogue"),
            female.alias("female_marker"), male.alias("male_marker"),
        )

    def step(p: Column) -> Column:
        return F.struct(
            F.concat(acc["overrides"], F.array(F.struct(p["field"].alias("k"), p["new_value"].alias("v"))))
            .alias("overrides"),
            F.concat(acc["out"], F.array(p)).alias("out"),
        ).cast(ACC_TYPE)

    source_old = F.struct(lookup(t["source"]).alias("s"), lookup(t["field"]).alias("o"))
    return let(let(source_old, with_text), step)


def planned_targets() -> Column:
    """Plan of every target of a record that carries ``header, cells, voices, engine, targets``."""
    items = F.transform("targets", lambda t, i: F.struct(i.alias("idx"), t.alias("t")))
    zero = F.struct(
        F.array().cast(OVERRIDE_TYPE).alias("overrides"),
        F.array().cast(f"array<{PLAN_ITEM}>").alias("out"),
    ).cast(ACC_TYPE)
    voice = rotated_voice()
    return F.aggregate(items, zero, lambda acc, x: _plan_target(acc, x, F.col("engine"), voice))["out"]


def plan_records(r: DataFrame) -> DataFrame:
    """Plan rows of records that carry ``header, cells, voices, engine, targets``."""
    return r.select("dataset", "row_idx", "voices", F.inline(planned_targets()))


def plan_rows(decks: DataFrame, note_rows: DataFrame, limit: int | None = None) -> DataFrame:
    """Plan rows with the old cell and dialogue details kept for later steps."""
    ready = speech_ready(decks) & (F.col("n_targets") > 0)
    r = records(decks, note_rows, ["voices", "engine", "targets"], where=ready)
    if limit:
        scope = note_limit(decks.filter(ready), note_rows, limit).filter("in_scope")
        r = r.join(scope.select("dataset", "row_idx"), ["dataset", "row_idx"], "left_semi")
    return plan_records(r)


def plan_speech(decks: DataFrame, note_rows: DataFrame, limit: int | None = None) -> DataFrame:
    return plan_rows(decks, note_rows, limit).select(
        "dataset", "row_idx", "target_idx", "text", "voice", "filename", "new_value"
    )


def dialogue_split(plan: DataFrame) -> DataFrame:
    """The two speakers' turns of each dialogue text, with their voices."""
    d = plan.filter("dialogue")
    first = F.split_part(F.col("text"), F.col("male_marker"), F.lit(1))
    second = F.split_part(F.col("text"), F.col("male_marker"), F.lit(2))
    a = T.strip(F.replace(first, F.col("female_marker"), F.lit("")))
    b = T.strip(second)
    voice_a = F.coalesce(F.get("voices", 0), F.lit("default"))
    voice_b = F.coalesce(F.get("voices", 1), voice_a)
    turns = F.array(
        F.struct(F.lit(0).alias("turn"), a.alias("text"), voice_a.alias("voice")),
        F.struct(F.lit(1).alias("turn"), b.alias("text"), voice_b.alias("voice")),
    )
    return d.select("dataset", "row_idx", "target_idx", "filename", F.inline(turns)).select(
        "dataset", "row_idx", "target_idx", F.col("turn").cast("int").alias("turn"), "text",
        "voice", "filename",
    )


def _absent(plan: DataFrame, media_files: DataFrame) -> DataFrame:
    named = plan.filter(F.col("filename").isNotNull())
    return named.join(store(media_files).select("dataset", "filename"), ["dataset", "filename"], "left_anti")


def resume_speech(plan: DataFrame, media_files: DataFrame) -> DataFrame:
    """Planned files not yet in the dataset's store, with their first request."""
    first = F.min(F.struct("target_idx", "row_idx", "text", "voice"))
    return (
        _absent(plan, media_files)
        .groupBy("dataset", "filename")
        .agg(first.alias("_f"), F.count("*").alias("requests"))
        .select(
            "dataset", "filename", F.col("_f.text").alias("text"), F.col("_f.voice").alias("voice"),
            F.col("_f.target_idx").alias("first_target_idx"),
            F.col("_f.row_idx").alias("first_row_idx"), "requests",
        )
    )


def first_request(plan: DataFrame, media_files: DataFrame) -> DataFrame:
    """Mark the plan row that generates each missing file; the others reuse it."""
    pending = _absent(plan, media_files).select("dataset", "row_idx", "target_idx", "filename")
    firsts = pending.groupBy("dataset", "filename").agg(
        F.min(F.struct("target_idx", "row_idx")).alias("_first")
    )
    return pending.join(firsts, ["dataset", "filename"]).select(
        "dataset", "row_idx", "target_idx", "filename",
        ((F.col("_first.target_idx") == F.col("target_idx"))
         & (F.col("_first.row_idx") == F.col("row_idx"))).alias("first"),
    )


def tts_counts(plan: DataFrame, media_files: DataFrame) -> DataFrame:
    """Generated, pending, skipped, empty and cleared counts per dataset and target."""
    present = store(media_files).select("dataset", "filename", F.lit(True).alias("_present"))
    marked = plan.where("filename is not null").join(present, ["dataset", "filename"], "left") \
        .unionByName(plan.where("filename is null"), allowMissingColumns=True)
    per = marked.groupBy("dataset", "target_idx").agg(
        F.count_if(F.col("text") == "").alias("empty"),
        F.count_if((F.col("text") == "") & (T.strip("old_value") != "")).alias("cleared"),
        F.count_if(F.col("filename").isNotNull() & F.col("_present").isNull()).alias("pending_rows"),
        F.count_if(F.col("filename").isNotNull() & F.col("_present").isNotNull()).alias("_present_rows"),
    )
    gen = resume_speech(plan, media_files).groupBy("dataset", F.col("first_target_idx").alias("target_idx")) \
        .agg(F.count("*").alias("generated"))
    out = per.join(gen, ["dataset", "target_idx"], "left")
    return out.select(
        "dataset", "target_idx", z("generated").alias("generated"),
        z("pending_rows").alias("pending_rows"),
        (z("_present_rows") + z("pending_rows") - z("generated")).alias("skipped"),
        z("empty").alias("empty"), z("cleared").alias("cleared"),
    )


def speech_errors(deck_sources: DataFrame) -> DataFrame:
    """Datasets whose speech settings cannot be used, with the first fault found.

    An unknown engine comes first, then the first target that lacks its field,
    source or prefix.  Configs that do not parse or have no speech settings
    are not listed.
    """
    v = F.col("_v")
    engine = F.when(F.schema_of_variant(F.variant_get(v, "$.tts.engine", "variant")) == "STRING",
                    F.variant_get(v, "$.tts.engine", "string"))
    unknown = F.variant_get(v, "$.tts.engine", "variant").isNotNull() & ~F.coalesce(engine.isin(KNOWN_ENGINES), F.lit(False))
    targets = F.try_variant_get(v, "$.tts.targets", "array<struct<field:string,source:string,prefix:string>>")
    fault = F.transform(targets, lambda t, i: F.struct(
        i.cast("int").alias("target_idx"),
        F.when(t["field"].isNull(), "target without field").when(t["source"].isNull(), "target without source")
        .when(t["prefix"].isNull(), "target without prefix").alias("reason")))
    first = F.get(F.filter(fault, lambda f: f["reason"].isNotNull()), 0)
    settings = F.json_object_keys(F.get_json_object("config_json", "$.tts"))
    return deck_sources.withColumn("_v", parse_config("config_json")).where(F.size(settings) > 0).select(
        "dataset", F.when(unknown, "unknown engine").otherwise(first["reason"]).alias("reason"),
        F.when(~unknown, first["target_idx"]).alias("target_idx"),
    ).where("reason is not null")


def z(c: str) -> Column:
    """A count column, zero where the outer join found nothing."""
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def locale_substrings(locale: Column) -> Column:
    """Every substring of a lower-cased locale code, the empty string included."""
    low = F.lower(locale)
    n = F.length(low)
    starts = F.sequence(F.lit(1), n + 1)
    return F.array_distinct(F.flatten(F.transform(
        starts, lambda s: F.transform(F.sequence(F.lit(0), n + 1 - s), lambda k: F.substring(low, s, k))
    )))


def voice_match(decks: DataFrame, voices: DataFrame) -> DataFrame:
    """Voices whose locale contains the dataset's language code, case-insensitively.

    Containment is turned into an equi-join: every substring of each locale
    is listed once (a catalogue of a few hundred short codes), so matching
    is a hash join on the language instead of a nested loop.
    """
    subs = voices.select(
        "short_name", "gender", "locale", F.explode(locale_substrings(F.col("locale"))).alias("_sub")
    )
    want = decks.filter("config_ok").select(
        "dataset", F.lower(F.coalesce(F.col("language"), F.lit(""))).alias("_sub")
    )
    m = want.join(subs, "_sub")
    w = Window.partitionBy("dataset").orderBy("short_name")
    return m.select(
        "dataset", F.row_number().over(w).cast("int").alias("rank"), "short_name", "gender", "locale",
        F.count("*").over(Window.partitionBy("dataset")).alias("matches"),
    )


VOICE_MATCH_SQL = f"""
WITH d AS (
  SELECT dataset,
         CASE WHEN json_extract(config_json, '$.tts.language') IS NULL THEN 'de'
              WHEN json_type(config_json, '$.tts.language') = 'VARCHAR'
                THEN json_extract_string(config_json, '$.tts.language')
              ELSE '' END AS language
  FROM deck_sources WHERE {S.CONFIG_OK}
), m AS (
  SELECT d.dataset, v.short_name, v.gender, v.locale FROM d JOIN voices v
    ON contains(lower(v.locale), lower(d.language))
)
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY short_name)::INTEGER AS rank,
       short_name, gender, locale, count(*) OVER (PARTITION BY dataset)::BIGINT AS matches
FROM m
"""
