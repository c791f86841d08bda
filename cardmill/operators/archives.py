"""Exported deck archives: unpack their collections into datasets.

An archive's collection carries its decks and note types as JSON objects
keyed by id, whose *document order* matters: the dataset takes the first
deck not named ``Default`` and the first note type.  ``from_json`` into a
map keeps that order (the map stores keys as they are read), so choosing is
an array expression per archive.  Notes are split on U+001F into the chosen
note type's fields whatever their own model, and numbered by note id within
the archive with block offsets, so one huge archive is not ranked in a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.functions import text as T
from cardmill.operators.ordering import dense_number

FIELD_SEPARATOR = "\x1f"
DEFAULT_DECK_NAME = "Default"
DECKS_TYPE = "map<string,struct<name:string>>"
MODELS_TYPE = (
    "map<string,struct<name:string,flds:array<struct<name:string>>,"
    "tmpls:array<struct<name:string,qfmt:string,afmt:string>>,css:string>>"
)
MEDIA_TYPE = "map<string,string>"


def good_archives(collections: DataFrame) -> DataFrame:
    return collections.filter(F.col("db_member").isNotNull())


def _id_of(key: Column) -> Column:
    return F.when(key.rlike("^[0-9]+$"), key.try_cast("bigint"))


def primary_deck(collections: DataFrame) -> DataFrame:
    """First deck in document order not named ``Default``, else the first deck."""
    entries = F.map_entries(F.from_json("decks_json", DECKS_TYPE))
    named = good_archives(collections).select("archive", entries.alias("_e")).filter(F.size("_e") > 0)
    chosen = F.coalesce(
        F.try_element_at(
            F.filter("_e", lambda e: ~F.coalesce(e["value"]["name"] == DEFAULT_DECK_NAME, F.lit(False))),
            F.lit(1),
        ),
        F.get("_e", 0),
    )
    return named.select(
        "archive", chosen["key"].alias("deck_key"), chosen["value"]["name"].alias("deck_name")
    )


def primary_notetype(collections: DataFrame) -> DataFrame:
    """First note type in document order: id, name, field names, templates and CSS."""
    entries = F.map_entries(F.from_json("models_json", MODELS_TYPE))
    m = good_archives(collections).select("archive", entries.alias("_e")).filter(F.size("_e") > 0)
    first = F.get("_e", 0)
    return m.select(
        "archive",
        _id_of(first["key"]).alias("notetype_id"),
        first["value"]["name"].alias("name"),
        F.coalesce(F.transform(first["value"]["flds"], lambda f: f["name"]),
                   F.array().cast("array<string>")).alias("field_names"),
        F.coalesce(first["value"]["tmpls"],
                   F.array().cast("array<struct<name:string,qfmt:string,afmt:string>>")).alias("templates"),
        F.coalesce(first["value"]["css"], F.lit("")).alias("css"),
    )


def _good_notes(collections: DataFrame, notes: DataFrame) -> DataFrame:
    return notes.dropDuplicates(["archive", "id"]).join(
        good_archives(collections).select("archive"), "archive", "left_semi"
    )


def note_field_split(collections: DataFrame, notes: DataFrame) -> DataFrame:
    """Each note's packed fields split into the primary note type's fields."""
    nt = primary_notetype(collections).select("archive", "field_names")
    n = _good_notes(collections, notes).join(nt, "archive", "left")
    parts = F.split(F.col("flds"), FIELD_SEPARATOR, -1)
    names = F.coalesce(F.col("field_names"), F.array().cast("array<string>"))
    return n.select(
        "archive", "id",
        F.transform(names, lambda _, i: F.coalesce(F.get(parts, i), F.lit(""))).alias("values"),
        T.strip("tags").alias("tags"),
    )


def note_meta(collections: DataFrame, notes: DataFrame) -> DataFrame:
    return _good_notes(collections, notes).select(
        "archive", F.col("id").alias("anki_note_id"),
        F.substring_index("flds", FIELD_SEPARATOR, 1).alias("field_note_id"), "guid", "mod",
    )


def card_meta(collections: DataFrame, cards: DataFrame) -> DataFrame:
    return (
        cards.dropDuplicates(["archive", "id"])
        .join(good_archives(collections).select("archive"), "archive", "left_semi")
        .select("archive", F.col("id").alias("card_id"), F.col("nid").alias("anki_note_id"), "ord")
    )


def _media_entries(collections: DataFrame) -> DataFrame:
    entries = F.map_entries(F.from_json("media_json", MEDIA_TYPE))
    return good_archives(collections).select(
        "archive", "member_names", F.posexplode(entries).alias("pos", "_m")
    ).select("archive", "member_names", "pos", F.col("_m.key").alias("member"),
             F.col("_m.value").alias("filename"))


def archive_media_extract(collections: DataFrame) -> DataFrame:
    """Media names per archive: mapped entries whose blob exists; the last entry wins a name."""
    e = _media_entries(collections).filter(F.array_contains("member_names", F.col("member")))
    e = e.filter(F.col("filename").isNotNull())
    return e.groupBy("archive", "filename").agg(F.max_by("member", "pos").alias("member"))


def unsafe_media_names(inbox: DataFrame) -> DataFrame:
    """Media names in received archives that would leave the media folder.

    A name is unsafe if it holds a path separator; ``members`` counts the
    archive entries mapped to it.  Archives without a readable map are skipped.
    """
    names = inbox.where(F.json_object_keys("media_json").isNotNull()).select(
        "archive", F.explode(F.map_values(F.from_json("media_json", MEDIA_TYPE))).alias("filename"))
    absolute = F.col("filename").rlike(r"^([A-Za-z]:)?[/\\]")
    return names.where(F.col("filename").rlike(r"[/\\]")).groupBy("archive", "filename").agg(
        F.count("*").alias("members")).select(
        "archive", "filename", F.when(absolute, "absolute").otherwise("separator").alias("reason"), "members")


def id_collisions(decks: DataFrame, derived: DataFrame) -> DataFrame:
    """Deck ids and note type ids that two or more configs carry.

    ``decks`` are parsed dataset configs, ``derived`` those of exported archives.
    """
    configs = decks.where("config_ok").select(F.col("dataset").alias("name"), "deck_id", "notetype_id").union(
        derived.select("archive", "deck_id", "notetype_id"))
    ids = configs.select("name", F.stack(
        F.lit(2), F.lit("deck"), F.col("deck_id"), F.lit("notetype"), F.col("notetype_id")).alias("kind", "id"))
    return ids.where("id is not null").groupBy("kind", "id").agg(
        F.count("*").alias("decks"), F.array_sort(F.collect_list("name")).alias("names")).where("decks > 1")


def deck_config_derive(collections: DataFrame, tools_repo: str | None = None,
                       tools_version: str | None = None) -> DataFrame:
    """A dataset config per archive from its primary deck and note type."""
    deck = primary_deck(collections)
    nt = primary_notetype(collections)
    return deck.join(nt, "archive").select(
        "archive", "deck_name", _id_of(F.col("deck_key")).alias("deck_id"),
        "notetype_id", F.col("name").alias("notetype_name"),
        F.transform("field_names", lambda n: F.struct(
            n.alias("name"), T.normalize_column_name(n).alias("csv"))).alias("fields"),
        F.transform("templates", lambda t: F.struct(
            t["name"].alias("name"), t["qfmt"].alias("front"), t["afmt"].alias("back"))).alias("templates"),
        "css",
        F.lit(tools_repo).cast("string").alias("tools_repo"),
        F.lit(tools_version).cast("string").alias("tools_version"),
    )


def config_json(derived: DataFrame) -> DataFrame:
    """The derived config as JSON text, as a dataset's config file holds it."""
    body = F.struct("deck_name", "deck_id", "notetype_id", "notetype_name", "tools_repo",
                    "tools_version", "fields", "templates", "css")
    return derived.select("archive", F.to_json(body, {"ignoreNullFields": "false"}).alias("config_json"))


def ingest_summary(collections: DataFrame, notes: DataFrame, cards: DataFrame) -> DataFrame:
    """Per archive: entries, media, fields, templates, notes and cards, or an error."""
    media_map = F.from_json("media_json", MEDIA_TYPE)
    base = collections.select(
        "archive", F.size("member_names").cast("int").alias("entries"),
        F.col("db_member").isNotNull().alias("_good"),
        F.coalesce(F.size(media_map), F.lit(0)).cast("bigint").alias("_mapped"),
    )
    copied = archive_media_extract(collections).groupBy("archive").agg(F.count("*").alias("_copied"))
    nt = primary_notetype(collections).select(
        "archive", F.size("field_names").alias("_fields"), F.size("templates").alias("_templates")
    )
    n = notes.dropDuplicates(["archive", "id"]).groupBy("archive").agg(F.count("*").alias("_notes"))
    c = cards.dropDuplicates(["archive", "id"]).groupBy("archive").agg(F.count("*").alias("_cards"))
    j = base.join(copied, "archive", "left").join(nt, "archive", "left") \
        .join(n, "archive", "left").join(c, "archive", "left")

    def good(col: Column, cast: str) -> Column:
        return F.when(F.col("_good"), F.coalesce(col, F.lit(0)).cast(cast))

    return j.select(
        "archive", "entries",
        good(F.col("_mapped"), "bigint").alias("media_mapped"),
        good(F.col("_copied"), "bigint").alias("media_copied"),
        good(F.col("_fields"), "int").alias("fields"),
        good(F.col("_templates"), "int").alias("templates"),
        good(F.col("_notes"), "bigint").alias("notes"),
        good(F.col("_cards"), "bigint").alias("cards"),
        F.when(~F.col("_good"), F.lit("no collection")).alias("error"),
    )


def archive_errors(collections: DataFrame) -> DataFrame:
    return collections.filter(F.col("db_member").isNull()).select(
        "archive", F.lit("no collection").alias("error")
    )


def archive_columns(collections: DataFrame) -> DataFrame:
    """Columns of each archive's notes, ``array<struct<field, pos>>``, without the tags.

    Of names that normalise alike the last position wins, and a field named ``tags``
    gives way to the note's own tags.
    """
    cols = primary_notetype(collections).select("archive", F.transform(
        "field_names", lambda n, i: F.struct(T.normalize_column_name(n).alias("field"), i.alias("pos"))
    ).alias("_c"))
    return cols.select("archive", F.filter("_c", lambda c: (c["field"] != "tags") & (
        F.array_position(F.reverse(F.transform("_c", lambda x: x["field"])), c["field"])
        == F.size("_c") - c["pos"]
    )).alias("columns"))


def _numbered_notes(collections: DataFrame, notes: DataFrame) -> DataFrame:
    """Notes of good archives in order of their ids: ``archive, row_idx, header, values``, tags last."""
    good = _good_notes(collections, notes).join(archive_columns(collections), "archive")
    parts = F.split(F.col("flds"), FIELD_SEPARATOR, -1)
    values = F.concat(F.transform("columns", lambda c: F.coalesce(F.get(parts, c["pos"]), F.lit(""))), F.array(T.strip("tags")))
    return dense_number(good.select("archive", "id", "columns", values.alias("values")), ["archive"], ["id"], name="_n") \
        .select("archive", (F.col("_n") - 1).alias("row_idx"), _header("columns").alias("header"), "values")


def _header(columns: str) -> Column:
    return F.concat(F.transform(columns, lambda c: c["field"]), F.array(F.lit("tags")))


def ingest_archives(collections: DataFrame, notes: DataFrame) -> DataFrame:
    """Every note of every good archive as cells under its primary note type's columns."""
    cells = F.arrays_zip(F.col("header").alias("field"), F.col("values").alias("value"))
    return _numbered_notes(collections, notes).select("archive", "row_idx", F.inline(cells))


def archives_as_datasets(collections: DataFrame, notes: DataFrame, tools_repo: str | None = None,
                         tools_version: str | None = None) -> dict[str, DataFrame]:
    """Archives in the form of the corpus tables, each a dataset named after its archive.

    Gives ``deck_sources``, ``note_rows`` and ``media_files``, so that every job on datasets runs on
    archives as well. An archive without a collection, a deck or a note type has no config and no header.
    """
    configs = config_json(deck_config_derive(collections, tools_repo, tools_version)).join(archive_columns(collections), "archive")
    sources = collections.select("archive").join(configs, "archive", "left").select(
        F.col("archive").alias("dataset"), "config_json", F.when(F.col("columns").isNotNull(), _header("columns")).alias("csv_columns"))
    media = archive_media_extract(collections).join(collections.select("archive", "exported_at"), "archive")
    return {
        "deck_sources": sources,
        "note_rows": _numbered_notes(collections, notes).select(F.col("archive").alias("dataset"), "row_idx", F.col("values").alias("cells")),
        "media_files": media.select(F.col("archive").alias("dataset"), "filename", F.lit(None).cast("long").alias("size_bytes"), F.col("exported_at").alias("modified_at")),
    }


def merge_archive_exports(collections: DataFrame, notes: DataFrame) -> DataFrame:
    """Each note's version from the latest export containing it; nothing is deleted."""
    times = collections.select("archive", "exported_at")
    n = notes.dropDuplicates(["archive", "id"]).join(times, "archive", "left")
    latest = F.max(F.struct("exported_at", "archive", "guid", "mid", "mod", "tags", "flds"))
    g = n.groupBy("id").agg(latest.alias("_v"), F.count("*").alias("versions"))
    return g.select(
        "id", F.col("_v.archive").alias("archive"), F.col("_v.guid").alias("guid"),
        F.col("_v.mid").alias("mid"), F.col("_v.mod").alias("mod"), F.col("_v.tags").alias("tags"),
        F.col("_v.flds").alias("flds"), "versions",
    )


def normalize_names(collections: DataFrame, decks: DataFrame) -> DataFrame:
    """Normalised archive column names, bundle file names and speech languages."""
    models = F.map_values(F.from_json("models_json", MODELS_TYPE))
    columns = good_archives(collections).select(
        F.explode(F.flatten(F.transform(models, lambda m: F.coalesce(
            F.transform(m["flds"], lambda f: f["name"]), F.array().cast("array<string>"))))).alias("source")
    ).filter(F.col("source").isNotNull()).select(
        F.lit("column").alias("kind"), "source", T.normalize_column_name(F.col("source")).alias("normalised")
    )
    ok = decks.filter("config_ok")
    bundles = ok.filter(F.col("deck_name").isNotNull()).select(
        F.lit("bundle").alias("kind"), F.col("deck_name").alias("source"),
        T.bundle_file_name(F.col("deck_name")).alias("normalised"),
    )
    langs = ok.filter(F.col("language_given").isNotNull()).select(
        F.lit("language").alias("kind"), F.col("language_given").alias("source"),
        T.language_of_locale(F.col("language_given")).alias("normalised"),
    )
    return columns.unionByName(bundles).unionByName(langs).distinct()


NOTE_META_SQL = """
SELECT DISTINCT n.archive, n.id AS anki_note_id, split_part(n.flds, chr(31), 1) AS field_note_id, n.guid, n.mod
FROM archive_notes n JOIN archive_collections c USING (archive) WHERE c.db_member IS NOT NULL
"""

CARD_META_SQL = """
SELECT DISTINCT k.archive, k.id AS card_id, k.nid AS anki_note_id, k.ord
FROM archive_cards k JOIN archive_collections c USING (archive) WHERE c.db_member IS NOT NULL
"""

MERGED_ARCHIVE_NOTES_SQL = """
WITH n AS (SELECT DISTINCT n.*, c.exported_at FROM archive_notes n LEFT JOIN archive_collections c USING (archive)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC NULLS LAST, archive DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS versions
  FROM n
)
SELECT id, archive, guid, mid, mod, tags, flds, versions::BIGINT AS versions FROM r WHERE rn = 1
"""


def export_changes(collections: DataFrame, notes: DataFrame) -> DataFrame:
    """Notes added, changed and removed between each export of a deck and the one before it.

    Exports belong together by deck id and note type id. A note is changed if
    its fields or its tags (without outer white space) differ.
    """
    decks = deck_config_derive(collections).where("deck_id is not null and notetype_id is not null")
    in_time = Window.partitionBy("deck_id", "notetype_id").orderBy("exported_at", "archive")
    pairs = decks.select("archive", "deck_id", "notetype_id").join(collections.select("archive", "exported_at"), "archive") \
        .select("archive", F.lag("archive").over(in_time).alias("previous")).where("previous is not null")
    n = notes.select(F.col("archive").alias("_held"), "id", F.struct("flds", T.strip("tags").alias("tags")).alias("_note"))
    sides = n.join(pairs, F.col("_held") == F.col("archive")).withColumn("_new", F.lit(True)) \
        .union(n.join(pairs, F.col("_held") == F.col("previous")).withColumn("_new", F.lit(False)))
    both = sides.groupBy("archive", "previous", "id").agg(
        F.max(F.when(F.col("_new"), F.col("_note"))).alias("_now"), F.max(F.when(~F.col("_new"), F.col("_note"))).alias("_before")
    )
    change = F.when(F.col("_before").isNull(), "added").when(F.col("_now").isNull(), "removed").when(F.col("_now") != F.col("_before"), "changed")
    return both.select("archive", "previous", "id", change.alias("change")).where("change is not null")
