"""Media references and the media store.

A note references media through ``[sound:NAME]`` and ``<img src="NAME"``
inside its configured fields.  The store is a set of file names per dataset.
Every comparison is an equi-join on ``(dataset, filename)``: that key has
high cardinality even inside the largest dataset, so these shuffles stay
balanced, and the reference side is made distinct before it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.functions import sql as S
from cardmill.operators.notes import cell, configured_columns

SOUND_REF_PATTERN = r"\[sound:([^\]]+)\]"
IMG_REF_PATTERN = r'<img src="([^"]+)"'
PREVIEW_SIZE = 10
# Hash buckets a dataset's orphans are spread over before the per-dataset top ten.
PREVIEW_SALT = 64


def store(media_files: DataFrame) -> DataFrame:
    """One row per stored (dataset, filename); repeated listings are copies."""
    return media_files.dropDuplicates(["dataset", "filename"])


def media_refs(decks: DataFrame, note_rows: DataFrame) -> DataFrame:
    """Distinct (dataset, filename, kind) referenced from configured fields."""
    # repeated records repeat their references, which are made distinct at the end
    cells = F.transform(configured_columns(), lambda c: cell(c))
    values = note_rows.join(decks.where("config_ok"), "dataset").select("dataset", F.explode(cells).alias("v"))
    values = values.filter(F.col("v").contains("[sound:") | F.col("v").contains("<img src=\""))
    sound = values.select(
        "dataset",
        F.explode(F.regexp_extract_all("v", F.lit(SOUND_REF_PATTERN), 1)).alias("filename"),
        F.lit("sound").alias("kind"),
    )
    img = values.select(
        "dataset",
        F.explode(F.regexp_extract_all("v", F.lit(IMG_REF_PATTERN), 1)).alias("filename"),
        F.lit("img").alias("kind"),
    )
    return sound.unionByName(img).distinct()


def referenced_names(refs: DataFrame) -> DataFrame:
    return refs.select("dataset", "filename").distinct()


def media_manifest(refs: DataFrame, media_files: DataFrame) -> DataFrame:
    """Referenced names that exist in the store, with the stored size."""
    return store(media_files).join(referenced_names(refs), ["dataset", "filename"], "left_semi") \
        .select("dataset", "filename", "size_bytes")


def orphan_media(decks: DataFrame, refs: DataFrame, media_files: DataFrame) -> DataFrame:
    """Stored files of parseable-config datasets that no configured field references."""
    ok = decks.filter("config_ok").select("dataset")
    return (
        store(media_files)
        .join(ok, "dataset", "left_semi")
        .join(referenced_names(refs), ["dataset", "filename"], "left_anti")
        .select("dataset", "filename", "size_bytes")
    )


def orphan_preview(orphans: DataFrame) -> DataFrame:
    """Per dataset, the ten smallest orphan names and how many more remain.

    The top ten is taken in two rounds so that a dataset with a huge number
    of orphans is never ranked in one task: first per hash bucket of the
    name, then over the at most ``PREVIEW_SIZE * PREVIEW_SALT`` survivors.
    """
    bucket = F.abs(F.xxhash64("filename")) % PREVIEW_SALT
    w1 = Window.partitionBy("dataset", "_b").orderBy("filename")
    local = (
        orphans.select("dataset", "filename", bucket.alias("_b"))
        .withColumn("_r", F.row_number().over(w1))
        .filter(F.col("_r") <= PREVIEW_SIZE)
    )
    w2 = Window.partitionBy("dataset").orderBy("filename")
    top = local.withColumn("rank", F.row_number().over(w2)).filter(F.col("rank") <= PREVIEW_SIZE)
    totals = orphans.groupBy("dataset").agg(F.count("*").alias("_n"))
    shown = F.least(F.col("_n"), F.lit(PREVIEW_SIZE))
    return top.join(totals, "dataset").select(
        "dataset", F.col("rank").cast("int").alias("rank"), "filename",
        F.greatest(F.col("_n") - shown, F.lit(0)).cast("bigint").alias("remaining"),
    )


def media_inventory(decks: DataFrame, media_files: DataFrame) -> DataFrame:
    """File count, total bytes and hidden files per dataset; datasets without media show zeros."""
    per = media_files.groupBy("dataset").agg(
        F.count("*").alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.count_if(F.col("filename").startswith(".") | F.col("filename").startswith("_"))
        .alias("hidden"),
    )
    known = decks.select("dataset")
    return known.join(per, "dataset", "full").select(
        "dataset",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce("hidden", F.lit(0)).cast("bigint").alias("hidden"),
    )


def prune_media(decks: DataFrame, refs: DataFrame, media_files: DataFrame) -> DataFrame:
    """New store snapshot: referenced files, plus every file of unparseable-config datasets."""
    s = store(media_files)
    kept_refs = s.join(referenced_names(refs), ["dataset", "filename"], "left_semi")
    not_ok = decks.filter(~F.col("config_ok")).select("dataset")
    untouched = s.join(not_ok, "dataset", "left_semi")
    # Datasets missing from the deck table have no configured fields either:
    # none of their files is referenced, and they are not orphans of a deck,
    # so they keep their files as the unparseable ones do.
    unknown = s.join(decks.select("dataset"), "dataset", "left_anti")
    return kept_refs.unionByName(untouched).unionByName(unknown).select(
        "dataset", "filename", "size_bytes", "modified_at"
    )


MEDIA_INVENTORY_SQL = """
WITH m AS (
  SELECT dataset, count(*) AS files, sum(size_bytes) AS bytes,
         count(*) FILTER (WHERE starts_with(filename, '.') OR starts_with(filename, '_')) AS hidden
  FROM media_files GROUP BY dataset
), k AS (SELECT dataset FROM deck_sources UNION SELECT dataset FROM media_files)
SELECT k.dataset, coalesce(files, 0)::BIGINT AS files, coalesce(bytes, 0)::BIGINT AS bytes,
       coalesce(hidden, 0)::BIGINT AS hidden
FROM k LEFT JOIN m USING (dataset)
"""

_REFS_CTE = f"""
WITH d AS (
  SELECT dataset, coalesce({S.HEADER}, []) AS header, list_distinct({S.FIELD_COLUMNS}) AS fields
  FROM deck_sources WHERE {S.CONFIG_OK}
), v AS (
  SELECT n.dataset, {S.cell("f")} AS v
  FROM ({S.NOTES}) n JOIN d USING (dataset), unnest(d.fields) AS t(f)
), refs AS (
  SELECT DISTINCT dataset, r AS filename, 'sound' AS kind
  FROM v, unnest(regexp_extract_all(v, '\\[sound:([^\\]]+)\\]', 1)) AS t(r)
  UNION
  SELECT DISTINCT dataset, r, 'img' FROM v, unnest(regexp_extract_all(v, '<img src="([^"]+)"', 1)) AS t(r)
)
"""

MEDIA_REFS_SQL = _REFS_CTE + "SELECT dataset, filename, kind FROM refs"

MEDIA_MANIFEST_SQL = _REFS_CTE + """
SELECT DISTINCT m.dataset, m.filename, m.size_bytes FROM media_files m
WHERE EXISTS (SELECT 1 FROM refs r WHERE r.dataset = m.dataset AND r.filename = m.filename)
"""

ORPHAN_MEDIA_SQL = _REFS_CTE + """
SELECT DISTINCT m.dataset, m.filename, m.size_bytes FROM media_files m JOIN d USING (dataset)
WHERE NOT EXISTS (SELECT 1 FROM refs r WHERE r.dataset = m.dataset AND r.filename = m.filename)
"""
