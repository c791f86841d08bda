"""Note records and their cells.

``note_rows`` stores each CSV record as an array of cells in header order.
Repeated deliveries of a record are copies, so every job first keeps one row
per ``(dataset, row_idx)``.  A column ``c`` of a record is the cell at the
*last* position of ``c`` in the dataset's header ('' past the record's end or
when the header lacks it), which matches how a CSV dict reader resolves a
repeated header name.

Two shapes are offered:

* ``records`` - one row per record, with the dataset's deck columns joined on;
  ``cell(name)`` reads any column positionally, so jobs touching a few columns
  never explode the whole record.
* ``cells`` - the long ``(dataset, row_idx, field, value)`` table that lets
  datasets with different headers share one table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.functions import sql as S
from cardmill.functions.text import strip

CRLF_RE = "\r\n?"


def distinct_records(note_rows: DataFrame) -> DataFrame:
    """One row per (dataset, row_idx); repeated deliveries are identical copies."""
    return note_rows.dropDuplicates(["dataset", "row_idx"])


def last_position(header, name) -> Column:
    """Zero-based last position of ``name`` in ``header``; null when absent."""
    header = F.col(header) if isinstance(header, str) else header
    name = F.lit(name) if isinstance(name, str) else name
    from_end = F.array_position(F.reverse(header), name)
    return F.when(from_end > 0, F.size(header) - from_end)


def cell(name, header="header", cells="cells") -> Column:
    """Value of column ``name`` in a record: '' beyond its end or when absent."""
    cells = F.col(cells) if isinstance(cells, str) else cells
    return F.coalesce(F.get(cells, last_position(header, name)), F.lit(""))


def normalize_newlines(c) -> Column:
    """Every CRLF and lone CR becomes LF, as a text-mode CSV reader gives."""
    return F.regexp_replace(c, CRLF_RE, "\n")


def header_fields(header="header") -> Column:
    """Distinct header names with their last position: array<struct<field, pos>>."""
    h = F.col(header) if isinstance(header, str) else header
    indexed = F.transform(h, lambda n, i: F.struct(n.alias("field"), i.alias("pos")))
    return F.filter(
        indexed, lambda s: (F.size(h) - F.array_position(F.reverse(h), s["field"])) == s["pos"]
    )


def records(decks: DataFrame, note_rows: DataFrame, deck_columns=None,
            where: Column | None = None) -> DataFrame:
    """Distinct records of datasets present in ``decks``, with deck columns attached.

    ``deck_columns`` limits what is carried from the deck table; ``where``
    filters the decks first (for example to parseable configs), so records
    of other datasets are dropped before the join.
    """
    wanted = ["dataset", "header"] + [c for c in (deck_columns or []) if c not in ("dataset", "header")]
    d = decks if where is None else decks.filter(where)
    return distinct_records(note_rows).join(d.select(*wanted), "dataset")


def record_values(decks: DataFrame, note_rows: DataFrame, where: Column | None = None, **values: Column) -> DataFrame:
    """``dataset, row_idx`` and the given values of every distinct record.

    Values are taken from the deck's columns and the record's cells. They are computed before
    repeated records are removed, so only they are shuffled and not whole records.
    """
    d = decks if where is None else decks.filter(where)
    taken = note_rows.join(d, "dataset").select("dataset", "row_idx", *(v.alias(k) for k, v in values.items()))
    return taken.dropDuplicates(["dataset", "row_idx"])


def cells(decks: DataFrame, note_rows: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """The long cell table: one row per distinct record and distinct header name.

    Datasets without a CSV header (null or empty) give no rows.  ``fields``
    restricts the output to those names before the explosion.
    """
    d = decks.filter(F.col("has_csv") & (F.size("header") > 0)).select(
        "dataset", "header", header_fields().alias("_hf")
    )
    if fields is not None:
        d = d.withColumn("_hf", F.filter("_hf", lambda s: s["field"].isin(fields)))
    d = d.filter(F.size("_hf") > 0)
    return (
        distinct_records(note_rows)
        .join(d, "dataset")
        .select(
            "dataset", "row_idx",
            (F.size("cells") != F.size("header")).alias("malformed"),
            F.col("cells"),
            F.explode("_hf").alias("_f"),
        )
        .select(
            "dataset", "row_idx", F.col("_f.field").alias("field"),
            normalize_newlines(F.coalesce(F.get("cells", F.col("_f.pos")), F.lit("")))
            .alias("value"),
            "malformed",
        )
    )


def note_records(decks: DataFrame, note_rows: DataFrame) -> DataFrame:
    """Each note as the deck exports it: configured field values in order plus a tag list."""
    tags = strip(cell("tags"))
    return record_values(
        decks, note_rows, F.col("config_ok"),
        field_values=F.transform("fields", lambda f: cell(f["csv"])),
        tags=F.when(tags == "", F.array().cast("array<string>")).otherwise(F.array(tags)),
    )


def tag_counts(decks: DataFrame, note_rows: DataFrame) -> DataFrame:
    """Notes per distinct stripped, non-blank tag string in each dataset."""
    r = record_values(decks, note_rows, F.col("has_csv") & (F.size("header") > 0), tag=strip(cell("tags")))
    return (
        r.filter(F.col("tag") != "")
        .groupBy("dataset", "tag")
        .agg(F.count("*").alias("notes"))
    )


def configured_columns(decks_fields="fields") -> Column:
    return F.array_distinct(F.transform(decks_fields, lambda f: f["csv"]))


def audio_coverage(decks: DataFrame, note_rows: DataFrame) -> DataFrame:
    """Notes carrying a sound reference, for fields that hold one in the first ten notes."""
    hits = F.transform(configured_columns(), lambda c: F.struct(c.alias("field"), cell(c).contains("[sound:").alias("hit")))
    per_cell = record_values(decks, note_rows, F.col("config_ok"), hits=hits).select("dataset", "row_idx", F.inline("hits"))
    return (
        per_cell.groupBy("dataset", "field")
        .agg(
            F.count_if("hit").alias("with_sound"),
            F.bool_or(F.col("hit") & (F.col("row_idx") < 10)).alias("_audio"),
        )
        .filter("_audio")
        .select("dataset", "field", "with_sound")
    )


def key_check(decks: DataFrame, note_rows: DataFrame) -> DataFrame:
    """Duplicate and empty values of the first configured field, the note key."""
    ready = (
        F.col("config_ok") & F.col("has_csv") & (F.size("header") > 0) & (F.size("fields") > 0)
    )
    d = decks.filter(ready).select("dataset", F.get("fields", 0)["csv"].alias("key_field"))
    keyed = record_values(decks, note_rows, ready, key=cell(F.get("fields", 0)["csv"]))
    counts = keyed.groupBy("dataset").agg(
        F.count("*").alias("records"),
        F.count_distinct("key").alias("_distinct"),
        F.count_if(strip("key") == "").alias("empties"),
    )
    return d.join(counts, "dataset", "left").select(
        "dataset", "key_field",
        F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce(F.col("records") - F.col("_distinct"), F.lit(0)).alias("duplicates"),
        F.coalesce("empties", F.lit(0)).alias("empties"),
    )


def ingest_notes(decks: DataFrame, note_rows: DataFrame) -> DataFrame:
    """The cell table as later jobs read it."""
    return cells(decks, note_rows)


def malformed_counts(cell_table: DataFrame) -> DataFrame:
    """Malformed records (cell count differing from the header) per dataset."""
    return (
        cell_table.select("dataset", "row_idx", "malformed").dropDuplicates(["dataset", "row_idx"])
        .groupBy("dataset").agg(F.count_if("malformed").alias("malformed_records"))
    )


def headers(decks: DataFrame) -> DataFrame:
    """Each dataset's header list as stored with its notes."""
    return decks.filter("has_csv").select("dataset", F.col("header").alias("columns"))


def note_limit(decks: DataFrame, note_rows: DataFrame, n: int | None) -> DataFrame:
    """Rows in scope of a speech run limited to the first ``n`` notes of each dataset.

    ``n`` of 0 or None means all rows; a negative ``n`` leaves out the last
    ``-n`` records of each dataset.
    """
    base = record_values(decks, note_rows, F.col("has_csv") & (F.size("header") > 0))
    if not n:
        return base.withColumn("in_scope", F.lit(True))
    if n > 0:
        return base.withColumn("in_scope", F.col("row_idx") < F.lit(n))
    sizes = base.groupBy("dataset").agg(F.count("*").alias("_n"))
    return base.join(sizes, "dataset").select(
        "dataset", "row_idx", (F.col("row_idx") < F.col("_n") + F.lit(n)).alias("in_scope")
    )


TAG_COUNTS_SQL = f"""
WITH d AS (
  SELECT dataset, {S.HEADER} AS header FROM deck_sources
  WHERE csv_columns IS NOT NULL AND len(csv_columns) > 0
), t AS (
  SELECT n.dataset, {S.strip(S.cell("'tags'"))} AS tag FROM ({S.NOTES}) n JOIN d USING (dataset)
)
SELECT dataset, tag, count(*)::BIGINT AS notes FROM t WHERE tag <> '' GROUP BY dataset, tag
"""

KEY_CHECK_SQL = f"""
WITH d AS (
  SELECT dataset, {S.HEADER} AS header, ({S.FIELD_COLUMNS})[1] AS key_field FROM deck_sources
  WHERE {S.CONFIG_OK} AND csv_columns IS NOT NULL AND len(csv_columns) > 0
    AND len({S.FIELD_COLUMNS}) > 0
), k AS (
  SELECT n.dataset, {S.cell("d.key_field")} AS key FROM ({S.NOTES}) n JOIN d USING (dataset)
)
SELECT d.dataset, d.key_field, count(k.dataset)::BIGINT AS records,
       (count(k.dataset) - count(DISTINCT k.key))::BIGINT AS duplicates,
       count(*) FILTER (WHERE k.dataset IS NOT NULL AND {S.strip("k.key")} = '')::BIGINT AS empties
FROM d LEFT JOIN k USING (dataset) GROUP BY d.dataset, d.key_field
"""
