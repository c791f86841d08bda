"""Column translation against a stored table of translation answers.

A dataset's mappings (``source:target`` column pairs with languages) are
applied in ``mapping_idx`` order.  Each source cell is cleaned and cut into
units (one per sentence of a multi-sentence cell, else the whole cell); the
units are looked up in the answer table, whose log is first reduced to one
answer per ``(source_lang, target_lang, text)``; the unit answers are joined
back into one value per cell, with a flag for doubtful results.

Mappings are few per dataset, so they travel with the deck row as a small
array and each record is expanded into its mappings without a second join.
The unit lookup is an equi-join on the request key: the answer side holds one
row per key, so a text repeated very often only makes one side of the join
large, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.functions import text as T
from cardmill.operators.notes import cell, distinct_records, normalize_newlines
from cardmill.operators.ordering import row_block, sequence_number
from cardmill.session import materialize

MAPPING_TYPE = (
    "struct<mapping_idx:int,spec:string,source:string,target:string,source_lang:string,"
    "target_lang:string,strip_grammar:boolean,well_formed:boolean>"
)
NO_ANSWER = "no answer"
ERROR_FLAG_PREFIX = "translation error: "
#: Base-2 logarithm of the distinct-count sketch's size; it is exact for far more than 1,000 texts.
DISTINCT_SKETCH_SIZE = 14


def parse_mappings(mappings: DataFrame) -> DataFrame:
    """One row per (dataset, mapping_idx) with the spec split into source and target."""
    m = mappings.dropDuplicates(["dataset", "mapping_idx"])
    parts = F.split(F.col("spec"), ":", -1)
    return m.select(
        "dataset", F.col("mapping_idx").cast("int").alias("mapping_idx"), "spec",
        F.split_part("spec", F.lit(":"), F.lit(1)).alias("source"),
        F.split_part("spec", F.lit(":"), F.lit(2)).alias("target"),
        "source_lang", "target_lang", "strip_grammar",
        (F.size(parts) == 2).alias("well_formed"),
    )


def mapping_sets(mappings: DataFrame) -> DataFrame:
    """Per dataset: its mappings in order and whether all are well formed."""
    p = parse_mappings(mappings)
    return p.groupBy("dataset").agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(f) for f in [
            "mapping_idx", "spec", "source", "target", "source_lang", "target_lang",
            "strip_grammar", "well_formed"]]))).alias("maps"),
        F.bool_and("well_formed").alias("all_ok"),
    )


def ensure_columns(decks: DataFrame, mappings: DataFrame) -> DataFrame:
    """The header after set-up: missing target columns appended in mapping order."""
    sets = mapping_sets(mappings).filter("all_ok")
    d = decks.filter("has_csv").select("dataset", "header").join(sets, "dataset")
    targets = F.transform("maps", lambda m: m["target"])
    # Fold the targets into the header, appending each one not present yet.
    columns = F.aggregate(targets, F.col("header"),
                          lambda acc, t: F.when(F.array_contains(acc, t), acc)
                          .otherwise(F.concat(acc, F.array(t))))
    return d.select(
        "dataset", columns.alias("columns"),
        (F.size(columns) - F.size("header")).cast("int").alias("added"),
    )


def _mapped_records(decks: DataFrame, note_rows: DataFrame, mappings: DataFrame,
                    all_ok_only: bool) -> DataFrame:
    sets = mapping_sets(mappings)
    if all_ok_only:
        sets = sets.filter("all_ok")
    d = decks.select("dataset", "header").join(sets, "dataset")
    r = distinct_records(note_rows).join(d, "dataset")
    return r.select(
        "dataset", "row_idx", "header", "cells", "all_ok",
        F.explode(F.filter("maps", lambda m: m["well_formed"])).alias("m"),
    )


def translation_text(decks: DataFrame, note_rows: DataFrame, mappings: DataFrame,
                     all_ok_only: bool = False) -> DataFrame:
    """Cleaned text of each mapped source cell (base word when grammar stripping is on)."""
    r = _mapped_records(decks, note_rows, mappings, all_ok_only)
    raw = normalize_newlines(cell(F.col("m.source")))
    return r.select(
        "dataset", F.col("m.mapping_idx").alias("mapping_idx"), "row_idx",
        raw.alias("raw"),
        T.translation_text(raw, F.coalesce(F.col("m.strip_grammar"), F.lit(False))).alias("clean"),
        F.col("m.source_lang").alias("source_lang"), F.col("m.target_lang").alias("target_lang"),
        F.col("m.strip_grammar").alias("strip_grammar"), F.col("m.target").alias("target_col"),
    )


def units_of(raw: Column, clean: Column, strip_grammar: Column) -> Column:
    """Units of one cell: its sentences when it has several, else the cleaned text."""
    whole = F.when(clean != "", F.array(clean)).otherwise(F.array().cast("array<string>"))
    several = ~F.coalesce(strip_grammar, F.lit(False)) & raw.contains("<hr")
    return F.when(several, T.let(T.sentence_split(raw), lambda s: F.when(F.size(s) >= 2, s).otherwise(whole))) \
        .otherwise(whole)


def translation_units(texts: DataFrame) -> DataFrame:
    return texts.select(
        "dataset", "mapping_idx", "row_idx",
        F.posexplode(units_of(F.col("raw"), F.col("clean"), F.col("strip_grammar")))
        .alias("pos", "unit"),
        "source_lang", "target_lang",
    ).select("dataset", "mapping_idx", "row_idx", F.col("pos").cast("int").alias("pos"),
             "source_lang", "target_lang", "unit")


def store_translation_answers(answers: DataFrame) -> DataFrame:
    """One answer per request key: the latest success, else the latest error."""
    success = F.col("error").isNull()
    best = F.max(F.struct(
        success.alias("ok"), F.col("answered_at"),
        F.when(success, F.coalesce(F.col("translated"), F.lit(""))).otherwise(F.col("error"))
        .alias("value"),
    ))
    return answers.groupBy("source_lang", "target_lang", "text").agg(best.alias("_b")).select(
        "source_lang", "target_lang", "text",
        F.when(F.col("_b.ok"), F.col("_b.value")).alias("translated"),
        F.when(~F.col("_b.ok"), F.col("_b.value")).alias("error"),
        F.col("_b.ok").alias("ok"), F.col("_b.answered_at").alias("answered_at"),
    )


def translation_flags(stored: DataFrame) -> DataFrame:
    return stored.filter("ok").select(
        "source_lang", "target_lang", "text",
        T.translation_flag(F.col("text"), F.col("translated")).alias("flag"),
    )


def _answered_units(units: DataFrame, stored: DataFrame) -> DataFrame:
    s = stored.select(
        "source_lang", "target_lang", F.col("text").alias("unit"),
        F.col("ok").alias("_ok"), F.col("translated").alias("_tr"), F.col("error").alias("_err"),
    )
    return units.join(s, ["source_lang", "target_lang", "unit"], "left").select(
        "*",
        F.coalesce(F.col("_ok"), F.lit(False)).alias("unit_ok"),
        F.when(F.col("_ok").isNull(), F.lit(NO_ANSWER))
        .when(~F.col("_ok"), F.col("_err")).alias("unit_error"),
    )


def reassemble(units: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Join unit answers per cell; flag the last failed unit, else judge the first unit."""
    a = _answered_units(units, stored)
    value = F.when(F.col("unit_ok"), F.col("_tr")).otherwise(F.lit(""))
    grouped = a.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("pos"), value.alias("v")))).alias("_parts"),
        F.max(F.when(~F.col("unit_ok"), F.struct(F.col("pos"), F.col("unit_error").alias("e"))))
        .alias("_last_fail"),
        F.min(F.struct(F.col("pos"), F.col("unit").alias("u"), value.alias("v"))).alias("_first"),
    )
    flag = F.when(
        F.col("_last_fail").isNotNull(), F.concat(F.lit(ERROR_FLAG_PREFIX), F.col("_last_fail.e"))
    ).otherwise(T.translation_flag(F.col("_first.u"), F.col("_first.v")))
    return grouped.select(
        *keys, F.array_join(F.transform("_parts", lambda p: p["v"]), "\n").alias("translated"),
        flag.alias("flag"),
    )


def translation_reassemble(units: DataFrame, stored: DataFrame) -> DataFrame:
    return reassemble(units, stored, ["dataset", "mapping_idx", "row_idx"])


def review_queue(texts: DataFrame, reassembled: DataFrame) -> DataFrame:
    """Flagged translations of all-well-formed datasets, numbered in mapping then row order."""
    flagged = reassembled.filter(F.col("flag").isNotNull()).join(
        texts.select("dataset", "mapping_idx", "row_idx", "clean", "target_col"),
        ["dataset", "mapping_idx", "row_idx"],
    )
    block = F.struct(F.col("mapping_idx"), row_block("row_idx"))
    numbered = sequence_number(flagged, ["dataset"], ["mapping_idx", "row_idx"], block)
    return numbered.select(
        "dataset", "mapping_idx", "row_idx", "seq", F.col("clean").alias("source_text"),
        F.col("translated").alias("auto"), "flag", "target_col",
    )


def translation_counts(texts: DataFrame, reassembled: DataFrame, mappings: DataFrame) -> DataFrame:
    """Clean, flagged and empty cells of every mapping; a mapping without records has zeros."""
    flags = reassembled.select("dataset", "mapping_idx", "row_idx", "flag")
    j = texts.select("dataset", "mapping_idx", "row_idx", "clean").join(
        flags, ["dataset", "mapping_idx", "row_idx"], "left"
    )
    empty = F.col("clean") == ""
    flagged = ~empty & F.col("flag").isNotNull()
    counts = j.groupBy("dataset", "mapping_idx").agg(
        F.count_if(~empty & ~flagged).alias("translated"),
        F.count_if(flagged).alias("flagged"),
        F.count_if(empty).alias("empty"),
    )
    every = mapping_sets(mappings).filter("all_ok").select("dataset", F.explode("maps.mapping_idx").alias("mapping_idx"))
    return every.join(counts, ["dataset", "mapping_idx"], "left").fillna(0, ["translated", "flagged", "empty"])


OVERRIDES_TYPE = "array<struct<i:int,k:string,v:string>>"


def _lookup(overrides: Column, name: Column, mapping_idx: Column) -> Column:
    """The cell as the mappings before ``mapping_idx`` left it."""
    o = F.try_element_at(F.filter(overrides, lambda x: (x["k"] == name) & (x["i"] < mapping_idx)), F.lit(-1))
    return F.when(o.isNotNull(), o["v"]).otherwise(cell(name))


DEPTH_ITEM = MAPPING_TYPE[:-1] + ",depth:int>"


def mapping_depths(maps: Column) -> Column:
    """Each mapping with its round: 0, or one more than the latest earlier mapping it reads.

    A mapping reads an earlier one when its source column, or its target
    column (kept when the source is empty), is that mapping's target.
    """
    def add(acc: Column, m: Column) -> Column:
        before = F.filter(acc, lambda a: (a["target"] == m["source"]) | (a["target"] == m["target"]))
        depth = F.coalesce(F.array_max(F.transform(before, lambda a: a["depth"] + 1)), F.lit(0))
        item = F.struct(*[m[f].alias(f) for f in [
            "mapping_idx", "spec", "source", "target", "source_lang", "target_lang",
            "strip_grammar", "well_formed"]], depth.alias("depth"))
        return F.concat(acc, F.array(item)).cast(f"array<{DEPTH_ITEM}>")

    return F.aggregate(maps, F.array().cast(f"array<{DEPTH_ITEM}>"), add)


def translate_decks(decks: DataFrame, note_rows: DataFrame, mappings: DataFrame,
                    stored: DataFrame) -> DataFrame:
    """Apply each dataset's mappings in order; a later mapping reads earlier results."""
    return translate_records(decks, distinct_records(note_rows), mappings, stored)


def translate_records(decks: DataFrame, notes: DataFrame, mappings: DataFrame,
                      stored: DataFrame) -> DataFrame:
    """``translate_decks`` for ``notes`` that hold each record once.

    Mappings run in rounds by dependency depth: independent mappings of all
    datasets run together in round 0, and only a mapping that reads another
    mapping's output waits for a later round.  Without such chains the job is
    a single pass; with them, each round's input is checkpointed so the plan
    stays small.
    """
    sets = mapping_sets(mappings).filter("all_ok").select(
        "dataset", mapping_depths(F.col("maps")).alias("maps")
    )
    rounds = (sets.agg(F.max(F.array_max(F.transform("maps", lambda m: m["depth"])))).first()[0] or 0) + 1
    d = decks.select("dataset", "header").join(sets, "dataset")
    state = notes.join(d, "dataset").withColumn(
        "overrides", F.array().cast(OVERRIDES_TYPE)
    )
    if rounds > 1:
        stored = materialize(stored)
        state = materialize(state)
    base = state
    results = None
    for k in range(rounds):
        cur = state.select(
            "dataset", "row_idx", "header", "cells", "overrides",
            F.explode(F.filter("maps", lambda m: m["depth"] == k)).alias("m"),
        ).select(
            "dataset", "row_idx", "m",
            normalize_newlines(_lookup(F.col("overrides"), F.col("m.source"), F.col("m.mapping_idx"))).alias("raw"),
            _lookup(F.col("overrides"), F.col("m.target"), F.col("m.mapping_idx")).alias("old"),
        ).withColumn(
            "clean", T.translation_text(F.col("raw"), F.coalesce(F.col("m.strip_grammar"), F.lit(False)))
        ).withColumn("mapping_idx", F.col("m.mapping_idx"))
        units = cur.select(
            "dataset", "row_idx", "mapping_idx",
            F.posexplode(units_of(F.col("raw"), F.col("clean"), F.col("m.strip_grammar")))
            .alias("pos", "unit"),
            F.col("m.source_lang").alias("source_lang"), F.col("m.target_lang").alias("target_lang"),
        )
        joined = reassemble(units, stored, ["dataset", "row_idx", "mapping_idx"])
        res = cur.join(joined, ["dataset", "row_idx", "mapping_idx"], "left").select(
            "dataset", "mapping_idx", "row_idx", F.col("m.target").alias("target_col"),
            F.when(F.col("clean") == "", F.col("old")).otherwise(F.col("translated")).alias("value"),
            F.when(F.col("clean") == "", F.lit(None).cast("string")).otherwise(F.col("flag")).alias("flag"),
        )
        if rounds > 1:
            res = materialize(res)
        results = res if results is None else results.unionByName(res)
        if k + 1 < rounds:
            # Values written so far, in mapping order, rebuilt from the
            # checkpointed results on top of the checkpointed base.
            written = results.groupBy("dataset", "row_idx").agg(F.array_sort(F.collect_list(F.struct(
                F.col("mapping_idx"), F.col("target_col").alias("k"), F.col("value").alias("v")
            ))).alias("_w"))
            state = base.join(written, ["dataset", "row_idx"], "left").withColumn(
                "overrides",
                F.coalesce(
                    F.transform("_w", lambda w: F.struct(w["mapping_idx"].alias("i"), w["k"].alias("k"), w["v"].alias("v"))),
                    F.array().cast(OVERRIDES_TYPE)),
            ).drop("_w")
    return results


def review_translations(queue: DataFrame, decisions: DataFrame) -> DataFrame:
    """Final value of each reviewed cell; the highest mapping wins a shared cell."""
    latest = decisions.groupBy("dataset", "mapping_idx", "row_idx").agg(
        F.max(F.struct("decided_at", "choice")).alias("_d")
    )
    items = queue.join(latest, ["dataset", "mapping_idx", "row_idx"], "left")
    choice = F.col("_d.choice")
    value = (
        F.when(choice.isNull() | (T.strip(choice) == ""), F.col("auto"))
        .when(F.lower(T.strip(choice)) == "s", F.lit(""))
        .otherwise(choice)
    )
    decided = F.col("_d").isNotNull()
    per_cell = items.groupBy("dataset", "row_idx", "target_col").agg(
        F.max(F.struct(F.col("mapping_idx"), value.alias("value"), decided.alias("decided"))).alias("_w")
    )
    return per_cell.select("dataset", "row_idx", "target_col", F.col("_w.value").alias("value"),
                           F.col("_w.decided").alias("decided"))


def unmatched_decisions(queue: DataFrame, decisions: DataFrame) -> DataFrame:
    """Decisions for cells that were never queued; they change nothing."""
    return decisions.join(queue.select("dataset", "mapping_idx", "row_idx"),
                          ["dataset", "mapping_idx", "row_idx"], "left_anti")


def translation_request_plan(units: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct units without a stored success; failed ones are asked again."""
    wanted = units.groupBy("source_lang", "target_lang", "unit").agg(F.count("*").alias("uses"))
    s = stored.select("source_lang", "target_lang", F.col("text").alias("unit"), "ok")
    return wanted.join(s, ["source_lang", "target_lang", "unit"], "left").filter(
        F.col("ok").isNull() | ~F.col("ok")
    ).select("source_lang", "target_lang", "unit", "uses", F.col("ok").isNotNull().alias("had_error"))


def approx_request_volume(units: DataFrame) -> DataFrame:
    """Units per language pair with an estimated distinct count.

    One pass with a theta sketch: exact for some thousand texts, and within
    about one percent beyond.
    """
    distinct = F.expr(f"theta_sketch_estimate(theta_sketch_agg(unit, {DISTINCT_SKETCH_SIZE}))")
    return units.groupBy("source_lang", "target_lang").agg(
        F.count("*").alias("units"), distinct.cast("double").alias("distinct_units")
    )


def translation_memory(decks: DataFrame, note_rows: DataFrame, mappings: DataFrame) -> DataFrame:
    """Translations that the notes already hold, and on how many each text's decks disagree.

    Only cells sent as one unit count, and only filled target cells. A record
    counts once for a pair, however many mappings lead to it.
    """
    sets = mapping_sets(mappings).filter("all_ok")
    notes = distinct_records(note_rows).join(decks.select("dataset", "header").join(sets, "dataset"), "dataset")
    pair = ["source_lang", "target_lang", "text", "translated"]

    def sent(m: Column) -> Column:
        plain = F.coalesce(m["strip_grammar"], F.lit(False))
        return T.let(normalize_newlines(cell(m["source"])), lambda raw: T.let(
            T.translation_text(raw, plain), lambda clean: units_of(raw, clean, plain)))

    def held(m: Column) -> Column:
        return F.struct(
            m["source_lang"].alias("source_lang"), m["target_lang"].alias("target_lang"), sent(m).alias("units"),
            T.translation_text(normalize_newlines(cell(m["target"])), F.lit(False)).alias("translated"))

    # Pairs are made within the record, each once, so that counting them needs no rows of single records.
    found = F.filter(F.transform("maps", held), lambda p: (F.size(p["units"]) == 1) & (p["translated"] != ""))
    pairs = notes.select("dataset", F.inline(F.array_distinct(found))).withColumn("text", F.get("units", 0))
    per_deck = pairs.groupBy(*pair, "dataset").agg(F.count("*").alias("n"))
    # All rows of a text come together, so the last two counts share one shuffle.
    memory = per_deck.repartition(*pair[:3]).groupBy(*pair).agg(F.sum("n").alias("notes"), F.count("*").alias("datasets"))
    options = F.count("*").over(Window.partitionBy(*pair[:3]))
    return memory.select(*pair, "notes", "datasets", options.alias("options"))


def merge_stored_translations(stored: DataFrame, answers: DataFrame) -> DataFrame:
    """Stored answers with new log rows merged in, one answer per request key.

    Both sides are reduced together, so keys found on one side stay, a newer
    error never replaces a success, and merging a log twice changes nothing.
    """
    log = ["source_lang", "target_lang", "text", "translated", "error", "answered_at"]
    return store_translation_answers(stored.select(*log).unionByName(answers.select(*log)))


STORED_TRANSLATION_ANSWERS_SQL = """
WITH ranked AS (
  SELECT source_lang, target_lang, text, error IS NULL AS ok, answered_at,
         CASE WHEN error IS NULL THEN coalesce(translated, '') ELSE error END AS value,
         row_number() OVER (PARTITION BY source_lang, target_lang, text
                            ORDER BY error IS NULL DESC, answered_at DESC,
                                     CASE WHEN error IS NULL THEN coalesce(translated, '') ELSE error END DESC) AS rn
  FROM translation_answers
)
SELECT source_lang, target_lang, text, CASE WHEN ok THEN value END AS translated,
       CASE WHEN NOT ok THEN value END AS error, ok, answered_at
FROM ranked WHERE rn = 1
"""
