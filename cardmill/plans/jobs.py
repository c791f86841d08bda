"""End-to-end jobs: read a corpus folder, compute, and write every output table.

Each job reads the corpus tables under ``root`` and writes Parquet tables
under ``out`` (never into ``root``): per-dataset tables are partitioned by
``dataset`` so later jobs prune to the datasets they need.  Jobs return the
paths they wrote.  ``update_notes_job`` writes a snapshot of the notes with all
results in place; the other jobs read it when it is given as ``notes``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.operators import archives as A, bundles as B, decks as D, enrich as E
from cardmill.operators import media as M, notes as N, quality as Q, speech as S
from cardmill.operators import translation as TR, updates as U, verbs as V
from cardmill.session import materialize
from cardmill.sources.notes_csv import read_notes_csv
from cardmill.sources.tables import Corpus, read_table
from cardmill.sources.versions import read_latest, write_version


def _target(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


def _check_out(root: str, out: str) -> None:
    if out.rstrip("/") == root.rstrip("/"):
        raise ValueError("the output folder must differ from the corpus folder")


def _write(df: DataFrame, out: str, name: str, by_dataset: bool = False, mode: str = "overwrite") -> str:
    path = _target(out, name)
    w = df.write.mode(mode)
    if by_dataset:
        w = w.partitionBy("dataset")
    w.parquet(path)
    return path


def _corpus(spark: SparkSession, root: str, notes: str | None) -> Corpus:
    """The corpus, with decks and notes from the snapshot folder ``notes`` if one is named."""
    updated = {name: read_table(spark, notes, name) for name in ("deck_sources", "note_rows")} if notes else None
    return Corpus(spark, root, updated)


def load_deck_configs_job(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write the typed deck table and the datasets whose config is missing or broken."""
    _check_out(root, out)
    decks = D.parse_decks(Corpus(spark, root)["deck_sources"])
    return {
        "decks": _write(D.load_deck_configs(Corpus(spark, root)["deck_sources"]), out, "decks"),
        "config_problems": _write(D.config_problems(decks), out, "config_problems"),
    }


def ingest_notes_job(spark: SparkSession, root: str, out: str, notes: str | None = None) -> dict[str, str]:
    """Write the cell table by dataset, each dataset's header and malformed-record counts."""
    _check_out(root, out)
    c = _corpus(spark, root, notes)
    decks = D.parse_decks(c["deck_sources"])
    cells = _write(N.ingest_notes(decks, c["note_rows"]), out, "cells", by_dataset=True)
    stored = spark.read.parquet(cells)
    return {
        "cells": cells,
        "headers": _write(N.headers(decks), out, "headers"),
        "malformed": _write(N.malformed_counts(stored), out, "malformed"),
    }


def validate_job(spark: SparkSession, root: str, out: str, prune: bool = False, notes: str | None = None) -> dict[str, str]:
    """Write findings, verdicts and the orphan list; with ``prune``, a pruned media snapshot."""
    _check_out(root, out)
    c = _corpus(spark, root, notes)
    decks = D.parse_decks(c["deck_sources"])
    refs = materialize(M.media_refs(decks, c["note_rows"]))
    audit = Q.audio_ref_audit(decks, c["note_rows"], c["media_files"])
    orphans = M.orphan_media(decks, refs, c["media_files"])
    paths = {"orphans": _write(orphans, out, "orphans")}
    orphans = spark.read.parquet(paths["orphans"])
    findings = Q.validation_findings(decks, c["note_rows"], c["media_files"], audit, orphans)
    paths["findings"] = _write(findings, out, "findings")
    paths["verdicts"] = _write(Q.validate_decks(decks, spark.read.parquet(paths["findings"])), out, "verdicts")
    if prune:
        paths["media_snapshot"] = _write(M.prune_media(decks, refs, c["media_files"]), out,
                                         "media_snapshot", by_dataset=True)
        removed = c["media_files"].join(orphans.select("dataset", "filename"), ["dataset", "filename"],
                                        "left_semi")
        paths["media_removed"] = _write(removed, out, "media_removed")
    return paths


def bundle_job(spark: SparkSession, root: str, out: str,
               notetype_name: str = D.DEFAULT_NOTETYPE_NAME, notes: str | None = None,
               files: DataFrame | None = None) -> dict[str, str]:
    """Write each deck's note type, ordered note records, media manifest and statistics.

    ``files`` holds the template and style files that configs name: ``dataset, path, content``.
    """
    _check_out(root, out)
    c = _corpus(spark, root, notes)
    decks = D.parse_decks(c["deck_sources"])
    refs = materialize(M.media_refs(decks, c["note_rows"]))
    manifest = M.media_manifest(refs, c["media_files"])
    types = materialize(B.resolve_note_types(decks, files, notetype_name))
    # cards are counted with the templates that the note type has
    counted = decks.drop("n_templates").join(types.select("dataset", "n_templates"), "dataset", "left")
    records = N.note_records(decks, c["note_rows"]).repartitionByRange("dataset", "row_idx") \
        .sortWithinPartitions("dataset", "row_idx")
    return {
        "note_types": _write(B.note_types(types), out, "note_types"),
        "broken_templates": _write(B.broken_templates(types), out, "broken_templates"),
        "note_records": _write(records, out, "note_records", by_dataset=True),
        "media_manifest": _write(manifest, out, "media_manifest", by_dataset=True),
        "tag_counts": _write(N.tag_counts(decks, c["note_rows"]), out, "tag_counts"),
        "audio_coverage": _write(N.audio_coverage(decks, c["note_rows"]), out, "audio_coverage"),
        "summary": _write(B.build_summary(counted, c["note_rows"], manifest, c["media_files"]),
                          out, "bundle_summary"),
    }


def export_csv_job(spark: SparkSession, root: str, out: str, notes: str | None = None) -> str:
    """Write one CSV file per dataset folder (``dataset=<key>``): header, then records."""
    _check_out(root, out)
    c = _corpus(spark, root, notes)
    lines = B.export_notes_csv(D.parse_decks(c["deck_sources"]), c["note_rows"])
    path = _target(out, "notes_csv")
    (
        lines.repartition("dataset").sortWithinPartitions("dataset", "line_no")
        .select("dataset", "line").write.mode("overwrite").partitionBy("dataset")
        .option("lineSep", "\n").text(path)
    )
    return path


def import_csv_job(spark: SparkSession, folder: str, out: str, configs: str | None = None) -> dict[str, str]:
    """Read the CSV file of every dataset below ``folder`` into decks and notes that other jobs read.

    ``configs`` names a corpus folder whose datasets lend their configs; those without a CSV file
    stay in the deck table, with no header. Give ``out`` to the other jobs as ``notes``.
    """
    _check_out(folder, out)
    headers, rows = read_notes_csv(spark, folder)
    if configs:
        sources = Corpus(spark, configs)["deck_sources"].select("dataset", "config_json").join(headers, "dataset", "full")
    else:
        sources = headers.select("dataset", F.lit(None).cast("string").alias("config_json"), "csv_columns")
    return {
        "deck_sources": _write(sources, out, "deck_sources.parquet"),
        "note_rows": _write(rows.repartitionByRange("dataset", "row_idx"), out, "note_rows.parquet"),
    }


def speech_job(spark: SparkSession, root: str, out: str,
               synth: Callable[[str, str, str | None], bytes] | None = None,
               limit: int | None = None, partitions: int | None = None, notes: str | None = None,
               per_second: int | None = None) -> dict[str, str]:
    """Plan speech, write updated audio cells, counts and refusals; synthesise if asked.

    With ``synth``, ``media_files`` in ``out`` is the media store with the new files in it.
    """
    _check_out(root, out)
    c = _corpus(spark, root, notes)
    decks = D.parse_decks(c["deck_sources"])
    plan = materialize(S.plan_rows(decks, c["note_rows"], limit))
    paths = {
        "updated_cells": _write(plan.select(
            "dataset", "row_idx", F.col("field"), F.col("new_value").alias("value"), "target_idx"
        ), out, "speech_cells", by_dataset=True),
        "tts_counts": _write(S.tts_counts(plan, c["media_files"]), out, "tts_counts"),
        "errors": _write(S.speech_errors(c["deck_sources"]), out, "speech_errors"),
    }
    pending = S.resume_speech(plan, c["media_files"])
    paths["pending"] = _write(pending, out, "speech_pending")
    if synth is not None:
        files = E.enrich_speech(plan, S.dialogue_split(plan), spark.read.parquet(paths["pending"]),
                                decks, synth, partitions, per_second=per_second)
        paths["audio"] = _write(files, out, "audio_files", by_dataset=True)
        made = E.media_rows(spark.read.parquet(paths["audio"]))
        paths["media_added"] = _write(made, out, "media_added")
        kept = c["media_files"].join(made, ["dataset", "filename"], "left_anti")
        paths["media_files"] = _write(kept.unionByName(made), out, "media_files.parquet")
    return paths


def translate_job(spark: SparkSession, root: str, out: str, notes: str | None = None) -> dict[str, str]:
    """Translate mapped columns from stored answers; write cells, queue, counts, review."""
    _check_out(root, out)
    c = _corpus(spark, root, notes)
    decks = D.parse_decks(c["deck_sources"])
    stored = materialize(TR.store_translation_answers(c["translation_answers"]))
    texts = TR.translation_text(decks, c["note_rows"], c["translation_mappings"], True)
    reassembled = TR.translation_reassemble(TR.translation_units(texts), stored)
    queue = TR.review_queue(texts, reassembled)
    paths = {
        "columns": _write(TR.ensure_columns(decks, c["translation_mappings"]), out, "translated_headers"),
        "updated_cells": _write(
            TR.translate_decks(decks, c["note_rows"], c["translation_mappings"], stored),
            out, "translation_cells", by_dataset=True),
        "review_queue": _write(queue, out, "review_queue"),
        "counts": _write(TR.translation_counts(texts, reassembled, c["translation_mappings"]), out, "translation_counts"),
    }
    queue = spark.read.parquet(paths["review_queue"])
    paths["reviewed_cells"] = _write(TR.review_translations(queue, c["review_decisions"]), out,
                                     "reviewed_cells", by_dataset=True)
    paths["unmatched_decisions"] = _write(TR.unmatched_decisions(queue, c["review_decisions"]), out,
                                          "unmatched_decisions")
    return paths


def verbs_job(spark: SparkSession, root: str, out: str, word_field: str = V.WORD_FIELD,
              conjugation_field: str = V.CONJUGATION_FIELD, notes: str | None = None) -> dict[str, str]:
    """Format verb entries from stored conjugations; write updated words and counts."""
    _check_out(root, out)
    c = _corpus(spark, root, notes)
    decks = D.parse_decks(c["deck_sources"])
    candidates = V.verb_candidates(decks, c["note_rows"], word_field, conjugation_field)
    formatted = materialize(V.format_verbs(candidates, V.store_conjugations(c["conjugation_answers"])))
    return {
        "updated_cells": _write(formatted.select(
            "dataset", "row_idx", F.lit(word_field).alias("field"), F.col("new_word").alias("value"),
            "fetched"), out, "verb_cells", by_dataset=True),
        "verb_counts": _write(V.verb_counts(decks, c["note_rows"], candidates, formatted), out, "verb_counts"),
    }


def archives_job(spark: SparkSession, root: str, out: str, tools_repo: str | None = None,
                 tools_version: str | None = None) -> dict[str, str]:
    """Unpack every archive into a dataset of its own and audit it.

    ``out`` then holds ``deck_sources``, ``note_rows`` and ``media_files`` like a corpus folder, so other
    jobs run on it. Media names that would leave the media folder are kept out and listed.
    """
    _check_out(root, out)
    c = Corpus(spark, root)
    col, notes, cards = c["archive_collections"], c["archive_notes"], c["archive_cards"]
    unpacked = A.archives_as_datasets(col, notes, tools_repo, tools_version)
    paths = {"rejected_media": _write(A.unsafe_media_names(col), out, "archive_media_rejected")}
    rejected = spark.read.parquet(paths["rejected_media"]).select(F.col("archive").alias("dataset"), "filename")
    unpacked["media_files"] = unpacked["media_files"].join(rejected, ["dataset", "filename"], "left_anti")
    paths |= {name: _write(df, out, f"{name}.parquet") for name, df in unpacked.items()}
    again = Corpus(spark, out)
    decks = D.parse_decks(again["deck_sources"])
    audit = Q.audit(decks, again["note_rows"], again["media_files"])
    paths["findings"] = _write(audit["findings"], out, "findings")
    verdicts = Q.validate_decks(decks, spark.read.parquet(paths["findings"]))
    return paths | {
        "verdicts": _write(Q.audit_archives(decks, again["note_rows"], verdicts), out, "archive_verdicts"),
        "errors": _write(A.archive_errors(col), out, "archive_errors"),
        "note_meta": _write(A.note_meta(col, notes), out, "note_meta"),
        "card_meta": _write(A.card_meta(col, cards), out, "card_meta"),
        "summary": _write(A.ingest_summary(col, notes, cards), out, "ingest_summary"),
    }


def store_answers_job(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Reduce the answer logs to the stored lookup tables and merge repeated archive exports."""
    _check_out(root, out)
    c = Corpus(spark, root)
    return {
        "translations": _write(TR.store_translation_answers(c["translation_answers"]), out, "translations"),
        "conjugations": _write(V.store_conjugations(c["conjugation_answers"]), out, "conjugations"),
        "notes": _write(A.merge_archive_exports(c["archive_collections"], c["archive_notes"]), out,
                        "merged_notes"),
    }


def fetch_conjugations_job(spark: SparkSession, root: str, store: str, fetch: Callable[[str], object],
                           per_second: int, partitions: int | None = None, notes: str | None = None) -> DataFrame:
    """Look up the verbs that have no successful answer yet and merge the answers into ``store``.

    The first run takes over the corpus' answer log. ``store`` gets a new version or stays as it is.
    Returns every attempt that was made.
    """
    c = _corpus(spark, root, notes)
    stored = read_latest(spark, store)
    if stored is None:
        stored = write_version(V.store_conjugations(c["conjugation_answers"]), store)
    verbs = V.verb_candidates(D.parse_decks(c["deck_sources"]), c["note_rows"])
    sent = E.paced_requests(V.conjugation_request_plan(verbs, stored, stored), "infinitive", fetch, per_second, partitions=partitions)
    write_version(V.merge_conjugations(stored, E.conjugation_log(sent)), store)
    return sent


def fetch_translations_job(spark: SparkSession, root: str, store: str, translate: Callable[[str, str, str], str | None],
                           per_second: int, partitions: int | None = None, notes: str | None = None) -> DataFrame:
    """Translate the units that have no successful answer yet and merge the answers into ``store``.

    The first run takes over the corpus' stored translations and its log. ``store`` gets a new
    version or stays as it is. Returns the new answers.
    """
    c = _corpus(spark, root, notes)
    stored = read_latest(spark, store)
    if stored is None:
        stored = write_version(TR.merge_stored_translations(c["stored_translations"], c["translation_answers"]), store)
    texts = TR.translation_text(D.parse_decks(c["deck_sources"]), c["note_rows"], c["translation_mappings"], True)
    plan = TR.translation_request_plan(TR.translation_units(texts), stored)
    answers = materialize(E.enrich_translations(plan, translate, partitions, per_second))
    write_version(TR.merge_stored_translations(stored, answers), store)
    return answers


def update_notes_job(spark: SparkSession, root: str, out: str, notes: str | None = None) -> dict[str, str]:
    """Write a snapshot of decks and notes with translations, reviews, verb forms and speech in place.

    The snapshot has the form of the corpus tables, so ``out`` can be given to
    other jobs as ``notes``. Datasets that a step refused are listed.
    """
    _check_out(root, out)
    if notes:
        _check_out(notes, out)
    c = _corpus(spark, root, notes)
    mappings = c["translation_mappings"]
    headers = U.updated_headers(D.parse_decks(c["deck_sources"]), mappings)
    rows = U.update_notes(headers, c["note_rows"], mappings, TR.store_translation_answers(c["translation_answers"]),
                          c["review_decisions"], V.store_conjugations(c["conjugation_answers"]))
    sources = c["deck_sources"].join(headers.select("dataset", "header"), "dataset", "left").select(
        "dataset", "config_json", F.coalesce("header", "csv_columns").alias("csv_columns"))
    return {
        "note_rows": _write(rows.repartitionByRange("dataset", "row_idx"), out, "note_rows.parquet"),
        "deck_sources": _write(sources, out, "deck_sources.parquet"),
        "refusals": _write(U.refusals(c["deck_sources"], mappings), out, "refusals"),
    }
