"""Whole jobs over the smallest corpus: round trips and properties."""

import csv
import glob
import io
import os
from pyspark.sql import functions as F

from cardmill import queries
from cardmill.operators import decks as D, media as M, speech as S
from cardmill.plans import jobs
from cardmill.sources.tables import SCHEMAS, Corpus
from cardmill.streaming import speech as stream


def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_manifest_and_orphans_partition_the_store(spark, data_dir):
    c = Corpus(spark, small(data_dir))
    decks = D.parse_decks(c["deck_sources"])
    refs = M.media_refs(decks, c["note_rows"])
    ok = decks.filter("config_ok").select("dataset")
    store = M.store(c["media_files"]).join(ok, "dataset", "left_semi").select("dataset", "filename")
    kept = M.media_manifest(refs, c["media_files"]).join(ok, "dataset", "left_semi") \
        .select("dataset", "filename")
    orphans = M.orphan_media(decks, refs, c["media_files"]).select("dataset", "filename")
    assert kept.intersect(orphans).count() == 0
    assert sorted(kept.union(orphans).collect()) == sorted(store.collect())
    snapshot = M.prune_media(decks, refs, c["media_files"]).select("dataset", "filename")
    everything = M.store(c["media_files"]).select("dataset", "filename")
    assert snapshot.intersect(orphans).count() == 0
    assert sorted(snapshot.union(orphans).collect()) == sorted(everything.collect())


def test_second_speech_run_has_nothing_pending(spark, data_dir):
    c = Corpus(spark, small(data_dir))
    decks = D.parse_decks(c["deck_sources"])
    plan = S.plan_rows(decks, c["note_rows"])
    pending = S.resume_speech(plan, c["media_files"])
    assert pending.count() > 0
    made = pending.select("dataset", "filename", F.lit(1).cast("bigint").alias("size_bytes"),
                          F.current_timestamp().alias("modified_at"))
    after = c["media_files"].unionByName(made)
    assert S.resume_speech(plan, after).count() == 0


def test_work_list_does_not_depend_on_partitioning(spark, data_dir):
    root = small(data_dir)
    first = queries.resume_speech(spark, root).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        again = queries.resume_speech(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted(first) == sorted(again)


def test_streaming_work_list_equals_batch_and_survives_restart(spark, data_dir, scratch_dir):
    root, folder = small(data_dir), f"{scratch_dir}/state"
    corpus = f"{scratch_dir}/corpus"
    for name in ("deck_sources", "media_files"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{corpus}/{name}.parquet")
    notes = spark.read.parquet(f"{root}/note_rows.parquet")
    half = F.xxhash64("dataset", "row_idx") % 2 == 0

    def deliver(rows):
        rows.repartition(2).write.mode("append").parquet(f"{corpus}/note_rows.parquet")

    deliver(notes.where(half))
    first = stream.streaming_speech_pending(spark, corpus, folder)
    assert 0 < first.count() < queries.resume_speech(spark, root).count()
    deliver(notes.where(~half).unionByName(notes.limit(20)))  # some records come again
    got = stream.streaming_speech_pending(spark, corpus, folder).select(*stream.RESULT_COLUMNS).collect()
    expected = queries.resume_speech(spark, root).select(*stream.RESULT_COLUMNS).collect()
    assert sorted(got) == sorted(expected)
    batches = len(glob.glob(f"{folder}/result/batch=*"))
    stream.streaming_speech_pending(spark, corpus, folder)
    assert len(glob.glob(f"{folder}/result/batch=*")) == batches  # nothing new, nothing read again


def test_streaming_work_list_reads_a_backlog_in_one_batch(spark, scratch_dir):
    folder, corpus = f"{scratch_dir}/state", f"{scratch_dir}/corpus"

    def deliver(name, *rows):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{corpus}/{name}.parquet")

    config = '{"tts": {"targets": [{"field": "audio", "source": "word", "prefix": "w"}]}}'
    deliver("deck_sources", ("d", config, ["word", "audio"]))
    deliver("media_files")
    for i, word in [(0, "eins"), (1, "zwei"), (2, "eins"), (2, "eins")]:
        deliver("note_rows", ("d", i, [word, ""]))
    got = stream.streaming_speech_pending(spark, corpus, folder).select("text", "first_row_idx", "requests")
    assert sorted(map(tuple, got.collect())) == [("eins", 0, 2), ("zwei", 1, 1)]
    assert len(glob.glob(f"{folder}/result/batch=*")) == 1


def test_approx_volume_is_exact_for_small_pairs(spark, data_dir):
    root = small(data_dir)
    c = Corpus(spark, root)
    units = queries.translation_units(spark, root)
    exact = units.groupBy("source_lang", "target_lang").agg(
        F.count("*").alias("units"), F.count_distinct("unit").cast("double").alias("distinct_units"))
    got = queries.approx_request_volume(spark, root)
    assert sorted(got.collect()) == sorted(exact.collect())
    assert c["translation_mappings"].count() > 0
