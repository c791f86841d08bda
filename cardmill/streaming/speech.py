"""Streaming speech work list: keep the missing-audio list current as notes arrive.

Note records are read as a stream.  Each batch plans its records exactly as the
batch planner does and stores the audio files they ask for, a row for each
record and target.  The work list is drawn from all stored requests: a record
that was delivered again counts once, whatever batch it came in, and files that
the media store holds are left out.  Voices depend only on ``row_idx``, so
arrival order does not change any value.

The checkpoint folder keeps which files were read, so a restarted query resumes
from the last committed batch without losing or double-counting records.  What
was seen lies in files and not in streaming state: a batch costs as much as its
own records, however many came before, and no executor has to hold their keys.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.operators.decks import parse_decks, speech_ready
from cardmill.operators.speech import plan_records, resume_speech
from cardmill.session import shared_dir
from cardmill.sources.tables import SCHEMAS, read_table, table_path

RESULT_COLUMNS = [
    "dataset", "filename", "text", "voice", "first_target_idx", "first_row_idx", "requests",
]
REQUEST_SCHEMA = {
    "dataset": "string", "row_idx": "bigint", "target_idx": "int", "filename": "string",
    "text": "string", "voice": "string",
}


def speech_requests(notes: DataFrame, decks: DataFrame) -> DataFrame:
    """The audio file that each record asks for, for every speech target with a text."""
    ready = decks.filter(speech_ready(decks) & (F.col("n_targets") > 0)).select(
        "dataset", "header", "voices", "engine", "targets"
    )
    plan = plan_records(notes.join(ready, "dataset"))
    return plan.filter(F.col("filename").isNotNull()).select(*REQUEST_SCHEMA)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def note_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Note records as a stream over the files of ``path``, all waiting files in one batch by default.

    A folder is watched as a whole; a single file is read as the one file of
    its parent folder matching its name.
    """
    reader = spark.readStream.schema(SCHEMAS["note_rows"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def run_pending(spark: SparkSession, root: str, output: str, checkpoint: str,
                files_per_batch: int | None = None) -> None:
    """Store the requests of all note records available now, resuming from ``checkpoint``.

    ``output`` gets a folder for each batch. A batch that is run again replaces its own.
    """
    decks = parse_decks(read_table(spark, root, "deck_sources"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # planned here, as an ordinary job, so that adaptive execution splits a very large dataset
        speech_requests(batch, decks).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    query = (
        note_stream(spark, table_path(root, "note_rows"), files_per_batch).writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_pending(spark: SparkSession, output: str, media_files: DataFrame) -> DataFrame:
    """The work list as of the last batch."""
    schema = ", ".join(f"{name} {kind}" for name, kind in REQUEST_SCHEMA.items())
    requests = spark.read.schema(schema).parquet(output)
    once = requests.dropDuplicates(["dataset", "row_idx", "target_idx"])
    return resume_speech(once, media_files).select(*RESULT_COLUMNS)


def streaming_speech_pending(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run the streaming work list over ``root`` and return its current result.

    Progress and requests are kept in ``folder``. A later call with the same folder reads only the
    records that arrived since. Without one, a new folder below ``spark.checkpoint.dir`` is used.
    """
    folder = folder or f"{shared_dir(spark).rstrip('/')}/speech-pending-{uuid.uuid4().hex}"
    run_pending(spark, root, f"{folder}/result", f"{folder}/state")
    return current_pending(spark, f"{folder}/result", read_table(spark, root, "media_files"))
