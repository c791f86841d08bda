"""CSV files of notes read back: quoting, line breaks, split files and different headers."""

import csv
import io
import os

from cardmill.operators import decks as D, notes as N
from cardmill.plans import jobs
from cardmill.sources.notes_csv import read_notes_csv, read_records
from cardmill.sources.tables import Corpus


def write(folder, dataset, text):
    os.makedirs(f"{folder}/dataset={dataset}")
    with open(f"{folder}/dataset={dataset}/notes.csv", "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_records_like_the_standard_reader(spark, scratch_dir):
    texts = {
        "007": '﻿word,"no, te",tags\n"a ""b"" c","two\nlines\r\n\n",x\n\n,,\nshort\n"","",z,more,\x01,\x010\n',
        "7": 'id\r\n""\r\n"x\r\n,y"\r\n"Hallo" sagte er\r\nlast',
        "only header": "id,tags\n",
        "empty": "",
        "long": "a,b\n" + "".join(f'{i},"line {i}\n""{i}"" ends"\n' for i in range(400)),
    }
    for dataset, text in texts.items():
        write(scratch_dir, dataset, text)
    # small splits cut the long file within records
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        rows = read_records(spark, scratch_dir).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    for dataset, text in texts.items():
        found = [r.cells for r in sorted((r for r in rows if r.dataset == dataset), key=lambda r: r.record)]
        expected = [r for r in csv.reader(io.StringIO(text.removeprefix("﻿"), newline="")) if r]
        assert [[c.removeprefix("﻿") for c in r] for r in found] == expected, dataset


def test_exported_decks_read_back(spark, data_dir, scratch_dir):
    c = Corpus(spark, os.path.join(data_dir, "sf0.001"))
    decks = D.parse_decks(c["deck_sources"])
    expected = N.ingest_notes(decks, c["note_rows"]).drop("malformed").collect()
    folder = jobs.export_csv_job(spark, c.root, scratch_dir)
    jobs.import_csv_job(spark, folder, f"{scratch_dir}/in", configs=c.root)
    again = Corpus(spark, f"{scratch_dir}/in")
    found = N.ingest_notes(D.parse_decks(again["deck_sources"]), again["note_rows"]).drop("malformed").collect()
    # rows without gaps in their numbers keep them
    assert sorted(found) == sorted(expected)
    assert again["deck_sources"].count() == c["deck_sources"].count()


def test_datasets_without_configs_come_in_too(spark, scratch_dir):
    write(f"{scratch_dir}/csv", "new", "word,tags\nHaus,x\n")
    headers, notes = read_notes_csv(spark, f"{scratch_dir}/csv")
    assert headers.collect() == [("new", ["word", "tags"])] and notes.collect() == [("new", 0, ["Haus", "x"])]
    jobs.import_csv_job(spark, f"{scratch_dir}/csv", f"{scratch_dir}/in")
    assert Corpus(spark, f"{scratch_dir}/in")["deck_sources"].collect() == [("new", None, ["word", "tags"])]
