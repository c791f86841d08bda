"""Notes CSV files of many datasets, each with a header of its own, as corpus tables.

Files lie in one folder per dataset (``dataset=<key>``), as the CSV export writes them. They are
read as lines, so Spark can split a large file over many tasks. A value may run over several lines:
a line belongs to the record before it as long as the number of quotes so far in the file is odd.
Quotes and records are counted in each part of a file alone, and the parts' sums are added then.

A record is parsed with Spark's own expressions. Quoted values may hold commas, line breaks and
doubled quotes; a quote within an unquoted value opens a quoted stretch of it. Lines may end with
LF or CRLF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUOTE = '"'
# Ends of fields are marked with these two characters, and the first one in a text is escaped.
MARK, END, ESCAPED = "\x01", "\x011", "\x010"


def split_record(record: Column) -> Column:
    """Fields of one CSV record, without their quotes."""
    parts = F.split(F.replace(record, F.lit(MARK), F.lit(ESCAPED)), QUOTE, -1)
    last = F.size(parts) - 1
    # every other part is within quotes; an empty one between two of these is a doubled quote
    plain = F.transform(parts, lambda part, i: F.when(i % 2 == 1, part)
                        .when((part == "") & (i > 0) & (i < last), F.lit(QUOTE))
                        .otherwise(F.replace(part, F.lit(","), F.lit(END))))
    fields = F.split(F.array_join(plain, ""), END, -1)
    return F.transform(fields, lambda field: F.replace(field, F.lit(ESCAPED), F.lit(MARK)))


def _before(sums: DataFrame, column: str) -> Column:
    """Sum of ``column`` over the earlier parts of a file."""
    earlier = Window.partitionBy("dataset", "file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(earlier), F.lit(0))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every CSV file below ``folder``: ``dataset, file, record, cells``.

    ``record`` counts from 0 in each file, the header included; empty lines are no records.
    """
    lines = spark.read.schema("value string, dataset string").option("lineSep", "\n").text(folder).select(
        "dataset", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("line"), "value",
        (F.char_length("value") - F.char_length(F.replace("value", F.lit(QUOTE)))).alias("quotes"))
    part = Window.partitionBy("dataset", "file", "part").orderBy("line")
    counted = lines.withColumn("so_far", F.sum("quotes").over(part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("quotes"))
    quotes = lines.groupBy("dataset", "file", "part").agg(F.sum("quotes").alias("quotes"))
    quotes = quotes.select("dataset", "file", "part", _before(quotes, "quotes").alias("earlier"))
    opened = counted.join(quotes, ["dataset", "file", "part"]).withColumn(
        "opens", ((F.col("so_far") + F.col("earlier")) % 2 == 0) & ~F.col("value").isin("", "\r")
    ).withColumn("inside", (F.col("so_far") + F.col("earlier")) % 2 == 1).where("opens or inside")
    records = opened.groupBy("dataset", "file", "part").agg(F.count_if("opens").alias("records"))
    records = records.select("dataset", "file", "part", _before(records, "records").alias("first"))
    numbered = opened.withColumn("place", F.count_if("opens").over(part.rowsBetween(Window.unboundedPreceding, 0))) \
        .join(records, ["dataset", "file", "part"]).withColumn("record", F.col("first") + F.col("place") - 1)
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "line", "value"))), lambda x: x["value"]), "\n")
    whole = numbered.groupBy("dataset", "file", "record").agg(text.alias("text"))
    return whole.select("dataset", "file", "record", split_record(F.regexp_replace("text", r"\r\z", "")).alias("cells"))


def read_notes_csv(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Headers (``dataset, csv_columns``) and note records (``dataset, row_idx, cells``) of all files.

    A dataset's folder holds one file. ``row_idx`` counts the records below the header from 0.
    Records may be shorter or longer than the header. An empty file gives no header.
    """
    records = read_records(spark, folder)
    return (
        records.where("record = 0").select("dataset", F.col("cells").alias("csv_columns")),
        records.where("record > 0").select("dataset", (F.col("record") - 1).alias("row_idx"), "cells"),
    )
