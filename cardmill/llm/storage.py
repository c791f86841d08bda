"""Folders for intermediate tables, in storage that all nodes share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, below the session's ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all nodes share")
    return f"{base.rstrip('/')}/{name}-{uuid4()}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows as a table in the shared folder and return what reads it.

    Later steps then start from the files: nothing is computed twice, and a lost node
    costs no more than the reading of its part.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
