"""Spark session settings the jobs are tuned for.

The jobs rely on adaptive query execution: it picks broadcast joins for the
small per-dataset tables at run time from their measured size, coalesces tiny
shuffle partitions and splits partitions of hot join keys (one dataset may
hold a large share of all notes).
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "cardmill",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    return spark.conf.get("spark.checkpoint.dir", None)


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder, or an error that tells how to name one."""
    folder = checkpoint_dir(spark)
    if not folder:
        raise ValueError("start the session with spark.checkpoint.dir set to a folder that all nodes share")
    return folder


def materialize(df):
    """Write the rows as a table in the shared folder and return what reads it.

    Iterative jobs call this between rounds so that each round's plan stays
    small and a lost executor costs no more than reading its part again. The
    rows are computed once, which matters where a service is called for them.
    """
    folder = f"{shared_dir(df.sparkSession).rstrip('/')}/table-{uuid4()}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
