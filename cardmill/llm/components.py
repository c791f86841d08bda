"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: columns ``node`` and ``component``.

    ``links`` holds pairs of whole numbers ``a`` and ``b``; null and looped links are ignored. Each
    round hangs every node's larger neighbours under its smallest one, then does the same for
    the smaller neighbours, until nothing moves; this takes few rounds even for long chains. Each
    round's links are stored in the shared folder. The links never meet in one task.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    pairs, before = stored(pairs, "links"), None
    while True:
        both = pairs.union(pairs.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b")).where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.col("b").alias("x"), "low").where("x > low").union(least).toDF("a", "b").distinct()
        pairs = stored(small, "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
        before = now
