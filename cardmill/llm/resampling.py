"""Draw the documents that are most like a target corpus, by importance resampling.

Words are hashed into buckets. A bucket's gain tells how much more frequent it is in the
target than in the documents, and a document's weight is the mean gain of its words. Noise
that depends only on the document's id is added to the weight. The highest sums are then a
draw without repetition in which documents count by their weight.

The draw's cutoff is found by bisection: each step is one count over the stored scores.
Only the drawn rows are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.llm.arrow import with_fields
from cardmill.llm.storage import stored
from cardmill.llm.unit_cache import UnitCache
from cardmill.llm.words import byte_set, slices, text_bytes, word_spans

#: All ASCII but digits and lower-case letters.
BREAKS = byte_set(bytes(b for b in range(128) if not chr(b).isdigit() and not chr(b).islower()))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Buckets:
    """The bucket of every word, by the checksum of its bytes. Keeps those of words seen before."""

    def __init__(self, buckets: int):
        self.buckets, self.cache = buckets, UnitCache(self.encode)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return np.fromiter((crc32(w.encode()) % self.buckets for w in words), np.int32, len(words)), np.ones(len(words), np.int64)

    def of(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of all words of the texts, and the n + 1 positions of the texts in them."""
        data, offsets = text_bytes(column)
        data = LOWER[data]
        starts, ends, texts = word_spans(data, offsets, BREAKS)
        return self.cache.values(data, starts, ends)[0], texts


def bucket_counts(df: DataFrame, text: str, buckets: int) -> np.ndarray:
    """Number of words in each bucket over all texts. Each task adds up its own texts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for rows in slices(batch, "text"):
                counts += np.bincount(words.of(rows.column("text"))[0], minlength=buckets)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(counts[at])], ["bucket", "n"])

    parts = df.select(F.col(text).alias("text")).mapInArrow(run, "bucket int, n long")
    out = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(docs: DataFrame, target: DataFrame, text: str = "text", buckets: int = 10_000) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in ``target`` to that in ``docs``, rounded down."""
    source, wanted = (bucket_counts(df, text, buckets) for df in (docs, target))
    above, below = int(source.sum()) + buckets, int(wanted.sum()) + buckets
    return np.array([math.floor(1000 * math.log((t + 1) * above / ((s + 1) * below))) for s, t in zip(source.tolist(), wanted.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``n_features`` (words) and ``weight`` (mean gain of the words, rounded down; 0 without words)."""
    shape, kept = with_fields(docs, n_features="long", weight="long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Buckets(len(gains))
        for batch in batches:
            for rows in slices(batch, text):
                found, texts = words.of(rows.column(text))
                n, sums = np.diff(texts), np.diff(np.concatenate([[0], np.cumsum(gains[found])])[texts])
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), pa.array(n), pa.array(sums // np.maximum(n, 1))], names=shape.names)

    return docs.mapInArrow(run, shape)


def noise(key: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that depends only on the seed and the key."""
    share = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def cutoff(rows: DataFrame, value: str, wanted: int) -> int | None:
    """The largest number that at least ``wanted`` rows reach with their ``value``, by bisection.

    Every step counts all rows again, so nothing is sorted or gathered. Null with fewer rows.
    """
    low, high, n = rows.agg(F.min(value), F.max(value), F.count(value)).first()
    if n < wanted or not n:
        return None
    while low < high:
        middle = (low + high + 1) // 2
        if rows.where(F.col(value) >= middle).count() >= wanted:
            low = middle
        else:
            high = middle - 1
    return low


def ranks(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank`` (1, 2, 3 ...) in the given order, with no window over all rows: ranges of
    rows are sorted alone and start after the rows of the ranges before them."""
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place ", F.monotonically_increasing_id()), "drawn")
    # the number of the range stands above bit 33
    part = F.shiftright("place ", 33)
    before, starts = 0, []
    for p, n in sorted(rows.groupBy(part.alias("part")).count().collect()):
        starts.append((p, before))
        before += n
    shifts = rows.sparkSession.createDataFrame(starts, "`part ` long, `before ` long")
    ranked = rows.withColumn("part ", part).join(F.broadcast(shifts), "part ")
    return ranked.withColumn("rank", F.col("before ") + F.col("place ").bitwiseAND((1 << 33) - 1) + 1).drop("part ", "before ", "place ")


def draw(weighed: DataFrame, percent: int = 10, seed: int = 2024, least_words: int = 20, key: str = "doc_id") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words by their ``weight``.

    ``weighed`` is what ``weigh`` returns; ``key`` holds whole numbers. Returns ``key,
    n_features, weight, score, rank``: every row stays, and ``rank`` is null for those not
    drawn. Ties in score go to the smaller key. Rows that repeat a key have the same score; as
    many of them are drawn as there is room for. Rows without a key have no score and are not drawn.
    """
    score = F.col("weight") + noise(F.col("key"), seed)
    scored = stored(weighed.select(F.col(key).cast("long").alias("key"), "n_features", "weight").withColumn("score", score), "scores")
    able = scored.where((F.col("n_features") >= least_words) & F.col("score").isNotNull())
    wanted = able.count() * percent // 100
    least = cutoff(able, "score", wanted) if wanted else None
    if least is None:
        return scored.select(F.col("key").alias(key), "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    tied = able.where(F.col("score") == least)
    room = wanted - able.where(F.col("score") > least).count()
    last = -cutoff(tied.withColumn("down", -F.col("key")), "down", room)
    drawn = (F.col("score") > least) | (F.col("score") == least) & (F.col("key") <= last)
    drawn = F.coalesce((F.col("n_features") >= least_words) & drawn, F.lit(False))
    ranked = ranks(scored.where(drawn), F.desc("score"), F.asc("key"))
    # a repeated key at the end may bring more rows than there is room for
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(scored.where(~drawn), allowMissingColumns=True).select(F.col("key").alias(key), "n_features", "weight", "score", "rank")
