"""Exact top-k search by inner product as a join over Voronoi cells.

Data rows go to the cell of their nearest pivot. A small summary of each cell (its rows'
distances from the pivot) bounds every inner product with a query from above and below:
for a row x of the cell of pivot p, ``|q.x - q.p| <= |q| * |x - p|``. The lower bounds tell
a score that a query's k-th best row reaches at least. Only cells whose upper bound comes
up to it can hold an answer, and the query is sent to these alone. Each cell is solved
locally, in blocks, so neither a crowded cell nor many queries meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Largest whole number up to which float64 sums are exact.
EXACT = 2.0**53


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    out[rows, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two whole-number matrices."""
    if left.size and right.size and float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1] >= EXACT:
        return left @ right.T
    return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def top_k(queries: DataFrame, data: DataFrame, k: int = 10, pivots: int = 24, block_rows: int = 20_000, key: str = "id", vector: str = "vector") -> DataFrame:
    """The ``k`` rows of ``data`` with the highest inner product for each query row.

    Both tables hold ``key`` (a whole number) and ``vector`` (an array of whole numbers without
    nulls). A row is no answer to the query of the same key. Ties go to the smaller key; fewer
    than ``k`` rows give fewer answers; an empty table gives none. Rows without a key or vector
    take no part. Only ``pivots`` vectors and ``pivots * (k + 1)`` distances come to the driver.

    Returns ``query_id, rank, id, score``.
    """
    shape = "query_id long, rank int, id long, score long"
    columns = [F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector")]
    queries, data = (df.select(*columns).where("id is not null and vector is not null") for df in (queries, data))
    spark = data.sparkSession
    width = data.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return spark.createDataFrame([], shape)
    chosen = data.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()
    centres = np.array([(r.vector + [0] * width)[:width] for r in chosen], np.int64)
    lengths = (centres.astype(np.float64) ** 2).sum(axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), width)
            away = (rows.astype(np.float64) ** 2).sum(axis=1)[:, None] - 2 * (rows.astype(np.float64) @ centres.T.astype(np.float64)) + lengths
            cell = away.argmin(axis=1)
            # measured again as a difference of vectors, where rounding is small
            distance = np.sqrt(((rows - centres[cell]).astype(np.float64) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(cell, pa.int32()), pa.array(distance)], ["id", "vector", "cell", "distance"])

    placed = data.mapInArrow(assign, "id long, vector array<long>, cell int, distance double")
    # nearest k + 1 rows by part of the cell first, so that a crowded cell never meets in one task
    part = F.pmod(F.xxhash64("id"), F.lit(64)).alias("part")
    ranked = placed.select("cell", "distance", part).withColumn("r", F.row_number().over(Window.partitionBy("cell", "part").orderBy("distance")))
    parts = ranked.groupBy("cell", "part").agg(F.count("*").alias("n"), F.max("distance").alias("far"), F.collect_list(F.when(F.col("r") <= k + 1, F.col("distance"))).alias("near"))
    nearest = F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k + 1)
    summary = parts.groupBy("cell").agg(F.sum("n").alias("n"), F.max("far").alias("far"), nearest.alias("near")).collect()
    cells = np.array([s.cell for s in summary])
    counts = np.array([s.n for s in summary])
    blocks = np.maximum(1, -(-counts // block_rows))
    far = np.array([s.far for s in summary])
    steps = np.array([s.near + [np.inf] * (k + 1 - len(s.near)) for s in summary])
    count_of = dict(zip(cells.tolist(), blocks.tolist(), strict=True))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), width)
            size = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1))
            middle = products(rows, centres[cells]).astype(np.float64)
            slack = 1e-6 * (1 + np.abs(middle).max(initial=0) + size.max(initial=0) * far.max())  # rounding
            sure = (middle[:, :, None] - size[:, None, None] * steps).reshape(len(rows), -1)
            sure = np.where(np.isnan(sure), -np.inf, sure)
            # k + 1 rows, as one of them may be the query itself
            least = np.partition(sure, sure.shape[1] - k - 1, axis=1)[:, -k - 1] if sure.shape[1] > k else np.full(len(rows), -np.inf)
            query, to = np.nonzero(middle + size[:, None] * far >= least[:, None] - slack)
            copies = blocks[to]
            at = np.repeat(query, copies)
            block = np.arange(len(at)) - np.repeat(np.cumsum(copies) - copies, copies)
            for s in range(0, len(at), 20_000):
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(at[s : s + 20_000])) for c in ("id", "vector")), pa.array(np.repeat(cells[to], copies)[s : s + 20_000], pa.int32()), pa.array(block[s : s + 20_000], pa.int32())], ["id", "vector", "cell", "block"])

    sent = queries.mapInArrow(send, "id long, vector array<long>, cell int, block int")
    # queries of a cell meet its rows in groups as well
    groups = max(1, -(-queries.count() // block_rows))
    split = F.create_map(*(F.lit(x) for pair in count_of.items() for x in pair))
    rows = placed.select("id", "vector", "cell", F.pmod(F.xxhash64("id"), split[F.col("cell")]).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    sent = sent.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        out: dict[str, list[np.ndarray]] = {"query_id": [], "id": [], "score": []}
        if len(left) and len(right):
            ids, vectors = right.column("id").to_numpy(), matrix(right.column("vector").combine_chunks(), width)
            asked, rows = left.column("id").to_numpy(), matrix(left.column("vector").combine_chunks(), width)
            for s in range(0, len(asked), 256):
                for query, scores in zip(asked[s : s + 256], products(rows[s : s + 256], vectors), strict=True):
                    other = np.flatnonzero(ids != query)
                    at = other[best(ids[other], scores[other], k)]
                    out["query_id"].append(np.full(len(at), query))
                    out["id"].append(ids[at])
                    out["score"].append(scores[at])
        return pa.table({c: pa.array(np.concatenate(v) if v else [], pa.int64()) for c, v in out.items()})

    by = ("cell", "block", "group")
    found = sent.groupBy(*by).cogroup(rows.groupBy(*by)).applyInArrow(solve, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def whole_vectors(df: DataFrame, vector: str, scale: int) -> DataFrame:
    """Turn each component x into ``floor(scale * x)``; rows with null or non-finite ones go."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return df.where(F.col(vector).isNotNull() & finite).withColumn(vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))
