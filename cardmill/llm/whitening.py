"""Whiten embeddings with the leading eigenvectors of their covariance.

The covariance is never built. The eigenvectors are found with the Jacobi-Davidson
method, which needs nothing but products of the covariance with a few vectors. Spark
computes each product in one pass over the distinct vectors:

* A small basis is kept with its products. Rayleigh-Ritz gives the best estimates in it.
* An estimate whose residual is down to rounding is locked and taken out of all later steps.
* Each other one adds the solution of its correction equation to the basis. That equation is
  projected beside the estimates and solved roughly, with a few steps of MINRES, for all
  estimates at once, so a step costs one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.llm.nearest import matrix
from cardmill.llm.storage import stored

#: Residual, as a share of the largest eigenvalue, at which an eigenvector is as good as doubles allow.
ROUNDING = 1e-13
#: MINRES steps for a correction, and basis vectors at which the basis is cut down to the best estimates.
INNER_STEPS, BASIS = 4, 80
Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Solve ``product(x) = right`` for every column roughly, where ``product`` is symmetric.

    Each step makes the residuals as short as the directions so far allow.
    """
    x, rest = np.zeros_like(right), right.copy()
    dot = lambda a, b: (a * b).sum(axis=0)
    safe = lambda a: np.where(a > 0, a, 1.0)
    direction = right
    image = product(direction)
    before: list[tuple[np.ndarray, np.ndarray]] = []
    for step in range(steps):
        size = safe(dot(image, image))
        along = dot(rest, image) / size
        x += along * direction
        rest -= along * image
        if step == steps - 1:
            break
        # the next image is kept at right angles to the last two
        before = [(direction, image), *before[:1]]
        direction, image = image, product(image)
        for d, i in before:
            share = dot(image, i) / safe(dot(i, i))
            direction, image = direction - share * d, image - share * i
        scale = 1 / np.sqrt(safe(dot(image, image)))
        direction, image = direction * scale, image * scale
    return x


def beside(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit vectors at right angles to the basis and each other that span the rest of ``vectors``."""
    out: list[np.ndarray] = []
    for v in vectors.T:
        size = np.linalg.norm(v)
        for _ in range(3):  # again, as the first time leaves rounding
            v = v / max(np.linalg.norm(v), 1e-300)
            v = v - basis @ (basis.T @ v)
            for o in out:
                v = v - o * (o @ v)
        if size > 0 and np.linalg.norm(v) > 0.5:
            out.append(v / np.linalg.norm(v))
    return np.array(out).T.reshape(len(vectors), len(out))


def leading_eigenvectors(product: Product, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix without negative ones, and their unit eigenvectors as columns."""
    wanted = min(wanted, width)
    rng = np.random.default_rng(width)
    basis = beside(rng.standard_normal((width, min(width, 2 * wanted))), np.zeros((width, 0)))
    images = product(basis)
    while True:
        values, turns = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        turns = turns[:, ::-1]
        estimates, values = basis @ turns[:, :wanted], values[::-1][:wanted]
        off = images @ turns[:, :wanted] - estimates * values
        exact = np.linalg.norm(off, axis=0) <= ROUNDING * width * max(values[0], 0)
        if exact.all() or basis.shape[1] == width:
            return np.maximum(values, 0), estimates
        # estimates are locked in order, so that none is passed over for a smaller one
        todo = np.arange(len(exact)) >= np.argmin(exact)
        locked, shift = estimates, values[todo]

        def projected(x: np.ndarray) -> np.ndarray:
            x = x - locked @ (locked.T @ x)
            y = product(x) - x * shift
            return y - locked @ (locked.T @ y)

        right = -off[:, todo]
        more = minres(projected, right / np.maximum(np.linalg.norm(right, axis=0), 1e-300), INNER_STEPS)
        if basis.shape[1] + wanted > BASIS:
            basis, images = basis @ turns[:, : 3 * wanted], images @ turns[:, : 3 * wanted]
        new = beside(more, basis)
        if not new.shape[1]:  # the corrections lie in the basis up to rounding
            new = beside(rng.standard_normal((width, wanted)), basis)[:, : width - basis.shape[1]]
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])


@dataclass
class Whitening:
    """What ``fit`` learns: number of distinct vectors, their exact sums, eigenvectors as
    columns, eigenvalues, each one's share of the whole variance, and how far the whitened
    vectors' covariance is from the identity."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def total(rows: DataFrame, mean: np.ndarray, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``function`` over blocks of the centred vectors. Tasks add up their own blocks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            if len(batch):
                part = function(matrix(batch.column("vector"), len(mean)) - mean)
                out = part if out is None else out + part
        if out is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(out.size), pa.int32()), pa.array(out.reshape(-1))], ["at", "value"])

    parts = rows.mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(parts.collect())])


def even(df: DataFrame, vector: str) -> DataFrame:
    """Fill shorter vectors up with zeros, so that all have one length."""
    width = df.agg(F.max(F.size(vector))).first()[0] or 0
    return df.withColumn(vector, F.concat(F.col(vector), F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector))))


def fit(df: DataFrame, vector: str = "vector", components: int = 4) -> Whitening | None:
    """Learn from the distinct vectors of ``df``, arrays of whole numbers of one length.

    However often a vector occurs, it counts once. Only sums over all vectors come to the driver:
    a few numbers for each dimension. Directions without variance are left out. An empty
    table gives None.
    """
    rows = stored(df.select(F.col(vector).alias("vector")).distinct(), "distinct-vectors")
    sums = rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum"), F.count("*").alias("n")).collect()
    if not sums:
        return None
    n, sums = sums[0].n, [r.sum for r in sorted(sums)]
    mean, width = np.array(sums) / n, len(sums)
    product = lambda v: total(rows, mean, lambda c: c.T @ (c @ v)).reshape(width, -1) / n
    variances, directions = leading_eigenvectors(product, width, components)
    whole = total(rows, mean, lambda c: (c**2).sum(keepdims=True))[0] / n
    real = variances > 1e-12 * whole
    variances, directions = variances[real], directions[:, real]
    scaled = directions / np.sqrt(variances)
    covariance = total(rows, mean, lambda c: (c @ scaled).T @ (c @ scaled)).reshape(len(variances), len(variances)) / n
    error = float(np.abs(covariance - np.eye(len(variances))).max(initial=0))
    return Whitening(n, sums, directions, variances, variances / (whole or 1), error)


def whiten(df: DataFrame, fitted: Whitening, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """One row for each vector and component: ``key, component, deviation, whitened, explained``.

    ``deviation`` is the exact squared distance from the mean, times n squared; a sum that no
    long can hold is an error. Repeated keys give repeated rows.
    """
    mean, scaled, shares = np.array(fitted.sums) / fitted.n, fitted.directions / np.sqrt(fitted.variances), fitted.explained
    away = F.transform(F.zip_with(vector, F.array(*map(F.lit, fitted.sums)), lambda x, s: x * fitted.n - s), lambda d: d * d)
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"), F.aggregate(away, F.lit(0).cast("long"), lambda a, x: a + x).alias("deviation"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, count = (matrix(batch.column("vector"), len(mean)) - mean) @ scaled, len(shares)
            at = pa.array(np.repeat(np.arange(len(batch)), count))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(at), pa.array(np.tile(np.arange(1, count + 1), len(batch)), pa.int32()), batch.column("deviation").take(at), pa.array(values.reshape(-1)), pa.array(np.tile(shares, len(batch)))],
                [key, "component", "deviation", "whitened", "explained"],
            )

    return rows.mapInArrow(run, f"`{key}` long, component int, deviation long, whitened double, explained double")
