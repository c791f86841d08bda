"""Importance resampling and whitening against plain versions on small invented rows."""

import math
import re
from hashlib import sha256
from zlib import crc32

import numpy as np

from cardmill.llm import nearest, resampling, whitening


def plain_draw(docs, target, buckets, percent, seed, least):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    features = lambda text: [crc32(w.encode()) % buckets for w in re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(lower))]
    own, wanted = [0] * buckets, [0] * buckets
    for counts, texts in ((own, [t for _, t in docs]), (wanted, target)):
        for text in texts:
            for b in features(text):
                counts[b] += 1
    gains = [math.floor(1000 * math.log((t + 1) * (sum(own) + buckets) / ((s + 1) * (sum(wanted) + buckets)))) for s, t in zip(own, wanted)]
    out = {}
    for key, text in docs:
        found = features(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        out[key] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((k for k in out if out[k][0] >= least), key=lambda k: (-out[k][2], k))
    for rank, k in enumerate(able[: len(able) * percent // 100], 1):
        out[k][3] = rank
    return {k: tuple(v) for k, v in out.items()}


def test_draw_like_a_plain_version(spark):
    rng = np.random.default_rng(3)
    words = ["Sun", "moon", "tide9", "Über", "ÉTÉ", "x-ray", " ", "3,5", "lamp", "fog"]
    docs = [(i, " ".join(rng.choice(words, rng.integers(0, 12)))) for i in range(300)] + [(400, None), (401, ""), (402, "!? \t"), (403, "moon " * 3000)]
    target = ["moon tide9 lamp", None, "fog " * 5]
    rows, wanted = spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame([(t,) for t in target], "text string")
    # an added column and one with the name of a result
    rows = rows.selectExpr("*", "doc_id as weight", "'a' as other")
    weighed = resampling.weigh(rows, resampling.bucket_gains(rows, wanted, buckets=50))
    found = resampling.draw(weighed, percent=30, seed=7, least_words=5)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == plain_draw(docs, target, 50, 30, 7, 5)


def test_draw_with_ties_and_without_rows(spark):
    rows = [(1, 9, 5), (1, 9, 5), (1, 9, 5), (None, 9, 5), (2, 1, 5)]
    table = spark.createDataFrame(rows, "doc_id long, n_features long, weight long")
    assert sorted(r.rank for r in resampling.draw(table, percent=70, least_words=2).collect() if r.rank) == [1, 2]
    assert resampling.draw(table.limit(0)).count() == 0
    assert {r.rank for r in resampling.draw(table, percent=0).collect()} == {None}
    tied = spark.createDataFrame([(i, 5) for i in (4, -2, 9, 7)], "doc_id long, score long")
    assert [(r.doc_id, r.rank) for r in resampling.ranks(tied, tied.score.desc(), tied.doc_id.asc()).orderBy("rank").collect()] == [(-2, 1), (4, 2), (7, 3), (9, 4)]


def test_whitening_like_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 7)) * [9, 7, 5, 4, 1, 1, 1] / 3).round(2).tolist()
    odd = [None, [None] * 7, [float("nan")] * 7, [float("inf")] * 7]
    table = spark.createDataFrame(list(enumerate(vectors + vectors[:50] + odd)), "vec_id long, vector array<double>")
    rows = nearest.whole_vectors(table, "vector", 256)
    fitted = whitening.fit(rows)
    x = np.floor(256 * np.array(vectors))
    distinct = np.unique(x, axis=0)
    values, columns = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert fitted.n == len(distinct) and fitted.identity_error < 1e-9
    assert np.allclose(fitted.explained, values[::-1][:4] / values.sum(), rtol=1e-10)
    found = whitening.whiten(rows, fitted).orderBy("vec_id", "component").collect()
    got = np.array([r.whitened for r in found]).reshape(350, 4)
    expected = (x - distinct.mean(axis=0)) @ columns[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(got[:300]), np.abs(expected), atol=1e-8) and np.array_equal(got[300:], got[:50])
    exact = [sum((fitted.n * int(c) - s) ** 2 for c, s in zip(v, fitted.sums)) for v in x.tolist()]
    assert [r.deviation for r in found[::4]][:300] == exact


def test_whitening_of_few_vectors(spark):
    table = spark.createDataFrame([(1, [1, 2, 3]), (2, [3, 2, 3]), (3, [1, 2, 3])], "vec_id long, vector array<long>")
    fitted = whitening.fit(table)
    assert fitted.n == 2 and np.allclose(fitted.explained, [1.0])  # one direction has all the variance
    assert np.allclose([abs(r.whitened) for r in whitening.whiten(table, fitted).collect()], 1.0)
    assert whitening.fit(table.limit(0)) is None
    assert whitening.whiten(table, whitening.fit(table.limit(1))).count() == 0
    uneven = whitening.even(spark.createDataFrame([(1, [1]), (2, [3, 2])], "vec_id long, vector array<long>"), "vector")
    assert [r.vector for r in uneven.orderBy("vec_id").collect()] == [[1, 0], [3, 2]]
