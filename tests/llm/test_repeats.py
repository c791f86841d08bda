"""Removal of repeated byte strings against a plain search on small invented texts."""

from collections import Counter

import numpy as np
import pytest

from cardmill.llm import repeats


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(c for c, g in zip(d, gone, strict=True) if not g)))
    return out


def test_suffix_order():
    rng = np.random.default_rng(1)
    for _ in range(300):
        s = rng.integers(1, rng.integers(2, 5), rng.integers(0, 40))
        assert repeats.suffix_order(s).tolist() == sorted(range(len(s)), key=lambda i: s[i:].tolist())


@pytest.mark.parametrize("chunk", [1 << 20, 600])
def test_repeats_like_a_plain_search(spark, monkeypatch, chunk):
    rng = np.random.default_rng(2)
    word = lambda n: "".join(rng.choice(list("abcdefghü "), n))
    shared = [word(n) for n in (10, 11, 12, 13, 30, 90)]
    texts = [word(rng.integers(0, 30)) + shared[rng.integers(6)] + word(rng.integers(0, 30)) for _ in range(150)]
    texts += [None, "", "a" * 11, "a" * 12, "xy" * 7, "pqr" * 200, "one copy of a text", "one copy of a text", word(800) + shared[5]]
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(7)
    found = sorted(repeats.drop_repeats(rows, 12).collect())
    assert [tuple(r[-4:]) for r in found] == plain(texts, 12)
    assert repeats.drop_repeats(rows.limit(0), 12).count() == 0


def test_strings_are_found_across_chunks(spark):
    rows = [(7, i, 1, b"before" + bytes([100 + i]) + b"-one string-" + bytes([200 - i]) + b"after") for i in range(50)]
    contents = spark.createDataFrame(rows, "anchor long, content long, n long, piece binary")
    found = repeats.compare(contents.repartition(6), 12).collect()
    assert sorted((r.content, r.start, r.end) for r in found) == [(i, 7, 19) for i in range(50)]
