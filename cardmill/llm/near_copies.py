"""Groups of near copies by a Hamming join over MinHash signatures.

Texts are near copies if their sets of word shingles have a high Jaccard similarity. Each
set gets a signature of 64 components of 16 bits. Similar sets differ in few components;
``allowed_errors`` gives the number that similar sets exceed with a chance of one in a
million. The components are cut into so many chunks that two signatures within this
distance agree in some chunk but for one component at most (pigeonhole). Each signature is
therefore listed under its chunks with each one component left out, and all pairs within
the distance meet under some key. What meets is then confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.llm.arrow import whole_groups
from cardmill.llm.components import components
from cardmill.llm.shingles import shingle_sets, signatures
from cardmill.llm.storage import stored
from cardmill.llm.words import gather, mix, slices

COMPONENTS = 64
#: Signatures of one key that meet in one task; more are dealt out in pairs of such blocks.
BLOCK = 2048


def allowed_errors(similarity: float, missed: float = 1e-6) -> int:
    """Components in which sets of this similarity differ at most, but for a share of ``missed``."""
    chances = [comb(COMPONENTS, k) * (1 - similarity) ** k * similarity ** (COMPONENTS - k) for k in range(COMPONENTS + 1)]
    return next(k for k in range(COMPONENTS + 1) if sum(chances[k + 1 :]) <= missed)


def chunk_keys(rows: np.ndarray, errors: int) -> np.ndarray:
    """A key for each component of each signature: the rest of its chunk without it."""
    chunks = errors // 2 + 1  # one error each is not enough for errors + 1 of them
    bounds = np.linspace(0, COMPONENTS, chunks + 1).astype(int)
    factors = np.random.default_rng(7).integers(1, 2**62, COMPONENTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    terms = mix((rows.astype(np.uint64) + np.uint64(1)) * factors)
    sums = np.add.reduceat(terms, bounds[:-1], axis=1)
    return mix(np.repeat(sums, np.diff(bounds), axis=1) - terms + np.arange(COMPONENTS, dtype=np.uint64))


def describe(docs: DataFrame, size: int, errors: int) -> DataFrame:
    """For each document: number of shingles, digest of the set, signature and keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, offsets = shingle_sets(part.column("text"), size)
                counts = np.diff(offsets)
                full, starts = counts > 0, offsets[:-1][counts > 0]
                rows = signatures(hashes, offsets, COMPONENTS)
                digest = np.zeros((len(part), 2), np.uint64)
                if full.any():
                    digest[full, 0] = np.add.reduceat(hashes, starts)
                    digest[full, 1] = np.add.reduceat(mix(hashes + np.uint64(1)), starts)
                raw = [None] * len(part)
                for i, row in zip(np.flatnonzero(full).tolist(), rows, strict=True):
                    raw[i] = row.tobytes()
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts), *(pa.array(digest[:, k].view(np.int64)) for k in (0, 1)), pa.array(raw, pa.binary())], ["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, signature binary")


def keyed(sets: DataFrame, errors: int) -> DataFrame:
    """A row for each key of each signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                keys = chunk_keys(np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint16).reshape(len(part), COMPONENTS), errors)
                yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)), pa.array(np.repeat(part.column("id").to_numpy(), COMPONENTS))], ["key", "id"])

    return sets.mapInArrow(run, "key long, id long")


def close(signature: np.ndarray, counts: np.ndarray, key: int, errors: int, similarity: float) -> np.ndarray:
    """Which signatures of one key have a partner that they meet first here and that is near enough."""
    near = np.zeros(len(signature), bool)
    keys = chunk_keys(signature, errors).view(np.int64)
    place = int(np.flatnonzero((keys == key).all(axis=0))[0]) if (keys == key).all(axis=0).any() else COMPONENTS
    for at in range(0, len(signature), 256):
        rows = slice(at, at + 256)
        differ = np.zeros((len(signature[rows]), len(signature)), np.uint8)
        for k in range(COMPONENTS):
            differ += signature[rows, k, None] != signature[None, :, k]
        fits = (differ <= errors) & (np.minimum(counts[rows, None], counts) >= similarity * np.maximum(counts[rows, None], counts) - 1e-9)
        for k in range(place):  # met under an earlier key
            if not fits.any():
                break
            fits &= keys[rows, k, None] != keys[None, :, k]
        fits[np.arange(len(differ)), np.arange(at, at + len(differ))] = False
        near[rows] |= fits.any(axis=1)
    return near


def link(ids: np.ndarray, hashes: np.ndarray, offsets: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the same sets as all pairs of at least ``percent`` similarity do.

    A set is compared with all sets that are not joined with it yet, in one pass over their
    shingles. Sets of the largest group can wait: what lies outside is compared with them.
    """
    n = len(ids)
    group, done, out = np.arange(n), np.zeros(n, bool), []
    _, codes = np.unique(hashes, return_inverse=True)
    shared = np.bincount(codes)
    sizes = np.diff(offsets)
    # sets whose shingles most others have come first, as they join the most
    common = np.add.reduceat(shared[codes], offsets[:-1]) / sizes
    marks = np.zeros(len(shared), np.int64)
    waiting = np.argsort(-common, kind="stable").tolist()
    while waiting:
        later = []
        for i in waiting:
            largest = np.bincount(group, minlength=n).argmax() if len(out) else -1
            if group[i] == largest:
                later.append(i)
                continue
            done[i] = True
            other = np.flatnonzero(group != group[i])
            if not len(other):
                return out
            mine = codes[offsets[i] : offsets[i + 1]]
            marks[mine] = 1
            theirs = gather(codes, offsets[:-1][other], sizes[other])
            both = np.add.reduceat(marks[theirs], np.cumsum(sizes[other]) - sizes[other])
            marks[mine] = 0
            for j in other[100 * both >= percent * (sizes[i] + sizes[other] - both)].tolist():
                if group[j] != group[i]:
                    out.append((int(ids[i]), int(ids[j])))
                    group[group == group[j]] = group[i]
        largest = np.bincount(group, minlength=n).argmax()
        waiting = [i for i in later if group[i] != largest and not done[i]]
    return out


def near_copies(docs: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    ``docs`` holds ``doc_id`` (a whole number) and ``text``; other columns are ignored. Two
    documents are linked if the shingles of ``size`` words they share are at least ``percent`` per
    cent of those that either has. Texts without words are linked with nothing. Returns a row
    for each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` of its group) and ``kept`` (whether that is its own). Repeated rows of one
    ``doc_id`` get equal results; rows without ``doc_id`` have no group and are kept.
    """
    errors = allowed_errors(percent / 100)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    marks = stored(describe(docs, size, errors), "shingle-marks")
    same = ["n_shingles", "set_a", "set_b"]
    # equal sets count once, under their smallest document
    sets = stored(marks.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "shingle-sets")
    keys = stored(keyed(sets, errors), "signature-keys")
    blocks = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks"))
    met = keys.join(blocks, "key").select("key", "id", mine.alias("mine"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    met = met.select("key", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "id")
    cell = ["key", "low", "high"]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, at in whole_groups(batches, *cell):
            signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(len(table), COMPONENTS)
            counts, key = table.column("n_shingles").to_numpy(), table.column("key").to_numpy()
            keep = np.concatenate([close(signature[s:e], counts[s:e], key[s], errors, percent / 100) if e - s > 1 else [False] for s, e in zip(at[:-1], at[1:], strict=True)])
            yield from table.select([*cell, "id"]).filter(pa.array(keep.astype(bool))).to_batches()

    def together(df: DataFrame) -> DataFrame:
        return df.repartition(*cell).sortWithinPartitions(*cell)

    meetings = stored(together(met.join(sets.select("id", "n_shingles", "signature"), "id")).mapInArrow(choose, "key long, low long, high long, id long"), "meetings")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, offsets = shingle_sets(part.column("text"), size)
                raw = hashes.tobytes()
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([raw[8 * s : 8 * e] for s, e in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)], pa.binary())], ["id", "hashes"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, at in whole_groups(batches, *cell):
            ids, raw, found = table.column("id").to_numpy(), table.column("hashes"), []
            for s, e in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                own = raw[s:e].to_pylist()
                found += link(ids[s:e], np.frombuffer(b"".join(own), np.uint64), np.concatenate([[0], np.cumsum([len(x) // 8 for x in own])]), percent)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    # these ids grow with the corpus, so they are merged at every size and never broadcast
    texts = docs.withColumnRenamed("doc_id", "id").join(meetings.select("id").distinct().hint("merge"), "id").dropDuplicates(["id"])
    links = together(meetings.join(texts.mapInArrow(full_sets, "id long, hashes binary"), "id")).mapInArrow(confirm, "a long, b long")
    groups = sets.join(components(links).withColumnRenamed("node", "id"), "id", "left").select(*same, F.coalesce("component", "id").alias("group"))
    found = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return marks.join(groups, same, "left").select("doc_id", "n_shingles", found.alias("component_id"), F.coalesce(F.col("doc_id") == found, F.lit(True)).alias("kept"))
