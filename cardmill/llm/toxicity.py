"""Toxicity of texts by their nearest labelled examples.

Texts are vectors of the words and word beginnings that tell toxic from clean examples,
weighted by TF-IDF. The examples stand in an inverted index in blocks, with each term's
largest weight in a block. A text's most similar examples are found exactly: blocks are
taken by what their maxima allow, until no block can hold a better one. The examples vote,
weighted by similarity, and are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.llm.arrow import with_fields
from cardmill.llm.leaks import BREAKS
from cardmill.llm.storage import stored
from cardmill.llm.words import slices, span_hashes, text_bytes, word_spans

BLOCK = 64
#: Examples that a chosen term must be in.
LEAST_EXAMPLES = 5
#: Lengths of word beginnings in bytes; whole words are terms as well.
BEGINNINGS = (4, 5, 6, 7)


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms (rows: whole words, then beginnings; 0: none) and the texts' offsets."""
    data, offsets = text_bytes(column)
    starts, ends, texts = word_spans(data, offsets, BREAKS)
    hashes = span_hashes(data, starts, ends, prefixes=BEGINNINGS)
    return np.where(hashes == 0, hashes, hashes + np.arange(len(hashes), dtype=np.uint64)[:, None]), texts


class Terms:
    """The chosen terms, for counting them in texts."""

    def __init__(self, chosen: np.ndarray):
        self.chosen = np.sort(chosen)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.chosen >> np.uint64(44)).astype(np.int64)] = True

    def count(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts, terms and how often the term is in the text, in order of texts."""
        hashes, texts = terms(column)
        row, at = np.nonzero(self.seen[(hashes >> np.uint64(44)).astype(np.int64)])
        if not len(at) or not len(self.chosen):
            return (np.zeros(0, np.int64),) * 3
        found = hashes[row, at]
        number = np.minimum(np.searchsorted(self.chosen, found), len(self.chosen) - 1)
        right = self.chosen[number] == found
        text = np.searchsorted(texts, at[right], "right") - 1
        pairs, times = np.unique(text * len(self.chosen) + number[right], return_counts=True)
        return pairs // len(self.chosen), pairs % len(self.chosen), times


@dataclass
class Examples:
    """Inverted block index of the labelled examples."""

    terms: Terms
    rarity: np.ndarray  # of each term
    ids: np.ndarray
    toxic: np.ndarray
    votes: np.ndarray  # how many labelled rows an example stands for
    vectors: np.ndarray  # a row of unit length for each example
    unmarked: float  # toxic share of the examples without any term
    share: float  # toxic share of all

    def __post_init__(self) -> None:
        blocks = -(-len(self.ids) // BLOCK)
        padded = np.zeros((blocks * BLOCK, self.vectors.shape[1]))
        padded[: len(self.ids)] = self.vectors
        self.most = padded.reshape(blocks, BLOCK, self.vectors.shape[1]).max(axis=1)

    def weigh(self, number: np.ndarray, times: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(times)) * self.rarity[number]
        return weights / max(np.sqrt((weights**2).sum()), 1e-12)

    def nearest(self, number: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the k most similar examples, ties to the first."""
        bounds = self.most[:, number] @ weights
        at, cosine = np.zeros(0, np.int64), np.zeros(0)
        for b in np.argsort(-bounds, kind="stable").tolist():
            if bounds[b] <= 0 or len(at) == k and bounds[b] < cosine[-1] - 1e-12:
                break
            rows = self.vectors[b * BLOCK : (b + 1) * BLOCK, number] @ weights
            at, cosine = np.append(at, np.arange(len(rows)) + b * BLOCK), np.append(cosine, rows)
            order = np.lexsort((at, -np.round(cosine, 12)))[:k]
            at, cosine = at[order], cosine[order]
        return at[cosine > 0], cosine[cosine > 0]

    def score(self, number: np.ndarray, times: np.ndarray, k: int) -> tuple[float, np.ndarray]:
        """Chance of being toxic, and the examples that speak for it."""
        if not len(number):
            return self.unmarked, self.ids[:0]
        at, cosine = self.nearest(number, self.weigh(number, times), k)
        votes = self.votes[at] * cosine**2
        return float((votes @ self.toxic[at] + 0.5 * self.share) / (votes.sum() + 0.5)), self.ids[at]


def learn(docs: DataFrame, labels: DataFrame, examples: int = 4000, most_terms: int = 1000, certainty: float = 4.5, least_share: float = 0.02) -> Examples:
    """Choose terms and examples from labelled documents.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1). At most ``examples`` labelled rows are learnt
    from, half of them toxic if there are as many, picked by a hash of ``doc_id``. A term is chosen if its shares among toxic and clean examples differ
    by ``certainty`` standard errors and threefold, and if at least ``least_share`` of one class has it,
    so that the words of one much-copied text do not count. Equal texts are one example. Document
    frequencies are counted over all of ``docs``. Without labels every text scores 0.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("doc_id is not null and toxic in (0, 1)")
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    picked = [labels.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples // 2) for y in (0, 1)]
    # at most `examples` rows of two numbers
    sample = stored(docs.join(F.broadcast(picked[0].union(picked[1])), "doc_id").dropDuplicates(["text"]), "examples")
    taken = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}

    def by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, texts = terms(part.column("text"))
                toxic = part.column("toxic").to_numpy()
                own = [np.unique(hashes[:, s:e]) for s, e in zip(texts[:-1], texts[1:], strict=True)]
                keys, which = np.unique(np.concatenate(own), return_inverse=True)
                label = np.repeat(toxic, [len(x) for x in own])
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *(pa.array(np.bincount(which[label == y], minlength=len(keys))) for y in (0, 1))], ["term", "clean", "toxic"])

    clean, toxic = (F.col(c) / max(1, taken.get(y, 0)) for y, c in ((0, "clean"), (1, "toxic")))
    both = (F.col("clean") + F.col("toxic")) / max(1, sum(taken.values()))
    spread = sum(1 / max(1, n) for n in (taken.get(0, 0), taken.get(1, 0)))
    differ = F.abs(toxic - clean) / F.sqrt(both * (1 - both) * spread + 1e-12)
    counted = sample.mapInArrow(by_label, "term long, clean long, toxic long").where("term != 0").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    telling = counted.where((F.greatest(toxic, clean) >= 3 * F.least(toxic, clean)) & (F.greatest(toxic, clean) >= least_share) & (F.col("clean") + F.col("toxic") >= LEAST_EXAMPLES) & (differ >= certainty))
    chosen = Terms(np.array([r.term for r in telling.orderBy(differ.desc(), "term").limit(most_terms).collect()], np.int64).view(np.uint64))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(chosen.chosen), np.int64), 0
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(chosen.count(part.column("text"))[1], minlength=len(total))
                n += len(part)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(total))), pa.array(np.append(n, total))], ["term", "n"])

    counts = {r.term: r.n for r in docs.mapInArrow(held, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    rarity = np.log1p(counts.get(-1, 0) / (1 + np.array([counts.get(t, 0) for t in range(len(chosen.chosen))])))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, number, times = chosen.count(part.column("text"))
                at = np.searchsorted(text, np.arange(len(part) + 1))
                lists = [pa.array([x[s:e] for s, e in zip(at[:-1], at[1:], strict=True)], pa.list_(pa.int64())) for x in (number, times)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"), *lists], ["doc_id", "toxic", "number", "times"])

    rows = sample.mapInArrow(vectors, "doc_id long, toxic int, number array<long>, times array<long>").orderBy("doc_id").collect()
    weight = {y: sizes.get(y, 0) / max(1, taken.get(y, 0)) for y in (0, 1)}
    empty = [r.toxic for r in rows if not r.number]
    full = [r for r in rows if r.number]
    total = sum(weight[y] for y in empty)
    out = Examples(
        chosen, rarity, np.array([r.doc_id for r in full], np.int64), np.array([r.toxic for r in full], float), np.array([weight[r.toxic] for r in full], float),
        np.zeros((len(full), len(rarity))), sum(weight[1] for y in empty if y) / total if total else 0.0, sizes.get(1, 0) / max(1, sum(sizes.values())),
    )
    for i, r in enumerate(full):
        out.vectors[i, r.number] = out.weigh(np.array(r.number), np.array(r.times))
    out.__post_init__()
    return out


def score(docs: DataFrame, examples: Examples, neighbours: int = 15) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``evidence`` (labelled documents most like it) to every row.

    Whole texts are scored; null and empty ones get the score of examples without any telling
    term. Columns of these names are replaced; all other columns and all rows stay.
    """
    schema, kept = with_fields(docs, toxicity="double", evidence="array<long>")
    shared = docs.sparkSession.sparkContext.broadcast(examples)  # bounded by the numbers of examples and terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                text, number, times = own.terms.count(part.column("text"))
                at = np.searchsorted(text, np.arange(len(part) + 1)).tolist()
                found = [own.score(number[s:e], times[s:e], neighbours) for s, e in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in kept), pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.int64()))], [*kept, "toxicity", "evidence"])

    return docs.mapInArrow(run, schema)
