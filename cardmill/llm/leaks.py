"""Benchmark items inside training documents, by BM25 with block maxima.

The benchmark is indexed: for each word, the items that hold it and what it adds to their
score. Items stand in blocks, and a word's largest addition in a block bounds all its items.
Every passage of every document is a query. A block is looked into only where the passage's
rare words, with all that common words can add, lift one of its items over the threshold. What scores high enough is verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.llm.words import SPACES, gather, mix, slices, span_hashes, text_bytes, word_spans

#: Benchmark items in one index, which goes to every task.
INDEX_ITEMS = 20_000
BLOCK = 4
#: Share of an item's score that its essential words hold, the rarest ones.
ESSENTIAL = 0.8
K1, B = 1.2, 0.75
#: Everything in ASCII but letters and digits separates words.
BREAKS = SPACES | np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def hashed_words(texts: list[str]) -> list[np.ndarray]:
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    starts, ends, at = word_spans(data, offsets, BREAKS)
    hashes = span_hashes(data, starts, ends)
    return [hashes[s:e] for s, e in zip(at[:-1], at[1:], strict=True)]


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, or of all words if there are fewer."""
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(31) + words[k : len(words) - size + k + 1])
    return out


class ItemIndex:
    """BM25 index of benchmark items; a score is the share of what the item itself would get."""

    def __init__(self, ids: list[int], questions: list[str], answers: list[str | None], threshold: float):
        self.ids, self.threshold = ids, threshold
        self.questions, self.answers = hashed_words(questions), hashed_words([a or "" for a in answers])
        words = [np.concatenate(parts) for parts in zip(self.questions, self.answers, strict=True)]
        self.longest = max(map(len, words), default=1)
        mean = np.mean([len(w) for w in words]) if words else 1
        parts = [np.unique(w, return_counts=True) for w in words]
        item = np.repeat(np.arange(len(parts)), [len(w) for w, _ in parts])
        word, times = (np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, np.uint64) for k in (0, 1))
        self.vocabulary, word, held = np.unique(word, return_inverse=True, return_counts=True)
        rarity = np.log1p((len(parts) - held + 0.5) / (held + 0.5))
        length = np.array([len(w) for w in words])[item] if len(item) else np.zeros(0)
        gain = rarity[word] * times * (K1 + 1) / (times + K1 * (1 - B + B * length / mean))
        gain = gain / np.bincount(item, gain, minlength=len(parts))[item]
        # common words are left out of the first look: what they can add at most is taken for granted
        order = np.lexsort((-rarity[word], item))
        before = np.cumsum(gain[order]) - item[order] - gain[order]
        essential = np.zeros(len(item), bool)
        essential[order] = before < ESSENTIAL
        granted = 1 - np.bincount(item, gain * essential, minlength=len(parts))
        # words of each block, with their gains by item and the largest of them
        block = item // BLOCK
        order = np.lexsort((word, block))
        self.block_at = np.searchsorted(block[order], np.arange(-(-len(parts) // BLOCK) + 1))
        self.item, self.word, self.gain = item[order], word[order], gain[order]
        blocks = len(self.block_at) - 1
        self.needed = threshold - 1e-9 - np.array([granted[b * BLOCK : (b + 1) * BLOCK].max() for b in range(blocks)])
        pair, which = np.unique(word[essential] * max(blocks, 1) + block[essential], return_inverse=True)
        self.most = np.zeros(len(pair))
        np.maximum.at(self.most, which, gain[essential])
        self.most_block = pair % max(blocks, 1)
        self.most_at = np.searchsorted(pair // max(blocks, 1), np.arange(len(self.vocabulary) + 1))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.vocabulary >> np.uint64(44)).astype(np.int64)] = True

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that the index has, and their numbers in its vocabulary."""
        at = np.flatnonzero(self.seen[(hashes >> np.uint64(44)).astype(np.int64)])
        number = np.minimum(np.searchsorted(self.vocabulary, hashes[at]), len(self.vocabulary) - 1)
        right = self.vocabulary[number] == hashes[at]
        return at[right], number[right]

    def search(self, hashes: np.ndarray, texts: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
        """(text, item, score, start, end) of the passages that score high enough."""
        if not len(self.vocabulary) or not len(hashes):
            return
        at, number = self.places(hashes)
        # passages begin every `longest` words and are twice as long, so any item lies whole in one
        lengths, size, blocks = np.diff(texts), len(self.vocabulary), len(self.needed)
        first = np.concatenate([[0], np.cumsum(-(-lengths // self.longest))])
        text = np.searchsorted(texts, at, "right") - 1
        own = (at - texts[text]) // self.longest
        listed = self.most_at[number + 1] > self.most_at[number]
        early, late = listed & (own > 0), listed
        pairs = np.unique(np.concatenate([(first[text] + own)[late] * size + number[late], (first[text] + own - 1)[early] * size + number[early]]))
        passage, word = pairs // size, pairs % size
        sizes = self.most_at[word + 1] - self.most_at[word]
        lists = gather(np.arange(len(self.most)), self.most_at[word], sizes)
        cells, which = np.unique(np.repeat(passage, sizes) * blocks + self.most_block[lists], return_inverse=True)
        bound = np.bincount(which, self.most[lists], minlength=len(cells))
        for cell in cells[bound >= self.needed[cells % blocks]].tolist():
            p, b = divmod(cell, blocks)
            t = int(np.searchsorted(first, p, "right")) - 1
            start = int(texts[t]) + (p - int(first[t])) * self.longest
            end = min(start + 2 * self.longest, int(texts[t + 1]))
            words = number[np.searchsorted(at, start) : np.searchsorted(at, end)]
            rows = slice(self.block_at[b], self.block_at[b + 1])
            held = np.isin(self.word[rows], words)
            scores = np.bincount(self.item[rows][held] - b * BLOCK, self.gain[rows][held])
            for i in np.flatnonzero(scores >= self.threshold - 1e-9).tolist():
                yield t, b * BLOCK + i, float(scores[i]), start, end

    def overlap(self, item: int, passage: np.ndarray) -> tuple[float | None, float | None]:
        """Shares of the question's runs of five words and the answer's of three that the passage has; None for a part without words."""
        return tuple(float(np.isin(own, runs(passage, min(size, len(words)))).mean()) if len(own := runs(words, size)) else None for words, size in ((self.questions[item], 5), (self.answers[item], 3)))


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` holds ``doc_id`` and ``text``, ``items`` holds ``item_id`` and ``text``, and may hold ``answer``
    where answers stand apart from their questions. A passage leaks an item if it gets at least ``threshold``
    of the item's own BM25 score and holds at least ``overlap`` of the text's runs of five words and, if
    there is an answer, of the answer's of three; ``answer_overlap`` is null without one. Case and punctuation do not
    matter. Null and empty texts match nothing. Repeated rows of a document or item are one.

    Returns ``doc_id, item_id, score, question_overlap, answer_overlap``, one row a pair. Each index
    holds at most ``INDEX_ITEMS`` items; a larger benchmark is searched in several runs.
    """
    shape = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    answer = F.col("answer") if "answer" in items.columns else F.lit(None)
    items = items.select(F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")).where("item_id is not null and text is not null").distinct()
    runs_needed = max(1, -(-items.count() // INDEX_ITEMS))
    found = None
    for k in range(runs_needed):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text", "answer"), F.lit(runs_needed)) == k).orderBy("item_id", "text", "answer").collect()
        rows = [r for r in rows if len(hashed_words([f"{r.text} {r.answer or ''}"])[0])]
        index = ItemIndex([r.item_id for r in rows], [r.text for r in rows], [r.answer for r in rows], threshold)

        def run(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    data, offsets = text_bytes(part.column("text"))
                    starts, ends, texts = word_spans(data, offsets, BREAKS)
                    hashes, ids, out = span_hashes(data, starts, ends), part.column("doc_id"), []
                    for t, item, score, start, end in index.search(hashes, texts):
                        question, answer = index.overlap(item, hashes[start:end])
                        if all(x is None or x >= overlap for x in (question, answer)):
                            out.append((ids[t].as_py(), index.ids[item], score, question, answer))
                    if out:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int64()] * 2 + [pa.float64()] * 3, strict=True)], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        part = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(run, shape)
        found = part if found is None else found.union(part)
    best = F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
