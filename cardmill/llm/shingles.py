"""Word shingles of whole texts as 64-bit hashes, and MinHash signatures of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cardmill.llm.words import mix, span_hashes, text_bytes, word_spans

#: Shingle hashes handled at a time while signatures are taken.
STEP = 1 << 16


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words of every text, sorted within the text, and the
    n + 1 offsets of the texts in them.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A text
    with fewer words has one shingle, all its words; a text without words has none.
    """
    data, offsets = text_bytes(column)
    starts, ends, texts = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    joined = np.zeros(len(words), np.uint64)
    factors = np.random.default_rng(size).integers(1, 2**62, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for k in range(min(size, len(words))):
        joined[: len(words) - k] += words[k:] * factors[k]
    joined = mix(joined)
    sets, counts = [], np.zeros(len(texts), np.int64)
    for i, (s, e) in enumerate(zip(texts[:-1].tolist(), texts[1:].tolist(), strict=True), 1):
        if e - s >= size:
            sets.append(np.unique(joined[s : e - size + 1]))
        elif e > s:  # the number of words keeps short texts apart from real shingles
            sets.append(mix((words[s:e] * factors[: e - s]).sum(dtype=np.uint64, keepdims=True) + np.uint64(e - s)))
        else:
            continue
        counts[i] = len(sets[-1])
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.cumsum(counts)


def signatures(hashes: np.ndarray, offsets: np.ndarray, components: int) -> np.ndarray:
    """16-bit MinHash signatures, a row for each text that has shingles.

    Each component holds the low bits of the least value that a hash function of its own
    gives to the text's shingles. Two texts agree in a component with a probability of
    their Jaccard similarity.
    """
    factors = np.random.default_rng(components).integers(1, 2**62, components, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    starts, ends = offsets[:-1][np.diff(offsets) > 0], offsets[1:][np.diff(offsets) > 0]
    out = np.empty((len(starts), components), np.uint16)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + STEP, "right")))
        part, cuts = hashes[starts[at] : ends[to - 1]], starts[at:to] - starts[at]
        for k, factor in enumerate(factors):
            out[at:to, k] = (mix(np.minimum.reduceat(part * factor, cuts)) & np.uint64(0xFFFF)).astype(np.uint16)
        at = to
    return out
