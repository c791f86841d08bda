"""Words of many texts at once: byte spans and 64-bit hashes over one UTF-8 buffer.

Corpus jobs look at every word of every text. Doing that with one Python object
a word is too slow, so an Arrow text column is read as one array of bytes, and
words are found, lower-cased (A-Z) and hashed with numpy.

A word's hash is the sum of ``value(byte) * BASE ** position`` modulo 2**64,
taken from running sums, so any part of a word can be hashed from the same sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; a longer word is hashed alone.
WINDOW = 1 << 20
#: Bytes of text handled at a time; a longer text is handled alone.
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15 | 3
_VALUES = np.random.default_rng(20_240).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _VALUES.copy()
_LOWER[65:91] = _VALUES[97:123]


def _powers(base: int) -> np.ndarray:
    out = np.full(WINDOW + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE)
_INVERSES = _powers(pow(_BASE, -1, 2**64))


def byte_set(members: bytes) -> np.ndarray:
    """Table that tells for each byte value whether it is a member."""
    out = np.zeros(256, bool)
    out[list(members)] = True
    return out


#: ASCII white space: tab, line feed, vertical tab, form feed, return, space.
SPACES = byte_set(b"\t\n\v\f\r ")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its texts; null is empty."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``limit`` bytes of text, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at, done = 0, 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(at, to - at)
        at, done = to, int(ends[to - 1])


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the n + 1 positions of the texts in them."""
    inside = ~breaks[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begin, end = offsets[:-1][offsets[:-1] < offsets[1:]], offsets[1:][offsets[:-1] < offsets[1:]] - 1
    first[begin], last[end] = inside[begin], inside[end]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def unit_spans(data: np.ndarray, offsets: np.ndarray, before: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the texts before each run of ``before`` bytes and on both sides of each byte of
    ``alone``. The units cover every byte. Returns what ``word_spans`` does."""
    cut = before[data]
    cut[1:] &= ~cut[:-1]
    single = alone[data]
    cut |= single
    cut[1:] |= single[:-1]
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data)) if len(starts) else starts, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True, prefixes: tuple[int, ...] = ()) -> np.ndarray:
    """Hash of each span. With ``prefixes``, a row for each length: the hash of the
    span's first bytes, or 0 where the span is shorter."""
    table = _LOWER if lower else _VALUES
    out = np.zeros((1 + len(prefixes), len(starts)), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = int(np.searchsorted(ends, base + WINDOW, "right"))
        if to <= at:  # one word that is longer than a window
            word = table[data[base : ends[at]]]
            out[0, at] = int.from_bytes(blake2b(word.tobytes(), digest_size=8).digest(), "little")
            for k, n in enumerate(prefixes, 1):
                out[k, at] = (word[:n] * _POWERS[:n]).sum(dtype=np.uint64)
            at += 1
            continue
        part = data[base : ends[to - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(table[part] * _POWERS[: len(part)], out=sums[1:])
        s, e = starts[at:to] - base, ends[at:to] - base
        back = _INVERSES[s]
        out[0, at:to] = (sums[e] - sums[s]) * back
        for k, n in enumerate(prefixes, 1):
            long = e - s >= n
            out[k, at:to] = np.where(long, (sums[np.minimum(s + n, len(part))] - sums[s]) * back, np.uint64(0))
        at = to
    out = np.where(out == 0, out, mix(out)) if prefixes else mix(out)
    return out if prefixes else out[0]


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``flat[start : start + length]`` in the given order."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on, as far as there are so many."""
    out = np.zeros(max(0, len(data) - size + 1), np.uint64)
    step = WINDOW - size + 1
    for at in range(0, len(out), step):
        part = data[at : at + WINDOW]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * _POWERS[: len(part)], out=sums[1:])
        n = len(part) - size + 1
        out[at : at + n] = mix((sums[size:] - sums[:-size]) * _INVERSES[:n])
    return out
