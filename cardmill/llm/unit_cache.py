"""Values of distinct text units, kept in arrays so that whole columns are looked up at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

from cardmill.llm.words import gather, span_hashes


def texts_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    raw = data.tobytes()
    return [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]


class UnitCache:
    """Maps the hash of a unit (a word, or a word with the spaces before it) to its values.

    ``encode`` turns distinct units into their values, one after the other, and the number of
    values of each. It gets a list of texts, or with ``raw`` the bytes and the units' starts and ends in them. The cache starts anew when it holds more than
    ``limit`` units, so memory stays bounded.
    """

    def __init__(self, encode: Callable[..., tuple[np.ndarray, np.ndarray]], limit: int = 600_000, raw: bool = False):
        self.encode, self.limit, self.raw = encode, limit, raw
        self.clear()

    def clear(self) -> None:
        # sorted hashes of the units and where their values stand; arrays take a tenth of a dict's memory
        self.known, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.lengths, self.flat = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def slots(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where in ``starts`` and ``lengths`` each span's unit stands."""
        if not len(starts):
            return np.zeros(0, np.int64)
        which, keys = pd.factorize(span_hashes(data, starts, ends, lower=False))
        first = np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1))
        if len(self.known) > self.limit:
            self.clear()
        slots = np.full(len(keys), -1)
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)
            slots = np.where(self.known[at] == keys, self.places[at], -1)
        new = np.flatnonzero(slots < 0)
        if len(new):
            begins, stops = starts[first[new]], ends[first[new]]
            flat, lengths = self.encode(data, begins, stops) if self.raw else self.encode(texts_of(data, begins, stops))
            slots[new] = np.arange(len(new)) + len(self.starts)
            order = np.argsort(keys[new])
            spots = np.searchsorted(self.known, keys[new][order])
            self.known, self.places = np.insert(self.known, spots, keys[new][order]), np.insert(self.places, spots, slots[new][order])
            self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.flat = np.concatenate([self.flat, flat])
        return slots[which]

    def values(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of all spans in order, and how many each span has."""
        slots = self.slots(data, starts, ends)
        return gather(self.flat, self.starts[slots], self.lengths[slots]), self.lengths[slots]
