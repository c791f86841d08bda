"""Exact token counts of every prefix of a text by dynamic programming.

The encoding of a prefix ends in one token, and what stands before that token is
encoded as if it stood alone. So the count at each prefix is the count at an earlier
prefix plus one, and one pass over a text gives the counts at all of them: questions
about truncation or a token budget need no further encoding.

Pieces of the model hold a space only at their start, so counts are kept for each
distinct word with the spaces before it, and added up over the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cardmill.llm.arrow import with_fields
from cardmill.llm.unit_cache import UnitCache
from cardmill.llm.words import byte_set, gather, slices, text_bytes, unit_spans

SPACE = "▁"


class PrefixCounter:
    """Token counts under a sentencepiece BPE model with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = {model.id_to_piece(i): i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        runs = {len(p) for p in pieces if set(p) == {SPACE}}
        if any(SPACE in p[1:] and set(p) != {SPACE} or "\n" in p for p in pieces) or model.encode("a  b\n", out_type=str)[0] != SPACE + "a":
            raise ValueError(f"{path}: pieces must hold a space only at their start, and no line end")
        self.longest_run = max(runs)
        self.run_counts = [len(model.encode(" " * (n - 1))) if n > 1 else n for n in range(self.longest_run + 1)]
        # a token's number is its place in the order of merging; 0 is the start of a unit
        words = sorted((p for p in pieces if len(p) == 1 or set(p) != {SPACE}), key=lambda p: (-model.get_score(pieces[p]), pieces[p]))
        self.ids = {p: k for k, p in enumerate(words, 1)}
        self.joint = {self.ids[p[:k]] << 20 | self.ids[p[k:]]: i for p, i in self.ids.items() for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids}
        self.letters = [[], *([self.ids.get(c, 0) for c in p] for p in words)]
        if lone := {c for p in self.ids for c in p} - self.ids.keys():
            raise ValueError(f"{path}: {len(lone)} characters of its pieces are no pieces")
        self.longest = max(map(len, self.ids))
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        letters = "".join(map(re.escape, sorted(c for c in self.ids if len(c) == 1)))
        self.unusual = re.compile(f"  |[^ {letters}]").search
        self.parts = re.compile(f"[{letters}]+|[^{letters}]", re.DOTALL)
        self.together: dict[int, bool] = {}
        self.cache = UnitCache(self.count_units)

    def merge(self, tokens: list[int]) -> list[int]:
        """Merge neighbouring tokens, the pair that comes first in the order first."""
        joint, never = self.joint.get, 1 << 20
        ranks = [joint(a << 20 | b, never) for a, b in zip(tokens, tokens[1:], strict=False)]
        while ranks and (best := min(ranks)) < never:
            k = ranks.index(best)
            tokens[k : k + 2] = [best]
            del ranks[k]
            if k:
                ranks[k - 1] = joint(tokens[k - 1] << 20 | best, never)
            if k < len(ranks):
                ranks[k] = joint(best << 20 | tokens[k + 1], never)
        return tokens

    def stays(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when they stand side by side; left 0: at the start."""
        found = self.together[left << 20 | right] = self.merge(self.letters[left] + self.letters[right]) == ([left, right] if left else [right])
        return found

    def run(self, n: int) -> int:
        """Tokens of n spaces in a row: the longest pieces first, from the left."""
        return n // self.longest_run + self.run_counts[n % self.longest_run]

    def count_plain(self, units: list[str]) -> list[int]:
        """Counts at every prefix of units of known characters, with a 0 between units."""
        joined = "\n".join([SPACE + u[1:] if u[0] == " " else u for u in units])
        # last token and number of tokens before each character; line ends keep units apart
        last, count = [0] * (len(joined) + 1), [0] * (len(joined) + 1)
        known, stays, filled = self.together.get, self.stays, 0
        for end, (length, token) in self.automaton.iter(joined):
            if end != filled - 1:
                before = last[end + 1 - length]
                fits = known(before << 20 | token)
                if stays(before, token) if fits is None else fits:
                    filled = end + 1
                    last[filled], count[filled] = token, count[filled - length] + 1
        return count[1:]

    def count_other(self, unit: str) -> list[int]:
        """Counts at every prefix of a unit with several spaces, a line end or unknown characters."""
        word = unit.lstrip(" ")
        n = len(unit) - len(word)
        out, alone = [], n > 0  # alone: the word's own space is a token, joined with the others last
        count = 0
        for part in self.parts.findall((SPACE if n else "") + word):
            if part[0] in self.ids:
                rows = self.count_plain([part])
                if not out and n:
                    singles = [self.merge([self.ids[c] for c in part[: k + 1]])[0] == self.ids[SPACE] for k in range(min(len(part), self.longest))]
                    alone = singles[-1]
                    out = [self.run(n) + c - 1 if k < len(singles) and singles[k] or alone and k >= len(singles) else self.run(n - 1) + c for k, c in enumerate(rows)]
                else:
                    out += [count + c for c in rows]
            else:  # a character without a piece becomes its bytes
                out.append(count + len(part.encode()))
            count = out[-1]
        return [self.run(k) for k in range(1, n)] + out

    def count_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Counts at every prefix of each unit, by characters."""
        other = [i for i, u in enumerate(units) if self.unusual(u)]
        rows = {i: self.count_other(units[i]) for i in other}
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        plain = np.ones(len(units), bool)
        plain[other] = False
        flat = np.zeros(int(lengths.sum()), np.int32)
        mine = np.repeat(plain, lengths)
        if plain.any():
            counts = np.array(self.count_plain([u for i, u in enumerate(units) if i not in rows]), np.int32)
            flat[mine] = counts[counts > 0]
        if rows:
            flat[~mine] = np.concatenate([np.array(rows[i], np.int32) for i in other])
        return flat, lengths

    def units(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cache slots of the column's units, and the n + 1 positions of the texts in them."""
        column = pc.replace_substring(pc.fill_null(column, ""), SPACE, " ")  # both are the same to the model
        led = pc.if_else(pc.equal(column, ""), column, pc.binary_join_element_wise(" ", column, ""))  # the model puts a space before each text
        data, offsets = text_bytes(led)
        starts, ends, texts = unit_spans(data, offsets, byte_set(b" "), byte_set(b"\n"))
        return self.cache.slots(data, starts, ends), texts

    def totals(self, slots: np.ndarray) -> np.ndarray:
        """Token count of each unit."""
        return self.cache.flat[self.cache.starts[slots] + self.cache.lengths[slots] - 1].astype(np.int64)

    def prefixes(self, slots: np.ndarray) -> np.ndarray:
        """Token count at every prefix of one text, from its first character on."""
        if not len(slots):
            return np.zeros(0, np.int64)
        totals, lengths = self.totals(slots), self.cache.lengths[slots]
        return (gather(self.cache.flat, self.cache.starts[slots], lengths) + np.repeat(np.cumsum(totals) - totals, lengths))[1:]

    def fitting(self, slots: np.ndarray, limit: int) -> int:
        """Characters of the longest prefix of one text that has at most ``limit`` tokens."""
        before = np.cumsum(self.totals(slots))
        k = int(np.searchsorted(before, limit, "right"))  # units that fit whole
        chars = int(self.cache.lengths[slots[:k]].sum())
        if k < len(slots):
            s = self.cache.starts[slots[k]]
            inside = self.cache.flat[s : s + self.cache.lengths[slots[k]]] + (before[k - 1] if k else 0)
            chars += int(np.flatnonzero(np.append(True, inside <= limit))[-1])
        return max(0, chars - 1)


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """One counter for each model file and Python process."""
    return PrefixCounter(path)


def count_tokens(df: DataFrame, model: str, limit: int, text: str = "text") -> DataFrame:
    """Add the exact token count of every whole text and what a budget of ``limit`` allows.

    Added columns: ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` and ``fitting_chars``
    (the longest prefix, in characters, whose own encoding has at most ``limit`` tokens).
    ``model`` is the model file's path on every node. Null counts as empty: 0 tokens.
    Columns of these names are replaced; all other columns and all rows stay.
    """
    added = {"n_bytes": "long", "n_tokens": "long", "over_limit": "boolean", "fitting_chars": "long"}
    schema, kept = with_fields(df, **added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(model)
        for batch in batches:
            for part in slices(batch, text):
                column = pc.fill_null(part.column(text), "")
                slots, texts = own.units(column)
                tokens = np.diff(np.concatenate([[0], np.cumsum(own.totals(slots))])[texts])
                chars = pc.utf8_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
                for i in np.flatnonzero(tokens > limit).tolist():
                    chars[i] = own.fitting(slots[texts[i] : texts[i + 1]], limit)
                new = [pc.binary_length(column).cast(pa.int64()), pa.array(tokens), pa.array(tokens > limit), pa.array(chars)]
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in kept), *new], [*kept, *added])

    return df.mapInArrow(run, schema)


def prefix_counts(df: DataFrame, model: str, text: str = "text", counts: str = "prefix_tokens") -> DataFrame:
    """Add an array with the exact token count at every prefix of the text, by characters.

    Element i is the count of the text's first i + 1 characters; null and empty texts have
    an empty array. A column named like ``counts`` is replaced.
    """
    schema, kept = with_fields(df, **{counts: "array<long>"})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(model)
        for batch in batches:
            for part in slices(batch, text, 1 << 20):
                slots, texts = own.units(part.column(text))
                rows = [own.prefixes(slots[a:b]) for a, b in zip(texts[:-1], texts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in kept), pa.array(rows, pa.list_(pa.int64()))], [*kept, counts])

    return df.mapInArrow(run, schema)
