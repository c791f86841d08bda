"""Byte-pair encoding and decoding of whole text columns with a pair occurrence index.

The distinct words of many texts are laid out as one row of symbols. An index maps
each mergeable pair to all its positions. Merges are applied in ascending rank, each
at all its positions in one step, and the lists of the pairs that a merge creates are
extended. Every word therefore sees its merges in the order that the encoding
prescribes, while the work is shared by all words and texts of a task.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cardmill.llm.arrow import with_fields
from cardmill.llm.unit_cache import UnitCache
from cardmill.llm.words import slices, text_bytes, word_spans

#: Words of these characters are normalised and split together, others one by one.
PLAIN = regex.compile(r"[!-~¡-ʯ]+")


class PairIndexEncoder:
    """Encoder and decoder of a tokenizer file whose words never hold white space.

    Normalising and splitting into words follow the file by way of the tokenizers
    library. The merges are applied here.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, library = spec["model"], Tokenizer.from_file(path)
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or spec["decoder"] is not None:
            raise ValueError(f"{path}: only BPE files without subword prefix and decoder are supported")
        splits = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        if len(splits) != 1 or not (splits[0]["behavior"] == "Removed" and splits[0]["invert"]):
            raise ValueError(f"{path}: words must be the matches of one pattern")
        self.normalise, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.word = regex.compile(splits[0]["pattern"]["Regex"] + "| ")
        self.end = model.get("end_of_word_suffix") or ""
        vocab = model["vocab"]
        self.added = {a["content"]: a["id"] for a in spec["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.strings = np.array([""] * (1 + max([*vocab.values(), *self.added.values()])), object)
        for text, i in [*vocab.items(), *self.added.items()]:
            self.strings[i] = text
        # each byte is shown as one character: printable ones as themselves, the others from 256 on
        own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        shown = dict(zip(own, map(chr, own), strict=True)) | {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in own)}
        # ids of a byte inside a word and at its end
        self.inner = np.array([vocab[shown[b]] for b in range(256)], np.int64)
        self.final = np.array([vocab[shown[b] + self.end] for b in range(256)], np.int64)
        self.byte_of = {c: b for b, c in shown.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.order = np.argsort(keys)
        self.keys, self.pairs = keys[self.order], keys
        self.cache = UnitCache(self.encode_words)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, -1 where the pair never merges."""
        want = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, want), len(self.keys) - 1)
        return np.where((self.keys[at] == want) & (right >= 0), self.order[at], -1)

    def pieces(self, words: list[str]) -> tuple[list[bytes], np.ndarray, dict[int, int]]:
        """Words of the encoding inside white-space-free ``words``: their bytes, the
        index of the word they come from, and the added tokens among them."""
        out: list[bytes] = []
        owner: list[int] = []
        added: dict[int, int] = {}
        plain = [PLAIN.fullmatch(w) is not None and not (self.special and "<|" in w) for w in words]
        at = [i for i, p in enumerate(plain) if p]
        if at:
            k = 0
            for piece in self.word.findall(self.normalise(" ".join([words[i] for i in at]))):
                if piece == " ":
                    k += 1
                else:
                    out.append(piece.encode())
                    owner.append(at[k])
        for i in (i for i, p in enumerate(plain) if not p):
            for part in self.special.split(words[i]) if self.special else [words[i]]:
                if part in self.added:
                    added[len(out)] = self.added[part]
                    out.append(b"?")
                    owner.append(i)
                elif part:
                    for piece, _ in self.split(self.normalise(part)):
                        out.append(bytes(self.byte_of[c] for c in piece))
                        owner.append(i)
        return out, np.array(owner, np.int64), added

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and how many each word has."""
        pieces, owner, added = self.pieces(words)
        if not pieces:
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum(sizes)
        symbols = self.inner[raw]
        symbols[ends - 1] = self.final[raw[ends - 1]]
        alive = self.merge(symbols, ends)
        symbols[[ends[i] - sizes[i] for i in added]] = list(added.values())
        of = np.repeat(owner, sizes)[alive]
        order = np.argsort(of, kind="stable")
        return symbols[alive][order].astype(np.int32), np.bincount(of, minlength=len(words))

    def merge(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Apply all merges in place; returns the positions that still hold a symbol."""
        n = len(symbols)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[ends - 1] = n  # position n holds no symbol
        before[np.concatenate([[0], ends[:-1]])] = n
        symbol = np.append(symbols, -1)
        after, before = np.append(after, n), np.append(before, n)
        alive = np.ones(n + 1, bool)
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def add(at: np.ndarray) -> None:
            rank = self.ranks(symbol[at], symbol[after[at]])
            found = rank >= 0
            at, rank = at[found], rank[found]
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            for r, part in zip(rank[np.concatenate([[0], cuts])].tolist(), np.split(at, cuts) if len(cuts) else [at], strict=True):
                if r not in index:
                    index[r] = []
                    heapq.heappush(waiting, r)
                index[r].append(part)

        add(np.arange(n))
        while waiting:
            rank = heapq.heappop(waiting)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            left, right = divmod(int(self.pairs[rank]), 1 << 32)
            at = at[alive[at] & (symbol[at] == left) & (symbol[after[at]] == right)]
            if left == right and len(at) > 1:  # in a run of equal symbols, take every other pair
                starts = np.concatenate([[True], after[at[:-1]] != at[1:]])
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at], alive[gone] = self.merged[rank], False
            after[at] = after[gone]
            before[after[at]] = at
            previous = before[at]
            add(np.concatenate([at, previous[previous < n]]))
        symbols[:] = symbol[:n]
        return np.flatnonzero(alive[:n])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and the n + 1 offsets of the texts in them."""
        data, offsets = text_bytes(column)
        starts, ends, texts = word_spans(data, offsets)
        ids, lengths = self.cache.values(data, starts, ends)
        return ids, np.concatenate([[0], np.cumsum(lengths)])[texts]

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids: without a decoder in the file, tokens are joined by spaces."""
        return " ".join(self.strings[ids].tolist())


@lru_cache(maxsize=2)
def encoder(path: str) -> PairIndexEncoder:
    """One encoder for each tokenizer file and Python process."""
    return PairIndexEncoder(path)


def encode(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of the tokenizer file on every node. A null or empty text
    has no ids (an empty value). A column named like ``ids`` is replaced; all other
    columns and all rows, repeated ones too, stay. No shuffle takes place.
    """
    schema, kept = with_fields(df, **{ids: "binary"})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, text):
                flat, at = own.encode(part.column(text))
                raw = flat.astype("<u4").tobytes()
                values = pa.array([raw[4 * s : 4 * e] for s, e in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in kept), values], [*kept, ids])

    return df.mapInArrow(run, schema)


def decode(df: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that the tokenizer's decoding gives for ``ids`` (from ``encode``).

    Null or empty ids give an empty text. A column named like ``text`` is replaced.
    """
    schema, kept = with_fields(df, **{text: "string"})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, ids):
                values = pa.array([own.decode(np.frombuffer(x or b"", "<u4")) for x in part.column(ids).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in kept), values], [*kept, text])

    return df.mapInArrow(run, schema)
