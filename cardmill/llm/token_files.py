"""Files of token ids in patched frame-of-reference blocks.

Ids are stored in blocks of 1,024. A block keeps its minimum and the distances from it,
packed at a width that most of them fit in; the bits that do not fit are kept in a list
of exceptions. An index of block starts lets a reader unpack any block alone.

A folder of such files is a Parquet table with one row for each segment of whole
documents, in ascending order of their key, so Spark's committer makes the write
complete or void and any node can read any segment:

=============  ====================================================================
``part``       number of the writing task; parts are in order of the key
``first``      ids that stand before the segment within its part
``keys``       the documents' keys
``lengths``    how many ids each document has, its end id included
``bytes``      the packed ids (see ``pack``)
=============  ====================================================================
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmill.llm.unit_cache import UnitCache, texts_of
from cardmill.llm.words import SPACES, byte_set, gather, slices, text_bytes, unit_spans

BLOCK = 1024
#: Share of a block's distances that the packed width must hold.
PERCENTILE = 0.95
#: Bytes of text in a segment; a longer document has its own.
SEGMENT_BYTES = 1 << 20
#: Words that the library encodes as one text.
ROW = 500
#: How byte-level files write a space.
SPACE = "\u0120"


def pack(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids.

    Layout, little-endian: number of ids and of exceptions (two uint32); for each block its
    minimum (uint32), width (uint8) and the start of its packed values (uint64); position
    (uint64) and high bits (uint32) of each exception; then the packed values.
    """
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    values = np.full(blocks * BLOCK, ids[-1] if n else 0, np.uint32)
    values[:n] = ids
    values = values.reshape(blocks, BLOCK)
    low = values.min(axis=1) if blocks else np.zeros(0, np.uint32)
    away = values - low[:, None]
    most = np.partition(away, int(PERCENTILE * (BLOCK - 1)), axis=1)[:, int(PERCENTILE * (BLOCK - 1))] if blocks else low
    width = np.ceil(np.log2(most.astype(np.float64) + 1)).astype(np.uint8)
    high = away >> np.minimum(width, 31)[:, None].astype(np.uint32)
    high[width == 32] = 0
    at = np.flatnonzero(high)
    sizes = width.astype(np.uint64) * (BLOCK // 8)
    packed: list[bytes] = [b""] * blocks
    for w in np.unique(width).tolist():
        rows = np.flatnonzero(width == w)
        kind, size = ("<u2", 16) if w <= 16 else ("<u4", 32)
        bits = np.unpackbits(away[rows].astype(kind).view(np.uint8), axis=1, bitorder="little").reshape(len(rows), BLOCK, size)[:, :, :w]
        for row, values_of in zip(rows.tolist(), np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little"), strict=True):
            packed[row] = values_of.tobytes()
    return b"".join([
        struct.pack("<II", n, len(at)), low.astype("<u4").tobytes(), width.tobytes(), (np.cumsum(sizes) - sizes).astype("<u8").tobytes(),
        at.astype("<u8").tobytes(), high.reshape(-1)[at].astype("<u4").tobytes(), *packed,
    ])


def unpack(raw: bytes) -> np.ndarray:
    """Decode what ``pack`` made."""
    n, exceptions = struct.unpack_from("<II", raw)
    blocks, at = -(-n // BLOCK), 8

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(raw, kind, count, at)
        at += out.nbytes
        return out

    low, width, starts = take("<u4", blocks), take("u1", blocks), take("<u8", blocks)
    where, high = take("<u8", exceptions), take("<u4", exceptions)
    body = np.frombuffer(raw, np.uint8, offset=at)
    out = np.zeros((blocks, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        packed = body[starts[rows].astype(np.int64)[:, None] + np.arange(w * BLOCK // 8)]
        kind, size = ("<u2", 16) if w <= 16 else ("<u4", 32)
        bits = np.zeros((len(rows), BLOCK, size), np.uint8)
        bits[:, :, :w] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(rows), BLOCK, w)
        out[rows] = np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little").view(kind)
    flat = out.reshape(-1)
    flat[where.astype(np.int64)] |= high << width[where.astype(np.int64) // BLOCK].astype(np.uint32)
    return (out + low[:, None]).reshape(-1)[:n]


class LibraryEncoder:
    """Ids as the tokenizers library gives them, asked once for each distinct word.

    For files that split words at white space and keep one space at the front of a word.
    Texts with white space outside ASCII are encoded whole, as it can join the ASCII kind.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        kind = self.library.pre_tokenizer
        if type(kind).__name__ != "ByteLevel" or not kind.use_regex or kind.add_prefix_space or self.library.normalizer is not None:
            raise ValueError(f"{path}: only plain byte-level files are supported")
        self.library.no_truncation()
        self.library.no_padding()
        vocabulary = self.library.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        self.cache = UnitCache(self.encode_units, raw=True)

    def library_ids(self, texts: list[str], at_once: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts, one after the other, and how many each has. The library's own
        results take far more memory than the ids, so it gets ``at_once`` texts at a time."""
        ids = [np.array(e.ids, np.int32) for k in range(0, len(texts), at_once) for e in self.library.encode_batch_fast(texts[k : k + at_once], add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.int32), *ids]), np.fromiter(map(len, ids), np.int64, len(ids))

    def encode_units(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and lengths of the units. Those of one space and a word are encoded in long
        rows: the library splits before each space, so a token that starts with one starts a unit."""
        rare = np.concatenate([[0], np.cumsum(RARE[data])])
        follows = np.append(data, 32)[begins + 1]
        plain = (data[begins] == 32) & (ends > begins + 1) & ~SPACES[follows] & (rare[ends] == rare[begins])
        joined, other = np.flatnonzero(plain), np.flatnonzero(~plain)
        words = gather(data, begins[joined], ends[joined] - begins[joined])
        cuts = np.concatenate([[0], np.cumsum(ends[joined] - begins[joined])])
        rows = np.append(cuts[:-1:ROW], cuts[-1])
        flat, _ = self.library_ids(texts_of(words, rows[:-1], rows[1:]), 8)
        starts = np.flatnonzero(self.opens[flat])
        if len(starts) != len(joined):
            raise ValueError("the tokenizer joins words across spaces")
        single, sizes = self.library_ids(texts_of(data, begins[other], ends[other]), 4_000)
        at, lengths = np.zeros(len(begins), np.int64), np.zeros(len(begins), np.int64)
        at[joined], lengths[joined] = starts, np.diff(starts, append=len(flat))
        at[other], lengths[other] = len(flat) + np.cumsum(sizes) - sizes, sizes
        return gather(np.concatenate([flat, single]), at, lengths), lengths

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """One id array for each text."""
        data, offsets = text_bytes(column)
        starts, ends, texts = unit_spans(data, offsets, SPACES, NONE)
        ids, lengths = self.cache.values(data, starts, ends)
        at = np.concatenate([[0], np.cumsum(lengths)])[texts]
        out = [ids[s:e] for s, e in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
        # first bytes of white space outside ASCII in UTF-8, and the separators 28 to 31
        odd = np.searchsorted(offsets, np.flatnonzero(RARE[data]), "right") - 1
        for i in np.unique(odd).tolist():
            text = column[i].as_py()
            if any(c.isspace() and c not in " \t\n\v\f\r" for c in text):
                out[i] = np.array(self.library.encode(text, add_special_tokens=False).ids, np.int32)
        return out


NONE = byte_set(b"")
RARE = byte_set(b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3")


@lru_cache(maxsize=2)
def library_encoder(path: str) -> LibraryEncoder:
    """One encoder for each tokenizer file and Python process."""
    return LibraryEncoder(path)


def write_token_files(df: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text and write the ids to a new ``folder`` in ascending order of ``key``.

    Each document's ids are followed by ``end_id``; null and empty texts have only that.
    ``key`` holds whole numbers; rows without one come first, and repeated keys are all
    written. Other columns are not stored. An empty table gives an empty folder of files.
    ``folder`` must be in storage that all nodes share; an existing one is an error.
    """
    ordered = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, first = library_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text", SEGMENT_BYTES):
                ids = [np.append(x, end_id) for x in own.encode(rows.column("text"))]
                lengths = [len(x) for x in ids]
                flat = np.concatenate(ids)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "first": pa.array([first], pa.int64()), "keys": pa.array([rows.column("key")], pa.list_(pa.int64())),
                    "lengths": pa.array([lengths], pa.list_(pa.int64())), "bytes": pa.array([pack(flat)], pa.binary()),
                })
                first += len(flat)

    ordered.mapInArrow(run, "part int, first long, keys array<long>, lengths array<long>, bytes binary").write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Documents of the token files: key, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers)."""
    files = spark.read.parquet(folder)
    sizes = files.groupBy("part").agg(F.max(F.col("first") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("ids"))
    # one row for each writing task
    before = F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("part", before.alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                lengths = batch.column("lengths")[row].values.to_numpy()
                raw, ends = unpack(batch.column("bytes")[row].as_py()).astype("<u4").tobytes(), np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_pydict({
                    key: batch.column("keys")[row].values, "start": pa.array(starts + batch.column("first")[row].as_py() + batch.column("before")[row].as_py()),
                    "n_tokens": pa.array(lengths), "token_ids": pa.array([raw[4 * s : 4 * e] for s, e in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary()),
                })

    return files.join(F.broadcast(offsets), "part").mapInArrow(run, f"`{key}` long, start long, n_tokens long, token_ids binary")
