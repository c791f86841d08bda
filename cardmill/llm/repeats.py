"""Remove long byte strings that occur more than once, found with suffix arrays.

Sorting all suffixes of a corpus would move it over the network many times. But equal strings
can be brought together first, without losing any: every 200-byte string has an anchor, the
64 bytes in it with the smallest hash. Equal strings have equal anchors, so text whose anchors
occur only once holds no repeat. What is left is cut into pieces, each the strings in a row
with one anchor. Pieces are ordered by anchor and dealt out in chunks, and each chunk is
ordered by a difference-cover suffix sort:

* sort the triples that start at two of every three positions, and give equal ones one name;
* if names repeat, sort the string of names in the same way;
* merge in the remaining suffixes, which are a byte followed by a suffix of known rank.

Strings that are equal then stand side by side. The anchors at a chunk's ends may go on in other
chunks, so their strings are compared between chunks as well. Thus even a passage that
a third of all documents hold never meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.llm.arrow import with_fields
from cardmill.llm.storage import stored
from cardmill.llm.words import gather, gram_hashes, slices, span_hashes, text_bytes

#: Bytes of an anchor, as a share of the strings that are sought.
ANCHOR = 0.32
#: Strings in a piece, text bytes looked at together, and bytes in a chunk, whose names must fit in 21 bits.
PIECE, SLICE, CHUNK = 512, 1 << 20, 1 << 20
#: Bits of the table that lets text without repeated anchors pass by. It only saves work.
FILTER = 1 << 27


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of all suffixes of a string of positive numbers below 2**21, in order."""
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    text = np.concatenate([symbols, [0, 0, 0]]).astype(np.int64)
    one, two, rest = (np.arange(k, n, 3) for k in (1, 2, 0))
    sample = np.concatenate([one, two])
    keys, names = np.unique(text[sample] << 42 | text[sample + 1] << 21 | text[sample + 2], return_inverse=True)
    if len(keys) < len(sample):
        # a name that is less than all others keeps the two halves apart
        order = suffix_order(np.concatenate([names[: len(one)] + 2, [1], names[len(one) :] + 2]))
        names = np.empty(len(order), np.int64)
        names[order] = np.arange(len(order))
        names = np.delete(names, len(one))
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = names + 1
    rest_keys = text[rest] << 21 | rank[rest + 1]
    by_key = np.argsort(rest_keys, kind="stable")
    rest, rest_keys = rest[by_key], rest_keys[by_key]
    one, two = one[np.argsort(rank[one])], two[np.argsort(rank[two])]
    # a suffix goes after as many of the others as stand before it in either half
    before = np.searchsorted(text[one] << 21 | rank[one + 1], rest_keys)
    before += np.searchsorted(text[two] << 42 | text[two + 1] << 21 | rank[two + 2], text[rest] << 42 | text[rest + 1] << 21 | rank[rest + 2])
    out, taken = np.empty(n, np.int64), np.zeros(n, bool)
    at = before + np.arange(len(rest))
    out[at], taken[at] = rest, True
    out[~taken] = sample[np.argsort(rank[sample])]
    return out


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    up, down = np.minimum.accumulate(blocks, axis=1).reshape(-1), np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(down[: len(values) - width + 1], up[width - 1 : len(values)])


def pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut the texts into pieces so that each string of ``length`` bytes is in one.

    Returns where they start, how many strings start in each, their anchors, and whether the
    anchor stands in the piece more than once, as it does in text that repeats itself.
    """
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
    gram = max(1, int(length * ANCHOR))
    hashes = gram_hashes(data, gram)
    low = np.uint64(0xFFFFFFFF)
    # the first of the smallest hashes by their upper half
    spots = (least_of(hashes & ~low | np.arange(len(hashes), dtype=np.uint64), length - gram + 1) & low).astype(np.int64)
    anchors = hashes[spots]
    # strings that run over the end of a text are none
    begins, ends = offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - length + 1)
    real = np.cumsum(np.bincount(begins, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1))[: len(anchors)] > 0
    cut = np.ones(len(anchors), bool)
    cut[1:] = (anchors[1:] != anchors[:-1]) | (real[1:] != real[:-1])
    starts = np.flatnonzero(cut)
    sizes = np.diff(starts, append=len(anchors))
    if sizes.max() > PIECE:
        parts = -(-sizes // PIECE)
        starts = np.repeat(starts, parts) + PIECE * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
        sizes = np.diff(starts, append=len(anchors))
    starts, sizes = starts[real[starts]], sizes[real[starts]]
    return starts, sizes, anchors[starts], spots[starts] != spots[starts + sizes - 1]


def repeated_anchors(docs: DataFrame, length: int) -> np.ndarray:
    """Bit table of the anchors that occur more than once. Its size is fixed, so some others pass too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE):
                _, _, anchors, again = pieces(*text_bytes(rows.column("text")), length)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([anchors, anchors[again]]).view(np.int64))], ["anchor"])

    often = docs.select("text").mapInArrow(run, "anchor long").groupBy("anchor").count().where("count > 1")
    bit = F.pmod("anchor", F.lit(FILTER)) + 1
    rows = often.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = np.zeros(FILTER // 8, np.uint8)
    for row in rows.toLocalIterator():
        at = (row.bucket - 1) * len(row.bits)
        table[at : at + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return table


def repeated_pieces(docs: DataFrame, length: int) -> DataFrame:
    """Pieces whose anchor occurs more than once: ``text_key, at, anchor, content`` (a hash) and ``piece``."""
    table = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE):
                data, offsets = text_bytes(rows.column("text"))
                starts, sizes, anchors, _ = pieces(data, offsets, length)
                bit = (anchors % np.uint64(FILTER)).astype(np.int64)
                often = (table.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0
                starts, sizes, anchors = starts[often], sizes[often] + length - 1, anchors[often]
                which = np.searchsorted(offsets, starts, "right") - 1
                text = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)])), pa.py_buffer(gather(data, starts, sizes))])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("text_key").take(pa.array(which)), pa.array(starts - offsets[which]), pa.array(anchors.view(np.int64)), pa.array(span_hashes(data, starts, starts + sizes, lower=False).view(np.int64)), text.cast(pa.binary())],
                    ["text_key", "at", "anchor", "content", "piece"],
                )

    return docs.mapInArrow(run, "text_key long, at long, anchor long, content long, piece binary")


def compare(contents: DataFrame, length: int) -> DataFrame:
    """Strings that stand in several of the distinct pieces ``anchor, content, n, piece``, or twice in one.

    Returns ``anchor, content, start, end``: runs of bytes of a piece that such strings cover.
    """
    # strings for other chunks travel packed, a row for each chunk and part
    parts = int(contents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = contents.repartitionByRange("anchor", "content").sortWithinPartitions("anchor", "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for rows in slices(batch, "piece", CHUNK // 4):
                if held and sum(b.column("piece").nbytes for b in held) + rows.column("piece").nbytes > CHUNK:
                    yield solve(pa.Table.from_batches(held))
                    held = []
                held.append(rows)
        if held:
            yield solve(pa.Table.from_batches(held))

    def solve(rows: pa.Table) -> pa.RecordBatch:
        column = rows.column("piece").combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data, begins, ends = np.frombuffer(column.buffers()[2], np.uint8), offsets[:-1], offsets[1:]
        anchors, contents = rows.column("anchor").to_numpy(), rows.column("content").to_numpy()
        same = anchors[1:] == anchors[:-1]
        # a piece that stands alone matters if its anchor may go on in another chunk, or be in it twice
        at_end = (anchors == anchors[0]) | (anchors == anchors[-1])
        use = np.flatnonzero(np.append(same, False) | np.append(False, same) | at_end | (rows.column("n").to_numpy() == 1))
        sizes = (ends - begins)[use]
        data, ends = gather(data, begins[use], sizes), np.cumsum(sizes)
        piece = np.repeat(np.arange(len(use)), sizes)
        order = suffix_order(data.astype(np.int64) + 1)
        order = order[order <= ends[piece[order]] - length]  # where whole strings start
        prefix = gram_hashes(data, length)[order]
        same = prefix[1:] == prefix[:-1]
        hit = np.append(same, False) | np.append(False, same)
        found = np.sort(order[hit])
        opens = np.append(True, (np.diff(found) > 1) | (np.diff(piece[found]) > 0))[: len(found)]
        closes = np.append(opens[1:], True)[: len(found)]
        of = use[piece[found[opens]]]
        before = np.repeat(ends - sizes, sizes)
        runs = [anchors[of], contents[of], found[opens] - before[found[opens]], found[closes] - before[found[opens]] + length]
        # one of each string whose anchor may go on is compared with other chunks
        asks = at_end[use][piece[order]] & np.append(True, ~same)
        spots, strings = order[asks], prefix[asks]
        of = use[piece[spots]]
        shown = np.column_stack([strings.view(np.int64), anchors[of], contents[of], spots - before[spots], hit[asks]])
        part = (strings % np.uint64(parts)).astype(np.int64)
        shown, part = shown[np.argsort(part, kind="stable")], np.sort(part)
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
        packed = [shown[s:e].tobytes() for s, e in zip(cuts[:-1], cuts[1:], strict=True)]
        none = len(runs[0])
        return pa.RecordBatch.from_arrays(
            [*(pa.array(np.append(r, np.zeros(len(packed), np.int64)), mask=np.arange(none + len(packed)) >= none) for r in runs),
             pa.array([None] * none + part[cuts[:-1]].tolist(), pa.int32()), pa.array([None] * none + packed, pa.binary())],
            ["anchor", "content", "start", "end", "part", "strings"],
        )

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.frombuffer(b"".join(x for batch in batches for x in batch.column("strings").to_pylist()), np.int64).reshape(-1, 5)
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
        same = (rows[1:, :2] == rows[:-1, :2]).all(axis=1)
        # those that are repeated within their chunk are known already
        new = rows[(np.append(same, False) | np.append(False, same))[: len(rows)] & (rows[:, 4] == 0)]
        yield pa.RecordBatch.from_arrays([pa.array(new[:, 1]), pa.array(new[:, 2]), pa.array(new[:, 3]), pa.array(new[:, 3] + length)], ["anchor", "content", "start", "end"])

    shape = "anchor long, content long, start long, end long"
    found = stored(ordered.mapInArrow(run, f"{shape}, part int, strings binary"), "repeated-strings")
    asked = found.where("part is not null").select("part", "strings").repartition(parts, "part")
    return found.where("part is null").drop("part", "strings").unionByName(asked.mapInArrow(across, shape))


def drop_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts anywhere else.

    ``docs`` holds ``text``; it counts as UTF-8, and null as empty. Strings may overlap and may
    repeat within one text, but never run from one text into the next. They are judged on the
    texts as given, not on what removal leaves. So copies of one text, if long enough, all become empty.

    All rows stay. Added are ``n_bytes``, ``n_removed``, ``n_spans`` (separate runs removed) and
    ``kept`` (the remaining bytes, which may start or end within a character); columns of these names are replaced.
    """
    keyed = docs.withColumn("text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    found = stored(repeated_pieces(keyed.select("text_key", "text"), length), "pieces")
    contents = stored(found.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.first("piece").alias("piece")), "contents")
    whole = contents.where("n > 1").select("anchor", "content", F.lit(0).cast("long").alias("start"), F.octet_length("piece").cast("long").alias("end"))
    runs = compare(contents, length).unionByName(whole)
    runs = runs.groupBy("anchor", "content").agg(F.collect_set(F.struct("start", "end")).alias("runs"))
    places = found.select("text_key", "at", "anchor", "content").distinct().join(runs, ["anchor", "content"])
    removed = places.groupBy("text_key").agg(F.flatten(F.collect_list(F.transform("runs", lambda r: F.struct(r["start"] + F.col("at"), r["end"] + F.col("at"))))).alias("runs "))
    shape, kept = with_fields(docs, n_bytes="long", n_removed="long", n_spans="long", kept="binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE):
                data, offsets = text_bytes(rows.column("text"))
                spans = rows.column("runs ")
                counts = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                begins, ends = (f.to_numpy(zero_copy_only=False) + np.repeat(offsets[:-1], counts) for f in spans.flatten().flatten())
                gone = np.cumsum(np.bincount(begins, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1))[: len(data)] > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                starts = offsets[:-1][offsets[:-1] < len(data)]
                opens[starts] = gone[starts]
                removed, spans = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, opens))
                left, n = data[~gone].tobytes(), np.diff(offsets)
                at = (offsets - removed).tolist()
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in kept), pa.array(n), pa.array(np.diff(removed)), pa.array(np.diff(spans)), pa.array([left[s:e] for s, e in zip(at[:-1], at[1:], strict=True)], pa.binary())],
                    names=shape.names,
                )

    return keyed.join(removed, "text_key", "left").mapInArrow(run, shape)
