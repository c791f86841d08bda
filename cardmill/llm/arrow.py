"""Help for operators that work on Arrow batches: output schemas, and groups of sorted rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def with_fields(df: DataFrame, **added: str) -> tuple[T.StructType, list[str]]:
    """Schema of ``df`` with more columns, which replace those of the same name, and the columns kept."""
    kept = [f for f in df.schema.fields if f.name.lower() not in {a.lower() for a in added}]
    new = T._parse_datatype_string(", ".join(f"`{k}` {v}" for k, v in added.items()))
    return T.StructType([*kept, *new.fields]), [f.name for f in kept]


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches that are sorted by whole-number ``keys`` so that no group is cut.

    Yields tables of one or more groups with the n + 1 positions of the groups in them. A
    group is held in memory until it is complete.
    """
    held: list[pa.RecordBatch] = []

    def cuts(table: pa.Table) -> np.ndarray:
        new = np.zeros(len(table), bool)
        for k in keys:
            values = table.column(k).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.concatenate([[0], np.flatnonzero(new), [len(table)]])

    for batch in batches:
        if not len(batch):
            continue
        last = held[-1] if held else None
        held.append(batch)
        if last is not None and all(last.column(k)[-1] == batch.column(k)[-1] for k in keys):
            continue  # still the same group
        table = pa.Table.from_batches(held)
        at = cuts(table)
        if len(at) > 2:
            yield table.slice(0, int(at[-2])), at[:-1]
            held = table.slice(int(at[-2])).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, cuts(table)
