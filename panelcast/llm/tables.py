"""Hash tables of a fixed size that tasks fill and Spark merges.

A table is cut into blocks. Each task sends the blocks it has filled, a shuffle
brings the same block of all tasks together, and they are added up one after
another. What reaches the driver has the table's size, whatever the input's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 1 << 16
PARTS = "block int, part binary"
#: A task sends the slots it has found after so many, to bound its memory.
HELD = 1 << 22


def _row(block: int, part: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "part": pa.array([part.tobytes()], pa.binary())})


def _collected(parts: DataFrame, merge: Callable, size: int, dtype: type) -> np.ndarray:
    """The merged blocks, side by side; a block that no task has sent is zero."""
    rows = parts.repartition("block").mapInArrow(merge, PARTS).collect()
    out = np.zeros(size if dtype is np.int64 else size // 8, dtype)
    width = len(out) * BLOCK // size
    for row in rows:
        out[row.block * width:(row.block + 1) * width] = np.frombuffer(row.part, dtype)
    return out


def slot_counts(rows: DataFrame, slots: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], size: int) -> np.ndarray:
    """How often each slot, 0 to size - 1, occurs in the arrays that `slots` makes of all rows."""
    def count(batches):
        total = np.zeros(size, np.int64)
        for found in slots(batches):
            total += np.bincount(found, minlength=size)
        for block in range(size // BLOCK):
            if (part := total[block * BLOCK:(block + 1) * BLOCK]).any():
                yield _row(block, part)

    def merge(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch["block"].to_pylist(), batch["part"]):
                total[block] = total.get(block, 0) + np.frombuffer(part.as_buffer(), np.int64)
        yield from (_row(*x) for x in total.items())

    return _collected(rows.mapInArrow(count, PARTS), merge, size, np.int64)


def slots_seen(rows: DataFrame, slots: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], size: int, times: int) -> np.ndarray:
    """A set of bits, for `has`: the slots that occur at least `times` times."""
    def find(batches):
        held, count = [], 0
        for found in slots(batches):
            held.append(found.astype(np.uint32))
            count += len(found)
            if count > HELD:
                yield from send(np.concatenate(held))
                held, count = [], 0
        if count:
            yield from send(np.concatenate(held))

    def send(found):
        found.sort()
        cuts = np.searchsorted(found, np.arange(0, size + 1, BLOCK))
        blocks = np.flatnonzero(np.diff(cuts))
        low = (found % BLOCK).astype(np.uint16)
        yield pa.RecordBatch.from_pydict({"block": pa.array(blocks, pa.int32()), "part": pa.array([low[cuts[b]:cuts[b + 1]].tobytes() for b in blocks], pa.binary())})

    def merge(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch["block"].to_pylist(), batch["part"]):
                found = np.bincount(np.frombuffer(part.as_buffer(), np.uint16), minlength=BLOCK)
                total[block] = np.minimum(total.get(block, 0) + found, times).astype(np.uint8)
        yield from (_row(block, np.packbits(x >= times)) for block, x in total.items())

    return _collected(rows.mapInArrow(find, PARTS), merge, size, np.uint8)


def has(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each slot is in a set of bits."""
    return (bits[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1 == 1
