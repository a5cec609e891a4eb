"""Words of texts as numpy arrays, for operators that hash word windows.

A word is a run of characters other than blank and U+0009 to U+000D. The
functions take an Arrow string array and work on its UTF-8 bytes, so no Python
object is made per word. Hashes are 64 bits and equal in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
#: Texts are taken in blocks of about so many bytes, to bound a task's memory; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20
#: Stands for a missing document id: it sorts after every other id.
NO_ID = (1 << 63) - 1

_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_rng = np.random.default_rng(20240229)
_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _VALUE.copy()
_FOLDED[65:91] = _VALUE[97:123]
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of an odd number and of its inverse, modulo 2**64."""
    if len(_powers["up"]) <= n:
        for name, x in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n + 1, BLOCK_BYTES * 5 // 4), x, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut between rows so that each holds about `limit` bytes of text."""
    for batch in batches:
        text = batch.column(column)
        ends = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1] if len(text) else np.zeros(1, np.int32)
        first = 0
        while first < len(text):
            last = max(first + 1, int(np.searchsorted(ends, int(ends[first]) + limit, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


@dataclass
class Words:
    """Words of several texts: text i has the words bounds[i] to bounds[i + 1]."""

    data: np.ndarray  # the texts' bytes
    offsets: np.ndarray  # text i has the bytes offsets[i] to offsets[i + 1]
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    bounds: np.ndarray
    sums: np.ndarray  # running sums of weighted bytes

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each stretch of bytes."""
        return mix((self.sums[ends] - self.sums[starts]) * _power(len(self.data))[1][starts])

    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)


def words_of(texts: pa.Array, fold_case: bool = False) -> Words:
    """Find the words. Null is an empty text; fold_case hashes A-Z as a-z."""
    texts = texts.fill_null("") if texts.null_count else texts
    if len(texts):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    else:
        offsets = np.zeros(1, np.int64)
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]] if size else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~_BLANK[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < size)]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _VALUE)[data] * _power(size)[0][:size], out=sums[1:])
    return Words(data, offsets, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets), sums)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each n consecutive words, by first word; texts are not told apart."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out *= _STEP
        out += hashes[i:i + count]
    return mix(out)


def window_starts(bounds: np.ndarray, n: int) -> np.ndarray:
    """For each word but the last n - 1, whether the n words from it on lie in one text."""
    inside = np.ones(int(bounds[-1]), bool)
    for back in range(1, n):
        at = bounds[1:] - back
        inside[at[at >= bounds[:-1]]] = False
    return inside[:max(0, len(inside) - n + 1)]
