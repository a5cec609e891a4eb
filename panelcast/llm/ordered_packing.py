"""Packing of documents into sequences without changing their order.

Documents stand one after another as in their table. Where a sequence ends is chosen
by dynamic programming over the ends of documents and sentences: the sum of
padding and of penalties for cut documents is smallest. A sequence is padded to
its full length unless its length is a power of two. The best earlier cut for each place is
the least of a sliding window, which a monotone queue gives in constant time.
"""

from __future__ import annotations

import zlib
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from panelcast.llm.encoders import WORD_END, WordEncoder, vocabulary_bytes
from panelcast.llm.words import blocks

#: A cut inside a document costs as much as so many tokens of padding: after a sentence, and elsewhere.
AFTER_SENTENCE, IN_SENTENCE = 4, 64
#: The shortest power of two that goes without padding.
SHORTEST = 128
#: Documents are taken together until they have so many tokens; each such stretch is packed on its own.
STRETCH = 1 << 20
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def best_cuts(places: np.ndarray, penalties: np.ndarray, room: int, shortest: int = SHORTEST) -> np.ndarray:
    """The ends of the sequences that cost least.

    places are the possible ends in ascending order, each at most `room` after the one
    before (0 before the first); the last is the end of all. penalties has what a cut costs at each.
    """
    at = np.append(0, places)
    exact: dict[int, list[int]] = {}  # places from which a power of two leads here
    for size in (1 << k for k in range(room.bit_length()) if 1 << k >= shortest):
        found = np.searchsorted(at, at - size)
        for k in np.flatnonzero((at >= size) & (at[found] == at - size)).tolist():
            exact.setdefault(k, []).append(int(found[k]))
    cost, came = [0], [0]
    queue = deque([(0, 0, 0)])  # cost plus place, in ascending order, with place and number
    for k, (place, penalty) in enumerate(zip(places.tolist(), penalties.tolist()), 1):
        while queue[0][1] < place - room:
            queue.popleft()
        least, _, source = queue[0]
        least += room - place
        for j in exact.get(k, ()):
            if cost[j] < least:
                least, source = cost[j], j
        least += penalty
        cost.append(least)
        came.append(source)
        while queue and queue[-1][0] >= least + place:
            queue.pop()
        queue.append((least + place, place, k))
    ends, k = [], len(places)
    while k:
        ends.append(k)
        k = came[k]
    return at[ends[::-1]]


def possible_cuts(doc_ends: np.ndarray, sentence_ends: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Ends of documents and sentences with their penalties; a long stretch without either gets further places."""
    places = np.union1d(doc_ends, sentence_ends)
    before = np.append(0, places[:-1])
    step = max(1, room // 8)
    extra = np.maximum(0, (places - before - 1) // step)
    first = np.repeat(np.cumsum(extra) - extra, extra)
    more = np.repeat(before, extra) + step * (np.arange(int(extra.sum())) - first + 1)
    places = np.append(places, more)
    penalties = np.where(np.isin(places, doc_ends), 0, AFTER_SENTENCE)
    penalties[len(places) - len(more):] = IN_SENTENCE
    order = np.argsort(places, kind="stable")
    return places[order], penalties[order]


def _sentence_marks(model: str) -> np.ndarray:
    """For each id, whether it is a mark that ends a sentence."""
    ids = vocabulary_bytes(model)
    out = np.zeros(max(ids.values()) + 1, bool)
    for token, i in ids.items():
        text = token.removesuffix(WORD_END).decode(errors="replace")
        out[i] = token.endswith(WORD_END) and text != "" and not text.strip(".!?…。！？")
    return out


def _packed(held: list[tuple], marks: np.ndarray, room: int, number: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of documents given as ids of the rows, tokens and sizes; and how many sequences they fill, counted from `number`."""
    rows, ids, sizes = zip(*held)
    rows, ids, sizes = pa.concat_arrays(rows), np.concatenate(ids), np.concatenate(sizes)
    bounds = np.append(0, np.cumsum(sizes))
    known = ids < len(marks)
    ends = np.flatnonzero(known & marks[np.where(known, ids, 0)]) + 1
    cuts = best_cuts(*possible_cuts(bounds[1:], ends, room), room)
    stops = np.union1d(cuts, bounds[1:])
    starts = np.append(0, stops[:-1])
    doc, sequence = np.searchsorted(bounds, starts, "right") - 1, np.searchsorted(cuts, starts, "right")
    columns = {
        "start": starts - bounds[doc], "length": stops - starts, "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), stops.tolist())],
        "doc_tokens": sizes[doc], "sequence_id": number + sequence, "offset": starts - np.append(0, cuts)[sequence]}
    return pa.RecordBatch.from_arrays([rows.take(pa.array(doc)), *(pa.array(x, pa.int64()) for x in columns.values())], ["doc_id", *columns]), len(cuts)


def pack_in_order(documents: DataFrame, tokenizer: str, end: int = 1, room: int = 2048, stretch: int = STRETCH) -> DataFrame:
    """Pack every document into sequences of at most `room` tokens, in the table's order.

    tokenizer is the path of a vocabulary in the `tokenizers` format that drops white
    space; the calling process reads it. Each document is its ids and `end` after them.
    Returns a row for each piece of a document: doc_id, start (tokens of its document before it),
    length, ids_crc32, doc_tokens, sequence_id and offset (its place in the sequence).
    Null and empty texts are `end` alone. Repeated rows and rows without doc_id are packed like any
    other; an empty table gives no row; a very long text spans many sequences. Other columns are ignored.
    """
    with open(tokenizer) as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches):
        encoder, marks = WordEncoder(model.value), _sentence_marks(model.value)
        number = TaskContext.get().partitionId() << 32
        held, count = [], 0
        for batch in blocks(batches, limit=8 << 20):
            ids, bounds = encoder(batch["text"])
            held.append((batch["doc_id"], np.insert(ids, bounds[1:], end).astype("<u4"), np.diff(bounds) + 1))
            count += len(held[-1][1])
            if count >= stretch:
                out, sequences = _packed(held, marks, room, number)
                yield out
                number += sequences
                held, count = [], 0
        if held:
            yield _packed(held, marks, room, number)[0]

    return documents.select("doc_id", "text").mapInArrow(pack, _PIECES)
