"""Packing of tokenised documents into sequences of a fixed length.

Documents are dealt into shards of a bounded number, each packed by one task.
A sequence is filled greedily with the longest document that fits. If a gap is
left, its smallest document is replaced by two unpacked ones that fill the gap
that then opens more tightly.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.encoders import ByteEncoder
from panelcast.llm.words import blocks
from panelcast.sources.stages import checkpoint_root

#: Follows every document.
END = 0
#: Pieces that one task packs.
SHARD = 1 << 17


def best_two_fit(lengths: np.ndarray, room: int) -> list[list[int]]:
    """Sequences, each a list of places in `lengths`, whose sums are at most `room`."""
    waiting: dict[int, list[int]] = {}
    for place, length in enumerate(lengths.tolist()):
        waiting.setdefault(length, []).append(place)
    sizes = sorted(waiting)
    there = np.zeros(room + 1, np.int64)  # each length that waits, at its own place
    there[sizes] = sizes

    def take(length):
        place = waiting[length].pop()
        if not waiting[length]:
            sizes.remove(length)
            there[length] = 0
        return length, place

    def put_back(length, place):
        if not waiting[length]:
            sizes.insert(bisect_right(sizes, length), length)
            there[length] = length
        waiting[length].append(place)

    out = []
    while sizes:
        held, gap = [], room
        while at := bisect_right(sizes, gap):
            held.append(take(sizes[at - 1]))
            gap -= held[-1][0]
        if gap and sizes:
            least = min(held)
            wide = gap + least[0]
            below = np.maximum.accumulate(there[:wide + 1])  # the longest that waits, up to each length
            one = np.flatnonzero(there[:wide + 1])
            other = below[wide - one]
            other[(other == one) & (np.array([len(waiting[x]) for x in one.tolist()], np.int64) < 2)] = 0
            total = np.where(other > 0, one + other, 0)
            if len(total) and total.max() > least[0]:
                best = int(total.argmax())
                held.remove(least)
                held += [take(int(one[best])), take(int(other[best]))]
                put_back(*least)
        out.append([place for _, place in held])
    return out


def tokenised_pieces(documents: DataFrame, tokenizer: str, room: int) -> DataFrame:
    """Cut each document's tokens, with END after them, into pieces of `room`; the first takes the remainder."""
    with open(tokenizer) as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches):
        encoder, row = ByteEncoder(content.value, special=True), TaskContext.get().partitionId() << 40
        for batch in blocks(batches):
            out = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(encoder.array(text or ""), np.uint32(END)).astype("<u4")
                bounds = [0, *range((len(ids) - 1) % room + 1, len(ids) + 1, room)]
                out += [(doc, row, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                row += 1
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], ["doc_id", "row", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, row long, piece long, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, tokenizer: str, room: int = 2048, shard: int = SHARD) -> DataFrame:
    """Pack every document into sequences of at most `room` tokens.

    tokenizer is the path of a byte-level vocabulary in the `tokenizers` format;
    the calling process reads it. Returns a row for each piece: doc_id, piece, start (tokens of its
    document before it), length, ids_crc32, sequence_id and offset (its place
    in the sequence). Null text is empty: one piece that holds END only. Rows
    with the same doc_id are packed as separate documents. Long texts are read
    whole; an empty table gives no row; other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    pieces = tokenised_pieces(documents, tokenizer, room).checkpoint()
    shards = -(-pieces.count() // shard) or 1

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["row", "piece"], ignore_index=True)
        sequences = best_two_fit(part["length"].to_numpy(), room)
        order = np.concatenate(sequences)
        sizes = [len(x) for x in sequences]
        out = part.iloc[order].reset_index(drop=True)
        number = np.repeat(np.arange(len(sizes)), sizes)
        out["sequence_id"] = (int(part["shard"].iloc[0]) << 32) + number
        before = np.cumsum(out["length"]) - out["length"]
        out["offset"] = before - before.to_numpy()[np.cumsum(sizes) - sizes][number]
        return out[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    return (pieces.withColumn("shard", F.pmod(F.xxhash64("row", "piece"), F.lit(shards))).groupBy("shard")
            .applyInPandas(pack, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))
