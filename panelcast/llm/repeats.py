"""Removal of passages that an earlier document already has.

A count-min sketch finds the passages that may repeat, and only those are
grouped exactly. The sketch overestimates, so no repeated passage is lost; how
full it is changes the amount of work, never the result.

Windows of equal words share an anchor: the smallest hash among the shorter
word runs inside the window. Neighbouring windows mostly have the same anchor,
so the sketch counts one entry for each stretch of them, about a quarter of the
windows, and a stretch travels as one row.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import has, slots_seen
from panelcast.llm.words import NO_ID, blocks, mix, window_starts, windows, words_of

#: Slots of the sketch; as bits, half a byte for every four: 32 MB.
SKETCH_SLOTS = 1 << 28
_STRETCH = "id long, body long, anchor long, at array<int>, window array<long>"
_FOUND = "id long, body long, at array<int>"


def _anchored(texts: pa.Array, n: int):
    """Words, the first words of whole windows, their window hashes and their anchors."""
    words = words_of(texts)
    hashes = words.hashes()
    short = max(1, n // 2)
    least = windows(hashes, short)
    span, wanted = 1, n - short + 1
    while span < wanted:  # the smallest of `wanted` neighbours, by doubling
        step = min(span, wanted - span)
        least = np.minimum(least[:len(least) - step], least[step:])
        span += step
    at = np.flatnonzero(window_starts(words.bounds, n))
    return words, at, windows(hashes, n)[at], least[at]


def _slots(anchors: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A slot in either half of the sketch."""
    half = np.uint64(size // 2)
    return (anchors % half).astype(np.int64), (mix(anchors) % half + half).astype(np.int64)


def _new_stretch(at: np.ndarray, anchor: np.ndarray, text: np.ndarray) -> np.ndarray:
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (at[1:] != at[:-1] + 1)
    return new


def _lists(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(first, len(values)), pa.int32()), pa.array(values, kind))


def _first_ids(window: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each entry, the smallest id that has its window."""
    order = np.lexsort((ids, window))
    new = np.ones(len(order), bool)
    new[1:] = window[order][1:] != window[order][:-1]
    out = np.empty_like(ids)
    out[order] = ids[order][new][np.cumsum(new) - 1]
    return out


def repeated_windows(documents: DataFrame, n: int = 13, sketch_slots: int = SKETCH_SLOTS) -> DataFrame:
    """Windows of n words that also start in a document with a smaller id.

    Takes id (long, not null), body (a hash of the text) and text. Returns id,
    body and `at`, the windows' first words; a document may have several rows.
    """
    def count(batches):
        for batch in blocks(batches):
            words, at, _, anchor = _anchored(batch["text"], n)
            if len(at):
                yield np.concatenate(_slots(anchor[_new_stretch(at, anchor, words.text_of_word()[at])], sketch_slots))

    sketch = documents.sparkSession.sparkContext.broadcast(slots_seen(documents.select("text"), count, sketch_slots, 2))

    def stretches(batches):
        """Rows with windows still to be compared; where a block of documents settles one, a row without windows."""
        for batch in blocks(batches):
            words, at, window, anchor = _anchored(batch["text"], n)
            one, two = _slots(anchor, sketch_slots)
            keep = has(sketch.value, one)
            keep[keep] = has(sketch.value, two[keep])
            if not keep.any():
                continue
            at, window, anchor = at[keep], window[keep], anchor[keep]
            text = words.text_of_word()[at]
            ids, bodies = (np.asarray(batch[c]) for c in ("id", "body"))
            later = ids[text] > _first_ids(window, ids[text])
            place = at - words.bounds[text]
            for part, known in ((~later, False), (later, True)):
                if not part.any():
                    continue
                t, a = text[part], anchor[part]
                first = np.flatnonzero(np.append(True, t[1:] != t[:-1]) if known else _new_stretch(place[part], a, t))
                w = window[part].view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[t[first]]), pa.array(bodies[t[first]]),
                    pa.array((mix(ids[t[first]].view(np.uint64)) if known else a[first]).view(np.int64)),
                    _lists(place[part], first, pa.int32()),
                    _lists(w[:0], first * 0, pa.int64()) if known else _lists(w, first, pa.int64()),
                ], ["id", "body", "anchor", "at", "window"])

    def compare(batches):
        """Rows come by anchor, then id. Of the anchor at a batch's end, its windows' smallest ids are kept for the next."""
        last, seen, seen_ids = None, np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            ids, anchor = np.asarray(batch["id"]), np.asarray(batch["anchor"])
            if not len(ids):
                continue
            at, window = (batch[c].flatten().to_numpy() for c in ("at", "window"))
            sizes, sent = (batch[c].value_lengths().to_numpy() for c in ("at", "window"))
            row = np.repeat(np.arange(len(ids)), sent)
            if anchor[0] != last:
                seen, seen_ids = seen[:0], seen_ids[:0]
            all_windows, all_ids = np.append(seen, window), np.append(seen_ids, ids[row])
            least = _first_ids(all_windows, all_ids)
            hit = np.ones(len(at), bool)
            hit[np.repeat(sent > 0, sizes)] = ids[row] > least[len(seen):]
            last = anchor[-1]
            own = np.append(np.full(len(seen), anchor[0] == last), anchor[row] == last)
            seen, index = np.unique(all_windows[own], return_index=True)
            seen_ids = least[own][index]
            row = np.repeat(np.arange(len(ids)), sizes)[hit]
            if len(row):
                first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
                yield pa.RecordBatch.from_arrays([pa.array(ids[row[first]]), pa.array(np.asarray(batch["body"])[row[first]]), _lists(at[hit], first, pa.int32())], ["id", "body", "at"])

    return (documents.select("id", "body", "text").mapInArrow(stretches, _STRETCH)
            .repartition("anchor").sortWithinPartitions("anchor", "id").mapInArrow(compare, _FOUND))


def remove_repeats(documents: DataFrame, n: int = 13, sketch_slots: int = SKETCH_SLOTS) -> DataFrame:
    """Remove every word of a window of n words that also starts in a document with a smaller doc_id.

    Takes doc_id and text; returns doc_id, n_words, n_removed, kept (the words
    left, joined by a blank) and kept_sha256, one row for each input row.
    Windows are judged on the input. Null text has no words. A document without
    an id counts as the last of all; rows with the same id never remove each
    other's words.
    """
    rows = documents.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("body"))
    found = repeated_windows(rows, n, sketch_slots).groupBy("id", "body").agg(F.flatten(F.collect_list("at")).alias("at"))
    # Equal rows find the same windows, once each: a repeated window more changes nothing.
    joined = rows.join(found, ["id", "body"], "left").select("doc_id", "text", "at")

    def keep(batches):
        for batch in blocks(batches):
            out = {"n_words": [], "n_removed": [], "kept": [], "kept_sha256": []}
            for text, at in zip(batch["text"], batch["at"]):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                total = len(words)
                if at.is_valid and total:
                    change = np.zeros(total + 1, np.int64)
                    starts = np.unique(at.values.to_numpy())
                    change[starts] += 1
                    np.subtract.at(change, starts + n, 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:total] == 0)]
                left = b" ".join(words)
                for name, value in zip(out, (total, total - len(words), left.decode(), hashlib.sha256(left).hexdigest())):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(v, pa.int64() if k.startswith("n_") else pa.string()) for k, v in out.items())], ["doc_id", *out])

    return joined.mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")
