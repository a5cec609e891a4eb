"""Quality of documents: text statistics and a likelihood ratio of hashed n-grams.

Byte n-grams are hashed to a table of fixed size. Two multinomials over the
table are fitted, one to all documents, one to those labelled as good. A
document's score is the mean log ratio of the two over its n-grams, so its
length doesn't matter. The threshold, one for all documents, is where the fewest
labelled documents fall on the wrong side, in the middle if there is a gap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import has, slot_counts, slots_seen
from panelcast.llm.words import Words, blocks, mix, window_starts, windows, words_of
from panelcast.sources.stages import checkpoint_root

SLOTS = 1 << 18
#: Scores are counted in so many steps to find the threshold.
STEPS = 1 << 16
#: Hashed set of ids: 16 MB. If it is full, more texts are shuffled; the result is the same.
ID_SLOTS = 1 << 27
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes with a flag each text has."""
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[offsets])


def _repeated(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, whether an earlier one of its text is equal, and whether any other is."""
    keys = mix(hashes + mix(text.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    other[order[1:]] = same
    other[order[:-1]] |= same
    return earlier, other


def _statistics(words: Words) -> dict[str, np.ndarray]:
    """Of each text: words, their characters, symbols, repeated lines, and words in repeated windows of three."""
    data, offsets, count = words.data, words.offsets, len(words.bounds) - 1
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] = 1
    inside[words.ends] -= 1
    letters = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & ((data & 0xC0) != 0x80)

    begins = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    begins = begins[begins < len(data)]
    ends = np.append(begins[1:], len(data))
    ends = ends - (data[ends - 1] == 10)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, begins)
    begins, ends = begins[filled], ends[filled]
    line_text = np.searchsorted(offsets, begins, "right") - 1
    again, _ = _repeated(line_text, words.span_hashes(begins, ends))

    at = np.flatnonzero(window_starts(words.bounds, 3))
    _, twice = _repeated(words.text_of_word()[at], windows(words.hashes(), 3)[at])
    covered = np.zeros(len(words.starts), bool)
    for step in range(3):
        covered[at[twice] + step] = True
    return {
        "n_words": np.diff(words.bounds), "word_chars": _per_text(letters, offsets), "n_symbols": _per_text(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_text[again], minlength=count),
        "n_repeat_words": np.diff(np.append(0, np.cumsum(covered, dtype=np.int64))[words.bounds]),
    }


def _ngrams(words: Words, n: int, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each n-gram of bytes, and where each text's n-grams begin."""
    data = words.data.astype(np.uint64)
    count = max(0, len(data) - n + 1)
    grams = np.zeros(count, np.uint64)
    for i in range(n):
        grams = (grams << np.uint64(8)) | data[i:i + count]
    inside = np.ones(count, bool)
    for back in range(1, n):
        cut = words.offsets[1:-1] - back
        inside[cut[(cut >= 0) & (cut < count)]] = False
    at = np.flatnonzero(inside)
    slot = (grams[at] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - slots.bit_length() + 1)
    return slot.astype(np.int64), np.searchsorted(at, words.offsets)


def _scores(words: Words, ratio: np.ndarray, n: int) -> np.ndarray:
    """Mean log ratio of each text; 0 for a text without n-grams."""
    slot, bounds = _ngrams(words, n, len(ratio))
    total = np.diff(np.append(0, np.cumsum(ratio[slot]))[bounds])
    return total / np.maximum(1, np.diff(bounds))


def _id_slots(ids: pa.Array) -> np.ndarray:
    return (mix(ids.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)) % np.uint64(ID_SLOTS)).astype(np.int64)


def _hashed(ids: DataFrame) -> np.ndarray:
    return slots_seen(ids.select("doc_id"), lambda batches: (_id_slots(x["doc_id"]) for x in batches), ID_SLOTS, 1)


def _gram_counts(texts: DataFrame, good: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each slot occurs in all texts, and in those whose doc_id is in `good`.

    Texts are picked by a hashed set of the ids, so they need no join. The few that it takes wrongly
    are found by their ids and subtracted.
    """
    share = texts.sparkSession.sparkContext.broadcast

    def counted(picked: np.ndarray):
        bits = share(picked)

        def grams(batches):
            for batch in blocks(batches):
                slot, bounds = _ngrams(words_of(batch["text"]), n, SLOTS)
                chosen = has(bits.value, _id_slots(batch["doc_id"])) & batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
                yield slot
                yield slot[np.repeat(chosen, np.diff(bounds))] + SLOTS
        return grams

    picked = _hashed(good)
    bits = share(picked)
    everything, target = slot_counts(texts, counted(picked), 2 * SLOTS).reshape(2, SLOTS)
    may_be = lambda batches: (x.filter(pa.array(has(bits.value, _id_slots(x["doc_id"])))) for x in batches)
    wrong = texts.select("doc_id").where("doc_id is not null").mapInArrow(may_be, "doc_id long").join(good, "doc_id", "left_anti").distinct().checkpoint()
    if not wrong.isEmpty():
        of_wrong = share(_hashed(wrong))
        near = texts.where("doc_id is not null").mapInArrow(
            lambda batches: (x.filter(pa.array(has(of_wrong.value, _id_slots(x["doc_id"])))) for x in batches), texts.schema)
        target = target - slot_counts(near.join(wrong, "doc_id"), counted(np.zeros(ID_SLOTS // 8, np.uint8)), 2 * SLOTS)[:SLOTS]
    return everything, target


def score_quality(documents: DataFrame, labels: DataFrame, n: int = 4) -> DataFrame:
    """Judge every document by rules and by its likelihood ratio.

    documents has doc_id and text, labels doc_id and quality (1 good, 0 bad; a
    document with both is bad). Returns doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed (under 50 words, or over half of
    them in repeated windows of three), kept and score, one row for each input row.
    Null text has no words; long texts are read whole; an empty table gives no row.
    Without labels of both kinds nothing fails by score.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).cast("int").alias("good"))
    checkpoint_root(documents.sparkSession)
    share = documents.sparkSession.sparkContext.broadcast
    texts = documents.select("doc_id", "text")

    raw, target = (x + 0.5 for x in _gram_counts(texts, known.where("good = 1").select("doc_id"), n))
    ratio = share(np.log(target / target.sum()) - np.log(raw / raw.sum()))

    def steps(batches):
        for batch in blocks(batches):
            score = _scores(words_of(batch["text"]), ratio.value, n)
            step = np.clip((score + 8) * (STEPS / 16), 0, STEPS - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(step)], ["doc_id", "step"])

    # Only ids and steps are joined here, not the texts again.
    judged = texts.where("doc_id is not null").mapInArrow(steps, "doc_id long, step int").join(known, "doc_id")
    slots = judged.select((F.col("step") + STEPS * F.col("good")).alias("slot"))
    bad, right = slot_counts(slots, lambda batches: (x["slot"].to_numpy() for x in batches), 2 * STEPS).reshape(2, STEPS)
    threshold = -np.inf
    if bad.any() and right.any():
        gain = np.cumsum(bad) - np.cumsum(right)
        best = np.flatnonzero(gain == gain.max())
        threshold = (best[0] + best[-1] + 2) / 2 * 16 / STEPS - 8

    def judge(batches):
        for batch in blocks(batches):
            words = words_of(batch["text"])
            out = _statistics(words)
            score = _scores(words, ratio.value, n)
            out["base_failed"] = (out["n_words"] < 50) | (100 * out["n_repeat_words"] > 50 * out["n_words"])
            out |= {"kept": ~out["base_failed"] & (score >= threshold), "score": score}
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, out.values())], ["doc_id", *out])

    return texts.mapInArrow(judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, score double")
