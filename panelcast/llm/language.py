"""Language of documents by a recurrent network over bytes.

Every byte of a text gets a probability for each language, from a network that
reads its surroundings in both directions; a document's are their means. Texts
are read in windows, so a long one is many rows of one matrix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.gru import ByteTagger, train
from panelcast.llm.words import blocks

WINDOW = 64
#: The network is fitted to windows of at most so many labelled documents, those with the smallest hashes of their ids.
SAMPLE, PER_DOCUMENT = 2000, 2
UNKNOWN = "und"


def byte_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, and how many each has. The last one ends with the text; a shorter text is repeated."""
    found, counts = [], []
    for text in texts:
        data = np.frombuffer(text, np.uint8)
        if 0 < len(data) < WINDOW:
            data = np.resize(data, WINDOW)
        whole = len(data) // WINDOW
        found.append(data[:whole * WINDOW].reshape(whole, WINDOW))
        if len(data) % WINDOW:
            found.append(data[-WINDOW:].reshape(1, WINDOW))
        counts.append(-(-len(data) // WINDOW))
    return np.concatenate(found or [np.zeros((0, WINDOW), np.uint8)]), np.array(counts, np.int64)


def _learnable(documents: DataFrame) -> DataFrame:
    return documents.where("text is not null and lang is not null and text != ''")


def fit_languages(documents: DataFrame, sample: int = SAMPLE) -> tuple[list[str], ByteTagger | None]:
    """Learn the values of `lang` from doc_id, text and lang. Without labelled text there is no network."""
    room = F.greatest(F.length("text") - WINDOW, F.lit(1))
    parts = F.array(*(F.substring("text", F.pmod(F.xxhash64("doc_id", F.lit(i)), room).cast("int") + 1, F.lit(WINDOW)) for i in range(PER_DOCUMENT)))
    labelled = _learnable(documents).select(F.xxhash64("doc_id").alias("order"), "doc_id", "lang", parts.alias("parts"))
    # So many partitions would each send a whole sample; a bound on the hash keeps about four samples in all.
    share = min(1.0, 4 * sample / max(1, labelled.count()))
    chosen = lambda rows: rows.orderBy("order", "doc_id", "lang", "parts").limit(sample).collect()
    rows = chosen(labelled.where(F.col("order") <= min((1 << 63) - 1, int((2 * share - 1) * (1 << 63)))))
    if share < 1 and len(rows) < sample:
        rows = chosen(labelled)
    names = sorted({r.lang for r in rows})
    if not rows:
        return names, None
    windows, counts = byte_windows([p.encode() for r in rows for p in r.parts])
    labels = np.repeat([names.index(r.lang) for r in rows for _ in r.parts], counts)
    return names, train(windows, labels, len(names))


def identify_languages(documents: DataFrame, learn_from: DataFrame) -> DataFrame:
    """Predict the language of each whole text: adds lang_pred and score, the mean probability over its bytes.

    documents has text and may have more columns, which stay, but for those named like the added ones;
    learn_from has doc_id, text and lang. Texts are read whole; an empty table gives no row.
    A null text, one without a letter, or any text if nothing could be learned
    is `und` with score 0.
    """
    names, tagger = fit_languages(learn_from)
    model = documents.sparkSession.sparkContext.broadcast(tagger)

    def predict(texts: list[str | None]):
        known = [i for i, x in enumerate(texts) if x and model.value and any(map(str.isalpha, x))]
        out, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        windows, counts = byte_windows([texts[i].encode() for i in known])
        if known:
            each = np.concatenate([model.value.position_scores(windows[i:i + 2048]).mean(0) for i in range(0, len(windows), 2048)])
            pooled = np.add.reduceat(each, np.cumsum(counts) - counts, 0, np.float64) / counts[:, None]
            for i, p in zip(known, pooled):
                out[i], score[i] = names[int(p.argmax())], min(1.0, float(p.max()))
        return out, score

    def label(batches):
        for batch in blocks(batches):
            out, score = predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.string()), pa.array(score)], [*batch.schema.names, "lang_pred", "score"])

    kept = documents.drop("lang_pred", "score")
    return kept.mapInArrow(label, T.StructType([*kept.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
