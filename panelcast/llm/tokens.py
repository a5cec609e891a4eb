"""Token counts of texts without making token ids.

A text is cut before each blank that a visible character follows; a byte-level
BPE never joins tokens across such a cut. Each task counts the tokens of a
distinct stretch once, and a document's count is the sum over its stretches
of how often one occurs times its tokens.
"""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from panelcast.llm.words import blocks

#: A task forgets its stretches when it holds more than so many; they are then counted again.
HELD = 500_000
_CUT = re.compile(r" (?=\S)")
_LOOSE = re.compile(r" \s")


def stretches(text: str) -> list[str]:
    """The text's stretches without the blank before each; the first, which has none, is marked by one."""
    found = (_CUT.split(text) if text[-1:] == " " or _LOOSE.search(text) else text.split(" "))
    found[0] = " " + found[0]
    return found


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Count each text's bytes and tokens: doc_id, n_bytes, n_tokens, over_limit (more tokens than `limit`).

    tokenizer is the path of a byte-level BPE in the `tokenizers` format; the
    calling process reads it, tasks get its content. Counts are those of the
    whole text without added special tokens. Null text is empty and has no tokens.
    One row for each input row.
    """
    with open(os.fspath(tokenizer)) as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def count(batches):
        encoder, known = Tokenizer.from_str(model.value), {" ": 0}
        for batch in blocks(batches):
            texts = [x or "" for x in batch["text"].to_pylist()]
            frequencies = [Counter(stretches(x)) for x in texts]
            new = list(set().union(*frequencies) - known.keys())
            encoded = encoder.encode_batch_fast([x[1:] if x[:1] == " " else " " + x for x in new], add_special_tokens=False)
            known.update(zip(new, map(len, encoded)))
            totals = [sum(n * known[x] for x, n in f.items()) for f in frequencies]
            if len(known) > HELD:
                known = {" ": 0}
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(x.encode()) for x in texts], pa.int64()), pa.array(totals, pa.int64()),
                pa.array([n > limit for n in totals])], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
