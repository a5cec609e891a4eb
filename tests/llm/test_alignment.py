"""Alignment of two tokenizers against a version that compares every two tokens of a text."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from panelcast.llm import alignment as A

TEXTS = [None, "", " ", "a", "Hello world, hello again.", "Hello world, hello again.", "don't  WE'LL\tz \x85 q\n", "İstanbul Σίσυφος ﬁ é", "<|endoftext|> and <s> </s> <unk>",
         "日本語 テスト。 123 ½ x² 😀", "the the the the " * 30, "x" * 3000, " starts with a blank", "two  blanks", "ends with a blank ", "a\x00b", "▁ is a character"]


def brute_force(rows):
    """Rows as the operator returns them, of (doc_id, text)."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b != 173]
    letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}

    def spans(ids, texts):
        at, out = 0, []
        for i, x in zip(ids, texts):
            out.append((i, at, at + len(x)))
            at += len(x)
        return out

    links, cases = Counter(), []
    for doc, text in rows:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(x[3:5], 16)]) if second.is_byte(i) else x.replace("▁", " ").encode() for i, x in zip(b, map(second.id_to_piece, b))]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            cases.append((doc, [], [], []))
            continue
        spans_a, spans_b = spans(a, bytes_a), spans(b, bytes_b)
        found = [(x[0], y[0]) for x in spans_a for y in spans_b if max(x[1], y[1]) < min(x[2], y[2])]
        links.update(found)
        cases.append((doc, spans_a, spans_b, found))
    best = {}
    for (_, b), n in links.items():
        best[b] = max(best.get(b, 0), n)
    for doc, a, b, found in cases:
        ends = sorted({x[2] for x in a} & {x[2] for x in b})
        groups = ";".join("|".join(",".join(str(x[0]) for x in side if low < x[2] <= high) for side in (a, b)) for low, high in zip([0, *ends], ends))
        yield (doc, len(a), len(b), len(ends), len(found), sum(links[x] == best[x[1]] for x in found), sum(links[x] for x in found),
               groups and hashlib.sha256(groups.encode()).hexdigest())


@pytest.mark.parametrize("documents, links", [(A.BLOCK_DOCUMENTS, A.BLOCK_LINKS), (A.BLOCK_DOCUMENTS, 40)])
def test_against_all_pairs_of_tokens(spark, monkeypatch, documents, links):
    monkeypatch.setattr(A, "BLOCK_LINKS", links)
    rows = [*enumerate(TEXTS), (4, TEXTS[4]), (None, TEXTS[10])]
    frame = spark.createDataFrame([(i, x, 1) for i, x in rows], "doc_id long, text string, block int").repartition(3)
    folder = os.environ["TOKENIZER_DIR"]
    found = A.align_tokenizers(frame, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, brute_force(rows)))


def test_pairs_with_many_documents_get_packed_bitmaps(spark):
    rows = [(i, "the same words in every one" + (" twice the same words" if i % 3 else "")) for i in range(3000)]
    folder = os.environ["TOKENIZER_DIR"]
    frame = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = A.align_tokenizers(frame, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").collect()
    assert sorted(map(tuple, found)) == sorted(brute_force(rows))


def test_no_documents(spark):
    folder = os.environ["TOKENIZER_DIR"]
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert A.align_tokenizers(frame, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").count() == 0
