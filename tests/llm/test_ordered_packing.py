"""Ordered packing: token ids against the tokenizer's library, cuts against all possible ones, and an exact round trip."""

import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from panelcast.llm import ordered_packing as P
from panelcast.llm.encoders import ByteEncoder, WordEncoder

TEXTS = [None, "", " ", "\n\n", "One. Two! Three? four", "don't  WE'LL \x1c z \x85 q", "İstanbul Σίσυφος ΣΑΣ ǅ ﬁ é éa", "<|endoftext|>x <|startoftext|>",
         "日本語 テスト。 123 ½ x²", "a\t\tb\r\nc  .. ?! x.y", "ÀÉ œuvre, ŒUVRE!", "µª º ßẞ", "'s 's. l'd", "x" * 5000, "." * 300, "y" * 61 + ".", "word " * 9000, "Short one. " * 900]


def read(name):
    with open(f"{os.environ['TOKENIZER_DIR']}/{name}") as file:
        return file.read()


@pytest.fixture(scope="module")
def words():
    return read("word_bpe_49k.json")


def test_ids_equal_those_of_the_library(words):
    library = Tokenizer.from_str(words)
    encoder = WordEncoder(words)
    for _ in range(2):  # the second time from memory
        ids, bounds = encoder(pa.array(TEXTS))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library.encode(x or "", add_special_tokens=False).ids for x in TEXTS]


def test_byte_level_ids_equal_those_of_the_library():
    model = read("byte_bpe_50k.json")
    library, encoder = Tokenizer.from_str(model), ByteEncoder(model)
    library.encode_special_tokens = True
    for text in [*TEXTS, "a" + " " * 1_200_000 + "b"]:
        assert encoder(text or "") == library.encode(text or "", add_special_tokens=False).ids


def cost_of(cuts, places, penalties, room, shortest):
    penalty = dict(zip(places.tolist(), penalties.tolist()))
    sizes = np.diff(np.append(0, cuts))
    assert sizes.max() <= room
    free = (sizes & (sizes - 1) == 0) & (sizes >= shortest)
    return int(np.where(free, 0, room - sizes).sum()) + sum(penalty[c] for c in cuts.tolist())


def test_cuts_cost_least():
    rng = np.random.default_rng(5)
    for _ in range(200):
        room, shortest = 16, 4
        places = np.cumsum(rng.integers(1, 9, rng.integers(1, 14)))
        penalties = rng.choice([0, 3, 9], len(places))

        @cache
        def least(k):
            if k < 0:
                return 0
            ways = [(least(j), places[k] - (places[j] if j >= 0 else 0)) for j in range(-1, k)]
            return int(penalties[k]) + min(c + (0 if n & (n - 1) == 0 and n >= shortest else room - n) for c, n in map(lambda x: (x[0], int(x[1])), ways) if n <= room)

        assert cost_of(P.best_cuts(places, penalties, room, shortest), places, penalties, room, shortest) == least(len(places) - 1)


def test_round_trip(spark, words):
    library = Tokenizer.from_str(words)
    rows = [(i, x, 1) for i, x in enumerate(TEXTS)] + [(4, TEXTS[4], 1), (None, "no id", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(2)
    pieces = P.pack_in_order(documents, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", room=256, stretch=5000).toPandas()
    ends = {}
    for doc, text, _ in rows:
        ends.setdefault(doc, np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4"))
    for piece in pieces.itertuples():
        ids = ends[None if np.isnan(piece.doc_id) else int(piece.doc_id)]
        assert len(ids) == piece.doc_tokens and zlib.crc32(ids[piece.start:piece.start + piece.length]) == piece.ids_crc32
    assert pieces["length"].sum() == sum(len(ends[doc]) for doc, _, _ in rows)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["length"].sum() <= 256
        assert (sequence["offset"].to_numpy() == np.append(0, np.cumsum(sequence["length"])[:-1])).all()
    for (doc, _), parts in pieces[pieces.doc_id != 4].sort_values("start").groupby(["doc_id", "doc_tokens"]):
        assert (parts["start"].to_numpy() == np.append(0, np.cumsum(parts["length"])[:-1])).all(), doc


def test_no_documents(spark):
    assert P.pack_in_order(spark.createDataFrame([], "doc_id long, text string"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json").count() == 0
