"""Alignment of two tokenizers over a corpus.

Both tokenizers cut the same bytes, so two tokens are linked where their bytes overlap.
How often a pair of ids is linked is counted by bitmaps: each block of documents
gives a compressed bitmap for each pair and each binary digit of its links in a document.
Bitmaps of different blocks lie side by side, so merging them is adding their
populations. The same bitmaps then lead each pair's count back to its documents.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.encoders import ByteEncoder
from panelcast.llm.words import blocks
from panelcast.sources.stages import checkpoint_root

#: Documents and links in one block of bitmaps, at most; a document with more links is a block of its own.
BLOCK_DOCUMENTS, BLOCK_LINKS = 1 << 14, 1 << 22
#: Ids of the second tokenizer are below this.
SECOND_IDS = 1 << 20
#: Columns of the written table: for all rows, for documents, and for bitmaps.
_COLUMNS = {
    "kind": pa.string(), "block": pa.int64(),
    "place": pa.int32(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string(),
    "pair": pa.int64(), "digit": pa.int32(), "packed": pa.bool_(), "population": pa.int64(), "members": pa.binary(),
}


class PieceEncoder:
    """Encodes with a sentencepiece model and knows each piece's bytes."""

    def __init__(self, model: bytes):
        self.own = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = self.own.get_piece_size()
        self.bytes = [bytes([int(x[3:5], 16)]) if self.own.is_byte(i) else x.replace("▁", " ").encode()
                      for i, x in enumerate(self.own.id_to_piece(list(range(count))))]

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return self.own.encode(texts, num_threads=1)


class _Side:
    """One tokenizer's tokens of several texts: ids, and the byte at which each ends."""

    def __init__(self, ids: list[list[int]], sizes: np.ndarray, begins: np.ndarray):
        self.count = np.fromiter(map(len, ids), np.int64, len(ids))
        self.ids = np.fromiter((x for each in ids for x in each), np.int64, int(self.count.sum()))
        self.ends = np.cumsum(sizes[self.ids]) if len(ids) else np.zeros(0, np.int64)
        assert not len(ids) or self.ends[-1] == begins[-1]


def _groups(first: _Side, second: _Side, both: np.ndarray, names: list[np.ndarray]) -> tuple[list, np.ndarray]:
    """The tokens as text in the order of their groups, those of the first tokenizer in front, and each one's group."""
    group_a, group_b = np.searchsorted(both, first.ends), np.searchsorted(both, second.ends)
    of_a, of_b = np.bincount(group_a, minlength=len(both)), np.bincount(group_b, minlength=len(both))
    out = np.empty(len(group_a) + len(group_b), object)
    last_a, last_b = np.isin(first.ends, both), np.isin(second.ends, both)
    at_a = np.arange(len(group_a)) + (np.cumsum(of_b) - of_b)[group_a]
    at_b = np.arange(len(group_b)) + np.cumsum(of_a)[group_b]
    for at, last, ids, end in ((at_a, last_a, first.ids, 1), (at_b, last_b, second.ids, 2)):
        out[at[~last]] = names[0][ids[~last]]
        out[at[last]] = names[end][ids[last]]
    return out.tolist(), np.cumsum(of_a + of_b)


def aligned(texts: list[str | None], encode_a: ByteEncoder, bytes_a: list[bytes], encode_b: PieceEncoder, names: list[np.ndarray]):
    """Align a blank and each text; null and empty texts and those that either tokenizer changes have no tokens.

    Returns for each text its counts of tokens (two), groups and links, and its groups written out;
    then for each link the text's number and the pair of ids.
    """
    there = [i for i, x in enumerate(texts) if x]
    whole = [(" " + texts[i]).encode() for i in there]
    ids_a, ids_b = [encode_a(" " + texts[i]) for i in there], encode_b([texts[i] for i in there])
    same = [k for k, w in enumerate(whole) if b"".join(map(encode_b.bytes.__getitem__, ids_b[k])) == w == b"".join(map(bytes_a.__getitem__, ids_a[k]))]
    there = np.array([there[k] for k in same], np.int64)
    begins = np.cumsum([len(whole[k]) for k in same])
    first = _Side([ids_a[k] for k in same], np.array(list(map(len, bytes_a))), begins)
    second = _Side([ids_b[k] for k in same], np.array(list(map(len, encode_b.bytes))), begins)
    # Each stretch between neighbouring ends, of either kind, is what one pair of tokens has in common.
    cuts = np.union1d(first.ends, second.ends)
    both = np.intersect1d(first.ends, second.ends, assume_unique=True)
    pairs = first.ids[np.searchsorted(first.ends, cuts)] * SECOND_IDS + second.ids[np.searchsorted(second.ends, cuts)]
    counts = np.zeros((4, len(texts)), np.int64)
    upto = [np.searchsorted(x, begins, "right") for x in (both, cuts)]
    for row, x in zip(counts, (first.count, second.count, *(np.diff(np.append(0, x)) for x in upto))):
        row[there] = x
    parts, ends = _groups(first, second, both, names)
    written, at = [""] * len(texts), 0
    for i, group in zip(there.tolist(), upto[0].tolist()):
        stop = int(ends[group - 1])
        written[i] = "".join(parts[at:stop])[:-1]
        at = stop
    return counts, written, np.repeat(there, counts[3][there]), pairs


def bitmaps(places: np.ndarray, pairs: np.ndarray) -> list[pa.RecordBatch]:
    """A bitmap of documents for each pair and binary digit of its links; a row each.

    A bitmap with few members lists them as 16-bit numbers; one with many has a bit for each document.
    """
    keys, times = np.unique(pairs * BLOCK_DOCUMENTS + places, return_counts=True)
    out = []
    for digit in range(int(times.max()).bit_length() if len(times) else 0):
        found = keys[times >> digit & 1 == 1]
        pair, place = found // BLOCK_DOCUMENTS, (found % BLOCK_DOCUMENTS).astype("<u2")
        first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])) if len(pair) else np.zeros(0, np.int64)
        size = np.diff(np.append(first, len(pair)))
        many = size > BLOCK_DOCUMENTS // 16
        few = np.repeat(~many, size)
        listed = pa.Array.from_buffers(pa.binary(), int((~many).sum()), [None, pa.py_buffer(np.append(0, np.cumsum(2 * size[~many])).astype(np.int32)), pa.py_buffer(place[few].tobytes())])
        packed = []
        for a, n in zip(first[many].tolist(), size[many].tolist()):
            bits = np.zeros(BLOCK_DOCUMENTS, bool)
            bits[place[a:a + n]] = True
            packed.append(np.packbits(bits).tobytes())
        for kind, members in ((~many, listed), (many, pa.array(packed, pa.binary()))):
            n = int(kind.sum())
            out.append(pa.RecordBatch.from_arrays([
                pa.array(pair[first[kind]]), pa.array(np.full(n, digit, np.int32)), pa.array(np.full(n, kind is many)), pa.array(size[kind]), members],
                ["pair", "digit", "packed", "population", "members"]))
    return out


def pair_counts(found: DataFrame) -> DataFrame:
    """For each pair of ids (id_a, id_b) in bitmaps: n_links in the corpus, and whether no other id_a has more with this id_b."""
    counts = found.groupBy("pair").agg(F.sum(F.expr("population * shiftleft(1L, digit)")).alias("n_links"))
    counts = counts.withColumn("id_a", F.expr(f"pair div {SECOND_IDS}")).withColumn("id_b", F.expr(f"pair % {SECOND_IDS}"))
    # At most as many rows for an id_b as the first vocabulary has ids.
    return counts.withColumn("best", F.col("n_links") == F.max("n_links").over(Window.partitionBy("id_b")))


def _rows(kind: str, block: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch's columns in a row of the written table; the others are null."""
    given = {"kind": pa.array([kind] * len(batch)), "block": pa.array(np.full(len(batch), block))} | dict(zip(batch.schema.names, batch.columns))
    columns = [given[name].cast(kind) if name in given else pa.nulls(len(batch), kind) for name, kind in _COLUMNS.items()]
    return pa.RecordBatch.from_arrays(columns, list(_COLUMNS))


def _written(documents: DataFrame, tokenizer: str, pieces: str) -> str:
    """Align every document once and write rows of documents and of bitmaps; returns the path."""
    spark = documents.sparkSession
    with open(tokenizer) as a, open(pieces, "rb") as b:
        models = spark.sparkContext.broadcast((a.read(), b.read()))

    def align(batches):
        encode_a, encode_b = ByteEncoder(models.value[0]), PieceEncoder(models.value[1])
        bytes_a = [b""] * (max(encode_a.ids.values()) + 1)
        for x, i in encode_a.ids.items():
            bytes_a[i] = x
        names = [np.array([f"{i}{mark}" for i in range(max(len(bytes_a), len(encode_b.bytes)))], object) for mark in ",|;"]
        block, first, held, count = TaskContext.get().partitionId() << 32, 0, [], 0
        for batch in blocks(batches):
            counts, groups, text, pairs = aligned(batch["text"].to_pylist(), encode_a, bytes_a, encode_b, names)
            digests, at = [x and hashlib.sha256(x.encode()).hexdigest() for x in groups], 0
            while at < len(batch):
                more = int(np.searchsorted(np.cumsum(counts[3][at:]), BLOCK_LINKS - count, "right"))
                if first == BLOCK_DOCUMENTS or held and not more:
                    yield from (_rows("bitmap", block, x) for x in bitmaps(*map(np.concatenate, zip(*held))))
                    block, first, held, count = block + 1, 0, [], 0
                    continue
                upto = at + min(BLOCK_DOCUMENTS - first, max(1, more))
                part = slice(*np.searchsorted(text, (at, upto)))
                held.append((text[part] - at + first, pairs[part]))
                places = np.arange(first, first + upto - at)
                yield _rows("document", block, pa.RecordBatch.from_arrays(
                    [pa.array(places), batch["doc_id"].slice(at, upto - at), *(pa.array(x[at:upto]) for x in counts), pa.array(digests[at:upto], pa.string())],
                    ["place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]))
                first, count, at = first + upto - at, count + part.stop - part.start, upto
        if held:
            yield from (_rows("bitmap", block, x) for x in bitmaps(*map(np.concatenate, zip(*held))))

    path = f"{checkpoint_root(spark)}/alignment-{uuid.uuid4().hex}"
    documents.select("doc_id", "text").mapInArrow(align, from_arrow_schema(pa.schema(_COLUMNS))).write.partitionBy("kind").parquet(path)
    return path


def _document_sums(batches):
    """Add up each document's scores, of bitmaps that come by block."""
    now, total = None, None

    def done():
        there = np.flatnonzero(total.any(0))
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(there), now)), pa.array(there.astype(np.int32)), *(pa.array(x[there]) for x in total)], ["block", "place", "n_best", "count_sum"])

    for batch in batches:
        block, packed, members = batch["block"].to_numpy(), batch["packed"].to_numpy(zero_copy_only=False), batch["members"]
        times = 1 << batch["digit"].to_numpy().astype(np.int64)
        scores = np.stack([times * batch["best"].to_numpy(zero_copy_only=False), times * batch["n_links"].to_numpy()])
        cuts = np.flatnonzero(np.append(True, block[1:] != block[:-1])) if len(block) else []
        for a, b in zip(cuts, [*cuts[1:], len(block)]):
            if block[a] != now:
                if now is not None:
                    yield done()
                now, total = block[a], np.zeros((2, BLOCK_DOCUMENTS), np.int64)
            few = a + np.flatnonzero(~packed[a:b])
            listed = members.take(pa.array(few))
            places = np.frombuffer(b"".join(listed.to_pylist()), "<u2")
            repeats = batch["population"].to_numpy()[few]
            for row, score in zip(total, scores):
                np.add.at(row, places, np.repeat(score[few], repeats))
            for i in (a + np.flatnonzero(packed[a:b])).tolist():
                total[:, np.unpackbits(np.frombuffer(members[i].as_buffer(), np.uint8)) == 1] += scores[:, i:i + 1]
    if now is not None:
        yield done()


def align_tokenizers(documents: DataFrame, tokenizer: str, pieces: str) -> DataFrame:
    """Link the tokens of two tokenizers in every text and score the links by how common they are.

    tokenizer is the path of a byte-level vocabulary in the `tokenizers` format, which gets a
    blank and the text; pieces that of a `sentencepiece` model, which gets the text and adds the
    blank. The calling process reads both. Returns doc_id, n_a and n_b (tokens of either), n_groups
    (between bytes at which tokens of both end), n_links, n_best (links whose
    pair is the most frequent of its second id, ties included), count_sum (how often each link's pair is linked in
    the corpus, summed) and groups_sha256 (digest of the groups' ids, `a1,a2|b1;a3|b2,b3`). One row for each input row.
    A text that is null or empty, or that either tokenizer changes, has zeros and no digest.
    Repeated rows all count; long texts are read whole; other columns are ignored; an empty table gives no row.
    """
    spark = documents.sparkSession
    rows = spark.read.schema(from_arrow_schema(pa.schema(_COLUMNS))).parquet(_written(documents, tokenizer, pieces))
    found = rows.where("kind = 'bitmap'").select("block", "pair", "digit", "packed", "population", "members")
    scored = found.join(pair_counts(found).select("pair", "n_links", "best"), "pair")
    sums = (scored.repartition("block").sortWithinPartitions("block")
            .mapInArrow(_document_sums, "block long, place int, n_best long, count_sum long"))
    each = rows.where("kind = 'document'").select("block", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    score = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return each.join(sums, ["block", "place"], "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", score("n_best"), score("count_sum"), "groups_sha256")
