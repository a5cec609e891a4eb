"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node stands for one sequence of first turns. Every turn gets a digest of all turns
up to it. A count-min sketch of these digests is merged from all tasks; where it
estimates one, no other conversation has the prefix, nor any longer one, so the rest of
the conversation is a chain of nodes of its own and is written where it is. Only
prefixes that may be shared are shuffled and grouped exactly. The sketch never
estimates too low, so how full it is changes the amount of work, not the result.

Each node belongs to the smallest conversation that has it. What a conversation's own
nodes add to a subtree is passed up along its own turns, so no step needs the tree's levels.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import BLOCK, has, slots_seen
from panelcast.sources.stages import checkpoint_root

#: Slots of the sketch for each turn, and at most. Beyond that it fills up and more prefixes are grouped exactly.
SLOTS_PER_TURN, MOST_SLOTS = 16, 1 << 29
_PATH = "conv_id long, depth long, a long, b long, up_a long, up_b long, n_chars long, last boolean"
EMPTY = hashlib.sha256(b"").hexdigest()


def turn_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and depth: the digest (a, b) of its first turns, and the one before (up_a, up_b).

    Depth 0, with the digest 0, stands for the conversation before its first turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.lit(1).alias("kind"), F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit("second"), text, role).alias("y"),
        F.length(text).cast("long").alias("n_chars"))
    start = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    start = start.withColumn("kind", F.lit(0)).withColumn("n_chars", F.lit(0).cast("long"))
    order = Window.partitionBy("conv_id").orderBy("kind", F.asc_nulls_first("turn"), "x", "y")
    rows = start.unionByName(rows, allowMissingColumns=True).withColumn("depth", F.row_number().over(order).cast("long") - 1)
    place = lambda *of: F.when(F.col("depth") == 0, F.lit(0).cast("long")).otherwise(F.xxhash64("depth", *of))
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("a", F.bit_xor(place("x", "y")).over(upto)).withColumn("b", F.bit_xor(place("y", "x")).over(upto))
    return rows.select("conv_id", "depth", "a", "b", F.lag("a").over(order).alias("up_a"), F.lag("b").over(order).alias("up_b"), "n_chars",
                       F.lead("depth").over(order).isNull().alias("last"))


def _slots(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A slot in either half of the sketch for each row's digest."""
    half = np.uint64(size // 2)
    a, b = (batch[c].to_numpy().view(np.uint64) % half for c in ("a", "b"))
    return a.astype(np.int64), (b + half).astype(np.int64)


def screen(paths: DataFrame, most_slots: int = MOST_SLOTS) -> DataFrame:
    """Add `own`: 0 if the prefix may be shared, 1 for the first that is proven not to be, 2 for those after it.

    Takes the paths in the order in which `turn_paths` leaves them: a conversation's rows together, by depth.
    """
    size = min(most_slots, max(BLOCK, 1 << (SLOTS_PER_TURN * paths.count()).bit_length()))
    prefixes = paths.where("depth > 0").select("a", "b")
    seen = slots_seen(prefixes, lambda batches: (np.concatenate(_slots(x, size)) for x in batches), size, 2)
    sketch = paths.sparkSession.sparkContext.broadcast(seen)

    def mark(batches):
        before, found = None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            conv, depth = batch["conv_id"].to_numpy(), batch["depth"].to_numpy()
            one, two = _slots(batch, size)
            alone = (depth > 0) & ~(has(sketch.value, one) & has(sketch.value, two))
            new = np.append(conv[0] != before, conv[1:] != conv[:-1])
            if not new[0]:
                alone[0] |= found
            first = np.maximum.accumulate(np.where(new, np.arange(len(conv)), 0))
            upto = np.cumsum(alone)
            count = upto - (upto - alone)[first]
            own = np.where(count == 0, 0, 2)
            own[np.flatnonzero(alone & (count == 1))] = 1
            if not new[0] and found:
                own[first == 0] = 2
            before, found = conv[-1], bool(own[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.int32())], [*batch.schema.names, "own"])

    return paths.mapInArrow(mark, f"{_PATH}, own int")


def _end_digests(ends: DataFrame) -> DataFrame:
    """For each prefix (a, b), the SHA-256 of its conversations' ids in ascending order, joined by commas.

    Ids are read one after another in order, so a prefix at which very many end needs no more memory.
    """
    def digest(batches):
        key, state = None, None
        for batch in batches:
            out = []
            for a, b, conv in zip(*(batch[c].to_pylist() for c in ("a", "b", "conv_id"))):
                if (a, b) == key:
                    state.update(b",%d" % conv)
                    continue
                if key:
                    out.append((*key, state.hexdigest()))
                key, state = (a, b), hashlib.sha256(b"%d" % conv)
            yield _digest_rows(out)
        if key:
            yield _digest_rows([(*key, state.hexdigest())])

    return (ends.select("a", "b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
            .mapInArrow(digest, "a long, b long, ends_sha256 string"))


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())], ["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_slots: int = MOST_SLOTS) -> DataFrame:
    """The nodes of the trie of all conversations.

    turns has conv_id, turn, role and text; conversations, if given, has the conv_id of
    every conversation, also of those without a turn. Turns are ordered by `turn`, null
    first, equal ones by a hash of their content; repeated rows are turns of their own.
    Null role or text is empty; rows without conv_id are left out. Whole texts count,
    however long. Without conversations there is no node; other columns are ignored.

    Returns for each node: conv_id, the smallest conversation that has it (its last text is
    that conversation's turn number `depth`), depth (0 for the root), parent_conv_id (null
    for the root), n_convs, n_children, n_leaves (of its subtree, itself included),
    saved_chars (over its subtree, the characters of each node's last text times the
    conversations but one that share it) and ends_sha256, a digest of the
    conversations that end there.
    """
    checkpoint_root(turns.sparkSession)
    ids = turns.select("conv_id")
    paths = turn_paths(turns, ids if conversations is None else ids.union(conversations.select("conv_id"))).checkpoint()
    rows = screen(paths, most_slots)
    shared = rows.where("own = 0")

    exact = shared.groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"),
                                         F.max("n_chars").alias("n_chars"), F.count_if("last").alias("n_ends"))
    # What each node adds to itself and all above it, at its place in its own conversation.
    added = exact.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"), (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"), F.lit(1).alias("node"))
    chain = rows.where("own = 1").select("conv_id", "depth", F.lit(0).cast("long").alias("saved"), F.lit(1).cast("long").alias("leaf"), F.lit(1).alias("node"))
    path = shared.select("conv_id", "depth", "a", "b", "up_a", "up_b", "last").withColumn("node", F.lit(0))
    deep_first = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = deep_first.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = (path.unionByName(added.union(chain), allowMissingColumns=True)
              .withColumn("saved", F.sum("saved").over(below)).withColumn("leaf", F.sum("leaf").over(below))
              .withColumn("child", F.sum("node").over(deep_first.rangeBetween(-1, -1))).where("a is not null"))
    nodes = summed.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"), F.count("*").alias("n_convs"),
        F.coalesce(F.sum("child"), F.lit(0)).alias("n_children"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_chars"))
    nodes = nodes.join(_end_digests(shared.where("last")), ["a", "b"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(EMPTY))).checkpoint()

    single = F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(EMPTY)
    tails = rows.where("own > 0").select(
        "own", "up_a", "up_b", "conv_id", "depth", F.lit(1).cast("long").alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_chars"), single.alias("ends_sha256"))
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]
    root = nodes.where("depth = 0").first()
    # The parent is looked up where it may belong to another conversation. Most have the root, which needs no join.
    known = F.when(F.col("depth") > 0, F.lit(root.conv_id if root else None)).cast("long")
    open_ended = nodes.drop("a", "b").withColumn("own", F.lit(0)).unionByName(tails.where("own = 1"))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return (open_ended.where("depth <= 1").withColumn("parent_conv_id", known).select(names)
            .union(open_ended.where("depth > 1").join(parents, ["up_a", "up_b"]).select(names))
            .union(tails.where("own = 2").withColumn("parent_conv_id", F.col("conv_id")).select(names)))
