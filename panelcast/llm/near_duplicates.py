"""Groups of near-duplicate documents: an exact Jaccard join of word shingles.

Two sets that overlap enough share one of the first shingles of each, when all
sets are put in one order. Rare shingles come first in that order, so a phrase
that many documents quote is hardly ever compared. Documents with equal first
shingles and equal set size form a group; pairs of groups are filtered by size
and position, and what passes is expanded to its members and verified on their
whole sets.

Only the components of the links are asked for, so links inside a component
already found need no check. First each group is verified against a few others,
which gathers most near copies. What may still link two components is then
looked for around leaders: of the groups that have a first shingle in common, one leads, and
all groups that follow it for some shingle gather there. Where few gather, the shingles that
any two have in common are counted, and most pairs turn out too different. Where many gather, as around
variants of one template, pairs aren't listed at all: the members' whole sets are compared in
blocks of a bounded size. So a group of copies costs a few rows for each copy, not one for each
pair, and no link between two components is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.components import components
from panelcast.llm.tables import has, slot_counts, slots_seen
from panelcast.llm.words import blocks, mix, window_starts, windows, words_of
from panelcast.sources.stages import checkpoint_root, shuffles_released

#: Hashed counts that put rare shingles first: 2 MB.
ORDER_SLOTS = 1 << 18
#: Hashed set of the documents whose whole sets are compared: 8 MB.
WANTED_SLOTS = 1 << 26
#: A shingle proposes so many of its groups to the others, and each group is verified against the best few.
DRAWS, TRIED = 6, 3
#: Groups around a leader whose pairs are listed, at most, and pairs of members that two groups expand to.
FEW_GROUPS, FEW_PAIRS = 32, 16
#: Shingles of a block of sets that one task compares with another block: 16 MB.
BLOCK_SHINGLES = 1 << 21


def _shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each shingle; a text of fewer than n words is one shingle."""
    words = words_of(texts, fold_case=True)
    hashes, sizes = words.hashes(), np.diff(words.bounds)
    at = np.flatnonzero(window_starts(words.bounds, n))
    text, found = [words.text_of_word()[at]], [windows(hashes, n)[at]]
    for k in range(1, n):
        short = np.flatnonzero(sizes == k)
        if len(short):
            text.append(short)
            found.append(windows(hashes, k)[words.bounds[short]] + np.uint64(k))
    return np.concatenate(text), np.concatenate(found)


def _sets(texts: pa.Array, n: int, level: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct shingles in the common order: how frequent (11 bits), then a hash (52 bits)."""
    text, found = _shingles(texts, n)
    tokens = ((level[found % np.uint64(len(level))] << np.uint64(52)) | (found >> np.uint64(12))).view(np.int64)
    order = np.argsort(text, kind="stable")
    return [np.unique(x) for x in np.split(tokens[order], np.searchsorted(text[order], np.arange(1, len(texts))))]


def _digest(values: np.ndarray, more: int = 0) -> int:
    """A hash of a set and a number, in the range of a long."""
    total = mix(values.view(np.uint64)).sum(dtype=np.uint64)
    return int(mix(mix(np.array([total], np.uint64)) + np.uint64(more)).view(np.int64)[0])


def _prefix(tokens: np.ndarray, percent: int) -> np.ndarray:
    return tokens[:len(tokens) - -(-percent * len(tokens) // 100) + 1]


def _possible(percent: int):
    """Whether two sets can be similar enough, by their sizes and the first shingles they have in common.

    Common shingles beyond the shorter list of first shingles are at most what
    follows that list in its set.
    """
    rest = lambda size: F.floor((percent * F.col(size) + 99) / 100) - 1
    most = F.col("common") + F.greatest(rest("size_a"), rest("size_b"))
    return (100 + percent) * most >= percent * (F.col("size_a") + F.col("size_b"))


def _close(percent: int):
    return 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")


def similar_components(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of `percent` or more.

    Takes doc_id and text; returns doc_id, n_shingles and component_id (the
    smallest doc_id reachable by links), one row for each input row. A-Z count
    as a-z. A text of fewer words than a shingle is one shingle; a null text or
    one without words has none and links with nothing. Rows that share a doc_id
    are separate documents. A document without an id gets the smallest id of
    its component, or null. Equal sets are told by a 64-bit hash.
    """
    with shuffles_released(documents.sparkSession):
        described, found = _linked(documents, shingle, percent)
    rows = described.join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def _linked(documents: DataFrame, shingle: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The documents with their sets' hashes (doc_id, n_shingles, node), and the component of each linked set (node, root)."""
    checkpoint_root(documents.sparkSession)
    share = documents.sparkSession.sparkContext.broadcast
    texts = documents.select("text")

    def slots(batches):
        for batch in blocks(batches):
            yield (_shingles(batch["text"], shingle)[1] % np.uint64(ORDER_SLOTS)).astype(np.int64)

    level = share((8 * np.log2(1 + slot_counts(texts, slots, ORDER_SLOTS))).astype(np.uint64))

    def describe(batches):
        for batch in blocks(batches):
            sets = _sets(batch["text"], shingle, level.value)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(x) for x in sets], pa.int64()),
                pa.array([_digest(x) if len(x) else None for x in sets], pa.int64()),
                pa.array([_digest(_prefix(x, percent), len(x)) if len(x) else None for x in sets], pa.int64())],
                ["doc_id", "n_shingles", "node", "group"])

    described = documents.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, node long, group long").checkpoint()
    members = described.where("node is not null").select("node", "group", F.col("n_shingles").alias("size")).distinct()

    def first_shingles(batches):
        for batch in blocks(batches):
            found = {}
            for x in _sets(batch["text"], shingle, level.value):
                if len(x):
                    first = _prefix(x, percent)
                    found[_digest(first, len(x))] = first, len(x)
            if found:
                sizes = [len(x) for x, _ in found.values()]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([x for x, _ in found.values()])), pa.array(np.repeat(np.array(list(found), np.int64), sizes)),
                    pa.array(np.repeat([n for _, n in found.values()], sizes), pa.int32())], ["token", "group", "size"])

    of_token = Window.partitionBy("token")
    shared = (texts.mapInArrow(first_shingles, "token long, group long, size int")
              .withColumn("low", F.min("group").over(of_token)).withColumn("high", F.max("group").over(of_token))
              .where("low != high").select("token", "group", "size").distinct().checkpoint())
    leaders = members.groupBy("group").agg(F.min("node").alias("leader"))
    pairs = members.join(leaders, "group").where("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    sets = lambda nodes: _whole_sets(texts, nodes, shingle, level)
    links = _compared(sets, pairs.union(_partners(shared, leaders, percent))).where(_alike(percent)).select("a", "b")
    found = components(links)
    members = members.join(found, "node", "left").withColumn("root", F.coalesce("root", "node")).checkpoint()

    listed, gathered = _candidates(shared, members, percent)
    gathered = _in_blocks(gathered)
    whole = sets(listed.select(F.explode(F.array("a", "b")).alias("node")).union(gathered.select("node"))).checkpoint()
    links = _compared(lambda _: whole, listed).where(_alike(percent)).select("a", "b").union(_links_in_blocks(whole, gathered, percent))
    found = components(links.union(found.select("node", "root")))
    return described, found


def _partners(shared: DataFrame, leaders: DataFrame, percent: int) -> DataFrame:
    """For each group, the leaders of a few groups that share many first shingles with it.

    A shingle proposes some of its groups, drawn by hashes, to all others.
    """
    entries = shared.join(leaders, "group")
    draws = [F.min(F.struct(F.xxhash64("group", F.lit(i)), "leader", "size")) for i in range(DRAWS)]
    drawn = entries.groupBy("token").agg(F.array_distinct(F.array(*draws)).alias("drawn"))
    best = Window.partitionBy("a").orderBy(F.desc("common"), "b")
    return (entries.join(drawn, "token").withColumn("drawn", F.explode("drawn")).where("leader != drawn.leader")
            .select(F.col("leader").alias("a"), F.col("drawn.leader").alias("b"), F.col("size").alias("size_a"), F.col("drawn.size").alias("size_b"))
            .where(_close(percent)).groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("common")).where(_possible(percent))
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= TRIED).select("a", "b"))


def _bands(percent: int):
    """Two bands of size, the set's own and the next. Sets that are similar enough by size meet in one that is either's own."""
    band = F.floor(F.log("size") / float(np.log(101 / percent)))
    return F.explode(F.array(F.struct(band.alias("band"), F.lit(True).alias("own")), F.struct((band + 1).alias("band"), F.lit(False).alias("own"))))


def _candidates(shared: DataFrame, members: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """What may link two components: pairs of sets (a, b), and sets that gather at a place (place, node, size, root)."""
    groups = members.groupBy("group").agg(F.min("root").alias("first"), F.max("root").alias("last"), F.count("*").alias("n")).checkpoint()
    entries = shared.join(groups, "group")
    tokens = (entries.groupBy("token").agg(F.min("first").alias("least"), F.max("last").alias("most"), F.min(F.struct(F.xxhash64("group"), "group"))["group"].alias("leader"))
              .where("least != most").select("token", "leader"))
    entries = (entries.select("token", "group", "size").join(tokens, "token").withColumn("b", _bands(percent))
               .select("leader", "b.band", "b.own", "token", "group", "size").checkpoint())
    place = ["leader", "band"]
    around = entries.select(*place, "group").distinct()
    many = around.groupBy(*place).count().withColumn("many", F.col("count") > FEW_GROUPS).drop("count").checkpoint()

    few = entries.join(many.where("not many"), place)
    side = lambda x: few.select("token", "band", F.col("group").alias(x), F.col("size").alias(f"size_{x}"), F.col("own").alias(f"own_{x}"))
    pairs = (side("a").join(side("b"), ["token", "band"]).where("a < b and (own_a or own_b)").where(_close(percent))
             .groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("common")).where(_possible(percent)))
    count = lambda x: groups.select(F.col("group").alias(x), F.col("n").alias(f"n_{x}"))
    pairs = (pairs.join(count("a"), "a").join(count("b"), "b")
             .select("a", "b", (F.col("n_a") * F.col("n_b") <= FEW_PAIRS).alias("few")).checkpoint())
    of = lambda x: members.select(F.col("group").alias(x), F.col("node").alias(f"node_{x}"), F.col("root").alias(f"root_{x}"))
    listed = (pairs.where("few").join(of("a"), "a").join(of("b"), "b").where("root_a != root_b")
              .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")))

    gathered = (around.join(many.where("many"), place).select(F.xxhash64(*place).alias("place"), "group")
                .union(pairs.where("not few").select(F.xxhash64("a", "b").alias("place"), F.explode(F.array("a", "b")).alias("group")))
                .union(groups.where("first != last").select(F.xxhash64("group", F.lit("own")), "group")))
    return listed, gathered.join(members, "group").select("place", "node", "size", "root")


def _whole_sets(texts: DataFrame, nodes: DataFrame, shingle: int, level) -> DataFrame:
    """The whole sets (node, tokens) of at least the given nodes, each once."""
    def slots(batches):
        for batch in batches:
            yield np.asarray(batch["node"]).view(np.uint64) % np.uint64(WANTED_SLOTS)

    wanted = texts.sparkSession.sparkContext.broadcast(slots_seen(nodes.select("node"), slots, WANTED_SLOTS, 1))

    def whole(batches):
        for batch in blocks(batches):
            found = {_digest(x): x for x in _sets(batch["text"], shingle, level.value) if len(x)}
            keep = has(wanted.value, (np.array(list(found), np.int64).view(np.uint64) % np.uint64(WANTED_SLOTS)).astype(np.int64))
            found = {k: x for (k, x), kept in zip(found.items(), keep) if kept}
            if found:
                yield pa.RecordBatch.from_pydict({"node": pa.array(list(found), pa.int64()), "tokens": pa.array(list(found.values()), pa.list_(pa.int64()))})

    return texts.mapInArrow(whole, "node long, tokens array<long>").dropDuplicates(["node"])


def _compared(sets, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) with the sizes of their whole sets and of what these have in common."""
    pairs = pairs.distinct().checkpoint()
    found = sets(pairs.select(F.explode(F.array("a", "b")).alias("node")))
    side = lambda x: found.select(F.col("node").alias(x), F.col("tokens").alias(f"tokens_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        *pairs.columns, F.size("tokens_a").alias("size_a"), F.size("tokens_b").alias("size_b"),
        F.size(F.array_intersect("tokens_a", "tokens_b")).alias("common"))


def _alike(percent):
    return (100 + percent) * F.col("common") >= percent * (F.col("size_a") + F.col("size_b"))


def _in_blocks(gathered: DataFrame) -> DataFrame:
    """Deal each place's sets into blocks (place, part, block, node, root, asks, held).

    A link between components has an end outside the place's largest one, so only the sets outside it
    ask, and all are held. Both sides are cut, so a task gets two blocks however many sets gather.
    """
    gathered = gathered.distinct().checkpoint()
    roots = gathered.groupBy("place", "root").agg(F.sum("size").alias("weight"))
    places = roots.groupBy("place").agg(F.count("*").alias("n"), F.max(F.struct("weight", "root"))["root"].alias("largest"),
                                        F.sum("weight").alias("held"), (F.sum("weight") - F.max("weight")).alias("asked")).where("n > 1")
    cut = lambda total: F.ceil(F.col(total) / BLOCK_SHINGLES).cast("int")
    rows = gathered.join(places.select("place", "largest", cut("asked").alias("parts"), cut("held").alias("blocks")), "place")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    one = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    key = ["place", "part", "block"]
    held = rows.select("place", each("parts").alias("part"), one("blocks").alias("block"), "node", "root", F.lit(False).alias("asks"), F.lit(True).alias("held"))
    asks = rows.where("root != largest").select("place", one("parts").alias("part"), each("blocks").alias("block"), "node", "root", F.lit(True), F.lit(False))
    return held.union(asks).groupBy(*key, "node", "root").agg(F.max("asks").alias("asks"), F.max("held").alias("held")).checkpoint()


def _links_in_blocks(whole: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the components in each pair of blocks."""
    def compare(rows: pa.Table) -> pa.Table:
        found = rows["tokens"].combine_chunks()
        sizes = np.asarray(found.value_lengths()).astype(np.int64)
        bounds = np.append(0, np.cumsum(sizes))
        tokens, held = np.asarray(found.flatten()), rows["held"].to_numpy()
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.flatnonzero(held[owner])
        order = order[np.argsort(tokens[order], kind="stable")]
        known, owner = tokens[order], owner[order]
        nodes, root, links = rows["node"].to_numpy(), rows["root"].to_numpy().copy(), []
        for i in np.flatnonzero(rows["asks"].to_numpy()).tolist():
            one = tokens[bounds[i]:bounds[i + 1]]
            first = np.searchsorted(known, one)
            count = np.searchsorted(known, one, "right") - first
            at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            common = np.bincount(owner[at], minlength=len(sizes))
            for j in np.flatnonzero(held & (root != root[i]) & ((100 + percent) * common >= percent * (sizes + len(one)))).tolist():
                if root[j] != root[i]:
                    links.append((nodes[i], nodes[j]))
                    root[root == root[j]] = root[i]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return rows.join(whole, "node").groupBy("place", "part", "block").applyInArrow(compare, "a long, b long")
