"""Exact k-nearest-neighbour search between two sets of feature vectors.

Pairing every target with every donor grows with their product. Instead the donors are
indexed by a few of them, the pivots, and the search stays exact:

* Every donor belongs to its nearest pivot, at a known distance. Pivots are drawn by hash, so
  dense regions get more of them and clusters have similar sizes, however skewed the data.
* A target's distances to the pivots bound its distance to every donor: by the triangle
  inequality, ``|d(t, c) - d(f, c)| <= d(t, f)``.
* The donors of a target's nearest pivot give an upper bound of its k-th distance. A second pass
  reads only clusters that may hold a nearer donor. Donors at or below the k-th distance are
  all among these, ties included.
* Inside a cluster, matrix products tell which donors may be within the bound. A target takes
  at most ``k`` of them along, so facilities that sell nearly the same don't multiply the rows.
* Donors with identical vectors are equally far from every target, so only
  the ``k`` smallest ids of such a group can ever be chosen. Copies are cut to
  those ids first, in two salted steps, so a group of copies holding a large
  share of all donors never lands in one task.

Ties in distance are broken by the smaller donor id. Distances are compared
after rounding to ``digits`` decimals so that equal distances computed in a
different summation order still tie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.sources.stages import checkpoint_root

#: Pivots of a group, at most; smaller groups have the square root of their donors.
PIVOTS = 256
#: Rows of each side that one task compares, at most about, and pairs that it holds at once (2 MB).
PART_ROWS, BLOCK_PAIRS = 1 << 16, 1 << 18
#: Relative error of a matrix product, for each number of a vector.
ROUNDING = 1e-15


def _dedupe_copies(donors: DataFrame, by: list[str], k: int, salts: int = 64) -> DataFrame:
    salt = F.abs(F.xxhash64("donor_id")) % salts
    w1 = Window.partitionBy(*by, "vec", "__salt").orderBy("donor_id")
    w2 = Window.partitionBy(*by, "vec").orderBy("donor_id")
    step1 = (donors.withColumn("__salt", salt)
             .withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k))
    return (step1.withColumn("__r", F.row_number().over(w2)).where(F.col("__r") <= k)
            .drop("__salt", "__r"))


def _pivots(donors: DataFrame, by: list[str]) -> dict[tuple, np.ndarray]:
    """Each group's pivots, a bounded number of vectors."""
    sizes = donors.groupBy(*by).agg(F.least(F.lit(PIVOTS), F.ceil(F.sqrt(F.count(F.lit(1))))).alias("__most"))
    drawn = Window.partitionBy(*by).orderBy(F.xxhash64("donor_id"), "donor_id")
    chosen = donors.withColumn("__r", F.row_number().over(drawn)).where(F.col("__r") <= PIVOTS)
    rows = (chosen.join(sizes, by).where(F.col("__r") <= F.col("__most"))
            .groupBy(*by).agg(F.collect_list("vec").alias("pivots")).collect())
    return {tuple(r[c] for c in by): np.array(r["pivots"], dtype=float) for r in rows}


def _dealt(df: DataFrame, key: list[str]) -> DataFrame:
    """Deal rows by key to as many tasks as a shuffle has: few rows take long here, so tasks aren't merged by their size."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key)


def _vectors(rows: pa.Table, name: str) -> np.ndarray:
    found = rows[name].combine_chunks()
    size = len(found[0]) if len(found) else 0
    return found.flatten().to_numpy(zero_copy_only=False).reshape(len(found), size)


def _from_pivots(df: DataFrame, by: list[str], name: str, pivots: dict[tuple, np.ndarray]) -> DataFrame:
    """Add the distances to the group's pivots (``far``), the nearest one (``cluster``) and its distance (``away``)."""
    rows = df.select(*by, name, "vec")
    out = T.StructType([*rows.schema, T.StructField("far", T.ArrayType(T.DoubleType())),
                        T.StructField("cluster", T.IntegerType()), T.StructField("away", T.DoubleType())])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(*(batch[c].to_pylist() for c in by)))
            for key in dict.fromkeys(keys):
                if key not in pivots:
                    continue
                part = pa.Table.from_batches([batch]).filter(pa.array([k == key for k in keys]))
                vectors, centres = _vectors(part, "vec"), pivots[key]
                total = np.zeros((len(vectors), len(centres)))
                for m in range(vectors.shape[1]):
                    total += (vectors[:, m, None] - centres[None, :, m]) ** 2
                far = np.sqrt(total)
                nearest = far.argmin(axis=1)
                lists = pa.ListArray.from_arrays(np.arange(len(far) + 1, dtype=np.int32) * len(centres), far.ravel())
                part = (part.append_column("far", lists).append_column("cluster", pa.array(nearest.astype(np.int32)))
                        .append_column("away", pa.array(far[np.arange(len(far)), nearest])))
                yield from part.combine_chunks().to_batches()

    return _dealt(rows, [name]).mapInArrow(measure, out)


def _rounded(x: np.ndarray, digits: int) -> np.ndarray:
    """Round to decimals; numbers too large to have any stay as they are."""
    return np.where(x * 10.0 ** digits < 2.0 ** 52, np.round(x, digits), x)


def _nearest_rows(targets: np.ndarray, donors: np.ndarray, bound: np.ndarray, k: int, digits: int,
                  ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each target's ``k`` nearest donors here that are within its bound, with their distance.

    Donors come in the order that breaks ties. Matrix products tell which pairs may be near, with
    room for their rounding; only these are measured.
    """
    slack, room = 2 * 10.0 ** -digits, ROUNDING * (1 + targets.shape[1])
    aa, bb = (targets * targets).sum(axis=1), (donors * donors).sum(axis=1)
    turned, least, spread = -2 * donors.T, bb * (1 - room), 2 * room * bb
    step = max(1, BLOCK_PAIRS // len(donors))
    for i in range(0, len(targets), step):
        part, limit, own = targets[i:i + step], bound[i:i + step], aa[i:i + step]
        low = part @ turned
        low += least
        most = limit * limit - own * (1 - room)
        near = ~(low > most[:, None])
        many = np.flatnonzero(np.count_nonzero(near, axis=1) > k)
        if len(many):
            high = np.partition(low[many] + spread, k - 1, axis=1)[:, k - 1] + own[many] * (1 + room)
            tight = (np.sqrt(np.maximum(high, 0)) + slack) ** 2 - own[many] * (1 - room)
            near[many] &= ~(low[many] > tight[:, None])
        # Whole targets at a time, so that the nearest are chosen among all of a target's pairs.
        ends = np.cumsum(np.count_nonzero(near, axis=1))
        first = 0
        while first < len(part):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + BLOCK_PAIRS // 8, side="right")))
            one, other = np.nonzero(near[first:last])
            one += first
            apart = part[one] - donors[other]
            total = np.zeros(len(one))
            for m in range(apart.shape[1]):
                total += apart[:, m] ** 2
            found = np.sqrt(total)
            keep = ~(found > limit[one])
            one, other, found = one[keep], other[keep], _rounded(found[keep], digits)
            order = np.lexsort((other, found, one))
            one = one[order]
            best = np.arange(len(one)) - np.searchsorted(one, one) < k
            yield one[best] + i, other[order][best], found[order][best]
            first = last


def _near_pairs(targets: DataFrame, donors: DataFrame, by: list[str], k: int, digits: int) -> DataFrame:
    """Each target's ``k`` nearest donors in its ``by`` group and cluster that are within its bound.

    Both sides of a cluster are cut into parts of a bounded size, and a task gets one part of each;
    a target may have ``k`` rows from every part.
    """
    key = [*by, "cluster"]
    parts = lambda df, name: df.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias(name))
    sizes = F.broadcast(parts(targets, "tparts").join(parts(donors, "dparts"), key))
    own = lambda name, n: F.pmod(F.xxhash64(name), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    t = targets.join(sizes, key).select(*key, own("target_id", "tparts").alias("tpart"), each("dparts").alias("dpart"), "target_id", "vec", "bound")
    # Both sides may stem from one table; new names for the donors' columns tell them apart.
    d = donors.join(sizes, key).select(*(F.col(c).alias(c) for c in key), each("tparts").alias("tpart"), own("donor_id", "dparts").alias("dpart"), "donor_id", "dvec")
    key = [*key, "tpart", "dpart"]
    out = T.StructType([*t.select(*by, "target_id").schema, *d.select("donor_id").schema, T.StructField("distance", T.DoubleType())])

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        names = [*by, "target_id"]
        right = right.sort_by("donor_id")
        near = _nearest_rows(_vectors(left, "vec"), _vectors(right, "dvec"), left["bound"].to_numpy(), k, digits) if len(left) and len(right) else ()
        found = [pa.table([*(left[c].take(pa.array(x)) for c in names), right["donor_id"].take(pa.array(y)), pa.array(apart)],
                          names=[*names, "donor_id", "distance"]) for x, y, apart in near]
        return pa.concat_tables(found) if found else pa.table(
            [*(left[c].slice(0, 0) for c in names), right["donor_id"].slice(0, 0), pa.array([], pa.float64())], names=[*names, "donor_id", "distance"])

    return _dealt(t, key).groupBy(*key).cogroup(_dealt(d, key).groupBy(*key)).applyInArrow(compare, out)


def candidate_pairs(targets: DataFrame, donors: DataFrame, by: list[str], k: int, digits: int = 9) -> DataFrame:
    """Pairs of a target and a donor that may be among its ``k`` nearest, with their distance."""
    checkpoint_root(targets.sparkSession)
    d = _dedupe_copies(donors.select(*by, "donor_id", "vec"), by, k).checkpoint()
    pivots = _pivots(d, by)
    d = _from_pivots(d, by, "donor_id", pivots).select(*by, "donor_id", F.col("vec").alias("dvec"), "cluster", "away").checkpoint()
    t = _from_pivots(targets, by, "target_id", pivots).drop("away").checkpoint()

    order = Window.partitionBy(*by, "target_id").orderBy("bound")
    infinite = F.lit(float("inf"))
    first = (_near_pairs(t.withColumn("bound", infinite), d, by, k, digits).select(*by, "target_id", F.col("distance").alias("bound"))
             .withColumn("__r", F.row_number().over(order)).where(F.col("__r") <= k).where(F.col("__r") == k).drop("__r"))
    clusters = d.groupBy(*by, "cluster").agg(F.min("away").alias("low"), F.max("away").alias("high"))
    clusters = clusters.groupBy(*by).agg(F.collect_list(F.struct("cluster", "low", "high")).alias("clusters"))
    # A little more than the bound, as distances are rounded.
    bound = F.coalesce("bound", infinite) * (1 + 1e-9) + 2 * 10.0 ** -digits
    t = t.join(first, [*by, "target_id"], "left").withColumn("bound", bound).join(F.broadcast(clusters), by)
    to = lambda c: F.get("far", c["cluster"])
    near = F.filter("clusters", lambda c: (to(c) - F.col("bound") <= c["high"]) & (to(c) + F.col("bound") >= c["low"]))
    t = t.select(*by, "target_id", "vec", "bound", F.transform(near, lambda c: c["cluster"]).alias("near")).checkpoint()
    return _near_pairs(t.withColumn("cluster", F.explode("near")), d, by, k, digits)


def knn(targets: DataFrame, donors: DataFrame, by: list[str], k: int, digits: int = 9) -> DataFrame:
    """The ``k`` nearest donors of every target within the same ``by`` group.

    ``targets`` has ``by``, ``target_id``, ``vec``; ``donors`` has ``by``,
    ``donor_id``, ``vec`` (arrays of equal length within a group).
    Returns ``by``, ``target_id``, ``rank`` (1 = nearest), ``donor_id``,
    ``distance``. A target gets fewer than ``k`` rows only when its group has
    fewer than ``k`` donors.
    """
    order = Window.partitionBy(*by, "target_id").orderBy("distance", "donor_id")
    return (candidate_pairs(targets, donors, by, k, digits)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(*by, "target_id", "rank", "donor_id", "distance"))


def sequential_weights(edges: DataFrame, by: list[str]) -> DataFrame:
    """Inverse-distance weights, each normalised against the ones before it.

    With ``r_i = 1 / (d_i + 1)`` in rank order,
    ``w_i = r_i / (sum_{j<i} w_j + sum_{j>=i} r_j)``. The recursion runs over
    each target's rank-sorted neighbour array, which holds at most ``k``
    entries.
    """
    e = edges.withColumn("r", 1.0 / (F.col("distance") + 1.0))
    suffix = Window.partitionBy(*by, "target_id").orderBy(F.col("rank").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    e = e.withColumn("r_rest", F.sum("r").over(suffix))
    arr = (e.groupBy(*by, "target_id")
           .agg(F.array_sort(F.collect_list(F.struct("rank", "donor_id", "distance", "r", "r_rest")))
                .alias("nb")))
    init = F.struct(F.lit(0.0).alias("sw"),
                    F.array().cast("array<double>").alias("ws"))

    def step(acc, x):
        wi = x["r"] / (acc["sw"] + x["r_rest"])
        return F.struct((acc["sw"] + wi).alias("sw"), F.array_append(acc["ws"], wi).alias("ws"))

    weighted = arr.withColumn("ws", F.aggregate("nb", init, step)["ws"])
    return (weighted.select(*by, "target_id", F.posexplode(F.arrays_zip("nb", "ws")).alias("i", "z"))
            .select(*by, "target_id", F.col("z.nb.rank").alias("rank"),
                    F.col("z.nb.donor_id").alias("donor_id"),
                    F.col("z.nb.distance").alias("distance"), F.col("z.ws").alias("weight")))


def normalized_weights(edges: DataFrame, by: list[str]) -> DataFrame:
    """Inverse-distance weights that sum to one per target."""
    r = 1.0 / (F.col("distance") + 1.0)
    w = Window.partitionBy(*by, "target_id")
    return edges.withColumn("weight", r / F.sum(r).over(w))
