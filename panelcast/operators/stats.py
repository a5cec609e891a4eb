"""Statistics whose Spark spelling needs care.

* Percentiles are exact and interpolated between order statistics (the
  common "type 7" definition). Spark's ``percentile`` merges one counter per
  distinct value into a single task, so it is used only while the number of
  distinct values is below a bound; past it, the order statistics are found
  by a range-partitioned pass (see ``exact_percentiles``).
  ``percentile_approx`` is the opt-in approximate variant.
* The interquartile mean and the outlier replacement need whole-table
  statistics on every row. The statistics are one row; they are fetched as
  scalars and applied as literals, never through an unpartitioned window.
* Rank correlation uses average ranks for ties and is null for a group with
  a missing or a constant side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.relational import join_null_safe
from panelcast.sources.stages import checkpoint_root

def _value_counts(df: DataFrame, c: str, weight: str | None) -> DataFrame:
    """Distinct non-null values with their total frequency (null or non-positive
    frequencies are skipped). Combined map-side, so a value repeated in a large
    share of the rows becomes one row early."""
    w = F.col(weight).cast("long") if weight is not None else F.lit(1).cast("long")
    return (df.select(F.col(c).cast("double").alias("v"), w.alias("w"))
            .where(F.col("v").isNotNull() & F.col("w").isNotNull() & (F.col("w") > 0))
            .groupBy("v").agg(F.sum("w").alias("w")))


def _interpolate(total: int, probs: Sequence[float], value_at) -> list[float]:
    out = []
    for p in probs:
        pos = (total - 1) * float(p)
        lo, hi = math.floor(pos), math.ceil(pos)
        a = value_at(lo)
        if lo == hi:
            out.append(a)
            continue
        b = value_at(hi)
        out.append(a if a == b else (hi - pos) * a + (pos - lo) * b)
    return out


def exact_percentiles(df: DataFrame, c: str, probs: Sequence[float], weight: str | None = None) -> list[float | None]:
    """Interpolated percentiles of ``c`` (nulls skipped), optionally frequency-weighted.

    The value counts are range-partitioned on the value and written to the
    checkpoint folder (so every later pass sees the same partitions, even
    after a lost executor). One total per partition gives each partition's
    offset in the global order; only the partitions holding a wanted rank are
    then sorted with a running sum, and only the rows at those ranks reach the
    driver.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    vals = _value_counts(df, c, weight)
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = vals.repartitionByRange(n, "v").withColumn("part", F.spark_partition_id()).checkpoint()
    totals = sorted((r["part"], int(r["w"])) for r in
                    ranged.groupBy("part").agg(F.sum("w").alias("w")).collect())
    total = sum(t for _, t in totals)
    if total == 0:
        return [None] * len(probs)
    offsets, acc = {}, 0
    for part, t in totals:
        offsets[part] = (acc, acc + t)
        acc += t
    ranks = sorted({r for p in probs for r in (math.floor((total - 1) * p), math.ceil((total - 1) * p))})
    parts = sorted({part for r in ranks for part, (a, b) in offsets.items() if a <= r < b})
    start = F.create_map(*[x for part in parts
                           for x in (F.lit(part), F.lit(offsets[part][0]).cast("long"))])
    run = Window.partitionBy("part").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.element_at(start, F.col("part")) + F.sum("w").over(run)
    sel = (ranged.where(F.col("part").isin(parts))
           .select("v", (end - F.col("w")).alias("first"), end.alias("end")))
    hit = None
    for r in ranks:
        c = (F.col("first") <= r) & (F.col("end") > r)
        hit = c if hit is None else hit | c
    rows = sel.where(hit).collect()

    def value_at(r: int) -> float:
        return next(x["v"] for x in rows if x["first"] <= r < x["end"])

    return _interpolate(total, probs, value_at)


def approx_percentiles(df: DataFrame, c: str, probs: Sequence[float], accuracy: int = 10000,
                       ) -> list[float | None]:
    """Percentiles within a rank error of ``1 / accuracy`` of the row count."""
    row = df.agg(F.percentile_approx(F.col(c), [float(p) for p in probs], accuracy).alias("q")).first()
    q = row["q"] if row is not None else None
    return list(q) if q is not None else [None] * len(probs)


def average_ranks(df: DataFrame, keys: Sequence[str], c: str, out: str) -> DataFrame:
    """Mid-rank of every distinct ``c`` within its ``keys`` group, split across tasks.

    Equal values are counted first (map-side combined). The counts are
    range-partitioned on (keys, c) and written to the checkpoint folder, so a
    large group spans several partitions. A group's offset in a partition is
    the sum of its counts in earlier partitions (one row per partition and
    group), and the running count inside a partition gives the rest:
    ``rank = values below + (ties + 1) / 2``. Returns ``keys``, ``c``, ``out``.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    counts = df.groupBy(*keys, c).agg(F.count(F.lit(1)).alias("__n"))
    ranged = (counts.repartitionByRange(n, *keys, c)
              .withColumn("__part", F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("__part", *keys).agg(F.sum("__n").alias("__t"))
               .select("__part", *keys, F.coalesce(F.sum("__t").over(earlier), F.lit(0)).alias("__off")))
    running = Window.partitionBy("__part", *keys).orderBy(c) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("__cum", F.sum("__n").over(running))
    j = join_null_safe(local, offsets, ["__part", *keys], "inner")
    below = F.col("__off") + F.col("__cum") - F.col("__n")
    return j.select(*keys, c, (below + (F.col("__n") + 1) / 2.0).alias(out))


def pearson(x: str, y: str) -> Column:
    """Aggregate: Pearson correlation, null for a constant side instead of an error."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def group_spearman(df: DataFrame, keys: Sequence[str], x: str, y: str, out: str = "spearman",
                   ) -> DataFrame:
    """Rank correlation of ``x`` and ``y`` per group.

    A group with any null ``x`` or ``y`` gets null, so only complete groups are
    ranked; ranks come from ``average_ranks``, so a large group is ranked by
    several tasks.
    """
    nulls = F.sum(F.when(F.col(x).isNull() | F.col(y).isNull(), 1).otherwise(0))
    groups = df.groupBy(*keys).agg(nulls.alias("__nulls"))
    complete = groups.where(F.col("__nulls") == 0).select(*keys)
    # Written once: ranks are joined back by value, and a sum computed again may differ in its last bit.
    checkpoint_root(df.sparkSession)
    rows = join_null_safe(df.select(*keys, x, y), complete, list(keys), "left_semi").checkpoint()
    rx = average_ranks(rows, keys, x, "__rx")
    ry = average_ranks(rows, keys, y, "__ry")
    ranked = join_null_safe(join_null_safe(rows, rx, [*keys, x], "inner"), ry, [*keys, y], "inner")
    rho = ranked.groupBy(*keys).agg(pearson("__rx", "__ry").alias(out))
    return join_null_safe(groups.select(*keys), rho, list(keys), "left")
