"""Relational building blocks whose Spark spelling differs from the obvious one.

Each helper exists because the plain Spark call has different semantics from
the panel rules: null keys must match, a "first" needs a declared order,
a membership test must not turn null into null, and a nearest match must keep
ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.sources.stages import checkpoint_root


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left",
                   ) -> DataFrame:
    """Equi-join on ``keys`` where null matches null; one copy of the keys is kept.

    ``<=>`` on every key is still planned as a hash or sort-merge join. For a
    full join the output keys are the non-null side's keys.
    """
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c)
                       for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    if how in ("full", "outer", "full_outer"):
        rest = [c for c in out.columns if c not in keys and not c.startswith("__r_")]
        return out.select(*[F.coalesce(left[k], r[f"__r_{k}"]).alias(k) for k in keys], *rest)
    return out.drop(*[f"__r_{k}" for k in keys])


def first_non_null(c: str, order: Column | None = None, alias: str | None = None) -> Column:
    """Aggregate: one non-null value of ``c`` per group.

    With ``order``, the value at the smallest order among non-null rows;
    without, the smallest value. Both are deterministic and combine
    map-side, so a skewed group never reaches one task in full.
    """
    x = F.col(c)
    agg = F.min(x) if order is None else F.min_by(x, F.when(x.isNotNull(), order))
    return agg.alias(alias or c)


def _nearest_values(values: DataFrame, by: Sequence[str], on: str) -> DataFrame:
    """Add ``__below`` and ``__above`` to distinct values: the next ones on either side that have donors.

    The values are range-partitioned, so a large group spans several tasks. Inside a partition a
    window finds the neighbours; at its borders they come from one row per partition and group.
    """
    n = max(int(values.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = (values.repartitionByRange(n, *by, on).withColumn("__part", F.spark_partition_id())
              .withColumn("__dv", F.when(F.col("__n") > 0, F.col(on))).checkpoint())
    inside = Window.partitionBy("__part", *by).orderBy(on)
    local = (ranged.withColumn("__below", F.last("__dv", True).over(inside.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("__above", F.first("__dv", True).over(inside.rowsBetween(1, Window.unboundedFollowing))))
    ends = ranged.groupBy("__part", *by).agg(F.min("__dv").alias("__lo"), F.max("__dv").alias("__hi"))
    across = Window.partitionBy(*by).orderBy("__part")
    ends = ends.select("__part", *by,
                       F.last("__hi", True).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("__before"),
                       F.first("__lo", True).over(across.rowsBetween(1, Window.unboundedFollowing)).alias("__after"))
    return join_null_safe(local, ends, ["__part", *by], "inner").select(
        *by, on, "__n", F.coalesce("__below", "__before").alias("__below"), F.coalesce("__above", "__after").alias("__above"))


def join_nearest(targets: DataFrame, donors: DataFrame, by: Sequence[str], on: str, donor_cols: Sequence[str],
                 leave_out: bool = False) -> DataFrame:
    """For each target row, every donor of the same ``by`` group nearest in ``on``.

    Ties at the same smallest gap are all kept, whether they lie on one side or on both. No target
    is paired with every donor: the distinct values of ``on`` are put in order, each finds its neighbours
    there, and the donors with those values are fetched by an equi-join. Both inputs are written
    first, so the values joined on are the same ones.

    With ``leave_out``, every target is a donor itself and gets the nearest others: those that
    differ in ``donor_cols``. Returns the target columns plus ``donor_cols`` (renamed
    ``donor_<c>``) and ``donor_<on>``. A null ``on`` has no match.
    """
    checkpoint_root(targets.sparkSession)
    t = targets.where(F.col(on).isNotNull()).checkpoint()
    d = donors.where(F.col(on).isNotNull()).select(*by, on, *[c for c in donor_cols if c not in by]).distinct().checkpoint()
    values = (t.select(*by, on).withColumn("__n", F.lit(0)).unionByName(d.select(*by, on).withColumn("__n", F.lit(1)))
              .groupBy(*by, on).agg(F.sum("__n").alias("__n")))
    below, above, v = F.col("__below"), F.col("__above"), F.col(on)
    best = F.least(v - below, above - v)
    sides = F.array_compact(F.array(F.when(v - below == best, below), F.when(above - v == best, above)))
    near = _nearest_values(values, by, on).select(
        *by, on, F.explode(F.when(F.col("__n") > int(leave_out), F.array(v)).otherwise(sides)).alias("__dv"))
    held = d.select(*by, F.col(on).alias("__dv"), *[F.col(c).alias(f"donor_{c}") for c in donor_cols],
                    F.col(on).alias(f"donor_{on}"))
    out = t.join(near, [*by, on]).join(held, [*by, "__dv"]).select(*targets.columns, *held.columns[len(by) + 1:])
    if leave_out:
        out = out.where(~F.struct(*donor_cols).eqNullSafe(F.struct(*[F.col(f"donor_{c}").alias(c) for c in donor_cols])))
    return out
