"""Mixing of sources to target weights by hash thresholds.

Each document has a hash. A source takes its documents in the order of their
hashes until its target is met, but nothing is sorted: sizes are summed by hash
bucket, the bucket in which the target is met is summed again by finer buckets,
and only documents of that last bucket are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets of either level, as bits of the hash.
BITS = 12


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (3, 1, 2), percent: int = 150, most: int = 2) -> DataFrame:
    """What each source should give: source, source_size, target.

    Sources in order of code points, null last, get the weights in turn. All
    targets make `percent` of all sizes; none exceeds `most` times its source,
    and what is beyond goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    everything = Window.partitionBy()
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    # If all sources with less room for their weight are full, the rest is shared at this rate; the right one is the highest.
    rate = ((F.sum("source_size").over(everything) * percent / 100 - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (sources.withColumn("rate", rate).withColumn("rate", F.max("rate").over(everything))
            .select("source", "source_size", F.least(most * F.col("source_size").cast("double"), F.col("rate") * F.col("weight")).alias("target")))


def _boundary(sizes: DataFrame, budgets: DataFrame, bucket: str) -> DataFrame:
    """The bucket of each source in which its budget is met, and what is left of the budget there."""
    upto = Window.partitionBy("source").orderBy(bucket)
    sums = sizes.groupBy("source", bucket).agg(F.sum("size").alias("here")).withColumn("upto", F.sum("here").over(upto))
    sums = sums.withColumnRenamed("source", "of").join(budgets, F.col("of").eqNullSafe(F.col("source"))).drop("of")
    return (sums.where("upto - here < budget and budget <= upto")
            .withColumn("budget", F.col("budget") - F.col("upto") + F.col("here")).drop("here", "upto"))


def mix_sources(documents: DataFrame, weights: Sequence[int] = (3, 1, 2), percent: int = 150, most: int = 2) -> DataFrame:
    """Decide how much of each document a mix takes.

    documents has doc_id, source and size, and may have more columns, which
    stay, but for those that are named like the added ones. Adds source_size, target and taken: the words that the mix takes of
    this row, repeats counted. Each source's sum is its target, rounded. At most
    one document of a source is taken in part. Null and zero sizes give nothing.
    The choice depends on doc_id and size only, so reruns agree. An empty table gives no row.
    """
    documents = documents.drop("source_size", "target", "taken")
    mask = (1 << BITS) - 1
    hashed = F.xxhash64("doc_id", "size", F.lit("mix"))
    rows = (documents.withColumn("size", F.coalesce("size", F.lit(0)).cast("long")).withColumn("_hash", hashed)
            .withColumn("_coarse", F.shiftrightunsigned("_hash", 64 - BITS)).withColumn("_fine", F.shiftrightunsigned("_hash", 64 - 2 * BITS).bitwiseAND(mask)))
    sizes = rows.select("source", "size", "_coarse", "_fine")
    targets = source_targets(sizes, weights, percent, most)
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    budgets = targets.withColumn("whole", whole).select("source", "whole", (F.round("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    coarse = _boundary(sizes, budgets, "_coarse")
    near = sizes.join(coarse.select(F.col("source").alias("of"), F.col("_coarse").alias("cut")),
                      F.col("of").eqNullSafe(F.col("source")) & (F.col("_coarse") == F.col("cut"))).drop("of", "cut")
    fine = _boundary(near, coarse.select("source", F.col("_coarse").alias("cut"), "budget"), "_fine").select(
        F.col("source").alias("of"), "cut", F.col("_fine").alias("fine_cut"), "budget")
    cuts = (targets.withColumn("whole", whole).join(fine, F.col("of").eqNullSafe(F.col("source")), "left")
            .select(F.col("source").alias("_source"), "source_size", "target", F.col("whole").alias("_whole"),
                    F.coalesce("cut", F.lit(-1)).alias("_cut"), F.coalesce("fine_cut", F.lit(-1)).alias("_fine_cut"), F.col("budget").alias("_budget")))
    rows = rows.join(cuts, F.col("_source").eqNullSafe(F.col("source")))
    last = (F.col("_coarse") == F.col("_cut")) & (F.col("_fine") == F.col("_fine_cut"))
    first = (F.col("_coarse") < F.col("_cut")) | ((F.col("_coarse") == F.col("_cut")) & (F.col("_fine") < F.col("_fine_cut")))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("_hash", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    part = F.greatest(F.lit(0), F.least("size", F.col("_budget") - running + F.col("size")))
    out = (rows.where(~last).withColumn("_more", F.when(first, F.col("size")).otherwise(0).cast("long"))
           .unionByName(rows.where(last).withColumn("_more", part.cast("long"))))
    return (out.withColumn("taken", (F.col("_whole") * F.col("size") + F.col("_more")).cast("long"))
            .drop("_hash", "_coarse", "_fine", "_source", "_whole", "_cut", "_fine_cut", "_budget", "_more"))
