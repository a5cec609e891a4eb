"""Price: turn projected sales back into units with the most specific price.

Prices are volume-weighted (sum of sales over sum of units) at six grains,
from city-quarter down to year, all computed in one aggregate over grouping
sets. Each projected row takes the first level that has a price for it; rows
with no price at any level are dropped with their sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, ProjectionConfig
from panelcast.plans.project import CELL

# Keys of each price level besides the pack, most specific first.
LEVELS: dict[int, tuple[str, ...]] = {
    1: ("quarter", "province", "city"),
    2: ("year", "province", "city"),
    3: ("quarter", "province"),
    4: ("year", "province"),
    5: ("quarter",),
    6: ("year",),
}
LADDER_KEYS = ("year", "quarter", "province", "city")


def price_ladder(panel: DataFrame) -> DataFrame:
    """Weighted price per pack at every level; null where the units sum is 0."""
    sets = [[F.col("pack_id"), *[F.col(k) for k in keys]] for keys in LEVELS.values()]
    g = panel.groupingSets(sets, "pack_id", *LADDER_KEYS).agg(
        F.try_divide(F.sum("sales"), F.sum("units")).alias("price"),
        *[F.grouping(k).alias(f"__g_{k}") for k in LADDER_KEYS])
    level = None
    for lv, keys in LEVELS.items():
        cond = None
        for k in LADDER_KEYS:
            c = F.col(f"__g_{k}") == (0 if k in keys else 1)
            cond = c if cond is None else cond & c
        level = F.when(cond, lv) if level is None else level.when(cond, lv)
    return g.select(level.alias("level"), "pack_id", *LADDER_KEYS, "price")


def apply_prices(projected: DataFrame, ladder: DataFrame, cfg: ProjectionConfig = DEFAULT_CONFIG,
                 ) -> DataFrame:
    """Give each projected city row the first available price and derive units.

    Proxy rule: the proxy city outside its own quarter looks up the donor
    city's levels 1 and 2 with its province unchanged.
    """
    proxy = ((F.col("city") == cfg.price_proxy_city)
             & (F.col("quarter") != cfg.price_proxy_own_quarter))
    df = projected.withColumn("__lookup_city",
                              F.when(proxy, F.lit(cfg.price_proxy_donor_city)).otherwise(F.col("city")))
    for lv, keys in LEVELS.items():
        lad = ladder.where(F.col("level") == lv).select(
            F.col("pack_id").alias(f"__l{lv}_pack_id"),
            *[F.col(k).alias(f"__l{lv}_{k}") for k in keys], F.col("price").alias(f"__p{lv}"))
        cond = F.col("pack_id") == F.col(f"__l{lv}_pack_id")
        for k in keys:
            src = "__lookup_city" if k == "city" else k
            cond = cond & (F.col(src) == F.col(f"__l{lv}_{k}"))
        df = df.join(lad, cond, "left").drop(f"__l{lv}_pack_id", *[f"__l{lv}_{k}" for k in keys])
    price = F.coalesce(*[F.col(f"__p{lv}") for lv in LEVELS])
    level = None
    for lv in LEVELS:
        c = F.col(f"__p{lv}").isNotNull()
        level = F.when(c, lv) if level is None else level.when(c, lv)
    out = (df.withColumn("price", price).withColumn("price_level", level)
           .where(F.col("price").isNotNull()))
    return out.select(*CELL, "price", F.try_divide(F.col("sales"), F.col("price")).alias("units"),
                      "sales", "price_level")
