"""Deliver: national and city reports per market, quarter and pack.

Priced sales are attributed to every market of their pack (markets may
overlap), summed, joined to the pack descriptors, sizes and doses, and
turned into three measurements: value, volume in dosage units and treatment
days (volume over dose, from the unrounded volume). Rounding is half to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, ProjectionConfig
from panelcast.functions.columns import classify, pad_code
from panelcast.plans.project import CELL

DIM_COLUMNS = ["corp_desc", "atc4", "molecule", "product", "pack_desc"]


def assign_markets(priced: DataFrame, market_packs: DataFrame) -> DataFrame:
    m = market_packs.select("pack_id", "market").distinct()
    return priced.join(F.broadcast(m), "pack_id", "inner").select(
        "market", *CELL, "price", "units", "sales")


def report_dimensions(pack_master: DataFrame, pack_dosage: DataFrame,
                      cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pack descriptors, size and dose on 7-character codes."""
    d = (pack_dosage.select(pad_code("pack_id", cfg.pack_width).alias("pack_id"), "pack_size", "dose")
         .where(F.char_length("pack_id") == cfg.pack_width).distinct())
    m = pack_master.select(pad_code("pack_id", cfg.pack_width).alias("pack_id"), "corp_desc",
                           "mnf_type_desc", F.col("atc4_code").alias("atc4"),
                           F.col("molecule_desc").alias("molecule"), F.col("prd_desc").alias("product"),
                           F.col("pck_desc").alias("pack_desc"))
    return d.join(F.broadcast(m), "pack_id", "left").select(
        "pack_id", "corp_desc", "mnf_type_desc", "atc4", "molecule", "product", "pack_desc",
        "pack_size", "dose")


def delivery(market_sales: DataFrame, dims: DataFrame, keys: list[str],
             cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Long-form delivery: one row per group and measurement, nulls kept."""
    g = market_sales.groupBy(*keys, "market", "quarter", "pack_id").agg(
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"),
        F.coalesce(F.sum("units"), F.lit(0.0)).alias("units"))
    j = g.join(F.broadcast(dims), "pack_id", "left").where(F.col("corp_desc").isNotNull())
    volume = F.col("units") * F.col("pack_size")
    value_l, volume_l, tday_l = cfg.measurements
    measures = F.array(
        F.struct(F.lit(value_l).alias("measurement"), F.bround("sales", 2).alias("amount")),
        F.struct(F.lit(volume_l).alias("measurement"), F.bround(volume, 0).alias("amount")),
        F.struct(F.lit(tday_l).alias("measurement"),
                 F.bround(F.try_divide(volume, F.col("dose")), 0).alias("amount")))
    out = j.select(F.lit(cfg.channel).alias("channel"), "market", *keys, "quarter", "pack_id",
                   *DIM_COLUMNS, F.inline(measures))
    return out


def national_delivery(market_sales: DataFrame, dims: DataFrame,
                      cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    return delivery(market_sales, dims, [], cfg)


def city_delivery(market_sales: DataFrame, dims: DataFrame,
                  cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    return delivery(market_sales, dims, ["province", "city"], cfg)


def delivery_order(cfg: ProjectionConfig, keys: list[str]) -> list:
    """Report order: quarter, market, (province, city,) pack, measurement level."""
    levels = F.array(*[F.lit(m) for m in cfg.measurements])
    return ["quarter", "market", *keys, "pack_id", F.array_position(levels, F.col("measurement"))]


def market_dynamics(market_sales: DataFrame, cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Quarterly standing of every product in its market, a row for each quarter of the window.

    Sales, share of the market, growth on the same quarter of the year before, and the
    moving annual total with its growth. A product's quarters are gathered into one array
    of fixed length, so later figures need neither a window nor another shuffle.
    """
    quarters = cfg.report_quarters()
    rows = (market_sales.where(F.col("quarter").isin(quarters))
            .withColumn("category", classify("atc4", cfg.market_classes)))
    by_quarter = F.array(*[F.coalesce(F.sum(F.when(F.col("quarter") == q, F.col("sales"))), F.lit(0.0))
                           for q in quarters])
    products = rows.groupBy("market", "category", "product").agg(by_quarter.alias("s"))
    markets = rows.groupBy("market").agg(by_quarter.alias("total"))
    # Four quarters up to each one; unknown for the first three.
    annual = F.transform("s", lambda x, i: F.when(i >= 3, F.aggregate(
        F.slice("s", F.greatest(i - 2, F.lit(1)), F.lit(4)), F.lit(0.0), lambda a, b: a + b)))
    j = products.join(markets, "market").withColumn("mat", annual)
    year_before = lambda c: F.get(F.col(c), F.col("i") - 4)
    figure = lambda c: F.get(F.col(c), F.col("i"))
    return (j.select("*", F.posexplode(F.array(*map(F.lit, quarters))).alias("i", "quarter")).select(
        "market", "category", "product", "quarter", figure("s").alias("sales"),
        F.try_divide(figure("s"), figure("total")).alias("share"),
        F.try_divide(figure("s"), year_before("s")).alias("growth"), figure("mat").alias("mat_sales"),
        F.try_divide(figure("mat"), year_before("mat")).alias("mat_growth")))
