"""Review: extracts that put the delivery next to external and earlier figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, ProjectionConfig
from panelcast.functions.columns import pad_code
from panelcast.operators.relational import join_null_safe

HISTORY_KEY = ["quarter", "province", "city", "product", "pack_id"]
RATE_KEY = ["quarter", "province", "city", "product"]


def audit_extract(audit: DataFrame, market_packs: DataFrame, cfg: ProjectionConfig = DEFAULT_CONFIG,
                  ) -> DataFrame:
    """The wide audit as one row per market, pack and quarter (nulls kept).

    The (units, value) column pairs become rows in one pass with no shuffle.
    """
    quarters = sorted({c.split("_", 1)[1] for c in audit.columns if c.startswith("units_")})
    pairs = F.array(*[F.struct(F.lit(q.upper()).alias("quarter"), F.col(f"units_{q}").alias("units"),
                               F.col(f"value_{q}").alias("value")) for q in quarters])
    long = audit.select(pad_code("pack_id", cfg.pack_width).alias("pack_id"),
                        F.col("atc4_code").alias("atc4"), F.col("molecule_desc").alias("molecule"),
                        F.col("prd_desc").alias("product"), F.col("pck_desc").alias("pack_desc"),
                        "corp_desc", F.inline(pairs))
    long = long.where(F.substring("quarter", 1, 4).isin(list(cfg.report_years)))
    m = market_packs.select("pack_id", "market").distinct()
    return long.join(F.broadcast(m), "pack_id", "inner").select(
        "market", "pack_id", "atc4", "molecule", "product", "pack_desc", "corp_desc", "quarter",
        "units", "value")


def merge_prior_history(prior: DataFrame, priced: DataFrame) -> DataFrame:
    """An earlier run's city estimates (market copies undone) plus the current run."""
    old = prior.drop("market").distinct().select(*HISTORY_KEY, "units", "sales")
    cur = priced.groupBy(*HISTORY_KEY).agg(F.sum("units").alias("units"), F.sum("sales").alias("sales"))
    return (old.unionByName(cur).groupBy(*HISTORY_KEY)
            .agg(F.coalesce(F.sum("units"), F.lit(0.0)).alias("units"),
                 F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales")))


def projection_rate(panel: DataFrame, priced: DataFrame, market_packs: DataFrame,
                    cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Projected over raw sales per quarter, city and product."""
    packs = F.broadcast(market_packs.select("pack_id").distinct())

    def side(df: DataFrame, name: str) -> DataFrame:
        d = df.join(packs, "pack_id", "left_semi").where(F.col("year") >= cfg.review_from_year)
        return d.groupBy(*RATE_KEY).agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias(name))

    j = join_null_safe(side(panel, "sales_raw"), side(priced, "sales_proj"), RATE_KEY, "full")
    raw = F.coalesce(F.col("sales_raw"), F.lit(0.0))
    proj = F.coalesce(F.col("sales_proj"), F.lit(0.0))
    return j.select(*RATE_KEY, raw.alias("sales_raw"), proj.alias("sales_proj"),
                    F.try_divide(proj, raw).alias("rate"))


def delivery_review(delivery: DataFrame, audit: DataFrame, cfg: ProjectionConfig = DEFAULT_CONFIG,
                    ) -> DataFrame:
    """The national delivery in wide form with the audit's class, to set beside the audit.

    One row per (market, quarter, pack) with one column per measurement;
    packs the audit gives no class are dropped. A measurement cell fed by two
    delivery rows is an error rather than a silent aggregate.
    """
    keys = ["market", "quarter", "pack_id"]
    labels = list(cfg.measurements)
    names = ["value", "volume", "treatment_days"]
    dupes = delivery.groupBy(*keys, "measurement").count().where(F.col("count") > 1)
    if dupes.limit(1).count():
        raise ValueError("delivery has more than one row for a measurement cell")
    wide = delivery.groupBy(*keys).pivot("measurement", labels).agg(F.max("amount"))
    wide = wide.select(*keys, *[F.col(f"`{lab}`").alias(n) for lab, n in zip(labels, names)])
    classes = (audit.select(pad_code("pack_id", cfg.pack_width).alias("pack_id"),
                            F.col("atc4_code").alias("atc4"), F.col("molecule_desc").alias("molecule"),
                            F.col("prd_desc").alias("product"), F.col("pck_desc").alias("pack_desc"),
                            "corp_desc").distinct())
    return (wide.join(classes, "pack_id", "inner").where(F.col("atc4").isNotNull())
            .select("market", "quarter", "pack_id", "atc4", "molecule", "product", "pack_desc",
                    "corp_desc", *names))
