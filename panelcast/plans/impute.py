"""Impute: fill the gaps of facilities that stopped reporting.

A target facility's missing year is its last observed year scaled by the
year-on-year growth of its most similar donors:

1. Profiles: each facility's zero-filled monthly sales over a window.
2. Neighbours: the k donors nearest to each target in profile space, each
   month scaled by the donors' standard deviation (exact search, see
   ``panelcast.operators.neighbors``), with inverse-distance weights.
3. Series: the weighted sum of the neighbours' sales per molecule and month.
4. Growth: next year's series over this year's, stored on the base month.
5. Clean: missing growth becomes 1, growth is capped, and values above the
   upper percentile become the interquartile mean of the step's rows.
6. Roll forward: units and sales times growth, moved one year on; steps can
   chain, each step's output feeding the next.

Scale notes. Profiles are built per facility from a bounded month map, never
by crossing facilities with months. Per-month statistics and the growth
percentiles are fetched as scalars and applied as literals. Donor sales are
aggregated to (donor, molecule, month) before they meet the neighbour edges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, GapSpec, ProjectionConfig, StepSpec
from panelcast.functions.columns import clamp_upper, in_window, period_parts, shift_month
from panelcast.operators.neighbors import knn, normalized_weights, sequential_weights
from panelcast.operators.stats import approx_percentiles, exact_percentiles
from panelcast.plans.conform import PANEL_COLUMNS, PANEL_KEY

PANEL_OUT = [*PANEL_COLUMNS, "is_imputed"]


# --------------------------------------------------------------------------
# Cohorts and profiles
# --------------------------------------------------------------------------

def long_cohort_rows(panel: DataFrame, coded_history: DataFrame, donor_history: DataFrame,
                     market_packs: DataFrame, cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows of the long-gap targets and their donor province, all sources, market packs only."""
    rows = (panel.select(*PANEL_COLUMNS).unionByName(coded_history.select(*PANEL_COLUMNS))
            .unionByName(donor_history.select(*PANEL_COLUMNS)))
    rows = rows.join(F.broadcast(market_packs.select("pack_id").distinct()), "pack_id", "left_semi")
    flag = (F.when(F.col("province") == cfg.long_gap_province, 1)
            .when(F.col("province") == cfg.long_gap_donor_province, 0))
    return (rows.withColumn("is_target", flag).where(F.col("is_target").isNotNull())
            .withColumn("cohort", F.lit(cfg.long_gap.name)))


def short_cohort_rows(panel: DataFrame, cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Panel rows of the short-gap city (targets) and every facility outside it and
    outside the long-gap province (donors)."""
    flag = (F.when(F.col("city") == cfg.short_gap_city, 1)
            .when(F.coalesce(F.col("province") != cfg.long_gap_province, F.lit(True)), 0))
    return (panel.select(*PANEL_COLUMNS).withColumn("is_target", flag)
            .where(F.col("is_target").isNotNull())
            .withColumn("cohort", F.lit(cfg.short_gap.name)))


def profile_months(rows: DataFrame, spec: GapSpec) -> list[str]:
    """The distinct months of cohort rows inside the window (at most its length)."""
    ms = rows.where(in_window("month", spec.window)).select("month").distinct().collect()
    return sorted(r["month"] for r in ms)


def profile_vectors(rows: DataFrame, spec: GapSpec, months: list[str]) -> DataFrame:
    """One zero-filled sales vector per profiled facility, in month order."""
    inside = rows.where(in_window("month", spec.window))
    per_month = inside.groupBy("facility_id", "month").agg(
        F.sum("sales").alias("sales"), F.max("is_target").alias("is_target"))
    per_fac = per_month.groupBy("facility_id").agg(
        F.max("is_target").alias("is_target"),
        F.map_from_entries(F.collect_list(F.struct("month", "sales"))).alias("m"))
    month_arr = F.array(*[F.lit(m) for m in months]) if months else F.array().cast("array<string>")
    vec = F.transform(month_arr, lambda mo: F.coalesce(F.element_at(F.col("m"), mo), F.lit(0.0)))
    return per_fac.select(F.lit(spec.name).alias("cohort"), "facility_id",
                          F.col("is_target").cast("int").alias("is_target"), vec.alias("vec"))


def sales_profiles(rows: DataFrame, spec: GapSpec) -> DataFrame:
    """Long form of the profiles: one row per profiled facility and profile month."""
    months = profile_months(rows, spec)
    v = profile_vectors(rows, spec, months)
    month_arr = F.array(*[F.lit(m) for m in months]) if months else F.array().cast("array<string>")
    z = v.select("cohort", "facility_id", "is_target",
                 F.explode(F.arrays_zip(month_arr.alias("month"), F.col("vec").alias("sales"))).alias("z"))
    return z.select("cohort", "facility_id", "is_target", F.col("z.month").alias("month"),
                    F.col("z.sales").alias("sales"))


def _scaled(v: DataFrame) -> DataFrame:
    """Divide each month by the donors' sample standard deviation; months with
    no spread (or a single donor) contribute nothing."""
    donors = v.where(F.col("is_target") == 0)
    sd = (donors.select(F.posexplode("vec").alias("i", "x")).groupBy("i")
          .agg(F.stddev_samp("x").alias("s")).collect())
    s = {r["i"]: r["s"] for r in sd}
    n = max(s.keys()) + 1 if s else 0
    sarr = F.array(*[F.lit(float(s[i]) if s.get(i) else 0.0) for i in range(n)]) if n \
        else F.array().cast("array<double>")
    scaled = F.zip_with("vec", sarr, lambda x, si: F.when(si > 0, x / si).otherwise(F.lit(0.0)))
    return v.withColumn("vec", scaled)


def donor_edges(rows: DataFrame, spec: GapSpec) -> DataFrame:
    """Each target's k nearest donors and their distance."""
    months = profile_months(rows, spec)
    v = _scaled(profile_vectors(rows, spec, months))
    targets = v.where(F.col("is_target") == 1).select("cohort", F.col("facility_id").alias("target_id"), "vec")
    donors = v.where(F.col("is_target") == 0).select("cohort", F.col("facility_id").alias("donor_id"), "vec")
    return knn(targets, donors, ["cohort"], spec.k)


def weigh_edges(edges: DataFrame, mode: str = "sequential") -> DataFrame:
    """Add each donor's weight.

    ``mode="sequential"`` normalises each weight against the ones already
    set (they need not sum to one); ``"normalized"`` makes them sum to one.
    """
    weights = {"sequential": sequential_weights, "normalized": normalized_weights}
    return weights[mode](edges, ["cohort"]).select(
        "cohort", "target_id", "rank", "donor_id", "distance", "weight")


# --------------------------------------------------------------------------
# Series and growth
# --------------------------------------------------------------------------

def donor_series(edges: DataFrame, rows: DataFrame) -> DataFrame:
    """Weighted donor sales per target, molecule and month (all months of the donors)."""
    donor_sales = (rows.where(F.col("is_target") == 0)
                   .groupBy("cohort", F.col("facility_id").alias("donor_id"), "molecule", "month")
                   .agg(F.sum("sales").alias("sales")))
    j = edges.select("cohort", "target_id", "donor_id", "weight").join(
        donor_sales, ["cohort", "donor_id"], "inner")
    return (j.groupBy("cohort", "target_id", "molecule", "month")
            .agg(F.sum(F.col("weight") * F.col("sales")).alias("series")))


def yoy_growth(series: DataFrame) -> DataFrame:
    """Same month next year over this year, on the base month.

    An absent cell counts as 0: a missing next year gives 0, and a missing or
    zero base gives no row. Both sides come from one aggregate over the series
    and its one-year-back copy, so no self-join is needed.
    """
    y = F.substring("month", 1, 4).cast("int")
    mm = F.substring("month", 5, 2)
    base = series.select("cohort", "target_id", "molecule", y.alias("y"), mm.alias("mm"),
                         F.col("series").alias("cur"), F.lit(None).cast("double").alias("nxt"))
    nxt = series.select("cohort", "target_id", "molecule", (y - 1).alias("y"), mm.alias("mm"),
                        F.lit(None).cast("double").alias("cur"), F.col("series").alias("nxt"))
    g = (base.unionByName(nxt).groupBy("cohort", "target_id", "molecule", "y", "mm")
         .agg(F.sum("cur").alias("cur"), F.sum("nxt").alias("nxt")))
    return (g.where(F.col("cur").isNotNull() & (F.col("cur") != 0))
            .select("cohort", "target_id", "molecule",
                    F.concat(F.col("y").cast("string"), F.col("mm")).alias("month"),
                    (F.coalesce(F.col("nxt"), F.lit(0.0)) / F.col("cur")).alias("growth")))


# --------------------------------------------------------------------------
# Cleaning and rolling forward
# --------------------------------------------------------------------------

def join_growth(base: DataFrame, growth: DataFrame, cfg: ProjectionConfig) -> DataFrame:
    """Attach growth to base rows; missing becomes the default, then the cap applies."""
    g = growth.select(F.col("target_id").alias("facility_id"), F.col("molecule").alias("__mol"),
                      "month", F.col("growth").alias("__g"))
    j = base.join(g, (base["facility_id"] == g["facility_id"]) & base["molecule"].eqNullSafe(g["__mol"])
                  & (base["month"] == g["month"]), "left")
    j = j.select(*[base[c] for c in base.columns], g["__g"])
    capped = clamp_upper(F.coalesce(F.col("__g"), F.lit(cfg.growth_default)), cfg.growth_cap)
    return j.withColumn("growth_capped", capped).drop("__g")


def growth_stats(joined: DataFrame, cfg: ProjectionConfig, step: str) -> dict:
    """Percentile bounds and replacement value of one step's capped growth.

    The exact percentiles first (``exact_percentiles``, distributed past its
    size bound), then one aggregate for the interquartile mean and the counts,
    which need the percentiles.
    """
    lo, hi = cfg.iq_bounds
    p25, p75, p90 = exact_percentiles(joined, "growth_capped", [lo, hi, cfg.outlier_quantile])
    g = F.col("growth_capped")
    iq = F.avg(F.when((g >= p25) & (g <= p75), g)) if p25 is not None and p75 is not None \
        else F.lit(None).cast("double")
    replaced = F.sum(F.when(g > p90, 1).otherwise(0)) if p90 is not None else F.lit(0)
    row = joined.agg(F.count(F.lit(1)).alias("n"), iq.alias("iq"), replaced.alias("r")).first()
    return {"step": step, "n_rows": int(row["n"]), "p25": p25, "p75": p75, "p90": p90,
            "iq_mean": row["iq"], "n_replaced": int(row["r"] or 0)}


def apply_outlier_rule(joined: DataFrame, stats: dict) -> DataFrame:
    p90, iq = stats["p90"], stats["iq_mean"]
    g = F.col("growth_capped")
    if p90 is None:
        return joined.withColumn("growth", g)
    return joined.withColumn("growth", F.when(g > p90, F.lit(iq).cast("double")).otherwise(g))


def roll_forward(cleaned: DataFrame) -> DataFrame:
    """Scale units and sales by growth and move the rows one year on as imputed."""
    moved = shift_month("month", 1)
    y, m, q = period_parts(moved)
    return cleaned.select(
        y.alias("year"), m.alias("month"), q.alias("quarter"), "province", "city", "district",
        "facility_id", "atc4", "nfc", "molecule", "product", "pack_id",
        (F.col("units") * F.col("growth")).alias("units"),
        (F.col("sales") * F.col("growth")).alias("sales"), F.lit(1).alias("is_imputed"))


Materialize = Callable[[str, Callable[[], DataFrame]], DataFrame]


def _no_store(name: str, build: Callable[[], DataFrame]) -> DataFrame:
    return build()


def run_steps(targets: DataFrame, growth: DataFrame, steps: tuple[StepSpec, ...],
              cfg: ProjectionConfig = DEFAULT_CONFIG, materialize: Materialize = _no_store,
              ) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Run chained roll-forward steps.

    Returns the cleaned base rows (with ``growth_capped`` and ``growth``) and
    the rolled-forward rows of every step. Each step's cleaned rows and
    output go through ``materialize``, so with a stage store a stopped run
    resumes at the first unfinished step, and a step's plan never carries the
    previous steps' plans.
    """
    cleaned: dict[str, DataFrame] = {}
    outputs: dict[str, DataFrame] = {}
    prev: DataFrame | None = None
    for spec in steps:
        parts = []
        if spec.observed is not None:
            parts.append(targets.where(in_window("month", spec.observed)).select(*PANEL_COLUMNS))
        if spec.carried is not None and prev is not None:
            parts.append(prev.where(in_window("month", spec.carried)).select(*PANEL_COLUMNS))
        base = parts[0]
        for p in parts[1:]:
            base = base.unionByName(p)

        held: list[DataFrame] = []

        def build_clean(base=base, name=spec.name, held=held):
            joined = join_growth(base, growth, cfg).persist()
            held.append(joined)
            stats = growth_stats(joined, cfg, name)
            return apply_outlier_rule(joined, stats).withColumn("step", F.lit(name))

        c = materialize(f"clean_{spec.name}", build_clean)
        for df in held:
            df.unpersist()
        out = materialize(f"rolled_{spec.name}", lambda c=c: roll_forward(c))
        cleaned[spec.name], outputs[spec.name] = c, out
        prev = out
    return cleaned, outputs


def step_stats(cleaned: DataFrame, cfg: ProjectionConfig, step: str) -> DataFrame:
    """The outlier statistics of one step, recomputed from its cleaned rows."""
    s = growth_stats(cleaned, cfg, step)
    spark = cleaned.sparkSession
    return spark.createDataFrame(
        [(s["step"], s["n_rows"], s["p25"], s["p75"], s["p90"], s["iq_mean"], s["n_replaced"])],
        "step string, n_rows bigint, p25 double, p75 double, p90 double, iq_mean double, "
        "n_replaced bigint")


def step_stats_approx(cleaned: DataFrame, cfg: ProjectionConfig, step: str,
                      accuracy: int = 10000) -> DataFrame:
    lo, hi = cfg.iq_bounds
    p25, p75, p90 = approx_percentiles(cleaned, "growth_capped", [lo, hi, cfg.outlier_quantile],
                                       accuracy)
    n = cleaned.count()
    return cleaned.sparkSession.createDataFrame(
        [(step, n, p25, p75, p90)], "step string, n_rows bigint, p25 double, p75 double, p90 double")


def sum_positive(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sum units and sales per key and keep rows where both are positive."""
    return (rows.groupBy(*keys).agg(F.sum("units").alias("units"), F.sum("sales").alias("sales"))
            .where((F.col("units") > 0) & (F.col("sales") > 0)))


def assemble_long_gap(targets: DataFrame, outputs: dict[str, DataFrame],
                      cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Observed anchor-quarter rows (flag 0) plus every step's rows (flag 1), summed."""
    anchor = (targets.where(F.col("quarter").isin(list(cfg.long_anchor_quarters)))
              .select(*PANEL_COLUMNS).withColumn("is_imputed", F.lit(0)))
    rows = anchor
    for o in outputs.values():
        rows = rows.unionByName(o.select(*PANEL_OUT))
    return sum_positive(rows, [*PANEL_KEY, "is_imputed"]).select(*PANEL_OUT)


def assemble_short_gap(outputs: dict[str, DataFrame]) -> DataFrame:
    rows = None
    for o in outputs.values():
        rows = o if rows is None else rows.unionByName(o)
    return (sum_positive(rows, PANEL_KEY).withColumn("is_imputed", F.lit(1)).select(*PANEL_OUT))


def imputed_panel(panel: DataFrame, long_gap: DataFrame, short_gap: DataFrame) -> DataFrame:
    """The observed panel with both imputations appended, rows not de-duplicated."""
    return panel.select(*PANEL_OUT).unionByName(long_gap.select(*PANEL_OUT)) \
        .unionByName(short_gap.select(*PANEL_OUT))


def imputed_panel_observed_wins(panel: DataFrame, long_gap: DataFrame, short_gap: DataFrame,
                                ) -> DataFrame:
    """The panel plus imputed rows only for cells the panel lacks."""
    cells = panel.select("month", "facility_id", "pack_id").distinct()
    extra = (long_gap.select(*PANEL_OUT).unionByName(short_gap.select(*PANEL_OUT))
             .join(cells, ["month", "facility_id", "pack_id"], "left_anti"))
    return panel.select(*PANEL_OUT).unionByName(extra)
