"""Project: estimate the sales of facilities and cities that do not report.

In sampled cities, each unsampled facility gets ``size x slope``, where the
slope of a (month, segment, pack) is mean sales over mean size (a ratio
estimator with no intercept). Cities outside the sample take the sales of the
sampled city of their tier that is closest in size, scaled by the size ratio
(capped at its upper percentile).

The literal definition crosses every (month, pack) cell of a city with every
facility of that city. That grid is built only for the ``projection_grid``
report and for the rank-correlation diagnostic. The projection itself is
computed from aggregates that give the same sums: the slope's means follow
from per-(city, segment) counts and size sums plus a correction for cells
where one facility matches several panel rows, and a district's estimate is
its observed sales plus the slope times the summed size of its unsampled
facilities. Its largest join is cells x (district, segment) per city, not
cells x facilities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, ProjectionConfig
from panelcast.functions.columns import clamp_upper
from panelcast.operators.relational import first_non_null, join_nearest, join_null_safe
from panelcast.operators.stats import exact_percentiles, group_spearman
from panelcast.sources.stages import written

CELL = ["year", "month", "quarter", "province", "city", "atc4", "nfc", "molecule", "product", "pack_id"]
DISTRICT_KEY = ["year", "month", "quarter", "province", "city", "district", "atc4", "nfc", "molecule",
                "product", "pack_id"]
FIT_KEY = ["month", "segment", "pack_id"]


# --------------------------------------------------------------------------
# Frame and segments
# --------------------------------------------------------------------------

def projection_frame(panel: DataFrame, master: DataFrame) -> DataFrame:
    """Sampled facilities and the facility master, one row each.

    Geography prefers the panel; size comes from the master only.
    """
    p = panel.groupBy("facility_id").agg(
        *[first_non_null(c, alias=f"p_{c}") for c in ("province", "city", "district")]) \
        .withColumn("is_sampled", F.lit(True))
    m = master.select("facility_id", *[F.col(c).alias(f"m_{c}") for c in ("province", "city", "district")],
                      "size")
    j = p.join(m, "facility_id", "full")
    return j.select("facility_id",
                    *[F.coalesce(F.col(f"p_{c}"), F.col(f"m_{c}")).alias(c)
                      for c in ("province", "city", "district")],
                    "size", F.coalesce(F.col("is_sampled"), F.lit(False)).alias("is_sampled"))


def assign_segments(frame: DataFrame, strata: DataFrame, cfg: ProjectionConfig = DEFAULT_CONFIG,
                    ) -> DataFrame:
    """Segment of each frame facility: by city and district in the split city,
    by city elsewhere (strata rows without district); 1 where nothing matches."""
    s = strata.select(F.col("city").alias("s_city"), F.col("district").alias("s_district"),
                      "segment").distinct()
    split = F.col("city") == cfg.segment_split_city
    cond = ((F.col("city") == F.col("s_city"))
            & ((split & (F.col("district") == F.col("s_district")))
               | (~split & F.col("s_district").isNull())))
    j = frame.join(F.broadcast(s), cond, "left")
    return j.select(*frame.columns,
                    F.coalesce(F.col("segment"), F.lit(cfg.default_segment)).alias("segment"))


# --------------------------------------------------------------------------
# The literal grid
# --------------------------------------------------------------------------

def projection_grid(panel: DataFrame, frame_seg: DataFrame, cells: DataFrame | None = None,
                    ) -> DataFrame:
    """Every cell of a city crossed with the city's frame facilities.

    ``sales`` are the matching panel rows (nulls match nulls; several matches
    repeat the grid row); unmatched is 0 for a sampled facility and null for
    an unsampled one. Keeps ``is_sampled`` for the fit.
    """
    cells = cells if cells is not None else panel.select(*CELL).distinct()
    f = frame_seg.select("province", "city", "district", "facility_id", "segment", "size", "is_sampled")
    grid = cells.join(f, ["province", "city"], "inner")
    pk = [*CELL, "district", "facility_id"]
    sales = panel.select(*pk, "sales")
    j = join_null_safe(grid, sales, pk, "left")
    return j.withColumn("sales", F.when(F.col("sales").isNotNull(), F.col("sales"))
                        .when(F.col("is_sampled"), F.lit(0.0)))


def fit_from_grid(grid: DataFrame, size_scope: str = "frame") -> DataFrame:
    size = F.col("size") if size_scope == "frame" else F.when(F.col("is_sampled"), F.col("size"))
    return grid.groupBy(*FIT_KEY).agg(
        F.try_divide(F.avg("sales"), F.avg(size)).alias("slope"))


def project_from_grid(grid: DataFrame, fit: DataFrame) -> DataFrame:
    j = grid.join(fit, FIT_KEY, "left")
    est = F.when(F.col("size") * F.col("slope") < 0, F.lit(0.0)).otherwise(F.col("size") * F.col("slope"))
    final = F.when(F.col("sales").isNotNull(), F.col("sales")).otherwise(est)
    return (j.withColumn("final", final).where(F.col("final") > 0)
            .groupBy(*DISTRICT_KEY).agg(F.sum("final").alias("sales")))


# --------------------------------------------------------------------------
# The same projection from aggregates
# --------------------------------------------------------------------------

def _district_sums(panel: DataFrame, frame_seg: DataFrame) -> DataFrame:
    """Sums per cell, district and segment of the panel rows that land on a grid row, written once.

    A row lands there if its facility's frame record has the same city and the same district
    (nulls matching). A facility whose cell matches m > 1 panel rows has m grid rows there; the
    ``x_`` columns count those beyond the first. Rows that land nowhere are kept with a null
    ``landed``, so that the table also holds every cell. The panel is dealt by facility and read once.
    """
    geo = frame_seg.select("facility_id", F.col("province").alias("f_province"),
                           F.col("city").alias("f_city"), F.col("district").alias("f_district"),
                           "size", "segment", F.lit(True).alias("landed")).alias("f")
    p = panel.select(*CELL, "district", "facility_id", "sales").alias("p")
    j = p.join(geo, (F.col("p.facility_id") == F.col("f.facility_id"))
               & (F.col("province") == F.col("f_province")) & (F.col("city") == F.col("f_city"))
               & F.col("district").eqNullSafe(F.col("f_district")), "left")
    per_facility = (j.groupBy(*CELL, "district", "p.facility_id", "segment", "size", "landed")
                    .agg(F.count(F.lit(1)).alias("m"), F.sum("sales").alias("s"),
                         F.sum(F.when(F.col("sales") > 0, F.col("sales"))).alias("s_pos")))
    repeated = (F.col("m") > 1) & F.col("size").isNotNull()
    return written(per_facility.groupBy(*CELL, "district", "segment", "landed").agg(
        F.sum(F.col("m") - 1).alias("x_sales"),
        F.sum(F.when(repeated, F.col("size") * (F.col("m") - 1))).alias("x_size_sum"),
        F.sum(F.when(repeated, F.col("m") - 1)).alias("x_size_n"),
        F.sum("s").alias("s"), F.sum("s_pos").alias("s_pos")))


def _fit_aggregates(sums: DataFrame, frame_seg: DataFrame, size_scope: str) -> DataFrame:
    cells = sums.select(*CELL).distinct()
    sized = F.col("size").isNotNull()
    in_scope = sized if size_scope == "frame" else (sized & F.col("is_sampled"))
    per_city = frame_seg.groupBy("province", "city", "segment").agg(
        F.sum(F.when(F.col("is_sampled"), 1).otherwise(0)).alias("n_sampled"),
        F.sum(F.when(in_scope, F.col("size"))).alias("size_sum"),
        F.sum(F.when(in_scope, 1).otherwise(0)).alias("size_n"))
    base = (cells.join(per_city, ["province", "city"], "inner")
            .groupBy(*FIT_KEY).agg(F.sum("n_sampled").alias("n_sales"),
                                   F.sum("size_sum").alias("size_sum"),
                                   F.sum("size_n").alias("size_n")))
    landed = sums.where("landed").groupBy(*FIT_KEY).agg(
        *[F.sum(c).alias(c) for c in ("x_sales", "x_size_sum", "x_size_n")], F.sum("s").alias("sales_sum"))
    j = base.join(landed, FIT_KEY, "left")
    n_sales = F.col("n_sales") + F.coalesce(F.col("x_sales"), F.lit(0))
    sales_sum = F.coalesce(F.col("sales_sum"), F.lit(0.0))
    size_sum = F.col("size_sum") + F.coalesce(F.col("x_size_sum"), F.lit(0.0))
    size_n = F.col("size_n") + F.coalesce(F.col("x_size_n"), F.lit(0))
    mean_sales = F.when(n_sales > 0, sales_sum / n_sales)
    mean_size = F.when(size_n > 0, size_sum / size_n)
    return j.select(*FIT_KEY, F.try_divide(mean_sales, mean_size).alias("slope"))


def fit_slopes(panel: DataFrame, frame_seg: DataFrame, size_scope: str = "frame") -> DataFrame:
    """Slope per (month, segment, pack) without building the grid."""
    return _fit_aggregates(_district_sums(panel, frame_seg), frame_seg, size_scope)


def project_sampled_cities(panel: DataFrame, frame_seg: DataFrame, size_scope: str = "frame",
                           ) -> DataFrame:
    """District sales of every sampled city, counting facilities that do not report.

    ``size_scope="frame"`` takes the slope's size mean over every facility with
    a size; ``"sample"`` over sampled facilities only (the textbook ratio
    estimator).
    """
    sums = _district_sums(panel, frame_seg)
    fit = _fit_aggregates(sums, frame_seg, size_scope)
    observed = (sums.where(F.col("landed") & F.col("s_pos").isNotNull())
                .select(*DISTRICT_KEY, F.col("s_pos").alias("part")))
    cells = sums.select(*CELL).distinct()
    unsampled = (frame_seg.where(~F.col("is_sampled") & (F.col("size") > 0))
                 .groupBy("province", "city", "district", "segment")
                 .agg(F.sum("size").alias("size_sum")))
    est = (cells.join(unsampled, ["province", "city"], "inner")
           .join(fit, FIT_KEY, "inner")
           .where(F.col("slope") > 0)
           .select(*DISTRICT_KEY, (F.col("slope") * F.col("size_sum")).alias("part")))
    return (observed.unionByName(est).groupBy(*DISTRICT_KEY).agg(F.sum("part").alias("sales"))
            .where(F.col("sales") > 0))


def projection_fit(panel: DataFrame, frame_seg: DataFrame, size_scope: str = "frame") -> DataFrame:
    """Slope, zero intercept and rank-correlation diagnostic per (month, segment, pack).

    The correlation is null for any group with an unsampled facility or a
    missing size, so the grid is built only for the cells of groups that can
    have one.
    """
    slopes = fit_slopes(panel, frame_seg, size_scope)
    grid_cells = panel.select(*CELL).distinct()
    complete = _complete_groups(panel, frame_seg)
    cells = grid_cells.join(complete.select("month", "pack_id").distinct(), ["month", "pack_id"],
                            "left_semi")
    grid = (projection_grid(panel, frame_seg, cells)
            .join(complete, FIT_KEY, "left_semi")
            .join(slopes, FIT_KEY, "left")
            .withColumn("fitted", F.col("size") * F.col("slope")))
    rho = group_spearman(grid, FIT_KEY, "sales", "fitted")
    return (slopes.join(rho, FIT_KEY, "left")
            .select(*FIT_KEY, "slope", F.lit(0.0).alias("intercept"), "spearman"))


def _complete_groups(panel: DataFrame, frame_seg: DataFrame) -> DataFrame:
    """(month, segment, pack) groups whose grid has no unsampled facility and no
    missing size: the only ones with a defined rank correlation."""
    cells = panel.select(*CELL).distinct()
    per_city = frame_seg.groupBy("province", "city", "segment").agg(
        F.sum(F.when(~F.col("is_sampled") | F.col("size").isNull(), 1).otherwise(0)).alias("bad"))
    g = (cells.join(per_city, ["province", "city"], "inner").groupBy(*FIT_KEY)
         .agg(F.sum("bad").alias("bad")))
    return g.where(F.col("bad") == 0).select(*FIT_KEY)


# --------------------------------------------------------------------------
# Other cities
# --------------------------------------------------------------------------

def city_tiers(strata: DataFrame, cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """One tier per listed city; a null tier takes the city's other tier, else the default.

    A city with two different non-null tiers keeps both.
    """
    known = strata.where(F.col("tier").isNotNull()).select("city", "tier").distinct()
    cities = strata.select("city").distinct()
    missing = (cities.join(known.select("city").distinct(), "city", "left_anti")
               .withColumn("tier", F.lit(cfg.listed_city_default_tier)))
    return known.unionByName(missing)


def _with_tier(df: DataFrame, tiers: DataFrame, cfg: ProjectionConfig) -> DataFrame:
    j = df.join(F.broadcast(tiers), "city", "left")
    return j.withColumn("tier", F.coalesce(F.col("tier"), F.lit(cfg.unlisted_city_tier)))


def city_universe(master: DataFrame, tiers: DataFrame, cfg: ProjectionConfig = DEFAULT_CONFIG,
                  ) -> DataFrame:
    """Size and population per city of the facility master, with its tier."""
    c = master.groupBy("province", "city").agg(F.sum("size").alias("size"),
                                               F.sum("population").alias("population"))
    return _with_tier(c, tiers, cfg).select("province", "city", "tier", "size", "population")


def city_sales(projected: DataFrame) -> DataFrame:
    """Projected district sales summed to city cells."""
    return projected.groupBy(*CELL).agg(F.sum("sales").alias("sales"))


def donor_city_sales(projected: DataFrame, tiers: DataFrame, universe: DataFrame,
                     cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    c = _with_tier(city_sales(projected), tiers, cfg)
    u = universe.select("province", "city", "tier", F.col("size").alias("city_size"))
    return c.join(u, ["province", "city", "tier"], "inner").select(*CELL, "tier", "city_size", "sales")


def match_donor_city(projected: DataFrame, tiers: DataFrame, universe: DataFrame,
                     cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """For every universe city, the donor cities of its tier nearest in size (ties kept)."""
    donors = _with_tier(projected.select("province", "city").distinct(), tiers, cfg)
    donors = donors.join(universe, ["province", "city", "tier"], "inner") \
        .select("province", "city", "tier", "size")
    targets = universe.select("province", "city", "tier", "size")
    m = join_nearest(targets, donors, ["tier"], "size", ["province", "city"])
    slope = F.try_divide(F.col("size"), F.col("donor_size"))
    return m.select("province", "city", "tier", "donor_province", "donor_city",
                    F.coalesce(slope, F.lit(1.0)).alias("slope"))


def expanded_matches(matches: DataFrame, donor_sales: DataFrame) -> DataFrame:
    """Per match, the number of donor sales rows it expands to (no expansion made)."""
    n = donor_sales.groupBy(F.col("province").alias("donor_province"),
                            F.col("city").alias("donor_city"), "tier").agg(
        F.count(F.lit(1)).alias("n"))
    return matches.join(n, ["donor_province", "donor_city", "tier"], "inner")


def city_slope_cap(matches: DataFrame, donor_sales: DataFrame,
                   cfg: ProjectionConfig = DEFAULT_CONFIG) -> dict:
    """The slope percentile over expanded rows, from match counts as frequencies."""
    # One row per match (bounded by the cities), read by three passes below.
    e = expanded_matches(matches, donor_sales).persist()
    try:
        (p90,) = exact_percentiles(e, "slope", [cfg.outlier_quantile], weight="n")
        agg = e.agg(F.sum("n").alias("n_rows"),
                    F.sum(F.when(F.col("slope") > p90, F.col("n")).otherwise(0)).alias("n_capped")).first()
    finally:
        e.unpersist()
    return {"p90": p90, "n_rows": int(agg["n_rows"] or 0), "n_capped": int(agg["n_capped"] or 0)}


def project_other_cities(projected: DataFrame, matches: DataFrame, donor_sales: DataFrame,
                         cfg: ProjectionConfig = DEFAULT_CONFIG, cap: dict | None = None,
                         ) -> DataFrame:
    """City sales of the whole universe: donor cities as projected, others scaled."""
    cap = cap if cap is not None else city_slope_cap(matches, donor_sales, cfg)
    p90 = cap["p90"]
    donor_names = donor_sales.select(F.col("city").alias("__dc")).distinct()
    m = (matches.join(donor_names, matches["city"] == donor_names["__dc"], "left_anti")
         .select(F.col("province").alias("t_province"), F.col("city").alias("t_city"), "tier",
                 F.col("donor_province").alias("province"), F.col("donor_city").alias("city"),
                 (clamp_upper(F.col("slope"), p90) if p90 is not None else F.col("slope")).alias("slope")))
    scaled = (donor_sales.join(m, ["province", "city", "tier"], "inner")
              .withColumn("sales", F.col("sales") * F.col("slope"))
              .where(F.col("sales") > 0)
              .select(*[c for c in CELL if c not in ("province", "city")],
                      F.col("t_province").alias("province"), F.col("t_city").alias("city"), "sales"))
    own = city_sales(projected)
    return (own.unionByName(scaled).groupBy(*CELL).agg(F.sum("sales").alias("sales"))
            .select(*CELL, "sales"))


def city_projection_backtest(donor_sales: DataFrame, slope_cap: float | None) -> DataFrame:
    """Each sampled city's quarterly sales beside what its nearest other donor city would give.

    The estimate is made as for a city outside the sample: the donors' sales times the size
    ratio, capped. A city's own sales never enter it, except through the cap. A city without another donor in its tier has none.
    """
    city = ["province", "city", "tier"]
    cities = donor_sales.select(*city, "city_size").distinct()
    m = join_nearest(cities, cities, ["tier"], "city_size", ["province", "city"], leave_out=True)
    slope = F.coalesce(F.try_divide("city_size", "donor_city_size"), F.lit(1.0))
    m = m.select(*city, "donor_province", "donor_city", (clamp_upper(slope, slope_cap) if slope_cap is not None else slope).alias("slope"))
    sales = donor_sales.groupBy("quarter", *city).agg(F.sum("sales").alias("sales"))
    given = sales.select("quarter", F.col("province").alias("donor_province"), F.col("city").alias("donor_city"), "tier",
                         F.col("sales").alias("donor_sales"))
    j = sales.join(m, city, "left").join(given, ["quarter", "donor_province", "donor_city", "tier"], "left")
    estimate = F.coalesce("donor_sales", F.lit(0.0)) * F.col("slope")
    out = j.groupBy("quarter", *city).agg(F.count("donor_city").alias("n_donors"), F.first("sales").alias("sales"),
                                          F.sum(estimate).alias("sales_est"))
    return out.withColumn("ratio", F.try_divide("sales_est", "sales"))
