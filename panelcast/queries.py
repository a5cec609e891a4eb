"""Named jobs over a folder of input tables.

Each function takes a Spark session and the folder that holds the input
tables (``<folder>/<table>.parquet``) and returns the job's result as a
DataFrame. Jobs that depend on earlier stages share one resumable run per
input folder (see ``panelcast.plans.run``), so asking for a late stage
builds, writes and reuses the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.plans import comparison as M
from panelcast.plans import conform as C
from panelcast.plans import impute as I
from panelcast.plans import project as J
from panelcast.plans import report as R
from panelcast.plans.run import Pipeline, incremental_state
from panelcast.sources.tables import Tables
from panelcast.streaming.ingest import IncrementalPanel, incremental_panel


def pipeline(spark: SparkSession, root: str) -> Pipeline:
    """A run over the folder as it is now; stages written for the same inputs are taken up."""
    return Pipeline(spark, root)


# -- master data and code maps ------------------------------------------------

def facility_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Facility name key (province, city, district, name) to facility code."""
    return C.facility_crosswalk(Tables(spark, root).outlet_universe)


def facility_master(spark: SparkSession, root: str) -> DataFrame:
    """One record per usable facility: merged geography, size and population."""
    return C.facility_master(Tables(spark, root).outlet_universe)


def product_master(spark: SparkSession, root: str) -> DataFrame:
    """One descriptor record per pack, current extract first, legacy as fallback."""
    t = Tables(spark, root)
    return C.product_master(t.pack_master, t.pack_legacy, t.pack_molecules)


def normalize_pack_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every raw pack code of the feeds and its current 7-character code."""
    t = Tables(spark, root)
    return C.normalize_pack_codes(t.sales_feed, t.city_feed, t.coded_feed)


def period_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every raw period text of the feeds and its year, month and quarter labels."""
    t = Tables(spark, root)
    return C.period_labels(t.sales_feed, t.city_feed, t.coded_feed)


def normalize_geography(spark: SparkSession, root: str) -> DataFrame:
    """Every raw (province, city) of feeds and universe and its cleaned form."""
    t = Tables(spark, root)
    return C.normalize_geography(t.sales_feed, t.outlet_universe)


def universe_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Repeated universe facilities whose attributes disagree."""
    return C.universe_conflicts(Tables(spark, root).outlet_universe)


# -- conform --------------------------------------------------------------------

def conform_main_feed(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, facility-resolved rows of the main drop folder."""
    return pipeline(spark, root).main_feed()


def conform_molecule_feed(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows of the two-molecule extract folder."""
    return pipeline(spark, root).molecule_feed()


def conform_city_feed(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows of the single-city feed, resolved by name within the city."""
    return pipeline(spark, root).city_feed()


def conform_coded_history(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned code-keyed history of the long-gap province."""
    return pipeline(spark, root).coded_history()


def conform_donor_history(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned history of the donor province, all months."""
    return pipeline(spark, root).donor_history()


def consolidate_panel(spark: SparkSession, root: str) -> DataFrame:
    """The monthly panel of market packs, written partitioned by quarter."""
    return pipeline(spark, root).panel()


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected feed rows with the first rule each fails, written as a table."""
    return pipeline(spark, root).quarantine()


def unresolved_facility_names(spark: SparkSession, root: str) -> DataFrame:
    """Feed name keys the crosswalk does not know, with rows, value and month span."""
    return C.unresolved_facility_names(Tables(spark, root))


def feed_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered feed file: rows, arrival span, months and exact copies."""
    return C.feed_file_inventory(Tables(spark, root).sales_feed)


def incremental_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The panel maintained from the feeds read as streams, by upsert per cell.

    Its state belongs to the folder, whatever files lie there, so a later call merges new files only.
    """
    return incremental_panel(spark, root, incremental_state(spark, root))


def incremental_feed_ingest_partial(spark: SparkSession, root: str) -> DataFrame:
    """Every state that the panel's cells pass through as files arrive, by arrival month."""
    kept = IncrementalPanel(spark, root, incremental_state(spark, root))
    kept.update()
    return kept.states()


# -- impute -----------------------------------------------------------------------

def sales_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled monthly sales of targets and donors, both cohorts."""
    p = pipeline(spark, root)
    return p.profiles(p.cfg.long_gap.name).unionByName(p.profiles(p.cfg.short_gap.name))


def _both(p: Pipeline, f) -> DataFrame:
    a, b = (f(c) for c in p.cohorts())
    return a.unionByName(b)


def donor_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Each target's three nearest donors with sequential inverse-distance weights."""
    p = pipeline(spark, root)
    return _both(p, lambda c: p.neighbors(c, "sequential"))


def donor_neighbors_normalized(spark: SparkSession, root: str) -> DataFrame:
    """The same neighbours with weights that sum to one."""
    p = pipeline(spark, root)
    return _both(p, lambda c: p.neighbors(c, "normalized"))


def donor_series(spark: SparkSession, root: str) -> DataFrame:
    """Weighted donor sales per target, molecule and month."""
    p = pipeline(spark, root)
    return _both(p, lambda c: p.series(c, "sequential"))


def yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year growth of each target's donor series, on the base month."""
    p = pipeline(spark, root)
    return _both(p, lambda c: p.growth(c, "sequential"))


def growth_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year growth from the normalised neighbour weights."""
    p = pipeline(spark, root)
    return _both(p, lambda c: p.growth(c, "normalized"))


def _first_steps(p: Pipeline, which: int):
    out = None
    for c in p.cohorts():
        first = p.steps_of(c)[0].name
        df = p.steps(c)[which][first]
        out = df if out is None else out.unionByName(df)
    return out


def clean_growth(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned growth on the base rows of the first step of each gap (long1, short1)."""
    p = pipeline(spark, root)
    return _first_steps(p, 0).select("month", "facility_id", "pack_id", "molecule", "units", "sales",
                                     "growth")


def roll_forward_step(spark: SparkSession, root: str) -> DataFrame:
    """The first step of each gap rolled one year on (long1, short1)."""
    p = pipeline(spark, root)
    return _first_steps(p, 1).select(*I.PANEL_OUT)


def growth_outlier_stats(spark: SparkSession, root: str) -> DataFrame:
    """Percentile bounds and replacement value of every roll-forward step."""
    p = pipeline(spark, root)
    out = None
    for c in p.cohorts():
        for name, cleaned in p.steps(c)[0].items():
            s = I.step_stats(cleaned, p.cfg, name)
            out = s if out is None else out.unionByName(s)
    return out


def growth_outlier_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate growth percentiles of every roll-forward step."""
    p = pipeline(spark, root)
    out = None
    for c in p.cohorts():
        for name, cleaned in p.steps(c)[0].items():
            s = I.step_stats_approx(cleaned, p.cfg, name)
            out = s if out is None else out.unionByName(s)
    return out


def impute_long_gap(spark: SparkSession, root: str) -> DataFrame:
    """The long-gap province rolled forward over its missing years."""
    return pipeline(spark, root).long_gap()


def impute_short_gap(spark: SparkSession, root: str) -> DataFrame:
    """The short-gap city's missing quarter."""
    return pipeline(spark, root).short_gap()


def imputed_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel with both imputations appended."""
    return pipeline(spark, root).imputed_panel()


def imputed_panel_observed_wins(spark: SparkSession, root: str) -> DataFrame:
    """The panel plus imputed rows only for cells it lacks."""
    p = pipeline(spark, root)
    return I.imputed_panel_observed_wins(p.panel(), p.long_gap(), p.short_gap())


def imputation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The short gap's imputation tested on the year before, beside the reported sales."""
    return pipeline(spark, root).imputation_backtest()


# -- project ----------------------------------------------------------------------

def projection_frame(spark: SparkSession, root: str) -> DataFrame:
    """Every facility that can carry projected sales, with size and sampled flag."""
    p = pipeline(spark, root)
    return J.projection_frame(p.imputed_panel(), p.master)


def assign_segments(spark: SparkSession, root: str) -> DataFrame:
    """The projection segment of every frame facility."""
    return pipeline(spark, root).frame().select("facility_id", "city", "district", "segment")


def projection_grid(spark: SparkSession, root: str) -> DataFrame:
    """Cells of sampled cities crossed with their frame facilities."""
    p = pipeline(spark, root)
    return J.projection_grid(p.imputed_panel(), p.frame()).select(
        *J.CELL, "district", "facility_id", "segment", "size", "sales")


def projection_fit(spark: SparkSession, root: str) -> DataFrame:
    """Slope, intercept and rank-correlation diagnostic per month, segment and pack."""
    p = pipeline(spark, root)
    return J.projection_fit(p.imputed_panel(), p.frame())


def project_sampled_cities(spark: SparkSession, root: str) -> DataFrame:
    """District sales of sampled cities, counting unobserved facilities."""
    return pipeline(spark, root).projected_sample().select(*J.DISTRICT_KEY, "sales")


def project_sampled_cities_sample_scope(spark: SparkSession, root: str) -> DataFrame:
    """The same with the slope's size mean over sampled facilities only."""
    return pipeline(spark, root).projected_sample("sample").select(*J.DISTRICT_KEY, "sales")


def sampled_city_quarterly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Estimated quarterly sales of each sampled city."""
    ps = pipeline(spark, root).projected_sample()
    return ps.groupBy("quarter", "province", "city").agg(F.sum("sales").alias("sales"))


def city_tiers(spark: SparkSession, root: str) -> DataFrame:
    """One tier per listed city."""
    return J.city_tiers(Tables(spark, root).city_strata)


def city_universe(spark: SparkSession, root: str) -> DataFrame:
    """Size and population of every city of the facility master, with its tier."""
    return pipeline(spark, root).city_universe


def donor_city_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sampled-city projected sales with tier and city size."""
    return pipeline(spark, root).donor_sales()


def match_donor_city(spark: SparkSession, root: str) -> DataFrame:
    """Every city's nearest-sized donor city of its tier and the scaling slope."""
    return pipeline(spark, root).matches()


def city_slope_cap(spark: SparkSession, root: str) -> DataFrame:
    """The upper cap on city slopes and how many expanded rows it cuts."""
    s = pipeline(spark, root).slope_cap()
    return spark.createDataFrame([(s["p90"], s["n_rows"], s["n_capped"])],
                                 "p90 double, n_rows bigint, n_capped bigint")


def project_other_cities(spark: SparkSession, root: str) -> DataFrame:
    """City sales of the whole universe."""
    return pipeline(spark, root).projected_universe()


def city_projection_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Sampled cities estimated from their nearest other donor city, beside their own sales."""
    p = pipeline(spark, root)
    return J.city_projection_backtest(p.donor_sales(), p.slope_cap()["p90"])


# -- price, deliver, review ---------------------------------------------------------

def price_ladder(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted pack prices at six grains."""
    return pipeline(spark, root).ladder()


def price_projection(spark: SparkSession, root: str) -> DataFrame:
    """Projected city rows with their most specific price and derived units."""
    return pipeline(spark, root).priced()


def assign_markets(spark: SparkSession, root: str) -> DataFrame:
    """Priced rows repeated once per market of their pack."""
    return pipeline(spark, root).market_sales()


def market_dynamics(spark: SparkSession, root: str) -> DataFrame:
    """Share, growth and moving annual total of every product in its market, per quarter."""
    return R.market_dynamics(pipeline(spark, root).market_sales())


def report_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Pack descriptors, sizes and doses on 7-character codes."""
    return pipeline(spark, root).dims


def national_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly value, volume and treatment days per market and pack."""
    return pipeline(spark, root).national_delivery()


def city_delivery(spark: SparkSession, root: str) -> DataFrame:
    """The delivery per province and city."""
    return pipeline(spark, root).city_delivery()


def audit_extract(spark: SparkSession, root: str) -> DataFrame:
    """The external audit as rows per market, pack and quarter, also exported as CSV."""
    return pipeline(spark, root).export_audit()


def delivery_review(spark: SparkSession, root: str) -> DataFrame:
    """The national delivery in wide form with the audit's class, beside the audit."""
    return pipeline(spark, root).delivery_review()


def merge_prior_history(spark: SparkSession, root: str) -> DataFrame:
    """An earlier run's estimates merged with this run's, per quarter, city and pack."""
    return pipeline(spark, root).history()


def projection_rate(spark: SparkSession, root: str) -> DataFrame:
    """Projected over raw sales per quarter, city and product, also exported as CSV."""
    return pipeline(spark, root).export_projection_rate()


def delivery_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How this run changes city estimates that were already delivered."""
    p = pipeline(spark, root)
    return M.delivery_restatement(p.t.prior_delivery, p.priced())


def audit_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The projection's coverage, shares and growth beside those of the external audit."""
    p = pipeline(spark, root)
    return M.audit_comparison(p.market_sales(), p.audit(), p.cfg)


def sales_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Every product's change in sales on the year before, split into its causes."""
    p = pipeline(spark, root)
    return M.sales_change_drivers(p.market_sales(), p.cfg)


def late_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """What late files will still add to each month, by how late earlier months arrived."""
    p = pipeline(spark, root)
    kept = IncrementalPanel(spark, root, incremental_state(spark, root))
    kept.update()
    return M.late_sales_forecast(kept.gains(), p.panel(), cfg=p.cfg)


def full_projection_run(spark: SparkSession, root: str) -> DataFrame:
    """Every stage from feeds to delivery, resumable; returns the national delivery."""
    return pipeline(spark, root).run()
