"""The whole projection as one resumable run.

``Pipeline`` wires the stages together. Every main stage is written once to
the run's stage store (partitioned by quarter where it has one) and read back,
so a stopped run started again with the same inputs resumes after the last
completed stage, no stage is written twice, and each stage's plan starts
from Parquet instead of carrying every earlier stage.

The run folder is ``<spark.checkpoint.dir>/panelcast/<fingerprint>``, where
the fingerprint covers the input files (names, sizes, modification times)
and the configuration, so changed inputs never reuse stale stages.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, ProjectionConfig
from panelcast.plans import comparison as M
from panelcast.plans import conform as C
from panelcast.plans import impute as I
from panelcast.plans import pricing as P
from panelcast.plans import project as J
from panelcast.plans import report as R
from panelcast.plans import review as V
from panelcast.sources.stages import (
    StageStore, checkpoint_root, input_fingerprint, path_exists, write_report)
from panelcast.sources.tables import SCHEMAS, Tables


#: Raised with every change to what a stage holds, so that stages of older code are not taken up.
STAGE_VERSION = 3


def incremental_state(spark: SparkSession, input_root: str, cfg: ProjectionConfig = DEFAULT_CONFIG) -> str:
    """Where the streaming panel of an input folder keeps its state, for one configuration."""
    key = hashlib.sha256(repr((input_root.rstrip("/"), cfg, STAGE_VERSION)).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/panelcast/incremental-{key}"


class Pipeline:
    def __init__(self, spark: SparkSession, input_root: str, cfg: ProjectionConfig = DEFAULT_CONFIG,
                 store_root: str | None = None):
        self.spark = spark
        self.t = Tables(spark, input_root)
        self.cfg = cfg
        if store_root is None:
            fp = input_fingerprint(spark, [self.t.path(n) for n in sorted(SCHEMAS)], (cfg, STAGE_VERSION))
            store_root = f"{checkpoint_root(spark)}/panelcast/{fp}"
        else:
            checkpoint_root(spark)
        self.store = StageStore(spark, store_root)
        self._memo: dict[str, object] = {}

    # -- helpers ------------------------------------------------------------
    def stage(self, name: str, build, partition_by=()) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = self.store.materialize(name, build, partition_by)
        return self._memo[name]

    def _materializer(self, partition_by=()):
        return lambda name, build: self.stage(name, build, partition_by)

    # -- master data ----------------------------------------------------------
    @cached_property
    def crosswalk(self) -> DataFrame:
        return C.facility_crosswalk(self.t.outlet_universe, self.cfg)

    @cached_property
    def master(self) -> DataFrame:
        return C.facility_master(self.t.outlet_universe, self.cfg)

    @cached_property
    def products(self) -> DataFrame:
        return C.product_master(self.t.pack_master, self.t.pack_legacy, self.t.pack_molecules, self.cfg)

    # -- conform ----------------------------------------------------------------
    def main_feed(self) -> DataFrame:
        return C.conform_main_feed(self.t, self.cfg, crosswalk=self.crosswalk, products=self.products)

    def molecule_feed(self) -> DataFrame:
        return C.conform_molecule_feed(self.t, self.cfg, crosswalk=self.crosswalk, products=self.products)

    def city_feed(self) -> DataFrame:
        return C.conform_city_feed(self.t, self.cfg, crosswalk=self.crosswalk, products=self.products)

    def coded_history(self) -> DataFrame:
        return C.conform_coded_history(self.t, self.cfg, master=self.master, products=self.products)

    def donor_history(self) -> DataFrame:
        return C.conform_donor_history(self.t, self.cfg, crosswalk=self.crosswalk, products=self.products)

    def panel(self) -> DataFrame:
        # The main and molecule folders are conformed in one scan and one
        # de-duplication of the sales feed.
        sales = C.conform_sales(self.t, ["hospital", "molecule"], self.cfg, self.crosswalk,
                                self.products, self.t.market_packs).drop("folder")
        return self.stage("panel", lambda: C.consolidate_panel(
            [sales, self.city_feed()], self.t.market_packs), ["quarter"])

    def quarantine(self) -> DataFrame:
        return self.stage("feed_quarantine", lambda: C.feed_quarantine(
            self.t, self.cfg, crosswalk=self.crosswalk, products=self.products))

    # -- impute -----------------------------------------------------------------
    def cohort(self, name: str) -> DataFrame:
        """Targets and donors of a gap. Those of the short gap are rows of the written panel, so they aren't written again."""
        if name == self.cfg.short_gap.name:
            return I.short_cohort_rows(self.panel(), self.cfg)
        if name == self.cfg.long_gap.name:
            history = C.conform_sales(self.t, ["history"], self.cfg, self.crosswalk, self.products,
                                      self.t.market_packs).drop("folder")
            build = lambda: I.long_cohort_rows(self.panel(), self.coded_history(), history,
                                               self.t.market_packs, self.cfg)
        else:
            raise ValueError(name)
        return self.stage(f"cohort_{name}", build)

    def gap_spec(self, name: str):
        return self.cfg.long_gap if name == self.cfg.long_gap.name else self.cfg.short_gap

    def steps_of(self, name: str):
        return self.cfg.long_steps if name == self.cfg.long_gap.name else self.cfg.short_steps

    def cohorts(self) -> list[str]:
        return [self.cfg.long_gap.name, self.cfg.short_gap.name]

    def profiles(self, name: str) -> DataFrame:
        return I.sales_profiles(self.cohort(name), self.gap_spec(name))

    def neighbors(self, name: str, mode: str = "sequential") -> DataFrame:
        """Each target's donors with their weights; the search is done once for every mode."""
        edges = self.stage(f"edges_{name}", lambda: I.donor_edges(self.cohort(name), self.gap_spec(name)))
        return I.weigh_edges(edges, mode)

    def series(self, name: str, mode: str = "sequential") -> DataFrame:
        return I.donor_series(self.neighbors(name, mode), self.cohort(name))

    def growth(self, name: str, mode: str = "sequential") -> DataFrame:
        return self.stage(f"growth_{name}_{mode}", lambda: I.yoy_growth(self.series(name, mode)))

    def steps(self, name: str):
        key = f"steps_{name}"
        if key not in self._memo:
            targets = self.cohort(name).where(F.col("is_target") == 1)
            self._memo[key] = I.run_steps(targets, self.growth(name), self.steps_of(name), self.cfg,
                                          self._materializer())
        return self._memo[key]

    def long_gap(self) -> DataFrame:
        name = self.cfg.long_gap.name
        targets = self.cohort(name).where(F.col("is_target") == 1)
        return self.stage("imputed_long", lambda: I.assemble_long_gap(
            targets, self.steps(name)[1], self.cfg), ["quarter"])

    def short_gap(self) -> DataFrame:
        return self.stage("imputed_short", lambda: I.assemble_short_gap(
            self.steps(self.cfg.short_gap.name)[1]), ["quarter"])

    def imputed_panel(self) -> DataFrame:
        return self.stage("imputed_panel", lambda: I.imputed_panel(
            self.panel(), self.long_gap(), self.short_gap()), ["quarter"])

    def imputation_backtest(self) -> DataFrame:
        """The short gap's imputation repeated a year earlier, where its months did report."""
        cohort = self.cohort(self.cfg.short_gap.name)
        spec, steps = M.year_earlier(self.cfg)
        seen = self.stage("backtest_cohort", lambda: M.hide_gap(cohort, spec.name, self.cfg))
        edges = self.stage("backtest_edges", lambda: I.donor_edges(seen, spec))
        growth = self.stage("backtest_growth", lambda: I.yoy_growth(I.donor_series(I.weigh_edges(edges), seen)))
        rolled = I.run_steps(seen.where(F.col("is_target") == 1), growth, steps, self.cfg, self._materializer())[1]
        return M.imputation_backtest(I.assemble_short_gap(rolled), cohort, self.cfg)

    # -- project ----------------------------------------------------------------
    def frame(self) -> DataFrame:
        """The projection frame with segments (a facility with two segments has two rows)."""
        return self.stage("frame", lambda: J.assign_segments(
            J.projection_frame(self.imputed_panel(), self.master), self.t.city_strata, self.cfg))

    def projected_sample(self, size_scope: str = "frame") -> DataFrame:
        name = "projected_sample" if size_scope == "frame" else f"projected_sample_{size_scope}"
        return self.stage(name, lambda: J.project_sampled_cities(
            self.imputed_panel(), self.frame(), size_scope), ["quarter"])

    @cached_property
    def tiers(self) -> DataFrame:
        return J.city_tiers(self.t.city_strata, self.cfg)

    @cached_property
    def city_universe(self) -> DataFrame:
        return J.city_universe(self.master, self.tiers, self.cfg)

    def donor_sales(self) -> DataFrame:
        return J.donor_city_sales(self.projected_sample(), self.tiers, self.city_universe, self.cfg)

    def matches(self) -> DataFrame:
        return self.stage("city_matches", lambda: J.match_donor_city(
            self.projected_sample(), self.tiers, self.city_universe, self.cfg))

    def slope_cap(self) -> dict:
        if "slope_cap" not in self._memo:
            self._memo["slope_cap"] = J.city_slope_cap(self.matches(), self.donor_sales(), self.cfg)
        return self._memo["slope_cap"]

    def projected_universe(self) -> DataFrame:
        return self.stage("projected_universe", lambda: J.project_other_cities(
            self.projected_sample(), self.matches(), self.donor_sales(), self.cfg, self.slope_cap()),
            ["quarter"])

    # -- price and deliver ------------------------------------------------------
    def ladder(self) -> DataFrame:
        return self.stage("price_ladder", lambda: P.price_ladder(self.imputed_panel()))

    def priced(self) -> DataFrame:
        return self.stage("priced", lambda: P.apply_prices(self.projected_universe(), self.ladder(),
                                                           self.cfg), ["quarter"])

    def market_sales(self) -> DataFrame:
        return R.assign_markets(self.priced(), self.t.market_packs)

    @cached_property
    def dims(self) -> DataFrame:
        return R.report_dimensions(self.t.pack_master, self.t.pack_dosage, self.cfg)

    def national_delivery(self) -> DataFrame:
        return self.stage("national_delivery", lambda: R.national_delivery(
            self.market_sales(), self.dims, self.cfg), ["quarter"])

    def city_delivery(self) -> DataFrame:
        return self.stage("city_delivery", lambda: R.city_delivery(
            self.market_sales(), self.dims, self.cfg), ["quarter"])

    # -- review -----------------------------------------------------------------
    def audit(self) -> DataFrame:
        return V.audit_extract(self.t.audit_quarters, self.t.market_packs, self.cfg)

    def delivery_review(self) -> DataFrame:
        return V.delivery_review(self.national_delivery(), self.t.audit_quarters, self.cfg)

    def projection_rate(self) -> DataFrame:
        return V.projection_rate(self.panel(), self.priced(), self.t.market_packs, self.cfg)

    def history(self) -> DataFrame:
        return V.merge_prior_history(self.t.prior_delivery, self.priced())

    # -- the run ------------------------------------------------------------------
    def run(self) -> DataFrame:
        """Every stage in order, reports written; returns the national delivery."""
        self.quarantine()
        self.imputed_panel()
        self.projected_universe()
        self.priced()
        out = self.national_delivery()
        city = self.city_delivery()
        self._report("city_delivery", city, R.delivery_order(self.cfg, ["province", "city"]))
        self._report("national_delivery", out, R.delivery_order(self.cfg, []))
        self.export_projection_rate()
        self.export_audit()
        self._report("delivery_review", self.delivery_review(), ["market", "pack_id", "quarter"])
        self._report("history", self.history(), V.HISTORY_KEY)
        return out

    def export_audit(self) -> DataFrame:
        return self._report("audit_extract", self.audit(), ["market", "pack_id", "quarter"])

    def export_projection_rate(self) -> DataFrame:
        return self._report("projection_rate", self.projection_rate(), V.RATE_KEY)

    def report_path(self, name: str) -> str:
        return f"{self.store.root}/reports/{name}"

    def _report(self, name: str, df: DataFrame, order) -> DataFrame:
        """Write a report as CSV unless it is there; returns its rows."""
        if not path_exists(self.spark, f"{self.report_path(name)}/_SUCCESS"):
            write_report(df, self.report_path(name), order)
        return df
