"""Conform: clean the raw feeds and master data into one monthly panel.

Each feed is cleaned in the same order: derive clean geography, periods,
units and sales; de-duplicate on the cleaned sale; resolve the facility
through the name crosswalk; drop unresolved facilities and missing packs;
cut to the reporting window; normalise the pack code; attach the product
descriptors; keep positive units and sales. The variants differ only in
their columns, their facility key and whether the window applies.

Scale notes. The sales feed is the only large input. Its de-duplication is
one shuffle on the cleaned sale; the crosswalk is joined by hashing, each
task holding its share of the names; the product
master is built from fixed-size extracts and is broadcast by hint. The
panel's one-geography-per-facility rule is an aggregate joined back, not a
window, so a facility holding a large share of the rows is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, ProjectionConfig
from panelcast.functions.columns import (
    clean_city, clean_name, clean_province, derive_units, in_report_window, normalize_pack,
    pad_code, period_parts, period_quarter, period_year, strip_decimal_suffix)
from panelcast.operators.relational import first_non_null, join_null_safe
from panelcast.sources.stages import written
from panelcast.sources.tables import Tables

PANEL_COLUMNS = ["year", "month", "quarter", "province", "city", "district", "facility_id",
                 "atc4", "nfc", "molecule", "product", "pack_id", "units", "sales"]
PANEL_KEY = ["year", "month", "quarter", "province", "city", "district", "facility_id",
             "atc4", "nfc", "molecule", "product", "pack_id"]
PRODUCT_COLUMNS = ["atc4", "nfc", "molecule", "product"]


# --------------------------------------------------------------------------
# Master data
# --------------------------------------------------------------------------

def clean_geography(df: DataFrame, cfg: ProjectionConfig, province: str = "province",
                    city: str = "city") -> DataFrame:
    return (df.withColumn(province, clean_province(province, cfg.geo_markers))
              .withColumn(city, clean_city(city, cfg.geo_markers, cfg.city_aliases)))


def facility_crosswalk(universe: DataFrame, cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """(province, city, district, name) -> facility code, from both name columns.

    A key shared by several codes maps to the smallest code.
    """
    u = clean_geography(universe, cfg)
    names = u.select("province", "city", "district", "facility_code",
                     F.explode(F.array(clean_name("facility_name"), clean_name("alt_name"))).alias("name"))
    return (names.where(F.col("name").isNotNull())
            .groupBy("province", "city", "district", "name")
            .agg(F.min("facility_code").alias("facility_id")))


def facility_master(universe: DataFrame, cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """One record per facility from its rows' non-null attributes.

    Repeated universe rows carry complementary nulls; each attribute is merged
    separately (the smallest value where two disagree). Facilities still
    missing size or population cannot carry a projection and are dropped.
    """
    u = clean_geography(universe, cfg).withColumn("size", F.col("drug_revenue"))
    m = u.groupBy(F.col("facility_code").alias("facility_id")).agg(
        *[first_non_null(c) for c in ("province", "city", "district", "size", "population")])
    return m.where(F.col("size").isNotNull() & F.col("population").isNotNull())


def product_master(pack_master: DataFrame, pack_legacy: DataFrame, pack_molecules: DataFrame,
                   cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """One descriptor row per pack: the current extract, filled from the legacy one.

    Legacy packs get their molecule name from the pack-to-molecule links:
    the distinct links' molecule names, sorted, joined by '+'.
    """
    w = cfg.pack_width
    current = pack_master.select(
        pad_code("pack_id", w).alias("pack_id"), pad_code("corp_id", cfg.corp_width).alias("corp_id"),
        "corp_desc", F.col("atc4_code").alias("atc4"), F.col("nfc123_code").alias("nfc"),
        F.col("prd_desc").alias("product"), F.rtrim("pck_desc").alias("pack_desc"),
        F.col("molecule_desc").alias("molecule"), F.lit("current").alias("source"))
    links = (pack_molecules.select(pad_code("pack_id", w).alias("pack_id"), "molecule_id",
                                   "molecule_desc").dropDuplicates(["pack_id", "molecule_id"]))
    combos = links.groupBy("pack_id").agg(
        F.array_join(F.array_sort(F.collect_list("molecule_desc")), "+").alias("molecule"))
    legacy = (pack_legacy.select(
        pad_code("pack_id", w).alias("pack_id"), pad_code("corp_id", cfg.corp_width).alias("corp_id"),
        "corp_desc", F.col("atc4_code").alias("atc4"), F.col("nfc123_code").alias("nfc"),
        F.col("prd_desc").alias("product"), F.rtrim("pck_desc").alias("pack_desc"))
        .join(F.broadcast(combos), "pack_id", "left")
        .withColumn("source", F.lit("legacy")))
    missing = legacy.join(current.select("pack_id"), "pack_id", "left_anti")
    return current.unionByName(missing.select(*current.columns))


def normalize_pack_codes(sales_feed: DataFrame, city_feed: DataFrame, coded_feed: DataFrame,
                         cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    raw = (sales_feed.select(F.col("packcode").alias("raw_code"))
           .unionByName(city_feed.select(F.col("pfc").alias("raw_code")))
           .unionByName(coded_feed.select(F.col("pfc").alias("raw_code")))
           .where(F.col("raw_code").isNotNull()).distinct())
    return raw.select("raw_code", normalize_pack("raw_code", cfg.prefix_rules, cfg.pack_width)
                      .alias("pack_id"))


def period_labels(sales_feed: DataFrame, city_feed: DataFrame, coded_feed: DataFrame) -> DataFrame:
    raw = (sales_feed.select(F.col("month").alias("raw_period"))
           .unionByName(city_feed.select(F.col("sale_date").alias("raw_period")))
           .unionByName(coded_feed.select(F.col("sale_month").alias("raw_period")))
           .where(F.col("raw_period").isNotNull()).distinct())
    y, m, q = period_parts("raw_period")
    return raw.select("raw_period", y.alias("year"), m.alias("month"), q.alias("quarter"))


# --------------------------------------------------------------------------
# Feeds
# --------------------------------------------------------------------------

def _with_periods(df: DataFrame, raw: str) -> DataFrame:
    y, m, q = period_parts(raw)
    return df.withColumn("year", y).withColumn("month", m).withColumn("quarter", q)


def _distinct_by_month(df: DataFrame) -> DataFrame:
    """The distinct rows. Year and quarter follow from the month, so they are added afterwards and copies are found by fewer texts."""
    month = F.col("month")
    return (df.drop("year", "quarter").distinct().withColumn("year", period_year(month))
            .withColumn("quarter", period_quarter(month)).select(*df.columns))


def _enrich(df: DataFrame, products: DataFrame, cfg: ProjectionConfig, code: str = "raw_code",
            ) -> DataFrame:
    """Normalise the pack code and attach the product descriptors (left join)."""
    p = products.select("pack_id", *PRODUCT_COLUMNS)
    return (df.withColumn("pack_id", normalize_pack(code, cfg.prefix_rules, cfg.pack_width))
              .join(F.broadcast(p), "pack_id", "left"))


def _positive(df: DataFrame) -> DataFrame:
    return df.where((F.col("units") > 0) & (F.col("sales") > 0))


# How each drop folder of the sales feed is conformed: whether the reporting
# window applies, and whether only the extract molecules are kept.
FOLDER_RULES: dict[str, tuple[bool, bool]] = {
    "hospital": (True, False),
    "molecule": (True, True),
    "history": (False, False),
}


def sales_feed_rows(sales_feed: DataFrame, folders: str | Sequence[str], cfg: ProjectionConfig,
                    ) -> DataFrame:
    """Rows of the given drop folders with clean geography, name, periods, units and sales.

    One scan serves all folders; the folder filter reaches the Parquet reader.
    """
    folders = [folders] if isinstance(folders, str) else list(folders)
    cond = None
    for folder in folders:
        c = F.col("source_file").startswith(f"{folder}/")
        cond = c if cond is None else cond | c
    f = sales_feed.where(cond)
    f = clean_geography(f, cfg)
    f = _with_periods(f.withColumnRenamed("month", "month_raw").drop("year", "quarter"), "month_raw")
    return f.select(
        F.split_part("source_file", F.lit("/"), F.lit(1)).alias("folder"),
        "source_file", "received_at", "month_raw", "hospital_name", "packcode", "value",
        "year", "month", "quarter", "province", "city", F.col("county").alias("district"),
        clean_name("hospital_name").alias("name"), F.col("packcode").alias("raw_code"),
        derive_units("volume", "value", "price").alias("units"), F.col("value").alias("sales"))


SALES_DEDUP_KEY = ["year", "month", "quarter", "province", "city", "district", "name",
                   "raw_code", "units", "sales"]


def sales_keys(sales_feed: DataFrame, folders: str | Sequence[str],
               cfg: ProjectionConfig = DEFAULT_CONFIG, packs: DataFrame | None = None) -> DataFrame:
    """The distinct cleaned sales per folder: copies and re-deliveries count once.

    With ``packs``, only sales of these packs; the others are left out before copies are looked for.
    """
    rows = sales_feed_rows(sales_feed, folders, cfg).select("folder", *SALES_DEDUP_KEY)
    if packs is not None:
        pack = normalize_pack("raw_code", cfg.prefix_rules, cfg.pack_width)
        rows = (rows.withColumn("pack_id", pack)
                .join(F.broadcast(packs.select("pack_id").distinct()), "pack_id", "left_semi").drop("pack_id"))
    return _distinct_by_month(rows)


def resolve_sales_keys(rows: DataFrame, crosswalk: DataFrame, products: DataFrame,
                       cfg: ProjectionConfig = DEFAULT_CONFIG, keep: Sequence[str] = ()) -> DataFrame:
    """Resolve distinct sales to facilities and products and keep the valid ones.

    Each folder's window and molecule rules come from ``FOLDER_RULES``.
    Returns ``folder``, the panel columns and those in ``keep``.
    """
    window = in_report_window("year", "quarter", cfg.report_years, cfg.excluded_quarters)
    molecule = F.col("molecule").isin(list(cfg.extract_molecules))
    pre = post = None
    for folder, (use_window, use_molecules) in FOLDER_RULES.items():
        is_f = F.col("folder") == folder
        a = (is_f & window) if use_window else is_f
        b = (is_f & molecule) if use_molecules else is_f
        pre = a if pre is None else pre | a
        post = b if post is None else post | b
    rows = rows.where(F.col("raw_code").isNotNull() & pre)
    # Each task holds its share of the names, so that the sales need not be sorted by four texts.
    names = crosswalk.hint("shuffle_hash")
    resolved = join_null_safe(rows, names, ["province", "city", "district", "name"], "inner")
    out = _positive(_enrich(resolved, products, cfg)).where(post)
    return out.select("folder", *PANEL_COLUMNS, *keep)


def conform_sales(t: Tables, folders: Sequence[str], cfg: ProjectionConfig = DEFAULT_CONFIG,
                  crosswalk: DataFrame | None = None, products: DataFrame | None = None,
                  packs: DataFrame | None = None) -> DataFrame:
    """Clean the given folders of the sales feed into panel rows, with their folder; with ``packs``, of these packs only."""
    crosswalk = crosswalk if crosswalk is not None else facility_crosswalk(t.outlet_universe, cfg)
    products = products if products is not None else product_master(
        t.pack_master, t.pack_legacy, t.pack_molecules, cfg)
    return resolve_sales_keys(sales_keys(t.sales_feed, folders, cfg, packs), crosswalk, products, cfg)


def conform_sales_folder(t: Tables, folder: str, cfg: ProjectionConfig = DEFAULT_CONFIG,
                         crosswalk: DataFrame | None = None, products: DataFrame | None = None,
                         ) -> DataFrame:
    """Clean one folder of the sales feed into panel rows."""
    return conform_sales(t, [folder], cfg, crosswalk, products).drop("folder")


def conform_main_feed(t: Tables, cfg: ProjectionConfig = DEFAULT_CONFIG, **kw) -> DataFrame:
    return conform_sales_folder(t, "hospital", cfg, **kw)


def conform_molecule_feed(t: Tables, cfg: ProjectionConfig = DEFAULT_CONFIG, **kw) -> DataFrame:
    return conform_sales_folder(t, "molecule", cfg, **kw)


def conform_donor_history(t: Tables, cfg: ProjectionConfig = DEFAULT_CONFIG, **kw) -> DataFrame:
    return conform_sales_folder(t, "history", cfg, **kw)


def city_feed_rows(city_feed: DataFrame, cfg: ProjectionConfig) -> DataFrame:
    f = _with_periods(city_feed, "sale_date")
    return f.select(
        "year", "month", "quarter", F.lit(cfg.city_feed_province).alias("province"),
        F.lit(cfg.city_feed_city).alias("city"), clean_name("name").alias("name"),
        F.col("pfc").alias("raw_code"), F.col("unit").alias("units"), F.col("value").alias("sales"))


def city_keys(city_feed: DataFrame, cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """The distinct sales of the single-city feed (two equal sales of a month count once)."""
    return _distinct_by_month(city_feed_rows(city_feed, cfg))


def resolve_city_keys(rows: DataFrame, crosswalk: DataFrame, products: DataFrame,
                      cfg: ProjectionConfig = DEFAULT_CONFIG, keep: Sequence[str] = ()) -> DataFrame:
    """Resolve city-feed sales by name within the city.

    The crosswalk has no district here, so a name listed under several
    districts repeats the row once per match.
    """
    rows = rows.where(F.col("raw_code").isNotNull())
    rows = rows.where(in_report_window("year", "quarter", cfg.report_years, cfg.excluded_quarters))
    cw = crosswalk.where((F.col("province") == cfg.city_feed_province)
                         & (F.col("city") == cfg.city_feed_city))
    resolved = rows.join(cw.select("province", "city", "name", "district", "facility_id"),
                         ["province", "city", "name"], "inner")
    return _positive(_enrich(resolved, products, cfg)).select(*PANEL_COLUMNS, *keep)


def conform_city_feed(t: Tables, cfg: ProjectionConfig = DEFAULT_CONFIG,
                      crosswalk: DataFrame | None = None, products: DataFrame | None = None,
                      ) -> DataFrame:
    """Clean the single-city feed into panel rows."""
    crosswalk = crosswalk if crosswalk is not None else facility_crosswalk(t.outlet_universe, cfg)
    products = products if products is not None else product_master(
        t.pack_master, t.pack_legacy, t.pack_molecules, cfg)
    return resolve_city_keys(city_keys(t.city_feed, cfg), crosswalk, products, cfg)


def conform_coded_history(t: Tables, cfg: ProjectionConfig = DEFAULT_CONFIG,
                          master: DataFrame | None = None, products: DataFrame | None = None,
                          ) -> DataFrame:
    """Clean the code-keyed history of the long-gap province.

    Codes unknown to the facility master stay, with a null district. The
    product descriptors are looked up on the padded code before the prefix
    remap, so a retired code keeps its old descriptors.
    """
    master = master if master is not None else facility_master(t.outlet_universe, cfg)
    products = products if products is not None else product_master(
        t.pack_master, t.pack_legacy, t.pack_molecules, cfg)
    f = t.coded_feed.where(~F.coalesce(F.col("facility_code") == "#N/A", F.lit(False)))
    if cfg.facility_recodes:
        recode = F.create_map(*[F.lit(x) for pair in cfg.facility_recodes for x in pair])
        f = f.withColumn("facility_code",
                         F.coalesce(F.try_element_at(recode, F.col("facility_code")), F.col("facility_code")))
    f = _distinct_by_month(_with_periods(f, "sale_month").drop("sale_month"))
    f = f.select("year", "month", "quarter", F.lit(cfg.long_gap_province).alias("province"),
                 F.lit(cfg.long_gap_province).alias("city"),
                 F.col("facility_code").alias("facility_id"), "pfc",
                 F.col("unit").alias("units"), F.col("value").alias("sales"))
    f = f.join(master.select("facility_id", "district"), "facility_id", "left")
    p = products.select("pack_id", *PRODUCT_COLUMNS)
    f = (f.withColumn("padded", pad_code("pfc", cfg.pack_width))
          .join(F.broadcast(p.withColumnRenamed("pack_id", "padded")), "padded", "left")
          .withColumn("pack_id", normalize_pack("pfc", cfg.prefix_rules, cfg.pack_width)))
    return _positive(f).select(*PANEL_COLUMNS)


def consolidate_panel(feeds: list[DataFrame], market_packs: DataFrame) -> DataFrame:
    """Stack conformed feeds into the monthly panel of market packs.

    Every facility gets one geography and every pack one set of descriptors
    (each the smallest non-null value among its rows), and sales are summed
    per cell, so the same sale from two feeds adds up. The rows are written
    first, so the feeds are cleaned once. Sales are summed by facility, pack and month alone;
    the attributes, read from the written rows too, are joined to the sums. Texts are only
    grouped by, as a smallest text per cell would make Spark sort every sale.
    """
    rows = feeds[0]
    for f in feeds[1:]:
        rows = rows.unionByName(f)
    packs = market_packs.select("pack_id").distinct()
    rows = written(rows.join(F.broadcast(packs), "pack_id", "left_semi").select(*PANEL_COLUMNS))

    def described(key: str, attributes: list[str]) -> DataFrame:
        return rows.select(key, *attributes).distinct().groupBy(key).agg(*[first_non_null(c) for c in attributes])

    geography = described("facility_id", ["province", "city", "district"]).hint("shuffle_hash")
    out = (rows.groupBy("facility_id", "pack_id", "year", "month", "quarter")
           .agg(F.sum("units").alias("units"), F.sum("sales").alias("sales"))
           .join(geography, "facility_id", "left")
           .join(F.broadcast(described("pack_id", PRODUCT_COLUMNS)), "pack_id", "left"))
    return out.select(*PANEL_COLUMNS, F.lit(0).alias("is_imputed"))


# --------------------------------------------------------------------------
# Feed quality
# --------------------------------------------------------------------------

def feed_quarantine(t: Tables, cfg: ProjectionConfig = DEFAULT_CONFIG,
                    crosswalk: DataFrame | None = None, products: DataFrame | None = None,
                    ) -> DataFrame:
    """Every main- and molecule-folder row that conform rejects, with its first failed rule."""
    crosswalk = crosswalk if crosswalk is not None else facility_crosswalk(t.outlet_universe, cfg)
    products = products if products is not None else product_master(
        t.pack_master, t.pack_legacy, t.pack_molecules, cfg)
    rows = sales_feed_rows(t.sales_feed, ["hospital", "molecule"], cfg) \
        .withColumn("__mol", F.col("folder") == "molecule")
    keys = crosswalk.select("province", "city", "district", "name").withColumn("__known", F.lit(True))
    rows = join_null_safe(rows, keys, ["province", "city", "district", "name"], "left")
    p = products.select("pack_id", "molecule")
    rows = (rows.withColumn("pack_id", normalize_pack("raw_code", cfg.prefix_rules, cfg.pack_width))
                .join(F.broadcast(p), "pack_id", "left"))
    positive = (F.col("units") > 0) & (F.col("sales") > 0)
    reason = (F.when(F.col("__known").isNull(), "no_facility")
              .when(F.col("raw_code").isNull(), "no_pack")
              .when(~in_report_window("year", "quarter", cfg.report_years, cfg.excluded_quarters),
                    "out_of_period")
              .when(~F.coalesce(positive, F.lit(False)), "not_positive")
              .when(F.col("__mol") & ~F.coalesce(F.col("molecule").isin(list(cfg.extract_molecules)),
                                                 F.lit(False)), "other_molecule"))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("source_file", "received_at", F.col("month_raw").alias("month"),
                    "hospital_name", "packcode", "value", "reason"))


def unresolved_facility_names(t: Tables, cfg: ProjectionConfig = DEFAULT_CONFIG,
                              crosswalk: DataFrame | None = None) -> DataFrame:
    """Cleaned name keys of the sales feed that the crosswalk does not know."""
    crosswalk = crosswalk if crosswalk is not None else facility_crosswalk(t.outlet_universe, cfg)
    f = clean_geography(t.sales_feed.where(F.col("hospital_name").isNotNull()), cfg)
    f = f.select("province", "city", F.col("county").alias("district"),
                 clean_name("hospital_name").alias("name"), "value", "month")
    agg = f.groupBy("province", "city", "district", "name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"),
        F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    return join_null_safe(agg, crosswalk.select("province", "city", "district", "name"),
                          ["province", "city", "district", "name"], "left_anti")


def feed_file_inventory(sales_feed: DataFrame) -> DataFrame:
    """Per delivered file: rows, arrival span, months covered and exact copies.

    One scan: whole rows are counted (the file is part of the row, so copies
    are counted within a file), then the distinct rows roll up to their file.
    """
    month = strip_decimal_suffix("month")
    rows = sales_feed.groupBy(*sales_feed.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_file = rows.groupBy("source_file").agg(
        F.sum("__n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
        F.min(month).alias("first_month"), F.max(month).alias("last_month"))
    return per_file.select(
        "source_file", F.split_part("source_file", F.lit("/"), F.lit(1)).alias("folder"),
        "n_rows", "first_received", "last_received", "first_month", "last_month",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_exact_copies"))


def normalize_geography(sales_feed: DataFrame, universe: DataFrame,
                        cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    raw = (sales_feed.select(F.col("province").alias("raw_province"), F.col("city").alias("raw_city"))
           .unionByName(universe.select(F.col("province").alias("raw_province"),
                                        F.col("city").alias("raw_city")))
           .distinct())
    return raw.select("raw_province", "raw_city",
                      clean_province("raw_province", cfg.geo_markers).alias("province"),
                      clean_city("raw_city", cfg.geo_markers, cfg.city_aliases).alias("city"))


def universe_conflicts(universe: DataFrame, cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Repeated universe facilities whose non-null attributes disagree."""
    u = clean_geography(universe, cfg).withColumn("facility_name", clean_name("facility_name"))
    attrs = ["province", "city", "district", "facility_name", "population", "drug_revenue"]
    per = u.groupBy("facility_code").agg(
        F.count(F.lit(1)).alias("__n"), *[F.count_distinct(c).alias(c) for c in attrs])
    long = per.where(F.col("__n") >= 2).select(
        "facility_code", F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"),
                                                      F.col(c).alias("n_values")) for c in attrs]))
        .alias("a"))
    return (long.select("facility_code", "a.attribute", "a.n_values")
            .where(F.col("n_values") >= 2))
