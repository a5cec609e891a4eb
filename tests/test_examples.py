"""Worked examples of the imputation, projection, price and delivery formulas."""

import math
from dataclasses import replace
from types import SimpleNamespace

from pyspark.sql import Row
from pyspark.sql import functions as F

from panel_rows import FRAME_SCHEMA, PANEL_SCHEMA, panel_row
from panelcast.config import DEFAULT_CONFIG as CFG, StepSpec
from panelcast.plans import conform as C
from panelcast.plans import impute as I
from panelcast.plans import pricing as P
from panelcast.plans import project as J
from panelcast.plans import report as R
from panelcast.plans import review as V
from panelcast.sources.tables import SCHEMAS


def _series(spark, rows):
    return spark.createDataFrame(rows, "cohort string, target_id string, molecule string, month string, series double")


def test_growth_from_weighted_donor_series(spark):
    # Three donors selling 100 each, then 110, 150 and 200 a year later.
    for weights, expected in (([0.571429, 0.378378, 0.208367], 1.392600), ([4 / 7, 2 / 7, 1 / 7], 1.342857)):
        edges = spark.createDataFrame([("c", "T", f"d{i}", w) for i, w in enumerate(weights)],
                                      "cohort string, target_id string, donor_id string, weight double")
        sales = [100, 100, 100]
        later = [110, 150, 200]
        rows = spark.createDataFrame(
            [("c", f"d{i}", 0, "M", "201801", float(s)) for i, s in enumerate(sales)]
            + [("c", f"d{i}", 0, "M", "201901", float(s)) for i, s in enumerate(later)],
            "cohort string, facility_id string, is_target int, molecule string, month string, sales double")
        g = I.yoy_growth(I.donor_series(edges, rows)).where(F.col("month") == "201801").first()
        assert math.isclose(g["growth"], expected, rel_tol=2e-6)


def test_missing_next_year_is_zero_and_missing_base_has_no_row(spark):
    s = _series(spark, [("c", "T", "M", "201801", 100.0), ("c", "T", "M", "201902", 100.0)])
    out = {r["month"]: r["growth"] for r in I.yoy_growth(s).collect()}
    assert out == {"201801": 0.0, "201902": 0.0}


def test_growth_cleaning_default_cap_and_outliers(spark):
    base = spark.createDataFrame([panel_row("201801", f"f{i}", 10.0, molecule=f"m{i}") for i in range(7)],
                                 PANEL_SCHEMA).drop("is_imputed")
    g = [0.0, 0.5, None, 1.0, 1.5, 2.0, 7.0]
    growth = spark.createDataFrame([("c", f"f{i}", f"m{i}", "201801", x) for i, x in enumerate(g) if x is not None],
                                   "cohort string, target_id string, molecule string, month string, growth double")
    cleaned, rolled = I.run_steps(base, growth, (StepSpec("s", ("201801", "201801")),), CFG)
    got = sorted((r["facility_id"], round(r["growth"], 6)) for r in cleaned["s"].collect())
    assert [x for _, x in got] == [0.0, 0.5, 1.0, 1.0, 1.5, 2.0, 1.166667]
    stats = I.step_stats(cleaned["s"], CFG, "s").first()
    assert (stats["p25"], stats["p75"], round(stats["p90"], 6), stats["n_replaced"]) == (0.75, 1.75, 2.4, 1)
    moved = rolled["s"].where(F.col("facility_id") == "f4").first()
    assert (moved["month"], moved["quarter"], moved["sales"], moved["is_imputed"]) == ("201901", "2019Q1", 15.0, 1)
    assert moved["sales"] / moved["units"] == 10.0


def _projection_case(spark, district):
    panel = spark.createDataFrame([panel_row("201801", "A", 60.0, district=district),
                                   panel_row("201802", "B", 5.0, district=district)], PANEL_SCHEMA)
    frame = spark.createDataFrame([("A", "PV", "C1", district, 100.0, True, 1),
                                   ("B", "PV", "C1", district, 200.0, True, 1),
                                   ("C", "PV", "C1", district, 600.0, False, 1)], FRAME_SCHEMA)
    return panel, frame


def test_ratio_projection_frame_and_sample_scope(spark):
    for district in ("D1", None):
        panel, frame = _projection_case(spark, district)
        for scope, slope, total in (("frame", 0.1, 120.0), ("sample", 0.2, 180.0)):
            fit = J.fit_slopes(panel, frame, scope).where(F.col("month") == "201801").first()
            assert math.isclose(fit["slope"], slope)
            out = J.project_sampled_cities(panel, frame, scope).where(F.col("month") == "201801").first()
            assert out["district"] == district and math.isclose(out["sales"], total)
            grid = J.projection_grid(panel, frame)
            lit = J.project_from_grid(grid, J.fit_from_grid(grid, scope)).where(F.col("month") == "201801").first()
            assert math.isclose(lit["sales"], total)
        fit = J.projection_fit(panel, frame).where(F.col("month") == "201801").first()
        assert fit["spearman"] is None and fit["intercept"] == 0.0


def test_projection_counts_repeated_panel_rows_like_the_grid(spark):
    # A facility matching two panel rows of one cell has two grid rows.
    panel = spark.createDataFrame([panel_row("201801", "A", 60.0), panel_row("201801", "A", 60.0),
                                   panel_row("201801", "B", 30.0)], PANEL_SCHEMA)
    frame = spark.createDataFrame([("A", "PV", "C1", "D1", 100.0, True, 1), ("B", "PV", "C1", "D1", 50.0, True, 1),
                                   ("C", "PV", "C1", "D1", 400.0, False, 1), ("C", "PV", "C1", "D1", 400.0, False, 2)],
                                  FRAME_SCHEMA)
    grid = J.projection_grid(panel, frame)
    lit = sorted(round(r["sales"], 9) for r in J.project_from_grid(grid, J.fit_from_grid(grid)).collect())
    agg = sorted(round(r["sales"], 9) for r in J.project_sampled_cities(panel, frame).collect())
    assert lit == agg


def test_projection_reads_the_panel_once(spark, tmp_path, capsys):
    panel, frame = _projection_case(spark, "D1")
    panel.write.parquet(f"{tmp_path}/panel")
    J.project_sampled_cities(spark.read.parquet(f"{tmp_path}/panel"), frame).explain()
    # What is left to do starts from sums that are written, not from the panel.
    assert f"{tmp_path}/panel" not in capsys.readouterr().out


def test_tiers_and_city_universe_defaults(spark):
    strata = spark.createDataFrame([("X", None, 1, None), ("X", None, 1, 2), ("Y", None, 1, None)],
                                   "city string, district string, segment int, tier int")
    tiers = {r["city"]: r["tier"] for r in J.city_tiers(strata, CFG).collect()}
    assert tiers == {"X": 2, "Y": 5}
    master = spark.createDataFrame([("f1", "P", "Z", None, 10.0, 5.0)],
                                   "facility_id string, province string, city string, district string, size double, population double")
    assert J.city_universe(master, J.city_tiers(strata, CFG), CFG).first()["tier"] == 1


def test_other_cities_scaled_from_nearest_donor(spark):
    cell = ("2019", "201901", "2019Q1")
    projected = spark.createDataFrame(
        [(*cell, "P", c, None, "A", "N", "M", "PR", "K", s) for c, s in (("A", 10.0), ("B", 60.0))],
        "year string, month string, quarter string, province string, city string, district string, atc4 string, "
        "nfc string, molecule string, product string, pack_id string, sales double")
    tiers = spark.createDataFrame([(c, 1) for c in "ABCD"] + [("E", 2)], "city string, tier int")
    universe = spark.createDataFrame([("P", c, t, s, 1.0) for c, t, s in
                                      (("A", 1, 100.0), ("B", 1, 300.0), ("C", 1, 200.0), ("D", 1, 900.0), ("E", 2, 50.0))],
                                     "province string, city string, tier int, size double, population double")
    matches = J.match_donor_city(projected, tiers, universe, CFG)
    donor_sales = J.donor_city_sales(projected, tiers, universe, CFG)
    cap = J.city_slope_cap(matches, donor_sales, CFG)
    assert math.isclose(cap["p90"], 2.6) and cap["n_rows"] == 5
    out = {r["city"]: r["sales"] for r in J.project_other_cities(projected, matches, donor_sales, CFG, cap).collect()}
    assert out.keys() == {"A", "B", "C", "D"}
    assert (out["A"], out["B"], out["C"]) == (10.0, 60.0, 60.0) and math.isclose(out["D"], 156.0)


def test_backtest_leaves_each_city_out_of_its_own_estimate(spark):
    rows = [("2019Q1", "P", "A", 1, 100.0, 10.0), ("2019Q1", "P", "B", 1, 300.0, 60.0), ("2019Q2", "P", "A", 1, 100.0, 5.0), ("2019Q1", "P", "E", 2, 7.0, 1.0)]
    donors = spark.createDataFrame(rows, "quarter string, province string, city string, tier int, city_size double, sales double")
    for cap, b in ((None, 30.0), (2.0, 20.0)):
        got = {(r["quarter"], r["city"]): (r["n_donors"], r["sales_est"]) for r in J.city_projection_backtest(donors, cap).collect()}
        assert got.pop(("2019Q1", "A"))[0] == 1 and math.isclose(J.city_projection_backtest(donors, cap).where("city = 'A' and quarter = '2019Q1'").first()["sales_est"], 20.0)
        assert got == {("2019Q1", "B"): (1, b), ("2019Q2", "A"): (1, 0.0), ("2019Q1", "E"): (0, None)}


def test_price_levels_fall_back_in_order(spark):
    def row(q, prov, city, sales, units):
        return (q[:4], q[:4] + "01", q, prov, city, None, "f", "A", "N", "M", "PR", "K", units, sales, 0)
    panel = spark.createDataFrame([row("2019Q1", "P", "a", 100.0, 10.0), row("2019Q1", "R", "b", 300.0, 10.0),
                                   row("2019Q2", "P", "c", 60.0, 2.0)], PANEL_SCHEMA)
    ladder = P.price_ladder(panel)

    def proj(q, prov, city):
        return (q[:4], q[:4] + "01", q, prov, city, "A", "N", "M", "PR", "K", 10.0)
    projected = spark.createDataFrame([proj("2019Q1", "P", "a"), proj("2019Q2", "P", "a"), proj("2019Q1", "P", "new"),
                                       proj("2019Q3", "P", "new"), proj("2019Q1", "S", "x"), proj("2019Q3", "S", "x"),
                                       proj("2018Q1", "S", "x")],
                                      "year string, month string, quarter string, province string, city string, "
                                      "atc4 string, nfc string, molecule string, product string, pack_id string, sales double")
    got = {(r["quarter"], r["city"]): (round(r["price"], 6), r["price_level"])
           for r in P.apply_prices(projected, ladder, CFG).collect()}
    assert got == {("2019Q1", "a"): (10.0, 1), ("2019Q2", "a"): (10.0, 2), ("2019Q1", "new"): (10.0, 3),
                   ("2019Q3", "new"): (13.333333, 4), ("2019Q1", "x"): (20.0, 5), ("2019Q3", "x"): (20.909091, 6)}


def test_delivery_rounding_half_even_and_treatment_days(spark):
    ms = spark.createDataFrame([("MK", "2019Q1", "K", 10.126, 1.25)],
                               "market string, quarter string, pack_id string, sales double, units double")
    dims = spark.createDataFrame([("K", "CORP", "MT", "A", "M", "PR", "PK", 2.0, 0.5)],
                                 "pack_id string, corp_desc string, mnf_type_desc string, atc4 string, molecule string, "
                                 "product string, pack_desc string, pack_size double, dose double")
    out = {r["measurement"]: r["amount"] for r in R.national_delivery(ms, dims, CFG).collect()}
    assert out == {"Value(RMB)": 10.13, "Volume(Dosage unit)": 2.0, "T day": 5.0}


def test_projection_rate_full_join(spark):
    def prow(q, city, sales):
        return (q[:4], q[:4] + "01", q, "P", city, None, "f", "A", "N", "M", "PR", "K", 1.0, sales, 0)
    raw = spark.createDataFrame([prow("2019Q1", "a", 50.0), prow("2019Q1", "c", 50.0)], PANEL_SCHEMA)
    priced = spark.createDataFrame([prow("2019Q1", "a", 200.0), prow("2019Q1", "b", 80.0)], PANEL_SCHEMA)
    mk = spark.createDataFrame([("K", "MK")], "pack_id string, market string")
    out = {r["city"]: r["rate"] for r in V.projection_rate(raw, priced, mk, CFG).collect()}
    assert out == {"a": 4.0, "b": None, "c": 0.0}


def test_coded_history_merges_listed_facility_codes(spark):
    """A listed old code becomes its successor, other codes stay, and copies under one code count once."""
    t = SimpleNamespace(coded_feed=spark.createDataFrame(
        [("201801", code, "P000001", 1.0, sales) for code, sales in (("OLD", 5.0), ("OLD", 5.0), ("NEW", 5.0), ("ELSE", 7.0), ("#N/A", 9.0))],
        "sale_month string, facility_code string, pfc string, unit double, value double"))
    master = spark.createDataFrame([("NEW", "D1")], "facility_id string, district string")
    products = spark.createDataFrame([("P000001", "A", "N", "M", "PR")], "pack_id string, atc4 string, nfc string, molecule string, product string")
    rows = C.conform_coded_history(t, replace(CFG, facility_recodes=(("OLD", "NEW"),)), master, products).collect()
    assert sorted((r["facility_id"], r["district"], r["sales"]) for r in rows) == [("ELSE", None, 7.0), ("NEW", "D1", 5.0)]


def test_feeds_are_cleaned_once_for_the_panel(spark, capsys):
    feed = spark.createDataFrame([panel_row("202001", "F1", 5.0), panel_row("202001", "F1", 7.0)], PANEL_SCHEMA).drop("is_imputed")
    packs = spark.createDataFrame([("P000001", "M1")], "pack_id string, market string")
    panel = C.consolidate_panel([feed], packs)
    panel.explain()
    assert "ExistingRDD" not in capsys.readouterr().out
    assert [r["sales"] for r in panel.collect()] == [12.0]


def test_a_cell_with_two_descriptions_is_summed_once(spark):
    feed = spark.createDataFrame([panel_row("202001", "F1", 5.0, district="D2"), panel_row("202001", "F1", 7.0, district=None),
                                  panel_row("202002", "F1", 1.0, district="D1", molecule=None)], PANEL_SCHEMA).drop("is_imputed")
    packs = spark.createDataFrame([("P000001", "M1")], "pack_id string, market string")
    rows = C.consolidate_panel([feed], packs).collect()
    assert sorted((r["month"], r["district"], r["molecule"], r["sales"]) for r in rows) == [
        ("202001", "D1", "M", 12.0), ("202002", "D1", "M", 1.0)]


def test_sales_of_other_packs_are_left_out_before_copies_are_looked_for(spark):
    sale = lambda code: Row(source_file="hospital/2020-02/a", received_at=None, year="2020", month="202001", quarter="2020Q1", province="PV",
                            city="C1", county="D1", hospital_name="N", packcode=code, prd_desc="PR", price=1.0, volume=2.0, value=2.0)
    feed = spark.createDataFrame([sale(c) for c in ("12345", "12345", "0012345", "7654321", None)], SCHEMAS["sales_feed"])
    packs = spark.createDataFrame([("0012345", "M1"), ("0012345", "M2")], "pack_id string, market string")
    keys = C.sales_keys(feed, "hospital", CFG, packs)
    assert sorted(r["raw_code"] for r in keys.collect()) == ["0012345", "12345"]


def test_copies_and_names_are_found_without_sorting_every_sale(spark, capsys):
    sale = lambda month, sales: Row(source_file="hospital/2020-02/a", received_at=None, year="x", month=month, quarter="x", province="PV",
                                    city="C1", county=None, hospital_name="N", packcode="P000001", prd_desc="PR", price=1.0, volume=2.0, value=sales)
    feed = spark.createDataFrame([sale(m, s) for m, s in (("202005", 2.0), ("202005.0", 2.0), ("20200517", 2.0), ("202005", 3.0))], SCHEMAS["sales_feed"])
    crosswalk = spark.createDataFrame([("PV", "C1", None, "N", "F1")], "province string, city string, district string, name string, facility_id string")
    products = spark.createDataFrame([("P000001", "A", "N", "M", "PR")], "pack_id string, atc4 string, nfc string, molecule string, product string")
    sales = C.resolve_sales_keys(C.sales_keys(feed, "hospital", CFG), crosswalk, products, CFG)
    sales.explain()
    assert "Sort" not in capsys.readouterr().out
    assert sorted((r["year"], r["month"], r["quarter"], r["facility_id"], r["sales"]) for r in sales.collect()) == [
        ("2020", "202005", "2020Q2", "F1", 2.0), ("2020", "202005", "2020Q2", "F1", 3.0)]
