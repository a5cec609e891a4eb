"""Comparisons of estimates on small made-up tables."""

import pytest

from panel_rows import PANEL_SCHEMA, panel_row
from panelcast.plans.comparison import audit_comparison, delivery_restatement, late_sales_forecast, sales_change_drivers

SALES = "market string, product string, province string, city string, pack_id string, quarter string, units double, sales double"


def test_restatement_counts_market_copies_once_and_tells_absent_from_zero(spark):
    prior = spark.createDataFrame(
        [("M1", "2020Q1", "P", "C", "a", "k1", 1.0, 10.0), ("M2", "2020Q1", "P", "C", "a", "k1", 1.0, 10.0),
         ("M1", "2020Q1", "P", "C", "b", "k1", 1.0, 5.0), ("M1", "2020Q1", "P", "C", "a", "k2", 0.0, 0.0), ("M1", "2017Q1", "P", "C", "a", "k1", 1.0, 1.0)],
        "market string, quarter string, province string, city string, product string, pack_id string, units double, sales double")
    priced = spark.createDataFrame(
        [("2020Q1", "P", "C", "k1", 3.0, 30.0), ("2020Q1", "P", "C", "k3", 1.0, 7.0), ("2020Q2", "P", "C", "k1", 1.0, 1.0)],
        "quarter string, province string, city string, pack_id string, units double, sales double")
    assert sorted(tuple(r)[3:] for r in delivery_restatement(prior, priced).collect()) == [
        ("k1", 2.0, 15.0, 3.0, 30.0, 2.0), ("k2", 0.0, 0.0, None, None, None), ("k3", None, None, 1.0, 7.0, None)]


def test_audit_shares_count_packs_that_the_other_side_lacks(spark):
    own = spark.createDataFrame([("M", "a", "P", "C", k, q, 1.0, s) for k, q, s in (
        ("k1", "2018Q1", 10.0), ("k1", "2019Q1", 15.0), ("k1", "2019Q1", 15.0), ("k2", "2019Q1", 10.0), ("k2", "2020Q4", 9.0))], SALES)
    audit = spark.createDataFrame([("M", "k1", "2019Q1", 60.0), ("M", "k3", "2019Q1", 20.0), ("M", "k2", "2019Q1", None)],
                                  "market string, pack_id string, quarter string, value double")
    got = {(r.pack_id, r.quarter): tuple(r)[3:] for r in audit_comparison(own, audit).collect()}
    assert got == {("k1", "2018Q1"): (10.0, None, None, 1.0, None, None, None), ("k1", "2019Q1"): (30.0, 60.0, 0.5, 0.75, 0.75, 3.0, None),
                   ("k2", "2019Q1"): (10.0, None, None, 0.25, None, None, None), ("k3", "2019Q1"): (None, 20.0, None, None, 0.25, None, None)}


def test_change_is_split_into_volume_price_gained_and_lost(spark):
    rows = [("M", p, "P", c, "k", q, u, s) for p, c, q, u, s in (
        (None, "C1", "2018Q1", 10.0, 50.0), (None, "C1", "2019Q1", 12.0, 72.0), (None, "C2", "2018Q1", 1.0, 4.0), (None, "C3", "2019Q1", 1.0, 3.0),
        ("a", "C1", "2020Q3", 1.0, 8.0))]
    got = {(r["product"], r.quarter): tuple(r)[3:] for r in sales_change_drivers(spark.createDataFrame(rows, SALES)).collect()}
    assert got == {(None, "2019Q1"): (54.0, 75.0, 10.0, 12.0, 3.0, -4.0), (None, "2020Q1"): (75.0, 0.0, 0.0, 0.0, 0.0, -75.0),
                   ("a", "2020Q3"): (0.0, 8.0, 0.0, 0.0, 8.0, 0.0)}


def test_forecast_grows_a_month_as_older_months_grew(spark):
    # By 202010, 202008 is two months old and 202009 one; what arrives later changes the final sales only.
    gains = spark.createDataFrame([("202008", "202009", 80.0), ("202008", "202010", 20.0), ("202009", "202010", 40.0), ("202009", "202011", 99.0)],
                                  "month string, arrival_month string, sales double")
    panel = spark.createDataFrame([panel_row(m, "F", s) for m, s in (("202008", 100.0), ("202009", 139.0), ("202007", 1.0))], PANEL_SCHEMA)
    got = {r.month: tuple(r)[1:] for r in late_sales_forecast(gains, panel).collect()}
    assert got == {"202008": (100.0, 100.0, 100.0), "202009": (40.0, pytest.approx(50.0), 139.0), "202007": (0.0, 0.0, 1.0)}
    assert {r.sales_known for r in late_sales_forecast(gains.where("false"), panel).collect()} == {0.0}
