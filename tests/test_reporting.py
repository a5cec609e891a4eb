"""Reporting gaps, market figures and name suggestions on small made-up tables."""

import random
from panelcast.plans.report import market_dynamics


def test_market_dynamics_classes_shares_and_moving_totals(spark):
    rows = [("M", q, atc, p, s) for q, atc, p, s in (
        ("2018Q1", "K07A1", "a", 10.0), ("2018Q1", "K07A1", "a", 10.0), ("2018Q4", "K07A1", "a", 30.0), ("2019Q1", "K07A1", "a", 40.0),
        ("2018Q1", "X", "b", 60.0), ("2018Q1", None, "b", 20.0), ("2018Q1", "K07B1", None, 0.0), ("2020Q4", "K07A1", "late", 5.0))]
    out = market_dynamics(spark.createDataFrame(rows, "market string, quarter string, atc4 string, product string, sales double")).collect()
    assert len(out) == 3 * 11 and {(r.category, r["product"]) for r in out} == {("core", "a"), (None, "b"), ("related", None)}
    a = {r.quarter: tuple(r)[4:] for r in out if r["product"] == "a"}
    assert a["2018Q1"] == (20.0, 0.2, None, None, None) and a["2018Q4"] == (30.0, 1.0, None, 50.0, None)
    assert a["2019Q1"] == (40.0, 1.0, 2.0, 70.0, None) and a["2019Q4"] == (0.0, None, 0.0, 40.0, 0.8)
    assert a["2020Q3"] == (0.0, None, None, 0.0, 0.0)


def edits(a, b):
    """The fewest single-character edits between two texts."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
