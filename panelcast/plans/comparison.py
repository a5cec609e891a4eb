"""Comparison: estimates beside what was delivered, audited, sold a year ago or reported later.

Two sides of a comparison are stacked and summed in one aggregation, each side in
columns of its own. That needs one shuffle in place of a full join's two, null keys
meet null keys, and a column without any row of its side stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, GapSpec, ProjectionConfig, StepSpec
from panelcast.functions.columns import in_window, month_number

CITY_PACK = ["quarter", "province", "city", "pack_id"]
CELL = ["month", "facility_id", "pack_id"]
POSITION = ["market", "product", "province", "city", "pack_id"]


def side_by_side(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key found on either side, with the sums of both sides' other columns."""
    measures = [c for d in (left, right) for c in d.columns if c not in keys]
    return (left.unionByName(right, allowMissingColumns=True).groupBy(*keys)
            .agg(*[F.sum(c).alias(c) for c in measures]))


def _year_on(quarter: str) -> Column:
    """The same quarter of the next year."""
    return F.concat((F.substring(quarter, 1, 4).cast("int") + 1).cast("string"), F.substring(quarter, 5, 2))


def _with_year_before(rows: DataFrame, keys: list[str], measures: list[str], quarters: list[str]) -> DataFrame:
    """Sums per key and quarter, with those of the year before as `<measure>_before`."""
    rows = rows.where(F.col("quarter").isin(quarters))
    now = rows.select(*keys, "quarter", *measures)
    before = rows.select(*keys, _year_on("quarter").alias("quarter"), *[F.col(c).alias(f"{c}_before") for c in measures])
    return side_by_side(now, before.where(F.col("quarter").isin(quarters)), [*keys, "quarter"])


def delivery_restatement(prior: DataFrame, priced: DataFrame) -> DataFrame:
    """City estimates already delivered beside those of this run, for quarters that both cover.

    The earlier delivery repeats a row for each market of its pack; the copies count once.
    """
    old = prior.drop("market").distinct().select(*CITY_PACK, F.col("units").alias("units_prior"), F.col("sales").alias("sales_prior"))
    new = priced.select(*CITY_PACK, F.col("units").alias("units_now"), F.col("sales").alias("sales_now"))
    both = prior.select("quarter").distinct().join(priced.select("quarter").distinct(), "quarter")
    return (side_by_side(old, new, CITY_PACK).join(both, "quarter", "left_semi")
            .withColumn("sales_ratio", F.try_divide("sales_now", "sales_prior")))


def audit_comparison(market_sales: DataFrame, audit: DataFrame, cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Coverage, share and growth of every pack in its market, by the projection and by the audit.

    A pack that one side lacks still counts in the other side's total.
    """
    key = ["market", "pack_id"]
    own = market_sales.select(*key, "quarter", "sales")
    audited = audit.where(F.col("value").isNotNull()).select(*key, "quarter", F.col("value").cast("double").alias("value_audit"))
    rows = _with_year_before(side_by_side(own, audited, [*key, "quarter"]), key, ["sales", "value_audit"], cfg.report_quarters())
    rows = rows.where(F.col("sales").isNotNull() | F.col("value_audit").isNotNull())
    totals = rows.groupBy("market", "quarter").agg(F.sum("sales").alias("total"), F.sum("value_audit").alias("total_audit"))
    return rows.join(totals, ["market", "quarter"]).select(
        *key, "quarter", "sales", "value_audit", F.try_divide("sales", "value_audit").alias("coverage"),
        F.try_divide("sales", "total").alias("share"), F.try_divide("value_audit", "total_audit").alias("share_audit"),
        F.try_divide("sales", "sales_before").alias("growth"),
        F.try_divide("value_audit", "value_audit_before").alias("growth_audit"))


def sales_change_drivers(market_sales: DataFrame, cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each product's change in sales on the year before, as volume, price, gained and lost positions.

    A position is a pack in a city. One sold in both years adds its change in units at the
    old price to the volume effect and the rest to the price effect. The four effects
    add up to the change.
    """
    quarters = cfg.report_quarters()
    rows = _with_year_before(market_sales, POSITION, ["units", "sales"], quarters)
    rows = rows.where(F.col("quarter").isin([q for q in quarters if f"{int(q[:4]) - 1}{q[4:]}" in quarters]))
    now, before = F.col("sales"), F.col("sales_before")
    at_old_price = F.col("units") * F.coalesce(F.try_divide(before, F.col("units_before")), F.lit(0.0))
    both = now.isNotNull() & before.isNotNull()
    effects = {"sales_before": before, "sales_now": now, "volume_effect": F.when(both, at_old_price - before),
               "price_effect": F.when(both, now - at_old_price), "gained": F.when(before.isNull(), now),
               "lost": F.when(now.isNull(), -before)}
    return rows.groupBy("market", "product", "quarter").agg(
        *[F.coalesce(F.sum(x), F.lit(0.0)).alias(name) for name, x in effects.items()])


def late_sales_forecast(gains: DataFrame, panel: DataFrame, closed: str = "202010",
                        cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each month is expected to reach once late files are in, judged at the end of month `closed`.

    gains holds the sales that each arrival month added to a month. A month's age counts
    the months since; the growth from one age to the next is that of all months old enough
    to show it, and a month's known sales grow through the ages it has yet to reach.
    """
    months = cfg.report_months()
    number = lambda m: int(m[:4]) * 12 + int(m[4:]) - 1
    youngest = min(0, number(closed) - number(months[-1]))
    rows = (gains.where(F.col("month").isin(months) & (F.col("arrival_month") <= closed))
            .groupBy("month", "arrival_month").agg(F.sum("sales").alias("sales")))
    last = F.lit(number(closed)) - month_number("month")
    first = F.greatest(month_number("arrival_month") - month_number("month"), F.lit(youngest))
    known = (rows.where(first <= last).select("month", last.alias("last"), F.explode(F.sequence(first, last)).alias("age"), "sales")
             .groupBy("month", "last", "age").agg(F.sum("sales").alias("sales")))
    # One row for each age: no more than the window has months.
    ages = {r["age"]: r for r in known.groupBy("age").agg(
        F.sum("sales").alias("reached"), F.sum(F.when(F.col("age") < F.col("last"), F.col("sales"))).alias("left")).collect()}
    to_come, factor = {}, 1.0
    for age in range(number(closed) - number(months[0]), youngest - 1, -1):
        if age in ages and age + 1 in ages and ages[age]["left"]:
            factor *= ages[age + 1]["reached"] / ages[age]["left"]
        to_come[age] = factor
    factors = F.create_map(*[F.lit(x) for pair in to_come.items() for x in pair])
    at_close = known.where(F.col("age") == F.col("last")).select("month", F.col("sales").alias("sales_known"))
    final = panel.where(F.col("month").isin(months)).groupBy("month").agg(F.sum("sales").alias("sales_final"))
    sales_known = F.coalesce("sales_known", F.lit(0.0))
    return final.join(at_close, "month", "left").select(
        "month", sales_known.alias("sales_known"),
        (sales_known * F.coalesce(F.element_at(factors, last), F.lit(1.0))).alias("sales_est"), "sales_final")


def year_earlier(cfg: ProjectionConfig) -> tuple[GapSpec, tuple[StepSpec, ...]]:
    """The short gap's profile window and steps as they would have been a year before."""
    back = lambda m: f"{int(m[:4]) - 1}{m[4:]}"
    start, end = cfg.short_gap.window
    spec = GapSpec(f"{cfg.short_gap.name}_backtest", (start, back(end)), cfg.short_gap.k)
    steps = tuple(StepSpec(f"{s.name}_backtest", tuple(map(back, s.observed)) if s.observed else None,
                           tuple(map(back, s.carried)) if s.carried else None) for s in cfg.short_steps)
    return spec, steps


def hide_gap(cohort: DataFrame, name: str, cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """The short gap's cohort, as `name`, without its targets' rows from the first month that the backtest estimates."""
    seen = (F.col("is_target") == 0) | (F.col("month") < cfg.short_steps[0].observed[0])
    return cohort.where(seen).withColumn("cohort", F.lit(name))


def imputation_backtest(estimated: DataFrame, cohort: DataFrame, cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Imputed rows of months that did report, beside what was reported; the absent side is 0."""
    window = cfg.short_steps[0].observed
    named = lambda d, side: d.where(in_window("month", window)).select(
        *CELL, F.col("units").alias(f"units_{side}"), F.col("sales").alias(f"sales_{side}"))
    both = side_by_side(named(estimated, "est"), named(cohort.where(F.col("is_target") == 1), "actual"), CELL)
    return both.fillna(0.0, [c for c in both.columns if c not in CELL])
