"""Run parameters of the projection.

Every place name, period window, code rule and threshold that the jobs use is a
field here, so that another market or another year is a new ``ProjectionConfig``
rather than a code change. The defaults describe the antiplatelet market of the
community-health-centre panel that the package was written for.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class GapSpec:
    """One imputation cohort: which facilities are filled and from whom."""

    name: str
    window: tuple[str, str]          # profile months, inclusive, yyyyMM text
    k: int = 3                       # neighbours per target


@dataclass(frozen=True)
class StepSpec:
    """One roll-forward step.

    Its base rows are the observed target rows of ``observed`` plus the
    previous step's output rows of ``carried`` (both inclusive month ranges,
    or None for none); they are moved one year on.
    """

    name: str
    observed: tuple[str, str] | None
    carried: tuple[str, str] | None = None


@dataclass(frozen=True)
class ProjectionConfig:
    # Geography cleaning: the province and city marker characters removed
    # anywhere in a name, and the city aliases applied after that (the
    # municipal-district placeholder 市辖区 loses its 市 and becomes the capital).
    geo_markers: str = "省市"
    city_aliases: tuple[tuple[str, str], ...] = (("辖区", "京原"),)

    # Reporting window: these years, without these quarters.
    report_years: tuple[str, ...] = ("2018", "2019", "2020")
    excluded_quarters: tuple[str, ...] = ("2020Q4",)

    # Retired product prefixes and their successors; the last two characters
    # of the 7-character pack code are kept. Applied in this order, once.
    prefix_rules: tuple[tuple[str, str], ...] = (("31207", "52814"), ("08350", "61093"))
    pack_width: int = 7
    corp_width: int = 4

    # Facility codes of the code-keyed history merged into another code
    # (old code, new code); none by default.
    facility_recodes: tuple[tuple[str, str], ...] = ()

    # The two-molecule extract keeps exactly these molecules.
    extract_molecules: tuple[str, ...] = ("VARIGREL", "TORAGRELOR")

    # The single-city feed carries no geography of its own.
    city_feed_province: str = "南岭"
    city_feed_city: str = "穗阳"

    # Long gap: a municipality observed only up to the end of its history,
    # filled from the donor province's facilities.
    long_gap_province: str = "海川"
    long_gap_donor_province: str = "京原"
    long_gap: GapSpec = field(default_factory=lambda: GapSpec("long", ("201701", "201803")))
    # Three chained steps: 2017Q2-Q4 to 2018, 2018 (observed Q1 plus step one)
    # to 2019, 2019Q1-Q3 to 2020. The observed anchor quarter is kept as is.
    long_steps: tuple[StepSpec, ...] = (
        StepSpec("long1", ("201704", "201712")),
        StepSpec("long2", ("201801", "201803"), ("000000", "999999")),
        StepSpec("long3", None, ("201901", "201909")),
    )
    long_anchor_quarters: tuple[str, ...] = ("2018Q1",)

    # Short gap: one city missing its last quarter; donors are all other
    # facilities outside that city and outside the long-gap province.
    short_gap_city: str = "穗阳"
    short_gap: GapSpec = field(default_factory=lambda: GapSpec("short", ("201801", "202009")))
    # One step: the city's 2019Q3 moved on to the missing 2020Q3.
    short_steps: tuple[StepSpec, ...] = (StepSpec("short1", ("201907", "201909")),)

    # Growth cleaning.
    growth_default: float = 1.0
    growth_cap: float = 3.0
    outlier_quantile: float = 0.9
    iq_bounds: tuple[float, float] = (0.25, 0.75)

    # Segments: the long-gap municipality is split by district, every other
    # city by city alone; facilities with no segment row get this one.
    segment_split_city: str = "海川"
    default_segment: int = 1

    # Tiers: a listed city with no tier, and a city not listed at all.
    listed_city_default_tier: int = 5
    unlisted_city_tier: int = 1

    # Price proxy: the long-gap city borrows the donor city's city-level
    # prices outside its last observed quarter (only the city key is swapped).
    price_proxy_city: str = "海川"
    price_proxy_donor_city: str = "京原"
    price_proxy_own_quarter: str = "2018Q1"

    # Delivery.
    channel: str = "CHC"
    # Measurement labels of the long-form delivery, in report order.
    measurements: tuple[str, ...] = ("Value(RMB)", "Volume(Dosage unit)", "T day")

    # Class labels of the market report and the ATC codes that each covers.
    market_classes: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("core", ("K07A1",)), ("related", ("K07A2", "K07B1", "K07C3")))

    # Review extracts start in this year.
    review_from_year: str = "2018"

    def report_months(self) -> list[str]:
        """Every calendar month of the reporting window, as yyyyMM."""
        return [f"{y}{m:02d}" for y in self.report_years for m in range(1, 13)
                if f"{y}Q{(m + 2) // 3}" not in self.excluded_quarters]

    def report_quarters(self) -> list[str]:
        """Every quarter of the reporting window, as yyyyQn."""
        return list(dict.fromkeys(f"{m[:4]}Q{(int(m[4:]) + 2) // 3}" for m in self.report_months()))


DEFAULT_CONFIG = ProjectionConfig()
