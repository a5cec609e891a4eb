"""The approximate growth percentiles stay within their promised rank error.

``percentile_approx`` with accuracy A returns, for probability p over n
values, a value whose rank lies within n / A of p * n. Checked against the
exact order of every roll-forward step's capped growth.
"""

import math
import os

from panelcast import queries as Q


def test_approx_growth_percentiles_are_within_the_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    approx = {r["step"]: r for r in Q.growth_outlier_stats_approx(spark, root).collect()}
    p = Q.pipeline(spark, root)
    lo, hi = p.cfg.iq_bounds
    probs = {"p25": lo, "p75": hi, "p90": p.cfg.outlier_quantile}
    steps = {name: cleaned for c in p.cohorts() for name, cleaned in p.steps(c)[0].items()}
    assert set(approx) == set(steps)
    for name, cleaned in steps.items():
        values = sorted(r[0] for r in cleaned.select("growth_capped").collect() if r[0] is not None)
        n = len(values)
        assert approx[name]["n_rows"] == cleaned.count()
        slack = math.ceil(n / 10000) + 1
        for col, prob in probs.items():
            v = approx[name][col]
            if n == 0:
                assert v is None
                continue
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= prob * n + slack and at_or_below >= prob * n - slack, (name, col, v)
