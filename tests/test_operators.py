import itertools
import math
import random

from pyspark.sql import functions as F

from panelcast.operators.neighbors import candidate_pairs, knn, normalized_weights, sequential_weights
from panelcast.operators.relational import first_non_null, join_nearest, join_null_safe
from panelcast.operators.stats import exact_percentiles, group_spearman


def test_first_non_null_merges_complementary_rows(spark):
    df = spark.createDataFrame([("f", None, "d1"), ("f", "c2", None)], "k string, city string, district string")
    row = df.groupBy("k").agg(first_non_null("city"), first_non_null("district")).first()
    assert (row["city"], row["district"]) == ("c2", "d1")


def test_null_keys_match_in_joins(spark):
    left = spark.createDataFrame([("a", None, 1), ("b", "x", 2)], "k string, d string, v int")
    right = spark.createDataFrame([("a", None, 10), ("b", "x", 20)], "k string, d string, w int")
    out = sorted(tuple(r) for r in join_null_safe(left, right, ["k", "d"], "left").collect())
    assert out == [("a", None, 1, 10), ("b", "x", 2, 20)]


def test_percentiles_interpolate_between_order_statistics(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 0.5, 1.0, 1.0, 1.5, 2.0, 3.0]], "g double")
    p25, p75, p90 = exact_percentiles(df, "g", [0.25, 0.75, 0.9])
    assert (p25, p75) == (0.75, 1.75) and math.isclose(p90, 2.4)


def _brute_percentile(values, p):
    xs = sorted(values)
    pos = (len(xs) - 1) * p
    lo, hi = math.floor(pos), math.ceil(pos)
    return xs[lo] if lo == hi else (hi - pos) * xs[lo] + (pos - lo) * xs[hi]


def test_ranked_percentiles_equal_brute_force_with_a_hot_value_and_weights(spark):
    rng = random.Random(3)
    # A third of the rows share one value; the rest spread with ties and negatives.
    vals = [1.0] * 400 + [round(rng.uniform(-5, 20), 1) for _ in range(800)] + [None] * 7
    df = spark.createDataFrame([(v,) for v in vals], "g double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_percentiles(df, "g", probs)
    clean = [v for v in vals if v is not None]
    for p, a in zip(probs, got):
        assert math.isclose(a, _brute_percentile(clean, p), abs_tol=1e-12)
    rows = [(float(i % 13), i % 4) for i in range(200)] + [(99.0, None), (50.0, 0)]
    wdf = spark.createDataFrame(rows, "g double, n int")
    expanded = [g for g, n in rows if n for _ in range(n)]
    got = exact_percentiles(wdf, "g", [0.1, 0.9], weight="n")
    assert got == [_brute_percentile(expanded, 0.1), _brute_percentile(expanded, 0.9)]
    empty = spark.createDataFrame([(None,)], "g double")
    assert exact_percentiles(empty, "g", [0.5]) == [None]


def test_spearman_average_ranks_and_constant_side(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("a", 2.0, 2.0), ("a", 2.0, 3.0), ("a", 3.0, 4.0),
                                ("b", 5.0, 1.0), ("b", 5.0, 2.0),
                                ("c", 1.0, 1.0), ("c", None, 2.0)], "g string, x double, y double")
    out = {r["g"]: r["spearman"] for r in group_spearman(df, ["g"], "x", "y").collect()}
    assert math.isclose(out["a"], 0.948683, rel_tol=1e-6)
    assert out["b"] is None and out["c"] is None


def _brute_spearman(pairs):
    def mid_ranks(vs):
        order = sorted(vs)
        return [order.index(v) + (order.count(v) + 1) / 2.0 for v in vs]
    rx, ry = mid_ranks([p[0] for p in pairs]), mid_ranks([p[1] for p in pairs])
    n = len(pairs)
    mx, my = sum(rx) / n, sum(ry) / n
    cov = sum((a - mx) * (b - my) for a, b in zip(rx, ry))
    sx = math.sqrt(sum((a - mx) ** 2 for a in rx))
    sy = math.sqrt(sum((b - my) ** 2 for b in ry))
    return None if sx == 0 or sy == 0 else cov / (sx * sy)


def test_spearman_splits_a_large_group_and_equals_brute_force(spark):
    rng = random.Random(11)
    groups = {"big": [(float(rng.choice([0, 0, 0, 1, 2, 3, 5, 8])), float(rng.randint(0, 40)))
                      for _ in range(1500)]}
    for g in ("s1", "s2", "s3"):
        groups[g] = [(float(rng.randint(0, 5)), float(rng.randint(0, 5))) for _ in range(12)]
    rows = [(g, x, y) for g, ps in groups.items() for x, y in ps]
    df = spark.createDataFrame(rows, "g string, x double, y double").repartition(6)
    out = {r["g"]: r["spearman"] for r in group_spearman(df, ["g"], "x", "y").collect()}
    for g, ps in groups.items():
        want = _brute_spearman(ps)
        assert (out[g] is None) == (want is None) and (want is None or math.isclose(out[g], want, abs_tol=1e-9)), g


def _brute_knn(targets, donors, k):
    out = {}
    for t, tv in targets:
        ds = sorted((round(math.dist(tv, dv), 9), d) for d, dv in donors)
        out[t] = [(d, dist) for dist, d in ds[:k]]
    return out


def test_knn_matches_brute_force_with_ties_and_copies(spark):
    rng = random.Random(7)
    donors = []
    for i in range(120):
        v = [float(rng.choice([0, 0, 1, 5, 50, 200])) for _ in range(6)]
        donors.append((f"d{i:03d}", v))
    # Made-up copies: many donors with one identical vector.
    donors += [(f"z{i:03d}", [0.0] * 6) for i in range(40)]
    targets = [(f"t{i:02d}", [float(rng.choice([0, 1, 7, 300])) for _ in range(6)]) for i in range(30)]
    targets.append(("t_far", [1e6] * 6))
    t = spark.createDataFrame([("c", a, v) for a, v in targets], "g string, target_id string, vec array<double>")
    d = spark.createDataFrame([("c", a, v) for a, v in donors], "g string, donor_id string, vec array<double>")
    got = {}
    for r in knn(t, d, ["g"], 3).collect():
        got.setdefault(r["target_id"], []).append((r["rank"], r["donor_id"], r["distance"]))
    want = _brute_knn(targets, donors, 3)
    assert set(got) == set(want)
    for tid, rows in got.items():
        rows.sort()
        assert [dn for _, dn, _ in rows] == [dn for dn, _ in want[tid]]
        for (_, _, dist), (_, ref) in zip(rows, want[tid]):
            assert math.isclose(dist, ref, rel_tol=1e-12, abs_tol=1e-9)


def test_knn_compares_few_pairs_on_skewed_data(spark):
    """One facility of a thousand times the usual size must not widen the search for the others."""
    rng = random.Random(9)
    kinds = [[rng.choice([0.0, 1.0, 30.0]) * rng.random() for _ in range(5)] for _ in range(25)]
    vector = lambda: [x + rng.random() / 10 for x in rng.choice(kinds)]
    donors = [(f"d{i:04d}", vector()) for i in range(2000)] + [("huge", [40_000.0] * 5)]
    targets = [(f"t{i:03d}", vector()) for i in range(200)]
    frame = lambda rows, name: spark.createDataFrame([("c", a, v) for a, v in rows], f"g string, {name} string, vec array<double>")
    t, d = frame(targets, "target_id"), frame(donors, "donor_id")
    assert candidate_pairs(t, d, ["g"], 3).count() < 0.1 * len(targets) * len(donors)
    got = {}
    for r in knn(t, d, ["g"], 3).orderBy("target_id", "rank").collect():
        got.setdefault(r["target_id"], []).append(r["donor_id"])
    assert got == {a: [x for x, _ in found] for a, found in _brute_knn(targets, donors, 3).items()}


def test_knn_makes_few_rows_of_vectors_without_clusters(spark):
    """Evenly spread vectors of many months are about equally far apart, so hardly any cluster can be left out."""
    rng = random.Random(5)
    vectors = lambda name, n: [(f"{name}{i:03d}", [rng.random() for _ in range(24)]) for i in range(n)]
    targets, donors = vectors("t", 40), vectors("d", 900)
    frame = lambda rows, name: spark.createDataFrame([("c", a, v) for a, v in rows], f"g string, {name} string, vec array<double>")
    t, d = frame(targets, "target_id"), frame(donors, "donor_id")
    assert candidate_pairs(t, d, ["g"], 3).count() < 0.2 * len(targets) * len(donors)
    got = {}
    for r in knn(t, d, ["g"], 3).orderBy("target_id", "rank").collect():
        got.setdefault(r["target_id"], []).append(r["donor_id"])
    assert got == {a: [x for x, _ in found] for a, found in _brute_knn(targets, donors, 3).items()}


def test_knn_takes_few_pairs_of_facilities_that_sell_nearly_the_same(spark):
    rng = random.Random(5)
    # Made-up donors whose sales differ in the last digits only, as sums added up in another order do.
    donors = [(f"d{i:04d}", [v + rng.randint(0, 9) * 1e-13 for v in (3.0, 1.0, 4.0)]) for i in range(2000)]
    targets = [(f"t{i:02d}", [rng.uniform(0, 9) for _ in range(3)]) for i in range(50)]
    t = spark.createDataFrame([("c", *x) for x in targets], "g string, target_id string, vec array<double>")
    d = spark.createDataFrame([("c", *x) for x in donors], "g string, donor_id string, vec array<double>")
    assert candidate_pairs(t, d, ["g"], 3).count() < 0.1 * len(targets) * len(donors)
    got = {a: [] for a, _ in targets}
    for r in knn(t, d, ["g"], 3).orderBy("target_id", "rank").collect():
        got[r["target_id"]].append(r["donor_id"])
    assert got == {a: [x for x, _ in found] for a, found in _brute_knn(targets, donors, 3).items()}


def test_knn_scaled_example(spark):
    # Donors A..D and one target; months scaled by the donors' sample sd.
    xs = {"A": [0, 0, 5], "B": [0, 100, 5], "C": [2, 0, 5], "D": [2, 300, 5]}
    sd = [math.sqrt(4 / 3), math.sqrt(((0 - 100) ** 2 * 2 + (100 - 100) ** 2 + (300 - 100) ** 2) / 3), 0]
    scale = lambda v: [x / s if s else 0.0 for x, s in zip(v, sd)]
    d = spark.createDataFrame([("c", k, scale(v)) for k, v in xs.items()], "g string, donor_id string, vec array<double>")
    t = spark.createDataFrame([("c", "T", scale([0, 20, 9]))], "g string, target_id string, vec array<double>")
    rows = sorted((r["rank"], r["donor_id"], r["distance"]) for r in knn(t, d, ["g"], 3).collect())
    assert [x[1] for x in rows] == ["A", "B", "C"]
    assert [round(x[2], 6) for x in rows] == [0.141421, 0.565685, 1.737815]


def test_weights_sequential_and_normalized(spark):
    e = spark.createDataFrame([("c", "T", 1, "a", 0.0), ("c", "T", 2, "b", 1.0), ("c", "T", 3, "d", 3.0)],
                              "g string, target_id string, rank int, donor_id string, distance double")
    seq = sorted((r["rank"], r["weight"]) for r in sequential_weights(e, ["g"]).collect())
    assert [round(w, 6) for _, w in seq] == [0.571429, 0.378378, 0.208367]
    nrm = sorted((r["rank"], r["weight"]) for r in normalized_weights(e, ["g"]).collect())
    assert [round(w, 6) for _, w in nrm] == [round(4 / 7, 6), round(2 / 7, 6), round(1 / 7, 6)]


def test_nearest_keeps_ties_on_both_sides(spark):
    targets = spark.createDataFrame([("1", "X", 200.0), ("1", "Y", 100.0), ("2", "Z", 5.0), ("9", "E", 1.0)],
                                    "tier string, city string, size double")
    donors = spark.createDataFrame([("1", "A", 100.0), ("1", "B", 300.0), ("1", "B2", 300.0), ("2", "W", 9.0)],
                                   "tier string, city string, size double")
    got = sorted((r["city"], r["donor_city"]) for r in
                 join_nearest(targets, donors, ["tier"], "size", ["city"]).collect())
    drows = donors.collect()
    brute = []
    for tt, t, ts in targets.collect():
        gaps = [(abs(ts - dsz), d) for dt, d, dsz in drows if dt == tt]
        if gaps:
            best = min(g for g, _ in gaps)
            brute += [(t, d) for g, d in gaps if g == best]
    brute.sort()
    assert got == brute == [("X", "A"), ("X", "B"), ("X", "B2"), ("Y", "A"), ("Z", "W")]


def test_nearest_in_a_large_group_spans_partitions_and_keeps_ties(spark):
    rng = random.Random(4)
    sizes = [float(rng.choice([0, 5, 5, 9])) if i % 3 == 0 else rng.randint(0, 4000) / 2 for i in range(700)]
    cities = [("1" if i % 10 else "2", f"c{i}", s) for i, s in enumerate(sizes)] + [("3", "alone", 1.0), ("1", "unknown", None)]
    schema = "tier string, city string, size double"
    everyone, donors = spark.createDataFrame(cities, schema), [c for i, c in enumerate(cities) if i % 9 == 0]

    def brute(targets, others):
        for tier, city, size in targets:
            gaps = [(abs(size - s), d) for t, d, s in donors if t == tier and not (others and d == city)] if size is not None else []
            yield from ((city, d) for g, d in gaps if g == min(gaps)[0])

    held = spark.createDataFrame(donors, schema)
    got = [(r.city, r.donor_city) for r in join_nearest(everyone, held, ["tier"], "size", ["city"]).collect()]
    assert sorted(got) == sorted(brute(cities, False))
    got = [(r.city, r.donor_city) for r in join_nearest(held, held, ["tier"], "size", ["city"], leave_out=True).collect()]
    assert sorted(got) == sorted(brute(donors, True))
