"""Grouped statistics against brute-force versions computed in Python."""

import math
import random

import numpy as np

from commentlens.functions.hashing import hashed_tf, explode_sparse, term_buckets
from commentlens.functions.stats import (
    compare_auc, exact_auc, exact_quantiles, grid_counts, grid_density, kernel_density, value_counts, wilson_interval)
from pyspark.sql import functions as F


def brute_auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_auc_fixture(spark):
    df = spark.createDataFrame([(0.1, False), (0.45, True), (0.45, False), (0.9, True)],
                               "s double, y boolean")
    row = exact_auc(df, "s", "y").first()
    assert row.n == 4 and row.n_positive == 2
    assert abs(row.auc - 0.875) < 1e-12


def test_auc_matches_brute_force_per_group(spark):
    rnd = random.Random(7)
    rows = []
    for g, n in (("hot", 3000), ("small", 40), ("one_class", 25)):
        for _ in range(n):
            s = round(rnd.random(), 2)  # many ties
            y = g != "one_class" and rnd.random() < s
            rows.append((g, s, y))
    rows.append(("hot", None, True))
    df = spark.createDataFrame(rows, "g string, s double, y boolean")
    got = {r.g: r.auc for r in exact_auc(df, "s", "y", by="g", bins=16).collect()}
    for g in ("hot", "small", "one_class"):
        want = brute_auc([(s, y) for gg, s, y in rows if gg == g and s is not None])
        if want is None:
            assert got[g] is None
        else:
            assert abs(got[g] - want) < 1e-12


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 50)) / 50) for _ in range(2000)]
    rows += [("tiny", 0.3), ("pair", 0.2), ("pair", 0.8), ("pair", float("nan")), ("pair", None)]
    rows += [("same", 0.5)] * 7
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    got = {(r.g, r.q): r.value for r in exact_quantiles(df, "v", qs, "g", bins=8).collect()}
    for g in ("hot", "tiny", "pair", "same"):
        vals = [v for gg, v in rows if gg == g and v is not None and not math.isnan(v)]
        for q in qs:
            assert abs(got[(g, q)] - float(np.quantile(vals, q))) < 1e-12


def test_kernel_density_fixture(spark):
    rows = [("v", s) for s in (0.1, 0.45, 0.5, 0.7, 0.9)] + [("v", float("nan")), ("flat", 0.4),
                                                            ("flat", 0.4)]
    out = kernel_density(spark.createDataFrame(rows, "g string, s double"), "s", "g").collect()
    v = {r.point: r for r in out if r.g == "v"}
    assert len(v) == 101
    assert abs(v[0].mean - 0.53) < 1e-12
    assert abs(v[0].bandwidth - 0.143333) < 1e-6
    assert abs(v[0].x - 0.1) < 1e-12 and abs(v[100].x - 0.9) < 1e-12
    assert abs(v[0].density - 0.596323) < 1e-6
    assert abs(v[50].density - 1.313424) < 1e-6
    assert abs(v[100].density - 0.782314) < 1e-6
    flat = [r for r in out if r.g == "flat"]
    assert len(flat) == 101 and all(r.bandwidth is None and r.density is None for r in flat)


def brute_density(vals, points=101):
    """n, mean, Silverman bandwidth and the Gaussian density on the grid, in numpy."""
    v = np.asarray(vals, dtype=float)
    n = len(v)
    sd = float(np.std(v, ddof=1)) if n > 1 else None
    if sd is None or sd == 0:
        h = None
    else:
        iqr = float(np.quantile(v, 0.75) - np.quantile(v, 0.25))
        h = 1.06 * (min(sd, iqr / 1.34) if iqr > 0 else sd) * n ** -0.2
    xs = [v.min() + i * (v.max() - v.min()) / (points - 1) for i in range(points)]
    dens = [None if h is None else
            float(np.exp(-((x - v) / h) ** 2 / 2).sum() / (n * h * math.sqrt(2 * math.pi)))
            for x in xs]
    return n, float(v.mean()), h, xs, dens


def test_kernel_density_matches_brute_force_per_group(spark):
    rnd = random.Random(11)
    rows = [("hot", round(rnd.betavariate(2, 5), 3)) for _ in range(3000)]  # many ties
    rows += [("spread", rnd.uniform(-5, 5)) for _ in range(60)]
    rows += [("single", 0.25), ("single", None), ("single", float("nan"))]
    df = spark.createDataFrame(rows, "g string, s double")
    out = kernel_density(df, "s", "g", bins=8).collect()
    for g in ("hot", "spread", "single"):
        vals = [v for gg, v in rows if gg == g and v is not None and not math.isnan(v)]
        n, mean, h, xs, dens = brute_density(vals)
        got = sorted((r for r in out if r.g == g), key=lambda r: r.point)
        assert [r.point for r in got] == list(range(101))
        for r, x, d in zip(got, xs, dens):
            assert r.n == n and abs(r.mean - mean) < 1e-9 and abs(r.x - x) < 1e-9
            if h is None:
                assert r.bandwidth is None and r.density is None
            else:
                assert abs(r.bandwidth - h) < 1e-9 and abs(r.density - d) < 1e-9 * max(1.0, d)


def test_wilson_interval(spark):
    lo, hi = wilson_interval(F.col("k"), F.col("n"))
    row = spark.createDataFrame([(2, 5)], "k long, n long").select(lo.alias("lo"), hi.alias("hi")).first()
    z, n, p = 1.959964, 5, 0.4
    centre = (p + z * z / (2 * n)) / (1 + z * z / n)
    half = z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n)
    assert abs(row.lo - (centre - half)) < 1e-12 and abs(row.hi - (centre + half)) < 1e-12


def test_hash_buckets_and_counts(spark):
    docs = spark.createDataFrame([(1, ["кот", "плохой", "плохой"]), (2, ["кот"]), (3, [])],
                                 "id long, lemmas array<string>")
    tf = {(r.id, r.bucket): r.tf for r in
          hashed_tf(docs, "lemmas", "v").select("id", explode_sparse("v")).collect()}
    assert tf == {(1, 628): 1.0, (1, 1958): 2.0, (2, 628): 1.0}
    terms = spark.createDataFrame([("кот",), ("плохой",)], "lemma string")
    assert {r.lemma: r.bucket for r in term_buckets(terms, "lemma").collect()} == {
        "кот": 628, "плохой": 1958}


def test_equal_scores_have_no_density(spark):
    df = spark.createDataFrame([(0.1,)] * 3, "s double")
    rows = kernel_density(df, "s").collect()
    assert len(rows) == 101
    assert all(r.n == 3 and r.bandwidth is None and r.density is None for r in rows)


def test_given_bandwidth_and_threshold(spark):
    from commentlens.plans.report_jobs import negativity_summary

    df = spark.createDataFrame([("v", 0.45), ("v", 0.6), ("v", 0.2)], "video_id string, negative_proba double")
    assert kernel_density(df, "negative_proba", bandwidth=0.05).first().bandwidth == 0.05
    assert negativity_summary(df, ["video_id"]).first().n_negative == 1
    assert negativity_summary(df, ["video_id"], threshold=0.44).first().n_negative == 2


def test_close_values_of_a_hot_group_spread_over_bins(spark):
    close = F.when(F.col("id") % 100 == 0, F.col("id").cast("double")).otherwise(0.5 + F.col("id") / 1e8)
    df = spark.range(20_000).select(F.lit("hot").alias("g"), close.alias("v"))
    binned = value_counts(df, "v", "g", bins=16)
    sizes = [r["count"] for r in binned.groupBy("_bin").count().collect()]
    assert len(sizes) == 16 and max(sizes) < 3 * 20_000 / 16
    got = exact_quantiles(binned, "v", [0.1, 0.5, 0.999], "g", counted=True).orderBy("q").collect()
    want = np.quantile([r.v for r in df.collect()], [0.1, 0.5, 0.999])
    assert np.allclose([r.value for r in got], want, rtol=1e-12)


def test_comparison_of_two_areas_matches_plain_python(spark):
    """DeLong's interval, from the pairs of rows of both classes one by one."""
    r = np.random.default_rng(4)
    rows = [(g, bool(r.random() < 0.4), float(r.integers(0, 12)), float(r.integers(0, 30))) for g in "ab" for _ in range(70)]
    rows += [("one", True, 1.0, 2.0), ("one", True, 3.0, 2.0)]
    df = spark.createDataFrame(rows, "g string, hit boolean, x double, y double")
    got = {row.g: row for row in compare_auc(df, "x", "y", F.col("hit"), ["g"]).collect()}
    for g in "ab":
        parts = []
        for k in (2, 3):
            pos, neg = (np.array([row[k] for row in rows if row[0] == g and row[1] == hit]) for hit in (True, False))
            won = (pos[:, None] > neg) + (pos[:, None] == neg) / 2
            parts.append((won.mean(1), won.mean(0)))
        v1, v0 = (np.var(parts[1][i] - parts[0][i], ddof=1) / len(parts[0][i]) for i in (0, 1))
        a, b = parts[0][0].mean(), parts[1][0].mean()
        half = 1.959964 * np.sqrt(v1 + v0)
        assert np.allclose([got[g].auc, got[g].auc_other, got[g].difference, got[g].lower, got[g].upper],
                           [a, b, b - a, b - a - half, b - a + half])
    assert got["one"].n_negative == 0 and got["one"].auc is None and got["one"].lower is None


def assert_density_within_bounds(got, exact, key):
    """n, mean and x equal; bandwidth within 1%, density within 1% of the group's greatest."""
    got = {(r[key], r.point): r for r in got}
    assert len(got) == len(exact) > 0
    top = {}
    for r in exact:
        top[r[key]] = max(top.get(r[key], 0), r.density or 0)
    for e in exact:
        g = got[e[key], e.point]
        assert g.n == e.n and math.isclose(g.mean, e.mean, rel_tol=1e-12) and abs(g.x - e.x) < 1e-12
        if e.bandwidth is None:
            assert g.bandwidth is None and g.density is None
        elif e.bandwidth >= 0.001:
            assert abs(g.bandwidth - e.bandwidth) <= 0.01 * e.bandwidth
            assert abs(g.density - e.density) <= 0.01 * top[e[key]]


def test_density_from_grid_counts_stays_within_its_bounds(spark):
    rnd = random.Random(11)
    values = {
        "wide": [rnd.random() for _ in range(3000)],
        "two_peaks": [min(max(rnd.gauss(m, 0.02), 0), 1) for m in (0.2, 0.8) for _ in range(1000)],
        # Narrow, with far ends: the points of the grid lie many bandwidths apart.
        "narrow": [0.5051 + rnd.uniform(-1, 1) * 0.006 for _ in range(2000)] + [0.0, 1.0],
        # More than half are equal, so the quartile distance is 0.
        "mostly_equal": [0.37] * 60 + [rnd.random() for _ in range(40)],
        "equal": [0.4] * 5, "single": [0.3], "pair": [0.2, 0.9],
    }
    rows = [(g, v) for g, vs in values.items() for v in vs] + [("wide", None), ("wide", float("nan"))]
    df = spark.createDataFrame(rows, "g string, s double")
    parts = df.randomSplit([0.2, 0.5, 0.3], seed=1)
    cells = grid_counts(parts[0], "s", ["g"]).union(grid_counts(parts[1], "s", ["g"])).union(grid_counts(parts[2], "s", ["g"]))
    assert_density_within_bounds(grid_density(cells, ["g"]).collect(), kernel_density(df, "s", "g").collect(), "g")
