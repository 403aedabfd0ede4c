"""Ranking metrics and quantiles against brute-force definitions on small built tables."""

from __future__ import annotations

import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from rebuy.operators import metrics as M
from rebuy.operators.drift import input_drift

# Scores with heavy ties, a lone positive at the top and a repeated row.
ROWS = [(0.9, True), (0.5, False), (0.5, True), (0.5, False), (0.2, False), (0.2, True), (0.1, False),
        (0.1, False), (0.7, False), (0.7, True), (0.7, True), (0.3, False), (0.3, False)]


def brute_auc(rows):
    pos = [s for s, y in rows if y]
    neg = [s for s, y in rows if not y]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def brute_ap(rows):
    total = sum(1 for _, y in rows if y)
    ap = 0.0
    for s in sorted({s for s, _ in rows}, reverse=True):
        at = [y for t, y in rows if t == s]
        ge = [y for t, y in rows if t >= s]
        ap += sum(at) * (sum(ge) / len(ge))
    return ap / total


def brute_quantile(values, q):
    v = sorted(values)
    h = q * (len(v) - 1)
    lo = int(h)
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (h - lo) * (v[hi] - v[lo])


def table(spark, rows):
    df = spark.createDataFrame(rows, "propensity double, repeated_within_window boolean")
    return M.score_table(df)


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_auc_and_ap_match_pair_counting(spark, seed):
    rng = random.Random(seed)
    rows = ROWS + [(round(rng.random(), 2), rng.random() < 0.3) for _ in range(200)]
    got = M.ranking_metrics(table(spark, rows)).first()
    assert got["roc_auc"] == pytest.approx(brute_auc(rows), abs=1e-12)
    assert got["average_precision"] == pytest.approx(brute_ap(rows), abs=1e-12)


def test_auc_is_null_without_both_classes(spark):
    got = M.ranking_metrics(table(spark, [(0.3, False), (0.4, False)])).first()
    assert got["roc_auc"] is None


def test_quantiles_interpolate_linearly(spark):
    rng = random.Random(5)
    rows = ROWS + [(round(rng.random(), 3), rng.random() < 0.2) for _ in range(97)]
    got = {r["tenths"]: r["quantile"] for r in M.quantiles(table(spark, rows), list(range(1, 10))).collect()}
    for j in range(1, 10):
        assert got[j] == pytest.approx(brute_quantile([s for s, _ in rows], j / 10), abs=1e-12)


def test_top_decile_counts_ties_at_cutoff(spark):
    rows = [(float(i // 3), i % 4 == 0) for i in range(60)]
    got = M.top_decile(table(spark, rows)).first()
    cut = brute_quantile([s for s, _ in rows], 0.9)
    sel = [y for s, y in rows if s >= cut]
    positives = sum(y for _, y in rows)
    assert got["recall"] == pytest.approx(sum(sel) / positives)
    assert got["share_selected"] == pytest.approx(len(sel) / len(rows))
    assert got["lift"] == pytest.approx(got["recall"] / 0.1)


def test_two_scores_are_compared_by_counting_pairs(spark):
    rng = random.Random(4)
    rows = [(rng.random() < 0.3, round(rng.random(), 1), round(rng.random(), 2)) for _ in range(200)]
    rows = [(y, a + 0.3 * y, b + 0.1 * y) for y, a, b in rows]

    def placement(y, s, k):
        others = [r[k] for r in rows if r[0] != y]
        return sum(0.5 if s == o else float((s > o) == y) for o in others) / len(others)

    d = {y: [placement(y, r[2], 2) - placement(y, r[1], 1) for r in rows if r[0] == y] for y in (True, False)}
    error = sum(statistics.variance(v) / len(v) for v in d.values()) ** 0.5
    table = spark.createDataFrame(rows, "repeated_within_window boolean, a double, b double")
    got, back = M.compare_auc(table, "a", "b").first(), M.compare_auc(table, "b", "a").first()
    aucs = [brute_auc([(r[k], r[0]) for r in rows]) for k in (1, 2)]
    assert [got["champion_auc"], got["challenger_auc"], got["auc_gain"]] == pytest.approx([*aucs, aucs[1] - aucs[0]])
    assert [got["standard_error"], got["z"]] == pytest.approx([error, (aucs[1] - aucs[0]) / error])
    assert [back["auc_gain"], back["z"], back["champion_auc"]] == pytest.approx([-got["auc_gain"], -got["z"], aucs[1]])
    lone = M.compare_auc(table.where("repeated_within_window").limit(1).union(table.where("not repeated_within_window")), "a", "b").first()
    assert lone["positives"] == 1 and lone["standard_error"] is None and lone["z"] is None


def test_approximate_auc_is_close_whatever_the_scores(spark):
    rng = random.Random(5)
    rows = [(rng.gauss(0, 1) + 0.5 * (y := rng.random() < 0.02), y, "smooth") for _ in range(30_000)]
    rows += [(rng.choice([0.1, 0.1, 0.1, 0.2, rng.random()]) + 0.1 * (y := rng.random() < 0.3), y, "tied") for _ in range(20_000)]
    rows += [(1e-9 * rng.random(), rng.random() < 0.5, "narrow") for _ in range(5_000)]
    table = spark.createDataFrame(rows, "s double, y boolean, kind string").repartition(5).cache()
    for kind in ("smooth", "tied", "narrow"):
        some = table.where(F.col("kind") == kind)
        exact = M.ranking_metrics(M.score_table(some, "s", "y")).first()["roc_auc"]
        assert M.approx_auc(some, "s", "y").first()["roc_auc"] == pytest.approx(exact, abs=0.001)
    assert M.approx_auc(table.where("y"), "s", "y").first()["roc_auc"] is None
    assert M.approx_auc(table.limit(0), "s", "y").first()["roc_auc"] is None


def test_drift_equals_its_definition(spark):
    rng = random.Random(6)
    names = "x double, flat long, gone double, s string"
    groups = [[(rng.choice([None, round(rng.gauss(m, 1), 1)]), 1, None if m else 2.0, rng.choice(["a", "b", "B", None][: 3 + m])) for _ in range(n)]
              for m, n in ((0, 150), (1, 90))]
    a, b = (spark.createDataFrame(g, names) for g in groups)
    found = {r["input"]: tuple(r)[1:] for r in input_drift(a, b, ["x", "flat", "gone"], ["s"]).collect()}
    values = [[[r[k] for r in g if r[k] is not None] for g in groups] for k in range(4)]
    points = {*values[0][0], *values[0][1]}
    apart = max(abs(sum(v <= p for v in values[0][0]) / len(values[0][0]) - sum(v <= p for v in values[0][1]) / len(values[0][1])) for p in points)
    mixed = sum(abs(values[3][0].count(c) / len(values[3][0]) - values[3][1].count(c) / len(values[3][1])) for c in "abB") / 2
    assert found["x"] == pytest.approx((1 - len(values[0][0]) / 150, 1 - len(values[0][1]) / 90, apart))
    assert found["flat"] == (0.0, 0.0, 0.0) and found["gone"] == (0.0, 1.0, None) and found["s"][2] == pytest.approx(mixed)
    assert all(r["distance"] in (0.0, None) for r in input_drift(a, a, ["x", "flat"], ["s"]).collect())
    assert {r["distance"] for r in input_drift(a, b.limit(0), ["x"], ["s"]).collect()} == {None}
