"""Model-building operators: sentiment fit, folds, booster, attributions, permutations."""

from __future__ import annotations

import random
from itertools import combinations
from math import factorial

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from rebuy import schemas as S
from rebuy.operators import design as D
from rebuy.operators import metrics as M
from rebuy.operators import sentiment as SM
from rebuy.operators.explain import TreeExplainer
from rebuy.operators.published import SentimentModel, booster_margin
from rebuy.plans import cohort_jobs as CJ
from rebuy.plans import scoring_jobs as SJ
from rebuy.plans import training_jobs as TJ
from rebuy.sources.tables import Tables


def test_sentiment_fit_is_the_exact_minimiser(spark, sf01):
    ngrams = SM.with_terms(SM.training_rows(CJ.features(spark, sf01))).persist()
    weights, model = SM.fit(ngrams)
    x = np.array([r[0] for r in weights.vectors(ngrams).select(vector_to_array("tfidf")).collect()])
    y = np.array([r[0] for r in ngrams.select("polarity").collect()], dtype=float)
    a = np.hstack([x, np.ones((len(y), 1))])
    w = np.zeros(a.shape[1])
    penalty = np.ones(a.shape[1])
    penalty[-1] = 0.0
    for _ in range(30):
        p = 1 / (1 + np.exp(-a @ w))
        step = np.linalg.solve((a.T * (p * (1 - p))) @ a + np.diag(penalty), a.T @ (p - y) + penalty * w)
        w -= step
    got = np.append(model.coefficients.toArray(), model.intercept)
    assert np.all(np.abs(got - w) <= np.maximum(1e-3 * np.abs(w), 1e-6))


def test_vocabulary_cap_and_ties(spark):
    # Made-up review texts: 'aa' and 'bb' tie on counts and must order by term.
    rows = spark.createDataFrame([("aa bb cc",)] * 6 + [("dd",)] * 4, "review_text string")
    vocab = SM.vocabulary(SM.with_terms(rows), min_docs=5, cap=2).collect()
    assert [r["term"] for r in vocab] == ["aa", "aa bb"]


def test_folds_are_balanced_and_ignore_row_order(spark, odd):
    rows = D.model_ready(CJ.features(spark, odd))
    a = D.stratified_folds(rows, "label", 5, 42, S.FEATURE_NAMES)
    shuffled = rows.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(4))
    b = D.stratified_folds(shuffled, "label", 5, 42, S.FEATURE_NAMES)
    counts = a.groupBy("label", "fold").count().collect()
    for label in {r["label"] for r in counts}:
        sizes = [r["count"] for r in counts if r["label"] == label]
        assert max(sizes) - min(sizes) <= 1
    cols = S.FEATURE_NAMES + ["fold"]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0
    other = D.stratified_folds(rows, "label", 5, 7, S.FEATURE_NAMES)
    assert a.select(cols).exceptAll(other.select(cols)).count() > 0


def test_one_hot_levels_sorted_with_null_last(spark):
    rows = spark.createDataFrame([("b",), (None,), (" a",), ("a",), ("b",)], "payment_type string")
    assert D.levels(rows, "payment_type") == [" a", "a", "b", None]
    enc = D.Encoding.from_levels({"payment_type": [" a", "a", "b", None]})
    got = rows.select(enc.onehot_columns()[0].alias("v")).collect()
    assert [r["v"] for r in got][:2] == [[0.0, 0.0, 1.0, 0.0], [0.0, 0.0, 0.0, 1.0]]


def test_a_level_is_looked_up_once_however_many_there_are(spark):
    rows = spark.createDataFrame([("b",), ("zz",), (None,)], "c string")
    few, many = (D.one_hot("c", [*"abcdefghijklmnopqrst"[:n], None]) for n in (2, 20))
    assert [r[0] for r in rows.select(few).collect()] == [[0.0, 1.0, 0.0], [0.0, 0.0, 0.0], [0.0, 0.0, 1.0]]
    assert [r[0] for r in rows.select(D.one_hot("c", ["a", "b"])).collect()] == [[0.0, 1.0], [0.0, 0.0], [0.0, 0.0]]
    assert [r[0] for r in rows.select(D.one_hot("c", [None])).collect()] == [[0.0], [0.0], [1.0]]
    assert str(few).count("WHEN") == str(many).count("WHEN")


def test_booster_finds_a_planted_signal(spark, sf001):
    rows = D.model_ready(CJ.features(spark, sf001))
    median = rows.approxQuantile("first_order_value", [0.5], 0.0)[0]
    planted = rows.withColumn("label", (F.col("first_order_value") > median).cast("bigint")).withColumn(
        "review_sentiment", F.lit(0.5)
    )
    model = TJ.fit_model(planted)
    scored = model.score(planted).select("propensity", F.col("label").cast("boolean").alias("repeated_within_window"))
    from rebuy.operators import metrics as M

    auc = M.ranking_metrics(M.score_table(scored)).first()["roc_auc"]
    mean = scored.agg(F.avg("propensity")).first()[0]
    base = planted.agg(F.avg("label")).first()[0]
    assert auc > 0.9
    assert abs(mean - base) < 0.01
    assert 1 <= model.trees.n_trees <= 400


def test_attributions_add_up_to_the_margin(spark, sf001):
    trees = Tables(spark, sf001).booster_trees()
    explainer = TreeExplainer(trees)
    scored = SJ.scored_cohort(spark, sf001)
    check = scored.select(
        F.col("margin"),
        F.aggregate(explainer.contributions(), F.lit(0.0), lambda a, b: a + b).alias("total"),
        explainer.contributions().alias("c"),
    ).collect()
    used = {S.MODEL_INPUTS[i] for _, path in explainer.leaves for i in path}
    for r in check:
        assert explainer.base_value + r["total"] == pytest.approx(r["margin"], abs=1e-9)
        for i, name in enumerate(S.MODEL_INPUTS):
            if name not in used:
                assert r["c"][i] == 0.0


def subset_values(nodes, row, names):
    """Shapley values by their definition: every subset of inputs, every path."""
    def value(n, known):
        feature, threshold, default, left, right, leaf, _ = nodes[n]
        if feature is None:
            return leaf
        if feature in known:
            x = row[feature]
            return value(left if (default if x is None else x <= threshold) else right, known)
        a, b = nodes[left][-1], nodes[right][-1]
        return (a * value(left, known) + b * value(right, known)) / (a + b)

    out = {}
    for f in names:
        others = [g for g in names if g != f]
        out[f] = sum(
            (value(0, {*s, f}) - value(0, set(s))) * factorial(k) * factorial(len(others) - k) / factorial(len(names))
            for k in range(len(names)) for s in combinations(others, k))
    return out


def test_attributions_of_a_deep_tree_equal_all_subsets(spark):
    # A made-up tree of 40 splits on five inputs, some of them several times on one path.
    rng = random.Random(3)
    names = ["item_count", "delivery_days", "review_score", "purchase_month", "first_order_value"]
    nodes = {0: (None, None, None, None, None, 0.3, 500.0)}
    for _ in range(40):
        n = rng.choice([k for k, v in nodes.items() if v[0] is None])
        a, b, part = len(nodes), len(nodes) + 1, rng.uniform(0.1, 0.9)
        cover = nodes[n][-1]
        nodes[n] = (rng.choice(names), rng.uniform(0, 10), rng.random() < 0.5, a, b, None, cover)
        nodes |= {a: (None,) * 5 + (rng.gauss(0, 1), cover * part), b: (None,) * 5 + (rng.gauss(0, 1), cover * (1 - part))}
    rows = [("m", 0, n, f, t, None, d, a, b, v, c) for n, (f, t, d, a, b, v, c) in nodes.items()]
    explainer = TreeExplainer(spark.createDataFrame(rows, S.BOOSTER_TREES_SCHEMA), "m")
    data = [tuple(rng.choice([None, rng.uniform(0, 10), rng.uniform(0, 10)]) for _ in names) for _ in range(30)]
    table = spark.createDataFrame(data, ", ".join(f"{n} double" for n in names))
    columns = {n: F.lit(None) for n in S.MODEL_INPUTS} | {n: F.col(n) for n in names}
    for r in table.select("*", explainer.contributions(columns).alias("c")).collect():
        want = subset_values(nodes, r.asDict(), names)
        assert r["c"] == pytest.approx([want.get(n, 0.0) for n in S.MODEL_INPUTS], abs=1e-9)


def test_single_split_attribution_is_leaf_minus_mean(spark):
    # A made-up one-split model on delivery_days.
    nodes = [
        ("m", 0, 0, "delivery_days", 10.0, None, True, 1, 2, None, 100.0),
        ("m", 0, 1, None, None, None, None, None, None, -1.0, 75.0),
        ("m", 0, 2, None, None, None, None, None, None, 1.0, 25.0),
    ]
    trees = spark.createDataFrame(nodes, S.BOOSTER_TREES_SCHEMA)
    explainer = TreeExplainer(trees, "m")
    rows = spark.createDataFrame([(5,), (20,), (None,)], "delivery_days bigint")
    cols = {n: F.lit(None) for n in S.MODEL_INPUTS}
    cols["delivery_days"] = F.col("delivery_days")
    got = [r[0] for r in rows.select(explainer.contributions(cols)[S.MODEL_INPUTS.index("delivery_days")]).collect()]
    assert explainer.base_value == pytest.approx(-0.5)
    assert got == pytest.approx([-0.5, 1.5, -0.5])


def test_what_if_as_is_changes_nothing(spark, sf001):
    summary = {r["scenario_id"]: r for r in SJ.what_if_summary(spark, sf001).collect()}
    assert summary["as_is"]["mean_delta"] == 0.0
    assert summary["as_is"]["share_up"] == 0.0 and summary["as_is"]["share_down"] == 0.0


def test_published_margin_follows_default_direction(spark):
    # A made-up split whose null rows go right.
    nodes = [
        ("m", 0, 0, "payment_type", None, "boleto", False, 1, 2, None, 10.0),
        ("m", 0, 1, None, None, None, None, None, None, 2.0, 5.0),
        ("m", 0, 2, None, None, None, None, None, None, -2.0, 5.0),
    ]
    trees = spark.createDataFrame(nodes, S.BOOSTER_TREES_SCHEMA)
    rows = spark.createDataFrame([("boleto",), ("Boleto",), (None,)], "payment_type string")
    cols = {n: F.lit(None) for n in S.MODEL_INPUTS}
    cols["payment_type"] = F.col("payment_type")
    got = [r[0] for r in rows.select(booster_margin(trees, "m", cols)).collect()]
    assert got == [2.0, -2.0, -2.0]


def test_published_trees_score_without_a_larger_plan(spark, capsys):
    # Made-up trees: a numeric split whose nulls go left, and below it one by category.
    def nodes(trees):
        return [row for t in range(trees) for row in [
            ("m", t, 0, "delivery_days", 5.0 + t, None, True, 1, 2, None, 9.0), ("m", t, 1, None, None, None, None, None, None, 0.25 * t, 5.0),
            ("m", t, 2, "payment_type", None, "boleto", False, 3, 4, None, 4.0), ("m", t, 3, None, None, None, None, None, None, -1.0, 2.0),
            ("m", t, 4, None, None, None, None, None, None, 3.0, 2.0)]]

    values = [(d, p) for d in (None, 1, 5, 6, 40, 300) for p in (None, "boleto", "voucher")]
    rows = spark.createDataFrame([(i, *v) for i, v in enumerate(values)], "i int, delivery_days bigint, payment_type string")
    sizes = []
    for n in (1, 90):
        scored = rows.select("i", booster_margin(spark.createDataFrame(nodes(n), S.BOOSTER_TREES_SCHEMA), "m").alias("m"))
        want = [sum(0.25 * t if d is None or d <= 5 + t else -1.0 if p == "boleto" else 3.0 for t in range(n)) for d, p in values]
        assert [r["m"] for r in scored.orderBy("i").collect()] == want
        scored.explain()
        sizes.append(len(capsys.readouterr().out))
    assert sizes[1] < sizes[0] + 50


def test_published_sentiment_equals_its_formula(spark):
    # A made-up vocabulary and reviews.
    terms = [(None, None, 0.3), ("bom", 1.5, 2.0), ("muito bom", 2.5, 1.0), ("ruim", 2.0, -3.0), ("zero", None, 9.0)]
    model = SentimentModel(spark.createDataFrame(terms, "term string, idf double, weight double"))
    texts = ["Muito BOM, bom", "ruim", "nada disso", "bom", "", None, "abc", "ruim ruim bom zero"]
    scored = model.score(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, review_text string"))
    found = {r["i"]: r["review_sentiment"] for r in scored.collect()}

    def logistic(*parts):
        length = sum((n * idf) ** 2 for n, idf, _ in parts) ** 0.5
        return 1 / (1 + np.exp(-0.3 - sum(n * idf * w for n, idf, w in parts) / (length or 1)))

    good, both, bad = (1.5, 2.0), (2.5, 1.0), (2.0, -3.0)
    want = [logistic((2, *good), (1, *both)), logistic((1, *bad)), logistic(), 0.5, 0.5, 0.5, 0.5, logistic((2, *bad), (1, *good))]
    assert [found[i] for i in range(8)] == pytest.approx(want)
