"""Published scores, the gate, campaign lists and training rows on small made-up tables or by a second way."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rebuy import schemas as S
from rebuy.functions.text import review_terms
from rebuy.operators import metrics as M
from rebuy.operators import sentiment as SM
from rebuy.operators.published import score_with_booster
from rebuy.plans import cohort_jobs as CJ
from rebuy.plans import scoring_jobs as SJ
from rebuy.sources.tables import Tables


def test_the_gate_passes_exactly_at_the_floor(spark):
    def passed(candidate, *incumbents):
        card = spark.createDataFrame([(candidate,)], "roc_auc double")
        row = SJ.gate(card, spark.createDataFrame([(i,) for i in incumbents], "roc_auc double")).first()
        return row["passed"], row["floor"]

    assert passed(0.5511, 0.5561) == (True, 0.5511)
    assert passed(0.5510, 0.5561) == (False, 0.5511)
    assert passed(None, 0.5561) == (False, 0.5511) and passed(0.1) == (True, None)


def test_calibration_and_deciles(spark):
    rows = spark.createDataFrame([(i / 20, i % 4 == 3) for i in range(20)], "propensity double, repeated_within_window boolean")
    want = sum((i / 20 - (i % 4 == 3)) ** 2 for i in range(20)) / 20
    assert M.brier(rows).first()["brier"] == pytest.approx(want) and M.brier(rows.limit(0)).first()["brier"] is None
    deciles = {r["decile"]: r for r in M.decile_table(M.score_table(rows)).collect()}
    assert {d: (r["rows"], r["positives"]) for d, r in deciles.items()} == {d: (2, d % 2) for d in range(1, 11)}
    assert deciles[1]["mean_score"] == pytest.approx(18.5 / 20) and deciles[1]["lift"] == pytest.approx(2.0)


def test_top_list_masks_ids_and_breaks_ties_by_them(spark, sf001):
    scored = SJ.scored_cohort(spark, sf001).withColumn("propensity", F.round("propensity", 3)).persist()
    order = sorted(((-r["propensity"], r[0] is None, r[0] or "") for r in scored.select("customer_unique_id", "propensity").collect()))[:7]
    top = SJ.top_list(scored, 7).orderBy("rank").collect()
    assert [(r["rank"], r["customer_unique_id"], r["propensity"]) for r in top] == [(k + 1, f"{i[:8]}…", -p) for k, (p, _, i) in enumerate(order)]


def test_recent_buyers_complete_the_cohort(spark, sf001):
    recent = SJ.score_recent_first_buyers(spark, sf001)
    cohort = CJ.features(spark, sf001).select("customer_unique_id")
    first = CJ.first_order(spark, sf001).where("purchased_at is not null").select("customer_unique_id")
    both = recent.select("customer_unique_id").distinct().unionByName(cohort.distinct())
    assert both.exceptAll(first).count() == 0 == first.exceptAll(both).count()


def test_scenarios_edit_the_inputs_they_name(spark, sf001):
    found = {r["scenario_id"]: r["mean_propensity"] for r in SJ.what_if_summary(spark, sf001).collect()}
    cohort, trees = SJ.scored_cohort(spark, sf001).persist(), Tables(spark, sf001).booster_trees()
    moved = 0
    for row in SJ.scenarios(spark, sf001).limit(5).collect():
        edits = {n: F.lit(row[n]).cast(S.MODEL_INPUT_TYPES[n]) for n in S.MODEL_INPUTS if row[n] is not None}
        again = score_with_booster(cohort.withColumns(edits) if edits else cohort, trees).agg(F.avg("propensity")).first()[0]
        assert found[row["scenario_id"]] == pytest.approx(again)
        moved += abs(again - found["as_is"]) > 1e-6
    assert moved >= 2


def test_mean_attributions_follow_from_single_ones(spark, sf001):
    each = SJ.score_attributions(spark, sf001).groupBy("feature").agg(F.avg(F.abs("contribution")).alias("a"), F.avg("contribution").alias("m"))
    want = {r["feature"]: (r["a"], r["m"]) for r in each.collect()}
    found = SJ.mean_abs_attribution(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in found] == list(range(1, 14))
    assert all((r["mean_abs_contribution"], r["mean_contribution"]) == pytest.approx(want[r["feature"]]) for r in found)
    assert [r["mean_abs_contribution"] for r in found] == sorted((r["mean_abs_contribution"] for r in found), reverse=True)


def test_sketches_stay_near_exact_values(spark, sf001):
    scores = sorted(r[0] for r in SJ.scored_cohort(spark, sf001).select("propensity").collect())
    cutoff = SJ.approx_score_cutoff(spark, sf001).first()[0]
    assert cutoff in scores and abs(scores.index(cutoff) / len(scores) - 0.9) < 0.01
    exact = CJ.delivered_orders(spark, sf001).select("customer_unique_id").where("customer_unique_id is not null").distinct().count()
    assert SJ.approx_distinct_customers(spark, sf001).first()[0] == pytest.approx(exact, rel=0.03)


def test_sentiment_by_star_counts_usable_texts(spark, sf001):
    scored = [r for r in SJ.score_review_sentiment(spark, sf001).collect() if len(r["review_text"]) > 3]
    found = SJ.sentiment_by_star(spark, sf001).collect()
    assert sum(r["rows"] for r in found) == len(scored)
    mean = sum(r["rows"] * r["mean_sentiment"] for r in found) / len(scored)
    assert mean == pytest.approx(sum(r["review_sentiment"] for r in scored) / len(scored))


def test_terms_labels_and_weights_of_reviews(spark):
    # Made-up reviews: accents, an emoji, single letters and mixed case.
    text = "Não 😀 é BOM, r$ ok_2"
    assert spark.createDataFrame([(text,), (None,)], "t string").select(review_terms("t")).collect()[0][0] == [
        "não", "bom", "ok_2", "não bom", "bom ok_2"]
    rows = [("a", "muito bom", 5), ("b", "ruim", 1), ("c", "neutro", 3), ("d", "bom", 4), ("e", "sem nota", 0), ("f", "ruim bom ruim", 2)]
    kept = SM.training_rows(spark.createDataFrame(rows, "customer_unique_id string, review_text string, review_score long"))
    assert {r["customer_unique_id"]: r["polarity"] for r in kept.collect()} == {"a": 1, "b": 0, "f": 0}
    ngrams = SM.with_terms(kept)
    weights = SM.TermWeights(SM.vocabulary(ngrams, min_docs=1).where("term in ('ruim', 'bom')"), 3)
    found = {(r[0], r["term"]): r["weight"] for r in SM.tfidf_rows(ngrams, weights, ["customer_unique_id"]).collect()}
    assert found == {("a", "bom"): 1.0, ("b", "ruim"): 1.0, ("f", "ruim"): pytest.approx(2 / 5**0.5), ("f", "bom"): pytest.approx(1 / 5**0.5)}
