"""Quarantined rows, label leakage and the trend of published metrics, on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt

from rebuy import schemas as S
from rebuy.operators import contracts as Q
from rebuy.operators import diagnostics as D
from rebuy.plans import cohort_jobs as CJ
from rebuy.plans import scoring_jobs as SJ

DAY = dt.datetime(2023, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def test_rejected_rows_name_their_checks_and_the_rest_passes(spark, odd):
    checked = Q.with_failed_checks(CJ.built_features(spark, odd)).persist()
    assert checked.drop("failed_checks").exceptAll(CJ.built_features(spark, odd)).count() == 0
    accepted = checked.where("size(failed_checks) = 0").drop("failed_checks")
    assert all(r["passed"] for r in Q.feature_contract_checks(accepted).collect() if r["check"] != "base_rate")
    rejected = CJ.quarantine_features(spark, odd)
    assert rejected.count() + accepted.count() == CJ.built_features(spark, odd).count()
    row = accepted.first().asDict()
    bad = [row | {"customer_unique_id": None, "item_count": 0}, row | {"customer_unique_id": None}, row,
           row | {"customer_unique_id": "x", "review_score": None}]
    found = Q.with_failed_checks(spark.createDataFrame([tuple(r[n] for n in S.FEATURE_NAMES) for r in bad], S.FEATURE_SCHEMA))
    assert sorted(r["failed_checks"] for r in found.collect()) == [
        [], ["not_null", "review_score_domain"], ["unique_customer"], ["unique_customer", "value_ranges"]]


def test_values_known_after_the_second_purchase_are_late(spark):
    orders = [("a1", "a", day(0), 5), ("a2", "a", day(3), 1), ("b1", "b", day(0), 3), ("b2", "b", day(3), 1),
              ("c1", "c", day(0), None), ("c2", "c", day(9), 1), ("z", "z", day(400), 1)]
    delivered = spark.createDataFrame(orders, "order_id string, customer_unique_id string, purchased_at timestamp_ntz, delivery_days long")
    reviews = spark.createDataFrame([("a1", day(1), day(4)), ("a1", day(2), None), ("b1", day(4), None), ("a2", day(9), None)],
                                    "order_id string, created_at timestamp_ntz, answered_at timestamp_ntz")
    rows = [tuple(r) for r in D.label_leakage(delivered, reviews, 180).collect()]
    assert rows == [("delivery", 3, 2, 1, 0.5), ("review", 3, 2, 1, 0.5)]
    assert [tuple(r) for r in D.label_leakage(delivered.limit(0), reviews, 180).collect()] == [
        ("delivery", 0, 0, 0, None), ("review", 0, 0, 0, None)]


def test_history_trend_compares_with_the_run_before_and_the_best(spark):
    runs = [("b", day(7), 0.58, 0.04, 0.05), ("a", day(0), 0.6, 0.03, 0.04), ("a", day(0), 0.6, 0.03, 0.04), ("c", day(7), 0.59, 0.04, 0.05)]
    history = spark.createDataFrame(runs, "run_id string, published_at timestamp_ntz, roc_auc double, brier double, base_rate double")
    found = [(r[0], *r[5:]) for r in SJ.history_trend(history).orderBy("run_id").collect()]
    assert found == [("a", None, None, None, None, 0.0), ("b", -0.02, 0.01, 0.01, -0.015, 0.02), ("c", 0.01, 0.0, 0.0, 0.015, 0.01)]
