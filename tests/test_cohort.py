"""The cohort and its label on small tables whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rebuy import schemas as S
from rebuy.operators import cohort as C
from rebuy.operators import diagnostics as D
from rebuy.operators import metrics as M
from rebuy.plans import cohort_jobs

DAY = dt.datetime(2023, 1, 1, 12)


def order(oid, customer, day, status="delivered", **more):
    """An order ``day`` days after the first of January."""
    row = dict.fromkeys((n for n, _ in S.ORDER_FACTS_COLUMNS), None) | {
        "order_id": oid, "customer_unique_id": customer, "order_status": status, "item_count": 1,
        "purchased_at": None if day is None else DAY + dt.timedelta(days=day), "gross_revenue": Decimal("10.50"),
    }
    return tuple((row | more).values())


ORDERS = [
    order("a1", "ann", 0, max_installments=3, customer_state=" sp"), order("a2", "ann", 180),  # repeats on the last day
    order("b1", "bob", 0), order("b2", "bob", 180.001),  # a moment too late
    order("c2", "cas", 5), order("c1", "cas", 5), order("c3", "cas", 5),  # tied: the lowest id is first, none repeats
    order("d0", "dee", -3, "shipped"), order("d1", "dee", 20), order("d2", "dee", 30, "Delivered"),  # others don't count
    order("e1", "eve", 121), order("e2", "eve", 130),  # too recent, though a repeater
    order("f1", "fay", 120), order("f1", "fay", 120),  # just old enough; stored twice
    order("n1", None, 1), order("n2", None, 9),  # null ids are one customer who never repeats
    order("t1", "tim", None), order("t2", "tim", 40), order("u1", "una", None),  # null times come last
    order("z1", "zoe", 300),  # the end
]


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame(ORDERS, S.ORDER_FACTS_SCHEMA[: len(S.ORDER_FACTS_COLUMNS)])


def reviews(spark):
    rows = [("r1", "a1", "good"), ("r1", "a1", "good"), ("r2", "a1", None), ("r3", "b2", "late"), ("r4", "none", "x")]
    return spark.createDataFrame(rows, "review_id string, order_id string, comment_message string")


def test_labels_of_fully_observed_first_time_buyers(spark, orders):
    rows = C.repeat_label(C.delivered_orders(orders), 180).collect()
    found = {r["customer_unique_id"]: r["repeated_within_window"] for r in rows}
    assert len(rows) == len(found)
    assert found == {"ann": True, "bob": False, "cas": False, "dee": False, "fay": False, None: False, "tim": False}


def test_first_orders_and_second_purchases(spark, orders):
    delivered = C.delivered_orders(orders)
    first = {r["customer_unique_id"]: r["order_id"] for r in C.first_order(delivered).collect()}
    assert first == {"ann": "a1", "bob": "b1", "cas": "c1", "dee": "d1", "eve": "e1", "fay": "f1", None: "n1",
                     "tim": "t2", "una": "u1", "zoe": "z1"}
    # In days after the first of January.
    second = {r["customer_unique_id"]: (r["second_purchase_at"] - DAY).days for r in C.second_purchase(delivered).collect()}
    assert second == {"ann": 180, "bob": 180, "eve": 130}


def test_features_have_a_row_for_each_review_and_defaults_for_gaps(spark, orders):
    rows = C.customer_features(orders, reviews(spark), 180).collect()
    assert [f.name for f in C.customer_features(orders, reviews(spark), 180).schema] == S.FEATURE_NAMES
    assert sorted(r["review_text"] for r in rows if r["customer_unique_id"] == "ann") == ["", "good", "good"]
    ann = next(r for r in rows if r["customer_unique_id"] == "ann")
    assert (ann["installments"], ann["customer_state"], ann["first_order_value"]) == (3, " sp", 10.5)
    assert (ann["purchase_month"], ann["purchase_dow"]) == (1, 0)  # the first of January 2023 was a Sunday
    (bob,) = [r for r in rows if r["customer_unique_id"] == "bob"]
    gaps = ("installments", "payment_type", "delivery_days", "is_late_delivery", "review_score", "review_text")
    assert tuple(bob[c] for c in gaps) == (1, "unknown", -1, False, 0, "") and bob["freight_value"] is None
    summary = C.cohort_summary(C.customer_features(orders, reviews(spark), 180)).first()
    assert tuple(summary)[:2] == (9, 3)
    assert C.customer_features(orders.limit(0), reviews(spark), 180).count() == 0


def test_a_new_file_is_seen_by_the_next_job(spark, orders, tmp_path):
    reviews(spark).write.parquet(f"{tmp_path}/order_reviews.parquet")
    orders.write.parquet(f"{tmp_path}/order_facts.parquet")
    before = cohort_jobs.built_features(spark, str(tmp_path)).count()
    assert cohort_jobs.built_features(spark, str(tmp_path)).count() == before
    more = spark.createDataFrame([order("y1", "yan", 10)], orders.schema)
    more.write.mode("append").parquet(f"{tmp_path}/order_facts.parquet")
    assert cohort_jobs.built_features(spark, str(tmp_path)).count() == before + 1


def test_a_null_region_is_ranked_on_its_own(spark):
    rows = [(0.9, True, None), (0.2, False, None), (0.5, True, None), (0.4, True, "x"), (0.6, False, "x")]
    scored = spark.createDataFrame(rows, "propensity double, repeated_within_window boolean, region string")
    table = M.score_table(scored, "propensity", "repeated_within_window", ["region"])
    assert {r["region"]: r["roc_auc"] for r in M.ranking_metrics(table, ["region"]).collect()} == {None: 1.0, "x": 0.0}
    top = {r["region"]: r["cutoff"] for r in M.top_decile(table, ["region"]).collect()}
    assert top == {None: pytest.approx(0.82), "x": pytest.approx(0.58)}


def table(rows, key):
    """Rows by their key, without it."""
    return {r[key]: tuple(v for k, v in r.asDict().items() if k != key) for r in rows.collect()}


def test_windows_months_and_regions(spark, orders):
    delivered = C.delivered_orders(orders)
    sweep = table(D.label_window_sweep(delivered, [30, 180, 365]), "window_days")
    assert sweep == {30: (8, 1, 1 / 8), 180: (7, 1, 1 / 7), 365: (0, 0, None)}
    months = table(D.repeat_rate_by_first_month(C.repeat_label(delivered, 180)), "first_month")
    assert months == {dt.date(2023, 1, 1): (5, 1, 0.2), dt.date(2023, 2, 1): (1, 0, 0.0), dt.date(2023, 5, 1): (1, 0, 0.0)}
    assert table(D.repeat_rate_by_state(delivered, 180), "customer_state") == {" sp": (1, 1, 1.0), None: (6, 0, 0.0)}


def test_second_purchases_and_customers_left_out(spark, orders):
    delivered = C.delivered_orders(orders)
    assert table(D.time_to_second_purchase(C.second_purchase(delivered)), "days") == {9: (1, 1 / 3), 180: (2, 1.0)}
    left_out = table(D.censored_customers(delivered, 180), "customer_unique_id")
    assert left_out == {"eve": (DAY + dt.timedelta(days=121), True), "zoe": (DAY + dt.timedelta(days=300), False), "una": (None, False)}
    assert table(D.tied_first_orders(delivered), "customer_unique_id") == {"cas": (DAY + dt.timedelta(days=5), 3, "c1")}


def test_reviews_histories_and_defaults(spark, orders):
    delivered = C.delivered_orders(orders)
    several = D.multi_review_first_orders(C.censoring_cohort(delivered, 180), reviews(spark))
    assert [tuple(r) for r in several.collect()] == [("ann", "a1", 3, 2)]
    history = table(D.customer_purchase_history(delivered), "customer_unique_id")
    assert history["fay"] == (1, DAY + dt.timedelta(days=120), DAY + dt.timedelta(days=120), Decimal("10.50"))
    assert history["cas"][0] == 3 and history["cas"][3] == Decimal("31.50") and history["una"][1] is None
    rows = C.cohort_rows(orders, reviews(spark), 180)
    assert table(D.imputation_counts(rows), "column_name") == {
        "installments": (6, 9), "payment_type": (9, 9), "delivery_days": (9, 9), "is_late_delivery": (9, 9), "review_score": (9, 9),
        "review_text": (7, 9)}
