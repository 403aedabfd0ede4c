"""Streaming and incremental feature maintenance equal the batch build."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rebuy.plans import cohort_jobs as CJ
from rebuy.plans import stream_jobs as SJ
from rebuy import schemas as S
from rebuy.operators import incremental
from rebuy.operators.incremental import affected_customers, change_counts
from rebuy.streaming.feature_stream import tagged_stream


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def split_tables(spark, source: str, parts: int, out: str, first: int | None = None) -> None:
    """Copy the order and review tables of ``source`` into folders of ``parts`` files each.

    With ``first`` only the first ``first`` files are written, to add the rest later.
    """
    for name, key in (("order_facts", "order_id"), ("order_reviews", "review_id")):
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(parts))
        for i in range(parts if first is None else first):
            df.filter(bucket == i).coalesce(1).write.mode("append").parquet(os.path.join(out, f"{name}.parquet"))


def test_stream_over_several_batches_equals_batch(spark, odd):
    root = tempfile.mkdtemp(prefix="stream-src-")
    split_tables(spark, odd, 3, root)
    folder = tempfile.mkdtemp(prefix="stream-state-")
    got = SJ.stream_customer_features(spark, root, folder, max_files=1)
    assert same_rows(got, CJ.features(spark, odd))


def test_stream_resumes_after_a_stop(spark, odd):
    root = tempfile.mkdtemp(prefix="stream-src-")
    folder = tempfile.mkdtemp(prefix="stream-state-")
    split_tables(spark, odd, 3, root, first=2)
    SJ.stream_customer_features(spark, root, folder, max_files=1)
    for name, key in (("order_facts", "order_id"), ("order_reviews", "review_id")):
        df = spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
        df.filter(F.pmod(F.xxhash64(F.col(key)), F.lit(3)) == 2).coalesce(1).write.mode("append").parquet(
            os.path.join(root, f"{name}.parquet"))
    got = SJ.stream_customer_features(spark, root, folder, max_files=1)
    assert same_rows(got, CJ.features(spark, odd))
    summary = SJ.stream_cohort_summary(spark, root, tempfile.mkdtemp(prefix="stream-state-")).first()
    batch = CJ.cohort_summary(spark, odd).first()
    assert (summary["customers"], summary["repeaters"]) == (batch["customers"], batch["repeaters"])


def test_upsert_equals_full_build_and_is_idempotent(spark, odd):
    store = tempfile.mkdtemp(prefix="upsert-")
    first = SJ.upsert_customer_features(spark, odd, store=store)
    full = CJ.features(spark, odd)
    assert same_rows(first, full)
    again = SJ.upsert_customer_features(spark, odd, store=store)
    assert same_rows(again, full)


def test_changed_customers_are_counted_exactly(spark):
    names = "customer_unique_id string, item_count long"
    before = spark.createDataFrame([("same", 1), ("more", 1), ("other", 1), (None, 1), ("gone", 1)], names)
    after = spark.createDataFrame([("same", 1), ("more", 1), ("more", 1), ("other", None), (None, 2), ("new", 1)], names)
    assert tuple(change_counts(before, after).first()) == (1, 3, 5)
    assert tuple(change_counts(after, after).first()) == (0, 0, 5)


def test_a_batch_is_read_only_to_land_it(spark, odd, monkeypatch):
    orders = spark.read.schema(S.ORDER_FACTS_SCHEMA).parquet(os.path.join(odd, "order_facts.parquet"))
    reviews = spark.read.schema(S.ORDER_REVIEWS_SCHEMA).parquet(os.path.join(odd, "order_reviews.parquet"))
    stream = SJ.feature_stream(spark, tempfile.mkdtemp(prefix="stream-state-"))
    files = []

    def watched(before, new_orders, new_reviews, *rest):
        files.extend([new_orders.inputFiles(), new_reviews.inputFiles()])
        return affected_customers(before, new_orders, new_reviews, *rest)

    monkeypatch.setattr(incremental, "affected_customers", watched)
    stream.process(tagged_stream(orders, reviews), 0)
    assert all(files) and all(stream.folder in f for some in files for f in some)
    assert same_rows(stream.current(), CJ.features(spark, odd))


def test_customers_to_rebuild_are_found_in_one_pass_over_the_orders(spark):
    folder = tempfile.mkdtemp(prefix="orders-") + "/orders"
    rows = [("admitted", "1", "2022-03-01"), ("reviewed", "2", "2020-01-01"), (None, "3", "2020-01-01"), ("untimed", "4", None),
            ("early", "5", "2020-01-01"), ("early", None, "2020-01-01"), ("recent", "6", "2022-12-01"), ("reviewed", "2", "2020-01-01")]
    table = spark.createDataFrame(rows, "customer_unique_id string, order_id string, at string")
    table.selectExpr("*", "cast(at as timestamp_ntz) purchased_at", "'delivered' order_status").write.parquet(folder)
    reviews = spark.createDataFrame([("2",), ("2",), ("3",), ("4",), (None,), ("no order",)], "order_id string")
    old, new = (spark.sql(f"select timestamp_ntz'{day}' dataset_end") for day in ("2022-06-01", "2022-12-01"))
    found = affected_customers(spark.read.parquet(folder), None, reviews, old, new, S.LABEL_WINDOW_DAYS)
    assert sorted(str(r[0]) for r in found.collect()) == ["None", "admitted", "reviewed", "untimed"]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def stream_customers(orders, n):
    """Customers whose only order leaves the end of the data where it is."""
    once = orders.where("order_status = 'delivered' and purchased_at < '2022-06-01'").groupBy("customer_unique_id").count()
    return once.where("count = 1 and customer_unique_id is not null").orderBy("customer_unique_id").limit(n).collect()


def test_quarters_count_what_they_add_and_change(spark, odd):
    folder = tempfile.mkdtemp(prefix="stream-state-")
    found = [tuple(r) for r in SJ.stream_upsert_counts(spark, odd, folder=folder).orderBy("batch_start").collect()]
    full = CJ.features(spark, odd)
    assert found[-1][3] == full.select("customer_unique_id").distinct().count()
    assert all(b[3] - a[3] == b[1] for a, b in zip(found, found[1:])) and any(r[2] for r in found)
    assert all((r[0].month - 1) % 3 == 0 and (r[0].day, r[0].hour) == (1, 0) for r in found)
    again = [tuple(r) for r in SJ.stream_upsert_counts(spark, odd, folder=folder).orderBy("batch_start").collect()]
    assert again == found
