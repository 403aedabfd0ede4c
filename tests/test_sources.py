"""Sources stop early on missing or mistyped columns; stored tables come back as they were."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rebuy import schemas as S
from rebuy.plans import cohort_jobs as CJ
from rebuy.sources.feature_store import read_feature_table, write_feature_table
from rebuy.sources.tables import SourceError, Tables


def test_missing_or_mistyped_columns_are_named(spark, odd, tmp_path):
    orders = spark.read.parquet(f"{odd}/order_facts.parquet")
    for name, table, words in (("a", orders.drop("delivery_days"), "delivery_days.*missing"),
                               ("b", orders.withColumn("item_count", F.lit("many")), "item_count.*string")):
        table.limit(5).write.parquet(f"{tmp_path}/{name}/order_facts.parquet")
        with pytest.raises(SourceError, match=words):
            CJ.read_order_facts(spark, f"{tmp_path}/{name}")
    with pytest.raises(SourceError, match="not found"):
        CJ.read_reviews(spark, f"{tmp_path}/nowhere")


def test_reviews_are_read_as_stored(spark, odd):
    found, stored = CJ.read_reviews(spark, odd), spark.read.parquet(f"{odd}/order_reviews.parquet")
    assert found.columns == ["order_id", "comment_message"]
    assert found.count() == stored.count() and found.exceptAll(stored.select(found.columns)).count() == 0


def test_feature_table_is_sorted_replaced_and_checked(spark, odd, tmp_path):
    built, path = CJ.features(spark, odd), f"{tmp_path}/features"
    for _ in range(2):
        write_feature_table(built, path)
    back = read_feature_table(spark, path)
    assert back.schema.names == S.FEATURE_NAMES and back.exceptAll(built).count() == 0 == built.exceptAll(back).count()
    files = {}
    for r in back.select(F.input_file_name().alias("f"), "customer_unique_id").collect():
        files.setdefault(r["f"], []).append((r[1] is None, r[1]))
    assert all(ids == sorted(ids) for ids in files.values())
    back.withColumn("item_count", F.col("item_count").cast("double")).write.parquet(f"{tmp_path}/wrong")
    with pytest.raises(SourceError, match="item_count"):
        read_feature_table(spark, f"{tmp_path}/wrong")
    assert Tables(spark, odd).booster_trees().count() > 0
