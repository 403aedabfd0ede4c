"""Streaming and incremental jobs over the order mart and reviews.

Each streaming job reads the tables as file streams, processes all
available input (``availableNow``) with its progress kept in a checkpoint
under the shared folder, and returns the table it maintains.  Run with a
processing-time trigger instead, the same code keeps the tables current as
files keep landing.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy import schemas as S
from rebuy.operators import cohort as C
from rebuy.operators import incremental as I
from rebuy.operators.published import DEFAULT_VERSION, SentimentModel, score_published
from rebuy.session import job_dir
from rebuy.sources import snapshots
from rebuy.sources.tables import Tables, timestamp
from rebuy.streaming.feature_stream import FeatureStream, read_stream, tagged_stream

log = logging.getLogger(__name__)
W = S.LABEL_WINDOW_DAYS
KEY = "customer_unique_id"
UPSERT_SINCE = dt.datetime(2023, 7, 1)

SCORE_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType()),
    T.StructField("review_sentiment", T.DoubleType()),
    T.StructField("margin", T.DoubleType()),
    T.StructField("propensity", T.DoubleType()),
])


def _sources(spark: SparkSession, root: str, max_files: int = 100) -> tuple[DataFrame, DataFrame]:
    orders = read_stream(spark, root, "order_facts", S.ORDER_FACTS_SCHEMA, max_files)
    reviews = read_stream(spark, root, "order_reviews", S.ORDER_REVIEWS_SCHEMA, max_files)
    return orders, reviews


def _feature_rows(orders: DataFrame, reviews: DataFrame, end: DataFrame) -> DataFrame:
    return C.customer_features(orders, reviews.select("order_id", "comment_message"), W, end=end)


def feature_stream(spark: SparkSession, folder: str, after_batch=None) -> FeatureStream:
    return FeatureStream(spark, folder, _feature_rows, S.FEATURE_SCHEMA, W, after_batch)


def _write_summary(stream: FeatureStream, batch_id: int) -> None:
    C.cohort_summary(stream.current()).withColumn("batch", F.lit(batch_id).cast("bigint")).coalesce(1).write.mode(
        "overwrite").parquet(f"{stream.folder}/summary/batch={batch_id}")


def stream_customer_features(spark: SparkSession, root: str, folder: str | None = None,
                             max_files: int = 100) -> DataFrame:
    folder = folder or job_dir(spark, "stream_customer_features", fresh=True)
    stream = feature_stream(spark, folder, _write_summary)
    stream.run(*_sources(spark, root, max_files)).awaitTermination()
    return stream.current()


def stream_cohort_summary(spark: SparkSession, root: str, folder: str | None = None,
                          max_files: int = 100) -> DataFrame:
    folder = folder or job_dir(spark, "stream_cohort_summary", fresh=True)
    stream = feature_stream(spark, folder, _write_summary)
    stream.run(*_sources(spark, root, max_files)).awaitTermination()
    return C.cohort_summary(stream.current())


def stream_first_order_scores(spark: SparkSession, root: str, folder: str | None = None,
                              version: str = DEFAULT_VERSION) -> DataFrame:
    t = Tables(spark, root)
    trees, terms = t.booster_trees(), t.sentiment_terms()

    def rebuild(orders: DataFrame, reviews: DataFrame, end: DataFrame) -> DataFrame:
        rows = C.feature_columns(C.cohort_rows(orders, reviews.select("order_id", "comment_message"), W,
                                               censored=None, end=end))
        return score_published(rows, trees, terms, version).select(*SCORE_SCHEMA.names)

    folder = folder or job_dir(spark, "stream_first_order_scores", fresh=True)
    stream = FeatureStream(spark, folder, rebuild, SCORE_SCHEMA, W)
    stream.run(*_sources(spark, root)).awaitTermination()
    return stream.current()


def stream_review_sentiment(spark: SparkSession, root: str, folder: str | None = None,
                            version: str = DEFAULT_VERSION) -> DataFrame:
    """Stateless: each review row is scored on its own and appended to a Parquet sink."""
    model = SentimentModel.published(Tables(spark, root).sentiment_terms(), version)
    folder = folder or job_dir(spark, "stream_review_sentiment", fresh=True)
    reviews = read_stream(spark, root, "order_reviews", S.ORDER_REVIEWS_SCHEMA)
    scored = model.score(reviews.select("review_id", "order_id", "comment_message"), "comment_message")
    query = (
        scored.select("review_id", "order_id", "review_sentiment")
        .writeStream.format("parquet")
        .option("path", f"{folder}/scores")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/scores")


COUNTS_SCHEMA = "batch_start timestamp_ntz, added long, changed long"


def count_changes(stream: FeatureStream, start: dt.datetime | None, batch: DataFrame, batch_id: int) -> None:
    """Merge a batch and write once how many customers it added and changed.

    What the batch replaced stays until the next one, so a merge that was finished before a stop can still be counted.
    """
    spark, store = stream.spark, f"{stream.folder}/counts"
    stream.process(batch, batch_id)
    if snapshots.newest(spark, store)[0] >= batch_id:
        return
    old, new = (set(snapshots.bucket_folders(spark, stream.folder, upto).values()) for upto in (batch_id - 1, batch_id))
    # Buckets that the batch left alone count on neither side.
    before, after = (snapshots.read_folders(spark, sorted(own), stream.schema) for own in (old - new, new - old))
    counts = I.change_counts(before, after).select(F.lit(start).cast("timestamp_ntz").alias("batch_start"), "added", "changed")
    snapshots.add(counts, store, batch_id)


def stream_upsert_counts(spark: SparkSession, root: str, since: dt.datetime = UPSERT_SINCE, folder: str | None = None) -> DataFrame:
    """Merge orders landed after ``since`` by calendar quarter, and count the customers each quarter adds and changes.

    The table starts from orders landed up to ``since`` and all reviews.  A call that
    was stopped can be repeated with the same ``folder``: finished batches stay as they are.
    """
    orders = Tables(spark, root).order_facts(with_loaded_at=True)
    reviews = Tables(spark, root).reviews(tuple(S.ORDER_REVIEWS_SCHEMA.names))
    stream = feature_stream(spark, folder or job_dir(spark, "stream_upsert_counts", fresh=True))
    known = F.col("loaded_at") <= timestamp(since)
    # The first batch adds everyone in the table that the quarters start from.
    count_changes(stream, None, tagged_stream(orders.where(known), reviews), 0)
    quarter = F.date_trunc("quarter", "loaded_at").cast("timestamp_ntz")
    # One row for each quarter with orders, so a few at most.
    for n, row in enumerate(orders.where(~known).select(quarter.alias("start")).distinct().orderBy("start").collect(), 1):
        batch = orders.where(~known & (quarter == timestamp(row["start"])))
        count_changes(stream, row["start"], tagged_stream(batch, reviews.limit(0)), n)
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(*snapshots.folders(spark, f"{stream.folder}/counts"))
    so_far = F.sum("added").over(Window.orderBy(F.col("batch_start").asc_nulls_first()))
    return counts.select("batch_start", "added", "changed", so_far.alias("customers")).where("batch_start is not null")


def upsert_customer_features(spark: SparkSession, root: str, since: dt.datetime = UPSERT_SINCE,
                             store: str | None = None) -> DataFrame:
    """Merge order rows landed after ``since`` into the stored feature table.

    The store starts as the table built from rows landed up to ``since``
    when it is empty.  The merged table is written as a new snapshot and becomes
    the stored one with one appended row, so a stop before that changes nothing
    and the next run starts from what this one merged.
    """
    t = Tables(spark, root)
    orders = t.order_facts(with_loaded_at=True)
    reviews = t.reviews()
    landed_before = F.coalesce(F.col("loaded_at") <= F.lit(since), F.lit(False))
    old = orders.filter(landed_before).drop("loaded_at")
    new = orders.filter(~landed_before).drop("loaded_at")
    everything = orders.drop("loaded_at")
    store = store or job_dir(spark, "upsert_customer_features", fresh=True)
    version, current = snapshots.newest(spark, store)
    if current is None:
        version, current = 0, snapshots.add(C.customer_features(old, reviews, W), store, 0)
    stored = spark.read.schema(S.FEATURE_SCHEMA).parquet(current)
    old_end = C.dataset_end(C.delivered_orders(old))
    new_end = C.dataset_end(C.delivered_orders(everything))
    affected = I.affected_customers(everything, new, None, old_end, new_end, W)
    merged = I.merge_features(stored, everything, reviews, affected, W)
    result = spark.read.schema(S.FEATURE_SCHEMA).parquet(snapshots.add(merged, store, version + 1))
    counts = I.change_counts(stored, result).first()
    log.info("upsert: %d customers added, %d changed, %d in all", *counts)
    return result
