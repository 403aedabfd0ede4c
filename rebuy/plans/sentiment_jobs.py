"""Jobs that train the review-sentiment sub-model on the cohort's own reviews.

Training rows are first-order reviews with usable text and a non-neutral
star rating; the model is an L2 logistic regression on unit-length TF-IDF
vectors of words and word pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebuy.operators import sentiment as SM
from rebuy.plans.cohort_jobs import built_features as features
from rebuy.session import stable
from rebuy.sources.tables import source_state

KEY = "customer_unique_id"


def sentiment_training_rows(spark: SparkSession, root: str) -> DataFrame:
    return SM.training_rows(features(spark, root))


def review_ngrams(spark: SparkSession, root: str) -> DataFrame:
    return SM.with_terms(sentiment_training_rows(spark, root)).select(KEY, "review_text", "terms")


def _training_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with terms, checkpointed: the vocabulary, idf and fit all read them."""
    return stable(SM.with_terms(sentiment_training_rows(spark, root)))


def review_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return SM.vocabulary(review_ngrams(spark, root))


def review_tfidf(spark: SparkSession, root: str) -> DataFrame:
    ngrams = _training_ngrams(spark, root)
    weights = SM.TermWeights(SM.vocabulary(ngrams), ngrams.count())
    return SM.tfidf_rows(ngrams, weights, [KEY, "review_text"])


def fit_sentiment(features: DataFrame):
    """(term weights, fitted model) trained on the reviews of a feature table."""
    return SM.fit(stable(SM.with_terms(SM.training_rows(features))))


_TRAINED: dict[tuple, tuple] = {}


def trained_sentiment(spark: SparkSession, root: str):
    """(term weights, fitted model) trained on every sentiment training row, once per session and state of the source files."""
    key = (spark.sparkContext.applicationId, root, source_state(spark, root))
    if key not in _TRAINED:
        _TRAINED[key] = fit_sentiment(features(spark, root))
    return _TRAINED[key]


def fit_sentiment_model(spark: SparkSession, root: str) -> DataFrame:
    weights, model = trained_sentiment(spark, root)
    return SM.coefficient_table(spark, weights, model)


def fitted_review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    weights, model = trained_sentiment(spark, root)
    return SM.score(features(spark, root).select(KEY, "review_text"), weights, model)
