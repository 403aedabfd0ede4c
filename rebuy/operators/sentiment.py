"""The review-sentiment sub-model: training rows, terms, vocabulary, TF-IDF and fit.

Text handling stays in the JVM: tokens come from ``regexp_extract_all``,
term counts from ``CountVectorizerModel`` (a hash lookup per token, sparse
output), inverse document frequency from ``ElementwiseProduct`` and unit
length from ``Normalizer``.  The vocabulary is capped (3,000 terms), so it is
the only thing that reaches the Spark driver; it travels to the executors
inside the feature transformers.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.functions.columns import has_review_text
from rebuy.functions.text import review_terms
from rebuy.operators.published import NEUTRAL_SENTIMENT, ModelError

MIN_DOC_COUNT = 5
VOCABULARY_CAP = 3_000
# Inverse regularisation strength of the L2 penalty (half the squared weights).
C_INVERSE_PENALTY = 1.0


class SentimentTrainingError(ValueError):
    """The training reviews cannot support a sentiment model."""


def training_rows(features: DataFrame) -> DataFrame:
    """Rows with usable text and a non-neutral star rating, labelled 1 (4-5 stars) or 0 (1-2)."""
    score = F.col("review_score")
    kept = features.filter(has_review_text(F.col("review_text")) & (score > 0) & (score != 3))
    return kept.select(
        "customer_unique_id",
        "review_text",
        score.cast("bigint").alias("review_score"),
        F.when(score >= 4, 1).otherwise(0).cast("bigint").alias("polarity"),
    )


def with_terms(rows: DataFrame, text_col: str = "review_text") -> DataFrame:
    """Add ``terms``: lower-case tokens, then adjacent token pairs."""
    return rows.withColumn("terms", review_terms(text_col))


def term_counts(ngrams: DataFrame) -> DataFrame:
    """(term, doc_count, total_count) over all rows, in one aggregation.

    Every occurrence contributes to ``total_count`` and every distinct term of
    a row to ``doc_count``; the partial aggregate runs before the shuffle, so a
    term present in most reviews costs one row per partition.
    """
    occ = ngrams.select(F.explode("terms").alias("term"), F.lit(1).alias("_occ"), F.lit(0).alias("_doc"))
    docs = ngrams.select(F.explode(F.array_distinct("terms")).alias("term"), F.lit(0).alias("_occ"),
                         F.lit(1).alias("_doc"))
    return occ.unionByName(docs).groupBy("term").agg(
        F.sum("_doc").cast("bigint").alias("doc_count"),
        F.sum("_occ").cast("bigint").alias("total_count"),
    )


def vocabulary(ngrams: DataFrame, min_docs: int = MIN_DOC_COUNT, cap: int = VOCABULARY_CAP) -> DataFrame:
    """The ``cap`` most frequent terms seen in at least ``min_docs`` rows (ties by term)."""
    counted = term_counts(ngrams).filter(F.col("doc_count") >= min_docs)
    return counted.orderBy(F.col("total_count").desc(), F.col("term").asc()).limit(cap)


class TermWeights:
    """Vocabulary with smoothed idf: ln((1 + n) / (1 + doc_count)) + 1, n = training rows."""

    def __init__(self, vocab: DataFrame, n_rows: int):
        rows = vocab.select("term", "doc_count").limit(VOCABULARY_CAP + 1).collect()
        if len(rows) > VOCABULARY_CAP:
            raise ModelError(f"vocabulary holds more than {VOCABULARY_CAP} terms")
        rows.sort(key=lambda r: r["term"])
        self.terms = [r["term"] for r in rows]
        self.idf = [math.log((1 + n_rows) / (1 + r["doc_count"])) + 1 for r in rows]

    @classmethod
    def from_lists(cls, terms: list[str], idf: list[float]) -> "TermWeights":
        w = cls.__new__(cls)
        w.terms, w.idf = list(terms), list(idf)
        return w

    def vectors(self, rows: DataFrame, terms_col: str = "terms", out_col: str = "tfidf") -> DataFrame:
        """Add the unit-length TF-IDF vector of ``terms_col`` (sparse, vocabulary order)."""
        counter = CountVectorizerModel.from_vocabulary(self.terms, inputCol=terms_col, outputCol="_tf")
        scale = ElementwiseProduct(scalingVec=Vectors.dense(self.idf), inputCol="_tf", outputCol="_raw")
        unit = Normalizer(p=2.0, inputCol="_raw", outputCol=out_col)
        return unit.transform(scale.transform(counter.transform(rows))).drop("_tf", "_raw")

    def as_table(self, spark) -> DataFrame:
        return spark.createDataFrame(list(zip(range(len(self.terms)), self.terms, self.idf)),
                                     "_index int, term string, idf double")


def tfidf_rows(ngrams: DataFrame, weights: TermWeights, keep: list[str]) -> DataFrame:
    """One row per (input row, vocabulary term it contains) with the unit-length weight."""
    # The vectors are sparse, so only terms that a review has become rows.
    parts = F.unwrap_udt("tfidf")
    present = F.arrays_zip(parts["indices"].alias("_index"), parts["values"].alias("weight"))
    pairs = weights.vectors(ngrams).select(*keep, F.inline(present)).filter(F.col("weight") != 0)
    terms = weights.as_table(ngrams.sparkSession).select("_index", "term")
    return pairs.join(F.broadcast(terms), "_index").select(*keep, "term", "weight")


def fit(ngrams: DataFrame, polarity: str = "polarity", vocab: DataFrame | None = None,
        max_iter: int = 1000, tol: float = 1e-11) -> tuple[TermWeights, LogisticRegressionModel]:
    """Fit the L2 logistic regression (C = 1, intercept unpenalised) on TF-IDF vectors.

    Spark minimises mean log-loss + regParam/2·|w|², so regParam = 1/(C·n)
    gives the same minimiser as summed log-loss + |w|²/(2C).  Features are not
    standardised, so the penalty applies to the weights as stated.
    """
    n = ngrams.count()
    vocab = vocab if vocab is not None else vocabulary(ngrams)
    weights = TermWeights(vocab, n)
    if not weights.terms:
        raise SentimentTrainingError("the sentiment vocabulary is empty")
    classes = ngrams.agg(F.countDistinct(polarity)).first()[0]
    if classes < 2:
        raise SentimentTrainingError("training reviews hold only one polarity")
    data = weights.vectors(ngrams).select(F.col("tfidf").alias("features"), F.col(polarity).cast("double").alias("label"))
    lr = LogisticRegression(regParam=1.0 / (C_INVERSE_PENALTY * n), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial")
    return weights, lr.fit(data)


def coefficient_table(spark, weights: TermWeights, model: LogisticRegressionModel) -> DataFrame:
    """(term, weight) per vocabulary term plus a null-term row holding the intercept."""
    coef = model.coefficients.toArray().tolist()
    rows = [(t, float(w)) for t, w in zip(weights.terms, coef)] + [(None, float(model.intercept))]
    return spark.createDataFrame(rows, "term string, weight double")


def score(rows: DataFrame, weights: TermWeights, model: LogisticRegressionModel,
          text_col: str = "review_text", out_col: str = "review_sentiment") -> DataFrame:
    """P(positive) of each row's text under a fitted model; exactly 0.5 without usable text."""
    staged = rows.withColumn("_terms", review_terms(text_col))
    vec = weights.vectors(staged, "_terms", "_features")
    model = model.copy()
    model.setFeaturesCol("_features").setProbabilityCol("_prob").setRawPredictionCol("_raw").setPredictionCol("_pred")
    scored = model.transform(vec)
    p = vector_to_array("_prob").getItem(1)
    usable = has_review_text(F.col(text_col))
    return scored.withColumn(out_col, F.when(usable, p).otherwise(F.lit(NEUTRAL_SENTIMENT))).drop(
        "_terms", "_features", "_prob", "_raw", "_pred"
    )
