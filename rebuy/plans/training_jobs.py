"""Jobs that train and evaluate the repeat-purchase propensity model.

Rows are the labelled feature table with a sentiment feature from the
sub-model trained on the cohort's own reviews.  Models are boosted trees
(depth 3, learning rate 0.05, at most 400 trees, 20 rows per leaf, early
stopping on a stratified held-out tenth).  Out-of-fold evaluation uses five
seeded stratified folds, whose models are fitted together.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy import schemas as S
from rebuy.operators import boosting as B
from rebuy.operators import design as D
from rebuy.operators import metrics as M
from rebuy.operators import sentiment as SM
from rebuy.operators.published import DEFAULT_VERSION, NEUTRAL_SENTIMENT, SentimentModel
from rebuy.plans.cohort_jobs import built_features as features
from rebuy.plans.scoring_jobs import top_list, write_top_list
from rebuy.plans.sentiment_jobs import fit_sentiment, trained_sentiment
from rebuy.session import job_dir, stable
from rebuy.sources import snapshots
from rebuy.sources.tables import Tables

KEY = "customer_unique_id"
LABEL = "repeated_within_window"
K_FOLDS = 5
HOLDOUT_TENTHS = 10
SEED = S.SEED


#: Decimal places of sentiments in model inputs, so that the order of sums in fits doesn't show.
SENTIMENT_PLACES = 6


def with_sentiment(features: DataFrame, sentiment: tuple | None) -> DataFrame:
    """Model inputs and a 0/1 ``label``; ``review_sentiment`` from the fitted sub-model, neutral for all without one."""
    scored = SM.score(features, *sentiment) if sentiment else features.withColumn("review_sentiment", F.lit(NEUTRAL_SENTIMENT))
    return D.model_ready(scored.withColumn("review_sentiment", F.round("review_sentiment", SENTIMENT_PLACES)))


def prepared(features: DataFrame, neutral: bool = False) -> tuple[DataFrame, tuple | None]:
    """Checkpointed training rows of a feature table, and the sentiment sub-model fitted on its reviews.

    With ``neutral``, reviews that can't support a sub-model don't stop the run.
    """
    features = stable(features)
    try:
        sentiment = fit_sentiment(features)
    except SM.SentimentTrainingError:
        if not neutral:
            raise
        sentiment = None
    return stable(with_sentiment(features, sentiment)), sentiment


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows that the propensity model of a folder learns from."""
    return stable(with_sentiment(features(spark, root), trained_sentiment(spark, root)))


def with_folds(rows: DataFrame, k: int = K_FOLDS, seed: int = SEED) -> DataFrame:
    return D.stratified_folds(rows, "label", k, seed, S.FEATURE_NAMES)


@dataclass
class Propensity:
    """A fitted propensity model: category levels plus boosted trees."""

    encoding: D.Encoding
    trees: B.BoostedTrees

    def score(self, rows: DataFrame, out: str = "propensity") -> DataFrame:
        # The trees read the inputs from a column, so the plan doesn't repeat them at every split.
        inputs = rows.withColumn("_inputs", self.encoding.model_array())
        return inputs.withColumn(out, self.trees.propensity("_inputs")).drop("_inputs")


def fit_model(train: DataFrame, params: B.BoostParams | None = None, seed: int = SEED) -> Propensity:
    """Levels from ``train``, a stratified tenth held out for early stopping, then the booster."""
    encoding = D.Encoding(train)
    held = D.stratified_folds(train, "label", HOLDOUT_TENTHS, seed, S.FEATURE_NAMES, out="_tenth")
    data = held.select(
        encoding.model_array().alias("features"),
        "label",
        (F.col("_tenth") == 0).alias("_holdout"),
    )
    return Propensity(encoding, B.fit(data, params, holdout="_holdout", flags=encoding.flags()))


def oof_scores(rows: DataFrame, k: int = K_FOLDS, seed: int = SEED, balanced: bool = False,
               params: B.BoostParams | None = None) -> DataFrame:
    """Every row scored once by a model fitted on the other folds: adds ``fold`` and ``oof_propensity``.

    Each model stops early on a stratified tenth of its own training rows.  A
    level that the other folds lack is never split on, as if it were encoded as zeros.
    """
    return oof_variants(rows, (balanced,), k, seed, params)[0]


def oof_variants(rows: DataFrame, balanced: tuple[bool, ...], k: int = K_FOLDS, seed: int = SEED,
                 params: B.BoostParams | None = None) -> list[DataFrame]:
    """``oof_scores`` for each value of ``balanced``, on the same folds; all their models are fitted together."""
    part = F.col("_part")
    folded = stable(D.stratified_folds(rows, "label", k * HOLDOUT_TENTHS, seed, S.FEATURE_NAMES, out="_part")
                    .withColumn("fold", part % k).withColumn("_holdout", part < k).drop("_part"))
    encoding = D.Encoding(folded)
    data = folded.select(encoding.model_array().alias("features"), "label", "fold", "_holdout")
    models = B.fit_folds(data, k, params, holdout="_holdout", flags=encoding.flags(), balanced=balanced)
    out = []
    for v in range(len(balanced)):
        own = [Propensity(encoding, trees) for trees in models[v * k : (v + 1) * k]]
        scored = [model.score(folded.filter(F.col("fold") == f), "oof_propensity") for f, model in enumerate(own)]
        out.append(stable(reduce(DataFrame.unionByName, scored).drop("_holdout")))
    return out


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    rows = features(spark, root)
    enc = D.Encoding(rows)
    return rows.select(KEY, *enc.onehot_columns())


def design_matrix(spark: SparkSession, root: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Design rows with the published sentiment model's ``review_sentiment``."""
    model = SentimentModel.published(Tables(spark, root).sentiment_terms(), version)
    rows = D.model_ready(model.score(features(spark, root)))
    enc = D.Encoding(rows)
    return rows.select(KEY, enc.features().alias("features"), "label")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    return with_folds(D.model_ready(features(spark, root))).select(KEY, LABEL, "fold")


def fitted_propensity(spark: SparkSession, root: str) -> tuple[DataFrame, Propensity]:
    """The training rows and the model fitted on all of them."""
    rows = training_rows(spark, root)
    return rows, fit_model(rows)


def cohort_oof(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted out-of-fold scores of the training rows (k = 5, seed 42)."""
    return oof_scores(training_rows(spark, root))


def fit_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    rows, model = fitted_propensity(spark, root)
    return model.score(rows).select(KEY, "propensity", LABEL)


def early_stopping_rounds(spark: SparkSession, root: str) -> DataFrame:
    _, model = fitted_propensity(spark, root)
    return spark.createDataFrame(
        [(model.trees.n_trees, model.trees.validation_log_loss)], "n_trees bigint, validation_log_loss double"
    )


def out_of_fold_scores(spark: SparkSession, root: str) -> DataFrame:
    return cohort_oof(spark, root).select(KEY, "fold", "oof_propensity", LABEL)


def compare_class_weights(spark: SparkSession, root: str) -> DataFrame:
    rows = training_rows(spark, root)
    out = None
    for variant, scored in zip(("unweighted", "balanced"), oof_variants(rows, (False, True))):
        table = M.score_table(scored, "oof_propensity", LABEL)
        part = M.ranking_metrics(table).select("roc_auc").crossJoin(M.brier(scored, "oof_propensity", LABEL))
        part = part.select(F.lit(variant).alias("variant"), "roc_auc", "brier")
        out = part if out is None else out.unionByName(part)
    return out


def scored_sample(spark: SparkSession, root: str) -> DataFrame:
    scored = cohort_oof(spark, root)
    out = job_dir(spark, "scored_sample")
    write_top_list(top_list(scored, score="oof_propensity").drop("rank"), out)
    return spark.read.parquet(out)


def oof_calibration_table(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Mean out-of-fold score against the observed repeat rate by score decile.

    Every call adds its table to ``store``, so that retrains can be compared.
    """
    scored = cohort_oof(spark, root)
    deciles = M.decile_table(stable(M.score_table(scored, "oof_propensity", LABEL)))
    rate = F.col("positives") / F.col("rows")
    table = deciles.select("decile", "rows", "positives", "mean_score", rate.alias("repeat_rate"), (F.col("mean_score") - rate).alias("gap"))
    store = store or job_dir(spark, "oof_calibration")
    return spark.read.parquet(snapshots.add(table.coalesce(1), store, snapshots.newest(spark, store)[0] + 1))
