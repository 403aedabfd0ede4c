"""Save and load fitted models with Spark writers, so any executor-visible folder works.

A propensity model is stored as three small Parquet tables: category levels,
the booster header and the tree nodes; a sentiment model as its
vocabulary with idf (Parquet) plus the MLlib logistic-regression model.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import SparkSession

from rebuy.operators import boosting as B
from rebuy.operators import design as D
from rebuy.operators import sentiment as SM
from rebuy import schemas as S


def save_propensity(spark: SparkSession, model, path: str) -> None:
    enc, trees = model.encoding, model.trees
    levels = [(c, i, v) for c in enc.columns for i, v in enumerate(enc.levels[c])]
    spark.createDataFrame(levels, "column string, position int, level string").coalesce(1).write.mode(
        "overwrite").parquet(f"{path}/levels")
    spark.createDataFrame(
        [(float(trees.prior), float(trees.learning_rate), trees.n_trees, trees.validation_log_loss)],
        "prior double, learning_rate double, n_trees int, validation_log_loss double",
    ).coalesce(1).write.mode("overwrite").parquet(f"{path}/header")
    spark.createDataFrame(
        trees.node_rows(),
        "tree_id int, node_id int, feature_index int, threshold double, left_child int, right_child int, "
        "leaf_value double",
    ).coalesce(1).write.mode("overwrite").parquet(f"{path}/trees")


def load_propensity(spark: SparkSession, path: str):
    from rebuy.plans.training_jobs import Propensity

    header = spark.read.parquet(f"{path}/header").first()
    rows = spark.read.parquet(f"{path}/levels").collect()
    levels: dict[str, list[str | None]] = {c: [] for c in S.CATEGORICAL}
    for r in sorted(rows, key=lambda r: (r["column"], r["position"])):
        levels.setdefault(r["column"], []).append(r["level"])
    enc = D.Encoding.from_levels(levels)
    nodes = [tuple(r) for r in spark.read.parquet(f"{path}/trees").collect()]
    booster = B.BoostedTrees.from_node_rows(header["prior"], header["learning_rate"], nodes,
                                            header["validation_log_loss"])
    return Propensity(enc, booster)


def save_sentiment(spark: SparkSession, weights: SM.TermWeights, model: LogisticRegressionModel, path: str) -> None:
    weights.as_table(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/vocabulary")
    model.write().overwrite().save(f"{path}/model")


def load_sentiment(spark: SparkSession, path: str) -> tuple[SM.TermWeights, LogisticRegressionModel]:
    rows = sorted(spark.read.parquet(f"{path}/vocabulary").collect(), key=lambda r: r["_index"])
    weights = SM.TermWeights.from_lists([r["term"] for r in rows], [r["idf"] for r in rows])
    return weights, LogisticRegressionModel.load(f"{path}/model")
