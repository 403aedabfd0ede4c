"""rebuy: repeat-purchase propensity analytics on Spark.

Builds a censoring-aware, labelled table of first-time buyers from order and
review facts, turns review text into a sentiment feature, fits and evaluates
boosted-tree propensity models out of fold, gates publication on ROC-AUC and
scores, explains and ranks customers with published models.  Everything is a
DataFrame transformation or a pyspark.ml stage, so the work is partitioned and
shuffled by Spark.
"""

__all__ = ["schemas"]
