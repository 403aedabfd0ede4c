"""Jobs that score the cohort with published models and evaluate the scores.

Each job takes a session and a folder of Parquet tables and returns a lazy
DataFrame.  Published models are read from ``booster_trees`` and
``sentiment_terms``; the incumbent model card from ``metric_history``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebuy import schemas as S
from rebuy.functions.columns import has_review_text, mask_customer_id, round_half_even
from rebuy.operators import cohort as C
from rebuy.operators import drift
from rebuy.operators import metrics as M
from rebuy.operators.published import DEFAULT_VERSION, SentimentModel, model_inputs, score_published
from rebuy.plans.cohort_jobs import built_features as features
from rebuy.session import job_dir, stable
from rebuy.sources import snapshots
from rebuy.sources.tables import Tables

KEY = "customer_unique_id"
LABEL = "repeated_within_window"
TOP_K = 500


def scored_cohort(spark: SparkSession, root: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Every feature row with its 13 model inputs, margin and propensity."""
    t = Tables(spark, root)
    return score_published(features(spark, root), t.booster_trees(), t.sentiment_terms(), version)


def score_customers_published(spark: SparkSession, root: str, version: str = DEFAULT_VERSION) -> DataFrame:
    return scored_cohort(spark, root, version).select(KEY, "review_sentiment", "margin", "propensity", LABEL)


def score_review_sentiment(spark: SparkSession, root: str, version: str = DEFAULT_VERSION) -> DataFrame:
    model = SentimentModel.published(Tables(spark, root).sentiment_terms(), version)
    return model.score(features(spark, root).select(KEY, "review_text")).select(KEY, "review_text", "review_sentiment")


def sentiment_by_star(spark: SparkSession, root: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Mean published sentiment per star rating over rows with usable text."""
    model = SentimentModel.published(Tables(spark, root).sentiment_terms(), version)
    rows = features(spark, root).select("review_score", "review_text").filter(has_review_text(F.col("review_text")))
    return model.score(rows).groupBy("review_score").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("review_sentiment").alias("mean_sentiment")
    )


def _table(spark: SparkSession, root: str, groups: list[str] | None = None) -> DataFrame:
    """The distinct-score table with exact running totals, checkpointed (several metrics read it)."""
    scored = scored_cohort(spark, root)
    return stable(M.score_table(scored, "propensity", LABEL, groups))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return M.ranking_metrics(_table(spark, root)).select("roc_auc")


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    return M.ranking_metrics(_table(spark, root)).select("average_precision")


def score_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return M.quantiles(_table(spark, root), [9]).select(F.col("quantile").alias("cutoff"))


def recall_at_top_decile(spark: SparkSession, root: str) -> DataFrame:
    return M.top_decile(_table(spark, root)).select("recall", "share_selected")


def lift_at_top_decile(spark: SparkSession, root: str) -> DataFrame:
    return M.top_decile(_table(spark, root)).select("lift")


def brier_score(spark: SparkSession, root: str) -> DataFrame:
    return M.brier(scored_cohort(spark, root), "propensity", LABEL)


def published_model_card(spark: SparkSession, root: str, version: str = DEFAULT_VERSION) -> DataFrame:
    scored = stable(scored_cohort(spark, root, version).select("propensity", LABEL))
    return M.model_card(scored, "propensity", LABEL)


def decile_lift_table(spark: SparkSession, root: str) -> DataFrame:
    return M.decile_table(_table(spark, root))


def roc_auc_by_state(spark: SparkSession, root: str) -> DataFrame:
    return M.ranking_metrics(_table(spark, root, ["customer_state"]), ["customer_state"]).select(
        "customer_state",
        F.col("rows").cast("bigint"),
        F.col("positives").cast("bigint"),
        "roc_auc",
    )


def latest_metrics(history: DataFrame) -> DataFrame:
    """The metric record(s) with the greatest ``published_at``, each once."""
    newest = history.agg(F.max("published_at").alias("_newest"))
    return (
        history.join(F.broadcast(newest), F.col("published_at") == F.col("_newest"), "inner")
        .drop("_newest")
        .dropDuplicates()
    )


def metric_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The history last published to folder ``store``; the given table while nothing is published there."""
    _, path = snapshots.newest(spark, f"{store}/history") if store else (-1, None)
    return spark.read.schema(S.METRIC_HISTORY_SCHEMA).parquet(path) if path else Tables(spark, root).metric_history()


def incumbent_metrics(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return latest_metrics(metric_history(spark, root, store))


def history_trend(history: DataFrame, tolerance: str = S.GATE_TOLERANCE) -> DataFrame:
    """Each published run compared with the one before and with the best so far, in exact decimals.

    The window is not partitioned: the history has one row per retrain.
    """
    runs = Window.orderBy("published_at", "run_id")
    exact = {c: F.col(c).cast("decimal(20,10)") for c in ("roc_auc", "brier", "base_rate")}
    change = {c: v - F.lag(v).over(runs) for c, v in exact.items()}
    best = F.max(exact["roc_auc"]).over(runs.rowsBetween(Window.unboundedPreceding, 0))
    found = {
        "auc_change": change["roc_auc"], "brier_change": change["brier"], "base_rate_change": change["base_rate"],
        "gate_margin": change["roc_auc"] + F.lit(Decimal(tolerance)), "auc_below_best": best - exact["roc_auc"],
    }
    return history.dropDuplicates(["run_id"]).select(
        "run_id", "published_at", *exact, *[F.bround(v, 5).cast("double").alias(n) for n, v in found.items()])


def retrain_history_trend(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return history_trend(metric_history(spark, root, store))


def gate(card: DataFrame, incumbent: DataFrame, tolerance: str = S.GATE_TOLERANCE) -> DataFrame:
    """(candidate_auc, incumbent_auc, floor, passed), compared as decimals.

    The floor is the incumbent AUC minus ``tolerance`` in exact decimal
    arithmetic; passing needs a non-null candidate at or above it, or no
    incumbent at all.
    """
    tol = Decimal(tolerance)
    dec = "decimal(20,10)"
    inc = incumbent.agg(F.max("roc_auc").alias("incumbent_auc"), F.count(F.lit(1)).alias("_incumbents"))
    joined = card.select(F.col("roc_auc").alias("candidate_auc")).crossJoin(F.broadcast(inc))
    floor_dec = F.col("incumbent_auc").cast(dec) - F.lit(tol).cast(dec)
    passed = F.when(F.col("_incumbents") == 0, F.lit(True)).otherwise(
        F.coalesce(F.col("candidate_auc").cast(dec) >= floor_dec, F.lit(False))
    )
    return joined.select(
        "candidate_auc",
        "incumbent_auc",
        floor_dec.cast("double").alias("floor"),
        passed.alias("passed"),
    )


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    card = published_model_card(spark, root)
    return gate(card, latest_metrics(Tables(spark, root).metric_history()))


TOP_LIST_COLUMNS = ["payment_type", "customer_state"] + S.NUMERIC


def top_list(scored: DataFrame, k: int = TOP_K, score: str = "propensity", label: str = LABEL) -> DataFrame:
    """The ``k`` highest rounded scores, ties by full id ascending, with masked ids.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of at most k rows per partition; the rank window then runs over the
    k survivors only.
    """
    rounded = scored.withColumn("_rounded", round_half_even(score, 4))
    order = [F.col("_rounded").desc(), F.col(KEY).asc_nulls_last()]
    top = rounded.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("bigint").alias("rank"),
        mask_customer_id(KEY).alias(KEY),
        *[F.col(c).cast(S.MODEL_INPUT_TYPES[c]).alias(c) for c in TOP_LIST_COLUMNS],
        F.col("_rounded").alias("propensity"),
        F.col(label).cast("boolean").cast("bigint").alias("actual_repeat"),
    )


def write_top_list(top: DataFrame, path: str) -> None:
    """Replace the ranking table at ``path`` (Parquet, no index column), one file."""
    top.coalesce(1).write.mode("overwrite").parquet(path)


def campaign_top_list(spark: SparkSession, root: str) -> DataFrame:
    out = job_dir(spark, "campaign_top_list")
    write_top_list(top_list(scored_cohort(spark, root)), out)
    return spark.read.parquet(out)


def scenarios(spark: SparkSession, root: str) -> DataFrame:
    """What-if scenarios."""
    return Tables(spark, root).whatif_scenarios()


def what_if_scores(spark: SparkSession, root: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Each cohort row under each scenario: non-null overrides replace the row's model inputs.

    Spark broadcasts the scenario table while it is small; the
    cohort streams past it once and both scores are taken on the way.
    """
    t = Tables(spark, root)
    trees = t.booster_trees()
    scored = scored_cohort(spark, root, version).select(KEY, *S.MODEL_INPUTS, F.col("propensity").alias("base_propensity"))
    sc = scenarios(spark, root).select("scenario_id", *[F.col(n).alias(f"_s_{n}") for n in S.MODEL_INPUTS])
    edited = {n: F.coalesce(F.col(f"_s_{n}").cast(S.MODEL_INPUT_TYPES[n]), F.col(n)) for n in S.MODEL_INPUTS}
    from rebuy.operators.published import booster_margin, sigmoid

    out = scored.crossJoin(sc).withColumn("propensity", sigmoid(booster_margin(trees, version, edited)))
    return out.select(
        KEY, "scenario_id", "base_propensity", "propensity",
        (F.col("propensity") - F.col("base_propensity")).alias("delta"),
    )


def what_if_summary(spark: SparkSession, root: str, version: str = DEFAULT_VERSION) -> DataFrame:
    rows = what_if_scores(spark, root, version)
    per = rows.groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("base_propensity").alias("mean_base_propensity"),
        F.avg("propensity").alias("mean_propensity"),
        F.count_if(F.col("delta") > 1e-12).alias("_up"),
        F.count_if(F.col("delta") < -1e-12).alias("_down"),
    )
    every = scenarios(spark, root).select("scenario_id", "description")
    j = every.join(per, "scenario_id", "left")
    n = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return j.select(
        "scenario_id", "description", n.alias("rows"),
        "mean_base_propensity", "mean_propensity",
        (F.col("mean_propensity") - F.col("mean_base_propensity")).alias("mean_delta"),
        F.try_divide(F.col("_up").cast("double"), F.col("rows").cast("double")).alias("share_up"),
        F.try_divide(F.col("_down").cast("double"), F.col("rows").cast("double")).alias("share_down"),
    )


def score_attributions(spark: SparkSession, root: str, version: str = DEFAULT_VERSION) -> DataFrame:
    from rebuy.operators.explain import TreeExplainer

    explainer = TreeExplainer(Tables(spark, root).booster_trees(), version)
    return explainer.explode(scored_cohort(spark, root, version), [KEY])


def mean_abs_attribution(spark: SparkSession, root: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Mean |contribution| and mean contribution per input, ranked (ties by input order)."""
    from rebuy.operators.explain import TreeExplainer

    explainer = TreeExplainer(Tables(spark, root).booster_trees(), version)
    contrib = scored_cohort(spark, root, version).select(explainer.contributions().alias("_c"))
    k = len(S.MODEL_INPUTS)
    sums = contrib.agg(
        *[F.avg(F.abs(F.col("_c")[i])).alias(f"a{i}") for i in range(k)],
        *[F.avg(F.col("_c")[i]).alias(f"m{i}") for i in range(k)],
    )
    long = sums.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.lit(i).alias("_pos"), F.col(f"a{i}").alias("mean_abs_contribution"),
                 F.col(f"m{i}").alias("mean_contribution"))
        for i, n in enumerate(S.MODEL_INPUTS)
    ])))
    w = Window.orderBy(F.col("mean_abs_contribution").desc_nulls_last(), F.col("_pos"))
    return long.select("feature", "mean_abs_contribution", "mean_contribution",
                       F.row_number().over(w).cast("bigint").alias("rank"))


def permutation_importance_published(spark: SparkSession, root: str, version: str = DEFAULT_VERSION) -> DataFrame:
    from rebuy.operators.importance import permutation_importance
    from rebuy.operators.published import booster_margin, load_trees, swapped_margins

    t = Tables(spark, root)
    trees = t.booster_trees()
    used = {n["feature"] for nodes in load_trees(trees, version).values() for n in nodes.values() if n["feature"]}
    rows = scored_cohort(spark, root, version).select(*S.MODEL_INPUTS, F.col(LABEL).cast("boolean").alias(LABEL))
    margin = booster_margin(trees, version)
    return permutation_importance(
        rows, S.MODEL_INPUTS, lambda df: df.withColumn("_score", margin), LABEL,
        unused=set(S.MODEL_INPUTS) - used,
        swapped=lambda names: swapped_margins(trees, names, F.col("_donor"), version),
    )


def score_recent_first_buyers(spark: SparkSession, root: str, version: str = DEFAULT_VERSION,
                              window_days: int = S.LABEL_WINDOW_DAYS) -> DataFrame:
    """Score the customers too recent for a label and write the campaign list."""
    t, rows = Tables(spark, root), recent_first_buyers(spark, root, window_days)
    scored = score_published(rows, t.booster_trees(), t.sentiment_terms(), version)
    out = job_dir(spark, "score_recent_first_buyers")
    scored.select(KEY, "first_purchased_at", "review_sentiment", "margin", "propensity").write.mode(
        "overwrite"
    ).parquet(out)
    return spark.read.parquet(out)


def approx_score_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """0.9 quantile from a mergeable sketch: rank error at most n/10,000, one of the scores."""
    return scored_cohort(spark, root).agg(
        F.percentile_approx(F.col("propensity"), F.lit(0.9), F.lit(10_000)).alias("cutoff")
    )


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of the published scores within 0.001, without sorting or counting distinct scores."""
    return M.approx_auc(stable(scored_cohort(spark, root).select("propensity", LABEL)))


def champion_challenger(spark: SparkSession, root: str, champion: str = "2023-w51", challenger: str = DEFAULT_VERSION) -> DataFrame:
    """Whether one published version ranks the cohort better than another by more than chance."""
    t, rows = Tables(spark, root), features(spark, root)
    for name, version in (("_champion", champion), ("_challenger", challenger)):
        scored = score_published(rows, t.booster_trees(), t.sentiment_terms(), version)
        rows = scored.withColumn(name, F.round("propensity", 12)).drop("margin", "propensity", "review_sentiment")
    return M.compare_auc(rows, "_champion", "_challenger", LABEL)


def recent_first_buyers(spark: SparkSession, root: str, window_days: int = S.LABEL_WINDOW_DAYS) -> DataFrame:
    """Feature rows of the customers too recent for a label, with ``first_purchased_at``."""
    t = Tables(spark, root)
    rows = C.cohort_rows(t.order_facts(), t.reviews(), window_days, censored=True)
    return C.feature_columns(rows, [F.col("purchased_at").alias("first_purchased_at")])


def input_drift(spark: SparkSession, root: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Compare each model input between the training cohort and the recent first-time buyers."""
    sentiment = SentimentModel.published(Tables(spark, root).sentiment_terms(), version)
    groups = [model_inputs(sentiment.score(rows)).withColumn("review_sentiment", F.round("review_sentiment", 6))
              for rows in (features(spark, root), recent_first_buyers(spark, root))]
    return drift.input_drift(*groups, S.NUMERIC, S.CATEGORICAL).withColumnsRenamed({"first_nulls": "training_nulls", "second_nulls": "recent_nulls"})


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ count of distinct customers with a delivered order (0.5% standard error)."""
    delivered = C.delivered_orders(Tables(spark, root).order_facts())
    return delivered.agg(F.approx_count_distinct(KEY, rsd=0.005).cast("bigint").alias("customers"))
