"""Exact ranking and calibration metrics over scored rows, optionally per group.

Every metric starts from one table with a row per (group, distinct score):
rows ``n`` and positives ``pos`` at that score, plus exact running totals from
``ranking.running_totals``.  Ties are therefore handled exactly and nothing is
sorted or collected globally.  Results are unrounded unless stated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.columns import round_half_even, safe_ratio
from rebuy.operators.ranking import running_totals
from rebuy.session import stable

TOP_FRACTION_TENTHS = 1  # the top decile: a tenth of the rows
NOMINAL_TOP_SHARE = 0.10
#: Rows whose scores a task sorts together, when each has many.
BLOCK_ROWS = 400_000


def score_table(scored: DataFrame, score: str = "propensity", label: str = "repeated_within_window",
                groups: list[str] | None = None) -> DataFrame:
    """(groups, score, n, pos, neg, n_below, pos_below, neg_below, n_total, pos_total, neg_total)."""
    groups = list(groups or [])
    y = F.col(label).cast("boolean")
    per_score = scored.groupBy(*groups, F.col(score).cast("double").alias("score")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y).alias("pos"),
    ).withColumn("neg", F.col("n") - F.col("pos"))
    # The distinct-score table is read by the bucket sampling and by the totals:
    # checkpoint it so the scored rows are aggregated once.
    return running_totals(stable(per_score), "score", ["n", "pos", "neg"], groups)


def auc_expr() -> Column:
    """Probability that a positive outranks a negative, ties counted half."""
    num = F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / F.lit(2.0)))
    den = F.first("pos_total") * F.first("neg_total")
    return F.try_divide(num, den.cast("double"))


def auc_of_each(scored: DataFrame, scores: str, label: str, group: str, cuts: list[float]) -> DataFrame:
    """(group, at, roc_auc) for every place ``at`` of the array column ``scores``; exact, ties counted half.

    For many scores a row.  Tasks send sorted blocks of distinct scores with their rows
    and positives; blocks of one range of scores are merged together.  ``cuts`` are the
    ascending bounds of the ranges: they only balance the work.
    """
    tally = np.dtype([("score", "f8"), ("n", "i4"), ("pos", "i4")])
    block_rows = BLOCK_ROWS

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def sent() -> Iterator[pa.RecordBatch]:
            groups, y = (np.concatenate([b.column(c).to_numpy(zero_copy_only=False) for b in waiting]) for c in (0, 1))
            x = np.concatenate([b.column(2).flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1) for b in waiting])
            waiting.clear()
            for g in np.unique(groups):
                rows = np.flatnonzero(groups == g)
                made = []
                for at, column in enumerate(x[rows].T):
                    values, place = np.unique(column, return_inverse=True)
                    block = np.empty(len(values), tally)
                    block["score"], block["n"], block["pos"] = values, np.bincount(place), np.bincount(place, y[rows])
                    ends = [0, *np.searchsorted(values, cuts, "right"), len(values)]
                    made += [(at, r, block[a:b].tobytes()) for r, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
                at, r, parts = zip(*made)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([g] * len(at), pa.int32()), pa.array(at, pa.int32()), pa.array(r, pa.int32()), pa.array(parts, pa.binary())],
                    names=["group", "at", "range", "block"])

        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
                if sum(b.num_rows for b in waiting) >= block_rows:
                    yield from sent()
        if waiting:
            yield from sent()

    def merged(key: tuple, table: pa.Table) -> pa.Table:
        own = np.concatenate([np.frombuffer(b.as_buffer(), tally) for b in table["block"]])
        values, place = np.unique(own["score"], return_inverse=True)
        n, pos = (np.bincount(place, own[c]).astype(np.int64) for c in ("n", "pos"))
        neg = n - pos
        # Twice the pairs of this range in which the positive row scores higher; ties are one.
        pairs = int((pos * (2 * np.cumsum(neg) - neg)).sum())
        row = [*(k.as_py() for k in key), int(pos.sum()), int(neg.sum()), pairs]
        return pa.Table.from_arrays([pa.array([v], t) for v, t in zip(row, [pa.int32()] * 3 + [pa.int64()] * 3)],
                                    names=["group", "at", "range", "pos", "neg", "pairs"])

    y = F.coalesce(F.col(label).cast("boolean"), F.lit(False)).cast("int")
    ranges = (
        scored.select(F.col(group).cast("int"), y, scores).mapInArrow(blocks, "group int, at int, range int, block binary")
        .groupBy("group", "at", "range").applyInArrow(merged, "group int, at int, range int, pos long, neg long, pairs long")
    )
    lower = Window.partitionBy("group", "at").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(lower), F.lit(0))
    all_pairs = F.sum("pos").cast("double") * F.sum("neg")
    return (
        ranges.withColumn("pairs", (F.col("pairs") + 2 * F.col("pos") * below).cast("decimal(38,0)"))
        .groupBy(F.col("group").alias(group), "at").agg(F.try_divide(F.sum("pairs").cast("double") / 2, all_pairs).alias("roc_auc"))
    )


def average_precision_expr() -> Column:
    """Step sum of precision at each distinct score, weighted by its positives."""
    n_ge = F.col("n_total") - F.col("n_below")
    pos_ge = F.col("pos_total") - F.col("pos_below")
    num = F.sum(F.col("pos") * (pos_ge / n_ge))
    return F.try_divide(num, F.first("pos_total").cast("double"))


def quantiles(table: DataFrame, tenths: list[int], groups: list[str] | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles q = j/10 of the scores in ``table``.

    For n rows sorted ascending, h = q·(n − 1) (computed in integers) and the
    result is s(⌊h⌋) + (h − ⌊h⌋)·(s(⌊h⌋ + 1) − s(⌊h⌋)).  Returns
    (groups, tenths, quantile).  Rows are matched to ranks by a join of the
    distinct-score table with the few requested ranks.
    """
    groups = list(groups or [])
    spark = table.sparkSession
    qs = spark.createDataFrame([(int(j),) for j in tenths], "tenths int")
    totals = table.groupBy(*groups).agg(F.first("n_total").alias("_n"))
    ranks = totals.crossJoin(F.broadcast(qs)).select(
        *groups,
        "tenths",
        F.floor(F.col("tenths") * (F.col("_n") - 1) / 10).cast("bigint").alias("_k"),
        (F.pmod(F.col("tenths") * (F.col("_n") - 1), F.lit(10)) / F.lit(10.0)).alias("_frac"),
    )
    t = table.select(*groups, "score", "n", "n_below")
    # A distinct score covers ranks n_below .. n_below + n - 1; keep those holding k or k + 1.
    # Only the requested ranks are broadcast: one row for each group and quantile.
    hit = t.alias("t").join(
        F.broadcast(ranks).alias("r"),
        [F.col(f"t.{g}").eqNullSafe(F.col(f"r.{g}")) for g in groups]
        + [(F.col("t.n_below") <= F.col("r._k") + 1) & (F.col("r._k") < F.col("t.n_below") + F.col("t.n"))],
        "inner",
    )
    at_k = (F.col("t.n_below") <= F.col("r._k")) & (F.col("r._k") < F.col("t.n_below") + F.col("t.n"))
    at_k1 = (F.col("t.n_below") <= F.col("r._k") + 1) & (F.col("r._k") + 1 < F.col("t.n_below") + F.col("t.n"))
    agg = hit.groupBy(*[F.col(f"r.{g}").alias(g) for g in groups], F.col("r.tenths").alias("tenths")).agg(
        F.max(F.when(at_k, F.col("t.score"))).alias("_sk"),
        F.max(F.when(at_k1, F.col("t.score"))).alias("_sk1"),
        F.first("r._frac").alias("_frac"),
    )
    value = F.col("_sk") + F.col("_frac") * (F.coalesce(F.col("_sk1"), F.col("_sk")) - F.col("_sk"))
    found = agg.select(*groups, "tenths", F.when(F.col("_sk").isNotNull(), value).alias("quantile"))
    if groups:
        return found
    # Without rows there is no quantile, but still a row for it.
    return qs.join(found, "tenths", "left")


def top_decile(table: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """(groups, cutoff, recall, share_selected, lift) for the 0.9-quantile cutoff.

    Selected rows score at or above the cutoff, all ties included; recall is
    over max(P, 1); lift divides recall by the nominal tenth.
    """
    groups = list(groups or [])
    cut = quantiles(table, [10 - TOP_FRACTION_TENTHS], groups).select(*groups, F.col("quantile").alias("cutoff"))
    cut = cut.withColumnsRenamed({g: f"_k_{g}" for g in groups})
    same = [F.col(g).eqNullSafe(F.col(f"_k_{g}")) for g in groups]
    joined = table.join(cut, same, "inner") if groups else table.crossJoin(F.broadcast(cut))
    sel = F.col("score") >= F.col("cutoff")
    agg = joined.groupBy(*groups).agg(
        F.first("cutoff").alias("cutoff"),
        F.sum(F.when(sel, F.col("pos")).otherwise(0)).alias("_sp"),
        F.sum(F.when(sel, F.col("n")).otherwise(0)).alias("_sn"),
        F.first("pos_total").alias("_p"),
        F.first("n_total").alias("_n"),
    )
    recall = F.col("_sp") / F.greatest(F.col("_p"), F.lit(1)).cast("double")
    return agg.select(
        *groups,
        "cutoff",
        recall.alias("recall"),
        safe_ratio(F.col("_sn"), F.col("_n")).alias("share_selected"),
        (recall / F.lit(NOMINAL_TOP_SHARE)).alias("lift"),
    )


def ranking_metrics(table: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """(groups, rows, positives, roc_auc, average_precision) from a score table."""
    groups = list(groups or [])
    return table.groupBy(*groups).agg(
        F.first("n_total").alias("rows"),
        F.first("pos_total").alias("positives"),
        auc_expr().alias("roc_auc"),
        average_precision_expr().alias("average_precision"),
    )


def brier(scored: DataFrame, score: str = "propensity", label: str = "repeated_within_window",
          groups: list[str] | None = None) -> DataFrame:
    """Mean squared difference between score and 0/1 label; null for no rows."""
    y = F.col(label).cast("boolean").cast("double")
    return scored.groupBy(*(groups or [])).agg(F.avg(F.pow(F.col(score) - y, 2)).alias("brier"))


def model_card(scored: DataFrame, score: str = "propensity", label: str = "repeated_within_window") -> DataFrame:
    """One row with the published rounding: AUC, AP, recall 4; lift 2; Brier 5; base rate 4."""
    table = stable(score_table(scored, score, label))
    rank = ranking_metrics(table)
    top = top_decile(table)
    cal = scored.agg(
        F.avg(F.pow(F.col(score) - F.col(label).cast("boolean").cast("double"), 2)).alias("_brier"),
        F.avg(F.col(label).cast("boolean").cast("double")).alias("_base"),
        F.count(F.lit(1)).alias("n_customers"),
    )
    card = rank.crossJoin(top).crossJoin(cal)
    return card.select(
        round_half_even("roc_auc", 4).alias("roc_auc"),
        round_half_even("average_precision", 4).alias("pr_auc"),
        F.coalesce(round_half_even("recall", 4), F.lit(0.0)).alias("recall_at_top_decile"),
        F.coalesce(round_half_even("lift", 2), F.lit(0.0)).alias("lift_at_top_decile"),
        round_half_even("_brier", 5).alias("brier"),
        round_half_even("_base", 4).alias("base_rate"),
        F.col("n_customers").cast("bigint").alias("n_customers"),
    )


def decile_table(table: DataFrame) -> DataFrame:
    """Rows, positives, mean score and lift per decile of the scores (1 = highest).

    A row's decile is 10 minus the number of the nine cutoffs c(0.1)..c(0.9)
    at or below its score, so ties never split and empty deciles vanish.
    """
    cuts = quantiles(table, list(range(1, 10))).agg(F.collect_list("quantile").alias("_cuts"))
    t = table.crossJoin(F.broadcast(cuts))
    above = F.aggregate("_cuts", F.lit(0), lambda acc, c: acc + F.when(F.col("score") >= c, 1).otherwise(0))
    t = t.withColumn("decile", (F.lit(10) - above).cast("bigint"))
    agg = t.groupBy("decile").agg(
        F.sum("n").alias("rows"),
        F.sum("pos").alias("positives"),
        (F.sum(F.col("n") * F.col("score")) / F.sum("n")).alias("mean_score"),
        F.first("pos_total").alias("_p"),
        F.first("n_total").alias("_n"),
    )
    base = F.col("_p") / F.col("_n").cast("double")
    return agg.select(
        "decile",
        F.col("rows").cast("bigint"),
        F.col("positives").cast("bigint"),
        "mean_score",
        F.try_divide(F.col("positives") / F.col("rows").cast("double"), base).alias("lift"),
    )


#: Score bins of the approximate AUC, and the size of the sketch that cuts them.
AUC_BINS, SKETCH = 2_000, 32_768


def approx_auc(scored: DataFrame, score: str = "propensity", label: str = "repeated_within_window", bins: int = AUC_BINS) -> DataFrame:
    """``roc_auc`` from bins with about equally many scores, within 0.001 of the exact value.

    A mergeable sketch finds the bins' bounds.  Every bound is a bin of its own, so a
    score that many rows share counts exactly as in ``auc_expr``.  Scores between
    two bounds count as ties, which moves the AUC by at most half the largest share
    that such a bin has of the larger class.  Only the sketch and a few sums per bin leave the rows.
    """
    value = F.col(score).cast("double")
    ranks = F.array(*[F.lit(i / bins) for i in range(bins + 1)])
    sketch = scored.where(value.isNotNull()).agg(F.kll_sketch_agg_double(value, F.lit(SKETCH)).alias("sketch"), F.count("*").alias("n"))
    found = sketch.select(F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", ranks)).alias("cuts")).first()["cuts"]
    cuts = sorted(set(found or [0.0]))
    splits = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="_score", outputCol="_bin", handleInvalid="keep")
    binned = splits.transform(scored.select(value.alias("_score"), F.col(label).cast("boolean").alias("_y")))
    # A bin's lower bound comes before the scores above it.
    inside = F.get(F.array(*map(F.lit, [float("-inf"), *cuts])), F.col("_bin").cast("int")) < F.col("_score")
    sums = binned.groupBy("_bin", inside.alias("_inside")).agg(F.count_if("_y").alias("pos"), F.count("*").alias("n"))
    before = Window.orderBy("_bin", "_inside").rowsBetween(Window.unboundedPreceding, -1)
    neg = F.col("n") - F.col("pos")
    ordered = sums.select("pos", neg.alias("neg"), F.coalesce(F.sum(neg).over(before), F.lit(0)).alias("neg_below"))
    wins = F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2))
    return ordered.agg(F.try_divide(wins, (F.sum("pos") * F.sum("neg")).cast("double")).alias("roc_auc"))


def compare_auc(scored: DataFrame, champion: str, challenger: str, label: str = "repeated_within_window") -> DataFrame:
    """One row: the AUCs of two scores of the same rows, their difference, its standard error and z.

    A row's placement is the share of the other class that it is on the right side of,
    ties counting half; an AUC is the mean placement of either class.  So the
    variance of the difference follows from the rows' differences in placement.
    """
    rows = stable(scored.select(F.coalesce(F.col(label).cast("boolean"), F.lit(False)).alias("_y"),
                                F.col(champion).cast("double").alias("_a"), F.col(challenger).cast("double").alias("_b")))
    aucs, placed = [], rows
    for c in ("_a", "_b"):
        table = stable(score_table(rows, c, "_y"))
        aucs.append(ranking_metrics(table).select(F.col("roc_auc").alias(f"auc{c}")))
        over = F.try_divide(F.col("neg_below") + F.col("neg") / 2, F.col("neg_total").cast("double"))
        under = F.try_divide(F.col("pos_total") - F.col("pos_below") - F.col("pos") / 2, F.col("pos_total").cast("double"))
        places = table.select(F.col("score").alias(c), over.alias(f"over{c}"), under.alias(f"under{c}"))
        placed = placed.join(places, c).withColumn(f"place{c}", F.when(F.col("_y"), F.col(f"over{c}")).otherwise(F.col(f"under{c}")))
    change = F.col("place_b") - F.col("place_a")
    spread = placed.agg(
        F.count_if("_y").alias("positives"), F.count_if(~F.col("_y")).alias("negatives"),
        F.var_samp(F.when(F.col("_y"), change)).alias("_v1"), F.var_samp(F.when(~F.col("_y"), change)).alias("_v0"))
    error = F.sqrt(F.try_divide(F.col("_v1"), F.col("positives")) + F.try_divide(F.col("_v0"), F.col("negatives")))
    both = spread.crossJoin(aucs[0]).crossJoin(aucs[1]).withColumn("auc_gain", F.col("auc_b") - F.col("auc_a")).withColumn("standard_error", error)
    return both.select("positives", "negatives", F.col("auc_a").alias("champion_auc"), F.col("auc_b").alias("challenger_auc"),
                       "auc_gain", "standard_error", F.try_divide("auc_gain", "standard_error").alias("z"))
