"""Exact running totals over a sorted column without an unpartitioned window.

A window with no partition sends every row through one task.  Instead the
table is first collapsed to one row per distinct value (per group), the
values are cut into buckets at sampled quantile boundaries, the window runs
inside each bucket, and per-bucket offsets from a tiny aggregate are added.
The sampled boundaries only balance the buckets; the totals are exact.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _boundaries(values: DataFrame, col: str, buckets: int) -> list[float]:
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    cuts = values.stat.approxQuantile(col, probs, 1.0 / (4 * buckets))
    return sorted({float(c) for c in cuts if c is not None and c == c})


def with_buckets(values: DataFrame, col: str, buckets: int) -> DataFrame:
    """Add an order-preserving bucket number of ``col`` (a non-null double)."""
    cuts = _boundaries(values, col, buckets)
    if not cuts:
        return values.withColumn(BUCKET, F.lit(0.0))
    splits = [float("-inf")] + cuts + [float("inf")]
    b = Bucketizer(splits=splits, inputCol=col, outputCol=BUCKET, handleInvalid="keep")
    return b.transform(values.withColumn(col, F.col(col).cast("double")))


def running_totals(
    table: DataFrame,
    order_col: str,
    sum_cols: list[str],
    group_cols: list[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """For rows unique in (groups, ``order_col``) add, per column c:

    * ``c_below``: sum of c over rows of the same group with a smaller value;
    * ``c_total``: sum of c over the group.
    """
    group_cols = list(group_cols or [])
    spark = table.sparkSession
    if buckets is None:
        buckets = max(2, 2 * int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    t = with_buckets(table, order_col, buckets)
    per_bucket = t.groupBy(*group_cols, BUCKET).agg(*[F.sum(c).alias(f"_b_{c}") for c in sum_cols])
    wg = Window.partitionBy(*group_cols).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    wall = Window.partitionBy(*group_cols)
    offsets = per_bucket.select(
        *group_cols,
        BUCKET,
        *[F.coalesce(F.sum(f"_b_{c}").over(wg), F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
        *[F.sum(f"_b_{c}").over(wall).alias(f"{c}_total") for c in sum_cols],
    )
    wb = Window.partitionBy(*group_cols, BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inner = t.select(
        "*", *[F.coalesce(F.sum(c).over(wb), F.lit(0)).alias(f"_i_{c}") for c in sum_cols]
    )
    # A null group is a group of its own, so keys are compared null-safely.
    keys = group_cols + [BUCKET]
    offsets = offsets.withColumnsRenamed({c: f"_k_{c}" for c in keys})
    joined = inner.join(offsets, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in keys], "inner")
    return joined.select(
        *[c for c in table.columns],
        *[(F.col(f"_o_{c}") + F.col(f"_i_{c}")).alias(f"{c}_below") for c in sum_cols],
        *[F.col(f"{c}_total") for c in sum_cols],
    )
