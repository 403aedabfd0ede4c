"""Data contracts on the feature table, evaluated as one aggregate.

Each check reports ``(check, observed, passed)``; observed is a double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOT_NULL_COLUMNS = [
    "first_order_value",
    "item_count",
    "installments",
    "payment_type",
    "delivery_days",
    "review_score",
    "customer_state",
    "purchase_month",
    "purchase_dow",
]


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def row_faults(features: DataFrame, not_null: list[str] = NOT_NULL_COLUMNS, score_column: str = "review_score",
               score_range: tuple[int, int] = (0, 5)) -> dict[str, Column]:
    """For each check on single rows, whether a row breaks it."""
    any_missing = F.lit(False)
    for c in not_null:
        any_missing = any_missing | _missing(features, c)
    value = F.col("first_order_value")
    bad_value = value.isNull() | F.isnan(value) | (value < 0)
    return {
        "not_null": any_missing,
        "review_score_domain": ~F.coalesce(F.col(score_column).between(*score_range), F.lit(False)),
        "value_ranges": bad_value | F.col("item_count").isNull() | (F.col("item_count") < 1),
    }


def with_failed_checks(features: DataFrame, key: str = "customer_unique_id") -> DataFrame:
    """Add ``failed_checks``: the checks that each row breaks, a repeated customer id (null is one) included."""
    repeated = features.groupBy(key).count().where("count > 1").select(F.col(key).alias("_id"), F.lit(True).alias("_repeated"))
    joined = features.join(repeated, F.col(key).eqNullSafe(F.col("_id")), "left")
    faults = {"unique_customer": F.col("_repeated").isNotNull()} | row_faults(features)
    names = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in faults.items()]))
    return joined.select(*features.columns, names.alias("failed_checks"))


def feature_contract_checks(
    features: DataFrame,
    key: str = "customer_unique_id",
    label: str = "repeated_within_window",
    base_rate_band: tuple[float, float] = (0.01, 0.10),
    not_null: list[str] = NOT_NULL_COLUMNS,
    score_column: str = "review_score",
    score_range: tuple[int, int] = (0, 5),
) -> DataFrame:
    """Five contracts: unique key, base-rate band, not-null, score domain, value ranges."""
    faults = row_faults(features, not_null, score_column, score_range)
    n = F.count(F.lit(1))
    one = features.agg(
        n.alias("rows"),
        # distinct ids, counting null as one value
        (F.count_distinct(key) + F.max(F.col(key).isNull().cast("int"))).alias("distinct_keys"),
        F.try_divide(F.count_if(F.col(label)).cast("double"), n.cast("double")).alias("rate"),
        F.count_if(faults["not_null"]).alias("missing"),
        F.count_if(faults["review_score_domain"]).alias("bad_score"),
        F.count_if(faults["value_ranges"]).alias("bad_range"),
    )
    low, high = base_rate_band
    dup = (F.col("rows") - F.coalesce(F.col("distinct_keys"), F.lit(0))).cast("double")
    checks = F.array(
        F.struct(F.lit("unique_customer").alias("check"), dup.alias("observed"), (dup == 0).alias("passed")),
        F.struct(
            F.lit("base_rate").alias("check"),
            F.col("rate").alias("observed"),
            F.coalesce((F.col("rate") > low) & (F.col("rate") < high), F.lit(False)).alias("passed"),
        ),
        F.struct(F.lit("not_null").alias("check"), F.col("missing").cast("double").alias("observed"), (F.col("missing") == 0).alias("passed")),
        F.struct(
            F.lit("review_score_domain").alias("check"),
            F.col("bad_score").cast("double").alias("observed"),
            (F.col("bad_score") == 0).alias("passed"),
        ),
        F.struct(
            F.lit("value_ranges").alias("check"),
            F.col("bad_range").cast("double").alias("observed"),
            (F.col("bad_range") == 0).alias("passed"),
        ),
    )
    return one.select(F.inline(checks))
