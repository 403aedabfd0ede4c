"""Censoring-aware cohort of first-time buyers and its repeat label.

The plan shape, chosen for skewed customers (one buyer may hold a large share
of all orders):

* Only delivered orders count anywhere; the status filter reaches the scan.
* Each customer's two earliest purchase instants come from a ``dense_rank``
  window with a limit of 2.  Spark plans this as a partial
  ``WindowGroupLimit`` before the shuffle, so every map task forwards at most
  the rows at a customer's two earliest instants and a hot customer never
  sends its full history through one task.
* A per-customer aggregate over those few rows (on the same partitioning, no
  second shuffle) picks the first order, ties to the lowest ``order_id``, and
  the earliest strictly later purchase.
* The dataset end is a one-row aggregate, broadcast to the cohort.
* Review text is attached with one equi-join on the first order id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy import schemas as S
from rebuy.functions.columns import days, purchase_dow, purchase_month, safe_ratio

KEY = "customer_unique_id"
# Attributes of the first order carried into the feature table.
ORDER_ATTRIBUTES = [
    "gross_revenue",
    "freight_revenue",
    "item_count",
    "distinct_products",
    "max_installments",
    "primary_payment_type",
    "delivery_days",
    "is_late_delivery",
    "review_score",
    "customer_state",
]


def delivered_orders(orders: DataFrame, status: str = S.DELIVERED) -> DataFrame:
    """Rows whose status equals ``status`` exactly (case and spaces count)."""
    return orders.filter(F.col("order_status") == F.lit(status))


def dataset_end(delivered: DataFrame) -> DataFrame:
    """One row: the latest non-null purchase time among delivered orders."""
    return delivered.agg(F.max("purchased_at").alias("dataset_end"))


def earliest_instants(delivered: DataFrame) -> DataFrame:
    """Rows at each customer's two earliest purchase instants (null times last).

    Adds ``_instant`` (1 or 2).  Null customer ids form one group.
    """
    w = Window.partitionBy(KEY).orderBy(F.col("purchased_at").asc_nulls_last())
    return delivered.withColumn("_instant", F.dense_rank().over(w)).filter(F.col("_instant") <= 2)


def _first_order_struct(columns: list[str]) -> Column:
    # Lexicographic struct order: non-null time first, earliest time, lowest id.
    return F.min(
        F.struct(
            F.col("purchased_at").isNull().alias("_null_time"),
            F.col("purchased_at"),
            F.col("order_id"),
            *[F.col(c) for c in columns],
        )
    )


def customer_state(delivered: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """One row per customer group: its first order and its second purchase time.

    Columns: customer id, ``order_id`` and ``purchased_at`` of the first order,
    the requested first-order attributes, and ``second_purchase_at`` (the
    earliest delivered purchase strictly after the first; null for the null-id
    group, which never matches).
    """
    attributes = ORDER_ATTRIBUTES if attributes is None else attributes
    top = earliest_instants(delivered.select(KEY, "order_id", "purchased_at", *attributes))
    second = F.min(F.when((F.col("_instant") == 2), F.col("purchased_at")))
    agg = top.groupBy(KEY).agg(_first_order_struct(attributes).alias("_f"), second.alias("_second"))
    return agg.select(
        KEY,
        F.col("_f.order_id").alias("order_id"),
        F.col("_f.purchased_at").alias("purchased_at"),
        *[F.col(f"_f.{c}").alias(c) for c in attributes],
        F.when(F.col(KEY).isNotNull() & F.col("_f.purchased_at").isNotNull(), F.col("_second")).alias(
            "second_purchase_at"
        ),
    )


def first_order(delivered: DataFrame) -> DataFrame:
    """Each customer's first delivered order: id and purchase time."""
    return customer_state(delivered, []).select(KEY, "order_id", "purchased_at")


def second_purchase(delivered: DataFrame) -> DataFrame:
    """Earliest strictly later delivered purchase per first order, where one exists."""
    st = customer_state(delivered, [])
    return st.filter(F.col("second_purchase_at").isNotNull()).select(
        KEY,
        F.col("order_id").alias("first_order_id"),
        F.col("purchased_at").alias("first_purchase_at"),
        "second_purchase_at",
    )


def with_cutoff(state: DataFrame, end: DataFrame, window_days: int) -> DataFrame:
    """Attach the one-row dataset end (broadcast) and the censoring cutoff."""
    return state.crossJoin(F.broadcast(end)).withColumn("cutoff", F.col("dataset_end") - days(window_days))


def in_cohort(window_days: int) -> Column:
    """First purchase at or before the cutoff; a null time or end keeps nothing."""
    return F.coalesce(F.col("purchased_at") <= F.col("cutoff"), F.lit(False))


def repeat_flag(window_days: int) -> Column:
    """A later purchase within (first, first + window]; never null."""
    return F.coalesce(
        F.col("second_purchase_at") <= F.col("purchased_at") + days(window_days), F.lit(False)
    )


def censoring_cohort(delivered: DataFrame, window_days: int = S.LABEL_WINDOW_DAYS) -> DataFrame:
    """Customers whose first order leaves a full window before the dataset end."""
    st = with_cutoff(customer_state(delivered, []), dataset_end(delivered), window_days)
    return st.filter(in_cohort(window_days)).select(
        KEY,
        F.col("order_id").alias("first_order_id"),
        F.col("purchased_at").alias("first_purchase_at"),
        "cutoff",
    )


def repeat_label(delivered: DataFrame, window_days: int = S.LABEL_WINDOW_DAYS) -> DataFrame:
    """Cohort customers with their window end and repeat label."""
    st = with_cutoff(customer_state(delivered, []), dataset_end(delivered), window_days)
    return st.filter(in_cohort(window_days)).select(
        KEY,
        F.col("purchased_at").alias("first_purchase_at"),
        "second_purchase_at",
        (F.col("purchased_at") + days(window_days)).alias("window_end"),
        repeat_flag(window_days).alias("repeated_within_window"),
    )


def attach_review(cohort: DataFrame, reviews: DataFrame, order_col: str = "first_order_id") -> DataFrame:
    """Left-join the review rows of each cohort row's first order.

    A second review, or a stored repeat of one, gives another row; a row with
    no review keeps one row with a null ``comment_message``.
    """
    r = reviews.select(F.col("order_id").alias("_review_order_id"), "comment_message")
    return cohort.join(r, cohort[order_col] == r["_review_order_id"], "left").drop("_review_order_id")


def cohort_rows(orders: DataFrame, reviews: DataFrame, window_days: int, censored: bool | None = False,
                end: DataFrame | None = None) -> DataFrame:
    """First-order rows of the cohort (or of the censored customers) joined to reviews.

    Columns keep their source names and nulls; ``feature_columns`` applies the
    defaults.  With ``censored`` the rows are the customers too recent for a
    label, those whose first purchase is after the cutoff (a null time is
    excluded from both); with ``censored=None`` every customer with a
    non-null first time.  ``end`` (a one-row dataset end) overrides the end
    found in ``orders``, for rebuilding a subset of customers.
    """
    delivered = delivered_orders(orders)
    end = dataset_end(delivered) if end is None else end
    st = with_cutoff(customer_state(delivered), end, window_days)
    keep = in_cohort(window_days)
    if censored:
        keep = F.coalesce(F.col("purchased_at") > F.col("cutoff"), F.lit(False))
    elif censored is None:
        keep = F.col("purchased_at").isNotNull()
    st = st.filter(keep).withColumn("repeated_within_window", repeat_flag(window_days))
    return attach_review(st, reviews, "order_id")


def feature_columns(rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Project cohort rows onto the feature table, applying the sentinel defaults."""
    extra = extra or []
    return rows.select(
        KEY,
        F.col("gross_revenue").cast("double").alias("first_order_value"),
        F.col("freight_revenue").cast("double").alias("freight_value"),
        F.col("item_count"),
        F.col("distinct_products"),
        F.coalesce("max_installments", F.lit(1).cast("bigint")).alias("installments"),
        F.coalesce("primary_payment_type", F.lit("unknown")).alias("payment_type"),
        F.coalesce("delivery_days", F.lit(-1).cast("bigint")).alias("delivery_days"),
        F.coalesce("is_late_delivery", F.lit(False)).alias("is_late_delivery"),
        F.coalesce("review_score", F.lit(0).cast("bigint")).alias("review_score"),
        F.coalesce("comment_message", F.lit("")).alias("review_text"),
        F.col("customer_state"),
        purchase_month("purchased_at").alias("purchase_month"),
        purchase_dow("purchased_at").alias("purchase_dow"),
        F.col("repeated_within_window"),
        *extra,
    )


def customer_features(orders: DataFrame, reviews: DataFrame, window_days: int = S.LABEL_WINDOW_DAYS,
                      end: DataFrame | None = None) -> DataFrame:
    """The labelled feature table: one row per cohort customer and matching review row."""
    return feature_columns(cohort_rows(orders, reviews, window_days, end=end))


def cohort_summary(features: DataFrame) -> DataFrame:
    """Customers (rows), repeaters and base rate; an empty table gives 0, 0, null."""
    pos = F.count_if(F.col("repeated_within_window"))
    return features.agg(
        F.count(F.lit(1)).alias("customers"),
        pos.alias("repeaters"),
        safe_ratio(pos, F.count(F.lit(1))).alias("base_rate"),
    )
