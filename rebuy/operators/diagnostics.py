"""Audits of the cohort build: window choice, acquisition cohorts, ties, gaps.

All are aggregates over the per-customer state of ``cohort.customer_state``,
so they inherit its skew-safe plan; outputs are small (one row per window,
month, region, gap length or check).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy import schemas as S
from rebuy.functions.columns import days, purchase_dow, purchase_month, safe_ratio, whole_days_between
from rebuy.operators import cohort as C

KEY = C.KEY


def purchase_calendar(orders: DataFrame) -> DataFrame:
    """Month and weekday (Sunday 0) of every order row; null times give nulls."""
    return orders.select(
        "order_id",
        purchase_month("purchased_at").alias("purchase_month"),
        purchase_dow("purchased_at").alias("purchase_dow"),
    )


def _rate_columns(pos):
    n = F.count(F.lit(1))
    return [n.alias("customers"), pos.alias("repeaters"), safe_ratio(pos, n).alias("base_rate")]


def label_window_sweep(delivered: DataFrame, windows: list[int] = (30, 60, 90, 180, 365)) -> DataFrame:
    """Cohort size and repeat rate per label window.

    Each customer's state is built once; the windows are a broadcast list of a
    few literals, and the aggregate combines map-side.
    """
    spark = delivered.sparkSession
    st = C.customer_state(delivered, []).crossJoin(F.broadcast(C.dataset_end(delivered)))
    w = spark.createDataFrame([(int(x),) for x in windows], "window_days bigint")
    x = st.crossJoin(F.broadcast(w))
    interval = F.make_dt_interval(days=F.col("window_days"))
    kept = x.filter(F.coalesce(F.col("purchased_at") <= F.col("dataset_end") - interval, F.lit(False)))
    label = F.coalesce(F.col("second_purchase_at") <= F.col("purchased_at") + interval, F.lit(False))
    got = kept.groupBy("window_days").agg(*_rate_columns(F.count_if(label)))
    # Windows with no customers still report zero counts.
    return (
        w.join(got, "window_days", "left")
        .select(
            "window_days",
            F.coalesce("customers", F.lit(0).cast("bigint")).alias("customers"),
            F.coalesce("repeaters", F.lit(0).cast("bigint")).alias("repeaters"),
            "base_rate",
        )
    )


def repeat_rate_by_first_month(labels: DataFrame) -> DataFrame:
    """Repeat rate per calendar month of first purchase (first day of month)."""
    month = F.trunc(F.to_date("first_purchase_at"), "month").alias("first_month")
    return labels.groupBy(month).agg(*_rate_columns(F.count_if("repeated_within_window")))


def repeat_rate_by_state(delivered: DataFrame, window_days: int = S.LABEL_WINDOW_DAYS) -> DataFrame:
    """Repeat rate per first-order region, values exactly as stored."""
    st = C.with_cutoff(C.customer_state(delivered, ["customer_state"]), C.dataset_end(delivered), window_days)
    st = st.filter(C.in_cohort(window_days))
    return st.groupBy("customer_state").agg(*_rate_columns(F.count_if(C.repeat_flag(window_days))))


def time_to_second_purchase(seconds: DataFrame) -> DataFrame:
    """Customers per whole-day gap between first and second purchase, with cumulative share.

    The running share is a window over the distinct gap lengths, a table
    bounded by the data's time span in days, not by its row count.
    """
    gaps = seconds.select(whole_days_between("first_purchase_at", "second_purchase_at").alias("days"))
    hist = gaps.groupBy("days").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    running = F.sum("customers").over(Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return hist.select("days", "customers", (running / total).alias("cumulative_share"))


def censored_customers(delivered: DataFrame, window_days: int = S.LABEL_WINDOW_DAYS) -> DataFrame:
    """Customers left out by censoring, and whether they already bought again."""
    st = C.with_cutoff(C.customer_state(delivered, []), C.dataset_end(delivered), window_days)
    return st.filter(~C.in_cohort(window_days)).select(
        KEY,
        F.col("purchased_at").alias("first_purchase_at"),
        F.col("second_purchase_at").isNotNull().alias("already_repeated"),
    )


def tied_first_orders(delivered: DataFrame) -> DataFrame:
    """Customers whose earliest non-null instant holds two or more distinct orders."""
    top = C.earliest_instants(delivered.select(KEY, "order_id", "purchased_at"))
    first = top.filter((F.col("_instant") == 1) & F.col("purchased_at").isNotNull())
    # Collapse stored repeats of one order before counting.
    orders = first.select(KEY, "purchased_at", "order_id").distinct()
    g = orders.groupBy(KEY, "purchased_at").agg(
        F.count(F.lit(1)).alias("tied_orders"), F.min("order_id").alias("chosen_order_id")
    )
    return g.filter(F.col("tied_orders") >= 2)


def multi_review_first_orders(cohort: DataFrame, reviews: DataFrame) -> DataFrame:
    """Cohort customers whose first order matches two or more review rows."""
    r = reviews.select(F.col("order_id").alias("_rid"), "review_id")
    j = cohort.join(r, cohort["first_order_id"] == r["_rid"], "inner")
    g = j.groupBy(KEY, "first_order_id").agg(
        F.count(F.lit(1)).alias("review_rows"), F.count_distinct("review_id").alias("distinct_reviews")
    )
    return g.filter(F.col("review_rows") >= 2)


def customer_purchase_history(delivered: DataFrame) -> DataFrame:
    """Per customer: distinct orders, first and last purchase, total value.

    Stored repeats of an order collapse first (a map-side combined aggregate
    on customer and order), then a second aggregate summarises the customer.
    """
    orders = delivered.groupBy(KEY, "order_id").agg(
        F.min("purchased_at").alias("purchased_at"), F.min("gross_revenue").alias("gross_revenue")
    )
    return orders.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("purchased_at").alias("first_purchase_at"),
        F.max("purchased_at").alias("last_purchase_at"),
        F.sum("gross_revenue").alias("total_value"),
    )


IMPUTED = [
    ("installments", "max_installments"),
    ("payment_type", "primary_payment_type"),
    ("delivery_days", "delivery_days"),
    ("is_late_delivery", "is_late_delivery"),
    ("review_score", "review_score"),
    ("review_text", "comment_message"),
]


def imputation_counts(rows: DataFrame) -> DataFrame:
    """Feature rows per defaulted column whose source value was null."""
    aggs = [F.count_if(F.col(src).isNull()).alias(name) for name, src in IMPUTED]
    one = rows.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    stacked = ", ".join(f"'{name}', `{name}`" for name, _ in IMPUTED)
    return one.select(F.expr(f"stack({len(IMPUTED)}, {stacked}) as (column_name, imputed_rows)"), F.col("_rows").alias("rows"))


def label_leakage(delivered: DataFrame, reviews: DataFrame, window_days: int) -> DataFrame:
    """How many repeaters' delivery and review inputs became known only after their second purchase.

    ``reviews`` holds ``order_id``, ``created_at`` and ``answered_at``.  A
    delivery is known when it has arrived, a review when it is answered.
    """
    state = C.with_cutoff(C.customer_state(delivered, ["delivery_days"]), C.dataset_end(delivered), window_days)
    repeaters = state.where(C.in_cohort(window_days) & C.repeat_flag(window_days))
    answered = reviews.groupBy("order_id").agg(F.min(F.coalesce("answered_at", "created_at")).alias("review"))
    known = repeaters.join(answered, "order_id", "left").withColumn(
        "delivery", F.col("purchased_at") + F.make_dt_interval(F.col("delivery_days").cast("int")))
    groups = ("delivery", "review")
    counts = known.agg(F.count(F.lit(1)).alias("repeaters"), *[F.count(g).alias(g) for g in groups],
                       *[F.count_if(F.col(g) > F.col("second_purchase_at")).alias(f"{g}_late") for g in groups])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(g).alias("input_group"), "repeaters", F.col(g).alias("with_value"), F.col(f"{g}_late").alias("known_late"),
                 F.try_divide(F.col(f"{g}_late").cast("double"), F.col(g).cast("double")).alias("share_late"))
        for g in groups
    ])))
