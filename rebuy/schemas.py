"""Declared schemas and the model-input lists shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Default label window in days and the order status that counts as a purchase.
LABEL_WINDOW_DAYS = 180
DELIVERED = "delivered"
SEED = 42
GATE_TOLERANCE = "0.005"

MONEY = T.DecimalType(12, 2)

# Columns the feature build needs from the order mart, with their types.
ORDER_FACTS_COLUMNS: list[tuple[str, T.DataType]] = [
    ("order_id", T.StringType()),
    ("customer_unique_id", T.StringType()),
    ("order_status", T.StringType()),
    ("purchased_at", T.TimestampNTZType()),
    ("gross_revenue", MONEY),
    ("freight_revenue", MONEY),
    ("item_count", T.LongType()),
    ("distinct_products", T.LongType()),
    ("max_installments", T.LongType()),
    ("primary_payment_type", T.StringType()),
    ("delivery_days", T.LongType()),
    ("is_late_delivery", T.BooleanType()),
    ("review_score", T.LongType()),
    ("customer_state", T.StringType()),
]
# Optional landing time, used by incremental builds.
LOADED_AT = ("loaded_at", T.TimestampNTZType())

ORDER_FACTS_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in ORDER_FACTS_COLUMNS + [LOADED_AT]]
)

ORDER_REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("review_score", T.LongType()),
        T.StructField("comment_title", T.StringType()),
        T.StructField("comment_message", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("answered_at", T.TimestampNTZType()),
    ]
)

FEATURE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("customer_unique_id", T.StringType()),
    ("first_order_value", T.DoubleType()),
    ("freight_value", T.DoubleType()),
    ("item_count", T.LongType()),
    ("distinct_products", T.LongType()),
    ("installments", T.LongType()),
    ("payment_type", T.StringType()),
    ("delivery_days", T.LongType()),
    ("is_late_delivery", T.BooleanType()),
    ("review_score", T.LongType()),
    ("review_text", T.StringType()),
    ("customer_state", T.StringType()),
    ("purchase_month", T.LongType()),
    ("purchase_dow", T.LongType()),
    ("repeated_within_window", T.BooleanType()),
]
FEATURE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEATURE_COLUMNS])
FEATURE_NAMES = [n for n, _ in FEATURE_COLUMNS]

METRIC_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("pr_auc", T.DoubleType()),
        T.StructField("recall_at_top_decile", T.DoubleType()),
        T.StructField("lift_at_top_decile", T.DoubleType()),
        T.StructField("brier", T.DoubleType()),
        T.StructField("base_rate", T.DoubleType()),
        T.StructField("evaluation", T.StringType()),
        T.StructField("n_customers", T.LongType()),
        T.StructField("train_seconds", T.DoubleType()),
    ]
)
METRIC_NAMES = [f.name for f in METRIC_HISTORY_SCHEMA.fields]

BOOSTER_TREES_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("tree_id", T.LongType()),
        T.StructField("node_id", T.LongType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("default_left", T.BooleanType()),
        T.StructField("left_child", T.LongType()),
        T.StructField("right_child", T.LongType()),
        T.StructField("leaf_value", T.DoubleType()),
        T.StructField("cover", T.DoubleType()),
    ]
)

SENTIMENT_TERMS_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("idf", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

# Model inputs, in the order used for encoding, importances and tie-breaks.
CATEGORICAL = ["payment_type", "customer_state"]
NUMERIC = [
    "first_order_value",
    "freight_value",
    "item_count",
    "distinct_products",
    "installments",
    "delivery_days",
    "is_late_delivery",
    "review_score",
    "review_sentiment",
    "purchase_month",
    "purchase_dow",
]
MODEL_INPUTS = CATEGORICAL + NUMERIC

# Types of the model inputs as scored (the late flag as 0 or 1).
MODEL_INPUT_TYPES: dict[str, T.DataType] = {
    "payment_type": T.StringType(),
    "customer_state": T.StringType(),
    "first_order_value": T.DoubleType(),
    "freight_value": T.DoubleType(),
    "item_count": T.LongType(),
    "distinct_products": T.LongType(),
    "installments": T.LongType(),
    "delivery_days": T.LongType(),
    "is_late_delivery": T.LongType(),
    "review_score": T.LongType(),
    "review_sentiment": T.DoubleType(),
    "purchase_month": T.LongType(),
    "purchase_dow": T.LongType(),
}

WHATIF_SCHEMA = T.StructType(
    [T.StructField("scenario_id", T.StringType()), T.StructField("description", T.StringType())]
    + [T.StructField(n, MODEL_INPUT_TYPES[n]) for n in MODEL_INPUTS]
)
