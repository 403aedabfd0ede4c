"""Jobs over the order mart and reviews: the feature build and its audits.

Each job takes a session and a folder of Parquet tables (``order_facts``,
``order_reviews``, ...) and returns a lazy DataFrame with a fixed schema.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy import schemas as S
from rebuy.operators import cohort as C
from rebuy.operators import contracts as Q
from rebuy.operators import diagnostics as D
from rebuy.session import job_dir, stable
from rebuy.sources.feature_store import read_feature_table, write_feature_table
from rebuy.sources.tables import Tables, source_state

log = logging.getLogger(__name__)
W = S.LABEL_WINDOW_DAYS


def _delivered(spark: SparkSession, root: str) -> DataFrame:
    return C.delivered_orders(Tables(spark, root).order_facts())


def read_order_facts(spark: SparkSession, root: str) -> DataFrame:
    """The order mart as stored, 14 checked columns."""
    return Tables(spark, root).order_facts()


def read_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Order id and comment text of every staged review row."""
    return Tables(spark, root).reviews()


def delivered_orders(spark: SparkSession, root: str) -> DataFrame:
    """Delivered order rows with every column, ``loaded_at`` included."""
    return C.delivered_orders(Tables(spark, root).order_facts(with_loaded_at=True))


def dataset_end(spark: SparkSession, root: str) -> DataFrame:
    return C.dataset_end(_delivered(spark, root))


def first_order(spark: SparkSession, root: str) -> DataFrame:
    return C.first_order(_delivered(spark, root))


def second_purchase(spark: SparkSession, root: str) -> DataFrame:
    return C.second_purchase(_delivered(spark, root))


def censoring_cohort(spark: SparkSession, root: str, window_days: int = W) -> DataFrame:
    return C.censoring_cohort(_delivered(spark, root), window_days)


def repeat_label(spark: SparkSession, root: str, window_days: int = W) -> DataFrame:
    return C.repeat_label(_delivered(spark, root), window_days)


def attach_review(spark: SparkSession, root: str, window_days: int = W) -> DataFrame:
    t = Tables(spark, root)
    cohort = C.censoring_cohort(C.delivered_orders(t.order_facts()), window_days)
    return C.attach_review(cohort, t.reviews()).select(
        C.KEY, "first_order_id", F.coalesce("comment_message", F.lit("")).alias("review_text")
    )


def features(spark: SparkSession, root: str, window_days: int = W) -> DataFrame:
    """The feature table as a lazy plan (not written)."""
    t = Tables(spark, root)
    return C.customer_features(t.order_facts(), t.reviews(), window_days)


_BUILT: dict[tuple, DataFrame] = {}


def built_features(spark: SparkSession, root: str, window_days: int = W) -> DataFrame:
    """The feature table, built once per session and state of the source files, and kept as a checkpoint.

    Training, scoring and evaluation jobs read the table many times; the
    checkpoint in the shared folder makes those reads cheap and lets a lost
    executor recover without rebuilding the cohort.
    """
    key = (spark.sparkContext.applicationId, root, source_state(spark, root), window_days)
    if key not in _BUILT:
        _BUILT[key] = stable(features(spark, root, window_days))
    return _BUILT[key]


def build_feature_table(spark: SparkSession, root: str, out_path: str, window_days: int = W) -> dict:
    """Build, write (replacing, sorted by customer) and summarise the feature table."""
    write_feature_table(features(spark, root, window_days), out_path)
    row = C.cohort_summary(spark.read.parquet(out_path)).first()
    summary = {"customers": row["customers"], "repeaters": row["repeaters"], "base_rate": row["base_rate"]}
    log.info("feature table %s: %s", out_path, summary)
    return summary


def customer_features(spark: SparkSession, root: str, window_days: int = W) -> DataFrame:
    """Flagship job: write the feature table to the shared folder and return it as written."""
    out = job_dir(spark, f"customer_features/w{window_days}")
    build_feature_table(spark, root, out, window_days)
    return read_feature_table(spark, out)


def cohort_summary(spark: SparkSession, root: str) -> DataFrame:
    return C.cohort_summary(features(spark, root))


def purchase_calendar(spark: SparkSession, root: str) -> DataFrame:
    return D.purchase_calendar(Tables(spark, root).order_facts())


def label_window_sweep(spark: SparkSession, root: str) -> DataFrame:
    return D.label_window_sweep(_delivered(spark, root))


def repeat_rate_by_first_month(spark: SparkSession, root: str) -> DataFrame:
    return D.repeat_rate_by_first_month(C.repeat_label(_delivered(spark, root), W))


def repeat_rate_by_state(spark: SparkSession, root: str) -> DataFrame:
    return D.repeat_rate_by_state(_delivered(spark, root), W)


def time_to_second_purchase(spark: SparkSession, root: str) -> DataFrame:
    return D.time_to_second_purchase(C.second_purchase(_delivered(spark, root)))


def censored_customers(spark: SparkSession, root: str) -> DataFrame:
    return D.censored_customers(_delivered(spark, root), W)


def tied_first_orders(spark: SparkSession, root: str) -> DataFrame:
    return D.tied_first_orders(_delivered(spark, root))


def multi_review_first_orders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    cohort = C.censoring_cohort(C.delivered_orders(t.order_facts()), W)
    return D.multi_review_first_orders(cohort, t.reviews(("review_id", "order_id")))


def customer_purchase_history(spark: SparkSession, root: str) -> DataFrame:
    return D.customer_purchase_history(_delivered(spark, root))


def imputation_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.imputation_counts(C.cohort_rows(t.order_facts(), t.reviews(), W))


def feature_contract_checks(spark: SparkSession, root: str) -> DataFrame:
    return Q.feature_contract_checks(features(spark, root))


def feature_table_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the feature table twice to one folder (one copy stays) and read it back."""
    out = job_dir(spark, "feature_table_round_trip")
    built = features(spark, root)
    write_feature_table(built, out)
    write_feature_table(built, out)
    return read_feature_table(spark, out)


def quarantine_features(spark: SparkSession, root: str) -> DataFrame:
    """Write the rows that pass all row checks as a training table, and the others apart from it with the reasons."""
    checked = stable(Q.with_failed_checks(built_features(spark, root)))
    out = job_dir(spark, "quarantine_features", fresh=True)
    passed = F.size("failed_checks") == 0
    checked.where(passed).drop("failed_checks").write.parquet(f"{out}/accepted")
    checked.where(~passed).write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/rejected")


def label_leakage_audit(spark: SparkSession, root: str) -> DataFrame:
    reviews = Tables(spark, root).reviews(("order_id", "created_at", "answered_at"))
    return D.label_leakage(_delivered(spark, root), reviews, W)
