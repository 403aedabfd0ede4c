"""Merge newly landed order and review rows into a stored feature table.

Only customers the new rows can change are rebuilt:

* customers with a new delivered order row (first order, label or value may move);
* customers owning an order that received a new review row;
* when the new rows move the dataset end, customers with a delivered
  purchase between the old and the new censoring cutoff (they may now be
  admitted).

Those customers are rebuilt from all of their rows against the new dataset
end and replace their stored rows; every other stored row is kept as it is.
Rebuilding a superset of the changed customers gives the same table, so
applying the same new rows twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.functions.columns import days
from rebuy.operators import cohort as C

KEY = C.KEY


def affected_customers(all_orders: DataFrame, new_orders: DataFrame | None, new_reviews: DataFrame | None,
                       old_end: DataFrame, new_end: DataFrame, window_days: int) -> DataFrame:
    """Distinct customer ids (null included) whose feature rows may change.

    ``all_orders`` may leave out ``new_orders``, whose customers count anyway.
    """
    bounds = old_end.select(F.col("dataset_end").alias("_old")).crossJoin(
        new_end.select(F.col("dataset_end").alias("_new"))
    )
    old_cut = F.coalesce(F.col("_old") - days(window_days), F.lit(None))
    new_cut = F.col("_new") - days(window_days)
    admitted = (F.col("purchased_at") <= new_cut) & (old_cut.isNull() | (F.col("purchased_at") > old_cut))
    orders = C.delivered_orders(all_orders).crossJoin(F.broadcast(bounds)).select(KEY, "order_id", admitted.alias("_hit"))
    if new_reviews is not None:
        # Both reasons are checked in one pass over the orders.
        ids = new_reviews.select("order_id").distinct().withColumn("_reviewed", F.lit(True))
        orders = orders.join(ids, "order_id", "left").withColumn("_hit", F.col("_hit") | F.col("_reviewed").isNotNull())
    out = orders.filter("_hit").select(KEY)
    if new_orders is not None:
        out = out.unionByName(C.delivered_orders(new_orders).select(KEY))
    return out.distinct()


def merge_features(stored: DataFrame, all_orders: DataFrame, reviews: DataFrame, affected: DataFrame,
                   window_days: int, rebuild=None, end: DataFrame | None = None,
                   new_orders: DataFrame | None = None) -> DataFrame:
    """Stored rows of unaffected customers plus affected customers rebuilt from all their rows.

    ``rebuild(orders, reviews, end)`` builds feature rows (default: the
    labelled cohort).  The dataset end comes from all delivered rows, unless
    ``end`` has it already.  ``all_orders`` may leave out ``new_orders``, whose
    customers are all affected, so that these need no join.
    """
    rebuild = rebuild or (lambda o, r, e: C.customer_features(o, r, window_days, end=e))
    end = C.dataset_end(C.delivered_orders(all_orders)) if end is None else end
    hit = affected.select(F.col(KEY).alias("_k"))
    orders = all_orders.join(hit, all_orders[KEY].eqNullSafe(hit["_k"]), "left_semi")
    if new_orders is not None:
        orders = orders.unionByName(C.delivered_orders(new_orders))
    rebuilt = rebuild(orders, reviews, end)
    kept = stored.join(hit, stored[KEY].eqNullSafe(hit["_k"]), "left_anti")
    return kept.unionByName(rebuilt.select(*stored.columns))


def change_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: customers ``added``, customers ``changed`` and all ``customers`` after a merge.

    A customer has changed when its rows differ in any column or in number; null is one customer.
    """
    def side(table: DataFrame, sign: int) -> DataFrame:
        return table.select(KEY, F.xxhash64(*before.columns).cast("decimal(38,0)").alias("_row"), F.lit(sign).alias("_side"))

    def rows(sign: int):
        return F.count_if(F.col("_side") == sign)

    def content(sign: int):
        return F.coalesce(F.sum(F.when(F.col("_side") == sign, F.col("_row"))), F.lit(0))

    each = side(before, 0).unionByName(side(after, 1)).groupBy(KEY).agg(
        rows(0).alias("_before"), rows(1).alias("_after"), (content(0) != content(1)).alias("_differs")
    )
    old, new = F.col("_before") > 0, F.col("_after") > 0
    return each.agg(
        F.count_if(~old & new).alias("added"),
        F.count_if(old & new & (F.col("_differs") | (F.col("_before") != F.col("_after")))).alias("changed"),
        F.count_if(new).alias("customers"),
    )
