"""Keep the feature table (and scores built from it) current as order and review files arrive.

Both sources are read as file streams with declared schemas and combined
into one stream of tagged rows, so one micro-batch sees the orders and
reviews that arrived together.  Each batch:

1. lands its raw rows under ``landing/<kind>/batch=<id>`` (overwritten on a
   replay, so a restarted batch never doubles input);
2. merges them into the previous snapshot, rebuilding only the customers the
   new rows can change (see ``rebuy.operators.incremental``);
3. writes the buckets of customers that hold any of them to a folder of its own,
   and publishes it as snapshot ``<id>``; all other buckets stay as they are.

What a run has written itself and replaced goes one batch later, so that a reader
of the table before the last batch can finish.

A stop before step 3 finishes leaves the previous snapshot the newest one, and
the checkpoint replays the unfinished batch with the same input.  A batch that
is replayed after its snapshot was published leaves the table as it is.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy import schemas as S
from rebuy.operators import cohort as C
from rebuy.operators import incremental as I
from rebuy.session import stable
from rebuy.sources import snapshots

#: Buckets of customers in which a table is kept.
BUCKETS = 256
ORDER = "orders"
REVIEW = "reviews"


def tagged_stream(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """One stream of (order struct, review struct), one of them null per row."""
    o_type = T.StructType(orders.schema.fields)
    r_type = T.StructType(reviews.schema.fields)
    o = orders.select(F.struct(*orders.columns).alias("o"), F.lit(None).cast(r_type).alias("r"))
    r = reviews.select(F.lit(None).cast(o_type).alias("o"), F.struct(*reviews.columns).alias("r"))
    return o.unionByName(r)


class FeatureStream:
    """State folders and the per-batch merge of a streaming feature table.

    ``rebuild(orders, reviews, end)`` builds output rows for a set of
    customers; ``columns`` is the output schema.
    """

    def __init__(self, spark: SparkSession, folder: str, rebuild: Callable, schema: T.StructType,
                 window_days: int = S.LABEL_WINDOW_DAYS, after_batch: Callable | None = None, buckets: int = BUCKETS):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.rebuild = rebuild
        self.schema = schema
        self.window_days = window_days
        self.after_batch = after_batch
        self.buckets = buckets
        # Folders that this run has written, and those among them that its last batch replaced.
        self.written: set[str] = set()
        self.replaced: set[str] = set()
        # The last batch that this run has merged, and the dataset end after it.
        self.merged: tuple[int, DataFrame] | None = None

    def _landing(self, kind: str) -> str:
        return f"{self.folder}/landing/{kind}"

    def _landed(self, kind: str, schema: T.StructType, first: int, last: int) -> DataFrame:
        """Rows landed by batches ``first`` to ``last`` (partition-pruned on the batch number)."""
        if last < first:
            # With a limit of 0 Spark knows that there are no rows, and plans no joins with them.
            return self.spark.createDataFrame([], schema).limit(0)
        full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
        df = self.spark.read.schema(full).parquet(self._landing(kind))
        return df.filter(F.col("batch").between(first, last)).drop("batch")

    def bucket(self) -> Column:
        """The bucket of a row's customer; null is one customer."""
        return F.pmod(F.xxhash64(C.KEY), F.lit(self.buckets)).cast("int")

    def current(self, buckets: list[int] | None = None) -> DataFrame:
        """The table as the last finished batch left it (empty before the first one), or some buckets of it."""
        folders = snapshots.bucket_folders(self.spark, self.folder)
        return snapshots.read_folders(self.spark, [f for b, f in folders.items() if buckets is None or b in buckets], self.schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch unless an earlier attempt published it, then update what depends on the table."""
        if snapshots.newest(self.spark, self.folder)[0] < batch_id:
            self._merge(batch, batch_id)
        if self.after_batch is not None:
            self.after_batch(self, batch_id)

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        order_schema = T.StructType(batch.schema["o"].dataType.fields)
        review_schema = T.StructType(batch.schema["r"].dataType.fields)
        for kind, side in ((ORDER, "o"), (REVIEW, "r")):
            rows = batch.filter(F.col(side).isNotNull()).select(f"{side}.*")
            rows.write.mode("overwrite").parquet(f"{self._landing(kind)}/batch={batch_id}")
        # Each use of a streamed batch reads both sources in full, so all else reads what has landed.
        new_orders = self._landed(ORDER, order_schema, batch_id, batch_id)
        new_reviews = self._landed(REVIEW, review_schema, batch_id, batch_id)
        orders_before = self._landed(ORDER, order_schema, 0, batch_id - 1)
        reviews_now = self._landed(REVIEW, review_schema, 0, batch_id)
        if self.merged is not None and self.merged[0] == batch_id - 1:
            old_end = self.merged[1]
        else:
            old_end = stable(C.dataset_end(C.delivered_orders(orders_before)))
        new_end = stable(old_end.unionByName(C.dataset_end(C.delivered_orders(new_orders))).agg(F.max("dataset_end").alias("dataset_end")))
        # Unlike a checkpoint, a table has a size by which Spark chooses its joins: few customers are broadcast.
        listed = f"{self.folder}/{uuid.uuid4().hex}"
        I.affected_customers(orders_before, new_orders, new_reviews, old_end, new_end, self.window_days).write.parquet(listed)
        affected = self.spark.read.schema(new_orders.select(C.KEY).schema).parquet(listed)
        touched = sorted(r[0] for r in affected.select(self.bucket()).distinct().collect())
        before = snapshots.bucket_folders(self.spark, self.folder)
        previous = self.current(touched)
        merged = I.merge_features(previous, orders_before, reviews_now, affected, self.window_days, self.rebuild, new_end, new_orders)
        path = snapshots.add(merged.withColumn(snapshots.BUCKET, self.bucket()), self.folder, batch_id, touched)
        for folder in (listed, *self.replaced):
            snapshots.remove(self.spark, folder)
        self.replaced = {before[b] for b in touched if b in before} & self.written
        self.written |= {f"{path}/{snapshots.BUCKET}={b}" for b in touched}
        self.merged = batch_id, new_end

    def run(self, orders: DataFrame, reviews: DataFrame, available_now: bool = True):
        """Start the stream (all available input, then stop, when ``available_now``)."""
        writer = tagged_stream(orders, reviews).writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()


def read_stream(spark: SparkSession, root: str, name: str, schema: T.StructType, max_files: int = 100) -> DataFrame:
    """A file stream of table ``name`` under ``root`` with a declared schema.

    A table is either a folder ``<name>.parquet`` of appended files or, in a
    local folder of single-file tables, the file itself; the latter is
    streamed from ``root`` with a file-name filter.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    local = path.split(":", 1)[-1] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
