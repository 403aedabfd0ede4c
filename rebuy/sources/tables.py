"""Read the source tables with declared schemas and fail early on gaps.

Every reader takes a path (or a folder holding ``<name>.parquet`` tables) and
returns a lazy DataFrame.  Nothing here writes to a source.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from rebuy import schemas as S


class SourceError(ValueError):
    """A source is missing, or lacks a required column of a usable type."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _load(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise SourceError(f"source not found at {path}") from exc
        raise


def timestamp(time: datetime) -> Column:
    """A wall-clock time as a column, whatever the session's time zone."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def source_state(spark: SparkSession, root: str) -> int:
    """A number that changes when files of the orders or reviews of a folder are added, removed or replaced."""
    total = 0
    for name in ("order_facts", "order_reviews"):
        # Only names, sizes and times are read, not the contents.
        files = spark.read.format("binaryFile").load(table_path(root, name)).select("path", "length", "modificationTime")
        total ^= files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0] or 0
    return total


_NUMERIC_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TIMESTAMPS = (T.TimestampNTZType, T.TimestampType, T.DateType)


def _conform(df: DataFrame, columns: list[tuple[str, T.DataType]], source: str) -> list:
    """Select ``columns`` from ``df``, casting only where the type family agrees."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name, want in columns:
        if name not in fields:
            raise SourceError(f"{source}: required column '{name}' is missing")
        have = fields[name]
        col = F.col(name)
        if have == want:
            out.append(col)
            continue
        ok = (
            (isinstance(want, T.LongType) and isinstance(have, _NUMERIC_INTEGRAL))
            or (isinstance(want, T.DecimalType) and isinstance(have, (T.DecimalType, T.DoubleType, T.FloatType)))
            or (isinstance(want, T.DoubleType) and isinstance(have, (T.DecimalType, T.FloatType, T.DoubleType) + _NUMERIC_INTEGRAL))
            or (isinstance(want, T.TimestampNTZType) and isinstance(have, _TIMESTAMPS))
        )
        if not ok:
            raise SourceError(
                f"{source}: column '{name}' has type {have.simpleString()}, expected {want.simpleString()}"
            )
        out.append(col.cast(want).alias(name))
    return out


def read_order_facts(spark: SparkSession, path: str, with_loaded_at: bool = False) -> DataFrame:
    """The order mart: one row per stored order row, repeats kept.

    Checks that the 14 columns the feature build needs exist with usable
    types; money is returned as decimal(12,2) and times as wall-clock
    timestamps without zone.  ``loaded_at`` is added only when asked for.
    """
    df = _load(spark, path)
    cols = list(S.ORDER_FACTS_COLUMNS) + ([S.LOADED_AT] if with_loaded_at else [])
    return df.select(*_conform(df, cols, "order_facts"))


def read_reviews(spark: SparkSession, path: str, columns: tuple[str, ...] = ("order_id", "comment_message")) -> DataFrame:
    """Staged reviews, every stored row, text exactly as stored."""
    df = _load(spark, path)
    wanted = [(f.name, f.dataType) for f in S.ORDER_REVIEWS_SCHEMA.fields if f.name in columns]
    return df.select(*_conform(df, wanted, "order_reviews"))


def read_metric_history(spark: SparkSession, path: str) -> DataFrame:
    df = _load(spark, path)
    return df.select(*_conform(df, [(f.name, f.dataType) for f in S.METRIC_HISTORY_SCHEMA.fields], "metric_history"))


def read_booster_trees(spark: SparkSession, path: str) -> DataFrame:
    df = _load(spark, path)
    return df.select(*_conform(df, [(f.name, f.dataType) for f in S.BOOSTER_TREES_SCHEMA.fields], "booster_trees"))


def read_sentiment_terms(spark: SparkSession, path: str) -> DataFrame:
    df = _load(spark, path)
    return df.select(*_conform(df, [(f.name, f.dataType) for f in S.SENTIMENT_TERMS_SCHEMA.fields], "sentiment_terms"))


def read_whatif_scenarios(spark: SparkSession, path: str) -> DataFrame:
    df = _load(spark, path)
    return df.select(*_conform(df, [(f.name, f.dataType) for f in S.WHATIF_SCHEMA.fields], "whatif_scenarios"))


class Tables:
    """A folder of Parquet tables named ``<table>.parquet``.

    With ``as_of``, orders and reviews are read as they were known at that time:
    an order from when it landed, a review from when it was answered or, without an
    answer, requested.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: datetime | None = None):
        self.spark = spark
        self.root = root
        self.as_of = as_of

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def order_facts(self, with_loaded_at: bool = False) -> DataFrame:
        path = self.path("order_facts")
        if self.as_of is None:
            return read_order_facts(self.spark, path, with_loaded_at)
        known = read_order_facts(self.spark, path, True).where(F.col("loaded_at") <= timestamp(self.as_of))
        return known if with_loaded_at else known.drop("loaded_at")

    def reviews(self, columns: tuple[str, ...] = ("order_id", "comment_message")) -> DataFrame:
        path = self.path("order_reviews")
        if self.as_of is None:
            return read_reviews(self.spark, path, columns)
        rows = read_reviews(self.spark, path, (*columns, "created_at", "answered_at"))
        known = rows.where(F.coalesce("answered_at", "created_at") <= timestamp(self.as_of))
        return known.select(*[c for c in known.columns if c in columns])

    def metric_history(self) -> DataFrame:
        return read_metric_history(self.spark, self.path("metric_history"))

    def booster_trees(self) -> DataFrame:
        return read_booster_trees(self.spark, self.path("booster_trees"))

    def sentiment_terms(self) -> DataFrame:
        return read_sentiment_terms(self.spark, self.path("sentiment_terms"))

    def whatif_scenarios(self) -> DataFrame:
        return read_whatif_scenarios(self.spark, self.path("whatif_scenarios"))
