"""Write and read the feature table with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy import schemas as S
from rebuy.sources.tables import SourceError, _load


def write_feature_table(features: DataFrame, path: str, sort: bool = True) -> None:
    """Replace the Parquet table at ``path``; rows sorted by customer id.

    The global sort range-partitions by the key (sampled boundaries), so it
    scales with the cluster and leaves files ordered by customer.
    """
    out = features.select(*S.FEATURE_NAMES)
    if sort:
        out = out.orderBy(F.col("customer_unique_id").asc_nulls_last())
    out.write.mode("overwrite").parquet(path)


def check_schema(found: T.StructType, declared: T.StructType, source: str) -> None:
    """Stop with a message naming the first missing or mistyped declared column."""
    have = {f.name: f.dataType for f in found.fields}
    for f in declared.fields:
        if f.name not in have:
            raise SourceError(f"{source}: declared column '{f.name}' is missing")
        if have[f.name] != f.dataType:
            raise SourceError(
                f"{source}: column '{f.name}' holds {have[f.name].simpleString()}, declared {f.dataType.simpleString()}"
            )


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Load the feature table, checking the stored schema against the declared one."""
    stored = _load(spark, path)
    check_schema(stored.schema, S.FEATURE_SCHEMA, f"feature table at {path}")
    return spark.read.schema(S.FEATURE_SCHEMA).parquet(path)
