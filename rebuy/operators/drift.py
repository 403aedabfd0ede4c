"""How far apart two groups of rows are in each model input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.operators.ranking import running_totals
from rebuy.session import stable


def input_drift(first: DataFrame, second: DataFrame, numbers: list[str], texts: list[str]) -> DataFrame:
    """``input``, ``first_nulls``, ``second_nulls`` and ``distance`` for every input, in one pass over both groups.

    For numbers, ``distance`` is the greatest difference between the two groups'
    shares of values up to any point; for texts, half the summed differences between the
    shares of each value.  Both run from 0 for equal groups to 1 for groups
    without a value in common, and are null when a group has no value.
    """
    columns = [*numbers, *texts]
    rows = first.select(*columns, F.lit(0).alias("_side")).unionByName(second.select(*columns, F.lit(1).alias("_side")))
    values = F.array(*[
        F.struct(F.lit(n).alias("input"), (F.col(n).cast("double") if n in numbers else F.lit(None).cast("double")).alias("x"),
                 (F.lit(None).cast("string") if n in numbers else F.col(n).cast("string")).alias("s")) for n in columns])
    # Distinct values with how often each group has them; all that follows reads only these.
    counts = stable(rows.select("_side", F.inline(values)).groupBy("input", "x", "s").agg(
        F.count_if(F.col("_side") == 0).alias("a"), F.count_if(F.col("_side") == 1).alias("b")))
    empty = F.col("x").isNull() & F.col("s").isNull()

    def share(part: Column, whole: Column) -> Column:
        return F.try_divide(part.cast("double"), whole.cast("double"))

    nulls = counts.groupBy("input").agg(*[share(F.sum(F.when(empty, F.col(c)).otherwise(0)), F.sum(c)).alias(f"nulls_{c}") for c in "ab"])
    up_to = [share(F.col(f"{c}_below") + F.col(c), F.col(f"{c}_total")) for c in "ab"]
    numeric = running_totals(counts.where("x is not null"), "x", ["a", "b"], ["input"]).groupBy("input").agg(F.max(F.abs(up_to[0] - up_to[1])).alias("distance"))
    named = counts.where("s is not null")
    totals = named.groupBy("input").agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b"))
    apart = F.abs(share(F.col("a"), F.col("all_a")) - share(F.col("b"), F.col("all_b")))
    textual = named.join(totals, "input").groupBy("input").agg((F.sum(apart) / 2).alias("distance"))
    every = first.sparkSession.createDataFrame([(n,) for n in columns], "input string")
    return every.join(nulls, "input", "left").join(numeric.unionByName(textual), "input", "left").select(
        "input", F.col("nulls_a").alias("first_nulls"), F.col("nulls_b").alias("second_nulls"), "distance")
