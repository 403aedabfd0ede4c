"""Helpers shared by the corpus operators: folders, batches, linked groups."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.session import shared_dir
from rebuy.sources.tables import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(root, name))


def persisted(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it from there.

    Several steps can then use the rows without computing them again, and a
    lost executor costs a re-read.  A written table keeps its size statistics,
    so Spark broadcasts it only while it is small.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/rebuy-corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def frequent_level(counts: DataFrame, size: int) -> Column:
    """Condition that keeps the rows with the highest ``n``, ``size`` of them at most.

    Rows whose counts differ by less than a twentieth may stay or go together.  Only
    the sizes of such levels are gathered to find the lowest that fits, a few hundred
    numbers for any table, so what is collected afterwards is never more than ``size``.
    """
    level = F.floor(F.log2("n") * 16)
    lowest, total = 1 << 30, 0
    for row in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).collect(), reverse=True):
        total += row["rows"]
        if total > size:
            break
        lowest = row["level"]
    return level >= lowest


def map_batches(df: DataFrame, work: Callable[[dict[str, list]], dict[str, list]], schema: str) -> DataFrame:
    """Apply ``work`` to column lists of each Arrow batch; it returns the output columns."""
    from pyspark.sql.pandas.types import to_arrow_schema

    target = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(work(batch.to_pydict()), schema=target)

    return df.mapInArrow(run, schema)


def linked_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The smallest id that each node reaches over undirected links.

    ``nodes`` has ``id``; ``links`` has ``a`` and ``b``.  Returns ``id`` and
    ``group`` for every node; a node without links is its own group.  Every
    turn replaces each link by links to the smallest neighbour, alternately for
    larger and smaller neighbours, until all groups are stars around their
    smallest member.  No group is ever gathered in one place: only minima per
    node are aggregated.
    """
    edges = persisted(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        # Larger neighbours move to the smallest one around the node ...
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (
            edges.select(F.col("v").alias("u"), F.col("u").alias("w")).join(low, "u")
            .select(F.col("w").alias("u"), F.col("m").alias("v"))
        )
        edges = large.unionByName(low.where("u <> m").select("u", F.col("m").alias("v"))).distinct()
        # ... then smaller neighbours do.
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        small = edges.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = persisted(small.unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    group = edges.groupBy("u").agg(F.min("v").alias("m"))
    return nodes.join(group, nodes["id"] == group["u"], "left").select("id", F.coalesce("m", "id").alias("group"))
