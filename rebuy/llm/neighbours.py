"""Approximate nearest neighbours: a graph built by NN-descent, searched greedily.

A neighbour's neighbours are likely neighbours.  So each turn brings together all
vectors around each one, compares them there, and keeps the best found for every
vector, until few lists still change.  A search walks the graph from a query's own
place to ever nearer vectors.  Graph and search compare vectors rounded to bytes,
which keeps shuffles small; final scores use the vectors as they are.

Every vector also meets some of its length at random first, so that one that lies
far from all others has neighbours, too.  What a search still leaves short of
neighbours is compared with all vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.llm.common import persisted
from rebuy.llm.vectors import matrix, usable

#: Neighbours kept of each vector, and vectors compared in one place at most, about.
NEIGHBOURS, CROWD = 60, 500
#: Ways to cut space into first groups, and finds that one vector takes from one group.
CUTS, FINDS = 4, 20
#: Queries and vectors in one block of a full comparison, about.
QUERIES, ROWS = 1000, 20_000
#: The graph is done when a turn renews less than this share of it.
SETTLED = 0.1


def rounded(batches, cuts: int, planes: int):
    """Each vector as bytes with a scale, and its group in every cut of space by random planes."""
    for batch in batches:
        dims = batch.column(1).to_numpy()
        for dim in np.unique(dims):
            part = batch.filter(pa.array(dims == dim))
            data = matrix(part.column(2), dim)
            scale = np.abs(data).max(1) / 127
            code = np.rint(data / scale[:, None]).astype(np.int8)
            normals = np.random.default_rng(dim).normal(size=(dim, cuts * planes))
            sides = (data @ normals > 0).reshape(len(data), cuts, planes)
            groups = sides @ (1 << np.arange(planes, dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([c.tobytes() for c in code], pa.binary()), pa.array(scale),
                 pa.array(groups.tolist(), pa.list_(pa.int64()))], names=["id", "dim", "code", "scale", "groups"])


def codes(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long byte vectors as a matrix; sums of their products are exact."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(len(column), -1).astype(float)


def best_pairs(table: pa.Table, finds: int) -> pa.Table:
    """For each member of each place, the best others there that it hasn't met and that beat its worst neighbour."""
    table = table.sort_by("place")
    place, ids, scale, worst, fresh = (table.column(c).to_numpy() for c in ("place", "id", "scale", "worst", "fresh"))
    code = table.column("code")
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1], True])
    for lo, hi in zip(starts, starts[1:]):
        x, own = codes(code.slice(lo, hi - lo)), ids[lo:hi]
        score = (x @ x.T) * (scale[lo:hi, None] * scale[None, lo:hi])
        new = (fresh[lo:hi, None] | fresh[None, lo:hi]) & (score > worst[lo:hi, None])
        np.fill_diagonal(new, False)
        score[~new] = -np.inf
        if finds < len(own):
            at = np.argpartition(-score, finds - 1, axis=1)[:, :finds]
        else:
            at = np.broadcast_to(np.arange(len(own)), score.shape)
        got = np.take_along_axis(score, at, 1)
        i, j = np.nonzero(got > -np.inf)
        found.append((own[i], own[at[i, j]], got[i, j]))
    return pa.table(dict(zip(("id", "other", "score"), map(np.concatenate, zip(*found)))))


def meet(members: DataFrame, nodes: DataFrame, places: int, crowd: int, finds: int) -> DataFrame:
    """Compare all ``members`` (``hub``, ``id``, ``fresh``) around each hub; a crowded hub is cut at random."""
    crowded = members.groupBy("hub").agg(F.count("*").alias("n")).where(F.col("n") > crowd)
    spread = members.join(crowded, "hub", "left").withColumn(
        "place", F.xxhash64("hub", F.when(F.col("n") > crowd, F.pmod(F.xxhash64("id", "hub"), F.ceil(F.col("n") / crowd)))))
    rows = spread.join(nodes, "id").select("place", "id", "fresh", "code", "scale", "worst")
    # Many small places share one call.
    return rows.groupBy(F.pmod("place", F.lit(places))).applyInArrow(
        lambda t: best_pairs(t, finds), "id long, other long, score double")


def best(found: DataFrame, key: str, keep: int, flag: str) -> DataFrame:
    """The ``keep`` best different ``other`` of each ``key``; ``flag`` holds if it does in all copies of a row."""
    order = Window.partitionBy(key).orderBy(F.desc("score"), "other")
    return (
        found.withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= keep)
        .groupBy(key, "other").agg(F.first("score").alias("score"), F.min(flag).alias(flag), F.min("place").alias("place"))
    )


def neighbour_graph(nodes: DataFrame, n: int, neighbours: int = NEIGHBOURS, crowd: int = CROWD) -> DataFrame:
    """``id``, ``other`` and rough ``score``: about the ``neighbours`` nearest of each of ``n`` rounded vectors."""
    near = nodes.select("id", "dim", F.posexplode("groups")).select(F.xxhash64("dim", "pos", "col").alias("hub"), "id")
    # A vector can be alone in all its groups, so each one is in a random group of its length, too.
    lengths = nodes.groupBy("dim").agg(F.count("*").alias("n"))
    chance = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / crowd))
    mixed = nodes.select("id", "dim").join(F.broadcast(lengths), "dim").select(F.xxhash64("dim", F.lit("mixed"), chance).alias("hub"), "id")
    first = near.unionByName(mixed).withColumn("fresh", F.lit(True))
    places = n * (CUTS + 1) // 4000 + 1
    free = nodes.withColumn("worst", F.lit(-math.inf))
    found = meet(first, free, places, crowd, neighbours).withColumn("fresh", F.lit(True))
    graph = persisted(best(found, "id", neighbours, "fresh"))
    places = n * neighbours * 2 // 4000 + 1
    while True:
        size, new = graph.agg(F.count("*"), F.count_if("fresh")).first()
        if new <= SETTLED * size:
            return graph
        worst = graph.groupBy("id").agg(F.count("*").alias("n"), F.min("score").alias("low"))
        bounds = nodes.join(worst, "id", "left").withColumn(
            "worst", F.when(F.col("n") >= neighbours, F.col("low")).otherwise(-math.inf)).select("id", "code", "scale", "worst")
        around = (
            graph.select(F.col("id").alias("hub"), F.col("other").alias("id"), "fresh")
            .unionByName(graph.select(F.col("other").alias("hub"), "id", "fresh"))
            .groupBy("hub", "id").agg(F.max("fresh").alias("fresh"))
        )
        found = meet(around, persisted(bounds), places, crowd, FINDS).withColumn("fresh", F.lit(True))
        known = graph.select("id", "other", "score", F.lit(False).alias("fresh"))
        graph = persisted(best(known.unionByName(found), "id", neighbours, "fresh"))


def products(batches):
    """Rough inner products of pairs of rounded vectors."""
    for batch in batches:
        if batch.num_rows:
            dims = np.array([len(c) for c in batch.column(2).to_pylist()])
            for dim in np.unique(dims):
                part = batch.filter(pa.array(dims == dim))
                scale = part.column(3).to_numpy() * part.column(5).to_numpy()
                score = np.einsum("ij,ij->i", codes(part.column(2)), codes(part.column(4))) * scale
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(score)], names=["id", "other", "score"])


def search(graph: DataFrame, nodes: DataFrame, starts: DataFrame, k: int, width: int = NEIGHBOURS) -> DataFrame:
    """``id`` and ``other``: the best ``width`` vectors on a greedy walk from each of ``starts`` (``id``).

    Every step visits the neighbours of those among the best ``k`` whose own
    weren't visited yet, and the walk ends when there are none.
    """
    code = nodes.select("id", "code", "scale")
    away = code.toDF("other", "other_code", "other_scale")
    edges = graph.select(F.col("id").alias("at"), F.col("other").alias("next"))
    seen = persisted(starts.select("id", F.col("id").alias("other"), F.lit(math.inf).alias("score"), F.lit(True).alias("open"), F.lit(1).alias("place")))
    while True:
        # The start itself takes the first place.
        here = seen.where(F.col("open") & (F.col("place") <= k + 1)).select("id", F.col("other").alias("at"))
        if here.isEmpty():
            return seen.select("id", "other")
        reached = here.join(edges, "at").where("next <> id").select("id", F.col("next").alias("other")).distinct()
        pairs = reached.join(code, "id").join(away, "other").select("id", "other", "code", "scale", "other_code", "other_scale")
        scored = pairs.mapInArrow(products, "id long, other long, score double").withColumn("open", F.lit(True))
        known = seen.select("id", "other", "score", (F.col("open") & (F.col("place") > k + 1)).alias("open"))
        seen = persisted(best(known.unionByName(scored), "id", width + 1, "open"))


def exact(batches):
    """Inner products in double precision."""
    for batch in batches:
        dims = batch.column(2).to_numpy()
        for dim in np.unique(dims):
            part = batch.filter(pa.array(dims == dim))
            score = (matrix(part.column(3), dim) * matrix(part.column(4), dim)).sum(1)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(score)], names=["id", "other", "score"])


def compared_with_all(asked: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """``id`` and ``other``: the ``k`` nearest of all ``data`` for each of ``asked``, and more.

    Both have a unique ``id``, ``dim`` and ``data``.  Blocks of queries meet blocks of
    vectors, and each such pair of blocks gives its best.
    """

    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        if queries.num_rows and rows.num_rows:
            dim = queries.column("dim")[0].as_py()
            x, ids = matrix(rows.column("data"), dim), rows.column("id").to_numpy()
            for own, q in zip(queries.column("id").to_numpy(), matrix(queries.column("data"), dim)):
                # One more than asked for, as a query meets itself.
                top = ids[np.lexsort((ids, -(x * q).sum(1)))[: k + 1]]
                found.append((np.full(len(top), own), top))
        return pa.table(dict(zip(("id", "other"), map(np.concatenate, zip(*found)))))

    spark = data.sparkSession
    blocks, tiles = asked.count() // QUERIES + 1, data.count() // ROWS + 1
    left = asked.toDF("id", "dim", "data").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).crossJoin(spark.range(tiles).toDF("tile"))
    right = data.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(tiles))).crossJoin(spark.range(blocks).toDF("block"))
    at = ["dim", "block", "tile"]
    return left.groupBy(*at).cogroup(right.groupBy(*at)).applyInArrow(run, "id long, other long")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, neighbours: int = NEIGHBOURS, crowd: int = CROWD) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: about the ``k`` nearest ``vectors`` of each of ``queries``.

    ``vectors`` has unique ``vec_id`` and ``embedding``; ``queries`` are some of
    its rows, of which only ``vec_id`` is read.  Nearness is the inner product in
    double precision; ties go to the smaller id, and a query doesn't find
    itself.  Null, zero and non-finite vectors take no part, and vectors of
    different lengths never meet.  ``neighbours`` must be at least ``k``.
    """
    rows = persisted(usable(vectors.select("vec_id", "embedding"), "vec_id").select("vec_id", "dim", "data", F.xxhash64("data").alias("hash")))
    # Equal vectors are one node, named by its smallest id.
    same = persisted(rows.groupBy("dim", "hash", "data").agg(F.min("vec_id").alias("id")))
    n = same.count()
    planes = max(0, math.ceil(math.log2(max(1, n) / crowd)))
    nodes = persisted(same.select("id", "dim", "data").mapInArrow(
        lambda b: rounded(b, CUTS, planes), "id long, dim int, code binary, scale double, groups array<long>"))
    graph = neighbour_graph(nodes, n, neighbours, crowd)
    member = persisted(rows.join(same, ["dim", "hash", "data"]).select("vec_id", "id"))
    asked = persisted(member.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").select(F.col("vec_id").alias("query_id"), "id"))
    pairs = search(graph, nodes, asked.select("id").distinct(), k, neighbours)
    data = same.select("id", "dim", "data")
    # No query needs more than k + 1 copies of one vector, its own among them.
    copy = Window.partitionBy("id").orderBy("vec_id")
    copies = member.withColumn("copy", F.row_number().over(copy)).where(F.col("copy") <= k + 1).select(F.col("id").alias("other"), "vec_id")
    there = rows.groupBy("dim").agg(F.count("*").alias("there"))
    short = persisted(
        pairs.join(copies, "other").groupBy("id").agg(F.count("*").alias("found")).where(F.col("found") <= k)
        .join(data, "id").join(F.broadcast(there), "dim").where("found < there").select("id", "dim", "data")
    )
    if not short.isEmpty():
        pairs = pairs.unionByName(compared_with_all(short, data, k)).distinct()
    scored = (
        pairs.join(data, "id").join(data.select(F.col("id").alias("other"), F.col("data").alias("other_data")), "other")
        .select("id", "other", "dim", "data", "other_data").mapInArrow(exact, "id long, other long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.join(scored, "id").join(copies, "other").where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
