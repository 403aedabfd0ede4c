"""Exact search for the largest inner products by ball trees.

Vectors are dealt into cells around centres taken from a sample, and crowded
cells into several shards, each with a ball tree of its own.  No product of a
query with a vector in a ball exceeds that with its centre plus the query's length
times the radius.  A query visits the most promising cell first, then a few more,
then the rest, and takes its k-th score along: cells and balls whose bound lies
below it are passed over.  Which cells there are changes the time, never the result.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.llm.common import persisted
from rebuy.llm.vectors import matrix

#: Vectors of a leaf, of a shard, and queries that one task compares with a shard, about.
LEAF, SHARD, QUERIES = 64, 4096, 4096
#: Vectors from which centres are learned, about, and the least and largest number of cells.
SAMPLE, CELLS = 20_000, (16, 256)
#: Doubles hold whole numbers below this exactly.
EXACT = 2.0**53
NONE = np.iinfo(np.int64).min


def lengths(data: np.ndarray) -> np.ndarray:
    return np.sqrt((data**2).sum(1))


def bounds(queries: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """The most that the inner product of each query with a vector in each ball can be, with room for rounding."""
    far = lengths(queries)[:, None]
    return queries @ centres.T + far * radii + 1e-9 * far * (lengths(centres) + radii) + 1


class BallTree:
    """Nested balls around the rows of a matrix; leaves hold at most ``leaf`` of them."""

    def __init__(self, data: np.ndarray, leaf: int = LEAF):
        self.order, self.spans, self.children = np.arange(len(data)), [], []
        centres, radii, todo = [], [], [(0, len(data), None)]
        while todo:
            low, high, parent = todo.pop()
            rows = data[self.order[low:high]]
            centre = rows.mean(0)
            away = lengths(rows - centre)
            node = len(self.spans)
            self.spans.append((low, high))
            self.children.append([])
            centres.append(centre)
            radii.append(away.max())
            if parent is not None:
                self.children[parent].append(node)
            if high - low > leaf:
                # Halve along the line between two rows that lie far apart.
                one = rows[away.argmax()]
                other = rows[lengths(rows - one).argmax()]
                half = (high - low) // 2
                self.order[low:high] = self.order[low:high][np.argpartition(rows @ (other - one), half)]
                todo += [(low, low + half, node), (low + half, high, node)]
        self.centres, self.radii = np.array(centres), np.array(radii)

    def leaves(self) -> np.ndarray:
        return np.array([i for i, below in enumerate(self.children) if not below])


def search(ids: np.ndarray, data: np.ndarray, askers: np.ndarray, asked: np.ndarray, least: np.ndarray, k: int):
    """The ``k`` largest products of each row of ``asked`` with rows of ``data``, down to ``least``; ids and scores by rank.

    Whole numbers throughout.  ``askers`` are the ids of the queries, which don't find themselves.
    """
    points, queries = data.astype(float), asked.astype(float)
    tree = BallTree(points)
    safe = lengths(points).max() * lengths(queries).max() < EXACT
    left, right = (queries, points) if safe else (asked, data)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    scores = np.full((len(queries), k), NONE)

    def entry(node: int, rows: np.ndarray):
        top = bounds(queries[rows], tree.centres[[node]], tree.radii[[node]])[:, 0]
        return -top.max(initial=-np.inf), node, rows, top

    heap = [entry(0, np.arange(len(queries)))]
    while heap:
        _, node, rows, top = heapq.heappop(heap)
        rows = rows[top >= np.maximum(least, scores[:, -1])[rows]]
        if not len(rows):
            continue
        for below in tree.children[node]:
            heapq.heappush(heap, entry(below, rows))
        if not tree.children[node]:
            at = tree.order[slice(*tree.spans[node])]
            new = (left[rows] @ right[at].T).astype(np.int64)
            new[askers[rows][:, None] == ids[at]] = NONE
            better = new.max(1) >= np.maximum(least[rows], scores[rows, -1])
            rows, new = rows[better], new[better]
            both = np.hstack([scores[rows], new])
            names = np.hstack([found[rows], np.broadcast_to(ids[at], new.shape)])
            # The complement turns the order round without overflow.
            first = np.lexsort((names, ~both))[:, :k]
            scores[rows], found[rows] = np.take_along_axis(both, first, 1), np.take_along_axis(names, first, 1)
    return found, np.where(scores >= least[:, None], scores, NONE)


def largest_products(vectors: DataFrame, queries: DataFrame, k: int, shard: int = SHARD, cells: int | None = None) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` vectors with the largest inner products.

    Both tables have ``vec_id`` and ``embedding``, an array of whole numbers.  A
    query finds no row with its own id; ties go to the smaller id, and fewer than
    ``k`` candidates are all returned.  Null vectors, those with null components and
    null ids take no part.  Of several rows with one id, that with the smallest vector
    counts.  Shorter vectors count as if they ended in zeros.  Scores must fit 64 bits.
    """
    spark = vectors.sparkSession

    def usable(table: DataFrame) -> DataFrame:
        data = F.col("embedding").cast("array<bigint>")
        return (table.select(F.col("vec_id").cast("long").alias("id"), data.alias("data"))
                .where("id is not null and data is not null and forall(data, x -> x is not null)")
                .groupBy("id").agg(F.min("data").alias("data")))

    points, asked = persisted(usable(vectors)), persisted(usable(queries))
    total, width = points.agg(F.count("*"), F.max(F.size("data"))).first()
    width = max(width or 0, asked.agg(F.max(F.size("data"))).first()[0] or 0, 1)
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    padded = F.when(F.size("data") == width, F.col("data")).otherwise(
        F.concat("data", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("data"))))
    points, asked = points.withColumn("data", padded), asked.withColumn("data", padded)

    part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30)) < int(min(SAMPLE / total, 1) * (1 << 30)) + 1
    sample = np.array([r["data"] for r in points.where(part).select("data").toLocalIterator()] or [[0] * width], float)
    wanted = cells or min(max(CELLS[0], total // shard), CELLS[1])
    tree = BallTree(sample, max(len(sample) // wanted, 1))
    centres = tree.centres[tree.leaves()]

    def place(batches):
        for batch in batches:
            data = matrix(batch.column(1), width).astype(float)
            cell = ((centres**2).sum(1) - 2 * data @ centres.T).argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(lengths(data - centres[cell]))], names=["id", "data", "cell", "away"])

    placed = persisted(points.mapInArrow(place, "id long, data array<bigint>, cell int, away double"))
    sizes = {r["cell"]: r for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()}
    used = np.array(sorted(sizes))
    radii = np.array([sizes[c]["radius"] for c in used])
    shards = {int(c): -(-sizes[c]["n"] // shard) for c in used}

    def visits(low: int, high: int):
        """The cells that are ``low``-th to ``high``-th in a query's order and can still hold something."""
        def run(batches):
            for batch in batches:
                data = matrix(batch.column(1), width).astype(float)
                top = bounds(data, centres[used], radii)
                by = np.argsort(-top, axis=1, kind="stable")[:, low:high]
                least = batch.column(2).to_numpy()
                row, turn = np.nonzero(np.take_along_axis(top, by, 1) >= least[:, None])
                yield pa.RecordBatch.from_arrays(
                    [c.take(pa.array(row)) for c in batch.columns] + [pa.array(used[by[row, turn]].astype(np.int32))],
                    names=["id", "data", "least", "cell"])
        return run

    def compare(_, table):
        least = table.column("least")
        asks = np.asarray(least.is_valid())
        ids, data = table.column("id").to_numpy(), matrix(table.column("data"), width)
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        if asks.all() or not asks.any():
            return empty
        found, scores = search(ids[~asks], data[~asks], ids[asks], data[asks], least.drop_null().to_numpy(), k)
        row, rank = np.nonzero(scores > NONE)
        return pa.table({"query_id": ids[asks][row], "vec_id": found[row, rank], "score": scores[row, rank]})

    kind = "query_id long, vec_id long, score long"
    chunks = F.element_at(F.create_map(*[F.lit(x) for pair in shards.items() for x in pair]), F.col("cell"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = spark.createDataFrame([], f"{kind}, rank int")
    for low, high in ((0, 1), (1, 5), (5, len(used))):
        if low >= len(used):
            break
        kth = best.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
        going = persisted(
            asked.join(kth, "id", "left").select("id", "data", F.coalesce("least", F.lit(int(NONE))).alias("least"))
            .mapInArrow(visits(low, high), "id long, data array<bigint>, least long, cell int"))
        blocks = going.groupBy("cell").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("blocks"))
        going = going.join(F.broadcast(blocks), "cell").select(
            "cell", F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk"),
            F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"), "id", "data", "least")
        there = placed.join(F.broadcast(blocks), "cell").select(
            "cell", F.pmod(F.xxhash64("id"), chunks).cast("int").alias("chunk"),
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "id", "data", F.lit(None).cast("long").alias("least"))
        found = there.unionByName(going).groupBy("cell", "chunk", "block").applyInArrow(compare, kind)
        best = persisted(best.drop("rank").unionByName(found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    return best.select("query_id", "rank", "vec_id", "score")
