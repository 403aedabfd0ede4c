"""Near-duplicate embeddings by a subspace pigeonhole join.

Two unit vectors of a given cosine are so close that, cut into blocks, at least
one block holds no more than its share of the squared distance.  So pairs are
sought block by block in few dimensions, and only what is close in some block is
compared in full.  Rotating the vectors first spreads differences over all blocks.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.common import linked_groups, persisted

#: Blocks of a vector, and vectors of a cell that one task compares with others at most.
BLOCKS, TILE = 8, 4000


@lru_cache(maxsize=8)
def rotation(dim: int) -> np.ndarray:
    """A fixed random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(dim).normal(size=(dim, dim)))[0]


def rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors after rotation; a vector gives the same numbers in whatever table it stands."""
    unit = vectors / np.sqrt((vectors**2).sum(1, keepdims=True))
    return np.einsum("ij,jk->ik", unit, rotation(vectors.shape[1]))


def usable(vectors: DataFrame, key: str) -> DataFrame:
    """``key``, other columns and the vector as ``data`` (doubles), ``dim``; null, zero and non-finite vectors go."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return (
        vectors.where(F.col(key).isNotNull()).withColumn("data", x)
        .where(F.col("data").isNotNull() & finite & F.exists("data", lambda v: v != 0)).withColumn("dim", F.size("data"))
    )


def matrix(column: pa.ChunkedArray | pa.Array, dim: int) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def block_edges(dim: int, blocks: int) -> np.ndarray:
    return np.linspace(0, dim, min(blocks, dim) + 1).astype(int)


def tile_links(tile: pa.Table, block: int, threshold: float, blocks: int) -> pa.Table:
    """Links between the vectors of one tile whose first block within its share is ``block``.

    Returns for each vector with links how many vectors it links with, and one
    that it reaches: the smallest of those connected within the tile.
    """
    dim = tile.column("dim")[0].as_py()
    data = matrix(tile.column("data"), dim)
    ids, copies, home, chunk = (tile.column(c).to_numpy() for c in ("id", "n", "home", "chunk"))
    turned, edges = rotated(data), block_edges(dim, blocks)
    share = 2 * (1 - threshold) * np.diff(edges) / dim * (1 + 1e-9)
    part = turned[:, edges[block] : edges[block + 1]]
    lengths = (part**2).sum(1)
    norms = np.sqrt((data**2).sum(1))
    low, high = chunk.min(), chunk.max()
    found = []
    rows, others = np.flatnonzero(chunk == low), np.flatnonzero(chunk == high)
    for lo in range(0, len(rows), 500):
        at = rows[lo : lo + 500]
        near = lengths[at][:, None] + lengths[others][None, :] - 2 * part[at] @ part[others].T <= share[block] + 1e-9
        i, j = np.nonzero(near)
        i, j = at[i], others[j]
        # Two guests meet at home; within one chunk each pair counts once.
        keep = (home[i] | home[j]) & ((i < j) if low == high else True)
        for a, b in zip(*(np.array_split(x[keep], keep.sum() // 200_000 + 1) for x in (i, j))):
            far = np.add.reduceat((turned[a] - turned[b]) ** 2, edges[:-1], axis=1) > share
            first = far[:, :block].all(1) & ~far[:, block]
            a, b = a[first], b[first]
            linked = (data[a] * data[b]).sum(1) / (norms[a] * norms[b]) >= threshold
            found.append((a[linked], b[linked]))
    a, b = (np.concatenate([f[k] for f in found] or [np.empty(0, int)]).astype(int) for k in (0, 1))
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    reach = ids.copy()
    while len(a):
        before = reach.copy()
        np.minimum.at(reach, a, before[b])
        np.minimum.at(reach, b, before[a])
        if (reach == before).all():
            break
    some = links > 0
    return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "other": reach[some]})


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, blocks: int = BLOCKS, tile: int = TILE) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row of ``vectors``.

    ``vectors`` has unique ``vec_id``, ``label`` and ``embedding``.  Vectors link
    when their labels are equal and their cosine is at least ``threshold``.
    Those without a label and null, zero or non-finite ones link with nothing.
    Vectors of different lengths don't link.  No link is missed.
    """
    # Equal vectors are one from here on, which counts as many times as there are copies.
    rows = persisted(usable(vectors.where("label is not null").select("vec_id", "label", "embedding"), "vec_id")
                     .select("vec_id", "label", "dim", "data", F.xxhash64("data").alias("hash")))
    same = persisted(rows.groupBy("label", "dim", "hash", "data").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")))

    def place(batches):
        """Each vector's cell in every block: a slab along its first axis, and the next one if that is near."""
        for batch in batches:
            dims = batch.column(1).to_numpy()
            for dim in np.unique(dims):
                own = batch.filter(pa.array(dims == dim))
                turned, edges = rotated(matrix(own.column(2), dim)), block_edges(dim, blocks)
                for k, (lo, hi) in enumerate(zip(edges, edges[1:])):
                    reach = np.sqrt(2 * (1 - threshold) * (hi - lo) / dim) * (1 + 1e-6)
                    at = turned[:, lo] / (4 * reach)
                    slab = np.floor(at).astype(np.int64)
                    near = np.floor(at + 0.2501) > slab
                    for home, keep, cell in ((True, np.ones(len(slab), bool), slab), (False, near, slab + 1)):
                        part = own.filter(pa.array(keep))
                        n = part.num_rows
                        yield pa.RecordBatch.from_arrays(
                            [*part.columns, pa.array(np.full(n, k, np.int32)), pa.array(cell[keep]), pa.array(np.full(n, home))],
                            names=["label", "dim", "data", "id", "n", "block", "cell", "home"])

    kind = (f"label {same.schema['label'].dataType.simpleString()}, dim int, data array<double>, id long, n long, "
            "block int, cell long, home boolean")
    placed = same.select("label", "dim", "data", "id", "n").mapInArrow(place, kind)
    cell = ["label", "dim", "block", "cell"]
    # A crowded cell is cut into chunks, and each pair of chunks is a tile of its own.
    chunks = placed.groupBy(cell).agg(F.ceil(F.count("*") / tile).cast("int").alias("chunks"))
    tiles = (
        placed.join(chunks, cell).withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn("one", F.least("chunk", "other")).withColumn("two", F.greatest("chunk", "other"))
    )

    def compare(key, table):
        return tile_links(table, key[2].as_py(), threshold, blocks)

    found = persisted(tiles.select(*cell, "one", "two", "id", "n", "data", "home", "chunk")
                      .groupBy(*cell, "one", "two").applyInArrow(compare, "id long, links long, other long"))
    groups = linked_groups(same.select("id"), found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = same.join(groups, "id").join(links, "id", "left").select(
        "label", "dim", "hash", "data", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links"), "group")
    members = rows.join(classes, ["label", "dim", "hash", "data"]).select("vec_id", "links", "group")
    return vectors.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("group", "vec_id").alias("component_id"))
