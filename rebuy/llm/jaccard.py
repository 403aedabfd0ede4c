"""Link documents whose sets of word n-grams overlap, exactly, by size-banded tiles.

Two sets can reach the threshold only if their sizes are close and if they share
one of their few rarest n-grams.  So a tile holds the documents of one size band
that have one rare n-gram in common, and only documents of a tile are compared:
first by bit counts of hashed signatures, which bound the overlap from above,
then by intersecting the sorted sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.common import linked_groups, persisted

#: A signature has at least so many bits for each n-gram.
BITS_PER_GRAM = 4
#: Frequent n-grams that every task knows, so that they come last among the rarest.
FREQUENT = 100_000


@dataclass(frozen=True)
class Rule:
    """``n`` words make an n-gram; sets link when 100 * shared >= ``percent`` * all."""

    n: int = 5
    percent: int = 80

    def least(self, size: int) -> int:
        """The overlap that a set of this size needs at least, whatever the other."""
        return -(-size * self.percent // 100)


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a text, A-Z in lower case.

    A text of fewer words is one n-gram; without words there is none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    each = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    size = min(n, len(each))
    out = np.full(len(each) - size + 1, size, np.uint64)
    for k in range(size):
        out = (out ^ each[k : len(each) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(grams: np.ndarray) -> bytes:
    """A bitmap with one bit set for each n-gram; its length is a power of two and grows with the set."""
    length = max(64, 1 << (BITS_PER_GRAM * len(grams) - 1).bit_length())
    bits = np.zeros(length, bool)
    bits[grams % np.uint64(length)] = True
    return np.packbits(bits).tobytes()


def overlap_bound(a: bytes, b: bytes, size_a: int, size_b: int) -> int:
    """No more n-grams can be shared: each bit that only one set has stands for one that the other lacks.

    The longer bitmap is folded to the length of the other.
    """
    length = min(len(a), len(b)) // 8
    x, y = (np.bitwise_or.reduce(np.frombuffer(s, np.uint64).reshape(-1, length)) for s in (a, b))
    both = int(np.bitwise_count(x & y).sum())
    return min(size_a - int(np.bitwise_count(x).sum()), size_b - int(np.bitwise_count(y).sum())) + both


def rarest(grams: np.ndarray, frequent: np.ndarray, rule: Rule) -> np.ndarray:
    """So many of the rarest n-grams that sets which link share one: frequent ones come last, else hashes decide."""
    known = np.minimum(np.searchsorted(frequent[0], grams), frequent.shape[1] - 1) if frequent.size else 0
    often = np.where(frequent[0][known] == grams, frequent[1][known], 0) if frequent.size else np.zeros(len(grams))
    return grams[np.lexsort((grams, often))[: len(grams) - rule.least(len(grams)) + 1]]


def _texts(documents: DataFrame, make, kind: str) -> DataFrame:
    """Apply ``make(ids, texts)`` to a few documents at a time; it returns the output's columns."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(kind))

    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                columns = make(*(c.to_pylist() for c in batch.slice(lo, 500).columns))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return documents.select("doc_id", "text").mapInArrow(run, kind)


def frequent_shingles(documents: DataFrame, n: int, kept: int = FREQUENT) -> np.ndarray:
    """Hashes and counts of the most frequent n-grams, sorted by hash.

    Tasks report what they meet in several documents.  The order of rarity only
    saves comparisons; links are the same with any order.
    """

    def run(batches):
        grams, size = [], 0

        def out():
            found, times = np.unique(np.concatenate(grams), return_counts=True)
            often = times >= 4
            return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(times[often])], names=["gram", "n"])

        for batch in batches:
            for text in batch.column(0):
                grams.append(shingles(text.as_py(), n))
                size += len(grams[-1])
                if size > 4_000_000:
                    yield out()
                    grams, size = [], 0
        if grams:
            yield out()

    top = (
        documents.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "gram").limit(kept).collect()
    )
    found = np.array([[r["gram"] for r in top], [r["n"] for r in top]], np.int64).view(np.uint64)
    return found[:, np.argsort(found[0])]


def verified(pairs: DataFrame, sets: DataFrame, documents: DataFrame, rule: Rule) -> DataFrame:
    """Those pairs ``a``, ``b`` of document ids that link.

    Signatures leave few pairs; only their documents' sets are made again and compared.
    """
    sides = [sets.select(F.col("doc_id").alias(x), F.col("size").alias(f"size_{x}"), F.col("signature").alias(f"signature_{x}")) for x in "ab"]

    def bounded(batches):
        for batch in batches:
            keep = [
                100 * (o := overlap_bound(a, b, m, n)) >= rule.percent * (m + n - o)
                for m, a, n, b in zip(*(batch.column(c).to_pylist() for c in ("size_a", "signature_a", "size_b", "signature_b")))
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    close = persisted(pairs.join(sides[0], "a").join(sides[1], "b")
                      .select("a", "b", "size_a", "signature_a", "size_b", "signature_b").mapInArrow(bounded, "a long, b long"))
    wanted = close.select(F.col("a").alias("doc_id")).union(close.select("b")).distinct()
    grams = persisted(_texts(
        documents.join(wanted, "doc_id", "left_semi"),
        lambda ids, texts: (ids, [shingles(t, rule.n).tobytes() for t in texts]), "doc_id long, grams binary",
    ))

    def exact(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("grams_a"), batch.column("grams_b")):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= rule.percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = (grams.select(F.col("doc_id").alias(x), F.col("grams").alias(f"grams_{x}")) for x in "ab")
    return close.join(left, "a").join(right, "b").select("a", "b", "grams_a", "grams_b").mapInArrow(exact, "a long, b long")


def open_tiles(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Those n-grams with their documents that occur in several groups."""
    rows = shared.join(groups, shared["doc_id"] == groups["id"]).select("gram", "doc_id", "size", "at", "group")
    several = rows.groupBy("gram").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x <> y").select("gram")
    return rows.join(several, "gram", "left_semi")


def similar_groups(documents: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links, for every document.

    Ids are unique.  Texts without words have no n-gram and link with nothing,
    not even with each other.  No link is missed and none is wrong.
    """
    documents = documents.select("doc_id", "text")
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_shingles(documents, rule.n))

    def describe(ids, texts):
        rows = [shingles(t, rule.n) for t in texts]
        return (
            ids, [len(r) for r in rows], [xxhash.xxh3_128_digest(r.tobytes()) for r in rows], [signature(r) for r in rows],
            [rarest(r, frequent.value, rule).view(np.int64) if len(r) else [] for r in rows],
        )

    sets = persisted(_texts(documents, describe, "doc_id long, size long, digest binary, signature binary, rare array<long>"))
    # Documents with equal sets are one from here on: the one with the smallest id.
    same = persisted(sets.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("id"), F.min("size").alias("size")))
    # Most n-grams have one document only and are dropped for good, before anything else moves.
    rare = sets.select("doc_id", F.posexplode("rare").alias("at", "gram"))
    several = rare.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    shared = persisted(rare.join(several, "gram", "left_semi").join(same, F.col("doc_id") == F.col("id"))
                       .select("gram", "doc_id", "size", "at"))
    nodes = same.select("id")
    # First, each document is compared with one other: of those that come first in its tiles,
    # the one it meets most often.  That soon connects copies with small changes, which else
    # would all be compared with each other.
    first = shared.groupBy("gram").agg(F.min(F.struct("doc_id", "size")).alias("first"))
    near = F.least("size", "first.size") * 100 >= F.greatest("size", "first.size") * rule.percent
    stars = (
        shared.join(first, "gram").where(near & (F.col("doc_id") != F.col("first.doc_id")))
        .groupBy("doc_id", F.col("first.doc_id").alias("other")).count()
        .groupBy(F.col("doc_id").alias("b")).agg(F.max(F.struct("count", "other"))["other"].alias("a"))
    )
    links = persisted(verified(stars.select("a", "b"), sets, documents, rule))
    groups = persisted(linked_groups(nodes, links))
    # Then, within tiles, all documents that aren't connected yet are compared with each other.
    # A size band is as wide as sizes of linked sets can differ, so partners are in the same or the next one.
    band = F.floor(F.log(F.col("size").cast("double")) / float(-np.log(rule.percent / 100)) + 1e-9)
    tiles = persisted(open_tiles(shared, groups).withColumn("band", band))
    left = tiles.select("gram", "band", F.col("doc_id").alias("a"), F.col("size").alias("m"), F.col("group").alias("x"), F.col("at").alias("i"))
    right = tiles.select(
        "gram", F.explode(F.array(F.col("band"), F.col("band") - 1)).alias("band"),
        F.col("doc_id").alias("b"), F.col("size").alias("n"), F.col("group").alias("y"), F.col("at").alias("j"),
    )
    # At the rarest n-gram that two sets share, no more than it and what follows can be shared.
    most = F.least(F.col("m") - F.col("i"), F.col("n") - F.col("j"))
    rest = (
        left.join(right, ["gram", "band"]).where(F.col("x") != F.col("y"))
        .where(((F.col("m") < F.col("n")) | ((F.col("m") == F.col("n")) & (F.col("a") < F.col("b"))))
               & (F.col("m") * 100 >= F.col("n") * rule.percent)
               & (most * (100 + rule.percent) >= (F.col("m") + F.col("n")) * rule.percent))
        .select("a", "b").distinct()
    )
    more = persisted(verified(persisted(rest), sets, documents, rule))
    if not more.isEmpty():
        groups = linked_groups(nodes, links.union(more))
    classes = same.join(groups, "id").select("digest", "group")
    return sets.select("doc_id", F.col("size").alias("n_shingles"), "digest").join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id")
    )
