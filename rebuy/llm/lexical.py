"""Rank documents by the terms they share with each of many items, over a length-stratified index.

A document's length counts only through a whole number, its normaliser.  Documents
with an equal one form a stratum, and within it the same frequency of a term always
adds the same.  So what a term adds is computed once for each frequency in a
stratum, and the highest frequency of each term bounds what a whole stratum can
reach.  An item visits strata by that bound and stops when its k-th score is higher.

The index is made of segments, each in one task's memory while it is searched.
It holds all documents, and the terms that any item has: others never add to a score.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.llm.common import persisted

#: Letters and digits stay, A-Z in lower case, as does every byte of other characters; the rest of ASCII separates terms.
FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Postings of a segment, about, and bytes of items that are searched for at once.
SEGMENT, ITEM_BYTES = 4_000_000, 4_000_000


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, with repeats."""
    return (text or b"").translate(FOLDED).split()


def weight(documents: int, having: int) -> int:
    """What a term is worth that ``having`` of all ``documents`` with terms hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * having + 1)))


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class Segment:
    """An index of some documents; postings are grouped by term, stratum and frequency."""

    size: int
    doc: np.ndarray
    strata: int
    first: np.ndarray  # Of each term, its first group
    start: np.ndarray  # Of each group, its first posting
    stratum: np.ndarray
    impact: np.ndarray
    highest: np.ndarray  # Whether no group of the same term and stratum has a higher frequency

    @staticmethod
    def build(normaliser: np.ndarray, sizes: np.ndarray, term: np.ndarray, tf: np.ndarray, n_terms: int) -> Segment:
        values, stratum = np.unique(normaliser, return_inverse=True)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        counts, level = np.unique(tf, return_inverse=True)
        key = (term.astype(np.int64) * len(values) + stratum[doc]) * len(counts) + level
        order = np.argsort(key, kind="stable")
        key = key[order]
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        cell, level = np.divmod(key[start], max(len(counts), 1))
        own, at = np.divmod(cell, max(len(values), 1))
        tf = counts[level]
        return Segment(
            len(sizes), doc[order], len(values), np.searchsorted(own, np.arange(n_terms + 1)), np.append(start, len(key)), at,
            1_000_000_000 * tf // (1000 * tf + 8 * values[at]), np.append(cell[1:] != cell[:-1], True)[: len(cell)])

    def search(self, item: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the ``k`` best documents for an item's terms; of equal ones, the first."""
        low, high = self.first[item], self.first[item + 1]
        groups = ranges(low, high)
        stratum, adds = self.stratum[groups], self.impact[groups] * np.repeat(weights, high - low)
        top = self.highest[groups]
        # Doubles hold these sums exactly: each term adds less than 2**35.
        bound = np.bincount(stratum[top], adds[top], self.strata)
        order = np.argsort(-bound, kind="stable")
        ids, scores, least, done, step = np.empty(0, np.int64), np.empty(0), 1.0, 0, 4
        while done < len(order) and bound[order[done]] >= least:
            visited = np.zeros(self.strata, bool)
            visited[order[done : done + step]] = True
            chosen = visited[stratum]
            start, end = self.start[groups[chosen]], self.start[groups[chosen] + 1]
            total = np.bincount(self.doc[ranges(start, end)], np.repeat(adds[chosen], end - start), self.size)
            found = np.flatnonzero(total >= least)
            ids, scores = np.append(ids, found), np.append(scores, total[found])
            if len(ids) > k:
                least = np.partition(scores, -k)[-k]
                ids, scores = ids[scores >= least], scores[scores >= least]
                first = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[first], scores[first]
            done, step = done + step, 2 * step
        return ids, scores


def best_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Equal scores come by ascending ``doc_id``, a null one first.  Every row of
    ``documents`` is a document of its own, also if its id or text is repeated.
    Equal rows of ``items`` count once; rows that share only their id are ranked
    apart.  Items are taken in blocks, so many of them cost more passes, not memory.
    """
    rows = items.select("item_id", "text").distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1
    found = None
    for block in range(blocks):
        some = _search(documents, rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block), k)
        found = some if found is None else found.unionByName(some)
    return found


def _search(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The same for so few items that every task can hold their terms."""
    spark = documents.sparkSession
    asked = items.withColumn("text", F.col("text").cast("binary")).collect()
    wanted = [sorted(set(terms(r["text"]))) for r in asked]
    numbers = {t: i for i, t in enumerate(sorted({t for own in wanted for t in own}))}

    def count(batches):
        for batch in batches:
            length, size, term, tf = [], [0], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                own = Counter(map(numbers.get, words))
                own.pop(None, None)
                length.append(len(words))
                term += own
                tf += own.values()
                size.append(len(term))
            lists = [pa.ListArray.from_arrays(pa.array(size, pa.int32()), pa.array(x, pa.int32())) for x in (term, tf)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(length, pa.int64()), *lists], names=["doc_id", "n", "terms", "tfs"])

    key = documents.schema["doc_id"].dataType.simpleString()
    counted = persisted(documents.select(F.col("doc_id"), F.col("text").cast("binary")).mapInArrow(
        count, f"doc_id {key}, n long, terms array<int>, tfs array<int>"))
    total, words = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()

    def spread(batches):
        having = np.zeros(len(numbers), np.int64)
        for batch in batches:
            having += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(having))
        some = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(having[some])], names=["term", "having"])

    having = counted.select("terms").mapInArrow(spread, "term long, having long").groupBy("term").agg(F.sum("having").alias("having"))
    worth = np.zeros(len(numbers), np.int64)
    for r in having.toLocalIterator():
        worth[r["term"]] = weight(total, r["having"])
    wanted = [np.array([numbers[t] for t in own], np.int64) for own in wanted]

    def rank(batches):
        held, size = [], 0

        def searched():
            table = pa.Table.from_batches(held)
            table = table.take(pc.sort_indices(table.column("doc_id"), null_placement="at_start")).combine_chunks()
            lists = table.column("terms").combine_chunks()
            segment = Segment.build(
                table.column("m").to_numpy(), lists.value_lengths().to_numpy(), lists.flatten().to_numpy(),
                table.column("tfs").combine_chunks().flatten().to_numpy().astype(np.int64), len(numbers))
            for i, own in enumerate(wanted):
                if len(own):
                    rows, scores = segment.search(own, worth[own], k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), i, np.int32)), table.column("doc_id").combine_chunks().take(pa.array(rows)),
                         pa.array(scores.astype(np.int64))], names=["item", "doc_id", "score"])

        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size > SEGMENT:
                yield from searched()
                held, size = [], 0
        if held:
            yield from searched()

    normaliser = F.expr(f"10 + (90 * n * {total}L) div {max(words or 0, 1)}L").alias("m")
    found = counted.where("size(terms) > 0").select("doc_id", normaliser, "terms", "tfs").mapInArrow(rank, f"item int, doc_id {key}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    kind = items.schema["item_id"].dataType.simpleString()
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(asked)], f"item int, item_id {kind}")
    return best.join(names, "item").select("item_id", "rank", "doc_id", "score")
