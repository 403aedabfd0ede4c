"""Exact vector search and ranked term search against a comparison of everything with everything."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from rebuy.llm import ball_tree, lexical


def found_by(rows, *key):
    found = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(tuple(r[c] for c in key), []).append((r["rank"], r["vec_id" if "vec_id" in r else "doc_id"], r["score"]))
    return found


def test_products_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(-500, 500, (6, 5))
    data = centres[rng.integers(0, 6, 900)] + rng.integers(-20, 20, (900, 5))
    data[:300] = data[0]  # One vector with many copies
    data[300] *= 10**12  # Products that doubles can't hold
    data[310:315] = 0
    table = spark.createDataFrame([(i, v.tolist(), 7) for i, v in enumerate(data)], "vec_id long, embedding array<long>, data int")
    asked = table.where("vec_id % 10 = 0")
    for shard, cells in ((4096, None), (100, 5)):
        found = found_by(ball_tree.largest_products(table, asked, 7, shard, cells).collect(), "query_id")
        assert len(found) == 90
        for (q,), got in found.items():
            want = sorted((-sum(int(a) * int(b) for a, b in zip(data[q], data[i])), i) for i in range(900) if i != q)[:7]
            assert got == [(k + 1, i, -s) for k, (s, i) in enumerate(want)]


def test_products_of_odd_vectors(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [3]), (3, None), (4, [None, 1]), (5, []), (None, [9, 9]), (6, [0, -5]), (6, [8, 8])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<int>")
    found = found_by(ball_tree.largest_products(table, table, 3).collect(), "query_id")
    assert found == {
        (1,): [(1, 2, 3), (2, 5, 0), (3, 6, -10)], (2,): [(1, 1, 3), (2, 5, 0), (3, 6, 0)],
        (5,): [(1, 1, 0), (2, 2, 0), (3, 6, 0)], (6,): [(1, 2, 0), (2, 5, 0), (3, 1, -10)]}
    none = table.limit(0)
    assert ball_tree.largest_products(none, table, 3).count() == ball_tree.largest_products(table, none, 3).count() == 0


def plain_ranking(documents, text, k):
    """Scores by the definition, document by document."""
    def terms(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    counts = [(i, Counter(terms(t))) for i, t in documents]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    scores = []
    for i, c in counts:
        m, score = 10 + 90 * c.total() * n // max(total, 1), 0
        for t in set(terms(text)) & set(c):
            having = sum(t in other for _, other in counts)
            score += math.floor(1000 * math.log((2 * n + 2) / (2 * having + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
        scores += [(-score, i)] if score else []
    return [(r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]


def test_ranking_equals_a_plain_one(spark, monkeypatch):
    rng = random.Random(2)

    def text(n):
        return rng.choice([" ", "-", "\n"]).join(rng.choice(["Été", "x1", "AB", "ab", "ÉTÉ", "q_r"]) + str(int(rng.expovariate(0.1))) for _ in range(n))

    documents = [(i, text(rng.choice([0, 3, 10, 40, 200]))) for i in range(300)] + [(400 + i, "ab1 Été2, x11") for i in range(90)]
    documents += [(600, None), (601, " -_ ")]
    items = [(i, text(rng.choice([2, 20, 60]))) for i in range(12)] + [(20, None), (21, ""), (22, "nowhere"), (23, "ab1 été2"), (23, "ab1 été2")]
    table = spark.createDataFrame([(*d, "m") for d in documents], "doc_id long, text string, m string").repartition(3)
    asked = spark.createDataFrame([(*i, "t") for i in items], "item_id int, text string, term string")
    want = {(i,): w for i, t in items if (w := plain_ranking(documents, t, 10))}
    assert len(want) == 13
    assert found_by(lexical.best_documents(table, asked).collect(), "item_id") == want
    monkeypatch.setattr(lexical, "ITEM_BYTES", 900)
    assert found_by(lexical.best_documents(table, asked).collect(), "item_id") == want


def test_segments_and_strata_change_nothing():
    rng = np.random.default_rng(5)
    sizes = rng.integers(0, 12, 2000)
    term = np.concatenate([rng.choice(30, n, replace=False) for n in sizes]).astype(np.int64)
    tf, normaliser = rng.integers(1, 9, len(term)), rng.integers(10, 400, 2000)
    segment = lexical.Segment.build(normaliser, sizes, term, tf, 30)
    doc = np.repeat(np.arange(2000), sizes)
    for _ in range(50):
        item, weights = np.sort(rng.choice(30, 5, replace=False)), rng.integers(0, 9000, 5)
        worth = np.zeros(30, np.int64)
        worth[item] = weights
        scores = np.zeros(2000, np.int64)
        np.add.at(scores, doc, worth[term] * (10**9 * tf // (1000 * tf + 8 * normaliser[doc])))
        want = [(i, scores[i]) for i in np.lexsort((np.arange(2000), -scores))[:10] if scores[i]]
        assert sorted(zip(*segment.search(item, weights, 10)), key=lambda r: (-r[1], r[0])) == want


def test_ranking_of_empty_tables(spark):
    documents = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b"), (3, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (1, "b")], "item_id long, text string")
    ranked = lexical.best_documents(documents, items)
    assert sorted((r["item_id"] or 0, r["rank"], r["doc_id"]) for r in ranked.collect()) == [
        (i, k + 1, d) for i in (0, 1) for k, d in enumerate((None, 2, 2))]
    assert lexical.best_documents(documents.limit(0), items).count() == lexical.best_documents(documents, items.limit(0)).count() == 0
