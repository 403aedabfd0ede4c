"""Nearest neighbours against a full sort: exact in one group, nearly so across many; with ties, copies and unusable vectors."""

from __future__ import annotations

import numpy as np

from rebuy.llm import neighbours


def test_neighbours_equal_those_of_a_full_sort(spark):
    rng = np.random.default_rng(1)
    data = rng.integers(-3, 4, (300, 6)).astype(float)
    data[:40] = data[0]
    rows = [(i, v.tolist(), "x", "y") for i, v in enumerate(data) if v.any()]
    odd = [(900, None, "x", "y"), (920, [0.0] * 6, "x", "y"), (940, [float("nan")] * 6, "x", "y"), (960, [None] * 6, "x", "y")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank string, data string")
    asked = table.where("vec_id % 20 = 0")
    for sizes in ((60, 500), (100, 400)):
        found = {}
        for r in neighbours.nearest(table, asked, 20, *sizes).orderBy("query_id", "rank").collect():
            found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
        assert set(found) == {r[0] for r in rows if r[0] % 20 == 0}
        for q, got in found.items():
            want = sorted(((-float(data[q] @ data[i]), i) for i, *_ in rows if i != q))[:20]
            assert got == [(k + 1, i, -s) for k, (s, i) in enumerate(want)]
    few = table.where("vec_id < 3")
    assert neighbours.nearest(few, few, 20).count() == 6
    assert neighbours.nearest(few.limit(0), few, 20).count() == neighbours.nearest(few, few.limit(0), 20).count() == 0


def test_search_across_many_groups_finds_nearly_all(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(1500, 16))
    data[:400] = data[0]  # One vector with many copies
    data /= np.linalg.norm(data, axis=1)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), 10, 30, 100).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(found) == set(range(0, 1500, 20))
    assert found[380] == list(range(10))
    hits = 0
    for q, got in found.items():
        assert len(got) == 10 and q not in got
        score = np.where(np.arange(1500) == q, -np.inf, (data * data[q]).sum(1))
        hits += len(set(got) & set(np.lexsort((np.arange(1500), -score))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)


def test_vectors_far_from_all_others_have_neighbours(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=16)
    data = [*(centre + rng.normal(0, 0.001, (1500, 16))), -centre, *rng.normal(size=(30, 5))]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, table.where("vec_id >= 1490"), 10, 30, 100).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert {q: len(got) for q, got in found.items()} == dict.fromkeys(range(1490, 1531), 10)
    for q in range(1501, 1531):
        assert found[q] == sorted((i for i in range(1501, 1531) if i != q), key=lambda i: -float(data[q] @ data[i]))[:10]


def test_queries_left_short_by_the_search_are_compared_with_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "search", lambda graph, nodes, starts, *sizes: starts.selectExpr("id", "id as other"))
    monkeypatch.setattr(neighbours, "QUERIES", 4)
    monkeypatch.setattr(neighbours, "ROWS", 50)
    data = np.random.default_rng(4).normal(size=(200, 5))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, table.where("vec_id < 12"), 7).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert found == {q: [int(i) for i in np.argsort(-(data @ data[q])) if i != q][:7] for q in range(12)}
