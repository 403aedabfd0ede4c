"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from rebuy.llm import vectors


def all_pairs(rows, threshold):
    """Links and smallest reachable id of each row, by comparing every pair."""
    def good(v):
        return v is not None and all(x is not None and np.isfinite(x) for x in v) and any(x != 0 for x in v)

    group, links = {r[0]: r[0] for r in rows}, {r[0]: 0 for r in rows}
    usable = [(i, np.array(v, float), label) for i, v, label in rows if label is not None and good(v)]
    for k, (a, x, p) in enumerate(usable):
        for b, y, q in usable[:k]:
            if p == q and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold:
                links[a] += 1
                links[b] += 1
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return links, group


@pytest.mark.parametrize("tile", [4000, 30])
def test_links_equal_those_of_all_pairs(spark, tile):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * rng.choice([0.05, 0.25, 0.4])).tolist(), int(i % 5 > 1)) for i in range(260)]
    rows += [(300 + i, rows[0][1], rows[0][2]) for i in range(9)] + [(320, [2 * x for x in rows[0][1]], rows[0][2])]
    nan, inf = float("nan"), float("inf")
    rows += [(400, None, 1), (401, [0.0] * 16, 1), (402, [nan] + [1.0] * 15, 1), (403, [inf] + [1.0] * 15, 1),
             (404, rows[0][1], None), (405, [None] + [1.0] * 15, 1), (406, [1.0, 2.0], 1), (407, [1.0, 2.0], 1), (408, [], 1)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "vec_id long, embedding array<double>, label int, n string, id string")
    found = vectors.near_duplicates(table, 0.93, tile=tile).collect()
    links, group = all_pairs(rows, 0.93)
    assert len(found) == len(rows) and sum(links.values()) > 500
    assert {r["vec_id"]: r["n_links"] for r in found} == links
    assert {r["vec_id"]: r["component_id"] for r in found} == group
    assert vectors.near_duplicates(table.limit(0)).count() == 0
