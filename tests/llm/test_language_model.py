"""Language model: counts by brute force, normalised probabilities, and held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from rebuy.llm import lm
from rebuy.llm.common import frequent_level


def made_up_texts(n: int, seed: int) -> list[str]:
    """Texts in two made-up languages whose words never mix."""
    rng = random.Random(seed)
    return [" ".join(f"{'pq'[i % 2]}{int(rng.paretovariate(0.7)) % 3000}" for _ in range(60)) for i in range(n)]


def test_scores_counts_and_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(lm, "HELD", 600)  # so that rare words are joined
    texts = made_up_texts(1500, 1)
    rows = [(i, t, 0.0) for i, t in enumerate(texts)]
    training = spark.createDataFrame(rows, "doc_id long, text string, score double")
    model = lm.fit(training)
    counts = Counter(w for t in texts for w in lm.tokens(t))
    assert (model.n_tokens, model.n_words) == (sum(counts.values()), len(counts))
    near, far, total = model.tables
    sums = np.exp(near[None, :, :] + far[:40, None, :] - total[:40, :, None]).sum(2)
    assert np.allclose(sums, 1)
    odd = [None, "", "Unseen words", "P1\x0bp1\tQ2", texts[0], texts[0], "p1 " * 20_000]
    new = made_up_texts(60, 2)
    found = lm.score(spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd + new)], "doc_id long, text string, n string"), model)
    by = {r["doc_id"]: r for r in found.collect()}
    gain = 0
    for i, text in enumerate(odd + new):
        words = lm.tokens(text)
        assert by[i]["n_tokens"] == len(words)
        assert by[i]["n_known"] == sum(counts[w] > 0 for w in words)
        assert math.isclose(by[i]["log_counts"], sum(math.log10(counts[w] + 1) for w in words), rel_tol=1e-9)
        if i >= len(odd):
            gain += by[i]["score"] - by[i]["log_counts"] + len(words) * math.log10(sum(counts.values()) + len(counts) + 1)
    assert by[0]["score"] == by[1]["score"] < 0 and by[4]["score"] == by[5]["score"]
    assert gain / (61 * len(new)) > 0.1  # knowing the language is worth up to log10(2) a word


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = lm.fit(none)
    assert lm.score(none, model).count() == 0
    row = lm.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row["n_tokens"], row["n_known"], row["log_counts"]) == (3, 0, 0.0) and row["score"] < 0


def test_only_the_most_frequent_are_kept_and_never_too_many(spark):
    counts = spark.createDataFrame([(n,) for n in [1] * 50 + [2] * 20 + [7] * 5 + [100, 100, 9000]], "n long")
    for size, kept in ((1000, 78), (77, 28), (28, 28), (27, 8), (3, 3), (2, 1), (0, 0)):
        assert counts.where(frequent_level(counts, size)).count() == kept
    assert counts.limit(0).where(frequent_level(counts.limit(0), 5)).count() == 0
