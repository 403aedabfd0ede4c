"""Toxicity by held-out accuracy on made-up texts, and URL verdicts by small tables."""

from __future__ import annotations

import random

import numpy as np

from rebuy.llm import toxicity, url_filter
from rebuy.llm.jobs import URL_RULES


def test_interactions_are_learned_that_single_terms_miss():
    # Made-up labels: "mud" and "folk" are harmless alone and toxic together.
    rng, rows, labels = random.Random(1), [], []
    for _ in range(1200):
        mud, folk = rng.random() < 0.5, rng.random() < 0.5
        words = [f"w{rng.randint(0, 40)}" for _ in range(12)] + ["mud"] * mud + ["folk"] * folk
        rows.append(toxicity.term_slots(" ".join(words)))
        labels.append(mud and folk)
    model = toxicity.fit(rows[:800], np.array(labels[:800], float))
    right = [(model.score(r) >= 0.5) == y for r, y in zip(rows[800:], labels[800:])]
    assert np.mean(right) > 0.97
    assert np.abs(model.vectors).max() > 0.1


def test_odd_documents_are_scored(spark):
    # Made-up texts; "grub" stands for an insult.
    texts = [(i, ("grub " if i % 2 else "") + f"plain text number {i % 7}", "x") for i in range(200)]
    docs = spark.createDataFrame(
        texts + [(900, None, "x"), (901, "", "x"), (902, "word " * 50_000 + "grub", "x"), (903, "grub", "x"), (903, "grub", "x")],
        "doc_id long, text string, score string",
    )
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (900, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    rows = toxicity.score(docs, model).collect()
    found = {r["doc_id"]: r["score"] for r in rows}
    assert len(rows) == docs.count() and all(0 <= s <= 1 for s in found.values())
    assert found[902] > 0.7 and found[903] > 0.7 and found[901] == found[900] < 0.7
    nothing = toxicity.train(docs, labels.limit(0))
    assert toxicity.score(docs.limit(0), nothing).count() == 0
    assert {r["score"] for r in toxicity.score(docs, nothing).collect()} == {0.5}


def test_rules_and_url_parts(spark):
    urls = {
        "http://A.Example.ORG/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/17?q=/es/": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "x://www.shop.com/de/#a": ("www.shop.com", "/de/", "com/de/", "block"),
        "http://shop.com/fr/x://y.org/": ("shop.com", "/fr/x://y.org/", "com/fr/", "allow"),
        "http://org?x": ("org", "", None, None),
        "http://a.net/fr/1": ("a.net", "/fr/1", None, None),
        "no scheme": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = [(i, u, "z", "z") for i, u in enumerate(urls)] * 2
    table = spark.createDataFrame(rows, "id long, url string, host string, verdict string")
    found = url_filter.judge(table, URL_RULES).collect()
    assert len(found) == len(rows)
    for r in found:
        host, path, rule, verdict = list(urls.values())[r["id"]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")
    assert url_filter.judge(table.limit(0), URL_RULES).count() == 0


def test_the_classifier_learns_from_labelled_urls(spark):
    # Made-up labels: paths with "casino" are blocked.
    def rows(lo, hi):
        return [(f"h{i % 17}.example.net", f"/{'casino' if i % 3 == 0 else 'garden'}/{i}", int(i % 3 == 0)) for i in range(lo, hi)]

    labelled = spark.createDataFrame(rows(0, 300), "host string, path string, blocked int")
    held_out = [(i, f"http://{h}{p}") for i, (h, p, _) in enumerate(rows(300, 400))]
    found = url_filter.judge(spark.createDataFrame(held_out, "id long, url string"), (), labelled).collect()
    assert np.mean([(r["verdict"] == "block") == ("casino" in r["path"]) for r in found]) > 0.95
