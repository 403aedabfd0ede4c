"""Runs of repeated words against a plain search through all periods, and what is left of the texts."""

from __future__ import annotations

import random

from rebuy.llm import periods


def plain_runs(words):
    """Every stretch with a period, found by comparing all words that far apart."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def without_later_turns(words, runs):
    later = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in later)


def text(rng):
    """Words from a small or large set, with repeats inside repeats."""
    words = [f"w{rng.randrange(rng.choice([1, 2, 3, 80]))}" for _ in range(rng.randrange(150))]
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(words) + 1)
        part = words[at : at + rng.randrange(1, 50)]
        words[at:at] = part * rng.randrange(1, 7) + part[: rng.randrange(50)]
    return words


def test_runs_equal_those_of_a_plain_search(spark):
    rng = random.Random(3)
    texts = [text(rng) for _ in range(250)]
    texts += [["x"] * n for n in (23, 24, 5000)] + [["a", "b", "c"] * 8, list("abcdefgh") * 3, list("abcdefghi") * 3, list("abcdefghi") * 3 + ["a"]]
    rows = [(i, " ".join(t), "r") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = {r["doc_id"]: r for r in periods.collapse_runs(table).collect()}
    assert set(found) == set(range(len(texts)))
    for i, words in enumerate(texts):
        want = plain_runs(words)
        assert [(r["start"], r["period"], r["length"]) for r in found[i]["runs"]] == want
        assert found[i]["collapsed"] == without_later_turns(words, want)


def test_texts_without_words_or_ids(spark):
    loop = "été \n" * 30
    rows = [(None, loop), (1, None), (1, ""), (2, " \t\n"), (3, loop), (3, loop), (4, "a b \x0b c")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r["doc_id"] or 0, r["collapsed"], len(r["runs"])) for r in periods.collapse_runs(table).collect()))
    once = "été"
    assert found == [(0, once, 1), (1, "", 0), (1, "", 0), (2, "", 0), (3, once, 1), (3, once, 1), (4, "a b c", 0)]
    assert periods.collapse_runs(table.limit(0)).count() == 0


def test_one_very_long_text(spark):
    rng = random.Random(4)
    part = [f"w{rng.randrange(10**6)}" for _ in range(90_000)]
    table = spark.createDataFrame([(1, " ".join(part * 3 + part[:7]))], "doc_id long, text string")
    found = periods.collapse_runs(table).first()
    assert [tuple(r) for r in found["runs"]] == [(0, 270_007, 90_000)]
    assert found["collapsed"] == " ".join(part)
