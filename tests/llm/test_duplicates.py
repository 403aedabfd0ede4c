"""Shared passages and similar documents on made-up texts, against brute force."""

from __future__ import annotations

import random

import pytest

from rebuy.llm import jaccard, line_dedup


def sentence(rng: random.Random, words: int = 9) -> str:
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(words)).capitalize() + "."


def test_shared_passages_keep_their_first_place_only(spark):
    rng = random.Random(4)
    passage = "\n" + " ".join(sentence(rng) for _ in range(8)) + "\n"
    own = [[sentence(rng) for _ in range(12)] for _ in range(40)]
    texts = []
    for i, s in enumerate(own):
        middle = passage if i % 4 == 0 else " "
        texts.append(" ".join(s[:6]) + middle + " ".join(s[6:]) + ("\nAll rights reserved." if i % 2 else ""))
    odd = {100: None, 101: "", 102: texts[1], 103: "\n\n", 104: "one two\n" * 50, 105: "no end"}
    rows = [(i, t, "x", "y", 1) for i, t in [*enumerate(texts), *odd.items(), (105, "no end")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string, at string, removed_words int")
    found = {r["doc_id"]: r for r in line_dedup.remove_shared_passages(docs).collect()}
    assert len(found) == len(texts) + len(odd)
    for i, t in enumerate(texts):
        clean = i % 4 != 0 or i == 0
        assert found[i]["text"] == (t if clean else t.replace(passage[1:], "")), i
        assert (found[i]["removed_words"] == 0) == clean
    assert found[100]["text"] is None and found[102]["text"] == "" and found[102]["removed_words"] > 90
    assert all(found[k]["text"] == odd[k] for k in (101, 103, 104, 105)) and found[105]["hash"] == "x"
    assert line_dedup.remove_shared_passages(docs.limit(0)).count() == 0


def test_a_passage_inside_lines_is_cut_at_most_places(spark):
    rng = random.Random(5)
    passage = " ".join(sentence(rng) for _ in range(12))
    texts = [f"{sentence(rng)} {sentence(rng)} {passage} {sentence(rng)} {sentence(rng)}" for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_shared_passages(docs).collect()}
    for i, t in enumerate(texts):
        own = [s for s in t.split(". ") if s not in passage]
        assert all(s.strip(".") in found[i] for s in own)
        assert i == 0 or len(found[i]) < 0.75 * len(t)


def without_shared_windows(texts: list[str], size: int) -> list[str]:
    """Each text without the words of windows that an earlier one has, found by comparing all windows."""
    seen, out = set(), []
    for text in texts:
        words = text.split()
        windows = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        gone = {k for i, w in enumerate(windows) if w in seen for k in range(i, i + size)}
        seen.update(windows)
        out.append(" ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def test_passages_are_cut_to_the_word_wherever_they_begin(spark):
    rng = random.Random(6)

    def run(n: int) -> str:
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))

    long, short, exact = run(52), f"{run(26)}. {run(26)}.", run(30)
    texts = [f"{run(rng.randrange(40))} {p} {run(rng.randrange(40))}" for p in (long, short, exact, exact[:-6], "") for _ in range(6)]
    texts += [long.replace(" ", "\n"), f" \t{exact}", f"{run(5)} {exact} {exact} {long}\n", "x " * 200, "x " * 90 + exact, " \n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in line_dedup.remove_shared_passages(docs).collect()}
    want = without_shared_windows(texts, 30)
    assert sum(len(t.split()) for t in want) < sum(len(t.split()) for t in texts) - 900
    for i, t in enumerate(texts):
        assert " ".join(found[i]["text"].split()) == want[i], i
        assert found[i]["removed_words"] == len(t.split()) - len(want[i].split())
        assert found[i]["removed_words"] or found[i]["text"] == t


def brute_force(texts: list[str | None], n: int, percent: int) -> list[int]:
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((group[a], group[b]))
                group = [x if g == y else g for g in group]
    return group


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, n, percent):
    rng, texts = random.Random(n), []
    base = [f"w{rng.randrange(900)}" for _ in range(300)]
    for i in range(130):
        words = list(base) if i % 2 else [f"v{rng.randrange(900)}" for _ in range(rng.choice([3, 30, 200]))]
        for _ in range(rng.randrange(0, 22)):
            words[rng.randrange(len(words))] = f"u{rng.randrange(10**6)}"
        texts.append(" ".join(words[: rng.choice([len(words), len(words) - 10])] or ["x"]))
    texts += [None, "", " \n", "One", "one", "one two", "one two one two one two one two", texts[3].upper(), texts[3], "w1 " * 9000]
    rows = [(i, t, "a", 1.0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, size double")
    found = {r["doc_id"]: r["component_id"] for r in jaccard.similar_groups(docs, jaccard.Rule(n, percent)).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts, n, percent)


def test_no_documents_no_groups(spark):
    assert jaccard.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_never_bound_an_overlap_too_low():
    rng = random.Random(9)
    for _ in range(200):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(1, 900))]
        a, b = jaccard.shingles(" ".join(words), 2), jaccard.shingles(" ".join(words[len(words) // 5 :] + ["z", "y"]), 2)
        shared = len(set(a.tolist()) & set(b.tolist()))
        assert shared <= jaccard.overlap_bound(jaccard.signature(a), jaccard.signature(b), len(a), len(b))
