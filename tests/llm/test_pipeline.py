"""The corpus pipeline from documents to sequences on made-up texts."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)

    def text(n):
        return " ".join(f"w{rng.randrange(4000)}{'.' if k % 9 == 8 else ''}" for k in range(n))

    # "grub" stands for an insult.
    texts = [text(120) + (" grub grub" if i % 5 == 0 else "") for i in range(300)]
    passage = "\n" + text(90) + ".\n"
    clean = [i for i in range(300) if i % 5]
    shared, copied = clean[10:14], clean[20:22]
    for i in shared:
        texts[i] += passage + text(20)
    words = texts[copied[0]].replace(".", "").split()
    texts[copied[0]], texts[copied[1]] = " ".join(words), " ".join([*words[:60], "other", *words[61:]])
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)] + [(900, None, None, None, None), (901, "", "en", "s", 0)]
    root = str(tmp_path)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    kept, left = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, root).cache()
        assert kept.columns == docs.columns
        left.append({r["doc_id"]: r for r in kept.collect()})
    assert set(left[0]) == set(left[1]) == {*clean, 900, 901}
    assert [passage.strip() in left[1][i]["text"] for i in shared] == [True, False, False, False]
    assert all(r["n_chars"] == len(r["text"]) for r in left[1].values() if r["text"])
    assert set(left[1]) - set(left[2]) == {copied[1]}
    packed = corpus_pipeline.run(spark, root)
    assert {r["doc_id"] for r in packed.collect()} == set(left[2])
    none = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, root).count() == 0


def test_null_ids_stay_and_repeated_rows_stay_once(spark, tmp_path):
    a, b, c = (" ".join(f"{x}{k}" for k in range(200)) for x in "abc")
    near = a.replace("a100 ", "other ")
    rows = [(None, a), (None, b), (9, near), (7, c), (7, c), (7, c), (8, None), (8, None), (8, ""), (None, None), (6, " "), (6, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    want = [(None, a), (None, b), (7, c), (8, None), (8, ""), (None, None), (6, " ")]
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, want))
    assert corpus_pipeline.pack_sequences(spark, kept, str(tmp_path)).where("doc_id = 7").count() == 1


def test_a_column_named_like_the_count_of_removed_words_stays(spark):
    text = " ".join(f"w{k}" for k in range(80))
    docs = spark.createDataFrame([(1, text, 1, "a"), (2, f"{text} and more {text[::-1]}", 1, "b")], "doc_id long, text string, n_chars long, removed_words string")
    left = corpus_pipeline.drop_shared_passages(spark, docs, "")
    assert sorted((r["doc_id"], r["removed_words"], len(r["text"]) < 500) for r in left.collect()) == [(1, "a", True), (2, "b", True)]
