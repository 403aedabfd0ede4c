"""Encoding against a public encoder, exact round trips, and packing against one-by-one best fit."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rebuy.llm import bpe, packing

# Made-up texts with white space, marks, scripts and repeats that are hard to split.
TEXTS = [
    None, "", " ", "a", "It's  the\n\n end. ", "x \n y", "\n \nz", "tab\t tab  ", "I'll we've 's", "ééé über Straße",
    "漢字かな 한국어", "👩‍👩‍👧 emoji", "1234 5678", "!!! ??? ...", "a" * 5000, " " * 700 + "end", "<|endoftext|> text",
    "the the the the", "word " * 3000, " no break line",
]


@pytest.fixture(scope="module")
def reference():
    import tiktoken

    pairs = bpe.vocabulary()
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})


def test_texts_are_encoded_like_the_public_encoder(reference):
    for text in TEXTS:
        ids = bpe.vocabulary().encode(text or "")
        assert ids == reference.encode_ordinary(text or "")
        assert bpe.vocabulary().decode(ids) == (text or "").encode()


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab the's\n\t .,1é漢  ")), max_size=60))
def test_any_text_is_encoded_like_the_public_encoder(text):
    import tiktoken

    pairs = bpe.vocabulary()
    own = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    assert pairs.encode(text) == own.encode_ordinary(text)


@settings(max_examples=150, deadline=None)
@given(st.binary(max_size=60), st.binary(max_size=20), st.integers(0, 60), st.integers(0, 20))
def test_appends_and_edits_equal_a_fresh_encoding(data, more, start, width):
    pairs = bpe.vocabulary()

    def merged(text):
        return [pairs.ranks[p] for p in pairs.merged(text)]

    text = (b"the information about " + data) * 4
    state = bpe.Prefixes(pairs, text)
    assert state.ids() == merged(text)
    state.append(more)
    assert state.ids() == merged(text + more)
    state.replace(start, start + width, more)
    text += more
    text = text[:start] + more + text[start + width :]
    assert state.data == text and state.ids() == merged(text)
    assert state.ids(10) == merged(text[:10])


def test_tables_are_encoded_and_decoded(spark, reference):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    found = {r["doc_id"]: r for r in bpe.decode(bpe.encode(docs)).collect()}
    for i, text in enumerate(TEXTS):
        assert found[i]["ids"] == reference.encode_ordinary(text or "")
        assert bytes(found[i]["decoded"]) == (text or "").encode()
    assert bpe.decode(bpe.encode(docs.limit(0))).count() == 0


def one_by_one(sizes: list[int], capacity: int) -> int:
    """Sequences that best fit needs when it places one document at a time."""
    gaps: list[int] = []
    for s in sorted(sizes, reverse=True):
        fitting = [g for g in gaps if g >= s]
        if fitting:
            gaps.remove(min(fitting))
            gaps.append(min(fitting) - s)
        else:
            gaps.append(capacity - s)
    return len(gaps)


def assert_packed(rows, capacity: int) -> int:
    """Every sequence is filled from 0 without gaps or overlaps; returns how many there are."""
    by = defaultdict(list)
    for r in rows:
        by[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans in by.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by)


def test_bulk_best_fit_needs_as_many_sequences_as_one_by_one(spark):
    rng = random.Random(3)
    for capacity, n, top in ((10, 40, 10), (64, 300, 64), (64, 500, 9), (100, 200, 40)):
        sizes = [rng.randint(1, top) for _ in range(n)] + [top] * 5
        items = spark.createDataFrame([(i, 0, s, "k") for i, s in enumerate(sizes)], "doc_id long, piece int, length long, `a b` string")
        rows = packing.pack(items.repartition(3), capacity).collect()
        assert sorted(r["length"] for r in rows) == sorted(sizes) and rows[0]["a b"] == "k"
        assert assert_packed(rows, capacity) == one_by_one(sizes, capacity)


def test_packing_handles_empty_tables_repeated_rows_and_wrong_lengths(spark):
    kind = "doc_id long, piece int, length long"
    assert packing.pack(spark.createDataFrame([], kind), 8).count() == 0
    rows = packing.pack(spark.createDataFrame([(1, 0, 3)] * 5 + [(None, None, 8)], kind), 8).collect()
    assert len(rows) == 6 and assert_packed(rows, 8) == 4
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        packing.pack(spark.createDataFrame([(1, 0, 9)], kind), 8)


def test_documents_are_cut_into_pieces_that_join_again(spark):
    import numpy as np
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = packing.pieces(docs, capacity=64).collect()
    by = defaultdict(list)
    for r in rows:
        by[r["doc_id"]].append(r)
    assert len(by) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own, at = sorted(by[i], key=lambda r: r["piece"]), 0
        assert Counter(r["length"] for r in own[1:]) in ({}, {64: len(own) - 1})
        for k, r in enumerate(own):
            assert (r["piece"], r["start"]) == (k, at)
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
