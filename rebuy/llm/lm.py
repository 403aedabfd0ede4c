"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

Words fall into classes: each frequent word is a class of its own, rare and
unseen words share classes by their endings.  The log-bilinear model predicts a
word's class from the two words before it; within a class, smoothed counts over
the whole training corpus give the word.  Class scores are bilinear, so batched
matrix products turn the trained model into tables of normalised
log-probabilities, and scoring a text takes a few look-ups per word.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.common import frequent_level, persisted

#: The token that ends every text; no word is empty.
END = b""
#: Frequent words with a class of their own, classes of the others, and length of a class's vector.
FREQUENT, ENDINGS, WIDTH = 512, 64, 16
#: Words whose counts every task holds, at most; counts of the others are joined.
HELD = 200_000
#: Noise classes drawn for each batch of words.
NOISE, BATCH = 32, 4096


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, and the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def ending(word: bytes) -> int:
    """The shared class of a word without one of its own."""
    return zlib.crc32(word[-2:]) % ENDINGS


def text_batches(batches, size: int = 500):
    """The first column and the second of a few rows at a time, as lists."""
    for batch in batches:
        for lo in range(0, batch.num_rows, size):
            yield [c.to_pylist() for c in batch.slice(lo, size).columns]


def word_counts(documents: DataFrame) -> DataFrame:
    """``word``, its shared class ``ending`` and its count ``n`` over all texts, summed in each task first."""

    def run(batches):
        found: Counter = Counter()

        def out():
            words = list(found)
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array(map(ending, words), pa.int32()), pa.array(found.values(), pa.int64())],
                names=["word", "ending", "n"],
            )

        for _, texts in text_batches(batches):
            for text in texts:
                found.update(tokens(text))
            if len(found) > 500_000:
                yield out()
                found.clear()
        yield out()

    return (
        documents.select("doc_id", "text").mapInArrow(run, "word binary, ending int, n long")
        .groupBy("word", "ending").agg(F.sum("n").alias("n"))
    )


@dataclass
class LogBilinear:
    """Vectors of context and target classes, a matrix for each of two positions, and a bias per class."""

    context: np.ndarray
    target: np.ndarray
    near: np.ndarray
    far: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, shares: np.ndarray, width: int = WIDTH, seed: int = 11) -> LogBilinear:
        """Before training: every class as likely as its share of the corpus, whatever the context."""
        rng, n = np.random.default_rng(seed), len(shares)
        return cls(rng.normal(0, 0.3, (n, width)), rng.normal(0, 0.1, (n, width)),
                   np.eye(width), 0.5 * np.eye(width), np.log(shares))

    def arrays(self) -> list[np.ndarray]:
        return [self.context, self.target, self.near, self.far, self.bias]

    def log_probabilities(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tables ``near[w1, t]``, ``far[w2, t]`` and ``total[w2, w1]`` of natural logarithms.

        The probability of class t after w2 and w1 is exp(near + far - total); over t they add up to 1.
        """
        near = self.context @ self.near @ self.target.T + self.bias
        far = self.context @ self.far @ self.target.T
        top = near.max(1)
        scaled = np.exp(near - top[:, None])
        high = far.max(1)
        total = np.log(np.exp(far - high[:, None]) @ scaled.T) + high[:, None] + top[None, :]
        return near, far, total


def spread(at: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum of the ``rows`` of each index."""
    order = np.argsort(at, kind="stable")
    found, first = np.unique(at[order], return_index=True)
    out = np.zeros((n, rows.shape[1]))
    out[found] = np.add.reduceat(rows[order], first)
    return out


class Trainer:
    """Noise-contrastive steps: tell each true class from classes drawn by their share of the corpus."""

    def __init__(self, model: LogBilinear, shares: np.ndarray, seed: int, rate: float = 0.1):
        self.model, self.rate, self.rng = model, rate, np.random.default_rng(seed)
        self.log_noise, self.steps = np.log(shares * NOISE), np.cumsum(shares)
        self.seen = [np.full_like(a, 1e-3) for a in model.arrays()]

    def step(self, far: np.ndarray, near: np.ndarray, target: np.ndarray) -> None:
        m = self.model
        noise = np.minimum(np.searchsorted(self.steps, self.rng.random(NOISE)), len(self.steps) - 1)
        x1, x2 = m.context[near], m.context[far]
        query = x1 @ m.near + x2 @ m.far
        true, false = m.target[target], m.target[noise]
        margin = np.einsum("ij,ij->i", query, true) + m.bias[target] - self.log_noise[target]
        others = query @ false.T + (m.bias - self.log_noise)[noise]
        # Gradients of the logistic loss with respect to the scores, averaged over the batch.
        miss = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - 1) / len(target)
        taken = 1 / (1 + np.exp(-np.clip(others, -30, 30))) / len(target)
        back = miss[:, None] * true + taken @ false
        n = len(m.bias)
        grads = [
            spread(near, back @ m.near.T, n) + spread(far, back @ m.far.T, n),
            spread(target, miss[:, None] * query, n) + spread(noise, taken.T @ query, n),
            x1.T @ back, x2.T @ back,
            np.bincount(target, miss, n) + np.bincount(noise, taken.sum(0), n),
        ]
        for a, g, seen in zip(m.arrays(), grads, self.seen):
            seen += g * g
            a -= self.rate * g / np.sqrt(seen)


@dataclass
class LanguageModel:
    """What scoring needs; ``held`` maps frequent words to their row in ``classes`` and ``log_counts``."""

    counts: DataFrame
    n_tokens: int
    n_words: int
    held: dict[bytes, int]
    classes: np.ndarray
    log_counts: np.ndarray
    log_sizes: np.ndarray
    shares: np.ndarray
    tables: tuple = field(default=())

    def codes(self, words: list[bytes]) -> np.ndarray:
        """Rows of the held words, else -1 minus the shared class."""
        get = self.held.get
        return np.array([-1 - ending(w) if (i := get(w)) is None else i for w in words], np.int32)

    def class_of(self, codes: np.ndarray) -> np.ndarray:
        return np.where(codes >= 0, self.classes[np.maximum(codes, 0)], FREQUENT - 1 - codes)


def count_corpus(training: DataFrame) -> LanguageModel:
    """Corpus statistics over all training texts."""
    counts = persisted(word_counts(training))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    held_words = counts.where(frequent_level(counts, HELD) | (F.col("word") == F.lit(END)))
    top = sorted(held_words.collect(), key=lambda r: (bytes(r["word"]) != END, -r["n"], bytes(r["word"])))
    held = {bytes(r["word"]): i for i, r in enumerate(top)}
    n = np.array([r["n"] for r in top], np.float64)
    classes = np.array([i if i < FREQUENT else FREQUENT + r["ending"] for i, r in enumerate(top)] or [0], np.int32)
    # A shared class holds its words' counts plus one each, and one more for any unseen word.
    rare = {r["ending"]: r["s"] for r in counts.groupBy("ending").agg(F.sum(F.col("n") + 1).alias("s")).collect()}
    for r in top[:FREQUENT]:
        rare[r["ending"]] -= r["n"] + 1
    sizes = np.array([rare.get(k, 0) + 1 for k in range(ENDINGS)], np.float64)
    weights = np.concatenate([np.pad(n[:FREQUENT], (0, FREQUENT - len(n[:FREQUENT]))) + 1e-3, sizes])
    return LanguageModel(counts, total[0], total[1], held, classes, np.log10(np.append(n, 0)[: max(len(n), 1)] + 1),
                         np.log10(sizes), weights / weights.sum())


def contexts(model: LanguageModel, texts: list[str | None]):
    """All tokens, their codes and classes, the classes one and two before, and where texts begin."""
    split = [tokens(t) for t in texts]
    starts = np.cumsum([0, *map(len, split)])
    words = list(chain.from_iterable(split))
    codes = model.codes(words)
    classes = model.class_of(codes)
    near = np.concatenate([[0], classes[:-1]])
    far = np.concatenate([[0], near[:-1]])
    # Each text follows an end, which is class 0, as do all before it.
    near[starts[:-1]] = 0
    far[starts[:-1]] = 0
    return words, codes, classes, near, far, starts


def train(training: DataFrame, model: LanguageModel) -> LogBilinear:
    """Fit on all training texts: every task trains on its share, and the results are averaged.

    A short first turn over every 16th document gives all tasks a common start.
    """
    found = LogBilinear.start(model.shares)
    spark = training.sparkSession
    shared = spark.sparkContext.broadcast(model_without_counts(model))
    for every in (16, 1):
        begin = spark.sparkContext.broadcast(found)

        def run(batches):
            known, own = shared.value, LogBilinear(*[a.astype(np.float32) for a in begin.value.arrays()])
            trainer, n = Trainer(own, known.shares.astype(np.float32), seed=5), 0
            for _, texts in text_batches(batches):
                _, _, classes, near, far, _ = contexts(known, texts)
                order = trainer.rng.permutation(len(classes))
                for lo in range(0, len(order), BATCH):
                    at = order[lo : lo + BATCH]
                    trainer.step(far[at], near[at], classes[at])
                n += len(classes)
            if n:
                yield summed([(n, np.concatenate([a.ravel() for a in own.arrays()]).astype(np.float64) * n)])

        def merge(batches):
            rows = [(n, np.frombuffer(a)) for b in batches for n, a in zip(*(c.to_pylist() for c in b.columns))]
            if rows:
                yield summed(rows)

        part = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0) if every > 1 else training
        # Up to 64 rows of one model's size come back.
        kind = "n long, parameters binary"
        rows = part.select("doc_id", "text").mapInArrow(run, kind).repartition(64).mapInArrow(merge, kind).collect()
        if rows:
            mean = sum(np.frombuffer(r["parameters"]) for r in rows) / sum(r["n"] for r in rows)
            parts = np.split(mean, np.cumsum([a.size for a in found.arrays()])[:-1])
            found = LogBilinear(*[p.reshape(a.shape) for p, a in zip(parts, found.arrays())])
    return found


def summed(rows: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    """One row: the sum of weights and of weighted parameters."""
    return pa.RecordBatch.from_arrays(
        [pa.array([sum(n for n, _ in rows)], pa.int64()), pa.array([sum(a for _, a in rows).tobytes()], pa.binary())],
        names=["n", "parameters"],
    )


def model_without_counts(model: LanguageModel) -> LanguageModel:
    """The part of a model that tasks can hold."""
    return LanguageModel(**{**model.__dict__, "counts": None})


def fit(training: DataFrame) -> LanguageModel:
    """Count the corpus and train on ``doc_id`` and ``text`` of all rows.

    Null and empty texts are an end alone.  Without any row, every word is unseen.
    """
    model = count_corpus(training)
    model.tables = train(training, model).log_probabilities()
    return model


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``log_counts`` and ``score`` of every whole text.

    ``n_known`` counts tokens seen in training, ``log_counts`` adds up log10(count + 1),
    and ``score`` is the log10 probability of the text.  A null or empty text is
    an end alone; rows with equal ids are scored each on its own.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model_without_counts(model))

    def run(batches):
        known = shared.value
        near_table, far_table, total = known.tables
        row = 0
        for docs, texts in text_batches(batches):
            words, codes, classes, near, far, starts = contexts(known, texts)
            log10 = (near_table[near, classes] + far_table[far, classes] - total[far, near]) / np.log(10)
            held = codes >= 0
            counts = np.where(held, known.log_counts[np.maximum(codes, 0)], 0)
            inside = np.where(classes >= FREQUENT, counts - known.log_sizes[np.maximum(classes - FREQUENT, 0)], 0)
            counted, logs, scores = (np.add.reduceat(x, starts[:-1]) for x in (held.astype(np.int64), counts, log10 + inside))
            rare = pa.array([words[i] for i in np.flatnonzero(~held)], pa.binary())
            ends = np.append(0, np.cumsum(np.diff(starts) - counted)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(range(row, row + len(docs)), pa.int64()), pa.array(docs, pa.int64()), pa.array(np.diff(starts)),
                pa.array(counted), pa.array(logs), pa.array(scores),
                pa.ListArray.from_arrays(pa.array(ends), rare),
            ], names=["row", "doc_id", "n_tokens", "n_known", "log_counts", "score", "rare"])
            row += len(docs)

    kind = "row long, doc_id long, n_tokens long, n_known long, log_counts double, score double, rare array<binary>"
    found = persisted(documents.select("doc_id", "text").mapInArrow(run, kind).withColumn("part", F.spark_partition_id()))
    # Frequent words are done; the others meet their counts in a join, where no word is frequent.
    rest = (
        found.select("part", "row", F.explode("rare").alias("word"))
        .join(model.counts.select("word", "n"), "word")
        .groupBy("part", "row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("add"))
    )
    return found.drop("rare").join(rest, ["part", "row"], "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("log_counts") + F.coalesce("add", F.lit(0.0))).alias("log_counts"),
        (F.col("score") + F.coalesce("add", F.lit(0.0))).alias("score"),
    )
