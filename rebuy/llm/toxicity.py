"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of single terms.  A factorization machine
also gives every term a short vector, and each pair of terms that occur in one
text adds the product of their vectors.  So an insult counts for more next to
the mention of a group, although neither pair was listed beforehand.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.common import map_batches

WORD = re.compile(r"[^\W_]+")
#: Hashed term slots, terms kept for the model, and vector length of a term.
SLOTS, KEPT, FACTORS = 1 << 20, 4096, 4
#: Labelled texts that the model is fitted on at most, taken in hash order.
SAMPLE = 16_000


def term_slots(text: str | None) -> np.ndarray:
    """Slots of the distinct terms of a text: its words and their four-letter beginnings.

    Beginnings let inflected forms share what is learned from one of them.
    """
    words = set(WORD.findall((text or "").lower()))
    terms = words | {"^" + w[:4] for w in words if len(w) > 4}
    return np.fromiter((zlib.crc32(t.encode("utf-8", "replace")) % SLOTS for t in terms), np.int32, len(terms))


@dataclass
class FactorizationMachine:
    """``slots`` (sorted) are the terms in use; the other arrays hold their weights and vectors."""

    slots: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def known(self, slots: np.ndarray) -> np.ndarray:
        """Positions in the model of those ``slots`` that it uses, each once."""
        if not len(self.slots) or not len(slots):
            return np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.slots, slots), len(self.slots) - 1)
        return np.unique(at[self.slots[at] == slots])

    def score(self, slots: np.ndarray) -> float:
        """Probability between 0 and 1 that a text with these term slots is toxic."""
        at = self.known(slots)
        v = self.vectors[at]
        margin = self.bias + self.weights[at].sum() + 0.5 * ((v.sum(0) ** 2).sum() - (v**2).sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -40, 40))))


def informative_terms(texts: list[np.ndarray], labels: np.ndarray, kept: int = KEPT) -> np.ndarray:
    """The ``kept`` slots whose share of texts differs most between the labels.

    Differences are measured in standard errors; terms of fewer than five texts
    are left out, so that chance words of long texts carry no weight.
    """
    counts = np.zeros((2, SLOTS))
    for slots, label in zip(texts, labels):
        counts[int(label), np.unique(slots)] += 1
    n = np.maximum(np.bincount(labels.astype(int), minlength=2), 1)[:, None]
    share = counts / n
    pooled = (counts.sum(0) + 1) / (n.sum() + 2)
    gap = np.abs(share[1] - share[0]) / np.sqrt(pooled * (1 - pooled) * (1 / n).sum())
    gap[counts.sum(0) < 5] = 0
    best = np.argsort(-gap, kind="stable")[:kept]
    return np.sort(best[gap[best] > 4])


def fit(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 25, rate: float = 0.05,
        decay: float = 1e-4, seed: int = 7) -> FactorizationMachine:
    """Fit by mini-batches of 256 with Adam on the logistic loss, in ``epochs`` turns, more for small tables.

    With labels of one kind only, or none, the model is a constant near that label.
    """
    labels = np.asarray(labels, np.float64)
    slots = informative_terms(texts, labels)
    rng = np.random.default_rng(seed)
    toxic = labels.sum()
    start = float(np.log((toxic + 0.5) / (len(labels) - toxic + 0.5)))
    model = FactorizationMachine(slots, start, np.zeros(len(slots)), rng.normal(0, 0.01, (len(slots), FACTORS)))
    if not len(slots):
        return model
    rows = [model.known(t) for t in texts]
    # One array of parameters: bias, then weight and vector of each term.
    params = [np.array([start]), model.weights, model.vectors]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(max(epochs, 400 * 256 // len(rows))):
        order = rng.permutation(len(rows))
        for lo in range(0, len(order), 256):
            batch = order[lo : lo + 256]
            x = np.zeros((len(batch), len(slots)))
            for i, r in enumerate(batch):
                x[i, rows[r]] = 1
            sums = x @ params[2]
            margin = params[0] + x @ params[1] + 0.5 * ((sums**2).sum(1) - x @ (params[2] ** 2).sum(1))
            error = (1 / (1 + np.exp(-np.clip(margin, -40, 40))) - labels[batch]) / len(batch)
            grads = [
                np.array([error.sum()]),
                x.T @ error + decay * params[1],
                x.T @ (error[:, None] * sums) - (x.T @ error)[:, None] * params[2] + decay * params[2],
            ]
            step += 1
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model.bias = float(params[0][0])
    return model


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorizationMachine:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are left out.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    )
    # At most ``sample`` rows of two numbers.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = map_batches(
        texts.select("toxic", "text"),
        lambda b: {"toxic": b["toxic"], "slots": [term_slots(t).tobytes() for t in b["text"]]},
        "toxic int, slots binary",
    ).collect()
    rows.sort(key=lambda r: (r["toxic"], bytes(r["slots"])))
    return fit([np.frombuffer(r["slots"], np.int32) for r in rows], np.array([r["toxic"] > 0 for r in rows], float))


def score(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and toxicity ``score`` of every document.

    The whole text counts.  Null and empty texts get the score of a text
    without known terms; repeated rows get equal scores; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        documents.select("doc_id", "text"),
        lambda b: {"doc_id": b["doc_id"], "score": [shared.value.score(term_slots(t)) for t in b["text"]]},
        "doc_id long, score double",
    )


def filtered(documents: DataFrame, model: FactorizationMachine, limit: float) -> DataFrame:
    """The rows of ``documents``, with all their columns, that score less than ``limit``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    at = documents.columns.index("text")

    def run(batches):
        for batch in batches:
            keep = [shared.value.score(term_slots(t.as_py())) < limit for t in batch.column(at)]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
