"""Score rows with published models: boosted trees and the review-sentiment model.

Published models are small artifacts (a depth-limited tree list, a capped
vocabulary).  Each is read once into the Spark driver, size-checked, and
shipped with the plan inside functions over Arrow batches.  Scoring a table of
any size is a narrow, shuffle-free projection.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy import schemas as S
from rebuy.functions.columns import has_review_text
from rebuy.functions.text import review_terms

DEFAULT_VERSION = "2023-w52"
NEUTRAL_SENTIMENT = 0.5
# Largest artifacts accepted by default when a model goes into a plan.
MAX_TREE_NODES = 50_000
MAX_VOCABULARY = 1_000_000


class ModelError(ValueError):
    """A published model version is missing or malformed."""


def _decisions(nodes: dict[int, dict], node_id: int | None, inputs: Iterable[str], tests: dict[tuple, int], depth: int = 0):
    """A tree as a leaf value or (number of a test, left part, right part); new tests are added to ``tests``.

    A walk that reaches no leaf value (a missing child, or a node with
    neither a split input nor a value) adds nothing to the margin.
    """
    node = nodes.get(node_id) if node_id is not None else None
    if depth > 64:
        raise ModelError("tree is deeper than 64 levels")
    if node is None or node["feature"] is None:
        value = None if node is None else node["leaf_value"]
        return 0.0 if value is None else float(value)
    if node["feature"] not in inputs:
        raise ModelError(f"tree splits on unknown input '{node['feature']}'")
    test = node["feature"], node["category"], node["threshold"], bool(node["default_left"])
    parts = [_decisions(nodes, node[child], inputs, tests, depth + 1) for child in ("left_child", "right_child")]
    return tests.setdefault(test, len(tests)), *parts


def load_trees(trees: DataFrame, version: str = DEFAULT_VERSION, max_nodes: int = MAX_TREE_NODES) -> dict[int, dict[int, dict]]:
    """Nodes of every tree of ``version``: tree id → node id → node fields.

    Trees are held by the Spark driver and become part of plans, so a model with
    more than ``max_nodes`` nodes is refused.
    """
    rows = (
        trees.filter(F.col("model_version") == F.lit(version))
        .select("tree_id", "node_id", "feature", "threshold", "category", "default_left",
                "left_child", "right_child", "leaf_value", "cover")
        .distinct()
        .limit(max_nodes + 1)
        .collect()
    )
    if not rows:
        raise ModelError(f"no trees published for model version {version}")
    if len(rows) > max_nodes:
        raise ModelError(f"model {version} has more than {max_nodes} nodes")
    by_tree: dict[int, dict[int, dict]] = {}
    for r in rows:
        by_tree.setdefault(r["tree_id"], {})[r["node_id"]] = r.asDict()
    return by_tree


def _parsed(by_tree: dict[int, dict[int, dict]], inputs: Iterable[str]):
    """The trees in order, the tests that they share, and two functions over Arrow batches.

    ``directions(rows)`` tells for each test which rows go left, and ``output(tree, goes_left)``
    the value that each row reaches.
    """
    tests: dict[tuple, int] = {}
    parts = [_decisions(by_tree[t], 0, inputs, tests) for t in sorted(by_tree)]
    names = sorted({name for name, *_ in tests})

    def directions(rows: pa.Array) -> list[np.ndarray]:
        values = dict(zip(names, rows.flatten()))
        coded = {n: x.dictionary_encode() for n, x in values.items() if pa.types.is_string(x.type)}
        goes_left = []
        for name, category, threshold, nulls_left in tests:
            x = values[name]
            if pa.types.is_null(x.type) or category is None and threshold is None:
                left = np.zeros(len(x), bool)
            elif category is None:
                left = pc.less_equal(x.cast(pa.float64(), safe=False), threshold).fill_null(False).to_numpy(zero_copy_only=False)
            elif name in coded:
                left = coded[name].indices.fill_null(-1).to_numpy() == coded[name].dictionary.index(category).as_py()
                left &= x.is_valid().to_numpy(zero_copy_only=False)
            else:
                left = pc.equal(x, pa.scalar(category).cast(x.type)).fill_null(False).to_numpy(zero_copy_only=False)
            goes_left.append(left | x.is_null().to_numpy(zero_copy_only=False) if nulls_left else left)
        return goes_left

    def output(part, goes_left: list[np.ndarray]):
        return part if isinstance(part, float) else np.where(goes_left[part[0]], output(part[1], goes_left), output(part[2], goes_left))

    return parts, tests, names, directions, output


def booster_margin(trees: DataFrame, version: str = DEFAULT_VERSION, inputs: dict[str, Column] | None = None) -> Column:
    """Sum over the version's trees of the reached leaf value (log-odds).

    A numeric split sends a value at or below the threshold left; a
    categorical split sends an equal value left; a null input follows
    ``default_left``.  ``inputs`` maps model-input names to columns (default:
    the columns of the same names).
    """
    inputs = inputs or {n: F.col(n) for n in S.MODEL_INPUTS}
    parts, _, names, directions, output = _parsed(load_trees(trees, version), inputs)
    if not names:
        return F.lit(float(sum(parts)))

    # Whole batches go through each tree: as one expression, the trees are too large to be compiled to machine code.
    @F.arrow_udf("double")
    def margins(rows: pa.Array) -> pa.Array:
        goes_left, total = directions(rows), np.zeros(len(rows))
        for part in parts:
            total += output(part, goes_left)
        return pa.array(total)

    return margins(F.struct(*[inputs[n].alias(n) for n in names]))


def swapped_margins(trees: DataFrame, swapped: list[str], donor: Column, version: str = DEFAULT_VERSION) -> Column:
    """An array with the row's ``booster_margin`` for each of ``swapped``, when only that input comes from struct ``donor``.

    Trees that don't read the input are walked once for all, and their outputs are added
    in the same order, so equal inputs have equal margins.
    """
    parts, tests, names, directions, output = _parsed(load_trees(trees, version), S.MODEL_INPUTS)
    if not names:
        return F.array(*[F.lit(float(sum(parts)))] * len(swapped))
    read = [name for name, *_ in tests]

    def inputs_of(part) -> set[str]:
        return set() if isinstance(part, float) else {read[part[0]]} | inputs_of(part[1]) | inputs_of(part[2])

    reads = [inputs_of(part) for part in parts]

    @F.arrow_udf("array<double>")
    def margins(rows: pa.Array, donors: pa.Array) -> pa.Array:
        own, other = directions(rows), directions(donors)
        outputs = [output(part, own) for part in parts]
        found = np.zeros((len(rows), len(swapped)))
        for i, name in enumerate(swapped):
            mixed, total = [b if n == name else a for n, a, b in zip(read, own, other)], np.zeros(len(rows))
            for part, same, names_read in zip(parts, outputs, reads):
                total += output(part, mixed) if name in names_read else same
            found[:, i] = total
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(swapped), found.ravel())

    # Inputs that are not swapped are the row's own on both sides.
    return margins(F.struct(*[F.col(n) for n in names]), F.struct(*[(donor[n] if n in swapped else F.col(n)).alias(n) for n in names]))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def model_inputs(features: DataFrame) -> DataFrame:
    """Features with the late flag as 0 or 1, the form the models read."""
    return features.withColumn("is_late_delivery", F.col("is_late_delivery").cast("bigint"))


def score_with_booster(rows: DataFrame, trees: DataFrame, version: str = DEFAULT_VERSION) -> DataFrame:
    """Add ``margin`` and ``propensity`` = sigmoid(margin) to rows holding the 13 model inputs."""
    m = booster_margin(trees, version)
    return rows.withColumn("margin", m).withColumn("propensity", sigmoid(F.col("margin")))


class SentimentModel:
    """A sentiment model: vocabulary with idf and weight per term, plus an intercept.

    ``terms`` is a DataFrame ``(term, idf, weight)`` with one null-term row
    holding the intercept in ``weight``.  Every task holds the vocabulary, so one
    with more than ``max_terms`` terms is refused.
    """

    def __init__(self, terms: DataFrame, max_terms: int = MAX_VOCABULARY):
        rows = terms.select("term", "idf", "weight").distinct().limit(max_terms + 2).collect()
        if len(rows) > max_terms + 1:
            raise ModelError(f"sentiment vocabulary has more than {max_terms} terms")
        intercepts = [r["weight"] for r in rows if r["term"] is None]
        # A term without an idf cannot be weighted; it is treated as unknown.
        vocab = sorted((r for r in rows if r["term"] is not None and r["idf"] is not None and r["weight"] is not None),
                       key=lambda r: r["term"])
        if len(intercepts) != 1:
            raise ModelError(f"sentiment model needs exactly one intercept row, found {len(intercepts)}")
        if len({r["term"] for r in vocab}) != len(vocab):
            raise ModelError("sentiment model lists a term twice with different values")
        self.intercept = float(intercepts[0])
        self.vocabulary = [r["term"] for r in vocab]
        self.idf = [float(r["idf"]) for r in vocab]
        self.weight = [float(r["weight"]) for r in vocab]

    @classmethod
    def published(cls, table: DataFrame, version: str = DEFAULT_VERSION) -> "SentimentModel":
        t = table.filter(F.col("model_version") == F.lit(version))
        return cls(t)

    def score(self, df: DataFrame, text_col: str = "review_text", out_col: str = "review_sentiment") -> DataFrame:
        """Add P(positive) of ``text_col``; exactly 0.5 for text of 3 characters or fewer.

        Terms come from JVM tokenising; the vocabulary lookup, TF-IDF and
        logistic run in an Arrow-batched function whose cost is linear in the
        text (a hash lookup per term), independent of the vocabulary size.
        The work is row-local: no shuffle, and streams are scored the same way.
        """
        usable = has_review_text(F.col(text_col))
        terms = F.when(usable, review_terms(text_col)).otherwise(F.array().cast("array<string>"))
        logit = self._lookup_logit()(terms) if self.vocabulary else F.lit(self.intercept)
        return df.withColumn(out_col, F.when(usable, sigmoid(logit)).otherwise(F.lit(NEUTRAL_SENTIMENT)))

    def _lookup_logit(self):
        terms, idf, weight, intercept = self.vocabulary, np.array(self.idf), np.array(self.weight), self.intercept

        @F.pandas_udf("double")
        def logit(batch: pd.Series) -> pd.Series:
            n = len(batch)
            lists = [x for x in batch if len(x)]
            found = pd.Index(terms).get_indexer(np.concatenate(lists)) if lists else np.empty(0, int)
            row = np.repeat(np.arange(n), [len(x) for x in batch])
            # One number for each known term of a row, with how often it occurs.
            known, times = np.unique(row[found >= 0] * len(terms) + found[found >= 0], return_counts=True)
            row, term = np.divmod(known, len(terms))
            raw = times * idf[term]
            length = np.sqrt(np.bincount(row, raw**2, n))
            return pd.Series(intercept + np.bincount(row, raw * weight[term], n) / np.where(length > 0, length, 1))

        return logit


def score_published(features: DataFrame, trees: DataFrame, terms: DataFrame, version: str = DEFAULT_VERSION) -> DataFrame:
    """Feature rows with ``review_sentiment``, ``margin`` and ``propensity`` from version ``version``."""
    sentiment = SentimentModel.published(terms, version)
    return score_with_booster(model_inputs(sentiment.score(features)), trees, version)
