"""Exact per-input attributions (tree Shapley values) for published boosted trees.

For one tree, v(S) follows the row's branch at splits on inputs in S and
takes the cover-weighted mean of both children at any other split.  The
Shapley value of input i is the weighted mean of v(S ∪ {i}) − v(S) over
subsets S of the tree's other inputs.

A leaf counts in v(S) by a product with one factor for each input on its path:
whether the row takes the path at all splits on that input (a), for an input in S,
or else the share of training rows that do (z).  So a leaf of value u adds

    u · (a_i − z_i) · ∫ Π_{j≠i} (t·a_j + (1−t)·z_j) dt    over 0 ≤ t ≤ 1

to input i.  The integrand is a polynomial of lower degree than the path has inputs, which
Gauss-Legendre quadrature integrates exactly with half as many points.  The cost
grows with the number of leaves and the square of the depth, not with the number of subsets.
Rows are explained in Arrow batches, without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy import schemas as S
from rebuy.operators.published import DEFAULT_VERSION, load_trees

#: A leaf's value, and for each input on its path (by position) the share of rows that take it and the sides taken.
Leaf = tuple[float, dict[int, tuple[float, list[tuple[tuple, bool]]]]]


def leaves(nodes: dict[int, dict], inputs: list[str]) -> list[Leaf]:
    """The leaves of a tree; a missing child is a leaf that adds nothing."""
    def cover(n: int | None) -> float:
        return float((nodes.get(n) or {}).get("cover") or 0.0)

    found, todo = [], [(0, {})]
    while todo:
        n, path = todo.pop()
        node = nodes.get(n)
        if node is None or node["feature"] is None:
            found.append((float((node or {}).get("leaf_value") or 0.0), path))
            continue
        left, right = node["left_child"], node["right_child"]
        total = cover(left) + cover(right)
        i = inputs.index(node["feature"])
        split = (i, node["category"], node["threshold"], bool(node["default_left"]))
        share, sides = path.get(i, (1.0, []))
        for child, goes_left in ((left, True), (right, False)):
            part = cover(child) / total if total > 0 else 0.5
            todo.append((child, path | {i: (share * part, [*sides, (split, goes_left)])}))
    return found


def goes_left(split: tuple, columns: list[np.ndarray], missing: list[np.ndarray]) -> np.ndarray:
    """Which rows go left: an equal category, or a value at or below the threshold; nulls by default."""
    i, category, threshold, default = split
    if category is not None:
        left = columns[i] == category
    else:
        left = columns[i] <= threshold if threshold is not None else np.zeros(len(missing[i]), bool)
    return np.where(missing[i], default, left).astype(bool)


def attribute(found: list[Leaf], columns: list[np.ndarray], missing: list[np.ndarray]) -> np.ndarray:
    """Attributions of all rows (an input in each column), summed over the leaves of all trees."""
    out = np.zeros((len(columns), len(missing[0])))
    sides = {}
    for value, path in found:
        if not value or not path:
            continue
        for split, _ in (s for _, taken in path.values() for s in taken):
            if split not in sides:
                sides[split] = goes_left(split, columns, missing)
        takes = np.array([np.all([sides[split] == left for split, left in taken], axis=0) for _, taken in path.values()], float)
        share = np.array([z for z, _ in path.values()])[:, None]
        points, weights = np.polynomial.legendre.leggauss((len(path) + 1) // 2)
        t = (points[:, None, None] + 1) / 2
        factors = t * takes + (1 - t) * share
        # The product of all factors but one is that of those before it and those after it.
        one = np.ones_like(factors[:, :1])
        before = np.concatenate([one, factors[:, :-1]], axis=1).cumprod(1)
        after = np.concatenate([one, factors[:, :0:-1]], axis=1).cumprod(1)[:, ::-1]
        out[list(path)] += value * (takes - share) * np.einsum("k,kin->in", weights / 2, before * after)
    return out.T


class TreeExplainer:
    """Attributions of a published model version over the 13 model inputs."""

    def __init__(self, trees: DataFrame, version: str = DEFAULT_VERSION, inputs: list[str] | None = None):
        self.inputs = list(inputs or S.MODEL_INPUTS)
        tables = load_trees(trees, version)
        self.leaves = [leaf for _, nodes in sorted(tables.items()) for leaf in leaves(nodes, self.inputs)]
        self.base_value = float(sum(value * np.prod([share for share, _ in path.values()]) for value, path in self.leaves))

    def contributions(self, columns: dict[str, Column] | None = None) -> Column:
        """Array of one attribution (log-odds) per input, in input order, summed over trees."""
        columns, found, names = columns or {}, self.leaves, self.inputs
        text = [n in S.CATEGORICAL for n in names]

        @F.pandas_udf("array<double>")
        def explained(rows: pd.DataFrame) -> pd.Series:
            missing = [rows[n].isna().to_numpy() for n in names]
            values = [rows[n].to_numpy(object if t else float, na_value=None if t else np.nan) for n, t in zip(names, text)]
            return pd.Series(list(attribute(found, values, missing)))

        return explained(F.struct(*[
            columns.get(n, F.col(n)).cast("string" if t else "double").alias(n) for n, t in zip(names, text)]))

    def explode(self, rows: DataFrame, keep: list[str], margin: str = "margin") -> DataFrame:
        """One row per (input row, model input): contribution, base value and margin."""
        names = F.array(*[F.lit(n) for n in self.inputs])
        with_c = rows.select(*keep, margin, self.contributions().alias("_c"))
        pairs = F.arrays_zip(names.alias("feature"), F.col("_c").alias("contribution"))
        return with_c.select(*keep, F.inline(pairs), F.lit(self.base_value).alias("base_value"), margin).select(
            *keep, "feature", "contribution", "base_value", margin
        )
