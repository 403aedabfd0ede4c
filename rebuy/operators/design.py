"""Model inputs as vectors: one-hot levels, the design matrix and seeded stratified folds."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy import schemas as S

# Categorical inputs have a handful of levels; more than this means a wrong column.
MAX_LEVELS = 10_000
KEY_SHIFT = 50
# Stand-in for a missing numeric input inside model vectors.
MISSING = -1.0e12


class DesignError(ValueError):
    """The rows cannot be encoded."""


def levels(rows: DataFrame, column: str, max_levels: int = MAX_LEVELS) -> list[str | None]:
    """Distinct values ascending by code point, null (when present) last as its own level.

    Each level becomes a model input, so a column with more than ``max_levels`` is refused.
    """
    found = [r[0] for r in rows.select(column).distinct().limit(max_levels + 1).collect()]
    if len(found) > max_levels:
        raise DesignError(f"{column} has more than {max_levels} levels")
    values = sorted((v for v in found if v is not None), key=lambda v: [ord(ch) for ch in v])
    return values + ([None] if any(v is None for v in found) else [])


def one_hot(column: str, values: list[str | None]) -> Column:
    """Indicator array over ``values``: 1.0 at the row's level, zeros for an unseen value."""
    x, known = F.col(column), [v for v in values if v is not None]

    def zeros(n: Column) -> Column:
        return F.array_repeat(F.lit(0.0), n.cast("int"))

    # The level is looked up once; a comparison for each flag would be most of a row's cost.
    found = F.array_position(F.array(*map(F.lit, known)), x) if known else F.when(x.isNotNull(), 0)
    at, size = F.coalesce(found, F.lit(len(values) if None in values else 0)), F.lit(len(values))
    return F.when(at > 0, F.concat(zeros(at - 1), F.array(F.lit(1.0)), zeros(size - at))).otherwise(zeros(size))


class Encoding:
    """Levels of each categorical input, learned from training rows."""

    def __init__(self, training: DataFrame, columns: list[str] | None = None):
        self.columns = list(columns or S.CATEGORICAL)
        self.levels = {c: levels(training, c) for c in self.columns}

    @classmethod
    def from_levels(cls, levels: dict[str, list[str | None]]) -> "Encoding":
        enc = cls.__new__(cls)
        enc.columns = list(levels)
        enc.levels = {c: list(v) for c, v in levels.items()}
        return enc

    def flags(self) -> int:
        """How many indicators come before the numeric inputs."""
        return sum(len(v) for v in self.levels.values())

    def width(self) -> int:
        return self.flags() + len(S.NUMERIC)

    def names(self) -> list[str]:
        """Element names of the design vector, in order."""
        out = []
        for c in self.columns:
            out += [f"{c}={v}" for v in self.levels[c]]
        return out + list(S.NUMERIC)

    def onehot_columns(self) -> list[Column]:
        return [one_hot(c, self.levels[c]).alias(f"{c}_onehot") for c in self.columns]

    def features(self) -> Column:
        """Indicators, then the eleven numeric inputs as doubles (null stays null)."""
        return self._row([F.col(c).cast("double") for c in S.NUMERIC])

    def _row(self, numeric: list[Column]) -> Column:
        return F.concat(*[one_hot(c, self.levels[c]) for c in self.columns], F.array(*numeric))

    def vector(self) -> Column:
        """The design row as an MLlib vector for the tree learner.

        MLlib trees take finite values only, so a missing input becomes
        ``MISSING``, below every real value: a split can then send exactly the
        missing rows (with the smallest values) to the left.
        """
        return array_to_vector(self.model_array())

    def model_array(self) -> Column:
        """The design row as the trees read it: a missing input becomes ``MISSING``."""
        return self._row([F.coalesce(F.col(c).cast("double"), F.lit(MISSING)) for c in S.NUMERIC])


def model_ready(features: DataFrame) -> DataFrame:
    """Feature rows with the late flag as 0 or 1 and the label as 0 or 1."""
    return features.withColumn("is_late_delivery", F.col("is_late_delivery").cast("bigint")).withColumn(
        "label", F.col("repeated_within_window").cast("boolean").cast("bigint")
    )


def row_hash(seed: int, columns: list[str]) -> Column:
    """A 64-bit hash of the row's values and the seed: a partition-independent shuffle key."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in columns])


def stratified_folds(rows: DataFrame, label: str, k: int, seed: int, columns: list[str] | None = None,
                     out: str = "fold") -> DataFrame:
    """Assign each row a fold in 0..k-1; per label the fold sizes differ by at most one.

    Rows are ordered within their label by a seeded hash of their values, so
    the order (and therefore the fold) depends on the data and the seed only.
    A row's rank is its count of smaller keys, from exact bucketed running
    totals over the distinct keys (no single-task window over a label).
    Identical rows share a key; they take consecutive ranks, numbered by a
    window over the copies of one row only.
    """
    columns = list(columns or rows.columns)
    keyed = rows.withColumn("_key", row_hash(seed, columns))
    distinct = keyed.groupBy(label, "_key").agg(F.count(F.lit(1)).alias("_n"))
    ranked = _rank_keys(distinct, label)
    copies = Window.partitionBy(label, "_key").orderBy(F.monotonically_increasing_id())
    joined = keyed.join(ranked, [label, "_key"]).withColumn("_copy", F.row_number().over(copies) - 1)
    fold = F.pmod(F.col("_n_below") + F.col("_copy"), F.lit(k)).cast("bigint")
    return joined.withColumn(out, fold).drop("_key", "_n", "_n_below", "_copy")


def _rank_keys(distinct: DataFrame, label: str) -> DataFrame:
    """(label, _key, _n, _n_below): rows of the label with a smaller key."""
    # The key is a uniform 64-bit hash, so its top bits give even, ordered buckets
    # (16,384 of them: a small offsets table, and small windows at any scale).
    t = distinct.withColumn("_bucket", F.shiftright(F.col("_key"), KEY_SHIFT))
    per_bucket = t.groupBy(label, "_bucket").agg(F.sum("_n").alias("_bn"))
    before = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(label, "_bucket", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(label, "_bucket").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    local = t.withColumn("_in", F.coalesce(F.sum("_n").over(inner), F.lit(0)))
    return local.join(F.broadcast(offsets), [label, "_bucket"]).select(
        label, "_key", "_n", (F.col("_off") + F.col("_in")).alias("_n_below")
    )
