"""Allow or block URLs: listed rules first, then a classifier of character n-grams.

The classifier is a logistic regression on hashed character n-grams of host and
path.  It learns from a small table of labelled URLs and judges those that no
rule covers.  Everything runs as DataFrame expressions and MLlib stages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Labelled URLs that the classifier is fitted on at most, taken in hash order.
SAMPLE = 20_000


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Name and verdict of the longest rule that fits, or null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def _grams(text: Column, size: int, mark: str) -> Column:
    """Character n-grams of a marked text; none if it is shorter than ``size``."""
    last = F.greatest(F.length(text) - size + 1, F.lit(0))
    grams = F.transform(F.sequence(F.lit(0), last), lambda i: F.concat(F.lit(mark), F.substring(text, i + 1, F.lit(size))))
    return F.array_distinct(F.slice(grams, F.lit(1), last))


def url_terms(host: Column, path: Column) -> Column:
    """Distinct n-grams of three and four characters, those of host and path apart."""
    host, path = F.concat(F.lit("^"), host, F.lit("$")), F.concat(F.lit("^"), path, F.lit("$"))
    return F.concat(_grams(host, 3, "h"), _grams(host, 4, "h"), _grams(path, 3, "p"), _grams(path, 4, "p"))


def with_parts(urls: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` to a table with ``url``."""
    return urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})


def train(labelled: DataFrame, slots: int = 1 << 14, sample: int = SAMPLE) -> PipelineModel | None:
    """Fit on ``host``, ``path`` and ``blocked`` (0 or 1) of at most ``sample`` distinct rows.

    Returns None when the table has no row.
    """
    rows = (
        labelled.select("host", "path", F.col("blocked").cast("double").alias("blocked")).dropna().distinct()
        .orderBy(F.xxhash64("host", "path"), "host", "path", "blocked").limit(sample)
        .withColumn("terms", url_terms(F.col("host"), F.col("path")))
    )
    if rows.isEmpty():
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="features", numFeatures=slots, binary=True),
        LogisticRegression(labelCol="blocked", regParam=0.001, maxIter=50, standardization=False),
    ]).fit(rows)


def judge(urls: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` for every row of ``urls`` (an ``id`` and a ``url``).

    The longest fitting rule decides.  Elsewhere the classifier does, trained
    on ``labelled`` (``host``, ``path``, ``blocked``) or, without it, on the
    URLs that rules decide.  A null URL or one without ``://`` has an empty host
    and path and is judged like any other.  Without any labelled row, all such
    URLs are allowed.
    """
    hit = matching_rule(F.col("host"), F.col("path"), rules)
    judged = with_parts(urls.select("id", "url")).withColumn("hit", hit)
    if labelled is None:
        labelled = judged.where("hit is not null").select("host", "path", (F.col("hit.verdict") == "block").alias("blocked"))
    model = train(labelled)
    if model is None:
        guess = F.lit("allow")
    else:
        judged = model.transform(judged.withColumn("terms", url_terms(F.col("host"), F.col("path"))))
        guess = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    return judged.select(
        "id", "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", guess).alias("verdict")
    )
