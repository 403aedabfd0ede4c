"""Review-text columns: tokens and word pairs, computed JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, Unicode digits or underscore,
# at least two characters long ('não' stays whole; 'r$' gives 'r' dropped).
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokens(text: str | Column) -> Column:
    """Lower-cased tokens of ``text`` in text order; null text gives an empty array."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_extract_all(F.lower(t), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def word_pairs(toks: Column) -> Column:
    """Each adjacent pair of tokens joined by one space, in order."""
    pairs = F.zip_with(toks, F.slice(toks, 2, F.size(toks)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.filter(pairs, lambda p: p.isNotNull())


def review_terms(text: str | Column) -> Column:
    """Unigrams followed by bigrams: the terms the sentiment model counts."""
    toks = tokens(text)
    return F.concat(toks, word_pairs(toks))
