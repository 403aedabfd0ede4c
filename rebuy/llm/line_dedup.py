"""Remove passages that several documents share, wherever in a text they begin and end.

A passage is long enough if it holds a window of so many words that an earlier
document has, too, and it is the union of all such windows.  So it is found and
cut to the word, whatever lines and sentences it begins or ends in.

Each text is cut into chunks at places that its own words choose: every window is
known by its word with the smallest hash, and windows that share this word form
one chunk.  So equal passages are cut alike wherever they stand.  Chunks that an
earlier document has go whole.  Only where chunks meet in some words but differ in
others, at the ends of passages and around changed words, are single windows
compared.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.llm.common import persisted

#: Fewer words than this in a row are no passage.
MIN_WORDS = 30
#: Words in the n-grams by which chunks find each other, at most.
GRAM = 10
#: Bits that hold the place of a word; no string has more words.
PLACE_BITS = 31
#: Characters between words.
BLANKS = " \t\n\x0b\f\r"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """The words of a text that has some, without the blanks between them."""
    return F.split(F.trim(text, F.lit(BLANKS)), r"\s+")


def spaced_words(text: Column) -> Column:
    """The same words, each with the blanks after it."""
    return F.split(F.ltrim(text, F.lit(BLANKS)), r"(?<=\s)(?=\S)")


def lowest(values: Column, span: int) -> Column:
    """For each place the smallest of the ``span`` values from there on, in about log2(span) passes."""

    def merged(by: int) -> Callable[[Column], Column]:
        return lambda low: F.zip_with(low, F.slice(low, by + 1, F.size(low)), lambda x, y: F.least(x, y))

    reach = 1
    while reach < span:
        by = min(reach, span - reach)
        values, reach = _with(values, merged(by)), reach + by
    return values


def chunks(found: Column, size: int) -> Column:
    """Neighbouring windows of ``size`` words that have their lowest word in common.

    ``at`` is the first window and ``end`` the one after the last; ``hash`` is that
    of the n-gram from the lowest word on, which each of the windows holds, and
    ``content`` that of all their words.
    """
    gram = min(GRAM, size)
    span, n = size - gram + 1, F.size(found) - size + 1
    place = F.lit((1 << PLACE_BITS) - 1)
    # The place in the lower bits tells words apart and lets the first of equal ones win.
    ranked = F.transform(found, lambda w, i: F.xxhash64(w).bitwiseAND(F.lit(-1 << PLACE_BITS)).bitwiseOR(i.cast("long")))

    def begun(low: Column) -> Column:
        """A lower word counts once a window reaches it, a higher one once the last has left."""
        return F.transform(low, lambda v, k: F.struct(
            v.bitwiseAND(place).cast("int").alias("low"),
            F.when(k == 0, 0).when(v < F.get(low, k - 1), v.bitwiseAND(place) - (span - 1))
            .otherwise(F.get(low, k - 1).bitwiseAND(place) + 1).cast("int").alias("at")))

    def ended(starts: Column) -> Column:
        return F.transform(starts, lambda c, k: F.struct(c["low"], c["at"], F.coalesce(F.get(starts, k + 1)["at"], n).alias("end")))

    def known(c: Column) -> Column:
        return F.struct(
            F.xxhash64(F.slice(found, c["low"] + 1, gram)).alias("hash"), c["at"].alias("at"), c["end"].alias("end"),
            F.xxhash64(F.lit(size), F.slice(found, c["at"] + 1, c["end"] - c["at"] + size - 1)).alias("content"))

    return F.when(n > 0, F.transform(_with(_with(F.array_distinct(F.slice(lowest(ranked, span), 1, n)), begun), ended), known))


def digest(found: Column, at: Column, size: int) -> Column:
    """128 bits of the SHA-256 of the window of ``size`` words from ``at`` on: equal for equal words only."""
    return F.unhex(F.substring(F.sha2(F.array_join(F.slice(found, at + 1, size), " "), 256), 1, 32))


def in_several(rows: DataFrame, keys: list[str], owner: Column) -> DataFrame:
    """Each combination of ``keys`` that different owners have, with the ``first`` of them."""
    return persisted(rows.groupBy(*keys).agg(F.min(owner).alias("first"), F.max(owner).alias("last"))
                     .where("first <> last").select(*keys, "first"))


def remove_shared_passages(documents: DataFrame, min_words: int = MIN_WORDS, remains: float = 0.0) -> DataFrame:
    """Cut every passage of at least ``min_words`` words that an earlier document has, too.

    ``documents`` has ``doc_id`` and ``text``; the document with the smallest id
    keeps the passage.  Words are what stands between blanks and line breaks, and
    which of these separate them makes no difference.  Returns all rows and
    columns with the new ``text`` and ``removed_words``.  Repeats within one
    document stay, and fully equal rows count as one document.  Null texts stay
    null.  A text of which less than the share ``remains`` would be left, but
    something, stays whole: it is a changed copy, to be compared as a whole.
    """
    columns = [c for c in documents.columns if c != "removed_words"]
    docs = documents.select(*[f"`{c}`" for c in columns]).withColumn("__key", F.xxhash64("doc_id", "text"))
    owner = F.struct("doc_id", "__key")
    # Whole copies go at once, so their windows needn't be made and compared.
    same = docs.where("text <> ''").select("__key", owner.alias("owner"), F.unhex(F.substring(F.sha2("text", 256), 1, 32)).alias("same"))
    copies = persisted(same.join(in_several(same, ["same"], F.col("owner")), "same").where("owner <> first").select("__key").distinct())
    found = persisted(
        docs.join(copies, "__key", "left_anti")
        .select("doc_id", "__key", F.explode(_with(words(F.col("text")), lambda w: chunks(w, min_words))).alias("c"))
        .select("doc_id", "__key", "c.*")
    )
    # Chunks that no other document touches are most; they go no further.
    met = persisted(
        found.groupBy("hash")
        .agg(F.min("__key").alias("a"), F.max("__key").alias("b"), (F.min("content") != F.max("content")).alias("differ"))
        .where("a <> b").select("hash", "differ")
    )
    touched = persisted(found.join(met, "hash"))
    placed = persisted(
        touched.join(in_several(touched, ["hash", "content"], owner), ["hash", "content"], "left")
        .select("__key", "at", "end", "differ", F.coalesce(owner != F.col("first"), F.lit(False)).alias("later"))
    )
    # The first owner of a chunk stands for all others, so copies aren't compared again.
    near = placed.where("differ and not later").groupBy("__key").agg(F.collect_set(F.struct("at", "end")).alias("__near"))
    windows = persisted(
        docs.join(near, "__key").select("doc_id", "__key", F.explode(_with(words(F.col("text")), lambda w: F.transform(
            F.flatten(F.transform("__near", lambda g: F.sequence(g["at"], g["end"] - 1))),
            lambda at: F.struct(at.alias("at"), digest(w, at, min_words).alias("digest"))))).alias("w"))
        .select("doc_id", "__key", "w.*")
    )
    single = windows.join(in_several(windows, ["digest"], owner), "digest").where(owner != F.col("first"))
    later = (
        placed.where("later").select("__key", "at", (F.col("end") + min_words - 1).alias("to"))
        .unionByName(single.select("__key", "at", (F.col("at") + min_words).alias("to")))
        .groupBy("__key").agg(F.array_sort(F.collect_set(F.struct("at", "to"))).alias("__later"))
    )

    def kept(parts: Column) -> Column:
        """What lies between the end of one shared stretch and the start of the next; both rise together."""
        ends = F.concat(F.array(F.lit(0)), F.transform("__later", lambda s: s["to"]))
        starts = F.concat(F.transform("__later", lambda s: s["at"]), F.array(F.size(parts)))
        gaps = F.filter(F.arrays_zip(ends.alias("end"), starts.alias("start")), lambda g: g["start"] > g["end"])
        left = F.flatten(F.transform(gaps, lambda g: F.slice(parts, g["end"] + 1, g["start"] - g["end"])))
        rest = _with(left, lambda p: F.struct(F.array_join(p, "").alias("text"), (F.size(parts) - F.size(p)).alias("removed")))
        copy = (F.size(left) > 0) & (F.size(left) < remains * F.size(parts))
        return F.when(~copy, rest) if remains else rest

    n_words = F.size(words(F.col("text")))
    whole = F.when(F.col("__copy") & (n_words >= min_words), F.struct(F.lit("").alias("text"), n_words.alias("removed")))
    new = F.when(F.col("__later").isNotNull(), _with(spaced_words(F.col("text")), kept)).otherwise(whole)
    marked = docs.join(later, "__key", "left").join(copies.withColumn("__copy", F.lit(True)), "__key", "left")
    return marked.withColumn("__new", new).select(
        *[F.coalesce("__new.text", "text").alias(c) if c == "text" else F.col(f"`{c}`") for c in columns],
        F.coalesce("__new.removed", F.lit(0)).cast("long").alias("removed_words"),
    )
