"""Prepare a corpus for training: drop toxic texts, shared passages and near copies, then pack the rest.

Each stage takes the documents that the one before kept.  ``run`` writes them
between stages, so that a stage can be read, checked and repeated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm import jaccard, line_dedup, packing, toxicity
from rebuy.llm.common import persisted, read_table

#: Documents with at least this toxicity are dropped.
TOXIC = 0.7
#: Documents with a smaller share of words of their own are changed copies.
OWN_WORDS = 0.1


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text a model trained on all labels finds harmless."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.filtered(docs, model, TOXIC)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those of which nothing is left go.

    Changed copies stay whole, since the next stage can't recognise their remains.
    """
    found = line_dedup.remove_shared_passages(docs.withColumnRenamed("removed_words", "__own_column"), remains=OWN_WORDS)
    left = found.where((F.col("removed_words") == 0) | (F.trim(F.translate("text", "\n\r\t", "   ")) != ""))
    size = F.when(F.col("removed_words") == 0, F.col("n_chars")).otherwise(F.length("text")).cast("long")
    return left.withColumn("n_chars", size).drop("removed_words").withColumnRenamed("__own_column", "removed_words").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group with similar sets of five-word n-grams.

    A null id is the smallest.  Rows are told apart by a number of their own, so that
    ids may be null or repeated; of rows with equal id and text, one stays.
    """
    rows = persisted(docs.withColumn("__row", F.monotonically_increasing_id()))
    groups = jaccard.similar_groups(rows.select(F.col("__row").alias("doc_id"), "text"))
    # Texts without words are similar to none, so only their equal rows belong together.
    wordless = F.col("n_shingles") == 0
    kept = (
        groups.select(F.col("doc_id").alias("__row"), "n_shingles", "component_id")
        .join(rows.select("__row", "doc_id", F.xxhash64("doc_id", "text").alias("__same")), "__row")
        .groupBy(wordless, F.when(wordless, F.col("__same")).otherwise(F.col("component_id")))
        .agg(F.min(F.struct("doc_id", "__row")).alias("first")).select("first.__row")
    )
    return rows.join(kept, "__row", "left_semi").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token spans and their places in training sequences."""
    return packing.pack(packing.pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_passages),
    ("near_copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; returns what the last one makes."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = persisted(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
