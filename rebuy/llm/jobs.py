"""Corpus jobs: each takes a Spark session and a folder of Parquet tables and returns a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm import ball_tree, bpe, jaccard, lexical, line_dedup, lm, neighbours, packing, periods, toxicity, url_filter, vectors, warc
from rebuy.llm.common import read_table
from rebuy.session import shared_dir

#: URL rules of the page filter.
URL_RULES = (
    url_filter.Rule("allow", "org"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones; the others are held out."""
    documents = read_table(spark, root, "documents")
    model = toxicity.train(documents, read_table(spark, root, "labels").where(fold(3) != 1))
    return toxicity.score(documents, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, root, "pages").select(F.col("page_id").alias("id"), "url")
    return url_filter.judge(pages, URL_RULES).withColumnRenamed("id", "page_id")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both for comparison with other encoders."""
    found = bpe.decode(bpe.encode(read_table(spark, root, "documents")))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack the tokens of all documents into as few sequences of 1024 as best fit finds."""
    return packing.pack(packing.pieces(read_table(spark, root, "documents")))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document by a model and by smoothed word counts; a seventh is held out of both."""
    documents = read_table(spark, root, "documents")
    model = lm.fit(documents.where(fold(7) != 2))
    base = F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(float(model.n_tokens + model.n_words + 1)))
    return lm.score(documents, model).select(
        "doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
    )


def archived_records(arc: DataFrame) -> DataFrame:
    """Convert ARC records (``key``, ``record``, ``version`` if known) to WARC archives in the shared folder and list what they hold."""
    spark = arc.sparkSession
    path = f"{shared_dir(spark)}/rebuy-corpus/warc-{uuid.uuid4().hex}"
    warc.write(warc.convert(arc), path)
    return warc.read(spark, path).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "date"
    )


def documents_without_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has, too."""
    return line_dedup.remove_shared_passages(read_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by sets of four-word n-grams that are equal in 85 of 100 parts."""
    return jaccard.similar_groups(read_table(spark, root, "documents"), jaccard.Rule(n=4, percent=85))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of one label with a cosine of at least 0.93, and which one of each group to keep."""
    return vectors.near_duplicates(read_table(spark, root, "embeddings"), 0.93).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    embeddings = read_table(spark, root, "embeddings")
    return neighbours.nearest(embeddings, embeddings.where("vec_id % 20 = 0"), 20)


def run_digests(documents: DataFrame) -> DataFrame:
    """The runs of every document: how many, the one that goes through its period most often, and digests of all and of the text without them."""
    # Runs come by start and period, so the first of several equal ones stays.
    strongest = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periods.collapse_runs(documents).withColumn("best", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def highest_products(spark: SparkSession, root: str) -> DataFrame:
    """The 5 embeddings with the largest inner products with every fiftieth one, both in steps of 1/256."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    steps = read_table(spark, root, "embeddings").where(finite).select("vec_id", F.transform(x, lambda v: F.floor(256 * v)).alias("embedding"))
    return ball_tree.largest_products(steps, steps.where("vec_id % 50 = 0"), 5)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that share most with each benchmark item, by rare terms and short texts."""
    return lexical.best_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
