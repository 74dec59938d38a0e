"""Filter, deduplicate, decontaminate and tokenize raw documents into a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the labelled documents and the
benchmark. The first four are filters that return retained rows unchanged, with all their columns.
They also drop rows with a null id and deduplicate by id, keeping a row with the greatest text.
No stage truncates texts, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.llm import bpe, queries
from comeback.llm.corpus import stored, unique_rows, exclude_documents
from comeback.llm.decontamination import find_leaks
from comeback.llm.exact_dedup import find_exact_duplicates
from comeback.llm.jaccard_join import cluster_by_jaccard
from comeback.llm.quality import score_quality


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below the quality threshold, including null, empty and blank texts."""
    docs = unique_rows(docs)
    scores = score_quality(docs, queries.fit_default_quality_model(spark, sf_dir))
    return exclude_documents(
        docs, scores.filter(F.col("score") < queries.QUALITY_THRESHOLD)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the largest id. Null text is treated as empty."""
    docs = unique_rows(docs)
    return exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per cluster. Texts without words are kept."""
    docs = unique_rows(docs)
    clusters = cluster_by_jaccard(docs, width=5, threshold=0.8)
    return exclude_documents(docs, clusters.filter("doc_id != component_id"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Texts without words are kept."""
    docs = unique_rows(docs)
    leaks = find_leaks(docs, queries.read(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, leaks.filter("contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and the SHA-256 of the decoded text. Null text has no tokens."""
    return bpe.encode(docs, queries.load_default_vocabulary(), round_trip=True).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
