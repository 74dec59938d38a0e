"""The corpus operators with their production settings, as functions of ``(spark, data_dir)``."""

import os
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.llm import bpe, pii
from comeback.llm.decontamination import find_leaks
from comeback.llm.exact_dedup import find_exact_duplicates
from comeback.llm.jaccard_join import cluster_by_jaccard
from comeback.llm.language_id import identify_languages, fit_language_profiles
from comeback.llm.quality import QualityModel, fit_quality_model, score_quality
from comeback.llm.suffix_dedup import remove_repeated_substrings
from comeback.llm.url_filter import RULE_SCHEMA, filter_urls
from comeback.sources.files import table_path
from comeback.sources.literals import create_small_df

TOKENIZER_FILE = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.3
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, table))


def fold(num_folds: int) -> Column:
    """Assign each document to a fold deterministically by hashing its id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,257-token byte-level vocabulary from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def fit_default_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents, holding out the first of five folds."""
    return fit_quality_model(
        read(spark, data_dir), read(spark, data_dir, "labels").filter(fold(5) != 0)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flags, leaked word count and benchmark item ids."""
    leaks = find_leaks(read(spark, data_dir), read(spark, data_dir, "benchmark"))
    return leaks.selectExpr(
        "doc_id",
        "contaminated",
        "aggregate(leaks, 0L, (total, leak) -> total + leak.words) AS n_leaked_words",
        "exists(leaks, leak -> leak.reparameterised) AS reparameterised",
        "array_join(sort_array(array_distinct(flatten(leaks.item_ids))), ',') AS items",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links at a word-trigram Jaccard similarity >= 0.9."""
    return cluster_by_jaccard(read(spark, data_dir), width=3, threshold=0.9)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets QUALITY_THRESHOLD."""
    scores = score_quality(
        read(spark, data_dir), fit_default_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", predicted)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read(spark, data_dir), load_default_vocabulary(), round_trip=True
    )
    token_ids_csv = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict from URL_RULES and the aliases that pages declare."""
    return filter_urls(
        read(spark, data_dir, "pages"), create_small_df(spark, URL_RULES, RULE_SCHEMA)
    )


# Reference SQL for url_verdicts. Only equivalent when no page declares an alias.
URL_VERDICTS_SQL = f"""
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict,
       NULL::VARCHAR AS blocked_alias
FROM (SELECT page_id,
             translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                       '{ascii_uppercase}', '{ascii_lowercase}') AS host,
             regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
      FROM pages)
LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) AS rules(verdict, domain, prefix)
       ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, counts by kind and a digest of the validated spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    return pii.detect_pii(read(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.SEED_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*pii.SEED_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(pii.DISCOVERED_KIND)).cast("long").alias("n_discovered"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the document to keep."""
    groups = find_exact_duplicates(read(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return removal counts and a digest of the kept bytes."""
    num_removed_bytes = F.expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_repeated_substrings(read(spark, data_dir), length=100).select(
        "doc_id",
        "n_bytes",
        num_removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on two thirds of the documents."""
    docs = read(spark, data_dir)
    is_held_out = fold(3) == 1
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
