"""Helpers for reading documents and materializing intermediate results.

Documents are rows with an integer ``doc_id`` and a ``text``. Operators select those two columns
first, so extra columns can't cause name collisions.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.sources import workspace

BROADCAST_ROWS = 1_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``.

    Null texts become empty strings, and invalid UTF-8 is replaced with U+FFFD.
    """
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def unique_rows(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id``, keeping all columns.

    Rows with a null id can't be referenced and are dropped. Among rows that share an id, one with
    the lexicographically greatest text is kept. If there are no duplicates, only the ids are read
    and shuffled.
    """
    valid_df = docs.filter(F.col("doc_id").isNotNull())
    if valid_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_df
    max_text_row = F.max_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("row")
    return stored(
        valid_df.groupBy("doc_id").agg(max_text_row).select("row.*"), "unique-rows"
    )


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id, for cross-document operators."""
    return unique_rows(select_texts(docs))


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, leaving the remaining rows unchanged."""
    excluded_ids = materialize_lookup_table(
        excluded_docs.select("doc_id"), "dropped-documents"
    )
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared workspace and read the table back.

    The table survives executor loss and lets Spark split skewed join keys, which it can't do when
    one side of the join comes directly from an aggregation. Upstream shuffle files are never read
    again, so shuffle cleanup is enabled: a job only needs enough disk for its largest step.
    """
    with _enable_shuffle_cleanup(rows.sparkSession):
        return workspace.materialize_as_parquet(rows, name)


def materialize_lookup_table(rows: DataFrame, name: str) -> DataFrame:
    """Materialize a narrow integer table used to filter a much larger one, such as the texts.

    Tables of up to BROADCAST_ROWS rows are broadcast to avoid shuffling the larger table.
    """
    lookup_df = stored(rows, name)
    return F.broadcast(lookup_df) if lookup_df.count() <= BROADCAST_ROWS else lookup_df


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
