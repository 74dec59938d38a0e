"""Tests for the standard corpus queries and the corpus pipeline on the sample tables."""

import os
from hashlib import sha256
from pathlib import Path
from statistics import mean
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from comeback.llm import queries
from comeback.llm.corpus import stored
from comeback.sources.files import table_path
from tests.llm.support import (
    make_documents_df,
    brute_force_jaccard,
    brute_force_repeated_spans,
)
from tests.support import assert_same_rows


def read_column(data_dir: str, table: str, column: str) -> dict:
    """Return a column's values, keyed by the table's first column."""
    arrow_table = pq.read_table(table_path(data_dir, table))
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return read_column(sample_dir, "documents", "text")


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
    ],
    ids=["copies", "urls"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(table_path(sample_dir, table)).create_view(table)
        expected = connection.sql(statement)
        actual_df = query(spark, sample_dir)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())


def test_benchmark_leaks(spark, sample_dir, texts):
    benchmark_items = [
        item.lower() for item in read_column(sample_dir, "benchmark", "text").values()
    ]
    expected = {
        n: any(item in text.lower() for item in benchmark_items)
        for n, text in texts.items()
    }
    actual_df = queries.benchmark_leaks(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(actual_df.collect()) == expected
    assert any(expected.values())


def test_similar_documents(spark, sample_dir, texts):
    expected = brute_force_jaccard(texts, 3, 0.9).values()
    assert_same_rows(queries.similar_documents(spark, sample_dir), expected)


def test_document_quality_on_held_out_labels(spark, sample_dir, texts):
    labels = read_column(sample_dir, "labels", "quality")
    rows = queries.document_quality(spark, sample_dir).collect()
    assert {row[:2] for row in rows} == {
        (n, crc32(str(n).encode()) % 5 == 0) for n in texts
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert mean(row.predicted == label for row in held_out_rows) >= 0.9


def test_token_digests(spark, sample_dir, texts, library):
    ids = {doc_id: library.encode(text).ids for doc_id, text in texts.items()}
    expected = [
        (n, len(ids[n]), sha256_hex(",".join(map(str, ids[n]))), sha256_hex(texts[n]))
        for n in ids
    ]
    assert_same_rows(queries.token_digests(spark, sample_dir), expected)


def test_personal_data(spark, sample_dir, texts):
    rows = queries.personal_data(spark, sample_dir).collect()
    assert {row.doc_id: row.n_email for row in rows} == {
        n: texts[n].count("@") for n in texts
    }
    for row in rows:
        seed_spans = row.spans.split(",")[
            : row.n_email + row.n_ip + row.n_card + row.n_phone
        ]
        assert row.base_sha256 == sha256_hex(",".join(seed_spans))


def test_repeated_passages(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(removed_spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, removed_spans, kept_bytes in brute_force_repeated_spans(
            texts, 100
        ).values()
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_document_languages_on_held_out_texts(spark, sample_dir):
    languages = read_column(sample_dir, "documents", "lang")
    rows = queries.document_languages(spark, sample_dir).collect()
    assert {row[:2] for row in rows} == {
        (n, crc32(str(n).encode()) % 3 == 1) for n in languages
    }
    assert (
        mean(row.lang_pred == languages[row.doc_id] for row in rows if row.held_out)
        >= 0.98
    )


def test_pipeline_matches_stages_applied_in_sequence(spark, sample_dir, texts, library):
    high_quality_rows = (
        queries.document_quality(spark, sample_dir).filter("predicted = 1").collect()
    )
    max_id_by_text = {
        texts[row.doc_id]: row.doc_id for row in sorted(high_quality_rows)
    }
    clusters = brute_force_jaccard(
        {n: text for text, n in max_id_by_text.items()}, 5, 0.8
    )
    benchmark_items = read_column(sample_dir, "benchmark", "text").values()
    expected = [
        (
            doc_id,
            ids := library.encode(texts[doc_id]).ids,
            len(ids),
            sha256_hex(texts[doc_id]),
        )
        for doc_id, _, component, _ in clusters.values()
        if doc_id == component
        and not any(item in texts[doc_id] for item in benchmark_items)
    ]
    assert (
        len(texts)
        > len(high_quality_rows)
        > len(max_id_by_text)
        > len(expected)
        > 0.6 * len(texts)
    )
    assert_same_rows(corpus_pipeline.run(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_good_documents, [3, 4, 5]),
        (corpus_pipeline.drop_exact_copies, [2, 4, 5]),
        (corpus_pipeline.drop_near_copies, [1, 2, 3]),
        (corpus_pipeline.drop_benchmark_leaks, [1, 2]),
    ],
    ids=[name for name, _ in corpus_pipeline.STAGES[:-1]],
)
def test_filter_stage_preserves_all_columns_on_edge_case_input(
    spark, sample_dir, stage, kept
):
    item = max(read_column(sample_dir, "benchmark", "text").values(), key=len)
    rows = [(1, None), (2, ""), (3, item), (4, item), (5, f"{item} " * 3000)]
    docs_df = make_documents_df(spark, [*rows, (4, item), (None, item)])
    reversed_columns = docs_df.columns[::-1]
    expected_df = make_documents_df(
        spark, [row for row in rows if row[0] in kept]
    ).select(reversed_columns)
    assert_same_rows(
        stage(spark, docs_df.select(reversed_columns), sample_dir), expected_df
    )


def test_stages_handle_empty_input(spark, sample_dir):
    docs_df = queries.read(spark, sample_dir).filter("false")
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, sample_dir), name)
    assert docs_df.collect() == []
