"""Tests for exact deduplication against an in-memory reference implementation."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from comeback.llm.exact_dedup import find_exact_duplicates
from tests.llm.support import make_documents_df
from tests.support import assert_same_rows

LONG_TEXT = "many words " * 200_000
ROWS = [
    *((doc_id, "a third of all rows") for doc_id in range(100, 400)),
    *((doc_id, f"text {doc_id % 450}") for doc_id in range(400, 1000)),
    *enumerate(
        [
            None,
            "",
            " ",
            "é",
            "e\u0301",
            "Word",
            "word",
            LONG_TEXT,
            LONG_TEXT,
            LONG_TEXT + "!",
        ],
        -5,
    ),
    (20, "the same row twice"),
    (20, "the same row twice"),
    (21, "one id, a text"),
    (21, "one id, b text"),
    (None, "word"),
]


def expected_rows():
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS[:-1]:
        ids_by_text[text or ""].append(doc_id)
    return [
        (doc_id, max(ids), len(ids), rank == 0)
        for ids in ids_by_text.values()
        for rank, doc_id in enumerate(sorted(ids, reverse=True))
    ]


@pytest.mark.parametrize("salts", [1, 64])
def test_keeps_largest_id_per_text(spark, salts):
    actual = find_exact_duplicates(make_documents_df(spark, ROWS, partitions=7), salts)
    assert_same_rows(actual.drop("digest"), expected_rows())


def test_hash_collisions_do_not_merge_distinct_texts(spark, nothing_broadcast):
    actual = find_exact_duplicates(
        make_documents_df(spark, ROWS), salts=4, digest=F.length("text") % 2
    )
    assert_same_rows(actual.drop("digest"), expected_rows())
