"""Tests for substring deduplication against a brute-force sliding-window reference."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comeback.llm import phrases, suffix_dedup
from comeback.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.support import (
    index_by_id,
    make_documents_df,
    apply_random_edits,
    random_text,
    brute_force_repeated_spans,
    make_text_block,
)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("abé", max_size=80)), st.integers(4, 25))
def test_each_window_belongs_to_one_phrase_with_content_defined_anchor(texts, length):
    window_positions, anchors, digests = [], {}, {}
    for row, start, window_count, anchor, digest in zip(
        *phrases.parse_phrases(make_text_block(texts), length)
    ):
        phrase = texts[row].encode()[start : start + window_count + length - 1]
        assert len(phrase) < 2 * length
        assert digests.setdefault(phrase, digest) == digest
        for offset in range(window_count):
            window_positions.append((row, start + offset))
            assert (
                anchors.setdefault(phrase[offset : offset + length], anchor) == anchor
            )
    assert len(set(digests.values())) == len(digests)
    sizes = [len(text.encode()) for text in texts]
    assert window_positions == [
        (row, offset)
        for row, size in enumerate(sizes)
        for offset in range(size - length + 1)
    ]


def make_corpus(seed: int) -> dict[int, str | None]:
    rng = Random(seed)
    passage = random_text(rng, 60, "abcdé語")
    boilerplate = random_text(rng, 11)
    long_text = random_text(rng, 200_000)
    texts = [
        None,
        "",
        "x" * 99,
        "x" * 100,
        "x" * 101,
        "\0" * 300,
        "la " * 5000,
        "la " * 70 + "!",
    ]
    texts += [
        long_text + long_text[:500],
        apply_random_edits(rng, long_text[:20_000], 40),
    ]
    texts += [apply_random_edits(rng, passage, rng.randint(0, 4)) for _ in range(100)]
    texts += [
        random_text(rng, 9) + passage[rng.randrange(200) :] + random_text(rng, 9)
        for _ in range(100)
    ]
    texts += [
        random_text(rng, 8, "ab") + boilerplate + random_text(rng, 8, "ab")
        for _ in range(200)
    ]
    texts += ["".join(rng.choices(["a" * 30, "b" * 45], k=12)) for _ in range(40)]
    rng.shuffle(texts)
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("length", [100, 13])
def test_removes_all_but_first_occurrence(spark, length):
    texts = make_corpus(length)
    actual_df = remove_repeated_substrings(
        make_documents_df(spark, texts, partitions=9), length
    )
    assert index_by_id(actual_df) == brute_force_repeated_spans(texts, length)


def test_anchor_salting_and_small_sort_limit_do_not_change_results(
    spark, nothing_broadcast, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "SHARD_PHRASES", 5)
    monkeypatch.setattr(suffix_dedup, "SORTED_PHRASES", 3)
    texts = make_corpus(1)
    assert index_by_id(
        remove_repeated_substrings(make_documents_df(spark, texts))
    ) == brute_force_repeated_spans(texts, 100)


def test_matches_can_overlap_but_do_not_cross_document_boundaries(spark):
    texts = {1: "abc", 2: "def", 3: "bcde", 4: "aaaaa", 5: "-bcde-"}
    actual = index_by_id(
        remove_repeated_substrings(
            make_documents_df(spark, texts, partitions=1), length=4
        )
    )
    assert [actual[doc_id].kept for doc_id in texts] == [
        b"abc",
        b"def",
        b"bcde",
        b"a",
        b"--",
    ]
