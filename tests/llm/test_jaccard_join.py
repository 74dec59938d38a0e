"""Tests for the prefix-tree Jaccard join against brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comeback.llm import jaccard_join
from comeback.llm.jaccard_join import cluster_by_jaccard
from comeback.llm.prefix_tree import find_similar_sets
from tests.llm.support import (
    index_by_id,
    make_documents_df,
    apply_random_edits,
    brute_force_jaccard,
    random_text,
    words,
)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.frozensets(st.integers(0, 9)),
    st.sampled_from([Fraction(1, 3), Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
    st.booleans(),
)
def test_prefix_tree_emits_each_owned_similar_pair_once(
    sets, unowned_elements, threshold, two_blocks
):
    in_tree = np.arange(len(sets)) % 2 == 0 if two_blocks else np.ones(len(sets), bool)
    elements = np.concatenate([sorted(s) for s in sets])
    actual = find_similar_sets(
        elements=elements,
        sizes=np.array([len(s) for s in sets]),
        in_tree=in_tree,
        probing=~in_tree if two_blocks else in_tree,
        owned=~np.isin(elements, list(unowned_elements)),
        threshold=threshold,
    )
    assert sorted(
        sorted([probe, match]) for probe, matches in actual for match in matches
    ) == [
        [i, j]
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= threshold * len(a | b)
        and min(a & b) not in unowned_elements
        and (not two_blocks or in_tree[i] != in_tree[j])
    ]


def make_corpus(seed: int) -> dict[int, str | None]:
    rng = Random(seed)
    passage = random_text(rng, 120)
    long_text = random_text(rng, 60_000)
    texts = [None, "", " \n", "", "one", "ONE", "one two", "one\ttwo\n", "É", "é"]
    texts += [
        "a " * 50,
        "a " * 9,
        long_text,
        apply_random_edits(rng, long_text, 300),
        long_text[: len(long_text) // 2],
    ]
    texts += [apply_random_edits(rng, passage, rng.randint(0, 6)) for _ in range(150)]
    texts += [f"{passage} {random_text(rng, rng.randint(1, 60))}" for _ in range(60)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(100)]
    for _ in range(20):
        texts.append(random_text(rng, rng.randint(5, 300)))
        for _ in range(6):
            texts.append(apply_random_edits(rng, texts[-1], 2))
    rng.shuffle(texts)
    return dict(enumerate(texts, -40))


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8)])
def test_sizes_components_and_degrees_match_brute_force(spark, width, threshold):
    texts = make_corpus(width)
    actual = cluster_by_jaccard(make_documents_df(spark, texts), width, threshold)
    assert index_by_id(actual) == brute_force_jaccard(texts, width, threshold)


def test_splitting_groups_into_blocks_preserves_all_edges(
    spark, nothing_broadcast, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 2000)
    texts = make_corpus(7)
    actual = cluster_by_jaccard(make_documents_df(spark, texts), 2, 0.7)
    assert index_by_id(actual) == brute_force_jaccard(texts, 2, 0.7)


def test_similarity_threshold_is_inclusive(spark):
    tokens = words(Random(1), 10)
    texts = {1: " ".join(tokens), 2: " ".join(tokens[:9]), 3: " ".join(tokens[:8])}
    actual = cluster_by_jaccard(make_documents_df(spark, texts), width=1, threshold=0.9)
    assert sorted(actual.collect()) == [(1, 10, 1, 1), (2, 9, 1, 1), (3, 8, 3, 0)]
