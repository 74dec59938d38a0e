"""Tests for k-nearest-neighbour quality scoring on small training sets. The junk texts are synthetic."""

from random import Random

import numpy as np
import pytest

from comeback.llm.quality import NEUTRAL_SCORE, fit_quality_model, score_quality
from comeback.sources.literals import create_small_df
from tests.llm.support import make_documents_df, random_text, words


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


def generate_document(rng: Random, is_high_quality: bool) -> str:
    text = random_text(rng, rng.randint(20, 200))
    junk_variants = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{words(rng, 1)[0]} " * 80,
    ]
    return text if is_high_quality else rng.choice(junk_variants)


def test_classifies_unseen_documents_using_full_text(spark):
    rng = Random(1)
    texts = {doc_id: generate_document(rng, doc_id % 2) for doc_id in range(400)}
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(300)])
    texts |= {
        400: random_text(rng, 500) + " SALE!!" * 300_000,
        402: None,
        404: "",
        406: " \n",
    }
    docs_df = make_documents_df(spark, texts)
    model = fit_quality_model(docs_df, labels_df, max_examples=200)
    assert len(model.examples) == 200
    scores = dict(score_quality(docs_df, model).collect())
    assert all(
        (scores[doc_id] > 0.5) == doc_id % 2 for doc_id in texts if doc_id >= 300
    )
    assert [scores[doc_id] for doc_id in (402, 404, 406)] == [0, 0, 0]


def test_score_is_cosine_weighted_vote_of_nearest_neighbours(spark):
    rng = Random(2)
    docs_df = make_documents_df(
        spark, {doc_id: random_text(rng, 30, "ab") for doc_id in range(60)}
    )
    model = fit_quality_model(
        docs_df, labels(spark, enumerate(rng.choices([0, 1], k=60))), dimensions=8
    )
    scores = dict(score_quality(docs_df, model, neighbours=5).collect())
    for doc_id, similarities in enumerate(model.examples @ model.examples.T):
        nearest = np.argsort(similarities)[-5:]
        expected = np.average(model.labels[nearest], weights=similarities[nearest] ** 8)
        assert scores[doc_id] == pytest.approx(expected)


def test_tied_neighbours_all_vote_and_invalid_labels_are_skipped(spark):
    rows = [
        *((doc_id, "the same words") for doc_id in (1, 1, 2, 3, 4, 5, None)),
        (6, ""),
    ]
    label_rows = [
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 0),
        (4, 1),
        (5, None),
        (6, 1),
        (None, 1),
        (99, 1),
    ]
    model = fit_quality_model(make_documents_df(spark, rows), labels(spark, label_rows))
    assert model.labels.tolist() == [1, 0, 0, 0.5]
    assert (
        score_quality(make_documents_df(spark, rows[:1]), model, neighbours=1)
        .first()
        .score
        == 0.375
    )


def test_score_is_neutral_without_training_examples(spark):
    docs_df = make_documents_df(spark, {1: "some words"})
    assert (
        score_quality(docs_df, fit_quality_model(docs_df, labels(spark, [])))
        .first()
        .score
        == NEUTRAL_SCORE
    )
