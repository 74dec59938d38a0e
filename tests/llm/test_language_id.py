"""Tests for language identification on unseen sentences, against reference trigram profiles."""

import re
from collections import Counter

import numpy as np
import pytest

from comeback.llm.language_id import (
    identify_languages,
    fit_language_profiles,
    letter_vectors,
)
from comeback.sources.literals import create_small_df
from tests.llm.support import index_by_id, make_documents_df

DIMENSIONS = 2048
TRAINING_SAMPLES = [
    (
        "en",
        "The weather is nice today and the children are playing in the garden with their dog.",
    ),
    ("en", "She thinks that there is nothing to worry about."),
    (
        "de",
        "Das Wetter ist heute schön und die Kinder spielen mit ihrem Hund nicht im Garten.",
    ),
    ("ru", "Сегодня хорошая погода, и дети играют в саду со своей собакой."),
    (None, "A text without a language teaches nothing."),
    ("xx", "1234 !!"),
    ("yy", None),
]


def make_training_df(spark, rows=TRAINING_SAMPLES):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_small_df(
        spark, rows_with_ids, "doc_id long, lang string, text string"
    )


def compute_profile(*texts: str) -> np.ndarray:
    normalized = [re.sub(r"[\W\d_]+", " ", f" {text.lower()} ") for text in texts]
    trigram_counts = Counter(
        text[i : i + 3] for text in normalized for i in range(len(text) - 2)
    )
    profile = np.zeros(DIMENSIONS)
    for trigram, count in trigram_counts.items():
        a, b, c = letter_vectors(np.array(list(map(ord, trigram))), DIMENSIONS)
        profile += np.rint(np.sqrt(count)) * a * np.roll(b, 1) * np.roll(c, 2)
    return profile / np.linalg.norm(profile)


def test_predicts_language_and_cosine_similarity_for_unseen_text(spark):
    cases = [
        ("en", "THEY ARE THINKING ABOUT THE OTHER THING"),
        ("de", "Die Hunde sind nicht schön, 42 Kinder schon."),
        ("ru", "Собака играет с детьми"),
        ("de", "12345 " * 300_000 + "und die Kinder"),
    ]
    profiles = fit_language_profiles(make_training_df(spark), DIMENSIONS)
    assert profiles.languages == ["de", "en", "ru"]
    texts = [text for _, text in cases] + [None, "", "123 ?! 😀"]
    predictions = index_by_id(
        identify_languages(make_documents_df(spark, enumerate(texts)), profiles)
    )
    for doc_id, (language, text) in enumerate(cases):
        language_profile = compute_profile(
            *(sample for lang, sample in TRAINING_SAMPLES if lang == language)
        )
        assert predictions[doc_id][1:] == (
            language,
            pytest.approx(compute_profile(text) @ language_profile),
        )
    assert {predictions[doc_id][1:] for doc_id in range(len(cases), len(texts))} == {
        ("und", 0)
    }


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([("nn", "hei"), ("nb", "hei")], ("nb", 1)), ([], ("und", 0))],
    ids=["tie", "nothing learned"],
)
def test_handles_ties_and_empty_training_set(spark, rows, expected):
    profiles = fit_language_profiles(make_training_df(spark, rows))
    assert (
        identify_languages(make_documents_df(spark, {1: "Hei!"}), profiles).first()[1:]
        == expected
    )
