"""Tests for regex-based PII seed detection and bootstrapping. All personal data is synthetic."""

import re
from random import Random

import pytest

from comeback.llm.pii import detect_pii
from tests.llm.support import index_by_id, make_documents_df


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in re.findall("[0-9]", text)]


def passes_luhn(text: str) -> bool:
    doubled = (
        digit * (1 + index % 2)
        for index, digit in enumerate(extract_digits(text)[::-1])
    )
    return (
        13 <= len(extract_digits(text)) <= 19
        and sum(extract_digits("".join(map(str, doubled)))) % 10 == 0
    )


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"a_@.+- ()\n07é😀٣",
    *["10.0.", "1.2.3.4", "0000255.", "256"],
    *["jo@example.org", "4111 1111 1111 1111", "+1 555 0100"],
]


def test_seeds_are_leftmost_regex_matches_that_pass_validation(spark):
    rng = Random(1)
    texts = {
        n: "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for n in range(5000)
    }
    actual = index_by_id(detect_pii(make_documents_df(spark, texts), iterations=0))
    for doc_id, text in texts.items():
        assert actual[doc_id].spans == [
            (kind, *match.span(), 1)
            for kind, (pattern, is_valid) in FORMATS.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]


def test_long_character_runs_are_fully_scanned_in_linear_time(spark):
    text = f"{'a' * 500_000}@ {'9' * 500_000} {'0' * 9000}1.2.3.4 jo@example.org"
    actual = index_by_id(
        detect_pii(make_documents_df(spark, {1: text, 2: None}), iterations=0)
    )
    offsets_from_end = [(span.kind, len(text) - span.end) for span in actual[1].spans]
    assert offsets_from_end == [("email", 0), ("ip", 15)]
    assert actual[2].spans == []


@pytest.mark.parametrize(
    ("iterations", "expected"),
    [(1, set()), (2, {"kim_1984"})],
    ids=["one step", "two steps"],
)
def test_bootstrapping_learns_new_identifiers_from_earlier_matches(
    spark, nothing_broadcast, iterations, expected
):
    handles = {f"user_{number}" for number in range(100, 130)}
    texts = [f"Please contact: p{number}@example.org" for number in range(400)]
    texts += [f"Please contact {handle}." for handle in handles]
    texts += [f"My handle {handle}" for handle in (*handles, "kim_1984")]
    texts += [f"See item_{number}" for number in range(100, 120)]
    texts += [f"See p{number}@example.org" for number in range(5)]
    texts += ["Copied p1@example.org"] * 50 + ["Copied 2024-01-05"]
    actual = detect_pii(
        make_documents_df(spark, enumerate(texts)), iterations
    ).collect()
    learned_spans = [
        (row.doc_id, span)
        for row in actual
        for span in row.spans
        if span.kind == "identifier"
    ]
    assert {
        texts[doc_id][span.start : span.end] for doc_id, span in learned_spans
    } == handles | expected
    assert all(0.5 < span.confidence < 1 for _, span in learned_spans)
