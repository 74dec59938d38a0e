"""Tests for benchmark contamination detection. All benchmark questions here are synthetic."""

from random import Random

import pytest

from comeback.llm.decontamination import find_leaks
from comeback.sources.literals import create_small_df
from tests.llm.support import index_by_id, make_documents_df, random_text

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market every morning and then {3} {4} to visit {1}. "
    "If {1} stays at home, how far does {0} walk after the first {2} {4}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Alice", "Bob", 3, 5, "miles")
SHORT_QUESTION = "Which planet has the most moons?"
COMMON_PREFIX = "read the following short story with care and then say who"
RACE_TEMPLATE = (
    "{} ran {} km in {} minutes. {} ran {} km in {} minutes. Who was faster?"
)
SERIES_TEMPLATE = "{} are sorted and then come {}"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "Yes, it is."),
    (4, None),
    (5, ""),
    (6, f"{COMMON_PREFIX} found the key under water"),
    (7, f"{COMMON_PREFIX} lost her hat at sea"),
    (8, "One Two Three Four Five Six Seven Eight Nine Ten"),
    (None, "a question that nobody has given a number yet"),
    (11, RACE_TEMPLATE.format("Tom", 5, 20, "Ann", 8, 30)),
    (12, SERIES_TEMPLATE.format("1 2 3 4 5 6 7 8 9", "10 11 12 13 14 15 16 17 18")),
]
FILLER = random_text(Random(1), 40)
CASES = {
    "verbatim": (f"é {FILLER}. {ORIGINAL_QUESTION} {FILLER}", [1]),
    "other case and spacing": (ORIGINAL_QUESTION.upper().replace(" ", " \n"), [1]),
    "other parameters": (
        QUESTION_TEMPLATE.format("Émile", "Zoe", "1,200.5", "twelve", "km"),
        [1],
    ),
    "one name for two": (QUESTION_TEMPLATE.format("Zoe", "Zoe", 7, 9, "km"), None),
    "two values for one": (
        QUESTION_TEMPLATE.format("Ann", "Zoe", 7, 9, "km").replace(
            "first 7", "first 8"
        ),
        None,
    ),
    "one word changed": (ORIGINAL_QUESTION.replace("visit", "see"), [1]),
    "a long part": (
        f"{FILLER} {' '.join(ORIGINAL_QUESTION.split()[5:18])} {FILLER}",
        [1],
    ),
    "a short part": (
        f"{FILLER} {' '.join(ORIGINAL_QUESTION.split()[5:17])} {FILLER}",
        None,
    ),
    "after a long text": (
        f"{random_text(Random(2), 300_000)} {ORIGINAL_QUESTION}",
        [1],
    ),
    "an item shorter than a window": (f"{FILLER} {SHORT_QUESTION}", [2]),
    "an item too short to tell": ("Yes, it is.", None),
    "an item that shares its opening": (BENCHMARK_ITEMS[7][1], [6, 7]),
    "nothing but slots": ("11 12 13 14 15 16 17 18 19 20", None),
    "nothing but slots, verbatim": (BENCHMARK_ITEMS[8][1], [8]),
    "mostly slots": (
        f"{FILLER} {RACE_TEMPLATE.format('Max', 7, 25, 'Eva', 9, 40)} {FILLER}",
        [11],
    ),
    "mostly slots, one name for two": (
        RACE_TEMPLATE.format("Max", 7, 25, "Max", 9, 40),
        None,
    ),
    "mostly slots, other words": (
        RACE_TEMPLATE.format("Max", 7, 25, "Eva", 9, 40).replace("ran", "swam"),
        None,
    ),
    "slots at both ends": (SERIES_TEMPLATE.format("7 " * 12, "8 " * 12), [12]),
    "an item without an id": (BENCHMARK_ITEMS[9][1], []),
    "clean": (FILLER, None),
    "empty": ("", None),
    "null": (None, None),
}


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id long, text string").selectExpr(
        "*", "0 AS doc_id"
    )


@pytest.fixture(scope="module")
def found(spark):
    docs = make_documents_df(spark, enumerate(text for text, _ in CASES.values()))
    rows = index_by_id(find_leaks(docs, make_benchmark_df(spark, BENCHMARK_ITEMS)))
    return {name: rows[doc_id] for doc_id, name in enumerate(CASES)}


@pytest.mark.parametrize("name", CASES)
def test_detects_expected_benchmark_items(found, name):
    expected_ids = CASES[name][1]
    assert [leak.item_ids for leak in found[name].leaks] == (
        [] if expected_ids is None else [expected_ids]
    )
    assert found[name].contaminated == (expected_ids is not None)


def test_leak_reports_span_and_reparameterised_flag(found):
    (leak,) = found["verbatim"].leaks
    assert CASES["verbatim"][0].encode()[
        leak.start : leak.end
    ].decode() == ORIGINAL_QUESTION.rstrip("?")
    assert (leak.words, leak.reparameterised) == (len(ORIGINAL_QUESTION.split()), False)
    (leak,) = found["other parameters"].leaks
    assert (leak.words, leak.reparameterised) == (len(ORIGINAL_QUESTION.split()), True)


def test_slot_heavy_items_are_matched_in_full(found):
    for name, word_count in {"mostly slots": 17, "slots at both ends": 23}.items():
        assert [(leak.words, leak.reparameterised) for leak in found[name].leaks] == [
            (word_count, True)
        ]


def test_items_sharing_a_template_are_all_detected(spark, nothing_broadcast):
    def make_question(
        walker: str, host: str, first: int, second: int, third: int
    ) -> str:
        text = QUESTION_TEMPLATE.format(walker, host, first, second, "miles")
        return text.replace(f"first {first}", f"first {third}")

    items = [
        (1, ORIGINAL_QUESTION),
        (9, make_question("Eve", "Dan", 4, 6, 2)),
        (10, make_question("Kim", "Lee", 1, 2, 3)),
    ]
    variant = make_question("Ann", "Zoe", 7, 9, 8)
    texts = [
        variant,
        variant.replace("miles", "km"),
        ORIGINAL_QUESTION,
        make_question("Zoe", "Zoe", 7, 9, 8),
    ]
    rows = index_by_id(
        find_leaks(
            make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, items)
        )
    )
    leaks = [
        [(leak.item_ids, leak.reparameterised) for leak in rows[doc_id].leaks]
        for doc_id in range(4)
    ]
    # With "miles" as the unit, the words between the first two numbers also match an item 1 window.
    assert leaks == [[([1, 9, 10], True)], [([9, 10], True)], [([1, 9, 10], False)], []]


def test_empty_benchmark_reports_no_leaks(spark, nothing_broadcast):
    actual = find_leaks(
        make_documents_df(spark, {1: ORIGINAL_QUESTION}), make_benchmark_df(spark, [])
    )
    assert actual.collect() == [(1, False, [])]
