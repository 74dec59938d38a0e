"""Tests for the array helpers shared by the corpus operators."""

import unicodedata

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from comeback.llm import blocks
from comeback.llm.hashing import span_hashes
from tests.llm.support import make_text_block

texts_strategy = st.lists(
    st.text(st.sampled_from("ab \n\t\xa0é語") | st.characters(codec="utf-8"))
)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(texts_strategy)
def test_words_split_on_ascii_whitespace_and_text_boundaries(texts):
    block = make_text_block(texts)
    starts, ends = block.words()
    actual_words = [block.data[start:end].tobytes() for start, end in zip(starts, ends)]
    expected = [
        (row, word) for row, text in enumerate(texts) for word in text.encode().split()
    ]
    assert list(zip(block.owners(starts), actual_words)) == expected


@hypothesis_settings
@given(
    st.lists(
        st.binary(max_size=20) | st.sampled_from([b"", b"\0", b"\0" * 8, b"abcdefghi"])
    )
)
def test_span_hashes_are_equal_iff_bytes_are_equal(spans):
    data, offsets = blocks.arrow_to_bytes(pa.array(spans, pa.binary()))
    hashes = span_hashes(data, offsets[:-1], offsets[1:]).tolist()
    assert len(set(hashes)) == len(set(spans)) == len(set(zip(hashes, spans)))


def test_utf8_bytes_are_classified_by_character_class():
    def classify_char(char):
        by_category = {"L": blocks.LETTER, "N": blocks.NUMBER}
        default = blocks.SPACE if char in " \n\x85\xa0\u3000" else blocks.OTHER
        return by_category.get(unicodedata.category(char)[0], default)

    text = "aZ9 \n_\x1cé\x85\xa0½٣語\u3000😀\u0301"
    expected = [classify_char(char) for char in text for _ in char.encode()]
    assert blocks.classify_utf8_bytes(make_text_block([text]).data).tolist() == expected


def test_row_ranges_respect_limits_without_splitting_rows():
    offsets = blocks.lengths_to_offsets(np.array([4, 4, 50, 0, 0, 0, 0, 9]))
    assert list(blocks.iter_row_ranges(offsets, 10, rows=3)) == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 8),
    ]
