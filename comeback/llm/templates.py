"""Normalize texts into lowercase templates with typed placeholders for numbers, units and names."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from comeback.llm import blocks
from comeback.llm.hashing import mix64, span_hashes

LITERAL, NUMBER, UNIT, NAME = range(4)

# English words for numbers.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred
thousand million billion
""".split()

# Units of length, mass, volume, time, speed, money and proportion. A plural s is ignored.
UNITS = """
mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches
foot feet ft yard mile
mg g kg milligram gram kilogram ounce oz pound lb ton tonne
ml l milliliter liter millilitre litre cup pint quart gallon
second minute hour day week month year
mph kph knot
cent dollar euro yen rupee
percent degree
""".split()


class Words(NamedTuple):
    """A tokenized block: each word's byte span, row, position in its text, hash and slot type."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    values: np.ndarray
    slots: np.ndarray

    def template(self) -> np.ndarray:
        """Return the word hashes with each slot's value replaced by a placeholder for its type."""
        return np.where(
            self.slots == LITERAL, self.values, mix64(np.arange(NAME + 1))[self.slots]
        )

    def widened(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of ``width``-word windows that are under half literal, each
        extended forwards and, separately, backwards within its text to ``width / 2`` literals.
        """
        min_literals = (width + 1) // 2
        is_literal = self.slots == LITERAL
        literal_indices = np.flatnonzero(is_literal)
        literals_before = np.append(0, np.cumsum(is_literal))
        slot_heavy_starts = np.flatnonzero(
            literals_before[width:] - literals_before[:-width] < min_literals
        )
        forward_starts = slot_heavy_starts[
            literals_before[slot_heavy_starts] + min_literals <= len(literal_indices)
        ]
        backward_ends = (
            slot_heavy_starts[
                literals_before[slot_heavy_starts + width] >= min_literals
            ]
            + width
        )
        starts = np.append(
            forward_starts,
            literal_indices[literals_before[backward_ends] - min_literals],
        )
        ends = np.append(
            literal_indices[literals_before[forward_starts] + min_literals - 1] + 1,
            backward_ends,
        )
        is_within_text = self.rows[starts] == self.rows[ends - 1]
        return starts[is_within_text], ends[is_within_text]

    def roles(self) -> np.ndarray:
        """Return the position where each slot's value first occurs in its text; -1 for literals."""
        slot_indices = np.flatnonzero(self.slots)
        keys = self.values[slot_indices] + mix64(self.rows[slot_indices])
        _, first_indices, group_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        roles = np.full(len(self.slots), -1, np.int64)
        roles[slot_indices] = self.places[slot_indices[first_indices[group_ids]]]
        return roles

    def shapes(self) -> np.ndarray:
        """Return, for each word, a hash of the template and slot roles of its entire text."""
        text_hashes = np.zeros(self.rows.max(initial=0) + 1, np.uint64)
        positional_hashes = mix64(self.template() + self.places.astype(np.uint64))
        np.add.at(
            text_hashes,
            self.rows,
            mix64(positional_hashes + self.roles().view(np.uint64)),
        )
        return text_hashes.view(np.int64)[self.rows]


def tokenize_words(block: blocks.TextBlock) -> Words:
    """Tokenize texts into letter runs and numbers, ignoring case, punctuation and whitespace.

    Any capitalised word that is not a number or unit is classified as a name, since names can also
    start a sentence.
    """
    data = block.data
    byte_classes = blocks.classify_utf8_bytes(block.data)
    byte_classes *= byte_classes != blocks.SPACE
    is_digit = byte_classes == blocks.NUMBER
    separators = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
    separators = separators[np.isin(data[separators], list(b".,"))]
    is_within_text = ~np.isin(separators, block.offsets) & ~np.isin(
        separators + 1, block.offsets
    )
    byte_classes[separators[is_within_text]] = blocks.NUMBER

    starts, ends = block.runs(byte_classes)
    words_and_gaps = blocks.to_binary_array(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    encoded = words_and_gaps.take(2 * np.arange(len(starts))).dictionary_encode()
    hashes, slot_types = _typed(encoded.dictionary.cast(pa.large_string()))
    codes = encoded.indices.to_numpy()
    positions = blocks.ranges(0, np.diff(starts.searchsorted(block.offsets)))
    return Words(
        starts,
        ends,
        block.owners(starts),
        positions,
        hashes.take(codes),
        slot_types.take(codes),
    )


def _typed(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.utf8_lower(words)
    singular = pc.utf8_rtrim(normalized, "s")
    units = pa.array(UNITS)
    normalized = pc.if_else(pc.is_in(singular, units), singular, normalized)
    conditions = [
        pc.utf8_is_numeric(pc.utf8_slice_codeunits(words, 0, 1)),
        pc.is_in(normalized, pa.array(NUMBER_WORDS)),
        pc.is_in(normalized, units),
        pc.utf8_is_title(words),
    ]
    slot_types = np.select(
        list(map(np.asarray, conditions)), [NUMBER, NUMBER, UNIT, NAME], LITERAL
    )
    data, offsets = blocks.arrow_to_bytes(normalized)
    return span_hashes(data, offsets[:-1], offsets[1:]), slot_types.astype(np.int8)
