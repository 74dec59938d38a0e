"""Prefix-free parsing: split texts into overlapping phrases at rolling-hash triggers.

For windows of ``length`` bytes, a string of ``length - 1`` bytes is a trigger if its first or last
rolling hash is its minimum. A phrase extends from one trigger through the next, or from the start
or to the end of its text. This guarantees that:

- Every window belongs to exactly one phrase, and each phrase is shorter than two windows.
- Duplicate text is split at the same positions wherever it occurs, so it yields no new phrases.
- All windows of a phrase share the same minimum inner hash, called the phrase's anchor. Phrases
  with different anchors therefore have no windows in common.
"""

from typing import NamedTuple

import numpy as np

from comeback.llm.blocks import TextBlock
from comeback.llm.hashing import HASH_STEP, mix64

_BYTE_HASHES = mix64(np.arange(256))


class Phrases(NamedTuple):
    """A block's phrases in text order: row index, text offset, window count, anchor and digest."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    digests: np.ndarray


def parse_phrases(block: TextBlock, length: int) -> Phrases:
    """Split each text into phrases, skipping texts shorter than one window."""
    hashes = _rolling_hashes(block.data, length)
    hashes_per_trigger = length - _rolling_hash_width(length)
    inner_min = _sliding_minimum(hashes[1:-1], hashes_per_trigger - 2)
    first_hashes = hashes[: len(inner_min)]
    last_hashes = hashes[hashes_per_trigger - 1 :]
    is_boundary = np.zeros(len(block.data) + 1, bool)
    is_boundary[: len(inner_min)] = (first_hashes <= inner_min) | (
        last_hashes <= inner_min
    )
    is_boundary[block.offsets] = True

    starts = np.flatnonzero(is_boundary[:-1])
    rows = block.owners(starts)
    stops = np.minimum(
        np.append(starts[1:], len(is_boundary)), block.offsets[rows + 1] - length + 1
    )
    rows, starts, stops = (column[starts < stops] for column in (rows, starts, stops))
    anchors = np.minimum(inner_min[starts], last_hashes[starts]).view(np.int64)
    digests = _span_digests(hashes, starts, stops + length - 1, length)
    return Phrases(rows, starts - block.offsets[rows], stops - starts, anchors, digests)


def window_digests(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte window at each offset in ``starts``."""
    return _span_digests(_rolling_hashes(data, length), starts, starts + length, length)


def _rolling_hash_width(length: int) -> int:
    """Return the rolling hash width in bytes: the largest power of two up to ``length // 3``."""
    return 1 << (length // 3).bit_length() - 1


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the polynomial hash at every position by repeatedly doubling the hashed width."""
    hashes, current_width = _BYTE_HASHES.take(data), 1
    while current_width < _rolling_hash_width(length):
        combined = hashes[:-current_width] * np.uint64(
            pow(int(HASH_STEP), current_width, 1 << 64)
        )
        combined += hashes[current_width:]
        hashes = combined
        current_width = 2 * current_width
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _span_digests(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Hash spans shorter than two windows by combining the rolling hashes that cover them."""
    step = _rolling_hash_width(length)
    digests = mix64(ends - starts)
    for offset in range(0, 2 * length - step, step):
        digests = mix64(digests + hashes[np.minimum(starts + offset, ends - step)])
    return digests.view(np.int64)
