"""Vectorized 64-bit hashing of byte spans, deterministic across machines and runs."""

import numpy as np

from comeback.llm.blocks import lengths_to_offsets, ranges

# The increment and the two multipliers of the SplitMix64 generator.
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    mixed += HASH_STEP
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = ends - starts
    chunk_counts = np.maximum((lengths + 7) >> 3, 1)
    byte_offsets = ranges(0, chunk_counts) << 3
    chunks = uint64_view[np.repeat(starts, chunk_counts) + byte_offsets]
    span_offsets = lengths_to_offsets(chunk_counts)
    chunks[span_offsets[1:] - 1] &= _LOW_BYTE_MASKS[lengths - ((chunk_counts - 1) << 3)]
    chunks += byte_offsets.view(np.uint64) * HASH_STEP
    return mix64(
        np.add.reduceat(mix64(chunks), span_offsets[:-1]) + lengths.astype(np.uint64)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes, indexed by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:num_windows].copy()
    for offset in range(1, width):
        windows *= HASH_STEP
        windows += hashes[offset : offset + num_windows]
    return mix64(windows)


def range_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each ``hashes[start:end]`` using prefix sums, so cost is independent of range width."""
    powers = np.cumprod(np.full(len(hashes), HASH_STEP))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(int(HASH_STEP), -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * inverse_powers))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * powers[ends - 1])
