"""Language identification with hyperdimensional profiles.

Each letter is assigned a random vector of +1 and -1 values. A trigram vector binds (multiplies) its
letter vectors, each rotated by its position, and a profile bundles (sums) the trigram vectors of a
text or language (Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing", 2016).
Trigrams are weighted by the rounded square root of their count, so a repeated word does not
dominate the profile and all sums are integers that do not depend on partitioning.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm import blocks
from comeback.llm.corpus import select_texts
from comeback.llm.hashing import mix64

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

_NGRAM_SIZE = 3
_CODE_POINT_BITS = 21
_SPACE_CODE_POINT = ord(" ")
_PROFILE_BLOCK_BYTES = 512 << 10
_TILE_SIZE = 512


class LanguageProfiles(NamedTuple):
    """Fitted languages in alphabetical order, with one unit-length prototype row per language."""

    languages: list[str]
    prototypes: np.ndarray


def fit_language_profiles(docs: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
    """Fit one prototype vector per language from the ``text`` of rows labelled with a ``lang``.

    Bundling is a sum, so Spark counts trigrams per language first and each distinct trigram is
    bound only once. Only the prototypes are collected to the driver; more than MAX_LANGUAGES raises
    ValueError. Rows with no language or no letters are ignored, and duplicate rows all count.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def build_partial_profiles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch["lang"].dictionary_encode()
            lang_ids = encoded.indices.to_numpy()
            num_languages = len(encoded.dictionary)
            trigrams = batch["gram"].to_numpy()
            counts = batch["count"].to_numpy()
            sums = _bundle_trigram_vectors(
                lang_ids, trigrams, counts, (num_languages, dimensions)
            ).astype(np.int64)
            profiles = blocks.to_list_array(
                sums.ravel(), np.arange(num_languages + 1) * dimensions
            )
            yield pa.record_batch({"lang": encoded.dictionary, "profile": profiles})

    labelled = (
        select_texts(docs, "lang").filter(F.col("lang").isNotNull()).drop("doc_id")
    )
    partial_counts = blocks.map_blocks(
        labelled, _count_language_trigrams, "lang string, gram long, count long"
    )
    trigram_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    partial_profiles = trigram_counts.mapInArrow(
        build_partial_profiles, "lang string, profile array<long>"
    )
    dimension_sums = partial_profiles.select("lang", F.posexplode("profile")).groupBy(
        "lang", "pos"
    )
    dimension_sums = dimension_sums.agg(F.sum("col").alias("total"))
    profile = F.sort_array(F.collect_list(F.struct("pos", "total")))["total"]
    profile_rows = sorted(
        dimension_sums.groupBy("lang").agg(profile).take(MAX_LANGUAGES + 1)
    )
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    sums = np.array([row[1] for row in profile_rows], np.float64).reshape(
        -1, dimensions
    )
    return LanguageProfiles([row[0] for row in profile_rows], _normalize_rows(sums))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, the nearest language ``lang_pred`` and its cosine ``score`` in [0, 1].

    Predictions use only ``text``, without truncation. Ties are broken alphabetically. Texts that
    are null or have no letters get ``und`` with score 0, as do all texts if no languages were
    fitted. Rows are mapped one-to-one without a shuffle, so null and duplicate ids pass through.
    Other columns are ignored, and empty input produces an empty result.
    """
    labels = pa.array([*profiles.languages, UNDETERMINED])
    prototypes = docs.sparkSession.sparkContext.broadcast(profiles.prototypes)

    def predict_block(block: blocks.TextBlock) -> tuple:
        num_languages, dimensions = prototypes.value.shape
        label_indices = np.full(block.size, num_languages)
        scores = np.zeros(block.size)
        if num_languages:
            row_indices, trigrams, counts = _count_trigrams(
                block, np.arange(block.size)
            )
            scorable_rows = np.flatnonzero(np.bincount(row_indices))
            doc_vectors = _bundle_trigram_vectors(
                row_indices, trigrams, counts, (block.size, dimensions)
            )
            similarities = (
                _normalize_rows(doc_vectors[scorable_rows]) @ prototypes.value.T
            ).round(9)
            label_indices[scorable_rows], scores[scorable_rows] = similarities.argmax(
                1
            ), similarities.max(1).clip(0, 1)
        return block.rows["doc_id"], labels.take(label_indices), scores

    schema = "doc_id long, lang_pred string, score double"
    return blocks.map_blocks(
        select_texts(docs),
        predict_block,
        schema,
        _PROFILE_BLOCK_BYTES,
        block_rows=_TILE_SIZE,
    )


def _count_language_trigrams(block: blocks.TextBlock) -> tuple:
    encoded = block.rows["lang"].dictionary_encode()
    lang_ids, trigrams, counts = _count_trigrams(block, encoded.indices.to_numpy())
    return encoded.dictionary.take(lang_ids), trigrams, counts


def _count_trigrams(
    block: blocks.TextBlock, group_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return group id, trigram and count arrays, given the group id of each row.

    Each trigram is encoded by packing its code points into one integer.
    """
    code_points, offsets = _to_normalized_code_points(block)
    lengths = np.maximum(np.diff(offsets) - _NGRAM_SIZE + 1, 0)
    packed = code_points.astype(np.int64)
    for position in range(1, _NGRAM_SIZE):
        packed[:-position] |= (
            code_points[position:].astype(np.int64) << position * _CODE_POINT_BITS
        )
    encoded = pa.array(packed[blocks.ranges(offsets[:-1], lengths)]).dictionary_encode()
    keys = encoded.indices.to_numpy().astype(np.int64) << 32 | np.repeat(
        group_ids, lengths
    )
    keys, counts = np.unique(keys, return_counts=True)
    return keys & 0xFFFFFFFF, encoded.dictionary.to_numpy()[keys >> 32], counts


def _to_normalized_code_points(
    block: blocks.TextBlock,
) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets of the lowercased texts, with one space around each word."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(block.rows["text"]), "", " ")
    data, _ = blocks.arrow_to_bytes(padded)
    offsets = blocks.lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
    is_letter = (blocks.classify_utf8_bytes(data) == blocks.LETTER)[data & 0xC0 != 0x80]
    selected = is_letter | np.roll(is_letter, 1)
    selected[offsets[:-1]] = True
    selected = np.flatnonzero(selected)
    return np.where(is_letter, code_points, _SPACE_CODE_POINT)[
        selected
    ], selected.searchsorted(offsets)


def _bundle_trigram_vectors(
    group_ids: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Return each group's weighted sum of trigram vectors, binding one tile at a time."""
    encoded = pa.array(trigrams).dictionary_encode()
    order = np.argsort(encoded.indices.to_numpy(), kind="stable")
    group_ids = group_ids[order]
    trigram_ids = encoded.indices.to_numpy()[order]
    weights = np.rint(np.sqrt(counts[order]))
    exact_dtype = (
        np.float32 if weights.max(initial=0) * _TILE_SIZE < 1 << 24 else np.float64
    )

    bit_shifts = np.arange(_NGRAM_SIZE) * _CODE_POINT_BITS
    code_points = (
        encoded.dictionary.to_numpy()[:, None] >> bit_shifts
        & (1 << _CODE_POINT_BITS) - 1
    )
    alphabet, letter_indices = np.unique(code_points, return_inverse=True)
    vectors = letter_vectors(alphabet, shape[1])
    rotated = [np.roll(vectors, position, axis=1) for position in range(_NGRAM_SIZE)]

    sums = np.zeros(shape)
    for start in range(0, len(letter_indices), _TILE_SIZE):
        tile = letter_indices[start : start + _TILE_SIZE]
        trigram_vectors = rotated[0][tile[:, 0]]
        for position in range(1, _NGRAM_SIZE):
            trigram_vectors *= rotated[position][tile[:, position]]
        tile_slice = slice(*trigram_ids.searchsorted([start, start + _TILE_SIZE]))
        tile_weights = np.zeros((shape[0], len(tile)), exact_dtype)
        tile_weights[group_ids[tile_slice], trigram_ids[tile_slice] - start] = weights[
            tile_slice
        ]
        sums += tile_weights @ trigram_vectors.astype(exact_dtype)
    return sums


def letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Derive a pseudorandom +1/-1 vector from each code point, so no alphabet needs storing."""
    bits = mix64(code_points[:, None] << 32 | np.arange(dimensions // 64))
    return 1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
