"""A k-nearest-neighbours document quality classifier in a latent semantic space.

The features of a text are its words and word shapes, hashed into a fixed number of buckets. Latent
semantic analysis (LSA) of the labelled examples gives the components that texts are projected onto.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm import blocks
from comeback.llm.corpus import select_texts
from comeback.llm.hashing import mix64, span_hashes

NEUTRAL_SCORE = 0.5

_NUM_BUCKETS = 512
_NUM_TERMS = 2 * _NUM_BUCKETS
_MAX_BLOCK_PRODUCTS = 1 << 21


class QualityModel(NamedTuple):
    """The LSA projection matrix, and the training examples' latent unit vectors and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 64
) -> QualityModel:
    """Fit the model on the documents that have a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_examples`` are sampled, by a hash of their id. This bounds both the data collected
    to the driver (4 KiB per example) and the model broadcast for scoring. Null labels, null ids and
    texts without words are ignored. For duplicate ids, labels are averaged and the maximum text is
    used.
    """
    if max_examples < 1 or dimensions < 1:
        raise ValueError("max_examples and dimensions must be positive")
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    sampled_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    sample = (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
    )

    def extract_features(block: blocks.TextBlock) -> tuple:
        terms = blocks.to_list_array(
            _term_weights(block).ravel(), np.arange(block.size + 1) * _NUM_TERMS
        )
        return block.rows["doc_id"], block.rows["label"], terms

    schema = "doc_id long, label double, terms array<float>"
    sample = sample.agg(F.max("text").alias("text"))
    features = blocks.map_blocks(
        sample, extract_features, schema, block_rows=_MAX_BLOCK_PRODUCTS // _NUM_TERMS
    )
    table = features.filter(F.array_max("terms") > 0).toArrow().sort_by("doc_id")
    terms = table["terms"].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_TERMS)

    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    tfidf = _normalize_rows(terms * idf.astype(np.float32))
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    top_components = eigenvectors[:, ::-1][:, : min(dimensions, len(terms))]
    projection = (idf[:, None] * top_components).astype(np.float32)
    return QualityModel(
        projection, _project_to_latent(terms, projection), table["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    neighbours: int = 15,
    weight_exponent: float = 8,
) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1], the weighted mean label of the nearest examples.

    Each full text is compared with every example. A neighbour is weighted by its cosine similarity
    raised to ``weight_exponent``, so that a few close examples of a rare kind outweigh many distant
    ones. Examples tied with the last neighbour are included. Null, empty or blank texts score 0.
    A text scores NEUTRAL_SCORE if no example is similar to it or the model has no examples. Rows
    are scored one-to-one without a shuffle, so null and duplicate ids pass through. Other columns
    are ignored, and empty input produces empty output.
    """
    if neighbours < 1:
        raise ValueError("neighbours must be positive")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_block(block: blocks.TextBlock) -> tuple:
        projection, examples, labels = broadcast_model.value
        terms = _term_weights(block)
        scores = np.where(terms.any(axis=1), NEUTRAL_SCORE, 0.0)
        if len(examples):
            similarities = _project_to_latent(terms, projection) @ examples.T
            kth = -min(neighbours, len(examples))
            cutoffs = np.partition(similarities, kth, axis=1)[:, [kth]] - 1e-9
            rows, neighbour_indices = np.nonzero(
                similarities > np.maximum(cutoffs, 1e-9)
            )
            weights = similarities[rows, neighbour_indices] ** weight_exponent
            total_weights = np.bincount(rows, weights, block.size)
            weighted_label_sums = np.bincount(
                rows, weights * labels[neighbour_indices], block.size
            )
            np.divide(
                weighted_label_sums, total_weights, out=scores, where=total_weights > 0
            )
        return block.rows["doc_id"], scores.round(9)

    block_rows = max(1, _MAX_BLOCK_PRODUCTS // max(len(model.examples), _NUM_TERMS))
    return blocks.map_blocks(
        select_texts(docs),
        score_block,
        "doc_id long, score double",
        block_rows=block_rows,
    )


def _term_weights(block: blocks.TextBlock) -> np.ndarray:
    """Return the square root of each text's hash bucket counts, for words and then word shapes.

    A shape encodes the character classes at the start and end of a word and its approximate length.
    All words that repeat the previous word map to the same shape.
    """
    starts, ends = block.words()
    rows = block.owners(starts)
    word_hashes = span_hashes(block.data, starts, ends)
    shapes = np.minimum((ends - starts + 2) // 3, 8)
    for positions in (starts, np.minimum(starts + 1, ends - 1), ends - 1):
        shapes = shapes << 8 | _build_byte_shape_table().take(
            block.data.take(positions)
        )
    shapes *= blocks.run_start_mask(rows, word_hashes)

    def count_by_bucket(hashes: np.ndarray) -> np.ndarray:
        flat_indices = rows * _NUM_BUCKETS + (hashes.view(np.int64) & _NUM_BUCKETS - 1)
        return np.bincount(flat_indices, minlength=block.size * _NUM_BUCKETS).reshape(
            -1, _NUM_BUCKETS
        )

    return np.sqrt(
        np.hstack([count_by_bucket(word_hashes), count_by_bucket(mix64(shapes))]),
        dtype=np.float32,
    )


def _build_byte_shape_table() -> np.ndarray:
    """Build a table mapping lowercase and non-ASCII bytes to a, uppercase to A and digits to 0."""
    shapes = np.arange(256, dtype=np.uint8)
    for first, last in ("az", "AZ", "09"):
        shapes[ord(first) : ord(last) + 1] = ord(first)
    shapes[0x80:] = ord("a")
    return shapes


def _project_to_latent(terms: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return _normalize_rows(np.matmul(terms, projection, dtype=np.float64))


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
