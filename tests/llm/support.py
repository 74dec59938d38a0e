"""Synthetic documents and brute-force reference implementations of the corpus operators."""

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from comeback.llm.blocks import TextBlock, arrow_to_bytes
from comeback.sources.literals import create_small_df

Texts = Mapping[int, str | None]

# Column names that the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "count",
    "digest",
    "items",
    "kept",
    "line",
    "pos",
    "score",
    "size",
    "spans",
)


def make_documents_df(
    spark: SparkSession, rows: Texts | Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame of ids and texts, with extra columns that must be ignored."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    docs = create_small_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return docs.withColumns(
        {name: F.lit(None).cast("string") for name in CONFLICTING_COLUMNS}
    )


def make_text_block(texts: Sequence[str]) -> TextBlock:
    """Build a ``TextBlock`` as a task receives it, sliced from the middle of an Arrow batch."""
    batch = pa.record_batch({"text": ["before", *texts, "after"]}).slice(1, len(texts))
    return TextBlock(batch, *arrow_to_bytes(batch["text"]))


def index_by_id(rows: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    collected = rows.collect()
    assert len({row[key] for row in collected}) == len(collected)
    return {row[key]: row for row in collected}


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(words(rng, count, alphabet))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


def reference_connected_components(nodes: Iterable, edges: Iterable[Sequence]) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in parent}


def brute_force_jaccard(texts: Texts, width: int, threshold: float) -> dict[int, tuple]:
    """Compute each text's shingle count, component and degree from all pairwise overlaps."""
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
        shingles[doc_id] = {tuple(tokens[start : start + width]) for start in starts}
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    edges = [
        (src, dst)
        for src in texts
        for dst, overlap in Counter(
            n for shingle in shingles[src] for n in inverted_index[shingle]
        ).items()
        if src != dst
        and overlap
        >= Fraction(str(threshold))
        * (len(shingles[src]) + len(shingles[dst]) - overlap)
    ]
    components = reference_connected_components(texts, edges)
    degrees = Counter(src for src, _ in edges)
    return {n: (n, len(shingles[n]), components[n], degrees[n]) for n in texts}


def brute_force_repeated_spans(texts: Texts, length: int) -> dict[int, tuple]:
    """Compute each text's byte count, removed spans and kept bytes by tracking all windows seen."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        mask = bytearray(b"k" * len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"r" * length
            seen.add(data[start : start + length])
        removed_spans = [match.span() for match in re.finditer(b"r+", mask)]
        kept_bytes = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"k+", mask)
        )
        results[doc_id] = (doc_id, len(data), removed_spans, kept_bytes)
    return results
