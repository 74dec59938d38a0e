"""PII detection that bootstraps from validated formats to identifiers with no known format.

The words around a mention form its context patterns. A pattern is scored by the values it occurs
with, and a value by its best pattern. Spark propagates these scores iteratively over the
value-pattern graph, so trusted patterns discover new values, which in turn support more patterns.
Texts are scanned once, and the graph stores only hashes.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm.blocks import TextBlock, map_blocks
from comeback.llm.corpus import stored, select_unique_texts

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"
KINDS = (*SEED_KINDS, DISCOVERED_KIND)

# Regexes for the seed kinds. The lookbehinds only prevent the search from restarting mid-token.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NEXT_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A candidate identifier is any token that contains a digit or an at sign.
_CANDIDATE = re.compile(r"(?<![\w.@+/-])[\w.@+/-]*[0-9@][\w.@+/-]*")
_MIN_CANDIDATE_LENGTH = 6
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARACTERS = 48
_CONFIDENCE_DECAY = 0.9


def detect_pii(
    docs: DataFrame,
    iterations: int = 3,
    min_confidence: float = 0.7,
    min_support: int = 3,
) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans`` (kind, start, end and confidence).

    Span offsets are in code points with an exclusive end, and spans are sorted by KINDS and then by
    start. Seeds are the leftmost regex matches that pass validation; they have confidence 1, and
    seeds of different kinds may overlap. A pattern is trusted once ``min_support`` of its distinct
    values are known and the mean confidence over all its values reaches ``min_confidence``. Every
    mention of a value it discovers is reported as an ``identifier``, unless it overlaps a seed.
    Duplicate texts add no support.

    Null or empty texts have no spans, and long texts are not truncated. Rows with a null id are
    dropped, and duplicate ids are resolved to the maximum text. Other columns are ignored, and
    empty input produces empty output.
    """
    corpus = select_unique_texts(docs)
    schema = "doc_id long, kind string, start long, end long, value string, patterns array<string>"
    pattern_hashes = F.expr("transform(patterns, pattern -> xxhash64(pattern))")
    hashed_columns = {"value": F.xxhash64("value"), "patterns": pattern_hashes}
    mentions = stored(
        map_blocks(corpus, _extract_mentions, schema).withColumns(hashed_columns),
        "mentions",
    )

    detections = mentions.join(
        _bootstrap_confidence(mentions, iterations, min_confidence, min_support),
        "value",
    )
    kind_rank = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    span = F.struct("kind", "start", "end", "confidence").alias("span")
    spans = F.sort_array(F.collect_list(F.struct(kind_rank, span)))["span"].alias(
        "spans"
    )
    doc_spans = corpus.select("doc_id").join(
        detections.groupBy("doc_id").agg(spans), "doc_id", "left"
    )
    return doc_spans.withColumn("spans", F.coalesce("spans", F.array()))


def _bootstrap_confidence(
    mentions: DataFrame, iterations: int, min_confidence: float, min_support: int
) -> DataFrame:
    """Return the ``confidence`` of each ``value`` that is a seed or matches a trusted pattern."""
    edges = mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
    graph = stored(edges, "pattern-graph")
    seeds = mentions.filter(F.col("kind") != DISCOVERED_KIND).select("value").distinct()
    known_values = stored(seeds.withColumn("confidence", F.lit(1.0)), "known-values")
    for _ in range(iterations):
        # Add one to the denominator so that patterns with few values are not overconfident.
        confidence = (F.sum("confidence") / (F.count("*") + 1)).alias("confidence")
        patterns = graph.join(known_values, "value", "left").groupBy("pattern")
        patterns = patterns.agg(confidence, F.count("confidence").alias("support"))
        is_trusted = (F.round("confidence", 9) >= min_confidence) & (
            F.col("support") >= min_support
        )
        trusted_edges = graph.join(
            stored(patterns.filter(is_trusted), "trusted-patterns"), "pattern"
        )
        scores = known_values.union(
            trusted_edges.select(
                "value", F.round(F.col("confidence") * _CONFIDENCE_DECAY, 6)
            )
        )
        best_scores = scores.groupBy("value").agg(
            F.max("confidence").alias("confidence")
        )
        known_values = stored(best_scores, "known-values")
    return known_values


def _extract_mentions(block: TextBlock) -> list:
    """Extract a block's seeds and candidates. Only texts with a digit or at sign can have any."""
    is_digit_or_at = (block.data == ord("@")) | (block.data >= ord("0")) & (
        block.data <= ord("9")
    )
    rows = block.rows.take(pa.array(block.owners(is_digit_or_at.nonzero()[0])).unique())
    mentions = [
        (
            doc_id,
            kind,
            start,
            end,
            text[start:end],
            _extract_context_patterns(text, start, end),
        )
        for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist())
        for kind, start, end in _find_spans(text)
    ]
    return list(zip(*mentions)) or [()] * 6


def _find_spans(text: str) -> Iterator[tuple[str, int, int]]:
    seeds = sorted(_find_seed_spans(text), key=lambda seed: seed[1])
    yield from seeds
    seed_starts = [start for _, start, _ in seeds]
    max_seed_ends = list(accumulate((end for _, _, end in seeds), max, initial=0))
    for match in _CANDIDATE.finditer(text):
        start, end = match.start(), match.start() + len(match[0].rstrip(".@+/-"))
        if (
            end - start >= _MIN_CANDIDATE_LENGTH
            and max_seed_ends[bisect_left(seed_starts, end)] <= start
        ):
            yield DISCOVERED_KIND, start, end


def _find_seed_spans(text: str) -> Iterator[tuple[str, int, int]]:
    pos = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, pos) or _NEXT_EMAIL.search(text, pos):
        yield "email", *match.span()
        pos = match.end()
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, regex, is_valid in detectors:
        yield from (
            (kind, *match.span())
            for match in regex.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_card(found: str) -> bool:
    """Return whether the match has 13 to 19 digits and a valid Luhn checksum."""
    digits = [int(char) for char in reversed(found) if char.isdigit()]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's same-line contexts: one or two words before, one on each side, two after."""
    left = text[max(start - _CONTEXT_CHARACTERS, 0) : start].rpartition("\n")[2]
    right = text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0]
    before = _CONTEXT_WORD.findall(left.lower())
    after = _CONTEXT_WORD.findall(right.lower())
    return [
        " ".join([*before[len(before) - num_before :], "_", *after[:num_after]])
        for num_before, num_after in ((1, 0), (2, 0), (1, 1), (0, 2))
        if num_before <= len(before) and num_after <= len(after)
    ]
