"""Detect benchmark contamination, including items whose numbers, names or units were changed.

Items and documents are split into word windows (n-grams), in both literal and template form, and
joined on the window hash. A template match is valid only if its slots are bound consistently. This
is checked once per shape: a full item's template plus the pattern in which its values repeat.
Nearby matching windows are merged into passages, and long enough passages are reported as leaks.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.llm import blocks, templates
from comeback.llm.corpus import stored, select_texts, select_unique_texts
from comeback.llm.hashing import range_hashes, window_hashes

MIN_ITEM_WORDS = 5

_FILTER_BYTES = 1 << 24
_WINDOW_SCHEMA = (
    "key long, doc_id long, length int, place int, start long, end long,"
    " width int, slots array<tinyint>, fillers array<long>"
)
_ITEM_SCHEMA = f"{_WINDOW_SCHEMA}, shape long"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    min_share: float = 0.8,
) -> DataFrame:
    """Return a ``contaminated`` flag and an array of ``leaks`` for each ``doc_id``.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. A leak is a passage where
    matching windows of ``window`` words cover at least ``min_words`` words, or ``min_share`` of an
    item. Each leak has ``start`` and ``end`` UTF-8 byte offsets, the number of matched ``words``,
    the ``item_ids`` of all items with a matching window, and a ``reparameterised`` flag that is
    true if any word matches only through a template.

    A template that is mostly slots would match any list of names or numbers, so it is widened until
    it contains half a window of literal words. Items with fewer literal words in total, and items
    shorter than a window that are mostly slots, are only matched verbatim.

    Items shorter than a window must match in full, and items under MIN_ITEM_WORDS words are too
    short to match. Null and empty texts never match, and long texts are not truncated. Documents
    with a null id are dropped, and duplicate ids are resolved by keeping the greatest text.
    Duplicate items count once. Other columns are ignored, and either input may be empty.
    """
    if window < MIN_ITEM_WORDS:
        raise ValueError(f"window must be at least {MIN_ITEM_WORDS}")
    corpus = select_unique_texts(docs)
    item_windows = stored(
        _build_benchmark_windows(benchmark, window), "benchmark-windows"
    )
    # Deduplicate before the join: items sharing a literal window or a shape give the same result.
    lookup = item_windows.groupBy("key", "width", "source", "item_place", "roles")
    lookup = stored(lookup.agg(F.min("length").alias("item_length")), "window-partners")
    candidates = _build_candidate_windows(corpus, lookup, window)
    matches = _filter_consistent_matches(candidates.join(lookup, ["key", "width"]))
    required_words = F.least(F.lit(min_words), F.col("item_length") * min_share)
    passages = _attach_item_ids(
        _merge_into_passages(matches, window).filter(F.col("words") >= required_words),
        item_windows,
    )
    leak = F.struct("start", "end", "words", "item_ids", "reparameterised")
    leaks = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(leak)).alias("leaks")
    )
    docs_with_leaks = corpus.select("doc_id").join(leaks, "doc_id", "left")
    return docs_with_leaks.selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return all item windows. ``source`` is the shape for templates, else the window's key."""
    items = select_texts(benchmark.select(F.col("item_id").alias("doc_id"), "text"))
    extract_windows = partial(_extract_item_windows, window)
    windows = blocks.map_blocks(
        items, extract_windows, _ITEM_SCHEMA, blocks.BLOCK_BYTES // window
    )
    min_width = f"least(length, {window})"
    windows = windows.filter(
        f"width >= {min_width} AND 2 * (width - size(slots)) >= {min_width}"
    )
    return windows.selectExpr(
        "key",
        "width",
        "length",
        "doc_id AS item_id",
        "if(size(slots) > 0, shape, key) AS source",
        "if(size(slots) > 0, place, NULL) AS item_place",
        "fillers AS roles",
    )


def _extract_item_windows(window: int, block: blocks.TextBlock) -> tuple:
    """Return window columns for a block of items, with roles as fillers, plus the item shapes."""
    words = templates.tokenize_words(block)
    spans = _find_candidate_spans(range(MIN_ITEM_WORDS, window + 1), None, words)
    spans = np.hstack([spans, _find_wide_template_spans(window, words)])
    return (
        *_build_window_columns(block, words, spans, words.roles()),
        words.shapes()[spans[1]],
    )


def _build_candidate_windows(
    corpus: DataFrame, item_windows: DataFrame, window: int
) -> DataFrame:
    """Return the document windows that pass a fixed-size bitmap filter of the benchmark keys."""
    byte_index = (
        F.shiftright("key", 3).bitwiseAND(_FILTER_BYTES - 1).cast("int").alias("cell")
    )
    bitmap_bytes = (
        item_windows.groupBy(byte_index)
        .agg(F.expr("bit_or(shiftleft(1, int(key & 7))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(_FILTER_BYTES, np.uint8)
    bitmap[bitmap_bytes["cell"].to_numpy()] = bitmap_bytes["bits"].to_numpy()
    broadcast_bitmap = corpus.sparkSession.sparkContext.broadcast(bitmap)
    widths = [row.width for row in item_windows.select("width").distinct().collect()]
    standard_widths = [width for width in widths if width <= window] or [MIN_ITEM_WORDS]
    extended_widths = [width for width in widths if width > window]

    def extract_windows(block: blocks.TextBlock) -> tuple:
        words = templates.tokenize_words(block)
        spans = _find_candidate_spans(standard_widths, broadcast_bitmap.value, words)
        if extended_widths:
            wide_spans = _find_wide_template_spans(window, words)
            is_candidate = _is_bit_set(broadcast_bitmap.value, wide_spans[0]) & np.isin(
                wide_spans[2], extended_widths
            )
            spans = np.hstack([spans, wide_spans[:, is_candidate]])
        return _build_window_columns(block, words, spans, words.values)

    return blocks.map_blocks(corpus, extract_windows, _WINDOW_SCHEMA)


def _find_candidate_spans(
    widths: Sequence[int], bitmap: np.ndarray | None, words: templates.Words
) -> np.ndarray:
    """Return the key, first word index, width and slot count of windows that pass ``bitmap``.

    Every window is considered in literal form, and windows with slots also in template form.
    """
    template = words.template()
    slot_indices = np.flatnonzero(words.slots)

    def build_spans(width: int, as_template: bool) -> np.ndarray:
        keys = window_hashes(template if as_template else words.values, width).view(
            np.int64
        )
        mask = words.places[width - 1 :] >= width - 1
        if bitmap is not None:
            mask &= _is_bit_set(bitmap, keys)
        starts = np.flatnonzero(mask)
        slot_counts = (
            slot_indices.searchsorted(starts + width)
            - slot_indices.searchsorted(starts)
        ) * as_template
        return np.stack(
            [keys[starts], starts, np.full(len(starts), width), slot_counts]
        )[:, slot_counts >= as_template]

    return np.hstack(
        [
            build_spans(width, as_template)
            for width in widths
            for as_template in (False, True)
        ]
    )


def _find_wide_template_spans(window: int, words: templates.Words) -> np.ndarray:
    """Return spans for templates widened beyond ``window`` words to include enough literal words.

    The output has the same layout as ``_find_candidate_spans``.
    """
    starts, ends = words.widened(window)
    slot_indices = np.flatnonzero(words.slots)
    keys = range_hashes(words.template(), starts, ends).view(np.int64)
    slot_counts = slot_indices.searchsorted(ends) - slot_indices.searchsorted(starts)
    return np.stack([keys, starts, ends - starts, slot_counts])


def _is_bit_set(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return bitmap.take(keys >> 3 & len(bitmap) - 1) >> (keys & 7) & 1 == 1


def _build_window_columns(
    block: blocks.TextBlock,
    words: templates.Words,
    spans: np.ndarray,
    fillers: np.ndarray,
) -> tuple:
    """Build the window columns for ``spans``. Only templates have slot types and ``fillers``."""
    keys, first_words, widths, slot_counts = spans
    slot_indices = np.flatnonzero(words.slots)
    window_slots = slot_indices[
        blocks.ranges(slot_indices.searchsorted(first_words), slot_counts)
    ]
    rows = words.rows[first_words]
    return (
        keys,
        block.rows["doc_id"].take(rows),
        np.bincount(words.rows)[rows],
        words.places[first_words],
        words.starts[first_words] - block.offsets[rows],
        words.ends[first_words + widths - 1] - block.offsets[rows],
        widths,
        blocks.to_list_array(
            words.slots[window_slots], blocks.lengths_to_offsets(slot_counts)
        ),
        blocks.to_list_array(
            fillers[window_slots].view(np.int64), blocks.lengths_to_offsets(slot_counts)
        ),
    )


def _filter_consistent_matches(matches: DataFrame) -> DataFrame:
    """Keep literal matches, and template matches whose alignment with a shape is consistent.

    Across all windows of an alignment, each item value must map to exactly one document value, and
    distinct names must remain distinct.
    """
    shape = F.when(F.size("slots") > 0, F.col("source")).alias("shape")
    alignment_keys = [
        "doc_id",
        shape,
        (F.col("place") - F.col("item_place")).alias("shift"),
    ]
    match = F.struct("place", "width", "start", "end", "item_length", "source")
    bindings = F.collect_list(F.arrays_zip("slots", "roles", "fillers"))
    aligned = matches.repartition("doc_id").groupBy(alignment_keys)
    aligned = aligned.agg(
        F.collect_list(match).alias("matches"),
        F.array_distinct(F.flatten(bindings)).alias("bound"),
    )
    names = F.filter("bound", lambda binding: binding["slots"] == templates.NAME)[
        "fillers"
    ]
    is_single_valued = F.size(F.array_distinct(F.col("bound.roles"))) == F.size("bound")
    is_consistent = is_single_valued & (
        F.size(F.array_distinct(names)) == F.size(names)
    )
    is_literal = F.col("shape").isNull()
    aligned = aligned.filter(is_literal | is_consistent)
    return aligned.select("doc_id", is_literal.alias("literal"), F.inline("matches"))


def _merge_into_passages(matches: DataFrame, max_gap: int) -> DataFrame:
    """Merge a document's matches up to ``max_gap`` words apart, counting each word once."""
    by_position = Window.partitionBy("doc_id").orderBy("place", "width")
    match_end = F.col("place") + F.col("width")
    preceding_rows = by_position.rowsBetween(Window.unboundedPreceding, -1)
    end_exprs = {"reached": match_end, "quoted": F.when(F.col("literal"), match_end)}
    matches = matches.withColumns(
        {name: F.max(expr).over(preceding_rows) for name, expr in end_exprs.items()}
    )

    def count_new_words(prev_end_col: str) -> Column:
        return F.greatest(match_end - F.greatest("place", prev_end_col), F.lit(0))

    word_count = F.sum(count_new_words("reached"))
    literal_word_count = F.sum(
        F.when(F.col("literal"), count_new_words("quoted")).otherwise(0)
    )
    passage_id = F.count_if(F.col("place") - F.col("reached") > max_gap).over(
        by_position
    )
    passages = matches.withColumn("passage", passage_id).groupBy("doc_id", "passage")
    return passages.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        word_count.alias("words"),
        F.collect_set("source").alias("sources"),
        (word_count > literal_word_count).alias("reparameterised"),
        F.min("item_length").alias("item_length"),
    )


def _attach_item_ids(passages: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Resolve each passage's ``sources`` to benchmark ``item_ids``."""
    leak_cols = ["doc_id", "start", "end", "words", "reparameterised"]
    source_items = stored(
        item_windows.select("source", "item_id").distinct(), "source-items"
    )
    leak_items = passages.select(*leak_cols, F.explode("sources").alias("source")).join(
        source_items, "source"
    )
    return leak_items.groupBy(leak_cols).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
