"""Substring deduplication using suffix arrays over a prefix-free parse.

A window is a duplicate if it follows an equal window in the corpus's suffix order. That order is
never built byte by byte. Following Boucher et al. ("Prefix-Free Parsing for Building Big BWTs",
2019), the corpus is split into a dictionary of distinct phrases and a parse of their occurrences:

1. Spark sorts the suffixes of the parse. Phrases overlap by the window length minus one byte, so
   sorting to a depth of one phrase is enough, and ties stay in corpus order. Every occurrence of a
   phrase after the first is a full duplicate and needs no further work, however many there are.
2. Tasks build the suffix array of the dictionary, per anchor, to the depth of one window. Anchors
   with a single phrase have nothing to compare and are skipped.
3. The two are combined into corpus order: equal dictionary suffixes are ranked by their phrases'
   first occurrences in the parse. The earliest is the first occurrence and the rest are duplicates.

Whole phrases are identified by 64-bit digests, and dictionary suffixes are compared byte by byte.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comeback.llm import blocks, phrases
from comeback.llm.corpus import stored, select_unique_texts
from comeback.llm.hashing import mix64

SHARD_PHRASES = 4096
SORTED_PHRASES = 2048

_MAX_PHRASES_PER_ANCHOR = 2


def remove_repeated_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, ``removed`` byte spans and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``length`` UTF-8 bytes that also occurs earlier:
    in a document with a smaller id, or at a lower offset in the same document. Substrings may
    overlap, never cross documents, and are matched against the original input. Spans are maximal,
    with exclusive ends. A span boundary can split a multi-byte character, so ``kept`` is binary.

    Null texts are treated as empty, texts shorter than ``length`` are unchanged, and long texts are
    not truncated. Rows with a null id are dropped, and duplicate ids are resolved to the maximum
    text. Other columns are ignored, and empty input produces empty output.
    """
    if length < 4:
        raise ValueError("length must be at least 4")
    corpus = select_unique_texts(docs)
    candidates = stored(_find_candidate_phrases(corpus, length), "suspect-phrases")
    dictionary = stored(
        _build_phrase_dictionary(corpus, candidates, length), "phrase-dictionary"
    )
    shards = dictionary.repartition("shard").sortWithinPartitions(
        "shard", "doc_id", "start"
    )
    run_schema = "doc_id long, start int, windows int"
    first_occurrences = stored(
        shards.mapInArrow(partial(_find_first_occurrences, length), run_schema),
        "fresh-windows",
    )

    signed_ranges = candidates.selectExpr("doc_id", "start", "windows", "1 AS sign")
    signed_ranges = signed_ranges.union(first_occurrences.withColumn("sign", F.lit(-1)))
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    docs_with_ranges = corpus.join(_group_by_document(signed_ranges), "doc_id", "left")
    return blocks.map_blocks(
        docs_with_ranges, partial(_remove_duplicate_windows, length), schema
    )


def _find_candidate_phrases(corpus: DataFrame, length: int) -> DataFrame:
    """Find the phrase occurrences that may contain duplicate windows.

    Returns ``doc_id``, ``start``, ``windows`` and ``anchor``. Rows with a null anchor are full
    duplicates. The rest are first occurrences of phrases that share an anchor with another phrase.
    """
    schema = (
        "route long, digest long, doc_id long, start int, windows int,"
        " crowded_anchor long, repeats boolean"
    )
    parse = blocks.map_blocks(
        blocks.sort_for_determinism(corpus),
        partial(_extract_phrase_occurrences, length),
        schema,
    )
    route_window = Window.partitionBy("route").orderBy("digest", "doc_id", "start")
    unbounded_window = route_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    parse = parse.withColumns(
        {
            "previous": F.lag("digest").over(route_window),
            "last": F.max("digest").over(unbounded_window),
        }
    )
    is_duplicate = F.expr("repeats OR previous <=> digest")
    shares_anchor = F.expr(
        "crowded_anchor IS NOT NULL OR previous IS NOT NULL OR last != digest"
    )
    anchor = F.when(~is_duplicate, F.coalesce("crowded_anchor", "route")).alias(
        "anchor"
    )
    return parse.filter(is_duplicate | shares_anchor).select(
        "doc_id", "start", "windows", anchor
    )


def _extract_phrase_occurrences(length: int, block: blocks.TextBlock) -> tuple:
    """Parse a block into phrases, combining map-side so that each anchor gets at most two rows.

    Two distinct phrases are enough for the anchor's task to detect that it is shared. Additional
    phrases are partitioned by digest instead, and duplicates within the block by position.
    """
    rows, starts, window_counts, anchors, digests = phrases.parse_phrases(block, length)
    doc_ids = block.rows["doc_id"].to_numpy()[rows]
    order = np.lexsort((doc_ids, digests, anchors))
    first_indices = order[blocks.run_start_mask(anchors[order], digests[order])]
    is_overflow = np.zeros(len(rows), bool)
    is_overflow[first_indices[_MAX_PHRASES_PER_ANCHOR:]] = (
        anchors[first_indices[_MAX_PHRASES_PER_ANCHOR:]]
        == anchors[first_indices[:-_MAX_PHRASES_PER_ANCHOR]]
    )
    is_duplicate = np.ones(len(rows), bool)
    is_duplicate[first_indices] = False

    # Merge consecutive duplicates into one row, since periodic text can have a phrase per byte.
    output_indices = np.flatnonzero(
        ~is_duplicate | blocks.run_start_mask(rows, is_duplicate)
    )
    digests = np.where(
        is_duplicate,
        mix64(mix64(doc_ids).view(np.int64) + starts).view(np.int64),
        digests,
    )
    partition_keys = np.where(is_duplicate | is_overflow, digests, anchors)
    return (
        *(
            column[output_indices]
            for column in (partition_keys, digests, doc_ids, starts)
        ),
        np.add.reduceat(window_counts, output_indices),
        pa.array(anchors[output_indices], mask=~is_overflow[output_indices]),
        is_duplicate[output_indices],
    )


def _build_phrase_dictionary(
    corpus: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Return the phrases that share an anchor, each with a ``shard`` and the ``suffixes`` to sort.

    Each anchor maps to one shard, except hot anchors, whose windows are salted by content hash.
    """
    entries = candidates.filter(F.col("anchor").isNotNull())
    salt_counts = entries.groupBy("anchor").agg(
        F.ceil(F.count("*") / SHARD_PHRASES).alias("salts")
    )
    entries = entries.join(
        stored(salt_counts.filter("salts > 1"), "hot-anchors"), "anchor", "left"
    )
    docs_with_entries = corpus.join(
        _group_by_document(entries.fillna({"salts": 1})), "doc_id"
    )
    schema = "shard long, doc_id long, start int, phrase binary, suffixes array<int>"
    return blocks.map_blocks(
        docs_with_entries, partial(_build_dictionary_entries, length), schema
    )


def _build_dictionary_entries(length: int, block: blocks.TextBlock) -> tuple:
    rows, (starts, window_counts, anchors, salt_counts) = _flatten_items(
        block, "start", "windows", "anchor", "salts"
    )
    doc_ids = block.rows["doc_id"].to_numpy()[rows]
    sizes = window_counts + length - 1
    data = block.data[blocks.ranges(block.offsets[rows] + starts, sizes)]
    offsets = blocks.lengths_to_offsets(sizes)
    phrase_ids = np.repeat(np.arange(len(rows)), window_counts)
    suffixes = blocks.ranges(0, window_counts)
    shards = anchors[phrase_ids]
    output_indices = np.flatnonzero(salt_counts[phrase_ids] == 1)

    if len(hot_indices := np.flatnonzero(salt_counts[phrase_ids] > 1)):
        digests = phrases.window_digests(
            data, offsets[phrase_ids[hot_indices]] + suffixes[hot_indices], length
        )
        shards[hot_indices] += digests % salt_counts[phrase_ids[hot_indices]]
        # Salting can't spread a window shared by many phrases, so deduplicate within the block:
        # only the earliest copy can be the first occurrence.
        order = np.lexsort(
            (starts[phrase_ids[hot_indices]], doc_ids[phrase_ids[hot_indices]], digests)
        )
        hot_indices = hot_indices[order[blocks.run_start_mask(digests[order])]]
        output_indices = np.concatenate(
            [
                output_indices,
                hot_indices[
                    np.lexsort(
                        (hot_indices, shards[hot_indices], phrase_ids[hot_indices])
                    )
                ],
            ]
        )

    group_starts = np.flatnonzero(
        blocks.run_start_mask(phrase_ids[output_indices], shards[output_indices])
    )
    entry_phrase_ids = phrase_ids[output_indices[group_starts]]
    return (
        shards[output_indices[group_starts]],
        doc_ids[entry_phrase_ids],
        starts[entry_phrase_ids],
        blocks.to_binary_array(data, offsets).take(entry_phrase_ids),
        blocks.to_list_array(
            suffixes[output_indices], np.append(group_starts, len(output_indices))
        ),
    )


def _find_first_occurrences(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that are first occurrences in the dictionary's suffix array.

    Phrases arrive grouped by shard and in corpus order, so a stable sort puts the earliest first.
    They are sorted in bounded chunks, along with the distinct windows seen in the current shard.
    """
    seen_windows = np.empty(0, f"S{length}")
    seen_shards = np.empty(0, np.int64)
    for batch in batches:
        for first_row in range(0, batch.num_rows, SORTED_PHRASES):
            chunk = batch.slice(first_row, SORTED_PHRASES)
            data, offsets = blocks.arrow_to_bytes(chunk["phrase"])
            phrase_ids = chunk["suffixes"].value_parent_indices().to_numpy()
            suffixes = chunk["suffixes"].flatten().to_numpy()
            windows = sliding_window_view(data, length)[offsets[phrase_ids] + suffixes]
            windows = np.concatenate(
                [seen_windows, windows.view(seen_windows.dtype).ravel()]
            )

            suffix_array = np.argsort(windows, kind="stable")
            first_indices = suffix_array[blocks.run_start_mask(windows[suffix_array])]
            new_indices = np.sort(
                first_indices[first_indices >= len(seen_windows)]
            ) - len(seen_windows)
            shards = np.concatenate(
                [seen_shards, chunk["shard"].to_numpy()[phrase_ids]]
            )
            carryover_indices = first_indices[shards[first_indices] == shards[-1]]
            seen_windows = windows[carryover_indices]
            seen_shards = shards[carryover_indices]

            doc_ids = chunk["doc_id"].to_numpy()[phrase_ids[new_indices]]
            starts = (
                chunk["start"].to_numpy()[phrase_ids[new_indices]]
                + suffixes[new_indices]
            )
            run_starts = np.flatnonzero(
                blocks.run_start_mask(doc_ids, starts - np.arange(len(new_indices)))
            )
            run_lengths = np.diff(run_starts, append=len(new_indices)).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[run_starts],
                    "start": starts[run_starts],
                    "windows": run_lengths,
                }
            )


def _remove_duplicate_windows(length: int, block: blocks.TextBlock) -> tuple:
    """Remove the windows that are candidates (sign 1) and not first occurrences (sign -1)."""
    rows, (starts, window_counts, signs) = _flatten_items(
        block, "start", "windows", "sign"
    )
    starts = block.offsets[rows] + starts
    starts, stops = block.runs(
        _coverage_mask(len(block.data), starts, starts + window_counts, signs)
    )
    is_removed = _coverage_mask(
        len(block.data), starts, stops + length - 1, np.int32(1)
    )

    starts, ends = block.runs(is_removed)
    doc_starts = block.offsets[block.owners(starts)]
    span_offsets = starts.searchsorted(block.offsets)
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    kept_offsets = (
        block.offsets - blocks.lengths_to_offsets(ends - starts)[span_offsets]
    )
    kept_bytes = blocks.to_binary_array(block.data[~is_removed], kept_offsets)
    return (
        block.rows["doc_id"],
        np.diff(block.offsets),
        blocks.to_list_array(spans, span_offsets),
        kept_bytes,
    )


def _coverage_mask(
    size: int, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions where the covering ranges have a positive total weight."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, weights)
    np.subtract.at(deltas, ends, weights)
    return deltas.cumsum(dtype=np.int32)[:-1] > 0


def _group_by_document(rows: DataFrame) -> DataFrame:
    """Collect each document's rows into an ``items`` array, bounded in size by the text length."""
    item = F.struct(*rows.drop("doc_id").columns)
    return (
        rows.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(item).alias("items"))
    )


def _flatten_items(
    block: blocks.TextBlock, *fields: str
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten a block's ``items``, returning their parent row indices and the requested fields."""
    item_lists = block.rows["items"]
    rows = np.repeat(
        np.arange(block.size), item_lists.value_lengths().fill_null(0).to_numpy()
    )
    return rows, [item_lists.flatten().field(name).to_numpy() for name in fields]
