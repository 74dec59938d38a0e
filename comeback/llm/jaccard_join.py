"""Exact Jaccard similarity self-join on word shingles, using prefix trees.

1. Documents with identical shingle sets form an equivalence class with one representative set.
2. A set is pruned if it has too many singleton shingles (found in no other document) to link.
3. The remaining sets are sorted in a global order, rare shingles first. Any two similar sets then
   share a shingle within their prefixes, and the first such shingle assigns the pair to one group.
4. Spark replicates each set to the groups of its prefix and splits large groups into cells. Each
   cell is joined with a prefix tree and returns link counts and a spanning forest instead of pairs.

Shingles are compared by 58-bit hashes. No step caps the number of candidates or matches.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.llm import blocks
from comeback.llm.components import connected_components
from comeback.llm.corpus import materialize_lookup_table, stored, select_unique_texts
from comeback.llm.hashing import mix64, span_hashes, window_hashes
from comeback.llm.prefix_tree import find_similar_sets
from comeback.parallel import get_shuffle_partitions

SETS_PER_BLOCK = 64
BLOCK_SHINGLES = 250_000

_HASH_BITS = 58
_SCREENING_MARGIN = Fraction(1, 5)
_SET_KEY = ["size", "digest", "check"]


def cluster_by_jaccard(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    A document's shingle set contains its distinct sequences of ``width`` words, after splitting on
    ASCII whitespace and lowercasing A-Z. A shorter text yields one shingle. Two documents are
    linked if the Jaccard similarity of their sets is greater than or equal to ``threshold``.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` is the number
    of directly linked documents.

    Null, empty and blank texts have no shingles and no links. Long texts are not truncated. Rows
    with a null id are dropped, and duplicate ids are resolved by keeping the greatest text. Other
    columns are ignored, and empty input produces an empty result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator()
    corpus = select_unique_texts(docs)

    schema = "doc_id long, size long, digest long, check long"
    digests = stored(
        blocks.map_blocks(corpus, partial(_compute_set_digests, width), schema),
        "set-digests",
    )
    agg_exprs = [F.min("doc_id").alias("set_id"), F.count("*").alias("copies")]
    classes = stored(digests.groupBy(_SET_KEY).agg(*agg_exprs), "set-classes")

    sets = _sort_shingles_by_frequency(
        _build_candidate_sets(corpus, classes, width, ratio)
    )
    cells = _replicate_to_cells(sets, _assign_groups(sets, ratio)).groupBy(
        "group", "low", "high"
    )
    joined = cells.applyInArrow(
        lambda cell: _join_cell(cell, ratio), "set_id long, root long, links long"
    )
    forest = stored(joined, "link-forest")

    components = connected_components(forest.select("set_id", "root")).toDF(
        "set_id", "component"
    )
    link_counts = forest.groupBy("set_id").agg(F.sum("links").alias("links"))
    clustered = classes.join(link_counts, "set_id", "left").join(
        components, "set_id", "left"
    )
    return digests.join(clustered, _SET_KEY).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, set_id) AS component_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )


def _build_candidate_sets(
    corpus: DataFrame, classes: DataFrame, width: int, ratio: Fraction
) -> DataFrame:
    """Return ``set_id``, ``copies`` and ``shingles`` for the classes that cannot be pruned.

    Pruning only needs a lower bound on the number of singleton shingles, so it samples part of the
    hash range. Any class for which the sample is inconclusive is passed on to the join.
    """
    hash_limit = int(min(1, 1 - ratio + _SCREENING_MARGIN) * (1 << _HASH_BITS))

    def build_sampled_sets(block: blocks.TextBlock) -> tuple:
        return block.rows["doc_id"], blocks.to_list_array(
            *_build_shingle_sets(block, width, hash_limit)
        )

    def build_full_sets(block: blocks.TextBlock) -> tuple:
        shingles = blocks.to_list_array(*_build_shingle_sets(block, width))
        return block.rows["doc_id"], block.rows["copies"], shingles

    sampled_sets = blocks.map_blocks(
        corpus, build_sampled_sets, "set_id long, shingles array<long>"
    )
    shingle_counts = _explode_shingles(sampled_sets).groupBy("shingle")
    shingle_counts = shingle_counts.agg(
        F.count("*").alias("count"), F.min("set_id").alias("set_id")
    )
    singleton_counts = (
        shingle_counts.filter("count = 1")
        .groupBy("set_id")
        .agg(F.count("*").alias("solitary"))
    )
    max_overlap = F.col("size") - F.coalesce("solitary", F.lit(0))
    candidates = classes.filter("size > 0").join(singleton_counts, "set_id", "left")
    candidates = candidates.filter(max_overlap >= _min_overlap(ratio))
    lookup = materialize_lookup_table(
        candidates.selectExpr("set_id AS doc_id", "copies"), "linkable-classes"
    )
    schema = "set_id long, copies long, shingles array<long>"
    return stored(
        blocks.map_blocks(corpus.join(lookup, "doc_id"), build_full_sets, schema),
        "shingle-sets",
    )


def _sort_shingles_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set after packing every shingle's frequency bucket into the bits above its hash.

    Each small count gets its own bucket, so prefixes favour shingles shared only with near
    duplicates over those that also happen to occur in an unrelated set.
    """
    postings = _explode_shingles(sets, "copies")
    counts = postings.groupBy("shingle").count().filter("count > 1")
    with_counts = postings.join(
        stored(counts, "shingle-counts"), "shingle", "left"
    ).fillna(1, "count")
    sort_key = F.expr(
        f"shingle + shiftleft(least(count, 8 + floor(log2(count)), 31), {_HASH_BITS})"
    )
    sorted_sets = with_counts.select(
        "set_id", "copies", sort_key.alias("shingle")
    ).repartition("set_id")
    sorted_sets = sorted_sets.groupBy("set_id", "copies").agg(
        F.count("*").alias("size"),
        F.sort_array(F.collect_list("shingle")).alias("shingles"),
    )
    return stored(sorted_sets, "ordered-sets")


def _find_shared_prefixes(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the prefix positions (``place``) at which each set could link to another.

    Each row includes its candidate bucket (``meeting``) and that bucket's smallest id (``first``).

    The sets containing a shingle are split into buckets wherever their sizes differ too much to
    match. The smaller of two similar sets has their first common shingle early in its prefix, so a
    bucket is kept only if it contains such a set. Sets are pre-aggregated into narrow size bands
    before any window function runs.
    """
    prefix_length = (F.col("size") - _min_overlap(ratio) + 1).cast("int")
    band = F.floor(8 * F.log2("size")).alias("band")
    exploded_prefix = F.posexplode(F.slice("shingles", 1, prefix_length)).alias(
        "place", "shingle"
    )
    prefixes = sets.select("set_id", "size", band, exploded_prefix)
    in_index_prefix = F.col("size") - F.col("place") >= _min_overlap(
        2 * ratio / (1 + ratio)
    )
    bands = prefixes.groupBy("shingle", "band").agg(
        F.count("*").alias("count"),
        F.min("set_id").alias("first"),
        F.min(_min_overlap(ratio)).alias("needed"),
        F.max("size").alias("largest"),
        F.max(in_index_prefix).alias("early"),
    )
    by_size = Window.partitionBy("shingle").orderBy("band")
    bands = bands.withColumn("gap", F.lag("largest").over(by_size) < F.col("needed"))
    bands = bands.withColumn("gaps", F.count_if("gap").over(by_size))
    by_bucket = Window.partitionBy("shingle", "gaps")
    buckets = bands.select(
        "shingle",
        "band",
        F.xxhash64("shingle", "gaps").alias("meeting"),
        F.min("first").over(by_bucket).alias("first"),
        ((F.sum("count").over(by_bucket) > 1) & F.max("early").over(by_bucket)).alias(
            "useful"
        ),
    )
    candidate_buckets = stored(buckets.filter("useful").drop("useful"), "meetings")
    return prefixes.join(candidate_buckets, ["shingle", "band"]).drop("shingle", "band")


def _assign_groups(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return ``group``, ``set_id``, ``size`` and the prefix positions ``owned`` by that group.

    Any assignment of candidate buckets to groups yields the same links. One group per bucket would
    replicate a set once per prefix shingle, so buckets are grouped by their sets' smallest
    neighbour ids. This co-locates a cluster of near duplicates in one or a few groups.
    """
    min_neighbour_id = F.min("first").over(Window.partitionBy("set_id"))
    shared_prefixes = stored(
        _find_shared_prefixes(sets, ratio).withColumn("first", min_neighbour_id),
        "shared-prefixes",
    )
    group_key = F.xxhash64(F.min("first"), F.max("first")).alias("group")
    bucket_groups = stored(
        shared_prefixes.groupBy("meeting").agg(group_key), "meeting-groups"
    )
    members = shared_prefixes.join(bucket_groups, "meeting").groupBy(
        "group", "set_id", "size"
    )
    return stored(members.agg(F.collect_list("place").alias("owned")), "group-members")


def _replicate_to_cells(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Hash-partition each group into blocks and replicate each set to every pair with its block.

    A group gets enough blocks for each cell to fit in memory, and more if tasks would be idle.
    """
    target_blocks = math.isqrt(2 * get_shuffle_partitions(sets.sparkSession)) + 1
    blocks_for_memory = F.least(F.ceil(F.sum("size") / BLOCK_SHINGLES), F.count("*"))
    blocks_for_parallelism = F.least(
        F.ceil(F.count("*") / SETS_PER_BLOCK), F.lit(target_blocks)
    )
    block_counts = members.groupBy("group").agg(
        F.greatest(blocks_for_memory, blocks_for_parallelism).alias("blocks")
    )
    replicated = members.join(stored(block_counts, "group-blocks"), "group")
    replicated = replicated.join(sets.drop("size"), "set_id").selectExpr(
        "*",
        "pmod(xxhash64(set_id), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    return replicated.selectExpr(
        "*", "least(block, other) AS low", "greatest(block, other) AS high"
    )


def _join_cell(cell: pa.Table, ratio: Fraction) -> pa.Table:
    """Return each linked set's id, smallest connected id and link count within one cell."""
    ids, copies, sizes, block = map(
        np.asarray, cell.select(["set_id", "copies", "size", "block"])
    )
    positions = cell["owned"].combine_chunks()
    owned = np.zeros(sizes.sum(), bool)
    owned[
        blocks.lengths_to_offsets(sizes)[positions.value_parent_indices()]
        + positions.flatten()
    ] = True
    pairs = find_similar_sets(
        elements=cell["shingles"].combine_chunks().flatten().to_numpy(),
        sizes=sizes,
        in_tree=block == cell["low"].to_numpy(),
        probing=block == cell["high"].to_numpy(),
        owned=owned,
        threshold=ratio,
    )
    roots = ids.copy()
    link_counts = np.zeros_like(ids)
    for set_index, neighbours in pairs:
        link_counts[set_index] += copies[neighbours].sum()
        link_counts[neighbours] += copies[set_index]
        if (
            len(roots_to_merge := np.unique(roots[np.append(neighbours, set_index)]))
            > 1
        ):
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    is_linked = link_counts > 0
    return pa.table(
        {
            "set_id": ids[is_linked],
            "root": roots[is_linked],
            "links": link_counts[is_linked],
        }
    )


def _min_overlap(ratio: Fraction) -> Column:
    """Return the minimum number of shingles a set must share: ``ceil(size * ratio)``."""
    return F.expr(
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )


def _explode_shingles(sets: DataFrame, *extra_cols: str) -> DataFrame:
    return sets.select("set_id", *extra_cols, F.explode("shingles").alias("shingle"))


def _compute_set_digests(width: int, block: blocks.TextBlock) -> tuple:
    """Return each document's id, shingle set size and two hash sums that fingerprint the set.

    Empty sets use the document id as their digest so that they are not grouped together.
    """
    shingles, offsets = _build_shingle_sets(block, width)
    ids = block.rows["doc_id"].to_numpy()
    sizes = np.diff(offsets)
    digest, checksum = (
        np.diff(blocks.lengths_to_offsets(values)[offsets])
        for values in (shingles, mix64(shingles).view(np.int64))
    )
    return ids, sizes, np.where(sizes > 0, digest, ids), checksum


def _build_shingle_sets(
    block: blocks.TextBlock, width: int, hash_limit: int = 1 << _HASH_BITS
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes below ``hash_limit``, and per-text offsets."""
    starts, ends = block.words()
    lowercased = np.frombuffer(block.data.tobytes().lower(), np.uint8)
    word_counts = np.diff(starts.searchsorted(block.offsets))
    # Zero-pad short texts to one full window.
    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    word_offsets = blocks.lengths_to_offsets(padded_counts)
    word_hashes = np.zeros(word_offsets[-1], np.uint64)
    word_hashes[blocks.ranges(word_offsets[:-1], word_counts)] = span_hashes(
        lowercased, starts, ends
    )

    window_counts = np.maximum(padded_counts - width + 1, 0)
    hashes = window_hashes(word_hashes, width)[
        blocks.ranges(word_offsets[:-1], window_counts)
    ]
    hashes = (hashes >> 64 - _HASH_BITS).view(np.int64)
    selected = np.flatnonzero(hashes < hash_limit)
    hashes = hashes[selected]
    offsets = selected.searchsorted(blocks.lengths_to_offsets(window_counts))
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    row_indices = np.repeat(np.arange(block.size), np.diff(offsets))
    distinct_indices = np.flatnonzero(blocks.run_start_mask(row_indices, hashes))
    return hashes[distinct_indices], distinct_indices.searchsorted(offsets)
