"""Prefix-tree set similarity join, run by a single task on one bounded cell of sorted sets."""

import sys
from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from comeback.llm.blocks import lengths_to_offsets, ranges


class _Node:
    """A radix tree node: a run of elements shared by all sets in its subtree, plus pruning bounds."""

    def __init__(self, run: np.ndarray):
        self.run = run
        self.sets: list[int] = []
        self.children: dict[int, _Node] = {}
        self.longest_rest = 0
        self.smallest_size = sys.maxsize

    def insert(self, path: np.ndarray, set_id: int, size: int) -> None:
        node = self
        while True:
            prefix_len = min(len(node.run), len(path))
            mismatches = (node.run[:prefix_len] != path[:prefix_len]).nonzero()[0]
            prefix_len = mismatches[0] if len(mismatches) else prefix_len
            if prefix_len < len(node.run):
                node._split(prefix_len)
            path = path[prefix_len:]
            node.longest_rest = max(node.longest_rest, len(path))
            node.smallest_size = min(node.smallest_size, size)
            if not len(path):
                node.sets.append(set_id)
                return
            node = node.children.setdefault(path[0], _Node(path))

    def _split(self, index: int) -> None:
        tail = _Node(self.run[index:])
        tail.sets, tail.children = self.sets, self.children
        tail.longest_rest, tail.smallest_size = self.longest_rest, self.smallest_size
        self.run, self.sets, self.children = self.run[:index], [], {tail.run[0]: tail}
        self.longest_rest += len(tail.run)


def find_similar_sets(
    elements: np.ndarray,
    sizes: np.ndarray,
    in_tree: np.ndarray,
    probing: np.ndarray,
    owned: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each ``in_tree`` set with the ``probing`` sets at Jaccard similarity >= ``threshold``.

    ``elements`` is the concatenation of the sets, each sorted ascending, and ``owned`` has one flag
    per element. A pair is emitted once, and only if its smallest common element is flagged.

    All probes traverse the tree together. The overlap accumulated on the path to a node is reused
    for every set in its subtree, and a probe is pruned from a subtree once the remaining elements
    on either side can no longer reach the required overlap.
    """
    alphabet, codes, counts = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    # Elements unique to one set add no overlap. Dropping them gives near-duplicates longer
    # common prefixes.
    is_shared = counts[codes] > 1
    codes = codes[is_shared]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    offsets = lengths_to_offsets(np.bincount(set_ids, minlength=len(sizes)))
    element_keys = set_ids * len(alphabet) + codes
    owned = owned[is_shared]

    root = _Node(codes[:0])
    for set_id in np.flatnonzero(in_tree):
        root.insert(codes[offsets[set_id] : offsets[set_id + 1]], set_id, sizes[set_id])

    is_probe_element = probing[set_ids]
    postings = set_ids[is_probe_element][np.argsort(codes[is_probe_element])]
    posting_counts = np.bincount(codes[is_probe_element], minlength=len(alphabet))
    posting_starts = lengths_to_offsets(posting_counts)

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return threshold.denominator * overlap >= threshold.numerator * (
            size_sum - overlap
        )

    probes = np.flatnonzero(probing)
    stack = [(child, probes, np.zeros_like(probes)) for child in root.children.values()]
    while stack:
        node, probes, overlap = stack.pop()
        hit_counts = posting_counts[node.run]
        hits = postings[ranges(posting_starts[node.run], hit_counts)]
        node_overlap = np.bincount(hits, minlength=len(sizes))[probes]
        is_active = (overlap > 0) | (node_overlap == 0)
        if not is_active.all():
            first_common = np.full(len(sizes), node.run[-1])
            np.minimum.at(first_common, hits, np.repeat(node.run, hit_counts))
            newly_matched = probes[~is_active]
            is_active[~is_active] = owned[
                element_keys.searchsorted(
                    newly_matched * len(alphabet) + first_common[newly_matched]
                )
            ]

        overlap = overlap + node_overlap
        suffix_starts = element_keys.searchsorted(
            probes * len(alphabet) + node.run[-1], "right"
        )
        max_overlap = overlap + np.minimum(
            offsets[probes + 1] - suffix_starts, node.longest_rest
        )
        is_active &= meets_threshold(
            max_overlap, sizes[probes] + np.maximum(node.smallest_size, max_overlap)
        )
        probes, overlap = probes[is_active], overlap[is_active]
        if not len(probes):
            continue
        for set_id in node.sets:
            is_similar = meets_threshold(overlap, sizes[probes] + sizes[set_id])
            if len(
                matches := probes[is_similar & (~in_tree[probes] | (probes > set_id))]
            ):
                yield set_id, matches
        stack.extend((child, probes, overlap) for child in node.children.values())
