"""Jaccard similarity join of ordered sets using a prefix tree.

Sets with a common prefix share a path, so a probe's overlap with that prefix is computed once for
all of them. All probes traverse the tree together. A probe is pruned at a node if its overlap so
far, plus the smaller of its remaining length and the subtree's longest suffix length, cannot reach
the threshold.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Split long paths into edges of this many elements so that probes can be pruned early.
_LONGEST_EDGE = 256
_MEMBERSHIP_BYTES = 32 * 1024 * 1024


class OrderedSet(NamedTuple):
    """A set of ``size`` elements. ``shared`` lists those that may be in other sets, ascending."""

    size: int
    shared: np.ndarray


class Match(NamedTuple):
    """The index of a stored set, with the indices and overlap counts of its matching probes."""

    stored: int
    probes: np.ndarray
    overlaps: np.ndarray


class _Node(NamedTuple):
    """A trie node with its incoming ``edge``. ``ending`` has (index, size) per set ending here."""

    edge: np.ndarray
    longest_remainder: int
    smallest_size: int
    ending: list[tuple[int, int]]
    children: list["_Node"]


def find_similar_sets(
    stored: Sequence[OrderedSet], probes: Sequence[OrderedSet], threshold: Fraction
) -> Iterator[Match]:
    """Yield all stored set and probe matches with Jaccard similarity of at least ``threshold``."""
    if not stored or not probes:
        return
    universe = np.unique(np.concatenate([stored_set.shared for stored_set in stored]))
    roots = _build_tree(
        [OrderedSet(size, universe.searchsorted(elements)) for size, elements in stored]
    )
    batch_size = max(_MEMBERSHIP_BYTES // max(len(universe), 1), 1)
    for offset in range(0, len(probes), batch_size):
        for match in _traverse(
            roots, universe, probes[offset : offset + batch_size], threshold
        ):
            yield match._replace(probes=match.probes + offset)


def _build_tree(sets: Sequence[OrderedSet]) -> list[_Node]:
    """Build a path-compressed trie. Lexicographic order makes each subtree's sets contiguous."""
    order = sorted(
        range(len(sets)), key=lambda index: sets[index].shared.astype(">u4").tobytes()
    )
    paths = [sets[index].shared for index in order]
    sizes = [sets[index].size for index in order]
    lengths = [len(path) for path in paths]
    prefix_lengths = [_common_prefix_length(*pair) for pair in pairwise(paths)]

    roots: list[_Node] = []
    stack = [(roots, 0, len(paths), 0)]
    while stack:
        siblings, low, high, depth = stack.pop()
        end = min(lengths[low], depth + _LONGEST_EDGE, *prefix_lengths[low : high - 1])
        children_start = next(
            (index for index in range(low, high) if lengths[index] > end), high
        )
        max_remaining = max(lengths[low:high]) - depth
        min_size = min(sizes[low:high])
        terminal_sets = list(zip(order[low:children_start], sizes[low:children_start]))
        siblings.append(
            _Node(paths[low][depth:end], max_remaining, min_size, terminal_sets, [])
        )
        if children_start < high:
            split_points = [
                index
                for index in range(children_start + 1, high)
                if prefix_lengths[index - 1] == end
            ]
            child_ranges = pairwise([children_start, *split_points, high])
            stack += [
                (siblings[-1].children, *child_range, end)
                for child_range in child_ranges
            ]
    return roots


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _traverse(
    roots: list[_Node],
    universe: np.ndarray,
    probes: Sequence[OrderedSet],
    threshold: Fraction,
) -> Iterator[Match]:
    elements = np.concatenate([probe.shared for probe in probes])
    probe_ids = np.repeat(
        np.arange(len(probes)), [len(probe.shared) for probe in probes]
    )
    element_ids = universe.searchsorted(elements)
    in_universe = np.append(universe, -1)[element_ids] == elements
    element_ids = element_ids[in_universe]
    probe_ids = probe_ids[in_universe]
    membership = np.zeros((len(universe), len(probes)), dtype=np.uint8)
    membership[element_ids, probe_ids] = 1
    # Sorted ascending, so one binary search counts each probe's elements from a given one onward.
    flat_indices = probe_ids * len(universe) + element_ids
    probe_ends = probe_ids.searchsorted(np.arange(len(probes)), side="right")

    # overlap / (a + b - overlap) >= p / q  if and only if  (p + q) * overlap >= p * (a + b)
    p, q = threshold.as_integer_ratio()
    sizes = np.array([probe.size for probe in probes])
    stack = [
        (root, np.arange(len(probes)), np.zeros(len(probes), np.int64))
        for root in roots
    ]
    while stack:
        node, candidates, overlaps = stack.pop()
        if len(node.edge):
            remaining = probe_ends[candidates] - flat_indices.searchsorted(
                candidates * len(universe) + node.edge[0]
            )
            upper_bounds = overlaps + np.minimum(remaining, node.longest_remainder)
            can_match = (p + q) * upper_bounds >= p * (
                sizes[candidates] + node.smallest_size
            )
            candidates, overlaps = candidates[can_match], overlaps[can_match]
            if not len(candidates):
                continue
            overlaps = (
                overlaps
                + membership[node.edge].sum(axis=0, dtype=np.uint16)[candidates]
            )
        for stored_index, size in node.ending:
            is_match = (p + q) * overlaps >= p * np.maximum(sizes[candidates] + size, 1)
            if is_match.any():
                yield Match(stored_index, candidates[is_match], overlaps[is_match])
        stack += [(child, candidates, overlaps) for child in node.children]
