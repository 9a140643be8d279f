"""Byte-pair merging that avoids rescanning its input, so it scales to very long pre-tokens."""

from collections.abc import Mapping


class RankQueue:
    """A priority queue of candidate merge positions, with one bucket per merge rank.

    A three-level bitmap tracks non-empty buckets: a bit is set if any of its 64 children is.
    Finding the lowest rank takes three find-first-set operations, regardless of queue size.
    """

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[int]] = {}
        self._leaves = [0] * ((num_ranks >> 6) + 1)
        self._branches = [0] * ((num_ranks >> 12) + 1)
        self._root = 0
        self._unsorted: set[int] = set()

    def __bool__(self) -> bool:
        return self._root != 0

    def push(self, rank: int, position: int) -> None:
        if bucket := self._buckets.get(rank):
            if position > bucket[-1]:
                self._unsorted.add(rank)
            bucket.append(position)
            return
        self._buckets[rank] = [position]
        self._leaves[rank >> 6] |= 1 << (rank & 63)
        self._branches[rank >> 12] |= 1 << (rank >> 6 & 63)
        self._root |= 1 << (rank >> 12)

    def pop(self) -> tuple[int, int]:
        """Remove and return the lowest-ranked (rank, position), breaking ties leftmost first."""
        root = self._root
        branch_index = (root & -root).bit_length() - 1
        branch = self._branches[branch_index]
        leaf_index = (branch_index << 6) + (branch & -branch).bit_length() - 1
        leaf = self._leaves[leaf_index]
        rank = (leaf_index << 6) + (leaf & -leaf).bit_length() - 1

        bucket = self._buckets[rank]
        if rank in self._unsorted:
            self._unsorted.remove(rank)
            bucket.sort(reverse=True)
        position = bucket.pop()
        if not bucket:
            self._leaves[leaf_index] = leaf = leaf & (leaf - 1)
            if not leaf:
                self._branches[branch_index] = branch = branch & (branch - 1)
                if not branch:
                    self._root = root & (root - 1)
        return rank, position


def merge_pairs(data: bytes, ranks: Mapping[bytes, int], queue: RankQueue) -> list[int]:
    """Apply all BPE merges, lowest rank first and leftmost on ties, and return the token ids.

    Tokens form a linked list indexed by start position. A merge leaves stale queue entries for
    its neighbours; an entry is skipped if its rank no longer matches the pair at its position.
    ``queue`` must be empty on entry and is empty on return.
    """
    size, get_rank = len(data), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    pair_ranks = [get_rank(data[start : start + 2]) for start in range(size - 1)] + [
        None
    ]
    for start, rank in enumerate(pair_ranks):
        if rank is not None:
            queue.push(rank, start)

    while queue:
        rank, start = queue.pop()
        if pair_ranks[start] != rank:
            continue
        right = next_start[start]
        next_start[start] = end = next_start[right]
        prev_start[end] = start
        pair_ranks[start] = pair_ranks[right] = None
        for left in (start, prev_start[start]):
            if left >= 0 and next_start[left] < size:
                pair_ranks[left] = rank = get_rank(
                    data[left : next_start[next_start[left]]]
                )
                if rank is not None:
                    queue.push(rank, left)

    token_ids, start = [], 0
    while start < size:
        token_ids.append(ranks[data[start : next_start[start]]])
        start = next_start[start]
    return token_ids
