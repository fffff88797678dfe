"""Deep-shallow suffix sorting, vectorized across all unsorted groups in a batch.

See Manzini and Ferragina, "Engineering a lightweight suffix array construction algorithm", 2004.
Multikey quicksort separates suffixes that differ early. It would rescan long common prefixes at
every split, so each group still tied at a shallow depth is inserted into a blind trie. The trie
tests single bits during descent and compares a suffix in full only with the leaf it reaches.
"""

from __future__ import annotations

import numpy as np

from minutebars.llm.arrays import keep_low_bytes, uint64_windows

SHALLOW_BYTES = 24

_POWERS_OF_TWO = np.array([2**bit for bit in range(64)], np.uint64)


def suffix_ranks(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_BYTES,
) -> np.ndarray:
    """Return the rank of each suffix at ``starts``, ordered by bucket and then by bytes.

    Only the first ``depth`` bytes are compared, and every suffix must be at least that long. Ties
    share the lowest rank, so a rank identifies a group with a common prefix of that length.
    """
    ranks = np.searchsorted(np.sort(buckets), buckets)
    words = uint64_windows(data)
    shallow_depth = min(shallow_depth, depth)
    tied = _multikey_quicksort(words, starts, ranks, shallow_depth)
    ranks[tied] += _BlindTries(
        words, starts[tied], ranks[tied], shallow_depth, depth
    ).ranks()
    return ranks


def _sort_keys(
    words: np.ndarray, positions: np.ndarray, n_bytes: np.ndarray | int
) -> np.ndarray:
    """Encode up to eight bytes at each position as an integer that preserves lexicographic order."""
    return keep_low_bytes(words[positions], n_bytes).byteswap()


def _multikey_quicksort(
    words: np.ndarray, starts: np.ndarray, ranks: np.ndarray, depth: int
) -> np.ndarray:
    """Refine ``ranks`` in place to ``depth`` bytes and return the indices of suffixes still tied.

    Each pass does a three-way partition of every group around a random pivot. Only the partition
    equal to the pivot advances to the next eight bytes.
    """
    active = np.random.default_rng(0).permutation(len(starts))
    matched_bytes = np.zeros(len(starts), np.int64)
    pivots = np.empty(len(starts), np.uint64)
    partition_sizes = np.zeros(3 * len(starts), np.int64)
    tied = [active[:0]]
    while len(active):
        group = ranks[active]
        keys = _sort_keys(words, starts[active] + matched_bytes, depth - matched_bytes)
        pivots[group] = keys
        pivot = pivots[group]
        ge_pivot = keys >= pivot
        gt_pivot = keys > pivot
        base_index = 3 * group
        partition = base_index + ge_pivot + gt_pivot
        np.add.at(partition_sizes, partition, 1)
        ranks[active] = (
            group
            + ge_pivot * partition_sizes[base_index]
            + gt_pivot * partition_sizes[base_index + 1]
        )
        matched_bytes += 8 * (ge_pivot ^ gt_pivot)
        is_tied = partition_sizes[partition] > 1
        reached_depth = matched_bytes >= depth
        partition_sizes[partition] = 0
        tied.append(active[is_tied & reached_depth])
        unsorted = np.flatnonzero(is_tied & ~reached_depth)
        active = active[unsorted]
        matched_bytes = matched_bytes[unsorted]
    return np.concatenate(tied)


class _BlindTries:
    """One binary blind trie per group of suffixes with a common prefix of ``shallow_depth`` bytes.

    Inserting suffix ``s`` creates node ``s``, which stores only the index of the bit it tests.
    ``links`` holds that node's edges at ``2 * s`` and ``2 * s + 1``, and each group's root edge after
    all node edges. An edge points to an internal node or, as ``~s``, to the leaf of suffix ``s``.
    """

    def __init__(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        groups: np.ndarray,
        shallow_depth: int,
        depth: int,
    ) -> None:
        self.numbers = words
        self.starts = starts
        self.shallow = shallow_depth
        self.depth = depth
        self.roots = 2 * len(starts) + groups
        self.tested_bit = np.zeros(len(starts), np.int64)
        self.links = np.zeros(self.roots.max(initial=0) + 1, np.int64)
        suffixes = np.arange(len(starts))
        self.links[self.roots] = ~suffixes
        pending = suffixes[self.links[self.roots] != ~suffixes]
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank within its group: the number of suffixes in leaves to its left."""
        ranks = np.zeros(len(self.starts), np.int64)
        edge_counts = np.zeros_like(self.links)
        suffixes = np.arange(len(self.starts))
        nodes = self.links[self.roots]
        while (is_internal := nodes >= 0).any():
            suffixes = suffixes[is_internal]
            nodes = nodes[is_internal]
            is_right = self._bit(suffixes, self.tested_bit[nodes])
            np.add.at(edge_counts, 2 * nodes + is_right, 1)
            ranks[suffixes] += is_right * edge_counts[2 * nodes]
            nodes = self.links[2 * nodes + is_right]
        return ranks

    def _insert(self, suffixes: np.ndarray) -> np.ndarray:
        """Skip suffixes equal to a leaf, insert at most one new leaf per edge, and return the rest."""
        total_bits = np.full(len(suffixes), 8 * self.depth)
        leaves = ~self.links[self._descend(suffixes, total_bits)]
        mismatch = self._first_mismatch(suffixes, leaves)
        suffixes = suffixes[mismatch < total_bits]
        mismatch = mismatch[mismatch < total_bits]
        edges, selected = np.unique(
            self._descend(suffixes, mismatch), return_index=True
        )
        new_nodes = suffixes[selected]
        is_right = self._bit(suffixes[selected], mismatch[selected])
        self.tested_bit[new_nodes] = mismatch[selected]
        self.links[2 * new_nodes + is_right] = ~new_nodes
        self.links[2 * new_nodes + 1 - is_right] = self.links[edges]
        self.links[edges] = new_nodes
        return np.delete(suffixes, selected)

    def _descend(self, suffixes: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the edge each suffix reaches by traversing nodes that test bits below its limit."""
        edges = self.roots[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self.links[edges[active]]
            can_descend = (nodes >= 0) & (self.tested_bit[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            edges[active] = 2 * nodes + self._bit(
                suffixes[active], self.tested_bit[nodes]
            )
        return edges

    def _first_mismatch(
        self, suffixes: np.ndarray, other_suffixes: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first differing bit of each suffix pair, or ``8 * depth`` if equal."""
        mismatch = np.full(len(suffixes), 8 * self.depth)
        tied = np.arange(len(suffixes))
        pair_starts = self.starts[np.stack([suffixes, other_suffixes])]
        for offset in range(self.shallow, self.depth, 8):
            keys, other_keys = _sort_keys(
                self.numbers, pair_starts[:, tied] + offset, self.depth - offset
            )
            differs = keys != other_keys
            remaining_bits = np.searchsorted(
                _POWERS_OF_TWO, (keys ^ other_keys)[differs], "right"
            )
            mismatch[tied[differs]] = 8 * (offset + 8) - remaining_bits
            tied = tied[~differs]
        return mismatch

    def _bit(self, suffixes: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
        byte = (self.numbers[self.starts[suffixes] + bit_indices // 8] & 0xFF).view(
            np.int64
        )
        return byte >> (7 - bit_indices % 8) & 1
