"""Deep-shallow suffix sorting within a single task.

Multikey quicksort orders most suffixes by their first few bytes. Groups still tied at that depth are sorted
with blind tries, which inspect only the branching bits and compare a suffix in full with just one other
(Manzini and Ferragina, Engineering a lightweight suffix array construction algorithm, 2004).
Each step is vectorized across all groups as a single NumPy operation.
"""

from collections.abc import Callable, Iterator

import numpy as np

from turnout.llm.arrays import dictionary_encode, lengths_to_offsets

# A key packs seven bytes of a suffix followed by the number of valid bytes, preserving lexicographic order.
KEY_BYTES = 7
SHALLOW_KEYS = 3

_KEY_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * size) for size in range(KEY_BYTES + 1)], np.uint64
)

KeyReader = Callable[[np.ndarray, np.ndarray | int], np.ndarray]


def sliding_uint64_view(text: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view of the uint64 value starting at each byte offset."""
    return np.ndarray(max(len(text) - 7, 0), f"{byte_order}u8", text, strides=(1,))


def compute_suffix_ranks(
    text: np.ndarray, starts: np.ndarray, ends: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Return the rank of each ``text[start:end]`` in the suffix array, ordered by bucket and then by bytes.

    Equal suffixes within a bucket share their minimum rank. ``text`` must extend at least eight bytes past
    the last end offset.
    """

    def read_key(suffixes: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        end = ends[suffixes]
        offset = np.minimum(starts[suffixes] + KEY_BYTES * depth, end)
        size = np.minimum(end - offset, KEY_BYTES)
        return sliding_uint64_view(text, ">")[offset] & _KEY_MASKS[size] | size.astype(
            np.uint64
        )

    ranks, tied_suffixes = _multikey_quicksort(read_key, buckets)
    if len(tied_suffixes):
        depths = range(
            SHALLOW_KEYS, (ends - starts)[tied_suffixes].max() // KEY_BYTES + 1
        )
        keys = np.column_stack([read_key(tied_suffixes, depth) for depth in depths])
        ranks[tied_suffixes] += _BlindTries(
            keys, dictionary_encode(ranks[tied_suffixes])[1]
        ).ranks()
    return ranks


def _multikey_quicksort(
    read_key: KeyReader, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ranks based on the first ``SHALLOW_KEYS`` keys, and the indices of the suffixes still tied.

    Each step partitions every unsorted range into keys less than, equal to and greater than a random pivot.
    Only the equal partition advances to its next key.
    """
    ranks = np.zeros(len(buckets), np.int64)
    is_tied = np.zeros(len(buckets), bool)
    suffixes = np.random.default_rng(0).permutation(len(buckets))
    partition, partition_starts = (
        buckets[suffixes],
        lengths_to_offsets(np.bincount(buckets))[:-1],
    )
    key, depth = read_key(suffixes, 0), np.zeros(len(suffixes), np.int64)
    while len(suffixes):
        pivots = np.empty(len(partition_starts), np.uint64)
        pivots[partition] = key
        pivot = pivots[partition]
        is_equal = key == pivot
        partition = 3 * partition + is_equal + 2 * (key > pivot)
        sizes = np.bincount(partition, minlength=3 * len(partition_starts)).reshape(
            -1, 3
        )
        partition_starts = (
            partition_starts[:, None] + sizes.cumsum(axis=1) - sizes
        ).ravel()
        ranks[suffixes] = partition_starts[partition]

        depth += is_equal
        is_unresolved = (sizes.ravel()[partition] > 1) & ~(
            is_equal & (key & 0xFF < KEY_BYTES)
        )
        is_tied[suffixes[is_unresolved & (depth == SHALLOW_KEYS)]] = True
        active = np.flatnonzero(is_unresolved & (depth < SHALLOW_KEYS))
        suffixes, partition, key, depth, is_equal = (
            values[active] for values in (suffixes, partition, key, depth, is_equal)
        )
        key[is_equal] = read_key(suffixes[is_equal], depth[is_equal])
        is_nonempty = np.bincount(partition, minlength=len(partition_starts)) > 0
        partition, partition_starts = (np.cumsum(is_nonempty) - 1)[
            partition
        ], partition_starts[is_nonempty]
    return ranks, np.flatnonzero(is_tied)


class _BlindTries:
    """One binary blind trie per group of rows in ``keys``.

    A link points to a leaf, stored as the bitwise complement of its suffix index, or to an internal node, stored
    as the index of the suffix that created it. Node ``n`` has child links ``2n`` and ``2n + 1``; the root links
    are stored after all child links.
    """

    def __init__(self, keys: np.ndarray, group_ids: np.ndarray):
        self._keys = keys
        self._roots = 2 * len(keys) + group_ids
        self._links = np.zeros(3 * len(keys), np.int64)
        self._fork_bit = np.zeros(len(keys), np.int64)
        pending = np.random.default_rng(0).permutation(len(keys))
        self._links[self._roots[pending]] = ~pending
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank within its group: the number of suffixes that sort before it."""
        ranks = np.zeros(len(self._keys), np.int64)
        for active, nodes, branches in self._walk(np.arange(len(ranks))):
            ranks[active] += (
                branches
                * np.bincount(nodes[branches == 0], minlength=len(ranks))[nodes]
            )
        return ranks

    def _insert(self, suffixes: np.ndarray) -> np.ndarray:
        """Insert one suffix at each link where suffixes diverge, and return those that must be retried."""
        leaves = ~self._links[self._descend(suffixes)]
        difference = self._keys[suffixes] ^ self._keys[leaves]
        is_new = difference.any(axis=1)
        suffixes = suffixes[is_new]
        bit_positions = _first_set_bit(difference[is_new])
        links, selected = np.unique(
            self._descend(suffixes, bit_positions), return_index=True
        )
        nodes = suffixes[selected]
        branches = self._bit(nodes, bit_positions[selected])
        self._fork_bit[nodes] = bit_positions[selected]
        self._links[2 * nodes + branches] = ~nodes
        self._links[2 * nodes + 1 - branches] = self._links[links]
        self._links[links] = nodes
        return np.delete(suffixes, selected)

    def _descend(
        self, suffixes: np.ndarray, stop_bits: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the link at which each suffix's traversal ends."""
        links = self._roots[suffixes]
        for active, nodes, branches in self._walk(suffixes, stop_bits):
            links[active] = 2 * nodes + branches
        return links

    def _walk(
        self, suffixes: np.ndarray, stop_bits: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the active indices, their nodes and the branches taken per level. Stop at ``stop_bits``, if given."""
        active = np.arange(len(suffixes))
        nodes = self._links[self._roots[suffixes]]
        while len(active):
            can_descend = nodes >= 0
            if stop_bits is not None:
                can_descend &= self._fork_bit[nodes] < stop_bits[active]
            active = active[can_descend]
            nodes = nodes[can_descend]
            branches = self._bit(suffixes[active], self._fork_bit[nodes])
            yield active, nodes, branches
            nodes = self._links[2 * nodes + branches]

    def _bit(self, suffixes: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        return (
            self._keys[suffixes, bit_positions >> 6].view(np.int64)
            >> (63 - (bit_positions & 63))
            & 1
        )


def _first_set_bit(rows: np.ndarray) -> np.ndarray:
    word_index = (rows != 0).argmax(axis=1)
    mask = rows[np.arange(len(rows)), word_index]
    for shift in (1, 2, 4, 8, 16, 32):
        mask |= mask >> shift
    return 64 * word_index + 64 - np.bitwise_count(mask)
