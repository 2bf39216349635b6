"""A log-frequency Bloom filter, which stores approximate counts without storing keys.

Each count is quantised to a logarithmic *level*, and its key is inserted once for every level up to that one.
A lookup probes successive levels until the first miss. It never underestimates the level, and each extra level
requires a separate false positive (Talbot and Osborne, Randomised language modelling for statistical
machine translation, 2007). All bits of a probe fall in one 64-bit cell, so each probe is a single memory access,
and all probes for a key fall in the same small *block* of cells.
"""

from collections.abc import Sequence

import numpy as np

from turnout.llm import arrays
from turnout.llm.exchange import assign_buckets

# The minimum count for each level (1, 2, 3, 4, 6, 8, 12, ...) and the estimated count that each level represents.
_LEVEL_THRESHOLDS = np.unique(np.ceil(2 ** (np.arange(124) / 2))).astype(np.int64)
LEVEL_COUNTS = np.concatenate(
    [[0], np.sqrt(_LEVEL_THRESHOLDS[:-1] * (_LEVEL_THRESHOLDS[1:] - 1.0))]
)

# These settings give a false positive rate of about 1% per probe.
BITS_PER_ENTRY = 12
_BITS_PER_PROBE = 5

BLOCK_CELLS = 64

# Precompute the probe bitmasks, since a lookup is cheaper than setting bits individually.
_PATTERN_HASHES = arrays.mix64(
    np.arange(2**14 * _BITS_PER_PROBE, dtype=np.uint64)
).reshape(_BITS_PER_PROBE, -1)
_BIT_PATTERNS = np.bitwise_or.reduce(np.uint64(1) << (_PATTERN_HASHES & 63))


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_LEVEL_THRESHOLDS, counts, side="right")


def build_shard(keys: np.ndarray, count_tables: Sequence[np.ndarray]) -> np.ndarray:
    """Build a filter shard encoding each key's count in every table. Zero counts use no space."""
    table_levels = [quantize_counts(counts) for counts in count_tables]
    cells = np.zeros(
        sum(levels.sum() for levels in table_levels) * BITS_PER_ENTRY // 64
        + BLOCK_CELLS,
        np.uint64,
    )
    for table_index, levels in enumerate(table_levels):
        seeds = _seeds(keys, table_index)
        active_indices = np.flatnonzero(levels)
        level = 1
        block_offsets = _block_offsets(seeds, len(cells))
        while len(active_indices):
            np.bitwise_or.at(
                cells,
                *_probe(seeds[active_indices], block_offsets[active_indices], level)
            )
            active_indices = active_indices[levels[active_indices] > level]
            level = level + 1
    return cells


def read_levels(
    cells: np.ndarray, shard_offsets: np.ndarray, keys: np.ndarray, table_index: int
) -> np.ndarray:
    """Look up each key's level in one table. ``cells`` holds concatenated shards delimited by ``shard_offsets``."""
    shard_ids = assign_buckets(keys, len(shard_offsets) - 1)
    seeds = _seeds(keys, table_index)
    block_offsets = shard_offsets[shard_ids] + _block_offsets(
        seeds, np.diff(shard_offsets)[shard_ids]
    )
    active_indices = np.arange(len(keys))
    levels = np.zeros(len(keys), np.uint8)
    for level in range(1, len(LEVEL_COUNTS)):
        cell_indices, bitmasks = _probe(seeds, block_offsets, level)
        hits = np.flatnonzero(cells.take(cell_indices) & bitmasks == bitmasks)
        if not len(hits):
            break
        seeds = seeds.take(hits)
        block_offsets = block_offsets.take(hits)
        active_indices = active_indices.take(hits)
        levels[active_indices] = level
    return levels


def _seeds(keys: np.ndarray, table_index: int) -> np.ndarray:
    return arrays.mix64(keys + np.uint64(table_index + 1))


def _block_offsets(seeds: np.ndarray, n_cells: np.ndarray | int) -> np.ndarray:
    return (seeds >> 32).view(np.int64) * (n_cells - BLOCK_CELLS + 1) >> 32


def _probe(
    seeds: np.ndarray, block_offsets: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bitmask for each key at the given level."""
    hashes = (
        seeds * np.uint64(pow(int(arrays.GOLDEN_GAMMA), level, 2**64)) >> 44
    ).view(np.int64)
    return block_offsets + (hashes & BLOCK_CELLS - 1), _BIT_PATTERNS.take(
        hashes // BLOCK_CELLS
    )
