"""NumPy and Arrow helpers for processing size-limited batches within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# Matches Spark's xxhash64 seed, so that Python and the JVM produce the same hash for a string.
HASH_SEED = 42

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

BATCH_BYTES = 2 * 1024**2


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_texts(texts: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, texts, repeat(HASH_SEED)), np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's zero-based position in its group."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(counts)[parent_indices],
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first appearance, and each value's dictionary index."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is at most ``limit``."""
    starts = np.flatnonzero(changes(lengths_to_offsets(weights)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that the ``text`` column of each holds about ``target_bytes`` bytes."""
    # Python workers are reused, and Arrow would otherwise retain memory allocated by the previous task.
    pa.default_memory_pool().release_unused()
    for batch in batches:
        for rows in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[rows]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, and the text offsets. ``texts`` must not contain nulls."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and its offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split binary texts on ASCII whitespace and return the distinct words, dictionary indices and text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
    words = word_lists.flatten().view(pa.binary())
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Drop the empty strings produced by leading or trailing whitespace.
    if not (is_nonempty := pc.binary_length(words).to_numpy() > 0).all():
        words = words.filter(is_nonempty)
        offsets = lengths_to_offsets(is_nonempty)[offsets]
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def merge_spans(
    group_ids: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort spans within each group and merge adjacent or overlapping ones. All values must be below 2**31."""
    base = group_ids.astype(np.int64) << 32
    start = np.sort(base + start)
    end = np.sort(base + end)
    is_new_span = np.ones(len(start), bool)
    is_new_span[1:] = start[1:] > end[:-1]
    start = start[is_new_span]
    end = end[np.roll(is_new_span, -1)]
    return start >> 32, start & 0xFFFFFFFF, end & 0xFFFFFFFF
