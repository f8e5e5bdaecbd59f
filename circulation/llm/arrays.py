"""Flat NumPy representations of strings and lists for vectorised batch processing.

Throughout, item `i` of a ragged array is `values[offsets[i]:offsets[i + 1]]`.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordSpans(NamedTuple):
    """The byte range of each word in `data`, with word offsets for each text in the batch."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Expand half-open ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths.to_numpy())


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def interleave_by_mask(
    is_second: pa.Array, first: pa.Array, second: pa.Array
) -> pa.Array:
    """Merge two arrays that were split by the `is_second` mask, restoring the original order."""
    split_order = np.argsort(is_second.to_numpy(zero_copy_only=False), kind="stable")
    inverse_order = np.empty_like(split_order)
    inverse_order[split_order] = np.arange(len(split_order))
    return pa.concat_arrays([first, second]).take(inverse_order)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 output function."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span in 8-byte blocks. Spans must be non-empty."""
    block_counts = (ends - starts + 7) // 8
    block_offsets = lengths_to_offsets(block_counts)
    positions = 8 * np.arange(block_offsets[-1]) + np.repeat(
        starts - 8 * block_offsets[:-1], block_counts
    )
    remaining = (np.repeat(ends, block_counts) - positions).astype(np.uint64)
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    blocks = uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8))
    return np.add.reduceat(
        splitmix64(splitmix64(blocks) + remaining), block_offsets[:-1]
    )


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace."""
    empty, space = (pa.scalar(value, texts.type) for value in ("", " "))
    data, offsets = flatten_bytes(pc.binary_join_element_wise(texts, empty, space))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def hash_windows(
    hashes: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each sliding window of `window_size` values within each item.

    An item shorter than the window produces one hash, and an empty item produces none.
    Returns the hashes, sorted within each item, and their offsets.
    """
    lengths = np.diff(offsets)
    window_counts = np.minimum(lengths, np.maximum(lengths - window_size + 1, 1))
    starts = expand_ranges(offsets[:-1], offsets[:-1] + window_counts)
    parent_lengths = np.repeat(lengths, window_counts)
    window_hashes = hashes[starts]
    for step in range(1, window_size):
        extended = window_hashes * 0x9E3779B97F4A7C15 + hashes.take(
            starts + step, mode="clip"
        )
        window_hashes = np.where(step < parent_lengths, extended, window_hashes)
    window_hashes = splitmix64(window_hashes)
    window_offsets = lengths_to_offsets(window_counts)
    sort_within(window_hashes, window_offsets)
    return window_hashes, window_offsets


def sort_within(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def find_run_starts(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values within each item."""
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    return np.flatnonzero(is_run_start[:-1])
