"""Shingle sets, and the compact summaries that are shuffled instead of the full sets."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from circulation.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    expand_ranges,
    find_run_starts,
    sort_within,
    hash_spans,
    split_words,
    hash_windows,
)
from circulation.llm.batches import slice_batches, aggregate_vector

_FREQUENCY_BUCKETS = 1 << 21
_RANK_BITS = 16
_MIN_SIGNATURE_BITS = 128


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold, `percent`, over shingles that are `words` words long.

    Words are split on ASCII whitespace, and A to Z are lower-cased. A text with fewer words is a
    single shingle, and a text with no words matches nothing. Shingles are compared by 64-bit hash.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def holds(self, overlap, total_size):
        """Return whether two sets meet the threshold, given their overlap and summed sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order, and their offsets."""
    data, starts, ends, offsets = split_words(pc.ascii_lower(texts))
    hashes, offsets = hash_windows(
        hash_spans(data, starts, ends), offsets, shingle_size
    )
    distinct_indices = find_run_starts(hashes, offsets)
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def build_bitmap_signatures(
    hashes: np.ndarray, offsets: np.ndarray, similarity: Similarity
) -> pa.Array:
    """Build a bitmap for each set by toggling the bit that each shingle hashes to.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric
    difference (Sandes, Teodoro and Melo, 2020). The width is a power of two that grows with the
    set, so the bound stays tight for long texts and a wide bitmap can be XOR-folded to the width
    of a narrow one.
    """
    sizes = np.diff(offsets)
    max_distances = 2 * sizes * (100 - similarity.percent) / (100 + similarity.percent)
    widths = 1 << np.ceil(
        np.log2(np.maximum(6 * max_distances, _MIN_SIGNATURE_BITS))
    ).astype(int)
    bit_offsets = lengths_to_offsets(widths)
    bit_indices = np.repeat(bit_offsets[:-1], sizes) + (
        hashes.view(np.int64) & np.repeat(widths - 1, sizes)
    )
    flip_counts = np.bincount(bit_indices, minlength=bit_offsets[-1]).astype(np.uint8)
    return binary_array(np.packbits(flip_counts & 1), bit_offsets // 8).cast(
        pa.binary()
    )


def with_shingle_summaries(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the shingle set's `size`, `digest`, `signature` and `prefix` per `id` and `text`.

    The prefix holds just enough of the set's rarest shingles that similar sets must have one in
    common (Chaudhuri, Ganti and Kaushik, 2006). Frequencies are counted over all texts in a fixed
    number of hash buckets. Any global ordering gives exact results; this one keeps boilerplate
    out of prefixes.
    """

    def count_shingles(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        np.add.at(
            counts,
            _frequency_bucket(build_shingle_sets(batch["text"], similarity.words)[0]),
            1,
        )

    counts = aggregate_vector(texts.select("text"), _FREQUENCY_BUCKETS, count_shingles)
    ranks = np.searchsorted(np.unique(counts), counts).clip(max=(1 << _RANK_BITS) - 1)
    broadcast_ranks = texts.sparkSession.sparkContext.broadcast(ranks.astype(np.uint16))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, offsets = build_shingle_sets(batch["text"], similarity.words)
            sizes = np.diff(offsets)
            prefix_lengths = np.minimum(
                sizes, sizes * (100 - similarity.percent) // 100 + 1
            )
            rank = broadcast_ranks.value[_frequency_bucket(hashes)].astype(np.uint64)
            tokens = rank << (64 - _RANK_BITS) | hashes >> _RANK_BITS
            sort_within(tokens, offsets)
            prefixes = tokens[
                expand_ranges(offsets[:-1], offsets[:-1] + prefix_lengths)
            ].view(np.int64)
            digests = [
                xxhash.xxh3_128_digest(shingles)
                for shingles in np.split(hashes, offsets[1:-1])
            ]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "size": sizes,
                    "digest": digests,
                    "signature": build_bitmap_signatures(hashes, offsets, similarity),
                    "prefix": list_array(prefixes, lengths_to_offsets(prefix_lengths)),
                }
            )

    schema = (
        "id bigint, size bigint, digest binary, signature binary, prefix array<bigint>"
    )
    return texts.mapInArrow(summarise, schema)


def with_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the shingle set's `size`, `signature` and sorted `shingles` per `id` and `text`."""

    def compute_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, offsets = build_shingle_sets(batch["text"], similarity.words)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "size": np.diff(offsets),
                    "signature": build_bitmap_signatures(hashes, offsets, similarity),
                    "shingles": binary_array(hashes, 8 * offsets).cast(pa.binary()),
                }
            )

    return texts.mapInArrow(
        compute_sets, "id bigint, size bigint, signature binary, shingles binary"
    )


def _frequency_bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_FREQUENCY_BUCKETS - 1)
