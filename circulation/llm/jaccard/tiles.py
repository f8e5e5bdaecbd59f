"""Pairwise comparison within a tile: bitmap filtering followed by exact verification.

A tile is a bounded group of similarly sized documents. Each is assigned to the tile's rows, its
columns or both, and only row-column pairs are compared. A hub is on both sides and sorts first,
so documents connected through it need not be compared with each other.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from circulation.llm.jaccard.shingles import Similarity

ROWS = 0b001
COLUMNS = 0b010
BOTH_SIDES = 0b011
HUB = 0b111
TILE_KEYS = ["leader", "band", "row_block", "column_block"]
PLACEMENT_COLUMNS = [*TILE_KEYS, "side", "label", "id"]

_RESULTS_PER_BATCH = 10_000
_ROWS_PER_READ = 256

Members = list[dict]


def filter_by_bitmap(placed: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each `id` in a pair that passes the bitmap filter, with its `band` and new `leader`.

    The new leader is the minimum id in its connected component of the tile's candidate pairs.
    """

    def assign_leaders(members: Members) -> Iterator[tuple]:
        roots = np.arange(len(members))
        for i, candidates in _iter_candidates(members, similarity):
            merged_roots = np.append(roots[candidates], i)
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
        for index in np.flatnonzero(np.bincount(roots)[roots] > 1):
            yield members[roots[index]]["id"], members[index]["band"], members[index][
                "id"
            ]

    return _map_tiles(placed, assign_leaders, ["leader", "band", "id"])


def with_partner(placed: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the `PLACEMENT_COLUMNS` of each member that has a candidate match.

    A candidate must pass the bitmap filter and have a different `label`.
    """

    def filter_members(members: Members) -> Iterable[tuple]:
        labels = np.array([member["label"] for member in members])
        has_candidate = np.zeros(len(members), bool)
        for i, candidates in _iter_candidates(members, similarity):
            if len(candidates := candidates[labels[candidates] != labels[i]]):
                has_candidate[i] = has_candidate[candidates] = True
        return map(itemgetter(*PLACEMENT_COLUMNS), compress(members, has_candidate))

    return _map_tiles(placed, filter_members, PLACEMENT_COLUMNS)


def links(placed: DataFrame, similarity: Similarity, spanning: bool) -> DataFrame:
    """Return the similar pairs in each tile as `a` < `b`, with their `overlap` and `union` sizes.

    Pairs with the same `label` are skipped. With `spanning`, so are pairs already connected by
    edges found in the tile, so a cluster of near-duplicates costs one intersection per document.
    """

    def verify_pairs(members: Members) -> Iterator[tuple]:
        labels = np.array([member["label"] for member in members])
        sets = [np.frombuffer(member["shingles"], np.uint64) for member in members]
        for i, candidates in _iter_candidates(members, similarity):
            while len(candidates := candidates[labels[candidates] != labels[i]]):
                j, candidates = candidates[0], candidates[1:]
                overlap = _intersection_size(sets[i], sets[j])
                total_size = len(sets[i]) + len(sets[j])
                if similarity.holds(overlap, total_size):
                    min_id, max_id = sorted((members[i]["id"], members[j]["id"]))
                    yield min_id, max_id, overlap, total_size - overlap
                    if spanning:
                        labels[labels == labels[i]] = labels[j]

    return _map_tiles(placed, verify_pairs, ["a", "b", "overlap", "union"])


def _iter_candidates(
    members: Members, similarity: Similarity
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each member's index with the earlier indices that pass the bitmap filter, if any.

    Candidates are sorted by Hamming distance, so the likeliest matches come first.
    """
    sizes = np.array([member["size"] for member in members])
    sides = np.array([member["side"] for member in members])
    bitmaps = [np.frombuffer(member["signature"], np.uint64) for member in members]
    width = min(map(len, bitmaps))
    folded = np.array(
        [np.bitwise_xor.reduce(bitmap.reshape(-1, width)) for bitmap in bitmaps]
    )
    for i in range(1, len(members)):
        distances = np.bitwise_count(folded[:i] ^ folded[i]).sum(axis=1, dtype=np.int64)
        total_sizes = sizes[:i] + sizes[i]
        max_overlap = np.minimum(
            (total_sizes - distances) // 2, np.minimum(sizes[:i], sizes[i])
        )
        is_row_column_pair = (sides[:i] | sides[i]) >= BOTH_SIDES
        (candidates,) = np.nonzero(
            is_row_column_pair & similarity.holds(max_overlap, total_sizes)
        )
        if len(candidates):
            yield i, candidates[np.argsort(distances[candidates], kind="stable")]


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted arrays."""
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


def _map_tiles(
    placed: DataFrame,
    compare: Callable[[Members], Iterable[tuple]],
    output_cols: list[str],
) -> DataFrame:
    """Stream each tile through `compare`, which returns rows of the integer `output_cols`."""

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_READ):
                yield from batch[start : start + _ROWS_PER_READ].to_pylist()

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.array(rows, np.int64).reshape(-1, len(output_cols)).T), output_cols
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = []
        for _, members in groupby(iter_members(batches), itemgetter(*TILE_KEYS)):
            results += compare(list(members))
            if len(results) >= _RESULTS_PER_BATCH:
                yield to_batch(results)
                results = []
        yield to_batch(results)

    # Set the partition count so AQE does not coalesce: tiles cost far more than their size suggests.
    num_partitions = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [*TILE_KEYS, col("side") != HUB, "id"]
    sorted_df = placed.repartition(num_partitions, *TILE_KEYS).sortWithinPartitions(
        sort_keys
    )
    return sorted_df.mapInArrow(
        process_partition, ", ".join(f"`{name}` bigint" for name in output_cols)
    )
