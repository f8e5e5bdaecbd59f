"""Near-duplicate text detection using MinHash LSH (Broder, 1997) with exact verification."""

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    bit_count,
    broadcast,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    length,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from circulation.functions.text import trigrams
from circulation.operators.constraints import find_duplicate_values
from circulation.operators.joins import MAX_TILED_KEYS, skew_join, tiled_join
from circulation.operators.rows import spread, estimate_partition_count
from circulation.sources.scratch import (
    materialise,
    materialise_and_count,
    materialise_and_aggregate,
)

# Buckets with more texts than this are subdivided before pairing. Up to this size, comparing
# the bitmaps of all pairs in one task is cheaper than another shuffle.
MAX_SMALL_BUCKET_SIZE = 5_000

_CHARACTERS_PER_TASK = 32_000_000
_TEXTS_PER_BATCH = 5_000
_BITMAP_COLUMNS = [f"word_{i}" for i in range(4)]
# Probability that a pair exactly at the similarity threshold collides in a given band.
_BAND_COLLISION_PROBABILITY = 1 / 6
# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_similar_texts(
    texts: DataFrame,
    threshold: float,
    false_negative_rate: float,
    small_bucket: int = MAX_SMALL_BUCKET_SIZE,
) -> DataFrame:
    """Find pairs of distinct `text` values with a trigram Jaccard `similarity` >= `threshold`.

    Returns the two rows as structs `a` and `b`, ordered by text. There are no false positives. A
    pair at the threshold is missed with probability at most `false_negative_rate`, and more
    similar pairs far less often. Texts are compared within their bucket's partition, since
    candidate pairs far outnumber the texts.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie strictly between 0 and 1")
    rows_per_band = min(
        max(round(math.log(_BAND_COLLISION_PROBABILITY, threshold)), 1), 16
    )
    num_bands = math.ceil(math.log(false_negative_rate, 1 - threshold**rows_per_band))
    other_columns = [column for column in texts.columns if column != "text"]
    columns = ["text", *other_columns]
    indexed, total_chars = materialise_and_aggregate(
        texts.filter(length("text") >= 3).select(
            monotonically_increasing_id().alias("id"), struct(*columns).alias("row")
        ),
        zeroifnull(F.sum(length("row.text"))),
    )
    bucket = explode(_make_lsh_bucketizer(num_bands, rows_per_band)("row.text"))
    # Sort by text so that shared prefixes compress well in the shuffle.
    bucketed = (
        spread(indexed).sortWithinPartitions("row.text").withColumn("bucket", bucket)
    )
    # Cap the list because it is broadcast. Any bucket left out has a tiny fraction of the texts.
    large_buckets, large_bucket_count = materialise_and_count(
        find_duplicate_values(bucketed, ["bucket"])
        .filter(col("holders") > small_bucket)
        .orderBy(desc("holders"), "bucket")
        .limit(MAX_TILED_KEYS)
    )
    num_tasks = max(
        estimate_partition_count(indexed),
        math.ceil(total_chars * num_bands / _CHARACTERS_PER_TASK),
    )
    schema = indexed.selectExpr("row AS a", "row AS b", "0D AS similarity").schema
    pairs = (
        bucketed.join(broadcast(large_buckets), "bucket", "left_anti")
        .select("bucket", "row.*")
        .repartition(num_tasks, "bucket")
        .mapInArrow(
            partial(_find_similar_pairs_in_buckets, threshold=threshold), schema
        )
    )
    if large_bucket_count:
        large_bucket_rows = bucketed.join(
            broadcast(large_buckets), "bucket", "left_semi"
        )
        assignments = materialise(large_bucket_rows.select("id", "bucket"))
        features = materialise(
            _with_trigram_features(spread(indexed.join(assignments, "id", "left_semi")))
        )
        scored_pairs = _compute_jaccard_similarity(
            _find_large_bucket_pairs(assignments, features, threshold).distinct(),
            features,
        )
        pairs = pairs.union(scored_pairs.filter(col("similarity") >= threshold))
    canonical_order = {"a": least("a", "b"), "b": greatest("a", "b")}
    return pairs.withColumns(canonical_order).distinct()


def _find_similar_pairs_in_buckets(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield `(a, b, similarity)` for pairs that meet the threshold within a partition's buckets."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    _, buckets, counts = np.unique(
        table["bucket"], return_inverse=True, return_counts=True
    )
    colliding = np.flatnonzero(counts[buckets] > 1)
    if not len(colliding):
        return
    order = colliding[np.lexsort((buckets[colliding], -counts[buckets[colliding]]))]
    rows = table.drop_columns("bucket").take(order).to_struct_array().combine_chunks()
    texts = rows.field("text").to_pylist()
    buckets = buckets[order]

    @lru_cache(MAX_SMALL_BUCKET_SIZE)
    def get_trigrams(index: int) -> set[str]:
        text = texts[index]
        return {text[start : start + 3] for start in range(len(text) - 2)}

    def jaccard(a: set[str], b: set[str]) -> float:
        intersection_size = len(a & b)
        return intersection_size / (len(a) + len(b) - intersection_size)

    for pairs in _find_candidate_pairs(texts, buckets, counts[buckets], threshold):
        similarity = np.array(
            [jaccard(get_trigrams(a), get_trigrams(b)) for a, b in pairs.T.tolist()]
        )
        if (is_match := similarity >= threshold).any():
            a, b = (rows.take(side) for side in pairs[:, is_match])
            yield pa.record_batch({"a": a, "b": b, "similarity": similarity[is_match]})


def _find_candidate_pairs(
    texts: list[str], buckets: np.ndarray, bucket_sizes: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield index pairs of texts that share a bucket and pass the bitmap filter.

    Texts must be grouped by bucket, largest bucket first. Each iteration compares every text with
    the one `offset` positions after it.
    """
    words = np.ascontiguousarray(_compute_bitmaps(texts).T)
    tolerance = np.array([len(text) - 2 for text in texts]) * _max_difference_ratio(
        threshold
    )
    offsets = np.arange(1, bucket_sizes[0])
    for offset, end in zip(offsets, np.searchsorted(-bucket_sizes, -offsets)):
        a, b = slice(end - offset), slice(offset, end)
        hamming_distance = np.bitwise_count(words[:, a] ^ words[:, b]).sum(
            axis=0, dtype=np.uint16
        )
        candidates = np.flatnonzero(
            (hamming_distance <= tolerance[a] + tolerance[b])
            & (buckets[a] == buckets[b])
        )
        yield np.stack([candidates, candidates + offset])


def _max_difference_ratio(threshold: float) -> float:
    """Return a matching pair's maximum symmetric difference, relative to its summed set sizes."""
    return (1 - threshold) / (1 + threshold) + 1e-9


def _compute_bitmaps(texts: list[str]) -> np.ndarray:
    """Hash each text's trigrams into a bitmap of 64-bit words.

    The Hamming distance between two bitmaps is a lower bound on the number of differing trigrams.
    """
    chunks = []
    for offset in range(0, len(texts), _TEXTS_PER_BATCH):
        hashes, starts = _hash_trigrams(texts[offset : offset + _TEXTS_PER_BATCH])
        text_indices = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(hashes))
        )
        bits = np.zeros((len(starts), 64 * len(_BITMAP_COLUMNS)), bool)
        bits[text_indices, hashes % bits.shape[1]] = True
        chunks.append(np.packbits(bits, axis=1).view(np.uint64))
    return np.concatenate(chunks)


def _with_trigram_features(indexed: DataFrame) -> DataFrame:
    """Add each text's hashed `trigrams` and one column per bitmap word."""

    def build_bitmaps(texts: pa.Array) -> pa.Array:
        return pa.array(list(_compute_bitmaps(texts.to_pylist()).view(np.int64)))

    hashes = transform(trigrams("row.text"), lambda trigram: xxhash64(trigram))
    words = [col("bitmap")[i].alias(word) for i, word in enumerate(_BITMAP_COLUMNS)]
    with_bitmap = indexed.withColumn(
        "bitmap", arrow_udf(build_bitmaps, "array<bigint>")("row.text")
    )
    return with_bitmap.select("id", "row", hashes.alias("trigrams"), *words)


def _find_large_bucket_pairs(
    assignments: DataFrame, features: DataFrame, threshold: float
) -> DataFrame:
    """Find candidate pairs in large buckets, requiring texts to share one of their rarest trigrams.

    Large buckets come from templated text, such as the volumes of a series. With each text's
    trigrams sorted by ascending frequency, a pair's overlap is bounded by the suffix length
    (`remains`) at its first shared trigram. Requiring a long enough suffix therefore loses no
    matches (prefix filtering; Xiao, Wang, Lin and Yu, 2008). The bitmap filter prunes most false
    positives within the join.
    """
    exploded = features.join(assignments, "id", "left_semi").select(
        "id",
        *_BITMAP_COLUMNS,
        size("trigrams").alias("size"),
        explode("trigrams").alias("trigram"),
    )
    suffix_window = Window.partitionBy("id").orderBy(desc("count"), "trigram")
    # Minimum overlap of a matching pair, as a fraction of its summed set sizes.
    overlap_ratio = threshold / (1 + threshold) - 1e-9
    prefixes = (
        skew_join(exploded, exploded.groupBy("trigram").count(), "trigram", "left")
        .withColumn("remains", row_number().over(suffix_window))
        .filter(col("remains") >= overlap_ratio * (1 + threshold) * col("size"))
    )
    bucketed_prefixes = materialise(assignments.join(prefixes.hint("merge"), "id"))
    join_keys = ["bucket", "trigram"]
    text_struct = struct("size", "id", "remains", *_BITMAP_COLUMNS)
    larger = bucketed_prefixes.select(*join_keys, text_struct.alias("larger"))
    smaller = bucketed_prefixes.filter(
        col("remains") >= overlap_ratio * 2 * col("size")
    )
    min_overlap = overlap_ratio * (col("smaller.size") + col("larger.size"))
    hamming_distance = sum(
        bit_count(expr(f"smaller.{word} ^ larger.{word}")) for word in _BITMAP_COLUMNS
    )
    return (
        tiled_join(
            larger, smaller.select(*join_keys, text_struct.alias("smaller")), join_keys
        )
        .filter("smaller < larger")
        .filter(least("smaller.remains", "larger.remains") >= min_overlap)
        .filter(
            hamming_distance
            <= _max_difference_ratio(threshold) * expr("smaller.size + larger.size")
        )
        .select(least("smaller.id", "larger.id"), greatest("smaller.id", "larger.id"))
        .toDF("id_a", "id_b")
    )


def _compute_jaccard_similarity(pairs: DataFrame, features: DataFrame) -> DataFrame:
    features = features.drop(*_BITMAP_COLUMNS)
    for side in "ab":
        renamed = features.toDF(f"id_{side}", side, f"trigrams_{side}")
        pairs = skew_join(pairs, renamed, f"id_{side}")
    intersection_size = size(array_intersect("trigrams_a", "trigrams_b"))
    union_size = size("trigrams_a") + size("trigrams_b") - intersection_size
    return pairs.select("a", "b", (intersection_size / union_size).alias("similarity"))


def _make_lsh_bucketizer(num_bands: int, rows_per_band: int):
    """Return a UDF that maps a text of at least three code points to its bucket in each band."""
    rng = np.random.default_rng(0)
    multipliers = (
        rng.integers(2**64, size=(num_bands, rows_per_band), dtype=np.uint64) | 1
    )

    def compute_buckets(texts: pa.Array) -> pa.Array:
        hashes, starts = _hash_trigrams(texts.to_pylist())
        keys = np.zeros((num_bands, len(texts)), np.uint64)
        for key, band in zip(keys, multipliers):
            for multiplier in band:
                key *= multiplier
                key += np.minimum.reduceat(hashes * multiplier, starts)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(offsets, keys.T.ravel().view(np.int64))

    return arrow_udf(compute_buckets, "array<bigint>")


def _hash_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all trigram hashes and each text's start offset in it."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    text_indices = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    in_same_text = text_indices[:-2] == text_indices[2:]
    hashes = ((code_points[:-2] << 42) | (code_points[1:-1] << 21) | code_points[2:])[
        in_same_text
    ]
    for _ in range(2):
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes, np.searchsorted(
        text_indices[:-2][in_same_text], np.arange(len(texts))
    )
