"""Multi-pattern substring joins that avoid a cross join of search terms and texts."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    contains,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
)

from circulation.functions.text import term_matches_sql
from circulation.operators.joins import skew_join
from circulation.operators.rows import estimate_partition_count, union_all
from circulation.sources.scratch import (
    materialise,
    materialise_and_count,
    materialise_and_aggregate,
)

# Maximum length of an anchor, a literal substring of a term used to find candidate texts.
ANCHOR_LENGTH = 48
# Terms are bucketed by a stem: an n-gram of literal characters, using the first of these
# lengths available in the term.
STEM_LENGTHS = (6, 3, 2, 1, 0)

# Groups with at most this many terms are matched by brute force.
TERM_COUNT_THRESHOLD = 500

# Approximate number of characters per term bucket and per text scan.
TILE_SIZE = 8_000_000

# With this many buckets or fewer, a text would be replicated to nearly all of them, so use a
# single bucket and shuffle each text once.
_BUCKET_COUNT_THRESHOLD = 16
# Approximate size of a full text split relative to its term bucket, in characters.
_SPLIT_TO_BUCKET_RATIO = 4
_TERMS_PER_SCAN = 200_000
_CHARACTERS_PER_BATCH = 1_000_000


def containment_join(
    terms: DataFrame,
    texts: DataFrame,
    on: Sequence[str] = (),
    wildcards: bool = False,
    few_terms: int = TERM_COUNT_THRESHOLD,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Join `terms` to `texts` where the `on` keys are equal and `text` contains `term`.

    With `wildcards`, % in a term matches any string and _ matches one code point. The rows of
    `terms` must be distinct. Groups of at most `few_terms` terms are matched by brute force. Terms
    with no literal characters must be checked against every text, so handle them separately.
    """
    on = list(on)
    if not on:
        return _anchored_join(terms, texts, on, wildcards, tile_size)
    hot_keys, hot_key_count = materialise_and_count(
        terms.groupBy(on).count().filter(col("count") > few_terms).select(on)
    )
    if not hot_key_count:
        return skew_join(texts, terms, on).filter(_match_condition(wildcards))
    texts = materialise(texts)
    candidates = skew_join(texts, skew_join(terms, hot_keys, on, "left_anti"), on)
    hot_inputs = [skew_join(df, hot_keys, on, "left_semi") for df in (terms, texts)]
    hot_matches = _anchored_join(*hot_inputs, on, wildcards, tile_size)
    return candidates.filter(_match_condition(wildcards)).unionByName(hot_matches)


def _anchored_join(
    terms: DataFrame, texts: DataFrame, on: list[str], wildcards: bool, tile_size: int
) -> DataFrame:
    """Co-partition terms and whole texts into tiles, then search for anchors within each tile.

    Each group's terms are hashed into buckets (`shelf`), and each bucket's texts are divided into
    splits (`pile`). A tile is one (bucket, split) pair. Neither the substrings of a text nor its
    candidate matches are shuffled.
    """

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        row = struct(*df.drop(*on).columns)
        return df.select(
            *on, row.alias(name), (F.length(name) + 1).alias(f"{name}_size")
        )

    sides = [
        pack_as_struct(terms, "term").dropna(),
        pack_as_struct(texts, "text").dropna(),
    ]
    rows = materialise(union_all(sides))
    required_buckets = ceil(F.sum("term_size") / tile_size).cast("int")
    num_buckets = when(
        required_buckets > _BUCKET_COUNT_THRESHOLD, required_buckets
    ).otherwise(1)
    bucket_counts = rows.groupBy(on).agg(num_buckets.alias("shelves"))
    if on:
        with_counts = skew_join(rows, materialise(bucket_counts), on)
    else:
        with_counts = rows.withColumn("shelves", lit(bucket_counts.first().shelves))
    tiled, num_tiles = _split_buckets_into_tiles(
        _assign_buckets(with_counts, wildcards), on, tile_size
    )

    # Assign a bucket's splits to consecutive partitions; hashing could put two in the same one.
    num_tasks = min(4 * num_tiles, 16 * estimate_partition_count(rows))
    task_id = pmod(
        pmod(F.hash(*on, "shelf"), lit(num_tasks)) + col("pile"), lit(num_tasks)
    )
    tile_keys = ["task", *on, "shelf", "pile"]

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _match_tile(batches, on, wildcards, tile_size)

    return (
        tiled.withColumn("task", task_id)
        .select(*tile_keys, "term", "text")
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions(*tile_keys, asc_nulls_last("term.term"))
        .groupBy(tile_keys)
        .applyInArrow(match_batches, rows.select(*on, "term", "text").schema)
        .select(*on, "term.*", "text.*")
    )


def _assign_buckets(rows: DataFrame, wildcards: bool) -> DataFrame:
    """Assign each term a bucket (`shelf`) and replicate each text to the buckets it could match.

    A text can only match terms whose stem it contains, so its replication factor is bounded by
    its length, regardless of the number of terms.
    """

    def hash_stems(column: str, char_class: str) -> list[Column]:
        patterns = [
            lit(f"(?s)(?=({char_class}{{{length}}})).?") for length in STEM_LENGTHS
        ]
        stem_arrays = [regexp_extract_all(column, pattern, 1) for pattern in patterns]
        return [transform(stems, lambda stem: F.hash(stem)) for stems in stem_arrays]

    term_hash = coalesce(
        *map(array_min, hash_stems("term.term", "[^%_]" if wildcards else "."))
    )
    text_buckets = transform(
        concat(*hash_stems("text.text", ".")), lambda stem: pmod(stem, "shelves")
    )
    buckets = (
        when(col("shelves") == 1, array(lit(0)))
        .when(isnotnull("term"), array(pmod(term_hash, "shelves")))
        .otherwise(text_buckets)
    )
    return rows.withColumn("shelf", explode(array_distinct(buckets)))


def _split_buckets_into_tiles(
    rows: DataFrame, on: list[str], tile_size: int
) -> tuple[DataFrame, int]:
    """Assign each text a split (`pile`) and replicate each term to all splits of its bucket.

    Returns the tiled rows and the tile count. Every split needs a copy of the bucket's terms, so
    a bucket gets only as many splits as its text-to-term size ratio justifies, or enough to use
    all cores. Replication then scales with text volume rather than with texts times terms.
    """
    bucket_keys = [*on, "shelf"]
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    term_chars = F.sum("term_size")
    text_chars = F.sum("text_size")
    splits_by_size = text_chars / greatest(
        _SPLIT_TO_BUCKET_RATIO * term_chars, lit(tile_size)
    )
    splits_per_wave = ceil(num_cores / F.max("shelves"))
    if on:
        # Small groups already provide enough parallelism collectively.
        splits_per_wave = least(
            splits_per_wave, ceil(term_chars / tile_size) * ceil(text_chars / tile_size)
        )
    # Round to whole task waves, since a leftover split would run alone as a straggler.
    num_waves = greatest(F.round(splits_by_size / splits_per_wave), lit(1))
    num_splits = when(
        (term_chars > 0) & (text_chars > 0), num_waves * splits_per_wave
    ).cast("int")
    split_counts, num_tiles = materialise_and_aggregate(
        rows.groupBy(bucket_keys).agg(num_splits.alias("piles")).dropna(subset="piles"),
        F.sum("piles"),
    )
    with_counts = (
        skew_join(rows, split_counts, bucket_keys)
        if on
        else rows.join(broadcast(split_counts), bucket_keys)
    )
    all_splits = sequence(lit(0), col("piles") - 1)
    text_split = array(pmod(F.hash("text"), "piles"))
    splits = when(isnotnull("term"), all_splits).otherwise(text_split)
    return with_counts.withColumn("pile", explode(splits)), num_tiles or 1


def _match_tile(
    batches: Iterator[pa.RecordBatch], on: list[str], wildcards: bool, tile_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield one tile's matches. Terms must arrive first and are buffered; texts are streamed."""
    terms = []
    for batch in batches:
        terms.append(batch["term"].drop_null())
        if batch["term"].null_count:
            break
    terms = pa.concat_arrays(terms)
    group_key = {key: batch[key][0] for key in on}
    texts, buffered_chars = [], 0
    for text_batch in chain([batch], batches):
        if text_batch is not batch and text_batch["text"].null_count:
            raise RuntimeError("the terms of a tile must come before its texts")
        texts.append(text_batch["text"].drop_null())
        buffered_chars += (pc.utf8_length(texts[-1].field("text")).to_numpy() + 1).sum()
        if buffered_chars >= tile_size:
            yield from _iter_matching_rows(
                terms, pa.concat_arrays(texts), group_key, wildcards
            )
            texts, buffered_chars = [], 0
    if buffered_chars:
        yield from _iter_matching_rows(
            terms, pa.concat_arrays(texts), group_key, wildcards
        )


def _iter_matching_rows(
    terms: pa.StructArray,
    texts: pa.StructArray,
    group_key: dict[str, pa.Scalar],
    wildcards: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield matching rows in batches of bounded size, regardless of the total match count."""
    text_values = texts.field("text").to_pylist()
    text_sizes = np.array([len(text) + 1 for text in text_values])

    def build_batch(matches: dict[int, np.ndarray]) -> pa.RecordBatch:
        term_indices = np.repeat(
            list(matches), [len(indices) for indices in matches.values()]
        )
        text_indices = np.concatenate(list(matches.values()))
        keys = {
            key: pa.repeat(value, len(term_indices)) for key, value in group_key.items()
        }
        return pa.record_batch(
            keys | {"term": terms.take(term_indices), "text": texts.take(text_indices)}
        )

    matches, buffered_chars = {}, 0
    for offset in range(0, len(terms), _TERMS_PER_SCAN):
        term_values = terms.field("term").slice(offset, _TERMS_PER_SCAN).to_pylist()
        for term_index, matched_indices in _iter_matching_texts(
            term_values, text_values, wildcards
        ):
            matches[offset + term_index] = matched_indices
            buffered_chars += text_sizes[matched_indices].sum()
            if buffered_chars >= _CHARACTERS_PER_BATCH:
                yield build_batch(matches)
                matches, buffered_chars = {}, 0
    if buffered_chars:
        yield build_batch(matches)


def _iter_matching_texts(
    terms: list[str], texts: list[str], wildcards: bool
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (term index, matching text indices), testing only texts with all the term's anchors."""
    literals = (re.split("[%_]", term) if wildcards else [term] for term in terms)
    anchors = [
        [part[:ANCHOR_LENGTH] for part in parts if part] or [""] for parts in literals
    ]
    inverted_index = _holders(
        {anchor for term_anchors in anchors for anchor in term_anchors if anchor}, texts
    )
    for term_index, (term, term_anchors) in enumerate(zip(terms, anchors)):
        if not all(anchor in inverted_index for anchor in term_anchors):
            continue
        candidates, *posting_lists = sorted(
            (inverted_index[anchor] for anchor in term_anchors), key=len
        )
        for postings in posting_lists:
            candidates = candidates[
                postings.take(np.searchsorted(postings, candidates), mode="clip")
                == candidates
            ]
        if term_anchors != [term] and len(candidates):
            match_term = _compile_term_regex(term, wildcards).match
            candidates = candidates[
                [bool(match_term(texts[i])) for i in candidates.tolist()]
            ]
        yield term_index, candidates


def _holders(anchors: set[str], texts: list[str]) -> dict[str, np.ndarray]:
    """Build an inverted index from each anchor to the sorted indices of the texts containing it.

    Scans the texts once (Aho and Corasick, 1975).
    """
    automaton = ahocorasick.Automaton()
    postings = defaultdict(list)
    for anchor in anchors:
        automaton.add_word(anchor, anchor)
    automaton.make_automaton()
    for text_index, text in enumerate(texts if anchors else ()):
        for anchor in {anchor for _, anchor in automaton.iter(text)}:
            postings[anchor].append(text_index)
    return {"": np.arange(len(texts))} | {
        key: np.array(indices) for key, indices in postings.items()
    }


def _compile_term_regex(term: str, wildcards: bool) -> re.Pattern:
    """Compile a regex matching each segment at its first occurrence only, like `term_regex_sql`."""
    segments = [re.escape(term)]
    if wildcards:
        segments = [re.escape(segment).replace("_", ".") for segment in term.split("%")]
    return re.compile(
        "".join(f"(?>.*?{segment})" for segment in segments if segment), re.DOTALL
    )


def _match_condition(wildcards: bool) -> Column:
    return (
        expr(term_matches_sql("text", "term"))
        if wildcards
        else contains("text", "term")
    )
