"""BPE encoding and decoding, with content-defined chunking to avoid re-encoding repeated text.

A rolling hash picks chunk boundaries from only the immediately preceding bytes, so a passage
produces the same chunks in any document. Chunks are counted across the corpus, and shared
chunks are encoded once. A boundary may fall inside a word, so a window around each boundary is
re-encoded and widened until its tokens match the chunks on both sides.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from circulation.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    interleave_by_mask,
    list_array,
    splitmix64,
    lengths_to_offsets,
    expand_ranges,
    hash_spans,
)
from circulation.llm.batches import slice_batches, sliced_udf
from circulation.llm.frames import coalesce_to_empty
from circulation.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    WordEncoder,
    broadcast_tokenizer,
    find_word_boundaries,
)
from circulation.operators.rows import spread

CHUNK_BYTES = 512
MAX_SHARED_BYTES = 16 << 20

_WINDOW = 32
_GEAR_TABLE = splitmix64(np.arange(256)).astype(np.uint32)

Encode = Callable[[pa.Array], pa.Array]


def encode(
    docs_df: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    shared_bytes: int = MAX_SHARED_BYTES,
) -> DataFrame:
    """Add an `ids` column identical to tokenizing the full text without special tokens.

    Chunks are about `chunk_bytes` long. Those with the largest savings, up to `shared_bytes` of
    text, are encoded once and broadcast; the rest are encoded once per batch they appear in.
    Neither setting affects the result. Null or empty text produces an empty list, and each row
    gets its own token IDs regardless of its other columns.
    """
    spark = docs_df.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    texts_df = docs_df.select(coalesce_to_empty(text_col).alias("text"))
    chunk_cache = encode_shared_chunks(texts_df, tokenizer, chunk_bytes, shared_bytes)
    broadcast_cache = spark.sparkContext.broadcast(chunk_cache)

    def make_encoder() -> Encode:
        encoder = WordEncoder(*tokenizer.value)
        return lambda batch: encode_by_chunks(
            batch, encoder, broadcast_cache.value, chunk_bytes
        )

    encode_udf = sliced_udf(make_encoder, "array<int>", size=ENCODING_SLICE_BYTES)
    return docs_df.withColumn("ids", encode_udf(coalesce_to_empty(text_col)))


def decode(
    encoded_df: DataFrame, tokenizer_path: str, ids_col: str = "ids"
) -> DataFrame:
    """Decode token IDs into a `decoded` text column, including special tokens.

    A null list decodes to an empty string. Null and out-of-vocabulary IDs are skipped.
    """
    tokenizer = encoded_df.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_path)
    )
    decode_udf = sliced_udf(lambda: make_batch_decoder(tokenizer.value), "string")
    return encoded_df.withColumn("decoded", decode_udf(ids_col))


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return text boundaries plus character boundaries where the gear hash is below a threshold."""
    hashes = _GEAR_TABLE[data]
    for width in (1, 2, 4, 8, 16):
        hashes[width:] += hashes[:-width] << width
    candidates = np.flatnonzero(hashes[:-1] < (1 << 32) // chunk_bytes) + 1
    candidates = candidates[data[candidates] & 0xC0 != 0x80]
    # Keep the hash window within one text, and enforce a minimum gap from the previous candidate.
    candidates = candidates[
        candidates - offsets[np.searchsorted(offsets, candidates, "right") - 1]
        >= _WINDOW
    ]
    return np.union1d(
        candidates[np.diff(candidates, prepend=0) >= min(_WINDOW, chunk_bytes // 4)],
        offsets,
    )


def encode_shared_chunks(
    texts_df: DataFrame, tokenizer: Broadcast, chunk_bytes: int, shared_bytes: int
) -> pa.Table:
    """Encode the repeated chunks with the largest savings, up to `shared_bytes` in total.

    Returns a table with `chunk` and `ids` columns.
    """

    def iter_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        for batch in slice_batches(batches):
            data, offsets = flatten_bytes(batch["text"])
            boundaries = find_chunk_boundaries(data, offsets, chunk_bytes)
            yield hash_spans(data, boundaries[:-1], boundaries[1:]).view(
                np.int64
            ), binary_array(data, boundaries)

    def fingerprint_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for hashes, chunks in iter_chunks(batches):
            yield pa.record_batch({"hash": hashes, "length": pc.binary_length(chunks)})

    grouped = texts_df.mapInArrow(
        fingerprint_chunks, "hash bigint, length bigint"
    ).groupBy("hash", "length")
    repeated_df = grouped.count().filter(
        (col("count") > 1) & (col("length") <= shared_bytes)
    )
    bytes_saved = (col("count") - 1) * col("length")
    top_chunks = (
        repeated_df.orderBy(bytes_saved.desc(), "hash")
        .limit(shared_bytes // chunk_bytes)
        .toArrow()
    )
    selected_hashes = top_chunks["hash"].to_numpy()[
        np.cumsum(top_chunks["length"].to_numpy()) <= shared_bytes
    ]

    def select_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, chunks in iter_chunks(batches):
            matched_chunks = chunks.filter(pc.is_in(hashes, pa.array(selected_hashes)))
            yield pa.record_batch({"chunk": matched_chunks.cast(pa.binary())})

    chunks_df = (
        texts_df.filter(lit(len(selected_hashes) > 0))
        .mapInArrow(select_chunks, "chunk binary")
        .distinct()
    )
    encode_udf = sliced_udf(lambda: WordEncoder(*tokenizer.value), "array<int>")
    return (
        spread(chunks_df, "chunk")
        .withColumn("ids", encode_udf("chunk"))
        .toArrow()
        .combine_chunks()
    )


def encode_by_chunks(
    texts: pa.Array,
    encoder: Encode,
    chunk_cache: pa.Table,
    chunk_bytes: int,
    context_words: int = 1,
) -> pa.Array:
    """Encode texts in chunks, reusing the token IDs of chunks found in `chunk_cache`.

    Each chunk boundary is re-encoded with `context_words` words on either side, or more if needed.
    """
    data, offsets = flatten_bytes(texts)
    boundaries = find_chunk_boundaries(data, offsets, chunk_bytes)
    chunks = pc.dictionary_encode(
        binary_array(data, boundaries).cast(chunk_cache["chunk"].type)
    )
    cache_indices = pc.index_in(chunks.dictionary, chunk_cache["chunk"])
    cached_ids = (
        chunk_cache["ids"]
        .take(cache_indices.drop_null())
        .cast(pa.list_(pa.int32()))
        .combine_chunks()
    )
    new_ids = encoder(chunks.dictionary.filter(cache_indices.is_null()))
    chunk_token_ids = interleave_by_mask(
        cache_indices.is_null(), cached_ids, new_ids
    ).take(chunks.indices)
    return _reencode_chunk_boundaries(
        chunk_token_ids, data, offsets, boundaries, encoder, context_words
    )


def _reencode_chunk_boundaries(
    chunk_token_ids: pa.Array,
    data: np.ndarray,
    offsets: np.ndarray,
    boundaries: np.ndarray,
    encoder: Encode,
    context_words: int,
) -> pa.Array:
    """Merge per-chunk token IDs into per-text token IDs by re-encoding across chunk boundaries.

    Each split point (a boundary inside a text) gets a word-aligned window, and overlapping windows
    are merged. Windows grow until their first and last tokens match the per-chunk encoding.
    """
    ids, chunk_token_offsets = flatten_lists(chunk_token_ids)
    text_token_offsets = chunk_token_offsets[np.searchsorted(boundaries, offsets)]
    is_split = ~np.isin(boundaries, offsets)
    if not is_split.any():
        return list_array(ids, text_token_offsets)
    splits = boundaries[is_split]
    split_token_offsets = chunk_token_offsets[is_split]
    word_offsets = find_word_boundaries(data, offsets)
    text_idx, word_idx = (
        np.searchsorted(bounds, splits, "right") - 1
        for bounds in (offsets, word_offsets)
    )

    while True:
        window_starts = np.maximum(
            word_offsets.take(word_idx - context_words, mode="clip"), offsets[text_idx]
        )
        window_ends = np.minimum(
            word_offsets.take(word_idx + 1 + context_words, mode="clip"),
            offsets[text_idx + 1],
        )
        first = np.flatnonzero(np.append(True, window_starts[1:] >= window_ends[:-1]))
        last = np.append(first[1:], len(splits)) - 1
        # Encode three spans per window: the full window, the prefix before its first split point
        # and the suffix after its last.
        starts = np.concatenate(
            [window_starts[first], window_starts[first], splits[last]]
        )
        ends = np.concatenate([window_ends[last], splits[first], window_ends[last]])
        spans = binary_array(
            data[expand_ranges(starts, ends)], lengths_to_offsets(ends - starts)
        )
        span_tokens, span_offsets = flatten_lists(encoder(spans))
        window_lengths, prefix_lengths, suffix_lengths = np.diff(span_offsets).reshape(
            3, -1
        )

        token_buffer = np.concatenate([ids, span_tokens, [-1]], dtype=np.int32)
        old_ranges = (
            split_token_offsets[first] - prefix_lengths,
            split_token_offsets[last] + suffix_lengths,
        )
        new_ranges = (
            len(ids) + span_offsets[: len(first)],
            len(ids) + span_offsets[1 : len(first) + 1],
        )
        at_text_boundary = [
            window_starts[first] == offsets[text_idx[first]],
            window_ends[last] == offsets[text_idx[last] + 1],
        ]
        if (
            (
                _get_boundary_tokens(token_buffer, *old_ranges)
                == _get_boundary_tokens(token_buffer, *new_ranges)
            )
            | at_text_boundary
        ).all():
            break
        context_words = 2 * context_words + 1

    # Interleave the unchanged chunk tokens with the re-encoded window tokens.
    starts = np.append(0, np.column_stack([new_ranges[0], old_ranges[1]]))
    ends = np.append(np.column_stack([old_ranges[0], new_ranges[1]]), len(ids))
    length_deltas = np.bincount(
        text_idx[first],
        window_lengths - (old_ranges[1] - old_ranges[0]),
        len(offsets) - 1,
    )
    return list_array(
        token_buffer[expand_ranges(starts, ends)],
        text_token_offsets + lengths_to_offsets(length_deltas),
    )


def _get_boundary_tokens(
    token_buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each range's first and last token, or the trailing sentinel for an empty range."""
    return token_buffer[np.where(starts < ends, [starts, ends - 1], -1)]


def make_batch_decoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Build the function that `decode` applies to each batch of token ID lists."""
    vocab_size = max(tokenizer.get_vocab().values()) + 1
    tokens = pa.array(
        [tokenizer.id_to_token(token_id) for token_id in range(vocab_size)]
    )
    in_vocab = np.append(tokens.is_valid().to_numpy(zero_copy_only=False), False)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_valid = in_vocab[ids.clip(-1, vocab_size)]
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(lengths)
        ids, offsets = ids[is_valid], offsets - np.searchsorted(
            np.flatnonzero(~is_valid), offsets
        )
        if tokenizer.decoder is None:
            # A tokenizer without a decoder joins tokens with spaces.
            return pc.binary_join(list_array(tokens.take(ids), offsets), " ")
        sequences = (seq.tolist() for seq in np.split(ids, offsets[1:-1]))
        return pa.array(
            [tokenizer.decode(seq, skip_special_tokens=False) for seq in sequences]
        )

    return decode_batch
