"""Batch BPE tokenization that deduplicates words and caches their encodings."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from circulation.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    interleave_by_mask,
    list_array,
)
from circulation.llm.batches import sliced_udf
from circulation.llm.frames import coalesce_to_empty
from circulation.llm.merges import (
    PLAIN_WORD_PATTERN,
    Merges,
    PlainWordEncoder,
    read_merges,
)

MAX_CACHE_BYTES = 4 << 20
ENCODING_SLICE_BYTES = 2 << 20

_WORDS_PER_CALL = 1024
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PROBE_TEXT = (
    "It's  a test.\nOf 123 456 wörds,\n\n  side by side!\t( ) \n"
    "The ÉTÉ of McCamelCase, e.g. Straße\nand unremarkable mississippi aaaaaaa..."
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> tuple[Tokenizer, tuple | None]:
    """Load a `tokenizers` file and return `WordEncoder` arguments, validated on a probe text.

    The tokenizer must never merge across word boundaries. Raises `ValueError` if it does.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    for merges in (read_merges(tokenizer), None):
        if WordEncoder(tokenizer, merges)(pa.array([_PROBE_TEXT])).to_pylist() == [
            expected_ids
        ]:
            return tokenizer, merges and tuple(merges)
    raise ValueError(f"{path} does not encode the words of a text independently")


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the result of `load_tokenizer` so that executors need no copy of the file."""
    return spark.sparkContext.broadcast(load_tokenizer(path))


def with_token_ids(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add the text's token `ids` in a single pass, without special tokens. A null text has none.

    The ids are packed as little-endian 32-bit integers, the layout a data loader memory-maps.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def make_encoder() -> Callable[[pa.Array], pa.Array]:
        encoder = WordEncoder(*tokenizer_bc.value)
        return lambda texts: ids_as_bytes(encoder(texts))

    encode_udf = sliced_udf(make_encoder, "binary", size=ENCODING_SLICE_BYTES)
    return docs.withColumn("ids", encode_udf(coalesce_to_empty(text_col)))


def ids_as_bytes(id_lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    return binary_array(ids.astype("<u4"), 4 * offsets).cast(pa.binary())


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets that no token spans.

    Boundaries fall at both ends of each text, at a space or newline after a word, at a letter
    following such a newline, and at a full stop or comma after a letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    after_multibyte = np.flatnonzero(is_boundary[1:-1] & (data[:-1] >= 0x80)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _WIDE_SPACE_BYTES)]
    ] = False
    line_starts = np.flatnonzero(is_boundary[:-2] & (data[:-1] == 0x0A)) + 1
    is_boundary[line_starts[_IS_LETTER[data[line_starts]]]] = True
    punctuation_idx = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    is_boundary[punctuation_idx[_IS_LETTER[data[punctuation_idx - 1]]]] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Memoises `compute` over arrays of words, passing it only the distinct cache misses."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        results = pa.concat_arrays(
            [self._results, self._compute(encoded.dictionary[num_cached:])]
        )
        self._words = encoded.dictionary
        while self._words.nbytes > self._max_bytes:
            # Frequent words tend to appear early, so evict the newer half of the cache.
            self._words = self._words[: len(self._words) // 2]
        self._results = results[: len(self._words)]
        return results.take(encoded.indices[num_cached:])


class WordEncoder:
    """Encodes an array of texts word by word, producing the same ids as the tokenizer."""

    def __init__(self, tokenizer: Tokenizer, merges: tuple | None):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._encode_plain = merges and PlainWordEncoder(Merges(*merges))
        self._memo = WordCache(self._encode_words if merges else self._ask_tokenizer)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        boundaries = find_word_boundaries(data, offsets)
        ids, token_offsets = flatten_lists(self._memo(binary_array(data, boundaries)))
        return list_array(ids, token_offsets[np.searchsorted(boundaries, offsets)])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        needs_fallback = pc.invert(pc.match_substring_regex(words, PLAIN_WORD_PATTERN))
        plain_ids = self._encode_plain(words.filter(pc.invert(needs_fallback)))
        return interleave_by_mask(
            needs_fallback, plain_ids, self._ask_tokenizer(words.filter(needs_fallback))
        )

    def _ask_tokenizer(self, words: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            texts = [word.decode(errors="replace") for word in batch]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)
