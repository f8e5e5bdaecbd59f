"""Vectorised byte-pair encoding (BPE) of plain words.

A plain word is a short run of Latin letters with an optional leading space. A byte-level tokenizer
only needs to apply case folding and byte merges to it, which is much faster with array operations
than with one tokenizer call per word.
"""

import json
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from circulation.llm.arrays import flatten_bytes, list_array, lengths_to_offsets

# Matches ASCII and Latin-1 Supplement letters as UTF-8 bytes.
PLAIN_WORD_PATTERN = r"^ ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]){1,32}$"

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Merges(NamedTuple):
    """The word-internal and word-final token id of each byte, and the merges in rank order."""

    inner_ids: np.ndarray
    final_ids: np.ndarray
    pairs: np.ndarray
    merged_ids: np.ndarray
    lower_case: bool
    keeps_space: bool


def read_merges(tokenizer: Tokenizer) -> Merges | None:
    """Return the merges of a standard byte-level BPE tokenizer, or None for any other kind."""
    model = json.loads(tokenizer.to_str())["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if model["type"] != "BPE" or any(
        model.get(option) for option in unsupported_options
    ):
        return None
    vocabulary = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
    alphabet = [
        chr(256 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]
    if any(
        symbol + end not in vocabulary for symbol in alphabet for end in ("", suffix)
    ):
        return None
    lower_ids, upper_ids, spaced_ids = (
        tokenizer.encode(text).ids for text in ("a", "A", " a")
    )
    return Merges(
        np.array([vocabulary[symbol] for symbol in alphabet]),
        np.array([vocabulary[symbol + suffix] for symbol in alphabet]),
        np.array(
            [
                vocabulary[left] << 32 | vocabulary[right]
                for left, right in model["merges"]
            ]
        ),
        np.array([vocabulary[left + right] for left, right in model["merges"]]),
        lower_case=upper_ids == lower_ids,
        keeps_space=spaced_ids != lower_ids,
    )


class PlainWordEncoder:
    """Encodes an array of plain words."""

    def __init__(self, merges: Merges):
        self._merges = merges
        self._ranks = pd.Index(merges.pairs)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        Words of equal length are processed as one matrix, longest first. Each merge shortens a
        word by one symbol and moves it to the next matrix.
        """
        merges = self._merges
        words = words.cast(pa.large_string())
        words = pc.utf8_lower(words) if merges.lower_case else words
        data, offsets = flatten_bytes(
            words if merges.keeps_space else pc.ascii_ltrim(words, " ")
        )
        lengths = np.diff(offsets)
        byte_ids = merges.inner_ids[data]
        byte_ids[offsets[1:] - 1] = merges.final_ids[data[offsets[1:] - 1]]

        max_length = lengths.max(initial=0)
        ids = np.full(len(data), -1, np.int32)
        starts = np.zeros(0, np.int64)
        symbols = np.zeros((0, max_length), np.int64)
        for length in range(max_length, 0, -1):
            new_starts = offsets[:-1][lengths == length]
            positions = np.arange(length)
            starts = np.append(starts, new_starts)
            symbols = np.vstack([symbols, byte_ids[new_starts[:, None] + positions]])
            is_merged, merged_symbols = self._merge_once(symbols)
            ids[starts[~is_merged, None] + positions] = symbols[~is_merged]
            starts = starts[is_merged]
            symbols = merged_symbols
        return list_array(ids[ids >= 0], lengths_to_offsets(ids >= 0)[offsets])

    def _merge_once(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply each row's lowest-ranked merge, taking the leftmost on ties.

        Returns a mask of the rows that had a pair to merge, and those rows after merging.
        """
        pairs = symbols[:, :-1] << 32 | symbols[:, 1:]
        # A pair with no merge has rank -1, which sorts last when viewed as unsigned.
        ranks = np.full(symbols.shape, -1)
        ranks[:, :-1] = self._ranks.get_indexer(pairs.ravel()).reshape(pairs.shape)
        best_position = ranks.view(np.uint64).argmin(axis=1)
        best_rank = ranks[np.arange(len(ranks)), best_position]
        is_merged = best_rank >= 0
        length = symbols.shape[1]
        keep_mask = np.arange(length) != best_position[is_merged, None] + 1
        merged_symbols = symbols[is_merged][keep_mask].reshape(
            len(keep_mask), length - 1
        )
        merged_symbols[np.arange(len(keep_mask)), best_position[is_merged]] = (
            self._merges.merged_ids[best_rank[is_merged]]
        )
        return is_merged, merged_symbols
