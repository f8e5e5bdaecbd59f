"""Token counting for a unigram tokenizer, without materialising the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word. Viterbi then tracks only the best
score and that path's token count at each position, so no backtracking is needed. As in
SentencePiece and `tokenizers`, ties go to the path whose last piece is longest.
"""

from collections import deque
from collections.abc import Callable
from itertools import chain, compress
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, left, lit, replace, when
from sentencepiece import SentencePieceProcessor

from circulation.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_starts,
)
from circulation.llm.batches import sliced_udf
from circulation.llm.frames import coalesce_to_empty
from circulation.llm.tokenizing import WordCache

# The unigram space marker, and the penalty below the lowest piece score for an unknown character.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

_SLICE_BYTES = 4 << 20
_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_LATTICE = 8192
_MAX_LATTICE_WORD_LENGTH = 256


class Vocabulary(NamedTuple):
    """The pieces that text can match, each with its log probability.

    With `byte_fallback`, an unknown character counts as one token per UTF-8 byte. Without it, a run
    of unknown characters counts as one token.
    """

    scores: dict[str, float]
    byte_fallback: bool = False


def read_vocabulary(path: str) -> Vocabulary:
    """Read the non-special pieces and their scores from a SentencePiece model file."""
    model = SentencePieceProcessor(model_file=path)
    piece_ids = range(model.get_piece_size())
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = [
        piece_id
        for piece_id in piece_ids
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    return Vocabulary(scores, any(model.is_byte(piece_id) for piece_id in piece_ids))


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens`: the number of pieces in the best segmentation of the whole text.

    A leading space is added if missing, and every space starts a new word. No other normalisation
    is applied, so normalise first if the model expects it. A null or empty text has no tokens.
    Each row is counted independently, regardless of its other columns.
    """
    if not vocabulary.scores:
        raise ValueError("the vocabulary has no pieces")
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    count_udf = sliced_udf(
        lambda: _make_token_counter(Vocabulary(*vocabulary_bc.value)),
        "bigint",
        size=_SLICE_BYTES,
    )
    text = replace(coalesce_to_empty(text_col), lit(SPACE_MARK), lit(" "))
    prefix = when(
        left(coalesce_to_empty(text_col), lit(1)).isin("", " ", SPACE_MARK), ""
    ).otherwise(" ")
    return docs.withColumn("n_tokens", count_udf(concat(prefix, text)))


def _make_token_counter(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    cache = WordCache(_Viterbi(vocabulary), _MAX_CACHE_BYTES)

    def count_batch(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        is_boundary = np.append(data == 0x20, True)
        boundaries = np.flatnonzero(is_boundary)
        token_offsets = lengths_to_offsets(
            cache(binary_array(data, boundaries)).to_numpy()
        )
        return pa.array(np.diff(token_offsets[np.searchsorted(boundaries, offsets)]))

    return count_batch


class _Viterbi:
    """Counts tokens per word with a Viterbi pass vectorised across words.

    Very long words fall back to a scalar loop, as most of their steps would have nothing to batch.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._automaton = ahocorasick.Automaton()
        for piece_id, piece in enumerate(vocabulary.scores):
            self._automaton.add_word(piece.replace(SPACE_MARK, " "), piece_id)
        self._automaton.make_automaton()
        # The id after the last piece represents a single unknown character.
        scores = list(vocabulary.scores.values())
        self._unknown = len(scores)
        self._scores = np.array([*scores, min(scores) - UNKNOWN_PENALTY])
        self._lengths = np.array([*map(len, vocabulary.scores), 1])
        self._byte_fallback = vocabulary.byte_fallback

    def __call__(self, words: pa.Array) -> pa.Array:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        counts = np.zeros(len(texts), np.int64)
        is_long = np.fromiter(map(len, texts), np.int64) > _MAX_LATTICE_WORD_LENGTH
        counts[is_long] = [self._count_alone(word) for word in compress(texts, is_long)]
        short_idx = np.flatnonzero(~is_long)
        short_words = list(compress(texts, ~is_long))
        for start in range(0, len(short_words), _WORDS_PER_LATTICE):
            batch = slice(start, start + _WORDS_PER_LATTICE)
            counts[short_idx[batch]] = self._count_together(short_words[batch])
        return pa.array(counts)

    def _count_alone(self, word: str) -> int:
        matches = self._automaton.iter(word)
        match = next(matches, None)
        # Sliding window of best paths, each as (score, token count, ends in an unknown).
        paths = deque([(0.0, 0, False)], maxlen=int(self._lengths.max()))
        for end, char in enumerate(word):
            ids_by_length = {1: self._unknown}
            while match and match[0] == end:
                ids_by_length[self._lengths.item(match[1])] = match[1]
                match = next(matches, None)
            score, length = max(
                (paths[-n][0] + self._scores.item(p), n)
                for n, p in ids_by_length.items()
            )
            (_, count, prev_unknown), is_unknown = (
                paths[-length],
                ids_by_length[length] == self._unknown,
            )
            unknown_tokens = (
                len(char.encode()) if self._byte_fallback else not prev_unknown
            )
            paths.append(
                (score, count + (unknown_tokens if is_unknown else 1), is_unknown)
            )
        return paths[-1][1]

    def _count_together(self, words: list[str]) -> np.ndarray:
        text = "".join(words)
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        depth = np.arange(len(text)) - offsets[offsets_to_parent_indices(offsets)]
        ends, piece_ids = self._edges(text, depth)
        lengths = self._lengths[piece_ids]
        scores = self._scores[piece_ids]
        # State `i` is the best path through character `i`. State -1 is the start of every word.
        sources = np.where(lengths > depth[ends], -1, ends - lengths)
        best_scores = np.zeros(len(text) + 1)
        token_counts = np.zeros(len(text) + 1, np.int64)
        ends_unknown = np.zeros(len(text) + 1, bool)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        utf8_lengths = np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, "right")

        depth_offsets = lengths_to_offsets(np.bincount(depth[ends])).tolist()
        for low, high in zip(depth_offsets, depth_offsets[1:]):
            path_scores = best_scores[sources[low:high]] + scores[low:high]
            best_edges = low + _select_best_edges(
                ends[low:high], path_scores, lengths[low:high]
            )
            state = ends[best_edges]
            prev_state = sources[best_edges]
            is_unknown = piece_ids[best_edges] == self._unknown
            unknown_tokens = (
                utf8_lengths[state]
                if self._byte_fallback
                else ~ends_unknown[prev_state]
            )
            best_scores[state] = path_scores[best_edges - low]
            token_counts[state] = token_counts[prev_state] + np.where(
                is_unknown, unknown_tokens, 1
            )
            ends_unknown[state] = is_unknown
        return token_counts[offsets[1:] - 1]

    def _edges(self, text: str, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive end index and piece id of each match within a word.

        Edges are sorted by `depth` (the offset within the word), then by position in `text`.
        """
        matches = np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64)
        ends, piece_ids = matches.reshape(-1, 2).T
        within_word = self._lengths[piece_ids] <= depth[ends] + 1
        is_unknown = np.ones(len(text), bool)
        is_unknown[ends[self._lengths[piece_ids] == 1]] = False
        unknown_idx = np.flatnonzero(is_unknown)
        ends = np.append(ends[within_word], unknown_idx)
        piece_ids = np.append(
            piece_ids[within_word], np.full(len(unknown_idx), self._unknown)
        )
        order = np.argsort(depth[ends] * len(text) + ends)
        return ends[order], piece_ids[order]


def _select_best_edges(
    states: np.ndarray, scores: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the index of the highest-scoring edge into each state; ties go to the longest."""
    run_starts = find_run_starts(states, np.array([0]))
    run_sizes = np.diff(run_starts, append=len(states))
    tied_lengths = lengths * (
        scores == np.repeat(np.maximum.reduceat(scores, run_starts), run_sizes)
    )
    return np.flatnonzero(
        tied_lengths
        == np.repeat(np.maximum.reduceat(tied_lengths, run_starts), run_sizes)
    )
