"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram vector is the element-wise
product of three letter vectors, each rotated by its position. A text vector is the sum of its
trigram vectors, and a language prototype is the sum of its text vectors. A text is assigned the
language whose prototype has the highest cosine similarity.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from circulation.llm.arrays import splitmix64, lengths_to_offsets
from circulation.llm.batches import sliced_udf, aggregate_vector
from circulation.llm.frames import (
    coalesce_to_empty,
    filter_by_struct,
    with_struct_fields,
)

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2000
MIN_SCORE = 0.2

_TEXTS_PER_BLOCK = 512
_TRIGRAMS_PER_BLOCK = 4096


class LanguageProfiles(NamedTuple):
    """Language labels in alphabetical order, and a matrix with one prototype row per language."""

    languages: list[str]
    prototypes: np.ndarray


def fit_language_profiles(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    dimensions: int = DIMENSIONS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Fit one prototype per language, ignoring rows with a null language or no letters.

    The prototypes are integer sums, so they do not depend on partitioning. Because they are later
    broadcast, more than `max_languages` languages raises a ValueError.
    """
    labelled = docs.select(
        col(language_col).alias("language"), coalesce_to_empty(text_col).alias("text")
    ).dropna()
    language_rows = (
        labelled.select("language").distinct().limit(max_languages + 1).collect()
    )
    languages = sorted(row.language for row in language_rows)
    if len(languages) > max_languages:
        raise ValueError(
            f"the column {language_col} names more than {max_languages} languages"
        )

    def accumulate(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        group_ids = pc.index_in(batch["language"], pa.array(languages)).to_numpy()
        totals += (
            sum_trigram_vectors(batch["text"], group_ids, len(languages), dimensions)
            .astype(np.int64)
            .ravel()
        )

    prototypes = aggregate_vector(
        labelled, len(languages) * dimensions, accumulate
    ).reshape(-1, dimensions)
    is_nonzero = prototypes.any(axis=1)
    return LanguageProfiles(
        [name for name, keep in zip(languages, is_nonzero) if keep],
        prototypes[is_nonzero],
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score`, the cosine similarity to that prototype, clipped at 0.

    A text that is null or has no letters gets `und` with score 0, as does every text if there are
    no profiles. Ties go to the first language. Each row is scored independently from its text.
    """
    return with_struct_fields(docs, _predict_language(docs, profiles, text_col))


def keep_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Filter to rows predicted as one of `languages` with a score of at least `min_score`.

    `languages` defaults to all languages in `profiles`. No columns are added.
    """
    allowed_languages = profiles.languages if languages is None else languages
    return filter_by_struct(
        docs,
        _predict_language(docs, profiles, text_col),
        lambda pred: pred["lang_pred"].isin(allowed_languages)
        & (pred["score"] >= min_score),
    )


def letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a row of +1 and -1 values for each code point, deterministic across tasks."""
    num_hashes = -(-dimensions // 64)
    bits = np.unpackbits(
        splitmix64(code_points[:, None] * num_hashes + np.arange(num_hashes)).view(
            np.uint8
        ),
        axis=1,
    )
    return 1 - 2 * bits[:, :dimensions].astype(np.int8)


def sum_trigram_vectors(
    texts: pa.Array, group_ids: np.ndarray, group_count: int, dimensions: int
) -> np.ndarray:
    """Sum the trigram vectors of the texts in each group.

    One trigram is centred on each letter. Case is ignored, and non-letters are treated as spaces.
    Each distinct trigram's vector is computed once and weighted by its count.
    """
    strings = [
        t.decode(errors="replace") for t in texts.cast(pa.large_binary()).to_pylist()
    ]
    code_points = np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), "<u4")
    alphabet, symbols = _index_alphabet(code_points)
    size = len(alphabet)
    letter_positions = np.flatnonzero(symbols)
    trigrams = pc.dictionary_encode(
        (symbols[letter_positions - 1] * size + symbols[letter_positions]) * size
        + symbols[letter_positions + 1]
    )
    distinct_trigrams = trigrams.dictionary.to_numpy()
    trigram_ids = trigrams.indices.to_numpy()
    offsets = np.searchsorted(
        letter_positions, lengths_to_offsets(np.array([len(s) + 1 for s in strings]))
    )
    trigram_groups = np.repeat(group_ids.astype(np.int64), np.diff(offsets))

    rotated = [
        np.roll(letter_vectors(alphabet, dimensions), shift, axis=1)
        for shift in (2, 1, 0)
    ]
    totals = np.zeros((group_count, dimensions))
    for start in range(0, len(distinct_trigrams), _TRIGRAMS_PER_BLOCK):
        block = distinct_trigrams[start : start + _TRIGRAMS_PER_BLOCK]
        first, middle, last = np.unravel_index(block, (size, size, size))
        vectors = rotated[0][first] * rotated[1][middle] * rotated[2][last]
        in_block = (trigram_ids >= start) & (trigram_ids < start + len(block))
        flat_indices = (trigram_groups * len(block) + (trigram_ids - start))[in_block]
        counts = np.bincount(flat_indices, minlength=group_count * len(block)).reshape(
            group_count, -1
        )
        totals += counts.astype(np.float32) @ vectors.astype(np.float32)
    return totals


def _index_alphabet(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower-cased alphabet, with the space first, and each code point's index in it."""
    present = np.flatnonzero(np.bincount(code_points))
    normalised = [ord(c.lower()[0] if c.isalpha() else " ") for c in map(chr, present)]
    alphabet, indices = np.unique(normalised, return_inverse=True)
    lookup = np.zeros(present[-1] + 1, np.int64)
    lookup[present] = indices
    return alphabet, lookup[code_points]


def _predict_language(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str
) -> Column:
    labels = pa.array([*profiles.languages, UNDETERMINED])
    prototype_norms = np.linalg.norm(
        profiles.prototypes.astype(float), axis=1, keepdims=True
    )
    unit_prototypes = docs.sparkSession.sparkContext.broadcast(
        profiles.prototypes / prototype_norms
    )

    def predict(texts: pa.Array) -> pa.Array:
        num_languages, dimensions = unit_prototypes.value.shape
        vectors = sum_trigram_vectors(
            texts, np.arange(len(texts)), len(texts), dimensions
        )
        norms = np.linalg.norm(vectors, axis=1)
        nearest = np.full(len(texts), num_languages)
        scores = np.zeros(len(texts))
        if num_languages:
            cosines = (
                vectors[norms > 0] @ unit_prototypes.value.T / norms[norms > 0, None]
            )
            nearest[norms > 0], scores[norms > 0] = cosines.argmax(axis=1), cosines.max(
                axis=1
            )
        fields = [labels.take(nearest), pa.array(scores.clip(0, 1).round(9))]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    udf = sliced_udf(
        lambda: predict, "lang_pred string, score double", rows=_TEXTS_PER_BLOCK
    )
    return udf(coalesce_to_empty(text_col))
