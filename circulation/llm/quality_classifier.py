"""A k-nearest-neighbours (k-NN) document quality classifier.

Each text is a bag of terms from four feature groups: words, bytes, word shapes and n-gram
repetition counts. Latent semantic analysis (LSA) reduces the TF-IDF features to a low-dimensional
vector. The training vectors are broadcast, each batch of documents is compared with all of them by
exact cosine similarity, and the labels of the nearest neighbours are weighted by similarity.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from circulation.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    list_array,
    offsets_to_parent_indices,
    find_run_starts,
    hash_spans,
    split_words,
    hash_windows,
)
from circulation.llm.batches import sliced_udf
from circulation.llm.frames import coalesce_to_empty

MAX_EXAMPLES = 8192
DIMENSIONS = 64
NUM_NEIGHBOURS = 15
SIMILARITY_EXPONENT = 32

_WORD_BUCKETS = 512
_PHRASE_WORDS = 3
_MAX_RECURRENCES = 8
_MAX_SHAPE_LENGTH = 12
# Character class of each byte: lowercase, uppercase, digit, non-ASCII or other.
_BYTE_CLASSES = np.array(
    [
        [
            byte.islower(),
            byte.isupper(),
            byte.isdigit(),
            not byte.isascii(),
            True,
        ].index(True)
        for byte in (bytes([code]) for code in range(256))
    ]
)
_WORD_SHAPE_DIMS = (5, 5, _MAX_SHAPE_LENGTH)
_FEATURE_GROUP_SIZES = (
    _WORD_BUCKETS,
    256,
    int(np.prod(_WORD_SHAPE_DIMS)),
    _MAX_RECURRENCES,
)
_TEXTS_PER_BLOCK = 256
_EPSILON = 1e-9


class Classifier(NamedTuple):
    """IDF weights, the LSA basis, and a unit vector and label for each training example."""

    weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    key_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> Classifier:
    """Fit a classifier on documents joined to their 0/1 `labels` on `key_col`.

    At most `max_examples` are sampled by key hash, which bounds both the data collected to the
    driver and the broadcast in `score_quality`. Null keys, null labels and labels without a
    matching document are ignored. Multiple labels for the same key are averaged.
    """
    texts = docs.select(
        col(key_col).alias("key"), coalesce_to_empty(text_col).alias("text")
    )
    targets = labels.select(
        col(key_col).alias("key"), col(label_col).cast("double").alias("label")
    )
    targets = targets.dropna().groupBy("key").agg(avg("label").alias("label"))
    sample_order = [xxhash64("key"), "key"]
    sampled_targets = (
        targets.join(texts, "key", "left_semi")
        .orderBy(sample_order)
        .limit(max_examples)
    )

    def count_terms(batch: pa.Array) -> pa.Array:
        counts = term_counts(batch).astype(np.int32)
        return list_array(counts.ravel(), np.arange(len(batch) + 1) * counts.shape[1])

    count_terms_udf = sliced_udf(
        lambda: count_terms, "array<int>", rows=_TEXTS_PER_BLOCK
    )
    examples = texts.join(broadcast(sampled_targets), "key").withColumn(
        "terms", count_terms_udf("text")
    )
    # Deduplicate by key so that duplicate documents cannot push the sample past `max_examples`.
    sample = (
        examples.groupBy("key", "label").agg(F.min("terms").alias("terms")).toArrow()
    )
    sample = sample.sort_by("key")
    counts = flatten_lists(sample["terms"].combine_chunks())[0].reshape(
        -1, sum(_FEATURE_GROUP_SIZES)
    )

    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    blocks = np.array_split(counts, 1 + len(counts) // _TEXTS_PER_BLOCK)
    gram_matrix = sum(
        terms.T @ terms for terms in (_tf_idf(block, idf) for block in blocks)
    )
    # The right singular vectors of the term matrix are the eigenvectors of its Gram matrix.
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    basis = eigenvectors[:, eigenvalues > _EPSILON][:, -dimensions:]
    vectors = np.concatenate([latent_vectors(block, idf, basis) for block in blocks])
    return Classifier(idf, basis, vectors, sample["label"].to_numpy())


def score_quality(
    docs: DataFrame,
    classifier: Classifier,
    text_col: str = "text",
    neighbours: int = NUM_NEIGHBOURS,
    sharpness: float = SIMILARITY_EXPONENT,
) -> DataFrame:
    """Add `score`: the mean label of the nearest neighbours, weighted by cosine similarity.

    All prose is highly similar, so similarities are raised to the power `sharpness`; otherwise
    distant prose would outweigh a rare type of low-quality text. Examples tied with the k-th
    neighbour are included, and those without a positive similarity are excluded. A text with no
    neighbours, such as a null or empty one, gets the mean of all labels, or 0.5 if there are none.
    Only the text column is read.
    """
    classifier_bc = docs.sparkSession.sparkContext.broadcast(tuple(classifier))

    def score_batch(texts: pa.Array) -> pa.Array:
        idf, basis, train_vectors, labels = classifier_bc.value
        if not len(labels):
            return pa.array(np.full(len(texts), 0.5))
        similarities = latent_vectors(term_counts(texts), idf, basis) @ train_vectors.T
        kth_idx = max(0, len(labels) - neighbours)
        kth_similarity = np.partition(similarities, kth_idx, axis=1)[:, kth_idx, None]
        doc_idx, neighbour_idx = np.nonzero(
            similarities >= np.maximum(kth_similarity - _EPSILON, _EPSILON)
        )
        weights = (
            similarities[doc_idx, neighbour_idx] / similarities.max(axis=1)[doc_idx]
        ) ** sharpness
        total_weights = np.bincount(doc_idx, weights, len(texts))
        weighted_sums = np.bincount(
            doc_idx, weights * labels[neighbour_idx], len(texts)
        )
        scores = np.where(
            total_weights > 0,
            weighted_sums / np.maximum(total_weights, _EPSILON),
            labels.mean(),
        )
        return pa.array(scores.round(9))

    score_udf = sliced_udf(lambda: score_batch, "double", rows=_TEXTS_PER_BLOCK)
    return docs.withColumn("score", score_udf(coalesce_to_empty(text_col)))


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return the document-term count matrix, with the four feature groups concatenated."""
    data, starts, ends, offsets = split_words(texts)
    word_hashes = hash_spans(data, starts, ends)
    length_bins = np.minimum(ends - starts, _MAX_SHAPE_LENGTH) - 1
    word_shapes = (
        _BYTE_CLASSES[data[starts]],
        _BYTE_CLASSES[data[ends - 1]],
        length_bins,
    )
    ngram_hashes, ngram_offsets = hash_windows(word_hashes, offsets, _PHRASE_WORDS)
    ngram_counts = np.diff(
        find_run_starts(ngram_hashes, ngram_offsets), append=len(ngram_hashes)
    )
    feature_groups = (
        ((word_hashes % _WORD_BUCKETS).astype(np.int64), offsets),
        flatten_bytes(texts),
        (np.ravel_multi_index(word_shapes, _WORD_SHAPE_DIMS), offsets),
        (
            np.repeat(np.minimum(ngram_counts, _MAX_RECURRENCES) - 1, ngram_counts),
            ngram_offsets,
        ),
    )
    histograms = [
        np.bincount(
            offsets_to_parent_indices(term_offsets) * width + terms,
            minlength=len(texts) * width,
        )
        for (terms, term_offsets), width in zip(feature_groups, _FEATURE_GROUP_SIZES)
    ]
    return np.hstack([histogram.reshape(len(texts), -1) for histogram in histograms])


def latent_vectors(
    counts: np.ndarray, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    return _l2_normalise(_tf_idf(counts, idf) @ basis)


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root counts, normalising each feature group to equal weight."""
    feature_groups = np.hsplit(
        np.sqrt(counts) * idf, np.cumsum(_FEATURE_GROUP_SIZES)[:-1]
    )
    return np.hstack([_l2_normalise(group) for group in feature_groups])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )
