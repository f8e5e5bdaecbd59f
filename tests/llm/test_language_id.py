import zlib

import numpy as np
import pyarrow as pa
import pytest

from circulation.llm.language_id import (
    sum_trigram_vectors,
    identify_language,
    keep_languages,
    fit_language_profiles,
    letter_vectors,
)
from circulation.llm.queries import run_document_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import collect_as_map, read_rows, values

LABELLED = [
    (seed, generate_text(seed, 200, language), language)
    for language in SYLLABLES
    for seed in range(5)
]


@pytest.fixture(scope="module")
def profiles(spark):
    unusable_rows = [
        (None, generate_text(1), None),
        (1, None, "blank"),
        (1, "1 2 3", "digits"),
    ]
    return fit_language_profiles(
        with_clashing_columns(documents(spark, LABELLED + unusable_rows))
    )


def reference_trigram_vector(text, dimensions):
    code_points = [ord(c.lower()[0] if c.isalpha() else " ") for c in f" {text} "]
    total = np.zeros(dimensions)
    for trigram in zip(code_points, code_points[1:], code_points[2:]):
        if trigram[1] != ord(" "):
            first, middle, last = letter_vectors(np.array(trigram), dimensions)
            total += np.roll(first, 2) * np.roll(middle, 1) * last
    return total


def test_trigram_vector_sums_match_reference():
    many_trigrams = "".join(chr(0x4E00 + i) for i in range(5000))
    texts = [*(text or "" for text in EDGE_CASE_TEXTS), many_trigrams]
    actual = sum_trigram_vectors(
        pa.array(texts), np.arange(len(texts)), len(texts), 100
    )
    assert np.array_equal(
        actual, [reference_trigram_vector(text, 100) for text in texts]
    )


def test_prototype_is_sum_of_training_text_vectors(profiles):
    assert profiles.languages == sorted(SYLLABLES)
    combined_text = " ".join(
        text for _, text, language in LABELLED if language == profiles.languages[0]
    )
    assert np.array_equal(
        profiles.prototypes[0], reference_trigram_vector(combined_text, 2048)
    )


def test_identifies_language_of_held_out_documents(spark, sample):
    languages = {row["doc_id"]: row["lang"] for row in read_rows(sample, "documents")}
    rows = run_document_languages(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert len(rows) == len(languages) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    held_out_id = next(
        doc_id for doc_id in range(100) if zlib.crc32(b"%d" % doc_id) % 5 == 0
    )
    actual = run_document_languages(
        spark, write_corpus(tmp_path, [(held_out_id, generate_text(1), "north")])
    )
    assert actual.collect() == [(held_out_id, True, "und", 0)]


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    texts = [*EDGE_CASE_TEXTS, generate_text(9, 60_000, "south")]
    actual = identify_language(with_clashing_columns(documents(spark, texts)), profiles)
    predicted = collect_as_map(actual, "text", "lang_pred")
    assert predicted[texts[-1]] == "south"
    for text, language in predicted.items():
        assert (language == "und") == (not any(map(str.isalpha, text or "")))


def test_filter_drops_unknown_and_excluded_languages(spark, profiles):
    rows = [
        (1, generate_text(7)),
        (1, generate_text(7)),
        (2, generate_text(7, 90, "east")),
        (3, "漢字 かな " * 40),
        (4, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    filtered = keep_languages(docs, profiles)
    assert filtered.columns == docs.columns and values(filtered, "doc_id") == [1, 1, 2]
    assert values(keep_languages(docs, profiles, ["east"]), "doc_id", "score") == [
        (2, "mine")
    ]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_profiles(documents(spark, LABELLED), max_languages=2)


def test_empty_table_returns_no_languages(spark, tmp_path):
    assert run_document_languages(spark, write_corpus(tmp_path, [])).collect() == []
