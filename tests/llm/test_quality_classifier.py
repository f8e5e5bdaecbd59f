import zlib

import numpy as np
import pyarrow as pa
import pytest

from circulation.llm.quality_classifier import (
    fit_classifier,
    latent_vectors,
    score_quality,
    term_counts,
)
from circulation.llm.queries import run_quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import collect_as_map, read_rows

LABELS = pa.schema({"doc_id": "int64", "quality": "int32"})
# Every third text is a synthetic low-quality example.
TEXTS = [
    generate_text(i) if i % 3 else generate_text(i).upper().replace(" ", "!! ")
    for i in range(60)
]


def labels_table(rows):
    return pa.Table.from_pylist([dict(zip(LABELS.names, row)) for row in rows], LABELS)


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(60)] + [
        (None, 1),
        (1, None),
        (1, 1),
        (999, 0),
    ]
    docs = with_clashing_columns(
        documents(spark, [*TEXTS, (1, TEXTS[1]), (None, "no id")])
    )
    return fit_classifier(
        docs, spark.createDataFrame(labels_table(labels)), max_examples=40
    )


def test_predicts_held_out_labels(spark, sample):
    rows = {row.doc_id: row for row in run_quality_scores(spark, sample).collect()}
    assert len(rows) == len(read_rows(sample, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows.values()
    )
    held_out = [
        label for label in read_rows(sample, "labels") if rows[label["doc_id"]].held_out
    ]
    for quality in (0, 1):
        correct = [
            rows[x["doc_id"]].predicted == quality
            for x in held_out
            if x["quality"] == quality
        ]
        assert np.mean(correct) >= 0.9


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(name, flipped_ids):
        labels = [
            (doc_id, int((doc_id % 3 > 0) != (doc_id in flipped_ids)))
            for doc_id in range(60)
        ]
        root = write_corpus(tmp_path / name, TEXTS, labels=labels_table(labels))
        return collect_as_map(run_quality_scores(spark, root), "doc_id", "score")

    held_out_ids = {
        doc_id for doc_id in range(60) if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }
    assert compute_scores("true", set()) == compute_scores("flipped", held_out_ids)


def test_scores_match_brute_force_knn(spark, classifier):
    weights, basis, examples, labels = classifier
    assert len(examples) == len(labels) == 40
    mixed_quality_texts = [
        generate_text(100 + i, 30) + TEXTS[0][: 15 * i] for i in range(40)
    ]
    texts = [*EDGE_CASE_TEXTS, *mixed_quality_texts, generate_text(5, 50_000)]
    docs = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    for row in score_quality(docs, classifier, neighbours=20, sharpness=2).collect():
        vector = latent_vectors(
            term_counts(pa.array([row.text or ""])), weights, basis
        )[0]
        ranked = sorted(zip(examples @ vector, labels), reverse=True)
        nearest = ranked[:20] + [
            tie for tie in ranked[20:] if ranked[19][0] - tie[0] < 1e-9
        ]
        votes = [(cosine**2, label) for cosine, label in nearest if cosine > 0]
        total_weight = sum(weight for weight, _ in votes)
        expected = (
            sum(weight * label for weight, label in votes) / total_weight
            if votes
            else labels.mean()
        )
        assert row.score == pytest.approx(expected)


def test_vote_includes_all_tied_neighbours(spark):
    docs = documents(spark, [generate_text(1)] * 4 + [TEXTS[0]])
    labels = spark.createDataFrame(labels_table(enumerate([1, 1, 1, 0, 0])))
    scored = score_quality(docs, fit_classifier(docs, labels), neighbours=1)
    assert collect_as_map(scored, "doc_id", "score") == {
        0: 0.75,
        1: 0.75,
        2: 0.75,
        3: 0.75,
        4: 0,
    }


@pytest.mark.parametrize(
    "texts, marks, expected",
    [([], [], []), (["a"], [], [0.5]), ([None, "a"], [(0, 1)], [1, 1])],
)
def test_scores_fall_back_to_prior_without_usable_training_data(
    spark, tmp_path, texts, marks, expected
):
    root = write_corpus(tmp_path, texts, labels=labels_table(marks))
    assert [row.score for row in run_quality_scores(spark, root).collect()] == expected
