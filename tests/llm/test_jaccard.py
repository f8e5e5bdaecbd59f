import string
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from circulation.llm.expected import SIMILAR_DOCUMENTS_SQL
from circulation.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    similar_groups,
    similar_pairs,
    tiles,
)
from circulation.llm.jaccard.shingles import build_shingle_sets, build_bitmap_signatures
from circulation.llm.queries import run_similar_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    query_documents,
    mutate_words,
    generate_text,
    split,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_as_dicts, collect_as_map, values

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, size):
    words = split((text or "").translate(LOWER))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_similar_pairs(texts, similarity):
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 100 * len(x & y) >= similarity.percent * len(x | y)
    }


def connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return dict(enumerate(labels))


def make_near_duplicate_texts():
    """Generate near-threshold clusters, an edit chain, tiny overlapping sets and a shared passage."""
    rng = Random(1)
    base = generate_text(1, 150)
    chain = [generate_text(2, 200)]
    for step in range(12):
        chain.append(mutate_words(chain[-1], step, 3))
    cluster = [mutate_words(base, seed, rng.randrange(7)) for seed in range(70)]
    near_duplicates = [
        mutate_words(text, 100 + i, 1) for i, text in enumerate(cluster[:30])
    ]
    truncated = [
        " ".join(generate_text(3, 100).split()[:num_words])
        for num_words in (100, 92, 81, 60, 49, 48)
    ]
    short_texts = [" ".join(rng.choices("aAb", k=rng.randrange(12))) for _ in range(60)]
    overlapping_texts = [
        f"{generate_text(4, 90)} {generate_text(seed, seed)}" for seed in range(1, 25)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *cluster,
        *near_duplicates,
        *chain,
        *truncated,
        *short_texts,
        *overlapping_texts,
    ]


def test_components_match_reference_sql(spark, tiny):
    actual = collect_as_dicts(run_similar_documents(spark, tiny))
    assert_same_rows(actual, query_documents(tiny, SIMILAR_DOCUMENTS_SQL))


@pytest.mark.parametrize(
    "similarity, block", [(Similarity(3, 90), 3), (Similarity(5, 80), 256)]
)
def test_components_match_brute_force(spark, similarity, block):
    texts = make_near_duplicate_texts()
    actual = similar_groups(
        documents(spark, texts), similarity, block_documents=block
    ).collect()
    expected = connected_components(
        len(texts), brute_force_similar_pairs(texts, similarity)
    )
    assert sorted(actual) == [
        (doc_id, len(shingles(text, similarity.words)), expected[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def test_pairs_and_membership_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    similarity = Similarity(2, 70)
    pairs, members = similar_pairs(
        documents(spark, texts), similarity, block_documents=8
    )
    expected = brute_force_similar_pairs(texts, similarity)
    representatives = connected_components(
        len(texts), [pair for pair, jaccard in expected.items() if jaccard == 1]
    )
    assert collect_as_map(members, "doc_id", "representative") == representatives
    assert sorted(pairs.collect()) == [
        (a, b, jaccard)
        for (a, b), jaccard in expected.items()
        if (representatives[a], representatives[b]) == (a, b)
    ]


def test_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    tile_sizes_per_call = []
    original_links = tiles.links

    def spy_links(assignments, *args):
        tile_sizes_per_call.append(
            assignments.groupBy(tiles.TILE_KEYS).count().toArrow()["count"].to_numpy()
        )
        return original_links(assignments, *args)

    monkeypatch.setattr(tiles, "links", spy_links)
    near_duplicates = [f"{generate_text(1)} own{doc_id}" for doc_id in range(2000)]
    actual = similar_groups(documents(spark, near_duplicates), block_documents=10)
    assert values(actual, "component_id") == [0] * 2000
    tile_sizes = np.concatenate(tile_sizes_per_call)
    assert tile_sizes.sum() <= 4 * 2000 and tile_sizes.max() < 50


@pytest.fixture
def places(monkeypatch):
    """Record the number of tile assignments passed to each set or bitmap comparison."""
    counts = []

    def make_spy(compare):
        def spy(assignments, *args):
            counts.append(assignments.count())
            return compare(assignments, *args)

        return spy

    for name in ("links", "with_partner"):
        monkeypatch.setattr(tiles, name, make_spy(getattr(tiles, name)))
    return counts


def make_templated_text(doc_id, num_unique_words, num_template_words=200):
    template = [f"common{i}" for i in range(num_template_words)]
    return " ".join([*template, *[f"own{doc_id}/{i}" for i in range(num_unique_words)]])


def test_pages_that_share_only_a_template_are_not_paired(spark, places):
    pages = [make_templated_text(doc_id, 16) for doc_id in range(1000)]
    actual = similar_groups(
        documents(spark, pages), Similarity(3, 90), block_documents=10
    )
    assert values(actual, "component_id") == list(range(1000))
    assert sum(places) == 0


def test_variants_similar_only_to_original_scale_linearly(spark, places):
    original = make_templated_text(0, 0)
    texts = [*[mutate_words(original, seed, 3) for seed in range(999)], original]
    actual = similar_groups(
        documents(spark, texts), Similarity(3, 90), block_documents=10
    )
    assert values(actual, "component_id") == [0] * 1000
    assert sum(places) <= 5 * 1000


@pytest.mark.parametrize("percent", [50, 90])
def test_similarity_threshold_is_inclusive(spark, percent):
    word_counts = [
        (unique, common)
        for common in (1, 2, 9, 18, 45, 90)
        for unique in (0, 1, 1, 2, 5, 6, 10)
    ]
    texts = [
        make_templated_text(doc_id, *counts)
        for doc_id, counts in enumerate(word_counts)
    ]
    pairs, _ = similar_pairs(
        documents(spark, texts), Similarity(1, percent), block_documents=4
    )
    expected = brute_force_similar_pairs(texts, Similarity(1, percent))
    assert percent / 100 in expected.values()
    assert {(a, b): jaccard for a, b, jaccard in pairs.collect()} == expected


def test_keeps_one_document_per_group(spark):
    long_text = generate_text(1, 50_000)
    text = generate_text(2)
    rows = [
        (7, long_text),
        (3, mutate_words(long_text, 1, 200)),
        (4, long_text[:20_000]),
        (5, None),
        (6, None),
    ]
    rows += [(9, text), (8, text), (8, text), (None, text)]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated.collect()) == [
        0,
        3,
        4,
        5,
        6,
        8,
    ]


def test_empty_table_returns_no_components(spark, tmp_path):
    assert run_similar_documents(spark, write_corpus(tmp_path, [])).count() == 0


@settings(deadline=None)
@given(
    st.lists(st.text("aAbé\0 \n", max_size=60), min_size=2, max_size=2),
    st.integers(1, 5),
)
def test_bitmap_hamming_distance_is_bounded_by_symmetric_difference(
    texts, shingle_size
):
    hashes, offsets = build_shingle_sets(pa.array(texts), shingle_size)
    x, y = (shingles(text, shingle_size) for text in texts)
    assert np.diff(offsets).tolist() == [len(x), len(y)] and len(set(hashes)) == len(
        x | y
    )
    x_bitmap, y_bitmap = map(
        int.from_bytes,
        build_bitmap_signatures(hashes, offsets, Similarity()).to_pylist(),
    )
    assert (x_bitmap ^ y_bitmap).bit_count() <= len(x ^ y)
