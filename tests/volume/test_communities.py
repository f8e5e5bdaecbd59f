"""Volume tests for the community detection used in recommendations."""

from random import Random

import pytest

from circulation.operators.graphs import detect_bipartite_communities
from tests.support import create_df_from_columns, values


@pytest.fixture
def links(spark):
    """Build 20 communities of 50 readers and 100 items each, plus one item read by everyone."""
    rng = Random(1)
    edges = [
        (n, n % 20 * 100 + offset)
        for n in range(1000)
        for offset in rng.sample(range(100), 40)
    ]
    edges += [(n, -1) for n in range(1000)]
    rng.shuffle(edges)
    return create_df_from_columns(spark, **dict(zip(("reader", "item"), zip(*edges))))


def test_does_not_reshuffle_edges_on_each_iteration(links, shuffled):
    readers, shuffle_bytes = shuffled(
        lambda: detect_bipartite_communities(links, "reader", "item")[0]
    )
    assert [(reader, degree) for reader, degree, _ in readers] == [
        (n, 41) for n in range(1000)
    ]
    label_pairs = {(reader % 20, community) for reader, _, community in readers}
    assert len(label_pairs) == len({community for _, community in label_pairs}) == 20
    assert shuffle_bytes < 85 * links.count()


def test_salting_high_degree_nodes_preserves_communities(links):
    unsalted_dfs, salted_dfs = (
        detect_bipartite_communities(links, "reader", "item", edges_per_lane=size)
        for size in (9999, 20)
    )
    for unsalted_df, salted_df in zip(unsalted_dfs, salted_dfs):
        assert values(unsalted_df, *unsalted_df.columns) == values(
            salted_df, *salted_df.columns
        )
