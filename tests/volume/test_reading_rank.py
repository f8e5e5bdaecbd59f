"""Volume tests for the shuffle cost of each PageRank iteration."""

import numpy as np
import pytest

from circulation.operators.graphs import page_rank
from tests.support import create_df_from_columns, collect_as_map


def test_iteration_shuffles_about_one_value_per_edge(spark, shuffled):
    rng = np.random.default_rng(1)
    num_nodes = 20_000
    num_edges = 60_000
    source, target = rng.integers(num_nodes, size=(2, num_edges))
    weight = rng.integers(1, 99, size=num_edges)
    columns = {"source": source, "target": target, "weight": weight}
    nodes_df = spark.range(num_nodes).toDF("node")
    edges_df = create_df_from_columns(spark, **columns)
    _, two_iteration_bytes = shuffled(page_rank, nodes_df, edges_df, 2)
    actual, four_iteration_bytes = shuffled(page_rank, nodes_df, edges_df, 4)
    scores = np.full(num_nodes, 1 / num_nodes)
    transition_probs = weight / np.bincount(source, weight)[source]
    for _ in range(4):
        contributions = np.bincount(
            target, scores[source] * transition_probs, num_nodes
        )
        scores = 0.15 / num_nodes + 0.85 * (
            contributions + (1 - contributions.sum()) / num_nodes
        )
    assert dict(actual) == pytest.approx(dict(enumerate(scores)), rel=1e-12)
    assert (four_iteration_bytes - two_iteration_bytes) / 2 < 9 * (
        num_edges + num_nodes
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_scores_are_uniform_without_edges(spark, size):
    edges_df = spark.createDataFrame([], "source bigint, target bigint, weight bigint")
    actual = collect_as_map(
        page_rank(spark.range(size).toDF("node"), edges_df, 2), "node", "score"
    )
    assert actual == pytest.approx({node: 1 / size for node in range(size)})
