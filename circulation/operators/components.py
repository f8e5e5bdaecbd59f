"""Connected components of rows that are transitively linked through shared values."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from circulation.operators.joins import skew_join
from circulation.sources.scratch import (
    drop_materialised,
    materialise,
    materialise_and_count,
)

EDGES_PER_TASK = 200_000


def connected_components(
    links: DataFrame, node: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each linked `node` with the minimum node id in its component, as `component`.

    Two nodes are linked if they have rows in `links` that match on all other columns. Isolated
    nodes are omitted. Nodes that share a value are connected as a star centred on their minimum
    id, which avoids generating all pairs.
    """
    return label_components(_build_star_edges(links, node), node, edges_per_task)


def label_components(
    edges: DataFrame, node: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each endpoint of the edges `a` < `b` with the minimum node id in its component.

    The graph is reduced by randomised contraction (Bögeholz, Brand and Todor, 2020), which
    takes a logarithmic number of passes regardless of chain length. Once at most
    `edges_per_task` edges remain, a single task runs union-find to avoid further passes.
    """
    edges, edge_count = materialise_and_count(edges.filter("a < b"))
    contractions = []
    while edge_count > edges_per_task:
        parents = materialise(_choose_parents(edges, seed=len(contractions)))
        contractions.append(parents)
        contracted, edge_count = materialise_and_count(_contract_edges(edges, parents))
        drop_materialised(edges)
        edges = contracted

    labels = edges.groupBy().applyInArrow(_union_find, "node bigint, component bigint")
    for parents in reversed(contractions):
        parent_labels = skew_join(
            parents, labels.withColumnRenamed("node", "parent"), "parent", "left"
        )
        component = coalesce("component", "parent").alias("component")
        labels = materialise(parent_labels.select("node", component))
    if contractions:
        min_nodes = labels.groupBy("component").agg(F.min("node").alias("lowest"))
        labels = skew_join(labels, min_nodes, "component").select("node", "lowest")
    return materialise(labels.toDF(node, "component"))


def _build_star_edges(links: DataFrame, node: str) -> DataFrame:
    join_keys = [column for column in links.columns if column != node]
    centres = links.groupBy(join_keys).agg(
        F.min(node).alias("a"), F.max(node).alias("highest")
    )
    star_edges = skew_join(links, centres.filter("a < highest"), join_keys)
    return star_edges.select("a", col(node).alias("b"))


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's parent: the node with the lowest hash among itself and its neighbours."""

    def hash_endpoint(endpoint: str):
        return struct(
            xxhash64(endpoint, lit(seed)).alias("draw"), col(endpoint).alias("id")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(hash_endpoint("a"), hash_endpoint("b")).alias("best"),
    )
    return candidates.groupBy("node").agg(
        min_by("best.id", "best.draw").alias("parent")
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = skew_join(edges, parents.toDF(endpoint, f"parent_{endpoint}"), endpoint)
    parent_columns = ("parent_a", "parent_b")
    contracted = edges.select(
        least(*parent_columns).alias("a"), greatest(*parent_columns).alias("b")
    )
    return contracted.filter("a < b").distinct()


def _union_find(edges: pa.Table) -> pa.Table:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    nodes = list(parent)
    roots = [find_root(node) for node in nodes]
    return pa.table(
        {"node": pa.array(nodes, pa.int64()), "component": pa.array(roots, pa.int64())}
    )
