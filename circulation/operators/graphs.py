"""Iterative graph algorithms. Edges are partitioned up front and each iteration is materialised."""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    max_by,
    nvl,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from circulation.operators.joins import skew_join
from circulation.sources.scratch import (
    drop_materialised,
    materialise,
    materialise_and_count,
    materialise_and_aggregate,
)

EDGES_PER_LANE = 50_000
MIN_GAIN = 0.02

# Approximate number of nodes and edges per block.
_BLOCK_SIZE = 2_000_000
_FLOWS_SCHEMA = "lane int, block int, flows array<double>"
_STATE_SCHEMA = "block int, flowed double, inflows array<double>"


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    edges_per_lane: int = EDGES_PER_LANE,
) -> DataFrame:
    """Compute each `node`'s PageRank `score` over `(source, target, weight)` edges between nodes.

    A dangling node (one without outgoing edges) distributes its score evenly to all nodes. Since
    scores sum to 1, the dangling mass is whatever was not sent along an edge, so it needs no
    separate pass.

    Nodes are hash-partitioned into blocks, and edges are co-located with their source. A message
    between blocks is a plain array of summed contributions per target. It needs no node ids, as
    both blocks know the target order in advance. To handle skew, the edges of a block with a hub
    are split into salt buckets (lanes), and the block's scores are replicated to each lane.
    """
    edges, edge_count = materialise_and_count(edges)
    node_stats = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("total"),
        ceil(F.count("*") / edges_per_lane).alias("lanes"),
    )
    node_stats, node_count = materialise_and_count(
        nodes.join(node_stats, "node", "left").fillna({"lanes": 1})
    )
    if not node_count or iterations < 1:
        return node_stats.select("node", lit(1 / max(node_count, 1)).alias("score"))
    block_count = _choose_partition_count(nodes, node_count + edge_count)
    node_stats = node_stats.withColumn("block", _hash_to_block("node", block_count))
    max_lanes = least(F.max("lanes"), lit(block_count)).cast("int")
    lane_counts = broadcast(
        materialise(node_stats.groupBy("block").agg(max_lanes.alias("lanes")))
    )

    def replicate_to_lanes(df: DataFrame) -> DataFrame:
        # A stride of `block_count + 1` puts each lane of a block in a different partition.
        lane_ids = sequence(
            "block", col("lanes") * (block_count + 1) - 1, lit(block_count + 1)
        )
        return df.join(lane_counts, "block").withColumn("lane", explode(lane_ids))

    def partition_by(key: str, df: DataFrame) -> DataFrame:
        return df.repartitionById(block_count, key)

    def apply_cogrouped(
        key: str, left: DataFrame, right: DataFrame, func, schema: str
    ) -> DataFrame:
        return (
            left.groupBy(key)
            .cogroup(partition_by(key, right).groupBy(key))
            .applyInArrow(func, schema)
        )

    node_type = node_stats.schema["node"].dataType.simpleString()
    members = node_stats.drop("lanes")
    salted_edges = (
        edges.withColumns(
            {
                endpoint: col(endpoint).cast(node_type)
                for endpoint in ("source", "target")
            }
        )
        .withColumns(
            {
                "block": _hash_to_block("source", block_count),
                "to": _hash_to_block("target", block_count),
            }
        )
        .join(lane_counts.select(col("block").alias("to")), "to")
        .join(lane_counts, "block")
        .withColumn("lane", col("block") + pmod("to", "lanes") * (block_count + 1))
        .select("lane", "to", "source", "target", "weight")
    )
    route_schema = "lane int, block int, sources array<int>, shares array<double>, slots array<int>"
    route_schema += f", targets array<{node_type}>"
    materialised_routes = materialise(
        apply_cogrouped(
            "lane",
            partition_by("lane", salted_edges),
            replicate_to_lanes(members),
            _build_routes,
            route_schema,
        )
    )
    route_targets = partition_by(
        "block", materialised_routes.select("block", "lane", "targets")
    )
    inbox_schema = "block int, size int, places array<int>"
    materialised_inboxes = materialise(
        apply_cogrouped(
            "block", route_targets, members, _build_inbox_index, inbox_schema
        )
    )
    routes = partition_by("lane", materialised_routes.drop("targets")).persist()
    inboxes = partition_by("block", materialised_inboxes).persist()

    state = materialised_inboxes.select(
        "block", array_repeat(lit(0.0), "size").alias("inflows")
    )
    base = 1 / node_count
    for _ in range(iterations):
        send = partial(_send_contributions, base, damping)
        sent = apply_cogrouped(
            "lane", routes, replicate_to_lanes(state), send, _FLOWS_SCHEMA
        )
        received = apply_cogrouped(
            "block", inboxes, sent, _sum_contributions, _STATE_SCHEMA
        )
        previous_state = state
        state, total_inflow = materialise_and_aggregate(received, F.sum("flowed"))
        base = (1 - damping * total_inflow) / node_count
        drop_materialised(previous_state)
    routes.unpersist()
    inboxes.unpersist()
    drop_materialised(edges, materialised_routes, materialised_inboxes)
    node_inflows = apply_cogrouped(
        "block",
        partition_by("block", state),
        members,
        _attach_node_ids,
        f"node {node_type}, inflow double",
    )
    return node_inflows.select("node", (base + damping * col("inflow")).alias("score"))


def _choose_partition_count(df: DataFrame, graph_size: int) -> int:
    """Return one partition per core, or more if needed to stay within the target block size."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(graph_size / _BLOCK_SIZE),
    )


def _hash_to_block(node: str, block_count: int) -> Column:
    return pmod(xxhash64(node), lit(block_count)).cast("int")


def _get_ordered_nodes(members: pa.Table) -> pa.Array:
    """Return a block's sorted node ids, which define the order of all its per-node arrays."""
    return members["node"].combine_chunks().sort()


def _flatten_column(table: pa.Table, column: str) -> pa.Array:
    """Concatenate the lists in `column` into a single array."""
    return table[column].combine_chunks().flatten()


def _build_routes(edges: pa.Table, members: pa.Table) -> pa.Table:
    """Build a lane's routing table, with one row per destination block.

    Each edge is encoded as the index of its source node, its normalised weight, and the index of
    its target in the row's distinct `targets`.
    """
    source_indices = pc.index_in(edges["source"], _get_ordered_nodes(members))
    total_weights = (
        members.sort_by("node")["total"].take(source_indices).cast("double", safe=False)
    )
    normalised_weights = pc.divide(
        edges["weight"].cast("double", safe=False), total_weights
    )
    edges = (
        edges.append_column("place", source_indices)
        .append_column("share", normalised_weights)
        .drop_null()
    )
    edges = edges.sort_by([("to", "ascending"), ("place", "ascending")])
    rows = []
    for block, offset, count in zip(
        *np.unique(edges["to"], return_index=True, return_counts=True)
    ):
        block_edges = edges.slice(offset, count)
        targets = block_edges["target"].combine_chunks().dictionary_encode()
        list_columns = {
            "sources": block_edges["place"].combine_chunks(),
            "shares": block_edges["share"].combine_chunks(),
            "slots": targets.indices,
            "targets": targets.dictionary,
        }
        rows.append(
            _build_single_row_table(
                {"lane": block_edges["lane"][:1], "block": [block]}, list_columns
            )
        )
    return pa.concat_tables(rows) if rows else pa.table({})


def _build_inbox_index(routes: pa.Table, members: pa.Table) -> pa.Table:
    """Map each contribution a block receives to the index of its target node, in lane order."""
    node_count = np.int32(len(members))
    target_indices = pc.index_in(
        _flatten_column(routes.sort_by("lane"), "targets"), _get_ordered_nodes(members)
    )
    return _build_single_row_table(
        {"block": members["block"][:1], "size": [node_count]},
        {"places": target_indices.fill_null(node_count)},
    )


def _send_contributions(
    base: float, damping: float, routes: pa.Table, state: pa.Table
) -> pa.Table:
    """Compute the score contribution to each target, for every route in a lane."""
    scores = base + damping * _flatten_column(state, "inflows").to_numpy()
    contributions = [
        np.bincount(
            target_indices.values,
            scores[source_indices.values.to_numpy()] * weights.values.to_numpy(),
        )
        for source_indices, weights, target_indices in zip(
            routes["sources"], routes["shares"], routes["slots"]
        )
    ]
    route_keys = routes.select(["lane", "block"])
    return route_keys.append_column(
        "flows", [pa.array(contributions, pa.list_(pa.float64()))]
    )


def _sum_contributions(inbox: pa.Table, sent: pa.Table) -> pa.Table:
    """Sum a block's incoming contributions, per node and in total."""
    node_count = inbox["size"][0].as_py()
    contributions = _flatten_column(sent.sort_by("lane"), "flows")
    inflows = np.bincount(_flatten_column(inbox, "places"), contributions, node_count)[
        :node_count
    ].astype(float)
    return _build_single_row_table(
        {"block": inbox["block"], "flowed": [inflows.sum()]}, {"inflows": inflows}
    )


def _attach_node_ids(state: pa.Table, members: pa.Table) -> pa.Table:
    return pa.table(
        {
            "node": _get_ordered_nodes(members),
            "inflow": _flatten_column(state, "inflows"),
        }
    )


def _build_single_row_table(scalar_columns: dict, list_columns: dict) -> pa.Table:
    """Build a one-row table from single-value columns and arrays that each become one list value."""
    list_arrays = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_columns.items()
    }
    return pa.table(scalar_columns | list_arrays)


class _BipartiteSide(NamedTuple):
    """One side of a bipartite graph: its node column, its few hubs and links partitioned by node."""

    node: str
    hubs: DataFrame
    links: DataFrame


def detect_bipartite_communities(
    links: DataFrame,
    left_column: str,
    right_column: str,
    min_gain: float = MIN_GAIN,
    edges_per_lane: int = EDGES_PER_LANE,
) -> tuple[DataFrame, DataFrame]:
    """Return the `community` and `degree` of the left and right nodes of distinct `links`.

    Uses label propagation under bipartite modularity (Barber and Clark, 2009). A node's best
    community depends only on the other side, so updating a whole side at once still increases
    modularity, without the oscillation of synchronous propagation. Iteration stops when a pass
    over both sides gains less than `min_gain`, which must happen as modularity cannot exceed 1.

    The links are partitioned once per side and cached, so joining labels does not reshuffle them.
    A hub's links, and the label votes it receives, are split into salt buckets (lanes).
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    links = links.select(left_column, right_column).dropna()
    link_count = links.count()
    left_side = _partition_links(
        links, left_column, right_column, link_count, edges_per_lane
    )
    right_side = _partition_links(
        links, right_column, left_column, link_count, edges_per_lane
    )
    left_labels = materialise(_initialise_labels(left_column, right_side, link_count))
    right_labels = None
    modularity = 0
    while True:
        previous_labels = (left_labels, right_labels)
        previous_modularity = modularity
        right_labels, _ = _assign_best_communities(
            right_side, left_side, left_labels, link_count
        )
        left_labels, modularity = _assign_best_communities(
            left_side, right_side, right_labels, link_count
        )
        drop_materialised(*previous_labels)
        if modularity - previous_modularity < min_gain:
            break
    left_side.links.unpersist()
    right_side.links.unpersist()
    drop_materialised(left_side.hubs, right_side.hubs)
    return left_labels.drop("gain"), right_labels.drop("gain")


def _partition_links(
    links: DataFrame, node: str, neighbour: str, link_count: int, edges_per_lane: int
) -> _BipartiteSide:
    """Partition the links by `node`. There is at most one hub for every `edges_per_lane` links."""
    degrees = links.groupBy(node).agg(F.count("*").alias("hub_degree"))
    lane_count = ceil(col("hub_degree") / edges_per_lane)
    hubs = materialise(degrees.withColumn("lanes", lane_count).filter("lanes > 1"))
    partitioned_links = _salt_hub_nodes(links, node, hubs, neighbour).repartition(
        _choose_partition_count(links, link_count), node, "lane"
    )
    return _BipartiteSide(node, hubs, partitioned_links.persist())


def _salt_hub_nodes(
    df: DataFrame, node: str, hubs: DataFrame, salt_by: str
) -> DataFrame:
    """Add the salt column `lane`, which is 0 unless the row's node is a hub."""
    salt = zeroifnull(pmod(xxhash64(salt_by), "lanes"))
    return df.join(broadcast(hubs), node, "left").select(
        *df.columns, salt.alias("lane")
    )


def _join_values_to_links(values: DataFrame, side: _BipartiteSide) -> DataFrame:
    """Join per-node values to the links of `side`, replicating a hub's values to all its lanes."""
    salt = explode(sequence(lit(0), nvl("lanes", lit(1)) - 1)).alias("lane")
    replicated = values.join(broadcast(side.hubs), side.node, "left").select(
        *values.columns, salt
    )
    return side.links.join(replicated.hint("shuffle_hash"), [side.node, "lane"])


def _initialise_labels(
    left_column: str, right_side: _BipartiteSide, link_count: int
) -> DataFrame:
    """Label each left node with its highest-degree neighbour.

    Neighbours with a degree above `sqrt(link_count)` rank last, as they would merge everything
    into one community.
    """
    right_column = right_side.node
    degree = col("count")
    priority = when(degree <= math.sqrt(link_count), degree).otherwise(-degree)
    links = _join_values_to_links(
        right_side.links.groupBy(right_column).count(), right_side
    )
    return links.groupBy(left_column).agg(
        max_by(right_column, struct(priority, right_column)).alias("community"),
        F.count("*").alias("degree"),
    )


def _assign_best_communities(
    side: _BipartiteSide, other_side: _BipartiteSide, labels: DataFrame, link_count: int
) -> tuple[DataFrame, float]:
    """Assign each node of `side` its highest-gain community. Return the labels and modularity."""
    volumes = labels.groupBy("community").agg(F.sum("degree").alias("volume"))
    neighbours = skew_join(
        labels.select(other_side.node, "community"), volumes, "community"
    )
    votes = _join_values_to_links(neighbours, other_side).select(
        side.node, "community", "volume"
    )
    # All votes for a non-hub node are in one lane, so they sum to its degree.
    degree = coalesce(
        "hub_degree", F.sum("count").over(Window.partitionBy(side.node, "lane"))
    )
    gain = col("count") - col("degree") * (col("volume") / max(link_count, 1))
    # Breaks ties the same way for every node, but is too small to outweigh a real difference.
    tie_break = F.hash("community") * 1e-18
    updated_labels, total_gain = materialise_and_aggregate(
        _salt_hub_nodes(votes, side.node, side.hubs, "community")
        .repartition(_choose_partition_count(labels, link_count), side.node, "lane")
        .groupBy(side.node, "lane", "community", "volume")
        .count()
        .join(broadcast(side.hubs), side.node, "left")
        .withColumn("degree", degree)
        .groupBy(side.node, "degree")
        .agg(
            max_by("community", gain + tie_break).alias("community"),
            F.max(gain).alias("gain"),
        ),
        F.sum("gain"),
    )
    return updated_labels, total_gain / link_count if link_count else 0
