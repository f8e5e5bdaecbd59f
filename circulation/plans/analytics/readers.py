"""Borrowing pattern analysis: item co-occurrence, PageRank and community detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from circulation.operators.cooccurrence import frequent_pairs
from circulation.operators.graphs import (
    MIN_GAIN,
    detect_bipartite_communities,
    page_rank,
)
from circulation.operators.joins import skew_join
from circulation.operators.rows import union_all
from circulation.operators.running import previous_value, with_running_aggregates
from circulation.sources.scratch import materialise
from circulation.sources.tables import load_table, load_tables


def build_member_item_edges(loans: DataFrame) -> DataFrame:
    """Return the distinct `(member_id, item_id)` pairs in `loans`."""
    return materialise(loans.select("member_id", "item_id").distinct())


def find_co_borrowed_items(loans: DataFrame, min_readers: int = 3) -> DataFrame:
    """Find all pairs of items with at least `min_readers` readers in common.

    `lift` is the ratio of observed common readers to the number expected under independence.
    """
    edges = build_member_item_edges(loans).toDF("reader", "item")
    total_readers = edges.agg(count_distinct("reader")).scalar()
    support_product = col("readers_a").cast("double") * col("readers_b")
    lift = col("common_readers").cast("double") * total_readers / support_product
    return frequent_pairs(edges, min_readers).select(
        "item_a",
        "item_b",
        "common_readers",
        "readers_a",
        "readers_b",
        lift.alias("lift"),
    )


def compute_item_pagerank(
    loans: DataFrame, catalogue: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute item PageRank, with an edge from each item a member borrowed to their next one."""
    items = catalogue.select("item_id")
    transitions = with_running_aggregates(
        skew_join(loans, items, "item_id").select(
            "member_id", "loan_date", "loan_id", "item_id"
        ),
        ["member_id"],
        ["loan_date", "loan_id"],
        source=previous_value("item_id"),
    )
    edges = (
        transitions.filter("source != item_id")
        .groupBy("source", col("item_id").alias("target"))
        .agg(count("*").alias("weight"))
    )
    return page_rank(items.toDF("node"), edges, iterations).toDF("item_id", "score")


def detect_reading_communities(
    loans: DataFrame, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Assign each member and item to one community so that most borrowing is intra-community."""
    members, items = detect_bipartite_communities(
        build_member_item_edges(loans), "member_id", "item_id", min_gain
    )
    return union_all(
        nodes.select(
            lit(kind).alias("node_kind"),
            col(f"{kind}_id").alias("node_id"),
            col("community").alias("community_id"),
        )
        for kind, nodes in (("member", members), ("item", items))
    )


def run_borrowed_together(
    spark: SparkSession, root: str, min_readers: int = 3
) -> DataFrame:
    """Find pairs of items borrowed by the same members."""
    return find_co_borrowed_items(load_table(spark, root, "loans"), min_readers)


def run_item_reading_rank(
    spark: SparkSession, root: str, iterations: int = 20
) -> DataFrame:
    """Score items by PageRank over members' borrowing sequences."""
    return compute_item_pagerank(
        *load_tables(spark, root, "loans", "catalogue"), iterations
    )


def run_reading_communities(
    spark: SparkSession, root: str, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Detect communities in the member-item borrowing graph.

    Stops when an iteration improves modularity by less than `min_gain`.
    """
    return detect_reading_communities(load_table(spark, root, "loans"), min_gain)
