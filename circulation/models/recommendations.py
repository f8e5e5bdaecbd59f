"""Recommend the most popular items in each borrower's reading community."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    isnull,
    least,
    lit,
    sequence,
    shiftleft,
    when,
    zeroifnull,
)

from circulation.functions.text import is_one_of
from circulation.operators.graphs import detect_bipartite_communities
from circulation.operators.joins import skew_join
from circulation.operators.rows import spread, top_n_per_group, union_all
from circulation.operators.running import position, with_running_aggregates
from circulation.plans.analytics.readers import build_member_item_edges
from circulation.policy import LOST_OR_REMOVED, TRAINING_CUTOFF
from circulation.sources.scratch import materialise
from circulation.sources.tables import load_tables

_RANKING_KEYS = ["is_overall", "community"]
_RANKS_PER_ROW = 10_000


def recommend_items(
    loans: DataFrame,
    members: DataFrame,
    catalogue: DataFrame,
    cutoff: date,
    count: int = 10,
) -> DataFrame:
    """Return the top `count` unread, in-stock items for each member who borrowed before `cutoff`.

    Items are ranked by popularity within each community, with the global ranking as a fallback.
    A member who has read n items needs only the top n + `count` entries of a ranking, so the cost
    scales with the number of loans rather than with the member-item cross product.
    """
    edges = build_member_item_edges(loans.filter(col("loan_date") < cutoff))
    readers, _ = detect_bipartite_communities(edges, "member_id", "item_id")
    in_stock = catalogue.filter(
        (col("date_added") < cutoff) & ~is_one_of("current_status", LOST_OR_REMOVED)
    )
    rankings = _rank_items_by_popularity(edges, readers, in_stock.select("item_id"))
    candidate_ranks = _generate_candidate_ranks(
        readers.join(members.select("member_id"), "member_id"), rankings, count
    )
    # Spark's size estimate ignores the explode, so without the hint it may broadcast that output.
    candidates = skew_join(
        candidate_ranks, rankings.hint("shuffle_hash"), [*_RANKING_KEYS, "rank"]
    )
    # Ranks stay far below 2^62, so (is_overall, rank) can be packed into a single sort key.
    sort_key = shiftleft(col("is_overall").cast("bigint"), 62) + col("rank")
    unread = (
        union_all(
            [
                candidates.select("member_id", "item_id", sort_key.alias("preference")),
                edges,
            ]
        )
        .groupBy("member_id", "item_id")
        .agg(
            F.min("preference").alias("best"),
            bool_or(isnull("preference")).alias("is_read"),
        )
        .filter("NOT is_read")
    )
    recommendations = top_n_per_group(unread, ["member_id"], ["best"], count)
    return recommendations.select("member_id", "place", "item_id")


def _rank_items_by_popularity(
    edges: DataFrame, readers: DataFrame, in_stock: DataFrame
) -> DataFrame:
    """Rank in-stock items by reader count, both per community and globally."""
    community_counts = (
        skew_join(edges, readers, "member_id")
        .groupBy("community", "item_id")
        .count()
        .transform(skew_join, in_stock, "item_id")
        .withColumn("is_overall", lit(False))
    )
    global_counts = in_stock.join(
        edges.groupBy("item_id").count(), "item_id", "left"
    ).withColumns({"is_overall": lit(True), "community": lit(0)})
    counts = community_counts.unionByName(global_counts).withColumn(
        "fewer_readers", -zeroifnull("count")
    )
    return with_running_aggregates(
        materialise(counts),
        _RANKING_KEYS,
        ["fewer_readers", "item_id"],
        rank=position(),
    )


def _generate_candidate_ranks(
    readers: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Generate candidate ranks per reader, adding global ranks if their community has too few.

    Ranks are exploded in chunks so that high-degree readers are distributed across many tasks.
    """
    max_rank = col("degree") + count
    first_rank = col("first_rank")
    last_rank = least(first_rank + _RANKS_PER_ROW - 1, max_rank)
    ranking_sizes = rankings.filter("NOT is_overall").groupBy("community").count()
    scopes = when(col("count") >= max_rank, lit([False])).otherwise(lit([False, True]))
    return (
        skew_join(readers, ranking_sizes, "community", "left")
        .withColumn("is_overall", explode(scopes))
        .withColumn("community", when(col("is_overall"), 0).otherwise(col("community")))
        .withColumn(
            "first_rank", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
        )
        .transform(spread)
        .withColumn("rank", explode(sequence(first_rank, last_rank)))
    )


def run_recommend_items(
    spark: SparkSession, root: str, cutoff: date = TRAINING_CUTOFF, count: int = 10
) -> DataFrame:
    """Recommend unread items to each borrower based on loan history."""
    tables = load_tables(spark, root, "loans", "members", "catalogue")
    return recommend_items(*tables, cutoff, count)
