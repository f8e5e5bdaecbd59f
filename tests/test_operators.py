"""Compare distributed operators with brute-force results, using low thresholds to cover all paths."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    last,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from circulation.operators.claims import find_rejected_claims
from circulation.operators.components import connected_components
from circulation.operators.cooccurrence import frequent_pairs
from circulation.operators.graphs import page_rank
from circulation.operators.joins import skew_join, tiled_join
from circulation.operators.numbering import assign_ids, next_id
from circulation.operators.patterns import containment_join
from circulation.operators.running import (
    last_value,
    position,
    previous_value,
    with_running_aggregates,
    total,
)
from circulation.operators.similarity import find_similar_texts
from tests import one_by_one
from tests.support import (
    assert_same_rows,
    create_df_from_columns,
    collect_as_dicts,
    collect_as_map,
    get_query_plan,
    values,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def create_skewed_df(spark, num_rows):
    """Create a skewed DataFrame in which about two thirds of the rows have key 7."""
    key = when(col("id") % 3 > 0, 7).otherwise(col("id") % 50)
    return spark.range(num_rows, numPartitions=8).withColumn("key", key)


def test_running_aggregates_match_window_when_key_spans_partitions(spark):
    df = create_skewed_df(spark, 3000).withColumn(
        "value", when(col("id") % 997 < 2, col("id"))
    )
    actual_df = with_running_aggregates(
        df,
        ["key"],
        ["id"],
        number=position(),
        sum=total("value"),
        last=last_value("value"),
        before=previous_value("id"),
    )
    window = Window.partitionBy("key").orderBy("id")
    window_exprs = {
        "number": row_number(),
        "sum": F.sum("value"),
        "last": last("value", ignorenulls=True),
        "before": lag("id"),
    }
    expected_df = df.withColumns(
        {name: expr.over(window) for name, expr in window_exprs.items()}
    )
    assert_same_rows(collect_as_dicts(actual_df), collect_as_dicts(expected_df))


@pytest.mark.parametrize("count", [0, 3, 1000])
def test_ids_are_consecutive_regardless_of_partitioning(spark, count):
    df = spark.range(count).select((col("id") * col("id") * 10**9).alias("seq"))
    numbered_df = assign_ids(df.repartition(5), ["seq"], "new_id", start=2**40)
    assert values(numbered_df, "seq", "new_id") == [
        (n * n * 10**9, 2**40 + n) for n in range(count)
    ]
    assert next_id(numbered_df, "new_id") == (2**40 + count if count else 1)


def test_skew_join_splits_hot_key_with_adjacent_aggregation(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = create_skewed_df(spark, 30_000)
    joined_df = skew_join(df, df.groupBy("key").count(), "key", "left")
    result_df = joined_df.groupBy("key").agg(F.max("id"), F.max("count"))
    result_df.collect()
    assert "skew=true" in get_query_plan(result_df)


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew_join(spark.range(1), spark.range(1).select(col("id").cast("int")), "id")


def test_tiled_join_matches_inner_join_and_balances_partitions(spark):
    left_df = create_skewed_df(spark, 300)
    right_df = create_skewed_df(spark, 90).withColumnRenamed("id", "other")
    tiled_df = tiled_join(left_df, right_df, ["key"], pairs_per_tile=100)
    assert_same_rows(
        collect_as_dicts(tiled_df), collect_as_dicts(left_df.join(right_df, "key"))
    )
    partition_sizes = values(tiled_df.groupBy(spark_partition_id()).count(), "count")
    assert partition_sizes[-1] < sum(partition_sizes) / 3


@pytest.mark.parametrize("edges_per_task", [20, 10_000])
def test_connected_components_handles_long_chains_and_hubs(spark, edges_per_task):
    nodes = Random(1).sample(range(-50, 1000), 400)
    edges = [
        (node, index + offset)
        for index, node in enumerate(nodes[:200])
        for offset in (0, 1)
    ]
    edges += [(node, -1) for node in nodes[200:350]]
    edges += [(node, 1000 + node % 40) for node in nodes[350:]]
    expected = one_by_one.components(edges)
    sizes = Counter(expected.values())
    edges_df = create_df_from_columns(
        spark, **dict(zip(("node", "value"), zip(*edges)))
    )
    actual = collect_as_map(
        connected_components(edges_df, "node", edges_per_task), "node", "component"
    )
    assert actual == {
        node: label for node, label in expected.items() if sizes[label] > 1
    }


@pytest.mark.parametrize("rows_per_group", [40, 10_000])
def test_rejected_claims_match_sequential_processing(spark, rows_per_group):
    rng = Random(2)
    chained_claims = {turn: {f"c{turn}", f"c{turn + 1}"} for turn in range(40)}
    hot_key_claims = {
        turn: {"hot", f"r{rng.randrange(40)}"} for turn in range(100, 160)
    }
    random_claims = {
        turn: {f"r{rng.randrange(60)}" for _ in range(2)} for turn in range(200, 260)
    }
    wide_claims = {turn: {f"w{n}" for n in range(50)} for turn in (300, 301)}
    claims = chained_claims | hot_key_claims | random_claims | wide_claims
    existing = ["r1", "r2", "r2", "unclaimed"]
    taken, expected = set(existing), []
    for turn, names in claims.items():
        expected += [(turn, name) for name in names & taken]
        taken |= set() if names & taken else names

    def with_column_name(df):
        return df.withColumn("column_name", lit("name"))

    turns, names = zip(
        *[(turn, name) for turn, names in claims.items() for name in names]
    )
    claims_df = with_column_name(create_df_from_columns(spark, turn=turns, value=names))
    rejected_df = find_rejected_claims(
        claims_df,
        with_column_name(create_df_from_columns(spark, value=existing)),
        rows_per_group,
    )
    assert values(rejected_df, "turn", "value") == sorted(expected)


def test_long_claim_chain_resolves_without_sequential_fallback(spark, monkeypatch):
    monkeypatch.setattr(
        "circulation.operators.claims.earliest_of_each_group", pytest.fail
    )
    chain_df = spark.range(2001).selectExpr(
        "id AS turn",
        "'name' AS column_name",
        "explode(array(string(id), string(id + 1))) AS value",
    )
    rejected_df = find_rejected_claims(chain_df, chain_df.limit(0), rows_per_group=300)
    assert values(rejected_df, "turn") == list(range(1, 2001, 2))


@pytest.mark.parametrize("min_common", [2, 4])
def test_frequent_pairs_handles_high_degree_readers_and_hot_item(spark, min_common):
    rng = Random(3)
    edges = {
        (reader, item) for reader in range(4) for item in rng.sample(range(60), 45)
    }
    edges |= {
        (reader, item) for reader in range(900) for item in (0, rng.randrange(70))
    }
    edges |= {(rng.randrange(80), rng.randrange(70)) for _ in range(400)}
    readers_by_item = defaultdict(set)
    for reader, item in edges:
        readers_by_item[item].add(reader)
    pair_counts = [
        (a, b, len(readers_by_item[a] & readers_by_item[b]))
        for a, b in combinations(sorted(readers_by_item), 2)
    ]
    edges_df = create_df_from_columns(
        spark, **dict(zip(("reader", "item"), zip(*edges)))
    )
    actual = values(
        frequent_pairs(edges_df, min_common), "item_a", "item_b", "common_readers"
    )
    assert actual == [pair for pair in pair_counts if pair[2] >= min_common]


def test_containment_join_handles_small_and_large_groups(spark):
    rng = Random(4)

    def generate_texts(count, length_limit):
        samples = [
            "".join(rng.choices("ab🎵%", k=rng.randrange(length_limit)))
            for _ in range(count)
        ]
        return sorted({(rng.choice([0, 0, 0, 0, 1]), text) for text in samples})

    titles = [
        *generate_texts(60, 25),
        (0, "🎵" * 255 + "straddle" + "🎵" * 5000 + "end"),
    ]
    substrings = [(group, text[2:12]) for group, text in titles[::5]]
    terms = sorted({*generate_texts(50, 6), *substrings, (0, "straddle"), (0, "end")})
    joined_df = containment_join(
        create_df_from_columns(spark, **dict(zip(("group", "term"), zip(*terms)))),
        create_df_from_columns(spark, **dict(zip(("group", "text"), zip(*titles)))),
        on=["group"],
        few_terms=20,
    )
    expected = [
        (group, term, text)
        for group, term in terms
        for text_group, text in titles
        if group == text_group and term in text
    ]
    assert values(joined_df, "group", "term", "text") == sorted(expected)


def test_page_rank_is_unchanged_by_salting_hub_edges(spark):
    nodes_df = spark.range(60).toDF("node")
    edges_df = create_skewed_df(spark, 55).selectExpr(
        "key AS source", "id AS target", "id + 1 AS weight"
    )
    unsalted_scores, salted_scores = (
        collect_as_map(
            page_rank(nodes_df, edges_df, 2, edges_per_lane=size), "node", "score"
        )
        for size in (99, 4)
    )
    assert salted_scores == pytest.approx(unsalted_scores) and sum(
        unsalted_scores.values()
    ) == pytest.approx(1)


def test_splitting_large_buckets_preserves_similar_pairs(spark):
    titles = [
        f"{name}, vol. {n}"
        for name in ("annals of weaving", "optics")
        for n in range(300)
    ]
    texts_df = create_df_from_columns(spark, text=titles)
    unsplit_pairs, split_pairs = (
        values(
            find_similar_texts(texts_df, 0.8, 0.003, small_bucket=size),
            "a.text",
            "b.text",
        )
        for size in (1000, 2)
    )
    assert split_pairs == unsplit_pairs != []
