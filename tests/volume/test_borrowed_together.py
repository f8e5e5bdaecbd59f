"""Volume tests for item co-occurrence counts based on shared readers."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from circulation.operators.cooccurrence import frequent_pairs
from circulation.plans.analytics.readers import find_co_borrowed_items
from tests.support import create_df_from_columns, create_df, get_query_plan


def make_links_and_expected_pairs(spark, baskets):
    links = [
        (reader, item_id) for reader, basket in enumerate(baskets) for item_id in basket
    ]
    item_counts = Counter(item_id for _, item_id in links)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    pairs = [
        (a, b, item_counts[a], item_counts[b], n)
        for (a, b), n in pair_counts.items()
        if n >= 3
    ]
    return create_df_from_columns(
        spark, **dict(zip(("reader", "item"), zip(*links)))
    ), sorted(pairs)


def test_shuffles_each_pair_once(spark, shuffled):
    baskets = [range(start, start + 100) for start in range(0, 1000, 100)]
    links_df, expected = make_links_and_expected_pairs(spark, baskets * 3)
    actual, shuffle_bytes = shuffled(frequent_pairs, links_df, 3)
    assert actual == expected
    assert shuffle_bytes < 35 * len(expected)


def test_sums_pair_counts_across_tiled_and_untiled_baskets(spark, shuffled):
    rng = Random(1)
    large_baskets = [
        [*rng.sample(range(80), 50), *range(1000 * n, 1000 * n + 990)]
        for n in range(1, 6)
    ]
    small_baskets = [rng.sample(range(100), 8) for _ in range(60)]
    links_df, expected = make_links_and_expected_pairs(
        spark, large_baskets + small_baskets
    )
    assert shuffled(frequent_pairs, links_df, 3)[0] == expected


@pytest.mark.parametrize(
    "readers, breadth, tasks", [(30, 1000, 15), (90, 1000, 45), (1_000_000, 2, 10)]
)
def test_partition_count_scales_with_pair_and_link_counts(
    spark, settings, readers, breadth, tasks
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    links_df = spark.range(readers * breadth).selectExpr(
        f"id div {breadth} AS reader", "id % 1000 AS item"
    )
    plan = get_query_plan(frequent_pairs(links_df, 3))
    assert set(re.findall(r"hashpartitioning\(reader#\w+, (\d+)\), REPART", plan)) == {
        str(tasks)
    }


def test_ignores_duplicate_loans_and_null_ids(spark):
    links = [
        (reader, item_id) for reader in (1, 2, 3, None) for item_id in (1, 2, None)
    ] * 2 + [(4, 1)]
    loans_df = create_df(spark, "loans", [(None, *link) for link in links])
    assert [tuple(row) for row in find_co_borrowed_items(loans_df).collect()] == [
        (1, 2, 3, 4, 3, 1.0)
    ]
    assert find_co_borrowed_items(loans_df.filter("member_id = 4")).collect() == []
    assert find_co_borrowed_items(create_df(spark, "loans", [])).collect() == []
