"""Check approximate and graph analytics against exact brute-force results."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from operator import itemgetter

import pytest

from circulation.plans.analytics.readers import (
    run_item_reading_rank,
    run_reading_communities,
)
from circulation.plans.audits.profile import run_profile_tables
from circulation.plans.catalogue.near_duplicates import run_near_duplicate_titles
from circulation.plans.search.log import run_approx_frequent_searches
from circulation.schema import STORED_TABLES
from tests.one_by_one import normalize_text
from tests.support import query_duckdb, collect_as_map, read_rows, write_tables


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_frequent_search_estimates_are_within_error_bounds(spark, root):
    searches = read_rows(root, "title_searches")
    terms = {
        row["seq"]: (row["search_term"] or "").strip(" ").lower() for row in searches
    }
    counts = Counter(filter(None, terms.values()))
    report = run_approx_frequent_searches(spark, root).collect()
    assert {t for t, n in counts.items() if n >= 0.005 * counts.total()} <= {
        r.term for r in report
    }
    for term, estimate, total in report:
        assert total == counts.total() and counts[term] >= 0.004 * total
        assert abs(estimate - counts[term]) <= 0.001 * total


def test_profile_matches_column_statistics(spark, root):
    tables = {name: read_rows(root, name) for name in STORED_TABLES}
    report = run_profile_tables(spark, root).collect()
    assert len(report) == 41
    for table, column, row_count, null_count, distinct_count, max_length in report:
        non_nulls = [row[column] for row in tables[table] if row[column] is not None]
        lengths = [
            len(text.encode("utf-16-le")) // 2
            for text in non_nulls
            if isinstance(text, str)
        ]
        assert (row_count, row_count - null_count) == (
            len(tables[table]),
            len(non_nulls),
        )
        assert (distinct_count, max_length) == (
            approx_count(len(set(non_nulls))),
            max(lengths, default=None),
        )


def test_near_duplicate_titles_have_high_recall_and_no_false_positives(spark, root):
    title_counts = Counter(
        normalize_text(row["item_title"]) for row in read_rows(root, "catalogue")
    )
    trigrams = {
        t: {t[i : i + 3] for i in range(len(t) - 2)}
        for t in sorted(title_counts)
        if len(t) > 2
    }
    expected = set()
    for a, b in combinations(trigrams, 2):
        overlap = len(trigrams[a] & trigrams[b])
        if (
            jaccard := overlap / (len(trigrams[a]) + len(trigrams[b]) - overlap)
        ) >= 0.8:
            expected.add((a, b, jaccard, title_counts[a], title_counts[b]))
    actual = [tuple(row) for row in run_near_duplicate_titles(spark, root).collect()]
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(actual) >= 0.95 * len(expected) > 0


def test_reading_rank_matches_reference_pagerank(spark, odd):
    item_ids = [row["item_id"] for row in read_rows(odd, "catalogue")]
    loans = [row for row in read_rows(odd, "loans") if row["item_id"] in item_ids]
    adjacency = defaultdict(list)
    for a, b in pairwise(
        sorted(loans, key=itemgetter("member_id", "loan_date", "loan_id"))
    ):
        if a["member_id"] == b["member_id"] and a["item_id"] != b["item_id"]:
            adjacency[a["item_id"]].append(b["item_id"])
    scores = dict.fromkeys(item_ids, 1 / len(item_ids))
    for _ in range(20):
        previous_scores = scores
        scores = dict.fromkeys(item_ids, 0.15 / len(item_ids))
        for source, score in previous_scores.items():
            for target in (targets := adjacency[source] or item_ids):
                scores[target] += 0.85 * score / len(targets)
    actual = collect_as_map(run_item_reading_rank(spark, odd), "item_id", "score")
    assert actual == pytest.approx(scores, rel=1e-12)


@pytest.mark.parametrize("with_set_text", [False, True])
def test_communities_have_high_modularity_even_with_hub_item(
    spark, sample, tmp_path, with_set_text
):
    loans = read_rows(sample, "loans")
    if with_set_text:
        loans += query_duckdb(
            sample, "SELECT DISTINCT member_id, 0 AS item_id FROM loans"
        )
    edges = {(("member", row["member_id"]), ("item", row["item_id"])) for row in loans}
    report = run_reading_communities(
        spark, write_tables(tmp_path, loans=loans)
    ).collect()
    labels = {(node_type, node_id): label for node_type, node_id, label in report}
    assert len(report) == len(labels) == len({node for edge in edges for node in edge})
    internal_fraction = sum(labels[a] == labels[b] for a, b in edges) / len(edges)
    degree_sums = Counter(labels[node] for edge in edges for node in edge)
    assert (
        internal_fraction
        - sum((degree / degree_sums.total()) ** 2 for degree in degree_sums.values())
        >= 0.5
    )
