"""Volume tests for incrementally refreshing a large loan history with a small change set."""

from datetime import date

from circulation.operators.joins import split_by_filter
from circulation.plans.reports.history import refresh_loan_history
from tests.support import create_df, item, member, values


def test_does_not_shuffle_unchanged_history_rows(spark, shuffled):
    num_rows = 50_000
    loan_date = date(2023, 1, 1)
    due_date = date(2023, 2, 1)
    history_df = spark.range(num_rows).selectExpr(
        "id AS loan_id",
        "1L AS member_id",
        "1L AS item_id",
        "'Title 1' AS item_title",
        f"DATE '{loan_date}' AS loan_date",
        f"DATE '{loan_date}' AS loan_due_date",
        "2::decimal(10,4) AS total_overdue_fine",
        "2::decimal(10,4) AS fines_outstanding",
    )
    input_dfs = [
        create_df(
            spark, "loan_changes", [(1, "2023-01-09", 7, 1, 1, loan_date, due_date)]
        ),
        create_df(spark, "members", [member(1)]),
        create_df(spark, "catalogue", [item(1)]),
        create_df(spark, "overdue_fines", [(1, 1, "2", "0", "2")]),
    ]
    refreshed, refresh_bytes = shuffled(
        lambda: refresh_loan_history(history_df, *input_dfs)[0]
    )
    deltas, delta_bytes = shuffled(
        lambda: refresh_loan_history(history_df, *input_dfs)[1]
    )
    due_dates = [due_date if n == 7 else loan_date for n in range(num_rows)]
    assert refreshed == [
        (n, 1, 1, "Title 1", loan_date, day, 2, 2) for n, day in enumerate(due_dates)
    ]
    assert [(row[0], row[5], row[-1]) for row in deltas] == [
        (7, loan_date, -1),
        (7, due_date, 1),
    ]
    assert refresh_bytes + delta_bytes < num_rows


def test_saturated_bloom_filter_has_no_false_negatives(spark):
    candidate_df, unmatched_df = split_by_filter(
        spark.range(1000), spark.range(0, 1000, 10), "id", words=2
    )
    assert set(values(candidate_df, "id")) > set(range(0, 1000, 10))
    assert values(candidate_df.union(unmatched_df), "id") == list(range(1000))
