"""Check that the query plans of routine jobs avoid unnecessary scans and shuffles."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from circulation.cli import find_jobs
from circulation.plans.layout import run_cluster_table
from circulation.plans.loans.changes import merge_loan_changes
from circulation.plans.loans.returns import record_returns
from circulation.plans.members.patches import patch_members
from circulation.plans.reports.history import loan_history
from circulation.sources.folders import Folder
from circulation.sources.tables import load_tables
from tests.support import create_df, item, member, get_query_plan


@pytest.fixture
def job_plan(spark, tiny, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: get_query_plan(find_jobs()[name](spark, tiny))


@pytest.mark.parametrize(
    "name, pushed_filter",
    [
        ("total_loans", "EqualTo(loan_date,2023-02-24)"),
        ("loans_due", "LessThanOrEqual(loan_due_date,2023-04-24)"),
        ("members_joined_by", "LessThanOrEqual(date_joined,2020-12-31)"),
        ("overdue_ageing", "LessThan(loan_due_date,2023-04-19)"),
        ("due_reminders", "IsNull(loan_return_date)"),
    ],
)
def test_filters_are_pushed_down(job_plan, name, pushed_filter):
    assert pushed_filter in job_plan(name)


@pytest.mark.parametrize(
    "name", ["items_overdue", "members_without_loans", "member_statements"]
)
def test_credential_columns_are_pruned(job_plan, name):
    plan = job_plan(name)
    assert "password_hash" not in plan and "salt" not in plan


@pytest.mark.parametrize(
    "name, shuffles", [("overdue_fee", 0), ("title_search", 1), ("record_returns", 0)]
)
def test_number_of_shuffles(job_plan, name, shuffles):
    assert job_plan(name).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "name", ["loan_history", "members_without_loans", "sql_scalar_function"]
)
def test_jobs_do_not_force_broadcast_joins(job_plan, settings, name):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Broadcast" not in job_plan(name)


@pytest.mark.parametrize(
    "change, feed",
    [(merge_loan_changes, "loan_changes"), (record_returns, "loan_returns")],
)
def test_small_change_feed_does_not_shuffle_loans(spark, tiny, change, feed):
    loans_df, _ = change(*load_tables(spark, tiny, "loans", feed))
    assert "Exchange hashpartitioning" not in get_query_plan(loans_df)


def test_merged_patches_are_shuffled_once_for_validation_and_update(
    spark, tiny, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    members_df, _, _ = patch_members(
        *load_tables(spark, tiny, "members", "member_patches")
    )
    assert get_query_plan(members_df).count("Exchange") == len(
        ["members", "patches", "clashes"]
    )


@pytest.mark.usefixtures("many_partitions")
def test_clustered_files_have_non_overlapping_date_ranges(spark, tiny):
    grouped_by_file = run_cluster_table(spark, tiny).groupBy(input_file_name())
    date_ranges = sorted(
        row[1:]
        for row in grouped_by_file.agg(F.min("loan_date"), F.max("loan_date")).collect()
    )
    assert len(date_ranges) > 1 and all(
        end <= start for (_, end), (start, _) in pairwise(date_ranges)
    )


def test_loan_history_spreads_hot_member_across_partitions(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    member_ids = [key % 50 if key % 3 else 0 for key in range(12_000)]
    history_df = loan_history(
        create_df(
            spark,
            "loans",
            [(key, member_id, 1) for key, member_id in enumerate(member_ids)],
        ),
        create_df(spark, "members", [member(key) for key in range(50)]),
        create_df(spark, "catalogue", [item(1)]),
        create_df(spark, "overdue_fines", list(enumerate(member_ids[:9000]))),
    )
    partition_sizes = [
        row["count"]
        for row in history_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == sum(
        member_ids.count(key) * member_ids[:9000].count(key) for key in range(50)
    )
    assert max(partition_sizes) < sum(partition_sizes) / 2


@pytest.mark.parametrize(
    "name, table, scans, writes",
    [
        ("integrity_scorecard", "loans", 2, 12),
        ("append_loan_batches", "loans", 0, 6),
        ("register_members", "members", 1, 8),
        ("record_returns", "loans", 1, 5),
    ],
)
def test_number_of_scans_and_writes(
    spark, tiny, settings, monkeypatch, name, table, scans, writes
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plans, original_write = [], Folder.write

    def record_plan_and_write(folder, table_name, df):
        plans.append(get_query_plan(df))
        return original_write(folder, table_name, df)

    monkeypatch.setattr(Folder, "write", record_plan_and_write)
    find_jobs()[name](spark, tiny)
    assert (sum(plan.count(f"/{table}.parquet") for plan in plans), len(plans)) == (
        scans,
        writes,
    )
