"""Check that incremental streaming runs match a single run, even if interrupted before commit."""

from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from circulation.cli import find_jobs
from circulation.expected import load_expected_sql
from circulation.streaming import parts
from circulation.streaming.applications import run_stream_register_members
from circulation.streaming.feed import StreamCycle, continuous_run
from circulation.streaming.loan_changes import (
    run_stream_book_releases,
    run_stream_overdue_alerts,
)
from circulation.streaming.searches import run_stream_search_sessions
from tests import one_by_one
from tests.small_branch import SMALL_BRANCH
from tests.support import (
    append_table_file,
    arrow_table,
    assert_no_passwords,
    assert_same_rows,
    collect_as_dicts,
    digest,
    query_duckdb,
    item,
    collect_as_map,
    read_rows,
    read_tables,
    values,
    write_tables,
)

STREAMED_TABLES = {
    "stream_book_releases": ["loan_changes"],
    "stream_loan_upserts": ["loan_changes"],
    "stream_overdue_alerts": ["loan_changes"],
    "stream_daily_loan_counts": ["loan_intake"],
    "stream_fine_balances": ["repayments"],
    "stream_return_confirmations": ["loan_returns", "loan_changes"],
    "stream_search_sessions": ["title_searches"],
    "stream_popular_searches": ["title_searches"],
}


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr(parts, "IDS_PER_BLOCK", 25)


@pytest.fixture
def stopped(monkeypatch):
    """Return a runner that interrupts a job after it writes its output but before it commits."""

    def interrupt(_):
        raise KeyboardInterrupt

    def run_until_commit(job, *args):
        with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
            patched.setattr(StreamCycle, "commit", interrupt)
            job(*args)

    return run_until_commit


@pytest.mark.parametrize("name, streamed", STREAMED_TABLES.items())
def test_interrupted_incremental_runs_match_batch_result(
    spark, odd, tmp_path, out, stopped, name, streamed
):
    job, tables = find_jobs()[name], read_tables(odd)
    root = write_tables(
        tmp_path, **tables | {table: tables[table][:30] for table in streamed}
    )

    def append_batch(row_slice):
        for table in streamed:
            append_table_file(root, table, tables[table][row_slice])

    job(spark, root, out)
    append_batch(slice(30, 50))
    stopped(job, spark, root, out)
    append_batch(slice(50, -1))
    job(spark, root, out)
    append_batch(slice(-1, None))
    job(spark, root, out)
    assert_same_rows(
        collect_as_dicts(job(spark, root, out)),
        query_duckdb(odd, load_expected_sql(name)),
    )


def test_late_search_merges_sessions_and_rewrites_only_their_partition(
    spark, tmp_path, out
):
    early_searches = [
        (1, "2022-01-01 10:00", 1, "old"),
        (2, "2023-03-01 10:00", 1, "a"),
    ]
    root = write_tables(
        tmp_path, title_searches=[*early_searches, (4, "2023-03-01 11:00", 1, None)]
    )
    assert run_stream_search_sessions(spark, root, out).count() == 3
    append_table_file(
        root, "title_searches", [(3, "2023-03-01 10:30", 1, "b"), early_searches[1]]
    )
    sessions_df = run_stream_search_sessions(spark, root, out)
    assert collect_as_map(sessions_df, "searches", "last_term") == {1: "old", 3: None}
    assert sorted("/cycle-1-" in path for path in sessions_df.inputFiles()) == [
        False,
        True,
    ]


def test_alert_is_raised_by_event_time_and_withdrawn_on_return(spark, tmp_path, out):
    unrelated_change = (1, "2023-04-10 09:00", 2, 1, 2, "2023-04-01", None, None)
    stored_loan = (1, 1, 1, "2023-04-01", "2023-04-09")
    root = write_tables(tmp_path, loans=[stored_loan], loan_changes=[unrelated_change])
    assert values(run_stream_overdue_alerts(spark, root, out), "loan_id") == [1]
    append_table_file(
        root, "loan_changes", [(2, "2023-04-05 09:00", *stored_loan, "2023-04-05")]
    )
    assert run_stream_overdue_alerts(spark, root, out).count() == 0
    events_df = StreamCycle(spark, out, "overdue_alerts").read("alert_events")
    assert values(events_df, "loan_id", "event") == [(1, "raised"), (1, "withdrawn")]


def test_releases_are_emitted_and_applied_once(spark, tmp_path, out, stopped):
    def make_return_event(key):
        return key, "2023-04-20 10:00", key, 1, key, "2023-01-05", None, "2023-04-20"

    root = write_tables(
        tmp_path,
        **SMALL_BRANCH,
        loan_changes=[make_return_event(1), make_return_event(3)],
    )
    append_table_file(root, "loan_changes", [make_return_event(1)])
    stopped(run_stream_book_releases, spark, root, out, 1)
    assert values(run_stream_book_releases(spark, root, out), "item_id") == [1, 1]
    append_table_file(root, "loan_changes", [make_return_event(2)])
    assert values(run_stream_book_releases(spark, root, out), "item_id") == [1, 1, 2]
    catalogue_df = StreamCycle(spark, out, "book_releases").read("catalogue")
    assert values(catalogue_df.filter("current_status = 'Available'"), "item_id") == [
        1,
        2,
        4,
        5,
    ]


def test_streaming_registration_preserves_assigned_ids_and_salts(
    spark, odd, tmp_path, out, stopped
):
    members = read_rows(odd, "members")
    requests = sorted(read_rows(odd, "member_requests"), key=itemgetter("seq"))
    root = write_tables(tmp_path, members=members, member_requests=requests[:40])
    run_stream_register_members(spark, root, out)
    initial_rows = collect_as_dicts(
        StreamCycle(spark, out, "applications").read("new_members")
    )
    append_table_file(root, "member_requests", requests[40:80])
    stopped(run_stream_register_members, spark, root, out)
    append_table_file(root, "member_requests", requests[80:])
    registered_df = run_stream_register_members(spark, root, out)

    expected = [
        row for row in one_by_one.register(members, requests) if not row["reason"]
    ]
    assert values(registered_df, "seq", "member_id") == [
        (r["seq"], r["member_id"]) for r in expected
    ]
    cycle = StreamCycle(spark, out, "applications")
    final_rows = collect_as_dicts(cycle.read("new_members"))
    assert initial_rows and all(row in final_rows for row in initial_rows)
    assert len(final_rows) + cycle.read("rejected_requests").count() == len(requests)
    passwords = {row["seq"]: row["plain_password"] for row in requests}
    assert all(
        row["password_hash"] == digest(passwords[row["seq"]], row["salt"])
        for row in final_rows
    )
    assert_no_passwords(out)


def overwrite_table_file(root, name, rows):
    pq.write_table(
        arrow_table(name, rows), Path(root) / f"{name}.parquet" / "000.parquet"
    )


@pytest.mark.parametrize(
    "name, edits",
    [
        ("stream_fine_balances", {"overdue_fines": {"member_id": 1234}}),
        (
            "stream_daily_loan_counts",
            {"catalogue": {}, "loans": {"loan_date": "1999-09-09"}},
        ),
        ("stream_overdue_alerts", {"loans": {"loan_return_date": None}}),
    ],
)
def test_resumed_stream_reflects_stored_table_changes(
    spark, odd, tmp_path, out, name, edits
):
    job, tables, (streamed_table,) = (
        find_jobs()[name],
        read_tables(odd),
        STREAMED_TABLES[name],
    )
    initial_tables = {
        table: [row | edit for row in tables[table][::2]]
        for table, edit in edits.items()
    }
    root = write_tables(
        tmp_path,
        **tables | initial_tables | {streamed_table: tables[streamed_table][:80]},
    )
    job(spark, root, out)
    for table in edits:
        overwrite_table_file(root, table, tables[table])
        assert_same_rows(
            collect_as_dicts(job(spark, root, out)),
            query_duckdb(root, load_expected_sql(name)),
        )
    append_table_file(root, streamed_table, tables[streamed_table][80:])
    assert_same_rows(
        collect_as_dicts(job(spark, root, out)),
        query_duckdb(odd, load_expected_sql(name)),
    )


def test_new_book_is_released_and_reborrowed_book_stays_on_loan(spark, tmp_path, out):
    def make_return_event(key):
        return key, "2023-04-20 10:00", key, 1, key, "2023-01-05", None, "2023-04-20"

    loaned_items = [item(key, current_status="On Loan") for key in (1, 2)]
    root = write_tables(
        tmp_path, catalogue=loaned_items[:1], loan_changes=[make_return_event(1)]
    )
    run_stream_book_releases(spark, root, out)
    overwrite_table_file(root, "catalogue", loaned_items)
    append_table_file(root, "loan_changes", [make_return_event(2)])
    run_stream_book_releases(spark, root, out)
    catalogue_df = StreamCycle(spark, out, "book_releases").read("catalogue")
    assert collect_as_map(catalogue_df, "item_id", "current_status") == {
        1: "On Loan",
        2: "Available",
    }


def test_very_late_search_does_not_rewrite_intervening_partitions(spark, tmp_path, out):
    yearly_searches = [
        (year, f"{year}-01-01 10:00", 1, "a") for year in (2020, 2021, 2022)
    ]
    root = write_tables(tmp_path, title_searches=yearly_searches)
    run_stream_search_sessions(spark, root, out)
    append_table_file(
        root, "title_searches", [(1, "2020-01-01 10:05", 1), (2, "2022-01-01 10:05", 1)]
    )
    sessions_df = run_stream_search_sessions(spark, root, out)
    assert sorted("/cycle-1-" in path for path in sessions_df.inputFiles()) == [
        False,
        False,
        True,
    ]
    assert not list(Path(out).rglob("state"))


def test_continuous_run_bounds_file_count_and_removes_only_its_own_files(
    spark, tmp_path, out
):
    root = write_tables(tmp_path, catalogue=[item(1, current_status="On Loan")])

    def run_cycle(seq):
        change = seq, "2023-04-20 10:00", seq, 1, 1, "2023-01-05", None, "2023-04-20"
        append_table_file(root, "loan_changes", [change])
        return run_stream_book_releases(spark, root, out)

    run_cycle(0)
    job_folder = Path(out) / "book_releases"
    previous_run_files = [*job_folder.rglob("*.parquet"), *job_folder.rglob("*.json")]
    with continuous_run():
        for seq in range(1, 12):
            releases_df = run_cycle(seq)
    assert values(releases_df, "loan_id") == list(range(12))
    assert all(path.exists() for path in previous_run_files)
    glob_patterns = [
        "journal/cycle=*",
        "records/*/*.json",
        "catalogue/cycle-*",
        "releases/cycle-*",
    ]
    assert [len(list(job_folder.glob(pattern))) for pattern in glob_patterns] == [
        0,
        3,
        3,
        5,
    ]
