"""Tests for the registered SQL views and functions, and for the CLI."""

from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from circulation.cli import build_parser, find_jobs, main
from circulation.plans.desk.items import run_newest_publications
from circulation.plans.reports.history import run_items_overdue, run_loan_history
from circulation.plans.reports.named import register_sql_objects, run_sql_table_function
from circulation.policy import CLOSING_TIME
from circulation.schema import STORED_TABLES
from circulation.streaming.feed import StreamCycle
from tests.support import append_table_file, item, read_rows, values, write_tables


def test_all_registered_views_are_queryable(spark, branch):
    register_sql_objects(spark, branch, CLOSING_TIME)
    columns = {name: table.columns for name, table in STORED_TABLES.items()}
    columns["loans"].append("overdue_fee")
    columns["loan_history"] = run_loan_history(spark, branch).columns
    columns["items_overdue"] = run_items_overdue(spark, branch).columns
    for name, expected in columns.items():
        assert list(spark.sql(f"SELECT * FROM {name}").first().asDict()) == expected


def test_sql_functions_accept_literals_columns_and_named_arguments(spark, branch):
    register_sql_objects(spark, branch)
    counts_df = spark.sql("SELECT total_loans(DATE '2023-02-24'), total_loans(NULL)")
    assert tuple(counts_df.first()) == (1, 0)
    column_arg_df = spark.sql("SELECT total_loans(loan_return_date) AS made FROM loans")
    assert values(column_arg_df, "made") == [0] * 8 + [1]
    due_df = spark.sql(
        "SELECT * FROM loans_due(DATE '2023-05-23', status => 'On Loan')"
    )
    assert values(due_df, "loan_id") == [1, 3]


def test_quotes_in_arguments_do_not_allow_sql_injection(spark, tmp_path):
    root = write_tables(
        tmp_path, catalogue=[item(1, item_title="A Reader's Guide"), item(2)]
    )
    result_df = run_sql_table_function(spark, root, terms=["der's", "') OR true --"])
    assert values(result_df, "argument", "item_title") == [
        ("der's", "A Reader's Guide")
    ]


def test_catalogue_is_sorted_newest_first(spark, tiny):
    rows = run_newest_publications(spark, tiny).collect()
    assert rows == sorted(
        rows, key=lambda row: (-row[2].year, row.item_title, row.item_id)
    )


def test_cli_runs_job(spark, branch, out, capsys):
    main(["total_loans", branch, "--on-date", "2023-02-24", "--report", out])
    assert pq.read_table(out).to_pylist() == [{"no_of_loans": 1}]
    main(["title_search", branch, "--term", "snail"])
    assert "Snail Farming" in capsys.readouterr().out


def test_cli_options_match_job_signatures():
    parser = build_parser()
    args = parser.parse_args(
        "loans_due here --as-of 2023-01-02T03:04 --statuses A B".split()
    )
    assert (args.as_of.date(), args.days, args.statuses) == (
        date(2023, 1, 2),
        5,
        ["A", "B"],
    )
    assert parser.parse_args("split_valid here --strict".split()).strict
    assert all(name in parser.format_help() for name in find_jobs())


def test_recurring_stream_requires_output_directory():
    with pytest.raises(SystemExit):
        main("stream_loan_upserts here --every 60".split())


def test_recurring_stream_ingests_new_files_and_skips_idle_runs(
    spark, tmp_path, out, monkeypatch
):
    root = write_tables(tmp_path, loans=[(1, 1, 1, "2023-01-01")])
    batches = iter([[], [(1, "2023-04-20 10:00", 2, 1, 1, "2023-04-20")], []])
    fake_time = SimpleNamespace(
        sleep=lambda _: append_table_file(root, "loan_changes", next(batches))
    )
    monkeypatch.setattr("circulation.cli.time", fake_time)
    with pytest.raises(StopIteration):
        main(["stream_loan_upserts", root, "--out", out, "--every", "60"])
    next_cycle = StreamCycle(spark, out, "loan_upserts")
    assert (next_cycle.cycle, values(next_cycle.read("loans"), "loan_id")) == (
        3,
        [1, 2],
    )


def test_cli_uses_current_time_and_preserves_it_on_restart(spark, tmp_path, out):
    loans = [(1, 1, 1, "2024-01-01", "2024-02-01")]
    root = write_tables(tmp_path, catalogue=[item(1)], loans=loans)
    for _ in range(2):
        main(["refresh_item_status", root, "--out", out])
    assert (
        read_rows(f"{out}/item_status", "catalogue")[0]["current_status"] == "Overdue"
    )


def test_title_search_sql_function_sorts_newest_first(spark, branch):
    register_sql_objects(spark, branch)
    years = [row[1] for row in spark.sql("SELECT * FROM title_search('')").collect()]
    assert len(years) > 5 and years == sorted(years, reverse=True)
