"""Test the daily close on edge-case data against a reference implementation of each stage."""

from datetime import date

from circulation.expected import load_expected_sql
from circulation.plans.daily_close import build_daily_reports, run_daily_close
from circulation.plans.reports.due import loans_due
from circulation.plans.reports.history import HISTORY_TABLES, items_overdue
from circulation.policy import CLOSING_TIME
from circulation.schema import MEMBERS, STORED_TABLES
from circulation.sources.folders import Folder
from circulation.sources.tables import load_stored_tables
from tests import one_by_one
from tests.support import (
    SALT,
    assert_same_rows,
    collect_as_dicts,
    digest,
    query_duckdb,
    item,
    member,
    get_query_plan,
    read_rows,
    read_tables,
    write_tables,
)


def expected_members(members, requests, patches):
    requests_by_seq = {request["seq"]: request for request in requests}
    for decision in one_by_one.register(members, requests):
        if not decision["reason"]:
            request = requests_by_seq[decision["seq"]]
            password_hash = digest(request["plain_password"], request["salt"])
            new_member = request | {
                "member_id": decision["member_id"],
                "password_hash": password_hash,
            }
            members = [*members, new_member]
    stored = [{column: row[column] for column in MEMBERS.columns} for row in members]
    patched = one_by_one.apply_patches_in_batch(stored, patches)
    return [{column: row[column] for column in MEMBERS.columns} for row in patched]


def test_each_stage_consumes_previous_stage_output(spark, odd, tmp_path, out):
    tables = read_tables(odd)
    first_new_id = max(row["member_id"] for row in tables["members"]) + 1
    tables["member_requests"] = [
        row | {"salt": SALT} for row in tables["member_requests"]
    ]
    tables["member_patches"].append(
        {"seq": 999, "member_id": first_new_id, "city": "Newby"}
    )
    root = write_tables(tmp_path / "root", **tables)
    summary = run_daily_close(spark, root, out).collect()

    output_tables = {name: read_rows(f"{out}/tables", name) for name in STORED_TABLES}
    inputs = [
        read_rows(root, name)
        for name in ("members", "member_requests", "member_patches")
    ]
    assert_same_rows(output_tables["members"], expected_members(*inputs))
    final_root = write_tables(tmp_path / "final", **output_tables)
    select_prefix = "SELECT loan_id, loan_return_date, current_status FROM"
    assert_same_rows(
        query_duckdb(
            final_root, f"{select_prefix} loans LEFT JOIN catalogue USING (item_id)"
        ),
        query_duckdb(root, f"{select_prefix} ({load_expected_sql('record_returns')})"),
    )
    for name, row_count, _ in summary:
        if name in STORED_TABLES:
            assert row_count == len(output_tables[name])
        else:
            report_rows = read_rows(f"{out}/reports/{name}", name)
            assert row_count == len(report_rows)
            assert_same_rows(
                report_rows, query_duckdb(final_root, load_expected_sql(name))
            )


def test_daily_close_does_not_reread_reports_or_recompute_joins(
    spark, settings, monkeypatch, tmp_path, out
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plans, original_write = [], Folder.write

    def spy_write(folder, name, df):
        plans.append((name, get_query_plan(df)))
        return original_write(folder, name, df)

    monkeypatch.setattr(Folder, "write", spy_write)
    root = write_tables(tmp_path / "empty")
    summary_df = run_daily_close(spark, root, out)
    assert "/reports/" not in get_query_plan(summary_df)
    assert not [
        name for name, plan in plans if name == "members" and "Join [seq" in plan
    ]
    assert not {"loans_due", "items_overdue"} & {
        n for n, p in plans if "/loans.parquet" in p
    }
    rows = collect_as_dicts(summary_df)
    assert len(rows) == 13
    assert all(
        row["row_count"] == (row["output_name"] == "total_loans") for row in rows
    )
    assert collect_as_dicts(run_daily_close(spark, root, out)) == rows


def test_overdue_reports_preserve_duplicate_and_null_ids(spark, tmp_path):
    statuses = [
        (1, "Overdue"),
        (1, "overdue "),
        (2, "Overdue"),
        (2, "On Loan"),
        (3, None),
    ]
    loans = [
        (loan_id, 1, loan_id % 5 or None, "2023-01-01", "2023-02-01")
        for loan_id in range(10)
    ]
    root = write_tables(
        tmp_path,
        members=[member(1), member(1), member(2)],
        catalogue=[
            item(item_id, current_status=status)
            for item_id, status in [*statuses, (None, "Overdue")]
        ],
        loans=[
            *loans,
            *loans[:3],
            (None, None, 1, None, "2023-02-01"),
            (20, 2, 2, None, None),
        ],
        overdue_fines=[(1, 1, "1"), (2, 1, "2"), (3, 2, "3"), (4, None, "4")],
    )
    tables = load_stored_tables(spark, root)
    reports = build_daily_reports(tables, CLOSING_TIME, "Title", date(2023, 1, 1), 2020)
    full_table_reports = {
        "loans_due": loans_due(tables["loans"], tables["catalogue"], CLOSING_TIME),
        "items_overdue": items_overdue(*[tables[name] for name in HISTORY_TABLES]),
    }
    for name, report_df in full_table_reports.items():
        expected = collect_as_dicts(report_df)
        assert expected
        assert_same_rows(collect_as_dicts(reports[name]), expected)
