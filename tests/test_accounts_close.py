"""Check the accounts close on edge-case data against each stage's reference SQL run in sequence."""

from datetime import datetime
from pathlib import Path

import pytest

from circulation.expected import load_expected_sql
from circulation.plans import accounts_close
from circulation.policy import CLOSING_TIME
from circulation.schema import STORED_TABLES
from tests.support import (
    assert_same_rows,
    collect_as_dicts,
    query_duckdb,
    load_rows,
    read_tables,
    write_tables,
)


def build_expected_tables_with_sql(tables, work_dir):
    def run_reference_sql(job):
        return query_duckdb(
            write_tables(work_dir / job, **tables), load_expected_sql(job)
        )

    def upsert(table, rows):
        key = STORED_TABLES[table].key
        merged = {row[key]: row for row in tables[table]}
        merged |= {row[key]: merged.get(row[key], {}) | row for row in rows}
        tables[table] = list(merged.values())

    upsert("catalogue", run_reference_sql("release_returned_books"))
    upsert("loans", run_reference_sql("merge_loan_changes"))
    upsert(
        "catalogue",
        [
            row
            for row in run_reference_sql("record_losses")
            if row["outcome"] != "unknown"
        ],
    )
    journal = {row["seq"]: row for row in tables["desk_journal"]}
    for row in run_reference_sql("append_fines_and_repayments"):
        entry = journal[row["seq"]]
        new_id = row["new_id"]
        amount = row["amount"]
        if new_id and row["entry_kind"] == "fine":
            fine = {
                "total_overdue_fine": amount,
                "fines_paid": "0",
                "fines_outstanding": amount,
            }
            upsert("overdue_fines", [entry | fine | {"fine_id": new_id}])
        elif new_id:
            repayment = {"repayment_date": entry["entered_at"], "amount_repaid": amount}
            upsert("repayments", [entry | repayment | {"repayment_id": new_id}])
    upsert("overdue_fines", run_reference_sql("post_repayments"))
    for row in run_reference_sql("accrue_fines"):
        if row["action"] != "rejected":
            insert_defaults = {"fines_paid": "0"} if row["action"] == "inserted" else {}
            upsert("overdue_fines", [row | insert_defaults])
    return write_tables(work_dir / "final", **tables)


def test_interrupted_close_resumes_with_original_timestamp(
    spark, odd, tmp_path, out, monkeypatch
):
    class FrozenDatetime(datetime):
        @classmethod
        def now(cls):
            return CLOSING_TIME

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        patcher.setattr("circulation.sources.outputs.datetime", FrozenDatetime)
        patcher.setattr(accounts_close, "publish_accrued_fines", raise_interrupt)
        accounts_close.close_accounts(spark, odd, out)
    closed_snapshot, reports = accounts_close.close_accounts(spark, odd, out)

    expected_root = build_expected_tables_with_sql(read_tables(odd), tmp_path)
    for name in STORED_TABLES:
        assert_same_rows(
            load_rows(spark, closed_snapshot.path, name),
            load_rows(spark, expected_root, name),
        )
    assert not list(Path(out).rglob("members.parquet"))
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM ({load_expected_sql(report)}) WHERE member_id = s.member_id) AS {column}"
        for report, column in (
            ("loan_history", "history_rows"),
            ("items_overdue", "overdue_rows"),
        )
    )
    expected = query_duckdb(
        expected_root,
        f"SELECT *, {count_subqueries} FROM ({load_expected_sql('member_statements')}) s",
    )
    assert_same_rows(collect_as_dicts(reports.read("member_statements")), expected)
