"""Test constraint validation on insert and the tables published by jobs that modify data."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import count, groupby
from operator import itemgetter
from pathlib import Path
from random import Random

import pytest

from circulation.expected import load_expected_sql
from circulation.plans.audits.scorecard import run_integrity_scorecard
from circulation.plans.audits.stored import run_check_foreign_key
from circulation.plans.branches.exporting import run_export_branch_dump
from circulation.plans.branches.loading import run_load_branch_dump
from circulation.plans.branches.merging import (
    run_append_catalogue_batches,
    run_merge_branch_dump,
)
from circulation.plans.catalogue.losses import run_record_losses
from circulation.plans.catalogue.status import (
    run_refresh_item_status,
    run_release_returned_books,
)
from circulation.plans.fines.charging import (
    accrue_fines,
    run_accrue_fines,
    run_post_repayments,
)
from circulation.plans.fines.entries import run_append_fines_and_repayments
from circulation.plans.inserts import RejectedRowsError, append_rows, split_valid
from circulation.plans.loans.changes import run_merge_loan_changes
from circulation.plans.loans.checkout import run_check_out_items
from circulation.plans.loans.intake import run_append_loan_batches, run_split_valid
from circulation.plans.loans.returns import run_record_returns
from circulation.plans.reports.history import run_refresh_loan_history
from circulation.policy import CLOSING_TIME
from circulation.schema import MEMBERS, OVERDUE_FINES, STORED_TABLES
from circulation.sources.tables import load_stored_tables
from tests.one_by_one import normalize_text
from tests.support import (
    assert_same_rows,
    create_df_from_columns,
    collect_as_dicts,
    query_duckdb,
    create_df,
    item,
    load_rows,
    collect_as_map,
    member,
    read_rows,
    read_tables,
    values,
    write_tables,
)


@pytest.mark.parametrize(
    "job, folder, tables",
    [
        (run_record_returns, "returns", ["loans", "catalogue"]),
        (run_merge_loan_changes, "merged_loans", ["loans", "catalogue"]),
        (run_record_losses, "recorded_losses", ["catalogue"]),
        (run_release_returned_books, "released_books", ["catalogue"]),
        (run_refresh_item_status, "item_status", ["catalogue"]),
        (run_accrue_fines, "accrued_fines", ["overdue_fines"]),
        (run_post_repayments, "posted_repayments", ["overdue_fines"]),
    ],
)
def test_job_is_idempotent(spark, odd, tmp_path, job, folder, tables):
    job(spark, odd, str(tmp_path / "first"))
    first_output = {
        name: read_rows(tmp_path / "first" / folder, name) for name in tables
    }
    job(
        spark,
        write_tables(tmp_path / "root", **read_tables(odd) | first_output),
        str(tmp_path / "second"),
    )
    for name, rows in first_output.items():
        original_rows = read_rows(odd, name)
        assert list(rows[0]) == STORED_TABLES[name].columns
        assert len(rows) >= len(original_rows) and any(
            row not in original_rows for row in rows
        )
        assert_same_rows(read_rows(tmp_path / "second" / folder, name), rows)


def test_insert_casts_strings_and_reports_all_violations(spark, branch):
    input_df = create_df_from_columns(
        spark,
        seq=[1, 2, 3],
        member_id=[" 1", "99", "x"],
        total_overdue_fine=["0.12345", "214748.3648", None],
        fines_paid=[0, 10**7, 0],
        fines_outstanding=["0", "0", "1,5"],
    )
    fines_df, rejected_df = append_rows(
        load_stored_tables(spark, branch), OVERDUE_FINES, input_df, strict=False
    )
    assert fines_df.dtypes == [
        (field.name, field.type) for field in OVERDUE_FINES.fields
    ]
    assert values(fines_df, *fines_df.columns)[5:] == [(6, 1, Decimal("0.1235"), 0, 0)]
    assert collect_as_map(rejected_df, "seq", "reasons") == {
        2: "member_unknown,total_overdue_fine_out_of_bounds,fines_paid_out_of_bounds",
        3: "total_overdue_fine_missing,bad_member,bad_fines_outstanding",
    }


def test_insert_enforces_unique_constraints(spark, branch):
    new_members = [
        member(20),
        member(21, username="USER20 "),
        member(22, email="a@b"),
        member(1),
    ]
    input_df = create_df(spark, "members", new_members).withColumnRenamed(
        "member_id", "seq"
    )
    accepted_df, rejected_df = split_valid(
        load_stored_tables(spark, branch), MEMBERS, input_df
    )
    assert values(accepted_df, "seq") == [20]
    expected_reasons = {
        21: "username_taken",
        22: "bad_email",
        1: "username_taken,email_taken",
    }
    assert collect_as_map(rejected_df, "seq", "reasons") == expected_reasons


def test_strict_insert_fails_on_single_invalid_row(spark, branch):
    new_members = [member(20), member(21, username="x" * 41)]
    input_df = create_df(spark, "members", new_members).withColumnRenamed(
        "member_id", "seq"
    )
    with pytest.raises(RejectedRowsError, match="row 21 .* username_out_of_bounds"):
        append_rows(load_stored_tables(spark, branch), MEMBERS, input_df)


@pytest.mark.parametrize("job", [run_split_valid, run_append_fines_and_repayments])
def test_strict_validation_failure_publishes_nothing(spark, odd, out, job):
    with pytest.raises(RejectedRowsError):
        job(spark, odd, out, strict=True)
    assert not list(Path(out).rglob("*"))


def test_failed_loan_batches_are_quarantined_with_original_values(spark, odd, out):
    appended_seqs = values(
        run_append_loan_batches(spark, odd, out).filter("appended"), "seq"
    )
    rejected_rows = {
        row["seq"]: row
        for row in read_rows(odd, "loan_intake")
        if row["seq"] not in appended_seqs
    }
    reasons = {
        row["seq"]: row["reasons"]
        for row in query_duckdb(odd, load_expected_sql("split_valid"))
    }
    expected = [
        row | {"reasons": reasons[seq], "outcome": "invalid"}
        for seq, row in rejected_rows.items()
    ]
    assert_same_rows(read_rows(f"{out}/loan_batches", "quarantine"), expected)
    num_added = len(load_rows(spark, f"{out}/loan_batches", "loans")) - len(
        read_rows(odd, "loans")
    )
    assert num_added == len(appended_seqs) > 0


def test_catalogue_batches_match_sequential_processing(spark, root, out):
    valid_items_sql = f"""
        SELECT seq, max(raw_text) FILTER (column_name = 'isbn_no') AS isbn,
               max(raw_text) FILTER (column_name = 'item_title') AS title,
               max(date_value) FILTER (column_name = 'year_of_publication') AS year
        FROM ({load_expected_sql("dump_values")})
        WHERE target_table = 'catalogue' AND kind <> 'key'
        GROUP BY seq
        HAVING bool_and(if(raw_text IS NULL, NOT required, converted AND out_of_bounds IS NOT TRUE))
    """
    valid_items = {row["seq"]: row for row in query_duckdb(root, valid_items_sql)}
    stored_items = read_rows(root, "catalogue")
    seen_isbns = {normalize_text(row["isbn_no"]) for row in stored_items}
    ids, expected = count(max(row["item_id"] for row in stored_items) + 1), []
    lines = query_duckdb(
        root, "FROM branch_dump WHERE target_table = 'catalogue' ORDER BY batch_id, seq"
    )
    for batch_id, batch_lines in groupby(lines, itemgetter("batch_id")):
        rows = {line["seq"]: valid_items.get(line["seq"]) for line in batch_lines}
        isbns = [
            normalize_text(row["isbn"])
            for row in rows.values()
            if row and row["isbn"] is not None
        ]
        if None in rows.values() or len(set(isbns) - seen_isbns) < len(isbns):
            outcome = "invalid" if None in rows.values() else "isbn_taken"
            expected += [(seq, batch_id, outcome, None, None, None) for seq in rows]
        else:
            seen_isbns.update(isbns)
            for seq, row in rows.items():
                expected.append(
                    (seq, batch_id, "appended", next(ids), row["title"], row["year"])
                )
    report_df = run_append_catalogue_batches(spark, root, out)
    assert values(report_df, *report_df.columns) == sorted(expected)
    outcomes = [row[2] for row in expected]
    assert len(set(outcomes)) == 3
    updated_catalogue = read_rows(f"{out}/catalogue_batches", "catalogue")
    assert len(updated_catalogue) == len(stored_items) + outcomes.count("appended")


def test_loaded_dump_passes_integrity_checks_and_preserves_row_count(spark, odd, out):
    run_load_branch_dump(spark, odd, out)
    assert set(
        values(run_integrity_scorecard(spark, f"{out}/branch"), "rows_failed")
    ) == {0}
    row_counts = [
        len(read_rows(f"{out}/branch", name)) for name in [*STORED_TABLES, "quarantine"]
    ]
    assert all(row_counts) and sum(row_counts) == len(read_rows(odd, "branch_dump"))


def test_export_round_trip_preserves_rows(spark, root, out):
    run_export_branch_dump(spark, root, out, whole_seconds=True)
    reasons = set(
        values(run_load_branch_dump(spark, f"{out}/export", out).fillna(""), "reason")
    )
    assert reasons.isdisjoint({"malformed", "type", "required"})
    row_count_diff = len(read_rows(f"{out}/branch", "quarantine"))
    for name, table in STORED_TABLES.items():
        stored_rows = {row[table.key]: row for row in read_rows(root, name)}
        for row in stored_rows.values() if name == "repayments" else []:
            row["repayment_date"] = row["repayment_date"].replace(microsecond=0)
        loaded_rows = read_rows(f"{out}/branch", name)
        assert loaded_rows and all(
            row == stored_rows[row[table.key]] for row in loaded_rows
        )
        row_count_diff += len(loaded_rows) - len(stored_rows)
    assert row_count_diff == 0


def test_merging_dump_adds_no_orphans_and_preserves_stored_rows(spark, odd, out):
    accepted = run_merge_branch_dump(spark, odd, out).filter("reason IS NULL").collect()
    merged_root = f"{out}/merged_branch"
    # An existing orphan row is resolved if its foreign key happens to match a newly assigned ID.
    assigned_ids = {
        (STORED_TABLES[line.target_table].key, line.new_id) for line in accepted
    }
    orphans_before, orphans_after = (
        collect_as_dicts(run_check_foreign_key(spark, root))
        for root in (odd, merged_root)
    )
    expected_orphans = [
        row
        for row in orphans_before
        if (row["column_name"], row["missing_id"]) not in assigned_ids
    ]
    assert_same_rows(orphans_after, expected_orphans)
    for name, table in STORED_TABLES.items():
        rows = {row[table.key]: row for row in read_rows(merged_root, name)}
        assert [rows.pop(row[table.key]) for row in read_rows(odd, name)] == read_rows(
            odd, name
        )
        assert {key: [row[c] for c in table.parents] for key, row in rows.items()} == {
            line.new_id: [line[f"new_{c}"] for c in table.parents]
            for line in accepted
            if line.target_table == name
        }


def test_incremental_history_refresh_matches_full_rebuild(spark, odd, tmp_path, out):
    run_refresh_loan_history(spark, odd, out)
    merged_loans = query_duckdb(odd, load_expected_sql("merge_loan_changes"))
    updated_root = write_tables(
        tmp_path / "later", **read_tables(odd) | {"loans": merged_loans}
    )
    refreshed_rows = read_rows(f"{out}/refreshed_history", "loan_history")
    assert_same_rows(
        refreshed_rows, query_duckdb(updated_root, load_expected_sql("loan_history"))
    )
    assert (
        run_refresh_loan_history(spark, odd, history=f"{out}/refreshed_history").count()
        == 0
    )


def test_money_overflow_rejects_charge_and_leaves_fines_unchanged(spark):
    long_overdue_loans = [(n, 1, 1, "0001-01-01", "0001-01-01") for n in range(3)]
    loans_df = create_df(
        spark, "loans", [*long_overdue_loans, (9, 2, 1, "2023-01-01", "2023-04-17")]
    )
    stored_fines_df = create_df(
        spark, "overdue_fines", [(1, 2, "0.1", "0", "214748.3647")]
    )
    members_df = create_df(spark, "members", [member(1), member(2)])
    fines_df, charges_df = accrue_fines(
        loans_df, members_df, stored_fines_df, CLOSING_TIME
    )
    assert collect_as_map(charges_df, "member_id", "action") == {
        1: "rejected",
        2: "rejected",
    }
    assert_same_rows(collect_as_dicts(fines_df), collect_as_dicts(stored_fines_df))


def test_export_does_not_silently_truncate_timestamps(spark, tmp_path, out):
    timestamps = [
        "2023-04-01 10:00:00.250",
        "2023-04-01 10:00:00.750",
        "2023-04-01 10:00:01",
    ]
    payments = [
        (key, 1, timestamp, "1", "Card") for key, timestamp in enumerate(timestamps)
    ]
    root = write_tables(tmp_path, repayments=payments)
    with pytest.raises(RejectedRowsError, match="fraction of a second"):
        run_export_branch_dump(spark, root, out)
    run_export_branch_dump(spark, root, out, whole_seconds=True)
    assert_same_rows(
        read_rows(f"{out}/export", "exact_times"), read_rows(root, "repayments")[:2]
    )


def test_checkouts_match_sequential_processing(spark, tmp_path, out):
    rng = Random(1)

    def generate_loan():
        start = date(2023, 1, 1) + timedelta(rng.randrange(60))
        end = start + timedelta(rng.randint(-1, 6)) if rng.random() < 0.97 else None
        return rng.choice([1, 1, 1, *range(1, 8)]), str(start), None, end and str(end)

    stored_loans = [(loan_id, 1, *generate_loan()) for loan_id in range(1, 31)]
    intake = [(seq, 0, 1, *generate_loan()) for seq in range(400)]
    items = [item(6, current_status="LOST/removed "), *map(item, range(1, 6))]
    tables = {"members": [member(1)], "catalogue": items, "loans": stored_loans}
    root = write_tables(tmp_path, **tables, loan_intake=intake[::-1] + intake[::7])

    def get_loan_days(start, _, end):
        start_ordinal, end_ordinal = (
            date.fromisoformat(day).toordinal() for day in (start, end or "2024-01-01")
        )
        return set(range(start_ordinal, end_ordinal))

    loan_days_by_item, ids, expected, statuses = (
        defaultdict(set),
        count(31),
        [],
        {6: "LOST/removed ", 7: None},
    )
    for _, _, item_id, *dates in stored_loans:
        loan_days_by_item[item_id] |= get_loan_days(*dates)
    for seq, _, _, item_id, *dates in intake:
        reject_reason = {6: "withdrawn", 7: "invalid"}.get(
            item_id, loan_days_by_item[item_id] & get_loan_days(*dates) and "item_out"
        )
        expected.append(
            (seq, item_id, reject_reason, None)
            if reject_reason
            else (seq, item_id, "granted", next(ids))
        )
        if not reject_reason:
            loan_days_by_item[item_id] |= get_loan_days(*dates)
            statuses |= {} if dates[-1] else {item_id: "On Loan"}
    actual = sorted(run_check_out_items(spark, root, out).collect())
    assert actual == [(*row, statuses.get(row[1], "Available")) for row in expected]
    assert len(load_rows(spark, f"{out}/checkouts", "loans")) == next(ids) - 1
