"""Test daily jobs on a small branch dataset against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from circulation.plans.audits.scorecard import run_integrity_scorecard
from circulation.plans.daily_close import run_daily_close
from circulation.plans.inserts import append_rows
from circulation.plans.loans.returns import (
    run_record_returns,
    run_record_returns_by_loan,
)
from circulation.plans.reports import due, history, membership
from circulation.plans.search.titles import run_title_search
from circulation.schema import STORED_TABLES
from tests.small_branch import SMALL_BRANCH
from tests.support import (
    make_member_request,
    assert_same_rows,
    create_df_from_columns,
    collect_as_dicts,
    create_df,
    collect_as_map,
    read_rows,
    values,
    write_tables,
)


def write_branch_tables(folder, **extra_rows):
    extended_tables = {
        name: SMALL_BRANCH.get(name, []) + rows for name, rows in extra_rows.items()
    }
    return write_tables(folder, **SMALL_BRANCH | extended_tables)


def test_inserting_strings_into_empty_tables_reproduces_branch(spark, branch):
    def to_raw_text(value):
        if isinstance(value, bytes):
            return value.hex()
        return str(value).removesuffix("-01-01").replace("-08-", "- 08-")

    tables = {name: create_df(spark, name, []) for name in STORED_TABLES}
    for name, table in STORED_TABLES.items():
        stored_rows = read_rows(branch, name)
        raw_columns = {
            column: [
                None if row[column] is None else to_raw_text(row[column])
                for row in stored_rows
            ]
            for column in table.columns[1:]
        }
        raw_df = create_df_from_columns(
            spark, seq=range(len(stored_rows)), **raw_columns
        )
        tables[name], _ = append_rows(tables, table, raw_df)
        assert_same_rows(collect_as_dicts(tables[name]), stored_rows)


def test_branch_passes_all_integrity_checks(spark, branch):
    assert values(run_integrity_scorecard(spark, branch), "rows_failed") == [0] * 35


def test_fees_match_stored_fines(spark, branch):
    fees = collect_as_map(due.run_overdue_fee(spark, branch), "loan_id", "overdue_fee")
    expected_fees = {2: "0.7", 4: "0.2", 7: "2.3", 8: "3.1"}
    assert fees == {
        loan_id: Decimal(expected_fees.get(loan_id, 0)) for loan_id in range(1, 10)
    }


def test_overdue_fee_uses_current_date_and_custom_rate(spark):
    today = spark.sql("SELECT current_date()").first()[0]
    due_dates = {1: today - timedelta(3), 2: today, 3: None}
    loans_df = create_df(
        spark,
        "loans",
        [(loan_id, 1, 1, "2020-01-01", day) for loan_id, day in due_dates.items()],
    )
    fees = collect_as_map(
        due.overdue_fee(loans_df, rate=Decimal("0.25")), "loan_id", "overdue_fee"
    )
    assert fees == {1: Decimal("0.75"), 2: 0, 3: 0}


def test_title_search_sorts_newest_first(spark, branch):
    years = [
        row.year_of_publication.year
        for row in run_title_search(spark, branch).collect()
    ]
    assert years == [2020, 2017, 2012, 2005]


@pytest.mark.parametrize(
    "term, hits",
    [
        (None, 0),
        ("", 10),
        ("G_od", 1),
        ("the%DO", 2),
        ("[a-c]", 0),
        ("\\", 0),
        ("' OR ''='", 0),
    ],
)
def test_title_search_terms(spark, branch, term, hits):
    assert run_title_search(spark, branch, term).count() == hits


@pytest.mark.parametrize(
    "day, statuses, loans",
    [
        (datetime(2023, 4, 11, 23, 59), ["Overdue"], [2, 7, 8]),
        (datetime(2023, 4, 12, 0, 0), ["Overdue"], [2, 4, 7, 8]),
        (datetime(2023, 5, 23), ["Overdue"], [2, 4, 7, 8]),
        (datetime(2023, 5, 23), ["on loan "], [1, 3]),
    ],
)
def test_loans_due_counts_calendar_days(spark, branch, day, statuses, loans):
    assert (
        values(due.run_loans_due(spark, branch, day, statuses=statuses), "loan_id")
        == loans
    )


@pytest.mark.parametrize(
    "day, count", [(date(2023, 2, 24), 1), (date(2023, 2, 2), 0), (None, 0)]
)
def test_total_loans_always_returns_one_row(spark, branch, day, count):
    assert values(due.run_total_loans(spark, branch, day), "no_of_loans") == [count]


def test_members_joined_by_filters_on_year(spark, branch):
    assert values(membership.run_members_joined_by(spark, branch), "member_id") == [
        1,
        3,
        6,
        9,
    ]
    assert values(
        membership.run_members_joined_by(spark, branch, 2019), "member_id"
    ) == [1, 9]


def test_members_without_loans_ignores_loans_with_null_member_id(spark, tmp_path):
    root = write_branch_tables(tmp_path, loans=[(10, None, 1, "2023-01-01")])
    non_borrowers_df = membership.run_members_without_loans(spark, root)
    assert values(non_borrowers_df, "member_id") == [6, 9, 10, 11, 13, 15]


def test_loan_history_and_items_overdue_views(spark, branch):
    assert values(history.run_loan_history(spark, branch), "loan_id") == [2, 4, 7, 8, 9]
    balances = collect_as_map(
        history.run_items_overdue(spark, branch), "member_id", "fines_outstanding"
    )
    assert balances == {
        1: Decimal("0.7"),
        12: Decimal("0.2"),
        8: Decimal("1.0"),
        5: Decimal("1.1"),
    }


def test_views_join_loans_and_fines_many_to_many_by_member(spark, tmp_path):
    root = write_branch_tables(
        tmp_path,
        loans=[(10, 4, 2, "2022-01-01", "2022-01-15", "2022-01-10")],
        overdue_fines=[(6, 4, "0.2", "0.2", "0")],
    )
    assert history.run_loan_history(spark, root).filter("member_id = 4").count() == 4
    assert history.run_items_overdue(spark, root).filter("member_id = 4").count() == 2


@pytest.mark.parametrize(
    "job, changed",
    [(run_record_returns, [1, 3, 10]), (run_record_returns_by_loan, [1, 3])],
)
def test_return_marks_book_available_but_not_dvd(spark, tmp_path, out, job, changed):
    root = write_branch_tables(
        tmp_path,
        loans=[(10, 4, 1, "2022-01-01", "2022-01-15", "2022-01-10")],
        loan_returns=[
            (key, "2023-04-20 10:00", key, key, "2023-04-20") for key in (1, 3)
        ],
    )
    job(spark, root, out)
    loans, items = (
        read_rows(f"{out}/returns", name) for name in ("loans", "catalogue")
    )
    returned_ids = [
        row["loan_id"] for row in loans if row["loan_return_date"] == date(2023, 4, 20)
    ]
    assert (len(loans), sorted(returned_ids)) == (10, changed)
    original_items = read_rows(root, "catalogue")
    released_book = original_items[0] | {"current_status": "Available"}
    assert [row for row in items if row not in original_items] == [released_book]


def test_daily_close_end_to_end(spark, tmp_path, out):
    root = write_branch_tables(
        tmp_path,
        member_requests=[
            make_member_request(1, date_joined="2023-04-20"),
            make_member_request(2, username="USER1 "),
        ],
        member_patches=[
            {"seq": 1, "member_id": 2, "address_2": "A Lane", "telephone": "0123"}
        ],
        loan_returns=[(1, "2023-04-20 10:00", 1, None, "2023-04-20")],
    )
    summary = {
        row.output_name: row[1:] for row in run_daily_close(spark, root, out).collect()
    }
    assert summary == {
        "members": (16, True),
        "catalogue": (10, True),
        "loans": (9, True),
        "overdue_fines": (5, True),
        "repayments": (3, True),
        "title_search": (4, None),
        "loans_due": (4, None),
        "loan_history": (5, None),
        "items_overdue": (4, None),
        "total_loans": (1, None),
        "members_joined_by": (4, None),
        "members_without_loans": (7, None),
        "overdue_fee": (9, None),
    }
    original_members = read_rows(root, "members")
    changed_members = {
        r["member_id"]: r
        for r in read_rows(f"{out}/tables", "members")
        if r not in original_members
    }
    assert sorted(changed_members) == [2, 16]
    assert changed_members[2] == original_members[1] | {
        "address_2": "A Lane",
        "telephone": "0123",
    }
    rejected = read_rows(f"{out}/tables", "rejected_requests")
    assert [(row["seq"], row["reason"]) for row in rejected] == [(2, "username_taken")]
    items = {row["item_id"]: row for row in read_rows(f"{out}/snapshot", "catalogue")}
    assert items[1]["current_status"] == "Available"
