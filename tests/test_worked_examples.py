"""Test reports on small datasets against hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from circulation.cli import find_jobs
from tests.support import item, member, write_tables

FEBRUARY, MARCH, APRIL = (date(2023, month, 1) for month in (2, 3, 4))


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    root = write_tables(
        tmp_path_factory.mktemp("worked"),
        members=[
            member(1, date_joined="2023-02-28", city="Northby "),
            member(2, date_joined="2023-02-01"),
            member(3, date_joined="2023-05-01", city="NORTHBY"),
        ],
        catalogue=[
            item(n, item_title=title)
            for n, title in enumerate(["Oak", "OAK ", "Ash"], 1)
        ],
        loans=[
            (1, 1, 1, "2023-03-31", "2023-04-15", "2023-04-18"),
            (2, 1, 2, "2023-04-16", "2023-04-16", None),
            (3, 1, 1, "2023-04-17", None, None),
            (4, 3, 3, "2023-04-18", "2023-04-30", "2023-04-18"),
            (5, 2, 99, "2023-04-19", "2023-04-10", None),
        ],
        overdue_fines=[
            (1, 1, "5", "5", "0"),
            (2, 1, "4", "1", "2"),
            (3, 2, "3", "0", "3"),
        ],
        repayments=[
            (1, 1, "2023-03-31 23:59", "5", "Card"),
            (2, 2, "2023-04-01 10:00", "3", "CARD "),
            (3, 2, "2023-04-01 10:00", "3", "Cash"),
            (4, 2, "2023-04-02 09:00", "-1", "Cash"),
            (5, 99, "2023-04-03 09:00", "7", ""),
        ],
        member_patches=[
            {"seq": 1, "patched_at": "2023-04-22", "member_id": 2, "city": "Eastby"},
            {"seq": 2, "patched_at": "2023-04-23", "member_id": 2, "address_1": "2"},
            {"seq": 3, "patched_at": "2023-04-21", "member_id": 2, "address_1": "9"},
            {"seq": 4, "patched_at": "2023-04-24", "member_id": 99, "city": "Nowhere"},
        ],
    )
    return lambda job_name: sorted(find_jobs()[job_name](spark, root).collect())


def test_fine_reconciliation(report):
    assert report("reconcile_fines") == [
        (2, "balance_mismatch", 1, 1),
        (2, "double_charge", 1, 3),
        (2, "overpaid", 1, 1),
        (2, "paid_mismatch", 1, -4),
    ]


def test_repayment_ledger(report):
    assert [(row[0], *row[4:]) for row in report("repayment_ledger")] == [
        (1, 1, 5, 0, True),
        (2, 1, 3, 1, False),
        (3, 2, 6, -2, True),
        (4, 3, 5, -1, False),
    ]


def test_repayment_takings(report):
    assert report("repayment_takings") == [
        ("2023-03", "ALL", 1, 5, 0, 5),
        ("2023-03", "card", 1, 5, 0, 5),
        ("2023-04", "", 1, 7, 0, 7),
        ("2023-04", "ALL", 4, 13, 1, 12),
        ("2023-04", "card", 1, 3, 0, 3),
        ("2023-04", "cash", 2, 3, 1, 2),
        ("ALL", "ALL", 5, 18, 1, 17),
    ]


def test_daily_backlog(report):
    rows = report("daily_backlog")
    assert len(rows) == 20 and rows[0] == (date(2023, 3, 31), 1, 1, 0, 0)
    assert [row[1:] for row in rows[-5:]] == [
        (0, 1, 0, 0),
        (1, 2, 1, Decimal("0.1")),
        (1, 3, 2, Decimal("0.3")),
        (1, 2, 1, Decimal("0.2")),
        (1, 3, 2, Decimal("1.2")),
    ]


def test_member_address_history(report):
    city_change_ts = datetime(2023, 4, 22)
    address_change_ts = datetime(2023, 4, 21)
    assert [
        (*row[:3], row.city, *row[-2:]) for row in report("member_address_history")
    ] == [
        (1, 1, "1", "Northby ", None, None),
        (2, 1, "2", None, None, city_change_ts),
        (2, 2, "2", "Eastby", city_change_ts, address_change_ts),
        (2, 3, "9", "Eastby", address_change_ts, None),
        (3, 1, "3", "NORTHBY", None, None),
    ]
