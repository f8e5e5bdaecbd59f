"""Data quality issues absent from the supplied tables: null keys, duplicate keys and null values."""

from circulation.operators.constraints import check_primary_key
from circulation.plans.audits.scorecard import run_integrity_scorecard
from tests.support import create_df, item, member, read_rows, write_tables


def test_primary_key_check_flags_null_and_duplicate_keys(spark):
    loans_df = create_df(
        spark, "loans", [(1, 10), (1, 11), (None, 12), (None, 13), (2, 14)]
    )
    violations_df = check_primary_key(loans_df, "loan_id").select(
        "member_id", "problem", "holders"
    )
    assert sorted(violations_df.collect()) == [
        (10, "repeated", 2),
        (11, "repeated", 2),
        (12, "missing", None),
        (13, "missing", None),
    ]


def test_scorecard_counts_failed_rows_and_lists_violations(spark, tmp_path, out):
    root = write_tables(
        tmp_path,
        members=[member(1, password_hash=b"made up"), member(2) | {"member_id": 1}],
        catalogue=[item(1, item_title=None, author=None)],
        loans=[
            (None, 1, 9, "2023-01-01"),
            (None, None, 9, "2023-01-01"),
            (3, 1, 1, "2023-01-01"),
        ],
    )
    failed_checks = (
        run_integrity_scorecard(spark, root, out).filter("rows_failed > 0").collect()
    )
    assert {row[:2]: row[2:] for row in failed_checks} == {
        ("members", "primary_key"): (2, 2, 1),
        ("members", "bounds"): (2, 1, 1),
        ("members", "any"): (2, 2, 1),
        ("catalogue", "required"): (1, 1, 1),
        ("catalogue", "any"): (1, 1, 1),
        ("loans", "primary_key"): (3, 2, None),
        ("loans", "required"): (3, 2, None),
        ("loans", "foreign_key"): (3, 2, None),
        ("loans", "any"): (3, 2, None),
    }
    violations = [
        tuple(row.values()) for row in read_rows(f"{out}/integrity", "violations")
    ]
    assert violations.count(("loans", None, "foreign_key", "item_id", "9")) == 2
    assert ("members", 1, "bounds", "password_hash", "7") in violations
