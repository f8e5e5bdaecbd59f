"""Tests for snapshot export, verification and restore with simulated corruption."""

import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from circulation.plans.backups import snapshots
from circulation.plans.backups.differential import (
    run_differential_snapshot,
    run_restore_differential,
)
from circulation.plans.backups.recovery import run_restore_and_replay
from circulation.plans.backups.snapshots import (
    CorruptSnapshotError,
    run_export_snapshot,
    run_verify_snapshot,
)
from circulation.schema import STORED_TABLES
from tests.support import (
    append_table_file,
    assert_same_rows,
    collect_as_dicts,
    read_rows,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def snapshot(spark, odd, tmp_path_factory):
    out = tmp_path_factory.mktemp("backup")
    run_export_snapshot(spark, odd, str(out))
    return out / "snapshot"


def copy_snapshot_excluding(snapshot, target, *table_names):
    shutil.copytree(
        snapshot,
        target,
        ignore=shutil.ignore_patterns(*[f"{n}.*" for n in table_names]),
    )
    return target


def test_snapshot_contains_all_rows_and_matches_manifest(spark, odd, snapshot):
    manifest_df = run_export_snapshot(spark, odd, str(snapshot.parent))
    assert values(manifest_df, "table_name", "column_names", "row_count") == sorted(
        (name, ",".join(table.columns), len(read_rows(odd, name)))
        for name, table in STORED_TABLES.items()
    )
    for name in STORED_TABLES:
        assert_same_rows(read_rows(snapshot, name), read_rows(odd, name))
    assert values(run_verify_snapshot(spark, str(snapshot)), "status") == ["ok"] * 5


def test_verify_snapshot_distinguishes_corruption_types(
    spark, settings, snapshot, tmp_path
):
    settings({"spark.sql.files.ignoreCorruptFiles": "true"})
    snapshot_copy = copy_snapshot_excluding(
        snapshot, tmp_path / "copy", "members", "loans", "repayments"
    )
    first, *others = read_rows(snapshot, "members")
    append_table_file(
        snapshot_copy,
        "members",
        [first | {"last_name": first["last_name"] + " "}, *others],
    )
    loans = read_rows(snapshot, "loans")
    for rows in (loans[1::2], loans[::2]):
        append_table_file(snapshot_copy, "loans", rows)
    truncated_file = next((snapshot_copy / "overdue_fines.parquet").glob("*.parquet"))
    truncated_file.write_bytes(
        truncated_file.read_bytes()[: truncated_file.stat().st_size // 2]
    )

    mtimes_before = {path: path.stat().st_mtime_ns for path in snapshot_copy.rglob("*")}
    report = run_verify_snapshot(spark, str(snapshot_copy)).collect()
    assert {
        name: (status, actual == expected) for name, status, expected, actual in report
    } == {
        "members": ("mismatch", True),
        "repayments": ("missing", False),
        "overdue_fines": ("unreadable", False),
        "loans": ("ok", True),
        "catalogue": ("ok", True),
    }
    assert {
        path: path.stat().st_mtime_ns for path in snapshot_copy.rglob("*")
    } == mtimes_before


def test_snapshot_without_manifest_is_incomplete(spark, snapshot, tmp_path):
    with pytest.raises(CorruptSnapshotError, match="never completed"):
        run_verify_snapshot(
            spark, str(copy_snapshot_excluding(snapshot, tmp_path / "copy", "manifest"))
        )


def test_recovery_rejects_snapshot_with_renamed_column(
    spark, odd, snapshot, tmp_path, out
):
    snapshot_copy = copy_snapshot_excluding(snapshot, tmp_path / "copy", "loans")
    loans = pq.read_table(snapshot / "loans.parquet").replace_schema_metadata()
    pq.write_table(
        loans.rename_columns({"loan_date": "day"}), snapshot_copy / "loans.parquet"
    )
    with pytest.raises(CorruptSnapshotError, match="'loans': 'mismatch'"):
        run_restore_and_replay(spark, odd, out, snapshot=str(snapshot_copy))
    assert not list(Path(out).rglob("*"))


def test_recovery_requires_only_snapshot_and_change_log(
    spark, odd, snapshot, tmp_path, out
):
    append_table_file(tmp_path, "loan_changes", read_rows(odd, "loan_changes"))
    run_restore_and_replay(
        spark, str(tmp_path), out, str(snapshot), until=datetime(2000, 1, 1)
    )
    for name in STORED_TABLES:
        assert_same_rows(read_rows(f"{out}/recovered", name), read_rows(odd, name))


def test_differential_restore_reproduces_updated_state(spark, snapshot, tmp_path, out):
    base = copy_snapshot_excluding(snapshot, tmp_path / "base")
    removed, changed, *others = read_rows(base, "loans")
    updated_loans = [
        changed | {"member_id": 0, "item_id": 0},
        removed | {"loan_id": 999},
        *others,
    ]
    diff_df = run_differential_snapshot(
        spark, write_tables(tmp_path, loans=updated_loans), str(base), out
    )
    assert {
        row.loan_id: (row.difference, row.changed_columns) for row in diff_df.collect()
    } == {
        removed["loan_id"]: ("removed", None),
        changed["loan_id"]: ("changed", "member_id,item_id"),
        999: ("added", None),
    }
    differential = f"{out}/differential"
    restored_df = run_restore_differential(spark, differential)
    assert_same_rows(collect_as_dicts(restored_df.drop("origin")), updated_loans)
    assert values(restored_df.filter("origin != 'base'"), "origin") == [
        "added",
        "changed",
    ]

    run_export_snapshot(spark, str(tmp_path), out)
    with pytest.raises(CorruptSnapshotError, match="is not the base"):
        run_restore_differential(spark, differential, out, base=f"{out}/snapshot")
    append_table_file(base, "loans", others[:1])
    with pytest.raises(CorruptSnapshotError, match="'loans': 'mismatch'"):
        run_restore_differential(spark, differential, out)
    truncated_file = next(Path(differential, "differences.parquet").glob("*.parquet"))
    truncated_file.write_bytes(truncated_file.read_bytes()[:100])
    with pytest.raises(CorruptSnapshotError, match="'differences': 'unreadable'"):
        run_restore_differential(spark, differential, out, base=str(snapshot))
    assert not Path(out, "restored").exists()


def test_cluster_failure_is_not_reported_as_corruption(spark, snapshot, monkeypatch):
    def failing_describe(_, df):
        df.selectExpr("raise_error('the job was cancelled')").collect()

    monkeypatch.setattr(snapshots, "describe", failing_describe)
    with pytest.raises(Exception, match="the job was cancelled"):
        run_verify_snapshot(spark, str(snapshot))
