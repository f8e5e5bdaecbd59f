"""Tests for writing and restoring differential snapshots. All corruption is simulated."""

import json
from pathlib import Path

import pytest

from circulation.plans.backups import differential
from circulation.plans.backups.differential import (
    BASE_MANIFEST,
    run_differential_snapshot,
    run_restore_differential,
)
from circulation.plans.backups.snapshots import CorruptSnapshotError, publish_snapshot
from tests.support import append_table_file, assert_same_rows, read_rows

LOANS = [(key, key % 7, key % 11, "2023-01-01") for key in range(1000)]


@pytest.fixture
def back_up(spark, tmp_path, out):
    """Provide a factory that snapshots `base_rows` and returns a differential backup callable."""

    def prepare_backup(base_rows, updated_rows):
        append_table_file(tmp_path / "base", "loans", base_rows)
        append_table_file(tmp_path / "later", "loans", updated_rows)
        snapshot_path = publish_snapshot(
            spark, str(tmp_path / "base"), out, "loans"
        ).path
        return lambda: run_differential_snapshot(
            spark, str(tmp_path / "later"), snapshot_path, out
        )

    return prepare_backup


def count_loan_scans(spark, job, *args):
    sc = spark.sparkContext._jsc.sc()
    metrics_source = sc.env().metricsSystem().getSourcesByName("executor").head()
    read_counter = metrics_source.metricRegistry().counter("recordsRead")
    records_before = read_counter.getCount()
    job(*args)
    return round((read_counter.getCount() - records_before) / len(LOANS))


def test_checksums_require_no_extra_scans(spark, back_up, out):
    run_backup = back_up(LOANS, [*LOANS[1:], (1000, 1, 1, "2023-01-02")])
    assert count_loan_scans(spark, run_backup) == len(["base", "later", "proof"])
    restore_call = (run_restore_differential, spark, f"{out}/differential", out)
    assert count_loan_scans(spark, *restore_call) == len(
        ["verification", "restoration"]
    )


@pytest.mark.parametrize(
    "base, later",
    [
        ([], []),
        (LOANS[:3], []),
        ([], LOANS[:3]),
        (LOANS[:3] * 2, LOANS[:2] * 2),
        (LOANS[:3], [(0,), (None, 1, 1)]),
    ],
)
def test_restore_handles_empty_tables_and_duplicate_or_null_ids(
    spark, back_up, tmp_path, out, base, later
):
    back_up(base, later)()
    run_restore_differential(spark, f"{out}/differential", out)
    assert_same_rows(
        read_rows(f"{out}/restored", "loans"), read_rows(tmp_path / "later", "loans")
    )


@pytest.mark.parametrize(
    "base, later",
    [(LOANS[:1], LOANS[:1] * 2), ([(None, 1)], [(None, 1)]), ([(None, 1)], [])],
)
def test_does_not_publish_unrestorable_differential(back_up, out, base, later):
    with pytest.raises(CorruptSnapshotError, match="do not restore loans"):
        back_up(base, later)()
    assert [path.name for path in Path(out).iterdir()] == ["snapshot"]


def test_tolerates_rows_double_counted_by_stage_retry(spark, back_up, out, monkeypatch):
    def describe_with_double_count(name, df):
        return df, lambda: differential.describe(name, df.union(df))

    monkeypatch.setattr(differential, "describe_in_passing", describe_with_double_count)
    back_up(LOANS[:3], LOANS[:2])()
    assert run_restore_differential(spark, f"{out}/differential").count() == 2


def test_restore_leaves_no_output_on_checksum_mismatch(spark, back_up, tmp_path, out):
    back_up(LOANS[:3], LOANS[:2])()
    manifest_path = Path(out, "differential", BASE_MANIFEST)
    manifest = json.loads(manifest_path.read_text())
    manifest["table"]["checksum"] = "0"
    manifest_path.write_text(json.dumps(manifest))
    manifest_path.with_name(f".{BASE_MANIFEST}.crc").unlink()
    with pytest.raises(CorruptSnapshotError, match="do not restore loans"):
        run_restore_differential(
            spark, str(manifest_path.parent), str(tmp_path / "target")
        )
    assert not list((tmp_path / "target").rglob("*"))
