"""Test atomic publishing and recovery after an interruption."""

from contextvars import Context
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from circulation.plans import daily_close
from circulation.plans.backups.snapshots import run_export_snapshot
from circulation.plans.loans.changes import run_merge_loan_changes
from circulation.sources import scratch
from circulation.sources.outputs import publish
from circulation.sources.scratch import (
    drop_materialised,
    materialise,
    get_checkpoint_folder,
)
from circulation.sources.tables import MissingColumnsError, load_table
from tests.support import (
    append_table_file,
    arrow_table,
    assert_no_passwords,
    assert_same_rows,
    collect_as_dicts,
    read_rows,
    write_tables,
)


def test_failed_write_publishes_nothing_and_can_be_retried(spark, out):
    def write_with_error(folder):
        failing_df = spark.range(3).selectExpr("1 / (id - 2) AS id")
        folder.write_all(first=spark.range(3), second=failing_df)

    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        publish(spark, out, "pair", write_with_error)
    assert list(Path(out).iterdir()) == []
    published = publish(
        spark, out, "pair", lambda folder: folder.write("first", spark.range(5))
    )
    assert published.read("first").count() == 5


def test_interrupted_write_is_not_treated_as_complete(spark, out):
    def write_then_interrupt(folder):
        folder.write("rows", spark.range(3))
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        publish(spark, out, "result", write_then_interrupt)
    published = publish(
        spark, out, "result", lambda folder: folder.write("rows", spark.range(5))
    )
    assert published.read("rows").count() == 5


def test_completed_output_is_reused_only_for_matching_parameters(spark, out):
    publish(
        spark, out, "result", lambda folder: folder.write("rows", spark.range(5)), day=1
    )
    assert publish(spark, out, "result", pytest.fail, day=1).read("rows").count() == 5
    with pytest.raises(FileExistsError):
        publish(spark, out, "result", pytest.fail, day=2)


def test_publish_does_not_overwrite_unmanaged_folder(spark, tmp_path):
    (tmp_path / "result").mkdir()
    (tmp_path / "result" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        publish(spark, str(tmp_path), "result", pytest.fail)
    assert [path.name for path in (tmp_path / "result").iterdir()] == ["notes.txt"]


def test_scratch_tables_remain_in_checkpoint_folder_until_dropped(
    spark, settings, tmp_path
):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path)})
    materialised_df = materialise(spark.range(3))
    drop_materialised(spark.read.parquet(*materialised_df.inputFiles()))
    assert list(tmp_path.rglob("*.parquet"))
    drop_materialised(materialised_df)
    assert not list(tmp_path.rglob("*.parquet"))


def test_cluster_requires_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_daily_close_resumes_without_reapplying_changes(spark, odd, out, monkeypatch):
    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(daily_close, "publish_snapshot", interrupt)
        daily_close.run_daily_close(spark, odd, out, as_of=None)
    members = read_rows(f"{out}/tables", "members")
    summary = collect_as_dicts(daily_close.run_daily_close(spark, odd, out, as_of=None))
    assert [row["verified"] for row in summary] == [True] * 5 + [None] * 8
    assert_same_rows(read_rows(f"{out}/snapshot", "members"), members)
    assert_no_passwords(out)


@pytest.mark.parametrize(
    "job, table",
    [(run_export_snapshot, "loans"), (run_merge_loan_changes, "loan_changes")],
)
def test_stale_output_is_rejected_when_input_changes(spark, tmp_path, out, job, table):
    root = write_tables(tmp_path)
    job(spark, root, out)
    append_table_file(root, table, [{"loan_id": 1}])
    with pytest.raises(FileExistsError):
        job(spark, root, out)


def test_only_sparse_tables_allow_missing_columns(spark, tmp_path):
    root = tmp_path / "a library"
    root.mkdir()
    for table, column in (("loans", "loan_return_date"), ("member_patches", "city")):
        pq.write_table(
            arrow_table(table, [(1,)]).drop_columns(column), root / f"{table}.parquet"
        )
    assert load_table(spark, str(root), "member_patches").first().city is None
    with pytest.raises(MissingColumnsError, match="loan_return_date"):
        load_table(spark, str(root), "loans")


def test_unscoped_scratch_files_are_removed_at_exit(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_until_exit", [])
    materialised_df = Context().run(materialise, spark.range(3))
    scratch_file = Path(materialised_df.inputFiles()[0].removeprefix("file:"))
    assert scratch_file.exists()
    scratch._cleanup_scratch_folders()
    assert not scratch_file.exists()
