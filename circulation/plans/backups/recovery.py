"""Point-in-time recovery from a snapshot and the loan change log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from circulation.functions.lending import as_of_timestamp
from circulation.operators.joins import skew_join
from circulation.plans.backups.snapshots import publish_snapshot, restore_snapshot
from circulation.plans.catalogue.status import release_returned_books
from circulation.plans.loans.changes import merge_loan_changes
from circulation.schema import LOANS
from circulation.sources.folders import Folder
from circulation.sources.outputs import resolve_output_folder, publish
from circulation.sources.tables import Tables, load_table

DEFAULT_RECOVERY_POINT = datetime(2023, 5, 5)


def restore_and_replay(snapshot: Folder, changes: DataFrame, until: datetime) -> Tables:
    """Verify and restore the snapshot's tables, then replay loan changes made before `until`.

    Replayed changes release returned books just as the original changes did.
    """
    tables = restore_snapshot(snapshot)
    changes_to_replay = changes.filter(col("changed_at") < as_of_timestamp(until))
    loans, _ = merge_loan_changes(tables["loans"], changes_to_replay)
    catalogue = release_returned_books(tables["catalogue"], changes_to_replay).drop(
        "released"
    )
    return tables | {"loans": loans, "catalogue": catalogue}


def run_restore_and_replay(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    snapshot: str | None = None,
    until: datetime = DEFAULT_RECOVERY_POINT,
) -> DataFrame:
    """Restore a snapshot, replay the change log under `root`, and return the recovered loans.

    Without `snapshot`, runs a recovery drill that first backs up the tables under `root`.
    Publishes the five tables to `out/recovered`.
    """
    out = resolve_output_folder(spark, out).path
    snapshot_folder = (
        Folder(spark, snapshot) if snapshot else publish_snapshot(spark, root, out)
    )
    changes = load_table(spark, root, "loan_changes")

    def write(folder: Folder) -> None:
        folder.write_all(**restore_and_replay(snapshot_folder, changes, until))

    published = publish(
        spark,
        out,
        "recovered",
        write,
        root,
        ["loan_changes"],
        snapshot=snapshot_folder.path,
        until=until,
    )
    recovered = skew_join(
        published.read("loans"), published.read("catalogue"), "item_id", "left"
    )
    return recovered.select(*LOANS.columns, "current_status")
