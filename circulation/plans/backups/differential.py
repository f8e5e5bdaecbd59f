"""Differential snapshots, which store only the rows that differ from a full base snapshot."""

import json
from collections.abc import Callable
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from circulation.functions.rules import all_reasons, first_reason
from circulation.plans.backups.snapshots import (
    CorruptSnapshotError,
    describe,
    describe_in_passing,
    export_snapshot,
    export_table,
    read_manifest,
    verify_snapshot,
)
from circulation.schema import STORED_TABLES, Table
from circulation.sources.folders import Folder
from circulation.sources.outputs import publish
from circulation.sources.tables import load_table, get_table_versions

BASE_MANIFEST = "base_manifest.json"


def diff_tables(base: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Return the rows 'added', 'removed' or 'changed' in `current`, with their current values.

    The comparison is null-safe. `changed_columns` lists the columns that differ in a changed row.
    """
    value_columns = [column for column in current.columns if column != key]
    before, after = (
        rows.select(key, struct(*value_columns).alias(side))
        for rows, side in ((base, "before"), (current, "after"))
    )
    change_type = first_reason(
        {
            "added": isnull("before"),
            "removed": isnull("after"),
            "changed": col("before") != col("after"),
        }
    )
    change_conditions = {
        c: ~col(f"before.{c}").eqNullSafe(col(f"after.{c}")) for c in value_columns
    }
    changed_columns = when(
        col("difference") == "changed", all_reasons(change_conditions)
    )
    return (
        before.join(after, key, "full")
        .withColumn("difference", change_type)
        .filter(isnotnull("difference"))
        .select(key, "after.*", "difference", changed_columns.alias("changed_columns"))
    )


def apply_differences(base: DataFrame, differences: DataFrame, key: str) -> DataFrame:
    """Apply `differences` to `base`, setting each row's `origin` to 'base', 'added' or 'changed'."""
    upserts = differences.filter("difference != 'removed'")
    unchanged = base.join(differences.select(key), key, "left_anti")
    return unchanged.withColumn("origin", lit("base")).unionByName(
        upserts.select(*base.columns, col("difference").alias("origin"))
    )


def export_differential(
    base: Folder, table: Table, current: DataFrame, folder: Folder
) -> None:
    """Write the diff between the `base` snapshot and `current`, and verify it can be restored.

    The output is a snapshot of the `differences` table, plus a second manifest that records the
    base location and the checksums of the base and current tables.
    """
    observed, get_entry = describe_in_passing(table.name, current)
    differences = diff_tables(base.read(table.name), observed, table.key)
    base_manifest = {
        "base": base.address,
        "base_table": read_manifest(base)[table.name],
    }
    export_snapshot({"differences": differences}, folder)
    restored_entry = describe(
        table.name, _restore_table(folder, base, table).drop("origin")
    )
    if not _matches_manifest_entry(restored_entry, current, get_entry):
        raise _make_restore_error(folder, base, table)
    folder.write_text(
        BASE_MANIFEST, json.dumps(base_manifest | {"table": restored_entry})
    )


def restore_differential(
    folder: Folder, base: Folder | None = None, staging: Folder | None = None
) -> DataFrame:
    """Restore a table from its base and differential snapshots, adding each row's `origin`.

    `base` is only needed if the base snapshot has moved. Raises `CorruptSnapshotError` with the
    reason if it is the wrong base or if either snapshot does not match its manifest.

    Once both are verified, the restored rows are validated against the checksum recorded at export.
    If `staging` is set, the same pass writes the table there; publish it only if this call succeeds.
    """
    base_manifest = _read_base_manifest(folder)
    base = base or Folder(folder.spark, base_manifest["base"])
    name = base_manifest["table"]["table_name"]
    if read_manifest(base).get(name) != base_manifest["base_table"]:
        raise CorruptSnapshotError(f"{base.path} is not the base of {folder.path}")
    verify_snapshot(folder, strict=True)
    verify_snapshot(base, strict=True, tables=[name])
    restored = _restore_table(folder, base, STORED_TABLES[name])
    rows = restored.drop("origin")
    restored_entry = (
        export_table(name, rows, staging) if staging else describe(name, rows)
    )
    if restored_entry != base_manifest["table"]:
        raise _make_restore_error(folder, base, STORED_TABLES[name])
    return restored


def _read_base_manifest(folder: Folder) -> dict:
    if not (folder / BASE_MANIFEST).exists():
        raise CorruptSnapshotError(
            f"{folder.path} names no base, so it is no differential snapshot"
        )
    return json.loads(folder.read_text(BASE_MANIFEST))


def _restore_table(folder: Folder, base: Folder, table: Table) -> DataFrame:
    return apply_differences(
        base.read(table.name), folder.read("differences"), table.key
    )


def _matches_manifest_entry(
    entry: dict, rows: DataFrame, get_observed_entry: Callable[[], dict]
) -> bool:
    """Check whether `entry` matches `rows`, rescanning only if the observation is inconclusive.

    An observation upstream of a shuffle double-counts a retried stage, and fails if Spark prunes
    the empty input from its plan. It can therefore confirm a match but cannot rule one out.
    """
    with suppress(Py4JJavaError):
        if entry == get_observed_entry():
            return True
    return entry == describe(entry["table_name"], rows)


def _make_restore_error(
    folder: Folder, base: Folder, table: Table
) -> CorruptSnapshotError:
    return CorruptSnapshotError(
        f"{base.path} and {folder.path} do not restore {table.name}"
    )


def run_differential_snapshot(
    spark: SparkSession,
    root: str,
    base: str,
    out: str | None = None,
    table: str = "loans",
) -> DataFrame:
    """Back up and return the differences between a table and the full snapshot at `base`.

    Publishes `differences` and its manifests to `out/differential`.
    """

    def write(folder: Folder) -> None:
        current = load_table(spark, root, table)
        export_differential(Folder(spark, base), STORED_TABLES[table], current, folder)

    source_metadata = {
        "source": root,
        "versions": get_table_versions(spark, root, table),
    }
    return publish(
        spark, out, "differential", write, base=base, **source_metadata
    ).read("differences")


def run_restore_differential(
    spark: SparkSession, root: str, out: str | None = None, base: str | None = None
) -> DataFrame:
    """Restore a table from the differential snapshot at `root` and return its rows.

    Publishes the table under its own name to `out/restored`. A corrupt snapshot or a mismatched
    `base` fails the job before anything is written.
    """
    differential = Folder(spark, root)
    expected_entry = _read_base_manifest(differential)["table"]
    table = STORED_TABLES[expected_entry["table_name"]]

    def write(folder: Folder) -> None:
        restore_differential(
            differential, Folder(spark, base) if base else None, staging=folder
        )

    rows = publish(spark, out, "restored", write, content=expected_entry).read(
        table.name
    )
    origins = differential.read("differences").selectExpr(
        table.key, "difference AS origin"
    )
    return rows.join(origins, table.key, "left").fillna({"origin": "base"})
