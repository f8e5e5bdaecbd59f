"""Full snapshots: a copy of every table, with a manifest for integrity checks."""

import json
import logging
from collections.abc import Callable

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from circulation.functions.checksums import table_checksum
from circulation.schema import STORED_TABLES
from circulation.sources.folders import Folder, map_concurrently
from circulation.sources.outputs import publish
from circulation.sources.tables import Tables, load_stored_tables, get_table_versions

MANIFEST = "manifest.json"

_MANIFEST_COLUMNS = (
    "table_name string, column_names string, row_count bigint, checksum string"
)
_REPORT_COLUMNS = pa.schema(
    {
        "table_name": "string",
        "status": "string",
        "expected_rows": "int64",
        "found_rows": "int64",
    }
)

# Regardless of session config, fail on corrupt or missing files and merge the schemas of all files.
_STRICT_READ_OPTIONS = {
    "ignoreCorruptFiles": False,
    "ignoreMissingFiles": False,
    "mergeSchema": True,
}
# Substrings of the Hadoop and Spark errors raised when files cannot be read as one Parquet table.
_FILE_ERRORS = (
    "ChecksumException",
    "BlockMissingException",
    "can not read class org.apache.parquet",
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
    "CANNOT_MERGE_SCHEMAS",
    "UNABLE_TO_INFER_SCHEMA",
)

_log = logging.getLogger(__name__)


class CorruptSnapshotError(RuntimeError):
    """Raised when a snapshot does not match its manifest."""


def export_snapshot(tables: Tables, folder: Folder) -> None:
    """Write the tables to a new folder, writing the manifest last.

    Row counts and checksums are collected during the write, so each table is scanned once.
    """
    entries = map_concurrently(
        folder.spark, lambda name: export_table(name, tables[name], folder), tables
    )
    folder.write_text(MANIFEST, "".join(json.dumps(entry) + "\n" for entry in entries))


def export_table(name: str, rows: DataFrame, folder: Folder) -> dict:
    """Write one table and return its manifest entry."""
    observed, get_entry = describe_in_passing(name, rows)
    folder.write(name, observed)
    return get_entry()


def read_manifest(snapshot: Folder) -> dict[str, dict]:
    """Read the manifest entries, keyed by table name."""
    if not (snapshot / MANIFEST).exists():
        raise CorruptSnapshotError(
            f"{snapshot.path} has no manifest, so it was never completed"
        )
    entries = [json.loads(line) for line in snapshot.read_text(MANIFEST).splitlines()]
    return {entry["table_name"]: entry for entry in entries}


def describe(name: str, rows: DataFrame) -> dict:
    """Compute the manifest entry for `rows` with a full scan."""
    return _build_manifest_entry(
        name, rows, rows.agg(*_manifest_aggregates(rows)).first().asDict()
    )


def describe_in_passing(
    name: str, rows: DataFrame
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return an observed DataFrame and a callable that builds its manifest entry after an action.

    The entry is only reliable if no shuffle follows, as upstream stages may be retried or pruned.
    """
    observation = Observation()
    return rows.observe(
        observation, *_manifest_aggregates(rows)
    ), lambda: _build_manifest_entry(name, rows, observation.get)


def verify_snapshot(
    snapshot: Folder, strict: bool = False, tables: list[str] | None = None
) -> DataFrame:
    """Verify `tables` (default: all), reporting each as 'ok', 'mismatch', 'missing' or 'unreadable'.

    Verification is read-only and continues past corrupt tables. With `strict`, any corruption
    raises `CorruptSnapshotError` once the checks finish. Errors unrelated to the files, such as
    a cancelled job, propagate unchanged.
    """
    manifest = read_manifest(snapshot)
    report = _check_tables(snapshot, [manifest[name] for name in tables or manifest])
    corrupt_tables = {
        row["table_name"]: row["status"] for row in report if row["status"] != "ok"
    }
    if strict and corrupt_tables:
        raise CorruptSnapshotError(f"{snapshot.path} is damaged: {corrupt_tables}")
    return snapshot.spark.createDataFrame(pa.Table.from_pylist(report, _REPORT_COLUMNS))


def restore_snapshot(snapshot: Folder) -> Tables:
    """Verify and load the snapshot's tables. Raises `CorruptSnapshotError` if verification fails."""
    verify_snapshot(snapshot, strict=True)
    return {name: snapshot.read(name) for name in read_manifest(snapshot)}


def _manifest_aggregates(rows: DataFrame) -> list[Column]:
    return [
        count("*").alias("row_count"),
        table_checksum(rows.columns).alias("checksum"),
    ]


def _build_manifest_entry(name: str, rows: DataFrame, content: dict) -> dict:
    schema_metadata = {
        "column_names": ",".join(rows.columns),
        "schema": rows.schema.simpleString(),
    }
    return {"table_name": name} | schema_metadata | content


def _check_tables(snapshot: Folder, entries: list[dict]) -> list[dict]:
    def check_table(expected: dict) -> dict:
        name = expected["table_name"]
        row = {"table_name": name, "expected_rows": expected["row_count"]}
        if not snapshot.table(name).exists():
            return row | {"status": "missing"}
        try:
            rows = snapshot.spark.read.options(**_STRICT_READ_OPTIONS).parquet(
                snapshot.table(name).path
            )
            actual = describe(name, rows)
        except (PySparkException, Py4JJavaError) as error:
            if not any(marker in str(error) for marker in _FILE_ERRORS):
                raise
            _log.warning("cannot read %s in %s: %.300s", name, snapshot.path, error)
            return row | {"status": "unreadable"}
        status = "ok" if actual == expected else "mismatch"
        return row | {"status": status, "found_rows": actual["row_count"]}

    return map_concurrently(snapshot.spark, check_table, entries)


def publish_snapshot(
    spark: SparkSession, root: str, out: str | None, *tables: str
) -> Folder:
    """Snapshot the named tables under `root` (default: all five) to `out/snapshot`."""

    def write(folder: Folder) -> None:
        export_snapshot(load_stored_tables(spark, root, *tables), folder)

    # A backup must be self-contained, so unlike other outputs it inherits nothing from its root.
    versions = get_table_versions(spark, root, *(tables or STORED_TABLES))
    return publish(spark, out, "snapshot", write, source=root, versions=versions)


def run_export_snapshot(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Back up all five tables to `out/snapshot` and return the manifest."""
    manifest = publish_snapshot(spark, root, out) / MANIFEST
    return spark.read.schema(_MANIFEST_COLUMNS).json(manifest.path)


def run_verify_snapshot(
    spark: SparkSession, root: str, strict: bool = False
) -> DataFrame:
    """Check that the snapshot at `root` is complete, readable and unchanged.

    With `strict`, corruption fails the job instead of appearing in the report.
    """
    return verify_snapshot(Folder(spark, root), strict)
