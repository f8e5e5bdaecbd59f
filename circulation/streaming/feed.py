"""One cycle of a streaming job: ingest new rows, then update the affected state tables.

The stream writes to a journal through Spark's file sink, which guarantees exactly-once output even
if the job is interrupted. Batch jobs then merge the cycle's rows into the state tables, so skewed
keys can be split and late data can update any earlier result. No watermark is needed to drop late
rows, and the streaming query itself is stateless.

State tables are split into numbered partitions and updated copy-on-write: a cycle rewrites only
the partitions that it changes. It then commits by writing a manifest of all current partitions.
Until then its changes are not visible, and a restart replays the cycle from the journal.
"""

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from circulation.sources.folders import Folder, OwnedFolder
from circulation.sources.outputs import resolve_output_folder
from circulation.sources.scratch import materialise
from circulation.sources.tables import get_table_versions
from circulation.streaming.parts import partition_by_id

_RECORDS_PER_FOLDER = 1000
# How long journal files stay in the sink's metadata log. A cycle must finish within this period.
_SINK_RETENTION = "30d"

_log = logging.getLogger(__name__)
# Paths that the current continuous run has created and not yet deleted, keyed by job folder.
_created_folders: ContextVar[dict[str, list[OwnedFolder]]] = ContextVar("made_in_run")


@contextmanager
def continuous_run() -> Iterator[None]:
    """Treat all cycles inside the block as one run that cleans up obsolete files on each commit.

    Partition versions and manifests created by the run are deleted once the last two cycles no
    longer reference them. Files from other runs are never deleted, so a standalone cycle removes
    only its journal.
    """
    token = _created_folders.set({})
    try:
        yield
    finally:
        _created_folders.reset(token)


class StreamCycle:
    """The next cycle of the streaming job whose journal and state tables are under `out/name`.

    `notes` is a small metadata dictionary, committed with the tables and passed to the next cycle.
    """

    def __init__(self, spark: SparkSession, out: str | None, name: str):
        self.spark = spark
        self.folder = resolve_output_folder(spark, out) / name
        last_manifest = self._last_record()
        self.cycle = last_manifest.get("cycle", 0) + 1
        self.notes = last_manifest.get("notes", {})
        self._tables = last_manifest.get("tables", {})
        self._needed_before = self._needed(self.cycle - 1)
        self._made = _created_folders.get({}).setdefault(self.folder.path, [])
        self._has_news = self.cycle == 1

    def stored_changed(self, root: str, *tables: str) -> bool:
        """Return whether stored tables changed since the last cycle. Call before reading them."""
        versions = get_table_versions(self.spark, root, *tables)
        known_versions = self.notes.setdefault("stored", {})
        changed = any(
            known_versions.get(table) != version for table, version in versions.items()
        )
        known_versions.update(versions)
        self._has_news |= changed
        return changed

    def receive(self, stream: DataFrame) -> DataFrame:
        """Run the stream over all available input and return this cycle's output.

        If there is none and no stored table has changed, the rest of the cycle writes nothing.
        """
        journal = self.folder / "journal"
        cycle_folder = journal / f"cycle={self.cycle}"
        is_restart = cycle_folder.exists()
        tagged_stream = stream.withColumn("cycle", lit(self.cycle))
        # A restart still needs the files of the interrupted attempt, regardless of their age.
        retention_options = {} if is_restart else {"retention": _SINK_RETENTION}
        query = (
            tagged_stream.writeStream.partitionBy("cycle")
            .options(**retention_options)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(availableNow=True)
            .start(journal.path, format="parquet")
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if cycle_folder.exists():
            self._has_news = True
            if not is_restart:
                self._made.append(OwnedFolder(self.spark, cycle_folder.path))
        entries = self.spark.read.schema(tagged_stream.schema).parquet(journal.path)
        return entries.filter(col("cycle") == self.cycle).drop("cycle")

    def unseen(self, table: str, df: DataFrame, *key_columns: str) -> DataFrame:
        """Deduplicate `df` and drop rows whose key was already processed.

        `key_columns` must end with `seq`. Processed keys are stored in `table`, and only the
        partitions that overlap `df` are read.
        """
        partition_expr = partition_by_id("seq")
        new_rows = df.distinct()
        if self.keeps(table):
            new_rows = new_rows.join(
                self.read(table, self.parts_of(df, partition_expr)),
                list(key_columns),
                "left_anti",
            )
        new_rows = materialise(new_rows.select(df.columns))
        keys = new_rows.select(*key_columns)
        self.update(
            table,
            keys.unionByName,
            partition_expr,
            touching=keys,
            initial=keys.limit(0),
        )
        return new_rows

    def keeps(self, table: str) -> bool:
        return table in self._tables

    @staticmethod
    def parts_of(df: DataFrame, partition_expr: Column) -> list[int]:
        return df.agg(collect_set(partition_expr)).first()[0]

    def read(self, table: str, partitions: list[int] | None = None) -> DataFrame:
        """Read the current version of a state table, optionally limited to `partitions`."""
        metadata = self._tables[table]
        paths = [
            (self.folder / table / version / f"part={partition}").path
            for partition, version in metadata["parts"].items()
            if partitions is None or int(partition) in partitions
        ]
        return self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            *paths
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column | int = 0,
        partitions: list[int] | None = None,
    ) -> None:
        """Replace the given partitions, or the whole table, with `df`."""
        if not self._has_news:
            return
        version = (self.folder / table).fresh(f"cycle-{self.cycle}")
        partitioned = df.withColumn("part", lit(partition_expr))
        if isinstance(partition_expr, Column):
            # Rebalance to avoid one file per task in every partition. Large partitions are split.
            partitioned = partitioned.hint("rebalance", "part")
        partitioned.write.partitionBy("part").parquet(version.path)
        current_versions = {}
        if partitions is not None and self.keeps(table):
            current_versions = {
                p: v
                for p, v in self._tables[table]["parts"].items()
                if int(p) not in partitions
            }
        written_dirs = [name for name in version.names() if name.startswith("part=")]
        current_versions |= {
            name.removeprefix("part="): version.name for name in written_dirs
        }
        self._tables[table] = {
            "schema": df.schema.jsonValue(),
            "parts": current_versions,
        }
        self._made += [
            *(OwnedFolder(self.spark, (version / name).path) for name in written_dirs),
            version,
        ]

    def append(self, table: str, df: DataFrame) -> None:
        """Append `df` to a table, using logarithmic compaction.

        The new rows and all lower partitions are merged into the lowest unused partition. After
        n cycles there are O(log n) partitions, and each row has been rewritten O(log n) times.
        """
        existing_partitions = self._tables[table]["parts"] if self.keeps(table) else {}
        target_partition = next(
            number for number in count() if str(number) not in existing_partitions
        )
        if existing_partitions and df.isEmpty():
            return
        lower_partitions = list(range(target_partition))
        merged = (
            df.unionByName(self.read(table, lower_partitions))
            if lower_partitions
            else df
        )
        self.replace(table, merged, target_partition, lower_partitions)

    def update(
        self,
        table: str,
        transform: Callable[[DataFrame], DataFrame],
        partition_expr: Column,
        touching: DataFrame,
        initial: DataFrame | None = None,
        afresh: bool = False,
    ) -> None:
        """Apply `transform` to the partitions that the rows of `touching` map to.

        If the table doesn't exist yet or `afresh` is set, rebuild it from `transform(initial)`.
        """
        if afresh or not self.keeps(table):
            self.replace(table, transform(initial), partition_expr)
        elif partitions := self.parts_of(touching, partition_expr):
            self.replace(
                table,
                transform(self.read(table, partitions)),
                partition_expr,
                partitions,
            )

    def revise(
        self, table: str, is_stale: Column, df: DataFrame, partition_expr: Column
    ) -> None:
        """Replace the existing rows that match `is_stale` with `df`."""
        df = materialise(df)
        self.update(
            table,
            lambda existing: existing.filter(~is_stale.eqNullSafe(True)).unionByName(
                df
            ),
            partition_expr,
            touching=self.read(table).filter(is_stale).unionByName(df),
        )

    def commit(self) -> None:
        """Commit all of this cycle's changes atomically."""
        if not self._has_news:
            return
        folder, name = self._record_of(self.cycle)
        manifest = {"cycle": self.cycle, "notes": self.notes, "tables": self._tables}
        folder.write_text(name, json.dumps(manifest, indent=1))
        _log.info("committed cycle %d of %s", self.cycle, self.folder.path)

        self._made.append(OwnedFolder(self.spark, (folder / name).path))
        referenced_paths = self._needed_before | self._needed(self.cycle)
        for created in self._made:
            if created.path not in referenced_paths:
                created.remove()
        self._made[:] = [
            created for created in self._made if created.path in referenced_paths
        ]

    def _needed(self, cycle: int) -> set[str]:
        """Return the paths of a cycle's manifest and of all current table partitions."""
        folder, name = self._record_of(cycle)
        paths = {(folder / name).path}
        for table, metadata in self._tables.items():
            for partition, version in metadata["parts"].items():
                version_folder = self.folder / table / version
                paths |= {
                    version_folder.path,
                    (version_folder / f"part={partition}").path,
                }
        return paths

    def _record_of(self, cycle: int) -> tuple[Folder, str]:
        return (
            self.folder / "records" / f"{cycle // _RECORDS_PER_FOLDER:07d}",
            f"{cycle:010d}.json",
        )

    def _last_record(self) -> dict:
        manifests = self.folder / "records"
        for bucket in reversed(manifests.names()):
            if names := [
                name for name in (manifests / bucket).names() if name.endswith(".json")
            ]:
                return json.loads((manifests / bucket).read_text(names[-1]))
        return {}
