"""Folders of Parquet tables on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

_INHERITANCE_FILE = "_inherited.json"


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run a Spark action on a few items concurrently, so small jobs don't underuse the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


@dataclass(frozen=True)
class Folder:
    """A directory that stores tables as `NAME.parquet`. Existing data is never overwritten.

    A folder may inherit missing tables from another folder and append rows to them as
    `added_NAME.parquet`. A job's output is therefore a complete dataset for downstream jobs,
    although it stores only what changed.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{str(self.path).rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._location.getName()

    @property
    def address(self) -> str:
        """The fully qualified path, independent of the working directory."""
        return self._file_system.makeQualified(self._location).toString()

    def fresh(self, prefix: str) -> OwnedFolder:
        """Return a uniquely named subfolder owned by this run."""
        return OwnedFolder(self.spark, (self / f"{prefix}-{uuid4().hex}").path)

    def table(self, name: str) -> Folder:
        return self / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(
            *[location.path for location in self.locations(name)]
        )

    def locations(self, name: str) -> list[Folder]:
        """Return the files or folders that make up a table."""
        local = self.table(name)
        appended = self.table(f"added_{name}")
        if local.exists() or not (self / _INHERITANCE_FILE).exists():
            return [local]
        manifest = json.loads(self.read_text(_INHERITANCE_FILE))
        base = Folder(self.spark, manifest["base"]).table(name)
        inherited = [
            Folder(self.spark, path) for path in manifest["tables"].get(name, [])
        ]
        return (inherited or [base]) + ([appended] if appended.exists() else [])

    def inherit(self, source: Folder, names: Iterable[str]) -> None:
        """Write a manifest of table locations in `source`, so readers avoid recursive lookups."""
        manifest = {"base": source.address, "tables": {}}
        if (source / _INHERITANCE_FILE).exists():
            manifest["tables"] = {
                n: [loc.address for loc in source.locations(n)] for n in names
            }
        self.write_text(_INHERITANCE_FILE, json.dumps(manifest, indent=1))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new table and read it back to avoid recomputation."""
        path = self.table(name).path
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_all(self, **tables: DataFrame) -> None:
        map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def write_split(
        self,
        df: DataFrame,
        condition: Column,
        columns: list[str],
        true_table: str,
        false_table: str,
    ) -> None:
        """Write `columns` in one pass to `true_table` if `condition` holds, else `false_table`."""
        staging = self.fresh("_split")
        labelled = df.select(
            *columns, when(condition, true_table).otherwise(false_table).alias("side")
        )
        labelled.write.partitionBy("side").parquet(staging.path)
        for name in (true_table, false_table):
            partition = staging / f"side={name}"
            if partition.exists():
                partition.rename(self.table(name))
            else:
                self.write(name, df.select(*columns).limit(0))
        staging.remove()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def version(self) -> str | None:
        """Return a fingerprint that changes when a file is added, removed or rewritten.

        Returns None if the path doesn't exist.
        """
        if not self.exists():
            return None
        summary = self._file_system.getContentSummary(self._location)
        modified_at = self._file_system.getFileStatus(
            self._location
        ).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, at {modified_at}"

    def parquet_columns(self) -> list[str]:
        """Read the flat column names from a Parquet file's footer without running a Spark job."""
        reader = getattr(self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(
            self.spark._jsc.hadoopConfiguration(), self._location
        )
        descriptors = footer.getFileMetaData().getSchema().getColumns().toString()
        return re.findall(r"\[([^\[\]]+)\] ", descriptors)

    def read_text(self, name: str) -> str:
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = self.fresh("_draft")
        stream = self._file_system.create(temp_file._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self / name)

    def rename(self, target: Folder) -> None:
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(str(self.path))

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Folder):
    """A folder created by the current run. Only these folders may be deleted."""

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
