"""Intermediate tables written to the shared checkpoint folder, so they survive executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from circulation.sources.folders import Folder, OwnedFolder

_folders: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()
_scope: ContextVar[list[OwnedFolder]] = ContextVar("scope")
_until_exit: list[OwnedFolder] = []


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="circulation-"))
        path = context.getCheckpointDir()
    return Folder(spark, path) / f"circulation-{context.applicationId}"


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and freezes non-deterministic values. It also gives Spark accurate
    size statistics for choosing between broadcast and shuffle joins. The table is deleted when it
    is dropped, when its `scratch_scope` ends or, at the latest, when the process exits.
    """
    folder = get_checkpoint_folder(rows.sparkSession).fresh("scratch")
    materialised = folder.write("rows", rows)
    _folders[materialised] = folder
    _scope.get(_until_exit).append(folder)
    return materialised


def materialise_and_aggregate(
    rows: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Materialise `rows` and compute one aggregate in the same pass."""
    observation = Observation()
    materialised = materialise(rows.observe(observation, agg_expr.alias("value")))
    return materialised, observation.get["value"]


def materialise_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    return materialise_and_aggregate(rows, count("*"))


def drop_materialised(*tables: DataFrame) -> None:
    """Delete tables that `materialise` wrote in this run. Other DataFrames are ignored."""
    for table in tables:
        if table in _folders:
            _folders.pop(table).remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialised inside the block when it exits.

    On error, cleanup is deferred until process exit, since the exception may reference them.
    """
    created_folders: list[OwnedFolder] = []
    token = _scope.set(created_folders)
    try:
        yield
    except BaseException:
        _until_exit.extend(created_folders)
        raise
    finally:
        _scope.reset(token)
    for folder in created_folders:
        folder.remove()


@atexit.register
def _cleanup_scratch_folders() -> None:
    # Best effort: the folders can't be deleted if the JVM has already shut down.
    with suppress(Py4JError, OSError):
        while _until_exit:
            _until_exit.pop().remove()
