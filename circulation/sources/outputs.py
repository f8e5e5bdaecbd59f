"""Publish a job's output tables atomically and exactly once."""

import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from circulation.schema import STORED_TABLES, TABLES
from circulation.sources.folders import Folder
from circulation.sources.scratch import scratch_scope, get_checkpoint_folder
from circulation.sources.tables import get_table_versions

_ARGUMENTS_FILE = "_arguments.json"

_log = logging.getLogger(__name__)


def resolve_output_folder(spark: SparkSession, out: str | None) -> Folder:
    """Return the folder `out`, defaulting to a new subfolder of the checkpoint folder."""
    return Folder(spark, out) if out else get_checkpoint_folder(spark).fresh("output")


def get_first_attempt_time(spark: SparkSession, out: str | None, job: str) -> datetime:
    """Return the current local time, or that of the first attempt if `job` is rerun in `out`."""
    if not out:
        return datetime.now()
    folder = Folder(spark, out)
    name = f"_clock_of_{job}"
    if not (folder / name).exists():
        folder.write_text(name, datetime.now().isoformat())
    return datetime.fromisoformat(folder.read_text(name))


def publish(
    spark: SparkSession,
    out: str | None,
    name: str,
    write: Callable[[Folder], object],
    root: str | None = None,
    input_tables: Sequence[str] = (),
    **arguments,
) -> Folder:
    """Atomically populate the folder `out/name` by calling `write`, and return it.

    `write` receives a staging folder that is renamed on success, so readers never see partial
    output. The output inherits from `root` any tables that it does not replace.

    If the folder exists, an earlier run completed it and the write is skipped, which makes every
    job idempotent. A rerun raises `FileExistsError` instead of returning stale output if its
    `arguments` differ or if the stored tables or `input_tables` have changed.
    """
    parent = resolve_output_folder(spark, out)
    target = parent / name
    if root and out:
        arguments |= {
            "root": root,
            "versions": get_table_versions(spark, root, *STORED_TABLES, *input_tables),
        }
    args_json = json.dumps(arguments, default=str, sort_keys=True)
    if target.exists():
        if (
            not (target / _ARGUMENTS_FILE).exists()
            or target.read_text(_ARGUMENTS_FILE) != args_json
        ):
            raise FileExistsError(
                f"{target.path} exists and was not made with {args_json}"
            )
        _log.info("keeping %s, which an earlier run published", target.path)
        return target
    staging = parent.fresh("staging")
    try:
        with scratch_scope():
            write(staging)
        if root:
            staging.inherit(Folder(spark, root), TABLES)
        staging.write_text(_ARGUMENTS_FILE, args_json)
    except Exception:
        staging.remove()
        raise
    staging.rename(target)
    _log.info("published %s", target.path)
    return target
