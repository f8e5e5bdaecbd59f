"""Build member address history (SCD Type 2) from partial updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from circulation.functions.rules import any_of
from circulation.operators.joins import skew_join
from circulation.operators.rows import union_all
from circulation.operators.running import (
    position,
    previous_value,
    with_running_aggregates,
)
from circulation.sources.folders import Folder
from circulation.sources.outputs import publish
from circulation.sources.tables import load_tables

ADDRESS_COLUMNS = ["address_1", "address_2", "city", "postcode"]


def member_address_history(members: DataFrame, patches: DataFrame) -> DataFrame:
    """Return every version of each member's address with its validity period.

    Version 1 is the stored address. A patch creates a new version only if it changes the text
    of a field. Only the patches are sorted; members with no address changes pass through.
    """
    stored = members.select("member_id", *ADDRESS_COLUMNS)
    changes = with_running_aggregates(
        _get_address_changes(stored, patches),
        ["member_id"],
        ["seq"],
        move_no=position(),
    )
    versions = union_all(
        [
            stored.withColumn("version_no", lit(1).cast("bigint")),
            changes.withColumn("version_no", col("move_no") + 1),
        ]
    )
    end_times = changes.select(
        "member_id",
        col("move_no").alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["member_id", "version_no"], "left").select(
        "member_id", "version_no", *ADDRESS_COLUMNS, "valid_from", "valid_to"
    )


def _get_address_changes(stored: DataFrame, patches: DataFrame) -> DataFrame:
    """Return the patches that change an address, forward-filled to the full resulting address."""
    is_update = isnotnull("member_id") & any_of(
        isnotnull(field) for field in ADDRESS_COLUMNS
    )
    updates = with_running_aggregates(
        patches.filter(is_update).select(
            "member_id", "seq", "patched_at", *ADDRESS_COLUMNS
        ),
        ["member_id"],
        ["seq"],
        **{f"patched_{field}": previous_value(field) for field in ADDRESS_COLUMNS},
    )
    originals = stored.withColumnsRenamed(
        {field: f"stored_{field}" for field in ADDRESS_COLUMNS}
    )
    before = {
        field: coalesce(f"patched_{field}", f"stored_{field}")
        for field in ADDRESS_COLUMNS
    }
    after = {field: coalesce(field, before[field]) for field in ADDRESS_COLUMNS}
    return (
        skew_join(updates, originals, "member_id")
        .filter(
            any_of(~after[field].eqNullSafe(before[field]) for field in ADDRESS_COLUMNS)
        )
        .withColumns(after)
        .select(
            "member_id", "seq", *ADDRESS_COLUMNS, col("patched_at").alias("valid_from")
        )
    )


def run_member_address_history(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Build the address history of every member.

    Publishes `address_history` as `out/addresses`.
    """
    tables = load_tables(spark, root, "members", "member_patches")

    def write(folder: Folder) -> None:
        folder.write("address_history", member_address_history(*tables))

    return publish(spark, out, "addresses", write, root, ["member_patches"]).read(
        "address_history"
    )
