"""Partial member updates, exactly equivalent to applying the patches sequentially."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from circulation.functions.rules import any_of
from circulation.operators.joins import skew_join
from circulation.operators.rows import union_all
from circulation.operators.running import last_value, with_running_aggregates
from circulation.operators.turns import ROWS_PER_GROUP
from circulation.plans.members.patches import (
    UNIQUE_MEMBER_COLUMNS,
    apply_compacted_patches,
    compact_patches,
    validate_patches,
)
from circulation.plans.members.renames import find_rejected_renames
from circulation.sources.folders import Folder
from circulation.sources.outputs import publish
from circulation.sources.scratch import materialise
from circulation.sources.tables import load_tables


def replay_member_patches(
    members: DataFrame, patches: DataFrame, rows_per_group: int = ROWS_PER_GROUP
) -> tuple[DataFrame, DataFrame]:
    """Apply patches in `seq` order, so the next patch can reuse a released username or email.

    Returns the updated members and a log of each patch's `outcome` with the member's username and
    email immediately after it. The outcome is 'applied', a reason from `validate_patches`,
    'username_taken' or 'email_taken'.
    """
    validated = materialise(validate_patches(members, patches))
    renames = validated.filter(
        isnull("reason") & any_of(isnotnull(name) for name in UNIQUE_MEMBER_COLUMNS)
    )
    rejected = find_rejected_renames(members, renames, rows_per_group)
    resolved = validated.join(rejected, "seq", "left").withColumn(
        "outcome", coalesce("reason", "refusal", lit("applied"))
    )
    applied = resolved.filter("outcome = 'applied'")
    return apply_compacted_patches(members, compact_patches(applied)), _build_patch_log(
        members, resolved
    )


def _build_patch_log(members: DataFrame, resolved: DataFrame) -> DataFrame:
    log_columns = ["seq", "member_id", "outcome"]
    has_member = col("outcome") != "no_member"
    is_applied = col("outcome") == "applied"
    running_identifiers = with_running_aggregates(
        resolved.filter(has_member).select(*log_columns, *UNIQUE_MEMBER_COLUMNS),
        ["member_id"],
        ["seq"],
        **{
            f"new_{name}": last_value(when(is_applied, col(name)))
            for name in UNIQUE_MEMBER_COLUMNS
        },
    )
    matched = skew_join(
        running_identifiers.drop(*UNIQUE_MEMBER_COLUMNS), members, "member_id"
    ).select(
        *log_columns,
        *[coalesce(f"new_{name}", name).alias(name) for name in UNIQUE_MEMBER_COLUMNS],
    )
    return union_all([matched, resolved.filter(~has_member).select(log_columns)])


def run_replay_member_patches(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Apply all member patches in order and report the outcome of each.

    Publishes `members` and `patch_log` as `out/replayed_patches`.
    """
    tables = load_tables(spark, root, "members", "member_patches")

    def write_outputs(folder: Folder) -> None:
        members, patch_log = replay_member_patches(*tables)
        folder.write_all(members=members, patch_log=patch_log)

    output_folder = publish(
        spark, out, "replayed_patches", write_outputs, root, ["member_patches"]
    )
    return output_folder.read("patch_log")
