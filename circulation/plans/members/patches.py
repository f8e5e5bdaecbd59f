"""Apply partial member updates in bulk. A null in a patch keeps the existing value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from circulation.functions.credentials import to_hex, password_digest
from circulation.functions.rules import first_reason, build_violation_conditions
from circulation.operators.joins import flag_matches, skew_join
from circulation.operators.rows import (
    VALUE_KEY_COLUMNS,
    union_all,
    unpivot_normalized_values,
)
from circulation.schema import MEMBER_PATCHES, MEMBERS
from circulation.sources.folders import Folder
from circulation.sources.outputs import publish
from circulation.sources.scratch import materialise
from circulation.sources.tables import load_tables, with_missing_columns

UNIQUE_MEMBER_COLUMNS = MEMBERS.unique_columns
EDITABLE_COLUMNS = [
    column for column in MEMBERS.columns if column not in ("member_id", "salt")
]


def validate_patches(members: DataFrame, patches: DataFrame) -> DataFrame:
    """Validate each patch independently and replace its password with a hash using the stored salt.

    Adds `reason`: 'no_member', 'bounds', 'email', 'no_salt' or null.
    """
    salts = members.select("member_id", "salt", lit(True).alias("is_member"))
    reason = first_reason(
        {
            "no_member": isnull("is_member"),
            **build_violation_conditions(MEMBER_PATCHES),
            "no_salt": isnotnull("plain_password") & isnull("salt"),
        }
    )
    return (
        skew_join(
            with_missing_columns(patches, MEMBER_PATCHES.fields),
            salts,
            "member_id",
            "left",
        )
        .withColumn("password_hash", password_digest("plain_password", "salt"))
        .select("seq", "member_id", *EDITABLE_COLUMNS, reason.alias("reason"))
    )


def compact_patches(
    patches: DataFrame, columns: list[str] = EDITABLE_COLUMNS
) -> DataFrame:
    """Return one patch per member, with the latest non-null value of each column by `seq`."""
    latest_values = [
        max_by(c, when(isnotnull(c), col("seq"))).alias(c) for c in columns
    ]
    return patches.groupBy("member_id").agg(*latest_values)


def apply_compacted_patches(members: DataFrame, compacted: DataFrame) -> DataFrame:
    """Update each member with the non-null values of their compacted patch."""
    columns = [column for column in compacted.columns if column in EDITABLE_COLUMNS]
    updates = compacted.select("member_id", struct(*columns).alias("edit"))
    return (
        members.join(updates, "member_id", "left")
        .withColumns({column: coalesce(f"edit.{column}", column) for column in columns})
        .select(members.columns)
    )


def find_conflicting_identifiers(members: DataFrame, patches: DataFrame) -> DataFrame:
    """Return requested usernames and emails that another member already uses or also requests."""
    existing, requested = (
        unpivot_normalized_values(df, ["member_id"], UNIQUE_MEMBER_COLUMNS)
        for df in (members, patches)
    )
    return (
        union_all([existing, requested.withColumn("wanted", lit(True))])
        .groupBy(VALUE_KEY_COLUMNS)
        .agg(
            (bool_or("wanted") & (F.min("member_id") < F.max("member_id"))).alias(
                "contested"
            )
        )
        .filter("contested")
        .select(VALUE_KEY_COLUMNS)
    )


def find_members_by_identifiers(df: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Return the distinct member ids of rows whose username or email is in `identifiers`."""
    unpivoted = unpivot_normalized_values(df, ["member_id"], UNIQUE_MEMBER_COLUMNS)
    return (
        skew_join(unpivoted, identifiers, VALUE_KEY_COLUMNS)
        .select("member_id")
        .distinct()
    )


def patch_members(
    members: DataFrame, patches: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compact each member's valid patches and apply the result unless it violates uniqueness.

    All members are checked at once against stored and requested usernames and emails, so a released
    value only becomes available in the next run; `replay_member_patches` applies patches in order
    instead. Patches for unknown members are ignored. Returns the members, the rejected patches with
    their `reason`, and the `outcome`, 'patched' or 'clash', of each member with a valid patch.
    """
    validated = materialise(validate_patches(members, patches))
    valid = validated.filter(isnull("reason"))
    compacted = materialise(compact_patches(valid))
    conflicting_ids = materialise(
        find_members_by_identifiers(
            compacted, find_conflicting_identifiers(members, compacted)
        )
    )
    flagged = flag_matches(
        compacted, conflicting_ids, "member_id", "clashes", repeats=False
    )
    rejects = union_all(
        [
            validated.filter("reason != 'no_member'"),
            skew_join(valid, conflicting_ids, "member_id").withColumn(
                "reason", lit("clash")
            ),
        ]
    )
    outcome = when(col("clashes"), "clash").otherwise("patched")
    return (
        apply_compacted_patches(members, flagged.filter("NOT clashes")),
        rejects.drop("password_hash"),
        flagged.select("member_id", outcome.alias("outcome")),
    )


def run_patch_members(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Apply all patches in bulk and return every member with their patch outcome.

    Publishes `members`, `rejected_patches` and `outcomes` as `out/patched_members`.
    """
    tables = load_tables(spark, root, "members", "member_patches")

    def write(folder: Folder) -> None:
        members, rejects, outcomes = patch_members(*tables)
        folder.write_all(members=members, rejected_patches=rejects, outcomes=outcomes)

    output = publish(spark, out, "patched_members", write, root, ["member_patches"])
    return (
        output.read("members")
        .withColumn("password_hash", to_hex("password_hash"))
        .join(output.read("outcomes"), "member_id", "left")
        .fillna({"outcome": "untouched"})
    )
