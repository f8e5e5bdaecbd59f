"""Bulk member registration, equivalent to processing the requests sequentially."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    substring_index,
    when,
)

from circulation.functions.credentials import to_hex, new_guid
from circulation.functions.rules import first_reason, build_violation_conditions
from circulation.operators.claims import find_unique_conflicts
from circulation.operators.numbering import assign_ids, next_id
from circulation.operators.rows import union_all
from circulation.plans.members.credentials import hash_credentials
from circulation.schema import MEMBER_REQUESTS, MEMBERS
from circulation.sources.folders import Folder
from circulation.sources.outputs import publish
from circulation.sources.scratch import materialise
from circulation.sources.tables import load_tables, with_missing_columns


def validate_requests(requests: DataFrame) -> DataFrame:
    """Apply row-level validation to requests and hash their passwords. Supports streaming input.

    Adds `reason` ('required', 'bounds', 'email' or null) and `salt_drawn`, which is true when
    the request had no salt and a random one was generated.
    """
    validated = with_missing_columns(requests, MEMBER_REQUESTS.fields).withColumns(
        {
            "reason": first_reason(build_violation_conditions(MEMBER_REQUESTS)),
            "salt_drawn": isnull("salt"),
        }
    )
    return hash_credentials(validated, salt=coalesce("salt", new_guid()))


def resolve_registrations(
    members: DataFrame, validated: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split validated, materialised requests into new members and rejects, in `seq` order.

    A username or email conflicts if an existing member or an earlier accepted request uses it. New
    members get consecutive ids. Rejected rows keep their `reason` but omit the hash and salt.
    """
    conflicts = find_unique_conflicts(
        validated.filter(isnull("reason")), members, MEMBERS.unique_columns
    )
    resolved = (
        validated.join(materialise(conflicts), "seq", "left")
        .withColumn("reason", coalesce("reason", substring_index("clashes", ",", 1)))
        .drop("clashes")
    )
    accepted = resolved.filter(isnull("reason")).select("seq")
    ids = assign_ids(accepted, ["seq"], "member_id", next_id(members, "member_id"))
    return (
        validated.drop("reason").join(ids, "seq"),
        resolved.filter(isnotnull("reason")).drop(
            "password_hash", "salt", "salt_drawn"
        ),
    )


def register_members(
    members: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted requests as member rows with their `seq`, and the rejected requests."""
    return resolve_registrations(members, materialise(validate_requests(requests)))


def append_new_members(members: DataFrame, registered: DataFrame) -> DataFrame:
    return members.unionByName(registered.select(MEMBERS.columns))


def run_register_members(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Register all applicants and report each request's new member id or rejection reason.

    Publishes `members`, `registered` and `rejected_requests` as `out/registrations`. Existing
    members are inherited rather than rewritten. The report includes a hash only if the
    applicant supplied the salt and can therefore verify it.
    """
    members, requests = load_tables(spark, root, "members", "member_requests")

    def write_outputs(folder: Folder) -> None:
        registered, rejected = register_members(members, requests)
        new_members = registered.select(MEMBERS.columns)
        folder.write_all(
            added_members=new_members, registered=registered, rejected_requests=rejected
        )

    output_folder = publish(
        spark, out, "registrations", write_outputs, root, ["member_requests"]
    )
    verifiable_hash = when(~col("salt_drawn"), to_hex("password_hash"))
    return union_all(
        [output_folder.read("registered"), output_folder.read("rejected_requests")]
    ).select(
        "seq",
        "member_id",
        "username",
        "email",
        verifiable_hash.alias("password_hash"),
        "reason",
    )
