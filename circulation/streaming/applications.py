"""Streaming job for membership applications."""

from pyspark.sql import DataFrame, SparkSession

from circulation.plans.members.registration import (
    resolve_registrations,
    validate_requests,
    append_new_members,
)
from circulation.sources.tables import load_table, stream_table
from circulation.streaming.feed import StreamCycle


def run_stream_register_members(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Register applicants and return all registered so far. Requests must arrive in `seq` order.

    Passwords are salted and hashed in the streaming query, so the journal stores no plaintext
    passwords and a restart reuses the same salts. Maintains `new_members` and `rejected_requests`
    under `out/applications`.
    """
    cycle = StreamCycle(spark, out, "applications")
    members = load_table(spark, root, "members")
    if cycle.keeps("new_members"):
        members = append_new_members(members, cycle.read("new_members"))
    requests = stream_table(spark, root, "member_requests", files_per_batch)
    registered, rejected = resolve_registrations(
        members, cycle.receive(validate_requests(requests))
    )
    cycle.append("new_members", registered)
    cycle.append("rejected_requests", rejected)
    cycle.commit()
    return cycle.read("new_members").select(
        "member_id", "seq", "username", "email", "date_joined"
    )
