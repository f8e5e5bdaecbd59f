"""Detect duplicate accounts that belong to the same person (entity resolution)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
)

from circulation.functions.text import folded, non_empty
from circulation.operators.components import connected_components
from circulation.operators.joins import skew_join
from circulation.operators.rows import explode_cases
from circulation.sources.tables import load_table


def cluster_duplicate_members(members: DataFrame) -> DataFrame:
    """Cluster accounts that share contact details, directly or transitively.

    `cluster_id` is the lowest member id in the cluster. Unlinked members form singleton clusters.
    """
    linked = find_linked_accounts(members)
    cluster_sizes = linked.groupBy("component").count()
    return members.join(
        skew_join(linked, cluster_sizes, "component"), "member_id", "left"
    ).select(
        "member_id",
        coalesce("component", "member_id").alias("cluster_id"),
        coalesce("count", lit(1)).alias("cluster_size"),
    )


def find_linked_accounts(members: DataFrame) -> DataFrame:
    """Return each linked `member_id`, with the lowest id in its cluster as `component`."""
    return connected_components(_build_match_keys(members), "member_id")


def _build_match_keys(members: DataFrame) -> DataFrame:
    """Build match keys: email, (birth date, telephone) and (birth date, last name, postcode)."""

    def normalize(column: str) -> Column:
        return non_empty(replace(lower(column), lit(" ")))

    birth_date = col("dob").cast("string")
    match_keys = {
        "email": [non_empty(folded("email"))],
        "telephone": [birth_date, non_empty(regexp_replace("telephone", "[^0-9]", ""))],
        "household": [birth_date, normalize("last_name"), normalize("postcode")],
    }
    cases = [
        (concat(*parts).isNotNull(), {"kind": kind, "parts": array(*parts)})
        for kind, parts in match_keys.items()
    ]
    return explode_cases(members, ["member_id"], cases)


def run_duplicate_member_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster the accounts that appear to belong to the same person."""
    return cluster_duplicate_members(load_table(spark, root, "members"))
