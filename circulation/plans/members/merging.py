"""Merge duplicate member accounts and remap the foreign keys that reference them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    isnotnull,
    max_by,
    nvl,
    nvl2,
    struct,
    when,
    zeroifnull,
)

from circulation.functions.lending import money_total
from circulation.operators.joins import skew_join
from circulation.operators.rows import union_all
from circulation.plans.members.duplicates import find_linked_accounts
from circulation.sources.folders import Folder
from circulation.sources.outputs import publish
from circulation.sources.scratch import materialise
from circulation.sources.tables import Tables, load_stored_tables

_CHILD_TABLES = ("loans", "overdue_fines")
_CONTACT_COLUMNS = ("email", "telephone")


def merge_duplicate_members(tables: Tables) -> tuple[Tables, DataFrame]:
    """Return the merged members, loans and fines, and the removed accounts with `survivor_id`.

    The lowest id in each cluster survives and takes the earliest `date_joined`. Its `date_left` is
    the latest in the cluster, or null if any account is still active. A null email or telephone is
    filled from the highest id that has one. Other columns, including credentials, are unchanged.
    """
    members = tables["members"]
    clustered = materialise(
        members.join(
            find_linked_accounts(members).toDF("member_id", "survivor_id"), "member_id"
        )
    )
    removed = clustered.filter("member_id != survivor_id")
    aggregates = struct(
        *[
            max_by(c, when(isnotnull(c), col("member_id"))).alias(c)
            for c in _CONTACT_COLUMNS
        ],
        F.min("date_joined").alias("date_joined"),
        when(bool_and(isnotnull("date_left")), F.max("date_left")).alias("date_left"),
    )
    merged = (
        clustered.groupBy("survivor_id").agg(aggregates).toDF("member_id", "merged")
    )
    contact_cols = {
        column: coalesce(column, f"merged.{column}") for column in _CONTACT_COLUMNS
    }
    date_cols = {
        c: nvl2("merged", f"merged.{c}", c) for c in ("date_joined", "date_left")
    }
    remaining = members.join(removed, "member_id", "left_anti").join(
        merged, "member_id", "left"
    )

    def remap_member_ids(df: DataFrame) -> DataFrame:
        joined = skew_join(
            df, removed.select("member_id", "survivor_id"), "member_id", "left"
        )
        return joined.withColumn("member_id", nvl("survivor_id", "member_id")).select(
            df.columns
        )

    survivors = remaining.withColumns(contact_cols | date_cols).select(members.columns)
    return {"members": survivors} | {
        name: remap_member_ids(tables[name]) for name in _CHILD_TABLES
    }, removed


def run_merge_duplicate_members(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Merge duplicate accounts and return every remaining member with their totals.

    Publishes `members`, `loans`, `overdue_fines` and `removed_accounts` as `out/merged_members`.
    """

    def write(folder: Folder) -> None:
        merged, removed = merge_duplicate_members(
            load_stored_tables(spark, root, "members", *_CHILD_TABLES)
        )
        folder.write_all(**merged, removed_accounts=removed)

    output = publish(spark, out, "merged_members", write, root)
    related_dfs = [
        output.read("removed_accounts").selectExpr(
            "survivor_id AS member_id", "1 AS account"
        ),
        *[output.read(name) for name in _CHILD_TABLES],
    ]
    totals = (
        union_all(related_dfs)
        .groupBy("member_id")
        .agg(
            *[
                count(column).alias(column)
                for column in ("account", "loan_id", "fine_id")
            ],
            F.sum("fines_outstanding").alias("owed"),
        )
    )
    return (
        output.read("members")
        .join(totals, "member_id", "left")
        .select(
            *("member_id", *_CONTACT_COLUMNS, "date_joined", "date_left"),
            (1 + zeroifnull("account")).alias("accounts"),
            zeroifnull("loan_id").alias("loan_count"),
            zeroifnull("fine_id").alias("fine_count"),
            money_total("owed").alias("fines_outstanding"),
        )
    )
