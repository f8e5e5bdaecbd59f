"""Reports that join loans with their members' fines.

Fines belong to members rather than loans, so the join is many-to-many: a member with m loans and
n fines produces m * n rows, and a member without fines produces none. Summing fines over these
reports overcounts; `member_statements` counts each fine once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from circulation.functions.text import is_one_of
from circulation.operators.joins import (
    has_high_fanout,
    skew_join,
    split_by_filter,
    tiled_join,
)
from circulation.operators.rows import latest_per_key, union_all
from circulation.policy import OVERDUE
from circulation.sources.folders import Folder
from circulation.sources.outputs import resolve_output_folder, publish
from circulation.sources.scratch import materialise
from circulation.sources.tables import load_table, load_tables

HISTORY_TABLES = ("loans", "members", "catalogue", "overdue_fines")


def join_loans_with_fines(
    loans: DataFrame, members: DataFrame, catalogue: DataFrame, fines: DataFrame
) -> DataFrame:
    """Inner join each loan with its item, its member and all of that member's fines.

    Members and fines are joined first, while both are small. The fan-out join runs last, so its
    output is never shuffled. Adaptive query execution handles skew from members with many loans,
    but only considers input size. If any member also has many fines, a tiled join is used instead.
    """
    member_fines = skew_join(fines, members.drop("password_hash", "salt"), "member_id")
    loans_with_items = skew_join(loans, catalogue, "item_id")
    if has_high_fanout(fines, "member_id"):
        return tiled_join(
            loans_with_items,
            member_fines,
            ["member_id"],
            split_by=("loan_id", "fine_id"),
        )
    return skew_join(loans_with_items, member_fines, "member_id")


def loan_history(
    loans: DataFrame, members: DataFrame, catalogue: DataFrame, fines: DataFrame
) -> DataFrame:
    """Return every loan with its item's title and each of its member's fines."""
    return join_loans_with_fines(loans, members, catalogue, fines).select(
        "loan_id",
        "member_id",
        "item_id",
        "item_title",
        "loan_date",
        "loan_due_date",
        "total_overdue_fine",
        "fines_outstanding",
    )


def items_overdue(
    loans: DataFrame, members: DataFrame, catalogue: DataFrame, fines: DataFrame
) -> DataFrame:
    """Return contact details and fines for current and past borrowers of items marked overdue."""
    overdue = catalogue.filter(is_one_of("current_status", OVERDUE))
    return join_loans_with_fines(loans, members, overdue, fines).select(
        "item_title",
        "total_overdue_fine",
        "fines_outstanding",
        "member_id",
        "first_name",
        "last_name",
        "email",
        "telephone",
    )


def refresh_loan_history(
    history: DataFrame,
    changes: DataFrame,
    members: DataFrame,
    catalogue: DataFrame,
    fines: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Incrementally refresh a stored history, joining only the loans that changed.

    Returns the refreshed history, which equals a full rebuild, and the rows whose occurrence
    count changed, with the delta as `copies_change`. Stored rows that a pre-filter identifies as
    unaffected are copied without a shuffle.
    """
    latest_changes = materialise(latest_per_key(changes, "loan_id"))
    rebuilt = materialise(loan_history(latest_changes, members, catalogue, fines))
    changed_ids = latest_changes.select("loan_id")
    candidates, unaffected = split_by_filter(history, changed_ids, "loan_id")
    stale = skew_join(candidates, changed_ids, "loan_id", "left_semi")
    unchanged = skew_join(candidates, changed_ids, "loan_id", "left_anti").unionByName(
        unaffected
    )
    differences = (
        union_all(
            [rebuilt.withColumn("sign", lit(1)), stale.withColumn("sign", lit(-1))]
        )
        .groupBy(history.columns)
        .agg(F.sum("sign").alias("copies_change"))
        .filter("copies_change != 0")
    )
    return unchanged.unionByName(rebuilt), differences


def run_fined_loans(spark: SparkSession, root: str) -> DataFrame:
    """Show the source item, member and fine for each row of the loan history."""
    joined = join_loans_with_fines(*load_tables(spark, root, *HISTORY_TABLES))
    return joined.select(
        "loan_id", "fine_id", "username", "item_title", "fines_outstanding"
    )


def run_loan_history(spark: SparkSession, root: str) -> DataFrame:
    """Show every loan with its item's title and its member's fines."""
    return loan_history(*load_tables(spark, root, *HISTORY_TABLES))


def run_items_overdue(spark: SparkSession, root: str) -> DataFrame:
    """List contact details and fines for borrowers of items marked overdue."""
    return items_overdue(*load_tables(spark, root, *HISTORY_TABLES))


def run_refresh_loan_history(
    spark: SparkSession, root: str, out: str | None = None, history: str | None = None
) -> DataFrame:
    """Apply the loan change feed to the stored history and report added and removed rows.

    `history` is the folder containing the stored `loan_history`; if omitted, it is first built as
    `out/history`. Publishes `loan_history` and `differences` as `out/refreshed_history`, which
    can be passed as `history` to the next run.
    """
    loans, *lookup_tables = load_tables(spark, root, *HISTORY_TABLES)
    changes = load_table(spark, root, "loan_changes")
    out = resolve_output_folder(spark, out).path

    def write_initial_history(folder: Folder) -> None:
        folder.write("loan_history", loan_history(loans, *lookup_tables))

    history = (
        history or publish(spark, out, "history", write_initial_history, root=root).path
    )

    def write_refreshed_history(folder: Folder) -> None:
        stored = Folder(spark, history).read("loan_history")
        refreshed, differences = refresh_loan_history(stored, changes, *lookup_tables)
        folder.write_all(loan_history=refreshed, differences=differences)

    output_folder = publish(
        spark,
        out,
        "refreshed_history",
        write_refreshed_history,
        root,
        ["loan_changes"],
        history=history,
    )
    return output_folder.read("differences")
