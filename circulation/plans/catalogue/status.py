"""Keep each item's status in sync with its loans."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, when, zeroifnull

from circulation.functions.lending import is_book_out, is_open, is_overdue, today
from circulation.functions.text import folded, is_one_of
from circulation.operators.joins import flag_matches
from circulation.policy import (
    AVAILABLE,
    CLOSING_TIME,
    LOST_OR_REMOVED,
    ON_LOAN,
    OVERDUE,
)
from circulation.sources.folders import Folder
from circulation.sources.outputs import publish
from circulation.sources.tables import load_tables


def status_after_return(returned: Column) -> Column:
    """Return `AVAILABLE` for a checked-out book that was `returned`, else the current status."""
    return when(returned & is_book_out(), AVAILABLE).otherwise(col("current_status"))


def release_returned_books(catalogue: DataFrame, changed_loans: DataFrame) -> DataFrame:
    """Mark a checked-out book as available if any of its `changed_loans` has a return date.

    Adds a `released` flag. Only books are released, and only changed rows are considered, so
    correcting an old loan releases a book that has since been checked out again.
    `refresh_item_status` corrects both cases.
    """
    returned_item_ids = changed_loans.filter(~is_open()).select("item_id").distinct()
    return (
        flag_matches(catalogue, returned_item_ids, "item_id", "released", repeats=False)
        .withColumn("released", col("released") & is_book_out())
        .withColumn("current_status", status_after_return(col("released")))
    )


def find_status_corrections(
    catalogue: DataFrame, loans: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return items whose status is inconsistent with their open loans, excluding lost items."""
    open_loan_stats = (
        loans.filter(is_open())
        .groupBy("item_id")
        .agg(
            count("*").alias("open_loans"),
            bool_or(is_overdue(today(as_of))).alias("late"),
        )
    )
    expected_status = (
        when(col("late"), OVERDUE)
        .when(col("open_loans") > 0, ON_LOAN)
        .otherwise(AVAILABLE)
    )
    return (
        catalogue.filter(~is_one_of("current_status", LOST_OR_REMOVED))
        .join(open_loan_stats, "item_id", "left")
        .select(
            "item_id",
            col("current_status").alias("old_status"),
            expected_status.alias("new_status"),
            zeroifnull("open_loans").alias("open_loans"),
        )
        .filter(folded("old_status") != folded("new_status"))
    )


def refresh_item_status(catalogue: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the corrections from `find_status_corrections` to the catalogue."""
    return (
        catalogue.join(corrections, "item_id", "left")
        .withColumn("current_status", coalesce("new_status", "current_status"))
        .select(catalogue.columns)
    )


def run_release_returned_books(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Mark books as available when the loan change feed shows them as returned.

    Publishes `catalogue` and `released_items` to `out/released_books`.
    """

    def write_outputs(folder: Folder) -> None:
        items = release_returned_books(
            *load_tables(spark, root, "catalogue", "loan_changes")
        )
        released_ids = items.filter("released").select("item_id")
        folder.write_all(catalogue=items.drop("released"), released_items=released_ids)

    output_folder = publish(
        spark, out, "released_books", write_outputs, root, ["loan_changes"]
    )
    statuses = output_folder.read("catalogue").select("item_id", "current_status")
    released_ids = output_folder.read("released_items")
    return flag_matches(statuses, released_ids, "item_id", "released", repeats=False)


def run_refresh_item_status(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    as_of: datetime = CLOSING_TIME,
) -> DataFrame:
    """Recompute each item's status from its loans and return the corrections.

    Publishes `catalogue` and `corrections` to `out/item_status`.
    """
    catalogue, loans = load_tables(spark, root, "catalogue", "loans")

    def write_outputs(folder: Folder) -> None:
        corrections = folder.write(
            "corrections", find_status_corrections(catalogue, loans, as_of)
        )
        folder.write("catalogue", refresh_item_status(catalogue, corrections))

    return publish(
        spark, out, "item_status", write_outputs, root=root, as_of=as_of
    ).read("corrections")
