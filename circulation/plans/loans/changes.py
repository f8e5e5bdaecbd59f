"""Merge the loan change data capture (CDC) feed, which holds the full row after each update."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from circulation.operators.rows import latest_per_key, upsert
from circulation.plans.catalogue.status import release_returned_books
from circulation.schema import LOANS
from circulation.sources.folders import Folder
from circulation.sources.outputs import publish
from circulation.sources.scratch import materialise
from circulation.sources.tables import load_tables


def merge_loan_changes(
    loans: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert the change with the highest `seq` for each loan, regardless of arrival order.

    Returns the merged table and an `action` for each loan in the feed: 'inserted', 'updated' or
    'unchanged'. As long as the feed is small enough to broadcast, the stored table is not shuffled.
    """
    latest = materialise(latest_per_key(changes, "loan_id").select(LOANS.columns))
    row = struct(*LOANS.columns)
    existing = loans.join(latest, "loan_id", "left_semi").select(
        "loan_id", row.alias("stored")
    )
    action = (
        when(isnull("stored"), "inserted")
        .when(col("stored") != row, "updated")
        .otherwise("unchanged")
    )
    actions = latest.join(existing, "loan_id", "left").select(
        "loan_id", action.alias("action")
    )
    return upsert(loans, latest, "loan_id"), actions


def publish_merged_loans(spark: SparkSession, root: str, out: str | None) -> Folder:
    """Publish `loans`, the updated `catalogue` and `actions` together as `out/merged_loans`."""
    loans, changes, catalogue = load_tables(
        spark, root, "loans", "loan_changes", "catalogue"
    )

    def write(folder: Folder) -> None:
        merged, actions = merge_loan_changes(loans, changes)
        updated_catalogue = release_returned_books(catalogue, changes).drop("released")
        folder.write_all(loans=merged, catalogue=updated_catalogue, actions=actions)

    return publish(spark, out, "merged_loans", write, root, ["loan_changes"])


def run_merge_loan_changes(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Upsert the loan change feed and return every loan with its merge action.

    Books that the feed shows as returned are released. Publishes `loans`, `catalogue` and
    `actions` as `out/merged_loans`.
    """
    output = publish_merged_loans(spark, root, out)
    report = output.read("loans").join(output.read("actions"), "loan_id", "left")
    return report.fillna({"action": "unchanged"})
