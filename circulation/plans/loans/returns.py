"""Apply return desk scans to loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, nvl2

from circulation.functions.lending import is_open
from circulation.operators.joins import skew_join
from circulation.operators.rows import latest_per_key
from circulation.plans.catalogue.status import (
    release_returned_books,
    status_after_return,
)
from circulation.schema import LOANS
from circulation.sources.folders import Folder
from circulation.sources.outputs import publish
from circulation.sources.scratch import materialise
from circulation.sources.tables import load_tables


def record_returns(
    loans: DataFrame, returns: DataFrame, on: str = "item_id"
) -> tuple[DataFrame, DataFrame]:
    """Set each loan's return date from the latest scan for join key `on`, even if the date is null.

    Joining on `item_id` updates every loan in the item's history; `loan_id` updates just one.
    Returns the updated table, and the matched loans with `previous_return_date` and `return_seq`.
    """
    updated = _apply_scans(loans, materialise(_get_latest_scans(returns, on)), on)
    return updated.select(LOANS.columns), _select_changed_loans(updated)


def _get_latest_scans(returns: DataFrame, on: str) -> DataFrame:
    scans = returns.select(on, col("seq").alias("return_seq"), "loan_return_date")
    return latest_per_key(scans.filter(isnotnull(on)), on, "return_seq")


def _apply_scans(loans: DataFrame, scans: DataFrame, on: str) -> DataFrame:
    """Return all loans with their scans applied. Unmatched loans have a null `return_seq`."""
    previous = loans.withColumnRenamed("loan_return_date", "previous_return_date")
    return_date = nvl2("return_seq", "loan_return_date", "previous_return_date")
    return skew_join(previous, scans, on, "left").withColumn(
        "loan_return_date", return_date
    )


def _select_changed_loans(updated: DataFrame) -> DataFrame:
    matched = updated.filter(isnotnull("return_seq"))
    return matched.select(*LOANS.columns, "previous_return_date", "return_seq")


def run_record_returns(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Record returns by item, release the returned books and report every loan's final state.

    A scan applies to all loans of its item, so the item's new status is computed up front and the
    loans are joined only once. The result, `outcomes`, is published as `out/returns` together
    with the derived `loans`, `changed_loans` and `catalogue`.
    """
    loans, returns, catalogue = load_tables(
        spark, root, "loans", "loan_returns", "catalogue"
    )

    def write(folder: Folder) -> None:
        scans = _get_latest_scans(returns, "item_id")
        status = status_after_return(returned=~is_open()).alias("current_status")
        items = materialise(
            catalogue.join(scans, "item_id", "full").select(*scans.columns, status)
        )
        updated = folder.write("outcomes", _apply_scans(loans, items, "item_id"))
        folder.write_all(
            loans=updated.select(LOANS.columns),
            changed_loans=_select_changed_loans(updated),
            catalogue=release_returned_books(
                catalogue, _select_changed_loans(updated)
            ).drop("released"),
        )

    output = publish(spark, out, "returns", write, root, ["loan_returns"], on="item_id")
    return output.read("outcomes").select(
        "loan_id",
        "item_id",
        "loan_return_date",
        isnotnull("return_seq").alias("changed"),
        "current_status",
    )


def run_record_returns_by_loan(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Record returns by loan, release the returned books and report the changed loans.

    Publishes `loans`, `catalogue` and `changed_loans` together as `out/returns`.
    """
    loans, returns, catalogue = load_tables(
        spark, root, "loans", "loan_returns", "catalogue"
    )

    def write(folder: Folder) -> None:
        updated_loans, changed = record_returns(loans, returns, "loan_id")
        updated_catalogue = release_returned_books(
            catalogue, folder.write("changed_loans", changed)
        )
        folder.write_all(
            loans=updated_loans, catalogue=updated_catalogue.drop("released")
        )

    output = publish(spark, out, "returns", write, root, ["loan_returns"], on="loan_id")
    return output.read("changed_loans")
