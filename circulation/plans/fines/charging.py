"""Jobs that update fines by charging accrued fees and posting repayments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, when, zeroifnull

from circulation.functions.lending import (
    days_overdue,
    is_overdue,
    today,
    calculate_total_late_fee,
)
from circulation.functions.rules import is_in_money_range
from circulation.operators.joins import skew_join
from circulation.operators.numbering import assign_ids, next_id
from circulation.operators.rows import latest_per_key, upsert
from circulation.policy import CLOSING_TIME
from circulation.schema import MONEY_RANGES, OVERDUE_FINES, SMALL_MONEY
from circulation.sources.folders import Folder
from circulation.sources.outputs import publish
from circulation.sources.scratch import materialise
from circulation.sources.tables import load_tables

# Precision is high enough for any sum, but low enough that arithmetic preserves the scale of 4.
_WIDE_DECIMAL = "decimal(34,4)"


def accrue_fines(
    loans: DataFrame,
    members: DataFrame,
    fines: DataFrame,
    as_of: datetime | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Charge members the fees accrued on their overdue loans.

    A member's latest unsettled fine is 'raised' to the accrued fee, or 'kept' if it already covers
    it. If there is none, a fine is 'inserted'. A charge that would overflow the money type is
    'rejected'. Charging is idempotent because the fine is set to the fee, not incremented by it.
    Returns the updated fines, and each member's `action` with the resulting fine.
    """
    as_of_date = today(as_of)
    accrued_fees = (
        loans.filter(is_overdue(as_of_date))
        .groupBy("member_id")
        .agg(
            calculate_total_late_fee(F.sum(days_overdue(as_of_date))).alias(
                "accrued_fee"
            )
        )
        .join(members.select("member_id"), "member_id")
    )
    latest_unpaid_fines = latest_per_key(
        fines.filter("fines_outstanding > 0"), "member_id", "fine_id"
    )
    charges = materialise(
        _compute_charges(accrued_fees.join(latest_unpaid_fines, "member_id", "left"))
    )
    is_new = col("action") == "inserted"
    new_fines = assign_ids(
        charges.filter(is_new), ["member_id"], "fine_id", next_id(fines, "fine_id")
    )
    charges = charges.filter(~is_new).unionByName(new_fines)
    changed_fines = charges.filter(col("action").isin("inserted", "raised"))
    return upsert(fines, changed_fines, "fine_id"), charges.drop("fines_paid")


def _compute_charges(accrued_fees: DataFrame) -> DataFrame:
    old_total = zeroifnull("total_overdue_fine")
    increase = greatest(col("accrued_fee").cast(_WIDE_DECIMAL) - old_total, lit(0))
    total = old_total + increase
    outstanding = zeroifnull("fines_outstanding") + increase
    overflows = (increase > 0) & (
        greatest(total, outstanding) > MONEY_RANGES[SMALL_MONEY][1]
    )
    action = (
        when(overflows, "rejected")
        .when(isnull("fine_id"), "inserted")
        .when(increase > 0, "raised")
        .otherwise("kept")
    )
    amounts = {
        "total_overdue_fine": total,
        "fines_paid": zeroifnull("fines_paid"),
        "fines_outstanding": outstanding,
    }
    return accrued_fees.select(
        "member_id",
        "accrued_fee",
        action.alias("action"),
        when(~overflows, col("fine_id")).alias("fine_id"),
        *[
            when(~overflows, amount).cast(SMALL_MONEY).alias(name)
            for name, amount in amounts.items()
        ],
    )


def post_repayments(fines: DataFrame, repayments: DataFrame) -> DataFrame:
    """Recompute each fine's paid and outstanding amounts from the sum of its repayments.

    Adds `outcome`: 'updated', 'unchanged', or 'rejected' if a new amount is out of range, in
    which case the existing amounts are preserved.
    """
    repayment_totals = repayments.groupBy("fine_id").agg(
        F.sum("amount_repaid").alias("repaid")
    )
    paid = zeroifnull("repaid")
    outstanding = col("total_overdue_fine") - paid
    is_in_range = is_in_money_range(paid, SMALL_MONEY) & is_in_money_range(
        outstanding, SMALL_MONEY
    )
    has_changed = (paid != col("fines_paid")) | (
        outstanding != col("fines_outstanding")
    )
    posted_amounts = {
        name: when(is_in_range, amount).otherwise(col(name)).cast(SMALL_MONEY)
        for name, amount in (("fines_paid", paid), ("fines_outstanding", outstanding))
    }
    outcome = (
        when(~is_in_range, "rejected")
        .when(has_changed, "updated")
        .otherwise("unchanged")
    )
    return (
        fines.join(repayment_totals, "fine_id", "left")
        .withColumns(posted_amounts | {"outcome": outcome})
        .select(*OVERDUE_FINES.columns, "outcome")
    )


def publish_accrued_fines(
    spark: SparkSession, root: str, out: str | None, as_of: datetime
) -> Folder:
    """Publish `overdue_fines`, `charges` and a `quarantine` of rejects to `out/accrued_fines`."""
    tables = load_tables(spark, root, "loans", "members", "overdue_fines")

    def write_outputs(folder: Folder) -> None:
        fines, charges = accrue_fines(*tables, as_of)
        rejected_charges = charges.filter("action = 'rejected'")
        folder.write_all(
            overdue_fines=fines, charges=charges, quarantine=rejected_charges
        )

    return publish(spark, out, "accrued_fines", write_outputs, root, as_of=as_of)


def publish_posted_repayments(
    spark: SparkSession, root: str, out: str | None
) -> Folder:
    """Publish `overdue_fines`, `outcomes` and `quarantine` to `out/posted_repayments`."""
    fines, repayments = load_tables(spark, root, "overdue_fines", "repayments")

    def write_outputs(folder: Folder) -> None:
        posted_fines = post_repayments(fines, repayments)
        outcomes = folder.write(
            "outcomes", posted_fines.filter("outcome != 'unchanged'")
        )
        unmatched_repayments = skew_join(
            repayments, fines, "fine_id", "left_anti"
        ).select(repayments.columns)
        folder.write_all(
            overdue_fines=upsert(fines, outcomes, "fine_id"),
            quarantine=unmatched_repayments,
        )

    return publish(spark, out, "posted_repayments", write_outputs, root)


def run_accrue_fines(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    as_of: datetime = CLOSING_TIME,
) -> DataFrame:
    """Convert accrued late fees into fines and return each member's charge.

    Publishes `overdue_fines`, `charges` and `quarantine` to `out/accrued_fines`.
    """
    return publish_accrued_fines(spark, root, out, as_of).read("charges")


def run_post_repayments(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Post repayments to their fines and return every fine with its outcome.

    Publishes `overdue_fines`, `outcomes` (updated or rejected fines) and `quarantine` (repayments
    with no matching fine) to `out/posted_repayments`.
    """
    output_folder = publish_posted_repayments(spark, root, out)
    outcomes = output_folder.read("outcomes").select("fine_id", "outcome")
    report = output_folder.read("overdue_fines").join(outcomes, "fine_id", "left")
    return report.fillna({"outcome": "unchanged"})
