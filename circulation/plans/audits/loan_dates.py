"""Audits for loans that pass every declared constraint but have inconsistent dates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    struct,
    unix_date,
)

from circulation.functions.lending import days_between
from circulation.operators.joins import skew_join, tiled_join
from circulation.operators.rows import explode_cases
from circulation.sources.scratch import materialise
from circulation.sources.tables import load_table, load_tables

# Maps each conflict type to its two date columns, in expected chronological order.
EXPECTED_ORDER = {
    "due_before_loan": ("loan_date", "loan_due_date"),
    "return_before_loan": ("loan_date", "loan_return_date"),
    "before_joining": ("date_joined", "loan_date"),
    "after_leaving": ("loan_date", "date_left"),
    "before_added": ("date_added", "loan_date"),
    "after_removal": ("loan_date", "date_lost_or_removed"),
}

# Sentinel end day for open loans, later than any real date.
_OPEN_END_DAY = 2**31 - 1


def find_loan_date_conflicts(
    loans: DataFrame, members: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return one row per loan and out-of-order date pair, with the difference in days."""
    enriched_loans = skew_join(
        skew_join(loans, members, "member_id", "left"), catalogue, "item_id", "left"
    )
    cases = [
        (
            col(earlier) > col(later),
            {"conflict": name, "days_off": days_between(later, earlier)},
        )
        for name, (earlier, later) in EXPECTED_ORDER.items()
    ]
    return explode_cases(enriched_loans, ["loan_id"], cases)


def find_overlapping_loans(loans: DataFrame) -> DataFrame:
    """Return every pair of loans of the same item whose date intervals overlap.

    Intervals are half-open: the return date is excluded. Two loans overlap if and only if one
    starts within the other's interval, so those start days are computed first and used as a join
    key. The cost scales with the number of overlaps rather than quadratically with the number of
    loans per item.
    """
    intervals = loans.withColumns(
        {
            "start": unix_date("loan_date"),
            "end": coalesce(unix_date("loan_return_date"), lit(_OPEN_END_DAY)),
        }
    ).filter("start < end")
    active_days = F.filter(
        "clash_days", lambda day: (col("start") <= day) & (day < col("end"))
    )
    active_loans = materialise(
        skew_join(intervals, _find_overlap_days(intervals), "item_id").select(
            "item_id",
            explode(active_days).alias("day"),
            struct("start", "loan_id", "member_id", "loan_return_date").alias("loan"),
        )
    )
    starting_loans = active_loans.filter("loan.start = day").withColumnRenamed(
        "loan", "later"
    )
    pairs = tiled_join(active_loans, starting_loans, ["item_id", "day"]).filter(
        "loan < later"
    )
    return pairs.select(
        least("loan.loan_id", "later.loan_id").alias("first_loan_id"),
        greatest("loan.loan_id", "later.loan_id").alias("second_loan_id"),
        "item_id",
        date_from_unix_date("day").alias("overlap_from"),
        least("loan.loan_return_date", "later.loan_return_date").alias("overlap_until"),
        (col("loan.member_id") == col("later.member_id")).alias("same_member"),
    )


def _find_overlap_days(intervals: DataFrame) -> DataFrame:
    """Collect, per item, the days on which a loan starts while another is active or also starts.

    Loans are pre-aggregated to one row per item and start day, so the number of calendar days
    bounds the size of both the window partition and the collected array.
    """
    item_window = Window.partitionBy("item_id").orderBy("start")
    max_previous_end = F.max("end").over(
        item_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy("item_id", "start")
        .agg(count("*").alias("started"), F.max("end").alias("end"))
        .withColumn("out_until", max_previous_end)
        .filter("started > 1 OR out_until > start")
        .groupBy("item_id")
        .agg(collect_list("start").alias("clash_days"))
    )


def run_loan_date_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Find loans whose dates conflict with each other or with membership or catalogue dates."""
    return find_loan_date_conflicts(
        *load_tables(spark, root, "loans", "members", "catalogue")
    )


def run_overlapping_loans(spark: SparkSession, root: str) -> DataFrame:
    """Find overlapping loans of the same item."""
    return find_overlapping_loans(load_table(spark, root, "loans"))
