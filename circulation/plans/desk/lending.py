"""Desk queries that list and count loans."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_add, lit, when

from circulation.functions.lending import (
    as_of_timestamp,
    days_between,
    days_overdue,
    calculate_late_fee,
    is_open,
    is_overdue,
    returned_late,
    today,
)
from circulation.operators.joins import skew_join
from circulation.operators.rows import union_all
from circulation.policy import CLOSING_TIME
from circulation.sources.tables import load_stored_tables, load_table, load_tables

_OUTPUT_COLUMNS = ("loan_id", "member_id", "item_id", "loan_due_date")


def run_open_loans(spark: SparkSession, root: str) -> DataFrame:
    """List loans that have not been returned."""
    return load_table(spark, root, "loans").filter(is_open()).select(*_OUTPUT_COLUMNS)


def run_loans_falling_due(
    spark: SparkSession, root: str, as_of: datetime = CLOSING_TIME, days: int = 14
) -> DataFrame:
    """List open loans due in the next `days` days, excluding today."""
    due_date = col("loan_due_date")
    as_of_date = today(as_of)
    is_due_soon = (
        is_open() & (due_date > as_of_date) & (due_date <= date_add(as_of_date, days))
    )
    return load_table(spark, root, "loans").filter(is_due_soon).select(*_OUTPUT_COLUMNS)


def run_overdue_notices(
    spark: SparkSession, root: str, as_of: datetime = CLOSING_TIME
) -> DataFrame:
    """List overdue loans with their days overdue and the notice's issue timestamp."""
    as_of_date = today(as_of)
    return (
        load_table(spark, root, "loans")
        .filter(is_overdue(as_of_date))
        .select(
            *_OUTPUT_COLUMNS,
            days_overdue(as_of_date).alias("days_overdue"),
            as_of_timestamp(as_of).alias("issued_at")
        )
    )


def run_loan_states(
    spark: SparkSession, root: str, as_of: datetime = CLOSING_TIME
) -> DataFrame:
    """Classify each loan as 'overdue', 'out', 'returned late' or 'returned'."""
    state = (
        when(is_overdue(today(as_of)), "overdue")
        .when(is_open(), "out")
        .when(returned_late(), "returned late")
        .otherwise("returned")
    )
    return load_table(spark, root, "loans").select("loan_id", state.alias("state"))


def run_loan_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Return each loan's allowed and actual duration in days."""
    return load_table(spark, root, "loans").select(
        "loan_id",
        days_between("loan_date", "loan_due_date").alias("days_allowed"),
        days_between("loan_date", "loan_return_date").alias("days_taken"),
    )


def run_late_return_fees(spark: SparkSession, root: str) -> DataFrame:
    """Calculate the fee accrued by each late loan as of its return date."""
    days_late = days_between("loan_due_date", "loan_return_date")
    late_loans = load_table(spark, root, "loans").filter(returned_late())
    return late_loans.select(
        "loan_id",
        "member_id",
        days_late.alias("days_late"),
        calculate_late_fee(days_late).alias("fee"),
    )


def run_loans_with_titles(spark: SparkSession, root: str) -> DataFrame:
    """List loans with their item titles, excluding loans with no matching catalogue item."""
    loans, catalogue = load_tables(spark, root, "loans", "catalogue")
    return skew_join(loans, catalogue, "item_id").select(*_OUTPUT_COLUMNS, "item_title")


def run_borrower_shares(spark: SparkSession, root: str) -> DataFrame:
    """Return each borrower's loan count and share of all loans."""
    loans = load_table(spark, root, "loans")
    share = col("loan_count") / loans.agg(count("*")).scalar()
    loan_counts = loans.groupBy("member_id").agg(count("*").alias("loan_count"))
    return loan_counts.withColumn("share", share)


def run_borrowers(spark: SparkSession, root: str) -> DataFrame:
    """List the distinct ids of members with at least one loan."""
    return load_table(spark, root, "loans").select("member_id").distinct()


def run_table_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Count the rows of each stored table."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in load_stored_tables(spark, root).items()
    )
