"""Reports with one row per member."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, zeroifnull

from circulation.functions.credentials import to_hex
from circulation.functions.lending import (
    days_overdue,
    is_open,
    is_overdue,
    money_total,
    today,
    calculate_total_late_fee,
)
from circulation.policy import CLOSING_TIME
from circulation.sources.tables import load_table, load_tables

DEFAULT_JOINING_YEAR = 2020


def members_joined_by(members: DataFrame, year: int) -> DataFrame:
    """Return all columns for members who joined in or before `year`, with the hash hex-encoded.

    Filters on a date bound, which unlike `year(date_joined)` is pushed down to the Parquet scan.
    """
    matching_members = members.filter(col("date_joined") <= date(year, 12, 31))
    return matching_members.withColumn("password_hash", to_hex("password_hash"))


def members_without_loans(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Return contact details for members who have never borrowed anything."""
    borrowers = loans.select("member_id").distinct()
    return members.join(borrowers, "member_id", "left_anti").select(
        "member_id", "first_name", "middle_name", "last_name", "email", "telephone"
    )


def member_statements(
    members: DataFrame,
    loans: DataFrame,
    fines: DataFrame,
    repayments: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build one statement per member, aggregating before joining to avoid double counting."""
    as_of_date = today(as_of)
    loan_totals = loans.groupBy("member_id").agg(
        count("*").alias("loan_count"),
        count_if(is_open()).alias("open_loans"),
        count_if(is_overdue(as_of_date)).alias("overdue_loans"),
        F.sum(days_overdue(as_of_date)).alias("days_overdue"),
    )
    repayment_totals = repayments.groupBy("fine_id").agg(
        F.sum("amount_repaid").alias("repaid"),
        F.max("repayment_date").alias("last_repayment"),
    )
    fine_totals = (
        fines.join(repayment_totals, "fine_id", "left")
        .groupBy("member_id")
        .agg(
            F.sum("total_overdue_fine").alias("fines_total"),
            F.sum("fines_outstanding").alias("fines_outstanding"),
            F.sum("repaid").alias("repaid"),
            F.max("last_repayment").alias("last_repayment"),
        )
    )
    return (
        members.join(loan_totals, "member_id", "left")
        .join(fine_totals, "member_id", "left")
        .select(
            "member_id",
            isnotnull("date_left").alias("has_left"),
            *[
                zeroifnull(c).alias(c)
                for c in ("loan_count", "open_loans", "overdue_loans")
            ],
            calculate_total_late_fee(col("days_overdue")).alias("accrued_fees"),
            *[
                money_total(c).alias(c)
                for c in ("fines_total", "fines_outstanding", "repaid")
            ],
            "last_repayment",
        )
    )


def run_members_joined_by(
    spark: SparkSession, root: str, year: int = DEFAULT_JOINING_YEAR
) -> DataFrame:
    """List the members who joined in or before a year, including those who have left."""
    return members_joined_by(load_table(spark, root, "members"), year)


def run_members_without_loans(spark: SparkSession, root: str) -> DataFrame:
    """List the members who have never borrowed anything."""
    return members_without_loans(*load_tables(spark, root, "members", "loans"))


def run_member_statements(
    spark: SparkSession, root: str, as_of: datetime = CLOSING_TIME
) -> DataFrame:
    """Build one statement per member covering loans, accrued fees, fines and repayments."""
    tables = load_tables(spark, root, "members", "loans", "overdue_fines", "repayments")
    return member_statements(*tables, as_of)
