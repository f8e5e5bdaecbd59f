"""Reports on loan counts, due dates and overdue fees."""

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    lit,
    struct,
)

from circulation.functions.lending import (
    days_overdue,
    calculate_late_fee,
    is_open,
    is_overdue,
    today,
    calculate_total_late_fee,
)
from circulation.functions.rules import first_reason
from circulation.functions.text import folded, is_one_of
from circulation.operators.joins import skew_join
from circulation.policy import CLOSING_TIME, DAILY_FEE, DUE_SOON_DAYS, ON_LOAN, OVERDUE
from circulation.sources.tables import load_table, load_tables

# Ageing bands with their inclusive upper bounds in days overdue, plus the overflow band.
AGE_BANDS = {"1-7": 7, "8-30": 30, "31-90": 90, "91-365": 365}
OLDEST_BAND = "366+"

DEFAULT_LOAN_DATE = date(2023, 2, 24)


def overdue_fee(
    loans: DataFrame, as_of: datetime | None = None, rate: Decimal = DAILY_FEE
) -> DataFrame:
    """Add `overdue_fee`: `rate` per day that an open loan is past due, without a cap.

    All other loans get 0, including those returned late. The fee depends on `as_of`, which
    defaults to the current local time, so it is computed at read time and never stored.
    """
    return loans.withColumn(
        "overdue_fee", calculate_late_fee(days_overdue(today(as_of)), rate)
    )


def loans_due(
    loans: DataFrame,
    catalogue: DataFrame,
    as_of: datetime | None = None,
    days: int = DUE_SOON_DAYS,
    statuses: Sequence[str] = (OVERDUE,),
) -> DataFrame:
    """Return loans due in the past or within `days` whose item status is in `statuses`.

    Filters on item status rather than return date, so past loans of a matching item are also
    included. Use `due_reminders` for loans that members have yet to return.
    """
    due = loans.filter(col("loan_due_date") <= date_add(today(as_of), days))
    items = catalogue.filter(is_one_of("current_status", *statuses))
    return skew_join(due, items, "item_id").select(
        "loan_id", "item_id", "item_title", "loan_due_date"
    )


def total_loans(loans: DataFrame, on_date: date | None) -> DataFrame:
    """Return one row with the number of loans made on `on_date`, or 0 if it is None."""
    loans_on_date = loans.filter(col("loan_date") == lit(on_date))
    return loans_on_date.agg(count("*").alias("no_of_loans"))


def due_reminders(
    loans: DataFrame,
    catalogue: DataFrame,
    members: DataFrame,
    as_of: datetime | None = None,
    days: int = DUE_SOON_DAYS,
) -> DataFrame:
    """Build one reminder per member with open loans due within `days`, naming the earliest due."""
    as_of_date = today(as_of)
    due = loans.filter(
        is_open() & col("loan_due_date").between(as_of_date, date_add(as_of_date, days))
    )
    items_on_loan = catalogue.filter(is_one_of("current_status", ON_LOAN, OVERDUE))
    earliest_due = F.min(struct("loan_due_date", "loan_id", "item_title"))
    return (
        skew_join(due, items_on_loan, "item_id")
        .groupBy("member_id")
        .agg(count("*").alias("due_loans"), earliest_due.alias("first"))
        .join(members, "member_id")
        .select(
            "member_id",
            "email",
            "telephone",
            "due_loans",
            col("first.loan_due_date").alias("first_due_date"),
            col("first.item_title").alias("first_title"),
        )
    )


def overdue_ageing(
    loans: DataFrame, catalogue: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Aggregate overdue loan counts, distinct borrowers and fees by item type and age band."""
    as_of_date = today(as_of)
    overdue = loans.filter(is_overdue(as_of_date)).withColumn(
        "age", days_overdue(as_of_date)
    )
    band = first_reason(
        {name: col("age") <= max_days for name, max_days in AGE_BANDS.items()}
    )
    return (
        skew_join(overdue, catalogue, "item_id", "left")
        .groupBy(
            coalesce(folded("item_type"), lit("UNKNOWN")).alias("item_type"),
            coalesce(band, lit(OLDEST_BAND)).alias("age_band"),
        )
        .agg(
            count("*").alias("loan_count"),
            count_distinct("member_id").alias("member_count"),
            calculate_total_late_fee(F.sum("age")).alias("fees"),
        )
    )


def run_overdue_fee(
    spark: SparkSession, root: str, as_of: datetime = CLOSING_TIME
) -> DataFrame:
    """Read every loan with its accrued late fee."""
    return overdue_fee(load_table(spark, root, "loans"), as_of)


def run_loans_due(
    spark: SparkSession,
    root: str,
    as_of: datetime = CLOSING_TIME,
    days: int = DUE_SOON_DAYS,
    statuses: Sequence[str] = (OVERDUE,),
) -> DataFrame:
    """List loans of overdue items that are past due or due soon."""
    return loans_due(
        *load_tables(spark, root, "loans", "catalogue"), as_of, days, statuses
    )


def run_total_loans(
    spark: SparkSession, root: str, on_date: date = DEFAULT_LOAN_DATE
) -> DataFrame:
    """Count the loans made on a date."""
    return total_loans(load_table(spark, root, "loans"), on_date)


def run_due_reminders(
    spark: SparkSession,
    root: str,
    as_of: datetime = CLOSING_TIME,
    days: int = DUE_SOON_DAYS,
) -> DataFrame:
    """Prepare one reminder per member for loans that are due soon."""
    return due_reminders(
        *load_tables(spark, root, "loans", "catalogue", "members"), as_of, days
    )


def run_overdue_ageing(
    spark: SparkSession, root: str, as_of: datetime = CLOSING_TIME
) -> DataFrame:
    """Break down overdue loans and their fees by item type and age."""
    return overdue_ageing(*load_tables(spark, root, "loans", "catalogue"), as_of)
