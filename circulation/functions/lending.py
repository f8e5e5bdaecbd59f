"""Expressions for as-of dates, loan status and late fees. These expect the stored column names."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, lit, localtimestamp, when

from circulation.functions.text import is_one_of
from circulation.policy import BOOK, DAILY_FEE, ON_LOAN, OVERDUE
from circulation.schema import MONEY_TOTAL, TIME


def as_of_timestamp(as_of: date | None = None) -> Column:
    """Return `as_of` as a timestamp without time zone, defaulting to the current local time."""
    return localtimestamp() if as_of is None else lit(as_of.isoformat()).cast(TIME)


def today(as_of: date | None = None) -> Column:
    return as_of_timestamp(as_of).cast("date")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of calendar days from `start` to `end`, ignoring time of day."""
    return datediff(end, start)


def is_open() -> Column:
    return col("loan_return_date").isNull()


def is_overdue(as_of_date: Column) -> Column:
    """Check whether a loan is open and past its due date on `as_of_date`."""
    return is_open() & (col("loan_due_date") < as_of_date)


def returned_late() -> Column:
    """Check whether a loan was returned after its due date; null if either date is null."""
    return col("loan_return_date") > col("loan_due_date")


def days_overdue(as_of_date: Column) -> Column:
    """Return the number of days a loan is overdue on `as_of_date`, or 0 if it is not overdue."""
    return when(
        is_overdue(as_of_date), days_between("loan_due_date", as_of_date)
    ).otherwise(0)


def calculate_late_fee(days: Column, rate: Decimal = DAILY_FEE) -> Column:
    """Calculate the exact fee for a loan that is `days` late, at the decimal scale of `rate`."""
    scale = _decimal_scale(rate)
    return (days * lit(rate)).cast(f"decimal({11 + scale},{scale})")


def calculate_total_late_fee(total_days: Column, rate: Decimal = DAILY_FEE) -> Column:
    """Calculate the exact fee for late days summed across loans, treating null as 0.

    Summing integer days and multiplying once is much cheaper than summing decimals.
    """
    return (coalesce(total_days, lit(0)) * lit(rate)).cast(
        f"decimal(38,{_decimal_scale(rate)})"
    )


def money_total(amount: Column | str) -> Column:
    """Cast a monetary total to the type used in reports, treating null as 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def is_book_out() -> Column:
    """Check whether an item is an on-loan or overdue book, which becomes available on return."""
    return is_one_of("item_type", BOOK) & is_one_of("current_status", ON_LOAN, OVERDUE)


def _decimal_scale(rate: Decimal) -> int:
    return max(-rate.as_tuple().exponent, 0)
