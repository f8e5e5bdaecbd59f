"""Daily history of outstanding and overdue loans."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from circulation.functions.lending import today, calculate_total_late_fee
from circulation.operators.rows import explode_cases
from circulation.policy import CLOSING_TIME
from circulation.sources.tables import load_table

_BACKLOG_METRICS = ("loans_out", "loans_overdue", "due_days")


def daily_backlog(loans: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute new, outstanding and overdue loans and accrued fees per day since the first loan.

    Rather than exploding each loan into one row per day, emit deltas on at most three days per
    loan and take a cumulative sum by date. Fees are derived from the overdue loan count and the
    sum of their due dates. The unpartitioned window processes only one row per day.
    """
    last_day = unix_date(today(as_of))
    day_window = Window.orderBy("day")
    running_totals = (
        _compute_backlog_deltas(loans)
        .filter(col("day") <= last_day)
        .groupBy("day")
        .agg(*[F.sum(name).alias(name) for name in ("loans_made", *_BACKLOG_METRICS)])
        .withColumns({name: F.sum(name).over(day_window) for name in _BACKLOG_METRICS})
        .withColumn("until", coalesce(lead("day").over(day_window) - 1, last_day))
    )
    report_day = col("each_day")
    return running_totals.withColumn(
        "each_day", explode(sequence("day", "until"))
    ).select(
        date_from_unix_date(report_day).alias("on_date"),
        when(report_day == col("day"), col("loans_made"))
        .otherwise(0)
        .alias("loans_made"),
        "loans_out",
        "loans_overdue",
        calculate_total_late_fee(
            col("loans_overdue") * report_day - col("due_days")
        ).alias("fees"),
    )


def _compute_backlog_deltas(loans: DataFrame) -> DataFrame:
    """Compute metric deltas for the days on which loans start, become overdue and are returned."""
    loan_counts = loans.groupBy(
        unix_date("loan_date").alias("start"),
        unix_date("loan_due_date").alias("due"),
        unix_date("loan_return_date").alias("end"),
    ).count()
    start = col("start")
    due = col("due")
    end = col("end")
    overdue_start = greatest(start, due + 1)
    becomes_outstanding = end.isNull() | (end > start)
    becomes_overdue = due.isNotNull() & (end.isNull() | (end > overdue_start))

    def build_deltas(day, made=0, out=0, overdue=0) -> dict:
        count = col("count")
        deltas = {"loans_made": made, "loans_out": out, "loans_overdue": overdue}
        deltas["due_days"] = zeroifnull(due) * overdue
        return {"day": day} | {name: count * delta for name, delta in deltas.items()}

    cases = [
        (lit(True), build_deltas(start, made=1, out=becomes_outstanding.cast("int"))),
        (becomes_overdue, build_deltas(overdue_start, overdue=1)),
        (end > start, build_deltas(end, out=-1, overdue=-becomes_overdue.cast("int"))),
    ]
    return explode_cases(loan_counts, [], cases)


def run_daily_backlog(
    spark: SparkSession, root: str, as_of: datetime = CLOSING_TIME
) -> DataFrame:
    """Reconstruct the daily history of outstanding loans, overdue loans and late fees."""
    return daily_backlog(load_table(spark, root, "loans"), as_of)
