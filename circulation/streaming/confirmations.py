"""Check that each return desk scan is confirmed by a loan update shortly afterwards."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from circulation.operators.asof import next_event_join
from circulation.sources.tables import stream_table
from circulation.streaming.feed import StreamCycle
from circulation.streaming.parts import PartitionTimeRanges, partition_by_date

CONFIRMATION_WINDOW = timedelta(minutes=30)


def confirm_scans(scans: DataFrame, loan_updates: DataFrame) -> DataFrame:
    """Match each scan to its item's first loan update within `CONFIRMATION_WINDOW`, if any.

    Both inputs have the columns `(seq, item_id, at)`.
    """
    in_window = col("event.at") <= col("at") + lit(CONFIRMATION_WINDOW)
    return next_event_join(scans, loan_updates, "item_id", "at", "seq").select(
        "seq",
        "item_id",
        col("at").alias("scanned_at"),
        when(in_window, col("event.seq")).alias("change_seq"),
        when(in_window, col("event.at")).alias("changed_at"),
    )


def run_stream_return_confirmations(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match return scans to loan updates, and return every scan with its confirmation, if any.

    An unconfirmed scan is recomputed if its loan update arrives late. Maintains `scans` and
    `bookings` (the loan updates that record a return) under `out/return_confirmations`.
    """
    cycle = StreamCycle(spark, out, "return_confirmations")
    returns = stream_table(spark, root, "loan_returns", files_per_batch)
    changes = stream_table(spark, root, "loan_changes", files_per_batch)
    item_scans = returns.filter(isnotnull("item_id"))
    returned_loans = changes.filter(isnotnull("loan_return_date"))
    events = cycle.receive(
        item_scans.selectExpr(
            "true AS is_scan", "seq", "item_id", "scanned_at AS at"
        ).union(returned_loans.selectExpr("false", "seq", "item_id", "changed_at"))
    )
    new_events = cycle.unseen("seen", events, "is_scan", "seq")
    cycle.append("bookings", new_events.filter("NOT is_scan").drop("is_scan"))
    new_scans = new_events.filter("is_scan").drop("is_scan")
    partition_expr = partition_by_date("scanned_at")

    if cycle.keeps("scans"):
        # Only scans close in time to a new event can change, and only updates near them can match.
        time_ranges = PartitionTimeRanges(new_events, "at")
        is_affected = time_ranges.are_within(CONFIRMATION_WINDOW, "scanned_at")
        loan_updates = cycle.read("bookings").filter(
            time_ranges.are_within(2 * CONFIRMATION_WINDOW, "at")
        )
        affected_scans = (
            cycle.read("scans")
            .filter(is_affected)
            .select("seq", "item_id", "scanned_at")
        )
        cycle.revise(
            "scans",
            is_affected,
            confirm_scans(new_scans.union(affected_scans), loan_updates),
            partition_expr,
        )
    else:
        cycle.replace(
            "scans", confirm_scans(new_scans, cycle.read("bookings")), partition_expr
        )
    cycle.commit()
    return cycle.read("scans")
