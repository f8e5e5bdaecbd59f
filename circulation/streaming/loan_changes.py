"""Streaming jobs that consume the loan change feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, to_date

from circulation.functions.lending import (
    days_overdue,
    calculate_late_fee,
    is_book_out,
    is_open,
    is_overdue,
)
from circulation.operators.joins import skew_join
from circulation.operators.rows import latest_per_key, union_all, upsert
from circulation.plans.catalogue.status import release_returned_books
from circulation.schema import LOANS
from circulation.sources.scratch import materialise
from circulation.sources.tables import load_table, stream_table
from circulation.streaming.feed import StreamCycle
from circulation.streaming.parts import partition_by_id


def stream_book_releases(changes: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the loan changes that release a checked-out book.

    Each change is evaluated independently. `changes` may be a batch or streaming DataFrame.
    """
    checked_out_books = catalogue.filter(is_book_out()).select("item_id")
    returned = skew_join(changes.filter(~is_open()), checked_out_books, "item_id")
    return returned.select("loan_id", "item_id", "loan_return_date")


def apply_newer_changes(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into loans, using `last_seq` so late changes can't overwrite newer ones."""
    versions = changes.select(*LOANS.columns, col("seq").alias("last_seq"))
    incoming = materialise(latest_per_key(versions, "loan_id", "last_seq"))
    existing = loans.filter(isnotnull("last_seq")).join(
        incoming, "loan_id", "left_semi"
    )
    latest = latest_per_key(incoming.unionByName(existing), "loan_id", "last_seq")
    return loans.join(incoming, "loan_id", "left_anti").unionByName(latest)


def _upsert_loan_state(
    cycle: StreamCycle,
    table: str,
    stored_loans: DataFrame,
    changes: DataFrame,
    full_refresh: bool,
) -> None:
    """Maintain `table` as the stored loans upserted with each loan's latest streamed version."""
    initial = stored_loans.withColumn("last_seq", lit(None).cast("bigint"))
    if full_refresh and cycle.keeps(table):
        initial = upsert(
            initial, cycle.read(table).filter(isnotnull("last_seq")), "loan_id"
        )
    cycle.update(
        table,
        lambda loans: apply_newer_changes(loans, changes),
        partition_by_id("loan_id"),
        touching=changes,
        initial=initial,
        afresh=full_refresh,
    )


def run_stream_book_releases(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit the loan changes that release a book, and return all releases so far.

    Maintains `releases` and `catalogue` under `out/book_releases`. Each cycle evaluates changes
    against the stored catalogue as of its start, and applies only its own releases to the state
    table. If the stored catalogue has changed, the state table is rebuilt from it, so a book that
    was lent again stays checked out.
    """
    cycle = StreamCycle(spark, out, "book_releases")
    full_refresh = cycle.stored_changed(root, "catalogue")
    catalogue = load_table(spark, root, "catalogue")
    changes = stream_table(spark, root, "loan_changes", files_per_batch)
    releases = cycle.receive(stream_book_releases(changes, catalogue))
    cycle.append("releases", releases)
    cycle.update(
        "catalogue",
        lambda items: release_returned_books(items, releases).drop("released"),
        partition_by_id("item_id"),
        touching=releases,
        initial=catalogue,
        afresh=full_refresh,
    )
    cycle.commit()
    return cycle.read("releases")


def run_stream_loan_upserts(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert changes into the loans table, handling late and duplicate events, and return it.

    Maintains `loans` under `out/loan_upserts`. Loans with no change events mirror the stored table.
    """
    cycle = StreamCycle(spark, out, "loan_upserts")
    full_refresh = cycle.stored_changed(root, "loans")
    changes = cycle.receive(stream_table(spark, root, "loan_changes", files_per_batch))
    _upsert_loan_state(
        cycle, "loans", load_table(spark, root, "loans"), changes, full_refresh
    )
    cycle.commit()
    return cycle.read("loans")


def run_stream_overdue_alerts(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain an alert for every overdue loan, and return the active alerts.

    The current date is the latest event date seen in the stream. Maintains `alerts` and an
    `alert_events` log ('raised' or 'withdrawn') under `out/overdue_alerts`. The `watched` table
    tracks only loans that are open or appear in the stream, since no others can become overdue.
    """
    cycle = StreamCycle(spark, out, "overdue_alerts")
    full_refresh = cycle.stored_changed(root, "loans")
    previous_date = cycle.notes.get("today")
    changes = cycle.receive(stream_table(spark, root, "loan_changes", files_per_batch))
    open_loans = load_table(spark, root, "loans").filter(is_open())
    _upsert_loan_state(cycle, "watched", open_loans, changes, full_refresh)
    event_date = _advance_event_date(cycle, changes)
    partition_expr = partition_by_id("loan_id")
    # A new date changes every fee. Within a day, only partitions with a changed loan can differ.
    partitions = (
        None
        if full_refresh or event_date != previous_date
        else cycle.parts_of(changes, partition_expr)
    )
    as_of = lit(event_date).cast("date")
    active_alerts = (
        cycle.read("watched", partitions)
        .filter(is_overdue(as_of))
        .withColumn("overdue_fee", calculate_late_fee(days_overdue(as_of)))
        .select("loan_id", "member_id", "item_id", "loan_due_date", "overdue_fee")
    )
    previous_alerts = (
        cycle.read("alerts", partitions)
        if cycle.keeps("alerts")
        else active_alerts.limit(0)
    )
    cycle.replace("alerts", active_alerts, partition_expr, partitions)
    events = _build_alert_events(previous_alerts, cycle.read("alerts", partitions))
    cycle.append("alert_events", events.withColumn("on_date", as_of))
    cycle.commit()
    return cycle.read("alerts")


def _advance_event_date(cycle: StreamCycle, changes: DataFrame) -> str | None:
    latest_date: date | None = changes.agg(F.max(to_date("changed_at"))).first()[0]
    if latest_date:
        cycle.notes["today"] = max(
            latest_date.isoformat(), cycle.notes.get("today", "")
        )
    return cycle.notes.get("today")


def _build_alert_events(before: DataFrame, after: DataFrame) -> DataFrame:
    return union_all(
        alerts.join(excluded, "loan_id", "left_anti").select(
            "loan_id", "member_id", lit(event).alias("event")
        )
        for event, alerts, excluded in (
            ("raised", after, before),
            ("withdrawn", before, after),
        )
    )
