"""Streaming jobs over title searches. Redelivered searches are deduplicated, however late."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    to_date,
    window,
)

from circulation.functions.text import normalise_search_term
from circulation.operators.rows import top_n_per_group
from circulation.sources.tables import stream_table
from circulation.streaming.feed import StreamCycle
from circulation.streaming.parts import PartitionTimeRanges, partition_by_date

SESSION_GAP = timedelta(minutes=30)
WINDOW_DAYS = 7
TOP_TERMS_PER_WINDOW = 10


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge a member's sessions that are at most `SESSION_GAP` apart; a single search is a session.

    Sessions that start in the same tumbling window of that length always merge. Pre-aggregating
    them leaves at most one row per window, which bounds skew from even the busiest account.
    """
    gap = lit(SESSION_GAP)
    latest_search = F.max(struct("session_end", "last_seq", "last_term"))
    session_aggs = [
        F.min("session_start").alias("session_start"),
        F.sum("searches").alias("searches"),
        *[
            latest_search[column].alias(column)
            for column in ("session_end", "last_seq", "last_term")
        ],
    ]
    tumbling_window = window("session_start", f"{SESSION_GAP.seconds} seconds")
    member_window = Window.partitionBy("member_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy("member_id", tumbling_window)
        .agg(*session_aggs)
        .withColumn("after_break", col("session_start") > max_previous_end + gap)
        .withColumn("session_no", count_if("after_break").over(member_window))
        .groupBy("member_id", "session_no")
        .agg(*session_aggs)
        .drop("session_no")
    )


def rank_terms(daily_counts: DataFrame) -> DataFrame:
    """Rank the top search terms from daily counts, for the sliding window starting on each day."""
    window_starts = sequence(date_sub("day", WINDOW_DAYS - 1), col("day"))
    totals = (
        daily_counts.withColumn("week_start", explode(window_starts))
        .groupBy("week_start", "term")
        .agg(F.sum("searches").alias("searches"))
    )
    ranked = top_n_per_group(
        totals, ["week_start"], [desc("searches"), "term"], TOP_TERMS_PER_WINDOW
    )
    return ranked.select("week_start", "place", "term", "searches")


def run_stream_search_sessions(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionise each member's searches and return all sessions, both open and closed.

    A late search may merge two sessions. Persists `sessions` under `out/search_sessions`.
    """
    cycle = StreamCycle(spark, out, "search_sessions")
    searches = stream_table(spark, root, "title_searches", files_per_batch)
    batch = cycle.receive(searches.filter(isnotnull("member_id")))
    new_sessions = cycle.unseen("seen", batch, "seq").selectExpr(
        "member_id",
        "searched_at AS session_start",
        "1L AS searches",
        "searched_at AS session_end",
        "seq AS last_seq",
        "search_term AS last_term",
    )
    partition_key = partition_by_date("session_start")
    if cycle.keeps("sessions"):
        time_ranges = PartitionTimeRanges(new_sessions, "session_start")
        is_affected = time_ranges.are_within(
            SESSION_GAP, "session_start", "session_end"
        )
        affected_sessions = cycle.read("sessions").filter(is_affected)
        cycle.revise(
            "sessions",
            is_affected,
            merge_sessions(affected_sessions.unionByName(new_sessions)),
            partition_key,
        )
    else:
        cycle.replace("sessions", merge_sessions(new_sessions), partition_key)
    cycle.commit()
    return cycle.read("sessions").select(
        "member_id", "session_start", "session_end", "searches", "last_term"
    )


def run_stream_popular_searches(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the top ten search terms over a sliding one-week window and return all rankings.

    Persists `daily_counts` and `rankings` under `out/popular_searches`.
    """
    cycle = StreamCycle(spark, out, "popular_searches")
    batch = cycle.receive(
        stream_table(spark, root, "title_searches", files_per_batch)
        .withColumns(
            {
                "day": to_date("searched_at"),
                "term": normalise_search_term("search_term"),
            }
        )
        .filter(isnotnull("term"))
        .select("seq", "day", "term")
    )
    new_searches = cycle.unseen("seen", batch, "seq").selectExpr(
        "day", "term", "1L AS searches"
    )

    def add_new_searches(counts: DataFrame) -> DataFrame:
        combined = counts.unionByName(new_searches)
        return combined.groupBy("day", "term").agg(F.sum("searches").alias("searches"))

    cycle.update(
        "daily_counts",
        add_new_searches,
        partition_by_date("day"),
        new_searches,
        new_searches.limit(0),
    )
    partition_key = partition_by_date("week_start")
    if cycle.keeps("rankings"):
        time_ranges = PartitionTimeRanges(new_searches, "day")
        window_duration = timedelta(days=WINDOW_DAYS)
        is_affected = time_ranges.are_within(window_duration, "week_start")
        counts = cycle.read("daily_counts").filter(
            time_ranges.are_within(2 * window_duration, "day")
        )
        cycle.revise(
            "rankings",
            is_affected,
            rank_terms(counts).filter(is_affected),
            partition_key,
        )
    else:
        cycle.replace("rankings", rank_terms(cycle.read("daily_counts")), partition_key)
    cycle.commit()
    return cycle.read("rankings")
