"""Detect anomalous account activity for staff review."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
    year,
    zeroifnull,
)

from circulation.functions.lending import days_between, today
from circulation.operators.joins import skew_join
from circulation.operators.rows import union_all
from circulation.plans.catalogue.stock import find_lost_item_last_borrowers
from circulation.policy import CLOSING_TIME
from circulation.sources.scratch import materialise
from circulation.sources.tables import Tables, load_stored_tables

SIGNALS = ("loans", "lost_items", "payments", "refunds")

_PAST_PERIODS = 8
_YEARS_PER_AGE_GROUP = 10


def flag_unusual_accounts(
    tables: Tables,
    as_of: datetime | None = None,
    days: int = 90,
    min_score: float = 3.0,
) -> DataFrame:
    """Return one row per member and signal with an anomalous count in the last `days` days.

    `own_score` compares the `recent` count with the `expected` count from the member's history,
    and `peer_score` compares it with the member's age group. Both are in standard deviations and
    must reach `min_score`. The count must also be at least twice the expected count, because
    seasonality alone can shift a high-volume account by many standard deviations.
    """
    counts = materialise(_count_signals(tables, today(as_of), days))
    peer_stats = counts.groupBy("signal", "age_group").agg(
        percentile_approx("recent", [0.5, 0.975]).alias("quantiles"),
        percentile_approx(try_divide("past", "periods"), 0.5).alias("usual_rate"),
    )
    # Unlike variance, quantiles are robust to a single extreme account in the group.
    median = col("quantiles")[0]
    upper_quantile = col("quantiles")[1]
    peer_score = (col("recent") - median) / greatest(
        (upper_quantile - median) / 2, lit(0.5)
    )
    # Smooth short histories by adding one period at the peer group's median rate.
    expected = (col("past") + zeroifnull("usual_rate")) / (col("periods") + 1)
    # Twice the square root of a Poisson count has a standard deviation of about 1.
    own_score = 2 * (sqrt("recent") - sqrt(expected))
    return (
        skew_join(counts, peer_stats, ["signal", "age_group"])
        .select(
            "member_id",
            "signal",
            "recent",
            expected.alias("expected"),
            median.alias("peer_median"),
            own_score.alias("own_score"),
            peer_score.alias("peer_score"),
        )
        .filter(least("own_score", "peer_score") >= min_score)
        .filter("recent >= 2 * expected")
    )


def _count_signals(tables: Tables, as_of_date: Column, days: int) -> DataFrame:
    """Count `recent` and `past` events per member and signal, with the number of past `periods`."""
    age = days_between("day", as_of_date)
    is_recent = age.between(0, days - 1)
    is_past = age.between(days, days * (_PAST_PERIODS + 1) - 1)
    agg_exprs = [
        struct(
            count_if((col("signal") == signal) & is_recent).alias("recent"),
            count_if((col("signal") == signal) & is_past).alias("past"),
        ).alias(signal)
        for signal in SIGNALS
    ]
    signal_structs = [
        struct(
            lit(signal).alias("signal"),
            *[
                zeroifnull(f"{signal}.{field}").alias(field)
                for field in ("recent", "past")
            ],
        )
        for signal in SIGNALS
    ]
    history_periods = days_between("date_joined", as_of_date) / days - 1
    return (
        tables["members"]
        .join(
            _build_signal_events(tables).groupBy("member_id").agg(*agg_exprs),
            "member_id",
            "left",
        )
        .select(
            "member_id",
            floor(year("dob") / _YEARS_PER_AGE_GROUP).alias("age_group"),
            least(greatest(history_periods, lit(0)), lit(_PAST_PERIODS)).alias(
                "periods"
            ),
            inline(array(*signal_structs)),
        )
    )


def _build_signal_events(tables: Tables) -> DataFrame:
    """Union loan, lost item, payment and refund events into `(member_id, day, signal)` rows."""
    lost_items = find_lost_item_last_borrowers(
        tables["catalogue"], tables["loans"]
    ).filter("still_out")
    payments = skew_join(tables["repayments"], tables["overdue_fines"], "fine_id")
    payment_type = when(col("amount_repaid") < 0, "refunds").otherwise("payments")
    sources = (
        (tables["loans"], "loan_date", lit("loans")),
        (lost_items, "date_lost_or_removed", lit("lost_items")),
        (payments, "repayment_date", payment_type),
    )
    return union_all(
        df.select("member_id", to_date(date_col).alias("day"), signal.alias("signal"))
        for df, date_col, signal in sources
    )


def run_flag_unusual_accounts(
    spark: SparkSession,
    root: str,
    as_of: datetime = CLOSING_TIME,
    days: int = 90,
    min_score: float = 3.0,
) -> DataFrame:
    """Flag accounts with a spike in loans, lost items, payments or refunds for staff review."""
    return flag_unusual_accounts(
        load_stored_tables(spark, root), as_of, days, min_score
    )
