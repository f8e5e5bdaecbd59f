"""Stock reports: item utilisation, lost items and stock check samples."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    date_sub,
    greatest,
    least,
    length,
    lit,
    lpad,
    row_number,
    sha2,
    split,
    struct,
    substring,
    zeroifnull,
)

from circulation.functions.lending import days_between, is_open, today
from circulation.functions.text import folded, is_one_of
from circulation.operators.joins import skew_join
from circulation.policy import AVAILABLE, CLOSING_TIME, LOST_OR_REMOVED
from circulation.sources.scratch import materialise
from circulation.sources.tables import load_table, load_tables

_DAYS_PER_WORD = 62
_BAND_DIGITS = 4


def compute_item_utilisation(
    catalogue: DataFrame,
    loans: DataFrame,
    as_of: datetime | None = None,
    days: int = 365,
) -> DataFrame:
    """Compute each item's days on loan and longest idle period over the last `days` days.

    A loan runs from its loan date (inclusive) to its return date (exclusive). Each loan is encoded
    as a bitmask with one bit per day, and the masks are aggregated per item with bitwise OR. This
    counts overlapping days once and, unlike merging intervals, needs no per-item sort.
    """
    period_start = date_sub(today(as_of), days - 1)
    loan_intervals = loans.select(
        "item_id",
        "loan_date",
        days_between(period_start, "loan_date").alias("start"),
        coalesce(days_between(period_start, "loan_return_date"), lit(days)).alias(
            "end"
        ),
    )
    word_ranges = {
        f"word_{offset}": (offset, min(_DAYS_PER_WORD, days - offset))
        for offset in range(0, days, _DAYS_PER_WORD)
    }
    usage = loan_intervals.groupBy("item_id").agg(
        *[
            bit_or(_coverage_bitmask(*word_range)).alias(name)
            for name, word_range in word_ranges.items()
        ],
        count_if(col("start").between(0, days - 1)).alias("loans_made"),
        F.max("loan_date").alias("last_loan_date"),
    )
    bit_strings = [
        lpad(F.bin(zeroifnull(name)), size, "0")
        for name, (_, size) in word_ranges.items()
    ]
    idle_runs = split(concat(*reversed(bit_strings)), "1+")
    return catalogue.join(usage, "item_id", "left").select(
        "item_id",
        sum(bit_count(zeroifnull(name)) for name in word_ranges).alias("days_out"),
        length(array_max(idle_runs)).alias("longest_idle"),
        zeroifnull("loans_made").alias("loans_made"),
        "last_loan_date",
    )


def _coverage_bitmask(offset: int, size: int) -> Column:
    """Build a bitmask of the days in [`start`, `end`) within the `size` days from `offset`."""

    def mask_before(day_column: str) -> Column:
        num_bits = least(greatest(col(day_column) - offset, lit(0)), lit(size))
        return call_function("shiftleft", lit(1).cast("bigint"), num_bits) - 1

    return mask_before("end").bitwiseAND(bitwise_not(mask_before("start")))


def find_lost_item_last_borrowers(
    catalogue: DataFrame, loans: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each lost or removed item's latest loan as of its loss date, and if it was still open.

    A missing loss date defaults to today.
    """
    loss_date = coalesce("date_lost_or_removed", today(as_of))
    lost_items = catalogue.filter(is_one_of("current_status", LOST_OR_REMOVED)).select(
        "item_id", "date_lost_or_removed"
    )
    was_on_loan = (is_open() | (col("loan_return_date") > loss_date)).alias("still_out")
    last_loans = (
        skew_join(loans, lost_items, "item_id")
        .filter(col("loan_date") <= loss_date)
        .groupBy("item_id")
        .agg(
            F.max(struct("loan_date", "loan_id", "member_id", was_on_loan)).alias(
                "last"
            )
        )
    )
    return lost_items.join(last_loans, "item_id", "left").select(
        *lost_items.columns,
        "last.loan_id",
        "last.member_id",
        "last.loan_date",
        "last.still_out",
    )


def sample_items_for_stock_check(
    catalogue: DataFrame, seed: str, one_in: int = 50
) -> DataFrame:
    """Deterministically sample 1 in `one_in` available items (rounded up), stratified by type.

    Selects the items with the lowest SHA-256 of `seed:item_id`, which an auditor can recompute
    independently. Items are first counted per hash-prefix bucket (`band`), so only the buckets
    that contribute to the sample are sorted, each in its own window partition.
    """
    available_items = (
        catalogue.filter(is_one_of("current_status", AVAILABLE))
        .select("item_id", folded("item_type").alias("item_type"))
        .withColumn("digest", sha2(concat_ws(":", lit(seed), "item_id"), 256))
        .withColumn("band", substring("digest", 1, _BAND_DIGITS))
    )
    stratum_window = Window.partitionBy("item_type")
    sample_size = ceil(col("stratum_size") / one_in)
    sampled_bands = (
        available_items.groupBy("item_type", "band")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn(
            "ahead", F.sum("count").over(stratum_window.orderBy("band")) - col("count")
        )
        .filter(col("ahead") < sample_size)
    )
    band_window = Window.partitionBy("item_type", "band").orderBy("digest")
    return (
        available_items.join(materialise(sampled_bands), ["item_type", "band"])
        .withColumn("draw_no", col("ahead") + row_number().over(band_window))
        .filter(col("draw_no") <= sample_size)
        .select("item_id", "item_type", "draw_no", "stratum_size")
    )


def run_item_utilisation(
    spark: SparkSession, root: str, as_of: datetime = CLOSING_TIME, days: int = 365
) -> DataFrame:
    """Measure how many of the last `days` days each item spent on loan."""
    return compute_item_utilisation(
        *load_tables(spark, root, "catalogue", "loans"), as_of, days
    )


def run_lost_item_last_borrower(
    spark: SparkSession, root: str, as_of: datetime = CLOSING_TIME
) -> DataFrame:
    """Find the last borrower of each lost or removed item."""
    return find_lost_item_last_borrowers(
        *load_tables(spark, root, "catalogue", "loans"), as_of
    )


def run_stock_check_sample(
    spark: SparkSession, root: str, as_of: datetime = CLOSING_TIME, one_in: int = 50
) -> DataFrame:
    """Sample available items for the daily stock check, using the date as the seed."""
    return sample_items_for_stock_check(
        load_table(spark, root, "catalogue"), f"{as_of:%Y-%m-%d}", one_in
    )
