"""Partitioning of state tables, and the time ranges affected by a cycle's new rows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    floor,
    lit,
    pmod,
    to_date,
    unix_date,
)

from circulation.schema import TIME

DAYS_PER_PARTITION = 16
IDS_PER_BLOCK = 2**18
MAX_ID_PARTITIONS = 4096


def partition_by_date(day: Column | str) -> Column:
    """Return a partition key grouping consecutive days. The date range bounds the partition count."""
    return floor(unix_date(to_date(day)) / DAYS_PER_PARTITION)


def partition_by_id(key: str) -> Column:
    """Map id blocks to at most `MAX_ID_PARTITIONS` partitions, so recent rows land in only a few."""
    return pmod(floor(col(key) / IDS_PER_BLOCK), lit(MAX_ID_PARTITIONS))


class PartitionTimeRanges:
    """The min/max time range of the given rows within each date partition.

    A very late row gets its own short range, so the period in between is not reprocessed.
    """

    def __init__(self, rows: DataFrame, time_col: str):
        bounds = rows.groupBy(partition_by_date(time_col)).agg(
            array(F.min(time_col), F.max(time_col)).alias("ends")
        )
        sorted_bounds = sorted(
            row[0] for row in bounds.select(col("ends").cast("array<string>")).collect()
        )
        self._ends = [
            [lit(bound).cast(TIME) for bound in pair] for pair in sorted_bounds
        ]

    def are_within(
        self, margin: timedelta, start: str, end: str | None = None
    ) -> Column:
        """Check whether `start`, or the interval from it to `end`, is within `margin` of any range."""

        def overlaps(range_start: Column, range_end: Column) -> Column:
            earliest = range_start - lit(margin)
            latest = range_end + lit(margin)
            return (col(end or start) >= earliest) & (col(start) <= latest)

        if not self._ends:
            return lit(False)
        ranges = array(*[array(*pair) for pair in self._ends])
        # The first predicate is implied by the second, but only it is pushed down to the Parquet scan.
        in_overall_range = overlaps(self._ends[0][0], self._ends[-1][1])
        return in_overall_range & exists(
            ranges, lambda pair: overlaps(pair[0], pair[1])
        )
