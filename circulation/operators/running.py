"""Running totals and forward fills for groups too large for one task.

A window partitioned by key sends all rows of that key to one task. This module instead
range-partitions rows evenly by `(keys, order)`, so a hot key spans many partitions. Each partition
is aggregated independently, then combined with an offset from the preceding partitions.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    last,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from circulation.sources.scratch import materialise


class RunningAggregate(NamedTuple):
    """A value to accumulate, and how to combine a partition-local result with its offset."""

    value: Column | str
    accumulate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    includes_row: bool = True


def _null_safe_add(local: Column, carried: Column) -> Column:
    return coalesce(local + carried, local, carried)


def _last_non_null(value: Column | str) -> Column:
    return last(value, ignorenulls=True)


def total(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the cumulative sum, including the current row."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def position() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within each group."""
    return total(lit(1))


def last_value(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the last non-null value up to and including the current row."""
    return RunningAggregate(value, _last_non_null, coalesce)


def previous_value(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the last non-null value before the current row."""
    return RunningAggregate(value, _last_non_null, coalesce, includes_row=False)


def with_running_aggregates(
    rows: DataFrame, keys: list[str], order: list[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per aggregate, accumulated within `keys` in ascending `order`.

    Keys must not be null, and `order` must be unique within each key. Partition-local results are
    materialised once, so the output survives executor loss and is cheap to reuse.
    """
    local_window = Window.partitionBy("_slice", *keys).orderBy(order)

    def aggregate_locally(agg: RunningAggregate, includes_row: bool) -> Column:
        frame = local_window.rowsBetween(
            Window.unboundedPreceding, 0 if includes_row else -1
        )
        return agg.accumulate(agg.value).over(frame)

    local_results = materialise(
        rows.repartitionByRange(*keys, *order)
        .withColumn("_slice", spark_partition_id())
        .withColumns(
            {
                f"_through_{name}": aggregate_locally(agg, True)
                for name, agg in aggregates.items()
            }
            | {
                name: aggregate_locally(agg, False)
                for name, agg in aggregates.items()
                if not agg.includes_row
            }
        )
    )
    combined = {
        name: agg.combine(
            col(f"_through_{name}" if agg.includes_row else name),
            col(f"_carried_{name}"),
        )
        for name, agg in aggregates.items()
    }
    # There is one offset row per partition, so the partition count bounds the broadcast size.
    offsets = broadcast(
        _compute_partition_offsets(local_results, keys, order, aggregates)
    )
    return local_results.join(offsets, ["_slice", *keys], "left").select(
        *rows.columns, *[value.alias(name) for name, value in combined.items()]
    )


def _compute_partition_offsets(
    local_results: DataFrame,
    keys: list[str],
    order: list[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Aggregate the first key of each partition over all preceding partitions.

    Only a partition's last key can continue into the next, so its first and last rows suffice.
    """
    row = struct(*keys, *order, *[f"_through_{name}" for name in aggregates])
    boundary_rows = (
        local_results.groupBy("_slice")
        .agg(array(F.min(row), F.max(row)).alias("ends"))
        .select("_slice", posexplode("ends").alias("_is_last", "end"))
        .select("_slice", "_is_last", "end.*")
    )
    window = Window.partitionBy(keys).orderBy("_slice", "_is_last")
    is_last = col("_is_last") == 1
    offsets = {
        f"_carried_{name}": agg.accumulate(when(is_last, col(f"_through_{name}"))).over(
            window
        )
        for name, agg in aggregates.items()
    }
    return (
        boundary_rows.withColumns(offsets)
        .filter(~is_last)
        .select("_slice", *keys, *offsets)
    )
