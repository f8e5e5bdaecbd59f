"""Assign consecutive ids to new rows without a single-partition sort."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from circulation.sources.scratch import materialise

# `monotonically_increasing_id` stores the row's position within its partition in the lower 33
# bits, and the partition id in the upper bits.
_POSITION_BITS = 33


def next_id(table: DataFrame, key: str) -> int:
    """Return the table's maximum id plus one, or 1 if it is empty. Gaps are never filled."""
    max_id = table.agg(F.max(key)).first()[0]
    return 1 if max_id is None else max_id + 1


def assign_ids(
    df: DataFrame, order_by: list[str], id_column: str, start: int = 1
) -> DataFrame:
    """Add `id_column` with consecutive ids from `start`, ordered by `order_by`.

    The rows are sorted across the cluster and materialised with their partition id and position,
    so recomputation after an executor failure cannot renumber them. Cumulative row counts then
    give each partition's id offset.
    """
    sorted_df = materialise(
        df.orderBy(order_by).withColumn(id_column, monotonically_increasing_id())
    )
    partition_id = shiftright(id_column, _POSITION_BITS).cast("int")
    position = col(id_column).bitwiseAND((1 << _POSITION_BITS) - 1)
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(p, 0) for p in range(max(row_counts, default=0))), initial=start
    )
    offset_array = from_json(lit(str(list(offsets))), "array<bigint>")
    return sorted_df.withColumn(id_column, get(offset_array, partition_id) + position)
