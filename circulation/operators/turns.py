"""Sequential conflict resolution for operations whose outcomes depend on earlier ones.

The `turn` column identifies and orders the operations. Only those that conflict, directly or
transitively, must be serialised. Each connected component is resolved in order within one task,
and independent components run in parallel.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from circulation.operators.components import connected_components
from circulation.operators.joins import skew_join
from circulation.operators.running import with_running_aggregates, total
from circulation.sources.scratch import materialise

ROWS_PER_GROUP = 200_000

# Takes one component's rows ordered by `turn` and yields `(turn, refusal)` for every operation.
# `refusal` is the rejection reason, or None on success.
ConflictResolver = Callable[[Iterable[dict]], Iterator[tuple[int, str | None]]]


def assign_single_component(rows: DataFrame) -> DataFrame:
    """Assign all rows to one component. The input must be known to fit in a single task."""
    return rows.withColumn("component", lit(0))


def earliest_of_each_group(
    rows: DataFrame, edges: DataFrame, rows_per_group: int
) -> DataFrame:
    """Return each component's earliest whole operations, up to `rows_per_group` rows.

    Operations that share a value in `edges` belong to the same component. Earlier operations never
    depend on later ones, so they can be resolved now and the rest in a later pass.
    """
    return (
        assign_components_and_slices(rows, edges, rows_per_group)
        .filter("slice = 0")
        .drop("slice")
    )


def assign_components_and_slices(
    rows: DataFrame, edges: DataFrame, rows_per_group: int
) -> DataFrame:
    """Add each row's connected `component` and its 0-based `slice` within it, in `turn` order."""
    components = connected_components(edges, "turn", rows_per_group)
    operations = rows.groupBy("turn").count().join(components, "turn", "left")
    operations = operations.withColumn("component", coalesce("component", "turn"))
    running_counts = with_running_aggregates(
        operations, ["component"], ["turn"], rows_so_far=total("count")
    )
    slice_index = expr(f"(rows_so_far - 1) div {rows_per_group}").alias("slice")
    return skew_join(
        rows, running_counts.select("turn", "component", slice_index), "turn"
    )


def resolve_sequentially(grouped: DataFrame, resolver: ConflictResolver) -> DataFrame:
    """Apply `resolver` to each `component` and return the `(turn, refusal)` decisions."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        groups = groupby(rows, itemgetter("component"))
        decisions = (decision for _, group in groups for decision in resolver(group))
        schema = pa.schema({"turn": pa.int64(), "refusal": pa.string()})
        while chunk := list(islice(decisions, 10_000)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    ordered = grouped.repartition("component").sortWithinPartitions("component", "turn")
    return materialise(
        ordered.mapInArrow(resolve_partition, "turn bigint, refusal string")
    )
