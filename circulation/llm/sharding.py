"""Sharding by consistent hashing with virtual nodes and bounded loads.

Each shard owns many virtual nodes on a hash ring, and a row maps to the first node clockwise of its
key's hash. No shard may exceed its capacity, so rows that map to a full shard overflow clockwise
(Mirrokni, Thorup and Zadimoghaddam, 2018). A new shard only adds nodes, so few rows move.

Rows are assigned in ranges. A distributed sort numbers them along the ring, the driver computes
placements from per-arc row counts, and each row is joined to the range containing its row number.
"""

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    floor,
    from_json,
    get,
    lit,
    log2,
    struct,
    when,
    xxhash64,
)

from circulation.llm.frames import freeing_shuffles
from circulation.operators.joins import skew_join
from circulation.operators.numbering import assign_ids
from circulation.sources.scratch import drop_materialised, materialise

VIRTUAL_NODES = 256


class Placement(NamedTuple):
    """Maps `size` rows of an arc, starting at row `first`, to shard slots starting at `slot`."""

    arc: int
    first: int
    size: int
    shard: int
    slot: int


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column | str,
    order: Column | str,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Without `slack`, shard row counts differ by at most one. With it, no shard exceeds
    `1 + slack` times the mean, rounded up, and fewer rows overflow. Rows with the same `key` are
    co-located and sorted by `order`. Large groups are placed first, and a group is split only when
    it fills a shard. Null is treated as a regular key, and duplicate rows each get their own slot.

    Entire rows are sorted, so pass only the columns that are needed.
    """
    points, owners = build_hash_ring(num_shards, virtual_nodes)
    with freeing_shuffles(df.sparkSession):
        hashed = materialise(
            df.select(struct("*"), xxhash64(key), order).toDF(
                "row", "position", "order"
            )
        )
        group_sizes = hashed.groupBy("position").count().filter("count > 1")
        # Bucket groups by log2 of their size to limit the number of placement rounds.
        round_id = -floor(log2(coalesce("count", lit(1))))
        bucketed = skew_join(hashed, group_sizes, "position", "left").withColumns(
            {
                "turn": round_id,
                "arc": _count_points_below(col("position"), points) % len(points),
            }
        )
        numbered = assign_ids(
            bucketed, ["turn", "arc", "position", "order"], "number", start=0
        )
        drop_materialised(hashed)

    # Safe to collect: at most 64 rounds per virtual node, regardless of the row count.
    counts = sorted(numbered.groupBy("turn", "arc").count().collect())
    placements = df.sparkSession.createDataFrame(
        list(_iter_placements(counts, owners, num_shards, slack)),
        "arc int, first bigint, size bigint, shard int, slot bigint",
    )
    offset = col("number") - col("first")
    assigned = numbered.join(broadcast(placements), "arc").filter(
        (offset >= 0) & (offset < col("size"))
    )
    row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("slot") + offset)
    )
    return assigned.select(row.alias("row")).select("row.*")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new Parquet folder, partitioned by shard in slot order."""
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def build_hash_ring(
    num_shards: int, virtual_nodes: int = VIRTUAL_NODES
) -> tuple[list[int], list[int]]:
    """Return the virtual node positions in ascending order and the shard that owns each."""
    if num_shards < 1 or virtual_nodes < 1:
        raise ValueError("a ring needs at least one shard and one node per shard")

    def hash_node(shard: int, node: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, signed=True)

    nodes = sorted(
        (hash_node(s, node), s)
        for s in range(num_shards)
        for node in range(virtual_nodes)
    )
    return [position for position, _ in nodes], [shard for _, shard in nodes]


def _count_points_below(position: Column, points: list[int]) -> Column:
    """Count the sorted `points` below `position` using binary search."""
    points_array = from_json(lit(str(points)), "array<bigint>")
    steps = array(*[lit(1 << bit) for bit in reversed(range(len(points).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(points_array, acc + step - 1) < position, acc + step
        ).otherwise(acc),
    )


def _iter_placements(
    counts: list[tuple[int, int, int]], owners: list[int], num_shards: int, slack: float
) -> Iterator[Placement]:
    """Yield placements for each `(round_id, arc, count)`, given in row number order.

    Within a round, every arc tries its own node before any overflow advances, so overflow rows
    never displace rows from their primary shard.
    """
    total = sum(count for _, _, count in counts)
    # Without slack, the first `remainder` shards to fill up each take one extra row.
    capacity, remainder = divmod(total, num_shards)
    if slack > 0:
        capacity = math.ceil((1 + slack) * total / num_shards)
        remainder = 0

    ranges_by_round: dict[int, list[tuple[int, int, int]]] = {}
    row_number = 0
    for round_id, arc, count in counts:
        ranges_by_round.setdefault(round_id, []).append((arc, row_number, count))
        row_number += count

    loads = [0] * num_shards
    for pending in ranges_by_round.values():
        hops = 0
        while pending:
            overflow = []
            for arc, first_row, count in pending:
                shard = owners[(arc + hops) % len(owners)]
                size = max(0, min(count, capacity + (remainder > 0) - loads[shard]))
                if size:
                    yield Placement(arc, first_row, size, shard, loads[shard])
                    loads[shard] += size
                    remainder -= loads[shard] > capacity
                if size < count:
                    overflow.append((arc, first_row + size, count - size))
            pending, hops = overflow, hops + 1
