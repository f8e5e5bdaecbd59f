"""Pack tokenised documents into training sequences with bounded-space online best-fit.

Only documents longer than a sequence are split. The pieces are hash-partitioned into lanes of
bounded size, so every lane gets a representative mix of lengths regardless of corpus order. Each
lane is packed in one pass with a fixed number of open bins (Csirik and Johnson, 2001).
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    sequence,
    size,
    struct,
    substr,
    xxhash64,
)

from circulation.sources.scratch import materialise_and_count

MAX_OPEN_BINS = 4096
WAVES_PER_LANE = 8


class OpenBins:
    """Best-fit bin packer that keeps at most `limit` equal-capacity bins open."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        # Bit `f` of the bitset is set while some open bin has exactly `f` free space.
        self._bitset = 0
        self._with_free: dict[int, list[int]] = defaultdict(list)
        self._open = self._made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Put an item in the fullest bin that fits, or a new one. Return the bin id and offset.

        If this exceeds the limit on open bins, the fullest bin is closed.
        """
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a length of {length} is not between 1 and {self._capacity}"
            )
        if fit_mask := self._bitset >> length:
            free_space = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._made
            self._made += 1
        if free_space > length:
            self._with_free[free_space - length].append(bin_id)
            self._bitset |= 1 << (free_space - length)
            self._open += 1
        if self._open > self._limit:
            self._take(_lowest_bit(self._bitset))
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bin_id = self._with_free[free_space].pop()
        if not self._with_free[free_space]:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return bin_id


def split_into_pieces(
    encoded: DataFrame, capacity: int, end_id: int, id_col: str = "doc_id"
) -> DataFrame:
    """Append `end_id` to each document's `ids` and split them into pieces of at most `capacity`.

    `ids` is an array or a binary of little-endian 32-bit integers, and the pieces keep that type.
    Returns `id_col`, `piece` (zero-based), `start`, `length` and `ids`. Every piece of a document
    except the first is full. Null or empty `ids` produce one piece containing only `end_id`. Each
    row is split independently, even if `id_col` is null or duplicated. Other columns are dropped.
    """
    if _has_binary_ids(encoded):
        width = 4
        size_fn = F.length
        slice_fn = substr
        end_token = lit(end_id.to_bytes(4, "little"))
    else:
        width = 1
        size_fn = size
        slice_fn = F.slice
        end_token = array(lit(end_id))
    terminated = encoded.select(
        col(id_col), nvl(concat("ids", end_token), end_token)
    ).toDF("key", "ids")
    num_tokens = (size_fn("ids") / width).cast("int")
    last_piece = floor((num_tokens - 1) / capacity).cast("int")
    end = num_tokens - (last_piece - col("piece")) * capacity
    start = greatest(end - capacity, lit(0))
    return terminated.withColumn("piece", explode(sequence(lit(0), last_piece))).select(
        col("key").alias(id_col),
        "piece",
        start.cast("bigint").alias("start"),
        (end - start).cast("bigint").alias("length"),
        slice_fn("ids", width * start + 1, width * (end - start)).alias("ids"),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    id_col: str = "doc_id",
    open_bins: int = MAX_OPEN_BINS,
    waves_per_lane: int = WAVES_PER_LANE,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, filling each sequence contiguously from 0.

    `pieces` requires `id_col`, `piece` and `length`; other columns are joined back afterwards.
    Each lane is processed in waves (hash buckets) of about `open_bins` pieces, longest first, so a
    bin opened by a long piece is still open for the short ones. Ties are broken by `id_col` and
    `piece`, making the result deterministic across partitionings and retries. Duplicate rows are
    packed separately.
    """
    piece_key = struct(col(id_col).alias("key"), "piece")
    with_row_ids = pieces.select(
        struct("*"), piece_key, "length", monotonically_increasing_id()
    )
    materialised, num_pieces = materialise_and_count(
        with_row_ids.toDF("row", "identity", "length", "number")
    )
    num_lanes = max(1, math.ceil(num_pieces / (open_bins * waves_per_lane)))
    num_waves = max(1, math.ceil(num_pieces / (open_bins * num_lanes)))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane = bins = None
        for batch in batches:
            assignments = []
            for lane, length in zip(
                batch["lane"].to_pylist(), batch["length"].to_pylist()
            ):
                if lane != current_lane:
                    current_lane = lane
                    bins = OpenBins(capacity, open_bins)
                bin_id, offset = bins.place(length)
                assignments.append((bin_id * num_lanes + lane, offset))
            columns = np.array(assignments, np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                [batch["number"], *columns], ["number", "sequence_id", "offset"]
            )

    bucket = pmod(xxhash64("identity"), lit(num_lanes * num_waves))
    partitioned = materialised.withColumn("lane", bucket % num_lanes).repartition(
        num_lanes, "lane"
    )
    partitioned = partitioned.sortWithinPartitions(
        "lane", bucket, desc("length"), "identity"
    )
    schema = "number bigint, sequence_id bigint, offset bigint"
    assignments = partitioned.select("number", "lane", "length").mapInArrow(
        pack_partition, schema
    )
    packed = materialised.join(assignments, "number")
    row = col("row").withField("sequence_id", col("sequence_id"))
    return packed.select(row.withField("offset", col("offset")).alias("row")).select(
        "row.*"
    )


def assemble_sequences(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per sequence, with its `ids` and the `keys` and `offsets` of its pieces."""
    pieces = array_sort(collect_list(struct("offset", col(id_col).alias("key"), "ids")))
    # Casting binary to string preserves the bytes and allows concatenation in linear time.
    binary_ids = array_join(col("pieces.ids").cast("array<string>"), "").cast("binary")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            (binary_ids if _has_binary_ids(packed) else flatten("pieces.ids")).alias(
                "ids"
            ),
            col("pieces.key").alias("keys"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _has_binary_ids(df: DataFrame) -> bool:
    return dict(df.dtypes)["ids"] == "binary"


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
