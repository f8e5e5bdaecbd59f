"""Helpers for running vectorised code on size-limited batches of text in Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_SIZE = 1 << 20
SLICE_ROWS = 4096
BATCH_BYTES = 4 << 20
_VECTOR_CHUNK_SIZE = 4096


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of the Arrow batches that this session sends to Python workers.

    Spark's default limit suits short rows. With documents, each task would hold several copies
    of a very large batch, all outside the Spark-managed heap.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def iter_with_memory_release(batches: Iterator) -> Iterator:
    """Yield the batches unchanged, releasing unused memory to the OS before and after iteration.

    Python workers are reused across tasks and would otherwise retain their peak allocation.
    """

    def release_memory() -> None:
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    release_memory()
    yield from batches
    release_memory()


def iter_slices(
    items: pa.Array, size: int = SLICE_SIZE, rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield slices of about `size` bytes or list values. Individual items are never split."""
    is_list = pa.types.is_nested(items.type)
    lengths = pc.list_value_length(items) if is_list else pc.binary_length(items)
    ends = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(items):
        stop_by_size = np.searchsorted(
            ends, size + (ends[start - 1] if start else 0), "right"
        )
        stop = int(np.clip(stop_by_size, start + 1, start + rows))
        yield slice(start, stop)
        start = stop


def sliced_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    **limits: int
) -> Callable[[Column | str], Column]:
    """Create a single-column Arrow UDF that processes its input in slices.

    Each task calls `make_transform` once and applies the returned function to every slice.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return iter_with_memory_release(transform_slices(batches))

    def transform_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or make_transform()
            for row_slice in iter_slices(batch, **limits):
                yield transform(batch[row_slice])

    return arrow_udf(apply, return_type)


def slice_batches(
    batches: Iterator[pa.RecordBatch], **limits: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices based on the size of their `text` column."""
    for batch in iter_with_memory_release(batches):
        for row_slice in iter_slices(batch["text"], **limits):
            yield batch[row_slice]


def aggregate_vector(
    rows: DataFrame,
    length: int,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate `rows` into an integer vector of the given `length`.

    Each task updates a local vector in place by calling `accumulate(vector, slice)` on every
    slice. The partial vectors are summed in chunks across the cluster, so the driver collects
    only one vector regardless of the number of tasks.
    """
    schema = "start int, part binary"

    def to_record_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
        serialised = pa.array(
            [chunk.tobytes() for chunk in chunks.values()], pa.binary()
        )
        return pa.record_batch(
            {"start": pa.array(list(chunks), pa.int32()), "part": serialised}
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(length, np.int64)
        for batch in slice_batches(batches):
            accumulate(vector, batch)
        chunks = {
            start: vector[start : start + _VECTOR_CHUNK_SIZE]
            for start in range(0, length, _VECTOR_CHUNK_SIZE)
        }
        yield to_record_batch(
            {start: chunk for start, chunk in chunks.items() if chunk.any()}
        )

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = {}
        for batch in batches:
            for start, chunk in zip(batch["start"].to_pylist(), batch["part"]):
                chunks[start] = chunks.get(start, 0) + np.frombuffer(
                    chunk.as_buffer(), np.int64
                )
        yield to_record_batch(chunks)

    total = np.zeros(length, np.int64)
    sums_df = (
        rows.mapInArrow(aggregate_partition, schema)
        .repartition("start")
        .mapInArrow(sum_chunks, schema)
    )
    for start, chunk in sums_df.collect():
        total[start : start + _VECTOR_CHUNK_SIZE] = np.frombuffer(chunk, np.int64)
    return total
