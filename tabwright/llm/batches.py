"""Arrow utilities for executor-side code that limit memory use by byte size rather than row count."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3_900_000


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.cumulative_sum(np.asarray(sizes, np.int64), include_initial=True)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``values``, split at the given 64-bit element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize if values.itemsize > 1 else offsets),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def iter_bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of values whose offsets span at most ``max_size``. An oversized value gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def slices(values: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Apply ``iter_bounded_slices`` to an array, measuring strings in bytes and lists in elements."""
    length_fn = (
        pc.list_value_length
        if isinstance(values, (pa.ListArray, pa.LargeListArray))
        else pc.binary_length
    )
    return iter_bounded_slices(
        sizes_to_offsets(length_fn(values).fill_null(0)), max_size
    )


def map_text_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, limiting the byte size of ``text`` in each batch."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            batch[chunk]
            for batch in _iter_with_memory_release(batches)
            for chunk in slices(batch["text"])
        )

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def map_column_batches(
    df: DataFrame,
    column: str,
    return_type: str,
    func: Callable[[pa.Array], pa.Array],
    max_size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to size-limited slices of ``column`` as an Arrow UDF returning ``return_type``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(batch[chunk])
            for batch in _iter_with_memory_release(batches)
            for chunk in slices(batch, max_size)
        )

    _limit_arrow_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic so Spark does not duplicate it in every filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()(column)


def broadcast_with_worker_cache[T](
    spark: SparkSession, model: object, build: Callable[[object], T]
) -> Callable[[], T]:
    """Broadcast a model of bounded size and return a function that lazily computes ``build(model)`` in a task.

    Python workers retain broadcast values across tasks, so each worker builds once and its caches stay warm.
    """
    broadcast_state = spark.sparkContext.broadcast({"model": model})

    def get_or_build() -> T:
        if "built" not in broadcast_state.value:
            # Free objects from earlier jobs on this worker that are still held by reference cycles.
            gc.collect()
            broadcast_state.value["built"] = build(broadcast_state.value["model"])
        return broadcast_state.value["built"]

    return get_or_build


def _iter_with_memory_release[T](batches: Iterator[T]) -> Iterator[T]:
    """Yield batches, releasing unused memory to the OS after each one so the allocators do not retain it."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless already configured, since each batch has several off-heap copies."""
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, str(BATCH_BYTES)))
