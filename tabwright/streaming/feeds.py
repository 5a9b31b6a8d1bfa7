"""Helpers for streaming from a landing directory and replaying stored tables into it."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabwright.runtime import path_exists
from tabwright.sources.tables import SCHEMAS

MIN_REPLAY_CHUNKS = 3
REPLAY_CHUNK_ROWS = 2_000_000_000
AVAILABLE_NOW_TRIGGER = {"availableNow": True}
# Streams retain state for every key, so store it on disk and checkpoint only each batch's changelog.
STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_DEFAULTS = {
    f"{STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}

Trigger = Mapping[str, object]


def read_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory, oldest first, using the table's declared schema.

    Each micro-batch reads all new files unless ``max_batch_bytes`` is set. For a stream that relies on
    arrival order, set it only if each file's rows arrived after those of all older files.
    """
    options = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**options)
        .parquet(landing_dir)
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``folder`` and resumes from there on restart.

    Uses the RocksDB state store unless the session configures another provider.
    """
    for key, default in STATE_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, default))
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write a micro-batch to its own table partition. A retry overwrites that partition."""
    df.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")


def run_once(spark: SparkSession, marker_path: str, action: Callable[[], None]) -> None:
    """Run ``action`` and write a completion marker, unless the marker already exists."""
    if not path_exists(spark, marker_path):
        action()
        spark.range(0).write.parquet(marker_path)


def iter_time_slices(
    df: DataFrame, timestamp_column: str, n_slices: int
) -> Iterator[DataFrame]:
    """Split a DataFrame by ``timestamp_column`` into ``n_slices`` consecutive intervals of equal duration."""
    micros = unix_micros(timestamp_column)
    min_micros, max_micros = df.agg(F.min(micros), F.max(micros)).fillna(0).first()
    slice_micros = (max_micros - min_micros) // n_slices + 1
    for slice_start in range(
        min_micros, min_micros + n_slices * slice_micros, slice_micros
    ):
        bounds = (
            timestamp_micros(lit(slice_start)),
            timestamp_micros(lit(slice_start + slice_micros - 1)),
        )
        yield df.filter(col(timestamp_column).between(*bounds))


def replay(
    df: DataFrame,
    table_name: str,
    arrival_column: str,
    landing_dir: str,
    consumer: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Backfill a stream by writing a stored table in arrival-ordered chunks, running the consumer after each.

    Completion markers are keyed by a digest of the table, so a rerun skips chunks that were already written.
    """
    spark = df.sparkSession
    n_rows, digest = df.agg(count("*"), bit_xor(xxhash64(*df.columns))).first()
    n_chunks = max(math.ceil(n_rows / REPLAY_CHUNK_ROWS), MIN_REPLAY_CHUNKS)
    for chunk_index, chunk_df in enumerate(
        iter_time_slices(df, arrival_column, n_chunks)
    ):
        write_chunk = partial(chunk_df.write.parquet, landing_dir, mode="append")
        run_once(
            spark, f"{landing_dir}_log/{n_rows}_{digest}_{chunk_index}", write_chunk
        )
        consumer(read_stream(spark, landing_dir, table_name)).awaitTermination()
