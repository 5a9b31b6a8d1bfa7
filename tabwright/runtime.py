"""Helpers for checkpointing, scratch storage, and size limits on collected or broadcast data."""

from __future__ import annotations

import gc
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
CLEAN_CHECKPOINTS_KEY = "spark.cleaner.referenceTracking.cleanCheckpoints"
BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 << 20
MIN_TASK_ROWS = 2_000
MAX_TASK_ROWS = 2_000_000
CONCURRENT_JOBS = 10


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path.strip("/") not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tabwright-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Check whether a path exists. Supports any Hadoop-compatible file system."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(
        hadoop_path
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so it resolves to the same location in every process."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def enable_checkpoint_cleanup(spark: SparkSession) -> None:
    """Enable cleanup of subsequent checkpoints once they are unreferenced, unless already configured.

    By default Spark retains every checkpoint, so batching would use as much disk as processing everything at once.
    """
    spark.sparkContext._jsc.sc().conf().setIfMissing(CLEAN_CHECKPOINTS_KEY, "true")


def release_unused(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark cleans up unreferenced shuffle files and checkpoints.

    Cleanup only runs after a garbage collection, which can be rare on a mostly idle driver.
    Checkpoint cleanup also requires ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    gc.collect()
    spark._jvm.System.gc()


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage in this session."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def choose_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Choose a partition count for repeated scans: one per core, subject to the rows-per-task limits."""
    parallel_tasks = min(
        math.ceil(n_rows / MIN_TASK_ROWS), spark.sparkContext.defaultParallelism
    )
    return max(parallel_tasks, math.ceil(n_rows / MAX_TASK_ROWS), 1)


def repartition_and_checkpoint(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition and sort within partitions by ``key``, then checkpoint.

    ``choose_num_partitions`` sets the partition count. The layout depends on the keys, not on the input order.
    """
    return checkpoint(
        df.repartition(
            choose_num_partitions(df.sparkSession, n_rows), key
        ).sortWithinPartitions(key)
    )


def map_concurrently(
    spark: SparkSession, work: Callable, items: Iterable, threads: int = CONCURRENT_JOBS
) -> list:
    """Apply ``work`` to each item in a thread pool, so many short Spark jobs can run concurrently."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it starts no Python task."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result such as model state, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"More than {limit:,} {description}")
    return rows


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect the DataFrame as an Arrow table, or return None if it exceeds the broadcast row or byte limit."""
    head = df.limit(BROADCAST_ROWS + 1).toArrow()
    return (
        head
        if head.num_rows <= BROADCAST_ROWS and head.nbytes <= BROADCAST_BYTES
        else None
    )
