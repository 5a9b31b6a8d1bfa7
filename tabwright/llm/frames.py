"""DataFrame and expression helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    struct,
    transform,
)

from tabwright.functions.sql_text import quoted
from tabwright.runtime import BROADCAST_BYTES, checkpoint, make_scratch_path

MAX_BROADCAST_IDS = 1_000_000
# Per-row broadcast overhead, excluding the key and variable-length values.
ROW_BYTES = 64
MIN_TASK_BYTES = 1 << 20
MAX_SPREAD_BYTES = 32 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared scratch directory, enabling downstream column pruning."""
    path = make_scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition a table with few files, since Spark cannot split row groups and text is expensive to process.

    Skipped if the table has at least one file per two cores, or more than ``MAX_SPREAD_BYTES`` per core.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    n_partitions = min(n_bytes // MIN_TASK_BYTES, n_cores)
    should_repartition = (
        n_bytes <= n_cores * MAX_SPREAD_BYTES
        and n_partitions > 2 * len(df.inputFiles())
    )
    return df.repartition(n_partitions) if should_repartition else df


def filter_by_doc_ids(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Semi-join on ``doc_id``, broadcasting small ID sets and shuffling large ones. Reads ``selected_df`` twice."""
    ids_df = selected_df.selectExpr("doc_id AS doc_id")
    joined_df = docs.join(
        broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else ids_df,
        "doc_id",
        "left_semi",
    )
    return joined_df.selectExpr(*map(quoted, docs.columns))


def left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, value_bytes: str = "0"
) -> DataFrame:
    """Perform a null-safe left join with ``lookup_df``, which must have at most one row per ``key``.

    ``value_bytes`` is a SQL expression for the size of a lookup row's values. If the lookup table exceeds
    ``BROADCAST_BYTES``, that budget is split across keys by their row counts in ``df``, and keys that fit are
    broadcast. This avoids shuffling rows with hot keys, even unmatched ones. Only the remaining rows are shuffled.
    """
    df = df.withColumn("_key", struct(key))
    lookup_df = checkpoint(lookup_df.withColumn("_key", struct(key)).drop(key))
    n_bytes = expr(
        f"{ROW_BYTES} + octet_length(string(_key)) + coalesce({value_bytes}, 0)"
    )
    if (lookup_df.agg(F.sum(n_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), "_key", "left").drop("_key")
    key_counts_df = checkpoint(
        df.groupBy("_key")
        .agg(count("*").alias("_rows"))
        .join(lookup_df, "_key", "left")
    )
    budget_per_row = BROADCAST_BYTES / (
        key_counts_df.agg(F.sum("_rows")).first()[0] or 1
    )
    hot_keys_df = broadcast(
        key_counts_df.filter(n_bytes <= budget_per_row * col("_rows")).drop("_rows")
    )
    merge_joined_df = df.join(hot_keys_df, "_key", "left_anti").join(
        lookup_df.hint("merge"), "_key", "left"
    )
    return df.join(hot_keys_df, "_key").unionByName(merge_joined_df).drop("_key")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body uses it repeatedly."""
    return transform(array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing existing columns with the same names.

    The struct is passed through ``explode`` so downstream filters and projections do not recompute it.
    """
    temp_column = "_" * (max(map(len, df.columns)) + 1)
    exploded_df = df.withColumn(temp_column, result).withColumn(
        temp_column, explode(array(temp_column))
    )
    fields = {
        field: col(temp_column)[field]
        for field in exploded_df.schema[temp_column].dataType.names
    }
    return exploded_df.withColumns(fields).drop(temp_column)
