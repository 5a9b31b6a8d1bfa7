"""Row numbers and running aggregates over windows that are too large for one task.

The rows are range-partitioned into spans at evenly spaced sampled keys. A window function runs
within each span, and a small table of per-span aggregates propagates the result across spans.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    from_json,
    get,
    greatest,
    lit,
    row_number,
    struct,
    substring,
    when,
)
from pyspark.sql.types import ArrayType

from tabwright.functions.draws import SEED, random_sort_key, uniform
from tabwright.runtime import get_parallelism

MAX_SPANS = 16_384
SAMPLES_PER_SPAN = 16
# Random sort keys are uniform, so their first four hex digits split any group evenly into 65,536 buckets.
BUCKET_PREFIX_DIGITS = 4


def build_range_spans(
    df: DataFrame, order_by: Sequence[str], key: str | None = None
) -> tuple[Column, Column]:
    """Return expressions for a row's span ID and for whether its ``key`` is split across spans.

    ``order_by`` names non-null numeric or string columns, ascending. Span IDs increase in that order.
    At most about ``MAX_SPANS`` keys are split, so their per-span aggregates are safe to broadcast.
    """
    sort_cols = [key, *order_by] if key else list(order_by)
    sort_keys = df.select(*sort_cols)
    sample_size = (
        min(4 * get_parallelism(df.sparkSession), MAX_SPANS) * SAMPLES_PER_SPAN
    )
    sample = sort_keys.filter(
        uniform(*sort_cols, purpose="spans") < sample_size / max(df.count(), 1)
    ).distinct()
    bounds = sorted(sample.collect())[SAMPLES_PER_SPAN::SAMPLES_PER_SPAN]
    bounds_array = from_json(
        lit(json.dumps([bound.asDict() for bound in bounds])),
        ArrayType(sort_keys.schema),
    )
    strides = lit(
        [1 << bit for bit in reversed(range(max(len(bounds).bit_length(), 1)))]
    )

    def binary_search_step(index: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, index + stride - 1) <= struct(*sort_cols), index + stride
        ).otherwise(index)

    span_id = aggregate(strides, lit(0), binary_search_step)
    if key is None:
        return span_id, lit(True)
    is_split = col(key).isin(sorted({bound[key] for bound in bounds}))
    return when(is_split, span_id).otherwise(0), is_split


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str = "place",
    ties: Sequence[Column] = (),
) -> DataFrame:
    """Add a global 1-based row number, ordered by ``order_by`` and then ``ties``.

    The input is scanned four times, so persist it first.
    """
    with_spans = df.withColumn("_span", build_range_spans(df, order_by)[0])
    sizes = dict(with_spans.groupBy("_span").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(span_id, 0) for span_id in range(max(sizes, default=0))),
            initial=0,
        )
    )
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_span")]
    local_row_number = row_number().over(
        Window.partitionBy("_span").orderBy(*order_by, *ties)
    )
    return with_spans.withColumn(output_col, offset + local_row_number).drop("_span")


def top_k(
    df: DataFrame,
    k: int,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows in ``order_by`` order, overall or per group, with a 1-based row number.

    Each task keeps only its local top ``k`` per group before the shuffle, so skewed groups are cheap.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    return df.withColumn(
        output_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ).filter(col(output_col) <= k)


def with_running_max(
    df: DataFrame, key: str, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the running maximum of ``value`` per key, including the current row."""
    span_id, is_split = build_range_spans(df, order_by, key)
    with_spans = df.withColumn("_span", span_id)
    preceding_spans = (
        Window.partitionBy(key)
        .orderBy("_span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_max = (
        with_spans.filter(is_split)
        .groupBy(key, "_span")
        .agg(F.max(F.max(value)).over(preceding_spans).alias("_carried"))
    )
    running_window = (
        Window.partitionBy(key, "_span")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_spans.join(broadcast(prefix_max), [key, "_span"], "left")
        .withColumn(output_col, greatest(F.max(value).over(running_window), "_carried"))
        .drop("_span", "_carried")
    )


def with_random_sort_key(df: DataFrame, key: str, purpose: str, seed: int) -> DataFrame:
    """Add a seeded random sort key (``_ticket``) and a ``_bucket`` derived from its prefix."""
    keyed_df = df.withColumn("_ticket", random_sort_key(key, purpose, seed))
    return keyed_df.withColumn("_bucket", substring("_ticket", 1, BUCKET_PREFIX_DIGITS))


def bucket_offsets(keyed_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each bucket's row count (``_rows``) and row offset (``_before``) within its group."""
    buckets = keyed_df.groupBy(*by, "_bucket").agg(count("*").alias("_rows"))
    running_window = (
        Window.partitionBy(*by)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return buckets.withColumn(
        "_before", F.sum("_rows").over(running_window) - col("_rows")
    )


def rank_by_sort_key(
    keyed_df: DataFrame, offsets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the rows of the buckets in ``offsets``, with their 1-based rank by sort key (``place``) per group."""
    local_row_number = row_number().over(
        Window.partitionBy(*by, "_bucket").orderBy("_ticket")
    )
    return keyed_df.join(offsets, [*by, "_bucket"]).withColumn(
        "place", col("_before") + local_row_number
    )


def with_random_row_number(
    df: DataFrame, key: str, by: Sequence[str], purpose: str, seed: int = SEED
) -> DataFrame:
    """Number each group's rows from 1 in a seeded random order. ``by`` columns must not be null."""
    keyed_df = with_random_sort_key(df, key, purpose, seed)
    return rank_by_sort_key(keyed_df, bucket_offsets(keyed_df, by), by).select(
        *df.columns, "place"
    )
