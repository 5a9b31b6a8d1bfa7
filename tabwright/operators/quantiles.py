"""Exact, linearly interpolated quantiles for groups of any size, without a full sort.

Spark's ``percentile`` keeps every distinct value of a group in one buffer. Clamping the values to
bounds around the target rank leaves the result unchanged and keeps the buffer small. For large
groups, the bounds come from mergeable sketches; each pass over the data narrows them by a factor of
several hundred, and only sketches are shuffled. Sketches are merged in two stages to limit fan-in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    posexplode_outer,
    spark_partition_id,
)

from tabwright.functions.sql_text import number
from tabwright.operators.columns import melt
from tabwright.operators.skew import GroupLookup
from tabwright.runtime import get_parallelism

BUFFER_VALUES = 250_000
PIVOTS = 2_000
MERGE_FAN_IN = 64
QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    aggregates: Sequence[Column] = (),
    by: Sequence[str] = (),
    rank_error: float = 0.0,
) -> DataFrame:
    """Return one row per group and ``feature`` with the named quantiles and any extra ``aggregates`` of ``value``.

    Nulls are ignored per column. A ``rank_error`` above zero trades exactness for a single pass:
    each result is then a value whose rank is off by at most that fraction of the value count.
    """
    melted = melt(df, columns, by)
    keys = [*by, "feature"]
    levels = list(quantiles.values())
    levels_sql = f"array({', '.join(map(number, levels))})"
    if rank_error:
        # Merging sketches can double their error, so build them with twice the accuracy.
        quantiles_sql = (
            f"percentile_approx(value, {levels_sql}, {round(2 / rank_error)})"
        )
    elif (max_group_size := _max_group_size(df, by)) <= BUFFER_VALUES:
        quantiles_sql = f"percentile(value, {levels_sql})"
    else:
        melted = _find_quantile_bounds(
            melted.filter("value IS NOT NULL"), keys, levels_sql, max_group_size
        ).attach(melted, "left")
        clamp_template = "IF(value IS NULL, NULL, least(greatest(value, brackets[{0}].low), brackets[{0}].high))"
        clamped_cols = [f"_clamped_{i}" for i in range(len(levels))]
        melted = melted.withColumns(
            {
                name: expr(clamp_template.format(i))
                for i, name in enumerate(clamped_cols)
            }
        )
        melted = melted.withColumn("_copies", lit(1))
        if not aggregates:
            # Nearly all values now equal a bound, so pre-aggregating counts is much cheaper than buffering each one.
            melted = melted.groupBy(*keys, *clamped_cols).agg(
                count("*").alias("_copies")
            )
        quantiles_sql = ", ".join(
            f"percentile({name}, {number(level)}, _copies)"
            for name, level in zip(clamped_cols, levels)
        )
        quantiles_sql = f"array({quantiles_sql})"
    summary = melted.groupBy(*keys).agg(
        *aggregates, expr(quantiles_sql).alias("_found")
    )
    return summary.withColumns(
        {name: expr(f"_found[{i}]") for i, name in enumerate(quantiles)}
    ).drop("_found")


def _max_group_size(df: DataFrame, by: Sequence[str]) -> int:
    return (
        (df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0)
        if by
        else df.count()
    )


def _find_quantile_bounds(
    melted: DataFrame, keys: Sequence[str], levels_sql: str, max_candidates: int
) -> GroupLookup:
    """Find bounds that enclose the quantile and few other values, for each large group and quantile level."""
    sketches = (
        _compute_counts_and_pivots(
            melted.selectExpr("*", "false AS is_below", "value AS inside"), keys
        )
        .filter(col("n_values") > BUFFER_VALUES)
        .selectExpr(
            "*",
            f"posexplode({levels_sql}) AS (slot, level)",
            "double('-inf') AS low",
            "double('inf') AS high",
        )
    )
    bounds = _narrow_bounds(sketches, keys)
    while (max_candidates := 8 * max_candidates // PIVOTS) > BUFFER_VALUES:
        flagged = (
            bounds.attach(melted)
            .select(*keys, "value", inline("brackets"))
            .selectExpr(
                "*",
                "value <= low AS is_below",
                "IF(value > low AND value < high, value, NULL) AS inside",
            )
        )
        bounds = _narrow_bounds(
            _compute_counts_and_pivots(
                flagged, [*keys, "slot", "level", "low", "high"]
            ),
            keys,
        )
    return bounds


def _compute_counts_and_pivots(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's total, below-bound and in-bounds counts, and evenly ranked ``pivots`` of the in-bounds values.

    Pivots are computed per shard of input partitions and then merged, weighted by each shard's in-bounds count.
    """
    grid_sql = (
        f"array({', '.join(number(step / PIVOTS) for step in range(PIVOTS + 1))})"
    )
    n_shards = -(-get_parallelism(df.sparkSession) // MERGE_FAN_IN)
    shard_sketches = (
        df.withColumn("_shard", spark_partition_id() % n_shards)
        .groupBy(*keys, "_shard")
        .agg(
            count("*").alias("n_values"),
            count_if("is_below").alias("n_below"),
            count("inside").alias("n_inside"),
            expr(f"percentile_approx(inside, {grid_sql}, {5 * PIVOTS}) AS pivots"),
        )
    )
    count_cols = ["n_values", "n_below", "n_inside"]
    exploded = shard_sketches.select(
        *keys, *count_cols, posexplode_outer("pivots").alias("place", "pivot")
    )
    totals = [expr(f"sum(IF(place > 0, 0, {name})) AS {name}") for name in count_cols]
    return exploded.groupBy(*keys).agg(
        *totals, expr(f"percentile(pivot, {grid_sql}, n_inside) AS pivots")
    )


def _narrow_bounds(sketches: DataFrame, keys: Sequence[str]) -> GroupLookup:
    """Tighten each bound to a pivot, leaving a margin of one pivot for sketch error and one for merge error."""
    target_rank_sql = "(floor(level * (n_values - 1)) - n_below)"
    low_idx_sql = f"floor(try_divide({target_rank_sql}, n_inside) * {PIVOTS}) - 2"
    high_idx_sql = f"ceil(try_divide({target_rank_sql} + 2, n_inside) * {PIVOTS}) + 2"
    low_sql = f"IF({low_idx_sql} >= 0, pivots[int(least({low_idx_sql}, {PIVOTS}))], low) AS low"
    high_sql = f"IF({high_idx_sql} <= {PIVOTS}, pivots[int(greatest({high_idx_sql}, 0))], high) AS high"
    bounds = sketches.groupBy(*keys).agg(
        F.max("n_values").alias("_size"),
        expr(
            f"sort_array(collect_list(struct(slot, level, {low_sql}, {high_sql}))) AS brackets"
        ),
    )
    return GroupLookup(bounds, keys, "_size")
