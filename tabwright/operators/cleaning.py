"""Row filters and derived columns that need no fitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, posexplode, struct

from tabwright.functions.scalar import safe_div
from tabwright.functions.sql_text import as_column, number, quoted
from tabwright.operators.columns import require_columns
from tabwright.operators.skew import GroupLookup

Limits = Mapping[str, tuple[float, float]]


class Ratio(NamedTuple):
    """``numerator / denominator ** power``, by column name."""

    numerator: str
    denominator: str
    power: int = 1


def null_count(columns: Sequence[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns) or "0")


def drop_sparse_rows(
    df: DataFrame, columns: Sequence[str], max_nulls: int = 2
) -> DataFrame:
    """Drop rows with more than ``max_nulls`` nulls in the given columns."""
    return require_columns(df, columns).filter(null_count(columns) <= max_nulls)


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return require_columns(df, columns).filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def above_lower(limits: Limits) -> Column:
    """Check that every column is strictly above its lower bound. Nulls do not pass."""
    return expr(
        " AND ".join(
            f"{quoted(name)} > {number(low)}" for name, (low, _) in limits.items()
        )
    )


def below_upper(limits: Limits) -> Column:
    """Check that every column is strictly below its upper bound. Nulls do not pass."""
    return expr(
        " AND ".join(
            f"{quoted(name)} < {number(high)}" for name, (_, high) in limits.items()
        )
    )


def range_filter(df: DataFrame, limits: Limits) -> DataFrame:
    """Keep rows whose values are all strictly within their bounds."""
    return require_columns(df, limits).filter(above_lower(limits) & below_upper(limits))


def exclude_rows(df: DataFrame, key: str, ids: DataFrame | Sequence) -> DataFrame:
    """Drop rows whose key is in ``ids``, a sequence or DataFrame. Unmatched ids are ignored."""
    if isinstance(ids, DataFrame):
        return df.join(ids, key, "left_anti")
    return df.filter(as_column(key).isNull() | ~as_column(key).isin(list(ids)))


def keep_rows(df: DataFrame, key: str, ids: DataFrame | Sequence) -> DataFrame:
    """Keep rows whose key is in ``ids``, a sequence or DataFrame."""
    return (
        df.join(ids, key, "left_semi")
        if isinstance(ids, DataFrame)
        else df.filter(as_column(key).isin(list(ids)))
    )


def join_by_key(df: DataFrame, derived_df: DataFrame, key: str) -> DataFrame:
    """Inner join derived columns, such as cluster labels, on ``key``."""
    return df.join(derived_df, key)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns. Each partition is deduplicated locally before the shuffle."""
    return df.distinct()


def drop_duplicates(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns``, keeping the smallest key in each group. Nulls compare as equal."""
    names = [quoted(name) for name in columns]
    return (
        require_columns(df, [key, *columns])
        .groupBy(*names)
        .agg(F.min(key).alias(key))
        .select(key, *names)
    )


def find_removed_duplicates(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the rows that ``drop_duplicates`` removes, with their ``group_size`` and the retained row as ``kept``."""
    record = struct(
        key,
        *[quoted(name) for name in df.columns if name != key and name not in columns],
    )
    groups = df.groupBy(*map(quoted, columns)).agg(
        F.min(record).alias("kept"), F.count("*").alias("group_size")
    )
    duplicate_lookup = GroupLookup(
        groups.filter("group_size > 1"), columns, "group_size"
    )
    return duplicate_lookup.attach(df).filter(col(key) != col("kept")[key])


def add_ratios(
    df: DataFrame,
    ratios: Mapping[str, Ratio],
    on_invalid: Literal["null", "drop"] = "null",
    drop_inputs: bool = False,
) -> DataFrame:
    """Add ratio columns. Undefined ratios are null; their rows are dropped if ``on_invalid`` is ``drop``."""
    inputs = sorted(
        {
            name
            for numerator, denominator, _ in ratios.values()
            for name in (numerator, denominator)
        }
    )
    derived_df = require_columns(df, inputs).withColumns(
        {
            name: safe_div(
                numerator, expr(" * ".join([f"double({quoted(denominator)})"] * power))
            )
            for name, (numerator, denominator, power) in ratios.items()
        }
    )
    if on_invalid == "drop":
        derived_df = drop_null_rows(derived_df, list(ratios))
    return derived_df.drop(*inputs) if drop_inputs else derived_df


def funnel(df: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """Count the rows remaining and removed at each stage in one pass. ``stages`` maps names to count aggregates."""
    counts = df.agg(
        array(*[coalesce(count, lit(0)) for count in stages.values()]).alias("counts")
    )
    return counts.select(
        "counts", posexplode("counts").alias("stage_no", "n_left")
    ).select(
        "stage_no",
        lit(list(stages))[col("stage_no")].alias("stage"),
        "n_left",
        expr("counts[greatest(stage_no - 1, 0)] - n_left AS n_removed"),
    )
