"""Descriptive statistics. Each report shares its table scans across all columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    map_from_arrays,
    min_by,
    try_divide,
)
from pyspark.sql.types import NumericType

from tabwright.functions.scalar import percent
from tabwright.functions.sql_text import quoted
from tabwright.operators.cleaning import Limits
from tabwright.operators.columns import (
    melt,
    melt_pairs,
    nonfinite_to_null,
    require_columns,
)
from tabwright.operators.quantiles import QUARTILES, summarize_columns
from tabwright.runtime import create_local_df


def _parse_expressions(*exprs: str) -> list[Column]:
    return [F.expr(expr) for expr in exprs]


def _append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that an empty table still reports every column. Statistics are unaffected."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, and missing value count and percentage."""
    counts_sql = ", ".join(f"count({quoted(name)})" for name in df.columns)
    totals = nonfinite_to_null(df).selectExpr(
        "count(*) AS n_rows", f"array({counts_sql}) AS counts"
    )
    column_counts = totals.selectExpr(
        "n_rows", "posexplode(counts) AS (slot, n_present)"
    )
    col_idx = col("slot")
    return column_counts.withColumn("n_missing", F.expr("n_rows - n_present")).select(
        lit(df.columns)[col_idx].alias("column_name"),
        (col_idx + 1).alias("column_no"),
        lit([data_type for _, data_type in df.dtypes])[col_idx].alias("data_type"),
        lit([isinstance(field.dataType, NumericType) for field in df.schema])[
            col_idx
        ].alias("is_numeric"),
        "n_rows",
        "n_present",
        "n_missing",
        percent("n_missing", "n_rows").alias("missing_pct"),
    )


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles per group and column."""
    aggregates = _parse_expressions(
        "count(value) AS n_values",
        "avg(value) AS mean_value",
        "stddev_samp(value) * int(min(value) < max(value)) AS std_value",
        "min(value) AS min_value",
        "max(value) AS max_value",
    )
    return summarize_columns(
        df if by else _append_null_row(df), columns, QUARTILES, aggregates, by
    ).select(
        *by,
        "feature",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def estimate_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Return one ``estimate`` per column and ``pct`` in a single pass, with relative error at most ``rank_error`` in rank."""
    quantiles = {str(pct): pct / 100 for pct in percentiles}
    count = F.expr("count(value) AS n_values")
    summary = summarize_columns(
        _append_null_row(df), columns, quantiles, [count], rank_error=rank_error
    )
    return summary.unpivot(
        ["feature", "n_values"], list(quantiles), "pct", "estimate"
    ).selectExpr("feature", "int(pct) AS pct", "n_values", "estimate")


def range_audit(df: DataFrame, limits: Limits) -> DataFrame:
    """Count the values strictly outside each column's limits, and report its min, max, mean and median."""
    bounds = map_from_arrays(
        lit(list(limits)),
        lit([[float(low), float(high)] for low, high in limits.values()]),
    )
    value = col("value")
    feature_bounds = bounds[col("feature")]
    aggregates = [
        F.count(value).alias("n_values"),
        count_if(value < feature_bounds[0]).alias("n_below"),
        count_if(value > feature_bounds[1]).alias("n_above"),
        *_parse_expressions(
            "min(value) AS min_value",
            "max(value) AS max_value",
            "avg(value) AS mean_value",
        ),
    ]
    return summarize_columns(
        _append_null_row(df), list(limits), {"median_value": 0.5}, aggregates
    )


def boxplot(df: DataFrame, columns: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Compute the quartiles, whiskers and outlier counts per column.

    Whiskers extend to the most extreme values within ``whisker`` interquartile ranges of the box.
    """
    df = _append_null_row(df)
    fences = summarize_columns(df, columns, QUARTILES).selectExpr(
        "*",
        f"round(q1 - {whisker}D * (q3 - q1), 9) AS low",
        f"round(q3 + {whisker}D * (q3 - q1), 9) AS high",
    )
    # The Tukey fences have one row per column, so they are safe to broadcast.
    melted = melt(df, columns).join(broadcast(fences), "feature")
    return melted.groupBy("feature", *QUARTILES).agg(
        *_parse_expressions(
            "min(value) FILTER (WHERE value BETWEEN low AND high) AS whisker_low",
            "max(value) FILTER (WHERE value BETWEEN low AND high) AS whisker_high",
            "count_if(value < low) AS n_low",
            "count_if(value > high) AS n_high",
        )
    )


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute Pearson's ``r`` for each column pair over the ``n_pairs`` rows where both are non-null.

    ``r`` is null if either column is constant on those rows.
    """
    melted = melt_pairs(_append_null_row(df), pairs)
    pairwise_complete = melted.selectExpr(
        "slot", "nvl2(b, a, NULL) AS a", "nvl2(a, b, NULL) AS b"
    )
    pearson_sql = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    pair_stats = pairwise_complete.groupBy("slot").agg(
        F.expr("count(a) AS n_pairs"),
        F.expr(f"IF(min(a) < max(a) AND min(b) < max(b), {pearson_sql}, NULL) AS r"),
    )
    names = [lit(list(side))[col("slot")] for side in zip(*pairs)]
    return pair_stats.select(
        names[0].alias("column_a"),
        names[1].alias("column_b"),
        "n_pairs",
        F.expr("IF(abs(r) > 1, sign(r), r) AS r"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``correlations`` for every ordered column pair by computing the upper triangle and mirroring it."""
    upper_triangle = correlations(df, list(combinations_with_replacement(columns, 2)))
    mirrored_sql = "array(struct(column_a, column_b), struct(column_b AS column_a, column_a AS column_b))"
    return upper_triangle.selectExpr(
        f"inline(array_distinct({mirrored_sql}))", "n_pairs", "r"
    )


def target_correlation(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute the correlation of each ``feature`` with the label."""
    return correlations(df, [(name, label) for name in columns]).selectExpr(
        "column_a AS feature", "n_pairs", "r"
    )


def anova_scores(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute the one-way ANOVA ``f_score`` of each ``feature`` across classes, or null where it is undefined."""
    melted = melt(df, columns, [label]).withColumn(
        "value", F.expr(f"nvl2({quoted(label)}, value, NULL)")
    )
    class_stats = melted.groupBy("feature", label).agg(
        *_parse_expressions(
            "count(value) AS n",
            "avg(value) AS mean",
            "IF(min(value) < max(value), var_pop(value) * count(value), 0) AS within",
        )
    )
    feature_window = Window.partitionBy("feature")
    grand_mean = try_divide(
        F.sum(F.expr("n * mean")).over(feature_window), F.sum("n").over(feature_window)
    )
    ms_between_sql = "try_divide(sum(n * pow(mean - grand_mean, 2)), count(mean) - 1)"
    ms_within_sql = "try_divide(sum(within), sum(n) - count(mean))"
    return (
        class_stats.withColumn("grand_mean", grand_mean)
        .groupBy("feature")
        .agg(F.expr(f"try_divide({ms_between_sql}, {ms_within_sql}) AS f_score"))
    )


def argmax_rows(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Return each column's maximum, the number of rows tied at it and the first of them by key.

    All-null columns are omitted.
    """
    maxima = (
        require_columns(df, [key, *columns])
        .agg(*[F.max(quoted(name)) for name in columns])
        .first()
    )
    maxima_rows = [
        (i, columns[i], float(max_value))
        for i, max_value in enumerate(maxima)
        if max_value is not None
    ]
    maxima_df = create_local_df(
        df.sparkSession, maxima_rows, "_slot int, feature string, max_value double"
    )
    melted = df.selectExpr(
        f"struct({', '.join(map(quoted, df.columns))}) AS whole",
        f"posexplode(array({', '.join(f'double({quoted(name)})' for name in columns)})) AS (_slot, max_value)",
    )
    return (
        melted.join(broadcast(maxima_df), ["_slot", "max_value"])
        .groupBy("feature", "max_value")
        .agg(
            F.count("*").alias("n_tied"),
            min_by("whole", col("whole")[key]).alias("whole"),
        )
        .select("feature", "max_value", "n_tied", "whole.*")
    )
