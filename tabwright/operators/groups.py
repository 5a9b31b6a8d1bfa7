"""Per-group summaries, sampling and weighting for groups such as classes or clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, expr, when

from tabwright.functions.draws import SEED, random_sort_key
from tabwright.functions.scalar import percent
from tabwright.operators.columns import melt
from tabwright.operators.ordering import top_k
from tabwright.operators.skew import GroupLookup

NOISE = -1


def group_sizes(df: DataFrame, group_col: str) -> DataFrame:
    """Return each group's row count (``n_rows``) and percentage of all rows (``share_pct``)."""
    sizes = df.groupBy(group_col).agg(count("*").alias("n_rows"))
    return sizes.withColumn(
        "share_pct", percent("n_rows", sizes.agg(F.sum("n_rows")).scalar())
    )


def group_profile(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Return the counts, percentage of all rows, mean and sample variance per group and ``feature``."""
    grouped = melt(df, columns, [group_col]).groupBy(group_col, "feature")
    return grouped.agg(
        expr("count(*) AS n_rows"),
        expr("count(value) AS n_values"),
        expr("avg(value) AS mean_value"),
        expr("var_samp(value) * int(min(value) < max(value)) AS var_value"),
    ).select(
        group_col,
        "feature",
        "n_rows",
        percent("n_rows", df.agg(count("*")).scalar()).alias("share_pct"),
        "n_values",
        "mean_value",
        "var_value",
    )


def group_extremes(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's row count and the min and max of ``column``. All-null groups get a null min and max."""
    return df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        F.min(column).alias(f"min_{column}"),
        F.max(column).alias(f"max_{column}"),
    )


def filter_by_cluster(
    df: DataFrame, cluster_id: int, cluster_col: str = "cluster"
) -> DataFrame:
    """Return the rows in the given cluster. Pass ``NOISE`` to select the noise rows."""
    return df.filter(col(cluster_col) == cluster_id)


def count_clusters_and_noise(df: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Return a single row with the number of clusters and the number of noise rows."""
    is_noise = col(cluster_col) == NOISE
    return df.agg(
        count_distinct(when(~is_noise, col(cluster_col))).alias("n_clusters"),
        count_if(is_noise).alias("n_noise"),
    )


def head_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[str], n: int = 5
) -> DataFrame:
    """Return the first ``n`` rows per group with their rank (``place``) and ``group_size``. Null keys form a group."""
    sizes = df.groupBy(col(group_col).alias("_group")).agg(
        count("*").alias("group_size")
    )
    return (
        top_k(df, n, order_by, [group_col])
        .join(sizes, col(group_col).eqNullSafe(col("_group")))
        .drop("_group")
    )


def sample_per_group(
    df: DataFrame, group_col: str, key_col: str, n: int = 2, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``n`` rows per group, numbered by ``draw_no``. Groups with fewer rows are dropped."""
    sampled = head_per_group(
        df.withColumn("_ticket", random_sort_key(key_col, "sample", seed)),
        group_col,
        ["_ticket"],
        n,
    )
    return (
        sampled.filter(col("group_size") >= n)
        .withColumnRenamed("place", "draw_no")
        .drop("_ticket")
    )


def with_class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Drop unlabelled rows, then add ``class_size`` and a ``weight`` that sums to the same total in every class."""
    labelled = df.filter(col(label_col).isNotNull())
    sizes = labelled.groupBy(label_col).agg(count("*").alias("class_size"))
    weights = sizes.withColumn(
        "weight", sizes.agg(avg("class_size")).scalar() / col("class_size")
    )
    return GroupLookup(weights, [label_col], "class_size").attach(labelled)
