"""Test quantiles, descriptive statistics and group summaries."""

import numpy as np
import pytest
from pyspark.sql.functions import count

from tabwright.operators import groups, profile, quantiles
from tabwright.runtime import create_local_df
from tests.helpers import rows

QUANTILE_LEVELS = {"least": 0.0, "low": 0.05, "middle": 0.5, "odd": 0.777, "most": 1.0}


@pytest.mark.parametrize(
    ("buffer_values", "pivots"), [(100_000, 2_000), (500, 2_000), (20, 40)]
)
def test_quantiles_are_exact_regardless_of_refinement_passes(
    spark, monkeypatch, buffer_values, pivots
):
    monkeypatch.setattr(quantiles, "BUFFER_VALUES", buffer_values)
    monkeypatch.setattr(quantiles, "PIVOTS", pivots)
    monkeypatch.setattr(quantiles, "MERGE_FAN_IN", 3)
    rng, n = np.random.default_rng(1), 6_001
    columns = {
        "smooth": rng.normal(size=n),
        "narrow": 1e9 + rng.random(n) * 1e-3,
        "hot": np.where(rng.random(n) < 0.5, 3.0, rng.exponential(5, n)),
        "steps": np.repeat([0.0, 1.0], [n // 2, n - n // 2]),
        "gappy": np.where(rng.random(n) < 0.6, np.nan, rng.standard_cauchy(n)),
    }
    group_keys = rng.choice(
        ["big", "mid", "tiny", None], n, p=[0.7, 0.15, 0.002, 0.148]
    )
    values = [
        [None if np.isnan(value) else value for value in column]
        for column in columns.values()
    ]
    df = create_local_df(
        spark,
        zip(group_keys, *values),
        f"g string, {', '.join(f'{name} double' for name in columns)}",
    )
    summaries = quantiles.summarize_columns(
        df, list(columns), QUANTILE_LEVELS, [count("value").alias("n")], ["g"]
    ).collect()
    assert len(summaries) == 4 * len(columns)
    for row in summaries:
        group_values = columns[row.feature][group_keys == row.g]
        assert row.n == np.isfinite(group_values).sum()
        assert [row[name] for name in QUANTILE_LEVELS] == pytest.approx(
            np.nanquantile(group_values, list(QUANTILE_LEVELS.values())), rel=1e-14
        )


def test_estimated_percentiles_are_within_rank_error(spark):
    df = spark.range(300_000, numPartitions=16).selectExpr(
        "double(id * 7919 % 300000) AS x"
    )
    for row in profile.estimate_percentiles(
        df, ["x"], [5, 50, 95], rank_error=0.001
    ).collect():
        assert row.estimate == pytest.approx(3_000 * row.pct, abs=300)


def test_describe_includes_all_null_columns(spark):
    df = create_local_df(
        spark,
        [(1, None, 0.1), (2, None, 0.1), (4, None, 0.1)],
        "a int, b double, c double",
    )
    a, b, c = rows(profile.describe(df, df.columns))
    assert a == pytest.approx(
        ("a", 3, 7 / 3, np.std([1, 2, 4], ddof=1), 1, 1.5, 2, 3, 4)
    )
    assert b == ("b", 0, *[None] * 7)
    assert c[3] == 0


def test_reports_list_every_column_for_empty_input(spark):
    empty_df = create_local_df(spark, [], "a double, b double")
    assert rows(profile.column_profile(empty_df))[0] == (
        "a",
        1,
        "double",
        True,
        0,
        0,
        0,
        None,
    )
    assert rows(profile.describe(empty_df, ["a"])) == [("a", 0, *[None] * 7)]
    assert rows(profile.boxplot(empty_df, ["a"])) == [("a", *[None] * 5, 0, 0)]
    assert rows(profile.range_audit(empty_df, {"a": (0, 1)})) == [
        ("a", 0, 0, 0, *[None] * 4)
    ]
    assert rows(profile.correlations(empty_df, [("a", "b")])) == [("a", "b", 0, None)]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = create_local_df(
        spark,
        [(x,) for x in (-4.5, -4.0, 2.0, 3.0, 4.0, 5.0, 6.0, 12.0, 50.0)],
        "x double",
    )
    assert rows(profile.boxplot(df, ["x"])) == [("x", 2.0, 4.0, 6.0, -4.0, 12.0, 1, 1)]


def test_correlations_use_complete_pairs_and_are_null_for_constants(spark):
    values = [(1.0, 2.0, 0.1), (2.0, 4.0, 0.1), (3.0, 6.0, 0.1), (100.0, None, 0.1)]
    df = create_local_df(spark, values, "a double, b double, c double")
    actual = {
        (a, b): (n, r)
        for a, b, n, r in rows(profile.correlation_matrix(df, df.columns))
    }
    assert len(actual) == 9
    assert actual["a", "b"] == actual["b", "a"] == (3, pytest.approx(1))
    assert actual["a", "c"] == actual["c", "c"] == (4, None)


def test_anova_ignores_unlabelled_rows(spark):
    values = [
        (x, 7.0, label)
        for x, label in [(1, 0), (2, 0), (3, 0), (4, 1), (5, 1), (6, 1), (99, None)]
    ]
    df = create_local_df(spark, values, "x int, flat double, label int")
    assert rows(profile.anova_scores(df, ["x", "flat"], "label")) == [
        ("flat", None),
        ("x", pytest.approx(13.5)),
    ]


def test_argmax_breaks_ties_by_lowest_id(spark):
    df = create_local_df(
        spark,
        [(9, 5.0, 1.0, None), (3, 5.0, 0.0, None)],
        "id long, a double, b double, c double",
    )
    argmax_df = profile.argmax_rows(df, ["a", "b", "c"], "id").select(
        "feature", "max_value", "n_tied", "id"
    )
    assert rows(argmax_df) == [("a", 5.0, 2, 3), ("b", 1.0, 1, 9)]


def test_group_sizes_and_cluster_and_noise_counts(spark):
    df = create_local_df(spark, [(0,), (0,), (0,), (5,), (-1,), (-1,)], "cluster int")
    assert rows(groups.group_sizes(df, "cluster")) == [
        (-1, 2, 33.33),
        (0, 3, 50.0),
        (5, 1, 16.67),
    ]
    assert rows(groups.count_clusters_and_noise(df)) == [(2, 2)]


def test_sample_per_group_skips_small_groups_and_is_uniform(spark):
    df = spark.range(4_001).selectExpr("id", "id div 4 AS g")
    sampled = rows(groups.sample_per_group(df, "g", "id").select("g", "draw_no", "id"))
    assert [row[:2] for row in sampled] == [
        (group, draw) for group in range(1_000) for draw in (1, 2)
    ]
    assert np.bincount([row[2] % 4 for row in sampled]) == pytest.approx(
        [500] * 4, abs=60
    )
    assert sampled == rows(
        groups.sample_per_group(df.repartition(3), "g", "id").select(
            "g", "draw_no", "id"
        )
    )
