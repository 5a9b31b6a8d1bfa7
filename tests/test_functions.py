"""Test scalar expressions, vector distances and seeded random number generation."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from tabwright.functions import scalar
from tabwright.functions.draws import random_sort_key, uniform, uniform_from_ids
from tabwright.functions.sql_text import number
from tabwright.functions.vectors import (
    minkowski_distance,
    nearest_centre,
    squared_distances,
)
from tabwright.runtime import create_local_df


def evaluate(spark, expression, data_type, values):
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_finite_or_null_replaces_nan_and_infinity(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, scalar.finite_or_null("x"), "double", values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_safe_div_is_null_for_zero_divisors_and_overflow(spark):
    assert evaluate(
        spark, scalar.safe_div(lit(1e300), "x"), "double", [4.0, 0.0, 1e-300]
    ) == [2.5e299, None, None]


def test_percent_rounds_half_to_even(spark):
    assert evaluate(
        spark, scalar.percent("x", lit(20_000)), "long", [1, 3, 5, 535]
    ) == [0.0, 0.02, 0.02, 2.68]
    assert evaluate(spark, scalar.percent("x", lit(0)), "long", [0]) == [None]


def test_wrap_periodic_truncates_toward_zero(spark):
    values = [-5.7, 360.0, 725.0, -0.4, 3.6e20 + 2**16, math.nan, None]
    expected = [355, 0, 5, 0, int(3.6e20 + 2**16) % 360, None, None]
    assert evaluate(spark, scalar.wrap_periodic("x"), "double", values) == expected


def test_extract_leading_number_parses_only_numeric_prefix(spark):
    cases = {
        "-7": -7,
        "\t\r\n +1.5 dB": 1.5,
        "-.25": -0.25,
        "8.3E+00\n12": 8.3,
        "3.": 3,
        "2e": 2,
    }
    cases |= dict.fromkeys(["gain = 3", "NaN", "", "1e999", "x\n5", None])
    assert evaluate(spark, scalar.extract_leading_number("x"), "string", cases) == list(
        cases.values()
    )


def test_polar_to_cartesian(spark):
    [point] = evaluate(
        spark, array(*scalar.polar_to_cartesian("x", lit(2))), "int", [-135]
    )
    assert point == pytest.approx([-math.sqrt(2), -math.sqrt(2)])


@pytest.mark.parametrize("order", [1, 1.5, 2, 3])
def test_minkowski_distance(spark, order):
    [actual] = evaluate(
        spark,
        minkowski_distance("x", lit([1.0, 1.0]), order),
        "array<double>",
        [[4.0, -3.0]],
    )
    assert actual == pytest.approx((3**order + 4**order) ** (1 / order))


def test_nearest_centre_breaks_ties_by_lowest_index(spark):
    points_df = create_local_df(spark, [([0.3],), ([0.6],)], "vector array<double>")
    actual = points_df.select(nearest_centre(np.array([[0.5], [0.1]]))).collect()
    assert [tuple(row[0]) for row in actual] == [(0.2, 0), (0.1, 0)]


def test_numeric_sql_literals_round_trip_exactly(spark):
    values = [0.1, -1e-300, 1e22, 1 / 3, math.inf, None]
    assert list(spark.sql(f"SELECT {', '.join(map(number, values))}").first()) == values


def test_identical_vectors_have_zero_distance():
    vectors = np.random.default_rng(0).normal(50, 30, (2_000, 9))
    assert not squared_distances(vectors, vectors).diagonal().any()


def test_random_sort_key_is_md5_of_seed_purpose_and_key(spark):
    assert evaluate(spark, random_sort_key("x", "split"), "long", [7]) == [
        hashlib.md5(b"42:split:7").hexdigest()
    ]


def test_random_samples_are_uniform_and_uncorrelated(spark):
    spark_samples = np.array(
        spark.range(20_000)
        .select(uniform("id", purpose="a"), uniform("id", purpose="b"))
        .collect()
    ).T
    numpy_samples = np.array(
        [uniform_from_ids(np.arange(-10_000, 10_000), seed) for seed in (1, 2)]
    )
    for samples in (spark_samples, numpy_samples):
        assert np.histogram(samples, 4, (0, 1))[0] / samples.size == pytest.approx(
            [0.25] * 4, abs=0.01
        )
        assert abs(np.corrcoef(samples)[0, 1]) < 0.03
