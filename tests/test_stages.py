"""Test fitted transformers: output values, independence from test data, and persistence."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabwright.operators.columns import melt
from tabwright.operators.encoding import (
    AnovaSelector,
    DeclaredIndicators,
    LevelEncoder,
    ModeImputer,
)
from tabwright.operators.pca import PrincipalComponents
from tabwright.operators.scaling import (
    MaxNormalizer,
    MedianImputer,
    QuartileScaler,
    Winsorizer,
    ZScoreScaler,
)
from tabwright.operators.stages import ColumnEstimator
from tabwright.runtime import create_local_df
from tests.helpers import rows


def create_column_df(spark, values, data_type="double"):
    return create_local_df(spark, enumerate(values), f"id long, x {data_type}")


def fit_transform(spark, estimator_cls, values):
    df = create_column_df(spark, values)
    return [x for _, x in rows(estimator_cls(inputCols=["x"]).fit(df).transform(df))]


@pytest.mark.parametrize(
    ("stage", "values", "expected"),
    [
        (MedianImputer, [1, 2, 3, 4, None], [1, 2, 3, 4, 2.5]),
        (Winsorizer, [1, 2, 3, 4, 100, None], [1.2, 2, 3, 4, 80.8, None]),
        (MaxNormalizer, [-4, 2], [-2, 1]),
        (MaxNormalizer, [-3, 0], [-3, 0]),
        (ZScoreScaler, [1, 3, None], [-1, 1, None]),
        (ZScoreScaler, [0.1] * 7 + [None], [0] * 7 + [None]),
        (QuartileScaler, [1, 2, 3, 4, 5], [-1, -0.5, 0, 0.5, 1]),
        (QuartileScaler, [2, 2, 2, 2, 9], [0, 0, 0, 0, 7]),
    ],
)
def test_fit_transform_returns_expected_values(spark, stage, values, expected):
    assert fit_transform(spark, stage, values) == pytest.approx(expected)


def test_scaling_is_invertible_but_winsorization_is_not(spark):
    df = create_column_df(spark, [1.0, 2.0, 7.0])
    scaler = ZScoreScaler(inputCols=["x"]).fit(df)
    assert [
        x for _, x in rows(scaler.inverse_transform(scaler.transform(df)))
    ] == pytest.approx([1, 2, 7])
    with pytest.raises(ValueError, match="cannot be undone"):
        Winsorizer(inputCols=["x"]).fit(df).inverse_transform(df)


def test_mode_imputer_breaks_ties_by_smallest_value_per_group(spark):
    df = create_local_df(
        spark,
        [(0, "b"), (0, "a"), (0, None), (1, "c"), (1, None), (2, None)],
        "g int, x string",
    )
    assert (
        rows(
            ModeImputer(inputCols=["x"])
            .fit(df)
            .transform(df.filter("x IS NULL").select("x"))
        )
        == [("a",)] * 3
    )
    grouped_imputer = ModeImputer(inputCols=["x"], groupCol="g").fit(df)
    assert rows(grouped_imputer.transform(df.filter("x IS NULL"))) == [
        (0, "a"),
        (1, "c"),
        (2, None),
    ]


def test_level_encoder_matches_exactly_and_encodes_unseen_levels_as_zeros(spark):
    encoder = LevelEncoder(inputCol="x", dropFirst=True).fit(
        create_column_df(spark, ["m", "M", "", 'é"\\', None], "string")
    )
    assert encoder.indicator_names() == ["x_M", "x_m", 'x_é"\\']
    encoded_df = encoder.transform(
        create_column_df(spark, ["m", 'é"\\', "", "new", None], "string")
    )
    assert [row[2] for row in rows(encoded_df)] == [
        [0, 1, 0],
        [0, 0, 1],
        [0, 0, 0],
        [0, 0, 0],
        [0, 0, 0],
    ]


def test_declared_levels_get_a_column_even_if_absent(spark):
    stage = DeclaredIndicators(inputCol="x", levels={"is_m": "M", "is_i": "I"})
    encoded_df = stage.transform(
        create_column_df(spark, ["F", "M", "X", None], "string")
    )
    assert [row[2:] for row in rows(encoded_df)] == [(0, 0), (1, 0), (0, 0), (0, 0)]


def test_anova_selector_keeps_top_k_features(spark):
    df = spark.range(100).selectExpr(
        "id % 2 AS y", "sin(id) AS noise", "id % 2 + cos(id) / 9 AS good", "1D AS flat"
    )
    selector = AnovaSelector(
        inputCols=["noise", "good", "flat"], labelCol="y", k=1
    ).fit(df)
    assert [entry[0] for entry in selector.ranking()] == ["good", "noise", "flat"]
    assert selector.transform(df).columns == ["y", "good"]


def test_whitening_gives_unit_covariance_and_skips_zero_variance_components(spark):
    df = spark.range(400).selectExpr(
        "int(id % 2) g", "9 + sin(id) a", "sin(id) + cos(id * id) * (id % 2) b", "4D c"
    )
    model = PrincipalComponents(
        inputCols=["a", "b", "c"], groupCol="g", whiten=True
    ).fit(df)
    for group, variances in enumerate([[1, 0], [1, 1]]):
        whitened = np.array(
            [
                row.components
                for row in model.transform(df).filter(col("g") == group).collect()
            ]
        )
        assert whitened.mean(axis=0) == pytest.approx([0, 0], abs=1e-9)
        assert np.cov(whitened.T) == pytest.approx(np.diag(variances), abs=1e-9)


def test_custom_estimator_requires_only_aggregate_and_formula(spark):
    class ShiftToZero(ColumnEstimator):
        formula_text = "{x} - {least}"

        def learn(self, df, columns, by):
            return (
                melt(df, columns, by)
                .groupBy(*by, "feature")
                .agg(F.min("value").alias("least"))
            )

    assert fit_transform(spark, ShiftToZero, [5, 7]) == [0, 2]
