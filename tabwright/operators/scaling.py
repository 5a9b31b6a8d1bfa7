"""Estimators that impute, clip and scale numeric columns. Nulls are ignored during fitting."""

from __future__ import annotations

from pyspark.sql.functions import expr

from tabwright.operators.columns import melt
from tabwright.operators.quantiles import QUARTILES, summarize_columns
from tabwright.operators.stages import ColumnEstimator, declare_param


class MedianImputer(ColumnEstimator):
    """Imputes nulls with the exact median, averaging the two middle values when the count is even."""

    formula_text = "coalesce({x}, {median})"

    def learn(self, df, columns, by):
        return summarize_columns(df, columns, {"median": 0.5}, by=by)


class Winsorizer(ColumnEstimator):
    """Clips values to a lower and an upper quantile so that outliers cannot dominate distances."""

    lower = declare_param("lower", "quantile of the lower bound")
    upper = declare_param("upper", "quantile of the upper bound")
    rankError = declare_param(
        "rankError",
        "allowed error in a bound's rank, as a share of the values; 0 is exact",
    )
    defaults = {"lower": 0.05, "upper": 0.95, "rankError": 0.0}
    formula_text = (
        "CASE WHEN {x} < {low} THEN {low} WHEN {x} > {high} THEN {high} ELSE {x} END"
    )

    def learn(self, df, columns, by):
        bounds = {"low": self.getOrDefault("lower"), "high": self.getOrDefault("upper")}
        return summarize_columns(
            df, columns, bounds, by=by, rank_error=self.getOrDefault("rankError")
        )


class MaxNormalizer(ColumnEstimator):
    """Divides by the signed maximum, or by 1 if the maximum is 0."""

    formula_text = "{x} / {peak}"
    inverse_text = "{x} * {peak}"

    def learn(self, df, columns, by):
        return (
            melt(df, columns, by)
            .groupBy(*by, "feature")
            .agg(expr("IF(max(value) = 0, 1, max(value)) AS peak"))
        )


class ZScoreScaler(ColumnEstimator):
    """Centres on the mean and divides by the population standard deviation. Constant columns map to 0."""

    formula_text = "({x} - {mean}) / IF({scale} = 0, double('inf'), {scale}) + 0"
    inverse_text = "{x} * {scale} + {mean}"

    def learn(self, df, columns, by):
        # Detect constant columns with min and max: merging partial variances can leave a small rounding error.
        scale = expr("stddev_pop(value) * int(min(value) < max(value)) AS scale")
        return (
            melt(df, columns, by)
            .groupBy(*by, "feature")
            .agg(expr("avg(value) AS mean"), scale)
        )


class QuartileScaler(ColumnEstimator):
    """Centres on the median and divides by the interquartile range (IQR), or by 1 if the IQR is 0."""

    formula_text = "({x} - {median}) / {spread}"
    inverse_text = "{x} * {spread} + {median}"

    def learn(self, df, columns, by):
        quartiles = summarize_columns(df, columns, QUARTILES, by=by)
        return quartiles.select(
            *by,
            "feature",
            expr("q2 AS median"),
            expr("IF(q3 = q1, 1, q3 - q1) AS spread"),
        )
