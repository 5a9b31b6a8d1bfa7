"""Principal component analysis (PCA) from a single covariance aggregation, globally or per group."""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasOutputCol
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, avg, col, count, covar_pop, lit

from tabwright.functions.sql_text import as_column
from tabwright.functions.vectors import from_matrix, to_matrix, assemble_vector
from tabwright.operators.columns import melt, require_columns
from tabwright.operators.stages import MAX_FITTED_ROWS, GroupedStage, declare_param
from tabwright.runtime import collect_bounded, create_local_df

# Components below this explained variance ratio are rounding noise and cannot be whitened.
NEGLIGIBLE_VARIANCE = 1e-12


class PrincipalComponents(Estimator, GroupedStage, HasOutputCol):
    """Fits PCA on columns without nulls. Each component's largest loading by magnitude is made positive."""

    k = declare_param("k", "the most components to keep; all if unset")
    varianceKept = declare_param(
        "varianceKept",
        "keep the fewest components whose share of the variance exceeds this",
    )
    whiten = declare_param(
        "whiten", "whether to scale every component to a sample variance of 1"
    )
    defaults = {
        "k": None,
        "varianceKept": 1.0,
        "whiten": False,
        "outputCol": "components",
    }

    def _fit(self, dataset: DataFrame) -> PrincipalComponentsModel:
        by, columns = self.groups(), self.getInputCols()
        covariates = {
            f"_partner_{i}": as_column(name).cast("double")
            for i, name in enumerate(columns)
        }
        melted = melt(
            require_columns(dataset, [*by, *columns]).withColumns(covariates),
            columns,
            [*by, *covariates],
        )
        covariance_row = array(*[covar_pop("value", name) for name in covariates])
        moments = melted.groupBy(*by, "feature").agg(
            count("*"), avg("value"), covariance_row
        )
        moments = sorted(
            collect_bounded(
                moments, 2 * MAX_FITTED_ROWS // (len(columns) + 1), "columns to fit"
            )
        )
        fitted = []
        for group, group_rows in groupby(
            moments, key=lambda row: row[0] if by else None
        ):
            moments_by_column = {row["feature"]: row[-3:] for row in group_rows}
            counts, means, covariance = map(
                np.array, zip(*map(moments_by_column.get, columns))
            )
            covariance = covariance * counts / np.maximum(counts - 1, 1)
            variances, axes = np.linalg.eigh(covariance)
            variances = np.maximum(variances[::-1], 0)
            axes = axes.T[::-1]
            axes = (
                axes
                * np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[
                    :, None
                ]
            )
            fitted.append([group, means.tolist(), variances.tolist(), axes.tolist()])
        shared_params = {
            name: self.getOrDefault(name) for name in (*self.defaults, "inputCols")
        }
        return PrincipalComponentsModel(
            groupCol=by[0] if by else None, fitted=fitted, **shared_params
        )


class PrincipalComponentsModel(Model, GroupedStage, HasOutputCol):
    """Adds an array of each centred row's projections, zero-padded for groups that retain fewer components."""

    k = declare_param("k", "the most components to keep; all if unset")
    varianceKept = declare_param(
        "varianceKept",
        "keep the fewest components whose share of the variance exceeds this",
    )
    whiten = declare_param(
        "whiten", "whether to scale every component to a sample variance of 1"
    )
    fitted = declare_param(
        "fitted", "one [group, means, variances, axes] entry per group"
    )

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the retained components' loadings with their individual and cumulative explained variance ratios."""
        rows = []
        for _, _, variances, axes in self.getOrDefault("fitted"):
            total = sum(variances)
            for index in range(self._kept(np.array(variances))):
                ratios = (
                    (variances[index] / total, sum(variances[: index + 1]) / total)
                    if total
                    else (None, None)
                )
                rows += [
                    (index + 1, name, loading, *ratios)
                    for name, loading in zip(self.getInputCols(), axes[index])
                ]
        schema = "component int, feature string, loading double, variance_ratio double, cumulative_ratio double"
        return create_local_df(spark, rows, schema)

    def kept_counts(self) -> dict:
        """Return the number of retained components per group."""
        return {
            group: self._kept(np.array(variances))
            for group, _, variances, _ in self.getOrDefault("fitted")
        }

    def _kept(self, variances: np.ndarray) -> int:
        total = variances.sum()
        target_ratio = self.getOrDefault("varianceKept")
        n_components = min(self.getOrDefault("k") or len(variances), len(variances))
        if target_ratio < 1:
            n_components = min(
                n_components,
                int((np.cumsum(variances) <= target_ratio * total).sum()) + 1,
            )
        if self.getOrDefault("whiten"):
            n_components = min(
                n_components, int((variances > NEGLIGIBLE_VARIANCE * total).sum())
            )
        return n_components

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = self.getInputCols()
        fitted = self.getOrDefault("fitted")
        output_dim = max(
            (self._kept(np.array(variances)) for _, _, variances, _ in fitted),
            default=0,
        )
        projections = {}
        for group, means, variances, axes in fitted:
            n_components, weights = self._kept(np.array(variances)), np.zeros(
                (output_dim, len(columns))
            )
            weights[:n_components] = np.array(axes)[:n_components]
            if self.getOrDefault("whiten"):
                weights[:n_components] /= np.sqrt(variances[:n_components])[:, None]
            projections[group if self.groups() else 0] = (np.array(means), weights.T)

        def project(vectors: pa.Array, groups: pa.Array) -> pa.Array:
            points = to_matrix(vectors)
            group_ids = groups.to_numpy(zero_copy_only=False)
            components = np.full((len(points), output_dim), np.nan)
            for group in projections.keys() & set(groups.unique().to_pylist()):
                means, weights = projections[group]
                components[group_ids == group] = (
                    points[group_ids == group] - means
                ) @ weights
            return from_matrix(components)

        group_col = col(*self.groups()) if self.groups() else lit(0)
        projected = arrow_udf(project, "array<double>")(
            assemble_vector(columns), group_col
        )
        return require_columns(dataset, columns).withColumn(
            self.getOutputCol(), projected
        )
