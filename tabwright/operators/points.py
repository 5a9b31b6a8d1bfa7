"""Standardised feature vectors, the common input of all distance-based operators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tabwright.functions.vectors import assemble_vector
from tabwright.operators.pca import PrincipalComponents, PrincipalComponentsModel
from tabwright.operators.scaling import ZScoreScaler
from tabwright.operators.stages import FittedColumns
from tabwright.runtime import create_local_df


@dataclass
class StandardizedPoints:
    """Converts rows to z-scored vectors, with inverse scaling and a 2D PCA projection.

    The ``features`` columns must have no missing values.
    """

    rows: DataFrame
    key: str
    features: Sequence[str]

    @cached_property
    def scaler(self) -> FittedColumns:
        """The z-score scaler fitted on ``rows``."""
        return ZScoreScaler(inputCols=list(self.features)).fit(self.rows)

    @cached_property
    def plane(self) -> PrincipalComponentsModel:
        """The two-component PCA model fitted on the z-scores."""
        return PrincipalComponents(inputCols=list(self.features), k=2).fit(
            self.scaler.transform(self.rows)
        )

    def points(self, label: str | None = None) -> DataFrame:
        """Return each row's ``id`` and standardised ``vector``, plus a ``label`` column if one is given."""
        label_cols = [col(label).alias("label")] if label else []
        return self.scaler.transform(self.rows).select(
            col(self.key).alias("id"), assemble_vector(self.features), *label_cols
        )

    def centres(self, centroids: np.ndarray) -> DataFrame:
        """Convert a centroid matrix to a DataFrame of ``cluster`` and ``vector``."""
        return create_local_df(
            self.rows.sparkSession,
            enumerate(centroids.tolist()),
            "cluster int, vector array<double>",
        )

    def in_units(self, points: DataFrame) -> DataFrame:
        """Replace ``vector`` with the features in their original units."""
        return self.scaler.inverse_transform(self._spread(points))

    def on_plane(self, points: DataFrame) -> DataFrame:
        """Replace ``vector`` with its projections onto the first two principal components, ``pc1`` and ``pc2``."""
        projected = self.plane.transform(self._spread(points))
        return projected.selectExpr(
            *points.drop("vector").columns,
            "get(components, 0) pc1",
            "get(components, 1) pc2",
        )

    def _spread(self, points: DataFrame) -> DataFrame:
        feature_cols = {
            name: expr(f"vector[{i}]") for i, name in enumerate(self.features)
        }
        return points.withColumns(feature_cols).drop("vector")
