"""Pipeline stages for categorical columns, derived features and feature selection."""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasLabelCol, HasOutputCol
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    concat,
    expr,
    from_json,
    lit,
    map_from_arrays,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from tabwright.functions.sql_text import as_column, quoted
from tabwright.operators.cleaning import Ratio, add_ratios, drop_null_rows
from tabwright.operators.columns import require_columns
from tabwright.operators.profile import anova_scores
from tabwright.operators.stages import (
    MAX_FITTED_ROWS,
    GroupedStage,
    Stage,
    declare_param,
)
from tabwright.runtime import collect_bounded

MAX_LEVELS = 100_000
MAX_LEVEL_BYTES = 8 << 20


class ModeImputer(Estimator, GroupedStage):
    """Imputes nulls in categorical columns with the mode, breaking ties by the smallest value."""

    def _fit(self, dataset: DataFrame) -> ModeImputerModel:
        keys, modes = self.groups(), {}
        for name in self.getInputCols():
            counts = (
                drop_null_rows(dataset, [name])
                .groupBy(*keys, as_column(name).alias("level"))
                .count()
            )
            modes_df = counts.groupBy(*keys).agg(
                expr("min(struct(-count, level)).level AS level")
            )
            rows = collect_bounded(modes_df, MAX_FITTED_ROWS, "groups to fit")
            modes[name] = [[row[keys[0]] if keys else None, row.level] for row in rows]
        return ModeImputerModel(
            inputCols=self.getInputCols(),
            groupCol=keys[0] if keys else None,
            modes=modes,
        )


class ModeImputerModel(Model, GroupedStage):
    """Imputes nulls with the fitted modes."""

    modes = declare_param("modes", "for each column, one [group, mode] entry per group")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        imputed_cols = {}
        for name, entries in self.getOrDefault("modes").items():
            groups = [group for group, _ in entries]
            levels = [level for _, level in entries]
            if not self.groups():
                imputed_cols[name] = coalesce(as_column(name), lit(levels[0]))
            elif entries:
                group_mode = map_from_arrays(lit(groups), lit(levels))[
                    as_column(self.groups()[0])
                ]
                imputed_cols[name] = coalesce(as_column(name), group_mode)
        return require_columns(dataset, self.getInputCols()).withColumns(imputed_cols)


class LevelEncoder(Estimator, Stage, HasInputCol, HasOutputCol):
    """Learns the levels of a categorical column, sorted by code point, for one-hot encoding."""

    dropFirst = declare_param(
        "dropFirst", "whether the first level is a baseline without an indicator"
    )
    defaults = {"dropFirst": False, "outputCol": "indicators"}

    def _fit(self, dataset: DataFrame) -> LevelEncoderModel:
        name = self.getInputCol()
        seen = (
            drop_null_rows(dataset, [name])
            .select(as_column(name).cast("string"))
            .distinct()
        )
        levels = sorted(
            level
            for (level,) in collect_bounded(
                seen, MAX_LEVELS, f"levels of {name} to one-hot encode"
            )
        )
        if sum(len(level.encode()) for level in levels) > MAX_LEVEL_BYTES:
            raise ValueError(
                f"The levels of {name} have more than {MAX_LEVEL_BYTES:,} bytes"
            )
        encoded_levels = levels[1:] if self.getOrDefault("dropFirst") else levels
        return LevelEncoderModel(
            inputCol=name, outputCol=self.getOutputCol(), levels=encoded_levels
        )


class LevelEncoderModel(Model, Stage, HasInputCol, HasOutputCol):
    """Adds an array of 0/1 indicators, one per fitted level. Nulls and unseen values encode as all zeros.

    An array is used because levels that differ only in case would collide as column names.
    """

    levels = declare_param("levels", "the levels that have an indicator, in order")

    def indicator_names(self) -> list[str]:
        """Return the indicator names, formatted as ``<inputCol>_<level>``."""
        return [
            f"{self.getInputCol()}_{level}" for level in self.getOrDefault("levels")
        ]

    def hot_name(self) -> Column:
        """Return the name of each row's active indicator, or null if there is none."""
        value = as_column(self.getInputCol()).cast("string")
        return when(
            array_contains(self._levels(), value),
            concat(lit(f"{self.getInputCol()}_"), value),
        )

    def _levels(self) -> Column:
        return from_json(lit(json.dumps(self.getOrDefault("levels"))), "array<string>")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        value = as_column(self.getInputCol()).cast("string")
        indicators = transform(
            self._levels(), lambda level: level.eqNullSafe(value).cast("int")
        )
        return require_columns(dataset, [self.getInputCol()]).withColumn(
            self.getOutputCol(), indicators
        )


class DeclaredIndicators(Transformer, Stage, HasInputCol):
    """Adds a 0/1 column for each declared level, whether or not it occurs in the data. Requires no fitting."""

    levels = declare_param("levels", "the exact level for each new column's name")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        value = as_column(self.getInputCol())
        indicators = {
            name: value.eqNullSafe(level).cast("int")
            for name, level in self.getOrDefault("levels").items()
        }
        return require_columns(dataset, [self.getInputCol()]).withColumns(indicators)


class RatioFeatures(Transformer, Stage):
    """Adds ratio columns, which are null where undefined, and drops rows with a null in any required feature."""

    ratios = declare_param(
        "ratios", "numerator, denominator and power for each new column's name"
    )
    required = declare_param("required", "columns in which a null removes the row")
    defaults = {"required": []}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ratios = {
            name: Ratio(*ratio) for name, ratio in self.getOrDefault("ratios").items()
        }
        return drop_null_rows(
            add_ratios(dataset, ratios), self.getOrDefault("required")
        )


class FeatureAssembler(Transformer, Stage, HasInputCols):
    """Concatenates numeric and array columns into ``vector`` and MLlib ``features``. Null scalars become 0."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        array_exprs = [
            (
                f"CAST({quoted(name)} AS array<double>)"
                if isinstance(dataset.schema[name].dataType, ArrayType)
                else f"array(coalesce(double({quoted(name)}), 0))"
            )
            for name in self.getInputCols()
        ]
        assembled = dataset.withColumn(
            "vector", expr(f"concat({', '.join(array_exprs)})")
        )
        return assembled.withColumn("features", array_to_vector("vector"))


class AnovaSelector(Estimator, Stage, HasInputCols, HasLabelCol):
    """Selects the top ``k`` features by one-way ANOVA F score."""

    k = declare_param("k", "how many columns to keep")
    defaults = {"k": 3}

    def _fit(self, dataset: DataFrame) -> AnovaSelectorModel:
        scores = dict.fromkeys(self.getInputCols())
        scores.update(
            anova_scores(dataset, self.getInputCols(), self.getLabelCol()).collect()
        )
        ranked = sorted(
            scores.items(), key=lambda item: (item[1] is None, -(item[1] or 0), item[0])
        )
        return AnovaSelectorModel(
            ranked=[list(item) for item in ranked], k=self.getOrDefault("k")
        )


class AnovaSelectorModel(Model, Stage):
    """Drops the columns that were not selected."""

    ranked = declare_param(
        "ranked", "one [column, F score] entry per candidate, best first, ties by name"
    )
    k = declare_param("k", "how many columns to keep")

    def ranking(self) -> list[tuple[str, float | None, int, bool]]:
        """Return ``(name, score, rank, selected)`` for each candidate feature. Ranks start at 1."""
        ranked = enumerate(self.getOrDefault("ranked"), 1)
        return [
            (name, score, rank, rank <= self.getOrDefault("k"))
            for rank, (name, score) in ranked
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(
            *[name for name, _, _, selected in self.ranking() if not selected]
        )
