"""Base classes for the library's ``pyspark.ml`` stages, which can be used in a ``Pipeline`` and persisted.

Stages expect missing values to be null. The table readers convert NaN and infinite values to null;
use ``nonfinite_to_null`` for data from other sources.

To write a custom stage that fits per-column statistics, subclass ``ColumnEstimator``: implement
``learn`` to aggregate the statistics and set ``formula_text`` to the SQL that applies them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, DoubleType

from tabwright.functions.sql_text import number, quoted
from tabwright.operators.columns import require_columns
from tabwright.runtime import collect_bounded, create_local_df

MAX_FITTED_ROWS = 100_000


def declare_param(name: str, doc: str) -> Param:
    """Declare a parameter on a stage class."""
    return Param(Params._dummy(), name, doc)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that accepts its parameters as keyword arguments and persists them as JSON."""

    defaults: dict = {}

    def __init__(self, **params):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**params)


class GroupedStage(Stage, HasInputCols):
    """A stage that can keep separate fitted statistics for each value of ``groupCol``, such as each fold."""

    groupCol = declare_param(
        "groupCol", "integer or text column whose values are fitted separately"
    )

    def groups(self) -> list[str]:
        """Return the grouping column as a list, or an empty list if it is not set."""
        group_col = (
            self.getOrDefault("groupCol") if self.isDefined("groupCol") else None
        )
        return [group_col] if group_col else []


class FittedColumns(Model, GroupedStage):
    """Transforms each input column with a SQL formula over its fitted statistics. Never refits on new data."""

    formula = declare_param(
        "formula", "SQL for the new value, over {x} and the fitted names"
    )
    inverse = declare_param("inverse", "SQL that undoes the formula, if there is one")
    names = declare_param("names", "names of the fitted values")
    fitted = declare_param(
        "fitted", "one [group, column, values] entry per fitted column"
    )

    def learned(self, name: str, group=None) -> dict[str, float | None]:
        """Return the named statistic, such as ``median``, for every fitted column."""
        index = self.getOrDefault("names").index(name)
        return {
            column: values[index]
            for key, column, values in self.getOrDefault("fitted")
            if key == group
        }

    def inverse_transform(self, df: DataFrame) -> DataFrame:
        """Map transformed columns back to their original units."""
        if not self.getOrDefault("inverse"):
            raise ValueError("This transform cannot be undone")
        return self._apply(df, self.getOrDefault("inverse"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._apply(dataset, self.getOrDefault("formula"))

    def _apply(self, df: DataFrame, formula: str) -> DataFrame:
        columns = self.getInputCols()
        names = self.getOrDefault("names")
        require_columns(df, [*self.groups(), *columns])
        offsets = {column: index * len(names) for index, column in enumerate(columns)}
        n_stats = len(columns) * len(names)
        group_stats = {}
        for group, column, values in self.getOrDefault("fitted"):
            group_stats.setdefault(group, [None] * n_stats)[
                offsets[column] : offsets[column] + len(names)
            ] = values
        joined, stat_exprs = self._with_numbers(df, group_stats, n_stats)

        def render_formula(column: str) -> str:
            column_stats = dict(zip(names, stat_exprs[offsets[column] :]))
            return f"{formula.format(x=f'double({quoted(column)})', **column_stats)} AS {quoted(column)}"

        return joined.selectExpr(
            *[
                render_formula(name) if name in offsets else quoted(name)
                for name in df.columns
            ]
        )

    def _with_numbers(
        self, df: DataFrame, group_stats: dict, n_stats: int
    ) -> tuple[DataFrame, list[str]]:
        """Expose each group's ``n_stats`` statistics to SQL: as literals if ungrouped, else via a broadcast join."""
        if not self.groups():
            return df, [
                number(value) for value in group_stats.get(None, [None] * n_stats)
            ]
        schema = (
            df.select(*self.groups())
            .schema.toNullable()
            .add("_fitted", ArrayType(DoubleType()))
        )
        # Safe to broadcast: fitting fails if it produces more than MAX_FITTED_ROWS rows.
        stats_df = broadcast(
            create_local_df(df.sparkSession, group_stats.items(), schema)
        )
        return df.join(stats_df, self.groups(), "left"), [
            f"_fitted[{index}]" for index in range(n_stats)
        ]


class ColumnEstimator(Estimator, GroupedStage):
    """Fits per-column statistics, sharing the same scans across all input columns and groups."""

    formula_text: str
    inverse_text: str | None = None

    def learn(
        self, df: DataFrame, columns: Sequence[str], by: Sequence[str]
    ) -> DataFrame:
        """Return one row per group and ``feature``, with a double column for each statistic in the formula."""
        raise NotImplementedError

    def _fit(self, dataset: DataFrame) -> FittedColumns:
        columns, by = self.getInputCols(), self.groups()
        stats_df = self.learn(require_columns(dataset, [*by, *columns]), columns, by)
        names = [name for name in stats_df.columns if name not in (*by, "feature")]
        rows = collect_bounded(
            stats_df, MAX_FITTED_ROWS, "pairs of group and column to fit"
        )
        return FittedColumns(
            inputCols=columns,
            groupCol=by[0] if by else None,
            formula=self.formula_text,
            inverse=self.inverse_text,
            names=names,
            fitted=[
                [
                    row[by[0]] if by else None,
                    row["feature"],
                    [row[name] for name in names],
                ]
                for row in rows
            ],
        )
