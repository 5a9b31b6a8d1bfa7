"""Schema checks and projections. None of these starts a job."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tabwright.functions.sql_text import as_column, quoted

OnMissing = Literal["error", "skip"]


class MissingColumnsError(ValueError):
    """A table lacks columns that a job needs. ``absent`` holds their names, sorted."""

    def __init__(self, absent: Iterable[str]):
        self.absent = sorted(absent)
        super().__init__(f"Absent required columns: {self.absent}")


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the table if it has all the columns; otherwise fail and name every absent one."""
    absent = set(columns) - set(df.columns)
    if absent:
        raise MissingColumnsError(absent)
    return df


def select_columns(
    df: DataFrame, columns: Sequence[str], on_missing: OnMissing = "error"
) -> DataFrame:
    """The named columns, in the given order."""
    if on_missing == "error":
        require_columns(df, columns)
    present = set(df.columns)
    return df.selectExpr(*[quoted(name) for name in columns if name in present])


def drop_columns(
    df: DataFrame, columns: Sequence[str], on_missing: OnMissing = "error"
) -> DataFrame:
    """All but the named columns."""
    if on_missing == "error":
        require_columns(df, columns)
    return df.drop(*columns)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """The names of the numeric columns, less keys and labels listed in ``exclude``."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def cast_label(df: DataFrame, label: str, data_type: str) -> DataFrame:
    """Give the target column another type, such as ``string`` or ``int``."""
    return require_columns(df, [label]).withColumn(
        label, as_column(label).cast(data_type)
    )


def nonfinite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and the infinities with null in every floating-point column."""
    floating = {
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    }
    guarded = "IF(abs({0}) < double('inf'), {0}, NULL) AS {0}"
    return df.selectExpr(
        *[
            guarded.format(quoted(name)) if name in floating else quoted(name)
            for name in df.columns
        ]
    )


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One ``(feature, value)`` row per cell of the columns, nulls included, beside the ``keep`` columns."""
    kept = [quoted(name) for name in keep]
    names = [quoted(name) for name in columns]
    doubles = require_columns(df, [*keep, *columns]).selectExpr(
        *kept, *[f"double({name}) AS {name}" for name in names]
    )
    return doubles.unpivot(kept, names, "feature", "value")


def melt_pairs(
    df: DataFrame, pairs: Sequence[tuple[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """One row of doubles ``a`` and ``b`` per row and pair of columns, with the pair's position as ``slot``."""
    require_columns(df, [*keep, *[name for pair in pairs for name in pair]])
    cells = ", ".join(
        f"{slot}, double({quoted(a)}), double({quoted(b)})"
        for slot, (a, b) in enumerate(pairs)
    )
    return df.selectExpr(
        *map(quoted, keep), f"stack({len(pairs)}, {cells}) AS (slot, a, b)"
    )
