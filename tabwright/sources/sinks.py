"""Writers for results and reports. Each creates its directories and overwrites its previous output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabwright.operators.ordering import with_global_row_number

VALUES_PER_ARRAY = 100_000


def write_csv(df: DataFrame, output: str, name: str) -> None:
    """Write ``<output>/<name>.csv`` with a header in every part file and nulls as empty fields."""
    options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.mode("overwrite").options(**options).csv(f"{output}/{name}.csv")


def write_tables(output: str, **tables: DataFrame) -> None:
    """Write each table as ``<output>/<name>.parquet``."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{output}/{name}.parquet")


def write_model(model: MLWritable, output: str, name: str = "model") -> None:
    """Save a fitted stage or pipeline to ``<output>/<name>``. Reload it with its class's ``load`` method."""
    model.write().overwrite().save(f"{output}/{name}")


def write_predictions(df: DataFrame, output: str, keys: Sequence[str]) -> None:
    """Write predictions sorted by key in two JSON formats. ``df`` is scanned several times.

    ``predictions.json`` has one object per row. ``prediction_arrays.json`` has only the values, as one
    JSON array of up to ``VALUES_PER_ARRAY`` elements per line. Part files are ordered by file name.
    """
    predictions_df = df.select(*keys, "prediction")
    predictions_df.orderBy(*keys).write.mode("overwrite").json(
        f"{output}/predictions.json", ignoreNullFields=False
    )
    arrays_df = (
        with_global_row_number(predictions_df, keys)
        .groupBy(expr(f"(place - 1) div {VALUES_PER_ARRAY} AS line"))
        .agg(
            expr(
                "to_json(sort_array(collect_list(struct(place, prediction))).prediction) AS text"
            )
        )
    )
    arrays_df.orderBy("line").select("text").write.mode("overwrite").text(
        f"{output}/prediction_arrays.json"
    )
