"""Shared test assertions and DataFrame helpers."""

import math
import re
from contextlib import redirect_stdout
from hashlib import md5
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from tabwright.runtime import create_local_df


def run_sql(folder, statement) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    """Assert that schemas and rows match, ignoring row order and comparing doubles to about nine digits."""
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def physical_plan(df) -> str:
    """Return a DataFrame's formatted physical plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def scanned_rows(df) -> int:
    """Execute a DataFrame and return the number of rows read by its Parquet scans."""

    def count_scanned(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_scanned(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_scanned(node.plan())
        n_rows = (
            node.metrics().apply("numOutputRows").value()
            if node.nodeName().startswith("Scan parquet")
            else 0
        )
        return n_rows + sum(
            count_scanned(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_scanned(df._jdf.queryExecution().executedPlan())


def assert_scalable_plan(df):
    """Assert that the plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", physical_plan(df)
    )


def rows(df, *sort_cols):
    """Collect a DataFrame as tuples, sorted by the given columns (all columns by default)."""
    return [tuple(row) for row in df.orderBy(*(sort_cols or df.columns)).collect()]


def to_sorted_pandas(df, *sort_cols) -> pd.DataFrame:
    """Convert a DataFrame to pandas, sorted by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_cols)).reset_index(drop=True)


def read_pandas(folder, name) -> pd.DataFrame:
    """Read a Parquet table with pandas, replace infinities with NaN and sort by the first column."""
    table = pd.read_parquet(f"{folder}/{name}.parquet")
    floats = table.select_dtypes("floating")
    return (
        table.assign(**floats.where(np.isfinite(floats)))
        .sort_values(table.columns[0])
        .reset_index(drop=True)
    )


def sort_by_seeded_hash(table: pd.DataFrame, salt) -> pd.DataFrame:
    """Sort rows by the seeded hash used to assign splits and folds."""
    return table.sort_values(
        "row_id",
        key=lambda ids: [md5(f"42:{salt}:{key}".encode()).hexdigest() for key in ids],
    )


def create_points_df(spark, vectors, ids=None, labels=None):
    """Create a DataFrame with ``id`` and ``vector`` columns, plus ``label`` if labels are given."""
    columns = [
        np.asarray(range(len(vectors)) if ids is None else ids).tolist(),
        np.asarray(vectors, float).tolist(),
    ]
    if labels is None:
        return create_local_df(spark, zip(*columns), "id long, vector array<double>")
    return create_local_df(
        spark,
        zip(*columns, np.asarray(labels).tolist()),
        "id long, vector array<double>, label int",
    )


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=2e-9)
    return ours == theirs


def _sorted_rows(table):
    exact_cols = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    float_cols = [name for name in table.column_names if name not in exact_cols]
    return sorted(
        table.to_pylist(),
        key=lambda row: (
            [repr(row[name]) for name in exact_cols],
            [round(row[name] or 0, 6) for name in float_cols],
        ),
    )
