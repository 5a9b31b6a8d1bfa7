"""Exact distance self-join, implemented as an equi-join on grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, expr

from tabwright.functions.sql_text import number
from tabwright.functions.vectors import DISTANCE_DECIMALS
from tabwright.operators.skew import GroupLookup

GRID_AXES = 5
SLICE_ROWS = 512


def radius_pairs(points: DataFrame, dimensions: int, radius: float) -> DataFrame:
    """Return all pairs with ``id <= neighbor_id`` whose rounded Euclidean ``distance`` is at most ``radius``.

    ``points`` must have ``id`` and ``vector`` columns. Grid cells are two radii wide on up to
    ``GRID_AXES`` axes, so on each axis a row's neighbours are in its own cell or the nearest adjacent
    one. Dense cells are salted to spread their pairs across tasks.
    """
    padded_radius = radius + 10.0**-DISTANCE_DECIMALS
    coords = [
        f"vector[{axis}] / {number(2 * padded_radius)}"
        for axis in range(min(dimensions, GRID_AXES))
    ]
    cell_cols = [f"cell_{axis}" for axis in range(len(coords))]
    candidates = points.selectExpr(
        "id AS neighbor_id",
        "vector AS other",
        *[f"floor({coord}) AS {name}" for coord, name in zip(coords, cell_cols)],
    )
    probes = points.selectExpr(
        "id", "vector", f"explode(sequence(0, {2 ** len(cell_cols) - 1})) AS corner"
    ).selectExpr(
        "id",
        "vector",
        *[
            f"floor({coord} - 0.5D) + getbit(corner, {axis}) AS {cell_cols[axis]}"
            for axis, coord in enumerate(coords)
        ],
    )
    slice_counts = candidates.groupBy(*cell_cols).agg(
        ceil(count("*") / SLICE_ROWS).alias("slices")
    )
    dense_cells = GroupLookup(slice_counts.filter("slices > 1"), cell_cols, "slices")
    salted = dense_cells.attach(candidates, "left").withColumn(
        "slice", expr("pmod(xxhash64(neighbor_id), nvl(slices, 1))")
    )
    replicated = dense_cells.attach(probes, "left").withColumn(
        "slice", expr("explode(sequence(0L, nvl(slices, 1) - 1))")
    )
    distance_sql = f"sqrt({' + '.join(f'pow(vector[{axis}] - other[{axis}], 2)' for axis in range(dimensions))})"
    # Force a sort-merge join: size estimates ignore the replicated rows and could trigger a broadcast.
    return (
        replicated.join(salted.hint("merge"), [*cell_cols, "slice"])
        .filter(f"id <= neighbor_id AND {distance_sql} <= {number(padded_radius)}")
        .selectExpr(
            "id",
            "neighbor_id",
            f"round({distance_sql}, {DISTANCE_DECIMALS}) AS distance",
        )
        .filter(f"distance <= {number(radius)}")
    )
