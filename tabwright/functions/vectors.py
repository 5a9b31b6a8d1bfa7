"""Feature vectors as ``array<double>`` columns, and their form inside a task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, expr, lit, zip_with

from tabwright.functions.sql_text import as_column, quoted

# Round distances to this many decimals before comparing, so floating-point noise does not break ties.
DISTANCE_DECIMALS = 9
CHUNK_ROWS = 320


def assemble_vector(columns: Sequence[str]) -> Column:
    """Combine the given columns into an ``array<double>`` column named ``vector``."""
    return expr(
        f"array({', '.join(f'double({quoted(name)})' for name in columns)}) AS vector"
    )


def minkowski_distance(
    left: Column | str, right: Column | str, order: float = 2.0
) -> Column:
    """Compute the Minkowski distance between two arrays. Order 1 is Manhattan and order 2 is Euclidean."""
    powers = zip_with(
        as_column(left), as_column(right), lambda a, b: F.pow(F.abs(a - b), order)
    )
    return F.pow(aggregate(powers, lit(0.0), lambda acc, x: acc + x), 1 / order)


def nearest_centre(centres: np.ndarray) -> Column:
    """Return a struct with the Euclidean ``distance`` and ``cluster`` index of the centre nearest to ``vector``.

    Cluster assignment needs no join, and ties resolve to the lowest index. Uses a UDF because the
    equivalent SQL would generate code that exceeds the JVM method size limit.
    """

    def assign_clusters(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        distances = np.round(
            [np.linalg.norm(points - centre, axis=1) for centre in centres],
            DISTANCE_DECIMALS,
        )
        field_arrays = [
            distances.min(axis=0),
            distances.argmin(axis=0).astype(np.int32),
        ]
        return pa.StructArray.from_arrays(field_arrays, ["distance", "cluster"])

    return arrow_udf(assign_clusters, "distance double, cluster int")("vector")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices with one matrix product.

    The norms are scaled down by their rounding error bound so identical rows have a distance of exactly zero.
    """
    shrink_factor = 1 - 2 * (left.shape[1] + 2) * np.finfo(left.dtype).eps
    left_norms, right_norms = (
        shrink_factor * np.einsum("ij,ij->i", matrix, matrix)
        for matrix in (left, right)
    )
    left_augmented = np.column_stack([left, left_norms, np.ones_like(left_norms)])
    right_augmented = np.column_stack(
        [-2 * right, np.ones_like(right_norms), right_norms]
    )
    sq_distances = left_augmented @ right_augmented.T
    return np.maximum(sq_distances, 0, out=sq_distances)


def euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances between the rows of two matrices."""
    sq_distances = squared_distances(left, right)
    return np.sqrt(sq_distances, out=sq_distances)


def steps(n_rows: int) -> list[slice]:
    """Return consecutive row slices small enough for the distance matrix between two slices to fit in CPU cache."""
    return [slice(start, start + CHUNK_ROWS) for start in range(0, n_rows, CHUNK_ROWS)]
