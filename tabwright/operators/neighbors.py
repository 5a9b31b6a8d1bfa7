"""Exact k-nearest-neighbour join.

The reference rows are partitioned into compact cells of bounded size. Each query first searches its
own cell, which gives an upper bound on its k-th distance, and then probes only the cells whose
bounding box is within that bound. Cells with many queries are split across tasks. Neither table is
collected or broadcast: tasks share only the split points and one bounding box per cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    monotonically_increasing_id,
    posexplode,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tabwright.functions.draws import uniform
from tabwright.functions.vectors import to_list_array, to_matrix
from tabwright.operators import cells
from tabwright.operators.geometry import TileSearch
from tabwright.operators.ordering import top_k
from tabwright.operators.skew import constant_join_key, sliced_cogroup
from tabwright.runtime import checkpoint, collect_bounded, create_local_df

MIN_SLICE_ROWS = 200
MAX_SLICE_ROWS = 100_000
NEIGHBORS_PER_TASK = 4_000_000
MAX_SPACES = 100_000
VISIT_SCHEMA = "struct<_cell: long, _part: long, _searched: long>"
ROUTING_SCHEMA = f"vector array<double>, _radius double, _visits array<{VISIT_SCHEMA}>"
RECALL_PROBES = 1_000
REACHES = (0.5, 0.7, 0.85)
STANDARD_ERRORS = 4


def nearest_neighbors(
    queries: DataFrame,
    reference: DataFrame,
    k: int,
    orders: Sequence[float] = (2.0,),
    by: str | None = None,
    radius: float = math.inf,
    reach: float = 1.0,
    layout: cells.Cells | None = None,
) -> DataFrame:
    """Return the ``k`` nearest reference rows for each query and Minkowski order ``p``.

    Both tables need an ``id`` and a finite ``vector``. The result has the query's other columns,
    ``p`` and ``neighbors``: an array of structs of ``distance``, ``id`` and the reference table's
    other columns, ordered by distance rounded to nine decimals and then by id.

    ``by`` names an integer join key in both tables; only rows with the same key are compared, which
    lets one join serve many folds. Rows beyond ``radius`` are excluded. A ``reach`` below 1 makes
    the join approximate: only cells within that fraction of the distance bound are searched. Pass a
    ``layout`` from ``build_spatial_index`` to reuse the same partitioning across query tables.
    """
    space_key = col(by) if by else constant_join_key()
    payload_cols = [
        "id",
        *[name for name in reference.columns if name not in ("id", "vector", by)],
    ]
    query_cols = [name for name in queries.columns if name != "vector"]
    neighbor_type = StructType(
        [StructField("distance", DoubleType()), *reference.select(*payload_cols).schema]
    )
    schema = (
        StructType([*queries.select(*query_cols).schema])
        .add("p", "double")
        .add("neighbors", ArrayType(neighbor_type))
    )
    queries, reference = queries.withColumn("_space", space_key), reference.select(
        *payload_cols, "vector", space_key.alias("_space")
    )

    spaces = count_rows_per_space(queries, reference if layout is None else None)
    queries_per_core = (
        sum(row.queries for row in spaces)
        / queries.sparkSession.sparkContext.defaultParallelism
    )
    slice_rows = max(
        min(
            math.ceil(queries_per_core),
            MAX_SLICE_ROWS,
            NEIGHBORS_PER_TASK // (k * len(orders)),
        ),
        MIN_SLICE_ROWS,
    )

    search = _NeighborSearch(k, orders, radius, reach, payload_cols)
    if layout is None and any(row.known > cells.CELL_ROWS for row in spaces):
        layout = cells.Cells(
            reference,
            k,
            [row["_space"] for row in spaces],
            sum(row.known for row in spaces),
        )
    if layout is not None:
        return _join_across_cells(queries, layout, search, schema, slice_rows)
    # Each search space fits in a single cell, so no cross-cell search is needed.
    return cogroup_spaces(
        queries, reference, spaces, search.at_home, schema, slice_rows
    )


def count_rows_per_space(queries: DataFrame, reference: DataFrame | None) -> list[Row]:
    """Return the reference (``known``) and query (``queries``) row counts, sorted by ``_space``."""
    tagged = queries.selectExpr("_space", "0 AS side")
    if reference is not None:
        tagged = tagged.unionByName(reference.selectExpr("_space", "1 AS side"))
    counts = tagged.groupBy("_space").agg(
        F.sum("side").alias("known"), expr("count(*) - sum(side) AS queries")
    )
    return sorted(collect_bounded(counts, MAX_SPACES, "separate neighbour searches"))


def cogroup_spaces(
    queries: DataFrame,
    reference: DataFrame,
    spaces: list[Row],
    func: Callable,
    schema: StructType,
    slice_rows: int,
) -> DataFrame:
    """Apply ``func`` to each query slice and all reference rows in its space, which must fit in one task."""
    query_counts = [(row["_space"], row.queries) for row in spaces if row.queries]
    counts_df = create_local_df(
        queries.sparkSession,
        query_counts,
        queries.selectExpr("_space", "0L AS count").schema,
    )
    return sliced_cogroup(
        queries, reference, ["_space"], func, schema, slice_rows, counts_df
    )


def knn_self_join(
    points: DataFrame, k: int, reference: DataFrame | None = None, **options
) -> DataFrame:
    """Run ``nearest_neighbors`` as a self-join, excluding each row from its own neighbours."""
    knn_df = nearest_neighbors(
        points, points if reference is None else reference, k + 1, **options
    )
    return knn_df.withColumn(
        "neighbors", expr(f"slice(filter(neighbors, other -> other.id != id), 1, {k})")
    )


def build_spatial_index(reference: DataFrame, k: int) -> cells.Cells | None:
    """Partition the rows into cells for searches of up to ``k`` neighbours, or return None if they fit in one cell."""
    n_rows = reference.count()
    return (
        cells.Cells(reference.withColumn("_space", constant_join_key()), k, [0], n_rows)
        if n_rows > cells.CELL_ROWS
        else None
    )


def approx_knn_self_join(points: DataFrame, k: int, recall: float) -> DataFrame:
    """Run ``knn_self_join`` with the smallest reach that meets the target ``recall`` on a sample.

    About ``RECALL_PROBES`` random rows are searched exactly and then with each of ``REACHES`` in turn, until their
    recall is ``STANDARD_ERRORS`` standard errors above the target. Falls back to an exact join if no reach qualifies.
    """
    layout = build_spatial_index(points, k + 1)
    sample = checkpoint(
        points.filter(uniform("id", purpose="recall") * points.count() < RECALL_PROBES)
    )
    exact = knn_self_join(sample, k, points, layout=layout)
    exact = checkpoint(
        exact.selectExpr("id", "array_max(neighbors.distance) AS farthest")
    )
    recall_sql = "try_divide(size(filter(neighbors, other -> other.distance <= farthest)), size(neighbors))"

    def meets_recall(reach: float) -> bool:
        approx = knn_self_join(sample, k, points, reach=reach, layout=layout).join(
            exact, "id"
        )
        std_error_sql = f"sqrt(try_divide(variance({recall_sql}), count(*)))"
        [lower_bound] = approx.selectExpr(
            f"avg({recall_sql}) - {STANDARD_ERRORS} * {std_error_sql}"
        ).first()
        return lower_bound is not None and lower_bound >= recall

    return knn_self_join(
        points, k, reach=next(filter(meets_recall, REACHES), 1.0), layout=layout
    )


def explode_neighbors(knn_df: DataFrame) -> DataFrame:
    """Explode a k-NN result into an edge list: ``id``, 1-based rank ``place``, ``neighbor_id`` and ``distance``."""
    edges = knn_df.select("id", posexplode("neighbors").alias("slot", "neighbor"))
    return edges.selectExpr(
        "id", "slot + 1 AS place", "neighbor.id AS neighbor_id", "neighbor.distance"
    )


def _join_across_cells(
    queries: DataFrame,
    layout: cells.Cells,
    search: _NeighborSearch,
    schema: StructType,
    slice_rows: int,
) -> DataFrame:
    keys = cells.BLOCK_KEYS
    local_schema = StructType([*schema, *StructType.fromDDL(ROUTING_SCHEMA)])
    search = search._replace(cell_map=layout.map)
    local_knn = sliced_cogroup(
        layout.settle(queries),
        layout.known,
        keys,
        search.at_home,
        local_schema,
        slice_rows,
    )
    local_knn = checkpoint(
        local_knn.withColumn("_query", monotonically_increasing_id())
    )

    remote_queries = local_knn.select(
        col("_query").alias("id"), "vector", "p", "_radius", inline("_visits")
    )
    remote_queries = layout.route(remote_queries, search.reach)
    remote_schema = StructType([remote_queries.schema["id"], schema["neighbors"]])
    remote_knn = sliced_cogroup(
        remote_queries, layout.known, keys, search.on_visit, remote_schema, slice_rows
    )
    remote_top_k = top_k(
        remote_knn.selectExpr("id AS _query", "explode(neighbors) AS one"),
        search.k,
        ["one"],
        ["_query"],
    )
    candidates = remote_top_k.groupBy("_query").agg(collect_list("one").alias("_more"))

    # Queries that probed no other block are already complete, so they skip the join and its shuffle.
    merged_neighbors = expr(
        f"slice(sort_array(concat(neighbors, coalesce(_more, array()))), 1, {search.k})"
    )
    merged_knn = (
        local_knn.filter("size(_visits) > 0")
        .join(candidates, "_query", "left")
        .withColumn("neighbors", merged_neighbors)
    )
    return (
        local_knn.filter("size(_visits) = 0")
        .unionByName(merged_knn.drop("_more"))
        .select(*schema.names)
    )


class _NeighborSearch(NamedTuple):
    """Per-task k-NN search of a batch of queries against one block of reference rows."""

    k: int
    orders: Sequence[float]
    radius: float
    reach: float
    payload: list[str]
    cell_map: cells.CellMap | None = None

    def at_home(self, queries: pa.Table, block: pa.Table) -> pa.Table:
        """Search the queries' own block for every Minkowski order.

        With multiple cells, also add each query's distance bound and the other blocks to probe.
        """
        block, index = self._indexed(block)
        results = []
        for order in self.orders:
            neighbors, bounds = self._nearest(
                queries,
                np.full(queries.num_rows, float(self.radius)),
                order,
                block,
                index,
            )
            new_cols = {
                "p": np.full(queries.num_rows, float(order)),
                "neighbors": neighbors,
            }
            if self.cell_map:
                new_cols |= {
                    "_radius": bounds,
                    "_visits": self.cell_map.visits(
                        queries, bounds * self.reach, order
                    ),
                }
            results.append(
                pa.table(dict(zip(queries.column_names, queries.columns)) | new_cols)
            )
        return pa.concat_tables(results)

    def on_visit(self, queries: pa.Table, block: pa.Table) -> pa.Table:
        """Search this block for queries routed from other blocks, using each query's ``p`` and ``_radius``."""
        block, index = self._indexed(block)
        results = []
        for order in self.orders:
            batch = queries.filter(pc.equal(queries["p"], order))
            neighbors, _ = self._nearest(
                batch, batch["_radius"].to_numpy(), order, block, index
            )
            results.append(batch.append_column("neighbors", neighbors))
        return pa.concat_tables(results)

    def _indexed(self, block: pa.Table) -> tuple[pa.Table, TileSearch | None]:
        block = block.sort_by("id")
        return block, (
            TileSearch(to_matrix(block["vector"]), self.k) if block.num_rows else None
        )

    def _nearest(
        self,
        queries: pa.Table,
        radii: np.ndarray,
        order: float,
        block: pa.Table,
        index: TileSearch | None,
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return each query's neighbours in the block and its radius, tightened to the k-th distance if k are found."""
        query_idx, neighbor_idx, distances = (
            np.empty(0, dtype=int),
            np.empty(0, dtype=int),
            np.empty(0),
        )
        if index and queries.num_rows:
            query_idx, neighbor_idx, distances = index.search(
                to_matrix(queries["vector"]), radii, order, self.reach
            )
        lengths = np.bincount(query_idx, minlength=queries.num_rows)
        bounds = radii.copy()
        bounds[lengths == self.k] = distances[np.cumsum(lengths)[lengths == self.k] - 1]
        fields = [
            distances,
            *[block[name].combine_chunks().take(neighbor_idx) for name in self.payload],
        ]
        return (
            to_list_array(
                pa.StructArray.from_arrays(fields, ["distance", *self.payload]), lengths
            ),
            bounds,
        )
