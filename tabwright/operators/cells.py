"""Spatial partitioning of points into blocks of bounded size, and routing of queries to those blocks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import StructType

from tabwright.functions.draws import uniform
from tabwright.functions.vectors import to_list_array, to_matrix
from tabwright.operators.geometry import KDTree, build_kd_tree
from tabwright.operators.ordering import top_k
from tabwright.operators.parcels import Parcels
from tabwright.operators.skew import sliced_cogroup
from tabwright.runtime import checkpoint

CELL_ROWS = 100_000
MAX_CELLS = 100_000
SAMPLES_PER_CELL = 32
ROUTED_ROWS = 500_000
BLOCK_KEYS = ["_cell", "_part"]
# Placeholder _part for a row in an oversized cell that has not yet been routed through the cell's subtree.
UNROUTED = -1
INNER_NODE_SCHEMA = "_cell long, axes array<long>, cuts array<double>, left array<long>"


class CellMap(NamedTuple):
    """Broadcast cell index: the k-d tree of each space, plus each cell's bounding box and oversized flag."""

    spaces: np.ndarray
    cuts: Broadcast
    contents: Broadcast | None = None

    def locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append a ``_cell`` column identifying the cell that contains each row."""
        for batch in batches:
            cells = KDTree(*self.cuts.value).locate(
                self._roots(batch), to_matrix(batch["vector"])
            )
            yield batch.append_column("_cell", pa.array(cells))

    def visits(
        self, queries: pa.Table, radii: np.ndarray, order: float
    ) -> pa.ListArray:
        """Return, for each query, the cells with unsearched blocks whose bounding box is within its radius.

        ``_searched`` is the query's own ``_part`` for the cell that contains it, and -1 for other cells.
        """
        lower, upper, is_oversized = self.contents.value
        points = to_matrix(queries["vector"])
        rows, cells = KDTree(*self.cuts.value).within(
            lower, upper, self._roots(queries), points, radii, order
        )
        in_cell = cells == queries["_cell"].to_numpy()[rows]
        parts = [
            np.where(is_oversized[cells], UNROUTED, 0),
            np.where(in_cell, queries["_part"].to_numpy()[rows], -1),
        ]
        pending = ~in_cell | is_oversized[cells]
        blocks = pa.StructArray.from_arrays(
            [cells, *parts], [*BLOCK_KEYS, "_searched"]
        ).filter(pending)
        return to_list_array(
            blocks, np.bincount(rows[pending], minlength=queries.num_rows)
        )

    def _roots(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return np.searchsorted(self.spaces, rows["_space"].to_numpy())


class Cells:
    """Partitions ``(_space, id, vector)`` rows into cells of about ``CELL_ROWS`` for k-nearest-neighbour search.

    The k-d tree is built from a sample of bounded size. An oversized cell is split again in a task;
    this happens to every cell once the table outgrows ``MAX_CELLS``. The resulting subtrees stay in a
    DataFrame and are cogrouped with the rows to assign ``_part``, so the number of blocks a query
    searches does not grow with the table. ``scale`` multiplies the target cell size.
    """

    _drawn_by = ("_space", "id")

    def __init__(
        self, df: DataFrame, k: int, spaces: list[int], n_rows: int, scale: int = 1
    ):
        spark = df.sparkSession
        fraction = SAMPLES_PER_CELL * min(1 / CELL_ROWS, MAX_CELLS / n_rows)
        sample = (
            df.filter(uniform(*self._drawn_by, purpose="cells") < fraction)
            .select("_space", "vector")
            .toArrow()
        )
        space_indices = np.searchsorted(spaces, sample["_space"].to_numpy())
        distinct = np.unique(
            np.column_stack([space_indices, to_matrix(sample["vector"])]), axis=0
        )
        space_indices = distinct[:, 0]
        points = distinct[:, 1:]
        roots = np.split(
            np.arange(len(points)),
            np.searchsorted(space_indices, range(1, len(spaces))),
        )
        tree, _ = build_kd_tree(points, roots, scale * SAMPLES_PER_CELL)
        self.map = CellMap(np.array(spaces), spark.sparkContext.broadcast(tuple(tree)))

        if len(distinct) < sample.num_rows or n_rows > MAX_CELLS * CELL_ROWS:
            # Only the first k duplicates of a vector can be neighbours. A sparse sample can miss thousands of them.
            df = top_k(df, k, ["id"], ["_space", "vector"], "_copy").drop("_copy")
        located, extents = self._store(df)
        lower, upper, is_oversized = _compute_cell_stats(
            extents, tree, points.shape[1], 2 * scale * CELL_ROWS
        )
        self.map = self.map._replace(
            contents=spark.sparkContext.broadcast((lower, upper, is_oversized))
        )
        self._overfull = broadcast(
            spark.createDataFrame(pa.table({"_cell": np.flatnonzero(is_oversized)}))
        )
        self._inner = self._cut_overfull(located) if is_oversized.any() else None
        self.known = self._with_parts(located)

    def settle(self, queries: DataFrame) -> DataFrame:
        """Assign each query the ``_cell`` and ``_part`` to search first."""
        return self._with_parts(self._locate(queries))

    def route(self, queries: DataFrame, reach: float) -> DataFrame:
        """Expand each query against an oversized cell into one row per unsearched part within ``reach * _radius``."""
        cell_stats = self.map.contents

        def expand(rows: pa.Table, subtree: pa.Table) -> pa.Table:
            tree = _to_kd_tree(subtree)
            orders = rows["p"].to_numpy()
            tables = [rows[:0]]
            for order in np.unique(orders):
                group = rows.filter(orders == order)
                bounds = tree.regions(
                    *[
                        corners[group["_cell"][0].as_py()]
                        for corners in cell_stats.value[:2]
                    ]
                )
                roots = np.zeros(len(group), dtype=int)
                radii = group["_radius"].to_numpy() * reach
                idx, parts = tree.within(
                    *bounds, roots, to_matrix(group["vector"]), radii, order
                )
                tables.append(
                    group.take(idx).set_column(
                        group.column_names.index("_part"), "_part", pa.array(parts)
                    )
                )
            return pa.concat_tables(tables, promote_options="default")

        if self._inner is None:
            return queries
        is_unrouted = col("_part") == UNROUTED
        routed = sliced_cogroup(
            queries.filter(is_unrouted),
            self._inner,
            ["_cell"],
            expand,
            queries.schema,
            CELL_ROWS,
        )
        return queries.filter(~is_unrouted).unionByName(
            checkpoint(routed.filter("_part != _searched"))
        )

    def _store(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows with ``_cell`` assigned, and the counts and bounding boxes to aggregate per cell."""
        located = self._locate(df)
        return located, located.selectExpr(
            "_cell", "1 AS _count", "vector AS _lower", "vector AS _upper"
        )

    def _locate(self, df: DataFrame) -> DataFrame:
        cell_map = self.map
        schema = StructType([*df.schema]).add("_cell", "long")
        return checkpoint(
            df.mapInArrow(lambda batches: cell_map.locate(batches), schema)
        )

    def _cut_overfull(self, located: DataFrame) -> DataFrame:
        def build_subtree(sample: pa.Table) -> pa.Table:
            points = np.unique(to_matrix(sample["vector"]), axis=0)
            tree, _ = build_kd_tree(points, [np.arange(len(points))], SAMPLES_PER_CELL)
            return pa.table(
                {"_cell": sample["_cell"][:1]}
                | {name: [array] for name, array in tree._asdict().items()}
            )

        sampled_df = located.filter(
            uniform("_space", "id", purpose="parts") < SAMPLES_PER_CELL / CELL_ROWS
        )
        sample = sampled_df.join(self._overfull, "_cell").select("_cell", "vector")
        return checkpoint(
            sample.groupBy("_cell").applyInArrow(build_subtree, INNER_NODE_SCHEMA)
        )

    def _with_parts(self, located: DataFrame) -> DataFrame:
        def assign_parts(rows: pa.Table, subtree: pa.Table) -> pa.Table:
            parts = _to_kd_tree(subtree).locate(
                np.zeros(len(rows), dtype=int), to_matrix(rows["vector"])
            )
            return rows.append_column("_part", pa.array(parts))

        unsplit_df = located.withColumn("_part", expr("explode(array(0L))"))
        if self._inner is None:
            return unsplit_df
        oversized_df = located.join(self._overfull, "_cell")
        split_df = sliced_cogroup(
            oversized_df,
            self._inner,
            ["_cell"],
            assign_parts,
            unsplit_df.schema,
            ROUTED_ROWS,
        )
        return checkpoint(
            unsplit_df.join(self._overfull, "_cell", "left_anti").unionByName(split_df)
        )


class PackedCells(Cells):
    """Cells that store their rows in ``packed`` batches, for searches that shuffle every block several times."""

    # Sampling on id alone lets Spark filter out the other rows before computing their vectors.
    _drawn_by = ("id",)

    def __init__(
        self, df: DataFrame, k: int, spaces: list[int], n_rows: int, scale: int = 1
    ):
        self.parcels = packer = Parcels(df.schema, BLOCK_KEYS)
        super().__init__(df, k, spaces, n_rows, scale)
        if self._inner is not None:
            self.packed = checkpoint(
                self.known.mapInArrow(
                    lambda batches: packer.pack(batches), packer.schema
                )
            )

    def _store(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        cell_map = self.map
        packer = self.parcels
        unsplit_df = df.withColumn("_part", lit(0).cast("long"))
        self.packed = checkpoint(
            unsplit_df.mapInArrow(
                lambda rows: packer.pack(cell_map.locate(rows)), packer.schema
            )
        )
        return packer.unpack(self.packed).drop("_part"), self.packed


def _to_kd_tree(subtree: pa.Table) -> KDTree:
    return KDTree(*[subtree[name][0].values.to_numpy() for name in KDTree._fields])


def _compute_cell_stats(
    extents: DataFrame, tree: KDTree, dimensions: int, limit: int
) -> tuple[np.ndarray, ...]:
    """Return each node's lower and upper bounds, and whether it is a cell with more than ``limit`` rows."""
    lower = np.full((len(tree.left), dimensions), np.inf)
    upper = -lower
    is_oversized = np.zeros(len(lower), dtype=bool)
    bound_aggs = {"_lower": F.min, "_upper": F.max}
    corners = [
        F.array(*[agg(col(name)[axis]) for axis in range(dimensions)])
        for name, agg in bound_aggs.items()
    ]
    for cell, count, cell_min, cell_max in (
        extents.groupBy("_cell").agg(F.sum("_count"), *corners).collect()
    ):
        lower[cell], upper[cell], is_oversized[cell] = cell_min, cell_max, count > limit
    tree.enclose(lower, upper)
    return lower, upper, is_oversized
