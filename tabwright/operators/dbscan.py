"""Exact DBSCAN (Ester et al., 1996) that avoids enumerating point pairs in dense regions.

Grid cells are sized so that all points in a cell are within the radius of each other (Gan and Tao,
2015). Every point in a dense cell is therefore a core point, and a cell's core points share a cluster.
Bounded nearest-neighbour searches then classify points in sparse cells and find edges between cells.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, max_by

from tabwright.functions.sql_text import number
from tabwright.operators.components import connected_components
from tabwright.operators.groups import NOISE
from tabwright.operators.neighbors import nearest_neighbors
from tabwright.operators.ordering import with_global_row_number
from tabwright.operators.skew import GroupLookup
from tabwright.runtime import checkpoint

LINKS_PER_CELL = 12


def k_distances(points: DataFrame, k: int) -> DataFrame:
    """Return each ``id`` with the ``k_distance`` to its k-th nearest point (counting itself), ranked as ``place``.

    The knee of this curve suggests a radius. The result is empty if there are fewer than k points.
    """
    knn = nearest_neighbors(points, points, k).filter(f"size(neighbors) = {k}")
    curve = checkpoint(
        knn.selectExpr("id", f"neighbors[{k - 1}].distance AS k_distance")
    )
    return with_global_row_number(curve, ["k_distance", "id"])


def dbscan(
    points: DataFrame, dimensions: int, radius: float, min_pts: int
) -> DataFrame:
    """Return each ``id`` with its ``cluster`` and ``point_kind``: ``core``, ``border`` or ``noise``.

    A core point has at least ``min_pts`` points within the radius, including itself. Clusters are
    numbered from 0 in order of their smallest core id. A border point joins the lowest-numbered
    cluster with a core point within the radius, and noise is labelled -1.
    """
    cell_width = radius / math.sqrt(dimensions) * (1 - 1e-9)
    points = points.select("id", "vector")
    gridded = points.withColumn(
        "cell", expr(f"transform(vector, at -> floor(at / {number(cell_width)}))")
    )
    with_counts = GroupLookup(
        gridded.groupBy("cell").count(), ["cell"], "count"
    ).attach(gridded)
    sparse = with_counts.filter(f"count < {min_pts}").selectExpr(
        "id", "cell", "vector", "vector AS point"
    )
    knn = checkpoint(nearest_neighbors(sparse, points, min_pts, radius=radius))
    core = (
        with_counts.filter(f"count >= {min_pts}")
        .drop("count")
        .unionByName(
            knn.filter(f"size(neighbors) = {min_pts}").selectExpr(
                "id", "point AS vector", "cell"
            )
        )
    )
    clustered = _cluster_core_rows(core, radius).select("id", "cluster")

    # A non-core point has fewer than min_pts points within the radius, so its neighbour list is complete.
    non_core = knn.filter(f"size(neighbors) < {min_pts}").selectExpr(
        "id AS outer_id", "explode(neighbors.id) AS id"
    )
    assignments = (
        non_core.join(clustered, "id", "left")
        .groupBy("outer_id")
        .agg(F.min("cluster").alias("lowest"))
    )
    border_and_noise = assignments.selectExpr(
        "outer_id AS id",
        f"coalesce(lowest, {NOISE}) AS cluster",
        "nvl2(lowest, 'border', 'noise') AS point_kind",
    )
    return clustered.withColumn("point_kind", lit("core")).unionByName(border_and_noise)


def _cluster_core_rows(core: DataFrame, radius: float) -> DataFrame:
    """Connect cells using one representative point each, then merge clusters connected through other core points."""
    representative_aggs = [expr("min(id) AS id"), expr("min_by(vector, id) AS vector")]
    cells = checkpoint(
        core.groupBy("cell").agg(*representative_aggs, expr("count(*) AS size"))
    )
    representatives = cells.select("id", "vector")
    knn = nearest_neighbors(
        representatives, representatives, LINKS_PER_CELL, radius=radius
    )
    edges = knn.selectExpr("id AS a", "explode(array_append(neighbors.id, id)) AS b")
    while True:
        linked = checkpoint(
            cells.drop("vector").join(connected_components(edges), expr("id = node"))
        )
        clusters = checkpoint(
            linked.groupBy("component").agg(
                expr("min(id) AS first"), expr("count(*) AS cells")
            )
        )
        numbered = with_global_row_number(clusters, ["first"]).withColumn(
            "cluster", expr("int(place - 1)")
        )
        labelled = GroupLookup(numbered, ["component"], "cells").attach(linked)
        cluster_lookup = GroupLookup(
            labelled.select("cell", "size", "first", "cluster"), ["cell"], "size"
        )
        df = checkpoint(cluster_lookup.attach(core).drop("cell", "size"))
        n_clusters, largest = numbered.agg(
            count("*"), max_by("cluster", "cells")
        ).first()
        if (
            n_clusters < 2
            or (
                new_edges := checkpoint(
                    _find_cross_cluster_edges(df, n_clusters, largest, radius)
                )
            ).isEmpty()
        ):
            return df
        edges = linked.selectExpr("node AS a", "component AS b").unionByName(new_edges)


def _find_cross_cluster_edges(
    df: DataFrame, n_clusters: int, largest: int, radius: float
) -> DataFrame:
    """Find edges between clusters with core points within the radius. The result is empty only if none exist.

    One search queries the largest cluster from all the others. Any two other cluster ids differ in at
    least one bit, so one more search per bit, from points with that bit set to points without it,
    covers every pair of clusters without comparing points in the same cluster.
    """
    search_bits = f"IF(cluster = {largest}, array(-1), sequence(-1, {(n_clusters - 1).bit_length() - 1}))"
    exploded = df.withColumn("bit", explode(expr(search_bits)))
    is_query = expr(f"IF(bit < 0, cluster != {largest}, getbit(cluster, bit) = 1)")
    knn = nearest_neighbors(
        exploded.filter(is_query),
        exploded.filter(~is_query),
        1,
        by="bit",
        radius=radius,
    )
    return knn.selectExpr("first AS a", "explode(neighbors.first) AS b").distinct()
