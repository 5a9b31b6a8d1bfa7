"""Connected components by randomised contraction (Bögeholz et al., 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr

from tabwright.operators.skew import GroupLookup
from tabwright.runtime import checkpoint

TASK_EDGES = 1_000_000


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Return the ``component`` of every ``node`` in an edge list with endpoints ``a`` and ``b``.

    A component is identified by one of its nodes. Each level merges every node into the neighbour with
    the lowest hash, shrinking the graph by a roughly constant factor until it fits in a single task.
    """
    edges = checkpoint(edges.selectExpr("bigint(a) AS a", "bigint(b) AS b"))
    if edges.count() <= TASK_EDGES:
        return edges.coalesce(1).mapInArrow(
            _compute_local_components, "node long, component long"
        )

    neighbors = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
    leader = expr(f"min_by(other, xxhash64({level}, other)) AS leader")
    leaders = checkpoint(
        neighbors.groupBy("node").agg(leader, count("*").alias("degree"))
    )
    leader_lookup = GroupLookup(leaders, ["node"], "degree")
    contracted = edges
    for endpoint in ("a", "b"):
        joined = leader_lookup.attach(contracted.withColumnRenamed(endpoint, "node"))
        contracted = joined.withColumnRenamed("leader", endpoint).select("a", "b")
    contracted = (
        contracted.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    components = connected_components(contracted, level + 1).withColumnRenamed(
        "node", "leader"
    )
    component_lookup = GroupLookup(
        leaders.groupBy("leader").count().join(components, "leader"),
        ["leader"],
        "count",
    )
    return component_lookup.attach(leaders, "left").select(
        "node", coalesce("component", "leader").alias("component")
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find with path compression, merging each root into its smallest neighbouring root."""
    pairs = [
        np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        for batch in batches
    ]
    if not pairs:
        return
    nodes, edges = np.unique(np.concatenate(pairs), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(-1, 2)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
