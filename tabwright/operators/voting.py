"""k-nearest-neighbour classification by voting over each row's neighbour array, with no additional shuffle."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    transform,
    when,
)

from tabwright.functions.vectors import assemble_vector
from tabwright.operators.cleaning import drop_null_rows, null_count
from tabwright.operators.neighbors import nearest_neighbors

WeightRule = Callable[[Column], Column]


class InverseDistance(NamedTuple):
    """Computes the weight ``1 / (distance + offset) ** exponent``, which is infinite at 0 if there is no offset."""

    exponent: float
    offset: float = 0.0

    def __call__(self, distance):
        return (distance + self.offset) ** -self.exponent


WEIGHTINGS = {
    "uniform": InverseDistance(0.0),
    "distance": InverseDistance(1.0),
    "power_0.5": InverseDistance(0.5, 1e-9),
    "power_1": InverseDistance(1.0, 1e-9),
    "power_2": InverseDistance(2.0, 1e-9),
}


def with_weighted_vote(
    neighbors_df: DataFrame, weight: WeightRule = WEIGHTINGS["uniform"]
) -> DataFrame:
    """Replace ``neighbors`` with ``prediction`` (the label with the highest total weight) and its ``votes`` count.

    ``weight`` maps a distance to a weight. If any neighbours have infinite weight, only they vote,
    with equal weight. Ties go to the smallest label. Rows without neighbours get a null prediction.
    """

    def build_vote(neighbor: Column) -> Column:
        value = weight(neighbor["distance"]).cast("double")
        return struct(
            neighbor["label"].alias("label"),
            value.alias("weight"),
            (value == math.inf).alias("exact"),
        )

    weight_sql = "IF(_exact, double(one.exact), one.weight)"
    total_sql = f"aggregate(_ballots, 0D, (total, one) -> IF(one.label = choice, total + {weight_sql}, total))"
    scores_sql = f"transform(array_distinct(_ballots.label), choice -> struct(-{total_sql} AS rank, choice AS label))"
    # Compute _exact with explode so that Spark does not inline it and re-evaluate it for every vote.
    return (
        neighbors_df.withColumn("_ballots", transform("neighbors", build_vote))
        .withColumn(
            "_exact", expr("explode(array(array_contains(_ballots.exact, true)))")
        )
        .withColumn("prediction", expr(f"array_min({scores_sql}).label"))
        .withColumn(
            "votes", expr("size(filter(_ballots, one -> one.label = prediction))")
        )
        .drop("neighbors", "_ballots", "_exact")
    )


def knn_classify(
    train: DataFrame,
    queries: DataFrame,
    features: Sequence[str],
    label: str,
    train_key: str,
    query_key: str,
    k: int = 3,
    order: float = 2.0,
    weight: WeightRule = WEIGHTINGS["uniform"],
) -> DataFrame:
    """Return the queries' non-feature columns with ``prediction`` and ``votes``, both null if any feature is null.

    Training rows with a null feature or label are dropped. Distance ties are broken by ``train_key``.
    """
    train_points = drop_null_rows(train, [*features, label]).select(
        col(train_key).alias("id"), assemble_vector(features), col(label).alias("label")
    )
    other_cols = [name for name in queries.columns if name not in features]
    query_points = drop_null_rows(queries, features).select(
        col(query_key).alias("id"),
        assemble_vector(features),
        struct(*other_cols).alias("row"),
    )
    scored = with_weighted_vote(
        nearest_neighbors(query_points, train_points, k, [order]), weight
    ).select("row.*", "prediction", "votes")
    return scored.unionByName(
        queries.filter(null_count(features) > 0).select(*other_cols),
        allowMissingColumns=True,
    )


def vote_by_weighting(
    neighbors_df: DataFrame, rules: dict[str, WeightRule]
) -> DataFrame:
    """Apply ``with_weighted_vote`` once per rule to the same neighbours. ``weighting`` holds the rule name."""

    def compute_weight(distance: Column) -> Column:
        return coalesce(
            *[
                when(col("weighting") == name, rule(distance))
                for name, rule in rules.items()
            ]
        )

    if "weighting" not in neighbors_df.columns:
        neighbors_df = neighbors_df.withColumn("weighting", explode(lit(list(rules))))
    return with_weighted_vote(neighbors_df, compute_weight)
