"""Test nearest-neighbor joins, voting and oversampling against brute-force implementations."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tabwright.operators import cells, neighbors, radius
from tabwright.operators.geometry import TileSearch
from tabwright.operators.neighbors import (
    approx_knn_self_join,
    build_spatial_index,
    nearest_neighbors,
    knn_self_join,
)
from tabwright.operators.voting import WEIGHTINGS, knn_classify
from tabwright.runtime import create_local_df
from tests import brute_force
from tests.helpers import create_points_df, rows


def generate_edge_case_points(rng, n, dimensions=4):
    """Generate random points: a third duplicates, a third rounded to force ties, and a few extreme outliers."""
    vectors = rng.normal(size=(n, dimensions))
    vectors[: n // 3] = 0.25
    vectors[n // 3 : 2 * n // 3] = vectors[n // 3 : 2 * n // 3].round()
    vectors[-3:] *= 1e4
    return rng.permutation(vectors)


def collect_neighbor_ids(neighbors_df):
    return [
        ids
        for _, ids in rows(neighbors_df.selectExpr("id", "neighbors.id AS ids"), "id")
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    n=st.sampled_from([1, 5, 300, 4_000, 12_000]),
    dimensions=st.integers(1, 8),
    k=st.sampled_from([1, 3, 61]),
    order=st.sampled_from([1, 1.5, 2, 3, 4.5]),
    scale=st.sampled_from([1e-9, 1e-3, 1, 1e4, 1e18]),
    limit=st.sampled_from([0.7, np.inf]),
)
def test_tile_search_matches_brute_force(seed, n, dimensions, k, order, scale, limit):
    rng = np.random.default_rng(seed)
    points, queries = (
        scale * (generate_edge_case_points(rng, size, dimensions) + 100)
        for size in (n, 70)
    )
    query_indices, neighbor_indices, distances = TileSearch(points, k).search(
        queries, np.full(70, limit * scale), order
    )
    exact = np.sort(brute_force.pairwise_distances(queries, points, order).round(9))[
        :, :k
    ]
    assert distances == pytest.approx(
        exact[exact <= limit * scale], rel=1e-12, abs=1.1e-9
    )
    if 1e-3 <= scale <= 1:
        expected = brute_force.find_nearest_neighbors(
            queries, points, np.arange(n), k, order, limit * scale
        )
        assert [
            neighbor_indices[query_indices == query].tolist() for query in range(70)
        ] == expected


@pytest.mark.parametrize(
    ("cell_rows", "max_cells"), [(50_000, 1_000), (100, 1_000), (60, 2)]
)
def test_knn_join_is_exact_with_single_multiple_and_oversized_cells(
    spark, monkeypatch, cell_rows, max_cells
):
    monkeypatch.setattr(cells, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(cells, "MAX_CELLS", max_cells)
    rng = np.random.default_rng(3)
    points = generate_edge_case_points(rng, 1_500)
    queries = generate_edge_case_points(rng, 400)
    ids = rng.permutation(1_500) * 2**33
    neighbors_df = nearest_neighbors(
        create_points_df(spark, queries),
        create_points_df(spark, points, ids),
        7,
        [1, 2, 3],
    ).cache()
    for order in (1, 2, 3):
        assert collect_neighbor_ids(
            neighbors_df.filter(col("p") == order)
        ) == brute_force.find_nearest_neighbors(queries, points, ids, 7, order)


@pytest.mark.parametrize("cell_rows", [50_000, 80])
def test_knn_join_matches_only_within_group_and_radius(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(cells, "CELL_ROWS", cell_rows)
    vectors = generate_edge_case_points(np.random.default_rng(4), 900)
    groups = np.repeat([5, -2, 8, 9], [600, 290, 2, 8])
    points_df = create_points_df(spark, vectors, labels=groups)
    actual = collect_neighbor_ids(
        nearest_neighbors(
            points_df, points_df.filter("label != 9"), 4, by="label", radius=1.2
        )
    )
    for group in (5, -2, 8):
        ids = np.flatnonzero(groups == group)
        assert [actual[row_id] for row_id in ids] == brute_force.find_nearest_neighbors(
            vectors[ids], vectors[ids], ids, 4, radius=1.2
        )
    assert actual[-8:] == [[]] * 8


def test_reduced_search_radius_keeps_high_recall(spark, monkeypatch):
    monkeypatch.setattr(cells, "CELL_ROWS", 200)
    vectors = np.random.default_rng(5).normal(size=(3_000, 9))
    actual = collect_neighbor_ids(
        knn_self_join(create_points_df(spark, vectors), 10, reach=0.7)
    )
    exact = brute_force.find_nearest_neighbors(vectors, vectors, np.arange(3_000), 11)
    assert all(len(set(ids) - {row_id}) == 10 for row_id, ids in enumerate(actual))
    assert (
        0.95
        < np.mean(
            [
                len(set(ids) & set(exact_ids)) / 10
                for ids, exact_ids in zip(actual, exact)
            ]
        )
        < 1
    )


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_search_radius_expands_until_target_recall_is_met(spark, monkeypatch, recall):
    monkeypatch.setattr(neighbors, "REACHES", (0.01, 0.5))
    vectors = np.random.default_rng(9).normal(size=(5_000, 9))
    actual = collect_neighbor_ids(
        approx_knn_self_join(create_points_df(spark, vectors), 10, recall)
    )
    exact = brute_force.find_nearest_neighbors(
        vectors[:1_000], vectors, np.arange(5_000), 11
    )
    assert (
        np.mean(
            [
                len(set(ids) & set(exact_ids)) / 10
                for ids, exact_ids in zip(actual, exact)
            ]
        )
        >= recall
    )


def test_query_fan_out_in_oversized_cells_stays_bounded_as_table_grows(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "CELL_ROWS", 100)
    monkeypatch.setattr(cells, "MAX_CELLS", 2)
    routed_dfs, original_route = [], cells.Cells.route
    monkeypatch.setattr(
        cells.Cells,
        "route",
        lambda *args: routed_dfs.append(original_route(*args)) or routed_dfs[-1],
    )
    rng = np.random.default_rng(10)
    for n_rows in (2_000, 16_000):
        vectors = rng.random((n_rows, 2))
        queries = rng.random((300, 2))
        points_df = create_points_df(spark, vectors)
        neighbors_df = nearest_neighbors(
            create_points_df(spark, queries),
            points_df,
            5,
            layout=build_spatial_index(points_df, 5),
        )
        assert collect_neighbor_ids(neighbors_df) == brute_force.find_nearest_neighbors(
            queries, vectors, np.arange(n_rows), 5
        )
        assert routed_dfs[-1].count() < len(queries)


@pytest.mark.parametrize(("dimensions", "reach"), [(2, 0.3), (7, 1.0), (3, 0.0)])
def test_radius_join_returns_all_pairs_within_radius(
    spark, monkeypatch, dimensions, reach
):
    monkeypatch.setattr(radius, "SLICE_ROWS", 20)
    vectors = generate_edge_case_points(np.random.default_rng(6), 300, dimensions)
    expected = np.argwhere(
        np.triu(brute_force.pairwise_distances(vectors, vectors).round(9) <= reach)
    )
    pairs_df = radius.radius_pairs(create_points_df(spark, vectors), dimensions, reach)
    assert rows(pairs_df.select("id", "neighbor_id")) == list(map(tuple, expected))


@pytest.mark.parametrize(
    ("known", "weight", "expected"),
    [
        ([(0.1, "c"), (0.2, "a"), (0.3, "b")], WEIGHTINGS["uniform"], ("a", 1)),
        ([(0.0, "b"), (0.1, "a"), (-0.1, "a")], WEIGHTINGS["uniform"], ("a", 2)),
        ([(0.0, "b"), (0.1, "a"), (-0.1, "a")], WEIGHTINGS["distance"], ("b", 1)),
        ([(0.0, "b"), (0.0, "a"), (0.0, "b")], WEIGHTINGS["distance"], ("b", 2)),
        ([(1.0, "b"), (1.5, "a"), (1.5, "a")], WEIGHTINGS["power_2"], ("b", 1)),
        ([(1.0, "a"), (1.0, "a"), (9.0, "b")], lambda distance: distance, ("b", 1)),
        ([], WEIGHTINGS["uniform"], (None, 0)),
    ],
)
def test_knn_classify_weighted_voting(spark, known, weight, expected):
    train_df = create_local_df(
        spark,
        [(index, *row) for index, row in enumerate(known)],
        "id long, x double, y string",
    )
    queries_df = create_local_df(spark, [(1, 0.0), (2, None)], "id long, x double")
    predictions_df = knn_classify(
        train_df, queries_df, ["x"], "y", "id", "id", weight=weight
    )
    assert rows(predictions_df) == [(1, *expected), (2, None, None)]
