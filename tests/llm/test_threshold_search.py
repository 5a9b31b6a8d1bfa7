"""Test top-k search with the threshold algorithm against brute-force pairwise scoring."""

import math

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tabwright.llm import threshold_search
from tabwright.llm.threshold_search import SortedLists, quantize, top_inner_products
from tabwright.runtime import create_local_df
from tests.helpers import assert_scalable_plan, rows
from tests.llm.samples import with_conflicting_columns

VECTORS = st.lists(st.integers(-3, 3), min_size=3, max_size=3)


@given(
    st.lists(VECTORS, min_size=1, max_size=60),
    VECTORS,
    st.integers(1, 6),
    st.integers(0, 60),
)
def test_block_search_is_exact_and_breaks_ties_by_lowest_index(
    vectors, query, k, excluded_row
):
    vectors, query = np.array(vectors), np.array(query)
    indices, scores, _ = SortedLists(vectors).search(
        query, k, np.arange(len(vectors)) == excluded_row
    )
    expected = sorted(
        (-score, row)
        for row, score in enumerate(vectors @ query)
        if row != excluded_row
    )[:k]
    assert list(zip(-scores, indices)) == expected


def test_search_terminates_early():
    vectors = np.random.default_rng(1).integers(-256, 256, (50_000, 3))
    for query in ([90, -40, 7], [0, 0, 0]):
        assert (
            SortedLists(vectors).search(np.array(query), 5, np.zeros(50_000, bool))[2]
            < 10_000
        )


def test_multi_block_search_with_duplicate_vectors_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(threshold_search, "BLOCK_COMPONENTS", 400)
    vectors = np.random.default_rng(2).integers(-9, 9, (300, 8))
    vectors[::3] = 8
    df = create_local_df(
        spark, enumerate(vectors.tolist()), "vec_id long, vector array<bigint>"
    )
    result_df = top_inner_products(df.filter("vec_id % 4 = 0"), df, 5)
    expected = []
    for query_id in range(0, 300, 4):
        top_k = sorted(
            (-score, row)
            for row, score in enumerate(vectors @ vectors[query_id])
            if row != query_id
        )[:5]
        expected += [
            (query_id, rank, row, -score) for rank, (score, row) in enumerate(top_k, 1)
        ]
    assert rows(result_df) == expected
    assert_scalable_plan(result_df)


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [0.5, -0.001]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (4, [2.0**47]),
    ]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan, 1.0]),
        (8, [math.inf, 1.0]),
        (None, [9.0, 0.0]),
    ]
    df = create_local_df(
        spark, [*valid_rows, *invalid_rows], "vec_id long, embedding array<float>"
    )
    vectors_df = with_conflicting_columns(
        quantize(with_conflicting_columns(df, "vector"), 256), "score", "block"
    )
    result_df = top_inner_products(vectors_df.filter("vec_id IN (0, 5)"), vectors_df, 5)
    assert rows(result_df) == [
        (0, 1, 4, 2**62),
        (0, 2, 1, 128 * 256),
        (0, 3, 2, 0),
        (0, 4, 3, -256),
    ]
    assert top_inner_products(vectors_df, vectors_df.limit(0), 5).count() == 0
    assert top_inner_products(vectors_df.limit(0), vectors_df, 5).count() == 0
