"""Test distributed ranking, running aggregates and skewed joins."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from tabwright import runtime
from tabwright.operators import ordering, skew
from tabwright.runtime import create_local_df
from tests.helpers import to_sorted_pandas, rows


def test_global_row_number_follows_sort_order_with_many_ties(spark):
    df = spark.range(5_000).selectExpr("id", "IF(id % 3 = 0, 0D, sin(id)) AS score")
    assert to_sorted_pandas(
        ordering.with_global_row_number(df, ["score", "id"]), "score", "id"
    ).place.tolist() == list(range(1, 5_001))
    assert ordering.with_global_row_number(df.limit(0), ["score", "id"]).count() == 0


def test_hot_key_with_sparse_values_is_split_into_balanced_ranges(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 7, id % 500) AS run", "id * id * id AS step"
    )
    span, _ = ordering.build_range_spans(df, ["step"], "run")
    assert df.groupBy("run", span).count().agg(F.max("count")).first()[0] < 2_500


def test_running_max_propagates_across_range_spans(spark):
    df = spark.range(4_000).selectExpr(
        "IF(id % 2 = 0, 0, id % 41) AS key",
        "id",
        "IF(id % 5 = 0 OR id < 900, NULL, id * sin(id)) AS x",
    )
    actual = to_sorted_pandas(
        ordering.with_running_max(df, "key", ["id"], col("x"), "best"), "id"
    )
    np.testing.assert_array_equal(
        actual.best, actual.x.groupby(actual.key).cummax().groupby(actual.key).ffill()
    )


def test_top_k_overall_and_per_group(spark):
    df = spark.range(10).selectExpr("id", "id % 2 AS g")
    assert rows(ordering.top_k(df, 2, [desc("id")])) == [(8, 0, 2), (9, 1, 1)]
    assert rows(ordering.top_k(df, 1, ["id"], ["g"])) == [(0, 0, 1), (1, 1, 1)]


@pytest.mark.parametrize("broadcast_rows", [1_000, 5])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_group_lookup_joins_with_and_without_broadcast(
    spark, monkeypatch, broadcast_rows, how
):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(skew, "HOT_GROUPS", 4)
    df = spark.range(600).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN NULL WHEN id > 590 THEN id ELSE id % 50 END g"
    )
    lookup = skew.GroupLookup(
        df.groupBy("g").count().where("count > 1"), ["g"], "count"
    )
    sizes = dict(df.groupBy("g").count().where("count > 1").collect())
    expected = [
        (row_id, g, sizes.get(g))
        for row_id, g in rows(df)
        if how == "left" or g in sizes
    ]
    assert rows(lookup.attach(df, how)) == expected


def test_sliced_cogroup_splits_hot_key(spark):
    probe_df = spark.range(3_000).selectExpr("id", "IF(id < 10, 1, 0) AS key")
    build_df = create_local_df(spark, [(0,), (0,), (1,), (2,)], "key int")

    def count_rows(left, right):
        return pa.table({"probes": [left.num_rows], "residents": [right.num_rows]})

    schema = StructType.fromDDL("probes long, residents long")
    slices = to_sorted_pandas(
        skew.sliced_cogroup(
            probe_df, build_df, ["key"], count_rows, schema, slice_rows=500
        ),
        "probes",
    )
    assert slices.probes.sum() == 3_000 and slices.probes.max() < 600
    assert slices.residents.tolist() == [1] + [2] * 6
