"""Test column selection, row filtering and deduplication."""

import math

import pytest

from tabwright.operators import cleaning, columns
from tabwright.operators.cleaning import Ratio
from tabwright.runtime import create_local_df
from tests.helpers import rows


@pytest.fixture
def gappy(spark):
    records = [
        (1, 1.0, 2.0, 3.0),
        (2, None, None, 3.0),
        (3, None, None, None),
        (4, None, None, 3.0),
        (5, 1.0, 2.0, 3.0),
    ]
    return create_local_df(
        spark, records, "id long, a double, `IN` double, `c.d` double"
    )


def test_error_lists_all_missing_columns_in_sorted_order(gappy):
    with pytest.raises(columns.MissingColumnsError) as exc_info:
        columns.select_columns(gappy, ["z", "a", "b"])
    assert exc_info.value.absent == ["b", "z"]


def test_missing_columns_can_be_skipped(gappy):
    assert columns.select_columns(
        gappy, ["c.d", "z", "id"], on_missing="skip"
    ).columns == ["c.d", "id"]
    assert columns.drop_columns(gappy, ["a", "z"], on_missing="skip").columns == [
        "id",
        "IN",
        "c.d",
    ]
    with pytest.raises(columns.MissingColumnsError):
        columns.drop_columns(gappy, ["z"])


def test_numeric_columns_are_selected_by_data_type(gappy):
    assert columns.numeric_columns(
        columns.cast_label(gappy, "a", "string"), exclude=["id"]
    ) == ["IN", "c.d"]


def test_nonfinite_values_become_null_and_strings_are_unchanged(spark):
    df = create_local_df(
        spark,
        [(math.nan, -math.inf, 0.0, "NaN")],
        "a double, b float, c double, d string",
    )
    assert rows(columns.nonfinite_to_null(df)) == [(None, None, 0.0, "NaN")]


def test_sparse_row_filter_keeps_two_nulls_and_drops_three(gappy):
    assert rows(cleaning.drop_sparse_rows(gappy, gappy.columns).select("id")) == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]
    assert rows(cleaning.drop_null_rows(gappy, ["IN", "c.d"]).select("id")) == [
        (1,),
        (5,),
    ]


def test_range_filter_bounds_are_exclusive(spark):
    df = create_local_df(
        spark, [(10.0,), (11.0,), (299.0,), (300.0,), (None,)], "x double"
    )
    assert rows(cleaning.range_filter(df, {"x": (10, 300)})) == [(11.0,), (299.0,)]


@pytest.mark.parametrize("as_table", [False, True])
def test_rows_are_kept_or_excluded_by_key(spark, gappy, as_table):
    ids = create_local_df(spark, [(2,), (99,)], "id long") if as_table else [2, 99]
    assert rows(cleaning.keep_rows(gappy, "id", ids).select("id")) == [(2,)]
    assert rows(cleaning.exclude_rows(gappy, "id", ids).select("id")) == [
        (1,),
        (3,),
        (4,),
        (5,),
    ]


def test_deduplication_keeps_smallest_key_and_is_null_safe(gappy):
    value_cols = gappy.columns[1:]
    assert rows(cleaning.drop_duplicates(gappy, "id", value_cols).select("id")) == [
        (1,),
        (2,),
        (3,),
    ]
    removed_df = cleaning.find_removed_duplicates(gappy, "id", value_cols)
    assert rows(removed_df.selectExpr("id", "kept.id AS kept", "group_size")) == [
        (4, 2, 2),
        (5, 1, 2),
    ]


def test_undefined_ratios_are_null_or_drop_their_row(spark):
    df = create_local_df(
        spark, [(1, 18.0, 3.0), (2, 5.0, 0.0)], "id long, weight double, height double"
    )
    ratios = {"bmi": Ratio("weight", "height", power=2)}
    assert rows(cleaning.add_ratios(df, ratios, drop_inputs=True)) == [
        (1, 2.0),
        (2, None),
    ]
    assert rows(cleaning.add_ratios(df, ratios, on_invalid="drop")) == [
        (1, 18.0, 3.0, 2.0)
    ]
