"""Test that the Feistel shuffle is a reproducible permutation and determines shard assignment."""

import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabwright.llm import jobs
from tabwright.llm.sharding import FeistelShuffle, assign_shards
from tabwright.runtime import create_local_df
from tests.helpers import (
    assert_scalable_plan,
    to_sorted_pandas,
    physical_plan,
    read_pandas,
    rows,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    generate_text,
    with_conflicting_columns,
)


@given(st.integers(1, 1_100), st.integers(1, 30), st.integers(-5, 5))
def test_shuffle_is_an_invertible_permutation(n_rows, n_shards, seed):
    shuffle = FeistelShuffle(n_rows, n_shards, seed)
    shards, slots = shuffle.locate(np.arange(n_rows))
    assert (
        sorted(slots * n_shards + shards)
        == shuffle.row_at(shards, slots).tolist()
        == list(range(n_rows))
    )


def test_locates_single_row_in_huge_table():
    shuffle = FeistelShuffle(10**15 + 7, 24)
    assert shuffle.row_at(*shuffle.locate(10**15)).tolist() == [10**15]
    with pytest.raises(ValueError, match="only"):
        shuffle.locate(10**15 + 7)


def test_slots_are_uncorrelated_across_adjacent_rows_and_seeds():
    (shards, slots), (_, other_slots) = (
        FeistelShuffle(24_000, 24, seed).locate(np.arange(24_000)) for seed in (1, 2)
    )
    assert (
        np.abs(
            np.corrcoef([np.arange(24_000), slots, np.roll(slots, 1), other_slots])
            - np.eye(4)
        ).max()
        < 0.03
    )
    assert np.bincount(shards[:2_400]).min() > 60


def test_sharding_edge_case_rows_is_independent_of_partitioning(spark):
    records = [
        (index**3 - 500, text)
        for index, text in enumerate([*EDGE_CASE_TEXTS * 100, generate_text(100_000)])
    ]
    docs_df = create_local_df(
        spark, [*records, records[4], (records[4][0], "other"), (None, "no id")], SCHEMA
    )
    docs_df = with_conflicting_columns(docs_df, "shard", "key", "place", "located")
    sharded_df = assign_shards(docs_df.repartition(7), 24)
    assert rows(sharded_df, "row_number") == rows(
        assign_shards(docs_df.coalesce(1), 24), "row_number"
    )
    assert (
        sharded_df.drop("shard", "slot", "row_number")
        .exceptAll(docs_df.drop("shard"))
        .isEmpty()
    )
    actual = to_sorted_pandas(sharded_df, "row_number")
    assert actual.doc_id[1:].is_monotonic_increasing and pd.isna(actual.doc_id[0])
    assert sorted(actual.slot * 24 + actual.shard) == list(range(904))
    assert_scalable_plan(sharded_df)
    assert (
        "SinglePartition" not in physical_plan(sharded_df)
        and assign_shards(docs_df.limit(0), 24).count() == 0
    )


def test_job_computes_checksums_and_writes_shards(spark, small_tables, tmp_path):
    actual = to_sorted_pandas(
        jobs.shard_documents(spark, small_tables, str(tmp_path)), "doc_id"
    )
    texts = [text.encode() for text in read_pandas(small_tables, "documents").text]
    assert actual[["size", "text_crc32"]].values.tolist() == [
        [len(text) + 8, zlib.crc32(text)] for text in texts
    ]
    assert set(actual.groupby("shard").size()) == {8, 9} and set(actual.law) == {"rows"}
    for shard, shard_rows in actual.groupby("shard"):
        written = pd.concat(
            map(
                pd.read_parquet,
                sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet")),
            )
        )
        assert written.doc_id.tolist() == shard_rows.sort_values("slot").doc_id.tolist()
