"""Test bin completion against exhaustive search and sequence packing against the reference tokenizer."""

import zlib
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm import jobs
from tabwright.llm.bin_completion import best_fit_decreasing, complete_bins
from tabwright.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from tabwright.runtime import create_local_df
from tests.helpers import to_sorted_pandas, read_pandas, rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER = "word_bpe_49k.json"


def optimal_bin_count(sizes, capacity):
    @cache
    def search(index, loads):
        if index == len(sizes):
            return len(loads)
        candidates = [
            (*loads[:i], load + sizes[index], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        ]
        return min(
            search(index + 1, tuple(sorted(new_loads)))
            for new_loads in candidates
            if max(new_loads) <= capacity
        )

    return search(0, ())


def assert_contiguous(packed, capacity):
    ordered = packed.sort_values(["sequence_id", "offset"])
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (
        ordered.offset == end_offsets - ordered.length
    ).all() and end_offsets.max() <= capacity


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=11),
    st.sampled_from([30, 31]),
)
def test_bin_completion_finds_optimal_packing(sizes, capacity):
    bins = complete_bins(sizes, capacity, steps=10**6)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(sum(items) <= capacity for items in bins) and len(
        bins
    ) == optimal_bin_count(sizes, capacity)


def test_bin_completion_beats_best_fit_and_falls_back_with_zero_steps():
    rng = np.random.default_rng(1)
    pairs = [
        (int(rng.integers(380, 490)), int(rng.integers(251, 260))) for _ in range(12)
    ]
    sizes = [
        size
        for first, second in pairs
        for size in (first, second, 1_000 - first - second)
    ]
    assert (
        len(complete_bins(sizes, 1_000, steps=10**6))
        == 12
        < len(best_fit_decreasing(sizes, 1_000))
    )
    assert complete_bins(sizes, 1_000, steps=0) == best_fit_decreasing(sizes, 1_000)


def test_packing_preserves_tokens_and_splits_only_long_documents(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(20_000)]
    pieces = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, texts), "piece", "ids"),
        TOKENIZER,
        1,
        capacity=64,
    )
    packed = pack_pieces(
        with_conflicting_columns(pieces, "offset", "sequence_id"), capacity=64
    )
    layout = to_sorted_pandas(packed, "doc_id", "piece")
    sequences = dict(rows(assemble_sequences(packed)["sequence_id", "ids"]))
    assert_contiguous(layout, 64)
    for expected, (_, doc_pieces) in zip(
        reference_token_ids(TOKENIZER, texts, 1), layout.groupby("doc_id"), strict=True
    ):
        token_chunks = [
            np.frombuffer(sequences[row.sequence_id], "<u4", row.length, 4 * row.offset)
            for row in doc_pieces.itertuples()
        ]
        assert np.concatenate(
            token_chunks
        ).tolist() == expected and doc_pieces.start.tolist() == list(
            range(0, len(expected), 64)
        )


def test_multi_group_packing_is_near_optimal_and_deterministic(spark):
    lengths = [
        *np.random.default_rng(2).integers(1, 300, 2_000).tolist(),
        *[17] * 1_000,
    ]
    pieces = create_local_df(
        spark, enumerate(lengths), "doc_id long, length long"
    ).selectExpr("*", "0 AS piece")
    packed = to_sorted_pandas(pack_pieces(pieces, 1_000, group_pieces=200), "doc_id")
    assert_contiguous(packed, 1_000)
    assert (
        packed.length.tolist() == lengths
        and packed.sequence_id.nunique() <= sum(lengths) // 1_000 + 2
    )
    assert packed.equals(
        to_sorted_pandas(
            pack_pieces(pieces.repartition(5), 1_000, group_pieces=200), "doc_id"
        )
    )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    docs = create_local_df(spark, [(None, "a"), (1, "a"), (1, "a")], SCHEMA)
    assert rows(jobs.build_packing_layout(docs)["doc_id", "length", "offset"]) == [
        (None, 2, 0),
        (1, 2, 2),
        (1, 2, 4),
    ]
    assert jobs.build_packing_layout(docs.limit(0)).count() == 0


def test_job_packs_all_pieces_into_minimum_number_of_sequences(
    spark, small_tables, tmp_path
):
    result = to_sorted_pandas(
        jobs.pack_documents(spark, small_tables, str(tmp_path)), "doc_id", "piece"
    )
    encoded = reference_token_ids(
        TOKENIZER, read_pandas(small_tables, "documents").text, 1
    )
    pieces = [
        np.array(ids[start : start + 4_096], "<u4")
        for ids in encoded
        for start in range(0, len(ids), 4_096)
    ]
    assert result.ids_crc32.tolist() == [zlib.crc32(piece) for piece in pieces]
    assert_contiguous(result, 4_096)
    assert len(read_pandas(tmp_path, "sequences")) == -(-result.length.sum() // 4_096)
