"""Test that per-word encoding produces the same token IDs as full-text encoding."""

import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm import tokenizing, word_cache
from tabwright.llm.batches import slices
from tests.llm.samples import EDGE_CASE_TEXTS, reference_token_ids, generate_text

FRAGMENTS = [
    *"  \n\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000\u0301\u030caJé×1.,!'Σ漢😀▁",
    "'s",
    "'S",
    " the",
    " İ",
    " ΟΣ",
]


@cache
def encoder(file):
    return tokenizing.load_tokenizer(tokenizing.read_vocabulary(file))


def split_by_offsets(ids, offsets):
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=1_000)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_for_any_whitespace(file, texts):
    assert encoder(file).cut is tokenizing.word_edges
    assert split_by_offsets(*encoder(file)(pa.array(texts), 2)) == reference_token_ids(
        file, texts, 2
    )


def test_hash_collisions_and_full_cache_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(word_cache, "CACHED_WORDS", 150)
    monkeypatch.setattr(word_cache, "SLOT_BITS", 5)
    for texts in (
        [generate_text(100)],
        EDGE_CASE_TEXTS,
        ["x" * 5_000, generate_text(100, 1)],
    ) * 3:
        assert split_by_offsets(
            *encoder("byte_bpe_50k.json")(pa.array(texts), 2)
        ) == reference_token_ids("byte_bpe_50k.json", texts, 2)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(tokenizing.read_vocabulary("byte_bpe_50k.json"))
    config["normalizer"] = {"type": "Prepend", "prepend": "#"}
    tokenizer = tokenizing.load_tokenizer(json.dumps(config).encode())
    assert not tokenizer.cut and split_by_offsets(
        *tokenizer(pa.array(["a b c"]))
    ) == tokenizer.encode(["a b c"])


def test_slices_limit_batch_size_without_splitting_texts():
    texts = pa.array(["aaa", None, "bb", "c" * 9, "", "dd"])
    assert [texts[row_slice].to_pylist() for row_slice in slices(texts, 5)] == [
        ["aaa", None, "bb"],
        ["c" * 9],
        ["", "dd"],
    ]
