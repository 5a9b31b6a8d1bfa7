"""Test the Aho-Corasick automaton and Viterbi segmentation against brute force and the sentencepiece library."""

import random
import struct
from functools import cache
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tabwright.llm import jobs
from tabwright.llm.piece_lattice import AhoCorasickAutomaton, Segmenter
from tabwright.llm.sentence_pieces import (
    BYTE_PAIR,
    UNIGRAM,
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from tabwright.llm.tokenizing import read_vocabulary
from tabwright.runtime import create_local_df
from tests.helpers import to_sorted_pandas, read_pandas, rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

MODEL = "piece_bpe_32k.model"
PIECES = st.text("abc", min_size=1, max_size=4)


def encode_proto_field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_synthetic_model(model_type, seed, kind=1):
    """Build a serialized model with random pieces and scores and no byte pieces. BPE models include tied scores."""
    rng = random.Random(seed)
    multi_char_pieces = [
        prefix + "".join(suffix)
        for size in (1, 2, 3)
        for prefix in "▁ab"
        for suffix in product("ab", repeat=size)
    ]
    model = encode_proto_field(1, encode_proto_field(1, b"<unk>") + b"\x18\x02")
    for piece in [*"▁ab", *rng.sample(multi_char_pieces, 25)]:
        score = -rng.randint(1, 9) if model_type == BYTE_PAIR else -rng.uniform(1, 9)
        model += encode_proto_field(
            1,
            encode_proto_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, kind]),
        )
    return (
        model
        + encode_proto_field(2, bytes([0x18, model_type]))
        + encode_proto_field(3, encode_proto_field(1, b"identity"))
    )


@cache
def both(model):
    return SentencePieceModel(model), SentencePieceProcessor(model_proto=model)


@given(st.sets(PIECES, max_size=12), st.text("abcd", max_size=15))
def test_output_links_find_all_pieces_ending_at_each_position(pieces, text):
    automaton, state = AhoCorasickAutomaton(pieces), 0
    for end, character in enumerate(text, 1):
        state = match = automaton.step(state, character)
        matched_pieces = {automaton.piece[match]} - {None}
        while match := automaton.output[match]:
            matched_pieces.add(automaton.piece[match])
        assert matched_pieces == {
            piece for piece in pieces if text[:end].endswith(piece)
        }


@given(st.dictionaries(PIECES, st.integers(-9, -1)), st.text("abc", max_size=10))
def test_viterbi_segmentation_maximizes_score(scores, word):
    def best_score(suffix):
        return max(
            (
                scores[piece] + best_score(suffix[len(piece) :])
                for piece in scores
                if suffix.startswith(piece)
            ),
            default=0,
        )

    scores = dict.fromkeys("abc", -5) | scores
    pieces = Segmenter(scores, merges=False)(word)
    assert "".join(pieces) == word and sum(map(scores.get, pieces)) == best_score(word)


@settings(deadline=None, max_examples=400)
@given(
    st.sampled_from([UNIGRAM, BYTE_PAIR]),
    st.integers(0, 20),
    st.text("aaabbb ?", max_size=30),
)
def test_synthetic_vocabulary_encoding_matches_sentencepiece(model_type, seed, text):
    tokenizer, reference = both(build_synthetic_model(model_type, seed))
    [ids], expected = tokenizer.encode(pa.array([text])).to_pylist(), reference.encode(
        text
    )
    if model_type == BYTE_PAIR:
        assert ids == expected
    assert sum(map(reference.get_score, ids)) == pytest.approx(
        sum(map(reference.get_score, expected)), abs=1e-3
    )
    assert tokenizer.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(expected)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*" \n\t▁=-.1é漢🧬", " " * 7, "the", " in", "ing"])
        | st.text(max_size=3),
        max_size=25,
    )
)
def test_pretrained_vocabulary_encoding_matches_sentencepiece(parts):
    tokenizer, reference = both(read_vocabulary(MODEL))
    encoded = tokenizer.encode(pa.array(["".join(parts)]))
    assert encoded.to_pylist() == [reference.encode("".join(parts))]
    assert tokenizer.decode(encoded).to_pylist() == ["".join(parts).replace("▁", " ")]


def test_edge_case_texts_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(100_000), "ab" * 30_000]
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, texts), "piece_ids"), MODEL
    )
    actual = rows(
        decode_pieces(encoded_df, MODEL, text="again").select(
            "doc_id", "piece_ids", "again"
        )
    )
    reference = both(read_vocabulary(MODEL))[1]
    assert actual == [
        (doc_id, None if text is None else reference.encode(text), text)
        for doc_id, text in enumerate(texts)
    ]
    assert decode_pieces(encoded_df.limit(0), MODEL).collect() == []


def test_decodes_control_unknown_and_invalid_ids(spark):
    ids_df = create_local_df(
        spark,
        enumerate([[1, 264, 2], [None], [99_999], [3 + 0xC3]]),
        "id long, piece_ids array<int>",
    )
    assert [row[-1] for row in rows(decode_pieces(ids_df, MODEL))] == [
        "a",
        " ⁇ ",
        " ⁇ ",
        "�",
    ]


def test_rejects_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        SentencePieceModel(build_synthetic_model(UNIGRAM, 0, kind=4))


def test_job_ids_match_sentencepiece(spark, small_tables):
    texts = read_pandas(small_tables, "documents").text
    actual = to_sorted_pandas(jobs.sentence_piece_ids(spark, small_tables), "doc_id")
    assert [ids.tolist() for ids in actual.piece_ids] == both(read_vocabulary(MODEL))[
        1
    ].encode(texts.tolist())
    assert actual.restored.all()
