"""Encode and decode text with a unigram or BPE SentencePiece model.

The ``sentencepiece`` library is only used to load the vocabulary and apply its normalization rules.
Segmentation is implemented in ``piece_lattice``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tabwright.llm.batches import (
    SLICE_BYTES,
    map_column_batches,
    sizes_to_offsets,
    broadcast_with_worker_cache,
    to_byte_buffer,
)
from tabwright.llm.frames import with_struct_fields
from tabwright.llm.piece_lattice import Segmenter
from tabwright.llm.tokenizing import WordEncoder, read_vocabulary

SPACE_SIGN, UNKNOWN_TEXT = "▁", " ⁇ "
# Field numbers and enum values from the SentencePiece model protobuf schema.
PIECE_FIELD, TRAINER_FIELD, TYPE_FIELD = 1, 2, 3
UNIGRAM, BYTE_PAIR = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


class SentencePieceModel:
    """A SentencePiece model loaded from serialized bytes. User-defined and unused pieces are not supported."""

    def __init__(self, model: bytes):
        self._library = SentencePieceProcessor(model_proto=model)
        self._kinds, [self._method] = _parse_type_fields(
            model, PIECE_FIELD
        ), _parse_type_fields(model, TRAINER_FIELD)[-1:] or [UNIGRAM]
        if self._method not in (UNIGRAM, BYTE_PAIR) or set(self._kinds) - {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(
                "Only unigram and byte-pair models without user-defined or unused pieces are supported"
            )
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for piece_id, piece_type in enumerate(self._kinds):
            piece = self._library.id_to_piece(piece_id).replace(SPACE_SIGN, " ")
            if piece_type == BYTE:
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            else:
                surfaces.append(
                    {NORMAL: piece, UNKNOWN: UNKNOWN_TEXT, CONTROL: ""}[
                        piece_type
                    ].encode()
                )
                self._ids |= {piece: piece_id} if piece_type == NORMAL else {}
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._adds_space = self._library.normalize("a").startswith(SPACE_SIGN)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids."""
        normalized = [
            self._library.normalize(text or "").replace(SPACE_SIGN, " ")
            for text in texts.to_pylist()
        ]
        ids, offsets = self._encoder(pa.array(normalized, pa.large_string()))
        return pa.ListArray.from_arrays(
            offsets, ids.view(np.int32), mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids, offsets = id_lists.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0)
        )
        ids = np.where(
            (ids >= 0) & (ids < len(self._kinds)), ids, self._library.unk_id()
        )
        data, byte_offsets = to_byte_buffer(self._surfaces.take(ids))
        texts = []
        for start, stop in pairwise(offsets):
            text = (
                data[byte_offsets[start] : byte_offsets[stop]]
                .tobytes()
                .decode(errors="replace")
            )
            piece_types = (
                self._kinds[piece_id]
                for piece_id in ids[start:stop]
                if self._kinds[piece_id] != CONTROL
            )
            texts.append(
                text.removeprefix(" ")
                if self._adds_space and next(piece_types, None) == NORMAL
                else text
            )
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    @cached_property
    def _encoder(self) -> WordEncoder:
        scores = {
            piece: self._library.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        segmenter = Segmenter(scores, merges=self._method == BYTE_PAIR)
        return WordEncoder(
            lambda words: [self._number(segmenter(word)) for word in words], self._cuts
        )

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table of byte pairs that are safe to split: character boundaries no piece or unknown run can span."""
        can_split_before = [
            byte >> 6 != 2 if self._byte_ids else byte < 0x80 and chr(byte) in self._ids
            for byte in range(256)
        ]
        separable = np.tile(can_split_before, 256)
        separable[
            [
                left << 8 | right
                for piece in self._ids
                for left, right in pairwise(piece.encode())
            ]
        ] = False
        return separable

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        return (
            np.flatnonzero(self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]])
            + 1
        )

    def _number(self, pieces: list[str]) -> list[int]:
        """Map pieces to ids. A run of unknown characters uses byte fallback if available, or else one unknown id."""
        ids = list(map(self._ids.get, pieces))
        if None not in ids:
            return ids
        ids = []
        for in_vocab, run in groupby(pieces, self._ids.__contains__):
            if in_vocab:
                ids += map(self._ids.get, run)
            else:
                ids += (
                    map(self._byte_ids.get, "".join(run).encode())
                    if self._byte_ids
                    else [self._library.unk_id()]
                )
        return ids


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode ``text`` as ``piece_ids``, without truncation or BOS/EOS ids, and flag lossless round trips in ``restored``.

    Normalization and unknown characters can make encoding lossy. Null text yields null in both
    columns, and empty text yields an empty list. Rows, including duplicates, are encoded independently
    with no shuffle. Existing columns are preserved unless they share a name with an output column.
    """
    get_model = broadcast_with_worker_cache(
        docs.sparkSession, read_vocabulary(model_file), SentencePieceModel
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = get_model().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(get_model().decode(ids), texts)], ["piece_ids", "restored"]
        )

    return with_struct_fields(
        docs,
        map_column_batches(
            docs, "text", "piece_ids array<int>, restored boolean", encode_batch
        ),
    )


def decode_pieces(
    docs: DataFrame, model_file: str, ids: str = "piece_ids", text: str = "text"
) -> DataFrame:
    """Decode the ``ids`` column into the ``text`` column, replacing any existing column of that name.

    Null decodes to null, and an empty list to an empty string. Control ids are skipped, null or unknown ids
    decode to " ⁇ ", and invalid UTF-8 is replaced with U+FFFD. As in SentencePiece, the output is
    the normalized text, with each U+2581 replaced by a space.
    """
    get_model = broadcast_with_worker_cache(
        docs.sparkSession, read_vocabulary(model_file), SentencePieceModel
    )
    decoded = map_column_batches(
        docs,
        ids,
        "string",
        lambda id_lists: get_model().decode(id_lists),
        SLICE_BYTES // 4,
    )
    return docs.withColumn(text, decoded)


def _parse_type_fields(model: bytes, field_number: int) -> list[int]:
    """Parse the type of each piece or trainer spec, which the library does not expose. A missing type defaults to 1."""
    return [
        dict(_fields(value)).get(TYPE_FIELD, 1)
        for number, value in _fields(model)
        if number == field_number
    ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : (offset := offset + size)]
