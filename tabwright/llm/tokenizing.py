"""Tokenize text with word-level caching, so that each distinct word is encoded only once."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tabwright.llm.batches import (
    to_binary_array,
    broadcast_with_worker_cache,
    to_byte_buffer,
)
from tabwright.llm.word_cache import WordCache

WORDS_PER_CALL, WORDS_PER_LINE = 4_096, 64
MAX_MODEL_BYTES = 64 << 20
# Whitespace and Unicode edge cases used to check that word-level and whole-text encoding give the same ids.
PROBE_TEXT = "It's 12 345 o'clock, isn't\tit?! \n \n Of the  é \u0301x \xa0 y ΟΔΟΣ 漢 字 . . in a New York (e.g.).\nSo:\n\nOK "


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets of spaces that are guaranteed not to be followed by whitespace."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    next_bytes = data[spaces + 1]
    # Non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    return spaces[
        (next_bytes > ord(" "))
        & (next_bytes != 0xC2)
        & ((next_bytes < 0xE1) | (next_bytes > 0xE3))
    ]


def word_edges(data: np.ndarray) -> np.ndarray:
    """Return ``word_starts`` plus the offsets between Latin letters and common punctuation, and around isolated newlines."""
    punctuation = np.flatnonzero(data[2:] - ord("!") <= ord("/") - ord("!")) + 2
    prev_lower = data[punctuation - 1] | 0x20
    # Letters À to ÿ share the lead byte C3 with the multiplication and division signs, which end in 97 and B7.
    follows_letter = (prev_lower - ord("a") < 26) | (data[punctuation - 2] == 0xC3) & (
        prev_lower != 0xB7
    )
    newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    newlines = newlines[
        (data[newlines - 1] - ord("!") < 94)
        & ((data[newlines + 1] - ord("!") < 94) | (data[newlines + 1] == 0xC3))
    ]
    return np.concatenate(
        [
            word_starts(data),
            punctuation[follows_letter & (data[punctuation] != ord("'"))],
            newlines,
            newlines + 1,
        ]
    )


class WordEncoder:
    """Word-level caching wrapper around ``encode``, which returns the token ids of each string in a list.

    ``find_splits`` returns UTF-8 byte offsets that no token can span; if omitted, texts are encoded
    whole. With ``ignore_case``, words that differ only in ASCII case are encoded once.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        find_splits: Callable[[np.ndarray], np.ndarray] | None = None,
        ignore_case: bool = False,
    ):
        self.encode = encode
        self.cut = find_splits
        self.ignore_case = ignore_case
        self._cache = WordCache()

    def __call__(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated 32-bit token ids and per-text offsets, appending ``eos_id`` to each text if given."""
        data, text_offsets = to_byte_buffer(texts)
        if self.ignore_case:
            # Skip uppercase letters before a combining mark, since the lowercase form may compose differently.
            uppercase = np.flatnonzero(data[:-1] - ord("A") < 26)
            data = data.copy()
            data[uppercase[data[uppercase + 1] < 0xCC]] |= 0x20
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self.cut:
            is_boundary[self.cut(data)] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        packed, packed_offsets = to_byte_buffer(
            self._cache.look_up(words.dictionary, self._pack).take(words.indices)
        )
        ids = packed.view(np.uint32)
        offsets = packed_offsets[np.searchsorted(word_offsets, text_offsets)] // 4
        if eos_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _pack(self, words: pa.Array) -> pa.Array:
        batches = batched(
            words.cast(pa.large_string()).to_numpy(zero_copy_only=False), WORDS_PER_CALL
        )
        packed = [
            array("I", ids).tobytes()
            for batch in batches
            for ids in self.encode(list(batch))
        ]
        return pa.array(packed, pa.large_binary())


def read_vocabulary(file: str) -> bytes:
    """Read a tokenizer file, enforcing the broadcast size limit. Bare file names resolve against ``$TOKENIZER_DIR``."""
    path = (
        Path(file) if os.path.dirname(file) else Path(os.environ["TOKENIZER_DIR"], file)
    )
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} has more than {MAX_MODEL_BYTES:,} bytes")
    return path.read_bytes()


def broadcast_tokenizer(spark: SparkSession, file: str) -> Callable[[], WordEncoder]:
    """Broadcast a ``tokenizers`` JSON file and return a function that tasks call to get its encoder.

    No special tokens are added, and special token strings in the input are treated as ordinary text.
    """
    return broadcast_with_worker_cache(spark, read_vocabulary(file), load_tokenizer)


def load_tokenizer(definition: bytes) -> WordEncoder:
    """Build an encoder from tokenizer JSON, falling back to whole-text encoding if word-level encoding differs."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    vocabulary = tokenizer.get_vocab()
    word_start_ids = {
        token_id
        for token, token_id in vocabulary.items()
        if token.startswith(("Ġ", "▁"))
    }
    word_end_ids = {
        token_id for token, token_id in vocabulary.items() if token.endswith("</w>")
    }

    def encode_words(words: list[str]) -> list[list[int]]:
        """Encode words, joining alphabetic ones to amortize call overhead and splitting the ids at word boundary markers."""
        alphabetic_words = [
            word for word in words if word[0] == " " and word[1:].isalpha()
        ]
        lines = list(batched(alphabetic_words, WORDS_PER_LINE))
        ids_by_word = {}
        for line, ids in zip(lines, encode(["".join(line) for line in lines])):
            offsets = [
                0,
                *[
                    i
                    for i in range(1, len(ids))
                    if ids[i] in word_start_ids or ids[i - 1] in word_end_ids
                ],
                len(ids),
            ]
            if len(offsets) == len(line) + 1:
                ids_by_word.update(
                    zip(line, [ids[start:stop] for start, stop in pairwise(offsets)])
                )
        remaining_words = [word for word in words if word not in ids_by_word]
        ids_by_word.update(zip(remaining_words, encode(remaining_words)))
        return [ids_by_word[word] for word in words]

    candidates = (
        WordEncoder(encode_words, find_splits, ignore_case)
        for find_splits in (word_edges, word_starts)
        for ignore_case in (True, False)
    )
    valid_encoders = (
        encoder
        for encoder in candidates
        if [encoder(pa.array([PROBE_TEXT]))[0].tolist()] == encode([PROBE_TEXT])
    )
    return next(valid_encoders, WordEncoder(encode))
