"""A fixed-size cache mapping words to token ids, with vectorized lookups over Arrow arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm.batches import to_binary_array, to_byte_buffer, mix64

CACHED_WORDS = 1 << 21
CACHED_BYTES = 40 << 20
SLOT_BITS = 22


class WordCache:
    """A hash-indexed cache that stores words and their token ids in two contiguous buffers.

    Lookups compare the stored word, so a hash collision only causes a cache miss. The cache is cleared when full.
    """

    def __init__(self):
        self._entries = np.zeros(1 << SLOT_BITS, np.int32)
        self._data = np.empty((2, CACHED_BYTES), np.uint8)
        self._offsets = np.zeros((2, CACHED_WORDS + 1), np.int64)
        self._size = 1

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each word's packed ids, calling ``encode`` on cache misses. Words must be non-empty binary values."""
        slots = _hash_to_slots(words)
        entries = np.minimum(self._entries[slots], self._size - 1)
        cached_columns = (
            to_binary_array(data, offsets[: self._size + 1])
            for data, offsets in zip(self._data, self._offsets)
        )
        cached_words, cached_ids = (column.take(entries) for column in cached_columns)
        is_miss = pc.not_equal(cached_words, words)
        new_ids = encode(new_words := words.filter(is_miss))
        self._store(
            slots[np.asarray(is_miss)],
            [to_byte_buffer(new_words), to_byte_buffer(new_ids)],
        )
        return pc.replace_with_mask(cached_ids, is_miss, new_ids)

    def _store(
        self, slots: np.ndarray, columns: list[tuple[np.ndarray, np.ndarray]]
    ) -> None:
        start = self._size
        stop = self._size + len(slots)
        used_bytes = self._offsets[:, self._size]
        if (
            stop > CACHED_WORDS
            or (used_bytes + [len(data) for data, _ in columns]).max() > CACHED_BYTES
        ):
            self._size = 1
            return
        for buffer_idx, (data, offsets) in enumerate(columns):
            self._data[buffer_idx, used_bytes[buffer_idx] :][: len(data)] = data
            self._offsets[buffer_idx, start : stop + 1] = (
                used_bytes[buffer_idx] + offsets
            )
        self._entries[slots], self._size = np.arange(start, stop), stop


def _hash_to_slots(words: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(words)
    byte_positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    weighted_bytes = (
        mix64(np.arange(1, 65, dtype=np.uint64))[byte_positions & 63] * data
    )
    return mix64(np.add.reduceat(weighted_bytes, offsets[:-1])) >> 64 - SLOT_BITS
